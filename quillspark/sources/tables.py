"""Declared schemas of the raw marketplace tables and a reader that enforces them.

Reading with a declared schema keeps a job's types stable whatever the writer
inferred, and lets Spark prune columns and push filters into the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_L, _D, _S = T.LongType(), T.DoubleType(), T.StringType()
_TS, _DT, _B = T.TimestampNTZType(), T.DateType(), T.BooleanType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


_CHECK = T.StructType([T.StructField("due", _DT), T.StructField("done", _B)])
_OUTCOME_CHECK = T.StructType([T.StructField("due", _DT), T.StructField("done", _B),
                               T.StructField("outcome", _S)])

TABLE_SCHEMAS: dict[str, T.StructType] = {
    "shoppers": _schema(("customer_id", _L), ("acquired_at", _TS), ("acquisition_channel", _S), ("city", _S),
                        ("city_tier", _S), ("employment_type", _S), ("offer_sent", _L), ("responded", _L)),
    "purchases": _schema(("order_id", _L), ("customer_id", _L), ("order_ts", _TS), ("order_value_usd", _D),
                         ("fee_revenue_usd", _D), ("status", _S), ("ingested_at", _TS)),
    "card_txns": _schema(("txn_id", _L), ("customer_id", _L), ("txn_ts", _TS), ("amount_usd", _D),
                         ("merchant_category", _S), ("device_type", _S), ("checkout_seconds", _D),
                         ("account_age_days", _L), ("is_new_device", _L), ("billing_shipping_mismatch", _L),
                         ("ip_billing_country_mismatch", _L), ("is_fraud", _L), ("ingested_at", _TS)),
    "loans": _schema(("loan_id", _L), ("customer_id", _L), ("originated_at", _TS), ("loan_amount_usd", _D),
                     ("down_payment_ratio", _D), ("num_installments", _L), ("monthly_income_usd", _D),
                     ("credit_bureau_score", _D), ("age", _L), ("tenure_months_platform", _L),
                     ("num_previous_loans", _L), ("num_active_loans_elsewhere", _L),
                     ("avg_prior_repayment_delay_days", _D), ("merchant_category", _S), ("city_tier", _S),
                     ("demographic_group", _S), ("employment_type", _S), ("device_type", _S),
                     ("acquisition_channel", _S), ("delinquent_30dpd", _L), ("time_to_30dpd_days", _D),
                     ("event_observed", _L)),
    "experiment_users": _schema(("user_id", _L), ("arm", _S), ("platform", _S), ("tenure_days", _L),
                                ("sessions_pre_30d", _L), ("revenue_pre_30d_usd", _D),
                                ("revenue_post_14d_usd", _D), ("converted_post_14d", _L)),
    "rollout_panel": _schema(("region_id", _L), ("day", _L), ("rollout_group", _S), ("post_rollout", _B),
                             ("n_customers", _L), ("n_on_time", _L)),
    "judge_ratings": _schema(("reply_id", _L), ("rated_on", _DT), ("category", _S), ("arm", _S),
                             ("judge_label", _L), ("human_label", _L), ("risk_score", _D), ("true_bad", _L)),
    "telemetry": _schema(("truck_id", _L), ("reading_date", _DT), ("truck_class", _S), ("site", _S),
                         ("engine_hours", _D), ("equipment_age_years", _D), ("ambient_temp_c", _D),
                         ("payload_avg_tons", _D), ("vibration_rms_mm_s", _D), ("oil_pressure_psi", _D),
                         ("coolant_temp_c", _D), ("brake_wear_pct", _D), ("fault_codes_7d", _L),
                         ("pm_performed", _B), ("downtime_cost_usd", _D), ("failure_within_7d", _L)),
    "decision_records": _schema(
        ("record_id", _S), ("title", _S), ("artifact_type", _S), ("domain", _S), ("impact_level", _S),
        ("status", _S), ("author", _S), ("reviewers", T.ArrayType(_S)),
        ("dates", T.StructType([T.StructField(n, _DT) for n in ("proposed", "approved", "shipped", "resolved")])),
        ("monitoring", T.StructType([T.StructField("ship_check", _CHECK),
                                     T.StructField("outcome_check", _OUTCOME_CHECK)])),
        ("body", _S)),
    "scoring_log": _schema(("scored_on", _DT), ("customer_id", _S), ("plan_tier", _S), ("tenure_months", _D),
                           ("monthly_usage_score", _D), ("support_tickets_30d", _D),
                           ("predicted_churn_prob", _D)),
    "subscribers": _schema(("customer_id", _S), ("plan_tier", _S), ("region", _S), ("signup_date", _DT),
                           ("decision_date", _DT), ("churned_next_30d", _L)),
    "usage_events": _schema(("customer_id", _S), ("event_date", _DT), ("logins", _L),
                            ("support_tickets_opened", _L), ("feature_usage_score", _D)),
    "arm_assignments": _schema(("assignment_id", _L), ("assigned_at", _TS), ("policy", _S), ("arm", _S), ("reward", _L)),
    "thermal_images": _schema(("image_id", _L), ("component", _S), ("height", _L), ("width", _L),
                              ("pixels", T.ArrayType(T.FloatType())), ("is_fault", _L), ("fault_x", _D), ("fault_y", _D)),
    "embeddings": _schema(("vec_id", _L), ("embedding", T.ArrayType(T.FloatType())), ("label", T.IntegerType())),
}


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under a folder of ``<name>.parquet`` tables."""
    return os.path.join(root, f"{name}.parquet")


class MissingColumnsError(ValueError):
    """A table's files lack columns that its declared schema requires."""


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a raw table with its declared schema (any other table as written).

    Columns that the files lack stop the job: read with the declared schema
    they would be there, full of NULLs.
    """
    written = spark.read.parquet(table_path(root, name))
    schema = TABLE_SCHEMAS.get(name)
    if schema is None:
        return written
    missing = [c for c in schema.names if c not in written.columns]
    if missing:
        raise MissingColumnsError(f"{name}: missing required columns {missing}")
    return spark.read.schema(schema).parquet(table_path(root, name))


def table_stream_path(root: str, name: str) -> str:
    """A path the streaming file source accepts for table ``name``.

    The file source lists a directory or a glob; a single-file table is
    addressed through a one-file glob so the same table can be replayed as a
    stream.
    """
    path = table_path(root, name)
    if os.path.isdir(path):
        return path
    return os.path.join(root, f"[{name[0]}]{name[1:]}.parquet")


def read_table_stream(spark: SparkSession, root: str, name: str, max_files: int | None = None) -> DataFrame:
    """Read table ``name`` as a stream with its declared schema."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(table_stream_path(root, name))
