"""Instalment-loan credit risk: features, segment rates, drift, fairness and survival."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quillspark.functions.columns import month_label
from quillspark.functions.stats import normal_two_sided_p
from quillspark.operators import analytics as A
from quillspark.operators import binning as B
from quillspark.operators import survival as S
from quillspark.sources.tables import read_table

LOW_SCORE = 580
SCORE_BANDS = [300, 580, 670, 740, 850]
SCORE_BAND_LABELS = ["poor", "fair", "good", "excellent"]
IV_FEATURES = ["credit_bureau_score", "monthly_income_usd", "loan_amount_usd", "avg_prior_repayment_delay_days",
               "num_active_loans_elsewhere", "tenure_months_platform"]
PSI_FEATURES = ["credit_bureau_score", "monthly_income_usd", "loan_amount_usd", "down_payment_ratio",
                "avg_prior_repayment_delay_days"]
EMPLOYMENT_TYPES = ["salaried", "self_employed", "gig", "student", "retired", "unemployed"]


def _loans(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "loans")


def delinquency_rate_by_segment(spark: SparkSession, root: str) -> DataFrame:
    """Thirty-day delinquency rate per origination month and employment type."""
    return (_loans(spark, root)
            .groupBy(month_label("originated_at").alias("origination_month"), "employment_type")
            .agg(F.count(F.lit(1)).alias("loans"), F.sum("delinquent_30dpd").alias("delinquent"))
            .withColumn("delinquency_rate", F.col("delinquent") / F.col("loans")))


def rate_mix_shift(spark: SparkSession, root: str) -> DataFrame:
    """Delinquency change from 2023 to 2024 loans split into employment mix and within-segment rates."""
    return A.rate_mix_shift(_loans(spark, root), "employment_type", "delinquent_30dpd",
                            F.year("originated_at"), 2023, 2024)


def information_value(spark: SparkSession, root: str) -> DataFrame:
    """Information value of candidate credit features against thirty-day delinquency."""
    values = B.information_value_by_feature(_loans(spark, root), IV_FEATURES, "delinquent_30dpd", bins=5)
    rows = [(feature, *values[feature]) for feature in IV_FEATURES]
    schema = T.StructType([T.StructField("feature", T.StringType()), T.StructField("bins", T.LongType()),
                           T.StructField("iv", T.DoubleType())])
    return spark.createDataFrame(rows, schema)


def feature_stability_psi(spark: SparkSession, root: str) -> DataFrame:
    """Population stability of credit features, 2024 loans against 2023 loans."""
    loans = _loans(spark, root)
    ref = loans.filter(F.year("originated_at") == 2023)
    cur = loans.filter(F.year("originated_at") == 2024)
    values = B.psi_by_feature(ref, cur, PSI_FEATURES, bins=10)
    rows = [(f, values[f]) for f in PSI_FEATURES]
    schema = T.StructType([T.StructField("feature", T.StringType()), T.StructField("psi", T.DoubleType())])
    return spark.createDataFrame(rows, schema).withColumn("alert", F.col("psi") > 0.20)


def disparate_impact(spark: SparkSession, root: str) -> DataFrame:
    """Approval rate per demographic group against the best-treated group, four-fifths rule and z-test."""
    scored = _loans(spark, root).filter(F.col("credit_bureau_score").isNotNull())
    per = scored.groupBy("demographic_group").agg(
        F.count(F.lit(1)).alias("applicants"),
        F.count_if(F.col("credit_bureau_score") >= LOW_SCORE).alias("approved"))
    per = per.withColumn("approval_rate", F.col("approved") / F.col("applicants"))
    best = per.orderBy(F.col("approval_rate").desc(), F.col("demographic_group")).first()
    n0, x0, r0, g0 = best["applicants"], best["approved"], best["approval_rate"], best["demographic_group"]
    pooled = (F.col("approved") + F.lit(x0)) / (F.col("applicants") + F.lit(n0))
    se = F.sqrt(pooled * (1 - pooled) * (1 / F.col("applicants") + F.lit(1.0 / n0)))
    z = F.try_divide(F.col("approval_rate") - F.lit(r0), se)
    is_best = F.col("demographic_group") == F.lit(g0)
    return per.select(
        "demographic_group", "applicants", "approved", "approval_rate",
        F.when(is_best, F.lit(1.0)).otherwise(F.col("approval_rate") / F.lit(r0)).alias("impact_ratio"),
        z.alias("_z"), is_best.alias("_best"),
    ).withColumn("passes", F.col("impact_ratio") >= 0.80).withColumn(
        "p_value", F.when(F.col("_best"), F.lit(1.0)).when(F.col("_z").isNull(), F.lit(1.0))
        .otherwise(normal_two_sided_p(F.col("_z")))).drop("_z", "_best")


def kaplan_meier(spark: SparkSession, root: str) -> DataFrame:
    """Kaplan–Meier curve of time to thirty days past due per city tier, with median survival."""
    return S.kaplan_meier(_loans(spark, root), "time_to_30dpd_days", "event_observed", ["city_tier"])


def logrank_test(spark: SparkSession, root: str) -> DataFrame:
    """K-sample log-rank test of time to delinquency across employment types."""
    res = S.logrank_test(_loans(spark, root), "time_to_30dpd_days", "event_observed", "employment_type")
    schema = "chi_square double, df bigint, p_value double"
    return spark.createDataFrame([(res["chi_square"], res["df"], res["p_value"])], schema)


def loan_score_buckets(spark: SparkSession, root: str) -> DataFrame:
    """Delinquency by fixed credit-score bands and by score quintile."""
    scored = _loans(spark, root).filter(F.col("credit_bureau_score").isNotNull())
    score = F.col("credit_bureau_score")
    bands = (scored.select(B.fixed_buckets(score, SCORE_BANDS, SCORE_BAND_LABELS).alias("bucket"), "delinquent_30dpd")
             .filter(F.col("bucket").isNotNull())
             .groupBy("bucket").agg(F.count(F.lit(1)).alias("loans"), F.avg("delinquent_30dpd").alias("delinquency_rate"))
             .select(F.lit("band").alias("scheme"), "*"))
    edges = B.unique_edges(scored, "credit_bureau_score", 5)
    quint = (scored.select(B.right_closed_bin(score, edges).alias("_b"), "delinquent_30dpd")
             .groupBy("_b").agg(F.count(F.lit(1)).alias("loans"), F.avg("delinquent_30dpd").alias("delinquency_rate"))
             .select(F.lit("quintile").alias("scheme"), F.concat(F.lit("q"), (F.col("_b") + 1).cast("string")).alias("bucket"),
                     "loans", "delinquency_rate"))
    return bands.unionByName(quint)


def concordance_index(spark: SparkSession, root: str) -> DataFrame:
    """Concordance of the negated credit score with time to thirty days past due."""
    scored = _loans(spark, root).filter(F.col("credit_bureau_score").isNotNull()) \
        .withColumn("risk", -F.col("credit_bureau_score"))
    res = S.concordance_index(scored, "time_to_30dpd_days", "event_observed", "risk")
    return spark.createDataFrame([(res["comparable_pairs"], res["c_index"])], "comparable_pairs bigint, c_index double")


def concordance_by_segment(spark: SparkSession, root: str) -> DataFrame:
    """Concordance of the negated credit score with time to delinquency within each city tier."""
    scored = _loans(spark, root).filter(F.col("credit_bureau_score").isNotNull()) \
        .withColumn("risk", -F.col("credit_bureau_score"))
    tiers = scored.groupBy("city_tier").agg(F.count(F.lit(1)).alias("loans"), F.sum("event_observed").alias("events")).collect()
    rows = []
    for tier in tiers:
        own = scored.filter(F.col("city_tier").eqNullSafe(F.lit(tier["city_tier"])))
        res = S.concordance_index(own, "time_to_30dpd_days", "event_observed", "risk")
        rows.append((tier["city_tier"], tier["loans"], tier["events"], res["comparable_pairs"], res["c_index"]))
    return spark.createDataFrame(rows, "city_tier string, loans bigint, events bigint, comparable_pairs bigint, c_index double")


# ---------------------------------------------------------------- delinquency model

NUMERIC_MODEL_FEATURES = ["loan_amount_usd", "down_payment_ratio", "num_installments", "avg_prior_repayment_delay_days",
                          "age", "tenure_months_platform", "num_previous_loans", "num_active_loans_elsewhere",
                          "installment_usd", "installment_to_income", "loan_to_income", "loans_per_tenure_month",
                          "low_score_flag", "new_to_platform_flag"]
CATEGORICAL_MODEL_FEATURES = {"employment_type": "emp_", "merchant_category": "mcc_", "city_tier": "tier_",
                              "device_type": "dev_", "acquisition_channel": "chan_"}
TRAIN_END = "2024-01-01"
VALIDATION_END = "2024-07-01"
MISS_COST_SHARE, ALARM_COST_SHARE = 0.70, 0.06
REASON_LABELS = {
    "credit_bureau_score_missing": "no credit bureau score",
    "credit_bureau_score": "low credit bureau score",
    "low_score_flag": "low credit bureau score",
    "avg_prior_repayment_delay_days": "history of late repayments",
    "installment_to_income": "high instalment relative to income",
    "loan_to_income": "large loan relative to income",
    "monthly_income_usd": "low or unverified income",
    "num_active_loans_elsewhere": "many active loans elsewhere",
    "tenure_months_platform": "short history on the platform",
    "new_to_platform_flag": "short history on the platform",
    "down_payment_ratio": "low down payment",
    "loans_per_tenure_month": "frequent borrowing",
}


def loan_missing_rate_drift(spark: SparkSession, root: str) -> DataFrame:
    """Null rate of every loan column among 2023 loans against 2024 loans."""
    from quillspark.operators.monitoring import null_rate_windows

    loans = _loans(spark, root).filter(F.year("originated_at").isin(2023, 2024))
    return null_rate_windows(loans, loans.columns, F.year("originated_at") == 2023)


CV_FOLD_STARTS = ["2023-04-01", "2023-07-01", "2023-10-01", TRAIN_END]
CV_CANDIDATES = 4
CV_SEED = 7
