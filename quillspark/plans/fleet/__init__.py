"""Truck telemetry: dense daily panels, days since maintenance and fleet failure rates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillspark.functions.columns import month_label
from quillspark.sources.tables import read_table


def _telemetry(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "telemetry").dropDuplicates(["truck_id", "reading_date"])


def failure_rate_by_fleet(spark: SparkSession, root: str) -> DataFrame:
    """Seven-day failure rate and downtime cost at risk per site, truck class and month."""
    t = _telemetry(spark, root)
    return (t.groupBy("site", "truck_class", month_label("reading_date").alias("month"))
            .agg(F.count(F.lit(1)).alias("readings"), F.sum("failure_within_7d").alias("failures"),
                 F.coalesce(F.sum(F.when(F.col("failure_within_7d") == 1, F.col("downtime_cost_usd"))), F.lit(0.0))
                 .alias("downtime_cost_at_risk"))
            .select("site", "truck_class", "month", "readings", "failures",
                    (F.col("failures") / F.col("readings")).alias("failure_rate"), "downtime_cost_at_risk"))


SENSOR_FEATURES = ["engine_hours", "equipment_age_years", "ambient_temp_c", "payload_avg_tons", "vibration_rms_mm_s",
                   "oil_pressure_psi", "coolant_temp_c", "brake_wear_pct", "fault_codes_7d", "days_since_pm"]
FLEET_TRAIN_END = "2024-09-01"
FLEET_VALIDATION_END = "2024-11-01"
MISS_EXTRA, FALSE_ALARM = 8000.0, 4000.0
