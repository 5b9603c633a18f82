"""Churn-scoring log monitoring: daily metric series, detectors, alerts, drift and status tables."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillspark.operators import monitoring as M
from quillspark.session import new_work_path
from quillspark.sources.files import saved
from quillspark.sources.tables import read_table

SERIES_START = dt.date(2024, 1, 1)
SERIES_DAYS = 180
REFERENCE_END = dt.date(2024, 3, 1)
TIER_REFERENCE_END = dt.date(2024, 2, 1)
STABILITY_REFERENCE_DAYS = 15
THRESHOLDS = {"tickets_null_rate": (0.10, "above")}
NUMERIC_FEATURES = ["tenure_months", "monthly_usage_score", "support_tickets_30d", "predicted_churn_prob"]
METRIC_COLUMNS = {"mean_churn_prob": "predicted_churn_prob", "mean_tenure_months": "tenure_months",
                  "mean_usage_score": "monthly_usage_score", "mean_support_tickets": "support_tickets_30d"}


def _log(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "scoring_log")


def daily_metric_series(log: DataFrame, start: dt.date, days: int) -> DataFrame:
    """Dense (day, metric, value) series: every day in range, absent days as zero counts and NULL means."""
    per = log.groupBy(F.col("scored_on").alias("day")).agg(
        F.count(F.lit(1)).alias("row_count"),
        *[F.avg(c).alias(m) for m, c in METRIC_COLUMNS.items()],
        F.avg(F.col("support_tickets_30d").isNull().cast("double")).alias("tickets_null_rate"))
    spark = log.sparkSession
    calendar = spark.range(days).select(F.date_add(F.lit(start), F.col("id").cast("int")).alias("day"))
    dense = calendar.join(per, "day", "left").withColumn("row_count", F.coalesce("row_count", F.lit(0)).cast("double"))
    metrics = ["row_count", *METRIC_COLUMNS, "tickets_null_rate"]
    return dense.select("day", F.inline(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value"))
                                                   for m in metrics])))


def daily_scoring_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Dense daily series of volume, mean scores and ticket null rate, the input of every detector."""
    return daily_metric_series(_log(spark, root), SERIES_START, SERIES_DAYS)


def detector_flags(spark: SparkSession, root: str) -> DataFrame:
    return M.run_detectors(daily_scoring_metrics(spark, root), THRESHOLDS)


def run_detectors(spark: SparkSession, root: str) -> DataFrame:
    """Threshold, z-score, trend-break and data-gap flags per day and metric."""
    return detector_flags(spark, root).select("day", "metric", "detector", "flagged")


def alert_events(spark: SparkSession, root: str) -> DataFrame:
    """One event per metric each time it turns from clean to flagged."""
    return M.alert_events(detector_flags(spark, root))


def metric_status(spark: SparkSession, root: str) -> DataFrame:
    """Per-metric monitoring status with detectors seen and flagged-day counts."""
    return M.metric_status(detector_flags(spark, root))


def daily_alert_counts(spark: SparkSession, root: str) -> DataFrame:
    """Distinct flagged metrics per day and detector, zero-filled."""
    return M.daily_alert_counts(detector_flags(spark, root))


def alert_summary(spark: SparkSession, root: str) -> DataFrame:
    """Events per detector and overall, with series totals."""
    flags = detector_flags(spark, root)
    return M.alert_summary(M.alert_events(flags), flags)


def missing_rate_drift(spark: SparkSession, root: str) -> DataFrame:
    """Null rate of every scoring column before and after the monitoring start."""
    log = _log(spark, root)
    return M.null_rate_windows(log, log.columns, F.col("scored_on") < F.lit(REFERENCE_END))


def latest_vs_prior(spark: SparkSession, root: str) -> DataFrame:
    """Latest day's metrics beside the same metrics seven days earlier."""
    series = daily_scoring_metrics(spark, root)
    latest_day = series.agg(F.max("day")).first()[0]
    prior_day = latest_day - dt.timedelta(days=7)
    latest = series.filter(F.col("day") == F.lit(latest_day)).select("metric", F.col("day").alias("latest_day"),
                                                                     F.col("value").alias("latest_value"))
    prior = series.filter(F.col("day") == F.lit(prior_day)).select("metric", F.col("value").alias("prior_value"))
    return latest.join(prior, "metric").withColumn("delta", F.col("latest_value") - F.col("prior_value"))


def plan_tier_drift_psi(spark: SparkSession, root: str) -> DataFrame:
    """Weekly PSI of the plan-tier mix against the reference month."""
    log = _log(spark, root)
    week = F.floor(F.datediff("scored_on", F.lit(TIER_REFERENCE_END)) / 7)
    out = M.category_psi(log, "plan_tier", week, F.col("scored_on") < F.lit(TIER_REFERENCE_END))
    return out.select(F.date_add(F.lit(TIER_REFERENCE_END), (F.col("_p") * 7).cast("int")).alias("week_start"),
                      "rows", "psi", (F.col("psi") > 0.20).alias("alert"))


def _stability(spark: SparkSession, root: str) -> DataFrame:
    log = _log(spark, root)
    ref_end = SERIES_START + dt.timedelta(days=STABILITY_REFERENCE_DAYS)
    in_ref = F.col("scored_on") < F.lit(ref_end)
    red = M.numeric_stability(log, "scored_on", NUMERIC_FEATURES, in_ref).unionByName(
        M.categorical_stability(log, "scored_on", "plan_tier", in_ref))
    return M.stability_flags(red, F.col("day") < F.lit(ref_end))


def distribution_stability(spark: SparkSession, root: str) -> DataFrame:
    """Daily distribution checks of scoring features against the first fifteen days, as red-check counts and flags."""
    return _stability(spark, root)


def snapshot_flags(spark: SparkSession, root: str) -> DataFrame:
    """Detector flags and stability flags in one (day, metric, detector, flagged) table."""
    det = detector_flags(spark, root).select("day", "metric", "detector", "flagged")
    stab = _stability(spark, root).select("day", F.concat(F.lit("stability:"), F.col("feature")).alias("metric"),
                                          F.lit("stability").alias("detector"), "flagged")
    return det.unionByName(stab)


def monitoring_snapshot(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Alert events of the whole monitoring run: metric detectors and distribution checks merged.

    Writes the flags, the alert log (JSON lines), the status of every metric and
    the daily alert counts to new folders under ``out_dir``.
    """
    out_dir = out_dir or new_work_path(spark, "monitoring")
    flags = saved(snapshot_flags(spark, root), os.path.join(out_dir, "flags"))
    saved(M.metric_status(flags), os.path.join(out_dir, "metric_status"))
    saved(M.daily_alert_counts(flags), os.path.join(out_dir, "daily_alert_counts"))
    return saved(M.alert_events(flags), os.path.join(out_dir, "alert_log"), "json")
