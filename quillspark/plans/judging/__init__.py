"""Automated reply judging and guardrail scoring: agreement, control charts, arm tests and thresholds."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillspark.functions.columns import month_label
from quillspark.operators import evaluation as E
from quillspark.operators import quality as Q
from quillspark.sources.tables import read_table

ACCEPTABLE_LABEL = 4
REFERENCE_END = dt.date(2024, 3, 1)
REVIEW_COST, MISS_COST = 2.0, 15.0


def _ratings(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "judge_ratings")


def _audited(spark: SparkSession, root: str) -> DataFrame:
    return _ratings(spark, root).filter(F.col("true_bad").isNotNull())


def acceptable_rate_p_chart(spark: SparkSession, root: str) -> DataFrame:
    """Daily acceptable-reply rate against limits from the pooled reference period."""
    daily = Q.rates_by_day(_ratings(spark, root), "rated_on", F.col("judge_label") >= ACCEPTABLE_LABEL)
    return Q.p_chart(daily, "rated_on", "successes", "n", F.col("rated_on") < F.lit(REFERENCE_END))


def quality_drop_onset(spark: SparkSession, root: str) -> DataFrame:
    """First day of the first run of three or more flagged p-chart days."""
    return Q.first_sustained_run(acceptable_rate_p_chart(spark, root), "rated_on", "flagged", 3)


def rater_agreement(spark: SparkSession, root: str) -> DataFrame:
    """Agreement of the judge with human raters on the golden set."""
    res = Q.rater_agreement(_ratings(spark, root).filter(F.col("human_label").isNotNull()), "human_label", "judge_label")
    schema = "pairs bigint, exact_agreement double, within_one double, quadratic_kappa double, pearson double"
    return spark.createDataFrame([tuple(res.values())], schema)


def rater_bias(spark: SparkSession, root: str) -> DataFrame:
    """Mean judge-minus-human label, overall with a t-test and per category."""
    return Q.rater_bias(_ratings(spark, root).filter(F.col("human_label").isNotNull()), "human_label", "judge_label",
                        "category")


def guardrail_roc(spark: SparkSession, root: str) -> DataFrame:
    """ROC curve and area of the guardrail risk score on audited replies."""
    return E.roc_curve(_audited(spark, root), "true_bad", "risk_score")


def guardrail_precision_recall(spark: SparkSession, root: str) -> DataFrame:
    """Precision-recall curve and average precision of the guardrail score."""
    return E.precision_recall(_audited(spark, root), "true_bad", "risk_score")


def guardrail_confusion(spark: SparkSession, root: str) -> DataFrame:
    """Confusion counts and rates of the guardrail at threshold one half."""
    return E.confusion_at(_audited(spark, root), "true_bad", "risk_score", 0.5)


def guardrail_recall_target(spark: SparkSession, root: str) -> DataFrame:
    """Threshold keeping 75% recall of bad replies, with its precision and recall."""
    return E.recall_target_threshold(_audited(spark, root), "true_bad", "risk_score", 0.75)


def guardrail_gains_and_calibration(spark: SparkSession, root: str) -> DataFrame:
    """Cumulative gains by score decile, per-decile calibration and the Brier score."""
    return E.cumulative_gains(_audited(spark, root), "true_bad", "risk_score", "reply_id", 10)


def review_routing_threshold(spark: SparkSession, root: str) -> DataFrame:
    """Review-plus-miss cost at every threshold 0.01..0.99 and the cheapest threshold."""
    return E.threshold_costs(_audited(spark, root), "true_bad", "risk_score", REVIEW_COST, MISS_COST)


def guardrail_calibration_drift(spark: SparkSession, root: str) -> DataFrame:
    """Monthly observed against predicted bad rate of the guardrail score, with monthly AUC."""
    audited = _audited(spark, root).withColumn("month", month_label("rated_on"))
    monthly = audited.groupBy("month").agg(F.count(F.lit(1)).alias("replies"),
                                           F.avg(F.col("true_bad").cast("double")).alias("observed_rate"),
                                           F.avg("risk_score").alias("predicted_rate"))
    auc = E.roc_auc(audited, "true_bad", "risk_score", ["month"])
    return monthly.join(auc, "month", "left").select(
        "month", "replies", "observed_rate", "predicted_rate",
        (F.col("observed_rate") - F.col("predicted_rate")).alias("gap"), "auc")


def compare_scorers(spark: SparkSession, root: str) -> DataFrame:
    """Average precision, lift and relative strength of the risk score and the judge's low rating."""
    audited = _audited(spark, root)
    long = audited.select("true_bad", F.inline(F.array(
        F.struct(F.lit("risk_score").alias("scorer"), F.col("risk_score").cast("double").alias("s")),
        F.struct(F.lit("judge_low").alias("scorer"), ((5 - F.col("judge_label")) / 4.0).alias("s")))))
    ap = E.average_precision(long, "true_bad", "s", ["scorer"])
    base = audited.agg(F.avg(F.col("true_bad").cast("double"))).first()[0]
    best = ap.agg(F.max("average_precision")).first()[0]
    return ap.select("scorer", "average_precision", F.lit(base).cast("double").alias("base_rate"),
                     (F.col("average_precision") / F.lit(base)).alias("lift"),
                     (F.col("average_precision") / F.lit(best)).alias("ratio_to_best"))
