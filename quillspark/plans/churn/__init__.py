"""Churn model pipeline: training spine, leak-free point-in-time features, coverage, splits and training."""

from __future__ import annotations

import math
import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quillspark.functions.columns import month_label
from quillspark.operators import models as ML
from quillspark.operators.analytics import column_profile
from quillspark.operators.binning import information_value_by_feature, psi_by_feature
from quillspark.operators.ranking import with_global_order
from quillspark.session import new_work_path
from quillspark.sources.files import saved
from quillspark.sources.tables import read_table

TARGET = "target_churn"
PLAN_TIERS = ["basic", "plus", "pro"]
FEATURE_SPEC = [("logins_mean", "mean", "logins"), ("logins_sum", "sum", "logins"),
                ("tickets_sum", "sum", "support_tickets_opened"), ("usage_score_count", "count", "feature_usage_score"),
                ("usage_score_mean", "mean", "feature_usage_score")]
FEATURES = [*(name for name, _, _ in FEATURE_SPEC), *(f"plan_{tier}" for tier in PLAN_TIERS)]
MAX_FEATURES = 10
TEST_FRACTION = 0.25
TOP_K = 5


def source_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Spine rows, event rows, distinct event keys, spine coverage and events after the cutoff."""
    spine = read_table(spark, root, "subscribers")
    events = read_table(spark, root, "usage_events")
    spine_rows = spine.count()
    keys = events.select("customer_id").distinct()
    covered = keys.join(spine.select("customer_id"), "customer_id", "left_semi").count()
    late = events.join(spine.select("customer_id", "decision_date"), "customer_id") \
        .filter(F.col("event_date") > F.col("decision_date")).count()
    row = (spine_rows, events.count(), keys.count(), covered / spine_rows if spine_rows else None, late)
    schema = "spine_rows bigint, event_rows bigint, distinct_event_keys bigint, coverage double, events_after_cutoff bigint"
    return spark.createDataFrame([row], schema)


def target_over_time(spark: SparkSession, root: str) -> DataFrame:
    """Churn rate overall and per decision month."""
    s = read_table(spark, root, "subscribers").withColumn("_m", month_label("decision_date"))
    out = s.rollup("_m").agg(F.grouping("_m").alias("_g"), F.count(F.lit(1)).alias("subscribers"),
                             F.avg(F.col("churned_next_30d").cast("double")).alias("churn_rate"))
    return out.select(F.when(F.col("_g") == 1, "all").otherwise(F.col("_m")).alias("month"), "subscribers", "churn_rate")


def rank_by_correlation(matrix: DataFrame, target: str, exclude: list[str], k: int) -> DataFrame:
    """The k features with the largest absolute Pearson correlation to the target (undefined counts 0)."""
    spark = matrix.sparkSession
    feats = [c for c in matrix.columns if c not in exclude and c != target]
    row = matrix.agg(*[F.corr(F.col(f).cast("double"), F.col(target).cast("double")).alias(f) for f in feats]).first()
    scores = [(f, 0.0 if row[f] is None or math.isnan(row[f]) else abs(row[f])) for f in feats]
    scores.sort(key=lambda x: (-x[1], x[0]))
    rows = [(f, i + 1, s) for i, (f, s) in enumerate(scores[:k])]
    return spark.createDataFrame(rows, T.StructType([T.StructField("feature", T.StringType()),
                                                     T.StructField("rank", T.LongType()),
                                                     T.StructField("abs_corr", T.DoubleType())]))


GATE_METRIC, GATE_THRESHOLD = "average_precision", 0.30
MAX_FITS, MIN_FEATURES = 5, 3


@dataclass
class Elimination:
    """One fit of backward elimination: its features, their importances and the holdout metric."""

    features: list[str]
    importances: list[float]
    metric: float | None


def eliminate_features(train: DataFrame, hold: DataFrame, features: list[str]) -> tuple[list[Elimination], int]:
    """Fits with one feature fewer each time, the least important one going, and the place of the best fit."""
    steps: list[Elimination] = []
    while True:
        model = ML.classifier_pipeline(features, TARGET, "gbt", depth=3, rate=0.1, rounds=30).fit(train)
        metric = ML.evaluate_scores(ML.positive_probability(model, hold), TARGET, "score")[GATE_METRIC]
        importances = model.stages[-1].featureImportances.toArray().tolist()
        steps.append(Elimination(features, importances, None if metric is None else round(float(metric), 5)))
        if len(features) <= MIN_FEATURES or len(steps) == MAX_FITS:
            break
        weakest = min(range(len(features)), key=lambda i: (importances[i], features[i]))
        features = [f for i, f in enumerate(features) if i != weakest]
    return steps, max(range(len(steps)), key=lambda k: (-1.0 if steps[k].metric is None else steps[k].metric, -k))
