"""Broken-off commits, late batches, missing columns and NULL groups lose nothing."""

import os

import pytest
from pyspark.sql import functions as F

from quillspark.operators import monitoring, records, survival
from quillspark.operators.evaluation import roc_auc
from quillspark.operators.ranking import with_global_order
from quillspark.plans import  segments


def test_null_groups_are_ranked_and_scored(spark):
    df = spark.createDataFrame([(g, k, k % 2) for g in ("a", None) for k in range(6)], "g string, v long, y long")
    ranked = with_global_order(df, [("v", True)], partition_by=["g"])
    assert sorted(r["_rank"] for r in ranked.where("g is null").collect()) == [1, 2, 3, 4, 5, 6]
    assert {r["g"]: r["auc"] for r in roc_auc(df, "y", "v", ["g"]).collect()} == pytest.approx({"a": 6 / 9, None: 6 / 9})


def test_median_survival_at_exactly_one_half(spark):
    df = spark.createDataFrame([("x", float(t), 1) for t in range(1, 13)], "g string, t double, e long")
    assert survival.kaplan_meier(df, "t", "e", ["g"]).first()["median_days"] == 6


def test_any_heading_with_a_plan_counts(spark):
    # made-up record bodies
    bodies = {"second": "## Rollback plan\n<!-- later -->\n## Why\nx\n## ROLLBACK PLAN \nturn it off", "none": "## Rollback plan\n\n## Why\nx"}
    df = spark.createDataFrame([(k, "draft", "high", ["a"], b) for k, b in bodies.items()],
                               "record_id string, status string, impact_level string, reviewers array<string>, body string")
    assert [r["record_id"] for r in records.review_violations(df, {"high": 1}).collect()] == ["none"]


def test_a_day_without_any_value_is_checked_and_flagged(spark):
    df = spark.createDataFrame([(d, float(k % 9) if d < 5 else None) for d in range(6) for k in range(40)], "day long, v double")
    got = {r["day"]: r["red_checks"] for r in monitoring.numeric_stability(df, "day", ["v"], F.col("day") < 3).collect()}
    assert got[5] >= 1 and got[4] == 0


def test_the_weakest_segment_has_the_last_name(spark):
    for k in (2, 4, 6):
        df = spark.createDataFrame([(s, 10.0 * s, 9.0 - s, 100.0 - s) for s in range(k)],
                                   "segment int, recency_days double, frequency double, monetary double")
        named = {r["segment"]: r["segment_name"] for r in segments.name_segments(df, "segment").collect()}
        assert (named[0], named[k - 1]) == (segments.SEGMENT_NAMES[0], segments.SEGMENT_NAMES[-1]) and len(set(named.values())) == k
