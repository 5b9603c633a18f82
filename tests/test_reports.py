"""Feature, threshold, cohort value, audience and triage reports keep their laws."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from quillspark.plans import  lifetime, segments
from quillspark.sources.tables import read_table


def test_cohort_values_grow_and_end_at_the_customers_values(spark, mid_root):
    rows = lifetime.cohort_ltv_curve(spark, mid_root).collect()
    value = {(r.cohort_month, r.months_ahead): r.predicted_value_usd for r in rows}
    assert {m for _, m in value} == set(range(1, 13)) and min(value.values()) >= 0
    assert all(value[c, m] <= value[c, m + 1] + 1e-9 for c, m in value if m < 12)
    shoppers = read_table(spark, mid_root, "shoppers").select("customer_id")
    whole = lifetime.customer_lifetime_value(spark, mid_root).join(shoppers, "customer_id").agg(F.sum("clv_12m"), F.min("clv_12m")).first()
    assert sum(v for (_, m), v in value.items() if m == 12) == pytest.approx(whole[0]) and whole[1] >= 0


def test_segment_mix_lists_every_segment_for_every_policy(spark):
    rows = [(1, "a", 5.0), (2, "a", 9.0), (3, "b", 9.0), (4, "c", 0.0)]
    df = spark.createDataFrame(rows, "customer_id long, kind string, spend double")
    got = {(r.policy, r.segment): (r.audience, r.customers, r.share) for r in segments.segment_mix(df, "kind", {"top": "spend"}, 1).collect()}
    assert got == {("population", "a"): (4, 2, 0.5), ("population", "b"): (4, 1, 0.25), ("population", "c"): (4, 1, 0.25),
                   ("top", "a"): (1, 1, 1.0), ("top", "b"): (1, 0, 0.0), ("top", "c"): (1, 0, 0.0)}
