"""Global row order over many buckets, with a leading value held by a third of all rows."""

import math

import pytest
from pyspark.sql import functions as F

from quillspark.operators import ranking
from quillspark.operators.binning import exact_quantiles, grouped_exact_quantiles


def _rows():
    rows = []
    for i in range(1500):
        if i % 3 == 0:
            lead = 5.0  # the hot value: a third of all rows
        elif i % 97 == 0:
            lead = None
        else:
            lead = float((i * 37) % 101)
        key = None if i == 7 else f"k{(i * 7919) % 1500:05d}"
        rows.append((i, lead, key, float(i % 5)))
    return rows


def _python_order(rows, lead_asc):
    def cmp(a, b):
        c = ranking._cmp_value(a[1], b[1], lead_asc)
        return c or ranking._cmp_value(a[2], b[2], True) or ranking._cmp_value(a[0], b[0], True)

    from functools import cmp_to_key
    return sorted(rows, key=cmp_to_key(cmp))


@pytest.mark.parametrize("lead_asc", [True, False])
def test_hot_leading_value_is_split_and_order_is_exact(spark, monkeypatch, lead_asc):
    monkeypatch.setattr(ranking, "ROWS_PER_BUCKET", 60)
    rows = _rows()
    df = spark.createDataFrame(rows, "id long, v double, k string, w double")
    order = [("v", lead_asc), ("k", True), ("id", True)]
    buckets = df.withColumn("_b", ranking.order_buckets(df, order, len(rows)))
    sizes = [r["n"] for r in buckets.groupBy("_b").agg(F.count(F.lit(1)).alias("n")).collect()]
    assert len(sizes) > 10
    assert max(sizes) < 500 / 4, "the hot value must be spread over several buckets"

    got = ranking.with_global_order(df, order, sums=["w"], n_rows=len(rows)).orderBy("_rank").collect()
    expected = _python_order(rows, lead_asc)
    assert [r["id"] for r in got] == [e[0] for e in expected]
    assert [r["_rank"] for r in got] == list(range(1, len(rows) + 1))
    running = 0.0
    for r, e in zip(got, expected):
        running += e[3]
        assert r["cum_w"] == pytest.approx(running)


def test_ranks_restart_per_group_with_hot_value(spark, monkeypatch):
    monkeypatch.setattr(ranking, "ROWS_PER_BUCKET", 60)
    rows = [(i, i % 2, 1.0 if i % 3 else float(i % 11), f"k{i:05d}") for i in range(1200)]
    df = spark.createDataFrame(rows, "id long, g int, v double, k string")
    got = ranking.with_global_order(df, [("v", True), ("k", True)], partition_by=["g"]).collect()
    for g in (0, 1):
        mine = sorted((r for r in got if r["g"] == g), key=lambda r: r["_rank"])
        expected = sorted((r for r in rows if r[1] == g), key=lambda r: (r[2], r[3]))
        assert [r["id"] for r in mine] == [e[0] for e in expected]


def test_exact_quantiles_with_heavy_ties(spark, monkeypatch):
    import numpy as np

    monkeypatch.setattr(ranking, "ROWS_PER_BUCKET", 40)
    values = [0.0] * 700 + [float(x) for x in range(1, 1301)] + [None, float("nan")]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    probs = [0.0, 0.1, 0.25, 0.333, 0.5, 0.9, 1.0]
    got = exact_quantiles(df, "x", probs)
    clean = np.array([v for v in values if v is not None and not math.isnan(v)])
    assert got == pytest.approx([float(np.quantile(clean, p)) for p in probs])

    grouped = spark.createDataFrame([(i % 2, v) for i, v in enumerate(values)], "g int, x double")
    out = {r["g"]: r for r in grouped_exact_quantiles(grouped, "x", ["g"], {"med": 0.5, "p90": 0.9}).collect()}
    for g in (0, 1):
        part = np.array([v for i, v in enumerate(values) if i % 2 == g and v is not None and not math.isnan(v)])
        assert out[g]["med"] == pytest.approx(float(np.quantile(part, 0.5)))
        assert out[g]["p90"] == pytest.approx(float(np.quantile(part, 0.9)))


@pytest.mark.parametrize("ascending", [True, False])
def test_two_level_count_before_matches_linear_count(spark, ascending):
    values = sorted({float((i * 53) % 997) for i in range(300)}, reverse=not ascending)
    probes = [float(x) / 2 for x in range(-4, 2004)]
    df = spark.createDataFrame([(p,) for p in probes], "v double")
    got = df.select("v", ranking.count_before(values, F.col("v"), ascending).alias("n")).collect()
    for r in got:
        expected = sum(1 for x in values if (x < r["v"] if ascending else x > r["v"]))
        assert r["n"] == expected


def test_signed_zeros_are_one_hot_value(spark, monkeypatch):
    monkeypatch.setattr(ranking, "ROWS_PER_BUCKET", 40)
    rows = [(i, -0.0 if i % 4 == 0 else 0.0 if i % 4 == 1 else float(i % 37)) for i in range(800)]
    df = spark.createDataFrame(rows, "id long, v double")
    got = ranking.with_global_order(df, [("v", True), ("id", True)], n_rows=len(rows)).orderBy("_rank").collect()
    expected = sorted(rows, key=lambda r: (r[1] + 0.0, r[0]))
    assert [r["id"] for r in got] == [e[0] for e in expected]
