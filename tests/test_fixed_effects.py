"""Two-way fixed effects on an unbalanced weighted panel against a brute-force dummy-variable regression."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from quillspark.operators import causal as CI


def test_fe_regression_equals_dummy_variable_wls(spark):
    rng = np.random.default_rng(8)
    rows = []
    for u in range(12):
        for t in range(15):
            if rng.random() < 0.15:
                continue  # unbalanced: some unit-periods are missing
            x1 = rng.normal() + 0.1 * u
            x2 = float(u % 3 == 0 and t > 7)
            y = 0.5 * x1 - 0.3 * x2 + 0.2 * u - 0.05 * t + rng.normal(0, 0.3)
            rows.append((u, t, x1, x2, y, float(rng.integers(1, 5))))
    pdf = pd.DataFrame(rows, columns=["u", "t", "x1", "x2", "y", "w"])
    fit = CI.fe_regression(spark.createDataFrame(pdf), "u", "t", "y", ["x1", "x2"], "w", "u")

    units, times = sorted(pdf.u.unique()), sorted(pdf.t.unique())
    dummies = [(pdf.u == u).astype(float) for u in units] + [(pdf.t == t).astype(float) for t in times[1:]]
    x = np.column_stack([pdf.x1, pdf.x2, *dummies])
    w = pdf.w.to_numpy()
    a = x.T @ (x * w[:, None])
    beta = np.linalg.solve(a, x.T @ (w * pdf.y.to_numpy()))
    e = pdf.y.to_numpy() - x @ beta
    scores = np.array([(x[pdf.u == g] * (w * e)[pdf.u == g][:, None]).sum(axis=0) for g in units])
    inv = np.linalg.inv(a)
    n, k, g = len(pdf), len(units) + len(times) - 1 + 2, len(units)
    cov = (g / (g - 1)) * ((n - 1) / (n - k)) * inv @ (scores.T @ scores) @ inv
    assert fit["beta"] == pytest.approx(beta[:2], abs=1e-8)
    assert fit["se"] == pytest.approx(np.sqrt(np.diag(cov))[:2], rel=1e-6)
    assert (fit["rows"], fit["clusters"], fit["k"]) == (n, g, k)


def test_repeated_and_incomplete_rows_equal_dummy_variable_residuals(spark):
    rng = np.random.default_rng(3)
    pdf = pd.DataFrame([(u, t, float(rng.normal() + u - 0.3 * t), float(rng.integers(1, 4)))
                        for u in range(6) for t in range(5) for _ in range(1 + (u * t) % 3)], columns=["u", "t", "y", "w"])
    rows = [tuple(r) for r in pdf.astype(object).to_numpy()] + [(0, 1, None, 1.0), (1, 99, 4.0, None), (None, 2, 4.0, 1.0)]
    df = spark.createDataFrame(rows, "u long, t long, y double, w double")
    got = CI.demean_two_way(df, ["u"], ["t"], ["y"], "w").toPandas()

    d = np.column_stack([pd.get_dummies(pdf.u).to_numpy(float), pd.get_dummies(pdf.t).to_numpy(float)[:, 1:]])
    root = np.sqrt(pdf.w.to_numpy())
    fit = np.linalg.lstsq(d * root[:, None], pdf.y.to_numpy() * root, rcond=None)[0]
    assert sorted(got.y) == pytest.approx(sorted(pdf.y.to_numpy() - d @ fit), abs=1e-9)


def test_unit_effects_stay_on_executors(spark, monkeypatch):
    """Tables sent from Python have one row per period, however many units there are."""
    panel = spark.range(3000).selectExpr("id % 500 AS u", "id div 500 AS t", "sin(id) AS y").persist()
    sizes = []
    create = type(spark).createDataFrame
    monkeypatch.setattr(type(spark), "createDataFrame", lambda self, data, *a, **k: sizes.append(len(data)) or create(self, data, *a, **k))
    assert CI.demean_two_way(panel, ["u"], ["t"], ["y"], None).count() == 3000
    assert set(sizes) == {6}


def test_rows_exploded_from_a_small_table_are_not_broadcast(spark):
    panel = spark.range(60).selectExpr("id div 6 AS u", "id % 6 AS t", "cast(hash(id) % 100 AS double) AS y")
    copies = panel.groupBy("u", "t").agg(F.first("y").alias("y")).select("*", F.explode(F.sequence(F.lit(1), F.lit(5))).alias("copy"))
    residuals = CI.demean_two_way(copies, ["copy", "u"], ["copy", "t"], ["y"], None)
    plan = residuals._jdf.queryExecution().explainString(spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("simple"))
    residuals.unpersist()
    assert "SortMergeJoin" in plan  # rows meet their unit's effects by a shuffle; only the few effects of periods are broadcast
