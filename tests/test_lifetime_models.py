"""Holdout validation buckets and regression metrics against brute-force numpy."""

import numpy as np
import pytest

from quillspark.operators import models as M
from quillspark.operators.lifetime import holdout_validation


def test_holdout_validation_buckets_and_overall(spark):
    freq = [0, 0, 1, 2, 3, 4, 5, 7, 8, 30]
    actual = [0, 1, 1, 2, 0, 3, 6, 4, 9, 12]
    predicted = [0.2, 0.4, 0.9, 1.5, 2.5, 3.5, 4.0, 6.5, 7.0, 20.0]
    df = spark.createDataFrame(list(zip(freq, actual, [float(p) for p in predicted])),
                               "frequency long, holdout_purchase_days long, predicted_purchase_days double")
    got = {r["frequency_bucket"]: r for r in holdout_validation(df).collect()}
    assert set(got) == {"0", "1", "2", "3-4", "5-7", "8+", "all"}
    members = {"0": [0, 1], "1": [2], "2": [3], "3-4": [4, 5], "5-7": [6, 7], "8+": [8, 9], "all": list(range(10))}
    for name, idx in members.items():
        a = np.array([actual[i] for i in idx], float)
        p = np.array([predicted[i] for i in idx])
        assert got[name]["customers"] == len(idx)
        assert got[name]["actual_mean"] == pytest.approx(a.mean())
        assert got[name]["predicted_mean"] == pytest.approx(p.mean())
        assert got[name]["mean_abs_error"] == pytest.approx(np.abs(a - p).mean())


def test_regression_metrics_match_numpy(spark):
    rng = np.random.default_rng(3)
    y = rng.normal(10, 3, 200)
    p = y + rng.normal(0, 1, 200)
    df = spark.createDataFrame([(float(a), float(b)) for a, b in zip(y, p)], "y double, p double")
    got = M.regression_metrics(df, "y", "p")
    assert got["r2"] == pytest.approx(1 - ((y - p) ** 2).sum() / ((y - y.mean()) ** 2).sum())
    assert got["mae"] == pytest.approx(np.abs(y - p).mean())
    constant = spark.createDataFrame([(1.0, 2.0), (1.0, 0.0)], "y double, p double")
    assert M.regression_metrics(constant, "y", "p")["r2"] is None


def test_regressor_learns_a_step_and_ignores_unseen_category(spark):
    rows = [(float(x), "a" if x % 2 else "b", 10.0 if x > 50 else 0.0) for x in range(100)]
    df = spark.createDataFrame(rows, "x double, c string, y double")
    model = M.regressor_pipeline(["x"], "y", ["c"], depth=2, rate=0.5, rounds=20).fit(df)
    unseen = spark.createDataFrame([(10.0, "zzz", 0.0), (90.0, None, 10.0)], df.schema)
    preds = [r["prediction"] for r in model.transform(unseen).orderBy("x").collect()]
    assert preds[0] == pytest.approx(0.0, abs=0.5) and preds[1] == pytest.approx(10.0, abs=0.5)


def test_segment_profile_shares(spark):
    from quillspark.operators.analytics import segment_profile

    rows = [(1, "a", 1.0, 10.0), (2, "a", 3.0, 30.0), (3, "b", 5.0, None), (4, "b", 7.0, 60.0)]
    df = spark.createDataFrame(rows, "id long, seg string, f double, rev double")
    got = {r["seg"]: r for r in segment_profile(df, ["seg"], ["f"], "rev").collect()}
    assert got["a"]["customers"] == 2 and got["a"]["share_of_customers"] == pytest.approx(0.5)
    assert got["a"]["mean_f"] == pytest.approx(2.0) and got["b"]["mean_f"] == pytest.approx(6.0)
    assert got["a"]["share_of_revenue"] == pytest.approx(0.4) and got["b"]["share_of_revenue"] == pytest.approx(0.6)


def test_linear_contributions_sum_to_margin(spark):
    from pyspark.ml.functions import vector_to_array
    from pyspark.sql import functions as F

    rng = np.random.default_rng(5)
    x1, x2 = rng.normal(0, 1, 300), rng.normal(5, 2, 300)
    y = (x1 + 0.5 * x2 + rng.normal(0, 1, 300) > 2.5).astype(int)
    rows = [(i, float(a), None if i % 17 == 0 else float(b), int(c)) for i, (a, b, c) in enumerate(zip(x1, x2, y))]
    df = spark.createDataFrame(rows, "id long, x1 double, x2 double, y long")
    model = M.classifier_pipeline(["x1", "x2"], "y", "logistic").fit(df.fillna({"x2": 5.0}))
    terms = M.linear_contributions(model, ["x1", "x2"])
    lr = model.stages[-1]
    filled = df.fillna({"x2": float(model.stages[1].mean.toArray()[1])})
    scored = model.transform(filled).select(
        "id", (F.lit(lr.intercept) + sum(t for _, t in terms)).alias("mine"),
        vector_to_array("_rawpred")[1].alias("margin"))
    for r in scored.collect():
        assert r["mine"] == pytest.approx(r["margin"], abs=1e-6)
    imp = M.attribution_importance(df, terms).collect()
    assert [r["rank"] for r in imp] == [1, 2]
    means = df.select(*[F.avg(F.abs(t)).alias(n) for n, t in terms]).first()
    assert {r["feature"]: r["mean_abs_contribution"] for r in imp} == pytest.approx(means.asDict())


def test_time_series_cv_folds_expand_and_score_later_rows(spark):
    import datetime as dt

    from pyspark.sql import functions as F

    rng = np.random.default_rng(11)
    rows = []
    for i in range(400):
        day = dt.date(2023, 1, 1) + dt.timedelta(days=int(i * 365 / 400))
        x = float(rng.normal())
        rows.append((i, day, x, int(x + rng.normal() > 0.3)))
    df = spark.createDataFrame(rows, "id long, d date, x double, y long")
    cuts = [dt.date(2023, 5, 1), dt.date(2023, 9, 1), dt.date(2024, 1, 1)]
    seen = []

    def fit(train, params):
        seen.append(train.agg(F.max("d")).first()[0])
        return M.classifier_pipeline(["x"], "y", "logistic", **params).fit(train)

    cands = M.random_candidates({"reg": ("log", 1e-3, 1e-1)}, 2, 3)
    assert len(cands) == 2 and all(1e-3 <= c["reg"] <= 1e-1 for c in cands)
    out = M.time_series_cv_search(df, F.col("d"), cuts, cands, fit, "y").collect()
    assert len(out) == 4 and sum(r["is_best"] for r in out) == 2
    # fits may run concurrently, so compare the training windows as a multiset: each fold's training rows are
    # exactly the rows before its cut, once per candidate
    expected_max = [max(d for _, d, _, _ in rows if d < cuts[f]) for f in range(2)]
    assert sorted(seen) == sorted(expected_max * len(cands))
    for r in out:
        lo, hi = cuts[r["fold"]], cuts[r["fold"] + 1]
        part = [(x, y) for _, d, x, y in rows if lo <= d < hi]
        pos = [x for x, y in part if y == 1]
        neg = [x for x, y in part if y == 0]
        # the fitted slope is positive, so ranking by x is ranking by the model's score
        auc = sum((p > q) + 0.5 * (p == q) for p in pos for q in neg) / (len(pos) * len(neg))
        assert r["auc"] == pytest.approx(auc)


def test_cleared_thresholds_match_a_linear_count(spark):
    from pyspark.sql import functions as F

    grid = [k / 100 for k in range(1, 100)]
    scores = [None, float("nan"), -0.5, 0.0, 1.0, 1.5] + grid + [g + 1e-12 for g in grid] + [g - 1e-12 for g in grid]
    df = spark.createDataFrame([(s,) for s in scores], "s double")
    arr = F.array(*[F.lit(t) for t in grid])
    got = df.select(M.cleared_thresholds(F.col("s"), grid).alias("new"),
                    F.size(F.filter(arr, lambda t: t <= F.col("s"))).alias("old")).collect()
    assert all(r["new"] == r["old"] for r in got)
