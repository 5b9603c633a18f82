"""Survival, causal and distribution helpers against brute-force numpy versions and planted effects."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from quillspark.functions import stats
from quillspark.operators import causal as CI
from quillspark.operators import survival as S


def test_tail_probabilities_against_tables():
    assert stats.normal_sf_two_sided(1.959963984540054) == pytest.approx(0.05, abs=1e-12)
    assert stats.t_sf_two_sided(2.228138851964939, 10) == pytest.approx(0.05, abs=1e-10)
    assert stats.chi2_upper(3.841458820694124, 1) == pytest.approx(0.05, abs=1e-10)
    assert stats.chi2_upper(11.070497693516351, 5) == pytest.approx(0.05, abs=1e-10)
    assert stats.normal_ppf(0.975) == pytest.approx(1.959963984540054, abs=1e-12)


@pytest.mark.parametrize("blocks,n_t,n_r", [(4, 40, 15), (100, 600, 500)])
def test_concordance_matches_pairwise_count(spark, blocks, n_t, n_r):
    rng = np.random.default_rng(1)
    t = rng.integers(1, n_t, 400).astype(float)
    e = rng.integers(0, 2, 400)
    r = rng.integers(0, n_r, 400).astype(float)
    df = spark.createDataFrame(pd.DataFrame({"t": t, "e": e, "r": r}))
    comp = conc = tied = 0
    for i in range(400):
        if e[i] != 1:
            continue
        later = t > t[i]
        comp += later.sum()
        conc += (later & (r < r[i])).sum()
        tied += (later & (r == r[i])).sum()
    got = S.concordance_index(df, "t", "e", "r", blocks=blocks)
    assert got["comparable_pairs"] == comp
    assert got["c_index"] == pytest.approx((conc + 0.5 * tied) / comp)


def test_kaplan_meier_matches_product_limit(spark):
    t = [1, 2, 2, 3, 4, 4, 5, 6]
    e = [1, 1, 0, 1, 1, 1, 0, 1]
    df = spark.createDataFrame([("g", float(a), b) for a, b in zip(t, e)], "g string, t double, e long")
    got = {r["t"]: r["survival"] for r in S.kaplan_meier(df, "t", "e", ["g"]).collect()}
    s = 1.0
    for u in sorted(set(ti for ti, ei in zip(t, e) if ei)):
        n = sum(1 for ti in t if ti >= u)
        d = sum(1 for ti, ei in zip(t, e) if ti == u and ei)
        s *= 1 - d / n
        assert got[float(u)] == pytest.approx(s)


def test_cox_finds_planted_risky_group(spark):
    rng = np.random.default_rng(4)
    x = rng.integers(0, 2, 600)
    t = rng.exponential(1 / np.exp(0.8 * x))
    c = rng.exponential(2.0, 600)
    df = spark.createDataFrame(pd.DataFrame({"t": np.minimum(t, c), "e": (t <= c).astype(int), "x": x.astype(float)}))
    (row,) = S.cox_regression(df, "t", "e", ["x"])
    assert row["hazard_ratio"] > 1.5 and row["p_value"] < 0.01


def _efron_score_and_information(t, e, x, beta):
    """Gradient and negative Hessian of the tied partial likelihood, one event step after another."""
    score, info = np.zeros(x.shape[1]), np.zeros((x.shape[1],) * 2)
    w = np.exp(x @ beta)
    for u in np.unique(t[e == 1]):
        risk, dead = t >= u, (t == u) & (e == 1)
        score += x[dead].sum(axis=0)
        for step in range(dead.sum()):
            share = risk * w - dead * w * step / dead.sum()
            mean = share @ x / share.sum()
            score -= mean
            info += (x * share[:, None]).T @ x / share.sum() - np.outer(mean, mean)
    return score, info


@pytest.mark.parametrize("ties_at_once", [1, 7, 4096])
def test_cox_with_many_tied_events(spark, monkeypatch, ties_at_once):
    monkeypatch.setattr(S, "TIES_AT_ONCE", ties_at_once)
    rng = np.random.default_rng(9)
    x = np.column_stack([rng.integers(0, 2, 300), rng.normal(size=300)]).astype(float)
    t = np.where(rng.random(300) < 0.4, 2.0, np.ceil(rng.exponential(4 / np.exp(0.5 * x[:, 0]))))
    e = (rng.random(300) < 0.8).astype(int)
    df = spark.createDataFrame(pd.DataFrame({"t": t, "e": e, "a": x[:, 0], "b": x[:, 1]}))
    rows = S.cox_regression(df, "t", "e", ["a", "b"])
    score, info = _efron_score_and_information(t, e, x, np.array([r["coef"] for r in rows]))
    assert score == pytest.approx([0, 0], abs=1e-6)
    width = [math.log(r["ci_high"] / r["ci_low"]) / (2 * 1.96) for r in rows]
    assert width == pytest.approx(np.sqrt(np.diag(np.linalg.inv(info))), rel=1e-6)


def _panel(effect=0.05, pretrend=0.0, seed=3):
    rng = np.random.default_rng(seed)
    rows = []
    for unit in range(8):
        treated = unit < 4
        for day in range(40):
            y = 0.8 + 0.01 * unit + 0.001 * day + (effect if treated and day >= 20 else 0.0) \
                + (pretrend * day if treated else 0.0) + rng.normal(0, 0.004)
            rows.append((unit, day, "treated" if treated else "control", day >= 20, 100, y))
    return pd.DataFrame(rows, columns=["region_id", "day", "rollout_group", "post_rollout", "n_customers", "y"])


def test_fixed_effects_recover_planted_effect(spark):
    pdf = _panel()
    df = spark.createDataFrame(pdf).withColumn(
        "treat", ((F.col("rollout_group") == "treated") & F.col("post_rollout")).cast("double"))
    fit = CI.fe_regression(df, "region_id", "day", "y", ["treat"], "n_customers", "region_id")
    b, se = fit["beta"][0], fit["se"][0]
    assert abs(b - 0.05) < 0.01 and b - 1.96 * se <= 0.05 <= b + 1.96 * se
    dummies = pd.get_dummies(pdf[["region_id", "day"]].astype(str), drop_first=True, dtype=float)
    X = np.column_stack([((pdf.rollout_group == "treated") & pdf.post_rollout).astype(float), np.ones(len(pdf)), dummies])
    beta = np.linalg.lstsq(X, pdf.y.to_numpy(), rcond=None)[0]
    assert b == pytest.approx(beta[0], abs=1e-10)


def test_pretrend_detected(spark):
    pdf = _panel(effect=0.0, pretrend=0.004)
    pre = spark.createDataFrame(pdf[~pdf.post_rollout])
    res = CI.pretrend_test(pre, "day", F.col("rollout_group") == "treated", "y", "n_customers")
    assert res["p_value"] < 0.05 and res["slope_diff"] == pytest.approx(0.004, abs=0.002)
    assert not math.isnan(res["se"])


@pytest.mark.parametrize("blocks", [3, 8, 40])
def test_concordance_with_hot_time_and_hot_risk_values(spark, blocks):
    rng = np.random.default_rng(12)
    n = 600
    t = np.round(rng.uniform(1, 100, n), 3)
    r = np.round(rng.normal(0, 1, n), 3)
    t[:200] = 50.0  # a third of the rows share one time
    r[200:400] = 0.25  # another third share one risk value
    r[:20] = 0.25
    e = rng.integers(0, 2, n)
    df = spark.createDataFrame(pd.DataFrame({"t": t, "e": e, "r": r}))
    comp = conc = tied = 0
    for i in range(n):
        if e[i] != 1:
            continue
        later = t > t[i]
        comp += later.sum()
        conc += (later & (r < r[i])).sum()
        tied += (later & (r == r[i])).sum()
    got = S.concordance_index(df, "t", "e", "r", blocks=blocks)
    assert got["comparable_pairs"] == comp
    assert got["c_index"] == pytest.approx((conc + 0.5 * tied) / comp)


def test_hot_value_gets_a_block_of_its_own(spark):
    values = [7.0] * 300 + [float(x) for x in range(100)]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    idx, n_blocks = S._value_blocks(df, "x", 8)
    got = df.withColumn("b", idx).groupBy("b").agg(F.min("x").alias("lo"), F.max("x").alias("hi"),
                                                   F.count(F.lit(1)).alias("n")).collect()
    hot = [r for r in got if r["lo"] == r["hi"] == 7.0]
    assert len(hot) == 1 and hot[0]["b"] % 2 == 1 and hot[0]["n"] == 301
    assert all(r["b"] < n_blocks for r in got)
    order = sorted(got, key=lambda r: r["b"])
    assert all(a["hi"] <= b["lo"] for a, b in zip(order, order[1:]))
