"""Rater agreement, bias, control charts and score evaluation on small hand-checked inputs."""

import numpy as np
import pandas as pd
import pytest

from quillspark.operators import evaluation as E
from quillspark.operators import quality as Q


def test_rater_agreement_and_bias_match_numpy(spark):
    rng = np.random.default_rng(12)
    human = rng.integers(1, 6, 240)
    judge = np.clip(human + rng.integers(-1, 3, 240), 1, 5)
    category = np.array(["tone", "facts", "length"])[rng.integers(0, 3, 240)]
    df = spark.createDataFrame(pd.DataFrame({"h": human, "j": judge, "category": category}))
    res = Q.rater_agreement(df, "h", "j")
    assert res["pairs"] == 240
    assert res["exact_agreement"] == pytest.approx((human == judge).mean())
    assert res["within_one"] == pytest.approx((abs(human - judge) <= 1).mean())
    apart_by_chance = np.mean((human[:, None] - judge[None, :]) ** 2)
    assert res["quadratic_kappa"] == pytest.approx(1 - np.mean((human - judge) ** 2) / apart_by_chance)
    bias = {r["category"]: r for r in Q.rater_bias(df, "h", "j", "category").collect()}
    for name in ("all", "tone", "facts", "length"):
        gap = (judge - human)[(category == name) | (name == "all")]
        assert bias[name]["mean_bias"] == pytest.approx(gap.mean())
        if name == "all":
            assert bias[name]["t_stat"] == pytest.approx(gap.mean() / (gap.std(ddof=1) / np.sqrt(len(gap))))


def test_p_chart_flags_a_lasting_drop_but_not_single_days(spark):
    sizes = [210 + 7 * (d % 5) for d in range(26)]
    rates = [0.9] * 12 + [0.7] + [0.9] * 4 + [0.75] * 9
    daily = spark.createDataFrame([(d, n, round(n * r)) for d, (n, r) in enumerate(zip(sizes, rates))], "day long, n long, successes long")
    chart = Q.p_chart(daily, "day", "successes", "n", daily["day"] < 12)
    flagged = [r["day"] for r in chart.orderBy("day").collect() if r["flagged"]]
    centre = sum(round(n * 0.9) for n in sizes[:12]) / sum(sizes[:12])
    assert chart.first()["center"] == pytest.approx(centre)
    assert flagged == [12, *range(17, 26)]
    onset = Q.first_sustained_run(chart, "day", "flagged", 4).first()
    assert (onset["onset_day"], onset["run_length"]) == (17, 9)


def test_no_sustained_run_gives_null(spark):
    flags = spark.createDataFrame([(1, True), (2, True), (3, False), (4, True)], "day long, flagged boolean")
    onset = Q.first_sustained_run(flags, "day", "flagged", 3).collect()
    assert len(onset) == 1 and onset[0]["onset_day"] is None and onset[0]["run_length"] == 0


def _brute_auc(y, s):
    pos = [si for yi, si in zip(y, s) if yi == 1]
    neg = [si for yi, si in zip(y, s) if yi == 0]
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


def test_auc_and_average_precision_match_brute_force(spark):
    rng = np.random.default_rng(3)
    y = rng.integers(0, 2, 300)
    s = np.round(rng.random(300) * 0.5 + 0.3 * y, 2)
    df = spark.createDataFrame(pd.DataFrame({"y": y.astype("int64"), "s": s}))
    auc = E.roc_auc(df, "y", "s").first()["auc"]
    assert auc == pytest.approx(_brute_auc(y, s))
    order = np.argsort(-s, kind="stable")
    ap_expected = 0.0
    for cut in np.unique(s)[::-1]:
        pred = s >= cut
        tp = (pred & (y == 1)).sum()
        prev = (s > cut) & (y == 1)
        ap_expected += (tp - prev.sum()) / y.sum() * tp / pred.sum()
    ap = E.average_precision(df, "y", "s").first()["average_precision"]
    assert ap == pytest.approx(ap_expected)
    assert len(order) == 300


def test_review_costs_match_a_loop_over_thresholds(spark):
    rng = np.random.default_rng(9)
    y = (rng.random(150) < 0.2).astype("int64")
    s = np.round(np.clip(rng.normal(0.35 + 0.3 * y, 0.2), 0, 1), 3)
    got = E.threshold_costs(spark.createDataFrame(pd.DataFrame({"s": s, "y": y})), "y", "s", 3.5, 41.0).collect()
    cost = {k / 100: 3.5 * (s >= k / 100).sum() + 41.0 * y[s < k / 100].sum() for k in range(1, 100)}
    assert {round(r["threshold"], 2): r["cost"] for r in got} == pytest.approx(cost)
    best = min(cost, key=lambda t: (cost[t], t))
    assert [round(r["threshold"], 2) for r in got if r["is_best"]] == [best]
