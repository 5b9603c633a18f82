"""Panel causal estimators: difference in differences with two-way fixed effects, event studies,
pre-trend tests, wild cluster bootstrap, trend sensitivity and refutation checks.

Fixed effects are absorbed by alternating weighted demeaning (unit means, then
time means, repeated until the time means settle), each pass one job that keeps
unit effects on the executors. The regression itself then needs only p × p cross
products (numpy partial sums per task, added by Spark), and clustered errors
need one aggregate per cluster; the driver holds p × p matrices.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quillspark.functions.columns import unit_hash
from quillspark.functions.stats import normal_sf_two_sided, t_sf_two_sided

Z95 = 1.96


def demean_two_way(df: DataFrame, unit: Sequence[str], time: Sequence[str], cols: Sequence[str], weight: str | None,
                   max_iter: int = 1000, tol: float = 1e-12) -> DataFrame:
    """Residuals of ``cols`` after weighted unit and time fixed effects.

    Backfitting: unit effects are the weighted unit means of x − time effect,
    time effects the weighted time means of x − unit effect, repeated until the
    time effects no longer move. The driver holds only the time effects, one row
    per period. Unit effects are computed inside each pass, over weighted sums
    per unit and period that stay cached by unit, so a pass is one job and a unit
    has at most one row per period however many observations it has. A balanced
    unweighted panel converges in two passes. Rows with a missing value, weight or
    key are left out. The result is cached; release it with ``unpersist``.
    """
    spark = df.sparkSession
    unit, time, cols = list(unit), list(time), list(cols)
    w = F.col(weight) if weight else F.lit(1.0)
    keys = list(dict.fromkeys([*unit, *time]))
    data = df.select(*keys, w.cast("double").alias("_w"), *[F.col(c).cast("double").alias(c) for c in cols])
    for c in data.columns:
        data = data.filter(F.col(c).isNotNull())
    cells = (data.groupBy(*keys).agg(F.sum("_w").alias("_w"), *[F.sum(F.col("_w") * F.col(c)).alias(c) for c in cols])
             .repartition(*unit).sortWithinPartitions(*unit).persist())
    period = T.StructType([cells.schema[c] for c in time] + [T.StructField(f"_b_{c}", T.DoubleType()) for c in cols])
    per_unit = Window.partitionBy(*unit)

    def unit_effects(periods: DataFrame | None) -> DataFrame:
        found = cells if periods is None else cells.join(F.broadcast(periods), time)
        rest = [F.col(c) - (F.lit(0.0) if periods is None else F.col("_w") * F.col(f"_b_{c}")) for c in cols]
        return found.select(*cells.columns, *[(F.sum(r).over(per_unit) / F.sum("_w").over(per_unit)).alias(f"_a_{c}")
                                              for c, r in zip(cols, rest)])

    periods, last = None, None
    for _ in range(max_iter):
        means = [(F.sum(F.col(c) - F.col("_w") * F.col(f"_a_{c}")) / F.sum("_w")).alias(f"_b_{c}") for c in cols]
        found = unit_effects(periods).groupBy(*time).agg(*means).toPandas().sort_values(time)
        periods = spark.createDataFrame(found, period)
        now = found.iloc[:, len(time):].to_numpy(dtype=float)
        if last is not None and np.abs(now - last).max(initial=0.0) < tol:
            break
        last = now
    effects = unit_effects(periods).groupBy(*unit).agg(*[F.first(f"_a_{c}").alias(f"_a_{c}") for c in cols])
    # observations exploded from a small table are estimated as small as that table; the hint keeps them off the driver
    residuals = data.join(effects.hint("merge"), unit).join(F.broadcast(periods), time).select(
        *keys, "_w", *[(F.col(c) - F.col(f"_a_{c}") - F.col(f"_b_{c}")).alias(c) for c in cols]).persist()
    residuals.count()
    cells.unpersist()
    return residuals


def cross_sums(df: DataFrame, left: Sequence[str], right: Sequence[str], weight: str | None = None) -> tuple[np.ndarray, int]:
    """(Σ w·lᵢ·rⱼ as a len(left) × len(right) matrix, row count) in one pass.

    Each task adds up its rows' outer products with numpy and emits the
    matrix as (i, j, value) rows, which Spark sums; a missing value or weight
    leaves its terms out, as SQL's ``sum`` would. One pass of linear work
    whatever the number of columns, instead of one aggregate expression per
    matrix entry.
    """
    import pandas as pd

    left, right = list(left), list(right)
    names = list(dict.fromkeys([*left, *right]))
    w = F.col(weight).cast("double") if weight else F.lit(1.0)
    data = df.select(w.alias("_cw"), *[F.col(c).cast("double").alias(f"_c{k}") for k, c in enumerate(names)])
    li = [f"_c{names.index(c)}" for c in left]
    ri = [f"_c{names.index(c)}" for c in right]
    nl, nr = len(left), len(right)

    def partial(batches):
        acc = np.zeros((nl, nr))
        n = 0
        for pdf in batches:
            wv = np.nan_to_num(pdf["_cw"].to_numpy(dtype=float))
            lm = np.nan_to_num(pdf[li].to_numpy(dtype=float))
            rm = np.nan_to_num(pdf[ri].to_numpy(dtype=float))
            acc += (lm * wv[:, None]).T @ rm
            n += len(pdf)
        i, j = np.indices((nl, nr))
        yield pd.DataFrame({"i": np.append(i.ravel(), -1), "j": np.append(j.ravel(), -1),
                            "v": np.append(acc.ravel(), float(n))})

    sums = data.mapInPandas(partial, "i long, j long, v double").groupBy("i", "j").agg(F.sum("v").alias("v")).collect()
    out = np.zeros((nl, nr))
    n = 0
    for r in sums:
        if r["i"] < 0:
            n = int(r["v"])
        else:
            out[r["i"], r["j"]] = r["v"]
    return out, n


def _solve(df: DataFrame, y: str, xs: Sequence[str], weight: str = "_w") -> tuple[np.ndarray, np.ndarray, int]:
    p = len(xs)
    m, n = cross_sums(df, xs, [*xs, y], weight)
    return m[:, :p], m[:, p], n


def fe_regression(df: DataFrame, unit: str, time: str, y: str, xs: Sequence[str], weight: str | None,
                  cluster: str) -> dict:
    """Weighted least squares of y on xs with unit and time effects; errors clustered by ``cluster``.

    Small-sample factor G/(G−1)·(N−1)/(N−K) with K counting every estimated
    coefficient, fixed effects included.
    """
    xs = list(xs)
    extra = [cluster] if cluster not in (unit, time) else []
    base = df.select(unit, time, *extra, *( [weight] if weight else []), y, *xs)
    dm = demean_two_way(base, [unit, *extra], [time], [y, *xs], weight)
    bread, rhs, n = _solve(dm, y, xs)
    beta = np.linalg.solve(bread, rhs)
    resid = F.col(y) - sum((F.col(x) * F.lit(float(b)) for x, b in zip(xs, beta)), F.lit(0.0))
    scores = dm.groupBy(cluster).agg(*[F.sum(F.col("_w") * F.col(x) * resid).alias(f"s{i}") for i, x in enumerate(xs)])
    p = len(xs)
    score_cols = [f"s{i}" for i in range(p)]
    meat, g = cross_sums(scores, score_cols, score_cols)
    counts = df.agg(F.countDistinct(unit).alias("u"), F.countDistinct(time).alias("t")).first()
    k = counts["u"] + counts["t"] - 1 + p
    factor = (g / (g - 1)) * ((n - 1) / (n - k)) if g > 1 and n > k else float("nan")
    inv = np.linalg.inv(bread)
    cov = factor * inv @ meat @ inv
    se = np.sqrt(np.diag(cov))
    dm.unpersist()
    return {"beta": beta, "se": se, "clusters": g, "rows": n, "k": k, "names": xs}


def rate_panel(panel: DataFrame, unit: str = "region_id", day: str = "day", successes: str = "n_on_time",
               trials: str = "n_customers") -> DataFrame:
    """One row per unit-day with y = successes/trials; missing successes or empty days dropped."""
    return (panel.dropDuplicates([unit, day])
            .filter(F.col(successes).isNotNull() & (F.col(trials) > 0))
            .withColumn("y", F.col(successes) / F.col(trials)))


def did_2x2(panel: DataFrame, group: str, post: str, treated_value: str, y: str = "y") -> DataFrame:
    """Four unweighted cell means and their difference in differences."""
    t = F.col(group) == treated_value
    p = F.col(post)
    cells = panel.agg(
        F.avg(F.when(~t & ~p, F.col(y))).alias("control_pre"), F.avg(F.when(~t & p, F.col(y))).alias("control_post"),
        F.avg(F.when(t & ~p, F.col(y))).alias("treated_pre"), F.avg(F.when(t & p, F.col(y))).alias("treated_post"))
    return cells.withColumn("did", (F.col("treated_post") - F.col("treated_pre")) - (F.col("control_post") - F.col("control_pre")))


def pretrend_test(panel: DataFrame, day: str, treated: Column, y: str, weight: str) -> dict:
    """Weighted y ~ 1 + day + treated + day·treated on pre-period rows; slope difference with a t-test."""
    d = panel.select(F.col(y).alias("y"), F.col(weight).cast("double").alias("_w"), F.lit(1.0).alias("x0"),
                     F.col(day).cast("double").alias("x1"), treated.cast("double").alias("x2")) \
        .withColumn("x3", F.col("x1") * F.col("x2"))
    xs = ["x0", "x1", "x2", "x3"]
    bread, rhs, n = _solve(d, "y", xs)
    beta = np.linalg.solve(bread, rhs)
    resid = F.col("y") - sum((F.col(x) * F.lit(float(b)) for x, b in zip(xs, beta)), F.lit(0.0))
    sse = d.agg(F.sum(F.col("_w") * resid * resid)).first()[0]
    dof = n - 4
    cov = (sse / dof) * np.linalg.inv(bread)
    se = float(math.sqrt(cov[3, 3]))
    return {"slope_diff": float(beta[3]), "se": se, "p_value": t_sf_two_sided(beta[3] / se, dof)}


def wild_cluster_bootstrap(df: DataFrame, unit: str, time: str, y: str, x: str, weight: str | None,
                           reps: int = 999, seed: int = 7) -> dict:
    """Rademacher wild cluster bootstrap of a single fixed-effects coefficient.

    The partialled-out regressor makes each replicate linear in the cluster
    scores: β*_b = β̂ + Σ_g v_gb·S_g / D, so replicates are one explode of
    the cluster table by replicate id and one grouped sum.
    """
    dm = demean_two_way(df.select(unit, time, *([weight] if weight else []), y, x), [unit], [time], [y, x], weight)
    bread, rhs, _ = _solve(dm, y, [x])
    beta = float(rhs[0] / bread[0, 0])
    scores = dm.groupBy(unit).agg(F.sum(F.col("_w") * F.col(x) * (F.col(y) - F.lit(beta) * F.col(x))).alias("s"))
    reps_df = scores.select(unit, "s", F.explode(F.sequence(F.lit(1), F.lit(reps))).alias("rep"))
    sign = F.when(unit_hash(seed, F.concat_ws(":", F.col("rep"), F.col(unit))) < 0.5, F.lit(-1.0)).otherwise(F.lit(1.0))
    draws = reps_df.groupBy("rep").agg((F.lit(beta) + F.sum(sign * F.col("s")) / F.lit(float(bread[0, 0]))).alias("b"))
    q = draws.agg(F.percentile("b", 0.025).alias("lo"), F.percentile("b", 0.975).alias("hi"),
                  F.avg((F.abs(F.col("b") - F.lit(beta)) >= abs(beta)).cast("double")).alias("p"),
                  F.stddev_samp("b").alias("sd")).first()
    dm.unpersist()
    return {"effect": beta, "ci_low": q["lo"], "ci_high": q["hi"], "p_value": q["p"], "boot_se": q["sd"],
            "reps": reps, "clusters": scores.count()}


def weekly_event_panel(panel: DataFrame, unit: str, day: str, rollout_day: int, y: str = "y") -> DataFrame:
    """Unit means per week relative to the rollout; the rollout week itself is dropped."""
    week = F.floor((F.col(day) - F.lit(rollout_day)) / 7).cast("long")
    return (panel.withColumn("event_week", week).filter(F.col("event_week") != 0)
            .groupBy(unit, "event_week").agg(F.avg(y).alias(y), F.first("rollout_group").alias("rollout_group")))


def event_study(weekly: DataFrame, unit: str, treated: Column, y: str = "y", reference: int = -1) -> list[dict]:
    """Treated × week effects against the reference week with unit and week effects, clustered by unit."""
    weeks = [r[0] for r in weekly.select("event_week").distinct().orderBy("event_week").collect() if r[0] != reference]
    cols = {w: f"w_{'m' if w < 0 else 'p'}{abs(w)}" for w in weeks}
    d = weekly.select(unit, "event_week", y, *[(treated & (F.col("event_week") == w)).cast("double").alias(c)
                                               for w, c in cols.items()])
    fit = fe_regression(d, unit, "event_week", y, list(cols.values()), None, unit)
    out = []
    for i, w in enumerate(weeks):
        b, se = float(fit["beta"][i]), float(fit["se"][i])
        out.append({"event_week": w, "effect": b, "se": se, "ci_low": b - Z95 * se, "ci_high": b + Z95 * se})
    return out


def trend_sensitivity(study: list[dict], m_grid: Sequence[float], reference: int = -1) -> list[dict]:
    """Relative-magnitude bounds: each post-period step may drift by M × the largest pre-period step.

    Bias at post week k is at most M·Δmax·(k − reference); the bound adds the
    ±1.96·se sampling interval. Plug-in bounds per week and M.
    """
    pre = sorted([r for r in study if r["event_week"] < reference] + [{"event_week": reference, "effect": 0.0}],
                 key=lambda r: r["event_week"])
    steps = [abs(b["effect"] - a["effect"]) for a, b in zip(pre, pre[1:])]
    dmax = max(steps) if steps else 0.0
    rows = []
    for m in m_grid:
        for r in study:
            if r["event_week"] <= 0:
                continue
            bias = m * dmax * (r["event_week"] - reference)
            lo, hi = r["effect"] - bias - Z95 * r["se"], r["effect"] + bias + Z95 * r["se"]
            rows.append({"m_bar": float(m), "event_week": r["event_week"], "effect": r["effect"], "lower": lo,
                         "upper": hi, "contains_zero": lo <= 0.0 <= hi})
    return rows


def normal_p(z: float) -> float:
    return normal_sf_two_sided(z)
