"""Survival analysis on right-censored durations: Kaplan–Meier, log-rank, Cox, concordance.

Every risk-set quantity is a reverse running sum over distinct times, built
with the bucketed global order so the sort never sits in a single task. Only
per-time or per-parameter statistics reach the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quillspark.functions.stats import chi2_upper, normal_sf_two_sided
from quillspark.operators.ranking import count_before, range_buckets, with_global_order


TIES_AT_ONCE = 4096


def _per_time(df: DataFrame, time: str, event: str, by: Sequence[str]) -> DataFrame:
    return (df.select(*by, F.col(time).cast("double").alias("t"), F.col(event).cast("long").alias("e"))
            .filter(F.col("t").isNotNull() & F.col("e").isNotNull())
            .groupBy(*by, "t").agg(F.count(F.lit(1)).alias("n_t"), F.sum("e").alias("d_t")))


def kaplan_meier(df: DataFrame, time: str, event: str, by: Sequence[str]) -> DataFrame:
    """S(t) = Π (1 − d/n) per group at each event time, with the median survival time.

    The running product is a running sum of logs; a factor of zero (everyone at
    risk fails) pins the curve at zero from then on.
    """
    per = _per_time(df, time, event, by)
    at_risk = with_global_order(per, [("t", False)], rank_col="_r1", sums=["n_t"], partition_by=by) \
        .withColumnRenamed("cum_n_t", "at_risk").drop("_r1")
    events = at_risk.filter(F.col("d_t") > 0).select(
        *by, "t", "at_risk", "d_t",
        F.when(F.col("d_t") < F.col("at_risk"), F.log1p(-F.col("d_t") / F.col("at_risk"))).otherwise(F.lit(0.0)).alias("_lf"),
        F.when(F.col("d_t") >= F.col("at_risk"), F.lit(1)).otherwise(F.lit(0)).alias("_zero"))
    curve = with_global_order(events, [("t", True)], rank_col="_r2", sums=["_lf", "_zero"], partition_by=by)
    curve = curve.select(*by, "t", F.col("at_risk").cast("long"), F.col("d_t").cast("long").alias("events"),
                         F.when(F.col("cum__zero") > 0, F.lit(0.0)).otherwise(F.exp("cum__lf")).alias("survival"))
    # a product of exact halves can come out of the logs a few units above one half
    median = curve.filter(F.col("survival") <= 0.5 + 1e-12).groupBy(*by).agg(F.min("t").alias("median_days"))
    return curve.join(median, list(by), "left")


def _risk_table(df: DataFrame, time: str, event: str, group: str) -> tuple[DataFrame, list]:
    per = _per_time(df, time, event, [group])
    groups = [r[0] for r in per.select(group).distinct().orderBy(group).collect()]
    times = per.filter(F.col("d_t") > 0).select("t").distinct()
    wide = per.groupBy("t").pivot(group, groups).agg(F.first("n_t").alias("n"), F.first("d_t").alias("d")) \
        .fillna(0)
    return wide, groups, times


def logrank_test(df: DataFrame, time: str, event: str, group: str) -> dict:
    """K-sample log-rank χ² with k − 1 degrees of freedom."""
    wide, groups, _ = _risk_table(df, time, event, group)
    k = len(groups)
    n_cols = [f"{g}_n" for g in groups]
    d_cols = [f"{g}_d" for g in groups]
    renamed = wide.select("t", *[F.col(f"`{c}`").alias(f"n{i}") for i, c in enumerate(n_cols)],
                          *[F.col(f"`{c}`").alias(f"d{i}") for i, c in enumerate(d_cols)])
    ordered = with_global_order(renamed, [("t", False)], rank_col="_r", sums=[f"n{i}" for i in range(k)])
    ev = ordered.withColumn("_d", sum((F.col(f"d{i}") for i in range(k)), F.lit(0))) \
        .withColumn("_n", sum((F.col(f"cum_n{i}") for i in range(k)), F.lit(0))) \
        .filter(F.col("_d") > 0)
    c = F.when(F.col("_n") > 1, F.col("_d") * (F.col("_n") - F.col("_d")) / (F.col("_n") - 1)).otherwise(F.lit(0.0))
    aggs = [F.sum(F.col(f"d{i}") - F.col("_d") * F.col(f"cum_n{i}") / F.col("_n")).alias(f"oe{i}") for i in range(k)]
    for i in range(k):
        for j in range(i, k):
            delta = 1.0 if i == j else 0.0
            aggs.append(F.sum(c * (F.col(f"cum_n{i}") / F.col("_n"))
                              * (F.lit(delta) - F.col(f"cum_n{j}") / F.col("_n"))).alias(f"v{i}_{j}"))
    row = ev.agg(*aggs).first()
    oe = np.array([row[f"oe{i}"] or 0.0 for i in range(k)])
    v = np.zeros((k, k))
    for i in range(k):
        for j in range(i, k):
            v[i, j] = v[j, i] = row[f"v{i}_{j}"] or 0.0
    if k < 2:
        return {"chi_square": 0.0, "df": 0, "p_value": 1.0}
    sub = v[: k - 1, : k - 1]
    stat = float(oe[: k - 1] @ np.linalg.pinv(sub) @ oe[: k - 1])
    return {"chi_square": stat, "df": k - 1, "p_value": chi2_upper(stat, k - 1)}


def cox_regression(df: DataFrame, time: str, event: str, covariates: Sequence[str], max_iter: int = 50,
                   tol: float = 1e-9) -> list[dict]:
    """Cox proportional hazards with Efron ties by Newton–Raphson.

    Each step aggregates, per distinct time, sums of w = exp(xβ), w·x and w·xxᵀ
    over all rows and over the events; risk-set sums are reverse running sums
    over times. Efron's method takes one step per tied event; the steps of a time
    are cut into runs of ``TIES_AT_ONCE`` that are spread over tasks, so a time
    shared by very many events fills neither an array nor a single task. The
    driver holds only the p-vector and p×p matrix.
    """
    p = len(covariates)
    data = (df.select(F.col(time).cast("double").alias("t"), F.col(event).cast("long").alias("e"),
                      *[F.col(c).cast("double").alias(f"x{i}") for i, c in enumerate(covariates)])
            .dropna().persist())
    means = data.agg(*[F.avg(f"x{i}").alias(f"m{i}") for i in range(p)]).first()
    centred = data.select("t", "e", *[(F.col(f"x{i}") - F.lit(means[f"m{i}"])).alias(f"x{i}") for i in range(p)])
    pairs = [(i, j) for i in range(p) for j in range(i, p)]
    times = centred.select("t").distinct()
    time_buckets = range_buckets(times, "t", False)
    beta = np.zeros(p)
    step_info = None
    for _ in range(max_iter):
        eta = sum((F.col(f"x{i}") * F.lit(float(beta[i])) for i in range(p)), F.lit(0.0))
        rows = centred.withColumn("w", F.exp(eta))
        sums = [F.sum("w").alias("s0")] + [F.sum(F.col("w") * F.col(f"x{i}")).alias(f"s1_{i}") for i in range(p)] \
            + [F.sum(F.col("w") * F.col(f"x{i}") * F.col(f"x{j}")).alias(f"s2_{i}_{j}") for i, j in pairs]
        ev = F.col("e") == 1
        dsum = [F.sum(F.when(ev, F.col("w")).otherwise(0.0)).alias("d0")] \
            + [F.sum(F.when(ev, F.col("w") * F.col(f"x{i}")).otherwise(0.0)).alias(f"d1_{i}") for i in range(p)] \
            + [F.sum(F.when(ev, F.col("w") * F.col(f"x{i}") * F.col(f"x{j}")).otherwise(0.0)).alias(f"d2_{i}_{j}")
               for i, j in pairs] \
            + [F.sum(F.when(ev, F.col(f"x{i}")).otherwise(0.0)).alias(f"dx_{i}") for i in range(p)] \
            + [F.sum(F.when(ev, eta).otherwise(0.0)).alias("deta"), F.count_if(ev).alias("nd")]
        per = rows.groupBy("t").agg(*sums, *dsum)
        risk_cols = ["s0"] + [f"s1_{i}" for i in range(p)] + [f"s2_{i}_{j}" for i, j in pairs]
        cum = with_global_order(per, [("t", False)], rank_col="_r", sums=risk_cols, buckets=time_buckets) \
            .filter(F.col("nd") > 0)
        runs = cum.withColumn("run", F.explode(F.sequence(F.lit(0), F.floor((F.col("nd") - 1) / TIES_AT_ONCE)))) \
            .repartition("t", "run")
        start = F.col("run") * TIES_AT_ONCE
        steps = runs.withColumn("l", F.explode(F.sequence(start, F.least(start + TIES_AT_ONCE, "nd") - 1))) \
            .withColumn("f", F.col("l") / F.col("nd"))
        phi = F.col("cum_s0") - F.col("f") * F.col("d0")
        a = {i: F.col(f"cum_s1_{i}") - F.col("f") * F.col(f"d1_{i}") for i in range(p)}
        b = {(i, j): F.col(f"cum_s2_{i}_{j}") - F.col("f") * F.col(f"d2_{i}_{j}") for i, j in pairs}
        first = F.col("l") == 0
        out = [F.sum(F.log(phi)).alias("logphi")] + [F.sum(a[i] / phi).alias(f"g{i}") for i in range(p)] \
            + [F.sum(b[(i, j)] / phi - a[i] * a[j] / (phi * phi)).alias(f"h{i}_{j}") for i, j in pairs] \
            + [F.sum(F.when(first, F.col(f"dx_{i}")).otherwise(0.0)).alias(f"dx{i}") for i in range(p)]
        agg = steps.agg(*out).first()
        grad = np.array([agg[f"dx{i}"] - agg[f"g{i}"] for i in range(p)])
        info = np.zeros((p, p))
        for i, j in pairs:
            info[i, j] = info[j, i] = agg[f"h{i}_{j}"]
        step = np.linalg.solve(info, grad)
        beta = beta + step
        step_info = info
        if np.max(np.abs(step)) < tol:
            break
    data.unpersist()
    cov = np.linalg.inv(step_info)
    results = []
    for i, name in enumerate(covariates):
        se = float(np.sqrt(cov[i, i]))
        coef = float(beta[i])
        results.append({"covariate": name, "coef": coef, "hazard_ratio": float(np.exp(coef)),
                        "ci_low": float(np.exp(coef - 1.96 * se)), "ci_high": float(np.exp(coef + 1.96 * se)),
                        "p_value": normal_sf_two_sided(coef / se)})
    return results


def _value_blocks(df: DataFrame, column: str, blocks: int) -> tuple[F.Column, int]:
    """Block index by value at approximate quantiles; a value equal to an edge gets a block of its own.

    Values strictly between edges e(k−1) and e(k) get block 2k and a value
    equal to e(k) gets block 2k + 1, so blocks follow value order, and a value
    held by many rows (it always becomes an edge) sits alone in an odd block.
    """
    if blocks <= 1:
        return F.lit(0), 1
    probs = [i / blocks for i in range(1, blocks)]
    edges = sorted(set(e for e in df.approxQuantile(column, probs, 1.0 / (4 * blocks)) if e is not None))
    if not edges:
        return F.lit(0), 1
    v = F.col(column)
    on_edge = F.array_contains(F.array(*[F.lit(float(e)) for e in edges]), v).cast("int")
    return 2 * count_before(edges, v, True) + on_edge, 2 * len(edges) + 1


def _lower_counts_by_block(pdf, n_blocks):
    """Per time block: for each event, rows of the block with a later time and a lower risk block.

    Rows are (time, risk) cells carrying their row count ``n`` and event count ``d``.
    """
    import pandas as pd

    pdf = pdf.sort_values("t", ascending=False, kind="stable")
    counts = np.zeros(n_blocks + 1)
    total = 0.0
    for _, g in pdf.groupby("t", sort=False):
        prefix = np.concatenate([[0.0], np.cumsum(counts)])
        total += float((g["d"].to_numpy(float) * prefix[g["rb"].to_numpy()]).sum())
        np.add.at(counts, g["rb"].to_numpy(), g["n"].to_numpy(float))
    return pd.DataFrame({"conc": [total], "tied": [0.0]})


def _within_risk_block(pdf):
    """Per risk block: for each event, later rows with lower risk and with equal risk (Fenwick over risk ranks).

    Rows are (time, risk) cells carrying their row count ``n`` and event count ``d``.
    """
    import pandas as pd

    values, ranks = np.unique(pdf["r"].to_numpy(), return_inverse=True)
    size = len(values)
    tree = np.zeros(size + 1)

    def add(i, w):
        i += 1
        while i <= size:
            tree[i] += w
            i += i & -i

    def below(i):
        s = 0.0
        while i > 0:
            s += tree[i]
            i -= i & -i
        return s

    order = np.argsort(-pdf["t"].to_numpy(), kind="stable")
    t = pdf["t"].to_numpy()[order]
    n_cell = pdf["n"].to_numpy(float)[order]
    d_cell = pdf["d"].to_numpy(float)[order]
    rk = ranks[order]
    conc = tied = 0.0
    i = 0
    n = len(order)
    while i < n:
        j = i
        while j < n and t[j] == t[i]:
            j += 1
        for k in range(i, j):
            if d_cell[k] > 0:
                lower = below(rk[k])
                conc += d_cell[k] * lower
                tied += d_cell[k] * (below(rk[k] + 1) - lower)
        for k in range(i, j):
            add(rk[k], n_cell[k])
        i = j
    return pd.DataFrame({"conc": [conc], "tied": [tied]})


MAX_CONCORDANCE_BLOCKS = 512


def concordance_index(df: DataFrame, time: str, event: str, risk: str, blocks: int | None = None) -> dict:
    """Harrell's concordance without a pairwise join.

    A pair (i, j) is comparable when i has the event and t_i < t_j, and
    concordant when risk_i > risk_j (ties count half). Rows are cut into time
    blocks and risk blocks by value. Pairs in a later time block and a lower
    risk block are counted from the block grid; pairs sharing a time block
    (lower risk block) are counted per time block; pairs sharing a risk block
    are counted exactly per risk block. The blocks hold (time, risk) cells
    weighted by their row and event counts, so repeated pairs cost one cell,
    and a time or risk value held by many rows gets a block of its own that
    needs no sweep (see ``_value_blocks``). Each task sees about 250,000 cells,
    or 1/512 of them beyond 128 million, while the block grid on the driver
    stays at most 1,025 × 1,025.
    """
    rows = (df.select(F.col(time).cast("double").alias("t"), F.col(event).cast("long").alias("e"),
                      F.col(risk).cast("double").alias("r")).dropna())
    # rows sharing a (time, risk) pair become one cell weighted by its row and event counts
    data = rows.groupBy("t", "r").agg(F.count(F.lit(1)).alias("n"), F.sum("e").alias("d")).persist()
    n = data.count()
    if blocks is None:
        blocks = int(min(MAX_CONCORDANCE_BLOCKS, max(4, -(-n // 250_000))))
    tb, n_tb = _value_blocks(data, "t", blocks)
    rb, n_rb = _value_blocks(data, "r", blocks)
    tagged = data.withColumn("tb", tb).withColumn("rb", rb).persist()
    # at most blocks² non-empty cells (1M at the cap), fetched through Arrow
    grid = tagged.groupBy("tb", "rb").agg(F.sum("n").alias("n"), F.sum("d").alias("d")).toPandas()
    N = np.zeros((n_tb, n_rb))
    E = np.zeros((n_tb, n_rb))
    N[grid["tb"].to_numpy(int), grid["rb"].to_numpy(int)] = grid["n"].to_numpy(float)
    E[grid["tb"].to_numpy(int), grid["rb"].to_numpy(int)] = grid["d"].to_numpy(float)
    later = np.cumsum(N[::-1], axis=0)[::-1]
    later = np.vstack([later[1:], np.zeros((1, n_rb))])
    lower = np.hstack([np.zeros((n_tb, 1)), np.cumsum(later, axis=1)[:, :-1]])
    cross = float((E * lower).sum())
    schema = "conc double, tied double"
    single_t, single_r = F.col("tb") % 2 == 1, F.col("rb") % 2 == 1
    # a block of one time value holds no pair with a later time, so only mixed blocks are swept
    same_t = tagged.filter(~single_t).groupBy("tb").applyInPandas(lambda p: _lower_counts_by_block(p, n_rb), schema)
    same_r = tagged.filter(~single_r).groupBy("rb").applyInPandas(_within_risk_block, schema)
    parts = same_t.unionByName(same_r).agg(F.sum("conc").alias("c"), F.sum("tied").alias("k")).first()
    # a block of one risk value only has ties: each event ties with the block's rows at later times,
    # counted from running row counts over its distinct times in the bucketed global order
    per_single = tagged.filter(single_r).groupBy("rb", "t").agg(F.sum("n").alias("n_t"), F.sum("d").alias("d_t"))
    single_ranked = with_global_order(per_single, [("t", False)], rank_col="_r", sums=["n_t"], partition_by=["rb"])
    single_tied = single_ranked.agg(F.sum(F.col("d_t") * (F.col("cum_n_t") - F.col("n_t")))).first()[0] or 0.0
    per_t = tagged.groupBy("t").agg(F.sum("n").alias("n_t"), F.sum("d").alias("d_t"))
    ordered = with_global_order(per_t, [("t", False)], rank_col="_r", sums=["n_t"])
    comparable = ordered.agg(F.sum(F.col("d_t") * (F.col("cum_n_t") - F.col("n_t")))).first()[0] or 0
    tagged.unpersist()
    data.unpersist()
    concordant = cross + (parts["c"] or 0.0)
    tied = (parts["k"] or 0.0) + single_tied
    return {"comparable_pairs": int(comparable),
            "c_index": (concordant + 0.5 * tied) / comparable if comparable else None}
