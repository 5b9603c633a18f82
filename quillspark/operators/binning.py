"""Exact quantiles, quantile and fixed bins, population stability and information value.

Exact quantiles come from distinct values with their counts put in a global
order built by range buckets (see ``ranking``), so no task ever holds a whole
column or a whole run of ties; only the values holding the order statistics
around each requested probability reach the driver.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quillspark.operators.ranking import with_global_order


def exact_quantiles(df: DataFrame, column: str, probs: Sequence[float]) -> list[float | None]:
    """Linearly interpolated quantiles of the non-null values (numpy's default method).

    Values are first counted per distinct value (a partial aggregate), so a
    value repeated by a third of all rows is one row. The distinct values are
    put in global order with running counts; the order statistic of rank r is
    the value whose running-count range holds r.
    """
    values = df.select(F.col(column).cast("double").alias("_q")).filter(F.col("_q").isNotNull() & ~F.isnan("_q"))
    counts = values.groupBy("_q").agg(F.count(F.lit(1)).alias("_c"))
    n = counts.agg(F.sum("_c")).first()[0] or 0
    if n == 0:
        return [None for _ in probs]
    wanted = {}
    for p in probs:
        h = p * (n - 1)
        lo = int(math.floor(h))
        wanted[p] = (lo, min(lo + 1, n - 1), h - lo)
    ranks = sorted({r + 1 for lo, hi, _ in wanted.values() for r in (lo, hi)})
    ranked = with_global_order(counts, [("_q", True)], sums=["_c"])
    holds = F.exists(F.array(*[F.lit(r) for r in ranks]),
                     lambda r: (r > F.col("cum__c") - F.col("_c")) & (r <= F.col("cum__c")))
    spans = [(row["cum__c"] - row["_c"], row["cum__c"], row["_q"])
             for row in ranked.filter(holds).select("_q", "_c", "cum__c").collect()]
    picked = {r: q for r in ranks for start, end, q in spans if start < r <= end}
    out = []
    for p in probs:
        lo, hi, frac = wanted[p]
        a, b = picked[lo + 1], picked[hi + 1]
        out.append(a + (b - a) * frac if frac < 0.5 else b - (b - a) * (1 - frac))
    return out


def unique_edges(df: DataFrame, column: str, bins: int) -> list[float]:
    """Distinct quantile edges at 0, 1/bins, ..., 1."""
    qs = exact_quantiles(df, column, [float(p) for p in np.linspace(0.0, 1.0, bins + 1)])
    return sorted({q for q in qs if q is not None})


def right_closed_bin(value: Column, edges: Sequence[float]) -> Column:
    """Bin index 0.. of right-closed bins (e0, e1], (e1, e2], ... with e0 included; NULL outside."""
    if len(edges) < 2:
        return F.when(value == F.lit(edges[0]) if edges else F.lit(False), F.lit(0))
    arr = F.array(*[F.lit(float(e)) for e in edges[1:-1]])
    idx = F.size(F.filter(arr, lambda e: e < value))
    inside = (value >= F.lit(float(edges[0]))) & (value <= F.lit(float(edges[-1])))
    return F.when(inside, idx)


def left_closed_bin(value: Column, edges: Sequence[float]) -> Column:
    """Bin index of left-closed bins [e0, e1), ..., [e_{k-1}, e_k] (last closed); NULL outside."""
    arr = F.array(*[F.lit(float(e)) for e in edges[1:-1]])
    idx = F.size(F.filter(arr, lambda e: e <= value))
    inside = (value >= F.lit(float(edges[0]))) & (value <= F.lit(float(edges[-1])))
    return F.when(inside, idx)


def fixed_buckets(value: Column, edges: Sequence[float], labels: Sequence[str], right: bool = True) -> Column:
    """Labelled bins on fixed edges, right- or left-closed; NULL out of range."""
    out = None
    for i, label in enumerate(labels):
        lo, hi = float(edges[i]), float(edges[i + 1])
        cond = (value > lo) & (value <= hi) if right else (value >= lo) & (value < hi)
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out


def psi_from_counts(counts: DataFrame, bin_col: str = "bin", ref: str = "ref", cur: str = "cur",
                    by: Sequence[str] = (), floor: float = 1e-4) -> DataFrame:
    """PSI per group from per-bin counts of the two sides: Σ (c − r)·ln(c/r), shares floored."""
    from pyspark.sql import Window
    w = Window.partitionBy(*by) if by else Window.partitionBy(F.lit(1))
    shares = counts.select(
        *by, bin_col,
        F.greatest(F.col(ref) / F.greatest(F.sum(ref).over(w), F.lit(1)), F.lit(floor)).alias("_r"),
        F.greatest(F.col(cur) / F.greatest(F.sum(cur).over(w), F.lit(1)), F.lit(floor)).alias("_c"))
    return shares.groupBy(*by).agg(F.sum((F.col("_c") - F.col("_r")) * F.log(F.col("_c") / F.col("_r"))).alias("psi"))


def long_values(df: DataFrame, columns: Sequence[str], keep: Sequence[Column] = ()) -> DataFrame:
    """Unpivot ``columns`` into (feature, value) rows, values as double, NULL values dropped."""
    cells = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in columns])
    return df.select(*keep, F.inline(cells)).filter(F.col("value").isNotNull() & ~F.isnan("value"))


def unique_edges_by_feature(df: DataFrame, columns: Sequence[str], bins: int) -> dict[str, list[float]]:
    """Distinct quantile edges at 0, 1/bins, ..., 1 of every column, from one grouped pipeline.

    All columns are unpivoted and ranked together, grouped by feature, so a
    table with many features is scanned once instead of once per feature.
    """
    probs = {f"q{i}": float(p) for i, p in enumerate(np.linspace(0.0, 1.0, bins + 1))}
    rows = grouped_exact_quantiles(long_values(df, columns), "value", ["feature"], probs).collect()
    found = {r["feature"]: sorted({r[name] for name in probs if r[name] is not None}) for r in rows}
    return {c: found.get(c, []) for c in columns}


def _edges_map(edges: dict[str, list[float]]) -> Column:
    return F.create_map(*[x for c, e in edges.items() for x in (F.lit(c), F.array(*[F.lit(float(v)) for v in e]))])


def _bin_of_feature(edges: dict[str, list[float]], right_closed: bool) -> Column:
    """Bin index of (feature, value) on that feature's edges; NULL outside its range."""
    arr = F.element_at(_edges_map(edges), F.col("feature"))
    v = F.col("value")
    inner = F.slice(arr, 2, F.greatest(F.size(arr) - 2, F.lit(0)))
    idx = F.size(F.filter(inner, (lambda e: e < v) if right_closed else (lambda e: e <= v)))
    inside = (v >= F.element_at(arr, 1)) & (v <= F.element_at(arr, -1))
    return F.when(inside, idx)


def psi_by_feature(reference: DataFrame, current: DataFrame, columns: Sequence[str], bins: int = 10) -> dict[str, float]:
    """Population stability of every column on unique reference-quantile edges, in one pass per side.

    Bins are left-closed with the last closed; NULLs and current values outside
    the reference range are dropped; a column with fewer than three edges gets 0.
    """
    edges = unique_edges_by_feature(reference, columns, bins)
    usable = {c: e for c, e in edges.items() if len(e) >= 3}
    out = {c: 0.0 for c in columns}
    if not usable:
        return out
    spark = reference.sparkSession

    def counts(df: DataFrame, name: str) -> DataFrame:
        return (long_values(df, list(usable)).select("feature", _bin_of_feature(usable, False).alias("bin"))
                .filter(F.col("bin").isNotNull()).groupBy("feature", "bin").agg(F.count(F.lit(1)).alias(name)))

    grid = spark.createDataFrame([(c, i) for c, e in usable.items() for i in range(len(e) - 1)], "feature string, bin int")
    table = (grid.join(counts(reference, "ref"), ["feature", "bin"], "left")
             .join(counts(current, "cur"), ["feature", "bin"], "left").fillna(0, ["ref", "cur"]))
    for r in psi_from_counts(table, by=["feature"]).collect():
        out[r["feature"]] = float(r["psi"])
    return out


def psi(reference: DataFrame, current: DataFrame, column: str, bins: int = 10) -> float:
    """Population stability of one column (see ``psi_by_feature``)."""
    return psi_by_feature(reference, current, [column], bins)[column]


def information_value_by_feature(df: DataFrame, columns: Sequence[str], label: str,
                                 bins: int = 5) -> dict[str, tuple[int, float]]:
    """(bins used, IV) of every column against a 0/1 label, NULL feature rows dropped, in one grouped plan.

    A column with at most two distinct values uses them as bins directly;
    otherwise right-closed quantile bins with duplicate edges dropped. Shares
    are (n + .5)/(N + .5·m) over the m bins used.
    """
    long = long_values(df, columns, [F.col(label).alias("_y")])
    ranges = {r["feature"]: (r["lo"], r["hi"]) for r in
              long.groupBy("feature").agg(F.min("value").alias("lo"), F.max("value").alias("hi")).collect()}
    if not ranges:
        return {c: (0, 0.0) for c in columns}
    lo_map = F.create_map(*[x for c, (lo, _) in ranges.items() for x in (F.lit(c), F.lit(float(lo)))])
    hi_map = F.create_map(*[x for c, (_, hi) in ranges.items() for x in (F.lit(c), F.lit(float(hi)))])
    inside = (F.col("value") > F.element_at(lo_map, F.col("feature"))) & (F.col("value") < F.element_at(hi_map, F.col("feature")))
    middle = {r["feature"] for r in long.filter(inside).groupBy("feature").count().collect()}
    binned_cols = [c for c in ranges if c in middle]
    edges = unique_edges_by_feature(df.select(*binned_cols), binned_cols, bins) if binned_cols else {}
    bin_col = F.col("value")
    if edges:
        bin_col = F.when(F.col("feature").isin(list(edges)), _bin_of_feature(edges, True).cast("double")).otherwise(bin_col)
    per_bin = long.withColumn("_bin", bin_col).groupBy("feature", "_bin").agg(
        F.sum("_y").alias("ev"), F.count(F.lit(1)).alias("n"))
    totals = per_bin.groupBy("feature").agg(F.count(F.lit(1)).alias("m"), F.sum("ev").alias("E"),
                                            F.sum(F.col("n") - F.col("ev")).alias("NE"))
    er = (F.col("ev") + 0.5) / (F.col("E") + 0.5 * F.col("m"))
    nr = (F.col("n") - F.col("ev") + 0.5) / (F.col("NE") + 0.5 * F.col("m"))
    result = per_bin.join(totals, "feature").groupBy("feature", "m", "E", "NE").agg(
        F.sum((er - nr) * F.log(er / nr)).alias("iv")).collect()
    out = {c: (0, 0.0) for c in columns}
    for r in result:
        degenerate = (r["E"] or 0) == 0 or (r["NE"] or 0) == 0
        out[r["feature"]] = (int(r["m"]), 0.0 if degenerate else float(r["iv"]))
    return out


def information_value(df: DataFrame, column: str, label: str, bins: int = 5) -> tuple[int, float]:
    """(bins used, IV) of one feature (see ``information_value_by_feature``)."""
    return information_value_by_feature(df, [column], label, bins)[column]


def grouped_exact_quantiles(df: DataFrame, value: str, by: Sequence[str], probs: dict[str, float]) -> DataFrame:
    """Linearly interpolated quantiles of ``value`` per group, without holding a group in one task.

    Rows are counted per (group, distinct value) first; the distinct values of
    each group get running counts from the bucketed global order, and only the
    values holding the two order statistics around each probability are kept
    and interpolated, all in Spark. ``probs`` maps output column names to
    probabilities.
    """
    data = df.select(*by, F.col(value).cast("double").alias("_q")).filter(F.col("_q").isNotNull() & ~F.isnan("_q"))
    counts = data.groupBy(*by, "_q").agg(F.count(F.lit(1)).alias("_c"))
    sizes = counts.groupBy(*by).agg(F.sum("_c").alias("_n"))
    ranked = with_global_order(counts, [("_q", True)], sums=["_c"], partition_by=by).join(sizes, list(by))
    h = {name: F.lit(p) * (F.col("_n") - 1) for name, p in probs.items()}
    lo = {name: F.floor(e).cast("long") + 1 for name, e in h.items()}
    hi = {name: F.least(lo[name] + 1, F.col("_n")) for name in probs}
    start, end = F.col("cum__c") - F.col("_c"), F.col("cum__c")

    def holds(r: Column) -> Column:
        return (r > start) & (r <= end)

    needed = F.array(*[x for name in probs for x in (lo[name], hi[name])])
    picked = ranked.filter(F.exists(needed, holds))
    aggs = []
    for name in probs:
        aggs.append(F.max(F.when(holds(lo[name]), F.col("_q"))).alias(f"_lo_{name}"))
        aggs.append(F.max(F.when(holds(hi[name]), F.col("_q"))).alias(f"_hi_{name}"))
        aggs.append(F.first(h[name] - F.floor(h[name])).alias(f"_f_{name}"))
    vals = picked.groupBy(*by).agg(*aggs)
    out = []
    for name in probs:
        a, b, f = F.col(f"_lo_{name}"), F.col(f"_hi_{name}"), F.col(f"_f_{name}")
        out.append(F.when(f < 0.5, a + (b - a) * f).otherwise(b - (b - a) * (1 - f)).alias(name))
    return vals.select(*by, *out)
