"""Global ranks and running sums without funnelling every row through one task.

A window with no ``partitionBy`` sorts the whole table in a single task. Here
rows are first cut into range buckets of the full sort order; each bucket is
ranked by its own window and shifted by the total size (or sum) of the buckets
before it, which is a small table broadcast back.

Bucket boundaries are whole sort keys taken from a seeded sample of bounded
size, so rows that tie on the leading column are still split across buckets
by the columns after it: a score or day held by a third of all rows is spread
over many tasks as long as the order ends in a unique key. The bucket of a row
is a pure function of its key and the boundary literals, so every pass over
the data (counts, offsets, ranks) agrees on it.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import cmp_to_key

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_BUCKET = 2_000_000
MAX_BUCKETS = 1024
SAMPLE_PER_BUCKET = 40
SAMPLE_SEED = 20240611


def _order_exprs(order: Sequence[tuple[str, bool]]) -> list[Column]:
    return [F.col(c).asc_nulls_first() if asc else F.col(c).desc_nulls_last() for c, asc in order]


def _cmp_value(a, b, asc: bool) -> int:
    """-1 when ``a`` comes first in the requested direction (ascending puts NULL first, descending last)."""
    if a is None or b is None:
        if a is None and b is None:
            return 0
        first_is_null = -1 if a is None else 1
        return first_is_null if asc else -first_is_null
    ka = (1, 0.0) if isinstance(a, float) and math.isnan(a) else (0, a)
    kb = (1, 0.0) if isinstance(b, float) and math.isnan(b) else (0, b)
    c = (ka > kb) - (ka < kb)
    return c if asc else -c


def _cmp_key(a: tuple, b: tuple, directions: Sequence[bool]) -> int:
    for x, y, asc in zip(a, b, directions):
        c = _cmp_value(x, y, asc)
        if c:
            return c
    return 0


def _comes_before(row: Column, bound: Column, asc: bool) -> Column:
    """Row value strictly before a boundary value in the requested direction, NULL-aware."""
    if asc:
        return F.when(bound.isNull(), F.lit(False)).otherwise(row.isNull() | (row < bound))
    return F.when(bound.isNull(), row.isNotNull()).otherwise(row.isNotNull() & (row > bound))


def _rest_before(rest: Sequence[tuple[str, bool]], bound: Column) -> Column:
    """Row strictly before ``bound`` (a struct r0, r1, ...) on the columns after the leading one."""
    before = F.lit(False)
    for i in reversed(range(len(rest))):
        name, asc = rest[i]
        row, b = F.col(name), bound.getField(f"r{i}")
        before = _comes_before(row, b, asc) | (row.eqNullSafe(b) & before)
    return before


STRIDE = 32


def count_before(values: Sequence[float], v: Column, ascending: bool = True) -> Column:
    """Number of ``values`` (sorted in the requested order) strictly before ``v``, NULL-free ``v``.

    A two-level lookup: first among every ``STRIDE``-th value, then within the
    one stretch of at most ``STRIDE - 1`` values left open, so a row costs about
    2·STRIDE comparisons instead of one per boundary.
    """
    def before(x: Column) -> Column:
        return x < v if ascending else x > v

    if not values:
        return F.lit(0)
    arr = F.array(*[F.lit(float(x)) for x in values])
    if len(values) <= 2 * STRIDE:
        return F.size(F.filter(arr, before))
    coarse = F.array(*[F.lit(float(x)) for x in values[::STRIDE]])
    c = F.size(F.filter(coarse, before))
    start = F.lit(STRIDE) * (c - 1) + 1
    fine = F.size(F.filter(F.slice(arr, start + 1, STRIDE - 1), before))
    return F.when(c == 0, F.lit(0)).otherwise(start + fine)


def order_buckets(df: DataFrame, order: Sequence[tuple[str, bool]], n_rows: int | None = None) -> Column:
    """Bucket index (0..) that grows with the row's position in ``order``.

    About ``SAMPLE_PER_BUCKET`` sampled keys per bucket reach the driver, at
    most ``MAX_BUCKETS`` buckets, so the sample is bounded whatever the table
    size. The leading column must be numeric (pass dates as day numbers);
    ``-0.0`` and ``0.0`` count as one value, as they do in Spark's ordering.
    """
    n_rows = df.count() if n_rows is None else n_rows
    n_buckets = int(min(MAX_BUCKETS, max(1, -(-n_rows // ROWS_PER_BUCKET))))
    if n_buckets == 1:
        return F.lit(0)
    (lead, lead_asc), rest = order[0], list(order[1:])
    directions = [asc for _, asc in order]
    frac = min(1.0, SAMPLE_PER_BUCKET * n_buckets / max(n_rows, 1))
    sampled = (df.select((F.col(lead).cast("double") + F.lit(0.0)).alias("_lead"), *[F.col(c) for c, _ in rest])
               .sample(False, frac, seed=SAMPLE_SEED).limit(4 * SAMPLE_PER_BUCKET * n_buckets))
    keys = sorted((tuple(r) for r in sampled.collect()), key=cmp_to_key(lambda a, b: _cmp_key(a, b, directions)))
    if not keys:
        return F.lit(0)
    bounds: list[tuple] = []
    for i in range(1, n_buckets):
        k = keys[(i * len(keys)) // n_buckets]
        if not bounds or _cmp_key(bounds[-1], k, directions) != 0:
            bounds.append(k)
    rest_types = {f.name: f.dataType for f in df.schema.fields}

    def rest_struct(key: tuple) -> Column:
        if not rest:
            return F.struct(F.lit(0).alias("r0"))
        return F.struct(*[F.lit(v).cast(rest_types[c]).alias(f"r{i}") for i, ((c, _), v) in enumerate(zip(rest, key[1:]))])

    # boundaries grouped by leading value, in the requested order
    leads: list[float] = []
    per_lead: dict[float, list[tuple]] = {}
    null_lead: list[tuple] = []
    for b in bounds:
        if b[0] is None:
            null_lead.append(b)
        else:
            if b[0] not in per_lead:
                leads.append(b[0])
                per_lead[b[0]] = []
            per_lead[b[0]].append(b)
    counts_before = [0]
    for v in leads:
        counts_before.append(counts_before[-1] + len(per_lead[v]))
    v = F.col(lead).cast("double") + F.lit(0.0)
    cum_arr = F.array(*[F.lit(c) for c in counts_before])
    strictly_before = count_before(leads, v, lead_asc)
    n_non_null = counts_before[-1]
    before_lead = F.element_at(cum_arr, strictly_before + 1)
    if lead_asc:
        before_lead = F.when(v.isNull(), F.lit(0)).otherwise(before_lead + F.lit(len(null_lead)))
    else:
        before_lead = F.when(v.isNull(), F.lit(n_non_null)).otherwise(before_lead)

    def not_after(arr: Column) -> Column:
        return F.size(F.filter(arr, lambda b: ~_rest_before(rest, b)))

    if leads:
        same_lead = F.create_map(*[x for L in leads for x in (F.lit(float(L)), F.array(*[rest_struct(b) for b in per_lead[L]]))])
        equal_part = F.coalesce(not_after(F.element_at(same_lead, v)), F.lit(0))
    else:
        equal_part = F.lit(0)
    if null_lead:
        equal_part = F.when(v.isNull(), not_after(F.array(*[rest_struct(b) for b in null_lead]))).otherwise(equal_part)
    else:
        equal_part = F.when(v.isNull(), F.lit(0)).otherwise(equal_part)
    return (before_lead + equal_part).cast("int")


def range_buckets(df: DataFrame, column: str, ascending: bool, n_rows: int | None = None) -> Column:
    """Bucket index of a single ordering column (see ``order_buckets``)."""
    return order_buckets(df, [(column, ascending)], n_rows)


def with_global_order(df: DataFrame, order: Sequence[tuple[str, bool]], rank_col: str = "_rank",
                      sums: Sequence[str] = (), n_rows: int | None = None,
                      partition_by: Sequence[str] = (), buckets: Column | None = None) -> DataFrame:
    """Add a 1-based row number in ``order`` and running sums of ``sums``, optionally per group.

    ``order`` is a list of ``(column, ascending)``; it should end in a unique key
    when a total order is needed, which also lets ties of the leading column
    spread over buckets. Running sums include the current row and are
    named ``cum_<column>``. With ``partition_by`` numbering restarts per group,
    but each group is still split into range buckets, so one large group never
    lands in one task.
    """
    lead, lead_asc = order[0]
    groups = list(partition_by)
    bucket = buckets if buckets is not None else order_buckets(df, order, n_rows)
    bucketed = df.withColumn("_bucket", bucket)
    totals = bucketed.groupBy(*groups, "_bucket").agg(F.count(F.lit(1)).alias("_bn"),
                                                      *[F.sum(c).alias(f"_bs_{c}") for c in sums])
    prior = Window.partitionBy(*groups).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1) \
        if groups else Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *groups, "_bucket",
        F.coalesce(F.sum("_bn").over(prior), F.lit(0)).alias("_off_n"),
        *[F.coalesce(F.sum(f"_bs_{c}").over(prior), F.lit(0)).alias(f"_off_{c}") for c in sums],
    )
    within = Window.partitionBy(*groups, "_bucket").orderBy(*_order_exprs(order))
    running = within.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = join_groups(bucketed, offsets, [*groups, "_bucket"], broadcast=not groups)
    ranked = ranked.withColumn(rank_col, F.row_number().over(within) + F.col("_off_n"))
    for c in sums:
        ranked = ranked.withColumn(f"cum_{c}", F.sum(c).over(running) + F.col(f"_off_{c}"))
    return ranked.drop("_bucket", "_off_n", *[f"_off_{c}" for c in sums])


def join_groups(left: DataFrame, right: DataFrame, groups: Sequence[str], broadcast: bool = False) -> DataFrame:
    """Inner join on the group columns in which a NULL group meets itself; with no groups ``right`` is one row for all."""
    named = right.select(*[F.col(g).alias(f"_group_{g}") for g in groups], *[c for c in right.columns if c not in groups])
    if not groups:
        return left.crossJoin(F.broadcast(named))
    same = F.lit(True)
    for g in groups:
        same = same & left[g].eqNullSafe(named[f"_group_{g}"])
    return left.join(F.broadcast(named) if broadcast else named, same).drop(*[f"_group_{g}" for g in groups])


def top_fraction_share(df: DataFrame, value: str, key: str, frac: float = 0.1, clip_negative: bool = True,
                       use_ceil: bool = True) -> DataFrame:
    """Share of the total held by the top ``k = max(1, ceil(frac·n))`` rows by value (ties by key).

    One row: n, k, total, top, top_share (0 when the total is 0).
    """
    v = F.greatest(F.col(value), F.lit(0.0)) if clip_negative else F.col(value)
    base = df.select(F.col(key), v.alias("_v"))
    n = base.count()
    scaled = round(frac * n, 9)
    k = max(1, math.ceil(scaled) if use_ceil else math.floor(scaled))
    ranked = with_global_order(base, [("_v", False), (key, True)], n_rows=n)
    return ranked.agg(
        F.lit(n).cast("long").alias("n"),
        F.lit(k).cast("long").alias("k"),
        F.coalesce(F.sum("_v"), F.lit(0.0)).alias("total_spend"),
        F.coalesce(F.sum(F.when(F.col("_rank") <= k, F.col("_v"))), F.lit(0.0)).alias("top_spend"),
    ).withColumn("top_share", F.when(F.col("total_spend") == 0, F.lit(0.0))
                 .otherwise(F.col("top_spend") / F.col("total_spend")))
