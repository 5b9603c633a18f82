"""Metric detectors, alert de-duplication, status tables and distribution drift.

Series are long tables (metric, day, value), already dense per day. Every
detector is a window partitioned by metric and ordered by day, so the work is
spread by metric and each partition holds one metric's days.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _w(metric: str, day: str) -> Window:
    return Window.partitionBy(metric).orderBy(day)


def zscore_flag(value: Column, metric: str, day: str, window: int = 14, z: float = 3.0, min_periods: int = 7) -> Column:
    """Sample z-score in a trailing window that includes the current row."""
    w = _w(metric, day).rowsBetween(-(window - 1), 0)
    mean, sd, n = F.avg(value).over(w), F.stddev_samp(value).over(w), F.count(value).over(w)
    ok = value.isNotNull() & (n >= min_periods) & sd.isNotNull() & (sd > 0)
    return F.coalesce(ok & (F.abs(value - mean) / sd > z), F.lit(False))


def trend_break_flag(value: Column, metric: str, day: str, short: int = 7, base: int = 30, rel: float = 0.15) -> Column:
    """Relative change of the last ``short`` rows' mean against the ``base`` rows before them.

    Both windows must be full and free of NULLs; a zero baseline flags any
    non-zero short mean.
    """
    ws = _w(metric, day).rowsBetween(-(short - 1), 0)
    wb = _w(metric, day).rowsBetween(-(short + base - 1), -short)
    s_mean, s_n = F.avg(value).over(ws), F.count(value).over(ws)
    b_mean, b_n = F.avg(value).over(wb), F.count(value).over(wb)
    full = value.isNotNull() & (s_n == short) & (b_n == base)
    r = F.abs(s_mean - b_mean) / F.abs(b_mean)
    hit = F.when(b_mean == 0, s_mean != 0).otherwise(r > rel)
    return F.coalesce(full & hit, F.lit(False))


def run_detectors(series: DataFrame, thresholds: dict[str, tuple[float, str]], metric: str = "metric",
                  day: str = "day", value: str = "value") -> DataFrame:
    """One flag per day, metric and applicable detector (threshold only where a limit is configured)."""
    v = F.col(value)
    limit = F.create_map(*[x for m, (lim, _) in thresholds.items() for x in (F.lit(m), F.lit(float(lim)))])[F.col(metric)]
    below = F.create_map(*[x for m, (_, d) in thresholds.items() for x in (F.lit(m), F.lit(d == "below"))])[F.col(metric)]
    thr = F.when(limit.isNotNull(), F.coalesce(F.when(below, v < limit).otherwise(v > limit), F.lit(False))) \
        if thresholds else F.lit(None).cast("boolean")
    flagged = series.select(
        day, metric,
        F.struct(F.lit("threshold").alias("detector"), thr.alias("flagged")).alias("d0"),
        F.struct(F.lit("zscore").alias("detector"), zscore_flag(v, metric, day).alias("flagged")).alias("d1"),
        F.struct(F.lit("trend_break").alias("detector"), trend_break_flag(v, metric, day).alias("flagged")).alias("d2"),
        F.struct(F.lit("data_gap").alias("detector"), v.isNull().alias("flagged")).alias("d3"))
    long = flagged.select(day, metric, F.inline(F.array("d0", "d1", "d2", "d3")))
    return long.filter(F.col("flagged").isNotNull())


def alert_events(flags: DataFrame, metric: str = "metric", day: str = "day") -> DataFrame:
    """One event per metric on each rising edge of 'any detector flagged', with that day's detectors sorted."""
    per_day = flags.groupBy(metric, day).agg(
        F.bool_or("flagged").alias("_any"),
        F.array_sort(F.collect_set(F.when(F.col("flagged"), F.col("detector")))).alias("detectors"))
    marked = per_day.withColumn("_prev", F.lag("_any").over(_w(metric, day)))
    return marked.filter(F.col("_any") & F.coalesce(~F.col("_prev"), F.lit(True))).select(metric, day, "detectors")


def metric_status(flags: DataFrame, metric: str = "metric", day: str = "day") -> DataFrame:
    """Clean or flagged per metric, detectors seen, first flagged day and number of flagged days."""
    hit = F.col("flagged")
    out = flags.groupBy(metric).agg(
        F.bool_or(hit).alias("_any"),
        F.array_sort(F.collect_set(F.when(hit, F.col("detector")))).alias("detectors_seen"),
        F.min(F.when(hit, F.col(day))).alias("first_flagged_day"),
        F.countDistinct(F.when(hit, F.col(day))).alias("flagged_days"))
    return out.select(metric, F.when(F.col("_any"), "flagged").otherwise("clean").alias("status"),
                      "detectors_seen", "first_flagged_day", F.col("flagged_days").cast("long"))


def daily_alert_counts(flags: DataFrame, metric: str = "metric", day: str = "day") -> DataFrame:
    """Distinct flagged metrics per day and detector, zero-filled over all days and detectors."""
    counts = flags.filter("flagged").groupBy(day, "detector").agg(F.countDistinct(metric).alias("flagged_metrics"))
    detectors = [r[0] for r in flags.select("detector").distinct().orderBy("detector").collect()]
    grid = flags.select(day).distinct().select(day, F.explode(F.array(*[F.lit(d) for d in detectors])).alias("detector"))
    return grid.join(counts, [day, "detector"], "left").select(
        day, "detector", F.coalesce("flagged_metrics", F.lit(0)).cast("long").alias("flagged_metrics"))


def alert_summary(events: DataFrame, flags: DataFrame, metric: str = "metric", day: str = "day") -> DataFrame:
    """Events per detector plus a TOTAL row, each with series-wide counts of metrics, days and flagged metrics."""
    totals = flags.agg(F.countDistinct(metric).alias("metrics"), F.countDistinct(day).alias("days"),
                       F.countDistinct(F.when(F.col("flagged"), F.col(metric))).alias("metrics_flagged")).first()
    detectors = flags.select("detector").distinct()
    per = events.select(F.explode("detectors").alias("detector")).groupBy("detector").agg(F.count(F.lit(1)).alias("events"))
    per = detectors.join(per, "detector", "left").select("detector", F.coalesce("events", F.lit(0)).alias("events"))
    total = events.agg(F.lit("TOTAL").alias("detector"), F.count(F.lit(1)).alias("events"))
    out = per.unionByName(total)
    return out.select("detector", F.col("events").cast("long"),
                      F.lit(totals["metrics"]).cast("long").alias("metrics"),
                      F.lit(totals["days"]).cast("long").alias("days"),
                      F.lit(totals["metrics_flagged"]).cast("long").alias("metrics_flagged"))


def null_rate_windows(df: DataFrame, columns: Sequence[str], in_reference: Column, digits: int = 4) -> DataFrame:
    """Null rate of each column in the reference and monitored windows, and the change of the rounded rates."""
    aggs = []
    for i, c in enumerate(columns):
        aggs += [F.avg(F.when(in_reference, F.col(c).isNull().cast("double"))).alias(f"r{i}"),
                 F.avg(F.when(~in_reference, F.col(c).isNull().cast("double"))).alias(f"m{i}")]
    wide = df.agg(*aggs)
    entries = [F.struct(F.lit(c).alias("column"), F.round(f"r{i}", digits).alias("reference_null_rate"),
                        F.round(f"m{i}", digits).alias("monitored_null_rate")) for i, c in enumerate(columns)]
    return wide.select(F.inline(F.array(*entries))).withColumn(
        "change", F.col("monitored_null_rate") - F.col("reference_null_rate"))


def category_psi(df: DataFrame, category: str, period: Column, reference: Column, floor: float = 1e-4) -> DataFrame:
    """PSI of a categorical column per period against the reference rows; unseen categories are dropped."""
    ref = df.filter(reference).groupBy(category).agg(F.count(F.lit(1)).alias("_r"))
    ref_total = ref.agg(F.sum("_r")).first()[0] or 0
    cats = [r[0] for r in ref.select(category).collect()]
    cur = (df.filter(~reference & F.col(category).isin(cats)).withColumn("_p", period)
           .groupBy("_p", category).agg(F.count(F.lit(1)).alias("_c")))
    grid = cur.select("_p").distinct().select("_p", F.explode(F.array(*[F.lit(c) for c in cats])).alias(category))
    filled = grid.join(cur, ["_p", category], "left").join(F.broadcast(ref), category) \
        .withColumn("_c", F.coalesce("_c", F.lit(0)))
    w = Window.partitionBy("_p")
    shares = filled.select("_p", category, F.sum("_c").over(w).alias("rows"),
                           F.greatest(F.col("_c") / F.sum("_c").over(w), F.lit(floor)).alias("c"),
                           F.greatest(F.col("_r") / F.lit(float(ref_total)), F.lit(floor)).alias("r"))
    return shares.groupBy("_p").agg(F.first("rows").cast("long").alias("rows"),
                                    F.sum((F.col("c") - F.col("r")) * F.log(F.col("c") / F.col("r"))).alias("psi"))


def numeric_stability(df: DataFrame, day: str, features: Sequence[str], in_reference: Column, bins: int = 10,
                      psi_red: float = 0.25, shift_z: float = 3.0, null_red: float = 0.05) -> DataFrame:
    """Per feature and day, how many distribution checks against the reference period turn red.

    Checks: mean shift beyond ``shift_z`` reference standard errors, spread
    ratio outside [0.5, 2], null-rate change above ``null_red``, PSI above
    ``psi_red`` and a Kolmogorov–Smirnov distance above its 5% critical value,
    both on the reference deciles. Each day is one group of a single
    aggregate joined to the small reference histogram.
    """
    from quillspark.operators.binning import left_closed_bin, unique_edges_by_feature

    # reference deciles of every feature from one grouped pipeline
    all_edges = unique_edges_by_feature(df.filter(in_reference), features, bins)
    long_parts = []
    for f in features:
        edges = all_edges[f]
        b = left_closed_bin(F.col(f).cast("double"), edges) if len(edges) >= 2 else F.lit(None).cast("int")
        long_parts.append(df.select(F.col(day).alias("day"), F.lit(f).alias("feature"),
                                    F.col(f).cast("double").alias("v"), b.alias("bin"), in_reference.alias("_ref")))
    long = long_parts[0]
    for p in long_parts[1:]:
        long = long.unionByName(p)
    ref_stats = long.filter("_ref").groupBy("feature").agg(
        F.avg("v").alias("rm"), F.stddev_samp("v").alias("rsd"), F.avg(F.col("v").isNull().cast("double")).alias("rnull"),
        F.count("v").alias("rn"))
    ref_hist = long.filter(F.col("_ref") & F.col("bin").isNotNull()).groupBy("feature", "bin").agg(
        F.count(F.lit(1)).alias("rc"))
    day_stats = long.groupBy("feature", "day").agg(
        F.avg("v").alias("dm"), F.stddev_samp("v").alias("dsd"), F.avg(F.col("v").isNull().cast("double")).alias("dnull"),
        F.count("v").alias("dn"))
    day_hist = long.filter(F.col("bin").isNotNull()).groupBy("feature", "day", "bin").agg(F.count(F.lit(1)).alias("dc"))
    grid = day_stats.select("feature", "day").join(ref_hist, "feature")
    hist = grid.join(day_hist, ["feature", "day", "bin"], "left").withColumn("dc", F.coalesce("dc", F.lit(0)))
    w = Window.partitionBy("feature", "day")
    wc = w.orderBy("bin").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    shares = hist.select("feature", "day", "bin",
                         F.try_divide(F.col("rc"), F.sum("rc").over(w)).alias("r"),
                         F.coalesce(F.try_divide(F.col("dc"), F.sum("dc").over(w)), F.lit(0.0)).alias("c"))
    shares = shares.withColumn("cr", F.sum("r").over(wc)).withColumn("cc", F.sum("c").over(wc))
    dist = shares.groupBy("feature", "day").agg(
        F.sum((F.greatest("c", F.lit(1e-4)) - F.greatest("r", F.lit(1e-4)))
              * F.log(F.greatest("c", F.lit(1e-4)) / F.greatest("r", F.lit(1e-4)))).alias("psi"),
        F.max(F.abs(F.col("cc") - F.col("cr"))).alias("ks"))
    j = day_stats.join(ref_stats, "feature").join(dist, ["feature", "day"], "left")
    ks_crit = 1.36 * F.sqrt(F.try_divide(F.col("rn") + F.col("dn"), F.col("rn") * F.col("dn")))
    checks = [
        F.abs(F.col("dm") - F.col("rm")) > F.try_divide(shift_z * F.col("rsd"), F.sqrt(F.col("dn"))),
        (F.col("dsd") > 2.0 * F.col("rsd")) | (F.col("dsd") < 0.5 * F.col("rsd")),
        F.abs(F.col("dnull") - F.col("rnull")) > null_red,
        F.col("psi") > psi_red,
        F.col("ks") > ks_crit,
    ]
    red = sum((F.coalesce(c, F.lit(False)).cast("int") for c in checks), F.lit(0))
    return j.select("day", "feature", F.lit(len(checks)).alias("checks"), red.cast("long").alias("red_checks"))


def categorical_stability(df: DataFrame, day: str, feature: str, in_reference: Column, psi_red: float = 0.25,
                          share_red: float = 0.10, null_red: float = 0.05) -> DataFrame:
    """Red checks per day for a categorical feature: PSI, largest share change and null-rate change."""
    d = df.select(F.col(day).alias("day"), F.col(feature).alias("cat"), in_reference.alias("_ref"))
    ref = d.filter("_ref").filter(F.col("cat").isNotNull()).groupBy("cat").agg(F.count(F.lit(1)).alias("rc"))
    ref_null = d.filter("_ref").agg(F.avg(F.col("cat").isNull().cast("double"))).first()[0] or 0.0
    cats = [r[0] for r in ref.collect()]
    per = d.filter(F.col("cat").isin(cats)).groupBy("day", "cat").agg(F.count(F.lit(1)).alias("dc"))
    days = d.groupBy("day").agg(F.avg(F.col("cat").isNull().cast("double")).alias("dnull"))
    grid = days.select("day", F.explode(F.array(*[F.lit(c) for c in cats])).alias("cat"))
    hist = grid.join(per, ["day", "cat"], "left").join(F.broadcast(ref), "cat").withColumn("dc", F.coalesce("dc", F.lit(0)))
    w = Window.partitionBy("day")
    shares = hist.select("day", F.try_divide(F.col("rc"), F.sum("rc").over(w)).alias("r"),
                         F.coalesce(F.try_divide(F.col("dc"), F.sum("dc").over(w)), F.lit(0.0)).alias("c"))
    def fl(c: Column) -> Column:
        return F.greatest(c, F.lit(1e-4))

    dist = shares.groupBy("day").agg(F.sum((fl(F.col("c")) - fl(F.col("r"))) * F.log(fl(F.col("c")) / fl(F.col("r")))).alias("psi"),
                                     F.max(F.abs(F.col("c") - F.col("r"))).alias("dshare"))
    j = days.join(dist, "day", "left")
    checks = [F.col("psi") > psi_red, F.col("dshare") > share_red, F.abs(F.col("dnull") - F.lit(ref_null)) > null_red]
    red = sum((F.coalesce(c, F.lit(False)).cast("int") for c in checks), F.lit(0))
    return j.select("day", F.lit(feature).alias("feature"), F.lit(len(checks)).alias("checks"), red.cast("long").alias("red_checks"))


def stability_flags(red: DataFrame, in_reference: Column, margin: int = 2) -> DataFrame:
    """Flag a feature-day when its red count reaches the reference-period median plus ``margin``.

    Reference days are never flagged; a feature with no reference days has baseline 0.
    """
    base = red.filter(in_reference).groupBy("feature").agg(F.median("red_checks").alias("_med"))
    j = red.join(base, "feature", "left").withColumn("_med", F.coalesce("_med", F.lit(0.0)))
    return j.select("day", "feature", "checks", "red_checks",
                    (~F.coalesce(in_reference, F.lit(False)) & (F.col("red_checks") >= F.col("_med") + margin)).alias("flagged"))
