"""Cohort, KPI, concentration and profiling aggregates.

All are ``groupBy().agg`` plans with map-side partial aggregation; windows run
only over already aggregated rows (months, cohorts), never over raw events.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quillspark.functions.columns import month_index, month_label, rounded_ratio
from quillspark.operators.ranking import with_global_order


# ---------------------------------------------------------------- cohorts

def cohort_retention(customers: DataFrame, orders: DataFrame, key: str = "customer_id",
                     acquired: str = "acquired_at", order_time: str = "order_ts",
                     revenue: str = "fee_revenue_usd") -> DataFrame:
    """Retention and revenue per acquisition cohort and months since acquisition.

    Orders of unknown customers, or placed before acquisition, are dropped.
    Revenue per acquired customer divides by the whole cohort, so churn is not hidden.
    """
    cust = customers.select(key, acquired, month_label(acquired).alias("cohort_month"),
                            month_index(acquired).alias("_cm"))
    sizes = cust.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    joined = (orders.select(key, order_time, revenue)
              .join(cust, key)
              .filter(F.col(order_time) >= F.col(acquired))
              .withColumn("age", (month_index(order_time) - F.col("_cm")).cast("long")))
    activity = joined.groupBy("cohort_month", "age").agg(
        F.countDistinct(key).alias("active_customers"),
        F.coalesce(F.sum(revenue), F.lit(0.0)).alias("revenue"))
    return (activity.join(sizes, "cohort_month")
            .select("cohort_month", "age", "cohort_size", "active_customers",
                    F.round(F.col("active_customers") / F.col("cohort_size"), 4).alias("retention_rate"),
                    "revenue",
                    rounded_ratio("revenue", "cohort_size", 2).alias("revenue_per_acquired")))


def mature_cohorts(retention: DataFrame, max_age: int = 11) -> DataFrame:
    """Cohorts whose largest age with activity reaches ``max_age``."""
    return (retention.groupBy("cohort_month").agg(F.max("age").alias("_max_age"))
            .filter(F.col("_max_age") >= max_age).select("cohort_month"))


def retention_matrix(retention: DataFrame, max_age: int = 11) -> DataFrame:
    """Cohort by age pivot of retention over ages 0..max_age, zero-filled."""
    kept = retention.join(mature_cohorts(retention, max_age), "cohort_month", "left_semi")
    pivoted = (kept.filter(F.col("age") <= max_age)
               .groupBy("cohort_month").pivot("age", list(range(max_age + 1)))
               .agg(F.first("retention_rate")))
    return pivoted.select("cohort_month", *[F.coalesce(F.col(str(a)), F.lit(0.0)).alias(f"age_{a}")
                                            for a in range(max_age + 1)])


def cohort_value_curve(retention: DataFrame, max_age: int = 11) -> DataFrame:
    """Unweighted mean revenue per acquired customer by age over mature cohorts, and its running sum."""
    grid = mature_cohorts(retention, max_age).select(
        "cohort_month", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(max_age).cast("long"))).alias("age"))
    filled = (grid.join(retention.select("cohort_month", "age", "revenue_per_acquired"),
                        ["cohort_month", "age"], "left")
              .groupBy("age").agg(F.avg(F.coalesce("revenue_per_acquired", F.lit(0.0)))
                                  .alias("mean_revenue_per_acquired")))
    running = Window.orderBy("age").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return filled.select("age", "mean_revenue_per_acquired",
                         F.sum("mean_revenue_per_acquired").over(running).alias("cumulative_revenue_per_acquired"))


# ---------------------------------------------------------------- KPIs

def monthly_kpis(orders: DataFrame, order_time: str = "order_ts", key: str = "customer_id",
                 value: str = "order_value_usd", revenue: str = "fee_revenue_usd", rounded: bool = True) -> DataFrame:
    """Active customers, orders, GMV, revenue, order value and frequency per calendar month."""
    agg = orders.groupBy(month_label(order_time).alias("order_month")).agg(
        F.countDistinct(key).alias("active_customers"),
        F.count(F.lit(1)).alias("orders"),
        F.sum(value).alias("gmv"),
        F.coalesce(F.sum(revenue), F.lit(0.0)).alias("revenue"))
    aov = F.col("gmv") / F.col("orders")
    opc = F.col("orders") / F.col("active_customers")
    return agg.select("order_month", "active_customers", "orders", "gmv", "revenue",
                      (rounded_ratio("gmv", "orders", 2) if rounded else aov).alias("avg_order_value"),
                      (F.round(opc, 3) if rounded else opc).alias("orders_per_customer"))


def kpi_trend(kpis: DataFrame, period: str = "order_month", value: str = "revenue") -> DataFrame:
    """Prior value, growth percent (NULL on a zero or missing base) and trailing three-row mean."""
    w = Window.orderBy(period)
    return kpis.select(
        period, value,
        F.lag(value).over(w).alias(f"prior_{value}"),
    ).select(
        period, value, f"prior_{value}",
        F.when(F.col(f"prior_{value}") != 0,
               100.0 * (F.col(value) - F.col(f"prior_{value}")) / F.col(f"prior_{value}")).alias("growth_pct"),
        F.avg(value).over(w.rowsBetween(-2, 0)).alias("trailing_3_mean"))


def log_share_contributions(pairs: DataFrame, drivers: Sequence[str], total: str = "gmv",
                            a_suffix: str = "_a", b_suffix: str = "_b", eps: float = 1e-9) -> DataFrame:
    """Split each row's change in ``total`` among multiplicative drivers by log shares.

    Driver i gets Δtotal · ln(b_i/a_i) / Σ_j ln(b_j/a_j); when the log sum is
    within ``eps`` of zero each driver gets an equal share. Output is long: one
    row per input row and driver.
    """
    logs = {d: F.log(F.col(d + b_suffix) / F.col(d + a_suffix)) for d in drivers}
    log_sum = sum(logs.values(), F.lit(0.0))
    delta = F.col(total + b_suffix) - F.col(total + a_suffix)
    entries = [F.struct(F.lit(d).alias("driver"),
                        F.when(F.abs(log_sum) < eps, delta / len(drivers))
                        .otherwise(delta * logs[d] / log_sum).alias("contribution")) for d in drivers]
    keep = [c for c in pairs.columns if not c.endswith(a_suffix) and not c.endswith(b_suffix)]
    return pairs.select(*keep, F.inline(F.array(*entries)))


def monthly_gmv_contributions(kpis: DataFrame, period: str = "order_month") -> DataFrame:
    """GMV driver contributions for every pair of consecutive calendar months present."""
    drivers = ["active_customers", "orders_per_customer", "avg_order_value"]
    base = kpis.select(
        period, F.col("gmv").cast("double").alias("gmv"),
        F.col("active_customers").cast("double").alias("active_customers"),
        (F.col("orders") / F.col("active_customers")).alias("orders_per_customer"),
        (F.col("gmv") / F.col("orders")).alias("avg_order_value"),
        (F.year(F.to_date(F.concat(F.col(period), F.lit("-01")))) * 12
         + F.month(F.to_date(F.concat(F.col(period), F.lit("-01"))))).alias("_mi"))
    a = base.select(*[F.col(c).alias(c + "_a") for c in ["gmv"] + drivers], F.col(period).alias("from_month"),
                    (F.col("_mi") + 1).alias("_mi"))
    b = base.select(*[F.col(c).alias(c + "_b") for c in ["gmv"] + drivers], F.col(period).alias("to_month"), "_mi")
    pairs = a.join(b, "_mi").drop("_mi")
    return log_share_contributions(pairs, drivers).select("from_month", "to_month", "driver", "contribution")


def channel_quality(customers: DataFrame, orders: DataFrame, key: str = "customer_id",
                    channel: str = "acquisition_channel", value: str = "order_value_usd",
                    revenue: str = "fee_revenue_usd") -> DataFrame:
    """Per-customer totals, then channel sums and plain means; customers with no order are excluded."""
    per_customer = orders.groupBy(key).agg(
        F.count(F.lit(1)).alias("orders"), F.sum(value).alias("gmv"),
        F.coalesce(F.sum(revenue), F.lit(0.0)).alias("revenue"))
    return (per_customer.join(customers.select(key, channel), key)
            .groupBy(channel).agg(
                F.count(F.lit(1)).alias("customers"),
                F.sum("gmv").alias("total_gmv"), F.sum("revenue").alias("total_revenue"),
                F.avg("orders").alias("mean_orders_per_customer"), F.avg("gmv").alias("mean_gmv_per_customer"),
                F.avg("revenue").alias("mean_revenue_per_customer")))


def channel_mix_shift(customers: DataFrame, acquired: str = "acquired_at",
                      channel: str = "acquisition_channel") -> DataFrame:
    """Each channel's share of its monthly acquisition cohort, zero-filled over all channels."""
    counts = customers.groupBy(month_label(acquired).alias("cohort_month"), F.col(channel)).agg(
        F.count(F.lit(1)).alias("customers"))
    values = [r[0] for r in counts.select(channel).distinct().orderBy(channel).collect()]
    grid = counts.select("cohort_month").distinct().select(
        "cohort_month", F.explode(F.array(*[F.lit(v) for v in values])).alias(channel))
    filled = grid.join(counts, ["cohort_month", channel], "left").fillna(0, ["customers"])
    size = F.sum("customers").over(Window.partitionBy("cohort_month"))
    return filled.select("cohort_month", channel, F.col("customers").cast("long").alias("customers"),
                         F.round(F.col("customers") / size, 3).alias("share"))


def revenue_concentration(customers: DataFrame, orders: DataFrame, key: str = "customer_id",
                          acquired: str = "acquired_at", revenue: str = "fee_revenue_usd",
                          frac: float = 0.05) -> DataFrame:
    """Share of each cohort's revenue from customers with dense rank ≤ max(1, round(frac·n)).

    The rank runs over distinct revenue values per cohort (ties share a rank),
    numbered with the bucketed order so a large cohort is not sorted in one task.
    """
    # money sums are rounded to 1e-6 so equal amounts tie whatever order the partial sums were added in
    per_customer = (orders.groupBy(key).agg(F.round(F.coalesce(F.sum(revenue), F.lit(0.0)), 6).alias("revenue"))
                    .join(customers.select(key, month_label(acquired).alias("cohort_month")), key))
    values = per_customer.groupBy("cohort_month", "revenue").agg(F.count(F.lit(1)).alias("_c"))
    sizes = values.groupBy("cohort_month").agg(F.sum("_c").alias("n"))
    # distinct values per cohort: their row number in descending order is the dense rank
    ranked = with_global_order(values, [("revenue", False)], rank_col="_dr", partition_by=["cohort_month"]) \
        .join(sizes, "cohort_month")
    cutoff = F.greatest(F.lit(1), F.round(F.lit(frac) * F.col("n")))
    top = F.col("_dr") <= cutoff
    out = ranked.groupBy("cohort_month").agg(
        F.first("n").alias("n"),
        F.sum(F.when(top, F.col("_c")).otherwise(0)).alias("top_customers"),
        F.sum(F.col("revenue") * F.col("_c")).alias("cohort_revenue"),
        F.sum(F.when(top, F.col("revenue") * F.col("_c")).otherwise(0.0)).alias("top_revenue"))
    return out.select("cohort_month", F.col("n").cast("long"), F.col("top_customers").cast("long"),
                      "cohort_revenue", "top_revenue",
                      F.when(F.col("cohort_revenue") != 0, F.col("top_revenue") / F.col("cohort_revenue"))
                      .alias("top_share"))


# ---------------------------------------------------------------- governed metrics

MetricFn = Callable[[], Column]

METRIC_REGISTRY: dict[str, Callable[[dict], Column]] = {
    "gmv": lambda c: F.sum(c["value"]),
    "revenue": lambda c: F.coalesce(F.sum(c["revenue"]), F.lit(0.0)),
    "active_customers": lambda c: F.countDistinct(c["key"]),
    "orders": lambda c: F.count(F.lit(1)),
    "orders_per_customer": lambda c: F.count(F.lit(1)) / F.countDistinct(c["key"]),
    "avg_order_value": lambda c: F.sum(c["value"]) / F.count(F.lit(1)),
}


def governed_metrics(orders: DataFrame, by: Sequence[str | Column], names: Sequence[str] | None = None,
                     key: str = "customer_id", value: str = "order_value_usd",
                     revenue: str = "fee_revenue_usd") -> DataFrame:
    """Evaluate named catalog metrics at any grain in one aggregate; long output (by..., metric, value)."""
    names = list(names or METRIC_REGISTRY)
    unknown = [n for n in names if n not in METRIC_REGISTRY]
    if unknown:
        raise KeyError(f"unknown metrics: {unknown}")
    cols = {"key": key, "value": value, "revenue": revenue}
    agg = orders.groupBy(*by).agg(*[METRIC_REGISTRY[n](cols).cast("double").alias(n) for n in names])
    by_names = [c for c in agg.columns if c not in names]
    return agg.select(*by_names, F.inline(F.array(*[F.struct(F.lit(n).alias("metric"), F.col(n).alias("value"))
                                                     for n in names])))


# ---------------------------------------------------------------- profiles and distributions

def column_profile(df: DataFrame) -> DataFrame:
    """Type, null rate (4 dp) and exact non-null distinct count of every column, in one aggregate."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, field in enumerate(df.schema.fields):
        aggs.append(F.count(F.col(field.name)).alias(f"_nn{i}"))
        aggs.append(F.countDistinct(F.col(field.name)).alias(f"_d{i}"))
    wide = df.agg(*aggs)
    entries = [F.struct(F.lit(f.name).alias("column"), F.lit(f.dataType.simpleString()).alias("data_type"),
                        F.round(F.try_divide(F.col("_rows") - F.col(f"_nn{i}"), F.col("_rows")), 4).alias("null_rate"),
                        F.col(f"_d{i}").cast("long").alias("distinct_non_null"))
               for i, f in enumerate(df.schema.fields)]
    return wide.select(F.inline(F.array(*entries)))


def distribution_summary(df: DataFrame, value: str, by: Sequence[str]) -> DataFrame:
    """Mean, median, quartiles and p90 (linear interpolation) per group, from ranked order statistics."""
    from quillspark.operators.binning import grouped_exact_quantiles

    means = df.groupBy(*by).agg(F.avg(value).alias("mean"))
    qs = grouped_exact_quantiles(df, value, by, {"median": 0.5, "p25": 0.25, "p75": 0.75, "p90": 0.9})
    return means.join(qs, list(by), "left").select(*by, "mean", "median", "p25", "p75", "p90")


def histogram(df: DataFrame, value: str, by: Sequence[str], lo: float, hi: float, bins: int,
              clip: bool = True) -> DataFrame:
    """Equal-width counts on edges shared by all groups, zero-filled; the top edge joins the last bin."""
    v = F.least(F.col(value), F.lit(hi)) if clip else F.col(value)
    width = (hi - lo) / bins
    idx = F.least(F.floor((v - lo) / width), F.lit(bins - 1)).cast("long")
    counts = df.filter(v >= lo).filter(v <= hi).groupBy(*by, idx.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    grid = df.select(*by).distinct().select(*by, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(bins - 1).cast("long")))
                                             .alias("bin"))
    return grid.join(counts, [*by, "bin"], "left").fillna(0, ["count"])


def kernel_density(df: DataFrame, value: str, by: str, points: int = 50) -> DataFrame:
    """Gaussian kernel density per group on a shared grid from the overall min to max.

    Scott's bandwidth ``h = sd·n^(-1/5)`` per group; each group integrates to 1.
    The grid is small and broadcast; every row contributes to every grid point
    inside one aggregate, so the cost is rows × points with no shuffle of rows.
    """
    lo, hi = df.agg(F.min(value), F.max(value)).first()
    step = (hi - lo) / max(points - 1, 1) if lo is not None else 0.0
    stats = df.groupBy(by).agg(F.count(F.lit(1)).alias("_n"), F.stddev_samp(value).alias("_sd"))
    bw = stats.select(by, "_n", (F.col("_sd") * F.pow(F.col("_n"), -0.2)).alias("_h"))
    rows = df.select(by, F.col(value).alias("_v")).join(F.broadcast(bw), by)
    on_grid = rows.select(by, "_v", "_n", "_h", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("grid_index"))
    on_grid = on_grid.withColumn("x", F.lit(lo) + F.col("grid_index") * F.lit(step))
    contrib = on_grid.groupBy(by, "grid_index", "x").agg(
        F.sum(F.exp(-0.5 * F.pow((F.col("x") - F.col("_v")) / F.col("_h"), 2))).alias("_k"),
        F.first("_n").alias("_n"), F.first("_h").alias("_h"))
    return contrib.select(by, F.col("grid_index").cast("long"), "x",
                          (F.col("_k") / (F.col("_n") * F.col("_h") * F.lit(math.sqrt(2 * math.pi)))).alias("density"))


def rate_mix_shift(df: DataFrame, segment: str, outcome: str, period: Column, a, b,
                   total_label: str = "TOTAL") -> DataFrame:
    """Split the change in an outcome rate between periods a and b into mix and rate effects.

    mix = Δw·(r_a + r_b)/2 and rate = Δr·(w_a + w_b)/2 per segment; a segment
    absent from a period has weight 0 and rate 0. A total row holds the sums,
    whose total effect equals the change in the overall rate.
    """
    tagged = df.select(F.col(segment).alias("segment"), F.col(outcome).cast("double").alias("_y"),
                       period.alias("_p")).filter(F.col("_p").isin(a, b))
    per = tagged.groupBy("segment").agg(
        F.count_if(F.col("_p") == a).alias("_na"), F.count_if(F.col("_p") == b).alias("_nb"),
        F.sum(F.when(F.col("_p") == a, F.col("_y"))).alias("_ya"),
        F.sum(F.when(F.col("_p") == b, F.col("_y"))).alias("_yb"))
    totals = Window.partitionBy(F.lit(1))
    seg = per.select(
        "segment",
        (F.col("_na") / F.sum("_na").over(totals)).alias("weight_a"),
        (F.col("_nb") / F.sum("_nb").over(totals)).alias("weight_b"),
        F.coalesce(F.try_divide("_ya", "_na"), F.lit(0.0)).alias("rate_a"),
        F.coalesce(F.try_divide("_yb", "_nb"), F.lit(0.0)).alias("rate_b"))
    seg = seg.withColumn("mix_effect", (F.col("weight_b") - F.col("weight_a")) * (F.col("rate_a") + F.col("rate_b")) / 2) \
        .withColumn("rate_effect", (F.col("rate_b") - F.col("rate_a")) * (F.col("weight_a") + F.col("weight_b")) / 2) \
        .withColumn("total_effect", F.col("mix_effect") + F.col("rate_effect"))
    total = seg.agg(F.lit(total_label).alias("segment"),
                    F.sum("weight_a").alias("weight_a"), F.sum("weight_b").alias("weight_b"),
                    F.sum(F.col("weight_a") * F.col("rate_a")).alias("rate_a"),
                    F.sum(F.col("weight_b") * F.col("rate_b")).alias("rate_b"),
                    F.sum("mix_effect").alias("mix_effect"), F.sum("rate_effect").alias("rate_effect"),
                    F.sum("total_effect").alias("total_effect"))
    return seg.unionByName(total)


def segment_profile(df: DataFrame, segment: Sequence[str], features: Sequence[str], revenue: str) -> DataFrame:
    """Feature means, share of customers and share of revenue per segment.

    One grouped pass; the shares divide by window totals over the (few)
    segment rows, never over raw rows.
    """
    per = df.groupBy(*segment).agg(F.count(F.lit(1)).alias("customers"),
                                   *[F.avg(c).alias(f"mean_{c}") for c in features],
                                   F.coalesce(F.sum(revenue), F.lit(0.0)).alias("revenue"))
    whole = Window.partitionBy()
    total_rev = F.sum("revenue").over(whole)
    return per.select(*segment, F.col("customers").cast("long"),
                      (F.col("customers") / F.sum("customers").over(whole)).alias("share_of_customers"),
                      *[f"mean_{c}" for c in features], "revenue",
                      F.when(total_rev != 0, F.col("revenue") / total_rev).otherwise(F.lit(0.0)).alias("share_of_revenue"))
