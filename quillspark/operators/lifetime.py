"""Purchase-day summaries and early-life datasets for lifetime value models."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def purchase_days(orders: DataFrame, key: str = "customer_id", time: str = "order_ts",
                  value: str = "order_value_usd") -> DataFrame:
    """One row per customer and calendar purchase day with the day's total value."""
    return orders.groupBy(key, F.to_date(time).alias("day")).agg(F.sum(value).alias("day_total"))


def rfm_from_days(days: DataFrame, end: dt.date, key: str = "customer_id") -> DataFrame:
    """Frequency (repeat days), recency, age T and mean repeat-day value per customer."""
    per = days.groupBy(key).agg(
        F.count(F.lit(1)).alias("_n"), F.min("day").alias("_first"), F.max("day").alias("_last"),
        F.sum("day_total").alias("_sum"), F.min_by("day_total", "day").alias("_first_total"))
    return per.select(
        key, (F.col("_n") - 1).cast("long").alias("frequency"),
        F.datediff("_last", "_first").cast("long").alias("recency_days"),
        F.datediff(F.lit(end), "_first").cast("long").alias("t_days"),
        F.when(F.col("_n") > 1, (F.col("_sum") - F.col("_first_total")) / (F.col("_n") - 1))
        .otherwise(F.lit(0.0)).alias("monetary_value"))


def rfm_summary(orders: DataFrame, end: dt.date, key: str = "customer_id", time: str = "order_ts",
                value: str = "order_value_usd") -> DataFrame:
    """RFM summary on purchase days up to ``end``."""
    return rfm_from_days(purchase_days(orders, key, time, value), end, key)


def calibration_holdout(orders: DataFrame, cal_end: dt.date, end: dt.date, key: str = "customer_id",
                        time: str = "order_ts", value: str = "order_value_usd") -> DataFrame:
    """RFM up to ``cal_end`` beside distinct purchase days in (cal_end, end]."""
    days = purchase_days(orders, key, time, value)
    cal = rfm_from_days(days.filter(F.col("day") <= F.lit(cal_end)), cal_end, key)
    hold = (days.filter((F.col("day") > F.lit(cal_end)) & (F.col("day") <= F.lit(end)))
            .groupBy(key).agg(F.count(F.lit(1)).alias("holdout_purchase_days")))
    return (cal.join(hold, key, "left")
            .withColumn("holdout_purchase_days", F.coalesce("holdout_purchase_days", F.lit(0)).cast("long"))
            .withColumn("holdout_days", F.lit((end - cal_end).days).cast("long")))


def early_life_dataset(customers: DataFrame, orders: DataFrame, acquired_by: dt.date, early_days: int = 30,
                       horizon_days: int = 365, key: str = "customer_id", acquired: str = "acquired_at",
                       channel: str = "acquisition_channel", time: str = "order_ts", order_id: str = "order_id",
                       value: str = "order_value_usd") -> DataFrame:
    """Early orders and GMV, days to the second order (999 if none), reorder flag and horizon GMV.

    The second order is the second smallest (order time, order id) of the
    customer, found with two grouped minimums instead of a per-customer sort.
    """
    cust = customers.filter(F.to_date(acquired) <= F.lit(acquired_by)).select(key, acquired, channel)
    elapsed = (F.unix_micros(F.col(time).cast("timestamp")) - F.unix_micros(F.col(acquired).cast("timestamp")))
    o = (orders.select(key, time, order_id, value).join(cust.select(key, acquired), key)
         .withColumn("_days", F.floor(elapsed / F.lit(86_400_000_000)).cast("long"))
         .withColumn("_pos", F.struct(time, order_id)))
    firsts = o.groupBy(key).agg(F.min("_pos").alias("_first"))
    seconds = (o.join(firsts, key).filter(F.col("_pos") > F.col("_first"))
               .groupBy(key).agg(F.min_by("_days", "_pos").alias("_second_days")))
    sums = o.groupBy(key).agg(
        F.count_if(F.col("_days") <= early_days).alias("early_orders"),
        F.coalesce(F.sum(F.when(F.col("_days") <= early_days, F.col(value))), F.lit(0.0)).alias("early_gmv"),
        F.coalesce(F.sum(F.when(F.col("_days") < horizon_days, F.col(value))), F.lit(0.0)).alias("gmv_12m"))
    out = cust.join(sums, key, "left").join(seconds, key, "left")
    return out.select(
        key, channel,
        F.coalesce("early_orders", F.lit(0)).cast("long").alias("early_orders"),
        F.coalesce("early_gmv", F.lit(0.0)).alias("early_gmv"),
        F.coalesce("_second_days", F.lit(999)).cast("long").alias("days_to_second_order"),
        F.when(F.col("_second_days") <= early_days, 1).otherwise(0).cast("long").alias("reordered"),
        F.coalesce("gmv_12m", F.lit(0.0)).alias("gmv_12m"))


FREQUENCY_BUCKET_EDGES = (0, 1, 2, 3, 5, 8)


def frequency_bucket(frequency: Column, edges=FREQUENCY_BUCKET_EDGES) -> Column:
    """Left-closed bucket label of a repeat-purchase count: 0, 1, 2, 3-4, 5-7, 8+."""
    label = F.lit(f"{edges[-1]}+")
    for lo, hi in reversed(list(zip(edges[:-1], edges[1:]))):
        name = str(lo) if hi - lo == 1 else f"{lo}-{hi - 1}"
        label = F.when(frequency < hi, F.lit(name)).otherwise(label)
    return F.when(frequency >= edges[0], label)


def holdout_validation(scored: DataFrame, frequency: str = "frequency", actual: str = "holdout_purchase_days",
                       predicted: str = "predicted_purchase_days") -> DataFrame:
    """Actual against predicted holdout purchases per calibration-frequency bucket, with an ``all`` row.

    One grouped pass with ``rollup``: customers, mean actual, mean predicted and
    mean absolute error per bucket; the rollup's total row carries the overall MAE.
    """
    bucket = frequency_bucket(F.col(frequency))
    out = scored.withColumn("_bucket", bucket).rollup("_bucket").agg(
        F.count(F.lit(1)).alias("customers"),
        F.avg(F.col(actual).cast("double")).alias("actual_mean"),
        F.avg(F.col(predicted).cast("double")).alias("predicted_mean"),
        F.avg(F.abs(F.col(actual) - F.col(predicted))).alias("mean_abs_error"),
        F.grouping("_bucket").alias("_total"))
    return out.select(F.when(F.col("_total") == 1, F.lit("all")).otherwise(F.col("_bucket")).alias("frequency_bucket"),
                      F.col("customers").cast("long"), "actual_mean", "predicted_mean", "mean_abs_error")
