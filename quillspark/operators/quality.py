"""Rater agreement, rater bias and control charts of daily quality rates."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quillspark.functions.stats import t_two_sided_p


def rater_agreement(df: DataFrame, a: str, b: str) -> dict:
    """Exact and within-one agreement, quadratic-weighted kappa and Pearson correlation of two raters.

    Kappa weights are squared differences of positions in the sorted list of
    labels seen in either column; only the label contingency table is collected.
    """
    pairs = df.select(F.col(a).alias("a"), F.col(b).alias("b")).filter(F.col("a").isNotNull() & F.col("b").isNotNull())
    stats = pairs.agg(F.count(F.lit(1)).alias("n"), F.avg((F.col("a") == F.col("b")).cast("double")).alias("exact"),
                      F.avg((F.abs(F.col("a") - F.col("b")) <= 1).cast("double")).alias("within"),
                      F.corr(F.col("a").cast("double"), F.col("b").cast("double")).alias("r")).first()
    table = pairs.groupBy("a", "b").count().collect()
    labels = sorted({r["a"] for r in table} | {r["b"] for r in table})
    pos = {v: i for i, v in enumerate(labels)}
    k = len(labels)
    obs = np.zeros((k, k))
    for r in table:
        obs[pos[r["a"]], pos[r["b"]]] += r["count"]
    kappa = None
    if k > 0 and obs.sum() > 0:
        obs /= obs.sum()
        exp = np.outer(obs.sum(1), obs.sum(0))
        w = (np.arange(k)[:, None] - np.arange(k)[None, :]) ** 2
        denom = (w * exp).sum()
        kappa = float(1 - (w * obs).sum() / denom) if denom > 0 else None
    r = stats["r"]
    pearson = None if r is None or np.isnan(r) else float(r)
    return {"pairs": int(stats["n"]), "exact_agreement": stats["exact"], "within_one": stats["within"],
            "quadratic_kappa": kappa, "pearson": pearson}


def rater_bias(df: DataFrame, a: str, b: str, by: str, all_label: str = "all") -> DataFrame:
    """Mean of b − a overall (with a one-sample t-test) and per group."""
    d = df.select(F.col(by).alias("_g"), (F.col(b) - F.col(a)).cast("double").alias("_d")).filter(F.col("_d").isNotNull())
    out = d.rollup("_g").agg(F.grouping("_g").alias("_all"), F.count(F.lit(1)).alias("pairs"),
                             F.avg("_d").alias("mean_bias"), F.stddev_samp("_d").alias("_sd"))
    t = F.try_divide(F.col("mean_bias"), F.col("_sd") / F.sqrt(F.col("pairs")))
    is_all = F.col("_all") == 1
    return out.select(
        F.when(is_all, F.lit(all_label)).otherwise(F.col("_g")).alias("category"), F.col("pairs").cast("long"),
        "mean_bias", F.when(is_all, t).alias("t_stat"),
        F.when(is_all, t_two_sided_p(t, F.col("pairs") - 1)).alias("p_value"))


def p_chart(daily: DataFrame, day: str, successes: str, n: str, reference: Column) -> DataFrame:
    """Pooled reference rate and daily three-sigma limits clipped to [0, 1]; flags only below the lower limit."""
    ref = daily.filter(reference).agg((F.sum(successes) / F.sum(n)).alias("p")).first()["p"]
    p = F.lit(ref).cast("double")
    sigma = F.sqrt(p * (1 - p) / F.col(n))
    rate = F.col(successes) / F.col(n)
    return daily.select(day, F.col(n).cast("long").alias("n"), F.col(successes).cast("long").alias("successes"),
                        rate.alias("rate"), p.alias("center"),
                        F.greatest(F.lit(0.0), p - 3 * sigma).alias("lcl"),
                        F.least(F.lit(1.0), p + 3 * sigma).alias("ucl")).withColumn("flagged", F.col("rate") < F.col("lcl"))


def first_sustained_run(flags: DataFrame, order: str, flag: str, min_run: int = 3) -> DataFrame:
    """First row of the first run of at least ``min_run`` consecutive flagged rows (gaps and islands).

    The input is one row per period (already aggregated), so the ordering
    window spans periods, not raw rows.
    """
    w = Window.orderBy(order)
    numbered = flags.select(order, flag, F.row_number().over(w).alias("_i"))
    runs = (numbered.filter(F.col(flag))
            .withColumn("_island", F.col("_i") - F.row_number().over(w))
            .groupBy("_island").agg(F.min(order).alias("onset_day"), F.count(F.lit(1)).alias("run_length"))
            .filter(F.col("run_length") >= min_run))
    first = runs.orderBy("onset_day").limit(1)
    spark = flags.sparkSession
    empty = spark.createDataFrame([(None, 0)], f"onset_day {flags.schema[order].dataType.simpleString()}, run_length bigint")
    return first.select("onset_day", F.col("run_length").cast("long")).unionByName(empty) \
        .orderBy(F.col("onset_day").asc_nulls_last()).limit(1)


def rates_by_day(df: DataFrame, day: str, success: Column, by: Sequence[str] = ()) -> DataFrame:
    """Per day: rows and successes."""
    return df.groupBy(*by, day).agg(F.count(F.lit(1)).alias("n"), F.count_if(success).alias("successes"))
