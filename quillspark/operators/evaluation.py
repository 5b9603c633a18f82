"""Evaluation of scores against labels: ROC, precision–recall, gains, thresholds and costs.

Curves are built on distinct scores: rows are first aggregated to one row
per score with positive and negative counts, then cumulated with the bucketed
global order, so no step sorts raw rows in one task. Areas are single sums
over those rows (no lag across the whole table).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quillspark.operators.binning import exact_quantiles
from quillspark.operators.ranking import join_groups, with_global_order


def score_counts(df: DataFrame, label: str, score: str, by: Sequence[str] = ()) -> DataFrame:
    """One row per (group, distinct score) with positives and negatives."""
    y = F.col(label).cast("long")
    return (df.select(*by, F.col(score).cast("double").alias("score"), y.alias("_y"))
            .groupBy(*by, "score").agg(F.sum("_y").alias("pos"), F.sum(1 - F.col("_y")).alias("neg")))


def cumulative_counts(df: DataFrame, label: str, score: str, by: Sequence[str] = ()) -> DataFrame:
    """Per distinct score: tp and fp of predicting positive at score ≥ s, and the class totals."""
    counts = score_counts(df, label, score, by)
    cum = with_global_order(counts, [("score", False)], rank_col="_r", sums=["pos", "neg"], partition_by=by)
    totals = counts.groupBy(*by).agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    return join_groups(cum.select(*by, "score", "pos", "neg", F.col("cum_pos").alias("tp"), F.col("cum_neg").alias("fp")),
                       totals, list(by))


def roc_auc(df: DataFrame, label: str, score: str, by: Sequence[str] = ()) -> DataFrame:
    """Trapezoid area under the ROC curve per group (ties count half); NULL with one class."""
    cum = cumulative_counts(df, label, score, by)
    area = F.sum(F.col("neg") * (F.col("tp") - F.col("pos") / 2.0))
    return cum.groupBy(*by).agg(
        F.first("P").alias("_P"), F.first("N").alias("_N"), area.alias("_a")).select(
        *by, F.when((F.col("_P") > 0) & (F.col("_N") > 0), F.col("_a") / (F.col("_P") * F.col("_N"))).alias("auc"))


def roc_curve(df: DataFrame, label: str, score: str) -> DataFrame:
    """ROC points at every distinct score plus the (0, 0) point at +infinity, with the area on each row."""
    cum = cumulative_counts(df, label, score)
    spark = df.sparkSession
    auc = roc_auc(df, label, score).first()["auc"]
    pts = cum.select(F.col("score").alias("score_cut"),
                     F.try_divide(F.col("fp"), F.col("N")).alias("fpr"),
                     F.try_divide(F.col("tp"), F.col("P")).alias("tpr"))
    start = spark.createDataFrame([(float("inf"), 0.0, 0.0)], "score_cut double, fpr double, tpr double")
    return pts.unionByName(start).withColumn("auc", F.lit(auc).cast("double"))


def precision_recall(df: DataFrame, label: str, score: str, by: Sequence[str] = ()) -> DataFrame:
    """Precision and recall at every distinct score cut, and average precision Σ Δrecall·precision."""
    cum = cumulative_counts(df, label, score, by)
    prec = F.col("tp") / (F.col("tp") + F.col("fp"))
    pts = cum.select(*by, "score", "pos", "P", prec.alias("precision"),
                     F.try_divide(F.col("tp"), F.col("P")).alias("recall"))
    areas = pts.groupBy(*by).agg(F.when(F.max("P") > 0, F.sum(F.col("pos") * F.col("precision")) / F.max("P"))
                                 .alias("average_precision"))
    return join_groups(pts.select(*by, F.col("score").alias("score_cut"), "precision", "recall"), areas, list(by))


def average_precision(df: DataFrame, label: str, score: str, by: Sequence[str] = ()) -> DataFrame:
    """Average precision per group (NULL without positives)."""
    pr = precision_recall(df, label, score, by)
    return pr.groupBy(*by).agg(F.first("average_precision").alias("average_precision"))


def confusion_at(df: DataFrame, label: str, score: str, threshold: float) -> DataFrame:
    """Counts at score ≥ threshold, precision and recall (0 when undefined), accuracy, always-negative accuracy."""
    y, pred = F.col(label) == 1, F.col(score) >= threshold
    c = df.agg(F.count_if(y & pred).alias("tp"), F.count_if(~y & pred).alias("fp"),
               F.count_if(~y & ~pred).alias("tn"), F.count_if(y & ~pred).alias("fn"))
    n = F.col("tp") + F.col("fp") + F.col("tn") + F.col("fn")
    return c.select("tp", "fp", "tn", "fn",
                    F.coalesce(F.try_divide(F.col("tp"), F.col("tp") + F.col("fp")), F.lit(0.0)).alias("precision"),
                    F.coalesce(F.try_divide(F.col("tp"), F.col("tp") + F.col("fn")), F.lit(0.0)).alias("recall"),
                    F.try_divide(F.col("tp") + F.col("tn"), n).alias("accuracy"),
                    F.try_divide(F.col("tn") + F.col("fp"), n).alias("always_negative_accuracy"))


def recall_target_threshold(df: DataFrame, label: str, score: str, recall: float = 0.75) -> DataFrame:
    """Threshold at the positives' (1 − recall) quantile; precision and recall of score > threshold."""
    (t,) = exact_quantiles(df.filter(F.col(label) == 1), score, [1.0 - recall])
    y, pred = F.col(label) == 1, F.col(score) > F.lit(t)
    c = df.agg(F.count_if(y & pred).alias("tp"), F.count_if(pred).alias("pp"), F.count_if(y).alias("p"))
    return c.select(F.lit(t).cast("double").alias("threshold"),
                    F.coalesce(F.try_divide(F.col("tp"), F.col("pp")), F.lit(0.0)).alias("precision"),
                    F.coalesce(F.try_divide(F.col("tp"), F.col("p")), F.lit(0.0)).alias("recall"))


def threshold_costs(df: DataFrame, label: str, score: str, route_cost: float, miss_cost: float,
                    steps: int = 100) -> DataFrame:
    """Cost of routing rows with score ≥ t for t = 1/steps .. (steps−1)/steps in one scan.

    Every routed row pays ``route_cost``; every positive not routed pays
    ``miss_cost``. Rows are counted per grid cell (how many thresholds they
    clear), then cumulated over at most ``steps`` cells.
    """
    from quillspark.operators.models import cleared_thresholds

    grid = [k / steps for k in range(1, steps)]
    cleared = cleared_thresholds(F.col(score), grid)
    cells = df.groupBy(cleared.alias("cell")).agg(F.count(F.lit(1)).alias("n"), F.sum(F.col(label).cast("long")).alias("bad"))
    spark = df.sparkSession
    ks = spark.range(1, steps).select(F.col("id").cast("int").alias("k"))
    cells_b = F.broadcast(cells)
    routed = ks.join(cells_b, F.col("cell") >= F.col("k"), "left").groupBy("k").agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("routed"))
    missed = ks.join(cells_b, F.col("cell") < F.col("k"), "left").groupBy("k").agg(
        F.coalesce(F.sum("bad"), F.lit(0)).alias("missed"))
    total = df.count()
    out = routed.join(missed, "k").select(
        (F.col("k") / F.lit(float(steps))).alias("threshold"), F.col("routed").cast("long"), F.col("missed").cast("long"),
        (F.lit(route_cost) * F.col("routed") + F.lit(miss_cost) * F.col("missed")).cast("double").alias("cost"),
        (F.col("routed") / F.lit(float(total)) if total else F.lit(None).cast("double")).alias("routed_share"))
    best = out.agg(F.min_by("threshold", F.struct("cost", "threshold")).alias("_best")).first()["_best"]
    return out.withColumn("is_best", F.col("threshold") == F.lit(best))


def cumulative_gains(df: DataFrame, label: str, score: str, key: str, bins: int = 10) -> DataFrame:
    """Share of positives in the top round(n·b/bins) rows (half to even) and per-bin calibration."""
    base = df.select(F.col(key), F.col(score).cast("double").alias("_s"), F.col(label).cast("long").alias("_y"))
    n = base.count()
    tops = [int(round(n * b / bins)) for b in range(bins + 1)]
    ranked = with_global_order(base, [("_s", False), (key, True)], n_rows=n)
    arr = F.array(*[F.lit(t) for t in tops[1:]])
    decile = F.size(F.filter(arr, lambda t: t < F.col("_rank"))) + 1
    per = ranked.groupBy(decile.alias("decile")).agg(
        F.avg("_s").alias("mean_score"), F.avg("_y").alias("observed_rate"), F.sum("_y").alias("_pos"))
    totals = base.agg(F.sum("_y").alias("P"), F.avg(F.pow(F.col("_s") - F.col("_y"), 2)).alias("brier")).first()
    spark = df.sparkSession
    grid = spark.createDataFrame([(b, tops[b]) for b in range(bins + 1)], "decile int, top_rows bigint")
    w = Window.orderBy("decile").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = grid.join(per, "decile", "left").withColumn("_cum", F.sum(F.coalesce("_pos", F.lit(0))).over(w))
    P = totals["P"] or 0
    return out.select(F.col("decile").cast("long"), "top_rows",
                      (F.col("_cum") / F.lit(float(P)) if P else F.lit(0.0)).alias("gain"),
                      "mean_score", F.col("observed_rate").cast("double"),
                      F.lit(totals["brier"]).cast("double").alias("brier"))
