"""Model fitting and decision helpers on MLlib: classifiers, calibration, cost thresholds, bundles.

Fits run on MLlib estimators (distributed gradient and tree statistics);
thresholds and evaluation reuse the one-scan operators in ``evaluation``.
"""

from __future__ import annotations

import json
import os
from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.feature import OneHotEncoder, StringIndexer
from pyspark.ml.regression import GBTRegressor, IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quillspark.operators import evaluation as E
from quillspark.session import new_work_path
from quillspark.sources.files import saved

ROWS_WORTH_A_TASK, ROWS_PER_TASK = 5_000, 1_000_000


def training_rows(df: DataFrame) -> DataFrame:
    """``df`` written once and cached in few even partitions, for fits that pass over it many times.

    Every pass costs a task per partition, and each task reports to the driver. So
    there are no more partitions than the cluster has cores, unless one would
    hold over a million rows, and a small table has fewer. Release the rows with
    ``unpersist``.
    """
    spark = df.sparkSession
    rows = saved(df, new_work_path(spark, "training-rows"))
    n = rows.count()
    parts = max(1, min(spark.sparkContext.defaultParallelism, -(-n // ROWS_WORTH_A_TASK)), -(-n // ROWS_PER_TASK))
    return (rows.coalesce(1) if parts == 1 else rows.repartition(parts)).persist()


def balanced_weights(df: DataFrame, label: str, out: str = "_weight") -> DataFrame:
    """Add class weights n / (2·n_class) so both classes carry equal total weight."""
    counts = {r[label]: r["count"] for r in df.groupBy(label).count().collect()}
    n = sum(counts.values())
    w = F.create_map(*[x for k, v in counts.items() for x in (F.lit(k), F.lit(n / (2.0 * v)))])[F.col(label)]
    return df.withColumn(out, w)


def classifier_pipeline(features: Sequence[str], label: str, kind: str = "gbt", weight: str | None = None,
                        **params) -> Pipeline:
    """Assemble features and fit a logistic regression (standardised), boosted trees or a random forest."""
    stages = [VectorAssembler(inputCols=list(features), outputCol="_raw", handleInvalid="keep")]
    if kind == "logistic":
        stages.append(StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True))
        est = LogisticRegression(featuresCol="_features", labelCol=label, regParam=params.get("reg", 0.0),
                                 elasticNetParam=params.get("elastic_net", 0.0),
                                 maxIter=params.get("max_iter", 100))
    else:
        stages[0].setOutputCol("_features")
        if kind == "gbt":
            est = GBTClassifier(featuresCol="_features", labelCol=label, maxDepth=params.get("depth", 3),
                                stepSize=params.get("rate", 0.1), maxIter=params.get("rounds", 50),
                                minInstancesPerNode=params.get("min_leaf", 1), subsamplingRate=params.get("subsample", 1.0),
                                seed=params.get("seed", 42))
        else:
            est = RandomForestClassifier(featuresCol="_features", labelCol=label, numTrees=params.get("trees", 100),
                                         maxDepth=params.get("depth", 5), minInstancesPerNode=params.get("min_leaf", 1),
                                         seed=params.get("seed", 42))
    if weight:
        est.setWeightCol(weight)
    est.setProbabilityCol("_prob").setRawPredictionCol("_rawpred").setPredictionCol("_pred")
    stages.append(est)
    return Pipeline(stages=stages)


def random_candidates(space: dict[str, tuple[str, float, float]], n: int, seed: int) -> list[dict]:
    """``n`` seeded draws of a parameter space; each entry is (``"log"`` or ``"linear"``, low, high)."""
    import numpy as np

    rng = np.random.default_rng(seed)
    out = []
    for _ in range(n):
        draw = {}
        for name, (scale, lo, hi) in space.items():
            u = float(rng.random())
            draw[name] = float(10 ** (np.log10(lo) + u * (np.log10(hi) - np.log10(lo)))) if scale == "log" \
                else lo + u * (hi - lo)
        out.append(draw)
    return out


def fit_concurrently(fits: dict, parallelism: int = 4) -> dict:
    """Run independent fitting callables from up to ``parallelism`` driver threads; results by the same keys.

    Each fit is made of Spark jobs, and jobs submitted from different threads
    share the cluster, so independent models (folds, arms, candidates) overlap
    their job overhead and small stages the way MLlib's tuning estimators do.
    """
    from concurrent.futures import ThreadPoolExecutor

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        futures = {k: pool.submit(f) for k, f in fits.items()}
        return {k: fut.result() for k, fut in futures.items()}


def time_series_cv_search(df: DataFrame, time: Column, cuts: Sequence, candidates: Sequence[dict], fit,
                          label: str, parallelism: int = 4) -> DataFrame:
    """Expanding-window cross-validation of each candidate; ROC AUC per fold, its mean and spread, and the best.

    Fold i trains on rows with ``time < cuts[i]`` and validates on
    ``cuts[i] <= time < cuts[i + 1]``, so a model never sees rows from after the
    period it is scored on. ``fit(train, params)`` returns a fitted pipeline
    whose positive-class probability is scored with ``positive_probability``.
    Every fit is a distributed MLlib job; up to ``parallelism`` fits are
    submitted at once from driver threads (as MLlib's ``CrossValidator`` does),
    and only the per-fold AUCs come back.
    """
    from concurrent.futures import ThreadPoolExecutor

    tasks = [(ci, params, fi) for ci, params in enumerate(candidates) for fi in range(len(cuts) - 1)]

    def run(task):
        ci, params, fi = task
        train = df.filter(time < F.lit(cuts[fi]))
        valid = df.filter((time >= F.lit(cuts[fi])) & (time < F.lit(cuts[fi + 1])))
        model = fit(train, params)
        auc = E.roc_auc(positive_probability(model, valid), label, "score").first()["auc"]
        return (ci, json.dumps(params, sort_keys=True), fi, str(cuts[fi]), None if auc is None else float(auc))

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        rows = list(pool.map(run, tasks))
    spark = df.sparkSession
    folds = spark.createDataFrame(rows, "candidate long, params string, fold long, validation_start string, auc double")
    summary = folds.groupBy("candidate").agg(F.avg("auc").alias("mean_auc"), F.stddev_pop("auc").alias("std_auc"))
    best = summary.orderBy(F.col("mean_auc").desc_nulls_last(), "candidate").first()["candidate"]
    return folds.join(summary, "candidate").withColumn("is_best", F.col("candidate") == F.lit(best)) \
        .orderBy("candidate", "fold")


def regressor_pipeline(numeric: Sequence[str], label: str, categorical: Sequence[str] = (), **params) -> Pipeline:
    """Boosted regression trees on numeric features and one-hot encoded categories.

    The category vocabularies are fitted with the model, on training rows only;
    an unseen category at scoring time gives all-zero indicators.
    """
    stages = []
    encoded = []
    for c in categorical:
        stages.append(StringIndexer(inputCol=c, outputCol=f"_{c}_idx", handleInvalid="keep", stringOrderType="alphabetAsc"))
        encoded.append(f"_{c}_oh")
    if categorical:
        stages.append(OneHotEncoder(inputCols=[f"_{c}_idx" for c in categorical], outputCols=encoded,
                                    handleInvalid="keep", dropLast=True))
    stages.append(VectorAssembler(inputCols=[*numeric, *encoded], outputCol="_features", handleInvalid="keep"))
    stages.append(GBTRegressor(featuresCol="_features", labelCol=label, predictionCol="prediction",
                               maxDepth=params.get("depth", 3), stepSize=params.get("rate", 0.05),
                               maxIter=params.get("rounds", 100), subsamplingRate=params.get("subsample", 0.8),
                               minInstancesPerNode=params.get("min_leaf", 1), seed=params.get("seed", 42)))
    return Pipeline(stages=stages)


def regression_metrics(df: DataFrame, label: str, prediction: str) -> dict:
    """R² (1 − residual / total sum of squares about the observed mean) and mean absolute error, one scan."""
    y, p = F.col(label).cast("double"), F.col(prediction).cast("double")
    row = df.agg(F.count(F.lit(1)).alias("n"), F.sum(y).alias("sy"), F.sum(y * y).alias("syy"),
                 F.sum(F.pow(y - p, 2)).alias("sse"), F.avg(F.abs(y - p)).alias("mae")).first()
    n = row["n"] or 0
    if n == 0:
        return {"r2": None, "mae": None, "rows": 0}
    sst = row["syy"] - row["sy"] * row["sy"] / n
    return {"r2": 1.0 - row["sse"] / sst if sst > 0 else None, "mae": row["mae"], "rows": n}


def linear_contributions(model: PipelineModel, features: Sequence[str]) -> list[tuple[str, Column]]:
    """Exact additive per-feature terms of a standardised logistic model's margin.

    Term = coefficient × (value − training mean) / training standard
    deviation, with a missing value at the mean (term 0); the margin is the
    intercept plus the sum of the terms. Constant features are left out.
    """
    scaler, lr = model.stages[1], model.stages[-1]
    mean, std, coef = scaler.mean.toArray(), scaler.std.toArray(), lr.coefficients.toArray()
    out = []
    for i, f in enumerate(features):
        if std[i] == 0:
            continue
        centred = F.coalesce(F.col(f).cast("double"), F.lit(float(mean[i]))) - F.lit(float(mean[i]))
        out.append((f, F.lit(float(coef[i])) * centred / F.lit(float(std[i]))))
    return out


def attribution_importance(df: DataFrame, terms: Sequence[tuple[str, Column]]) -> DataFrame:
    """Mean absolute contribution and its rank (1 = largest) per feature, in one aggregate pass."""
    means = df.agg(*[F.avg(F.abs(c)).alias(f"_m{i}") for i, (_, c) in enumerate(terms)]).first()
    rows = sorted(((name, float(means[f"_m{i}"] or 0.0)) for i, (name, _) in enumerate(terms)),
                  key=lambda r: (-r[1], r[0]))
    return df.sparkSession.createDataFrame([(n, v, k + 1) for k, (n, v) in enumerate(rows)],
                                           "feature string, mean_abs_contribution double, rank long")


def positive_probability(model: PipelineModel, df: DataFrame, out: str = "score") -> DataFrame:
    """Scores of the positive class as a double column."""
    scored = model.transform(df)
    return scored.withColumn(out, vector_to_array("_prob")[1]).drop("_raw", "_features", "_prob", "_rawpred", "_pred")


def fit_isotonic(validation: DataFrame, score: str, label: str):
    """Monotone map from score to probability fitted on validation rows."""
    data = validation.select(F.col(score).alias("_s"), F.col(label).cast("double").alias("_y"))
    assembled = VectorAssembler(inputCols=["_s"], outputCol="_sv").transform(data)
    return IsotonicRegression(featuresCol="_sv", labelCol="_y", predictionCol="_cal").fit(assembled)


def apply_isotonic(model, df: DataFrame, score: str, out: str = "calibrated") -> DataFrame:
    assembled = VectorAssembler(inputCols=[score], outputCol="_sv").transform(df)
    return model.transform(assembled).withColumnRenamed("_cal", out).drop("_sv")


def cleared_thresholds(score: Column, grid: Sequence[float]) -> Column:
    """How many of the ascending thresholds ``grid`` are ≤ ``score`` (all for NaN, none for NULL).

    Counted as len(grid) minus the thresholds above the score, with the
    two-level lookup of ``ranking.count_before``.
    """
    from quillspark.operators.ranking import count_before

    above = count_before(list(reversed(grid)), score, ascending=False)
    return F.when(score.isNull(), F.lit(0)).otherwise(F.lit(len(grid)) - above)


def cost_curve(df: DataFrame, label: str, score: str, miss_cost: Column, alarm_cost: Column,
               steps: int = 100) -> DataFrame:
    """Total cost of flagging score ≥ t for t on a 1/steps grid: missed positives and false alarms, one scan."""
    grid = [k / steps for k in range(1, steps)]
    cleared = cleared_thresholds(F.col(score), grid)
    y = F.col(label) == 1
    cells = df.groupBy(cleared.alias("cell")).agg(
        F.sum(F.when(y, miss_cost).otherwise(0.0)).alias("miss"), F.sum(F.when(~y, alarm_cost).otherwise(0.0)).alias("alarm"))
    spark = df.sparkSession
    ks = spark.range(1, steps).select(F.col("id").cast("int").alias("k"))
    c = F.broadcast(cells)
    missed = ks.join(c, F.col("cell") < F.col("k"), "left").groupBy("k").agg(F.coalesce(F.sum("miss"), F.lit(0.0)).alias("m"))
    alarms = ks.join(c, F.col("cell") >= F.col("k"), "left").groupBy("k").agg(F.coalesce(F.sum("alarm"), F.lit(0.0)).alias("a"))
    return missed.join(alarms, "k").select((F.col("k") / F.lit(float(steps))).alias("threshold"),
                                           (F.col("m") + F.col("a")).alias("cost"))


def best_threshold(curve: DataFrame) -> dict:
    """Lowest threshold of minimum cost and the saving against a threshold of one half."""
    rows = {round(r["threshold"], 6): r["cost"] for r in curve.collect()}
    best = min(rows, key=lambda t: (rows[t], t))
    half = rows.get(0.5)
    return {"threshold": best, "cost": rows[best], "cost_at_half": half,
            "saving_vs_half": (half - rows[best]) / half if half else None}


def evaluate_scores(df: DataFrame, label: str, score: str) -> dict:
    """ROC AUC, average precision, Brier score and base rate of a scored table.

    Labels and scores are kept while they are read several times, so the model scores each row once.
    """
    scored = df.select(label, score).persist()
    auc = E.roc_auc(scored, label, score).first()["auc"]
    ap = E.average_precision(scored, label, score).first()["average_precision"]
    row = scored.agg(F.avg(F.pow(F.col(score) - F.col(label), 2)).alias("brier"),
                     F.avg(F.col(label).cast("double")).alias("base")).first()
    scored.unpersist()
    return {"roc_auc": auc, "average_precision": ap, "brier": row["brier"], "base_rate": row["base"]}


def save_bundle(model: PipelineModel, metadata: dict, path: str) -> None:
    """Save the fitted pipeline and its metadata (features, threshold, metrics) together."""
    model.write().overwrite().save(os.path.join(path, "pipeline"))
    spark = __import__("pyspark.sql", fromlist=["SparkSession"]).SparkSession.getActiveSession()
    spark.createDataFrame([(json.dumps(metadata),)], "meta string").coalesce(1).write.mode("overwrite") \
        .text(os.path.join(path, "metadata"))


def load_bundle(spark, path: str) -> tuple[PipelineModel, dict]:
    model = PipelineModel.load(os.path.join(path, "pipeline"))
    meta = json.loads(spark.read.text(os.path.join(path, "metadata")).first()[0])
    return model, meta


def metrics_frame(spark, rows: Sequence[tuple[str, str, float | None]]) -> DataFrame:
    """Long (model, metric, value) table of fitted-model results."""
    return spark.createDataFrame([(m, k, None if v is None else float(v)) for m, k, v in rows],
                                 "model string, metric string, value double")
