"""Shopper segmentation and offer targeting: k-means and Gaussian-mixture segments, propensity and budget policies."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.ml.clustering import GaussianMixture, KMeans
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quillspark.functions.columns import unit_hash
from quillspark.operators import models as ML
from quillspark.operators.models import fit_concurrently
from quillspark.operators.ranking import with_global_order
from quillspark.sources.feeds import completed_orders
from quillspark.sources.tables import read_table

AS_OF = dt.date(2024, 12, 31)
RFM = ["recency_days", "frequency", "monetary"]
SEGMENT_NAMES = ["Top customers", "Engaged", "Steady", "Occasional", "Lapsing", "Dormant"]
KS = range(2, 8)
GMM_KS = range(2, 7)
SEED = 42
BUDGET = 0.2


def shopper_rfm(spark: SparkSession, root: str) -> DataFrame:
    """Recency (days since last order, or since acquisition), order count and spend per shopper."""
    orders = completed_orders(read_table(spark, root, "purchases"))
    per = orders.groupBy("customer_id").agg(F.max("order_ts").alias("_last"), F.count(F.lit(1)).alias("frequency"),
                                            F.sum("order_value_usd").alias("monetary"))
    shoppers = read_table(spark, root, "shoppers")
    return shoppers.join(per, "customer_id", "left").select(
        "customer_id", "acquisition_channel", "city_tier", "employment_type", "offer_sent", "responded",
        F.datediff(F.lit(AS_OF), F.to_date(F.coalesce("_last", "acquired_at"))).cast("double").alias("recency_days"),
        F.coalesce("frequency", F.lit(0)).cast("double").alias("frequency"),
        F.coalesce("monetary", F.lit(0.0)).alias("monetary"),
        F.datediff(F.lit(AS_OF), F.to_date("acquired_at")).cast("double").alias("tenure_days"))


def standardized(df: DataFrame, cols, log_cols) -> DataFrame:
    """log1p where asked, then z-scores with the population standard deviation."""
    t = df.select("*", *[(F.log1p(c) if c in log_cols else F.col(c)).alias(f"_z_{c}") for c in cols])
    stats = t.agg(*[F.avg(f"_z_{c}").alias(f"m_{c}") for c in cols], *[F.stddev_pop(f"_z_{c}").alias(f"s_{c}") for c in cols]).first()
    for c in cols:
        sd = stats[f"s_{c}"] or 1.0
        t = t.withColumn(f"_z_{c}", (F.col(f"_z_{c}") - F.lit(stats[f"m_{c}"])) / F.lit(sd))
    return VectorAssembler(inputCols=[f"_z_{c}" for c in cols], outputCol="_features").transform(t)


def name_segments(df: DataFrame, segment: str) -> DataFrame:
    """Name clusters by the sum of average ranks (recency rising, frequency and spend falling)."""
    prof = df.groupBy(segment).agg(*[F.avg(c).alias(c) for c in RFM])
    def rank(c: str, asc: bool):
        return F.rank().over(Window.orderBy(F.col(c).asc() if asc else F.col(c).desc()))

    def ties(c: str):
        return F.count(F.lit(1)).over(Window.partitionBy(c))

    scored = prof.select(segment, (rank("recency_days", True) + (ties("recency_days") - 1) / 2
                                   + rank("frequency", False) + (ties("frequency") - 1) / 2
                                   + rank("monetary", False) + (ties("monetary") - 1) / 2).alias("_score"))
    ordered = scored.withColumn("_pos", F.row_number().over(Window.orderBy("_score", segment)))
    k, n = ordered.count(), len(SEGMENT_NAMES)
    # names are spread over the whole list, so the strongest segment has the first and the weakest the last for every k
    places = [round(i * (n - 1) / max(k - 1, 1)) for i in range(k)]
    names = [SEGMENT_NAMES[p] for p in places] if k <= n else [f"Segment {i + 1}" for i in range(k)]
    label = F.element_at(F.array(*[F.lit(name) for name in names]), F.col("_pos").cast("int"))
    return df.join(ordered.select(segment, label.alias("segment_name")), segment)


def shopper_segments(spark: SparkSession, root: str) -> DataFrame:
    """K-means segments on log-scaled recency, frequency and spend, k chosen by silhouette, named by rank."""
    data = ML.training_rows(standardized(shopper_rfm(spark, root), RFM, ["frequency", "monetary"]))
    evaluator = ClusteringEvaluator(featuresCol="_features", predictionCol="segment")

    def fit(k: int):
        def run():
            model = KMeans(featuresCol="_features", predictionCol="segment", k=k, seed=SEED, maxIter=50).fit(data)
            return model, evaluator.evaluate(model.transform(data))
        return run

    # one independent fit per k; the choice below still walks k in order
    fits = fit_concurrently({k: fit(k) for k in KS})
    best = None
    for k in KS:
        model, sil = fits[k]
        if best is None or sil > best[0]:
            best = (sil, k, model)
    sil, k, model = best
    out = model.transform(data).select("customer_id", *RFM, "segment")
    named = name_segments(out, "segment")
    data.unpersist()
    return named.select("customer_id", *RFM, F.col("segment").cast("long"), "segment_name",
                        F.lit(k).cast("long").alias("k"), F.lit(sil).alias("silhouette"))


def shopper_segment_profile(spark: SparkSession, root: str) -> DataFrame:
    """Who is in each k-means shopper segment: size, mean recency, frequency and spend, and share of revenue."""
    from quillspark.operators.analytics import segment_profile

    return segment_profile(shopper_segments(spark, root), ["segment", "segment_name"], RFM, "monetary")


def shopper_mixture_segments(spark: SparkSession, root: str) -> DataFrame:
    """Gaussian-mixture segments with the number of components chosen by the lowest BIC."""
    data = ML.training_rows(standardized(shopper_rfm(spark, root), RFM, ["frequency", "monetary"]))
    n, d = data.count(), len(RFM)
    models = fit_concurrently({k: (lambda k=k: GaussianMixture(featuresCol="_features", predictionCol="component",
                                                               probabilityCol="_p", k=k, seed=SEED,
                                                               maxIter=100).fit(data)) for k in GMM_KS})
    best = None
    for k in GMM_KS:
        model = models[k]
        params = k * (d + d * (d + 1) / 2) + k - 1
        bic = -2 * model.summary.logLikelihood + params * math.log(n)
        if best is None or bic < best[0]:
            best = (bic, k, model)
    bic, k, model = best
    out = model.transform(data).select("customer_id", *RFM, F.col("component").cast("long"),
                                       F.array_max(vector_to_array("_p")).alias("probability"))
    data.unpersist()
    return out.withColumn("k", F.lit(k).cast("long")).withColumn("bic", F.lit(bic))


def _with_propensity(spark: SparkSession, root: str) -> tuple[DataFrame, float | None]:
    """Every shopper with the calibrated chance to respond to an offer, and the model's AUC on offered shoppers held out."""
    rfm = shopper_rfm(spark, root)
    vocab = {c: [r[0] for r in rfm.select(c).filter(F.col(c).isNotNull()).distinct().orderBy(c).collect()]
             for c in ("acquisition_channel", "city_tier")}
    feats = ML.training_rows(rfm.select("*", *[F.when(F.col(c) == v, 1.0).otherwise(0.0).alias(f"{c}={v}")
                                               for c, vals in vocab.items() for v in vals]))
    features = RFM + ["tenure_days"] + [f"{c}={v}" for c, vals in vocab.items() for v in vals]
    offered = feats.filter((F.col("offer_sent") == 1) & F.col("responded").isNotNull()).withColumn("_u", unit_hash(SEED, "customer_id"))
    train, calibration, held = offered.filter("_u < 0.6"), offered.filter("_u >= 0.6 and _u < 0.8"), offered.filter("_u >= 0.8")
    model = ML.classifier_pipeline(features, "responded", "gbt", depth=3, rate=0.1, rounds=30).fit(train)
    iso = ML.fit_isotonic(ML.positive_probability(model, calibration), "score", "responded")
    scored = ML.apply_isotonic(iso, ML.positive_probability(model, feats), "score", "propensity")
    return scored, ML.evaluate_scores(ML.positive_probability(model, held), "responded", "score")["roc_auc"]


def offer_propensity_targeting(spark: SparkSession, root: str) -> DataFrame:
    """Offer-response propensity trained on offered shoppers, scored for all, and budget targeting policies.

    Policies pick the top 20% of shoppers by propensity, by spend, or at
    random (budget × mean propensity); expected responders are the sum of
    propensities of the picked shoppers.
    """
    scored, auc = _with_propensity(spark, root)
    scored = scored.persist()
    n, mean = scored.agg(F.count("*"), F.avg("propensity")).first()
    budget = round(BUDGET * n)
    rows = []
    for policy, col in (("propensity", "propensity"), ("top_spenders", "monetary")):
        ranked = with_global_order(scored.select("customer_id", "propensity", "monetary"), [(col, False), ("customer_id", True)],
                                   n_rows=n)
        expected = ranked.filter(F.col("_rank") <= budget).agg(F.sum("propensity")).first()[0] or 0.0
        rows.append((policy, budget, float(expected)))
    rows.append(("random", budget, float(budget * (mean or 0.0))))
    base = rows[-1][2]
    out = spark.createDataFrame([(p, b, e, (e / base - 1) if base else None) for p, b, e in rows],
                                "policy string, audience bigint, expected_responders double, lift_vs_random double")
    scored.unpersist()
    return out.withColumn("validation_roc_auc", F.lit(auc).cast("double"))


RECENT_SPEND_FROM = dt.date(2024, 10, 3)


def segment_mix(shoppers: DataFrame, segment: str, policies: dict[str, str], budget: int) -> DataFrame:
    """Segments of all shoppers ('population') and of the ``budget`` best ones by each policy's column, ties to smaller ids."""
    chosen = shoppers.select(F.lit("population").alias("policy"), segment)
    for policy, column in policies.items():
        ranked = with_global_order(shoppers.select("customer_id", segment, column), [(column, False), ("customer_id", True)])
        chosen = chosen.union(ranked.where(F.col("_rank") <= budget).select(F.lit(policy), segment))
    counts = chosen.groupBy("policy", segment).agg(F.count("*").alias("customers"))
    every = shoppers.select(segment).distinct().withColumn("policy", F.explode(F.array(*[F.lit(p) for p in ("population", *policies)])))
    full = every.join(counts, ["policy", segment], "left").fillna(0, ["customers"])
    audience = F.sum("customers").over(Window.partitionBy("policy"))
    return full.select("policy", F.col(segment).alias("segment"), audience.alias("audience"), "customers",
                       F.coalesce(F.try_divide("customers", audience), F.lit(0.0)).alias("share"))


def targeting_segment_mix(spark: SparkSession, root: str) -> DataFrame:
    """Which mixture segments each budget targeting policy reaches, beside their share of all shoppers."""
    recent = completed_orders(read_table(spark, root, "purchases")).where(F.to_date("order_ts").between(F.lit(RECENT_SPEND_FROM), F.lit(AS_OF)))
    spend = recent.groupBy("customer_id").agg(F.sum("order_value_usd").alias("spend"))
    segments = name_segments(shopper_mixture_segments(spark, root), "component").select("customer_id", "segment_name")
    shoppers = (_with_propensity(spark, root)[0].select("customer_id", "propensity").join(segments, "customer_id")
                .join(spend, "customer_id", "left").fillna(0.0, ["spend"]).persist())
    return segment_mix(shoppers, "segment_name", {"top_spend": "spend", "model_ranked": "propensity"}, round(BUDGET * shoppers.count()))
