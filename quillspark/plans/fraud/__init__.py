"""Card-payment fraud: velocity features, fraud rates, class balance, density and spend concentration."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillspark.functions.columns import month_label, unit_hash
from quillspark.operators import analytics as A
from quillspark.operators.ranking import top_fraction_share, with_global_order
from quillspark.session import new_work_path
from quillspark.sources.feeds import distinct_by_id
from quillspark.sources.files import saved
from quillspark.sources.tables import read_table

HOUR_US = 3_600_000_000
DAY_US = 86_400_000_000
SPLIT_SEED = 42
SPLIT_FRACTIONS = (("train", 0.6), ("validation", 0.2), ("test", 0.2))


def _txns(spark: SparkSession, root: str) -> DataFrame:
    return distinct_by_id(read_table(spark, root, "card_txns"), "txn_id", "ingested_at")


def fraud_rate_by_segment(spark: SparkSession, root: str) -> DataFrame:
    """Fraud rate and fraud amount per month, merchant category and device."""
    t = _txns(spark, root)
    return (t.groupBy(month_label("txn_ts").alias("txn_month"), "merchant_category", "device_type")
            .agg(F.count(F.lit(1)).alias("txns"), F.sum("is_fraud").alias("frauds"),
                 F.coalesce(F.sum(F.when(F.col("is_fraud") == 1, F.col("amount_usd"))), F.lit(0.0)).alias("fraud_amount"))
            .select("txn_month", "merchant_category", "device_type", "txns", "frauds",
                    (F.col("frauds") / F.col("txns")).alias("fraud_rate"), "fraud_amount"))


def fraud_crosstab(spark: SparkSession, root: str) -> DataFrame:
    """Zero-filled device by merchant-category table with row shares and fraud counts."""
    t = _txns(spark, root)
    counts = t.groupBy("device_type", "merchant_category").agg(F.count(F.lit(1)).alias("txns"),
                                                              F.sum("is_fraud").alias("frauds"))
    cats = [r[0] for r in counts.select("merchant_category").distinct().orderBy("merchant_category").collect()]
    grid = counts.select("device_type").distinct().select(
        F.col("device_type").alias("_dev"), F.explode(F.array(*[F.lit(c) for c in cats])).alias("_cat"))
    filled = grid.join(counts, grid["_dev"].eqNullSafe(counts["device_type"])
                       & (grid["_cat"] == counts["merchant_category"]), "left") \
        .select(F.col("_dev").alias("device_type"), F.col("_cat").alias("merchant_category"),
                F.coalesce("txns", F.lit(0)).alias("txns"), F.coalesce("frauds", F.lit(0)).alias("frauds"))
    from pyspark.sql import Window
    row_total = F.sum("txns").over(Window.partitionBy("device_type"))
    return filled.select("device_type", "merchant_category", F.col("txns").cast("long"),
                         (F.col("txns") / row_total).alias("row_share"), F.col("frauds").cast("long"))


def fraud_class_balance(spark: SparkSession, root: str) -> DataFrame:
    """Payments, frauds, fraud share and imbalance ratio per day and overall (day NULL)."""
    t = _txns(spark, root).withColumn("day", F.to_date("txn_ts"))
    out = t.rollup("day").agg(F.count(F.lit(1)).alias("txns"), F.sum("is_fraud").alias("frauds"))
    return out.select("day", "txns", "frauds", (F.col("frauds") / F.col("txns")).alias("fraud_share"),
                      F.try_divide(F.col("txns") - F.col("frauds"), F.col("frauds")).cast("double").alias("imbalance_ratio"))


def amount_density_by_class(spark: SparkSession, root: str) -> DataFrame:
    """Gaussian kernel density of log(1 + amount) for fraud and legitimate payments on one grid."""
    t = _txns(spark, root).select("is_fraud", F.log1p("amount_usd").alias("x"))
    return A.kernel_density(t, "x", "is_fraud", 50)


def top_spender_share(spark: SparkSession, root: str) -> DataFrame:
    """Share of card spend held by the top ten percent of customers."""
    spend = _txns(spark, root).groupBy("customer_id").agg(F.sum("amount_usd").alias("spend"))
    return top_fraction_share(spend, "spend", "customer_id", 0.1, clip_negative=True, use_ceil=True)


def stratified_split(spark: SparkSession, root: str) -> DataFrame:
    """Seeded 60/20/20 train, validation and test split of payments that keeps the fraud share in each part.

    Within each class rows are ordered by a seeded hash of the id and cut at
    exact fractions of the class size, so shares hold to one row and the split
    does not depend on partitioning.
    """
    t = _txns(spark, root).select("txn_id", "is_fraud", unit_hash(SPLIT_SEED, "txn_id").alias("_u"))
    sizes = {r["is_fraud"]: r["count"] for r in t.groupBy("is_fraud").count().collect()}
    ranked = with_global_order(t, [("_u", True), ("txn_id", True)], partition_by=["is_fraud"])
    n = F.create_map(*[x for k, v in sizes.items() for x in (F.lit(k), F.lit(v))])[F.col("is_fraud")]
    cut1 = F.round(n * SPLIT_FRACTIONS[0][1])
    cut2 = F.round(n * (SPLIT_FRACTIONS[0][1] + SPLIT_FRACTIONS[1][1]))
    split = F.when(F.col("_rank") <= cut1, "train").when(F.col("_rank") <= cut2, "validation").otherwise("test")
    return ranked.select("txn_id", "is_fraud", split.alias("split"))


# ---------------------------------------------------------------- fraud model and stream scoring

FRAUD_NUMERIC = ["amount_usd", "checkout_seconds", "account_age_days", "is_new_device", "billing_shipping_mismatch",
                 "ip_billing_country_mismatch", "txns_last_1h", "txns_last_24h", "amount_last_24h"]
FRAUD_TRAIN_END = "2024-07-01"
FRAUD_VALIDATION_END = "2024-10-01"
MISS_FIXED, ALARM_FIXED = 25.0, 3.0


def _indicator_columns(train: DataFrame) -> dict[str, list[str]]:
    return {c: [r[0] for r in train.select(c).filter(F.col(c).isNotNull()).distinct().orderBy(c).collect()]
            for c in ("device_type", "merchant_category")}


def _with_indicators(df: DataFrame, vocab: dict[str, list[str]], checkout_fill: float) -> DataFrame:
    cols = [F.when(F.col(c) == v, 1.0).otherwise(0.0).alias(f"{c}={v}") for c, vals in vocab.items() for v in vals]
    return df.select("*", *cols).withColumn("checkout_missing", F.col("checkout_seconds").isNull().cast("double")) \
        .withColumn("checkout_seconds", F.coalesce(F.col("checkout_seconds"), F.lit(checkout_fill)))


ANOMALY_FEATURES = ["log_amount", "checkout_seconds", "account_age_days", "is_new_device", "billing_shipping_mismatch",
                    "ip_billing_country_mismatch", "txns_last_1h", "txns_last_24h"]


VELOCITY_BANDS = [(0, 0, "0"), (1, 1, "1"), (2, 4, "2-4"), (5, None, "5+")]


HELD_OUT_FROM = "2024-09-15"
