"""Thermal images of components: hotspot features, a fault classifier and how well the hottest pixel marks a fault."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillspark.functions.columns import unit_hash
from quillspark.operators import images as IM
from quillspark.sources.tables import read_table

HOT_PERCENTILE = 90.0
SEED = 5


def thermal_hotspot_features(spark: SparkSession, root: str) -> DataFrame:
    """Scaled intensity, hotspot regions above the 90th percentile and peak location of every image.

    Images whose pixels cannot be read are listed with readable false and no features.
    """
    images = read_table(spark, root, "thermal_images").withColumn(
        "readable", IM.readable(F.col("pixels"), F.col("height"), F.col("width")))
    whole = images.filter("readable")
    vmin, vmax = IM.intensity_limits(whole, "pixels")
    feats = IM.hotspot_features(whole, "image_id", vmin, vmax, HOT_PERCENTILE)
    return images.select("image_id", "component", "is_fault", "readable").join(feats, "image_id", "left")


def thermal_peak_localization(spark: SparkSession, root: str) -> DataFrame:
    """Distance from the hottest pixel to the marked fault, per component and in all, beside that of a random guess."""
    faults = IM.peak_errors(read_table(spark, root, "thermal_images").filter("is_fault = 1"))
    measures = [F.count("error_px").alias("images"), F.count_if(F.col("error_px").isNull()).alias("unreadable_images"),
                F.avg("error_px").alias("mean_error_px"), F.median("error_px").alias("median_error_px"),
                F.avg("guess_error_px").alias("guess_error_px")]
    return faults.groupBy("component").agg(*measures).union(
        faults.agg(*measures).select(F.lit("all").alias("component"), "*"))


def thermal_fault_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Random-forest fault classifier on hotspot and intensity features; holdout accuracy and per-class recall."""
    from pyspark.ml.classification import RandomForestClassifier
    from pyspark.ml.feature import VectorAssembler

    feats = thermal_hotspot_features(spark, root).filter("readable")
    cols = ["hotspot_count", "largest_area", "largest_eccentricity", "largest_centre_distance", "max_intensity",
            "mean_intensity", "peak_x", "peak_y"]
    data = VectorAssembler(inputCols=cols, outputCol="_x").transform(
        feats.withColumn("_u", unit_hash(SEED, "image_id")).withColumn("_y", F.col("is_fault").cast("double")))
    train, test = data.filter(F.col("_u") < 0.75), data.filter(F.col("_u") >= 0.75)
    model = RandomForestClassifier(featuresCol="_x", labelCol="_y", numTrees=100, maxDepth=6, seed=SEED).fit(train)
    pred = model.transform(test)
    per_class = pred.groupBy("is_fault").agg(F.count(F.lit(1)).alias("images"),
                                          F.avg((F.col("prediction") == F.col("_y")).cast("double")).alias("recall"))
    acc = pred.agg(F.avg((F.col("prediction") == F.col("_y")).cast("double"))).first()[0]
    return per_class.select(F.col("is_fault").cast("long"), "images", "recall", F.lit(acc).alias("accuracy"))
