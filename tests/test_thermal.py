"""Thermal image jobs on the given images, unreadable ones included."""

from pyspark.sql import functions as F

from quillspark.plans import thermal
from quillspark.sources.tables import read_table


def test_every_image_is_listed_and_readable_ones_have_features(spark, small_root):
    got = thermal.thermal_hotspot_features(spark, small_root)
    images = read_table(spark, small_root, "thermal_images")
    assert got.count() == images.count()
    assert got.where("readable and (peak_x is null or max_intensity > 1 or hotspot_count < 1)").count() == 0
    assert got.where("not readable").count() == images.where(F.coalesce(F.size("pixels"), F.lit(-1)) != F.col("height") * F.col("width")).count()


def test_faults_are_told_from_healthy_images(spark, mid_root):
    rows = thermal.thermal_fault_classifier(spark, mid_root).collect()
    assert {r["is_fault"] for r in rows} == {0, 1} and rows[0]["accuracy"] > 0.6
