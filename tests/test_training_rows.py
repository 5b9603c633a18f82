"""Rows that fits and evaluations pass over many times are worked out once."""

from pyspark.sql import functions as F

from quillspark.operators import models as ML


def test_partitions_follow_the_rows_and_not_the_shuffle(spark, monkeypatch):
    rows = spark.range(100).select("id", (F.col("id") % 7).alias("a=b c")).repartition(64)
    small = ML.training_rows(rows)
    assert small.rdd.getNumPartitions() == 1 and small.exceptAll(rows).count() == 0 and small.count() == 100
    monkeypatch.setattr(ML, "ROWS_WORTH_A_TASK", 10)
    assert ML.training_rows(rows).rdd.getNumPartitions() == spark.sparkContext.defaultParallelism
    monkeypatch.setattr(ML, "ROWS_PER_TASK", 5)
    assert ML.training_rows(rows).rdd.getNumPartitions() == 20


def counted(spark):
    """A counter, and a function that returns a number as it is and counts each call."""
    calls = spark.sparkContext.accumulator(0)

    def same(x):
        calls.add(1)
        return x
    return calls, F.udf(same, "double")


def test_evaluation_scores_each_row_once(spark):
    calls, same = counted(spark)
    scored = spark.range(200).select((F.col("id") % 3 == 0).cast("int").alias("y"), same(F.col("id") / 200).alias("score"))
    got = ML.evaluate_scores(scored, "y", "score")
    assert calls.value == 200 and 0.4 < got["roc_auc"] < 0.6 and abs(got["base_rate"] - 67 / 200) < 1e-12
