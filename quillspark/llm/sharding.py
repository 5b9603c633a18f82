"""Reproducible global shuffle into equally filled shards.

Rows are numbered 0 .. n-1 in the order of their id. A keyed Feistel network
permutes the numbers: it works on a grid just large enough for n, and a value
that lands outside 0 .. n-1 is permuted again until it is inside (cycle
walking), so the result is a permutation of the row numbers themselves. The
permuted number modulo the shard count is the row's shard, the quotient its
slot, both computable for any row number without looking at other rows.
Everything is built-in column expressions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quillspark.llm.tables import read_corpus, stored

FEISTEL_ROUNDS = 8
MAX_WALK = 16


def _quotient(number: Column, by: int) -> Column:
    return F.call_function("div", number, F.lit(by))


def feistel(number: Column, rows: int, columns: int, seed: int) -> Column:
    """Keyed permutation of 0 .. rows*columns-1, by alternately shifting one grid coordinate by a hash of the other."""

    def shift(at: Column, i: Column) -> Column:
        row = (at["r"] + F.pmod(F.xxhash64(F.lit(seed), i, at["c"]), F.lit(rows))) % F.lit(rows)
        column = (at["c"] + F.pmod(F.xxhash64(F.lit(seed), i, at["r"]), F.lit(columns))) % F.lit(columns)
        return F.when(i % 2 == 0, F.struct(at["r"].alias("r"), column.alias("c"))).otherwise(
            F.struct(row.alias("r"), at["c"].alias("c")))

    start = F.struct(_quotient(number, columns).alias("r"), (number % columns).alias("c"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(FEISTEL_ROUNDS - 1)), start, shift,
                       lambda at: at["r"] * columns + at["c"])


def permuted(number: Column, n: int, seed: int) -> Column:
    """Place of row ``number`` in a keyed permutation of 0 .. n-1.

    The grid exceeds n by fewer than sqrt(n) cells, so walks are short; a walk
    still outside after ``MAX_WALK`` steps (less likely than 1e-16 for any n)
    raises an error instead of giving two rows one place.
    """
    rows = max(1, math.isqrt(max(n - 1, 0)) + 1)
    columns = max(1, -(-n // rows))
    first = feistel(number, rows, columns, seed)
    if rows * columns == n or n == 0:
        return first
    inside = F.aggregate(F.sequence(F.lit(1), F.lit(MAX_WALK)), first,
                         lambda at, _: F.when(at < n, at).otherwise(feistel(at, rows, columns, seed)))
    return F.transform(F.array(inside), lambda at: F.when(at < n, at).otherwise(
        F.raise_error(F.lit("a cycle walk did not end; choose another seed")).cast("long")))[0]


def numbered(df: DataFrame, order: list[str]) -> DataFrame:
    """Add ``row_number`` 0 .. n-1 over all rows in the order of ``order`` (nulls first).

    Rows are range-partitioned, sorted within partitions and stored; a row's
    number is its place in its partition plus the rows of earlier partitions,
    a table with one row per partition. Rows that tie on ``order`` are spread
    by their position in the input.
    """
    placed = (df.withColumn("_tie", F.monotonically_increasing_id())
              .repartitionByRange(*[F.col(c) for c in [*order, "_tie"]])
              .sortWithinPartitions(*order, "_tie").drop("_tie")
              .withColumn("_part", F.spark_partition_id())
              .withColumn("_place", F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)))
    placed = stored(placed, "row-numbers")
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy("_part").count().select(
        "_part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"))
    return (placed.join(F.broadcast(starts), "_part")
            .withColumn("row_number", F.col("_start") + F.col("_place")).drop("_part", "_place", "_start"))


def shuffled_shards(docs: DataFrame, shards: int = 16, seed: int = 20240611, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """Shard and slot of every document under a reproducible global shuffle.

    Returns ``id_col``, size (UTF-8 bytes of the text plus one; a null text
    has none), text_crc32, law ("rows": shard sizes differ by at most one
    row), shard, slot (0, 1, 2, ... within the shard) and a null grown_shard.
    The result depends on the rows, the seed and the shard count only: rows
    with the same id are ordered by checksum and size, and rows equal in all
    three are interchangeable. An empty table gives no rows; other columns of
    ``docs`` are ignored.
    """
    text = F.col(text_col)
    rows = docs.select(F.col(id_col), (F.coalesce(F.octet_length(text), F.lit(0)) + F.lit(1).cast("long")).alias("size"),
                       F.crc32(F.coalesce(text, F.lit("")).cast("binary")).alias("text_crc32"))
    rows = numbered(rows, [id_col, "text_crc32", "size"])
    place = permuted(F.col("row_number"), rows.count(), seed)
    return (rows.withColumn("_place", place)
            .select(id_col, "size", "text_crc32", F.lit("rows").alias("law"),
                    (F.col("_place") % shards).cast("int").alias("shard"), _quotient(F.col("_place"), shards).alias("slot"),
                    F.lit(None).cast("int").alias("grown_shard")))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Sixteen training shards of the documents table, shuffled across the whole corpus."""
    return shuffled_shards(read_corpus(spark, root))
