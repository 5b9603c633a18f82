"""Exact duplicates of texts, found by merging runs of text digests in a tree.

Every partition of the table makes a run: its distinct digests, each with the
smallest document that has it and the number of copies. In each round, groups
of neighbouring runs are exchanged and merged into one, which keeps the smallest
document and adds up the copies, until one run is left; its pieces lie spread
over all tasks by digest. A text held by a third of all rows is one entry per
run from the start, so no task ever meets its copies together. The answers go
back the same way: to the runs that hold the digest, and from there to the rows.
Everything is built-in column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quillspark.llm.tables import read_corpus, stored

#: Runs merged into one in each round.
RUNS_AT_ONCE = 16
#: What makes two texts the same: SHA-256, verified by length and by a checksum of another kind.
TEXT = ["digest", "size", "checksum"]


def normalised(text: Column) -> Column:
    """``text`` with every run of white space as one space; null as the empty text."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def _merged(runs: DataFrame) -> DataFrame:
    """One entry per run and text: its smallest document and the number of copies."""
    return runs.groupBy("run", *TEXT).agg(F.min("doc").alias("doc"), F.sum("copies").alias("copies"))


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Which document stands for each document's text, and how many share it.

    Returns one row per row of ``docs``: ``id_col``, keep_id (the smallest id
    of the equal texts), group_size, kept (whether this row is the one that
    stays) and text_sha256 of the text with its white space normalised. A null
    text equals an empty one. A null id counts as the smallest. Of repeated ids
    in one group, one row is kept, whichever comes first in the table. An empty
    table gives no rows; other columns of ``docs`` are ignored.
    """
    rows = stored(
        docs.select(F.struct(F.col(id_col).alias("id"), F.monotonically_increasing_id().alias("row")).alias("doc"),
                    F.spark_partition_id().alias("run"), normalised(F.col(text_col)).alias("words"))
        .select("doc", "run", F.unhex(F.sha2("words", 256)).alias("digest"), F.octet_length("words").alias("size"),
                F.xxhash64("words").alias("checksum")), "digests")
    first = _merged(rows.withColumn("copies", F.lit(1).cast("long")))
    merged, runs = first, (rows.agg(F.max("run")).first()[0] or 0) + 1
    while runs > 1:
        merged = _merged(merged.withColumn("run", F.call_function("div", "run", F.lit(RUNS_AT_ONCE))))
        runs = -(-runs // RUNS_AT_ONCE)
    shared = merged.where("copies > 1").select(*TEXT, F.col("doc").alias("keep"), "copies")
    answers = first.select("run", *TEXT).join(shared, TEXT)
    keep = F.coalesce("keep", "doc")
    return rows.join(answers, ["run", *TEXT], "left").select(
        F.col("doc.id").alias(id_col), keep["id"].alias("keep_id"), F.coalesce("copies", F.lit(1)).alias("group_size"),
        (keep["row"] == F.col("doc.row")).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"))


def document_copies(spark: SparkSession, root: str) -> DataFrame:
    """The document that stands for each text of the documents table."""
    return exact_duplicates(read_corpus(spark, root))
