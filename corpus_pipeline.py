"""Preparation of a document table for training: five stages from raw texts to tokens.

Each stage takes and returns documents (doc_id, text, lang, source, n_chars);
the last one returns tokens. A stage's result is written to the shared work
folder before the next one starts, so a lost executor costs one stage's tasks.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillspark.llm import decontamination, language, line_overlap, near_duplicates, subwords
from quillspark.llm.tables import ENTRIES_TO_SEND, KEY, beside, keyed, read_corpus, stored


def _rows(docs: DataFrame) -> DataFrame:
    """The text beside one column ``row`` with everything else, so that no name can clash with a stage's own."""
    return docs.select(F.struct(*[F.col(c) for c in docs.columns if c != "text"], F.lit(0).alias("_")).alias("row"), "text")


def _documents(rows: DataFrame, docs: DataFrame) -> DataFrame:
    return rows.select(*(F.col("text") if c == "text" else F.col(f"row.{c}") for c in docs.columns))


def keep_known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop texts without a letter and fill in missing language labels; labels that are there stay as they are.

    Null texts go, repeated rows stay. Without a labelled text to learn from,
    every text with a letter stays, labelled as it came.
    """
    rows, model = _rows(docs), language.train(docs)
    if model is None:
        return _documents(rows.where(F.col("text").rlike(r"\p{L}")), docs)
    named = language.identify(rows, model).where(F.col("lang_pred") != language.UNKNOWN)
    filled = named.withColumn("row", F.col("row").withField("lang", F.coalesce("row.lang", "lang_pred")))
    return _documents(filled, docs)


def cut_shared_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut blocks of lines that an earlier document holds, and drop documents of which nothing is left.

    Null texts and repeated rows of one id stay as they are.
    """
    rows = _rows(docs).withColumn("doc_id", F.col("row.doc_id"))
    cut = line_overlap.without_shared_lines(rows).where((F.col("n_removed") == 0) | F.col("text").rlike(r"\S"))
    return _documents(cut.withColumn("row", F.col("row").withField("n_chars", F.length("text").cast("long"))), docs)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near duplicates.

    Of repeated rows one stays. Null texts resemble nothing and stay.
    """
    # the numbers that tell repeated rows apart depend on how files are split, so they are written before they are used
    rows = stored(_rows(docs).withColumn("number", F.monotonically_increasing_id()), "numbered")
    groups = near_duplicates.near_duplicates(rows.select(F.struct("row.doc_id", "number").alias("id"), "text"), id_col="id")
    kept = stored(groups.where("kept").select("id.number"), "kept")
    few = kept.count() <= ENTRIES_TO_SEND
    return _documents(rows.join(F.broadcast(kept) if few else kept, "number", "left_semi"), docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that contain the text of a benchmark item.

    Null texts stay; repeated rows stay or go together.
    """
    rows = keyed(_rows(docs).withColumn("id", F.col("row.doc_id")), "id", "text")
    leaks = decontamination.find_leaks(rows.select(F.struct(*KEY).alias("key"), "text"), read_corpus(spark, root, "benchmark"), id_col="key")
    leaks = stored(leaks.select("key.*").distinct(), "leaks")
    return _documents(beside(rows, leaks, leaks.count(), "left_anti"), docs)


def tokenize(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of every document, and whether they decode to the same text.

    A null text has the end id alone; repeated rows stay.
    """
    vocabulary = subwords.load_vocabulary(subwords.default_model())
    rows = docs.select(F.struct("doc_id", "lang", "source", F.xxhash64(F.coalesce("text", F.lit(""))).alias("check")).alias("row"), "text")
    return subwords.encode(rows, vocabulary, "row", decoded="text").select(
        "row.doc_id", "row.lang", "row.source", "ids", F.size("ids").cast("long").alias("n_tokens"),
        (F.xxhash64("text") == F.col("row.check")).alias("decodes_to_text"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language identification", keep_known_languages),
    ("line deduplication", cut_shared_lines),
    ("near deduplication", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents table under ``root``."""
    docs = read_corpus(spark, root)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
