"""Choice of documents that resemble a target text collection, by importance resampling.

Words and word pairs fall into hash buckets. A bucket's gain is the logarithm
of how much more frequent it is in the target than in the corpus, a document's
weight the mean gain of its features, and random noise added to the weights
turns the highest scores into a weighted draw without replacement.

Many lines of a corpus repeat. No feature but a pair of words on either side of
a line break reaches beyond its line, so the corpus is counted by distinct
lines, each once and times its occurrences, and the pairs across line breaks
are added.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillspark.llm.sharding import numbered
from quillspark.llm.tables import read_corpus, stored

BUCKETS = 10_000
#: Bytes of one text that are split into words at a time.
PIECE = 1_000_000
#: A-Z become a-z, and every ASCII character but letters and digits a space; other characters are parts of words.
_WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))


def feature_buckets(text: bytes) -> Iterator[np.ndarray]:
    """Buckets of all words and pairs of neighbouring words of a text, piece by piece."""
    text = text.translate(_WORD_BYTES)
    start, before = 0, []
    while start < len(text):
        end = text.find(b" ", start + PIECE)
        end = len(text) if end < 0 else end
        words = text[start:end].split()
        if words:
            single = list(map(crc32, words))
            # a checksum goes on from that of the first word over the blank and the second
            pairs = map(crc32, [b" " + w for w in words[1 - len(before):]], before + single)
            yield np.array([*single, *pairs]) % BUCKETS
            before = single[-1:]
        start = end


def line_break_buckets(text: bytes) -> np.ndarray:
    """Buckets of the word pairs of a text that have a line break between them."""
    lines = [line for line in (part.translate(_WORD_BYTES).strip() for part in text.split(b"\n")) if line]
    return np.array([crc32(a.rsplit(None, 1)[-1] + b" " + b.split(None, 1)[0]) for a, b in zip(lines, lines[1:])], np.int64) % BUCKETS


def _totals(batches: Iterator[pa.RecordBatch], buckets: Callable[[bytes], Iterator[np.ndarray]]) -> Iterator[pa.RecordBatch]:
    """Features per bucket over all batches of (text, times) rows."""
    totals = np.zeros(BUCKETS, np.int64)
    for batch in batches:
        for text, times in zip(batch.column(0), batch.column(1).to_numpy()):
            for part in buckets(text.as_buffer().to_pybytes()):
                np.add.at(totals, part, times)
    used = np.flatnonzero(totals)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(totals[used])], ["bucket", "features"])


def feature_counts(texts: DataFrame, text_col: str = "text") -> np.ndarray:
    """How many features of all texts fall into each bucket."""
    whole = texts.where(F.col(text_col).isNotNull()).select(F.col(text_col).alias("text"))
    lines = whole.select(F.explode(F.split("text", "\n")).alias("line")).groupBy("line").agg(F.count("*").alias("times"))
    within = lines.where("line != ''").select(F.col("line").cast("binary"), "times").mapInArrow(
        lambda batches: _totals(batches, feature_buckets), "bucket long, features long")
    across = whole.where(F.col("text").contains("\n")).select(F.col("text").cast("binary"), F.lit(1).alias("times")).mapInArrow(
        lambda batches: _totals(batches, lambda text: [line_break_buckets(text)]), "bucket long, features long")
    counts = np.zeros(BUCKETS, np.int64)
    for bucket, features in within.union(across).groupBy("bucket").agg(F.sum("features")).collect():
        counts[bucket] = features
    return counts


def gains(target: np.ndarray, corpus: np.ndarray) -> np.ndarray:
    """Thousandths by which a feature of each bucket raises the log-likelihood of the target against the corpus."""
    all_target, all_corpus = int(target.sum()) + BUCKETS, int(corpus.sum()) + BUCKETS
    return np.array([math.floor(1000 * math.log((t + 1) * all_corpus / ((s + 1) * all_target)))
                     for t, s in zip(target.tolist(), corpus.tolist())], np.int64)


def importance_sample(docs: DataFrame, target: DataFrame, percent: int = 25, min_words: int = 20, seed: int = 7,
                      id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Draw ``percent`` of the documents, those that resemble ``target`` with a higher chance.

    Returns every row's ``id_col``, n_features, weight (mean gain of its
    features in thousandths, rounded down), score (weight plus noise that the
    seed and the id decide) and rank: 1, 2, 3 ... for the drawn documents, from
    the highest score on, null for the others. Documents of fewer than
    ``min_words`` words are never drawn. Ties go to the smaller id, a null id
    being the smallest, and among repeated ids to rows in the table's order. A
    null text has no features, a text without features has weight 0. Empty
    tables give no rows (``docs``) or count as a target without words. Other
    columns are ignored. Both tables need a column ``text_col``.
    """
    gain = docs.sparkSession.sparkContext.broadcast(gains(feature_counts(target, text_col), feature_counts(docs, text_col)))

    def weighed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features, weights = [], []
            for text in batch.column(1):
                parts = [(len(part), int(gain.value[part].sum())) for part in feature_buckets(text.as_buffer().to_pybytes())]
                n = sum(size for size, _ in parts)
                features.append(n)
                weights.append(sum(total for _, total in parts) // max(n, 1))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(features, pa.int64()), pa.array(weights, pa.int64())],
                                             ["id", "n_features", "weight"])

    noise = (F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256), 1, 8), 16, 10)
             .cast("double") + 0.5) / 2**32
    kind = docs.schema[id_col].dataType.simpleString()
    scored = stored(
        docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))
        .mapInArrow(weighed, f"id {kind}, n_features long, weight long")
        .withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(noise)))), "weights")
    enough = F.col("n_features") >= 2 * min_words - 1  # n words make n - 1 pairs
    drawn = scored.where(enough).count() * percent // 100
    ranked = numbered(scored.where(enough).withColumn("behind", -F.col("score")), ["behind", "id"])
    rank = F.when(F.col("row_number") < drawn, F.col("row_number") + 1)
    return (ranked.select(F.col("id").alias(id_col), "n_features", "weight", "score", rank.alias("rank"))
            .union(scored.where(~enough).select("id", "n_features", "weight", "score", F.lit(None).cast("long"))))


def benchmark_like_documents(spark: SparkSession, root: str) -> DataFrame:
    """A quarter of the documents table, drawn by resemblance to the benchmark's texts."""
    return importance_sample(read_corpus(spark, root), read_corpus(spark, root, "benchmark"))
