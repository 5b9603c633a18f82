"""Log probability of texts under a bigram model kept in a log-frequency Bloom filter.

Counts of words and word pairs are kept as levels: exact up to 4, then about half
as large again each. An n-gram is entered once for every level up to its own.
Probing the levels one after the other until one is missing gives the count
back, never too small and rarely too large. The filter is built in blocks, each sized for its
own n-grams, and sent to the workers in slices of bounded size; the counts read
from one slice travel with the text to the next.

The probability of a word is its share among the words that followed the word
before it, after ``PRIOR`` more of these are supposed to be spread like words in
general. So the probabilities of all words add up to 1 after any word, and after
an unknown one only the general shares count. Exact word counts give the unigram
score beside it: the most frequent words, up to a fixed number, are sent
to all workers, the others are joined.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillspark.llm.language import held_out
from quillspark.llm.tables import read_corpus, stored
from quillspark.llm.words import chunks, mix, text_bytes, word_hashes

FREQUENT_WORDS = 1 << 20
COUNTS_AT_ONCE = 2_000_000
NGRAMS_PER_BLOCK = 1 << 15
BITS_PER_ENTRY = 12
PROBES = 6
SLICE_BYTES = 256_000_000
PRIOR = 10.0
END = np.uint64(0x2545F4914F6CDD1D)
_PAIR = np.uint64(0x9E3779B97F4A7C15)
#: Least count of each level.
_LEVEL_STARTS = [1]
while _LEVEL_STARTS[-1] < 2**48:
    _LEVEL_STARTS.append(max(_LEVEL_STARTS[-1] + 1, _LEVEL_STARTS[-1] * 3 // 2))
_LEVEL_STARTS = np.array(_LEVEL_STARTS)
#: Count that stands for each level (0: unseen), the middle of the level on a log scale.
_LEVEL_COUNTS = np.append(0.0, np.sqrt(_LEVEL_STARTS[:-1] * (_LEVEL_STARTS[1:] - 1.0)))


def tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of all texts with an end token after each text, and where each text's tokens begin."""
    hashes, _, _, first = word_hashes(data, offsets)
    return np.insert(hashes, first[1:], END), first + np.arange(len(first))


def pairs(words: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Hash of every token together with the one before it; a text's first token follows an end token."""
    before = np.append(END, words[:-1])
    before[first[:-1]] = END
    return mix(before * _PAIR + words)


def _counted(docs: DataFrame, text_col: str, of_pairs: bool) -> DataFrame:
    """Count of every distinct word (or word pair) hash: columns gram and n, one row per task and gram at least."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: list[tuple[np.ndarray, np.ndarray]] = []

        def merged() -> tuple[np.ndarray, np.ndarray]:
            grams, n = (np.concatenate([p[k] for p in parts]) for k in range(2))
            order = np.argsort(grams)
            grams, n = grams[order], n[order]
            start = np.flatnonzero(np.append(True, grams[1:] != grams[:-1]))
            return grams[start], np.add.reduceat(n, start)

        def out(grams: np.ndarray, n: np.ndarray) -> Iterator[pa.RecordBatch]:
            for at in range(0, len(grams), 100_000):
                yield pa.RecordBatch.from_arrays([pa.array(grams[at:at + 100_000].view(np.int64)),
                                                  pa.array(n[at:at + 100_000])], ["gram", "n"])

        for part in chunks(batches, 0):
            words, first = tokens(*text_bytes(part.column(0)))
            parts.append(np.unique(pairs(words, first) if of_pairs else words, return_counts=True))
            if sum(len(p[0]) for p in parts) > COUNTS_AT_ONCE:
                parts = [merged()]
                if len(parts[0][0]) > COUNTS_AT_ONCE // 2:
                    yield from out(*parts.pop())
        if parts:
            yield from out(*merged())

    return docs.select(text_col).mapInArrow(run, "gram long, n long")


def _entries(grams: np.ndarray, levels: np.ndarray) -> np.ndarray:
    return mix(grams ^ mix(levels.astype(np.uint64) + np.uint64(1)))


def _bit_places(entries: np.ndarray, bits: np.ndarray | int, probe: int) -> np.ndarray:
    spread = mix(entries + np.uint64(probe)) >> np.uint64(32)
    return (spread * np.asarray(bits, np.uint64)) >> np.uint64(32)


def _block_filter(key: tuple, table: pa.Table) -> pa.Table:
    """Filter bits of one block of n-grams, sized for the levels it holds."""
    grams, n = table["gram"].to_numpy().view(np.uint64), table["n"].to_numpy()
    levels = np.searchsorted(_LEVEL_STARTS, n, "right")
    entries = _entries(np.repeat(grams, levels), np.arange(levels.sum()) - np.repeat(np.cumsum(levels) - levels, levels))
    size = 64 * math.ceil(len(entries) * BITS_PER_ENTRY / 64)
    bits = np.zeros(size, bool)
    for probe in range(PROBES):
        bits[_bit_places(entries, size, probe)] = True
    return pa.table({"block": pa.array([key[0].as_py()], pa.int64()), "bits": pa.array([np.packbits(bits).tobytes()])})


class CountFilter:
    """A slice of the filter: blocks ``first`` to ``first + len(starts) - 1`` of ``blocks``."""

    def __init__(self, blocks: int, first: int, sizes: np.ndarray) -> None:
        self.blocks, self.first, self.sizes = blocks, first, 8 * sizes
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.data = np.zeros(sizes.sum(), np.uint8)

    def put(self, block: int, bits: bytes) -> None:
        at = self.starts[block - self.first] // 8
        self.data[at:at + len(bits)] = np.frombuffer(bits, np.uint8)

    def levels(self, grams: np.ndarray) -> np.ndarray:
        """Level of each n-gram, 0 for those that are unseen or belong to another slice."""
        found = np.zeros(len(grams), np.uint8)
        block = block_of(grams, self.blocks) - self.first
        at = np.flatnonzero((block >= 0) & (block < len(self.sizes)))
        for level in range(len(_LEVEL_STARTS) - 1):
            at = at[self.sizes[block[at]] > 0]
            entries = _entries(grams[at], np.full(len(at), level))
            for probe in range(PROBES):
                place = _bit_places(entries, self.sizes[block[at]], probe).astype(np.int64) + self.starts[block[at]]
                hit = (self.data[place >> 3] >> (7 - (place & 7)).astype(np.uint8)) & 1 > 0
                at, entries = at[hit], entries[hit]
            if not len(at):
                break
            found[at] = level + 1
        return found


def block_of(grams: np.ndarray, blocks: int) -> np.ndarray:
    return (((grams >> np.uint64(32)) * np.uint64(blocks)) >> np.uint64(32)).astype(np.int64)


def _slice(filter_blocks: DataFrame, blocks: int, start: int) -> CountFilter:
    """The filter's blocks from ``start`` on, as many as fit into ``SLICE_BYTES`` (one at least)."""
    held, end, known = 0, blocks, {}
    sizes = filter_blocks.where(F.col("block") >= start).select("block", F.length("bits").alias("size")).orderBy("block")
    for row in sizes.toLocalIterator():
        held += row["size"]
        if held > SLICE_BYTES and known:
            end = row["block"]
            break
        known[row["block"]] = row["size"]
    part = CountFilter(blocks, start, np.array([known.get(b, 0) for b in range(start, end)], np.int64))
    for row in filter_blocks.where(F.col("block").between(start, end - 1)).toLocalIterator():  # one file at a time
        part.put(row["block"], row["bits"])
    return part


def _sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    return np.add.reduceat(values, first[:-1]) if len(first) > 1 else np.zeros(0)


def _scored(first: np.ndarray, count: np.ndarray, pair_count: np.ndarray, scale: float) -> np.ndarray:
    """Log10 probability of each text from the counts of its words and word pairs."""
    before = np.append(0.0, count[:-1])
    before[first[:-1]] = count[first[1:] - 1]  # the end token stands before a text
    general = (count + 0.5) / scale
    return _sums(np.log10((np.minimum(pair_count, before) + PRIOR * general) / (before + PRIOR)), first)


def _others(words: np.ndarray, first: np.ndarray, other: np.ndarray) -> list[pa.Array]:
    """Distinct words of each text among those marked ``other``, and how often each occurs."""
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))[other]
    words = words[other]
    order = np.lexsort((words, text))
    text, words = text[order], words[order]
    start = np.flatnonzero(np.append(True, (text[1:] != text[:-1]) | (words[1:] != words[:-1]))[:len(words)])
    offsets = pa.array(np.append(0, np.cumsum(np.bincount(text[start], minlength=len(first) - 1))).astype(np.int32))
    return [pa.ListArray.from_arrays(offsets, pa.array(words[start].view(np.int64))),
            pa.ListArray.from_arrays(offsets, pa.array(np.diff(np.append(start, len(words)))))]


def score_texts(docs: DataFrame, training: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Log10 probabilities of whole texts under counts of the ``training`` texts.

    Returns ``id_col``, n_tokens (words and one end), n_known (tokens seen in
    training), train_tokens, base_score (unigram with add-half smoothing) and
    score (the bigram model). Null and empty texts are an end alone. Without
    training texts every token is unknown. Repeated rows stay repeated; other
    columns are ignored.
    """
    spark = docs.sparkSession
    words = stored(_counted(training, text_col, False).groupBy("gram").agg(F.sum("n").alias("n")), "words")
    n, v = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    scale = n + 0.5 * (v + 1)

    least, sent = n + 1, 0
    for row in words.groupBy("n").count().orderBy(F.desc("n")).toLocalIterator():
        sent += row["count"]
        if sent > FREQUENT_WORDS:
            break
        least = row["n"]
    frequent = words.where(F.col("n") >= least).toArrow()
    keys = frequent["gram"].to_numpy().view(np.uint64)
    order = np.argsort(keys)
    table = spark.sparkContext.broadcast((np.append(keys[order], END), np.append(frequent["n"].to_numpy()[order], 0)))

    blocks = max(1, 2 * n // NGRAMS_PER_BLOCK)
    grams = words.union(_counted(training, text_col, True)).withColumn("block", F.shiftrightunsigned(
        F.shiftrightunsigned("gram", 32) * F.lit(blocks), 32))
    grams = grams.repartition("block").groupBy("block", "gram").agg(F.sum("n").alias("n"))
    filter_blocks = stored(grams.groupBy("block").applyInArrow(_block_filter, "block long, bits binary"), "counts")

    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.lit(None).cast("binary").alias("levels"))

    def one_pass(rows: DataFrame, shared: Broadcast, last: bool) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            known, counts = table.value
            for batch in chunks(batches, 1):
                found, first = tokens(*text_bytes(batch.column(1)))
                distinct, at = np.unique(found, return_inverse=True)
                levels = np.stack([shared.value.levels(distinct)[at], shared.value.levels(pairs(found, first))])
                earlier = text_bytes(batch.column(2))[0]
                if len(earlier):
                    levels = np.maximum(levels, earlier.reshape(-1, 2).T)
                if not last:
                    joined = np.ascontiguousarray(levels.T).tobytes()
                    yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(
                        [joined[2 * a:2 * b] for a, b in zip(first.tolist(), first[1:].tolist())], pa.binary())],
                        ["id", "text", "levels"])
                    continue
                place = np.searchsorted(known[:-1], distinct)
                exact = np.where(known[place] == distinct, counts[place], 0)[at]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(np.diff(first)), pa.array(_sums((exact > 0).astype(np.int64), first).astype(np.int64)),
                     pa.array(_sums(np.where(exact > 0, np.log10(exact + 0.5), 0.0), first)),
                     pa.array(_scored(first, np.where(exact > 0, exact, _LEVEL_COUNTS[levels[0]]), _LEVEL_COUNTS[levels[1]], scale)), *_others(found, first, exact == 0)],
                    ["id", "n_tokens", "n_known", "base", "score", "others", "times"])

        return rows.mapInArrow(run, f"id {kind}, n_tokens long, n_known long, base double, score double, "
                                    "others array<long>, times array<long>" if last else f"id {kind}, text string, levels binary")

    start = 0
    while start < blocks:
        part = _slice(filter_blocks, blocks, start)
        start += len(part.sizes)
        shared = spark.sparkContext.broadcast(part)
        del part
        rows = one_pass(rows, shared, start == blocks)
        rows = stored(rows.withColumn("row", F.monotonically_increasing_id()) if start == blocks else rows, "scores")
        shared.destroy()
    table.destroy()

    others = (rows.select("row", F.explode(F.arrays_zip("others", "times")).alias("o"))
              .select("row", F.col("o.others").alias("gram"), F.col("o.times").alias("times")).join(words, "gram", "left")
              .groupBy("row").agg(F.sum(F.col("times") * F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("more"),
                                  F.sum(F.when(F.col("n").isNotNull(), F.col("times")).otherwise(0)).alias("more_known")))
    return rows.join(others, "row", "left").select(
        F.col("id").alias(id_col), "n_tokens", (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(n).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("more", F.lit(0.0)) - F.col("n_tokens") * math.log10(scale)).alias("base_score"), "score")


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Model score of every document, with a fifth of them held out from the counts to compare models fairly."""
    docs = read_corpus(spark, root).select("doc_id", "text", held_out("doc_id", 5, 1).alias("held_out"))
    scores = score_texts(docs.select(F.struct("doc_id", "held_out").alias("key"), "text"), docs.where("not held_out"), "key")
    return scores.select("key.doc_id", "key.held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")
