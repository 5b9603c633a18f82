"""Passages of evaluation items inside training documents, found by SimHash and verified exactly.

A document is compared with an item through every window of the item's length
in words. Windows and items have 128-bit SimHash fingerprints, summed over the
hashes of their word shingles as often as each occurs. Fingerprints are cut into
eight blocks of 16 bits; the index knows each item under all values at most
``BLOCK_RADIUS`` bits from its own in each block, so every item within
``RADIUS`` bits of a window is found. Found pairs are decided by the weighted
Jaccard similarity of their shingle counts.

Only windows that share a shingle with some item of their length are
fingerprinted: all others have similarity 0.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillspark.llm.tables import read_corpus
from quillspark.llm.words import chunks, mix, shingles, text_bytes, word_hashes

SHINGLE = 5
BLOCK_RADIUS = 4
RADIUS = 8 * (BLOCK_RADIUS + 1) - 1
#: Items compared in one pass over the documents; more take further passes.
ITEMS_AT_ONCE = 500
_NEAR = np.array([sum(1 << b for b in bits) for r in range(BLOCK_RADIUS + 1) for bits in combinations(range(16), r)], np.uint16)


def _signs(hashes: np.ndarray) -> np.ndarray:
    """+1 or -1 for each of 128 hash bits of every shingle."""
    both = np.stack([mix(hashes), mix(hashes ^ np.uint64(0x5851F42D4C957F2D))], axis=1)
    return np.unpackbits(both.view(np.uint8), axis=1).astype(np.int32) * 2 - 1


def _fingerprints(sums: np.ndarray) -> np.ndarray:
    """Eight 16-bit blocks per row of summed signs."""
    return np.packbits(sums > 0, axis=1).view(np.uint16)


class ItemIndex:
    """Shingles and fingerprints of evaluation items of at least ``SHINGLE`` words."""

    def __init__(self, item_ids: list, texts: list[str | None]) -> None:
        hashes, _, _, first = word_hashes(*text_bytes(pa.array(texts, pa.string())))
        runs, begin = shingles(hashes, first, SHINGLE)
        long_ = np.flatnonzero(np.diff(first) >= SHINGLE)
        self.ids = [item_ids[k] for k in long_]
        self.words = np.diff(first)[long_]
        self.runs = [np.sort(runs[begin[k]:begin[k + 1]]) for k in long_]
        flat = np.concatenate([*self.runs, np.zeros(0, np.uint64)])
        sizes = np.repeat(self.words, self.words - SHINGLE + 1)
        #: Every shingle with the window lengths in which it matters.
        self.shingles, self.sizes = np.unique(np.stack([flat, sizes.astype(np.uint64)]), axis=1)
        self.prints = _fingerprints(np.array([_signs(r).sum(axis=0) for r in self.runs]).reshape(len(self.runs), 128))
        values = ((self.prints[:, :, None] ^ _NEAR) + (np.arange(8, dtype=np.uint32) << 16)[:, None]).ravel()
        order = np.argsort(values, kind="stable")
        self.values, self.items = values[order], (order // (8 * len(_NEAR))).astype(np.int32)

    def near(self, prints: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a window and an item of its length within ``RADIUS`` bits."""
        keys = (prints + (np.arange(8, dtype=np.uint32) << 16)).ravel()
        start, end = np.searchsorted(self.values, keys), np.searchsorted(self.values, keys, "right")
        counts = end - start
        window = np.repeat(np.arange(len(keys)) // 8, counts)
        item = self.items[np.repeat(start - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())]
        fits = words[window] == self.words[item]
        window, item = np.unique(np.stack([window[fits], item[fits]]), axis=1)
        apart = np.bitwise_count(prints[window] ^ self.prints[item]).sum(axis=1)
        return window[apart <= RADIUS], item[apart <= RADIUS]


def weighted_similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Jaccard similarity of two shingle lists, each shingle weighted by how often it occurs."""
    both, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    x, y = np.bincount(at[:len(a)], minlength=len(both)), np.bincount(at[len(a):], minlength=len(both))
    return float(np.minimum(x, y).sum() / np.maximum(x, y).sum())


def _matches(index: ItemIndex, runs: np.ndarray, least: float) -> dict[int, tuple[float, int]]:
    """Best similarity and first word of each item found in a document with these shingles."""
    start, end = np.searchsorted(index.shingles, runs), np.searchsorted(index.shingles, runs, "right")
    counts = end - start
    at = np.repeat(np.arange(len(runs)), counts)
    size = index.sizes[np.repeat(start - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())].astype(np.int64)
    at, size = np.unique(np.stack([at, size]), axis=1)
    inner = size - SHINGLE + 1
    first = np.repeat(at - inner + 1, inner) + np.arange(inner.sum()) - np.repeat(np.cumsum(inner) - inner, inner)
    size = np.repeat(size, inner)
    whole = (first >= 0) & (first + size - SHINGLE < len(runs))
    found: dict[int, tuple[float, int]] = {}
    if not whole.any():
        return found
    first, size = np.unique(np.stack([first[whole], size[whole]]), axis=1)
    low, high = first.min(), (first + size).max()
    sums = np.concatenate([np.zeros((1, 128), np.int32), np.cumsum(_signs(runs[low:high]), axis=0)])
    prints = _fingerprints(sums[first + size - SHINGLE + 1 - low] - sums[first - low])
    for window, item in zip(*(x.tolist() for x in index.near(prints, size))):
        a = int(first[window])
        similarity = weighted_similarity(runs[a:a + int(size[window]) - SHINGLE + 1], index.runs[item])
        if similarity >= least and (similarity, -a) > (found.get(item, (0.0, 0))[0], -found.get(item, (0.0, 0))[1]):
            found[item] = (similarity, a)
    return found


def find_leaks(docs: DataFrame, items: DataFrame, least: float = 0.8, id_col: str = "doc_id", text_col: str = "text",
               item_id_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Every pair of a document and an evaluation item whose text it contains at a similarity of ``least`` or more.

    Returns ``id_col``, ``item_id_col``, similarity, first_word and n_words of
    the best window (the first of equally good ones). Items with fewer than
    five words or a null text, and documents with fewer words than an item,
    match nothing. Repeated documents and items give repeated rows. Documents
    are read once for each ``ITEMS_AT_ONCE`` items.
    """
    spark = docs.sparkSession
    passes = max(1, math.ceil(items.count() / ITEMS_AT_ONCE))
    numbered = items.select(F.col(item_id_col).alias("id"), F.col(item_text_col).alias("text"))
    kind, item_kind = (df.schema[c].dataType.simpleString() for df, c in ((docs, id_col), (items, item_id_col)))
    result = None
    for k in range(passes):
        part = numbered.where(F.pmod(F.xxhash64("id", "text"), F.lit(passes)) == k).toArrow()
        shared = spark.sparkContext.broadcast(ItemIndex(part["id"].to_pylist(), part["text"].to_pylist()))

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            index = shared.value
            for rows in chunks(batches, 1):
                hashes, _, _, first = word_hashes(*text_bytes(rows.column(1)))
                runs, begin = shingles(hashes, first, SHINGLE)
                place = np.searchsorted(index.shingles, runs)
                hits = np.flatnonzero(np.append(index.shingles, np.uint64(0))[place] == runs) if len(index.ids) else []
                out = []
                for row in np.unique(np.searchsorted(begin, hits, "right") - 1).tolist():
                    if first[row + 1] - first[row] >= SHINGLE:
                        out += [(row, index.ids[i], s, a, int(index.words[i])) for i, (s, a) in
                                sorted(_matches(index, runs[begin[row]:begin[row + 1]], least).items())]
                columns = list(zip(*out)) or [()] * 5
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0).take(pa.array(columns[0], pa.int64())), pa.array(columns[1], part["id"].type),
                     pa.array(columns[2], pa.float64()), pa.array(columns[3], pa.int64()), pa.array(columns[4], pa.int64())],
                    ["id", "item", "similarity", "first_word", "n_words"])

        found = docs.select(id_col, text_col).mapInArrow(
            run, f"id {kind}, item {item_kind}, similarity double, first_word long, n_words long")
        result = found if result is None else result.union(found)
    return result.select(F.col("id").alias(id_col), F.col("item").alias(item_id_col), "similarity", "first_word", "n_words")


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark items whose text appears in the documents table, with the place of each."""
    return find_leaks(read_corpus(spark, root), read_corpus(spark, root, "benchmark"))
