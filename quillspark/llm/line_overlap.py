"""Removal of blocks of lines that a later document shares with an earlier one.

Blocks of at least ``BLOCK_BYTES`` bytes are deleted from the later document;
shorter ones (a heading, a word on a line of its own) repeat by chance.

Every line, and every shortest run of neighbouring lines that reaches
``BLOCK_BYTES``, leads from the documents that hold it to the first of them. A
block long enough to be deleted is made up of such runs, so none is missed,
whichever documents hold it and in whatever order, and a line found in a third
of the corpus still costs one comparison per document.

Each pair found this way is also aligned by patience diff, which finds blocks
that the earlier document holds with other lines in between: lines are matched
in the common order with the most bytes, the n-th occurrence of a line with the
n-th, and matches grow up and down over equal lines. What is left is aligned
again until that gives no block to delete, since passages may have changed places.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillspark.llm.tables import KEY, beside, keyed, read_corpus, stored
from quillspark.llm.words import SpanHashes, chunks, text_bytes

BLOCK_BYTES = 60


def _by_occurrence(lines: list) -> Iterator[tuple]:
    seen: Counter = Counter()
    for x in lines:
        seen[x] += 1
        yield x, seen[x]


def aligned_blocks(a: list, b: list, sizes: list[int] | None = None) -> list[tuple[int, int]]:
    """Stretches of ``b`` (first and end place) that patience diff aligns with equal stretches of ``a``.

    ``sizes`` are the bytes of the lines of ``b``; without them all lines weigh the same.
    """
    place = {x: i for i, x in enumerate(_by_occurrence(a))}
    both = [(place[x], j) for j, x in enumerate(_by_occurrence(b)) if x in place]
    tails: list[int] = []  # where the best orders end in a, each heavier than the ones before
    weights: list[int] = []
    last: list[int] = []
    before = []
    for k, (i, j) in enumerate(both):
        at = end = bisect_left(tails, i)
        before.append(last[at - 1] if at else -1)
        weight = (weights[at - 1] if at else 0) + 1 + (sizes[j] if sizes else 0)
        while end < len(tails) and weights[end] <= weight:
            end += 1
        tails[at:end], weights[at:end], last[at:end] = [i], [weight], [k]
    matched = []
    k = last[-1] if last else -1
    while k >= 0:
        matched.append(both[k])
        k = before[k]
    blocks: list[tuple[int, int]] = []
    end_a = end_b = 0
    for i, j in reversed(matched):
        if j < end_b:
            continue
        start = j
        while start > end_b and i - (j - start) > end_a and a[i - (j - start) - 1] == b[start - 1]:
            start -= 1
        end_a, end_b = i + 1, j + 1
        while end_a < len(a) and end_b < len(b) and a[end_a] == b[end_b]:
            end_a, end_b = end_a + 1, end_b + 1
        if blocks and blocks[-1][1] == start:
            start = blocks.pop()[0]
        blocks.append((start, end_b))
    return blocks


def _line_ends(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where every line of every text ends (without its line feed), and where each text's lines begin in that list."""
    feeds = np.flatnonzero(data == 10)
    ends = np.sort(np.concatenate([feeds, offsets[1:]]), kind="stable")
    return ends, np.append(0, np.searchsorted(feeds, offsets[1:]) + np.arange(1, len(offsets)))


def _spans(sizes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last line of every line that is not empty and of every shortest run of lines with ``BLOCK_BYTES`` bytes.

    A run is the shortest one from its first line on or the shortest one up to
    its last line: together they cover each longer block to both of its ends.
    """
    total = np.append(0, np.cumsum(sizes))
    line = np.arange(len(sizes))
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    down = np.searchsorted(total, total[:-1] + BLOCK_BYTES) - 1
    up = np.searchsorted(total, total[1:] - BLOCK_BYTES, "right") - 1
    whole, ended = down < first[text + 1], up >= first[text]
    ended[ended] = down[up[ended]] != line[ended]  # else the run is there from its first line on
    whole &= down > line
    full = sizes > 0
    starts = np.concatenate([line[full], line[whole], up[ended]])
    order = np.argsort(starts, kind="stable")
    return starts[order], np.concatenate([line[full], down[whole], line[ended]])[order]


def _lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in chunks(batches, 2):
        data, offsets = text_bytes(part.column(2))
        ends, first = _line_ends(data, offsets)
        starts = np.append(0, ends[:-1] + 1)
        starts[first[:-1]] = offsets[:-1]
        hashes = SpanHashes(data)
        begin = pa.array(first.astype(np.int32))
        a, b = _spans(ends - starts, first)
        own = first[np.searchsorted(first, a, "right") - 1]
        spans = pa.StructArray.from_arrays([pa.array(hashes.between(starts[a], ends[b]).view(np.int64)), pa.array((a - own).astype(np.int32)),
                                            pa.array((b + 1 - own).astype(np.int32))], ["span", "start", "end"])
        yield pa.RecordBatch.from_arrays(
            [part.column(0), part.column(1), pa.ListArray.from_arrays(begin, pa.array(hashes.between(starts, ends).view(np.int64))),
             pa.ListArray.from_arrays(begin, pa.array((ends - starts).astype(np.int32))),
             pa.ListArray.from_arrays(pa.array(np.searchsorted(a, first).astype(np.int32)), spans)],
            ["doc", "check", "lines", "sizes", "spans"])


def _aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        for doc, check, lines, sizes, earlier, starts, ends in zip(*(c.to_pylist() for c in batch.columns)):
            gone: set[int] = set()
            blocks = [*zip(starts, ends), *aligned_blocks(earlier, lines, sizes)]
            while found := {k for a, b in blocks if sum(sizes[a:b]) >= BLOCK_BYTES for k in range(a, b)}:
                gone |= found
                lines = [None if k in found else x for k, x in enumerate(lines)]
                blocks = aligned_blocks(earlier, lines, sizes)
            out.append((doc, check, sorted(gone)))
        columns = list(zip(*out)) or [()] * 3
        yield pa.RecordBatch.from_arrays([pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()),
                                          pa.array(columns[2], pa.list_(pa.int32()))], ["doc", "check", "gone"])


def without_shared_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with blocks of lines cut from a text that a document with a smaller id holds too.

    Adds n_lines and n_removed (replacing columns of these names). What is
    shared is judged on the texts as given. Null texts stay null and count no
    line; a null id comes before all others; rows with the same id are never
    compared with each other. A text of which nothing is left is empty.
    """
    docs = docs.drop("n_lines", "n_removed")
    others = F.struct(*[F.col(c) for c in docs.columns if c != text_col], F.lit(0).alias("_"))  # where no name can clash
    texts = keyed(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), others.alias("row")), "id", "text")
    lines = stored(texts.where(F.length("text") > 0).select(*KEY, "text").mapInArrow(
        _lines, "doc long, check long, lines array<long>, sizes array<int>, spans array<struct<span: long, start: int, end: int>>")
        .dropDuplicates(KEY), "lines")
    held = lines.select(F.struct(*KEY).alias("key"), F.inline("spans"))
    first = held.groupBy("span").agg(F.min("key").alias("first"), F.max("key").alias("last")).where("first.doc < last.doc")
    # a table of its own, so that the join can send it to every executor or split a span that many texts hold
    first = stored(first.drop("last"), "first-holders")
    pairs = (held.join(first, "span").where("first.doc < key.doc").groupBy("key", "first")
             .agg(F.collect_list(F.struct("start", "end")).alias("shared")))
    earlier = lines.select(F.struct(*KEY).alias("first"), F.col("lines").alias("earlier"))
    pairs = pairs.join(earlier, "first").select("key.doc", "key.check", "earlier", "shared").join(lines.drop("spans"), KEY)
    gone = pairs.select(*KEY, "lines", "sizes", "earlier", "shared.start", "shared.end").mapInArrow(
        _aligned, "doc long, check long, gone array<int>")
    gone = stored(gone.where("size(gone) > 0").groupBy(*KEY).agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("gone")))).alias("_gone")), "shared-lines")
    entries = gone.agg(F.sum(F.size("_gone"))).first()[0] or 0

    kept = F.array_join(F.expr("filter(split(text, '\\n', -1), (x, i) -> not array_contains(_gone, i))"), "\n")
    text = F.when(F.col("_gone").isNull(), F.col("text")).otherwise(kept)
    return beside(texts, gone, entries, "left").select(
        *(text.alias(c) if c == text_col else F.col("row")[c].alias(c) for c in docs.columns),
        F.when(F.length("text") > 0, F.size(F.split("text", "\n", -1))).otherwise(0).cast("long").alias("n_lines"),
        F.coalesce(F.size("_gone"), F.lit(0)).cast("long").alias("n_removed"))


def trimmed_documents(spark: SparkSession, root: str) -> DataFrame:
    """The documents table with every block of lines kept only where it appears first."""
    return without_shared_lines(read_corpus(spark, root).select("doc_id", "text")).select(
        "doc_id", "n_lines", "n_removed", "text")
