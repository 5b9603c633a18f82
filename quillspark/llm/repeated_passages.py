"""Removal of passages that occur earlier in the corpus, by sorting sampled suffixes.

A passage is repeated when ``LENGTH`` bytes of it also start at an earlier
place. Sorting the suffixes at every byte would move a hundred times the text,
so only suffixes at sampled places are sorted first: each ``LENGTH``-byte
window belongs to the place of the smallest hash of a ``GRAM``-byte string in
it, which is the same place in every copy of the window. About 3% of all
places are such anchors, each with a run of neighbouring windows.

1. Runs are range-partitioned by splitters sampled from their leading hashes
   and sorted. A run whose bytes equal those of an earlier run in the partition
   is repeated as a whole. Runs that share their leading string with a
   different run, or lie at the edge of a partition, need a closer look.
2. The windows of those runs are suffixes of ``LENGTH`` bytes. They are
   range-partitioned again by the bytes that up to ``PART`` neighbours share,
   sorted in blocks by a multikey sort (eight bytes at a time, refining ties
   only) and compared with their neighbours; windows whose shared bytes lie at
   the edge of a block are compared across blocks.
3. Each text is cut by all repeated windows found in it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillspark.llm.tables import NO_ID, beside, keyed, read_corpus, stored
from quillspark.llm.words import SpanHashes, chunks, text_bytes

LENGTH = 100
GRAM = 32
WINDOWS_AT_ONCE = 150_000
#: Neighbouring windows of a run that are sorted by all the bytes they share, not by the anchor alone.
PART = 18


def anchored_runs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs of windows with one anchor: text, first window, last window, anchor hash and hash of all bytes covered."""
    hashes = SpanHashes(data)
    gram = hashes.of_length(GRAM)
    reach = LENGTH - GRAM + 1
    n = len(data) - LENGTH + 1
    if n <= 0:
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),) * 2
    smallest, width = gram, 1
    while 2 * width <= reach:
        smallest = np.minimum(smallest[:len(smallest) - width], smallest[width:])
        width *= 2
    smallest = np.minimum(smallest[:n], smallest[reach - width:reach - width + n])
    passed = smallest[:-1] == gram[:n - 1]  # the window began at its anchor, so the next one has another
    change = np.append(True, passed | (smallest[1:] != smallest[:-1]))
    change[offsets[(offsets < n)]] = True
    first = np.flatnonzero(change)
    last = np.append(first[1:], n) - 1
    text = np.searchsorted(offsets, first, "right") - 1
    last = np.minimum(last, offsets[text + 1] - LENGTH)
    whole = last >= first
    first, last, text = first[whole], last[whole], text[whole]
    bytes_covered = hashes.between(first, last + LENGTH)
    return text, first - offsets[text], last - offsets[text], smallest[first], bytes_covered


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in chunks(batches, 2):
        text, first, last, lead, span = anchored_runs(*text_bytes(part.column(2)))
        doc, check = (part.column(k).to_numpy()[text] for k in range(2))
        yield pa.RecordBatch.from_arrays(
            [pa.array(x) for x in (lead.view(np.int64), span.view(np.int64), doc, check, first.astype(np.int32),
                                   last.astype(np.int32))], ["lead", "span", "doc", "check", "first", "last"])


def _classified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of a sorted partition, the runs repeated as a whole (kind 0) and those that need a closer look (kind 1)."""
    names = ["kind", "lead", "doc", "check", "first", "last"]

    def rows(kind: int, x: np.ndarray) -> pa.RecordBatch:
        arrays = [pa.array(np.full(x.shape[1], kind, np.int32)), pa.array(x[0]), pa.array(x[2]), pa.array(x[3]),
                  pa.array(x[4].astype(np.int32)), pa.array(x[5].astype(np.int32))]
        return pa.RecordBatch.from_arrays(arrays, names)

    held = np.zeros((6, 0), np.int64)  # the first run of the latest class, whose followers are not known yet
    held_known, edge = False, None
    for batch in batches:
        if not batch.num_rows:
            continue
        x = np.concatenate([held, np.stack([c.to_numpy().astype(np.int64) for c in batch.columns])], axis=1)
        fresh = np.append(True, (x[:2, 1:] != x[:2, :-1]).any(axis=0))
        at = np.flatnonzero(fresh)
        head = x[:, at[np.cumsum(fresh) - 1]]
        yield rows(0, x[:, ~fresh & (x[2:5] != head[2:5]).any(axis=0)])
        heads = x[:, at]
        if edge is None:
            edge = heads[0, 0]
        same = heads[0, 1:] == heads[0, :-1]
        close = np.append(False, same) | np.append(same, False) | (heads[0] == edge)
        close[0] |= held_known
        yield rows(1, heads[:, :-1][:, close[:-1]])
        held, held_known = heads[:, -1:], bool(close[-1])
    if held.shape[1]:
        yield rows(1, held)


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut runs into parts of up to ``PART`` windows, led by a hash of the bytes that all windows of the part share.

    Equal windows have their anchor at the same place, and parts are cut by the
    distance to it, so equal windows come to parts with the same hash. A common
    string that stands in many different surroundings has many hashes.
    """
    reach = LENGTH - GRAM + 1
    for batch in chunks(batches, 4):
        data, offsets = text_bytes(batch.column(4))
        begin, last = offsets[:-1], offsets[1:] - LENGTH
        hashes, lead = SpanHashes(data), batch.column(0).to_numpy().view(np.uint64)
        anchor = last + (hashes.of_length(GRAM)[last[:, None] + np.arange(reach)] == lead[:, None]).argmax(axis=1)
        raw = data.tobytes()
        for nearest in range(0, reach, PART):
            farthest = min(nearest + PART, reach) - 1
            a, b = np.maximum(anchor - farthest, begin), np.minimum(anchor - nearest, last)
            row = np.flatnonzero(a <= b)
            a, b = a[row], b[row]
            shared = hashes.between(anchor[row] - nearest, anchor[row] - farthest + LENGTH)
            yield pa.RecordBatch.from_arrays(
                [pa.array(shared.view(np.int64)), *(batch.column(k).take(pa.array(row)) for k in (1, 2)),
                 pa.array((batch.column(3).to_numpy()[row] + a - begin[row]).astype(np.int32)),
                 pa.array([raw[i:j] for i, j in zip(a.tolist(), (b + LENGTH).tolist())], pa.binary())],
                ["lead", "doc", "check", "first", "bytes"])


def multikey_order(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order of rows of big-endian words, equal rows as given, and the group of equal rows of each place in that order."""
    order = np.argsort(words[:, 0], kind="stable")
    lead = words[order, 0]
    fresh = np.append(True, lead[1:] != lead[:-1])
    for k in range(1, words.shape[1]):
        tied = ~fresh
        tied[:-1] |= ~fresh[1:]
        at = np.flatnonzero(tied)
        if not len(at):
            break
        group = np.cumsum(fresh)[at]
        key = words[order[at], k]
        inner = np.lexsort((key, group))
        order[at] = order[at][inner]
        key = key[inner]
        differs = np.append(False, (key[1:] != key[:-1]) & (group[1:] == group[:-1]))
        fresh[at] |= differs
    return order, np.cumsum(fresh) - 1


def _spans(where: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last places of stretches of consecutive windows of one run."""
    cut = np.append(True, (where[1:] != where[:-1]) | (start[1:] != start[:-1] + 1)) if len(where) else np.zeros(0, bool)
    return np.flatnonzero(cut), np.append(np.flatnonzero(cut)[1:], len(where)) - 1 if len(where) else np.zeros(0, np.int64)


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of runs sorted by leading string and place, the repeated windows; windows to be compared across blocks keep their bytes."""
    names = ["doc", "check", "start", "end", "suffix"]

    def block(runs: pa.Table) -> Iterator[pa.RecordBatch]:
        lead, doc, check, first = (runs.column(k).combine_chunks().to_numpy() for k in range(4))
        data, offsets = text_bytes(runs.column(4).combine_chunks())
        counts = np.diff(offsets) - LENGTH + 1
        run = np.repeat(np.arange(len(counts)), counts)
        inner = np.arange(len(run)) - np.repeat(np.cumsum(counts) - counts, counts)
        padded = np.concatenate([data, np.zeros(8, np.uint8)])
        wide = np.lib.stride_tricks.sliding_window_view(padded, 8)
        begin = offsets[run] + inner
        steps = [*range(0, LENGTH - 7, 8), *([LENGTH - 8] if LENGTH % 8 else [])]
        words = np.stack([np.ascontiguousarray(wide[begin + k]).view(">u8")[:, 0].astype(np.uint64) for k in steps], axis=1)
        order, group = multikey_order(words)
        head = order[np.append(0, np.flatnonzero(group[1:] != group[:-1]) + 1)][group]
        place = first[run] + inner
        later = (doc[run[order]] != doc[run[head]]) | (check[run[order]] != check[run[head]]) | (place[order] != place[head])
        repeated = np.sort(order[later])
        a, b = _spans(run[repeated], inner[repeated])
        a, b = repeated[a], repeated[b]
        yield pa.RecordBatch.from_arrays([pa.array(doc[run[a]]), pa.array(check[run[a]]), pa.array(place[a].astype(np.int32)),
                                          pa.array((place[b] + LENGTH).astype(np.int32)),
                                          pa.nulls(len(a), pa.binary())], names)
        edge = head[np.append(True, group[1:] != group[:-1])]
        edge = edge[np.isin(lead[run[edge]], lead[[0, -1]])]
        raw = data.tobytes()
        yield pa.RecordBatch.from_arrays([pa.array(doc[run[edge]]), pa.array(check[run[edge]]),
                                          pa.array(place[edge].astype(np.int32)),
                                          pa.array((place[edge] + LENGTH).astype(np.int32)),
                                          pa.array([raw[i:i + LENGTH] for i in begin[edge].tolist()], pa.binary())], names)

    kept, windows = [], 0
    for batch in batches:
        for at in range(0, batch.num_rows, 1000):
            part = batch.slice(at, 1000)
            kept.append(part)
            windows += text_bytes(part.column(4))[1][-1] - (LENGTH - 1) * part.num_rows
            if windows >= WINDOWS_AT_ONCE:
                yield from block(pa.Table.from_batches(kept))
                kept, windows = [], 0
    if kept:
        yield from block(pa.Table.from_batches(kept))


def _merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join the overlapping spans of each document."""
    for batch in batches:
        spans = batch.column(2)
        row = np.repeat(np.arange(len(spans)), spans.value_lengths().to_numpy())
        start, end = (spans.flatten().field(k).to_numpy().astype(np.int64) for k in range(2))
        order = np.lexsort((end, start, row))
        row, start, end = row[order], start[order], end[order]
        reach = np.maximum.accumulate(end + (row << 32)) - (row << 32)
        fresh = np.append(True, (row[1:] != row[:-1]) | (start[1:] > reach[:-1]))[:len(row)]
        at = np.flatnonzero(fresh)
        ends = reach[np.append(at[1:], len(row)) - 1]
        parts = pa.StructArray.from_arrays([pa.array(start[at].astype(np.int32)), pa.array(ends.astype(np.int32))],
                                           ["start", "end"])
        begins = np.append(0, np.cumsum(np.bincount(row[at], minlength=len(spans)))).astype(np.int32)
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.ListArray.from_arrays(pa.array(begins), parts)],
                                         ["doc", "check", "spans"])


def _cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in chunks(batches, 1):
        data, offsets = text_bytes(part.column(1))
        spans = part.column(2)
        sizes = np.nan_to_num(spans.value_lengths().to_numpy(zero_copy_only=False)).astype(np.int64)
        base = np.repeat(offsets[:-1], sizes)
        start, end = (spans.flatten().field(k).to_numpy(zero_copy_only=False) for k in range(2))
        depth = np.zeros(len(data) + 1, np.int64)
        np.add.at(depth, base + start, 1)
        np.add.at(depth, base + end, -1)
        gone = np.cumsum(depth[:-1]) > 0
        begins = gone & np.append(True, ~gone[:-1])[:len(gone)]
        begins[offsets[:-1][offsets[:-1] < len(data)]] |= gone[offsets[:-1][offsets[:-1] < len(data)]]
        total = lambda x: np.diff(np.append(0, np.cumsum(x))[offsets])
        removed, kept = total(gone), data[~gone]
        texts = pa.Array.from_buffers(pa.large_binary(), part.num_rows, [None, pa.py_buffer(
            np.append(0, np.cumsum(np.diff(offsets) - removed)).astype(np.int64)), pa.py_buffer(kept)])
        yield pa.RecordBatch.from_arrays([part.column(0), pa.array(np.diff(offsets)), pa.array(removed),
                                          pa.array(total(begins)), texts.cast(pa.binary())],
                                         ["doc", "n_bytes", "n_removed", "n_spans", "kept"])


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every text without the bytes of passages that also start earlier in the corpus.

    Earlier means in a document with a smaller id, or at an earlier place of
    the same document; what is repeated is judged on the texts as given.
    Returns ``id_col``, n_bytes, n_removed, n_spans (stretches removed) and
    kept, the remaining UTF-8 bytes (a cut may fall inside a character). Null
    texts count as empty. A null id comes before all others. Different texts
    under one id count as documents of their own, ordered by a checksum, while
    rows equal in id and text are one document given twice and both remain.
    """
    texts = keyed(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), "id", "text").drop("id")
    runs = texts.mapInArrow(_runs, "lead long, span long, doc long, check long, first int, last int")
    order = ["lead", "span", "doc", "check", "first"]
    marks = stored(runs.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(
        _classified, "kind int, lead long, doc long, check long, first int, last int"), "runs")

    close = marks.where("kind = 1").groupBy("doc", "check").agg(F.collect_set(F.struct("lead", "first", "last")).alias("runs"))
    near = beside(texts, close, marks.where("kind = 1").count(), "inner")
    suffixes = near.select("doc", "check", F.col("text").cast("binary").alias("text"), F.explode("runs").alias("run")).select(
        "run.lead", "doc", "check", "run.first",
        F.expr(f"substring(text, run.first + 1, run.last - run.first + {LENGTH})").alias("bytes")).mapInArrow(
        _parts, "lead long, doc long, check long, first int, bytes binary")
    order = ["lead", "doc", "check", "first"]
    found = stored(suffixes.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(
        _compared, "doc long, check long, start int, end int, suffix binary"), "windows")
    edges = found.where("suffix is not null")
    earliest = edges.groupBy("suffix").agg(F.min(F.struct("doc", "check", "start")).alias("head"))
    across = edges.join(earliest, "suffix").where("struct(doc, check, start) != head")

    spans = stored(marks.where("kind = 0").select("doc", "check", F.col("first").alias("start"),
                                                  (F.col("last") + LENGTH).alias("end"))
                   .union(found.where("suffix is null").drop("suffix")).union(across.select("doc", "check", "start", "end"))
                   .groupBy("doc", "check").agg(F.collect_set(F.struct("start", "end")).alias("spans"))
                   .mapInArrow(_merged, "doc long, check long, spans array<struct<start:int,end:int>>"), "spans")
    size = spans.agg(F.sum(F.size("spans"))).first()[0] or 0
    cut = (beside(texts, spans, size, "left").select("doc", "text", "spans")
           .mapInArrow(_cut_out, "doc long, n_bytes long, n_removed long, n_spans long, kept binary"))
    return cut.select(F.when(F.col("doc") != NO_ID, F.col("doc")).alias(id_col), "n_bytes", "n_removed", "n_spans", "kept")


def passage_cuts(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document is left, with a checksum, after removing passages that occur earlier in the table."""
    return without_repeats(read_corpus(spark, root)).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
