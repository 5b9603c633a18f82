"""Words and word shingles of whole texts as 64-bit hashes, computed on flat byte arrays.

A word is a run of bytes other than blank, tab, line feed, vertical tab, form
feed and carriage return, with A-Z lower-cased. Its hash is a polynomial over
random values of its bytes, taken from running sums, so a batch of texts is
hashed without touching single words in Python.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BYTES_AT_ONCE = 1_000_000
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))
_VALUES = np.random.default_rng(20240611).integers(1, 2**63, 256, np.uint64)
_FOLDED = _VALUES.copy()
_FOLDED[65:91] = _VALUES[97:123]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (one-to-one)."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all texts of a column and the offsets that part them; null texts have none."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]] if len(column) else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def chunks(batches: Iterator[pa.RecordBatch], text_at: int) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each part holds about ``BYTES_AT_ONCE`` bytes of text, or one longer text."""
    for batch in batches:
        offsets = text_bytes(batch.column(text_at))[1]
        start = 0
        while start < batch.num_rows:
            end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + BYTES_AT_ONCE, "right")) - 1)
            yield batch.slice(start, end - start)
            start = end


_powers = {_BASE: np.ones(1, np.uint64), _INVERSE: np.ones(1, np.uint64)}


def _power(base: np.uint64, n: int) -> np.ndarray:
    if len(_powers[base]) < n:
        steps = np.full(max(n, BYTES_AT_ONCE + 1), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.cumprod(steps)
    return _powers[base][:n]


class SpanHashes:
    """Hashes of any spans of a byte array, exact to the byte unless ``fold`` treats A-Z as a-z."""

    def __init__(self, data: np.ndarray, fold: bool = False) -> None:
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((_FOLDED if fold else _VALUES)[data] * _power(_BASE, len(data)), out=self.sums[1:])

    def between(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * _power(_INVERSE, len(self.sums))[starts])

    def of_length(self, size: int) -> np.ndarray:
        """Hash of the ``size`` bytes from every place on."""
        n = max(len(self.sums) - size, 0)
        return mix((self.sums[size:] - self.sums[:n]) * _power(_INVERSE, n))


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash, first byte and end byte of every word, and for each text where its words begin (one entry more than texts)."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~_SPACE[data]
    edge = inside[1:] != inside[:-1]
    bounds = np.flatnonzero(edge)
    starts, ends = bounds[::2], bounds[1::2]
    cuts = offsets[1:-1]
    cuts = np.unique(cuts[(cuts > 0) & (cuts < len(data))])
    cuts = cuts[inside[cuts] & inside[cuts + 1]]  # texts that meet without white space
    if len(cuts):
        starts, ends = np.sort(np.concatenate([starts, cuts])), np.sort(np.concatenate([ends, cuts]))
    hashes = SpanHashes(data, fold=True).between(starts, ends)
    return hashes, starts, ends, np.searchsorted(starts, offsets)


def shingles(hashes: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words of each text, and where each text's runs begin.

    ``first`` says where each text's words begin. A text with fewer words has
    its whole word sequence as one run, and a text without words has none.
    """
    counts = np.diff(first)
    runs = np.where(counts >= size, counts - size + 1, (counts > 0).astype(np.int64))
    begin = np.append(0, np.cumsum(runs))
    rolled = np.zeros(max(len(hashes) - size + 1, 0), np.uint64)
    for k in range(size):
        rolled = rolled * _BASE + hashes[k:k + len(rolled)]
    at = np.repeat(first[:-1] - begin[:-1], runs) + np.arange(begin[-1])
    short = np.flatnonzero((counts > 0) & (counts < size))
    out = np.zeros(begin[-1], np.uint64)
    whole = np.repeat(counts >= size, runs)
    out[whole] = rolled[at[whole]]
    for k in range(size - 1):
        part = short[counts[short] > k]
        out[begin[part]] = out[begin[part]] * _BASE + hashes[first[part] + k]
    out[begin[short]] += counts[short].astype(np.uint64)
    return mix(out), begin
