"""SentencePiece (byte-pair) encoding and decoding of whole texts.

Texts are cut where no piece of the vocabulary can reach across (before a
blank that follows a letter, at line breaks), and each distinct word is
encoded once per task. The words of a batch lie in one flat array of symbols:
every round finds the best-ranked adjacent pair of each word, merges it at its
leftmost place in all words at the same time, and compacts the array, until no
word has a pair left. The ids equal those of the sentencepiece library.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quillspark.llm.tables import read_corpus
from quillspark.llm.words import chunks

BLANK = "▁"
NO_RANK = np.iinfo(np.int32).max
KNOWN_WORDS = 300_000
TEXTS_AT_ONCE = 500


@dataclass
class Vocabulary:
    """Pieces of a byte-pair model with byte fallback, and the pairs that merge into them."""

    pieces: list[str]
    scores: np.ndarray
    kinds: np.ndarray  # 0 ordinary, 1 byte, 2 control or unknown
    end_id: int
    symbols: dict[str, int] = field(init=False)

    def __post_init__(self) -> None:
        ordinary = {p: i for i, (p, kind) in enumerate(zip(self.pieces, self.kinds)) if kind == 0}
        self.symbols = dict(ordinary)
        for c in sorted({c for p in ordinary for c in p}):
            self.symbols.setdefault(c, len(self.pieces) + len(self.symbols))
        self.width = max(self.symbols.values()) + 2
        ranks = np.unique(-self.scores[list(ordinary.values())], return_inverse=True)[1].astype(np.int32)
        rank = dict(zip(ordinary, ranks.tolist()))
        pairs, alone = {}, np.ones(int(ranks.max()) + 2, bool)
        for p, i in ordinary.items():
            for k in range(1, len(p)):
                left, right = self.symbols.get(p[:k]), self.symbols.get(p[k:])
                if left is not None and right is not None:
                    pairs[left * self.width + right] = (rank[p], i)
                    for part in (p[:k], p[k:]):
                        if rank[p] <= rank.get(part, -1):
                            alone[rank[part]] = False
        keys = np.array(sorted(pairs), np.int64)
        self.pair_keys = np.append(keys, np.iinfo(np.int64).max)
        self.pair_ranks = np.array([pairs[k][0] for k in keys.tolist()] + [NO_RANK], np.int32)
        self.pair_ids = np.array([pairs[k][1] for k in keys.tolist()] + [0], np.int32)
        #: Ranks whose merged piece can't start a better-ranked merge: all its places in a word may merge at once.
        self.merges_alone = alone
        self.of_char = np.full(0x110000, self.width - 1, np.int32)
        for s, i in self.symbols.items():
            if len(s) == 1:
                self.of_char[ord(s)] = i
        self.byte_ids = np.flatnonzero(self.kinds == 1).astype(np.int32)
        self.word_pattern = re.compile(self._words(ordinary, rank), re.DOTALL)
        self.surface = [bytes([int(p[3:5], 16)]) if kind == 1 else b"" if kind == 2 else
                        p.replace(BLANK, " ").encode() for p, kind in zip(self.pieces, self.kinds)]

    @staticmethod
    def _words(ordinary: dict[str, int], rank: dict[str, int]) -> str:
        """Pattern of the parts of a text that no merge connects."""
        if any(re.search(f"[^{BLANK}]{BLANK}", p) for p in ordinary):
            return ".+"
        breaks = "".join(c for c in "\n\t\r" if not any(c in p for p in ordinary))
        word = f"{BLANK}*[^{BLANK}{breaks}]+|{BLANK}+" + (f"|[{breaks}]" if breaks else "")
        runs = {len(p): rank[p] for p in ordinary if len(p) > 1 and not p.strip(BLANK)}
        longest = max(runs, default=0)
        if sorted(runs) == list(range(2, longest + 1)) and set(runs.values()) == {max(rank.values())}:
            # blanks merge after everything else and from the left, so a long run falls into runs of the longest piece
            word = f"{BLANK}{{{longest}}}(?={BLANK})|{word}"
        return word

    def ranks(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        keys = left.astype(np.int64) * self.width + right
        at = np.searchsorted(self.pair_keys, keys)
        known = self.pair_keys[at] == keys
        return np.where(known, self.pair_ranks[at], NO_RANK), self.pair_ids[at]


def load_vocabulary(model_file: str) -> Vocabulary:
    """Read a model file; only byte-pair models that keep texts as they are and fall back to bytes are taken."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    n = model.vocab_size()
    kinds = np.array([1 if model.is_byte(i) else 2 * (model.is_control(i) or model.is_unknown(i)) for i in range(n)])
    if (kinds == 1).sum() != 256 or model.normalize(" Ａ  b ") != f"{BLANK * 2}Ａ{BLANK * 2}b{BLANK}":
        raise ValueError(f"{model_file}: not a model with byte fallback and without text normalisation")
    return Vocabulary([model.id_to_piece(i) for i in range(n)], np.array([model.get_score(i) for i in range(n)]),
                      kinds, model.eos_id())


def merge_rounds(vocabulary: Vocabulary, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all words, one after the other, and the number of ids of each word."""
    text = "".join(words)
    chars = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    symbol = vocabulary.of_char[chars]
    word = np.repeat(np.arange(len(words)), np.fromiter(map(len, words), np.int64, len(words)))
    place = np.arange(len(chars))  # of a symbol's first character
    same = np.append(word[1:] == word[:-1], False)
    rank, merged = np.full(len(chars), NO_RANK, np.int32), np.zeros(len(chars), np.int32)
    inner = np.flatnonzero(same)
    rank[inner], merged[inner] = vocabulary.ranks(symbol[inner], symbol[inner + 1])
    done: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    while len(word):
        starts = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
        lengths = np.diff(np.append(starts, len(word)))
        best = np.minimum.reduceat(rank, starts)
        over = best == NO_RANK
        if over.any():
            ended = np.repeat(over, lengths)
            done.append((place[ended], symbol[ended], word[ended]))
            going = ~ended
            place, symbol, word, rank, merged = (x[going] for x in (place, symbol, word, rank, merged))
            best, lengths = best[~over], lengths[~over]
            if not len(word):
                break
        at = np.flatnonzero(rank == np.repeat(best, lengths))
        first = np.append(True, word[at[1:]] != word[at[:-1]])
        touching = np.append(False, (at[1:] == at[:-1] + 1) & ~first[1:])
        run_start = np.maximum.accumulate(np.where(touching, 0, np.arange(len(at))))
        free = (np.arange(len(at)) - run_start) % 2 == 0
        at = at[first | (free & vocabulary.merges_alone[rank[at]])]
        symbol[at] = merged[at]
        keep = np.ones(len(word), bool)
        keep[at + 1] = False
        at = (np.cumsum(keep) - 1)[at]
        place, symbol, word, rank, merged = (x[keep] for x in (place, symbol, word, rank, merged))
        changed = np.unique(np.concatenate([at, at[at > 0] - 1]))
        follows = changed + 1 < len(word)
        follows[follows] = word[changed[follows] + 1] == word[changed[follows]]
        rank[changed[~follows]] = NO_RANK
        changed = changed[follows]
        rank[changed], merged[changed] = vocabulary.ranks(symbol[changed], symbol[changed + 1])
    place, symbol, word = (np.concatenate([x[k] for x in done] or [np.zeros(0, np.int64)]) for k in range(3))
    order = np.argsort(place, kind="stable")
    return _with_bytes(vocabulary, chars, place[order], symbol[order], word[order], len(words))


def _with_bytes(vocabulary: Vocabulary, chars: np.ndarray, place: np.ndarray, symbol: np.ndarray, word: np.ndarray,
                n_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Replace characters outside the vocabulary by the ids of their UTF-8 bytes."""
    unknown = np.flatnonzero(symbol >= len(vocabulary.pieces))
    if len(unknown):
        parts = [vocabulary.byte_ids[list(chr(c).encode())] for c in chars[place[unknown]].tolist()]
        sizes = np.ones(len(symbol), np.int64)
        sizes[unknown] = [len(p) for p in parts]
        filled, ends = np.repeat(symbol, sizes), np.cumsum(sizes)[unknown]
        sizes = sizes[unknown]
        filled[np.repeat(ends - np.cumsum(sizes), sizes) + np.arange(sizes.sum())] = np.concatenate(parts)
        counts = np.ones(len(symbol), np.int64)
        counts[unknown] = sizes
        symbol, word = filled, np.repeat(word, counts)
    return symbol.astype(np.int32), np.bincount(word, minlength=n_words)


class _Numbers(dict):
    """Numbers words in the order they are first seen."""

    def __init__(self) -> None:
        super().__init__()
        self.new: list[str] = []

    def __missing__(self, word: str) -> int:
        self[word] = number = len(self)
        self.new.append(word)
        return number


class Encoder:
    """Encodes batches of texts, remembering the ids of up to ``KNOWN_WORDS`` words between them."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.vocabulary = vocabulary
        self._forget()

    def _forget(self) -> None:
        self.numbers = _Numbers()
        self.numbers[None] = 0  # the end of a text
        self.ids, self.counts = np.array([self.vocabulary.end_id], np.int32), np.ones(1, np.int64)

    def __call__(self, texts: list[str | None]) -> pa.ListArray:
        if len(self.numbers) > KNOWN_WORDS:
            self._forget()
        words: list[str | None] = []
        ends = []
        for text in texts:
            if text:
                words += self.vocabulary.word_pattern.findall(BLANK + text.replace(" ", BLANK))
            words.append(None)
            ends.append(len(words))
        numbers = np.fromiter(map(self.numbers.__getitem__, words), np.int64, len(words))
        if self.numbers.new:
            ids, counts = merge_rounds(self.vocabulary, self.numbers.new)
            self.ids, self.counts = np.concatenate([self.ids, ids]), np.concatenate([self.counts, counts])
            self.numbers.new = []
        sizes = self.counts[numbers]
        shift = (np.cumsum(self.counts) - self.counts)[numbers] - (np.cumsum(sizes) - sizes)
        flat = self.ids[np.repeat(shift, sizes) + np.arange(sizes.sum())]
        offsets = np.append(0, np.cumsum(sizes)[np.array(ends, np.int64) - 1]) if ends else np.zeros(1)
        return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(flat))


def decode_ids(vocabulary: Vocabulary, ids: np.ndarray, offsets: np.ndarray) -> list[str]:
    """Texts of the id lists that lie in ``ids`` between ``offsets``; the blank put before a text goes again."""
    joined = b"".join(map(vocabulary.surface.__getitem__, ids.tolist()))
    lengths = np.fromiter(map(len, vocabulary.surface), np.int64, len(vocabulary.surface))
    ends = np.append(0, np.cumsum(lengths[ids]))[offsets].tolist()
    return [joined[a + joined.startswith(b" ", a, b):b].decode("utf-8", "replace") for a, b in zip(ends, ends[1:])]


def encode(docs: DataFrame, vocabulary: Vocabulary, id_col: str = "doc_id", text_col: str = "text",
           decoded: str | None = None) -> DataFrame:
    """Token ids of every whole text, the end id last: columns ``id_col`` and ids.

    A null or empty text has the end id alone. Repeated rows stay repeated and
    an empty table gives an empty one. With ``decoded``, a column of that name
    holds the text that the ids decode to.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)  # as large as the model's vocabulary

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(shared.value)
        for part in chunks(batches, 1):
            columns = {id_col: part.column(0), "ids": encoder(part.column(1).to_pylist())}
            if decoded:
                columns[decoded] = _decoded(shared.value, columns["ids"])
            yield pa.RecordBatch.from_pydict(columns)

    schema = T.StructType([docs.schema[id_col], T.StructField("ids", T.ArrayType(T.IntegerType())),
                           *([T.StructField(decoded, T.StringType())] if decoded else [])])
    return docs.select(id_col, text_col).mapInArrow(run, schema)


def _decoded(vocabulary: Vocabulary, ids: pa.ListArray) -> pa.Array:
    sizes = np.nan_to_num(ids.value_lengths().to_numpy(zero_copy_only=False)).astype(np.int64)
    return pa.array(decode_ids(vocabulary, ids.flatten().to_numpy(), np.append(0, np.cumsum(sizes))), pa.string())


def decode(tokens: DataFrame, vocabulary: Vocabulary, id_col: str = "doc_id", ids_col: str = "ids") -> DataFrame:
    """Texts of token id lists: columns ``id_col``, ids and text.

    Control ids leave no text and null lists give an empty one; bytes that are
    not UTF-8 become replacement characters.
    """
    shared = tokens.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(at, TEXTS_AT_ONCE)
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), _decoded(shared.value, part.column(1))],
                                                 [id_col, "ids", "text"])

    schema = T.StructType([tokens.schema[id_col], T.StructField("ids", T.ArrayType(T.IntegerType())),
                           T.StructField("text", T.StringType())])
    return tokens.select(id_col, F.col(ids_col).alias("ids")).mapInArrow(run, schema)


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def token_digests(spark: SparkSession, root: str) -> DataFrame:
    """Token count and checksums of ids and decoded text of every document, to prove a tokenised corpus complete."""
    vocabulary = load_vocabulary(default_model())
    texts = encode(read_corpus(spark, root), vocabulary, decoded="text")
    return texts.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join("ids", " ").cast("binary"), 256).alias("ids_sha256"),
                        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"))
