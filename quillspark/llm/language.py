"""Language identification with a string kernel.

The blended-spectrum presence kernel of two texts is the share of character
strings of two to four bytes that both contain. Strings are hashed to ``PLACES``
places, so a text of any length is one bit vector. A bounded sample of labelled
texts is collected as such vectors; some of them are the landmarks of a Nyström
approximation, in which one ridge regression per language is fitted against the
others. Landmarks and weights fold into one matrix, so a batch of whole texts is
scored by a single matrix product.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quillspark.llm.tables import read_corpus
from quillspark.llm.words import SpanHashes, chunks, text_bytes

STRINGS = (2, 3, 4)
PLACES = 1 << 16  # the top 16 bits of a hash
#: Labelled texts taken per language to fit the classifier, and how many of them serve as landmarks.
SAMPLE = 250
LANDMARKS = 64
RIDGE = 1e-2
UNKNOWN = "und"
#: Texts whose places are held unpacked at a time.
TEXTS_AT_ONCE = 100


@dataclass
class LanguageModel:
    """Known languages and the weight of every string place for each of them."""

    languages: list[str]
    weights: np.ndarray  # places x languages


def presence(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row per text: which string places it contains."""
    found = np.zeros((len(offsets) - 1, PLACES), bool)
    hashes = SpanHashes(data, fold=True)
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    for size in STRINGS:
        at = (hashes.of_length(size) >> np.uint64(48)).astype(np.int64)
        inside = row[:len(at)] == row[size - 1:]
        found[row[:len(at)][inside], at[inside]] = True
    return found


def _unit(packed: np.ndarray) -> np.ndarray:
    """Places of texts from packed bits, one row of length 1 each."""
    found = np.unpackbits(packed, axis=1)
    return found / np.sqrt(np.maximum(found.sum(axis=1, keepdims=True), 1)).astype(np.float32)


def fit(packed: np.ndarray, labels: list[str]) -> LanguageModel:
    """Kernel ridge regression of each language against the rest on Nyström features of packed place bits."""
    languages = sorted(set(labels))
    names = np.array(labels)
    landmarks = _unit(packed[np.concatenate([np.flatnonzero(names == name)[:LANDMARKS] for name in languages])])
    kernel = np.concatenate([_unit(packed[k:k + TEXTS_AT_ONCE]) @ landmarks.T for k in range(0, len(packed), TEXTS_AT_ONCE)])
    values, basis = np.linalg.eigh((landmarks @ landmarks.T).astype(np.float64))
    kept = values > 1e-6 * values.max()
    root = basis[:, kept] / np.sqrt(values[kept])
    features = kernel @ root
    targets = np.where(names[:, None] == np.array(languages), 1.0, -1.0)
    weight = np.linalg.solve(features.T @ features + RIDGE * len(names) * np.eye(kept.sum()), features.T @ targets)
    return LanguageModel(languages, landmarks.T @ (root @ weight).astype(np.float32))


def train(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "lang") -> LanguageModel | None:
    """Fit on up to ``SAMPLE`` texts of every label, chosen by a hash of the id; None without labelled texts.

    Rows with a null id, text or label are not learned from.
    """
    labelled = docs.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & (F.length(text_col) > 0))
    order = Window.partitionBy(label_col).orderBy("_order", id_col)
    chosen = (labelled.select(id_col, label_col, F.xxhash64(id_col).alias("_order"))
              .withColumn("_rank", F.row_number().over(order)).where(F.col("_rank") <= SAMPLE)
              .select(id_col, F.col(label_col).alias("_label")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches, 1):
            for start in range(0, chunk.num_rows, TEXTS_AT_ONCE):
                part = chunk.slice(start, TEXTS_AT_ONCE)
                packed = np.packbits(presence(*text_bytes(part.column(1))), axis=1)
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array([p.tobytes() for p in packed])], ["label", "found"])

    sample = (labelled.join(F.broadcast(chosen), id_col).where(F.col(label_col) == F.col("_label"))  # a few thousand ids
              .select(label_col, text_col).mapInArrow(run, "label string, found binary").toPandas())
    if not len(sample):
        return None
    sample = sample.sort_values(["label", "found"])
    return fit(np.frombuffer(b"".join(sample.found), np.uint8).reshape(len(sample), -1), sample.label.tolist())


def identify(docs: DataFrame, model: LanguageModel | None, text_col: str = "text") -> DataFrame:
    """``docs`` with lang_pred and score (0 to 1) of every whole text.

    A null text or one without a letter is "und" with score 0, as is every
    text when there is no model. Columns of these names are replaced.
    """
    docs = docs.drop("lang_pred", "score")
    if model is None:
        return docs.withColumns({"lang_pred": F.lit(UNKNOWN), "score": F.lit(0.0)})
    shared = docs.sparkSession.sparkContext.broadcast(model)  # PLACES x languages weights
    at = docs.columns.index(text_col)
    letter = docs.select("*", F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False)).alias("_".join(["letter", *docs.columns])))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*shared.value.languages, UNKNOWN], object)
        for part in chunks(batches, at):
            for start in range(0, part.num_rows, TEXTS_AT_ONCE):
                rows = part.slice(start, TEXTS_AT_ONCE)
                found = presence(*text_bytes(rows.column(at)))
                margins = (found.astype(np.float32) @ shared.value.weights) / np.sqrt(np.maximum(found.sum(axis=1), 1))[:, None]
                known = rows.column(rows.num_columns - 1).to_numpy(zero_copy_only=False)
                best = np.where(known, margins.argmax(axis=1), len(names) - 1)
                score = np.where(known, np.clip((1 + margins.max(axis=1)) / 2, 0, 1), 0.0)
                yield pa.RecordBatch.from_arrays([*rows.columns[:-1], pa.array(names[best], pa.string()), pa.array(score)],
                                                 [*rows.schema.names[:-1], "lang_pred", "score"])

    schema = T.StructType([*docs.schema.fields, T.StructField("lang_pred", T.StringType()),
                           T.StructField("score", T.DoubleType())])
    return letter.mapInArrow(run, schema)


def held_out(id_col: str, parts: int, part: int) -> Column:
    """Whether a row belongs to the given one of ``parts`` hashed parts, by the checksum of its id as text (null: as empty)."""
    return F.crc32(F.coalesce(F.col(id_col).cast("string"), F.lit("")).cast("binary")) % parts == part


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document, with a quarter of them held out from training to measure accuracy."""
    docs = read_corpus(spark, root).withColumn("held_out", held_out("doc_id", 4, 2))
    model = train(docs.where("not held_out"))
    return identify(docs.select("doc_id", "held_out", "text"), model).select("doc_id", "held_out", "lang_pred", "score")
