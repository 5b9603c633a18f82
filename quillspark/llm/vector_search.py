"""Exact search for the largest inner products with a pivot-distance index.

All vectors get one more component that gives them the same length, the greatest
of any; ordering by inner product is then ordering by distance, for which the
triangle inequality holds. The index keeps vectors by their nearest pivot and
sorted by the distance to it. A query's pivots, being vectors of the table, give
a score that its k-th result reaches at least, and so a radius R around it: near
a pivot at distance d, only the ring of vectors between d - R and d + R can
hold a result. The radius shrinks as better results are found, and rings are
read from the one that holds the query outwards.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quillspark.llm.tables import read_corpus, stored

PIVOTS = 256
RING = 512
#: Queries compared in one pass over the index; more take further passes.
QUERIES_AT_ONCE = 8192


def as_matrix(column: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows, padded with zeros to ``width`` components."""
    sizes = column.value_lengths().to_numpy()
    out = np.zeros((len(column), width))
    out[np.repeat(np.arange(len(column)), sizes),
        np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = column.flatten().to_numpy()
    return out


def distances(x: np.ndarray, pivots: np.ndarray, longest: float) -> np.ndarray:
    """From vectors to pivots, both lengthened to the squared length ``longest``."""
    lift = np.sqrt(np.maximum(longest - (x * x).sum(axis=1), 0))[:, None] * np.sqrt(
        np.maximum(longest - (pivots * pivots).sum(axis=1), 0))
    return np.sqrt(np.maximum(2 * (longest - x @ pivots.T - lift), 0))


class QueryBlock:
    """Queries with the best results found so far."""

    def __init__(self, rows: np.ndarray, x: np.ndarray, pivot_rows: np.ndarray, pivots: np.ndarray, longest: float, k: int) -> None:
        self.rows, self.x, self.k, self.longest = rows, x, k, longest
        scores = x @ pivots.T
        scores[rows[:, None] == pivot_rows] = -np.inf
        self.least = np.sort(scores, axis=1)[:, -k] if len(pivots) >= k else np.full(len(x), -np.inf)
        # a query has no part in the added component, so its distance to a pivot is not that between two vectors
        self.to_pivot = np.sqrt(np.maximum((x * x).sum(axis=1)[:, None] + longest - 2 * (x @ pivots.T), 0))
        self.found = (np.zeros(0, np.int64),) * 2 + (np.zeros(0),)

    def radius(self) -> np.ndarray:
        return np.sqrt(np.maximum((self.x * self.x).sum(axis=1) + self.longest - 2 * self.least, 0)) + 1e-3

    def read_cell(self, pivot: int, distance: np.ndarray, rows: np.ndarray, ids: np.ndarray, x: np.ndarray) -> None:
        """Hold the vectors of one cell, sorted by ``distance``, against the queries whose ring meets them."""
        starts = np.arange(0, len(x), RING)
        middle = np.median(self.to_pivot[:, pivot])
        for a in sorted(starts.tolist(), key=lambda s: abs(distance[s] - middle)):
            b = min(a + RING, len(x))
            gap = np.maximum(distance[a] - self.to_pivot[:, pivot], self.to_pivot[:, pivot] - distance[b - 1])
            near = np.flatnonzero(gap <= self.radius())
            scores = self.x[near] @ x[a:b].T
            scores[self.rows[near][:, None] == rows[a:b]] = -np.inf
            q, c = np.nonzero((scores >= self.least[near][:, None]) & (scores > -np.inf))
            self._keep(near[q], a + c, scores[q, c], rows, ids)

    def _keep(self, query: np.ndarray, at: np.ndarray, score: np.ndarray, rows: np.ndarray, ids: np.ndarray) -> None:
        if not len(query):
            return
        query, found, score = (np.concatenate(p) for p in zip(self.found, (query, ids[at], score)))
        order = np.lexsort((found, -score, query))
        query, found, score = query[order], found[order], score[order]
        first = np.searchsorted(query, query)
        rank = np.arange(len(query)) - first
        full = rank == self.k - 1
        self.least[query[full]] = np.maximum(self.least[query[full]], score[full])
        top = rank < self.k
        self.found = (query[top], found[top], score[top])


def largest_products(vectors: DataFrame, is_query: Column, k: int = 5, id_col: str = "vec_id",
                     vector_col: str = "embedding") -> DataFrame:
    """The ``k`` largest inner products of every query row with all other rows, exactly.

    Components are taken as floor(256 * x). Returns query_id, rank (from 1),
    ``id_col`` and score; ties go to the smaller id. Rows with a null id and vectors that are null or hold a
    null or non-finite component take no part; shorter vectors are padded with
    zeros. A repeated row is a row of its own, so it can be a result for its
    copy. Components whose products exceed exact floating point raise an error.
    Queries are read in blocks of ``QUERIES_AT_ONCE``, against the whole index.
    """
    spark = vectors.sparkSession
    whole = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = stored(vectors.where(F.col(id_col).isNotNull() & F.col(vector_col).isNotNull() & whole).select(
        F.col(id_col).alias("id"), F.coalesce(is_query, F.lit(False)).alias("is_query"),
        F.transform(vector_col, lambda x: F.floor(x.cast("double") * 256).cast("double")).alias("x"))
        .withColumn("row", F.monotonically_increasing_id())
        .withColumn("length", F.aggregate("x", F.lit(0.0), lambda s, x: s + x * x)), "vectors")
    longest, width, queries = rows.agg(F.coalesce(F.max("length"), F.lit(0.0)), F.coalesce(F.max(F.size("x")), F.lit(0)),
                                       F.coalesce(F.sum(F.col("is_query").cast("long")), F.lit(0))).first()
    if longest >= 2**53:
        raise ValueError("components are too large for exact inner products")
    chosen = rows.orderBy(F.xxhash64("row"), "row").limit(PIVOTS).select("row", "x").toArrow().combine_chunks()
    pivot_rows, pivots = chosen["row"].to_numpy(), as_matrix(chosen["x"].combine_chunks(), width)
    shared = spark.sparkContext.broadcast((pivot_rows, pivots))

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                far = distances(as_matrix(batch.column(2), width), shared.value[1], longest)
                yield pa.RecordBatch.from_arrays([pa.array(far.argmin(axis=1)), pa.array(far.min(axis=1)), *batch.columns],
                                                 ["cell", "distance", "row", "id", "x"])

    kind = vectors.schema[id_col].dataType.simpleString()
    index = rows.select("row", "id", "x").mapInArrow(placed, f"cell long, distance double, row long, id {kind}, x array<double>")
    index = stored(index.repartitionByRange("cell", "distance", "row").sortWithinPartitions("cell", "distance", "row"), "index")

    passes = max(1, math.ceil(queries / QUERIES_AT_ONCE))
    result = None
    for p in range(passes):
        part = rows.where("is_query").where(F.pmod(F.xxhash64("row"), F.lit(passes)) == p).select("row", "id", "x").toArrow()
        block = spark.sparkContext.broadcast((part["row"].to_numpy(), part["id"].to_numpy(),
                                              as_matrix(part["x"].combine_chunks(), width)))

        def run(batches: Iterator[pa.RecordBatch], block=block) -> Iterator[pa.RecordBatch]:
            asked = QueryBlock(block.value[0], block.value[2], *shared.value, longest, k)
            for batch in batches:
                cells = batch.column(0).to_numpy()
                cuts = np.flatnonzero(np.append(True, cells[1:] != cells[:-1])) if len(cells) else []
                for a, b in zip(cuts, [*cuts[1:], len(cells)]):
                    part = batch.slice(a, b - a)
                    asked.read_cell(int(cells[a]), part.column(1).to_numpy(), part.column(2).to_numpy(),
                                    part.column(3).to_numpy(zero_copy_only=False), as_matrix(part.column(4), width))
            query, found, score = asked.found
            yield pa.RecordBatch.from_arrays([pa.array(block.value[0][query]), pa.array(block.value[1][query]), pa.array(found),
                                              pa.array(score.astype(np.int64))], ["row", "query_id", id_col, "score"])

        found = index.mapInArrow(run, f"row long, query_id {kind}, {id_col} {kind}, score long")
        result = found if result is None else result.union(found)
    best = Window.partitionBy("row").orderBy(F.desc("score"), id_col)
    return result.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", id_col, "score")


def similar_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five most similar vectors for every fiftieth vector of the embeddings table."""
    return largest_products(read_corpus(spark, root, "embeddings"), F.col("vec_id") % 50 == 0)
