"""Hard negatives of anchor vectors, found exactly with a tree of split points.

All vectors get one more component that gives them the same length, so a larger
inner product is a smaller distance. A node of the tree holds several split
points, and a vector belongs to the subtree of the nearest one: many hyperplanes
cut the space at once. Every split point also keeps the least and greatest
distance to the vectors of each subtree beside it. A search for scores within a
window asks for vectors in a shell around the anchor; a subtree whose distances
from any split point cannot meet that shell is left out. What remains is
compared in full.

The tree is fitted on a sample of ``SAMPLE`` vectors, then every vector is placed
in it and widens its ranges. Leaves are cut into blocks of about ``ROWS_AT_ONCE``
vectors, and an anchor travels to the blocks that its windows reach.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quillspark.llm.tables import read_corpus, stored
from quillspark.llm.vector_search import as_matrix, distances

SAMPLE = 4096
BRANCHES = 8
#: A subtree with fewer sampled vectors is not split any further.
LEAST_SPLIT = 64
#: Vectors of a leaf, and anchors, that meet in one task.
ROWS_AT_ONCE = 16_384
#: Anchors whose scores with a block are held in memory at a time.
ANCHORS_AT_ONCE = 128
#: Distances are compared with this tolerance, since they are rounded and scores are not.
SLACK = 1e-3


class SplitTree:
    """Split points of every node, their distance ranges to the node's subtrees, and where each subtree goes on."""

    def __init__(self, sample: np.ndarray, longest: float, rng: np.random.Generator) -> None:
        self.longest, self.points, self.below, self.leaves = longest, [], [], 0
        self._split(sample, rng)
        self.low = [np.full((len(p), len(p)), np.inf) for p in self.points]
        self.high = [np.full((len(p), len(p)), -np.inf) for p in self.points]

    def _split(self, x: np.ndarray, rng: np.random.Generator) -> int:
        """Number of the new node, or -1 - leaf for a leaf."""
        distinct = np.unique(x, axis=0)
        if len(x) < LEAST_SPLIT or len(distinct) < 2:
            self.leaves += 1
            return -self.leaves
        candidates = distinct[rng.permutation(len(distinct))[:3 * BRANCHES]]
        far = distances(candidates, candidates, self.longest)
        chosen = [0]
        while len(chosen) < min(BRANCHES, len(candidates)):  # each next split point lies farthest from those before
            nearest = far[chosen].min(axis=0)
            nearest[chosen] = -1
            chosen.append(int(nearest.argmax()))
        node, points = len(self.points), candidates[chosen]
        self.points.append(points)
        self.below.append([])
        side = distances(x, points, self.longest).argmin(axis=1)
        for k in range(len(points)):
            part = x[side == k]
            if len(part) == len(x):
                self.leaves += 1
                self.below[node].append(-self.leaves)
            else:
                self.below[node].append(self._split(part, rng))
        return node

    def place(self, x: np.ndarray) -> np.ndarray:
        """Leaf of every vector; the ranges on the way are widened to hold it."""
        leaf = np.zeros(len(x), np.int64)
        todo = [(0, np.arange(len(x)))] if self.points else []
        while todo:
            node, rows = todo.pop()
            far = distances(x[rows], self.points[node], self.longest)
            side = far.argmin(axis=1)
            for k, below in enumerate(self.below[node]):
                part = side == k
                if part.any():
                    self.low[node][:, k] = np.minimum(self.low[node][:, k], far[part].min(axis=0))
                    self.high[node][:, k] = np.maximum(self.high[node][:, k], far[part].max(axis=0))
                    if below < 0:
                        leaf[rows[part]] = -1 - below
                    else:
                        todo.append((below, rows[part]))
        return leaf

    def reached(self, x: np.ndarray, least: np.ndarray, most: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which anchor (row of ``x``) has to look into which leaf for scores from ``least`` to ``most``."""
        if not self.points:
            return np.arange(len(x)), np.zeros(len(x), np.int64)
        square = (x * x).sum(axis=1) + self.longest
        near = np.sqrt(np.maximum(square - 2 * most, 0)) - SLACK
        far = np.sqrt(np.maximum(square - 2 * least, 0)) + SLACK
        anchors, leaves, todo = [], [], [(0, np.arange(len(x)))]
        while todo:
            node, rows = todo.pop()
            to_point = np.sqrt(np.maximum(square[rows, None] - 2 * (x[rows] @ self.points[node].T), 0))
            inner = np.maximum(to_point - far[rows, None], near[rows, None] - to_point)
            outer = to_point + far[rows, None]
            for k, below in enumerate(self.below[node]):
                part = rows[((inner <= self.high[node][:, k]) & (outer >= self.low[node][:, k])).all(axis=1)]
                if len(part) and below < 0:
                    anchors.append(part)
                    leaves.append(np.full(len(part), -1 - below))
                elif len(part):
                    todo.append((below, part))
        return np.concatenate([np.zeros(0, np.int64), *anchors]), np.concatenate([np.zeros(0, np.int64), *leaves])


def _first_in_windows(data: pa.Table, asked: pa.Table, width: int, k: int, same_label: bool) -> pa.Table:
    """The ``k`` highest scores of every anchor and window within one block of vectors."""
    data = data.sort_by([("id", "ascending"), ("row", "ascending")]).combine_chunks()
    found = []
    if len(data) and len(asked):
        x, rows = as_matrix(data["x"].combine_chunks(), width), data["row"].to_numpy()
        labels = pa.concat_arrays([*data["label"].chunks, *asked["label"].chunks]).dictionary_encode().indices.to_numpy()
        for a in range(0, len(asked), ANCHORS_AT_ONCE):
            part = asked.slice(a, ANCHORS_AT_ONCE).combine_chunks()
            windows = part["window"].to_numpy()
            scores = as_matrix(part["x"].combine_chunks(), width) @ x.T
            alike = labels[len(data) + a:len(data) + a + len(part), None] == labels[:len(data)]
            fits = (scores >= part["least"].to_numpy()[:, None]) & (scores <= part["most"].to_numpy()[:, None]) & (
                alike == same_label) & (part["anchor"].to_numpy()[:, None] != rows)
            scores[~fits] = -np.inf
            bar = np.partition(scores, -k, axis=1)[:, -k, None] if len(data) > k else -np.inf
            q, c = np.nonzero(fits & (scores >= bar))
            order = np.lexsort((c, -scores[q, c], q))
            q, c = q[order], c[order]
            first = np.arange(len(q)) - np.searchsorted(q, q) < k
            q, c = q[first], c[first]
            found.append(pa.table({"anchor": part["anchor"].to_numpy()[q], "window": windows[q], "id": data["id"].take(c),
                                   "row": rows[c], "score": scores[q, c].astype(np.int64)}))
    empty = pa.table({"anchor": pa.array([], pa.int64()), "window": pa.array([], pa.int64()), "id": data["id"].slice(0, 0),
                      "row": pa.array([], pa.int64()), "score": pa.array([], pa.int64())})
    return pa.concat_tables([empty, *found])


class NegativeIndex:
    """All vectors of a table, placed in a split tree."""

    def __init__(self, rows: DataFrame) -> None:
        """``rows``: stored columns row, id, label, x (whole numbers) and is_anchor."""
        square = F.aggregate("x", F.lit(0.0), lambda s, x: s + x * x)
        longest, self.width, self.anchors = rows.agg(
            F.coalesce(F.max(square), F.lit(0.0)), F.coalesce(F.max(F.size("x")), F.lit(0)),
            F.count(F.when(F.col("is_anchor"), 1))).first()
        if longest >= 2**53:
            raise ValueError("components are too large for exact inner products")
        self.kind, context = rows.schema["id"].dataType.simpleString(), rows.sparkSession.sparkContext
        width = self.width
        sample = rows.orderBy(F.xxhash64("row"), "row").limit(SAMPLE).select("row", "label", "x").toArrow().combine_chunks()
        x = as_matrix(sample["x"].combine_chunks(), width) if len(sample) else np.zeros((0, width))
        tree = SplitTree(x, longest, np.random.default_rng(1))
        sent = context.broadcast(tree)

        def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if batch.num_rows:
                    yield batch.append_column("leaf", pa.array(sent.value.place(as_matrix(batch.column("x"), width))))

        def ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            own = SplitTree.__new__(SplitTree)
            own.__dict__ = {**sent.value.__dict__, "low": [a.copy() for a in sent.value.low], "high": [a.copy() for a in sent.value.high]}
            for batch in batches:
                if batch.num_rows:
                    own.place(as_matrix(batch.column("x"), width))
            for node, (low, high) in enumerate(zip(own.low, own.high)):
                yield pa.RecordBatch.from_arrays([pa.array(np.full(low.size, node)), pa.array(np.arange(low.size)),
                                                  pa.array(low.ravel()), pa.array(high.ravel())], ["node", "place", "low", "high"])

        for node, place_, low, high in rows.select("x").mapInArrow(ranges, "node long, place long, low double, high double").groupBy(
                "node", "place").agg(F.min("low"), F.max("high")).collect():
            tree.low[node].flat[place_], tree.high[node].flat[place_] = low, high
        self.tree = context.broadcast(tree)
        self.sample = context.broadcast((sample["row"].to_numpy(), sample["label"].to_pylist(), x))
        placed = rows.select("row", "id", "label", "x").mapInArrow(
            place, f"row long, id {self.kind}, label {rows.schema['label'].dataType.simpleString()}, x array<double>, leaf long")
        self.rows = stored(placed, "split-tree")
        sizes = dict(self.rows.groupBy("leaf").count().collect())
        self.blocks = [-(-sizes.get(leaf, 1) // ROWS_AT_ONCE) for leaf in range(max(tree.leaves, 1))]

    def first(self, asked: DataFrame, k: int, same_label: bool) -> DataFrame:
        """The ``k`` highest scores of each anchor and window: anchor, window, id, row, score, rank.

        ``asked``: anchor (its row), label, x and windows, an array of structs
        of window (a number), least and most score.
        """
        width, tree = self.width, self.tree
        label = asked.schema["label"].dataType.simpleString()

        def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if batch.num_rows:
                    at, leaves = tree.value.reached(as_matrix(batch.column("x"), width), batch.column("least").to_numpy(),
                                                    batch.column("most").to_numpy())
                    for a in range(0, len(at), ROWS_AT_ONCE):
                        part = batch.take(pa.array(at[a:a + ROWS_AT_ONCE]))
                        yield part.append_column("leaf", pa.array(leaves[a:a + ROWS_AT_ONCE]))

        sent = asked.select("anchor", "label", "x", F.inline("windows")).mapInArrow(
            route, f"anchor long, label {label}, x array<double>, window long, least double, most double, leaf long")
        groups = -(-self.anchors // ROWS_AT_ONCE)
        blocks = F.get(F.lit(self.blocks), F.col("leaf")).cast("long")
        first = F.lit(0).cast("long")
        sent = (sent.withColumn("block", F.explode(F.sequence(first, blocks - 1)))
                .withColumn("group", F.pmod(F.xxhash64("anchor"), F.lit(groups).cast("long"))))
        data = (self.rows.withColumn("block", F.pmod(F.xxhash64("row"), blocks))
                .withColumn("group", F.explode(F.sequence(first, F.lit(groups - 1).cast("long")))))
        place = ["leaf", "block", "group"]
        found = data.groupBy(*place).cogroup(sent.groupBy(*place)).applyInArrow(
            lambda data, asked: _first_in_windows(data, asked, width, k, same_label),
            f"anchor long, window long, id {self.kind}, row long, score long")
        best = Window.partitionBy("anchor", "window").orderBy(F.desc("score"), "id", "row")
        return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)

    def least_scores(self, anchors: DataFrame, k: int) -> DataFrame:
        """``anchors`` (anchor, label, x) with one window from a score that k sampled vectors of the same label reach."""
        width, sample = self.width, self.sample

        def bound(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            rows, labels, x = sample.value
            labels = np.array(labels, object)
            for batch in batches:
                least = np.full(batch.num_rows, -np.inf)
                if len(x) > k:
                    for a in range(0, batch.num_rows, ANCHORS_AT_ONCE):
                        part = batch.slice(a, ANCHORS_AT_ONCE)
                        scores = as_matrix(part.column("x"), width) @ x.T
                        scores[np.array(part.column("label").to_pylist(), object)[:, None] != labels] = -np.inf
                        scores[part.column("anchor").to_numpy()[:, None] == rows] = -np.inf
                        least[a:a + ANCHORS_AT_ONCE] = np.partition(scores, -k, axis=1)[:, -k]
                yield batch.append_column("least", pa.array(least))

        label = anchors.schema["label"].dataType.simpleString()
        window = F.struct(F.lit(0).cast("long").alias("window"), "least", F.lit(float("inf")).alias("most"))
        return anchors.mapInArrow(bound, f"anchor long, label {label}, x array<double>, least double").select(
            "anchor", "label", "x", F.array(window).alias("windows"))


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, least_percent: int = 80,
                   id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """Vectors of another label that score nearly as high with an anchor as its positives do.

    An anchor's positives are the ``positives`` other rows of its label with the
    highest inner products, components taken as floor(256 * x). The negatives of
    a positive are the ``negatives`` highest rows of other labels whose score is
    at least ``least_percent`` percent of the positive's and not above it.
    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score
    and negative_score; ties go to the smaller id. Rows with a null id or label
    and vectors that are null or hold a null or non-finite component take no
    part; shorter vectors are padded with zeros. A repeated row is a row of its
    own. Anchors without positives, or positives with a score below zero, give
    no rows, nor does an empty table. Other columns are ignored.
    """
    whole = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = stored(vectors.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & F.col(vector_col).isNotNull() & whole).select(
        F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), F.col(label_col).alias("label"),
        F.transform(vector_col, lambda x: F.floor(x.cast("double") * 256).cast("double")).alias("x"),
        F.coalesce(is_anchor, F.lit(False)).alias("is_anchor")), "vectors")
    index = NegativeIndex(rows)
    kind = index.kind
    if not index.anchors:
        return vectors.sparkSession.createDataFrame([], f"anchor_id {kind}, positive_id {kind}, rank int, negative_id {kind}, "
                                                        "positive_score long, negative_score long")
    anchors = rows.where("is_anchor").select(F.col("row").alias("anchor"), "id", "label", "x")
    near = stored(index.first(index.least_scores(anchors.drop("id"), positives), positives, same_label=True), "positives")
    least = F.ceil(F.col("score").cast("decimal(20,0)") * least_percent / 100).cast("double")
    windows = near.where("score >= 0").groupBy("anchor").agg(F.collect_list(F.struct(
        F.col("rank").cast("long").alias("window"), least.alias("least"), F.col("score").cast("double").alias("most"))).alias("windows"))
    found = index.first(anchors.join(windows, "anchor").select("anchor", "label", "x", "windows"), negatives, same_label=False)
    pairs = near.select("anchor", F.col("rank").cast("long").alias("window"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
    return (found.join(pairs, ["anchor", "window"]).join(anchors.select("anchor", F.col("id").alias("anchor_id")), "anchor")
            .select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")))


def confusable_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Hard negatives for every hundredth vector of the embeddings table; every seventh vector carries the next label."""
    vectors = read_corpus(spark, root, "embeddings")
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives(vectors.withColumn("label", label), F.col("vec_id") % 100 == 0)
