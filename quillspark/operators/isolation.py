"""Isolation forest: trees grown per tree id on small seeded samples, broadcast, then scored per partition.

Samples are bounded by the forest parameters (trees × sample size), never by
the table; growing runs one tree per group with numpy; scoring is an Arrow
batch map over the whole table.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quillspark.functions.columns import unit_hash


def average_path(n: float) -> float:
    """c(n): mean path length of an unsuccessful search in a binary search tree of n points."""
    if n <= 1:
        return 0.0
    if n == 2:
        return 1.0
    return 2.0 * (math.log(n - 1) + 0.5772156649015329) - 2.0 * (n - 1) / n


def _grow(x: np.ndarray, rng: np.random.Generator, limit: int) -> list[tuple]:
    """Nodes as (feature, split, left, right, size); leaves have feature −1."""
    nodes: list[list] = []

    def build(idx: np.ndarray, depth: int) -> int:
        me = len(nodes)
        nodes.append([-1, 0.0, -1, -1, len(idx)])
        if depth >= limit or len(idx) <= 1:
            return me
        sub = x[idx]
        spans = sub.max(axis=0) - sub.min(axis=0)
        usable = np.flatnonzero(spans > 0)
        if len(usable) == 0:
            return me
        f = int(rng.choice(usable))
        lo, hi = sub[:, f].min(), sub[:, f].max()
        split = float(rng.uniform(lo, hi))
        left = idx[sub[:, f] < split]
        right = idx[sub[:, f] >= split]
        nodes[me][0], nodes[me][1] = f, split
        nodes[me][2] = build(left, depth + 1)
        nodes[me][3] = build(right, depth + 1)
        return me

    build(np.arange(len(x)), 0)
    return [tuple(n) for n in nodes]


def fit_isolation_forest(df: DataFrame, features: Sequence[str], key: str, trees: int = 100, sample: int = 256,
                         seed: int = 42) -> list[list[tuple]]:
    """Grow ``trees`` isolation trees on seeded samples of ``sample`` rows each."""
    n = df.count()
    frac = min(1.0, 1.5 * trees * sample / max(n, 1))
    picked = df.select(key, *[F.col(f).cast("double").alias(f) for f in features]).fillna(0.0) \
        .filter(unit_hash(seed, key) < frac)
    assigned = picked.withColumn("_tree", F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(trees)).cast("int")) \
        .withColumn("_order", unit_hash(seed + 1, key))
    limit = int(math.ceil(math.log2(max(sample, 2))))
    cols = list(features)

    def grow(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("_order").head(sample)
        tree_id = int(pdf["_tree"].iloc[0])
        rng = np.random.default_rng(seed * 1_000_003 + tree_id)
        nodes = _grow(pdf[cols].to_numpy(dtype=float), rng, limit)
        return pd.DataFrame({"tree": [tree_id] * len(nodes), "node": range(len(nodes)),
                             "feature": [t[0] for t in nodes], "split": [t[1] for t in nodes],
                             "left": [t[2] for t in nodes], "right": [t[3] for t in nodes], "size": [t[4] for t in nodes],
                             "sample": [len(pdf)] * len(nodes)})

    schema = "tree int, node long, feature long, split double, left long, right long, size long, sample long"
    table = assigned.groupBy("_tree").applyInPandas(grow, schema).toPandas()
    forest = []
    for _, g in table.groupby("tree"):
        g = g.sort_values("node")
        forest.append([(int(r.feature), float(r.split), int(r.left), int(r.right), int(r.size), int(r.sample))
                       for r in g.itertuples()])
    return forest


def tree_table(tree: list[tuple]) -> tuple[np.ndarray, ...]:
    """Feature, split, children and path length of every node, and the tree's depth; a leaf is its own child."""
    depth = np.zeros(len(tree))
    feature, split, child = np.zeros(len(tree), int), np.zeros(len(tree)), np.repeat(np.arange(len(tree)), 2)
    for at, (f, value, left, right, *_) in enumerate(tree):  # children come after their parent
        if f >= 0:
            feature[at], split[at], child[2 * at], child[2 * at + 1] = f, value, right, left
            depth[[left, right]] = depth[at] + 1
    length = depth + np.array([average_path(node[4]) for node in tree])
    return feature, split, child, length, int(depth.max())


def path_lengths(x: np.ndarray, table: tuple[np.ndarray, ...]) -> np.ndarray:
    """Path length of every row of ``x``, all rows going down one level at a time."""
    feature, split, child, length, depth = table
    values, start = x.ravel(), np.arange(len(x)) * x.shape[1]
    node = np.zeros(len(x), int)
    for _ in range(depth):
        node = child[2 * node + (values[start + feature[node]] < split[node])]
    return length[node]


def score_isolation_forest(df: DataFrame, forest: list[list[tuple]], features: Sequence[str], key: str,
                           out: str = "anomaly_score", keep: Sequence[str] = ()) -> DataFrame:
    """Score 2^(−mean path / c(sample)); higher is more anomalous. Columns in ``keep`` are passed on."""
    spark = df.sparkSession
    shared = spark.sparkContext.broadcast(forest)
    cols, kept = list(features), list(keep)

    def score(batches):
        trees = [tree_table(t) for t in shared.value]
        c = average_path(shared.value[0][0][5]) if trees else 1.0
        for pdf in batches:
            x = pdf[cols].astype(float).fillna(0.0).to_numpy()
            mean = np.mean([path_lengths(x, t) for t in trees], axis=0) if trees else np.zeros(len(x))
            yield pd.DataFrame({key: pdf[key], out: np.power(2.0, -mean / c), **{k: pdf[f"_keep_{k}"] for k in kept}})

    schema = ", ".join([f"{key} {df.schema[key].dataType.simpleString()}", f"{out} double",
                        *[f"{k} {df.schema[k].dataType.simpleString()}" for k in kept]])
    return df.select(key, *[F.col(f).cast("double").alias(f) for f in cols],
                     *[F.col(k).alias(f"_keep_{k}") for k in kept]).mapInPandas(score, schema)
