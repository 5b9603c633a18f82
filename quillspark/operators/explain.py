"""Exact feature contributions of boosted trees (Shapley values of the margin).

With only some features known, a tree's expected value follows the splits on
known features and averages both branches of the others by the training rows
that took each. A feature's Shapley value is its mean effect on that expectation
over all orders in which features become known.

Every leaf is handled on its own: along its path, each feature either lets a row
through (1) or not (0) when known, and counts with the share of training rows
that went the leaf's way when unknown. A leaf's contributions depend on nothing
but which of its few features let the row through, so they are tabulated once
for every such pattern and looked up for each row.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillspark.session import new_work_path

ROWS_AT_ONCE = 200


@dataclass
class LeafGroup:
    """Leaves whose paths split on the same number of features: bounds per feature, and contributions per pattern."""

    feature: np.ndarray  # leaves x features
    low: np.ndarray
    high: np.ndarray
    table: np.ndarray  # leaves x patterns x features


def _paths(nodes: dict[int, dict]) -> Iterator[tuple[float, dict[int, tuple[float, float, float]]]]:
    """Prediction of every leaf and, per feature on its path, its bounds (low, high] and the share of rows inside them."""
    todo = [(0, {})]
    while todo:
        at, seen = todo.pop()
        node = nodes[at]
        if node["leftChild"] < 0:
            yield node["prediction"], seen
            continue
        split = node["split"]
        if split["numCategories"] != -1:
            raise ValueError("splits on categorical features are not supported; encode them as 0/1 columns")
        feature, threshold = split["featureIndex"], split["leftCategoriesOrThreshold"][0]
        low, high, share = seen.get(feature, (-math.inf, math.inf, 1.0))
        for child, bounds in ((node["leftChild"], (low, min(high, threshold))), (node["rightChild"], (max(low, threshold), high))):
            part = nodes[child]["rawCount"] / node["rawCount"]
            todo.append((child, {**seen, feature: (*bounds, share * part)}))


def _tabulated(value: np.ndarray, share: np.ndarray) -> np.ndarray:
    """Contributions of each feature of each leaf for every pattern of features that let a row through."""
    leaves, m = share.shape
    known = (np.arange(1 << m)[:, None] >> np.arange(m)) & 1
    out = np.zeros((leaves, 1 << m, m))
    for j in range(m):
        # by_size[s]: sum over sets of s other features that are known, of the leaf's weight with that set
        by_size = np.zeros((m, leaves, 1 << m))
        by_size[0] = 1.0
        for k in (k for k in range(m) if k != j):
            by_size[1:] = by_size[1:] * share[:, k, None] + by_size[:-1] * known[:, k]
            by_size[0] *= share[:, k, None]
        orders = np.array([math.factorial(s) * math.factorial(m - s - 1) / math.factorial(m) for s in range(m)])
        out[:, :, j] = value[:, None] * (known[:, j] - share[:, j, None]) * np.tensordot(orders, by_size, 1)
    return out


class TreeExplainer:
    """Contribution tables of a fitted boosted classifier; ``base`` is the expected margin with no feature known."""

    def __init__(self, model: GBTClassificationModel, path: str) -> None:
        """The node table is read from a copy of the model saved at ``path``; it is as large as the model."""
        model.write().overwrite().save(path)
        table = SparkSession.active().read.parquet(os.path.join(path, "data")).collect()
        trees: dict[int, dict[int, dict]] = {}
        for row in table:
            trees.setdefault(row["treeID"], {})[row["nodeData"]["id"]] = row["nodeData"].asDict(recursive=True)
        self.base, self.n_features, by_count = 0.0, model.numFeatures, {}
        for tree, nodes in sorted(trees.items()):
            for prediction, seen in _paths(nodes):
                value = 2 * model.treeWeights[tree] * prediction  # the classifier's log-odds are twice the weighted sum
                self.base += value * math.prod(share for _, _, share in seen.values())
                by_count.setdefault(len(seen), []).append((value, sorted(seen.items())))
        by_count.pop(0, None)
        self.groups = []
        for _, leaves in sorted(by_count.items()):
            part = np.array([[[f, *bounds] for f, bounds in seen] for _, seen in leaves])
            self.groups.append(LeafGroup(part[:, :, 0].astype(np.int64), part[:, :, 1], part[:, :, 2],
                                         _tabulated(np.array([value for value, _ in leaves]), part[:, :, 3])))

    def contributions(self, x: np.ndarray) -> np.ndarray:
        """One row of contributions per row of ``x``; a missing value takes the right branch, as in the model."""
        x = np.where(np.isnan(x), np.inf, x)
        out = np.zeros((len(x), self.n_features))
        for start in range(0, len(x), ROWS_AT_ONCE):
            rows = x[start:start + ROWS_AT_ONCE]
            for group in self.groups:
                leaves, m = group.feature.shape
                pattern = np.zeros((len(rows), leaves), np.int64)
                for k in range(m):
                    values = rows[:, group.feature[:, k]]
                    pattern |= ((values > group.low[:, k]) & (values <= group.high[:, k])).astype(np.int64) << k
                parts = group.table[np.arange(leaves), pattern]
                place = np.arange(len(rows))[:, None, None] * self.n_features + group.feature
                out[start:start + len(rows)] += np.bincount(place.ravel(), parts.ravel(), len(rows) * self.n_features).reshape(
                    len(rows), -1)
        return out


def tree_contributions(model: GBTClassificationModel, scored: DataFrame, id_col: str, names: Sequence[str]) -> DataFrame:
    """Contributions of every feature to the log-odds of each row.

    ``scored`` is the output of ``model``. Returns ``id_col``, feature (from
    ``names``, in the order of the feature vector), contribution, base_margin
    and margin; base_margin plus a row's contributions is its margin.
    """
    spark = scored.sparkSession
    explainer = spark.sparkContext.broadcast(TreeExplainer(model, new_work_path(spark, "explained-model")))
    names = list(names)

    def explain(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = explainer.value.contributions(np.array(batch["x"].tolist(), float).reshape(len(batch), len(names)))
            yield pd.DataFrame({"id": batch["id"].repeat(len(names)), "feature": np.tile(names, len(batch)), "contribution": found.ravel(),
                                "base_margin": explainer.value.base, "margin": batch["margin"].repeat(len(names))})

    kind = scored.schema[id_col].dataType.simpleString()
    rows = scored.select(F.col(id_col).alias("id"), vector_to_array(model.getFeaturesCol()).alias("x"),
                         (2 * vector_to_array(model.getRawPredictionCol())[1]).alias("margin"))
    # a row takes long with many trees, and a small file is read by a single task
    rows = rows.repartition(spark.sparkContext.defaultParallelism)
    return rows.mapInPandas(explain, f"id {kind}, feature string, contribution double, base_margin double, margin double") \
        .withColumnRenamed("id", id_col)
