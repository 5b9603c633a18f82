"""Saved application models, their decisions, and exact explanations of boosted trees."""

import itertools
import math

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler

from quillspark.operators.explain import tree_contributions


def expected_margin(nodes, weights, row, known):
    """Log-odds with only the features ``known``, by walking every tree."""
    def walk(tree, at):
        node = tree[at]
        if node.leftChild < 0:
            return node.prediction
        feature = node.split.featureIndex
        if feature in known:
            return walk(tree, node.leftChild if row[feature] <= node.split.leftCategoriesOrThreshold[0] else node.rightChild)
        return sum(tree[c].rawCount * walk(tree, c) for c in (node.leftChild, node.rightChild)) / node.rawCount
    return 2 * sum(w * walk(tree, 0) for w, tree in zip(weights, nodes))


def test_contributions_equal_shapley_values_over_all_feature_sets(spark, tmp_path):
    rng = np.random.default_rng(3)
    x = rng.integers(0, 6, (300, 4)).astype(float)
    rows = [(k, *map(float, r), float(r[0] + r[1] * r[2] > 6)) for k, r in enumerate(x)]
    df = VectorAssembler(inputCols=list("abcd"), outputCol="features").transform(
        spark.createDataFrame(rows, "id long, a double, b double, c double, d double, y double"))
    model = GBTClassifier(labelCol="y", maxIter=4, maxDepth=4, seed=1).fit(df)
    got = {}
    for r in tree_contributions(model, model.transform(df.where("id < 12")), "id", list("abcd")).collect():
        got.setdefault(r.id, {"base": r.base_margin, "margin": r.margin})[r.feature] = r.contribution
    model.write().save(str(tmp_path / "model"))
    nodes = [{} for _ in model.treeWeights]
    for r in spark.read.parquet(str(tmp_path / "model" / "data")).collect():
        nodes[r.treeID][r.nodeData.id] = r.nodeData
    for k in range(12):
        value = {s: expected_margin(nodes, model.treeWeights, x[k], s) for n in range(5) for s in itertools.combinations(range(4), n)}
        assert got[k]["base"] == pytest.approx(value[()]) and got[k]["margin"] == pytest.approx(value[0, 1, 2, 3])
        for j in range(4):
            shapley = sum(math.factorial(len(s)) * math.factorial(3 - len(s)) / 24 * (value[tuple(sorted((*s, j)))] - value[s])
                          for s in value if j not in s)
            assert got[k]["abcd"[j]] == pytest.approx(shapley, abs=1e-9)


def test_rows_of_one_partition_are_explained_by_all_cores(spark):
    df = VectorAssembler(inputCols=["a"], outputCol="features").transform(
        spark.range(40).selectExpr("id", "cast(id AS double) AS a", "cast(id > 20 AS double) AS y")).coalesce(1)
    model = GBTClassifier(labelCol="y", maxIter=1, maxDepth=1, seed=1).fit(df)
    parts = tree_contributions(model, model.transform(df), "id", ["a"])
    assert parts.rdd.getNumPartitions() == spark.sparkContext.defaultParallelism and parts.count() == 40
