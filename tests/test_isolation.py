"""Isolation forest: path lengths against a plain walk, and the cost of scoring."""

import numpy as np

from quillspark.operators import isolation


def test_path_lengths_equal_a_walk_down_each_tree():
    rng = np.random.default_rng(5)
    x = rng.integers(0, 9, (400, 3)).astype(float)
    for seed in range(5):
        tree = isolation._grow(x[:64], np.random.default_rng(seed), 6)

        def walk(row, at=0, depth=0):
            feature, split, left, right, size = tree[at]
            return depth + isolation.average_path(size) if feature < 0 else walk(row, left if row[feature] < split else right, depth + 1)

        assert isolation.path_lengths(x, isolation.tree_table(tree)).tolist() == [walk(r) for r in x]


def test_scoring_does_no_python_work_per_row(monkeypatch):
    x = np.random.default_rng(1).normal(size=(5000, 3))
    table = isolation.tree_table(isolation._grow(x[:256], np.random.default_rng(2), 8))
    monkeypatch.setattr(isolation, "average_path", None)  # leaf lengths are known before any row is scored
    assert len(isolation.path_lengths(x, table)) == 5000
