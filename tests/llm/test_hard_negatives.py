import numpy as np
import pytest
from pyspark.sql import functions as F

from quillspark.llm import hard_negatives


def expected(good, every):
    out = []
    for a, (i, x, label) in enumerate(good):
        if i % every:
            continue
        scores = [(-int(x @ y), j, own, b) for b, (j, y, own) in enumerate(good) if b != a]
        for ps, p, _, _ in sorted(s for s in scores if s[2] == label)[:5]:
            fits = sorted(s for s in scores if s[2] != label and 80 * -ps <= 100 * -s[0] <= 100 * -ps)[:5]
            out += [(i, p, k + 1, n, -ps, -ns) for k, (ns, n, _, _) in enumerate(fits)]
    return sorted(out)


@pytest.mark.parametrize("block", [16384, 40])
def test_negatives_equal_brute_force_with_ties_and_odd_vectors(spark, monkeypatch, block):
    monkeypatch.setattr(hard_negatives, "SAMPLE", 200)
    monkeypatch.setattr(hard_negatives, "LEAST_SPLIT", 20)
    monkeypatch.setattr(hard_negatives, "BRANCHES", 4)
    monkeypatch.setattr(hard_negatives, "ROWS_AT_ONCE", block)
    monkeypatch.setattr(hard_negatives, "ANCHORS_AT_ONCE", 7)
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(6, 5))
    rows = [(k, (centres[k % 6] * (1 + k % 3) + 0.05 * rng.integers(0, 3, 5)).tolist(), int(rng.integers(0, 3))) for k in range(400)]
    rows += [(500 + k, [1.0, 1.0, 0.0, 0.0, 0.0], k % 2) for k in range(150)]
    rows += [(701, None, 1), (702, [1.0, None, 0.0, 0.0, 0.0], 1), (703, [float("nan")] * 5, 1), (704, [float("inf")] * 5, 1),
             (None, [1.0] * 5, 1), (705, [9.0, 9.0], 1), (706, [0.0] * 5, 1), (50, rows[50][1], 2), (720, [1.0] * 5, None), (740, [3.0] * 5, 9)]
    table = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<double>, label int, row int").repartition(4)
    got = sorted(map(tuple, hard_negatives.hard_negatives(table, F.col("vec_id") % 10 == 0).collect()))
    good = [(i, np.floor(np.pad(np.array(v), (0, 5 - len(v))) * 256), label) for i, v, label in rows
            if i is not None and label is not None and v is not None and None not in v and np.isfinite(v).all()]
    assert got == expected(good, 10)


def test_tree_leaves_out_subtrees_without_losing_vectors():
    rng = np.random.default_rng(2)
    x = np.floor(256 * (rng.normal(size=(30, 8))[rng.integers(0, 30, 3000)] + 0.02 * rng.normal(size=(3000, 8))))
    tree = hard_negatives.SplitTree(x[:1000], (x * x).sum(axis=1).max(), rng)
    leaf = tree.place(x)
    asked = x[:50]
    most = (asked * asked).sum(axis=1)
    seen = np.zeros((50, tree.leaves), bool)
    seen[tree.reached(asked, 0.95 * most, most)] = True
    scores = asked @ x.T
    inside = (scores >= 0.95 * most[:, None]) & (scores <= most[:, None])
    assert seen[np.nonzero(inside)[0], leaf[np.nonzero(inside)[1]]].all()
    assert seen.mean() < 0.5


def test_small_and_empty_tables(spark):
    table = spark.createDataFrame([(0, [1.0], 1), (1, [1.0], 1), (2, [0.9], 2)], "vec_id long, embedding array<double>, label long")
    got = hard_negatives.hard_negatives(table, F.col("vec_id") == 0).collect()
    assert [tuple(r) for r in got] == [(0, 1, 1, 2, 256 * 256, 256 * 230)]
    assert hard_negatives.hard_negatives(table, F.lit(False)).count() == 0
    assert hard_negatives.hard_negatives(table.limit(0), F.lit(True)).count() == 0
