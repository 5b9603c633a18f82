import numpy as np
from pyspark.sql import functions as F

from quillspark.llm import vector_search


def test_results_equal_brute_force_with_ties_and_odd_vectors(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "PIVOTS", 8)
    monkeypatch.setattr(vector_search, "RING", 16)
    monkeypatch.setattr(vector_search, "QUERIES_AT_ONCE", 9)
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(6, 5))
    rows = [(k, (centres[k % 6] * (1 + k % 3) + 0.05 * rng.integers(0, 3, 5)).tolist()) for k in range(400)]
    rows += [(401, None), (402, [1.0, None, 0.0, 0.0, 0.0]), (403, [float("nan")] * 5), (404, [float("inf")] * 5), (None, [1.0] * 5),
             (405, [9.0, 9.0]), (406, [0.0] * 5), (50, rows[50][1])]
    table = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<double>, score int").repartition(4)
    got = sorted((r.query_id, r.rank, r.vec_id, r.score) for r in vector_search.largest_products(table, F.col("vec_id") % 20 == 0).collect())
    good = [(i, np.floor(np.pad(np.array(v), (0, 5 - len(v))) * 256)) for i, v in rows
            if i is not None and v is not None and None not in v and np.isfinite(v).all()]
    expected = []
    for a, (i, x) in enumerate(good):
        if i % 20 == 0:
            best = sorted((-int(x @ y), j) for b, (j, y) in enumerate(good) if b != a)[:5]
            expected += [(i, k + 1, j, -s) for k, (s, j) in enumerate(best)]
    assert got == sorted(expected)


def test_small_and_empty_tables(spark):
    table = spark.createDataFrame([(0, [1.0]), (1, [2.0])], "vec_id long, embedding array<double>")
    assert [tuple(r) for r in vector_search.largest_products(table, F.col("vec_id") == 0).collect()] == [(0, 1, 1, 256 * 512)]
    assert vector_search.largest_products(table.limit(0), F.lit(True)).count() == 0
