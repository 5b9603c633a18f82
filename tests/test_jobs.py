"""Jobs without a SQL statement: exact brute-force checks, structural properties and held-out accuracy."""

import hashlib

import pandas as pd
import pytest

from conftest import data_root
from quillspark.plans import fraud, governance
from quillspark.sources.feeds import distinct_by_id


def test_distinct_by_id_pick_is_a_function_of_the_rows(spark):
    # made-up payments where a repeated id carries different values
    rows = [(1, "2024-01-02", 5.0), (1, "2024-01-01", 9.0), (2, "2024-03-01", 1.0), (1, "2024-01-01", 7.0)]
    df = spark.createDataFrame(rows, "id long, seen string, v double")
    for parts in (1, 3):
        got = {r["id"]: (r["seen"], r["v"]) for r in distinct_by_id(df.repartition(parts), "id", "seen").collect()}
        assert got == {1: ("2024-01-01", 7.0), 2: ("2024-03-01", 1.0)}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_stratified_split_equals_brute_force(spark, folder):
    root = data_root(folder)
    got = fraud.stratified_split(spark, root).toPandas()
    raw = pd.read_parquet(f"{root}/card_txns.parquet", columns=["txn_id", "is_fraud"]).drop_duplicates("txn_id")
    assert len(got) == len(raw) and got["txn_id"].is_unique

    def u(txn_id):
        return int(hashlib.md5(f"{fraud.SPLIT_SEED}:{txn_id}".encode()).hexdigest()[:8], 16) / 2 ** 32

    expected = {}
    for _, part in raw.groupby("is_fraud"):
        order = sorted(part["txn_id"], key=lambda t: (u(t), t))
        n = len(order)
        cut1, cut2 = int(n * 0.6 + 0.5), int(n * 0.8 + 0.5)
        for i, t in enumerate(order, start=1):
            expected[t] = "train" if i <= cut1 else "validation" if i <= cut2 else "test"
    assert dict(zip(got["txn_id"], got["split"])) == expected


def test_similarity_search_is_ranked(spark, small_root):
    got = governance.decision_similarity_search(spark, small_root).collect()
    assert 0 < len(got) <= 5
    scores = [r["score"] for r in got]
    assert scores == sorted(scores, reverse=True) and all(0.0 <= s <= 1.0 + 1e-9 for s in scores)
