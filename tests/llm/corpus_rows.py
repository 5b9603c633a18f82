"""Made-up documents that the tests of all text jobs share."""

import random

import pytest

WORDS = [a + b for a in ("ka", "lo", "mi", "ren", "su", "to", "ve") for b in ("bar", "den", "fil", "gos", "hum", "jat", "pex", "wyn")]


def prose(seed: int, n: int) -> str:
    """Made-up words, the same for the same seed."""
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="session")
def odd_texts():
    """Made-up documents: nulls, empty and long texts, exact and near copies, a repeated row and a shared passage."""
    base, passage = prose(1, 120), prose(2, 60)
    edited = base.split()
    edited[60] = "changed"
    rows = [(1, base), (2, base), (3, " ".join(edited)), (4, None), (5, ""), (6, "  \n\t "), (7, "Einzeln"), (8, prose(3, 4000)),
            (9, prose(4, 80) + "\n" + passage + "\n" + prose(5, 40)), (10, prose(6, 50) + "\n" + passage), (10, prose(6, 50) + "\n" + passage),
            (11, "日本語 🤗 é\x00 ▁▁"), (None, prose(7, 30)), (12, "x" * 700), (13, base.upper())]
    return rows


@pytest.fixture(scope="session")
def odd_docs(spark, odd_texts):
    """The same documents with further columns whose names jobs use for their own results."""
    rows = [(i, t, "?", 0, 1.5, "?", "?", 0, 0) for i, t in odd_texts]
    return spark.createDataFrame(rows, "doc_id long, text string, node string, row int, score double, doc string, check string, "
                                       "_gone int, _letter int").repartition(3)
