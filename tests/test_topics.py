"""Topic factorisation of texts: planted topics, exact errors and the decision-record job."""

import numpy as np
import pytest

from quillspark.operators import text as TX
from quillspark.plans import governance

THEMES = [["loan", "rate", "score"], ["refund", "parcel", "courier"], ["login", "password", "device"]]


@pytest.fixture(scope="module")
def weights(spark):
    """Made-up documents: each uses the words of one theme, with varying weights."""
    rng = np.random.default_rng(1)
    rows = [(d, term, float(rng.uniform(0.3, 1.0))) for d in range(30) for term in THEMES[d % 3]]
    return spark.createDataFrame(rows, "doc long, term string, weight double")


def test_planted_themes_become_topics(weights):
    docs, terms, errors = TX.nmf_topics(weights, [2, 3])
    topic = {r["doc"]: int(np.argmax(r["topics_3"])) for r in docs.collect()}
    assert len({topic[d] for d in range(3)}) == 3 and all(topic[d] == topic[d % 3] for d in range(30))
    by_term = {r["term"]: int(np.argmax(r["topics_3"])) for r in terms.collect()}
    assert all(by_term[t] == topic[i] for i, theme in enumerate(THEMES) for t in theme)
    assert errors[3] < errors[2]


def test_errors_are_those_of_the_returned_factors(weights):
    docs, terms, errors = TX.nmf_topics(weights, [2, 4], iterations=3)
    d, t = docs.orderBy("doc").toPandas(), terms.orderBy("term").toPandas()
    x = weights.toPandas().pivot(index="doc", columns="term", values="weight").fillna(0.0).to_numpy()
    for k, error in errors.items():
        w, h = np.array(d[f"topics_{k}"].tolist()), np.array(t[f"topics_{k}"].tolist())
        assert w.shape[1] == h.shape[1] == k and min(w.min(), h.min()) >= 0
        assert np.linalg.norm(x - w @ h.T) == pytest.approx(error, rel=1e-6)


def test_no_terms_at_all(spark):
    docs, terms, errors = TX.nmf_topics(spark.createDataFrame([], "doc long, term string, weight double"), [2])
    assert (docs.count(), terms.count(), errors) == (0, 0, {2: 0.0})


def test_every_record_has_one_row(spark, small_root):
    rows = governance.record_topics(spark, small_root).collect()
    ids = [r[0] for r in governance._records(spark, small_root).select("record_id").collect()]
    assert sorted(r["record_id"] for r in rows) == sorted(ids)
    assert all(len(r["top_terms"]) > 0 for r in rows)
    errors = [rows[0]["error_by_topics"][k] for k in range(3, 9)]
    assert errors[0] > errors[-1] > 0 and rows[0]["reconstruction_error"] == errors[2]
