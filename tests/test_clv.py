"""BG/NBD and gamma-gamma fits: Spark fits against direct numpy optimisation and planted parameters."""

import numpy as np
import pandas as pd
import pytest

from quillspark.operators import clv as V


def _simulate_spend(rng, n, p, q, g):
    nu = rng.gamma(q, 1.0 / g, n)
    x = rng.integers(1, 8, n)
    m = np.array([rng.gamma(p, 1.0 / v, k).mean() for v, k in zip(nu, x)])
    return x.astype(float), m


def test_gamma_gamma_matches_direct_fit_and_recovers_truth(spark):
    rng = np.random.default_rng(21)
    x, m = _simulate_spend(rng, 4000, 6.0, 4.0, 15.0)
    df = spark.createDataFrame(pd.DataFrame({"frequency": x, "monetary_value": m}))
    got = V.fit_gamma_gamma(df)

    def objective(logp):
        return -V.gamma_gamma_loglik(np.exp(logp), x, m) / len(x) + 0.001 * float(np.sum(np.exp(logp) ** 2))

    direct = np.exp(V.nelder_mead(objective, np.zeros(3), tol=1e-14))
    assert objective(np.log([got["p"], got["q"], got["gamma"]])) <= objective(np.log(direct)) + 1e-7
    assert [got["p"], got["q"], got["gamma"]] == pytest.approx(list(direct), rel=2e-2)
    mean_spend = lambda p, q, g: p * g / (q - 1)
    assert mean_spend(got["p"], got["q"], got["gamma"]) == pytest.approx(mean_spend(6.0, 4.0, 15.0), rel=0.15)


def test_bgnbd_grouped_fit_equals_row_level_likelihood(spark):
    rng = np.random.default_rng(4)
    n = 1500
    t = rng.integers(30, 365, n).astype(float)
    x = rng.poisson(2.0, n).astype(float)
    tx = np.where(x > 0, np.floor(t * rng.random(n)), 0.0)
    df = spark.createDataFrame(pd.DataFrame({"frequency": x.astype(int), "recency_days": tx.astype(int),
                                             "t_days": t.astype(int)}))
    got = V.fit_bgnbd(df)
    params = np.array([got["r"], got["alpha"], got["a"], got["b"]])
    ones = np.ones(n)

    def objective(logp):
        return -V.bgnbd_loglik(np.exp(logp), x, tx, t, ones) / n + 0.001 * float(np.sum(np.exp(logp) ** 2))

    # the fit on the (frequency, recency, age) counts is the optimum of the row-level likelihood
    direct = np.exp(V.nelder_mead(objective, np.log(np.array([1.0, 10.0, 1.0, 1.0]))))
    assert objective(np.log(params)) == pytest.approx(objective(np.log(direct)), abs=1e-6)
    expected = V.bgnbd_expected(got, x[:5], tx[:5], t[:5], 30.0)
    assert np.all(expected >= 0) and np.all(np.isfinite(expected))
