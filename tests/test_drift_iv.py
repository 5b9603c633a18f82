"""PSI and information value of several loan features at once, against numpy brute force."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from conftest import data_root
from quillspark.operators import binning as B

FEATURES = ["credit_bureau_score", "monthly_income_usd", "loan_amount_usd", "num_installments",
            "avg_prior_repayment_delay_days", "num_active_loans_elsewhere"]


def _edges(values, bins):
    return sorted(set(np.quantile(values, np.linspace(0.0, 1.0, bins + 1)).tolist()))


def _psi(ref, cur, bins=10):
    ref, cur = ref[~np.isnan(ref)], cur[~np.isnan(cur)]
    edges = _edges(ref, bins)
    if len(edges) < 3:
        return 0.0
    inner = np.array(edges[1:-1])

    def shares(v):
        v = v[(v >= edges[0]) & (v <= edges[-1])]
        idx = np.searchsorted(inner, v, side="right")
        counts = np.bincount(idx, minlength=len(edges) - 1)
        return np.maximum(counts / max(counts.sum(), 1), 1e-4)

    r, c = shares(ref), shares(cur)
    return float(np.sum((c - r) * np.log(c / r)))


def _iv(x, y, bins=5):
    keep = ~np.isnan(x)
    x, y = x[keep], y[keep]
    if len(np.unique(x)) <= 2:
        b = x
    else:
        edges = _edges(x, bins)
        b = np.searchsorted(np.array(edges[1:-1]), x, side="left")
    frame = pd.DataFrame({"b": b, "y": y}).groupby("b")["y"].agg(["sum", "count"])
    m, e, ne = len(frame), frame["sum"].sum(), (frame["count"] - frame["sum"]).sum()
    if e == 0 or ne == 0:
        return m, 0.0
    er = (frame["sum"] + 0.5) / (e + 0.5 * m)
    nr = (frame["count"] - frame["sum"] + 0.5) / (ne + 0.5 * m)
    return m, float(np.sum((er - nr) * np.log(er / nr)))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_psi_and_iv_by_feature_match_numpy(spark, folder):
    path = f"{data_root(folder)}/loans.parquet"
    loans = spark.read.parquet(path)
    pdf = pd.read_parquet(path)
    year = pd.to_datetime(pdf["originated_at"]).dt.year
    ref = loans.filter(F.year("originated_at") == 2023)
    cur = loans.filter(F.year("originated_at") == 2024)
    got = B.psi_by_feature(ref, cur, FEATURES, bins=10)
    for f in FEATURES:
        x = pdf[f].astype(float).to_numpy()
        assert got[f] == pytest.approx(_psi(x[year == 2023], x[year == 2024]), abs=1e-9), f
    ivs = B.information_value_by_feature(loans, FEATURES + ["event_observed"], "delinquent_30dpd", bins=5)
    y = pdf["delinquent_30dpd"].to_numpy()
    for f in FEATURES + ["event_observed"]:
        m, iv = _iv(pdf[f].astype(float).to_numpy(), y)
        assert ivs[f][0] == m and ivs[f][1] == pytest.approx(iv, abs=1e-9), f
    assert B.psi(ref, cur, "loan_amount_usd") == pytest.approx(got["loan_amount_usd"])
