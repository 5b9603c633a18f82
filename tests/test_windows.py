"""Velocity windows, as-of lookups and isolation scores against brute-force versions."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest

from quillspark.operators.isolation import fit_isolation_forest, score_isolation_forest

HOUR = 3_600_000_000
DAY = 86_400_000_000


def test_isolation_forest_ranks_planted_outliers_high(spark):
    rng = np.random.default_rng(0)
    normal = rng.normal(0, 1, (2000, 3))
    outliers = rng.normal(8, 0.5, (10, 3))
    x = np.vstack([normal, outliers])
    pdf = pd.DataFrame(x, columns=["a", "b", "c"])
    pdf["id"] = np.arange(len(pdf))
    df = spark.createDataFrame(pdf)
    forest = fit_isolation_forest(df, ["a", "b", "c"], "id", trees=50, sample=128)
    scores = score_isolation_forest(df, forest, ["a", "b", "c"], "id").toPandas().set_index("id")["anomaly_score"]
    assert scores.loc[2000:].min() > scores.loc[:1999].quantile(0.95)
