"""User-level two-arm experiment readouts: conversion, revenue, CUPED, power and balance."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from quillspark.session import new_work_path
from quillspark.sources.files import saved
from quillspark.sources.tables import read_table

CONTROL, TREATMENT = "control", "treatment"
LIFT_GRID = [0.005, 0.01, 0.02]
BALANCE_COVARIATES = ["tenure_days", "sessions_pre_30d", "revenue_pre_30d_usd"]


def _users(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "experiment_users")


UPLIFT_COVARIATES = ["tenure_days", "sessions_pre_30d", "revenue_pre_30d"]
UPLIFT_SEED = 11
DML_FOLDS = 3
