"""Customer lifetime value inputs: purchase-day summaries and early-life datasets."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillspark.functions.columns import month_label
from quillspark.operators import clv as V
from quillspark.operators import lifetime as L
from quillspark.sources.feeds import completed_orders
from quillspark.sources.tables import read_table

SUMMARY_END = dt.date(2024, 12, 31)
CALIBRATION_END = dt.date(2024, 6, 30)
EARLY_LIFE_ACQUIRED_BY = dt.date(2023, 12, 31)


def _orders(spark: SparkSession, root: str) -> DataFrame:
    return completed_orders(read_table(spark, root, "purchases"))


def rfm_summary(spark: SparkSession, root: str) -> DataFrame:
    """Frequency, recency, age and monetary value per customer on purchase days to the end date."""
    return L.rfm_summary(_orders(spark, root), SUMMARY_END)


def calibration_holdout(spark: SparkSession, root: str) -> DataFrame:
    """Purchase summary to the calibration end beside repeat purchase days of the next six months."""
    return L.calibration_holdout(_orders(spark, root), CALIBRATION_END, SUMMARY_END)


def early_life_dataset(spark: SparkSession, root: str) -> DataFrame:
    """First-30-day behaviour and 12-month GMV target for customers of fully observed cohorts."""
    return L.early_life_dataset(read_table(spark, root, "shoppers"), _orders(spark, root), EARLY_LIFE_ACQUIRED_BY)


FORECAST_DAYS = 365


def bgnbd_purchase_forecast(spark: SparkSession, root: str) -> DataFrame:
    """BG/NBD fit on purchase-day summaries and each customer's expected purchase days in the next year."""
    summary = rfm_summary(spark, root).persist()
    params = V.fit_bgnbd(summary)
    predict = V.expected_purchases(params, FORECAST_DAYS)
    out = summary.select("customer_id", "frequency", "recency_days", "t_days",
                         predict("frequency", "recency_days", "t_days").alias("expected_purchases_365d"))
    return out.select("*", *[F.lit(v).alias(k) for k, v in params.items()])


def customer_lifetime_value(spark: SparkSession, root: str) -> DataFrame:
    """Twelve-month customer lifetime value discounted at 1% a month from BG/NBD and gamma-gamma fits."""
    summary = rfm_summary(spark, root).persist()
    bg = V.fit_bgnbd(summary)
    gg = V.fit_gamma_gamma(summary.filter(F.col("frequency") > 0))
    spend = V.expected_spend(gg, F.col("frequency"), F.col("monetary_value"))
    value = V.lifetime_value(bg)
    return summary.select("customer_id", "frequency", "recency_days", "t_days", "monetary_value",
                          spend.alias("expected_spend")).withColumn(
        "clv_12m", value("frequency", "recency_days", "t_days", "expected_spend"))


def cohort_ltv_curve(spark: SparkSession, root: str) -> DataFrame:
    """Predicted discounted value of each acquisition cohort up to 1, 2, ... 12 months ahead, in all and per customer."""
    summary = rfm_summary(spark, root).persist()
    spend = V.expected_spend(V.fit_gamma_gamma(summary.filter(F.col("frequency") > 0)), F.col("frequency"), F.col("monetary_value"))
    value = V.lifetime_value_by_month(V.fit_bgnbd(summary))
    cohorts = read_table(spark, root, "shoppers").select("customer_id", month_label("acquired_at").alias("cohort_month"))
    months = summary.withColumn("spend", spend).join(cohorts, "customer_id").select(
        "cohort_month", F.posexplode(value("frequency", "recency_days", "t_days", "spend")).alias("month", "value"))
    return months.groupBy("cohort_month", (F.col("month") + 1).cast("long").alias("months_ahead")).agg(
        F.count("*").alias("customers"), F.sum("value").alias("predicted_value_usd")).withColumn(
        "value_per_customer_usd", F.col("predicted_value_usd") / F.col("customers"))


def bgnbd_holdout_validation(spark: SparkSession, root: str) -> DataFrame:
    """Fit BG/NBD on purchases up to the calibration end and compare predicted with actual purchase days after it.

    Customers first seen after the calibration end have no calibration history
    and are left out; the rest are bucketed by calibration repeat days.
    """
    summary = calibration_holdout(spark, root).persist()
    params = V.fit_bgnbd(summary)
    horizon = (SUMMARY_END - CALIBRATION_END).days
    predict = V.expected_purchases(params, horizon)
    scored = summary.withColumn("predicted_purchase_days", predict("frequency", "recency_days", "t_days"))
    return L.holdout_validation(scored)


EARLY_LIFE_FEATURES = ("early_orders", "early_gmv", "days_to_second_order", "reordered")
EARLY_LIFE_TRAIN_SHARE = 0.8


def early_life_value_model(spark: SparkSession, root: str) -> DataFrame:
    """Predict twelve-month GMV from a customer's first 30 days with boosted regression trees.

    Customers are split 80/20 by a seeded hash of their id; the model and the
    channel vocabulary are fitted on the training part. Returns R² and mean
    absolute error on both parts beside a train-mean baseline, as
    (model, metric, value) rows.
    """

    from quillspark.functions.columns import unit_hash
    from quillspark.operators import models as M

    data = early_life_dataset(spark, root).withColumn("_train", unit_hash("early-life", "customer_id") < EARLY_LIFE_TRAIN_SHARE)
    data = data.persist()
    train, test = data.filter(F.col("_train")), data.filter(~F.col("_train"))
    model = M.regressor_pipeline(EARLY_LIFE_FEATURES, "gmv_12m", ["acquisition_channel"],
                                 depth=3, rate=0.1, rounds=60, subsample=0.8).fit(train)
    rows = []
    for part, frame in (("train", train), ("holdout", test)):
        m = M.regression_metrics(model.transform(frame), "gmv_12m", "prediction")
        rows += [("gbt_regressor", f"{part}_r2", m["r2"]), ("gbt_regressor", f"{part}_mae", m["mae"]),
                 ("gbt_regressor", f"{part}_rows", m["rows"])]
    mean = train.agg(F.avg("gmv_12m")).first()[0] or 0.0
    base = M.regression_metrics(test.withColumn("_mean", F.lit(float(mean))), "gmv_12m", "_mean")
    rows += [("train_mean", "holdout_r2", base["r2"]), ("train_mean", "holdout_mae", base["mae"])]
    return M.metrics_frame(spark, rows)
