"""Marketplace KPIs: current-state orders, cohorts, channels, concentration and feed contracts."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillspark.functions.columns import month_label
from quillspark.operators import analytics as A
from quillspark.session import new_work_path
from quillspark.sources.feeds import completed_orders
from quillspark.sources.files import saved
from quillspark.sources.tables import read_table

ORDER_STATUSES = ["completed", "refunded", "cancelled"]
ORDER_REQUIRED = ["order_id", "customer_id", "order_ts", "order_value_usd", "status", "ingested_at"]


def _orders(spark: SparkSession, root: str) -> DataFrame:
    return completed_orders(read_table(spark, root, "purchases"))


def _shoppers(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "shoppers")


def monthly_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Monthly active customers, orders, GMV, revenue, order value (2 dp) and frequency (3 dp)."""
    return A.monthly_kpis(_orders(spark, root))


def cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    """Retention and revenue per acquisition cohort and month of age."""
    return A.cohort_retention(_shoppers(spark, root), _orders(spark, root))


def retention_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Cohort by age retention over the first twelve months, for cohorts observed that long."""
    return A.retention_matrix(cohort_retention(spark, root))


def cohort_value_curve(spark: SparkSession, root: str) -> DataFrame:
    """Mean and cumulative revenue per acquired customer by age over mature cohorts."""
    return A.cohort_value_curve(cohort_retention(spark, root))


def channel_quality(spark: SparkSession, root: str) -> DataFrame:
    """Channel totals and per-customer means of orders, GMV and revenue."""
    return A.channel_quality(_shoppers(spark, root), _orders(spark, root))


def kpi_trend(spark: SparkSession, root: str) -> DataFrame:
    """Month-over-month revenue growth and trailing three-month mean."""
    return A.kpi_trend(A.monthly_kpis(_orders(spark, root)))


def kpi_contributions(spark: SparkSession, root: str) -> DataFrame:
    """GMV change between consecutive months split into customers, frequency and order value."""
    return A.monthly_gmv_contributions(A.monthly_kpis(_orders(spark, root), rounded=False))


def channel_mix_shift(spark: SparkSession, root: str) -> DataFrame:
    """Share of each acquisition channel within each monthly cohort, zero-filled."""
    return A.channel_mix_shift(_shoppers(spark, root))


def revenue_concentration(spark: SparkSession, root: str) -> DataFrame:
    """Revenue share of each cohort's top five percent of customers (dense rank)."""
    return A.revenue_concentration(_shoppers(spark, root), _orders(spark, root))


def governed_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Catalog metrics at the order month by acquisition channel grain, unrounded."""
    orders = _orders(spark, root).join(_shoppers(spark, root).select("customer_id", "acquisition_channel"),
                                       "customer_id")
    return A.governed_metrics(orders, [month_label("order_ts").alias("order_month"), F.col("acquisition_channel")])


def order_value_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Per-channel order value summary and a 20-bin histogram on [0, 500], values clipped at 500."""
    orders = _orders(spark, root).join(_shoppers(spark, root).select("customer_id", "acquisition_channel"),
                                       "customer_id")
    hist = A.histogram(orders, "order_value_usd", ["acquisition_channel"], 0.0, 500.0, 20, clip=True)
    summary = A.distribution_summary(orders, "order_value_usd", ["acquisition_channel"])
    return hist.join(summary, "acquisition_channel").select(
        "acquisition_channel", "bin", F.col("count").cast("long"), "mean", "median", "p25", "p75", "p90")


def column_profile(spark: SparkSession, root: str) -> DataFrame:
    """Type, null rate and distinct count of every shoppers column."""
    return A.column_profile(_shoppers(spark, root))
