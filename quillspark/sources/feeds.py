"""Turning raw feeds (repeats, late rows, corrections) into clean entity rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, key: str | Sequence[str], order_col: str) -> DataFrame:
    """One row per key: the row with the largest ``order_col``.

    Written as ``max(struct(order_col, ...))`` so it is a hash aggregate with a
    map-side partial step rather than a sort-based window; rows equal in key and
    ``order_col`` must be copies for the pick to be unique.
    """
    keys = [key] if isinstance(key, str) else list(key)
    rest = [c for c in df.columns if c not in keys and c != order_col]
    picked = df.groupBy(*keys).agg(F.max(F.struct(order_col, *rest)).alias("_row"))
    return picked.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in [order_col] + rest]).select(*df.columns)


def current_orders(purchases: DataFrame) -> DataFrame:
    """Current state of every order: its row with the latest ``ingested_at``."""
    return latest_per_key(purchases, "order_id", "ingested_at")


def completed_orders(purchases: DataFrame) -> DataFrame:
    """Current-state orders whose status is ``completed``."""
    return current_orders(purchases).filter(F.col("status") == "completed")


def distinct_by_id(df: DataFrame, key: str, first_by: str | None = None) -> DataFrame:
    """Collapse rows that repeat an id, keeping the smallest row (by ``first_by`` first).

    The tables promise such rows are copies; if they ever differ, the pick is
    still a pure function of the rows (a ``min(struct)`` hash aggregate), so it
    never depends on partitioning or on which task ran again after a failure.
    """
    lead = [first_by] if first_by else []
    rest = [c for c in df.columns if c != key and c not in lead]
    picked = df.groupBy(key).agg(F.min(F.struct(*lead, *rest)).alias("_row"))
    return picked.select(key, *[F.col(f"_row.{c}").alias(c) for c in lead + rest]).select(*df.columns)
