"""Deliver alert events to every configured channel exactly once per event across restarts."""

from __future__ import annotations

import os
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame

from quillspark.streaming.upsert import path_exists

Channel = Callable[[DataFrame, int], None]


def json_lines_channel(log_dir: str) -> Channel:
    """Append events as JSON lines; a replayed batch overwrites its own file set, so nothing repeats."""
    def send(events: DataFrame, batch_id: int) -> None:
        events.write.mode("overwrite").json(os.path.join(log_dir, f"batch={batch_id}"))
    return send


def table_channel(table_dir: str) -> Channel:
    """Append events to a Parquet table, one folder per batch."""
    def send(events: DataFrame, batch_id: int) -> None:
        events.write.mode("overwrite").parquet(os.path.join(table_dir, f"batch={batch_id}"))
    return send


def dispatch(events: DataFrame, batch_id: int, channels: Mapping[str, Channel], ledger_dir: str, key: Sequence[str]) -> None:
    """Send each channel the events of a micro-batch that it has not had yet, and enter them in its ledger.

    The ledger holds the keys of delivered events per channel. A batch that
    stopped between channels goes on with the next one when it is repeated, and
    an event that a later run finds again is not sent twice.
    """
    spark = events.sparkSession
    events = events.dropDuplicates(key).persist()
    for name, channel in channels.items():
        ledger = os.path.join(ledger_dir, name)
        fresh = events
        if path_exists(spark, ledger):
            known = spark.read.schema(events.select(*key).schema).option("recursiveFileLookup", True).parquet(ledger)
            fresh = events.join(known, list(key), "left_anti")
        fresh = fresh.persist()
        if not fresh.isEmpty():
            channel(fresh, batch_id)
            fresh.select(*key).write.mode("append").parquet(ledger)
        fresh.unpersist()
    events.unpersist()


def start_alert_delivery(stream: DataFrame, channels: Mapping[str, Channel], checkpoint: str, ledger_dir: str, key: Sequence[str],
                         available_now: bool = True):
    """Start a query that sends every alert event, told apart by ``key``, to each named channel once."""
    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda df, batch_id: dispatch(df, batch_id, channels, ledger_dir, key))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
