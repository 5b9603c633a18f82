"""Validate rows as they arrive: clean rows to one table, rejected rows with reasons to a quarantine."""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame

from quillspark.operators.contracts import Rule, split_valid


def write_validated_batch(batch: DataFrame, batch_id: int, rules: Sequence[Rule], out_dir: str) -> None:
    """Write one micro-batch's valid and rejected rows under folders named by the batch id (idempotent)."""
    valid, rejected = split_valid(batch, rules)
    valid.write.mode("overwrite").parquet(os.path.join(out_dir, "valid", f"batch={batch_id}"))
    rejected.write.mode("overwrite").parquet(os.path.join(out_dir, "quarantine", f"batch={batch_id}"))


def start_validation_stream(stream: DataFrame, rules: Sequence[Rule], out_dir: str, checkpoint: str,
                            available_now: bool = True):
    """Start a query that splits every micro-batch into valid and quarantined rows."""
    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda df, batch_id: write_validated_batch(df, batch_id, rules, out_dir))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
