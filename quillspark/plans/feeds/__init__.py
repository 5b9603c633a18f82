"""Streaming feed jobs: current-state order table, payment validation and alert delivery.

Each job replays its source table as a file stream with a checkpoint, so it
can be stopped at any point and restarted; results are read back from the
committed output.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from quillspark.plans import monitoring
from quillspark.session import new_work_path
from quillspark.sources.tables import TABLE_SCHEMAS, read_table, read_table_stream
from quillspark.streaming import alerts as AL
from quillspark.streaming import validation as V

ORDER_BUCKETS = 16
DEVICE_TYPES = ["ios", "android", "web_desktop", "web_mobile"]
TXN_REQUIRED = ["txn_id", "customer_id", "txn_ts", "amount_usd", "merchant_category", "device_type", "checkout_seconds"]
TXN_FLAGS = ["is_new_device", "billing_shipping_mismatch", "ip_billing_country_mismatch", "is_fraud"]


def quarantined_txns(spark: SparkSession, out_dir: str) -> DataFrame:
    schema = T.StructType(list(TABLE_SCHEMAS["card_txns"].fields)
                          + [T.StructField("reasons", T.ArrayType(T.StringType()))])
    path = os.path.join(out_dir, "quarantine")
    return spark.read.schema(schema).parquet(path).select("txn_id", "reasons").dropDuplicates(["txn_id"])


def alert_log_delivery(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """Alert events delivered as a stream to a JSON-lines log and an events table, read back from the log.

    With the same ``work_dir`` a later run goes on where the last one stopped
    and delivers only events that are new; by default the run has a folder of its own.
    """
    work = work_dir or new_work_path(spark, "alert-delivery")
    log_dir, found = os.path.join(work, "alert_log"), os.path.join(work, "found")
    monitoring.alert_events(spark, root).write.mode("append").parquet(found)
    schema = "metric string, day date, detectors array<string>"
    channels = {"log": AL.json_lines_channel(log_dir), "table": AL.table_channel(os.path.join(work, "table"))}
    q = AL.start_alert_delivery(spark.readStream.schema(schema).parquet(found), channels, os.path.join(work, "checkpoint"),
                                os.path.join(work, "delivered"), ["metric", "day"])
    q.awaitTermination()
    return spark.read.schema(schema).option("recursiveFileLookup", True).json(log_dir)
