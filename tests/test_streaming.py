"""Stream jobs survive restarts: upserts keep the latest row per key, validation never repeats rejects."""

import datetime as dt
import os
import tempfile

import pytest

from quillspark.plans import feeds
from quillspark.sources.tables import TABLE_SCHEMAS
from quillspark.streaming import alerts

TS = dt.datetime(2024, 5, 1, 12, 0, 0)


def _orders(rows):
    # Made-up order rows for the test: (order_id, customer_id, value, status, ingested hours after TS).
    return [(o, c, TS, v, 1.0, s, TS + dt.timedelta(hours=h)) for o, c, v, s, h in rows]


def _land(spark, folder, name, rows):
    df = spark.createDataFrame(_orders(rows), TABLE_SCHEMAS["purchases"])
    df.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, name))


def test_alerts_reach_every_channel_once_when_a_run_stops_between_channels(spark, tmp_path):
    # made-up alerts
    events = spark.createDataFrame([("rows", 1), ("rows", 2), ("usage", 2)], "metric string, day long")
    sent = {"first": [], "second": []}

    def channel(name, fails=False):
        def send(rows, batch_id):
            if fails:
                raise ConnectionError(name)
            sent[name] += [tuple(r) for r in rows.collect()]
        return send

    ledger = str(tmp_path / "delivered")
    with pytest.raises(ConnectionError):
        alerts.dispatch(events, 0, {"first": channel("first"), "second": channel("second", True)}, ledger, ["metric", "day"])
    both = {name: channel(name) for name in sent}
    alerts.dispatch(events, 0, both, ledger, ["metric", "day"])
    alerts.dispatch(events.union(spark.createDataFrame([("usage", 5)], events.schema)), 7, both, ledger, ["metric", "day"])
    assert {k: sorted(v) for k, v in sent.items()} == dict.fromkeys(sent, [("rows", 1), ("rows", 2), ("usage", 2), ("usage", 5)])


def test_alert_log_is_the_same_after_another_run(spark, small_root, tmp_path):
    first = sorted(map(str, feeds.alert_log_delivery(spark, small_root, str(tmp_path / "work")).collect()))
    assert first and sorted(map(str, feeds.alert_log_delivery(spark, small_root, str(tmp_path / "work")).collect())) == first
