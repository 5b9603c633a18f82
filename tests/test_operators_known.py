"""Known small answers for KPI decomposition, rate-mix shift, targeting, contracts, detectors and alerts."""

import datetime as dt
import statistics

import pytest
from pyspark.sql import functions as F

from quillspark.operators import analytics as A
from quillspark.operators import monitoring as M
from quillspark.operators import records as R
from quillspark.operators.ranking import top_fraction_share, with_global_order


def test_log_share_one_driver_gets_whole_change(spark):
    pairs = spark.createDataFrame([(1.0, 2.0, 10.0, 10.0, 5.0, 5.0, 100.0, 200.0)],
                                  "c_a double, c_b double, f_a double, f_b double, v_a double, v_b double, "
                                  "gmv_a double, gmv_b double")
    got = {r["driver"]: r["contribution"] for r in A.log_share_contributions(pairs, ["c", "f", "v"]).collect()}
    assert got == pytest.approx({"c": 100.0, "f": 0.0, "v": 0.0})
    equal = spark.createDataFrame([(1.0, 2.0, 1.0, 2.0, 1.0, 2.0, 1.0, 8.0)], pairs.schema)
    got = {r["driver"]: r["contribution"] for r in A.log_share_contributions(equal, ["c", "f", "v"]).collect()}
    assert got == pytest.approx({"c": 7 / 3, "f": 7 / 3, "v": 7 / 3})


def test_rate_mix_shift_adds_up_to_the_change_of_the_rate(spark):
    counts = {(7, "north"): (30, 12), (7, "south"): (50, 5), (7, "west"): (20, 1), (8, "north"): (64, 24), (8, "south"): (16, 4)}
    rows = [(seg, p, int(i < bad)) for (p, seg), (n, bad) in counts.items() for i in range(n)]
    got = {r["segment"]: r for r in A.rate_mix_shift(
        spark.createDataFrame(rows, "seg string, p long, y long"), "seg", "y", F.col("p"), 7, 8).collect()}
    # north: weight 0.3 to 0.8 at rates 0.4 and 0.375
    assert got["north"]["mix_effect"] == pytest.approx(0.5 * 0.3875)
    assert got["north"]["rate_effect"] == pytest.approx(-0.025 * 0.55)
    assert got["TOTAL"]["total_effect"] == pytest.approx(28 / 80 - 18 / 100)


def test_audiences_of_equal_size_differ_by_policy(spark):
    rows = [(i, (i * 29 % 50) / 50, float(i * 17 % 50)) for i in range(50)]
    df = spark.createDataFrame(rows, "id long, score double, spend double")
    for policy, place in (("score", 1), ("spend", 2)):
        chosen = with_global_order(df, [(policy, False), ("id", True)]).filter("_rank <= 12").agg(F.sum("score")).first()[0]
        assert chosen == pytest.approx(sum(r[1] for r in sorted(rows, key=lambda r: -r[place])[:12]))


def test_global_order_matches_sort_across_many_buckets(spark, monkeypatch):
    from quillspark.operators import ranking

    monkeypatch.setattr(ranking, "ROWS_PER_BUCKET", 50)
    rows = [(i, float((i * 37) % 101), float(i % 7)) for i in range(1000)]
    df = spark.createDataFrame(rows, "id long, v double, w double")
    got = with_global_order(df, [("v", False), ("id", True)], sums=["w"]).orderBy("_rank").collect()
    expected = sorted(rows, key=lambda r: (-r[1], r[0]))
    assert [r["id"] for r in got] == [r[0] for r in expected]
    running = 0.0
    for r, e in zip(got, expected):
        running += e[2]
        assert r["cum_w"] == pytest.approx(running)


def test_top_fraction_share_clips_negatives(spark):
    df = spark.createDataFrame([(1, 50.0), (2, -10.0), (3, 30.0), (4, 20.0)], "id long, v double")
    row = top_fraction_share(df, "v", "id", 0.5).first()
    assert (row["n"], row["k"]) == (4, 2)
    assert row["total_spend"] == pytest.approx(100.0) and row["top_share"] == pytest.approx(0.8)


def test_overdue_checks_are_unfinished_and_past_due(spark):
    day = lambda n: dt.date(2023, 5, n)
    recs = spark.createDataFrame(
        [("x", "kim", ((day(3), False), (day(28), False, None))), ("y", "lee", ((day(1), True), (day(9), False, "keep"))),
         ("z", "kim", (None, (day(14), False, None))), ("w", "kim", None)],
        "record_id string, author string, monitoring struct<ship_check: struct<due: date, done: boolean>, "
        "outcome_check: struct<due: date, done: boolean, outcome: string>>")
    got = [(r["record_id"], r["check"], r["days_overdue"]) for r in R.overdue_checks(recs, day(14)).collect()]
    assert got == [("x", "ship_check", 11), ("y", "outcome_check", 5)]


def _series(spark, values):
    return spark.createDataFrame([("m", i, v) for i, v in enumerate(values)], "metric string, day long, value double")


def test_zscore_window_includes_the_day_itself(spark):
    values = [40.0 + d % 3 for d in range(25)] + [90.0] + [41.0] * 5
    z = {r["day"] for r in M.run_detectors(_series(spark, values), {}).filter("detector = 'zscore' AND flagged").collect()}
    expected = set()
    for d in range(6, len(values)):
        window = values[max(0, d - 13):d + 1]
        mean, spread = sum(window) / len(window), statistics.stdev(window)
        if spread and abs(values[d] - mean) / spread > 3:
            expected.add(d)
    assert z == expected == {25}


def test_trend_break_compares_full_windows(spark):
    values = [50.0] * 20 + [80.0] * 25 + [66.0] * 15
    got = {r["day"] for r in M.run_detectors(_series(spark, values), {}).filter("detector = 'trend_break' AND flagged").collect()}
    expected = set()
    for d in range(36, len(values)):
        short, base = sum(values[d - 6:d + 1]) / 7, sum(values[d - 36:d - 6]) / 30
        if abs(short - base) / base > 0.15:
            expected.add(d)
    assert got == expected and 36 in expected and len(expected) < len(values) - 36


def test_an_alert_starts_where_the_day_before_was_quiet(spark):
    flags = {"a": [False, True, True, True, False, True], "b": [True, False, False, True, False, False]}
    rows = [("load", d, name, f) for name, days in flags.items() for d, f in enumerate(days)]
    events = M.alert_events(spark.createDataFrame(rows, "metric string, day long, detector string, flagged boolean"))
    assert {(r["day"], *r["detectors"]) for r in events.collect()} == {(0, "b"), (5, "a")}
