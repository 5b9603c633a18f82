"""CSV, result files, SQL over named tables and Markdown front matter, by exact round trip."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T
from quillspark.sources.files import read_csv, read_front_matter, write_result


def test_csv_and_json_round_trip(spark, tmp_path):
    rows = [(1, "a", 2.5, dt.datetime(2024, 1, 2, 3, 4, 5)), (2, None, None, None), (3, "c, with comma", -1.0,
                                                                                     dt.datetime(2024, 12, 31))]
    df = spark.createDataFrame(rows, "id long, name string, v double, ts timestamp_ntz")
    write_result(df, str(tmp_path / "csv"), "csv")
    back = read_csv(spark, str(tmp_path / "csv"), df.schema).orderBy("id").collect()
    assert [tuple(r) for r in back] == rows
    inferred = read_csv(spark, str(tmp_path / "csv"))
    assert dict(inferred.dtypes)["id"] in ("int", "bigint") and dict(inferred.dtypes)["v"] == "double"
    write_result(df, str(tmp_path / "json"), "json")
    back = spark.read.schema(df.schema).json(str(tmp_path / "json")).orderBy("id").collect()
    assert [tuple(r) for r in back] == rows
    with pytest.raises(ValueError):
        write_result(df, str(tmp_path / "x"), "xml")


def test_front_matter_files(spark, tmp_path):
    # made-up decision records for the test
    (tmp_path / "a").mkdir()
    (tmp_path / "a" / "one.md").write_text("---\nid: DR-1\nstatus: approved\nproposed: 2024-03-01\n"
                                           "reviewers: [ann, bo]\n---\n## Context\nSome text.\n")
    (tmp_path / "two.md").write_text("no header here\n")
    (tmp_path / "three.md").write_text("---\n- just\n- a list\n---\nbody\n")
    (tmp_path / "ignored.txt").write_text("---\nid: X\n---\n")
    schema = T.StructType.fromDDL("id string, status string, proposed date, reviewers array<string>")
    got = {r["path"].rsplit("/", 1)[-1]: r for r in read_front_matter(spark, str(tmp_path), schema).collect()}
    assert set(got) == {"one.md", "two.md", "three.md"}
    one = got["one.md"]
    assert one["error"] is None
    assert (one["header"]["id"], one["header"]["status"], one["header"]["proposed"]) == ("DR-1", "approved",
                                                                                           dt.date(2024, 3, 1))
    assert one["header"]["reviewers"] == ["ann", "bo"] and one["body"].startswith("## Context")
    assert got["two.md"]["error"] == "missing front matter" and got["two.md"]["header"] is None
    assert got["three.md"]["error"] == "front matter is not a mapping"


def test_header_values_stay_as_written(spark, tmp_path):
    # made-up headers with text that looks like something else
    (tmp_path / "text.md").write_text("---\nid: 007\nstatus: yes\nproposed: 2024-03-01\nreviewers: [1e3, 'null', 2024-01-01, null]\n---\n")
    (tmp_path / "date.md").write_text("---\nid: x\nproposed: soon\n---\n")
    (tmp_path / "broken.md").write_text("---\nid: [x\n---\n")
    schema = T.StructType.fromDDL("id string, status string, proposed date, reviewers array<string>")
    got = {r["path"].rsplit("/", 1)[-1]: r for r in read_front_matter(spark, str(tmp_path), schema).collect()}
    assert tuple(got["text.md"]["header"]) == ("007", "yes", dt.date(2024, 3, 1), ["1e3", "null", "2024-01-01", None])
    assert got["date.md"]["header"] is None and "another type" in got["date.md"]["error"]
    assert got["broken.md"]["header"] is None and got["broken.md"]["error"]
