"""File sources and sinks around the jobs: CSV tables, SQL over named tables, result files, Markdown records.

All are thin uses of Spark's own readers and writers; the work stays in the
DataFrame plans that consume them.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence

import pandas as pd
import yaml
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quillspark.operators.contracts import Rule, enforce, rule_counts


def read_csv(spark: SparkSession, path: str, schema: T.StructType | str | None = None,
             timestamp_format: str | None = None) -> DataFrame:
    """Header CSV file or folder. Types are inferred only when no schema is given.

    Inference costs an extra pass over the files, so production jobs pass a
    schema; inferred timestamp columns are parsed as timestamps without zone.
    """
    reader = spark.read.option("header", True).option("mode", "PERMISSIVE")
    if timestamp_format:
        reader = reader.option("timestampNTZFormat", timestamp_format).option("timestampFormat", timestamp_format)
    if schema is None:
        reader = reader.option("inferSchema", True).option("preferDate", True) \
            .option("timestampNTZFormat", timestamp_format or "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]")
    else:
        reader = reader.schema(schema)
    return reader.csv(path)


def write_result(df: DataFrame, path: str, fmt: str = "csv") -> None:
    """Write a result table as header CSV or JSON records (one object per line), replacing ``path``."""
    if fmt == "csv":
        df.write.mode("overwrite").option("header", True).csv(path)
    elif fmt == "json":
        df.write.mode("overwrite").json(path)
    else:
        raise ValueError(f"unknown result format {fmt!r}; use csv or json")


def saved(df: DataFrame, path: str, fmt: str = "parquet") -> DataFrame:
    """Write ``df`` to the new folder ``path`` (parquet, json or csv with a header) and read it back from there."""
    df.write.format(fmt).option("header", True).save(path)
    return df.sparkSession.read.schema(df.schema).format(fmt).option("header", True).load(path)


def sql_over_tables(spark: SparkSession, tables: Mapping[str, DataFrame], sql: str,
                    checks: Mapping[str, Sequence[Rule]] | None = None) -> DataFrame:
    """Run SQL text over named tables, after their contracts pass.

    Every table with rules in ``checks`` is validated first (one aggregate per
    table) and the first failing table raises, listing all its violations.
    The tables are then registered as temporary views, replacing any view of
    the same name, and the statement is planned by Catalyst like any DataFrame.
    """
    for name, rules in (checks or {}).items():
        enforce(rule_counts(tables[name], rules), f"contract of {name}")
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql)


# front matter: a leading "---" line, the header, a closing "---" line, then the body
FRONT_MATTER = r"(?s)^---[ \t]*\r?\n(.*?)\r?\n---[ \t]*(?:\r?\n(.*))?$"


class _TextLoader(yaml.SafeLoader):
    """Reads every plain value but null as text: what looks like a number, date or truth value stays as written."""


_TextLoader.yaml_implicit_resolvers = {
    first: kept for first, known in yaml.SafeLoader.yaml_implicit_resolvers.items()
    if (kept := [(tag, pattern) for tag, pattern in known if tag == "tag:yaml.org,2002:null"])}


def _header_to_json(headers: pd.Series) -> pd.Series:
    """YAML header text to a JSON object string; NULL when it does not parse to a mapping."""
    def convert(text):
        try:
            parsed = yaml.load(text, _TextLoader) if text is not None else None
            return json.dumps(parsed, default=str) if isinstance(parsed, dict) else None
        except (yaml.YAMLError, TypeError, ValueError, RecursionError):
            return None

    return headers.map(convert)


def _as_text(kind: T.DataType) -> T.DataType:
    """The same structure with text in place of every single value."""
    if isinstance(kind, T.StructType):
        return T.StructType([T.StructField(f.name, _as_text(f.dataType)) for f in kind])
    return T.ArrayType(_as_text(kind.elementType)) if isinstance(kind, T.ArrayType) else T.StringType()


def read_front_matter(spark: SparkSession, folder: str, schema: T.StructType, files: str = "*.md") -> DataFrame:
    """Every file under ``folder`` whose name matches ``files``, at any depth, as (path, header, body, error).

    Files are read whole and in parallel by the text source. A file must start
    with a ``---`` line and close its header with another; ``header`` is the
    YAML parsed into ``schema``, text as it stands there, and ``error`` says why
    a file was not usable (no front matter, a header that is not a YAML mapping,
    or a value that does not fit its type). Bad files are kept as rows, so a
    validation job can list them.
    """
    to_json = F.pandas_udf(_header_to_json, T.StringType())
    raw = (spark.read.option("recursiveFileLookup", True).option("pathGlobFilter", files)
           .text(folder, wholetext=True)
           .select(F.input_file_name().alias("path"), F.col("value").alias("_text")))
    framed = F.col("_text").rlike(FRONT_MATTER)
    split = raw.select(
        "path", framed.alias("_framed"),
        F.when(framed, F.regexp_extract("_text", FRONT_MATTER, 1)).alias("_header"),
        F.when(framed, F.regexp_extract("_text", FRONT_MATTER, 2)).otherwise(F.col("_text")).alias("body"))
    parsed = split.withColumn("_json", to_json("_header")).withColumn("_text", F.from_json("_json", _as_text(schema)))
    parsed = parsed.withColumn("_typed", F.col("_text").try_cast(schema))
    fits = _same_nulls(F.col("_text"), F.col("_typed"), schema)
    return parsed.select(
        "path", F.when(fits, F.col("_typed")).alias("header"), "body",
        F.when(~F.col("_framed"), F.lit("missing front matter"))
        .when(F.col("_json").isNull(), F.lit("front matter is not a mapping"))
        .when(~fits, F.lit("front matter holds a value of another type")).alias("error"))


def _same_nulls(text: Column, typed: Column, kind: T.DataType) -> Column:
    """Whether every value that is there as text is there in its type too."""
    if isinstance(kind, T.StructType):
        fits = F.lit(True)
        for f in kind:
            fits = fits & _same_nulls(text[f.name], typed[f.name], f.dataType)
        return text.isNull() | fits
    return text.isNull() | typed.isNotNull()
