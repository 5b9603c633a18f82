"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime
import glob
import math
import os

import duckdb
import numpy as np
import pandas as pd


def duckdb_connection(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(root, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW \"{name}\" AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (np.ndarray, list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, np.generic):
        return _norm(v.item())
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, datetime.datetime):
        return v.date() if v.time() == datetime.time(0) else v
    if v is pd.NaT:
        return None
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def _rows(df: pd.DataFrame) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in df.itertuples(index=False, name=None)]


def _close(a, b, rel: float, abs_tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_tol) for x, y in zip(a, b))
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    if hasattr(a, "isoformat") and hasattr(b, "isoformat"):
        return str(a)[:19] == str(b)[:19] if len(str(a)) != len(str(b)) else a == b
    return a == b


def _key(row: tuple) -> tuple:
    def k(v):
        if v is None:
            return (0, "")
        if isinstance(v, float):
            return (1, f"{v:.6e}")
        return (1, str(v))
    return tuple(k(v) for v in row)


def compare_frames(spark_pdf: pd.DataFrame, duck_pdf: pd.DataFrame, rel: float = 1e-6,
                   abs_tol: float = 1e-9) -> list[str]:
    """Problems found between the two results; empty when they agree as multisets of rows."""
    problems = []
    if list(spark_pdf.columns) != list(duck_pdf.columns):
        problems.append(f"columns differ: {list(spark_pdf.columns)} vs {list(duck_pdf.columns)}")
        return problems
    if len(spark_pdf) != len(duck_pdf):
        problems.append(f"row counts differ: spark {len(spark_pdf)} vs duckdb {len(duck_pdf)}")
    a = sorted(_rows(spark_pdf), key=_key)
    b = sorted(_rows(duck_pdf), key=_key)
    bad = 0
    for ra, rb in zip(a, b):
        if not all(_close(x, y, rel, abs_tol) for x, y in zip(ra, rb)):
            bad += 1
            if bad <= 3:
                problems.append(f"row differs:\n  spark  {ra}\n  duckdb {rb}")
    if bad:
        problems.append(f"{bad} differing rows")
    return problems


def spark_to_pandas(df) -> pd.DataFrame:
    rows = df.collect()
    return pd.DataFrame([tuple(r) for r in rows], columns=df.columns)


def check_against_sql(spark_df, sql: str, root: str, rel: float = 1e-6, abs_tol: float = 1e-9) -> list[str]:
    con = duckdb_connection(root)
    duck = con.execute(sql).fetchdf()
    return compare_frames(spark_to_pandas(spark_df), duck, rel, abs_tol)
