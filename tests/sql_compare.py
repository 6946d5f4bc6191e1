"""Compare a Spark result with the same question answered by DuckDB."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import numpy as np
import pandas as pd

TABLES = ["taxi_trips", "trip_updates", "holiday_calendar"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (np.floating,)):
        return None if np.isnan(v) else float(v)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, np.datetime64):
        return pd.Timestamp(v).to_pydatetime()
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, 'asDict'):
        return tuple(_norm(x) for x in v)
    if v is pd.NaT:
        return None
    return v


def _key(row):
    return tuple((v is None, round(v, 6) if isinstance(v, float) else v) for v in row)


def _close(a, b, rel=1e-9, abs_=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def assert_same(spark_df, con: duckdb.DuckDBPyConnection, sql: str, ordered: bool = False):
    """Rows of the Spark DataFrame equal the SQL result, ignoring order
    unless `ordered`, with a tight tolerance on floating values."""
    rel = con.sql(sql)
    expected_columns = list(rel.columns)
    e = [tuple(_norm(v) for v in row) for row in rel.fetchall()]
    assert spark_df.columns == expected_columns, (spark_df.columns, expected_columns)
    g = [tuple(_norm(v) for v in row) for row in spark_df.collect()]
    assert len(g) == len(e), f"{len(g)} rows, expected {len(e)}"
    if not ordered:
        g, e = sorted(g, key=_key), sorted(e, key=_key)
    for i, (x, y) in enumerate(zip(g, e)):
        assert all(_close(a, b) for a, b in zip(x, y)), f"row {i}: {x} != {y}"
