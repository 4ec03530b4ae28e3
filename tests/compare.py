"""Compare a Spark result with a DuckDB result over the same tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb
import numpy as np
import pandas as pd

NUMERIC_TOL = 1e-6


def duckdb_frame(root: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(root, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, np.ndarray):
        return tuple(_norm(x) for x in v.tolist())
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return _norm(v.item())
        except (ValueError, AttributeError):
            pass
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.date) and not isinstance(v, dt.datetime):
        return dt.datetime(v.year, v.month, v.day)
    if hasattr(v, "__float__") and not isinstance(v, (int, bool)):
        return round(float(v), 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def rows_of(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same(spark_df, root: str, sql: str) -> int:
    """Assert the Spark DataFrame and the SQL return the same rows; returns the row count."""
    got = spark_df.toPandas()
    want = duckdb_frame(root, sql)
    cols = list(got.columns)
    missing = [c for c in cols if c not in want.columns]
    assert not missing, f"SQL result lacks columns {missing}"
    a, b = rows_of(got, cols), rows_of(want, cols)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs SQL {len(b)}"
    for x, y in zip(a, b):
        assert _close(x, y), f"rows differ:\n spark     {x}\n sql       {y}"
    return len(a)


def _close(x, y) -> bool:
    if isinstance(x, tuple) and isinstance(y, tuple):
        return len(x) == len(y) and all(_close(p, q) for p, q in zip(x, y))
    if isinstance(x, float) or isinstance(y, float):
        if x is None or y is None:
            return x is y
        return abs(float(x) - float(y)) <= NUMERIC_TOL * max(1.0, abs(float(y)))
    return x == y
