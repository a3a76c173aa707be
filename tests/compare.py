"""Helpers to compare a Spark result with result SQL run in DuckDB."""

import math
import os

import duckdb
import numpy as np
import pandas as pd


def duckdb_result(root: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for file in os.listdir(root):
        name, kind = os.path.splitext(file)
        if kind == ".parquet":
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(root, file)}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (np.floating, float)):
        return float(v)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "isoformat"):
        return str(pd.Timestamp(v).date()) if type(v).__name__ == "date" else str(v)
    if v is pd.NaT:
        return None
    return v


def _rows(df: pd.DataFrame, cols):
    out = []
    for rec in df[cols].itertuples(index=False):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _key(row):
    return tuple((0, "") if v is None else (1, round(v, 4)) if isinstance(v, float) else (1, str(v))
                 for v in row)


def _close(a, b, tol=1e-6):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
    return str(a) == str(b)


def assert_same(spark_df, expected: pd.DataFrame, ordered: bool = False):
    cols = list(spark_df.columns)
    got = spark_df.toPandas()
    expected = expected.copy()
    expected.columns = [c for c in expected.columns]
    missing = [c for c in cols if c not in expected.columns]
    assert not missing, f"result SQL lacks columns {missing}"
    for c in cols:
        if str(got[c].dtype).startswith("datetime64"):
            got[c] = got[c].astype(str)
        if str(expected[c].dtype).startswith("datetime64"):
            expected[c] = pd.to_datetime(expected[c]).dt.tz_localize(None).astype(str) \
                if getattr(expected[c].dt, "tz", None) is not None else expected[c].astype(str)
    for frame in (got, expected):
        for c in cols:
            if frame[c].dtype == object:
                frame[c] = frame[c].map(lambda v: None if isinstance(v, str) and v == "NaT" else v)
    a, b = _rows(got, cols), _rows(expected, cols)
    assert len(a) == len(b), f"row count {len(a)} != {len(b)}"
    if not ordered:
        a, b = sorted(a, key=_key), sorted(b, key=_key)
    for i, (x, y) in enumerate(zip(a, b)):
        assert _close(x, y), f"row {i} differs:\n spark {x}\n sql   {y}"
