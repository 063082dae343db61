"""Compare a Spark result with the same query written in DuckDB SQL."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb
import pandas as pd

TABLES = ("purchase_log", "export_lines", "retrain_weeks")


def duckdb_result(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if not isinstance(v, (list, tuple)) and not hasattr(v, "tolist") and pd.isna(v):
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, (list, tuple)) or (hasattr(v, "tolist") and getattr(v, "ndim", 0) > 0):
        return tuple(_norm(x) for x in list(v))
    if hasattr(v, "item") and not isinstance(v, (list, tuple)):
        try:
            return _norm(v.item())
        except (ValueError, AttributeError):
            pass
    if isinstance(v, (list, tuple)) or hasattr(v, "tolist"):
        return tuple(_norm(x) for x in list(v))
    if hasattr(v, "date") and type(v).__name__ == "date":
        return v
    return v


def rows(df: pd.DataFrame, columns) -> list[tuple]:
    out = []
    for rec in df[list(columns)].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _close(a, b, rel=1e-9, abs_=1e-9):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if isinstance(a, dt.date) and isinstance(b, dt.date) and type(a) is not type(b):
        a = a if type(a) is dt.datetime else dt.datetime(a.year, a.month, a.day)
        b = b if type(b) is dt.datetime else dt.datetime(b.year, b.month, b.day)
    return a == b


def assert_same(spark_df, sql: str, data_dir: str, key, rel=1e-9):
    """Same columns, same rows (matched by ``key``), numbers equal within ``rel``."""
    expected = duckdb_result(sql, data_dir)
    actual = spark_df.toPandas()
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    cols = list(actual.columns)
    a = rows(actual, cols)
    e = rows(expected, cols)
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    idx = [cols.index(k) for k in key]

    def sort_key(r):
        return tuple((x is None, str(x)[:10] if isinstance(x, dt.date) else str(x)) for x in (r[i] for i in idx))

    a.sort(key=sort_key)
    e.sort(key=sort_key)
    for ra, re_ in zip(a, e):
        for c, x, y in zip(cols, ra, re_):
            assert _close(x, y, rel=rel), f"{c}: {x!r} != {y!r} in {ra} vs {re_}"
