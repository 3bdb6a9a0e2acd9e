"""Comparing query results: rows in any order, and DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import math

import pandas as pd


def duck(data_dir: str):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in ("silver_orders", "order_messages", "view_requests", "view_ranges"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/{t}.parquet'")
    return con


def _plain(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (bool,)) or type(v).__name__ == "bool_":
        return bool(v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if hasattr(v, "dtype") or isinstance(v, (int, float)):
        f = float(v)
        return round(f, 6) if abs(f) < 1e12 else f
    return v


def rows_of(df: pd.DataFrame) -> list[tuple]:
    out = [tuple(_plain(v) for v in r) for r in df.itertuples(index=False)]
    return sorted(out, key=lambda t: tuple((x is None, str(x)) for x in t))


def assert_same_rows(got: pd.DataFrame, expected: pd.DataFrame, rel: float = 1e-9):
    assert list(got.columns) == list(expected.columns)
    a, b = rows_of(got), rows_of(expected)
    assert len(a) == len(b)
    for x, y in zip(a, b):
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, float):
                assert math.isclose(u, v, rel_tol=rel, abs_tol=1e-6), (x, y)
            else:
                assert u == v, (x, y)
