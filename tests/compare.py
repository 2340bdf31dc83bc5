"""Comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math
import re

import duckdb
import pandas as pd

TABLES = ["gps_messages", "equipment", "iot_log", "speeding", "offline_readings",
          "track_steps", "utm_fixes"]

_NUM = re.compile(r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?")


def duckdb_frame(root: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{root}/{t}.parquet'")
    return con.execute(sql).fetchdf()


def _norm(v, text_numbers: bool):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dt.date):
        return dt.datetime.combine(v, dt.time())
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if text_numbers and isinstance(v, str):
        return tuple(float(x) for x in _NUM.findall(v))
    if hasattr(v, "item"):
        return v.item()
    return v


def rows(df: pd.DataFrame, text_number_cols=()) -> list[tuple]:
    out = []
    cols = list(df.columns)
    for rec in df.itertuples(index=False, name=None):
        out.append(tuple(_norm(v, c in text_number_cols) for c, v in zip(cols, rec)))
    return out


def _key(row):
    k = []
    for v in row:
        if v is None:
            k.append((0, ""))
        elif isinstance(v, float):
            k.append((1, f"{round(v, 4):.4f}"))
        else:
            k.append((1, str(v)))
    return k


def same_value(a, b, rel=1e-9, abs_tol=1e-6) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(same_value(x, y, rel, abs_tol) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) \
            and not isinstance(a, bool) and not isinstance(b, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, dt.date) and isinstance(b, dt.date):
        return a == b
    return a == b


def assert_same_rows(spark_df, expected: pd.DataFrame, text_number_cols=(), ignore=()):
    got = spark_df.toPandas()
    cols = [c for c in got.columns if c not in ignore]
    assert cols == [c for c in expected.columns if c not in ignore], (cols, list(expected.columns))
    g = sorted(rows(got[cols], text_number_cols), key=_key)
    e = sorted(rows(expected[cols], text_number_cols), key=_key)
    assert len(g) == len(e), f"{len(g)} rows, expected {len(e)}"
    for i, (x, y) in enumerate(zip(g, e)):
        for c, a, b in zip(cols, x, y):
            assert same_value(a, b), f"row {i} column {c}: {a!r} != {b!r}\n{x}\n{y}"
