"""Compare a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime
import decimal
import math
import os
from collections import Counter

import duckdb
import numpy as np
import pandas as pd

TABLES = [
    "play_log",
    "feature_log",
    "play_pages",
    "feature_pages",
    "playlist_pages",
    "playlist_track_pages",
    "artist_profiles",
]


def _connect(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def duckdb_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    cur = _connect(root).execute(sql)
    return [d[0] for d in cur.description], cur.fetchall()


def _is_missing(v) -> bool:
    if v is None or v is pd.NaT or v is pd.NA:
        return True
    if isinstance(v, float) and math.isnan(v):
        return True
    if isinstance(v, np.generic) and np.issubdtype(type(v), np.floating) and np.isnan(v):
        return True
    return False


def _norm(v, digits: int):
    if _is_missing(v):
        return None
    if isinstance(v, np.datetime64):
        return ("ts", pd.Timestamp(v).value)
    if isinstance(v, np.generic):
        v = v.item()
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        return round(v, digits) + 0.0
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return ("ts", v.value)
    if isinstance(v, np.datetime64):
        return ("ts", pd.Timestamp(v).value)
    if isinstance(v, datetime.datetime):
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ("ts", ts.value)
    if isinstance(v, datetime.date):
        return ("ts", pd.Timestamp(v).value)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x, digits) for x in list(v))
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    return v


def rows(records, digits: int = 9) -> Counter:
    return Counter(tuple(_norm(x, digits) for x in rec) for rec in records)


def _close(x, y) -> bool:
    if isinstance(x, float) and isinstance(y, float):
        return math.isclose(x, y, rel_tol=1e-9, abs_tol=2e-9)
    if isinstance(x, tuple) and isinstance(y, tuple):
        return len(x) == len(y) and all(_close(p, q) for p, q in zip(x, y))
    return x == y


def _close_enough(extra: Counter, missing: Counter) -> bool:
    """Pair rows left over after exact matching when they differ only by float noise."""
    left = list(extra.elements())
    right = list(missing.elements())
    if len(left) != len(right):
        return False
    for row in left:
        match = next((i for i, other in enumerate(right) if _close(row, other)), None)
        if match is None:
            return False
        right.pop(match)
    return True


def assert_same(spark_df, root: str, sql: str, digits: int = 9) -> None:
    """Spark rows equal DuckDB rows (same columns, floats rounded)."""
    cols = spark_df.columns
    left = [tuple(r) for r in spark_df.collect()]
    right_cols, right = duckdb_rows(root, sql)
    assert cols == right_cols, (cols, right_cols)
    a, b = rows(left, digits), rows(right, digits)
    if a != b and not _close_enough(a - b, b - a):
        only_a = list((a - b).items())[:5]
        only_b = list((b - a).items())[:5]
        raise AssertionError(f"{sum((a - b).values())} rows only in Spark, {sum((b - a).values())} only in DuckDB\nspark: {only_a}\nduckdb: {only_b}")
