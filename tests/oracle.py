"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import json
import math
import os
from collections import Counter
from decimal import Decimal

import duckdb
import numpy as np
import pandas as pd

JSON_COLUMNS = {"record", "report_data"}


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in sorted(os.listdir(folder)):
        if name.endswith(".parquet"):
            path = os.path.join(folder, name).replace("'", "''")
            con.execute(f"CREATE VIEW \"{name[:-8]}\" AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(value, column: str):
    if value is None:
        return None
    if isinstance(value, float) or isinstance(value, np.floating):
        if math.isnan(value):
            return None
        return round(float(value), 6) if abs(value) < 1e6 else float(f"{float(value):.9e}")
    if isinstance(value, Decimal):
        return _norm(float(value), column)
    if isinstance(value, (np.integer,)):
        return int(value)
    if isinstance(value, (np.bool_,)):
        return bool(value)
    if isinstance(value, pd.Timestamp):
        value = value.to_pydatetime()
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat(sep=" ")
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, (list, tuple, np.ndarray)):
        return tuple(_norm(v, column) for v in value)
    if hasattr(value, "asDict"):
        value = value.asDict()
    if isinstance(value, dict):
        return tuple(sorted((k, _norm(v, column)) for k, v in value.items()))
    if isinstance(value, str) and column in JSON_COLUMNS:
        return _norm(json.loads(value), "")
    if value is pd.NaT:
        return None
    return value


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return list(df.columns), [tuple(r) for r in df.collect()]


def compare(df, folder: str, sql: str) -> str | None:
    """None when equal as multisets of normalised rows, else a short description."""
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duckdb_rows(folder, sql)
    if s_cols != d_cols:
        return f"columns differ: {s_cols} vs {d_cols}"
    left = Counter(tuple(_norm(v, c) for v, c in zip(r, s_cols)) for r in s_rows)
    right = Counter(tuple(_norm(v, c) for v, c in zip(r, d_cols)) for r in d_rows)
    if left == right:
        return None
    only_s = list((left - right).elements())[:3]
    only_d = list((right - left).elements())[:3]
    return (f"rows differ: spark {sum(left.values())}, sql {sum(right.values())}; "
            f"only in spark {only_s}; only in sql {only_d}")
