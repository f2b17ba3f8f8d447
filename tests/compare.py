"""Result comparison shared by the tests: two tables are equal when they
hold the same multiset of rows, with doubles equal to 1e-9 relative."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb
import pandas as pd
from pyspark.sql import DataFrame

INPUT_TABLES = ("purchase_orders", "name_aliases", "upload_files", "events")


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return float(value)
    if isinstance(value, pd.Timestamp):
        return value.to_pydatetime().replace(tzinfo=None)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if hasattr(value, "item"):
        return _norm(value.item())
    return value


def normalize_rows(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def spark_rows(df: DataFrame) -> tuple[list[str], Counter]:
    return df.columns, normalize_rows(tuple(r) for r in df.collect())


def duckdb_rows(sql: str, root: str) -> tuple[list[str], Counter]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in INPUT_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    rows = cur.fetchall()
    con.close()
    return cols, normalize_rows(rows)


def _sort_key(row):
    return tuple((v is None, f"{v:.6g}" if isinstance(v, float) else str(v)) for v in row)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and (isinstance(a, float) or isinstance(b, float)):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def same_rows(left: Counter, right: Counter) -> bool:
    """Multiset equality with a tolerance on doubles."""
    if left == right:
        return True
    a = sorted(left.elements(), key=_sort_key)
    b = sorted(right.elements(), key=_sort_key)
    return len(a) == len(b) and all(len(x) == len(y) and all(_close(u, v) for u, v in zip(x, y)) for x, y in zip(a, b))


def diff(left: Counter, right: Counter, show: int = 5) -> str:
    only_left = list((left - right).elements())[:show]
    only_right = list((right - left).elements())[:show]
    return f"only in first ({sum((left - right).values())}): {only_left}\nonly in second ({sum((right - left).values())}): {only_right}"
