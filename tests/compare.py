"""Bag comparison of a Spark result with rows from DuckDB."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal

import duckdb

EXPORT_TABLES = [
    "data_values",
    "value_updates",
    "value_exports",
    "org_units",
    "metadata_exports",
    "programs",
    "data_sets",
    "data_set_units",
    "data_set_completions",
]


def duck_connection(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in EXPORT_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (float, Decimal)):
        f = float(v)
        if math.isnan(f):
            return "nan"
        return round(f, 6) if abs(f) < 1e9 else float(f"{f:.12g}")
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return _norm(v.asDict())
    return v


def bag(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def duck_rows(con, sql: str, columns: list[str]):
    rel = con.sql(sql)
    got = rel.columns
    missing = [c for c in columns if c not in got]
    if missing:
        raise AssertionError(f"SQL lacks columns {missing}; has {got}")
    idx = [got.index(c) for c in columns]
    return [tuple(r[i] for i in idx) for r in rel.fetchall()]


def _close(a, b, rel: float = 1e-9) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def _pair_close(only_left: list, only_right: list):
    """Drop pairs of leftover rows that agree up to float rounding."""
    rest = list(only_right)
    unmatched = []
    for row in only_left:
        hit = next((i for i, other in enumerate(rest) if _close(row, other)), None)
        if hit is None:
            unmatched.append(row)
        else:
            rest.pop(hit)
    return unmatched, rest


def diff(spark_df, con, sql: str, limit: int = 5):
    """Rows only in Spark and rows only in DuckDB (up to ``limit`` each).

    Rows are compared as bags; floats agree when they are equal after
    rounding or, for the rows left over, within a relative 1e-9.
    """
    cols = spark_df.columns
    left = bag(spark_df.collect())
    right = bag(duck_rows(con, sql, cols))
    only_left, only_right = _pair_close(list((left - right).elements()), list((right - left).elements()))
    return only_left[:limit], only_right[:limit], len(only_left), len(only_right), sum(left.values())
