"""Runs a query's reference SQL in DuckDB and compares it with the Spark result."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = (
    "event_feed",
    "trip_events_cache",
    "trip_events",
    "trip_tracker",
    "trips",
    "search_requests",
    "events",
)


def data_dir(name: str) -> str:
    """A test data folder (sf0.001, sf0.01, sf0.1 or odd) under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def duckdb_rows(sql: str, root: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    cols = list(rel.columns)
    return cols, rel.fetchall()


def _norm(v):
    if v is None:
        return None
    if hasattr(v, "asDict"):
        return tuple(sorted((k, _norm(x)) for k, x in v.asDict(recursive=False).items()))
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, int):
        return float(v) if abs(v) < 2**53 else v
    if hasattr(v, "as_integer_ratio") and not isinstance(v, (dt.datetime, dt.date)):
        return float(f"{float(v):.9g}")
    return v


def _key(row):
    return repr(row)


def compare(spark_df, sql: str, root: str, max_show: int = 5) -> list[str]:
    """Differences between the Spark result and the SQL result, as readable lines (empty when equal)."""
    cols, expected = duckdb_rows(sql, root)
    problems: list[str] = []
    if [c.lower() for c in cols] != [c.lower() for c in spark_df.columns]:
        problems.append(f"columns differ: spark={spark_df.columns} sql={cols}")
        return problems
    got = sorted((tuple(_norm(v) for v in r) for r in spark_df.collect()), key=_key)
    exp = sorted((tuple(_norm(v) for v in r) for r in expected), key=_key)
    if got != exp:
        gs, es = set(map(_key, got)), set(map(_key, exp))
        only_g = [r for r in got if _key(r) not in es][:max_show]
        only_e = [r for r in exp if _key(r) not in gs][:max_show]
        problems.append(f"rows differ: spark={len(got)} sql={len(exp)}")
        problems += [f"  only spark: {r}" for r in only_g]
        problems += [f"  only sql:   {r}" for r in only_e]
    return problems
