"""Compare a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import os

import duckdb
import numpy as np

TABLES = ["release_trains", "milestone_fields", "lead_time_rules", "issues", "search_pages",
          "efficiency_history", "legacy_efficiencies"]


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and np.isnan(v):
        return None
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.floating,)):
        return float(v)
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def spark_rows(df) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=repr)


def duck_rows(root: str, sql: str) -> list[tuple]:
    rows = duck(root).execute(sql).fetchall()
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


def assert_same(df, root: str, sql: str) -> None:
    got = spark_rows(df)
    want = duck_rows(root, sql)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"{g} != {w}"
