"""Helpers to compare Spark results with reference SQL run by DuckDB."""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter

import duckdb

RAW_TABLES = (
    "uploads",
    "timesheet_lines",
    "calendar_lines",
    "punch_sessions",
    "upload_decisions",
    "unit_configs",
)


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [c[0] for c in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, str) and v.startswith("{"):
        try:
            return json.dumps(json.loads(v), sort_keys=True)
        except ValueError:
            return v
    if hasattr(v, "asDict"):
        return tuple(sorted((k, _norm(x)) for k, x in v.asDict().items()))
    return v


def as_bag(cols: list[str], rows, keep: list[str]) -> Counter:
    idx = [cols.index(c) for c in keep]
    return Counter(tuple(_norm(r[i]) for i in idx) for r in rows)


def compare(spark_df, data_dir: str, sql: str, ignore: tuple[str, ...] = ("id",)) -> tuple[Counter, Counter]:
    """Rows only in Spark's result and rows only in the SQL result, as bags."""
    s_cols = spark_df.columns
    s_rows = spark_df.collect()
    d_cols, d_rows = duckdb_rows(data_dir, sql)
    keep = [c for c in s_cols if c in d_cols and c not in ignore]
    a = as_bag(s_cols, s_rows, keep)
    b = as_bag(d_cols, d_rows, keep)
    return a - b, b - a
