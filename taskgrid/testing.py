"""Helpers to compare a job's result with its expected-result SQL on DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import os
from collections import Counter

TABLES = ("tasks", "task_changes", "task_submissions", "task_records", "worklist_requests")


def duckdb_rows(sql: str, tables_dir: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` on DuckDB with each table of ``tables_dir`` as a view; (columns, rows)."""
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def normalize(value):
    """Comparable form of a value from Spark or DuckDB."""
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, decimal.Decimal):
        return int(value) if value == value.to_integral_value() else float(value)
    return value


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    rows = df.collect()
    return list(df.columns), [tuple(r) for r in rows]


def compare(df, sql: str, tables_dir: str) -> str | None:
    """None when the job's rows equal the SQL's rows as a multiset (same columns), else a reason."""
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duckdb_rows(sql, tables_dir)
    if s_cols != d_cols:
        return f"columns differ: {s_cols} vs {d_cols}"
    a = Counter(tuple(normalize(v) for v in r) for r in s_rows)
    b = Counter(tuple(normalize(v) for v in r) for r in d_rows)
    if a == b:
        return None
    only_a = list((a - b).elements())[:3]
    only_b = list((b - a).elements())[:3]
    return f"rows differ ({len(s_rows)} vs {len(d_rows)}); job only: {only_a}; sql only: {only_b}"
