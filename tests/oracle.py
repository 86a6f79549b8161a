"""Run reference SQL in DuckDB over the same Parquet tables and compare results."""

from __future__ import annotations

import datetime as dt
import decimal
import os

import duckdb

TABLES = [
    "student_lines",
    "grade_lines",
    "class_dict",
    "subject_dict",
    "year_dict",
    "grade_scale",
    "semester_grade_lines",
    "dictionary_entries",
    "stored_students",
    "stored_grades",
]


def connect(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.isdir(path):
            path = os.path.join(path, "*.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, decimal.Decimal):
        return float(v)
    return v


def rows_of_spark(df) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=repr)


def rows_of_sql(con, sql: str) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall()), key=repr)


def diff(spark_rows: list[tuple], sql_rows: list[tuple], limit: int = 5) -> str:
    a, b = set(spark_rows), set(sql_rows)
    only_a = sorted(a - b, key=repr)[:limit]
    only_b = sorted(b - a, key=repr)[:limit]
    return f"spark={len(spark_rows)} sql={len(sql_rows)}\nonly spark: {only_a}\nonly sql: {only_b}"
