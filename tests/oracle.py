"""Compare a Spark query's rows with DuckDB reference SQL over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

SQL_DIR = os.path.join(os.path.dirname(os.path.dirname(os.path.abspath(__file__))),
                       "screenml", "plans", "sql")
TABLES = ("screenings", "care_sites", "record_fixes", "score_requests")


def reference_sql(name: str) -> str | None:
    path = os.path.join(SQL_DIR, f"{name}.sql")
    if not os.path.exists(path):
        return None
    with open(path, encoding="utf-8") as fh:
        return fh.read()


def normalize(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 6) + 0.0
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    if hasattr(value, "__float__") and not isinstance(value, (int, bool)):
        return round(float(value), 6) + 0.0
    return value


def duckdb_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def compare(df, sql: str, data_dir: str) -> list[str]:
    """Differences between the Spark rows and the SQL rows (empty when equal)."""
    spark_rows = [tuple(normalize(v) for v in r) for r in df.collect()]
    cols, sql_rows = duckdb_rows(sql, data_dir)
    sql_rows = [tuple(normalize(v) for v in r) for r in sql_rows]
    problems = []
    if [c.lower() for c in df.columns] != [c.lower() for c in cols]:
        problems.append(f"columns differ: {df.columns} vs {cols}")
    a, b = Counter(spark_rows), Counter(sql_rows)
    if a != b:
        only_spark = list((a - b).elements())[:5]
        only_sql = list((b - a).elements())[:5]
        problems.append(f"rows differ ({len(spark_rows)} vs {len(sql_rows)}); "
                        f"only in Spark: {only_spark}; only in SQL: {only_sql}")
    return problems
