"""Run reference SQL in DuckDB over the landed tables and compare with Spark results."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = ("tab_visit_lines", "pipe_visit_lines", "theater_lines", "match_reviews")


def duck_rows(sql: str, base_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in TABLES:
        con.execute(
            f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{base_dir}/{table}.parquet')"
        )
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def normalize(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return round(value, 9)
    if isinstance(value, Decimal):
        return round(float(value), 9)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    return value


def row_counter(rows) -> Counter:
    return Counter(tuple(normalize(v) for v in row) for row in rows)


def compare(spark_df, sql: str, base_dir: str, max_report: int = 5) -> list[str]:
    """Differences between a Spark DataFrame and the SQL result (empty when equal)."""
    names, expected = duck_rows(sql, base_dir)
    problems = []
    if [n.lower() for n in names] != [c.lower() for c in spark_df.columns]:
        problems.append(f"columns differ: spark {spark_df.columns} vs sql {names}")
        return problems
    got = row_counter(tuple(r) for r in spark_df.collect())
    want = row_counter(expected)
    if got != want:
        extra = list((got - want).items())[:max_report]
        missing = list((want - got).items())[:max_report]
        problems.append(
            f"rows differ: spark {sum(got.values())} vs sql {sum(want.values())}; "
            f"only in spark {extra}; only in sql {missing}"
        )
    return problems
