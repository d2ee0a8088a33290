"""Comparing a Spark result with DuckDB reference SQL over the same tables."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ["trip_records", "zone_lookup", "issue_exports"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def duck_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duck(data_dir)
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(r) for r in cur.fetchall()]


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return ("nan",)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(type(x).__name__) if x is not None else "", x if x is not None else 0) for x in row)


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=1e-12, abs_tol=1e-12)
    return a == b


def compare(spark_df, data_dir: str, sql: str, ordered: bool = False, limit_report: int = 5) -> list[str]:
    """Differences between the Spark rows and the SQL rows (empty when equal)."""
    got_cols = spark_df.columns
    got = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    want_cols, want = duck_rows(data_dir, sql)
    want = [tuple(_norm(v) for v in r) for r in want]
    problems = []
    if list(got_cols) != list(want_cols):
        problems.append(f"columns {got_cols} != {want_cols}")
    if len(got) != len(want):
        problems.append(f"row count {len(got)} != {len(want)}")
    if not ordered:
        got, want = sorted(got, key=_key), sorted(want, key=_key)
    for g, w in zip(got, want):
        if len(g) != len(w) or not all(_close(a, b) for a, b in zip(g, w)):
            problems.append(f"{g} != {w}")
            if len(problems) >= limit_report:
                break
    return problems
