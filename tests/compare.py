"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import decimal
import math

import duckdb

TABLES = ("categories", "creators", "podcasts", "episodes", "creator_events", "listening_events", "revenue_events")


def duckdb_over(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with each raw table of `folder` as a view under its own name."""
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return "nan"
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((0, "") if x is None else (1, f"{x:.6g}") if isinstance(x, float) else (1, str(x)) for x in row)


def _close(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None or a == "nan" or b == "nan":
            return a == b
        return abs(a - b) <= 1e-6 * max(1.0, abs(a), abs(b))
    return a == b


def differences(spark_df, con, sql: str) -> list[str]:
    """Problems found comparing the Spark frame with the SQL result; empty when they agree."""
    rel = con.sql(sql)
    problems = []
    if spark_df.columns != list(rel.columns):
        problems.append(f"columns {spark_df.columns} != {rel.columns}")
    got = sorted((tuple(_norm(v) for v in r) for r in spark_df.collect()), key=_key)
    want = sorted((tuple(_norm(v) for v in r) for r in rel.fetchall()), key=_key)
    if len(got) != len(want):
        problems.append(f"{len(got)} rows != {len(want)} rows")
    for a, b in zip(got, want):
        if len(a) != len(b) or not all(_close(x, y) for x, y in zip(a, b)):
            problems.append(f"row {a} != {b}")
            break
    return problems
