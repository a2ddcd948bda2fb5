"""Compare a Spark result with the same definition written in SQL and run by DuckDB."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ["people", "links", "places", "roads", "node_values", "graph_lines"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def normalize(value, digits: int):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        if math.isinf(value):
            return value
        return round(value + 1e-12, digits)
    if isinstance(value, dict):
        return tuple(normalize(v, digits) for v in value.values())
    if hasattr(value, "asDict"):
        return tuple(normalize(v, digits) for v in value)
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v, digits) for v in value)
    if hasattr(value, "tolist"):
        return normalize(value.tolist(), digits)
    if hasattr(value, "timestamp") and hasattr(value, "tzinfo") and value.tzinfo is not None:
        return value.timestamp()
    if hasattr(value, "timestamp"):
        from datetime import timezone

        return value.replace(tzinfo=timezone.utc).timestamp()
    return value


def rows_of_spark(df, digits: int):
    return sorted((tuple(normalize(v, digits) for v in r) for r in df.collect()), key=repr)


def rows_of_sql(con, sql: str, digits: int):
    return sorted((tuple(normalize(v, digits) for v in r) for r in con.execute(sql).fetchall()), key=repr)


def assert_same(df, tables_dir: str, sql: str, digits: int = 6):
    con = duck(tables_dir)
    got = rows_of_spark(df, digits)
    want = rows_of_sql(con, sql, digits)
    names = [d[0] for d in con.execute(sql).description]
    assert df.columns == names, (df.columns, names)
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        assert g == w, (g, w)
