"""Order-insensitive comparison of a Spark result with a DuckDB result over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(tables_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def _key(row):
    return tuple((x is None, repr(x)) for x in row)


def normalized(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def assert_same(spark_df, con, sql: str, columns: list[str] | None = None) -> int:
    """Assert the Spark DataFrame and the SQL give the same bag of rows; returns the row count."""
    got = spark_df.collect()
    rel = con.sql(sql)
    expected = rel.fetchall()
    if columns is not None:
        assert spark_df.columns == columns, spark_df.columns
    assert len(spark_df.columns) == len(rel.columns), (spark_df.columns, rel.columns)
    g, e = normalized(got), normalized(expected)
    assert len(g) == len(e), f"rows: spark {len(g)} vs sql {len(e)}"
    for a, b in zip(g, e):
        assert a == b, f"first difference:\n spark {a}\n sql   {b}"
    return len(g)
