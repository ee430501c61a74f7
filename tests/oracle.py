"""Compare a Spark result with DuckDB running reference SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
from collections import Counter

import duckdb


def duckdb_rows(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return value + 0.0
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if hasattr(value, "toArray"):
        return tuple(_norm(float(v)) for v in value.toArray())
    return value


def normalised(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def assert_matches(df, sql: str, folder: str, columns: list[str] | None = None) -> None:
    """Same column names, same row multiset (NaN equal to NaN)."""
    spark_cols = df.columns
    spark_rows = [tuple(r) for r in df.collect()]
    duck_cols, duck_rows = duckdb_rows(sql, folder)
    assert spark_cols == duck_cols if columns is None else spark_cols == columns
    left, right = normalised(spark_rows), normalised(duck_rows)
    if left != right:
        only_spark = list((left - right).elements())[:5]
        only_duck = list((right - left).elements())[:5]
        raise AssertionError(
            f"{sum(left.values())} Spark rows vs {sum(right.values())} DuckDB rows; "
            f"only in Spark: {only_spark}; only in DuckDB: {only_duck}"
        )
