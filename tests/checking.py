"""Compare a Spark result with a DuckDB query over the same Parquet tables, as bags of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os
from collections import Counter

import duckdb


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def canon(value, places: int = 4):
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, places)
    if isinstance(value, decimal.Decimal):
        return round(float(value), places)
    if isinstance(value, int):
        return float(value) if abs(value) < 2**53 else value
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, (list, tuple)):
        return tuple(canon(v, places) for v in value)
    return value


def bag(rows, places: int = 4) -> Counter:
    return Counter(tuple(canon(v, places) for v in row) for row in rows)


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def assert_same_bag(df, con: duckdb.DuckDBPyConnection, sql: str, places: int = 4) -> int:
    got = bag(spark_rows(df), places)
    rel = con.sql(sql)
    assert [c.lower() for c in rel.columns] == [c.lower() for c in df.columns], (rel.columns, df.columns)
    want = bag(rel.fetchall(), places)
    if got != want:
        missing = list((want - got).items())[:5]
        extra = list((got - want).items())[:5]
        raise AssertionError(f"rows differ; missing from Spark {missing}; extra in Spark {extra}")
    return sum(got.values())
