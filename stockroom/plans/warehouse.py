"""Jobs over the warehouse: create it, and run users' parameterised SQL over the stored tables."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from stockroom.session import use_utc
from stockroom.sources import warehouse
from stockroom.tables import STORED_TABLES, read_table, schema_of


class SchemaMismatch(ValueError):
    """Raised when stored data does not have the warehouse's column layout."""


def check_layout(spark: SparkSession, folder: str) -> None:
    """Fail unless each stored table in ``folder`` has the warehouse's names, order and types."""
    for table in STORED_TABLES:
        got = [(f.name, f.dataType.simpleString()) for f in read_table(spark, folder, table).schema.fields]
        want = [(f.name, f.dataType.simpleString()) for f in schema_of(table).fields]
        if got != want:
            raise SchemaMismatch(f"{table}: stored layout {got} differs from {want}")


def init_warehouse(spark: SparkSession, folder: str, namespace: str = warehouse.DEFAULT_NAMESPACE) -> DataFrame:
    """Create the warehouse where absent, after checking that the stored tables fit its layout.

    Returns one row per column of the four tables (name, position, type, nullability).
    """
    use_utc(spark)
    check_layout(spark, folder)
    return warehouse.init_warehouse(spark, namespace)


# A typical question from the dashboard: listings per store and status in the exports since a date.
LISTINGS_SINCE_SQL = """
SELECT store_name, status, count(*) AS rows, count(DISTINCT sku_id) AS skus
FROM listings
WHERE imported_at >= :since
GROUP BY store_name, status
"""


def query_tables(
    spark: SparkSession,
    folder: str,
    sql: str = LISTINGS_SINCE_SQL,
    args: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Run parameterised SQL over the four stored tables of ``folder``."""
    use_utc(spark)
    if args is None and sql is LISTINGS_SINCE_SQL:
        args = {"since": dt.datetime(2024, 1, 1)}
    return warehouse.query_tables(spark, sql, args, folder=folder)
