"""The warehouse: a namespace holding the four stored tables, and the ways in and out of it.

Tables are plain Parquet tables in the session catalog, created with the fixed
column order, types and NOT NULL rules of ``stockroom.tables``. Each lies in
``<namespace's folder>/<table>.parquet``, where the reports and the incremental refresh
find it too (``folder_of`` names the folder). Loads only ever
append. Every append first conforms the frame to the table (order, types) and fails
the whole load, writing nothing, if a NOT NULL column holds a NULL.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from stockroom.session import materialize
from stockroom.tables import STORED_TABLES, ddl, read_table

DEFAULT_NAMESPACE = "stockroom"


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def table_name(table: str, namespace: str = DEFAULT_NAMESPACE) -> str:
    return f"{_quote(namespace)}.{_quote(table)}"


def init_warehouse(spark: SparkSession, namespace: str = DEFAULT_NAMESPACE, location: str | None = None) -> DataFrame:
    """Create the namespace and the four tables where absent; existing ones are untouched.

    Returns the resulting columns of the four tables as the catalog reports them:
    ``table_name, column_name, position, data_type, nullable``.
    """
    create_tables(spark, namespace, location)
    return describe_tables(spark, namespace)


def create_tables(spark: SparkSession, namespace: str = DEFAULT_NAMESPACE, location: str | None = None) -> None:
    """``CREATE ... IF NOT EXISTS`` for the namespace and the four tables.

    Rows already stored in the tables' folders belong to them, also where the catalog is new.
    """
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote(namespace)}{where}")
    for table, columns in STORED_TABLES.items():
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table_name(table, namespace)} ({ddl(columns)}) USING parquet "
            f"OPTIONS (recursiveFileLookup 'true') LOCATION '{folder_of(spark, namespace)}/{table}.parquet'"
        )


def folder_of(spark: SparkSession, namespace: str = DEFAULT_NAMESPACE) -> str:
    """The folder that holds the namespace's tables, for reports and for the refresh."""
    return spark.catalog.getDatabase(_quote(namespace)).locationUri.rstrip("/")


def describe_tables(spark: SparkSession, namespace: str = DEFAULT_NAMESPACE) -> DataFrame:
    """One row per column of the four stored tables: names, order and types from the catalog.

    Parquet tables in the session catalog record every column as nullable, so the
    NOT NULL rule reported is the one every append enforces (see ``conform``).
    """
    rows = []
    for table, columns in STORED_TABLES.items():
        required = {name for name, _, nullable in columns if not nullable}
        schema = spark.table(table_name(table, namespace)).schema
        for position, field in enumerate(schema.fields, start=1):
            nullable = field.nullable and field.name not in required
            rows.append((table, field.name, position, field.dataType.simpleString(), nullable))
    return spark.createDataFrame(
        rows, "table_name string, column_name string, position int, data_type string, nullable boolean"
    )


def conform(df: DataFrame, table: str) -> DataFrame:
    """Column order and types of a stored table; a NULL in a NOT NULL column fails the load."""
    cols: list[Column] = []
    for name, dtype, nullable in STORED_TABLES[table]:
        c = F.col(name).cast(dtype)
        if not nullable:
            c = F.when(c.isNull(), F.raise_error(F.lit(f"{table}.{name} may not be NULL"))).otherwise(c)
        cols.append(c.alias(name))
    return df.select(*cols)


def append_snapshot(df: DataFrame, table: str, namespace: str = DEFAULT_NAMESPACE) -> int:
    """Append a load to a stored table and return the number of rows appended (0 when empty).

    The count is observed while writing, so the load is computed once.
    """
    create_tables(df.sparkSession, namespace)
    seen = Observation(f"append_{table}")
    conform(df, table).observe(seen, F.count(F.lit(1)).alias("rows")).write.insertInto(table_name(table, namespace))
    return int(seen.get.get("rows", 0) or 0)


def append_load(load: DataFrame, table: str, namespace: str = DEFAULT_NAMESPACE) -> DataFrame:
    """Append a load to a stored table and return its rows; the load is computed once."""
    load = materialize(load)
    append_snapshot(load, table, namespace)
    return load


def append_to_folder(df: DataFrame, table: str, path: str) -> None:
    """Write one load to its own folder (``path``), replacing an earlier attempt of the same load."""
    conform(df, table).write.mode("overwrite").parquet(path)


def query_tables(
    spark: SparkSession,
    sql: str,
    args: Mapping[str, Any] | None = None,
    folder: str | None = None,
    namespace: str = DEFAULT_NAMESPACE,
) -> DataFrame:
    """Run parameterised SQL over the four stored tables, named as they are stored.

    Tables come from ``folder`` (``<folder>/<table>.parquet``) when given, else from
    the warehouse namespace, and are registered as temporary views under their own
    names. Parameters are bound by Spark (``:name`` markers), never pasted into the text.
    """
    if not folder:
        create_tables(spark, namespace)
    for table in STORED_TABLES:
        if not folder:
            spark.catalog.refreshTable(table_name(table, namespace))
        frame = read_table(spark, folder, table) if folder else spark.table(table_name(table, namespace))
        frame.createOrReplaceTempView(table)
    return spark.sql(sql, args=dict(args or {}))
