"""Current views kept up to date as loads arrive: products, listings and order lines.

Each view is a current table (``stockroom.streaming.current``) fed by a stream of
arriving load files of a stored table, one file or several per load. The result
equals the view computed from scratch over everything that has arrived, whatever
the order of arrival and however often a load is replayed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from stockroom.operators.history import per_scrape, stock_changes
from stockroom.streaming.current import LatestRow, NewestLoad, Rule, apply_load, read_current, stream_into
from stockroom.tables import STORED_TABLES, ddl

CATALOG_RULE = LatestRow(
    keys=("source_product_key",),
    ts="scraped_at",
    tie_break=("category", "product_url", "title", "price_now_num", "stock_status", "scrape_run_id"),
)
LISTINGS_RULE = LatestRow(
    keys=("store_name", "sku_id"),
    ts="imported_at",
    tie_break=("listing_id", "vendor_product_id", "title", "listing_url", "selling_price", "status", "import_run_id"),
    skip="coalesce(sku_id, '') = ''",
)
ORDER_LINES_RULE = NewestLoad(keys=("store_name", "order_number", "sku_id"), ts="imported_at", run="import_run_id")


def view_schema(table: str) -> StructType:
    """The stored table's columns without the raw payload, which views do not carry."""
    return StructType.fromDDL(ddl([c for c in STORED_TABLES[table] if c[0] != "raw_payload"]))


def _columns(table: str) -> list[str]:
    return [f.name for f in view_schema(table).fields]


def merge_current_catalog(runs: DataFrame, path: str) -> int:
    """Upsert scrape runs into the current-products table at ``path``; returns the version."""
    return apply_load(runs.select(*_columns("supplier_products")), path, CATALOG_RULE)


def merge_current_listings(loads: DataFrame, path: str) -> int:
    """Upsert inventory loads into the current-listings table at ``path``; returns the version."""
    return apply_load(loads.select(*_columns("listings")), path, LISTINGS_RULE)


def merge_order_lines(loads: DataFrame, path: str) -> int:
    """Fold order loads into the newest-import view of order lines at ``path``; returns the version."""
    return apply_load(loads.select(*_columns("completed_orders")), path, ORDER_LINES_RULE)


def _stream(
    spark: SparkSession, landing: str, table: str, path: str, rule: Rule, checkpoint: str, files_per_batch: int | None
) -> DataFrame:
    reader = spark.readStream.schema(StructType.fromDDL(ddl(STORED_TABLES[table])))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    query = stream_into(reader.parquet(landing), path, rule, checkpoint, _columns(table))
    query.awaitTermination()
    return read_current(spark, path, view_schema(table))


def stream_current_catalog(
    spark: SparkSession, landing: str, path: str, checkpoint: str, files_per_batch: int | None = None
) -> DataFrame:
    """Apply every supplier_products file that has arrived in ``landing``, then return the current table."""
    return _stream(spark, landing, "supplier_products", path, CATALOG_RULE, checkpoint, files_per_batch)


def stream_current_listings(
    spark: SparkSession, landing: str, path: str, checkpoint: str, files_per_batch: int | None = None
) -> DataFrame:
    """Apply every listings file that has arrived in ``landing``, then return the current table."""
    return _stream(spark, landing, "listings", path, LISTINGS_RULE, checkpoint, files_per_batch)


def stream_order_lines(
    spark: SparkSession, landing: str, path: str, checkpoint: str, files_per_batch: int | None = None
) -> DataFrame:
    """Apply every completed_orders file that has arrived in ``landing``, then return the newest-import view."""
    return _stream(spark, landing, "completed_orders", path, ORDER_LINES_RULE, checkpoint, files_per_batch)


def stream_stock_changes(
    spark: SparkSession, landing: str, path: str, checkpoint: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read every supplier_products file that has arrived in ``landing``, then return all stock changes.

    Each micro-batch adds its products' status per scrape to ``path``, in a folder named by its id that a
    replay replaces. A late scrape comes between its neighbours in time, so it may change what followed it.
    """

    def add(batch: DataFrame, batch_id: int) -> None:
        per_scrape(batch).write.mode("overwrite").parquet(f"{path}/batch-{batch_id:012d}")

    reader = spark.readStream.schema(StructType.fromDDL(ddl(STORED_TABLES["supplier_products"])))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    stream = reader.parquet(landing).writeStream.foreachBatch(add).option("checkpointLocation", checkpoint)
    stream.trigger(availableNow=True).start().awaitTermination()
    statuses = spark.read.option("recursiveFileLookup", "true").schema(
        "source_product_key string, scraped_at timestamp, stock_status string, price_now_num decimal(24,6)"
    )
    return stock_changes(statuses.parquet(path))
