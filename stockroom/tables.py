"""The four stored tables: column order, types and NOT NULL rules, and how to read them.

Every stored table is an append-only log of loads. A reloaded file repeats its rows
under a new run id, so current state is always computed when queried.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

MONEY = "decimal(24,6)"

# Column name, Spark SQL type, nullable. Order is the stored order.
SUPPLIER_PRODUCTS = [
    ("scrape_run_id", "string", False),
    ("scraped_at", "timestamp", False),
    ("source_system", "string", False),
    ("source_product_key", "string", False),
    ("category", "string", True),
    ("product_url", "string", True),
    ("title", "string", True),
    ("short_description", "string", True),
    ("price_now_raw", "string", True),
    ("price_now_num", MONEY, True),
    ("price_was_raw", "string", True),
    ("price_was_num", MONEY, True),
    ("currency", "string", True),
    ("main_image_url", "string", True),
    ("ean", "string", True),
    ("model", "string", True),
    ("stock_status", "string", True),
    ("slug", "string", True),
    ("raw_payload", "string", True),
    ("record_loaded_at", "timestamp", False),
]

LISTINGS = [
    ("import_run_id", "string", False),
    ("imported_at", "timestamp", False),
    ("store_name", "string", False),
    ("marketplace", "string", False),
    ("listing_id", "string", True),
    ("sku_id", "string", True),
    ("vendor_product_id", "string", True),
    ("title", "string", True),
    ("listing_url", "string", True),
    ("selling_price", MONEY, True),
    ("fbk_inventory", MONEY, True),
    ("non_fbk_inventory", MONEY, True),
    ("status", "string", True),
    ("raw_payload", "string", True),
    ("record_loaded_at", "timestamp", False),
]

COMPLETED_ORDERS = [
    ("import_run_id", "string", False),
    ("imported_at", "timestamp", False),
    ("store_name", "string", False),
    ("order_number", "string", True),
    ("order_id", "string", True),
    ("sku_id", "string", True),
    ("sku_title", "string", True),
    ("sold_qty", "int", True),
    ("deal_price", MONEY, True),
    ("promotion_type", "string", True),
    ("discount", MONEY, True),
    ("order_time", "timestamp", True),
    ("payment_time", "timestamp", True),
    ("complete_time", "timestamp", True),
    ("status", "string", True),
    ("raw_payload", "string", True),
    ("record_loaded_at", "timestamp", False),
]

FEE_COLUMNS = [
    "commission",
    "ds_quality_inspection_fee",
    "fine",
    "warehouse_operation_fee",
    "warehouse_storage_fee",
    "ds_processing_fee",
    "lite_shipping_fee",
    "customer_service_discount_fee",
    "other_deductions",
    "billing_appeal",
    "compensations",
]

STATEMENT_LINES = (
    [
        ("import_run_id", "string", False),
        ("imported_at", "timestamp", False),
        ("source_filename", "string", True),
        ("sheet_name", "string", True),
        ("statement_start_date", "date", True),
        ("statement_end_date", "date", True),
        ("store_id", "string", True),
        ("store_name", "string", True),
        ("order_sn", "string", True),
        ("payment_time", "timestamp", True),
        ("finished_time", "timestamp", True),
        ("goods_id", "string", True),
        ("goods_name", "string", True),
        ("goods_price", MONEY, True),
        ("goods_num", "int", True),
        ("complete_amount", MONEY, True),
    ]
    + [(name, MONEY, True) for name in FEE_COLUMNS]
    + [
        ("settlement_payable", MONEY, True),
        ("raw_payload", "string", True),
        ("record_loaded_at", "timestamp", False),
    ]
)

STORED_TABLES = {
    "supplier_products": SUPPLIER_PRODUCTS,
    "listings": LISTINGS,
    "completed_orders": COMPLETED_ORDERS,
    "statement_lines": STATEMENT_LINES,
}


def ddl(columns: list[tuple[str, str, bool]]) -> str:
    """Column list as a DDL string, NOT NULL included."""
    return ", ".join(f"{name} {dtype}" + ("" if nullable else " NOT NULL") for name, dtype, nullable in columns)


def schema_of(table: str) -> StructType:
    """The Spark schema of a stored table."""
    return StructType.fromDDL(ddl(STORED_TABLES[table]))


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table stored as ``<folder>/<name>.parquet``: a file, or a folder of parts and loads."""
    return spark.read.option("recursiveFileLookup", "true").parquet(f"{folder.rstrip('/')}/{name}.parquet")


# Raw inputs as the loaders receive them: decoded workbook rows and stored pages.
SHEET_ROWS = (
    "source_filename string, store_name string, sheet_name string, sheet_index int, row_index int, "
    "headers array<string>, cells array<string>"
)
# Sheet rows of exports of all kinds as they arrive.
EXPORT_ARRIVALS = f"export_kind string, arrived_at timestamp, {SHEET_ROWS}"
COLLECTION_PAGES = "crawl_id string, fetched_at timestamp, category_slug string, page int, url string, html string"
