"""Reports users run after each refresh: latest scrape, recent orders, stock, load counts, keys."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from stockroom.operators import reports
from stockroom.plans.sql_fragments import DISPLAY_LABEL, LISTING_KEY, SUPPLIER_KEY, on
from stockroom.session import use_utc
from stockroom.tables import read_table


def _read(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    use_utc(spark)
    return [read_table(spark, folder, name) for name in names]


def latest_run(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the most recent catalog scrape."""
    (products,) = _read(spark, folder, "supplier_products")
    return reports.latest_scrape(products)


_LATEST_RUN = """
SELECT scrape_run_id, scraped_at, source_product_key, category, product_url, title, price_now_num, stock_status
FROM supplier_products WHERE scraped_at = (SELECT max(scraped_at) FROM supplier_products)
"""
LATEST_RUN_SQL = _LATEST_RUN


def latest_products(spark: SparkSession, folder: str, n: int = 50) -> DataFrame:
    """First 50 rows of the latest scrape in title order."""
    (products,) = _read(spark, folder, "supplier_products")
    return reports.latest_products(products, n)


LATEST_PRODUCTS_SQL = (
    "SELECT * FROM ("
    + _LATEST_RUN
    + """) ORDER BY title ASC NULLS LAST, source_product_key ASC NULLS LAST, category ASC NULLS LAST,
  product_url ASC NULLS LAST, price_now_num ASC NULLS LAST, stock_status ASC NULLS LAST LIMIT 50"""
)


def recent_orders(spark: SparkSession, folder: str, n: int = 100) -> DataFrame:
    """The 100 most recently completed order lines, newest first."""
    (orders,) = _read(spark, folder, "completed_orders")
    return reports.recent_orders(orders, n)


RECENT_ORDERS_SQL = """
SELECT order_number, sku_title, sold_qty, deal_price, sold_qty * deal_price AS gross_sales, status, complete_time
FROM completed_orders
ORDER BY complete_time DESC NULLS FIRST, order_number ASC NULLS LAST, sku_title ASC NULLS LAST,
  sold_qty ASC NULLS LAST, deal_price ASC NULLS LAST, status ASC NULLS LAST
LIMIT 100
"""


def stock_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Products and in-stock products per category in the latest scrape."""
    (products,) = _read(spark, folder, "supplier_products")
    return reports.stock_by_category(products)


STOCK_BY_CATEGORY_SQL = (
    "SELECT category, count(*) AS product_count, count(*) FILTER (WHERE stock_status = 'InStock') AS in_stock FROM ("
    + _LATEST_RUN
    + ") GROUP BY category"
)


def load_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts per stored table and per load."""
    tables = {}
    for name in ("supplier_products", "listings", "completed_orders", "statement_lines"):
        try:
            (tables[name],) = _read(spark, folder, name)
        except AnalysisException as error:  # an absent table has no loads
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
    return reports.load_counts(tables)


LOAD_COUNTS_SQL = """
SELECT 'supplier_products' AS table_name, scrape_run_id AS run_id, min(scraped_at) AS run_at, count(*) AS row_count
FROM supplier_products GROUP BY scrape_run_id
UNION ALL SELECT 'listings', import_run_id, min(imported_at), count(*) FROM listings GROUP BY import_run_id
UNION ALL SELECT 'completed_orders', import_run_id, min(imported_at), count(*) FROM completed_orders GROUP BY import_run_id
UNION ALL SELECT 'statement_lines', import_run_id, min(imported_at), count(*) FROM statement_lines GROUP BY import_run_id
"""


def prefix_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Match keys of all supplier and listing titles, with collision counts."""
    products, listings = _read(spark, folder, "supplier_products", "listings")
    return reports.prefix_keys(products, listings)


PREFIX_KEYS_SQL = (
    """
WITH t AS (
  SELECT DISTINCT 'supplier' AS side, title, """
    + on(SUPPLIER_KEY, "title")
    + """ AS match_key FROM supplier_products WHERE title IS NOT NULL
  UNION ALL
  SELECT DISTINCT 'listing' AS side, title, """
    + on(LISTING_KEY, "title")
    + """ AS match_key FROM listings WHERE title IS NOT NULL)
SELECT side, title, match_key, count(*) OVER (PARTITION BY side, match_key) AS titles_sharing_key FROM t
"""
)


def display_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct product title, title-cased for display."""
    (products,) = _read(spark, folder, "supplier_products")
    return reports.display_labels(products)


DISPLAY_LABELS_SQL = (
    "SELECT title, "
    + on(DISPLAY_LABEL, "title")
    + " AS display_title FROM (SELECT DISTINCT title FROM supplier_products WHERE title IS NOT NULL)"
)
