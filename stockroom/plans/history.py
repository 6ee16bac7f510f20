"""Jobs about change over time: catalog diffs, price and stock changes, repeated loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockroom.operators import history
from stockroom.session import use_utc
from stockroom.tables import read_table


def _read(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    use_utc(spark)
    return [read_table(spark, folder, name) for name in names]


def catalog_run_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Products new, vanished or changed between the two latest scrapes."""
    (products,) = _read(spark, folder, "supplier_products")
    return history.catalog_run_diff(products)


CATALOG_RUN_DIFF_SQL = """
WITH t AS (SELECT DISTINCT scraped_at FROM supplier_products ORDER BY scraped_at DESC LIMIT 2),
b AS (SELECT max(scraped_at) AS t1, min(scraped_at) AS t0 FROM t HAVING count(*) = 2),
s AS (SELECT source_product_key, scraped_at, min(stock_status) AS st, min(price_now_num) AS pr
      FROM supplier_products GROUP BY 1, 2),
n AS (SELECT s.* FROM s, b WHERE s.scraped_at = b.t1),
o AS (SELECT s.* FROM s, b WHERE s.scraped_at = b.t0)
SELECT coalesce(n.source_product_key, o.source_product_key) AS source_product_key,
       CASE WHEN o.source_product_key IS NULL THEN 'new' WHEN n.source_product_key IS NULL THEN 'vanished'
            ELSE 'changed' END AS change,
       o.st AS previous_status, n.st AS stock_status, o.pr AS previous_price, n.pr AS price_now_num
FROM n FULL OUTER JOIN o ON n.source_product_key = o.source_product_key
WHERE o.source_product_key IS NULL OR n.source_product_key IS NULL
   OR n.st IS DISTINCT FROM o.st OR n.pr IS DISTINCT FROM o.pr
"""


def supplier_price_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Every current-price change between a product's consecutive scrapes."""
    (products,) = _read(spark, folder, "supplier_products")
    return history.supplier_price_changes(products)


_PER_SCRAPE = """
WITH s AS (SELECT source_product_key, scraped_at, min(stock_status) AS stock_status, min(price_now_num) AS price_now_num
           FROM supplier_products GROUP BY 1, 2),
w AS (SELECT *, lag(scraped_at) OVER k AS previous_scraped_at, lag(stock_status) OVER k AS previous_status,
             lag(price_now_num) OVER k AS previous_price
      FROM s WINDOW k AS (PARTITION BY source_product_key ORDER BY scraped_at))
"""

SUPPLIER_PRICE_CHANGES_SQL = (
    _PER_SCRAPE
    + """SELECT source_product_key, scraped_at, previous_scraped_at, previous_price, price_now_num,
       CASE WHEN previous_price <> 0 THEN CAST(price_now_num AS DOUBLE) / CAST(previous_price AS DOUBLE) - 1 END
         AS change_ratio
FROM w WHERE previous_scraped_at IS NOT NULL AND price_now_num IS DISTINCT FROM previous_price"""
)


def stock_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Stock status changes between a product's consecutive scrapes."""
    (products,) = _read(spark, folder, "supplier_products")
    return history.stock_changes(products)


STOCK_CHANGES_SQL = (
    _PER_SCRAPE
    + """SELECT source_product_key, scraped_at, previous_scraped_at, previous_status, stock_status,
       CASE WHEN stock_status = 'InStock' THEN 'restocked' WHEN stock_status = 'OutOfStock' THEN 'sold_out'
            ELSE 'unknown' END AS change_type
FROM w WHERE previous_scraped_at IS NOT NULL AND stock_status IS DISTINCT FROM previous_status"""
)


def stockout_spells(spark: SparkSession, folder: str) -> DataFrame:
    """How long each supplier product was sold out, spell by spell."""
    (products,) = _read(spark, folder, "supplier_products")
    return history.stockout_spells(products)


STOCKOUT_SPELLS_SQL = """
WITH s AS (SELECT source_product_key, scraped_at, min(stock_status) AS st FROM supplier_products GROUP BY 1, 2),
n AS (SELECT *, lead(scraped_at) OVER k AS next_at, row_number() OVER k AS place FROM s
      WINDOW k AS (PARTITION BY source_product_key ORDER BY scraped_at)),
o AS (SELECT *, place - row_number() OVER (PARTITION BY source_product_key ORDER BY scraped_at) AS spell
      FROM n WHERE st = 'OutOfStock')
SELECT source_product_key, min(scraped_at) AS started_at, max(scraped_at) AS ended_at, count(*) AS scrapes,
       arg_max_null(next_at, scraped_at) AS back_at,
       (epoch_us(arg_max_null(next_at, scraped_at)) - epoch_us(min(scraped_at))) / 86400000000.0 AS days_out
FROM o GROUP BY source_product_key, spell
"""


def repeated_loads(spark: SparkSession, folder: str) -> DataFrame:
    """Loads that repeat an earlier load's content exactly."""
    names = ["listings", "completed_orders", "statement_lines"]
    return history.repeated_loads(dict(zip(names, _read(spark, folder, *names))))


_CONTENT = """
SELECT 'TABLE' AS table_name, import_run_id, min(imported_at) AS imported_at, count(*) AS row_count,
       list_sort(list(json_merge_patch(to_json(t),
         '{"import_run_id": null, "imported_at": null, "record_loaded_at": null, "raw_payload": null}'))) AS content
FROM TABLE t GROUP BY import_run_id
"""

REPEATED_LOADS_SQL = (
    "WITH l AS ("
    + " UNION ALL ".join(_CONTENT.replace("TABLE", t) for t in ("listings", "completed_orders", "statement_lines"))
    + """), r AS (
  SELECT *, first_value(import_run_id) OVER k AS first_run_id, row_number() OVER k AS n
  FROM l WINDOW k AS (PARTITION BY table_name, content ORDER BY imported_at, import_run_id))
SELECT table_name, import_run_id AS run_id, imported_at, first_run_id, row_count FROM r WHERE n > 1"""
)
