"""Jobs on how listings sell and on what the marketplace paid for it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockroom.operators import sales, settlements
from stockroom.plans.sql_fragments import COMPLETED_LINES, DEDUPED_ORDERS, ORDER_STATEMENTS
from stockroom.session import use_utc
from stockroom.tables import read_table


def _read(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    use_utc(spark)
    return [read_table(spark, folder, name) for name in names]


def reconcile_settlements(spark: SparkSession, folder: str) -> DataFrame:
    """Orders paid short, over or not at all."""
    return settlements.reconcile_settlements(*_read(spark, folder, "completed_orders", "statement_lines"))


RECONCILE_SETTLEMENTS_SQL = (
    """
WITH owed AS (
  SELECT store_name, order_number, true AS known,
         sum(CASE WHEN lower(trim(status, ' ')) = 'completed'
                  THEN coalesce(sold_qty * deal_price, 0) - coalesce(discount, 0) ELSE 0 END) AS due
  FROM (SELECT DISTINCT * FROM ("""
    + DEDUPED_ORDERS
    + """)) GROUP BY 1, 2),
paid AS (
  SELECT trim(store_name, ' ') AS store_name, trim(order_sn, ' ') AS order_number, true AS named,
         sum(coalesce(complete_amount, 0)) AS settled, sum(coalesce(settlement_payable, 0)) AS payable
  FROM (SELECT DISTINCT * FROM ("""
    + ORDER_STATEMENTS
    + """)) GROUP BY 1, 2),
amounts AS (
  SELECT CASE WHEN known THEN o.store_name ELSE p.store_name END AS store_name,
         CASE WHEN known THEN o.order_number ELSE p.order_number END AS order_number, known, named,
         CAST(coalesce(due, 0) AS DECIMAL(38,6)) AS due_amount, CAST(coalesce(settled, 0) AS DECIMAL(38,6)) AS settled_amount,
         CAST(coalesce(payable, 0) AS DECIMAL(38,6)) AS payable
  FROM owed o FULL JOIN paid p ON o.store_name = p.store_name AND o.order_number = p.order_number)
SELECT store_name, order_number, due_amount, settled_amount, payable, settled_amount - due_amount AS difference,
       CASE WHEN known IS NULL THEN 'unknown_order'
            WHEN named IS NULL AND due_amount <> 0 THEN 'unsettled'
            WHEN named IS NULL OR settled_amount = due_amount THEN 'ok'
            WHEN settled_amount < due_amount THEN 'short' ELSE 'over' END AS verdict
FROM amounts
"""
)


def sales_by_price(spark: SparkSession, folder: str) -> DataFrame:
    """How fast each listing sold at each price it has had."""
    return sales.sales_by_price(*_read(spark, folder, "listings", "completed_orders"))


SALES_BY_PRICE_SQL = (
    """
WITH imports AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY store_name, sku_id, imported_at
      ORDER BY marketplace, listing_id, vendor_product_id, title, listing_url, selling_price, fbk_inventory, non_fbk_inventory, status) AS rn
    FROM listings WHERE sku_id <> '') WHERE rn = 1),
spans AS (
  SELECT store_name, sku_id, selling_price, status, imported_at AS a,
         lead(imported_at) OVER (PARTITION BY store_name, sku_id ORDER BY imported_at) AS b FROM imports),
l AS ("""
    + COMPLETED_LINES
    + """),
each_span AS (
  SELECT s.store_name, s.sku_id, s.selling_price, s.a,
         epoch_us(coalesce(s.b, greatest(s.a, (SELECT max(order_time) FROM completed_orders)))) - epoch_us(s.a) AS micros,
         (SELECT coalesce(sum(l.sold_qty), 0) FROM l WHERE l.store_name = s.store_name AND l.sku_id = s.sku_id
            AND l.order_time >= s.a AND (s.b IS NULL OR l.order_time < s.b)) AS units
  FROM spans s WHERE status = 'ACTIVE' AND selling_price IS NOT NULL)
SELECT store_name, sku_id, selling_price, sum(micros) / 86400000000.0 AS days, CAST(sum(units) AS BIGINT) AS units,
       CASE WHEN sum(micros) > 0 THEN sum(units) / (sum(micros) / 86400000000.0) END AS units_per_day
FROM each_span GROUP BY 1, 2, 3
"""
)


def demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly unit sales of each SKU for the next four weeks, tested on the last four."""
    return sales.demand_forecast(*_read(spark, folder, "completed_orders"))
