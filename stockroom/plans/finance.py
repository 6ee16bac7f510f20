"""Finance jobs: current order and statement views, profit per line, headline figures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockroom.operators import finance, mapping
from stockroom.plans.sql_fragments import (
    COMPLETED_LINES,
    DEDUPED_ORDERS,
    DEDUPED_STATEMENTS,
    FEE_SHARES,
    LATEST_LISTINGS,
    ORDER_PROFIT,
    ORDER_STATEMENTS,
    RESOLVED_IDENTITY,
)
from stockroom.session import use_utc
from stockroom.tables import read_table

_PROFIT_INPUTS = ("completed_orders", "statement_lines", "listings", "supplier_products", "sku_listing_map", "sku_source_map")


def _read(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    use_utc(spark)
    return [read_table(spark, folder, name) for name in names]


def dedupe_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every order line from its newest import only."""
    (orders,) = _read(spark, folder, "completed_orders")
    return finance.dedupe_order_lines(orders)


DEDUPE_ORDER_LINES_SQL = "SELECT * EXCLUDE (raw_payload) FROM (" + DEDUPED_ORDERS + ")"


def dedupe_statement_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every statement file's rows from its newest import only."""
    (statements,) = _read(spark, folder, "statement_lines")
    return finance.dedupe_statement_lines(statements)


DEDUPE_STATEMENT_LINES_SQL = "SELECT * EXCLUDE (raw_payload) FROM (" + DEDUPED_STATEMENTS + ")"


def _profit(spark: SparkSession, folder: str, fee_sign: int) -> tuple[DataFrame, DataFrame]:
    orders, statements, listings, products, lmap, smap = _read(spark, folder, *_PROFIT_INPUTS)
    identity = mapping.resolve_sku_identity(listings, products, lmap, smap)
    return finance.order_profit(orders, statements, identity, fee_sign), statements


def order_profit(spark: SparkSession, folder: str, fee_sign: int = 1) -> DataFrame:
    """Net profit estimate per order line."""
    return _profit(spark, folder, fee_sign)[0]


ORDER_PROFIT_SQL = ORDER_PROFIT


def finance_summary(spark: SparkSession, folder: str, fee_sign: int = 1) -> DataFrame:
    """One row of headline finance figures."""
    profit, statements = _profit(spark, folder, fee_sign)
    return finance.finance_summary(profit, statements, fee_sign)


FINANCE_SUMMARY_SQL = (
    "WITH op AS ("
    + ORDER_PROFIT
    + "), st AS ("
    + ORDER_STATEMENTS
    + """)
SELECT (SELECT CAST(coalesce(sum(gross_sales), 0) AS DECIMAL(38,6)) FROM op) AS gross_sales,
       (SELECT sum(net_profit) FROM op) AS est_net_profit,
       (SELECT CAST(coalesce(sum(coalesce(commission, 0)), 0) AS DECIMAL(38,6)) FROM st) AS platform_fees,
       (SELECT CAST(coalesce(sum(coalesce(fine, 0)), 0) AS DECIMAL(38,6)) FROM st) AS fines,
       (SELECT CAST(coalesce(sum(coalesce(ds_processing_fee, 0)), 0) AS DECIMAL(38,6)) FROM st) AS ds_processing_fees,
       (SELECT CAST(coalesce(sum(coalesce(lite_shipping_fee, 0)), 0) AS DECIMAL(38,6)) FROM st) AS shipping_fees,
       (SELECT count(*) FROM op) AS lines
"""
)


def profit_by_sku(spark: SparkSession, folder: str, fee_sign: int = 1) -> DataFrame:
    """Gross sales and estimated net profit per SKU."""
    return finance.profit_by_sku(_profit(spark, folder, fee_sign)[0])


PROFIT_BY_SKU_SQL = (
    "SELECT sku_id, count(*) AS lines, CAST(sum(coalesce(sold_qty, 0)) AS BIGINT) AS units, "
    "CAST(sum(gross_sales) AS DECIMAL(38,6)) AS gross_sales, sum(fee_share) AS fee_share, "
    "sum(net_profit) AS est_net_profit FROM (" + ORDER_PROFIT + ") GROUP BY sku_id"
)


def unsettled_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Completed order lines that no statement mentions yet."""
    orders, statements = _read(spark, folder, "completed_orders", "statement_lines")
    return finance.unsettled_orders(orders, statements)


UNSETTLED_ORDERS_SQL = (
    "WITH l AS ("
    + COMPLETED_LINES
    + "), st AS ("
    + ORDER_STATEMENTS
    + """)
SELECT store_name, order_number, sku_id, sold_qty, deal_price, complete_time, sold_qty * deal_price AS gross_sales
FROM l WHERE NOT EXISTS (
  SELECT 1 FROM st WHERE trim(st.store_name, ' ') = l.store_name AND trim(st.order_sn, ' ') = l.order_number)
"""
)


def unmatched_statement_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Statement rows naming an order the order exports do not contain."""
    statements, orders = _read(spark, folder, "statement_lines", "completed_orders")
    return finance.unmatched_statement_rows(statements, orders)


UNMATCHED_STATEMENT_ROWS_SQL = (
    "WITH st AS ("
    + ORDER_STATEMENTS
    + """)
SELECT source_filename, sheet_name, store_name, order_sn, goods_id, complete_amount, settlement_payable
FROM st WHERE NOT EXISTS (
  SELECT 1 FROM completed_orders o
  WHERE o.store_name = trim(st.store_name, ' ') AND o.order_number = trim(st.order_sn, ' '))
"""
)


def statement_file_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Per statement file: loads, and order-row versus other-row totals."""
    (statements,) = _read(spark, folder, "statement_lines")
    return finance.statement_file_totals(statements)


STATEMENT_FILE_TOTALS_SQL = (
    "WITH cur AS (SELECT *, order_sn IS NOT NULL AND trim(order_sn, ' ') <> '' AS is_order FROM ("
    + DEDUPED_STATEMENTS
    + """)), loads AS (SELECT source_filename, count(DISTINCT import_run_id) AS loads FROM statement_lines GROUP BY 1)
SELECT l.source_filename, l.loads,
       count(*) FILTER (WHERE is_order) AS order_rows,
       count(*) FILTER (WHERE NOT is_order) AS other_rows,
       CAST(sum(complete_amount) FILTER (WHERE is_order) AS DECIMAL(38,6)) AS order_complete_amount,
       CAST(sum(commission) FILTER (WHERE is_order) AS DECIMAL(38,6)) AS order_commission,
       CAST(sum(settlement_payable) FILTER (WHERE is_order) AS DECIMAL(38,6)) AS order_settlement,
       CAST(sum(commission) FILTER (WHERE NOT is_order) AS DECIMAL(38,6)) AS other_commission,
       CAST(sum(settlement_payable) FILTER (WHERE NOT is_order) AS DECIMAL(38,6)) AS other_settlement,
       min(statement_start_date) AS statement_start_date, min(statement_end_date) AS statement_end_date
FROM loads l JOIN cur c ON l.source_filename IS NOT DISTINCT FROM c.source_filename
GROUP BY l.source_filename, l.loads
"""
)


def sales_by_sku_week(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly completed sales per SKU."""
    (orders,) = _read(spark, folder, "completed_orders")
    return finance.sales_by_sku_week(orders)


SALES_BY_SKU_WEEK_SQL = (
    "SELECT sku_id, CAST(date_trunc('week', complete_time) AS DATE) AS week_start, count(*) AS lines, "
    "count(DISTINCT {'s': store_name, 'o': order_number}) AS orders, "
    "CAST(sum(coalesce(sold_qty, 0)) AS BIGINT) AS units, "
    "CAST(sum(coalesce(sold_qty * deal_price, 0)) AS DECIMAL(38,6)) AS gross_sales FROM ("
    + COMPLETED_LINES
    + ") GROUP BY 1, 2"
)


def top_selling_skus(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The k best-selling SKUs by completed gross sales."""
    (orders,) = _read(spark, folder, "completed_orders")
    return finance.top_selling_skus(orders, k)


TOP_SELLING_SKUS_SQL = (
    "SELECT CAST(row_number() OVER (ORDER BY gross_sales DESC, sku_id ASC) AS INTEGER) AS rank, sku_id, gross_sales, "
    "units, orders FROM (SELECT sku_id, CAST(sum(coalesce(sold_qty * deal_price, 0)) AS DECIMAL(38,6)) AS gross_sales, "
    "CAST(sum(coalesce(sold_qty, 0)) AS BIGINT) AS units, "
    "count(DISTINCT {'s': store_name, 'o': order_number}) AS orders FROM ("
    + COMPLETED_LINES
    + ") WHERE sku_id IS NOT NULL GROUP BY sku_id) ORDER BY gross_sales DESC, sku_id ASC LIMIT 20"
)


def return_rate_by_sku(spark: SparkSession, folder: str) -> DataFrame:
    """Share of order lines returned or refunded per SKU."""
    (orders,) = _read(spark, folder, "completed_orders")
    return finance.return_rate_by_sku(orders)


RETURN_RATE_BY_SKU_SQL = (
    "SELECT *, CAST(returned_lines + refunded_lines AS DOUBLE) / lines AS return_rate FROM ("
    "SELECT sku_id, count(*) AS lines, count(*) FILTER (lower(trim(status, ' ')) = 'returned') AS returned_lines, "
    "count(*) FILTER (lower(trim(status, ' ')) = 'refunded') AS refunded_lines FROM (" + DEDUPED_ORDERS + ") GROUP BY 1)"
)


def fee_rate_by_store_week(spark: SparkSession, folder: str) -> DataFrame:
    """Statement fees as a share of completed gross sales per store and week."""
    return finance.fee_rate_by_store_week(*_read(spark, folder, "completed_orders", "statement_lines"))


FEE_RATE_BY_STORE_WEEK_SQL = (
    """
SELECT *, CASE WHEN gross_sales <> 0 THEN fees / CAST(gross_sales AS DOUBLE) END AS fee_rate FROM (
  SELECT store_name, CAST(date_trunc('week', complete_time) AS DATE) AS week_start,
         CAST(sum(gross_sales) AS DECIMAL(38,6)) AS gross_sales,
         CAST(coalesce(sum(gross_sales) FILTER (order_fees IS NOT NULL), 0) AS DECIMAL(38,6)) AS settled_sales,
         0 - sum(fee_share) AS fees
  FROM ("""
    + FEE_SHARES
    + ") WHERE lower(trim(status, ' ')) = 'completed' AND complete_time IS NOT NULL GROUP BY 1, 2)"
)


def monthly_profit_and_loss(spark: SparkSession, folder: str) -> DataFrame:
    """Profit and loss per store and month, at the supplier cost in force when each line was ordered."""
    return finance.monthly_profit_and_loss(*_read(spark, folder, "completed_orders", "statement_lines", "sku_costs"))


MONTHLY_PROFIT_AND_LOSS_SQL = (
    "WITH shares AS ("
    + FEE_SHARES
    + """), costs AS (
  SELECT sku_id AS cost_sku, cost_date, max(unit_cost) AS unit_cost FROM sku_costs WHERE unit_cost IS NOT NULL GROUP BY 1, 2),
l AS (
  SELECT s.*, coalesce(lower(trim(status, ' ')) IN ('returned', 'refunded'), false) AS back,
         coalesce(sold_qty, 0) * c.unit_cost AS cost
  FROM shares s ASOF LEFT JOIN costs c ON s.sku_id = c.cost_sku AND CAST(s.order_time AS DATE) >= c.cost_date)
SELECT store_name, CAST(date_trunc('month', complete_time) AS DATE) AS month,
       CAST(sum(gross_sales) AS DECIMAL(38,6)) AS gross_sales,
       CAST(coalesce(sum(gross_sales) FILTER (back), 0) AS DECIMAL(38,6)) AS returned_sales,
       CAST(coalesce(sum(cost) FILTER (NOT back), 0) AS DECIMAL(38,6)) AS cost_of_goods,
       CAST(coalesce(sum(gross_sales) FILTER (NOT back AND cost IS NULL), 0) AS DECIMAL(38,6)) AS uncosted_sales,
       sum(fee_share) AS fees,
       coalesce(sum(CASE WHEN back THEN fee_share
                         ELSE CAST(gross_sales AS DOUBLE) - CAST(cost AS DOUBLE) + fee_share END), 0) AS net_profit
FROM l GROUP BY 1, 2
"""
)


def reorder_list(spark: SparkSession, folder: str, window_days: int = 28, cover_days: int = 14) -> DataFrame:
    """Listings that sell out soon, with the units to reorder and whether the supplier has stock."""
    orders, _, listings, products, lmap, smap = _read(spark, folder, *_PROFIT_INPUTS)
    identity = mapping.resolve_sku_identity(listings, products, lmap, smap)
    return finance.reorder_list(listings, orders, identity, window_days, cover_days)


REORDER_LIST_SQL = (
    "WITH l AS ("
    + COMPLETED_LINES
    + "), sold AS (SELECT store_name, sku_id, CAST(sum(coalesce(sold_qty, 0)) AS BIGINT) AS units_sold FROM l "
    "WHERE complete_time > (SELECT max(complete_time) FROM l) - INTERVAL 28 DAYS GROUP BY 1, 2), ident AS ("
    + RESOLVED_IDENTITY
    + "), sup AS (SELECT store_name, sku_id, bool_or(supplier_stock_status = 'InStock') AS supplier_in_stock FROM ident GROUP BY 1, 2), "
    "cur AS (SELECT store_name, sku_id, title, status, CAST(coalesce(fbk_inventory, 0) + coalesce(non_fbk_inventory, 0) AS DECIMAL(38,6)) "
    "AS stock FROM ("
    + LATEST_LISTINGS
    + """))
SELECT cur.store_name, cur.sku_id, title, status, stock, units_sold, CAST(stock AS DOUBLE) * 28 / units_sold AS days_left,
       CAST(ceil(units_sold * 14 / 28.0 - CAST(stock AS DOUBLE)) AS BIGINT) AS reorder_units, supplier_in_stock
FROM cur JOIN sold USING (store_name, sku_id) JOIN sup USING (store_name, sku_id)
WHERE units_sold > 0 AND CAST(stock AS DOUBLE) * 28 / units_sold < 14
"""
)
