"""Reports, finance, mapping and history jobs against their SQL statements."""

from __future__ import annotations

import os

import pytest

from stockroom.plans import finance, history, mapping, reports
from tests.checking import assert_same_bag, duck
from tests.conftest import data_root

CASES = [
    (reports.latest_run, reports.LATEST_RUN_SQL),
    (reports.latest_products, reports.LATEST_PRODUCTS_SQL),
    (reports.recent_orders, reports.RECENT_ORDERS_SQL),
    (reports.stock_by_category, reports.STOCK_BY_CATEGORY_SQL),
    (reports.load_counts, reports.LOAD_COUNTS_SQL),
    (reports.prefix_keys, reports.PREFIX_KEYS_SQL),
    (reports.display_labels, reports.DISPLAY_LABELS_SQL),
    (finance.dedupe_order_lines, finance.DEDUPE_ORDER_LINES_SQL),
    (finance.dedupe_statement_lines, finance.DEDUPE_STATEMENT_LINES_SQL),
    (finance.order_profit, finance.ORDER_PROFIT_SQL),
    (finance.finance_summary, finance.FINANCE_SUMMARY_SQL),
    (finance.profit_by_sku, finance.PROFIT_BY_SKU_SQL),
    (finance.unsettled_orders, finance.UNSETTLED_ORDERS_SQL),
    (finance.unmatched_statement_rows, finance.UNMATCHED_STATEMENT_ROWS_SQL),
    (finance.statement_file_totals, finance.STATEMENT_FILE_TOTALS_SQL),
    (finance.sales_by_sku_week, finance.SALES_BY_SKU_WEEK_SQL),
    (finance.top_selling_skus, finance.TOP_SELLING_SKUS_SQL),
    (finance.return_rate_by_sku, finance.RETURN_RATE_BY_SKU_SQL),
    (finance.fee_rate_by_store_week, finance.FEE_RATE_BY_STORE_WEEK_SQL),
    (finance.monthly_profit_and_loss, finance.MONTHLY_PROFIT_AND_LOSS_SQL),
    (finance.reorder_list, finance.REORDER_LIST_SQL),
    (mapping.listing_margin, mapping.LISTING_MARGIN_SQL),
    (history.stockout_spells, history.STOCKOUT_SPELLS_SQL),
    (mapping.resolve_sku_identity, mapping.RESOLVE_SKU_IDENTITY_SQL),
    (mapping.unmapped_listings, mapping.UNMAPPED_LISTINGS_SQL),
    (mapping.mapping_conflicts, mapping.MAPPING_CONFLICTS_SQL),
    (mapping.propose_prices, mapping.PROPOSE_PRICES_SQL),
    (mapping.price_updates, mapping.PRICE_UPDATES_SQL),
    (mapping.action_counts, mapping.ACTION_COUNTS_SQL),
    (history.catalog_run_diff, history.CATALOG_RUN_DIFF_SQL),
    (history.supplier_price_changes, history.SUPPLIER_PRICE_CHANGES_SQL),
    (history.stock_changes, history.STOCK_CHANGES_SQL),
    (history.repeated_loads, history.REPEATED_LOADS_SQL),
]


@pytest.mark.parametrize("data", ["sf0.001", "odd", "sf0.01"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data, job, sql):
    folder = os.path.join(data_root(), data)
    assert_same_bag(job(spark, folder), duck(folder), sql)


def test_profit_by_sku_sums_to_summary(spark, sf_mid):
    from pyspark.sql import functions as F

    by_sku = finance.profit_by_sku(spark, sf_mid).agg(F.sum("gross_sales"), F.sum("est_net_profit")).first()
    summary = finance.finance_summary(spark, sf_mid).first()
    assert by_sku[0] == summary["gross_sales"]
    assert abs(by_sku[1] - summary["est_net_profit"]) < 1e-6 * max(1.0, abs(summary["est_net_profit"]))


def test_pricing_example(spark):
    from decimal import Decimal

    from pyspark.sql import functions as F

    from stockroom.operators import pricing

    df = spark.createDataFrame([(Decimal("1000"),)], "cost decimal(24,6)")
    for rate, price, profit in (("0.15", 1883, Decimal("350.55")), ("0.06", 1703, Decimal("350.82"))):
        r = F.lit(rate).cast("decimal(4,2)")
        p = pricing.proposed_price(F.col("cost"), r)
        row = df.select(p.alias("p"), pricing.projected_profit(p, F.col("cost"), r).alias("q")).first()
        assert row.p == price and row.q == profit
