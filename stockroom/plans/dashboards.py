"""The seller's two dashboards: what needs doing today, and what the shop earns."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.operators import finance, mapping, pricing, reconcile
from stockroom.shop import DEFAULT_PROFILE, DEFAULT_RULES, PricingRules, ShopProfile
from stockroom.streaming import refresh
from stockroom.tables import read_table

#: The finance dashboard's cards, as ``finance.finance_summary`` names them.
FINANCE_CARDS = ("gross_sales", "est_net_profit", "platform_fees", "fines", "ds_processing_fees", "shipping_fees")


def dashboard_cards(
    spark: SparkSession, folder: str, mappings: str | None = None, rules: PricingRules = DEFAULT_RULES, profile: ShopProfile = DEFAULT_PROFILE, fee_sign: int = 1
) -> DataFrame:
    """Every card of both dashboards from the stored tables in ``folder``: ``dashboard, card, value``; a total of nothing is 0.

    ``mappings``: the folder of the reviewed mapping files, if it is another.
    """
    products, listings, orders, statements = (read_table(spark, folder, t) for t in ("supplier_products", "listings", "completed_orders", "statement_lines"))
    identity = mapping.resolve_sku_identity(listings, products, *(read_table(spark, mappings or folder, t) for t in ("sku_listing_map", "sku_source_map")))
    counts = pricing.action_counts(
        reconcile.inventory_actions(products, listings, profile),
        reconcile.products_not_posted(products, listings, profile),
        pricing.price_updates(identity, rules),
    )
    operational = counts.select(F.lit("operational").alias("dashboard"), F.col("action_type").alias("card"), F.col("item_count").cast("double").alias("value"))
    totals = finance.finance_summary(finance.order_profit(orders, statements, identity, fee_sign), statements, fee_sign)
    cards = F.array(*(F.struct(F.lit(c).alias("card"), F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias("value")) for c in FINANCE_CARDS))
    return operational.union(totals.select(F.lit("finance"), F.inline(cards)))


def refresh_dashboards(
    spark: SparkSession, landing: str, warehouse: str, checkpoint: str, mappings: str, quiet: dt.timedelta = refresh.QUIET, profile: ShopProfile = DEFAULT_PROFILE
) -> DataFrame:
    """Load all complete exports and crawls that have arrived, then fill the dashboards from the warehouse.

    Exports of all kinds land in ``<landing>/export_arrivals``, crawls in ``<landing>/collection_pages``. Loads may arrive in any order,
    in parts and repeatedly: each counts by its own time of arrival.
    """
    refresh.incremental_refresh(spark, landing, warehouse, checkpoint, profile=profile, quiet=quiet, feeds=refresh.MIXED_FEEDS)
    return dashboard_cards(spark, warehouse, mappings, profile=profile)
