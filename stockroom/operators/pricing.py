"""Pricing formula, proposed prices for unposted products, price updates and card counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockroom.shop import DEFAULT_RULES, PricingRules

RATE = "decimal(4,2)"
PRICE = "decimal(38,6)"


def commission_rate(category: Column, rules: PricingRules = DEFAULT_RULES) -> Column:
    """The phone rate for the named phone categories (exact match), else the default rate."""
    return (
        F.when(category.isin(*rules.phone_categories), F.lit(rules.phone_rate).cast(RATE))
        .otherwise(F.lit(rules.default_rate).cast(RATE))
    )


def proposed_price(cost: Column, rate: Column, rules: PricingRules = DEFAULT_RULES) -> Column:
    """ceil((cost + DS fee + errand fee + profit floor) / (1 - rate)), exact decimal."""
    base = cost + F.lit(rules.ds_fee).cast("decimal(10,0)") + F.lit(rules.errand_fee).cast("decimal(10,0)") + F.lit(
        rules.profit_floor
    ).cast("decimal(10,0)")
    return F.ceil(base / (F.lit(1).cast("decimal(1,0)") - rate)).cast(PRICE)


def projected_profit(price: Column, cost: Column, rate: Column, rules: PricingRules = DEFAULT_RULES) -> Column:
    """price * (1 - rate) - cost - (DS fee + errand fee), exact decimal with 6 places."""
    fees = F.lit(rules.ds_fee).cast("decimal(10,0)") + F.lit(rules.errand_fee).cast("decimal(10,0)")
    return (price * (F.lit(1).cast("decimal(1,0)") - rate) - cost - fees).cast(PRICE)


def propose_prices(not_posted: DataFrame, rules: PricingRules = DEFAULT_RULES) -> DataFrame:
    """Price and profit for never-posted in-stock products costing at most the cap."""
    rows = not_posted.filter(
        F.col("current_price").isNotNull() & (F.col("current_price") <= F.lit(rules.max_cost).cast("decimal(24,6)"))
    ).select("supplier_url", "category", "supplier_title", F.col("current_price").alias("cost"))
    rows = rows.withColumn("commission_rate", commission_rate(F.col("category"), rules))
    rows = rows.withColumn("proposed_price", proposed_price(F.col("cost"), F.col("commission_rate"), rules))
    return rows.withColumn(
        "projected_profit", projected_profit(F.col("proposed_price"), F.col("cost"), F.col("commission_rate"), rules)
    )


def price_updates(identity: DataFrame, rules: PricingRules = DEFAULT_RULES) -> DataFrame:
    """Active, in-stock mapped listings whose selling price differs from the formula's."""
    rows = identity.filter(
        (F.col("status") == "ACTIVE")
        & (F.col("supplier_stock_status") == "InStock")
        & F.col("supplier_price_now").isNotNull()
        & F.col("selling_price").isNotNull()
    )
    rate = commission_rate(F.col("supplier_category"), rules)
    rows = rows.withColumn("proposed_price", proposed_price(F.col("supplier_price_now"), rate, rules))
    return rows.filter(F.col("selling_price") != F.col("proposed_price")).select(
        "store_name",
        "sku_id",
        "internal_sku_id",
        "source_product_key",
        "selling_price",
        "proposed_price",
        (F.col("proposed_price") - F.col("selling_price")).cast(PRICE).alias("price_difference"),
    )


def listing_margin(branded: DataFrame, catalog: DataFrame, rules: PricingRules = DEFAULT_RULES) -> DataFrame:
    """Each branded listing's selling price against its supplier product's cost and the pricing rule's floor.

    ``branded`` and ``catalog`` are the brand_listings and current_catalog results. Many products can share a match
    key; the one with the least floor counts, found per key before the join, so no listing meets them all.
    """
    rate = commission_rate(F.col("category"), rules)
    priced = catalog.filter(F.col("price_now_num").isNotNull()).select(
        "match_key",
        F.struct(
            proposed_price(F.col("price_now_num"), rate, rules).alias("floor_price"),
            "source_product_key",
            F.col("price_now_num").alias("cost"),
            rate.alias("rate"),
        ).alias("_match"),
    )
    cheapest = priced.groupBy("match_key").agg(F.min("_match").alias("_match"))
    selling = F.col("selling_price")
    return branded.join(cheapest, F.col("listing_shortened_title") == F.col("match_key"), "left").select(
        "sku_id",
        "listing_id",
        "store_name",
        "listing_title",
        "status",
        "selling_price",
        "_match.source_product_key",
        "_match.cost",
        "_match.floor_price",
        projected_profit(selling, F.col("_match.cost"), F.col("_match.rate"), rules).alias("profit"),
    ).withColumn(
        "verdict",
        F.when(F.col("profit") < 0, "loss").when(selling < F.col("floor_price"), "below_floor").when(F.col("profit").isNotNull(), "ok"),
    )


def action_counts(actions: DataFrame, not_posted: DataFrame, updates: DataFrame) -> DataFrame:
    """Items behind each card: OOS, Not Active, Not Posted and Price Update, zeros included.

    One aggregate over the tagged union gives a single row; ``stack`` turns it into
    four rows, so no join and no fixed side input is needed.
    """
    tagged = (
        actions.select("action_type")
        .unionByName(not_posted.select(F.lit("Not Posted").alias("action_type")))
        .unionByName(updates.select(F.lit("Price Update").alias("action_type")))
    )
    counts = tagged.agg(
        *[F.count_if(F.col("action_type") == t).alias(f"c{i}") for i, t in enumerate(["OOS", "Not Active", "Not Posted", "Price Update"])]
    )
    return counts.select(
        F.expr("stack(4, 'OOS', c0, 'Not Active', c1, 'Not Posted', c2, 'Price Update', c3) AS (action_type, item_count)")
    )
