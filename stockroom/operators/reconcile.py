"""Reconcile the supplier catalog with marketplace listings.

Both sides are reduced to current state first (one row per product, one per SKU),
then joined once on the lossy 18-character title key. The join keeps fan-out:
products that share a key all match, which is what the seller's report shows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockroom.functions.text import contains_brand, listing_match_key
from stockroom.operators.snapshots import brand_listings, current_catalog
from stockroom.session import materialize
from stockroom.shop import DEFAULT_PROFILE, ShopProfile

ACTION_COLUMNS = [
    "listing_id",
    "sku_id",
    "listing_title",
    "supplier_title",
    "listing_url",
    "supplier_url",
    "status",
    "supplier_shortened_title",
    "listing_shortened_title",
]

OUT_OF_STOCK = "OOS"
NOT_ACTIVE = "Not Active"
NOT_POSTED = "Not Posted"
NO_ACTION = "No Action"


def needed_action(stock: F.Column, status: F.Column) -> F.Column:
    """'OOS' for exactly ACTIVE listings of out-of-stock products, 'Not Active' for
    inactive listings (any case) of in-stock products, else NULL."""
    return (
        F.when((stock == "OutOfStock") & (status == "ACTIVE"), F.lit(OUT_OF_STOCK))
        .when((stock == "InStock") & F.lower(status).contains("inactive"), F.lit(NOT_ACTIVE))
    )


def inventory_actions(products: DataFrame, listings: DataFrame, profile: ShopProfile = DEFAULT_PROFILE) -> DataFrame:
    """Branded listings to delist (supplier out of stock) or reactivate (stock is back).

    The two cases are disjoint, so one join and a ``when`` replace a union of two joins.
    """
    catalog = current_catalog(products, profile=profile).filter(F.col("stock_status").isin("OutOfStock", "InStock"))
    branded = brand_listings(listings, profile).filter(
        (F.col("status") == "ACTIVE") | F.lower(F.col("status")).contains("inactive")
    )
    joined = branded.join(catalog, branded["listing_shortened_title"] == catalog["match_key"], "inner")
    return (
        joined.select(
            "listing_id",
            "sku_id",
            "listing_title",
            F.col("display_title").alias("supplier_title"),
            "listing_url",
            F.col("product_url").alias("supplier_url"),
            "status",
            F.col("match_key").alias("supplier_shortened_title"),
            "listing_shortened_title",
            needed_action(F.col("stock_status"), F.col("status")).alias("action_type"),
        )
        .filter(F.col("action_type").isNotNull())
    )


def listings_to_delist(products: DataFrame, listings: DataFrame, profile: ShopProfile = DEFAULT_PROFILE) -> DataFrame:
    """Exactly-ACTIVE branded listings whose matched current product is out of stock."""
    actions = inventory_actions(products, listings, profile)
    return actions.filter(F.col("action_type") == OUT_OF_STOCK).select(*ACTION_COLUMNS)


def listings_to_reactivate(products: DataFrame, listings: DataFrame, profile: ShopProfile = DEFAULT_PROFILE) -> DataFrame:
    """Branded listings with an inactive status whose matched current product is in stock."""
    actions = inventory_actions(products, listings, profile)
    return actions.filter(F.col("action_type") == NOT_ACTIVE).select(*ACTION_COLUMNS)


def branded_listing_keys(listings: DataFrame, profile: ShopProfile = DEFAULT_PROFILE) -> DataFrame:
    """Distinct match keys of every branded listing in any snapshot and store.

    The distinct is partially aggregated on the map side, so the shuffle carries at
    most one row per key per task.
    """
    return (
        listings.filter(contains_brand("title", profile.brand))
        .select(listing_match_key("title").alias("listing_key"))
        .distinct()
    )


def products_not_posted(products: DataFrame, listings: DataFrame, profile: ShopProfile = DEFAULT_PROFILE) -> DataFrame:
    """In-stock current products whose key matches no branded listing, ever.

    Written as an anti join: the optimizer does not turn ``LEFT JOIN ... IS NULL``
    into one by itself.
    """
    catalog = current_catalog(products, in_stock_only=True, profile=profile)
    keys = branded_listing_keys(listings, profile)
    return catalog.join(keys, catalog["match_key"] == keys["listing_key"], "left_anti").select(
        F.col("product_url").alias("supplier_url"),
        "category",
        F.col("display_title").alias("supplier_title"),
        F.col("price_now_num").alias("current_price"),
    )


def inventory_status(products: DataFrame, listings: DataFrame, profile: ShopProfile = DEFAULT_PROFILE) -> DataFrame:
    """Current products and latest branded listings side by side, each pairing labelled.

    Unmatched products and listings stay; unmatched products are 'Not Posted' when in
    stock and matching no branded listing in any snapshot.

    An inner join and an anti join for each side, not a full outer join: titles that share their
    first words can make one key hot, and only these joins are split where that happens.
    """
    catalog = current_catalog(products, profile=profile)
    branded = materialize(brand_listings(listings, profile))
    keys = branded_listing_keys(listings, profile).withColumn("_ever_listed", F.lit(True))
    catalog = catalog.join(keys, catalog["match_key"] == keys["listing_key"], "left").drop("listing_key")
    catalog = materialize(catalog)
    same = F.col("match_key") == F.col("listing_shortened_title")
    joined = (
        catalog.join(branded, same)
        .unionByName(catalog.join(branded, same, "left_anti"), allowMissingColumns=True)
        .unionByName(branded.join(catalog, same, "left_anti"), allowMissingColumns=True)
    )
    has_product = F.col("source_product_key").isNotNull()
    has_listing = F.col("listing_shortened_title").isNotNull()
    action = (
        F.when(has_product & has_listing, F.coalesce(needed_action(F.col("stock_status"), F.col("status")), F.lit(NO_ACTION)))
        .when(
            has_product & (F.col("stock_status") == "InStock") & F.col("_ever_listed").isNull(),
            F.lit(NOT_POSTED),
        )
        .otherwise(F.lit(NO_ACTION))
    )
    return joined.select(
        "source_product_key",
        F.col("display_title").alias("supplier_title"),
        "stock_status",
        "sku_id",
        "listing_id",
        "listing_title",
        "status",
        F.coalesce(F.col("match_key"), F.col("listing_shortened_title")).alias("match_key"),
        action.alias("action_type"),
    )
