"""Current state of append-only tables: latest row per key, latest run, current listings.

Stored tables are logs of loads, so "current" is always computed. The latest row per
key is a ``row_number() == 1`` window: Spark plans it with a group limit on both
sides of the shuffle, so each map task ships at most one row per key and a hot key
cannot pile its whole history into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockroom.functions.text import contains_brand, display_label, listing_match_key, supplier_match_key
from stockroom.shop import DEFAULT_PROFILE, ShopProfile
from stockroom.tables import STORED_TABLES


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Newest row per key: the first row of each key under ``order``.

    ``order`` should end in enough columns to make the pick deterministic.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def table_order(table: str, last: str) -> list[Column]:
    """How rows tied for latest are told apart: by the stored columns after the run id, up to ``last``, nulls last.

    Up to the last column that a result shows, so that reruns give the same rows and wide columns behind it stay unread.
    """
    names = [name for name, _, _ in STORED_TABLES[table]]
    return [F.col(name).asc_nulls_last() for name in names[1 : names.index(last) + 1]]


def rows_at_latest(df: DataFrame, keys: Sequence[str], ts: str) -> DataFrame:
    """All rows whose ``ts`` equals the greatest ``ts`` of their key (repeats kept).

    ``rank() == 1`` also gets the group-limit treatment, so only each map task's
    newest rows per key are shuffled.
    """
    w = Window.partitionBy(*keys).orderBy(F.col(ts).desc())
    return df.withColumn("_rk", F.rank().over(w)).filter(F.col("_rk") == 1).drop("_rk")


def latest_run(products: DataFrame, ts: str = "scraped_at") -> DataFrame:
    """Rows stamped with the table-wide greatest ``ts``: a one-row aggregate joined back.

    The aggregate is a single row, so the join broadcasts a fixed-size side.
    """
    newest = products.agg(F.max(ts).alias("_latest"))
    return products.join(F.broadcast(newest), F.col(ts) == F.col("_latest"), "left_semi")


def _latest_products(products: DataFrame) -> DataFrame:
    # A product can be shown in two categories in one scrape.
    order = [F.col("scraped_at").desc(), *table_order("supplier_products", "stock_status")]
    return latest_per_key(products, ["source_product_key"], order)


def latest_products(products: DataFrame) -> DataFrame:
    """Latest row per source_product_key, whatever its title (products never delete)."""
    return _latest_products(products)


def current_catalog(products: DataFrame, in_stock_only: bool = False, profile: ShopProfile = DEFAULT_PROFILE) -> DataFrame:
    """Latest state of every supplier product with a title, with display title and match key.

    The latest row is chosen first and the title filter applied after, so a product
    whose newest row lacks a title is absent even when older rows have one.
    """
    latest = _latest_products(products).filter(F.col("title").isNotNull())
    if in_stock_only:
        latest = latest.filter(F.col("stock_status") == "InStock")
    return latest.select(
        "source_product_key",
        "scraped_at",
        "category",
        "product_url",
        F.lit(profile.brand_label).alias("brand"),
        display_label("title").alias("display_title"),
        supplier_match_key("title").alias("match_key"),
        "price_now_num",
        "stock_status",
        "title",
    )


def brand_listings(listings: DataFrame, profile: ShopProfile = DEFAULT_PROFILE) -> DataFrame:
    """The latest branded listing per sku_id, as the delist and reactivate report sees it.

    The brand filter runs before ranking, and the rank is per sku_id alone, so stores
    share a rank and every '' SKU collapses to one row. A SKU retitled away from the
    brand keeps its last branded row.
    """
    branded = listings.filter(contains_brand("title", profile.brand))
    latest = latest_per_key(branded, ["sku_id"], [F.col("record_loaded_at").desc(), *table_order("listings", "status")])
    return latest.select(
        "listing_id",
        "sku_id",
        F.col("title").alias("listing_title"),
        listing_match_key("title").alias("listing_shortened_title"),
        F.concat_ws("", F.lit(profile.listing_url_prefix), F.col("listing_id")).alias("listing_url"),
        "selling_price",
        "status",
        "store_name",
        "record_loaded_at",
    )


def latest_listings(listings: DataFrame) -> DataFrame:
    """The newest stored row of every listing per (store_name, sku_id), any brand; '' and NULL SKUs dropped."""
    keyed = listings.filter(F.coalesce(F.col("sku_id"), F.lit("")) != "")
    return latest_per_key(keyed, ["store_name", "sku_id"], [F.col("imported_at").desc(), *table_order("listings", "status")])


def current_listings(listings: DataFrame) -> DataFrame:
    """Current state of every listing per (store_name, sku_id), without its stock."""
    return latest_listings(listings).select(
        "store_name",
        "sku_id",
        "listing_id",
        "vendor_product_id",
        "title",
        "listing_url",
        "selling_price",
        "status",
        "imported_at",
    )
