"""Jobs that reconcile the supplier catalog with the marketplace listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockroom.operators import action_history, reconcile, snapshots
from stockroom.plans.sql_fragments import BRAND_LISTINGS, CURRENT_CATALOG, LISTING_KEY, on
from stockroom.shop import DEFAULT_PROFILE, ShopProfile
from stockroom.session import use_utc
from stockroom.tables import read_table


def _read(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    use_utc(spark)
    return [read_table(spark, folder, name) for name in names]


def current_catalog(spark: SparkSession, folder: str, in_stock_only: bool = False, profile: ShopProfile = DEFAULT_PROFILE) -> DataFrame:
    """Latest state of every titled supplier product, with display title and match key."""
    (products,) = _read(spark, folder, "supplier_products")
    return snapshots.current_catalog(products, in_stock_only, profile).drop("title")


CURRENT_CATALOG_SQL = (
    "SELECT source_product_key, scraped_at, category, product_url, brand, display_title, match_key, "
    "price_now_num, stock_status FROM (" + CURRENT_CATALOG + ")"
)


def brand_listings(spark: SparkSession, folder: str, profile: ShopProfile = DEFAULT_PROFILE) -> DataFrame:
    """The latest branded listing per SKU, with rebuilt URL and match key."""
    (listings,) = _read(spark, folder, "listings")
    return snapshots.brand_listings(listings, profile)


BRAND_LISTINGS_SQL = BRAND_LISTINGS


def current_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Current state of every listing per store and SKU, whatever its brand."""
    (listings,) = _read(spark, folder, "listings")
    return snapshots.current_listings(listings)


def inventory_actions(spark: SparkSession, folder: str, profile: ShopProfile = DEFAULT_PROFILE) -> DataFrame:
    """Listings to delist ('OOS') and to reactivate ('Not Active')."""
    products, listings = _read(spark, folder, "supplier_products", "listings")
    return reconcile.inventory_actions(products, listings, profile)


_ACTION_PAIRS = (
    "WITH cur AS (" + CURRENT_CATALOG + "), bl AS (" + BRAND_LISTINGS + """)
SELECT b.listing_id, b.sku_id, b.listing_title, c.display_title AS supplier_title, b.listing_url,
       c.product_url AS supplier_url, b.status, c.match_key AS supplier_shortened_title,
       b.listing_shortened_title,
       CASE WHEN c.stock_status = 'OutOfStock' AND b.status = 'ACTIVE' THEN 'OOS' ELSE 'Not Active' END AS action_type
FROM bl b JOIN cur c ON c.match_key = b.listing_shortened_title
WHERE (c.stock_status = 'OutOfStock' AND b.status = 'ACTIVE')
   OR (c.stock_status = 'InStock' AND contains(lower(b.status), 'inactive'))
"""
)

INVENTORY_ACTIONS_SQL = _ACTION_PAIRS

_ACTION_COLUMNS = (
    "listing_id, sku_id, listing_title, supplier_title, listing_url, supplier_url, status, "
    "supplier_shortened_title, listing_shortened_title"
)


def listings_to_delist(spark: SparkSession, folder: str, profile: ShopProfile = DEFAULT_PROFILE) -> DataFrame:
    """Exactly-ACTIVE branded listings whose current supplier product is out of stock."""
    products, listings = _read(spark, folder, "supplier_products", "listings")
    return reconcile.listings_to_delist(products, listings, profile)


LISTINGS_TO_DELIST_SQL = f"SELECT {_ACTION_COLUMNS} FROM ({_ACTION_PAIRS}) WHERE action_type = 'OOS'"


def listings_to_reactivate(spark: SparkSession, folder: str, profile: ShopProfile = DEFAULT_PROFILE) -> DataFrame:
    """Inactive branded listings whose current supplier product is back in stock."""
    products, listings = _read(spark, folder, "supplier_products", "listings")
    return reconcile.listings_to_reactivate(products, listings, profile)


LISTINGS_TO_REACTIVATE_SQL = f"SELECT {_ACTION_COLUMNS} FROM ({_ACTION_PAIRS}) WHERE action_type = 'Not Active'"


def products_not_posted(spark: SparkSession, folder: str, profile: ShopProfile = DEFAULT_PROFILE) -> DataFrame:
    """In-stock current products that no branded listing has ever matched."""
    products, listings = _read(spark, folder, "supplier_products", "listings")
    return reconcile.products_not_posted(products, listings, profile)


_NOT_POSTED = (
    "WITH cur AS ("
    + CURRENT_CATALOG
    + "), keys AS (SELECT DISTINCT "
    + on(LISTING_KEY, "title")
    + """ AS k FROM listings WHERE contains(lower(title), 'voltra'))
SELECT product_url AS supplier_url, category, display_title AS supplier_title, price_now_num AS current_price
FROM cur WHERE stock_status = 'InStock' AND match_key NOT IN (SELECT k FROM keys WHERE k IS NOT NULL)
"""
)

PRODUCTS_NOT_POSTED_SQL = _NOT_POSTED


def inventory_status(spark: SparkSession, folder: str, profile: ShopProfile = DEFAULT_PROFILE) -> DataFrame:
    """Every current product and latest branded listing, paired and labelled."""
    products, listings = _read(spark, folder, "supplier_products", "listings")
    return reconcile.inventory_status(products, listings, profile)


INVENTORY_STATUS_SQL = (
    "WITH cur AS ("
    + CURRENT_CATALOG
    + "), bl AS ("
    + BRAND_LISTINGS
    + "), keys AS (SELECT DISTINCT "
    + on(LISTING_KEY, "title")
    + """ AS k FROM listings WHERE contains(lower(title), 'voltra'))
SELECT c.source_product_key, c.display_title AS supplier_title, c.stock_status, b.sku_id, b.listing_id,
       b.listing_title, b.status, coalesce(c.match_key, b.listing_shortened_title) AS match_key,
       CASE
         WHEN c.source_product_key IS NOT NULL AND b.listing_shortened_title IS NOT NULL THEN
           CASE WHEN c.stock_status = 'OutOfStock' AND b.status = 'ACTIVE' THEN 'OOS'
                WHEN c.stock_status = 'InStock' AND contains(lower(b.status), 'inactive') THEN 'Not Active'
                ELSE 'No Action' END
         WHEN c.source_product_key IS NOT NULL AND c.stock_status = 'InStock'
              AND c.match_key NOT IN (SELECT k FROM keys WHERE k IS NOT NULL) THEN 'Not Posted'
         ELSE 'No Action'
       END AS action_type
FROM cur c FULL OUTER JOIN bl b ON c.match_key = b.listing_shortened_title
"""
)


def action_delays(spark: SparkSession, folder: str, profile: ShopProfile = DEFAULT_PROFILE) -> DataFrame:
    """How long each listing to delist or reactivate stayed that way, over the whole history."""
    return action_history.action_delays(*_read(spark, folder, "supplier_products", "listings"), profile)
