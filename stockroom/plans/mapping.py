"""Jobs over the reviewed mapping files: identity resolution, checks, pricing and card counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockroom.operators import mapping, pricing, reconcile, snapshots
from stockroom.plans.reconcile import INVENTORY_ACTIONS_SQL, PRODUCTS_NOT_POSTED_SQL
from stockroom.plans.sql_fragments import BRAND_LISTINGS, CURRENT_CATALOG, CURRENT_LISTINGS, RESOLVED_IDENTITY
from stockroom.shop import DEFAULT_PROFILE, DEFAULT_RULES, PricingRules, ShopProfile
from stockroom.session import use_utc
from stockroom.tables import read_table


def _read(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    use_utc(spark)
    return [read_table(spark, folder, name) for name in names]


def _identity(spark: SparkSession, folder: str) -> DataFrame:
    listings, products, lmap, smap = _read(spark, folder, "listings", "supplier_products", "sku_listing_map", "sku_source_map")
    return mapping.resolve_sku_identity(listings, products, lmap, smap)


def resolve_sku_identity(spark: SparkSession, folder: str) -> DataFrame:
    """Current listings linked to internal SKUs and supplier products."""
    return _identity(spark, folder)


RESOLVE_SKU_IDENTITY_SQL = RESOLVED_IDENTITY


def unmapped_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Current listings that no listing mapping covers yet."""
    listings, lmap = _read(spark, folder, "listings", "sku_listing_map")
    return mapping.unmapped_listings(listings, lmap)


UNMAPPED_LISTINGS_SQL = (
    "SELECT store_name, sku_id, listing_id, title, status, selling_price, imported_at FROM ("
    + CURRENT_LISTINGS
    + """) cl WHERE NOT EXISTS (
  SELECT 1 FROM sku_listing_map m WHERE m.store_name = cl.store_name AND m.marketplace_sku_key = cl.sku_id)"""
)


def mapping_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Conflicts, unknown keys and repeated rows in the mapping files."""
    smap, lmap, products, listings = _read(spark, folder, "sku_source_map", "sku_listing_map", "supplier_products", "listings")
    return mapping.mapping_conflicts(smap, lmap, products, listings)


MAPPING_CONFLICTS_SQL = """
WITH src AS (SELECT internal_sku_id, source_product_key, count(*) AS occurrences FROM sku_source_map GROUP BY ALL),
lst AS (SELECT internal_sku_id, store_name, marketplace_sku_key, count(*) AS occurrences FROM sku_listing_map GROUP BY ALL),
multi AS (SELECT internal_sku_id FROM src GROUP BY internal_sku_id HAVING count(source_product_key) >= 2)
SELECT 'sku_source_map' AS map_file, 'product_conflict' AS issue, s.internal_sku_id, s.source_product_key AS key_value,
       NULL::VARCHAR AS store_name, occurrences
FROM src s JOIN multi m ON s.internal_sku_id IS NOT DISTINCT FROM m.internal_sku_id
UNION ALL
SELECT 'sku_source_map', 'unknown_product', internal_sku_id, source_product_key, NULL, occurrences FROM src
WHERE NOT EXISTS (SELECT 1 FROM supplier_products p WHERE p.source_product_key = src.source_product_key)
UNION ALL
SELECT 'sku_listing_map', 'unknown_listing', internal_sku_id, marketplace_sku_key, store_name, occurrences FROM lst
WHERE NOT EXISTS (SELECT 1 FROM listings l WHERE l.store_name = lst.store_name AND l.sku_id = lst.marketplace_sku_key)
UNION ALL
SELECT 'sku_source_map', 'repeated_row', internal_sku_id, source_product_key, NULL, occurrences FROM src WHERE occurrences > 1
UNION ALL
SELECT 'sku_listing_map', 'repeated_row', internal_sku_id, marketplace_sku_key, store_name, occurrences FROM lst
WHERE occurrences > 1
"""


def propose_prices(
    spark: SparkSession, folder: str, rules: PricingRules = DEFAULT_RULES, profile: ShopProfile = DEFAULT_PROFILE
) -> DataFrame:
    """Proposed price and projected profit for never-posted in-stock products within the cost cap."""
    products, listings = _read(spark, folder, "supplier_products", "listings")
    return pricing.propose_prices(reconcile.products_not_posted(products, listings, profile), rules)


_PRICE = "CAST(ceil((COST + 100 + 150 + 350) / (1 - RATE)) AS DECIMAL(38,6))"
_RATE = "CAST(CASE WHEN CAT IN ('Phone Accessories') THEN 0.06 ELSE 0.15 END AS DECIMAL(4,2))"

PROPOSE_PRICES_SQL = (
    "WITH np AS ("
    + PRODUCTS_NOT_POSTED_SQL
    + "), r AS (SELECT supplier_url, category, supplier_title, current_price AS cost, "
    + _RATE.replace("CAT", "category")
    + " AS commission_rate FROM np WHERE current_price IS NOT NULL AND current_price <= 15000), "
    + "p AS (SELECT *, "
    + _PRICE.replace("COST", "cost").replace("RATE", "commission_rate")
    + " AS proposed_price FROM r) "
    + "SELECT *, CAST(proposed_price * (1 - commission_rate) - cost - 250 AS DECIMAL(38,6)) AS projected_profit FROM p"
)


def price_updates(spark: SparkSession, folder: str, rules: PricingRules = DEFAULT_RULES) -> DataFrame:
    """Active, in-stock mapped listings whose price differs from the formula's."""
    return pricing.price_updates(_identity(spark, folder), rules)


PRICE_UPDATES_SQL = (
    "WITH i AS ("
    + RESOLVED_IDENTITY
    + "), p AS (SELECT *, "
    + _PRICE.replace("COST", "supplier_price_now").replace("RATE", _RATE.replace("CAT", "supplier_category"))
    + """ AS proposed_price FROM i WHERE status = 'ACTIVE' AND supplier_stock_status = 'InStock'
  AND supplier_price_now IS NOT NULL AND selling_price IS NOT NULL)
SELECT store_name, sku_id, internal_sku_id, source_product_key, selling_price, proposed_price,
       CAST(proposed_price - selling_price AS DECIMAL(38,6)) AS price_difference
FROM p WHERE selling_price <> proposed_price
"""
)


def action_counts(
    spark: SparkSession, folder: str, rules: PricingRules = DEFAULT_RULES, profile: ShopProfile = DEFAULT_PROFILE
) -> DataFrame:
    """How many items sit behind each operational card."""
    products, listings, lmap, smap = _read(spark, folder, "supplier_products", "listings", "sku_listing_map", "sku_source_map")
    actions = reconcile.inventory_actions(products, listings, profile)
    not_posted = reconcile.products_not_posted(products, listings, profile)
    updates = pricing.price_updates(mapping.resolve_sku_identity(listings, products, lmap, smap), rules)
    return pricing.action_counts(actions, not_posted, updates)


ACTION_COUNTS_SQL = (
    "WITH a AS ("
    + INVENTORY_ACTIONS_SQL
    + "), np AS ("
    + PRODUCTS_NOT_POSTED_SQL
    + "), pu AS ("
    + PRICE_UPDATES_SQL
    + """)
SELECT 'OOS' AS action_type, (SELECT count(*) FROM a WHERE action_type = 'OOS') AS item_count
UNION ALL SELECT 'Not Active', (SELECT count(*) FROM a WHERE action_type = 'Not Active')
UNION ALL SELECT 'Not Posted', (SELECT count(*) FROM np)
UNION ALL SELECT 'Price Update', (SELECT count(*) FROM pu)
"""
)


def listing_margin(
    spark: SparkSession, folder: str, profile: ShopProfile = DEFAULT_PROFILE, rules: PricingRules = DEFAULT_RULES
) -> DataFrame:
    """Branded listings sold at a loss or below the pricing rule's floor, and those that are fine."""
    listings, products = _read(spark, folder, "listings", "supplier_products")
    branded, catalog = snapshots.brand_listings(listings, profile), snapshots.current_catalog(products, profile=profile)
    return pricing.listing_margin(branded, catalog, rules)


LISTING_MARGIN_SQL = (
    "WITH b AS ("
    + BRAND_LISTINGS
    + "), c AS (SELECT match_key, source_product_key, price_now_num AS cost, "
    "CASE WHEN category = 'Phone Accessories' THEN 0.06 ELSE 0.15 END AS rate FROM ("
    + CURRENT_CATALOG
    + """) WHERE price_now_num IS NOT NULL),
f AS (SELECT *, CAST(CASE WHEN rate = 0.06 THEN ceil((cost + 600) * 100 / 94) ELSE ceil((cost + 600) * 100 / 85) END AS DECIMAL(38,6))
             AS floor_price FROM c),
m AS (SELECT * FROM f QUALIFY row_number() OVER (PARTITION BY match_key ORDER BY floor_price, source_product_key) = 1),
j AS (SELECT sku_id, listing_id, store_name, listing_title, status, selling_price, source_product_key, cost, floor_price,
             CAST(selling_price * (1 - rate) - cost - 250 AS DECIMAL(38,6)) AS profit
      FROM b LEFT JOIN m ON b.listing_shortened_title = m.match_key)
SELECT *, CASE WHEN profit < 0 THEN 'loss' WHEN selling_price < floor_price THEN 'below_floor' WHEN profit IS NOT NULL THEN 'ok' END
  AS verdict FROM j
"""
)
