"""Jobs that suggest a supplier product for each listing by fuzzy title match."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.operators import mapping, matching
from stockroom.plans.sql_fragments import LATEST_PRODUCTS, NORM_TITLE, on
from stockroom.session import materialize, shared_folder, use_utc
from stockroom.tables import read_table


def _read(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    use_utc(spark)
    return [read_table(spark, folder, name) for name in names]


def normalize_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct supplier and listing title with its normalised form and tokens."""
    products, listings = _read(spark, folder, "supplier_products", "listings")
    return matching.normalize_titles(products.select("title"), listings.select("title"))


NORMALIZE_TITLES_SQL = (
    "SELECT title, "
    + on(NORM_TITLE, "title")
    + " AS norm_title, CASE WHEN "
    + on(NORM_TITLE, "title")
    + " = '' THEN []::VARCHAR[] ELSE list_sort(list_distinct(string_split("
    + on(NORM_TITLE, "title")
    + ", ' '))) END AS tokens FROM (SELECT title FROM supplier_products UNION SELECT title FROM listings)"
)


def distinct_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Current supplier products collapsed to one candidate per normalised title."""
    (products,) = _read(spark, folder, "supplier_products")
    return matching.distinct_titles(products)


DISTINCT_TITLES_SQL = (
    "SELECT "
    + on(NORM_TITLE, "title")
    + " AS norm_title, max(source_product_key) AS representative_key, min(source_product_key) AS first_key, "
    "count(*) AS product_count FROM ("
    + LATEST_PRODUCTS
    + ") WHERE coalesce(title, '') <> '' GROUP BY 1"
)


def best_title_match(spark: SparkSession, folder: str, block_size: int = matching.DEFAULT_BLOCK) -> DataFrame:
    """Exact best-scoring supplier product for every current listing."""
    products, listings = _read(spark, folder, "supplier_products", "listings")
    return matching.best_title_match(products, listings, block_size)


def best_title_match_blocked(spark: SparkSession, folder: str, block_size: int = matching.DEFAULT_BLOCK) -> DataFrame:
    """Best match among supplier products sharing a token with the listing."""
    products, listings = _read(spark, folder, "supplier_products", "listings")
    return matching.best_title_match_blocked(products, listings, block_size)


def mapping_review(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Review table of suggested matches; also written as CSV to ``output``, by default a new shared folder."""
    products, listings = _read(spark, folder, "supplier_products", "listings")
    review = matching.mapping_review(products, listings)
    review = materialize(review)
    matching.export_review_csv(review, output or shared_folder(spark))
    return review


def suggestion_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """From which score on suggested matches agree with the reviewed mapping."""
    products, listings, lmap, smap = _read(spark, folder, "supplier_products", "listings", "sku_listing_map", "sku_source_map")
    identity = mapping.resolve_sku_identity(listings, products, lmap, smap)
    return matching.suggestion_accuracy(matching.best_title_match(products, listings), identity, products)


def apply_mapping_review(spark: SparkSession, folder: str, accept_from: float = 100.0, output: str | None = None) -> DataFrame:
    """Confirm suggestions from a score on, and write both mapping files with them to ``output``, by default a new shared folder.

    Returns the added listings. Only listings without a mapping are matched, so a second run over the extended files adds nothing.
    """
    products, listings, lmap, smap = _read(spark, folder, "supplier_products", "listings", "sku_listing_map", "sku_source_map")
    todo = mapping.unmapped_listings(listings, lmap).select("store_name", "sku_id")
    suggestions = matching.best_title_match(products, listings.join(todo, ["store_name", "sku_id"], "left_semi"))
    confirmed = suggestions.filter(F.col("confidence_score") >= accept_from)
    added = materialize(mapping.apply_review(confirmed, listings, lmap, smap))
    output = output or shared_folder(spark)
    for name, rows in zip(("sku_listing_map", "sku_source_map"), mapping.extend_maps(added, lmap, smap)):
        rows.write.parquet(f"{output.rstrip('/')}/{name}.parquet")
    return added
