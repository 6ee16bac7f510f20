"""Jobs over stored supplier collection pages: tiles, keys, stock, pagination and snapshots."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.functions.urls import product_key
from stockroom.operators import catalog
from stockroom.session import use_utc
from stockroom.sources import warehouse
from stockroom.shop import DEFAULT_PROFILE, ShopProfile
from stockroom.tables import read_table

_TILE_COLUMNS = [
    "crawl_id", "category_slug", "page", "tile_index", "product_url", "slug", "ean", "title", "model",
    "main_image_url", "short_description", "price_now_raw", "price_was_raw",
]


def _pages(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, folder, "collection_pages")


def extract_products(spark: SparkSession, folder: str, profile: ShopProfile = DEFAULT_PROFILE) -> DataFrame:
    """Every product tile of every stored page, with its raw fields."""
    return catalog.extract_products(_pages(spark, folder), profile).select(*_TILE_COLUMNS)


def classify_stock(spark: SparkSession, folder: str, profile: ShopProfile = DEFAULT_PROFILE) -> DataFrame:
    """Stock label of every product tile."""
    return catalog.extract_products(_pages(spark, folder), profile).select(*catalog.TILE_KEY, "stock_status")


def product_keys(spark: SparkSession, folder: str, profile: ShopProfile = DEFAULT_PROFILE) -> DataFrame:
    """Supplier identity key of every product tile."""
    tiles = catalog.extract_products(_pages(spark, folder), profile)
    key = product_key(F.col("ean"), F.col("model"), F.col("slug"), F.col("product_url"))
    return tiles.select(*catalog.TILE_KEY, key.alias("source_product_key"))


def first_seen_products(spark: SparkSession, folder: str, profile: ShopProfile = DEFAULT_PROFILE) -> DataFrame:
    """Tiles kept only on the first page of their crawl and category that shows their URL."""
    return catalog.first_seen_products(catalog.extract_products(_pages(spark, folder), profile))


def discover_pages(spark: SparkSession, folder: str, profile: ShopProfile = DEFAULT_PROFILE) -> DataFrame:
    """Planned page URLs of each crawl and category."""
    return catalog.discover_pages(_pages(spark, folder), profile)


def truncate_collections(spark: SparkSession, folder: str, profile: ShopProfile = DEFAULT_PROFILE) -> DataFrame:
    """Where each crawl's category stops, and why."""
    pages = _pages(spark, folder)
    return catalog.truncate_collections(pages, catalog.extract_products(pages, profile), profile)


def load_supplier_catalog(
    spark: SparkSession,
    folder: str,
    at: dt.datetime | None = None,
    profile: ShopProfile = DEFAULT_PROFILE,
    namespace: str = warehouse.DEFAULT_NAMESPACE,
    crawl_id: str | None = None,
) -> DataFrame:
    """supplier_products rows of one stored crawl, or of every one, one run per crawl, appended to the
    warehouse's supplier_products."""
    pages = _pages(spark, folder)
    if crawl_id is not None:
        pages = pages.filter(F.col("crawl_id") == crawl_id)
    return warehouse.append_load(catalog.load_supplier_catalog(pages, at, profile), "supplier_products", namespace)
