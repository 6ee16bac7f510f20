"""Reviewed mapping files: link listings to internal SKUs and supplier products, and check the files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockroom.operators.snapshots import current_listings, latest_products


def resolve_sku_identity(
    listings: DataFrame, products: DataFrame, listing_map: DataFrame, source_map: DataFrame
) -> DataFrame:
    """Current listings linked to internal SKUs and current supplier products.

    Every combination of mapping rows gives a row; unmapped listings stay with NULLs.
    Keys compare exactly. The mapping files are reduced to distinct rows first.
    """
    current = current_listings(listings)
    lmap = listing_map.select(
        F.col("internal_sku_id"), F.col("store_name").alias("_map_store"), F.col("marketplace_sku_key")
    ).distinct()
    smap = source_map.select(F.col("internal_sku_id").alias("_src_internal"), "source_product_key").distinct()
    product = latest_products(products).select(
        F.col("source_product_key").alias("_product_key"),
        F.col("title").alias("supplier_title"),
        F.col("category").alias("supplier_category"),
        F.col("price_now_num").alias("supplier_price_now"),
        F.col("stock_status").alias("supplier_stock_status"),
    )
    linked = current.join(
        lmap,
        (current["store_name"] == lmap["_map_store"]) & (current["sku_id"] == lmap["marketplace_sku_key"]),
        "left",
    )
    linked = linked.join(smap, linked["internal_sku_id"] == smap["_src_internal"], "left")
    linked = linked.join(product, linked["source_product_key"] == product["_product_key"], "left")
    return linked.select(
        "store_name",
        "sku_id",
        "listing_id",
        F.col("title").alias("listing_title"),
        "selling_price",
        "status",
        "internal_sku_id",
        "source_product_key",
        "supplier_title",
        "supplier_category",
        "supplier_price_now",
        "supplier_stock_status",
    )


def unmapped_listings(listings: DataFrame, listing_map: DataFrame) -> DataFrame:
    """Current listings that no reviewed listing mapping covers (exact store and SKU)."""
    current = current_listings(listings)
    keys = listing_map.select(F.col("store_name").alias("_s"), F.col("marketplace_sku_key").alias("_k")).distinct()
    return current.join(
        keys, (current["store_name"] == keys["_s"]) & (current["sku_id"] == keys["_k"]), "left_anti"
    ).select("store_name", "sku_id", "listing_id", "title", "status", "selling_price", "imported_at")


def mapping_conflicts(
    source_map: DataFrame, listing_map: DataFrame, products: DataFrame, listings: DataFrame
) -> DataFrame:
    """Problems in the two reviewed mapping files, without changing them.

    'product_conflict': an internal SKU mapped to two or more products;
    'unknown_product' / 'unknown_listing': a key that matches nothing;
    'repeated_row': a row present more than once. Comparisons are exact.
    """
    src = source_map.groupBy("internal_sku_id", "source_product_key").agg(F.count(F.lit(1)).alias("occurrences"))
    lst = listing_map.groupBy("internal_sku_id", "store_name", "marketplace_sku_key").agg(
        F.count(F.lit(1)).alias("occurrences")
    )

    per_sku = (
        src.groupBy(F.col("internal_sku_id").alias("_sku"))
        .agg(F.count("source_product_key").alias("_products"))
        .filter(F.col("_products") >= 2)
    )
    conflict = src.join(per_sku, src["internal_sku_id"].eqNullSafe(per_sku["_sku"])).select(
        F.lit("sku_source_map").alias("map_file"),
        F.lit("product_conflict").alias("issue"),
        "internal_sku_id",
        F.col("source_product_key").alias("key_value"),
        F.lit(None).cast("string").alias("store_name"),
        "occurrences",
    )

    known_products = products.select(F.col("source_product_key").alias("_pk")).distinct()
    unknown_product = src.join(known_products, src["source_product_key"] == known_products["_pk"], "left_anti").select(
        F.lit("sku_source_map").alias("map_file"),
        F.lit("unknown_product").alias("issue"),
        "internal_sku_id",
        F.col("source_product_key").alias("key_value"),
        F.lit(None).cast("string").alias("store_name"),
        "occurrences",
    )

    known_listings = listings.select(F.col("store_name").alias("_s"), F.col("sku_id").alias("_k")).distinct()
    unknown_listing = lst.join(
        known_listings,
        (lst["store_name"] == known_listings["_s"]) & (lst["marketplace_sku_key"] == known_listings["_k"]),
        "left_anti",
    ).select(
        F.lit("sku_listing_map").alias("map_file"),
        F.lit("unknown_listing").alias("issue"),
        "internal_sku_id",
        F.col("marketplace_sku_key").alias("key_value"),
        "store_name",
        "occurrences",
    )

    repeated_src = src.filter(F.col("occurrences") > 1).select(
        F.lit("sku_source_map").alias("map_file"),
        F.lit("repeated_row").alias("issue"),
        "internal_sku_id",
        F.col("source_product_key").alias("key_value"),
        F.lit(None).cast("string").alias("store_name"),
        "occurrences",
    )
    repeated_lst = lst.filter(F.col("occurrences") > 1).select(
        F.lit("sku_listing_map").alias("map_file"),
        F.lit("repeated_row").alias("issue"),
        "internal_sku_id",
        F.col("marketplace_sku_key").alias("key_value"),
        "store_name",
        "occurrences",
    )
    return conflict.unionByName(unknown_product).unionByName(unknown_listing).unionByName(repeated_src).unionByName(
        repeated_lst
    )


NEW_SKU = "INT-"
#: Characters of a product key's digest in a new internal SKU.
DIGEST = 32


def apply_review(confirmed: DataFrame, listings: DataFrame, listing_map: DataFrame, source_map: DataFrame) -> DataFrame:
    """Mapping rows for the confirmed suggestions whose listings no mapping covers yet.

    ``confirmed`` holds ``store_name, sku_id, source_product_key``. A product that ``source_map`` knows keeps its
    smallest internal SKU; any other gets one that neither file uses (``new_product``), derived from its key so that a
    retry gives the same.
    """
    added = (
        confirmed.filter(F.col("source_product_key").isNotNull())
        .select("store_name", "sku_id", "source_product_key")
        .distinct()
        .join(unmapped_listings(listings, listing_map).select("store_name", "sku_id"), ["store_name", "sku_id"], "left_semi")
    )
    known = source_map.groupBy("source_product_key").agg(F.min("internal_sku_id").alias("_known"))
    # An id of the same digest can be left over from a product that was taken out of the file: count on from it.
    ids = source_map.select("internal_sku_id").unionByName(listing_map.select("internal_sku_id"))
    form = f"^({NEW_SKU}[0-9a-f]{{{DIGEST}}})-([0-9]+)$"
    used = (
        ids.filter(F.col("internal_sku_id").rlike(form))
        .groupBy(F.regexp_extract("internal_sku_id", form, 1).alias("_stem"))
        .agg(F.max(F.regexp_extract("internal_sku_id", form, 2).cast("bigint")).alias("_used"))
    )
    stem = F.concat(F.lit(NEW_SKU), F.substring(F.sha2("source_product_key", 256), 1, DIGEST))
    fresh = F.concat_ws("-", "_stem", (F.coalesce("_used", F.lit(0)) + 1).cast("string"))
    return (
        added.join(known, "source_product_key", "left")
        .withColumn("_stem", stem)
        .join(used, "_stem", "left")
        .select(
            "store_name",
            F.col("sku_id").alias("marketplace_sku_key"),
            "source_product_key",
            F.coalesce("_known", fresh).alias("internal_sku_id"),
            F.col("_known").isNull().alias("new_product"),
        )
    )


def extend_maps(added: DataFrame, listing_map: DataFrame, source_map: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Both mapping files with the rows of ``apply_review`` added; existing rows stay as they are."""
    products = added.filter("new_product").select("internal_sku_id", "source_product_key").distinct()
    return (
        listing_map.unionByName(added.select("internal_sku_id", "store_name", "marketplace_sku_key"), allowMissingColumns=True),
        source_map.unionByName(products, allowMissingColumns=True),
    )
