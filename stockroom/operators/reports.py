"""Small reports users run over the stored tables after each refresh."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockroom.functions.text import display_label, listing_match_key, supplier_match_key
from stockroom.operators.snapshots import latest_run
from stockroom.session import materialize

LATEST_RUN_COLUMNS = [
    "scrape_run_id",
    "scraped_at",
    "source_product_key",
    "category",
    "product_url",
    "title",
    "price_now_num",
    "stock_status",
]


def latest_scrape(products: DataFrame) -> DataFrame:
    """Rows of the most recent scrape only; products absent from it do not appear."""
    return latest_run(products.select(*LATEST_RUN_COLUMNS), "scraped_at")


def latest_products(products: DataFrame, n: int = 50) -> DataFrame:
    """First ``n`` rows of the latest scrape by title (binary order, NULL last).

    Ordering plus limit plans as a top-k (TakeOrderedAndProject): each task keeps its
    own best ``n`` rows, so no full sort or single-task gather happens.
    """
    return latest_scrape(products).orderBy(
        F.col("title").asc_nulls_last(),
        F.col("source_product_key").asc_nulls_last(),
        F.col("category").asc_nulls_last(),
        F.col("product_url").asc_nulls_last(),
        F.col("price_now_num").asc_nulls_last(),
        F.col("stock_status").asc_nulls_last(),
    ).limit(n)


def recent_orders(orders: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` most recently completed order lines, NULL completion first, with gross sales."""
    return (
        orders.select(
            "order_number",
            "sku_title",
            "sold_qty",
            "deal_price",
            (F.col("sold_qty") * F.col("deal_price")).alias("gross_sales"),
            "status",
            "complete_time",
        )
        .orderBy(
            F.col("complete_time").desc_nulls_first(),
            F.col("order_number").asc_nulls_last(),
            F.col("sku_title").asc_nulls_last(),
            F.col("sold_qty").asc_nulls_last(),
            F.col("deal_price").asc_nulls_last(),
            F.col("status").asc_nulls_last(),
        )
        .limit(n)
    )


def stock_by_category(products: DataFrame) -> DataFrame:
    """Products and in-stock products per category in the latest scrape, most in stock first."""
    return (
        latest_scrape(products)
        .groupBy("category")
        .agg(F.count(F.lit(1)).alias("product_count"), F.count_if(F.col("stock_status") == "InStock").alias("in_stock"))
        .orderBy(F.col("in_stock").desc(), F.col("category").asc_nulls_last())
    )


def load_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count and first stamp per stored table and load."""
    run_columns = {
        "supplier_products": ("scrape_run_id", "scraped_at"),
        "listings": ("import_run_id", "imported_at"),
        "completed_orders": ("import_run_id", "imported_at"),
        "statement_lines": ("import_run_id", "imported_at"),
    }
    parts = []
    for name, df in tables.items():
        run_id, run_at = run_columns[name]
        parts.append(
            df.groupBy(F.col(run_id).alias("run_id"))
            .agg(F.min(run_at).alias("run_at"), F.count(F.lit(1)).alias("row_count"))
            .select(F.lit(name).alias("table_name"), "run_id", "run_at", "row_count")
        )
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def prefix_keys(products: DataFrame, listings: DataFrame) -> DataFrame:
    """Match key of every distinct supplier and listing title, with how many titles share it.

    The sharing count is a grouped count joined back, not a window, so a key shared by
    many titles is counted with a partial aggregate instead of being gathered whole. The counts are
    stored first: adaptive execution can then split the titles of such a key over several tasks.
    """
    supplier = (
        products.filter(F.col("title").isNotNull())
        .select(F.lit("supplier").alias("side"), "title")
        .distinct()
        .withColumn("match_key", supplier_match_key("title"))
    )
    listing = (
        listings.filter(F.col("title").isNotNull())
        .select(F.lit("listing").alias("side"), "title")
        .distinct()
        .withColumn("match_key", listing_match_key("title"))
    )
    titles = supplier.unionByName(listing)
    sharing = materialize(titles.groupBy("side", "match_key").agg(F.count(F.lit(1)).alias("titles_sharing_key")))
    return titles.join(sharing, ["side", "match_key"]).select("side", "title", "match_key", "titles_sharing_key")


def display_labels(products: DataFrame) -> DataFrame:
    """Each distinct product title with its display title."""
    return (
        products.filter(F.col("title").isNotNull())
        .select("title")
        .distinct()
        .withColumn("display_title", display_label("title"))
    )
