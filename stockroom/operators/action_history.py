"""Replay the delist and reactivate report: from when to when each action was needed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockroom.functions.text import contains_brand, listing_match_key, supplier_match_key
from stockroom.operators.reconcile import needed_action
from stockroom.operators.snapshots import latest_per_key, table_order
from stockroom.shop import DEFAULT_PROFILE, ShopProfile

#: Stands for the end of what has not ended.
OPEN_END = "9999-12-31 00:00:00"


def _spans(rows: DataFrame, key: str, time: str, state: list[str], prefix: str) -> DataFrame:
    """How long each state of a key held: one row per change, from its time to that of the next change."""
    history = Window.partitionBy(key).orderBy(f"{prefix}_from")
    now = F.struct(*state)
    changed = (
        rows.select(key, F.col(time).alias(f"{prefix}_from"), *state)
        .withColumn("_before", F.lag(now).over(history))
        .filter(F.col("_before").isNull() | ~now.eqNullSafe(F.col("_before")))
        .drop("_before")
    )
    end = F.coalesce(F.lead(f"{prefix}_from").over(history), F.lit(OPEN_END).cast("timestamp"))
    return changed.withColumn(f"{prefix}_until", end)


def action_delays(products: DataFrame, listings: DataFrame, profile: ShopProfile = DEFAULT_PROFILE) -> DataFrame:
    """How long each needed action (a SKU to delist or reactivate) stayed open, over the whole history.

    The report of any moment sees the scrapes and listing loads up to then. ``closed_at`` is NULL while an action is
    still open; ``days_open`` then runs to the newest scrape or load.

    The report isn't run again for each moment: products and listings are turned into spans of equal state, spans that
    overlap are joined on the match key, and those of one action that touch are merged.
    """
    scrapes = latest_per_key(products, ["source_product_key", "scraped_at"], table_order("supplier_products", "stock_status"))
    product = _spans(
        scrapes.withColumn("_product_match", supplier_match_key("title")),
        "source_product_key",
        "scraped_at",
        ["_product_match", "stock_status"],
        "_product",
    ).filter(F.col("_product_match").isNotNull() & F.col("stock_status").isin("OutOfStock", "InStock"))
    branded = listings.filter(contains_brand("title", profile.brand))
    loads = latest_per_key(branded, ["sku_id", "record_loaded_at"], table_order("listings", "status"))
    listing = _spans(
        loads.withColumn("_listing_match", listing_match_key("title")), "sku_id", "record_loaded_at", ["_listing_match", "status"], "_listing"
    )
    together = (
        (F.col("_product_match") == F.col("_listing_match"))
        & (F.col("_product_from") < F.col("_listing_until"))
        & (F.col("_listing_from") < F.col("_product_until"))
    )
    needed = (
        listing.join(product, together)
        .withColumn("action_type", needed_action(F.col("stock_status"), F.col("status")))
        .filter(F.col("action_type").isNotNull())
        .groupBy("sku_id", "action_type", F.greatest("_product_from", "_listing_from").alias("_from"))
        .agg(F.max(F.least("_product_until", "_listing_until")).alias("_until"))
    )
    action = Window.partitionBy("sku_id", "action_type").orderBy("_from")
    covered = F.max("_until").over(action.rowsBetween(Window.unboundedPreceding, -1))
    runs = (
        needed.withColumn("_covered", covered)
        .withColumn("_run", F.count_if(F.col("_covered").isNull() | (F.col("_from") > F.col("_covered"))).over(action))
        .groupBy("sku_id", "action_type", "_run")
        .agg(F.min("_from").alias("opened_at"), F.max("_until").alias("_until"))
    )
    newest = F.greatest(products.agg(F.max("scraped_at")).scalar(), listings.agg(F.max("record_loaded_at")).scalar())
    closed = F.when(F.col("_until") < F.lit(OPEN_END).cast("timestamp"), F.col("_until"))
    days = (F.unix_micros(F.coalesce("closed_at", "_newest")) - F.unix_micros("opened_at")) / F.lit(86_400_000_000.0)
    return runs.withColumns({"closed_at": closed, "_newest": newest}).select(
        "sku_id", "action_type", "opened_at", "closed_at", days.alias("days_open")
    )
