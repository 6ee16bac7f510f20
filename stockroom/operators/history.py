"""Changes over time: between scrapes of the catalog, and repeated loads of exports.

Per-product histories are first reduced to one row per (product, scrape) with a
partial aggregate, so a window over a product holds at most one row per scrape.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def per_scrape(products: DataFrame) -> DataFrame:
    """One row per (product, scrape): least stock status and least price when rows disagree."""
    return products.groupBy("source_product_key", "scraped_at").agg(
        F.min("stock_status").alias("stock_status"), F.min("price_now_num").alias("price_now_num")
    )


def _with_previous(states: DataFrame) -> DataFrame:
    w = Window.partitionBy("source_product_key").orderBy("scraped_at")
    return states.select(
        "*",
        F.lag("scraped_at").over(w).alias("previous_scraped_at"),
        F.lag("stock_status").over(w).alias("previous_status"),
        F.lag("price_now_num").over(w).alias("previous_price"),
    ).filter(F.col("previous_scraped_at").isNotNull())


def stock_changes(products: DataFrame) -> DataFrame:
    """Stock status changes between each product's consecutive appearances."""
    changes = _with_previous(per_scrape(products)).filter(~F.col("stock_status").eqNullSafe(F.col("previous_status")))
    return changes.select(
        "source_product_key",
        "scraped_at",
        "previous_scraped_at",
        "previous_status",
        "stock_status",
        F.when(F.col("stock_status") == "InStock", "restocked")
        .when(F.col("stock_status") == "OutOfStock", "sold_out")
        .otherwise("unknown")
        .alias("change_type"),
    )


def stockout_spells(products: DataFrame) -> DataFrame:
    """Each product's runs of consecutive out-of-stock appearances, with start, end, length and return.

    Scrapes that do not show the product neither end a run nor count. A run that still lasts has no return.
    """
    by_time = Window.partitionBy("source_product_key").orderBy("scraped_at")
    out = F.col("stock_status") == "OutOfStock"
    begins = out & ~F.coalesce(F.lag("stock_status").over(by_time) == "OutOfStock", F.lit(False))
    states = (
        per_scrape(products)
        .withColumn("_next", F.lead("scraped_at").over(by_time))
        .withColumn("_begins", begins.cast("int"))
        .withColumn("_spell", F.sum("_begins").over(by_time))
    )
    spells = states.filter(out).groupBy("source_product_key", "_spell").agg(
        F.min("scraped_at").alias("started_at"),
        F.max("scraped_at").alias("ended_at"),
        F.count(F.lit(1)).alias("scrapes"),
        F.max_by("_next", "scraped_at").alias("back_at"),
    )
    days = (F.unix_micros("back_at") - F.unix_micros("started_at")) / F.lit(86_400_000_000.0)
    return spells.drop("_spell").withColumn("days_out", days)


def supplier_price_changes(products: DataFrame) -> DataFrame:
    """Current-price changes between each product's consecutive appearances, with the ratio."""
    changes = _with_previous(per_scrape(products)).filter(~F.col("price_now_num").eqNullSafe(F.col("previous_price")))
    ratio = F.when(
        F.col("previous_price").isNotNull() & F.col("price_now_num").isNotNull() & (F.col("previous_price") != 0),
        F.col("price_now_num").cast("double") / F.col("previous_price").cast("double") - 1.0,
    )
    return changes.select(
        "source_product_key",
        "scraped_at",
        "previous_scraped_at",
        "previous_price",
        "price_now_num",
        ratio.alias("change_ratio"),
    )


def catalog_run_diff(products: DataFrame) -> DataFrame:
    """Products new, vanished or changed (stock or price) between the two latest scrapes."""
    stamps = products.select("scraped_at").distinct()
    # At most two stamps survive the limit, so numbering them in one task is bounded.
    newest = Window.orderBy(F.col("scraped_at").desc())
    last_two = (
        stamps.orderBy(F.col("scraped_at").desc())
        .limit(2)
        .select(
            F.col("scraped_at").alias("_stamp"),
            (F.row_number().over(newest) == 2).alias("_older"),
            F.count(F.lit(1)).over(Window.partitionBy()).alias("_n"),
        )
        .filter(F.col("_n") == 2)
    )
    scoped = products.join(F.broadcast(last_two), products["scraped_at"] == last_two["_stamp"], "inner")
    older, newer = F.col("_older"), ~F.col("_older")
    states = scoped.groupBy("source_product_key").agg(
        F.min(F.when(older, F.col("stock_status"))).alias("previous_status"),
        F.min(F.when(newer, F.col("stock_status"))).alias("stock_status"),
        F.min(F.when(older, F.col("price_now_num"))).alias("previous_price"),
        F.min(F.when(newer, F.col("price_now_num"))).alias("price_now_num"),
        F.max(older).alias("_at0"),
        F.max(newer).alias("_at1"),
    )
    change = (
        F.when(F.col("_at1") & ~F.col("_at0"), "new")
        .when(F.col("_at0") & ~F.col("_at1"), "vanished")
        .when(
            ~F.col("stock_status").eqNullSafe(F.col("previous_status"))
            | ~F.col("price_now_num").eqNullSafe(F.col("previous_price")),
            "changed",
        )
    )
    return (
        states.withColumn("change", change)
        .filter(F.col("change").isNotNull())
        .select("source_product_key", "change", "previous_status", "stock_status", "previous_price", "price_now_num")
    )


_CONTENT_EXCLUDED = {"import_run_id", "imported_at", "record_loaded_at", "raw_payload"}


def load_fingerprints(df: DataFrame, table_name: str) -> DataFrame:
    """Per load (import_run_id): row count and an order-free fingerprint of its row multiset.

    Each row's content (all columns but run id, stamps and payload, NULLs kept) is
    hashed with SHA-256; the fingerprint is the per-load sum of four 60-bit slices of
    those hashes. Summing is order-free and counts repeats, so equal multisets give
    equal fingerprints, and different ones collide with negligible probability.
    """
    content = [c for c in df.columns if c not in _CONTENT_EXCLUDED]
    # JSON would cut times to milliseconds.
    exact = [F.unix_micros(c).alias(c) if df.schema[c].dataType.typeName() == "timestamp" else F.col(c) for c in content]
    row_json = F.to_json(F.struct(*exact), {"ignoreNullFields": "false"})
    digest = F.sha2(row_json, 256)
    slices = [F.conv(F.substring(digest, 1 + 15 * i, 15), 16, 10).cast("decimal(38,0)") for i in range(4)]
    hashed = df.select("import_run_id", "imported_at", *[s.alias(f"_h{i}") for i, s in enumerate(slices)])
    return hashed.groupBy("import_run_id").agg(
        F.min("imported_at").alias("imported_at"),
        F.count(F.lit(1)).alias("row_count"),
        *[F.sum(f"_h{i}").alias(f"_h{i}") for i in range(4)],
    ).withColumn("table_name", F.lit(table_name))


def repeated_loads(tables: dict[str, DataFrame]) -> DataFrame:
    """Loads whose content repeats an earlier load of the same table exactly."""
    prints = None
    for name, df in tables.items():
        part = load_fingerprints(df, name)
        prints = part if prints is None else prints.unionByName(part)
    content = ["table_name", "row_count", "_h0", "_h1", "_h2", "_h3"]
    w = Window.partitionBy(*content).orderBy("imported_at", "import_run_id")
    ranked = prints.select(
        "*",
        F.first("import_run_id").over(w).alias("first_run_id"),
        F.row_number().over(w).alias("_n"),
    )
    return ranked.filter(F.col("_n") > 1).select(
        "table_name", F.col("import_run_id").alias("run_id"), "imported_at", "first_run_id", "row_count"
    )
