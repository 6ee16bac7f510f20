"""Supplier catalog from stored collection pages: tiles, pagination, first-seen filter, snapshot.

Only the HTML walk runs in Python (``mapInPandas`` over pages, Arrow batches). Page
counts, the pagination cut and the first-seen filter are grouped aggregates and
windows over (crawl, category), and keys, prices and stock are column expressions.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockroom.functions.urls import product_key, product_slug, query_value, resolve
from stockroom.functions.text import strip_all
from stockroom.functions.values import clean_money
from stockroom.session import materialize, small_batches, spread
from stockroom.shop import DEFAULT_PROFILE, ShopProfile
from stockroom.sources import pages as P
from stockroom.tables import SUPPLIER_PRODUCTS

TILE_KEY = ["crawl_id", "category_slug", "page", "tile_index"]


def raw_tiles(pages: DataFrame) -> DataFrame:
    """Raw fields of every product tile of every page (Python HTML walk, nothing derived)."""
    small_batches(pages.sparkSession)
    return spread(pages.select("crawl_id", "category_slug", "page", "html")).mapInPandas(P.extract_tiles, P.TILE_SCHEMA)


def _first_nonempty(*cols: Column) -> Column:
    return F.coalesce(*[F.when(c != "", c) for c in cols], F.lit(""))


def products_from_tiles(tiles: DataFrame, profile: ShopProfile = DEFAULT_PROFILE) -> DataFrame:
    """Derive the product fields of each tile from its raw fields."""
    href = strip_all(F.col("href"))
    url = resolve(href, profile.supplier_base_url)
    srcset_first = F.split_part(F.trim(F.split_part(F.col("img_srcset"), F.lit(","), F.lit(1))), F.lit(" "), F.lit(1))
    image = _first_nonempty(F.col("img_src"), F.col("img_data_src"), srcset_first)
    points = F.filter(F.col("points"), lambda p: p != "")
    return tiles.select(
        *TILE_KEY,
        url.alias("product_url"),
        product_slug(url).alias("slug"),
        query_value(href, "ean").alias("ean"),
        F.when(F.coalesce(F.col("data_name"), F.lit("")) != "", F.col("data_name"))
        .otherwise(F.col("link_text"))
        .alias("title"),
        F.coalesce(strip_all(F.col("data_sku")), F.lit("")).alias("model"),
        resolve(image, profile.supplier_base_url).alias("main_image_url"),
        F.array_join(points, ", ").alias("short_description"),
        _first_nonempty(
            F.col("now_desc"), F.col("now_p"), F.col("now_any"), F.col("link_price"), F.col("cart_price")
        ).alias("price_now_raw"),
        _first_nonempty(F.col("was_desc"), F.col("was_p"), F.col("was_any")).alias("price_was_raw"),
        stock_status().alias("stock_status"),
    )


def stock_status() -> Column:
    """OutOfStock when the tile text says 'out of stock'; else InStock with a cart link; else Unknown."""
    return (
        F.when(F.lower(F.col("tile_text")).contains("out of stock"), F.lit("OutOfStock"))
        .when(F.col("has_cart"), F.lit("InStock"))
        .otherwise(F.lit("Unknown"))
    )


def extract_products(pages: DataFrame, profile: ShopProfile = DEFAULT_PROFILE) -> DataFrame:
    """One row per product tile of every page: link, title, model, EAN, image, bullets, prices."""
    return products_from_tiles(raw_tiles(pages), profile)


def page_counts(pages: DataFrame, profile: ShopProfile = DEFAULT_PROFILE) -> DataFrame:
    """Planned page count per crawl and category, read from page 1.

    'Total N Pages' in the page text, else the largest page=N among its links, else 1;
    capped at the profile's maximum and never below 1.
    """
    small_batches(pages.sparkSession)
    first = pages.filter(F.col("page") == 1).select("crawl_id", "category_slug", "page", "html")
    signals = spread(first).mapInPandas(P.page_signals, P.PAGE_SCHEMA)
    stated = F.regexp_extract(F.col("page_text"), r"(?iU)Total\s+(\d+)\s+Pages", 1)
    linked = F.array_max(
        F.transform(
            F.filter(F.col("hrefs"), lambda h: h.rlike(r"page=\d")),
            lambda h: F.regexp_extract(h, r"page=(\d+)", 1).try_cast("bigint"),
        )
    )
    n = F.when(stated != "", stated.try_cast("bigint")).otherwise(F.coalesce(linked, F.lit(1)))
    planned = F.greatest(F.least(n, F.lit(profile.max_pages)), F.lit(1)).cast("int")
    return signals.select("crawl_id", "category_slug", planned.alias("planned_pages")).dropDuplicates(
        ["crawl_id", "category_slug"]
    )


def discover_pages(pages: DataFrame, profile: ShopProfile = DEFAULT_PROFILE) -> DataFrame:
    """One row per planned page of each crawl and category that has a page 1."""
    counts = page_counts(pages, profile)
    base = profile.supplier_base_url.rstrip("/")
    return counts.select(
        "crawl_id",
        "category_slug",
        F.explode(F.sequence(F.lit(1), F.col("planned_pages"))).alias("page"),
        "planned_pages",
    ).select(
        "crawl_id",
        "category_slug",
        "page",
        F.concat(F.lit(f"{base}/collections/"), F.col("category_slug"), F.lit("?page="), F.col("page").cast("string")).alias(
            "url"
        ),
        "planned_pages",
    )


def with_first_seen(tiles: DataFrame) -> DataFrame:
    """Mark tiles whose URL shows on no earlier page of the same crawl and category.

    The window is per (crawl, category, URL), so it holds one URL's tiles only.
    """
    w = Window.partitionBy("crawl_id", "category_slug", "product_url")
    return tiles.withColumn("first_seen", F.col("page") == F.min("page").over(w))


def first_seen_products(products: DataFrame) -> DataFrame:
    """Tiles kept on the first page that shows their URL (repeats on that page stay)."""
    return with_first_seen(products.select(*TILE_KEY, "product_url")).filter("first_seen").drop("first_seen")


def truncate_collections(pages: DataFrame, products: DataFrame, profile: ShopProfile = DEFAULT_PROFILE) -> DataFrame:
    """Where each crawl's category stops: planned count, a missing or empty page, or no new URL."""
    slugs = pages.select("crawl_id", "category_slug").distinct()
    counts = page_counts(pages, profile)
    plan = discover_pages(pages, profile).select("crawl_id", "category_slug", "page")
    present = pages.select("crawl_id", "category_slug", "page").distinct().withColumn("_present", F.lit(True))
    marked = with_first_seen(products.select(*TILE_KEY, "product_url"))
    per_page = marked.groupBy("crawl_id", "category_slug", "page").agg(
        F.count(F.lit(1)).alias("_tiles"), F.count_if("first_seen").alias("_new")
    )
    walk = plan.join(present, ["crawl_id", "category_slug", "page"], "left").join(
        per_page, ["crawl_id", "category_slug", "page"], "left"
    )
    reason = (
        F.when(F.col("_present").isNull(), F.lit("missing"))
        .when(F.coalesce(F.col("_tiles"), F.lit(0)) == 0, F.lit("empty"))
        .when((F.col("page") > 1) & (F.coalesce(F.col("_new"), F.lit(0)) == 0), F.lit("no_new"))
    )
    stops = (
        walk.withColumn("_reason", reason)
        .filter(F.col("_reason").isNotNull())
        .groupBy("crawl_id", "category_slug")
        .agg(F.min_by(F.struct("page", "_reason"), F.col("page")).alias("_stop"))
    )
    out = slugs.join(counts, ["crawl_id", "category_slug"], "left").join(stops, ["crawl_id", "category_slug"], "left")
    return out.select(
        "crawl_id",
        "category_slug",
        "planned_pages",
        F.when(F.col("planned_pages").isNull(), F.lit(0))
        .when(F.col("_stop").isNull(), F.col("planned_pages"))
        .otherwise(F.col("_stop.page") - 1)
        .cast("int")
        .alias("pages_kept"),
        F.when(F.col("planned_pages").isNull(), F.lit("missing"))
        .when(F.col("_stop").isNull(), F.lit("planned"))
        .otherwise(F.col("_stop._reason"))
        .alias("stop_reason"),
    )


def category_label(slug: Column) -> Column:
    """'smart-office' -> 'Smart Office': dashes to spaces, each letter run capitalised."""
    spaced = F.regexp_replace(slug, "-", " ")
    runs = F.regexp_extract_all(spaced, F.lit(r"(\p{L}+|[^\p{L}]+)"), 1)
    cased = F.transform(
        runs,
        lambda r: F.when(r.rlike(r"^\p{L}"), F.concat(F.upper(F.substring(r, 1, 1)), F.lower(F.substring(r, 2, 1 << 30)))).otherwise(r),
    )
    return F.array_join(cased, "")


def scrape_run_id(at: Column, crawl_id: Column) -> Column:
    """``supplier_scrape_<yyyyMMddTHHmmssZ>_<8 hex>``; the hex digits come from the crawl id."""
    return F.concat(
        F.lit("supplier_scrape_"),
        F.date_format(at, "yyyyMMdd'T'HHmmss'Z'"),
        F.lit("_"),
        F.substring(F.sha2(crawl_id, 256), 1, 8),
    )


def load_supplier_catalog(
    pages: DataFrame, at: dt.datetime | None = None, profile: ShopProfile = DEFAULT_PROFILE, carry: Sequence[str] = ()
) -> DataFrame:
    """Each crawl's pages as one supplier_products snapshot (one scrape run per crawl).

    Pages beyond the pagination cut and tiles already seen on an earlier page of the
    category are dropped. ``at`` stamps every run; without it each run is stamped
    with its crawl's last fetch time, to the second. ``carry``: columns of the tiles, such as ``crawl_id``, to return too.
    """
    products = materialize(extract_products(pages, profile))
    cut = truncate_collections(pages, products, profile).select("crawl_id", "category_slug", "pages_kept")
    kept = with_first_seen(products).join(cut, ["crawl_id", "category_slug"]).filter(
        F.col("first_seen") & (F.col("page") <= F.col("pages_kept"))
    )
    if at is not None:
        stamp = F.lit(at.astimezone(dt.timezone.utc).replace(microsecond=0)).cast("timestamp")
        stamps = pages.select("crawl_id").distinct().withColumn("_at", stamp)
    else:
        stamps = pages.groupBy("crawl_id").agg(F.date_trunc("second", F.max("fetched_at")).alias("_at"))
    kept = kept.join(stamps, "crawl_id")
    run = scrape_run_id(F.col("_at"), F.col("crawl_id"))
    key = product_key(F.col("ean"), F.col("model"), F.col("slug"), F.col("product_url"))
    payload = F.to_json(
        F.struct("product_url", "slug", "ean", "title", "model", "main_image_url", "short_description",
                 "price_now_raw", "price_was_raw", "stock_status"),
        {"ignoreNullFields": "false"},
    )
    out = kept.select(
        run.alias("scrape_run_id"),
        F.col("_at").alias("scraped_at"),
        F.lit(profile.source_system).alias("source_system"),
        key.alias("source_product_key"),
        category_label(F.col("category_slug")).alias("category"),
        "product_url",
        "title",
        "short_description",
        "price_now_raw",
        clean_money(F.col("price_now_raw")).alias("price_now_num"),
        "price_was_raw",
        clean_money(F.col("price_was_raw")).alias("price_was_num"),
        F.lit(profile.currency).alias("currency"),
        "main_image_url",
        "ean",
        "model",
        "stock_status",
        "slug",
        payload.alias("raw_payload"),
        F.col("_at").alias("record_loaded_at"),
        *carry,
    )
    return out.select(*[F.col(n).cast(t).alias(n) for n, t, _ in SUPPLIER_PRODUCTS], *carry)
