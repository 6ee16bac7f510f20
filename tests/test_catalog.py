"""Catalog extraction from stored pages: a worked tile, pagination cuts, keys, and a brute-force
check of the first-seen filter. The HTML below is made up for the tests."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pandas as pd
from pyspark.sql import functions as F

from stockroom.functions.urls import product_key
from stockroom.operators import catalog
from stockroom.shop import ShopProfile
from stockroom.sources import pages as page_source
from tests.conftest import data_root

SHOP = ShopProfile(supplier_base_url="https://shop.example")
PAGES_SCHEMA = "crawl_id string, fetched_at timestamp, category_slug string, page int, url string, html string"

TILE = """
<div class="site-product js_product">
  <div class="product-picture-wrap"><img srcset="//cdn.example/a.jpg 1x, /b.jpg 2x"></div>
  <a href="/product/buds-4?ean=123" data-sku=" B4 ">Buds <b>4</b></a>
  <div class="product-points">
    <p class="product-point"><span>*</span><span>Long play</span></p>
    <p class="product-point"><span>Bass &amp; ANC</span></p>
  </div>
  <p class="product-price"><span></span><del>KES 3,500</del></p>
  <a class="js_add_to_cart" data-price="2800">Out of <i>stock</i></a>
</div>
<div class="site-product js_product"><a href="https://shop.example/product/x">Dropped</a></div>
"""


def _pages(spark, rows):
    at = dt.datetime(2024, 1, 1, 6, 0, 0)
    return spark.createDataFrame(
        [("c1", at, slug, page, f"https://shop.example/collections/{slug}?page={page}", html) for slug, page, html in rows],
        PAGES_SCHEMA,
    )


def _tile(url):
    return f'<div class="js_product site-product"><a href="/product/{url}" data-name="{url}">x</a><a class="js_add_to_cart">add</a></div>'


def test_worked_tile(spark):
    pages = _pages(spark, [("audio", 1, "<html><body><br>" + TILE + "</body>")])
    rows = catalog.load_supplier_catalog(pages, profile=SHOP).collect()
    assert len(rows) == 1
    r = rows[0]
    assert r.source_product_key == "ean:123"
    assert r.product_url == "https://shop.example/product/buds-4?ean=123"
    assert (r.slug, r.title, r.model) == ("buds-4", "Buds4", "B4")
    assert r.main_image_url == "https://cdn.example/a.jpg"
    assert r.short_description == "Long play, Bass & ANC"
    assert r.price_now_num == Decimal("2800") and r.price_was_num == Decimal("3500")
    assert r.stock_status == "OutOfStock" and r.category == "Audio"


def _page(total, urls):
    head = f"<p>Total {total} Pages</p>" if total else ""
    return "<div>" + head + "".join(_tile(u) for u in urls) + "</div>"


def test_pagination_cut(spark):
    rows = [("smart-office", 1, _page(4, "aab")), ("smart-office", 2, _page(None, "bc")),
            ("smart-office", 3, _page(None, "c")), ("smart-office", 4, _page(None, "d"))]
    pages = _pages(spark, rows)
    loaded = catalog.load_supplier_catalog(pages, profile=SHOP)
    assert sorted(r.slug for r in loaded.collect()) == ["a", "a", "b", "c"]
    assert {r.category for r in loaded.collect()} == {"Smart Office"}
    cut = catalog.truncate_collections(pages, catalog.extract_products(pages, SHOP), SHOP).first()
    assert (cut.planned_pages, cut.pages_kept, cut.stop_reason) == (4, 2, "no_new")

    missing = _pages(spark, [rows[0], rows[2], rows[3]])
    assert sorted(r.slug for r in catalog.load_supplier_catalog(missing, profile=SHOP).collect()) == ["a", "a", "b"]
    cut = catalog.truncate_collections(missing, catalog.extract_products(missing, SHOP), SHOP).first()
    assert (cut.pages_kept, cut.stop_reason) == (1, "missing")


def test_page_counts_from_links_and_cap(spark):
    links = '<a href="?page=3">3</a><a href="/x?page=12">12</a>'
    pages = _pages(spark, [("a", 1, links), ("b", 1, "<p>total  99\npages</p>"), ("c", 1, "<p>Total 0 Pages</p>"), ("d", 1, "")])
    got = {r.category_slug: r.planned_pages for r in catalog.page_counts(pages, SHOP).collect()}
    assert got == {"a": 12, "b": 60, "c": 1, "d": 1}
    urls = catalog.discover_pages(pages, SHOP).filter("category_slug = 'a'").orderBy("page").collect()
    assert [r.url for r in urls][:2] == ["https://shop.example/collections/a?page=1", "https://shop.example/collections/a?page=2"]


def test_product_key_cases(spark):
    df = spark.createDataFrame(
        [(" 12 ", None, None, None), ("", "X1", "s", "u"), (None, None, None, None), ("", " ", "slug", "u")],
        "ean string, model string, slug string, url string",
    )
    got = [r[0] for r in df.select(product_key(F.col("ean"), F.col("model"), F.col("slug"), F.col("url"))).collect()]
    assert got == ["ean:12", "model:X1", "url_hash:da39a3ee5e6b4b0d", "slug:slug"]


def test_first_seen_matches_brute_force(spark):
    folder = os.path.join(data_root(), "sf0.01")
    pages = spark.read.parquet(os.path.join(folder, "collection_pages.parquet"))
    tiles = catalog.extract_products(pages).select(*catalog.TILE_KEY, "product_url").collect()
    earliest = {}
    for t in tiles:
        k = (t.crawl_id, t.category_slug, t.product_url)
        earliest[k] = min(earliest.get(k, t.page), t.page)
    want = sorted((t.crawl_id, t.category_slug, t.page, t.tile_index) for t in tiles
                  if t.page == earliest[(t.crawl_id, t.category_slug, t.product_url)])
    got = sorted(tuple(r)[:4] for r in catalog.first_seen_products(catalog.extract_products(pages)).collect())
    assert got == want


def test_tiles_are_handed_on_in_parts():
    """A task holds few tiles at a time, however many pages it is given."""
    n = 2 * page_source.TOGETHER + 1
    taken = []

    def batches():
        for page in range(1, n + 1):
            taken.append(page)
            yield pd.DataFrame({"crawl_id": ["c"], "category_slug": ["a"], "page": [page], "html": [TILE * 2]})

    parts = page_source.extract_tiles(batches())
    first = next(parts)
    assert len(first) == page_source.TOGETHER and len(taken) <= page_source.TOGETHER
    whole_batch = pd.concat(page_source.extract_tiles(iter([pd.concat(batches())])))
    rest = list(parts)
    assert max(map(len, rest)) <= page_source.TOGETHER
    assert pd.concat([first, *rest]).equals(whole_batch) and len(whole_batch) == 2 * n
    assert list(zip(whole_batch["page"], whole_batch["tile_index"])) == [(p, i) for p in range(1, n + 1) for i in (0, 1)]


def test_pages_reach_python_in_small_batches(spark):
    pages = _pages(spark, [("a", 1, TILE)])
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.unset("spark.sql.execution.arrow.maxBytesPerBatch")
    catalog.raw_tiles(pages)
    large = spark.range(0, 40, 1, 1).select(F.repeat(F.lit("x"), 1 << 20).alias("html"))
    sizes = large.mapInPandas(lambda batches: (pd.DataFrame({"n": [len(b)]}) for b in batches), "n int").collect()
    assert max(r.n for r in sizes) <= 5 and sum(r.n for r in sizes) == 40


def test_first_pages_are_handed_on_in_parts():
    n = page_source.TOGETHER + 1
    pages = pd.DataFrame({"crawl_id": "c", "category_slug": [f"a{k}" for k in range(n)], "page": 1, "html": '<a href="?page=2">Two</a>'})
    parts = list(page_source.page_signals(iter([pages])))
    assert [len(p) for p in parts] == [page_source.TOGETHER, 1]
    rows = pd.concat(parts)
    assert list(rows["category_slug"]) == list(pages["category_slug"]) and set(rows["page_text"]) == {"Two"} and rows["hrefs"].iloc[-1] == ["?page=2"]


def test_texts_of_long_first_pages_do_not_pile_up():
    """Long pages come in batches of a few; their texts are handed on before more pages are read."""
    taken = []

    def batches():
        for n in range(5):
            taken.append(n)
            yield pd.DataFrame({"crawl_id": "c", "category_slug": [f"a{n}", f"b{n}"], "page": 1, "html": "<p>" + "long " * 1000})

    parts = page_source.page_signals(batches())
    assert list(next(parts)["category_slug"]) == ["a0", "b0"] and taken == [0]
    assert [len(p) for p in parts] == [2, 2, 2, 2]
