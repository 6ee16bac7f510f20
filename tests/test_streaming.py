"""Current tables and the refresh: order of arrival, replays and restarts do not change results."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from stockroom.plans import history, reconcile
from stockroom.plans.sql_fragments import DEDUPED_ORDERS
from stockroom.streaming import refresh, views
from stockroom.streaming.current import committed_versions
from stockroom.tables import read_table
from tests.checking import assert_same_bag, duck


#: Takes all that has arrived as complete.
AT_ONCE = dt.timedelta(0)


def _runs(df, col):
    return sorted(r[0] for r in df.select(col).distinct().collect())


def _bag(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_catalog_merge_ignores_order_and_replays(spark, odd, scratch_dir):
    products = read_table(spark, odd, "supplier_products")
    runs = _runs(products, "scrape_run_id")
    forward, backward = os.path.join(scratch_dir, "f"), os.path.join(scratch_dir, "b")
    for run in runs:
        views.merge_current_catalog(products.filter(F.col("scrape_run_id") == run), forward)
    for run in reversed(runs):
        views.merge_current_catalog(products.filter(F.col("scrape_run_id") == run), backward)
    views.merge_current_catalog(products.filter(F.col("scrape_run_id") == runs[0]), backward)
    a = views.read_current(spark, forward, views.view_schema("supplier_products"))
    b = views.read_current(spark, backward, views.view_schema("supplier_products"))
    assert a.count() == products.select("source_product_key").distinct().count()
    keyed = a.select("source_product_key", "scraped_at").join(
        products.groupBy("source_product_key").agg(F.max("scraped_at").alias("m")), "source_product_key"
    )
    assert keyed.filter("scraped_at <> m").count() == 0
    assert _bag(a.select("source_product_key", "scraped_at")) == _bag(b.select("source_product_key", "scraped_at"))
    assert len(committed_versions(spark, backward)) == len(runs) + 1


def test_listing_merge_skips_blank_skus(spark, odd, scratch_dir):
    listings = read_table(spark, odd, "listings")
    path = os.path.join(scratch_dir, "cur")
    for run in _runs(listings, "import_run_id"):
        views.merge_current_listings(listings.filter(F.col("import_run_id") == run), path)
    cur = views.read_current(spark, path, views.view_schema("listings"))
    assert cur.filter("coalesce(sku_id, '') = ''").count() == 0
    assert cur.count() == cur.select("store_name", "sku_id").distinct().count()
    want = listings.filter("coalesce(sku_id, '') <> ''").select("store_name", "sku_id").distinct().count()
    assert cur.count() == want


def test_order_lines_stream_survives_restarts(spark, sf_small, scratch_dir):
    orders = read_table(spark, sf_small, "completed_orders")
    landing, path, ckpt = (os.path.join(scratch_dir, p) for p in ("in", "cur", "ckpt"))
    runs = _runs(orders, "import_run_id")
    # Newest loads first, so older loads arrive late.
    for chunk in (runs[len(runs) // 2 :], runs[: len(runs) // 2], runs[:2]):
        orders.filter(F.col("import_run_id").isin(chunk)).repartition(1).write.mode("append").parquet(landing)
        result = views.stream_order_lines(spark, landing, path, ckpt, files_per_batch=1)
    cols = ", ".join(result.columns)
    assert_same_bag(result, duck(sf_small), f"SELECT {cols} FROM ({DEDUPED_ORDERS})")


def test_stock_changes_stream_survives_restarts(spark, sf_small, scratch_dir):
    products = read_table(spark, sf_small, "supplier_products")
    landing, path, ckpt = (os.path.join(scratch_dir, p) for p in ("in", "statuses", "ckpt"))
    runs = _runs(products, "scraped_at")
    # Every other scrape first, so that the rest arrive late and between them; the last ones arrive twice.
    for chunk in (runs[::2], runs[1::2], runs[-2:]):
        products.filter(F.col("scraped_at").isin(chunk)).repartition(3).write.mode("append").parquet(landing)
        result = views.stream_stock_changes(spark, landing, path, ckpt, files_per_batch=2)
    assert assert_same_bag(result, duck(sf_small), history.STOCK_CHANGES_SQL) > 0


def test_refresh_loads_each_file_once(spark, sf_small, scratch_dir):
    landing, warehouse, ckpt = (os.path.join(scratch_dir, p) for p in ("in", "wh", "ckpt"))
    tables = {f.input_name: read_table(spark, sf_small, f.input_name) for f in refresh.FEEDS}
    for name, df in tables.items():
        df.repartition(1).write.mode("append").parquet(os.path.join(landing, name))
    first = refresh.incremental_refresh(spark, landing, warehouse, ckpt, quiet=AT_ONCE)
    counts = {t: refresh.read_stored(spark, warehouse, t).count() for t in ("listings", "completed_orders")}
    # The same files delivered again, under new file names, load nothing more.
    for name, df in tables.items():
        df.repartition(1).write.mode("append").parquet(os.path.join(landing, name))
    second = refresh.incremental_refresh(spark, landing, warehouse, ckpt, quiet=AT_ONCE)
    assert _bag(first) == _bag(second)
    for t, n in counts.items():
        assert refresh.read_stored(spark, warehouse, t).count() == n
    log = {(r.target_table, r.source): r.rows_appended for r in second.collect()}
    assert sum(v for (t, _), v in log.items() if t == "listings") == counts["listings"]
    assert {s for t, s in log if t == "supplier_products"} == set(_runs(tables["collection_pages"], "crawl_id"))


def test_a_stop_before_the_log_repeats_no_load(spark, sf_small, scratch_dir, monkeypatch):
    landing, warehouse, ckpt = (os.path.join(scratch_dir, p) for p in ("in", "wh", "ckpt"))
    feeds = refresh.FEEDS[:1]
    rows = read_table(spark, sf_small, "inventory_sheets")
    rows.repartition(2).write.parquet(os.path.join(landing, "inventory_sheets"))
    append = refresh.append_to_folder

    def stopped(*args):
        append(*args)
        raise InterruptedError("stopped for this test")

    monkeypatch.setattr(refresh, "append_to_folder", stopped)
    with pytest.raises(InterruptedError):
        refresh.incremental_refresh(spark, landing, warehouse, ckpt, quiet=AT_ONCE, feeds=feeds)
    monkeypatch.undo()
    for _ in range(2):
        log = refresh.incremental_refresh(spark, landing, warehouse, ckpt, quiet=AT_ONCE, feeds=feeds)
        assert log.count() == rows.select("source_filename").distinct().count()
        assert refresh.read_stored(spark, warehouse, "listings").count() == log.agg(F.sum("rows_appended")).first()[0]


def test_a_crawl_over_two_runs_is_loaded_once_it_is_complete(spark, sf_small, scratch_dir):
    pages = read_table(spark, sf_small, "collection_pages")
    feeds = refresh.FEEDS[3:]
    crawl = pages.agg(F.max("crawl_id")).first()[0]
    second = (F.col("crawl_id") == crawl) & (F.col("page") > 1)
    stored = {}
    for name, parts in (("whole", [F.lit(True)]), ("parts", [~second, second])):
        landing, warehouse, ckpt = (os.path.join(scratch_dir, name, p) for p in ("in", "wh", "ckpt"))
        for part in parts:
            pages.filter(part).write.mode("append").parquet(os.path.join(landing, "collection_pages"))
            # Its last part has only just arrived.
            assert refresh.incremental_refresh(spark, landing, warehouse, ckpt, feeds=feeds).count() == 0
            assert refresh.read_stored(spark, warehouse, "supplier_products").count() == 0
        later = dt.datetime.now(dt.UTC) + refresh.QUIET
        log = refresh.incremental_refresh(spark, landing, warehouse, ckpt, at=dt.datetime(2024, 8, 1), now=later, feeds=feeds)
        stored[name] = _bag(log), _bag(refresh.read_stored(spark, warehouse, "supplier_products"))
        assert refresh.late_arrivals(spark, warehouse, feeds).count() == 0
    assert stored["whole"] == stored["parts"]
    assert len(stored["parts"][1]) > 0


def test_loads_that_arrive_in_parts_are_loaded_whole(spark, sf_small, scratch_dir):
    tables = {f.input_name: read_table(spark, sf_small, f.input_name) for f in refresh.FEEDS}
    logs = {}
    for name, parts in (("whole", 1), ("parts", 3)):
        landing, warehouse, ckpt = (os.path.join(scratch_dir, name, p) for p in ("in", "wh", "ckpt"))
        for table, df in tables.items():
            df.repartition(parts).write.parquet(os.path.join(landing, table))
        logs[name] = _bag(refresh.incremental_refresh(spark, landing, warehouse, ckpt, files_per_batch=1, quiet=AT_ONCE))
        assert refresh.late_arrivals(spark, warehouse).count() == 0
    assert logs["whole"] == logs["parts"]
    # The reports read what the refresh has written.
    assert reconcile.inventory_actions(spark, warehouse).columns[-1] == "action_type"
    assert read_table(spark, warehouse, "listings").count() == sum(r[2] for r in logs["parts"] if r[0] == "listings")


def test_what_comes_after_its_load_is_reported(spark, sf_small, scratch_dir):
    landing, warehouse, ckpt = (os.path.join(scratch_dir, p) for p in ("in", "wh", "ckpt"))
    tables = {f.input_name: read_table(spark, sf_small, f.input_name) for f in refresh.FEEDS}
    rows = tables["inventory_sheets"]
    one = rows.agg(F.min("source_filename")).first()[0]
    late = (F.col("source_filename") == one) & (F.col("row_index") % 2 == 1)
    for table, df in tables.items():
        (df.filter(~late) if table == "inventory_sheets" else df).write.parquet(os.path.join(landing, table))
    refresh.incremental_refresh(spark, landing, warehouse, ckpt, quiet=AT_ONCE)
    rows.filter(late).write.mode("append").parquet(os.path.join(landing, "inventory_sheets"))
    refresh.incremental_refresh(spark, landing, warehouse, ckpt, quiet=AT_ONCE)
    assert _bag(refresh.late_arrivals(spark, warehouse)) == [(one, rows.filter(late).count())]


def test_order_load_in_two_parts_keeps_all_lines(spark, sf_small, scratch_dir):
    orders = read_table(spark, sf_small, "completed_orders")
    run = _runs(orders, "import_run_id")[0]
    load = orders.filter(F.col("import_run_id") == run).dropDuplicates()
    # A second line under the same order and SKU, made up for this test.
    second = load.orderBy("order_number", "sku_id").limit(5).withColumn("sold_qty", F.lit(77))
    path = os.path.join(scratch_dir, "cur")
    for part in (load, second, second):
        views.merge_order_lines(part, path)
    found = views.read_current(spark, path, views.view_schema("completed_orders"))
    assert found.count() == load.count() + 5
