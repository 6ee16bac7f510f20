"""Sales by price, settlements, demand and open actions against SQL, a replay of every moment, and worked cases."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from stockroom.plans import reconcile, sales
from stockroom.plans.finance import SALES_BY_SKU_WEEK_SQL
from tests.checking import bag, duck, spark_rows
from tests.conftest import data_root


@pytest.mark.parametrize("data", ["sf0.001", "odd"])
def test_open_actions_match_a_replay_of_every_moment(spark, data):
    folder = os.path.join(data_root(), data)
    con = duck(folder)
    for table in ("supplier_products", "listings"):
        con.execute(f"CREATE TABLE all_{table} AS SELECT * FROM {table}")
    times = [t for (t,) in con.sql("SELECT scraped_at FROM all_supplier_products UNION SELECT record_loaded_at FROM all_listings ORDER BY 1").fetchall()]
    opened, want = {}, []
    for t in times:
        con.execute(f"CREATE OR REPLACE VIEW supplier_products AS SELECT * FROM all_supplier_products WHERE scraped_at <= '{t}'")
        con.execute(f"CREATE OR REPLACE VIEW listings AS SELECT * FROM all_listings WHERE record_loaded_at <= '{t}'")
        now = set(con.sql(f"SELECT DISTINCT sku_id, action_type FROM ({reconcile.INVENTORY_ACTIONS_SQL})").fetchall())
        for action in set(opened) - now:
            start = opened.pop(action)
            want.append((*action, start, t, (t - start).total_seconds() / 86400))
        for action in now - set(opened):
            opened[action] = t
    want += [(*action, start, None, (times[-1] - start).total_seconds() / 86400) for action, start in opened.items()]
    assert want and bag(spark_rows(reconcile.action_delays(spark, folder))) == bag(want)


@pytest.mark.parametrize("data", ["sf0.001", "odd", "sf0.01", "sf0.1"])
def test_forecast_is_about_as_good_as_the_recent_average(spark, data):
    folder = os.path.join(data_root(), data)
    rows = sales.demand_forecast(spark, folder)
    assert rows.groupBy("sku_id").count().filter("count <> 8").isEmpty()
    con = duck(folder)
    sold = {(s, w): u for s, w, u in con.sql(f"SELECT sku_id, week_start, units FROM ({SALES_BY_SKU_WEEK_SQL})").fetchall()}
    tested = rows.filter(F.col("units").isNotNull()).collect()
    start = min(r.week_start for r in tested)
    ours = plain = 0.0
    for r in tested:
        assert r.units == sold.get((r.sku_id, r.week_start), 0) and r.forecast_units >= 0
        recent = sum(sold.get((r.sku_id, start - dt.timedelta(weeks=k)), 0) for k in range(1, 5)) / 4
        ours += (r.forecast_units - r.units) ** 2
        plain += (recent - r.units) ** 2
    assert ours <= 1.2 * plain, (ours, plain)


def test_refilled_listings_equal_a_load_with_the_longer_alias_list(spark, sf_mid, scratch_dir, monkeypatch):
    from stockroom.functions import sheets as S
    from stockroom.sources import loaders, refill
    from stockroom.tables import read_table

    rows = read_table(spark, sf_mid, "export_arrivals").filter("export_kind = 'inventory'")
    at = loaders.load_time()
    stored = loaders.load_inventory_export(rows, at)
    changed = refill.refill_listings(stored, f"{scratch_dir}/repaired")
    repaired = spark.read.parquet(f"{scratch_dir}/repaired")
    assert not changed.isEmpty() and refill.reread_listings(repaired).filter("_changed").isEmpty()
    before = bag(spark_rows(stored))
    monkeypatch.setitem(S.INVENTORY_ALIASES, "selling_price", (*S.INVENTORY_ALIASES["selling_price"], "price_kes"))
    want = bag(spark_rows(loaders.load_inventory_export(rows, at)))
    assert bag(spark_rows(repaired)) == want != before


@pytest.mark.parametrize("data", ["sf0.001", "odd", "sf0.01"])
def test_confirmed_suggestions_become_mappings_once(spark, data, scratch_dir):
    import shutil

    from stockroom.operators import mapping
    from stockroom.plans import matching
    from stockroom.tables import read_table

    folder = os.path.join(data_root(), data)
    added = matching.apply_mapping_review(spark, folder, output=scratch_dir)
    for table in ("supplier_products", "listings"):
        shutil.copy(os.path.join(folder, f"{table}.parquet"), scratch_dir)
    assert matching.apply_mapping_review(spark, scratch_dir).isEmpty()
    products, listings, lmap, smap = (
        read_table(spark, scratch_dir, name) for name in ("supplier_products", "listings", "sku_listing_map", "sku_source_map")
    )
    old_lmap, old_smap = (read_table(spark, folder, name) for name in ("sku_listing_map", "sku_source_map"))
    assert old_lmap.exceptAll(lmap).isEmpty() and old_smap.exceptAll(smap).isEmpty()
    assert lmap.count() == old_lmap.count() + added.count()
    linked = mapping.resolve_sku_identity(listings, products, lmap, smap).select("store_name", "sku_id", "source_product_key")
    wanted = added.select("store_name", added.marketplace_sku_key.alias("sku_id"), "source_product_key")
    assert not wanted.isEmpty() and wanted.exceptAll(linked.distinct()).isEmpty()
    review = matching.mapping_review(spark, folder).filter("confidence_score = 100")
    todo = mapping.unmapped_listings(read_table(spark, folder, "listings"), old_lmap)
    expected = review.join(todo, ["store_name", "sku_id"], "left_semi").select("store_name", "sku_id", "source_product_key")
    assert bag(spark_rows(wanted)) == bag(spark_rows(expected))
    fresh = added.filter("new_product").select("internal_sku_id").distinct()
    assert fresh.join(old_lmap.unionByName(old_smap, allowMissingColumns=True), "internal_sku_id").isEmpty()
