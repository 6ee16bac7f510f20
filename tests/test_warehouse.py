"""The warehouse: idempotent creation with the stored layout, checked appends, parameterised SQL."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from stockroom.plans import warehouse as plans
from stockroom.sources import warehouse
from stockroom.tables import STORED_TABLES, read_table


def test_init_is_idempotent_and_matches_stored_layout(spark, sf_small):
    cols = plans.init_warehouse(spark, sf_small, namespace="wh_layout").collect()
    again = plans.init_warehouse(spark, sf_small, namespace="wh_layout").collect()
    assert cols == again
    for table in STORED_TABLES:
        stored = read_table(spark, sf_small, table).schema
        mine = sorted((r.position, r.column_name, r.data_type) for r in cols if r.table_name == table)
        assert mine == [(i, f.name, f.dataType.simpleString()) for i, f in enumerate(stored.fields, start=1)]
    required = {(r.table_name, r.column_name) for r in cols if not r.nullable}
    assert ("listings", "marketplace") in required and ("supplier_products", "source_product_key") in required
    assert ("statement_lines", "source_filename") not in required


def test_append_keeps_rows_and_counts(spark, sf_small):
    plans.init_warehouse(spark, sf_small, namespace="wh_append")
    listings = read_table(spark, sf_small, "listings")
    n = warehouse.append_snapshot(listings, "listings", "wh_append")
    assert n == listings.count()
    plans.init_warehouse(spark, sf_small, namespace="wh_append")
    assert spark.table("wh_append.listings").count() == n
    assert warehouse.append_snapshot(listings.limit(0), "listings", "wh_append") == 0


def test_append_rejects_null_in_required_column(spark, sf_small):
    listings = read_table(spark, sf_small, "listings").withColumn("store_name", F.lit(None).cast("string"))
    with pytest.raises(PySparkException):
        warehouse.append_snapshot(listings, "listings", "wh_reject")
    assert spark.table("wh_reject.listings").count() == 0


def test_query_tables_binds_parameters(spark, sf_small):
    sql = "SELECT count(*) AS n FROM completed_orders WHERE imported_at >= :since AND store_name = :store"
    store = read_table(spark, sf_small, "completed_orders").select("store_name").first()[0]
    since = dt.datetime(2024, 3, 1)
    got = plans.query_tables(spark, sf_small, sql, {"since": since, "store": store}).first().n
    want = (
        read_table(spark, sf_small, "completed_orders")
        .filter((F.col("imported_at") >= F.lit(since)) & (F.col("store_name") == store))
        .count()
    )
    assert got == want
    assert plans.query_tables(spark, sf_small).count() > 0


def test_a_new_catalog_finds_earlier_loads(spark, sf_small):
    listings = read_table(spark, sf_small, "listings")
    n = warehouse.append_snapshot(listings, "listings", "wh_again")
    spark.sql("DROP TABLE wh_again.listings")  # forgets the table, as the end of a session without a metastore does
    assert warehouse.append_snapshot(listings, "listings", "wh_again") == n
    assert spark.table("wh_again.listings").count() == 2 * n


def test_one_crawl_can_be_loaded_alone(spark, sf_small):
    from stockroom.plans import catalog

    crawl = read_table(spark, sf_small, "collection_pages").agg(F.min("crawl_id")).first()[0]
    load = catalog.load_supplier_catalog(spark, sf_small, namespace="wh_crawl", crawl_id=crawl)
    assert load.select("scrape_run_id").distinct().count() == 1
    assert catalog.load_supplier_catalog(spark, sf_small, namespace="wh_crawl", crawl_id="no such crawl").count() == 0
