"""Keep the four stored tables fresh: load each arriving export file and crawl once, and whole.

An export or a crawl can arrive in several files, and over several runs. One stream for each input notes which
files hold rows of which load, and when they arrived, in ``<warehouse>/_arrivals``; rows are not copied. A load is
complete once nothing more of it has arrived for ``quiet``; until then it is held back. Each run then loads what is complete
and not loaded yet:

1. its rows are read from the files they arrived in and go to ``<warehouse>/<table>.parquet/batch-<number>``, where the reports read them;
2. the load log is written to ``<warehouse>/_loads/<table>/batch-<number>``.

Numbers count the logged batches, so after a stop before the log was written the next run replaces what the stopped
one left. What arrives of a load after it was loaded stays out; ``late_arrivals`` reports it. Files must stay in the landing folder until they are loaded.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stockroom.operators.catalog import load_supplier_catalog
from stockroom.session import materialize, use_utc
from stockroom.shop import DEFAULT_PROFILE, ShopProfile
from stockroom.sources import loaders
from stockroom.sources.warehouse import append_to_folder
from stockroom.streaming.current import _fs
from stockroom.tables import COLLECTION_PAGES, EXPORT_ARRIVALS, SHEET_ROWS, schema_of

LOG = "target_table string, source string, rows_appended bigint, batch_id bigint, arrived bigint"
ARRIVALS = "source string, path string, arrived_at timestamp, arrival bigint"
#: How long nothing more of a load must have arrived before it counts as complete.
QUIET = dt.timedelta(minutes=30)

Load = Callable[[DataFrame, dt.datetime | Column, ShopProfile, Sequence[str]], DataFrame]


@dataclass(frozen=True)
class Feed:
    """One kind of load: where its files land, which of their rows are its own, what it loads into, and how.

    ``time`` names the column whose greatest value in a load is the load's time; without one, loads get the time of the run.
    """

    input_name: str
    target: str
    schema: str
    source_col: str
    copy_key: tuple[str, ...]
    load: Load
    rows: str = "true"
    time: str | None = None


SHEET_KEY = ("source_filename", "sheet_index", "row_index")
PAGE_KEY = ("crawl_id", "url")


def _inventory(rows: DataFrame, at: dt.datetime | Column, profile: ShopProfile, carry: Sequence[str]) -> DataFrame:
    return loaders.load_inventory_export(rows, at, profile, check_input=False, carry=carry)


def _orders(rows: DataFrame, at: dt.datetime | Column, profile: ShopProfile, carry: Sequence[str]) -> DataFrame:
    return loaders.load_order_export(rows, at, check_input=False, carry=carry)


def _statements(rows: DataFrame, at: dt.datetime | Column, profile: ShopProfile, carry: Sequence[str]) -> DataFrame:
    return loaders.load_weekly_statements(rows, at, check_input=False, per_file=True, carry=carry)


def _crawls(pages: DataFrame, at: dt.datetime | Column, profile: ShopProfile, carry: Sequence[str]) -> DataFrame:
    # Without a time for the run, a crawl's own last fetch is its time.
    return load_supplier_catalog(pages, at if isinstance(at, dt.datetime) else None, profile, carry)


#: Each kind of export lands in a folder of its own.
FEEDS = (
    Feed("inventory_sheets", "listings", SHEET_ROWS, "source_filename", SHEET_KEY, _inventory),
    Feed("order_sheets", "completed_orders", SHEET_ROWS, "source_filename", SHEET_KEY, _orders),
    Feed("statement_sheets", "statement_lines", SHEET_ROWS, "source_filename", SHEET_KEY, _statements),
    Feed("collection_pages", "supplier_products", COLLECTION_PAGES, "crawl_id", PAGE_KEY, _crawls),
)
#: All exports land together, with their kind and time of arrival.
MIXED_FEEDS = (
    Feed("export_arrivals", "listings", EXPORT_ARRIVALS, "source_filename", SHEET_KEY, _inventory, "export_kind = 'inventory'", "arrived_at"),
    Feed("export_arrivals", "completed_orders", EXPORT_ARRIVALS, "source_filename", SHEET_KEY, _orders, "export_kind = 'orders'", "arrived_at"),
    Feed("export_arrivals", "statement_lines", EXPORT_ARRIVALS, "source_filename", SHEET_KEY, _statements, "export_kind = 'statement'", "arrived_at"),
    Feed("collection_pages", "supplier_products", COLLECTION_PAGES, "crawl_id", PAGE_KEY, _crawls, time="fetched_at"),
)


def _exists(spark: SparkSession, path: str) -> bool:
    root, fs = _fs(spark, path)
    return bool(fs.exists(root))


def _folder(path: str, batch_id: int) -> str:
    return f"{path.rstrip('/')}/batch-{batch_id:012d}"


def read_folder_table(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame:
    """All batch folders of a table written by the refresh (empty when none yet)."""
    if not _exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(path)


def table_path_of(warehouse: str, table: str) -> str:
    return f"{warehouse.rstrip('/')}/{table}.parquet"


def read_arrivals(spark: SparkSession, warehouse: str, feed: Feed) -> DataFrame:
    """Which files hold rows of which load: ``source, path, arrived_at, arrival``, the last counting the stream's batches."""
    return read_folder_table(spark, f"{warehouse.rstrip('/')}/_arrivals/{feed.target}", ARRIVALS)


def read_log(spark: SparkSession, warehouse: str, feed: Feed) -> DataFrame:
    return read_folder_table(spark, f"{warehouse.rstrip('/')}/_loads/{feed.target}", LOG)


def read_files(spark: SparkSession, feed: Feed, arrivals: DataFrame) -> DataFrame:
    """The feed's rows in the files of ``arrivals``. Only file names pass through the driver, as for any read."""
    paths = [unquote(r["path"]) for r in arrivals.select("path").distinct().collect()]
    if not paths:
        return spark.createDataFrame([], feed.schema)
    return spark.read.schema(feed.schema).parquet(*paths).where(feed.rows)


def note_arrivals(spark: SparkSession, feed: Feed, landing: str, warehouse: str, checkpoint: str, files_per_batch: int | None):
    """Start the stream that notes what has arrived for a feed. It reads the loads' names only."""
    reader = spark.readStream.schema(feed.schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    rows = reader.parquet(f"{landing.rstrip('/')}/{feed.input_name}").where(feed.rows)
    files = rows.select(F.col(feed.source_col).alias("source"), F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_modification_time").alias("arrived_at"))

    def note(batch: DataFrame, batch_id: int) -> None:
        batch.distinct().withColumn("arrival", F.lit(batch_id).cast("bigint")).write.mode("overwrite").parquet(_folder(f"{warehouse.rstrip('/')}/_arrivals/{feed.target}", batch_id))

    stream = files.writeStream.foreachBatch(note).option("checkpointLocation", f"{checkpoint.rstrip('/')}/{feed.target}")
    return stream.trigger(availableNow=True).start()


def complete_loads(arrivals: DataFrame, log: DataFrame, quiet: dt.timedelta, now: dt.datetime | None = None) -> DataFrame:
    """Loads of which nothing more has arrived for ``quiet`` and that are not logged yet: ``source, arrived`` (the last arrival's number)."""
    loads = arrivals.groupBy("source").agg(F.max("arrived_at").alias("last"), F.max("arrival").alias("arrived"))
    if quiet:
        loads = loads.where(F.col("last") <= F.lit((now or dt.datetime.now(dt.UTC)) - quiet))
    return loads.select("source", "arrived").join(log.select("source"), "source", "left_anti")


def load_complete(
    spark: SparkSession, feed: Feed, warehouse: str, at: dt.datetime | None, profile: ShopProfile, quiet: dt.timedelta, now: dt.datetime | None = None
) -> None:
    """Load what is complete and not loaded yet, each load whole."""
    log, arrivals = read_log(spark, warehouse, feed), read_arrivals(spark, warehouse, feed)
    last = log.agg(F.max("batch_id")).first()[0]
    number = 0 if last is None else last + 1
    table_path = _folder(table_path_of(warehouse, feed.target), number)
    due = materialize(complete_loads(arrivals, log, quiet, now))
    if due.isEmpty():
        if last is None:
            # The reports can read the table before its first load.
            append_to_folder(spark.createDataFrame([], schema_of(feed.target)).repartition(1), feed.target, table_path)
        return
    rows = read_files(spark, feed, arrivals.join(due, "source", "left_semi"))
    rows = rows.join(due.select(F.col("source").alias(feed.source_col)), feed.source_col, "left_semi").dropDuplicates(list(feed.copy_key))
    time: dt.datetime | Column = loaders.load_time(at)
    if feed.time:
        times = materialize(rows.groupBy(feed.source_col).agg(F.max(feed.time).alias("_loaded_at")))
        rows, time = rows.join(times, feed.source_col), F.col("_loaded_at")
    loaded = feed.load(rows, time, profile, [feed.source_col])
    append_to_folder(loaded, feed.target, table_path)
    counts = loaded.groupBy(F.col(feed.source_col).alias("source")).agg(F.count("*").alias("rows_appended"))
    entries = due.join(counts, "source", "left").select(
        F.lit(feed.target).alias("target_table"), "source", F.coalesce("rows_appended", F.lit(0)).alias("rows_appended"), F.lit(number).cast("bigint").alias("batch_id"), "arrived"
    )
    entries.write.mode("overwrite").parquet(_folder(f"{warehouse.rstrip('/')}/_loads/{feed.target}", number))


def late_arrivals(spark: SparkSession, warehouse: str, feeds: Sequence[Feed] = FEEDS) -> DataFrame:
    """Rows that arrived after their load had been made, and so are in no table: ``source, rows``."""
    found = spark.createDataFrame([], "source string, rows bigint")
    for feed in feeds:
        arrivals = read_arrivals(spark, warehouse, feed).join(read_log(spark, warehouse, feed).select("source", "arrived"), "source")
        again = arrivals.where("arrival > arrived").select("source").distinct()
        suspects = materialize(arrivals.join(again, "source", "left_semi"))
        if suspects.isEmpty():
            continue
        key = [F.col(c).alias(f"key_{c}") for c in feed.copy_key]
        rows = read_files(spark, feed, suspects).select(F.col(feed.source_col).alias("source"), F.col("_metadata.file_path").alias("path"), *key)
        # A row that also came in time, in another file, is in the table.
        first = rows.join(suspects, ["source", "path"]).groupBy("source", *(f"key_{c}" for c in feed.copy_key))
        late = first.agg(F.min("arrival").alias("arrival"), F.max("arrived").alias("arrived")).where("arrival > arrived")
        found = found.union(late.groupBy("source").agg(F.count("*").alias("rows")))
    return found


def load_log(spark: SparkSession, warehouse: str, feeds: Sequence[Feed] = FEEDS) -> DataFrame:
    """Every load made so far: target table, file or crawl, and rows appended."""
    logs = [read_log(spark, warehouse, feed) for feed in feeds]
    return reduce(DataFrame.unionByName, logs).select("target_table", "source", "rows_appended")


def read_stored(spark: SparkSession, warehouse: str, table: str) -> DataFrame:
    """A stored table as the refresh has written it so far."""
    return read_folder_table(spark, table_path_of(warehouse, table), schema_of(table))


def incremental_refresh(
    spark: SparkSession,
    landing: str,
    warehouse: str,
    checkpoint: str,
    at: dt.datetime | None = None,
    profile: ShopProfile = DEFAULT_PROFILE,
    files_per_batch: int | None = None,
    quiet: dt.timedelta = QUIET,
    now: dt.datetime | None = None,
    feeds: Sequence[Feed] = FEEDS,
) -> DataFrame:
    """Load every complete export and crawl under ``landing/<input>`` that isn't loaded yet, and return the whole load log.

    One run: it notes the files that are there now, loads, and ends. A ``quiet`` of zero takes all that has arrived as complete. ``at`` is the
    loads' time where the feed has none, ``now`` the time from which ``quiet`` counts back; both default to the present.
    """
    use_utc(spark)
    for query in [note_arrivals(spark, feed, landing, warehouse, checkpoint, files_per_batch) for feed in feeds]:
        query.awaitTermination()
    # The feeds write to tables of their own, so they load side by side.
    with ThreadPoolExecutor(len(feeds)) as pool:
        for done in [pool.submit(load_complete, spark, feed, warehouse, at, profile, quiet, now) for feed in feeds]:
            done.result()
    return load_log(spark, warehouse, feeds)
