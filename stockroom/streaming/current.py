"""Current-state tables kept by key on plain Parquet, updated load by load.

A current table is a series of versions, each a complete Parquet folder
``<path>/v<number>``; a version counts once its write has committed (Spark leaves
``_SUCCESS`` in it). Applying a load reads the newest committed version, merges the
load into it and writes the next version, so a half-written version is never read
and applying the same load again rewrites the same result.

Two merge rules are provided:

* ``LatestRow``: one row per key, the one with the greatest time. An incoming row
  replaces the stored one only when strictly newer, so replays and older loads
  change nothing and the result does not depend on the order of application.
* ``NewestLoad``: all rows of the key's newest load (several loads may share that
  time, and repeats within a load stay). A load may arrive in parts. Rows that are stored
  already are not added again, so a load delivered twice changes nothing.

As a stream, the version number is the micro-batch id: a replayed batch rewrites
its own version from the version before it.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

_SRC = "_incoming"


@dataclass(frozen=True)
class LatestRow:
    """Keep one row per key: the newest by ``ts``; ties among new rows by ``tie_break``.

    ``skip`` is a SQL condition for incoming rows that never enter the table.
    """

    keys: tuple[str, ...]
    ts: str
    tie_break: tuple[str, ...] = ()
    skip: str | None = None

    def merge(self, stored: DataFrame, incoming: DataFrame) -> DataFrame:
        both = stored.withColumn(_SRC, F.lit(0)).unionByName(incoming.withColumn(_SRC, F.lit(1)))
        order = [F.col(self.ts).desc(), F.col(_SRC).asc()] + [F.col(c).asc_nulls_first() for c in self.tie_break]
        w = Window.partitionBy(*self.keys).orderBy(*order)
        return both.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn", _SRC)


@dataclass(frozen=True)
class NewestLoad:
    """Keep every row of each key's newest load (``ts``), loads told apart by ``run``."""

    keys: tuple[str, ...]
    ts: str
    run: str
    skip: str | None = None

    def merge(self, stored: DataFrame, incoming: DataFrame) -> DataFrame:
        both = stored.withColumn(_SRC, F.lit(0)).unionByName(incoming.withColumn(_SRC, F.lit(1)))
        newest = Window.partitionBy(*self.keys).orderBy(F.col(self.ts).desc())
        kept = both.withColumn("_rk", F.rank().over(newest)).filter(F.col("_rk") == 1).drop("_rk")
        # Another part of a stored load adds its rows; rows that are stored already are not added again.
        columns = [c for c in kept.columns if c != _SRC]
        copy = F.row_number().over(Window.partitionBy(*columns, _SRC).orderBy(F.lit(0)))
        return kept.withColumn("_copy", copy).dropDuplicates([*columns, "_copy"]).drop("_copy", _SRC)


Rule = LatestRow | NewestLoad


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def committed_versions(spark: SparkSession, path: str) -> list[int]:
    """Numbers of the versions under ``path`` whose write has committed, ascending."""
    root, fs = _fs(spark, path)
    if not fs.exists(root):
        return []
    found = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if name.startswith("v") and name[1:].isdigit():
            marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
            if fs.exists(marker):
                found.append(int(name[1:]))
    return sorted(found)


def version_path(path: str, version: int) -> str:
    return f"{path.rstrip('/')}/v{version:012d}"


def read_current(spark: SparkSession, path: str, schema, before: int | None = None) -> DataFrame:
    """The newest committed version (below ``before`` when given), or an empty frame."""
    versions = [v for v in committed_versions(spark, path) if before is None or v < before]
    if not versions:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(version_path(path, versions[-1]))


def apply_load(incoming: DataFrame, path: str, rule: Rule, version: int | None = None) -> int:
    """Merge one load (or several) into the current table at ``path``; returns the version written.

    Without ``version`` the next number after the newest committed one is used.
    """
    spark = incoming.sparkSession
    if rule.skip is not None:
        incoming = incoming.filter(~F.expr(rule.skip))
    if version is None:
        versions = committed_versions(spark, path)
        version = (versions[-1] + 1) if versions else 0
    stored = read_current(spark, path, incoming.schema, before=version)
    merged = rule.merge(stored, incoming.select(*stored.columns))
    merged.write.mode("overwrite").parquet(version_path(path, version))
    return version


def stream_into(
    source: DataFrame,
    path: str,
    rule: Rule,
    checkpoint: str,
    columns: Sequence[str],
    available_now: bool = True,
) -> StreamingQuery:
    """Keep the current table at ``path`` up to date from a stream of loads.

    Each micro-batch is merged as version ``batch_id``; an empty batch writes nothing.
    """

    def apply(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(*columns)
        if rows.isEmpty():
            return
        apply_load(rows, path, rule, version=batch_id)

    writer = source.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
