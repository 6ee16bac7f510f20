"""Session settings the jobs rely on."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(app: str = "stockroom", master: str | None = None, shuffle_partitions: int | None = None) -> SparkSession:
    """A session configured the way the jobs expect: UTC, adaptive execution, no UI.

    On a cluster leave ``master`` unset so the launcher decides; size the shuffle
    partitions to the data (AQE coalesces small ones at run time).
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def use_utc(spark: SparkSession) -> None:
    """Stored times are UTC wall times; week boundaries and parsing assume a UTC session."""
    if spark.conf.get("spark.sql.session.timeZone", "UTC") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_folder(spark: SparkSession) -> str:
    """A new folder name under the one that driver and executors share.

    The cluster names the shared folder in ``spark.checkpoint.dir``. Only where that
    is unset, as on one machine, a temporary folder of this session takes its place.
    """
    context = spark.sparkContext
    root = context.getConf().get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not root:
        context.setCheckpointDir(tempfile.mkdtemp(prefix="stockroom-"))
        root = context.getCheckpointDir()
    return f"{root.rstrip('/')}/{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute a result once for several branches of a plan, and cut its lineage.

    The rows are written as Parquet to the shared folder and read back, so they
    survive lost executors, and later joins know their size.
    """
    folder = shared_folder(df.sparkSession)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def small_batches(spark: SparkSession, rows: int = 1000, size: int = 4 << 20) -> None:
    """Texts can be long, and long ones can stand together: Python gets few rows and bytes at a time, which bounds its memory."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(rows))
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(size))


def spread(df: DataFrame) -> DataFrame:
    """Give a Python-heavy stage at least one input partition per core.

    Inputs stored as a few large files arrive as a few partitions, and a Python
    stage over them would run on a few cores only. Large inputs already have many
    partitions and are left alone, so no shuffle is added where it is not needed.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df
