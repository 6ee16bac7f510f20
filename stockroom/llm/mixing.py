"""Mix sources to target weights by systematic sampling.

Every document of a source is expected the same number of times: its source's target
divided by its source's size. These expected copies are summed up in document order, one random
offset is added, and a document is taken once for each whole number that its span of the sum crosses.
So a source gets its share to within one document, and no document more than its expected copies rounded up.
"""

from __future__ import annotations

import random

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockroom.session import materialize

#: Expected copies are counted in steps of 2**-STEPS, so that their sums are exact.
STEPS = 24
#: Runs of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def n_words(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def targets(sizes: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """Add each source's ``target``: its weighted part of ``share`` times all sizes, ``most`` times its own size at most.

    ``sizes`` has a row for each source with ``source, source_size``. Sources in code-point order,
    null last, take the weights in turn. What a capped source can't take goes to the others by weight, until
    none is above its cap. Sorted by cap over weight, the capped sources come first: the level that the others reach
    is what the capped ones leave, divided by the others' weights.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(order) - 1) % len(weights)
    by_need = Window.orderBy("need", F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    found = (
        sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), (turn + 1).cast("int")))
        .withColumn("cap", F.lit(float(most)) * F.col("source_size"))
        .withColumn("need", F.col("cap") / F.col("weight"))
        .withColumn("left", F.lit(float(share)) * F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(by_need), F.lit(0.0)))
        .withColumn("open", F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(by_need), F.lit(0.0)))
        .withColumn("level", F.max(F.when(F.col("need") * F.col("open") > F.col("left"), F.col("left") / F.col("open"))).over(everything))
    )
    reached = F.least(F.col("cap"), F.coalesce(F.col("level") * F.col("weight"), F.col("cap")))
    return found.select("source", "source_size", F.greatest(reached, F.lit(0.0)).alias("target"))


def copies(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    source: str = "source",
    weights: tuple[float, ...] = (5, 2, 1),
    share: float = 1.5,
    most: float = 2.0,
    seed: int = 7,
) -> DataFrame:
    """How often the mix takes each document: ``<key>, size, source_size, target, copies``, a row for each row of ``docs``.

    A document's size is its number of words (null: 0). Null is a source of its own. Documents of a source stand in order
    of size, so that large and small ones get their share alike; equal documents are interchangeable. Keys may be null or repeated.
    """
    # Sizes are stored first: sorting reads its input twice.
    rows = materialize(sized(docs, key, text, source, F.lit(None).cast("int")))
    found = taken(rows, weights, share, most, seed)
    return found.select(F.col("key").alias(key), "size", "source_size", "target", "copies")


def mix(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    source: str = "source",
    weights: tuple[float, ...] = (5, 2, 1),
    share: float = 1.5,
    most: float = 2.0,
    seed: int = 7,
) -> DataFrame:
    """``docs`` as the mix takes them: each row left out, kept or repeated, as ``copies`` says of the same rows."""
    found = taken(sized(docs, key, text, source, F.struct("*")), weights, share, most, seed).where("copies > 0")
    return found.select("row", F.explode(F.array_repeat(F.lit(0), F.col("copies")))).select("row.*")


def sized(docs: DataFrame, key: str, text: str, source: str, row: Column) -> DataFrame:
    """What sorting needs of each document, and ``row`` to carry along."""
    return docs.select(
        F.col(key).alias("key"), F.col(source).alias("source"), n_words(F.col(text)).alias("size"), F.xxhash64(text).alias("mark"), row.alias("row")
    )


def taken(rows: DataFrame, weights: tuple[float, ...], share: float, most: float, seed: int) -> DataFrame:
    """Rows of ``sized`` with their ``source_size, target, copies``."""
    # Equal rows are told apart by where they stood, so that a repeated one spreads over partitions.
    order = ["source", "size", "key", "mark", "stood"]
    ordered = (
        rows.withColumn("stood", F.monotonically_increasing_id())
        .repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .drop("mark", "stood")
        # The partition's number in the upper bits, the row's place in it in the lower 33.
        .withColumn("place", F.monotonically_increasing_id())
    )
    ordered = materialize(ordered)
    part = F.shiftright("place", 33)
    # A row for each source of each partition: the documents of the source in earlier partitions.
    runs = ordered.groupBy("source", part.alias("part")).agg(F.count("*").alias("n"), F.min("place").alias("first"), F.sum("size").alias("size"))
    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    wanted = targets(runs.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, most)
    runs = materialize(
        runs.drop("size").join(wanted.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))).drop("of", "n")
    ).withColumnsRenamed({"source": "of", "part": "in_part"})
    each = F.coalesce(F.floor(F.try_divide("target", "source_size") * (1 << STEPS)), F.lit(0))
    offset = random.Random(seed).randrange(1 << STEPS)
    nth = F.col("before") + F.col("place") - F.col("first")
    crossed = F.shiftright((nth + 1) * each + offset, STEPS) - F.shiftright(nth * each + offset, STEPS)
    return ordered.join(runs, F.col("source").eqNullSafe(F.col("of")) & (part == F.col("in_part"))).select(
        "key", "source", "row", "size", "source_size", "target", crossed.cast("int").alias("copies")
    )
