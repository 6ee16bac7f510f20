"""SimHash near-duplicates: fingerprints, and groups of fingerprints that differ in a few bits.

A text's fingerprint sums up the hashes of its word shingles in 64 bits. Two
fingerprints within ``distance`` bits are linked. To find the links without
comparing everything, a fingerprint is cut into ``distance + 2`` blocks: a close pair
differs in at most ``distance`` of them, so it agrees on at least two, and it meets in
the bucket of each pair of blocks that it shares. Buckets are compared in tiles of bounded
size, and each tile reports links that connect what is connected, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from stockroom.session import materialize

#: Most fingerprints, on average, in one slice of a bucket; a tile compares two slices.
SLICE = 1024
SEED = 42


def fingerprint(text: Column, shingle: int = 3) -> Column:
    """The 64-bit SimHash of each text, as a long.

    Words are runs without ASCII white space, A-Z in lower case. Every shingle of ``shingle`` words
    counts as often as it occurs; a shorter text is one shingle. A bit is set if it
    is set in over half of the shingles' XXH64 hashes. Null and wordless texts have fingerprint 0.
    """

    @F.arrow_udf("long")
    def hashed(texts: pa.Array) -> pa.Array:
        return pa.array([simhash(t, shingle) for t in texts.cast(pa.binary()).to_pylist()], pa.int64())

    return hashed(text)


def simhash(text: bytes | None, shingle: int) -> int:
    words = (text or b"").lower().split()  # of bytes: both know ASCII only
    if not words:
        return 0
    runs = zip(*(words[k:] for k in range(shingle))) if len(words) > shingle else [words]
    counts, total = np.zeros(64, np.int64), 0
    hashes = np.fromiter((xxh64_intdigest(s, SEED) for s in map(b" ".join, runs)), np.uint64)
    for part in np.array_split(hashes, len(hashes) // 65536 + 1):
        bits = np.unpackbits(part.view(np.uint8), bitorder="little").reshape(-1, 64)
        counts += bits.sum(axis=0, dtype=np.int32)
        total += len(part)
    return int(np.packbits(2 * counts > total, bitorder="little").view(np.int64)[0])


def near_groups(fingerprints: DataFrame, distance: int = 3) -> DataFrame:
    """Which fingerprints hang together by links of at most ``distance`` differing bits.

    ``fingerprints`` holds distinct longs in ``fingerprint``. Returns ``fingerprint, root``
    for each that has a link; all members of a group share the root, one of them.
    """
    return connected(materialize(links(fingerprints, distance)))


def links(fingerprints: DataFrame, distance: int) -> DataFrame:
    """Links ``high, low`` between fingerprints that connect all that lie within ``distance`` bits."""
    edges = np.linspace(0, 64, distance + 3).astype(int)
    blocks = [((1 << int(b)) - 1) ^ ((1 << int(a)) - 1) for a, b in zip(edges, edges[1:])]
    masks = [int(np.uint64(a | b).view(np.int64)) for a, b in combinations(blocks, 2)]
    keyed = fingerprints.select(
        "fingerprint", F.posexplode(F.array(*(F.col("fingerprint").bitwiseAND(F.lit(m)) for m in masks))).alias("pair", "bits")
    )
    sizes = keyed.groupBy("pair", "bits").count().where("count > 1")
    slices = F.ceil(F.col("count") / SLICE).cast("int")
    own = F.pmod(F.xxhash64("fingerprint"), F.col("slices")).cast("int")
    tiles = (
        keyed.join(sizes, ["pair", "bits"])
        .withColumn("slices", slices)
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)))
        .select(F.xxhash64("pair", "bits", F.least("own", "other"), F.greatest("own", "other")).alias("tile"), "fingerprint")
    )
    return (
        tiles.repartition("tile")
        .sortWithinPartitions("tile")
        .mapInArrow(lambda batches: tile_links(batches, distance), "high long, low long")
        .distinct()
    )


def tile_links(batches: Iterator[pa.RecordBatch], distance: int) -> Iterator[pa.RecordBatch]:
    """Links within each tile of a stream sorted by tile; holds a batch and one tile at a time."""
    tiles, prints = np.empty(0, np.int64), np.empty(0, np.int64)
    for batch in batches:
        tiles = np.concatenate([tiles, batch.column(0).to_numpy()])
        prints = np.concatenate([prints, batch.column(1).to_numpy()])
        whole = np.searchsorted(tiles, tiles[-1]) if len(tiles) else 0
        yield from spanning(tiles[:whole], prints[:whole], distance)
        tiles, prints = tiles[whole:], prints[whole:]
    yield from spanning(tiles, prints, distance)


def spanning(tiles: np.ndarray, prints: np.ndarray, distance: int) -> Iterator[pa.RecordBatch]:
    """Compare rows of equal tile at every offset, joining what is close; report each row's smallest companion."""
    n = len(tiles)
    parent = np.arange(n)
    rows, step = np.arange(n), 1
    while len(rows := rows[rows < n - step]) and len(rows := rows[tiles[rows] == tiles[rows + step]]):
        close = rows[np.bitwise_count((prints[rows] ^ prints[rows + step]).view(np.uint64)) <= distance]
        a, b = close, close + step
        while len(a):
            a, b = parent[a], parent[b]
            a, b = np.minimum(a, b), np.maximum(a, b)
            a, b = a[a != b], b[a != b]
            np.minimum.at(parent, b, a)
            while (parent != (up := parent[parent])).any():
                parent = up
        step += 1
    linked = np.flatnonzero(parent != np.arange(n))
    high, low = prints[linked], prints[parent[linked]]
    if len(linked):
        yield pa.RecordBatch.from_arrays([pa.array(np.maximum(high, low)), pa.array(np.minimum(high, low))], ["high", "low"])


def connected(edges: DataFrame) -> DataFrame:
    """Connected components of ``high, low`` edges, as ``fingerprint, root`` of every linked node but the roots, and the roots.

    Each turn ties a node's larger neighbours, then its smaller ones, to the smallest it
    knows, until nothing changes. Rounds grow with the logarithm of a component's size.
    One node can have links to a large part of all others. Both sides of each join are stored, not
    aggregated on the way, so that adaptive execution can split such a node's links over many tasks.
    """
    seen = None
    while True:
        both = edges.union(edges.select(F.col("low").alias("high"), F.col("high").alias("low")))
        least = materialize(both.groupBy("high").agg(F.least(F.min("low"), F.col("high")).alias("least")))
        up = materialize(both.where("low > high").join(least, "high").select(F.col("low").alias("high"), F.col("least").alias("low")))
        lowest = materialize(up.groupBy("high").agg(F.min("low").alias("least")))
        down = up.join(lowest, "high").where("low > least").select(F.col("low").alias("high"), F.col("least").alias("low"))
        edges = materialize(down.union(lowest).distinct())
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
    roots = edges.select(F.col("low").alias("fingerprint"), F.col("low").alias("root")).distinct()
    return edges.select(F.col("high").alias("fingerprint"), F.col("low").alias("root")).union(roots)


def grouped(prints: DataFrame, distance: int) -> DataFrame:
    """``prints`` of distinct fingerprints with the ``root`` of each one's group; one without links is its own."""
    groups = near_groups(prints.select("fingerprint"), distance)
    return prints.join(groups, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 3, distance: int = 3) -> DataFrame:
    """Each document's fingerprint and the smallest key that it reaches over links.

    Returns ``<key>, fingerprint (16 hex digits), component_id``, a row for each row of
    ``docs``, repeated ones too. Wordless texts have fingerprint 0 and are linked like any other.
    """
    marked = materialize(docs.select(F.col(key).alias("key"), fingerprint(F.col(text), shingle).alias("fingerprint")))
    rooted = grouped(marked.groupBy("fingerprint").agg(F.min("key").alias("first")), distance)
    firsts = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    ids = rooted.join(firsts, "root").select("fingerprint", "component_id")
    return marked.join(ids, "fingerprint").select(
        F.col("key").alias(key), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def keep_first(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 3, distance: int = 3) -> DataFrame:
    """``docs`` with one row of each near-duplicate group: the one with the smallest key, null keys last.

    Rows of equal key are told apart by fingerprint, then by text, so a key may be null or stand for several texts.
    """
    rows = docs.select(F.struct("*").alias("row"), fingerprint(F.col(text), shingle).alias("fingerprint"))
    marked = materialize(rows.select("fingerprint", F.col("row")[key].alias("key")))
    rooted = grouped(marked.groupBy("fingerprint").agg(F.min("key").alias("first")), distance)
    smallest = F.min(F.struct(F.col("first").isNull().alias("none"), "first", "fingerprint"))
    chosen = rooted.groupBy("root").agg(smallest.alias("smallest")).select("smallest.fingerprint")
    # Exact copies go before rows are sent on: each task hands on one row of a fingerprint.
    in_order = Window.partitionBy("fingerprint").orderBy(F.col("row")[key].asc_nulls_last(), F.col("row")[text])
    distinct = rows.withColumn("nth", F.row_number().over(in_order)).where("nth = 1")
    return distinct.join(chosen, "fingerprint", "left_semi").select("row.*")
