"""The trie of conversation prefixes: what conversations share, and how much a prefix cache saves.

Conversations that start alike share nodes. Totals over every subtree come from parallel tree contraction: chains of
only children are compressed and leaves are raked into their parents, in turns, until nothing is left; then the
compressed nodes are expanded again, last ones first. The turns needed grow with the logarithm of the number of leaves,
however deep the trie is, and no task holds a conversation, a node's members or a path.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockroom.session import materialize

#: What is summed up over each subtree.
TOTALS = ("leaves", "saved")
#: A prefix is known by its length and four sums of 32 hash bits of each turn in its place.
SUMS = ("s0", "s1", "s2", "s3")
#: Ids that are written into one piece of a node's list.
PIECE = 1 << 16


def marked(turns: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """Each turn by the hashes of its role and text and its UTF-8 length: ``key, turn, a, b, bytes``. Null is empty."""
    said = [F.coalesce(c, F.lit("")) for c in (role, text)]
    return turns.select(
        F.col(key).alias("key"), F.col(turn).alias("turn"), F.xxhash64(*said).alias("a"), F.xxhash64(F.lit(1), *said).alias("b"), F.octet_length(said[1]).alias("bytes")
    )


def numbered(marks: DataFrame) -> DataFrame:
    """``marks`` with each turn's number ``nth`` in its conversation, from 1, and the ``part`` of the conversation it stands in.

    Turns go by number, null first; those of equal number by their hashes. A long conversation spreads over several parts.
    """
    order = ["key", F.col("turn").asc_nulls_first(), "a", "b", "stood"]
    ordered = marks.withColumn("stood", F.monotonically_increasing_id()).repartitionByRange(*order).sortWithinPartitions(*order).drop("stood")
    ordered = materialize(ordered.withColumn("place", F.monotonically_increasing_id()).withColumn("part", F.shiftright("place", 33)))
    nth = F.row_number().over(Window.partitionBy("key", "part").orderBy("place"))
    return with_earlier(ordered.withColumn("one", F.lit(1)).withColumn("nth", nth), {"nth": "one"}).drop("one", "place")


def with_earlier(rows: DataFrame, sums: dict[str, str]) -> DataFrame:
    """Add to each column in ``sums`` what the named one comes to in earlier parts of the same conversation.

    Only conversations at the edges of parts have several, so the table of earlier sums is about as long as there are parts.
    """
    edges = Window.partitionBy("key")
    earlier = edges.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.groupBy("key", "part").agg(*(F.sum(c).alias(f"{c}_before") for c in sums.values()))
    parts = parts.withColumn("parts", F.count("*").over(edges)).where("parts > 1").drop("parts")
    parts = materialize(parts.withColumns({f"{c}_before": F.coalesce(F.sum(f"{c}_before").over(earlier), F.lit(0)) for c in sums.values()}))
    added = {c: F.col(c) + F.coalesce(f"{of}_before", F.lit(0)) for c, of in sums.items()}
    return rows.join(parts, ["key", "part"], "left").withColumns(added).drop(*(f"{c}_before" for c in sums.values()))


def prefixes(marks: DataFrame) -> DataFrame:
    """Every conversation's prefixes of one turn and more: ``key, depth, prefix, before`` (the prefix without its last turn), ``bytes`` of the last turn."""
    turns = numbered(marks)
    halves = [h for seed in (0, 1) for x in [F.xxhash64(F.lit(seed), "nth", "a", "b")] for h in (F.shiftrightunsigned(x, 32), x.bitwiseAND(F.lit((1 << 32) - 1)))]
    turns = materialize(turns.select("key", "part", "nth", "bytes", *(h.alias(f"h{k}") for k, h in enumerate(halves))))
    so_far = Window.partitionBy("key", "part").orderBy("nth")
    summed = turns.withColumns({s: F.sum(f"h{k}").over(so_far) for k, s in enumerate(SUMS)})
    summed = with_earlier(summed, {s: f"h{k}" for k, s in enumerate(SUMS)})
    return summed.select(
        "key",
        F.col("nth").alias("depth"),
        prefix(F.col("nth"), *map(F.col, SUMS)).alias("prefix"),
        prefix(F.col("nth") - 1, *(F.col(s) - F.col(f"h{k}") for k, s in enumerate(SUMS))).alias("before"),
        "bytes",
    )


def prefix(depth: Column, *sums: Column) -> Column:
    return F.struct(depth.cast("long").alias("depth"), *(s.cast("long").alias(n) for n, s in zip(SUMS, sums)))


def trie(marks: DataFrame, conversations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The nodes of the trie of ``marks`` (see ``marked``), and where each conversation ends.

    ``conversations`` holds their distinct keys in ``key``: one without turns ends at the root. Turns of a null
    key belong to no conversation and are left out.
    Nodes: ``node`` (a number), ``key`` (the smallest member's) and ``depth``, which name the prefix; ``parent_key`` (root: null);
    ``n_members``, the conversations that start with it; ``n_children``; ``leaves``, the childless nodes in its subtree; and ``saved``, over
    its subtree, the bytes of last turns that all members but one share. Ends: ``key, node``. No conversations: no nodes.
    """
    conversations = conversations.where("key IS NOT NULL")
    found = materialize(prefixes(marks.where("key IS NOT NULL")))
    nothing = prefix(F.lit(0), *[F.lit(0)] * len(SUMS))
    inner = found.groupBy("prefix").agg(F.min("key").alias("key"), F.count("*").alias("n_members"), F.min("before").alias("before"), F.max("bytes").alias("bytes"))
    root = conversations.agg(F.min("key").alias("key"), F.count("*").alias("n_members")).where("n_members > 0")
    root = root.select(nothing.alias("prefix"), "key", "n_members", F.lit(None).cast(inner.schema["before"].dataType).alias("before"), F.lit(0).alias("bytes"))
    nodes = materialize(inner.unionByName(root).withColumn("node", F.monotonically_increasing_id()))
    parents = nodes.select(F.col("prefix").alias("before"), F.col("node").alias("up"), F.col("key").alias("parent_key"))
    nodes = materialize(nodes.join(parents, "before", "left"))
    children = materialize(nodes.where("up IS NOT NULL").groupBy(F.col("up").alias("node")).agg(F.count("*").alias("n_children")))
    nodes = nodes.join(children, "node", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0)))
    own = nodes.select("node", "up", (F.col("n_children") == 0).cast("long").alias("leaves"), ((F.col("n_members") - 1) * F.col("bytes")).alias("saved"))
    whole = nodes.select("node", "key", F.col("prefix.depth").alias("depth"), "parent_key", "n_members", "n_children").join(subtree_totals(own), "node")
    last = found.groupBy("key").agg(F.max("prefix").alias("prefix"))
    ends = conversations.join(last, "key", "left").withColumn("prefix", F.coalesce("prefix", nothing))
    return whole, materialize(ends).join(nodes.select("prefix", "node"), "prefix").select("key", "node")


def subtree_totals(tree: DataFrame) -> DataFrame:
    """Sum ``leaves`` and ``saved`` up over every subtree: ``node, leaves, saved``.

    ``tree`` holds a row for each ``node`` with its parent in ``up`` (root: null).
    """
    # The edge above a node carries the sums of the nodes that were compressed into it.
    tree = materialize(tree.withColumns({f"edge_{t}": F.lit(0).cast("long") for t in TOTALS}))
    raked, compressed = [], []
    while not tree.isEmpty():
        tree, chains = compress(tree)
        if chains is not None:
            compressed.append(chains)
        tree, leaves = rake(tree)
        raked.append(leaves)
    totals = raked[0] if raked else tree.select("node", *TOTALS)
    for leaves in raked[1:]:
        totals = totals.union(leaves)
    # A chain ends in a node that was raked, or compressed later.
    for chains in reversed(compressed):
        below = totals.select(F.col("node").alias("end"), *(F.col(t).alias(f"end_{t}") for t in TOTALS))
        grown = materialize(chains.join(below, "end").select("node", *((F.col(t) + F.col(f"end_{t}")).alias(t) for t in TOTALS)))
        totals = totals.union(grown)
    return totals


def compress(tree: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """Take out all nodes with one child.

    Returns the tree without them, and ``node, end, leaves, saved`` of each: the next node below that stays, and the sums from the node down to it.
    """
    only = tree.where("up IS NOT NULL").groupBy("up").agg(F.count("*").alias("n"), F.min("node").alias("end"), *(F.min(f"edge_{t}").alias(f"edge_{t}") for t in TOTALS)).where("n = 1")
    one_child = tree.drop(*(f"edge_{t}" for t in TOTALS)).join(only.withColumnRenamed("up", "node"), "node")
    jumps = materialize(one_child.select("node", "end", *((F.col(t) + F.col(f"edge_{t}")).alias(t) for t in TOTALS)))
    if jumps.isEmpty():
        return tree, None
    inner = jumps.select("node")
    moving = True
    while moving:
        # Each jump goes on with the one from where it ends, so their length doubles until they leave the chain.
        further = jumps.select(F.col("node").alias("end"), F.col("end").alias("next"), *(F.col(t).alias(f"next_{t}") for t in TOTALS))
        joined = jumps.join(further, "end", "left")
        longer = [(F.col(t) + F.coalesce(f"next_{t}", F.lit(0))).alias(t) for t in TOTALS]
        jumps = materialize(joined.select("node", F.coalesce("next", "end").alias("end"), *longer, F.col("next").isNotNull().alias("moved")))
        moving = not jumps.where("moved").isEmpty()
        jumps = jumps.drop("moved")
    # The top of a chain hangs on a node that stays, or on none; what the chain ends in takes its place.
    staying = tree.join(inner, "node", "left_anti")
    tops = tree.join(inner, "node", "left_semi").join(inner.withColumnRenamed("node", "up"), "up", "left_anti")
    tops = tops.select("node", F.col("up").alias("top_up"), *(F.col(f"edge_{t}").alias(f"top_{t}") for t in TOTALS)).join(jumps, "node")
    moved = tops.select(F.col("end").alias("node"), "top_up", F.lit(True).alias("moved"), *((F.col(f"top_{t}") + F.col(t)).alias(f"chain_{t}") for t in TOTALS))
    up = F.when(F.col("moved"), F.col("top_up")).otherwise(F.col("up"))
    edges = [F.coalesce(f"chain_{t}", f"edge_{t}").alias(f"edge_{t}") for t in TOTALS]
    return materialize(staying.join(moved, "node", "left").select("node", up.alias("up"), *TOTALS, *edges)), jumps


def rake(tree: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Take out all leaves, and add their sums to their parents. Returns the tree without them, and ``node, leaves, saved`` of each."""
    inner = tree.select(F.col("up").alias("node")).where("node IS NOT NULL").distinct()
    leaves = materialize(tree.join(inner, "node", "left_anti"))
    given = leaves.where("up IS NOT NULL").groupBy(F.col("up").alias("node")).agg(*(F.sum(F.col(t) + F.col(f"edge_{t}")).alias(f"from_{t}") for t in TOTALS))
    rest = tree.join(inner, "node", "left_semi").join(given, "node", "left")
    grown = [(F.col(t) + F.coalesce(f"from_{t}", F.lit(0))).alias(t) for t in TOTALS]
    return materialize(rest.select("node", "up", *grown, *(f"edge_{t}" for t in TOTALS))), leaves.select("node", *TOTALS)


def ends_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the keys that end at each node, ascending and comma-joined: ``node, digest``; nodes where none ends have no row.

    Lists are written in pieces side by side. Only the digest itself takes a node's pieces one after the other, as they come.
    """

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes, keys = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            start = 0
            for at in range(1, len(nodes) + 1):
                if at == len(nodes) or nodes[at] != nodes[start] or at - start == PIECE:
                    yield pa.RecordBatch.from_pydict({"node": [nodes[start]], "first": [keys[start]], "piece": [",".join(map(str, keys[start:at]))]}, schema)
                    start = at

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, hashlib.sha256()
        for batch in batches:
            done: list[tuple[int, str]] = []
            for of, piece in zip(batch.column(0).to_pylist(), batch.column(2).to_pylist()):
                if of != node:
                    if node is not None:
                        done.append((node, state.hexdigest()))
                    node, state = of, hashlib.sha256(piece.encode())
                else:
                    state.update(b"," + piece.encode())
            yield pa.RecordBatch.from_pydict({"node": [n for n, _ in done], "digest": [d for _, d in done]}, found)
        if node is not None:
            yield pa.RecordBatch.from_pydict({"node": [node], "digest": [state.hexdigest()]}, found)

    key = ends.schema["key"].dataType.simpleString()
    schema = pa.schema([("node", pa.int64()), ("first", pa.string() if key == "string" else pa.int64()), ("piece", pa.string())])
    found = pa.schema([("node", pa.int64()), ("digest", pa.string())])
    kind = "string" if key == "string" else "long"
    ordered = ends.select("node", F.col("key").cast(kind)).repartitionByRange("node", "key").sortWithinPartitions("node", "key")
    listed = ordered.mapInArrow(pieces, f"node long, first {kind}, piece string")
    return listed.repartition("node").sortWithinPartitions("node", "first").mapInArrow(digests, "node long, digest string")
