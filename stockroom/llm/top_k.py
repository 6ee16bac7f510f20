"""Exact nearest vectors by inner product: tiles of queries and shards, multiplied as matrices.

Vectors stay where they are: each task holds a shard of bounded size, and reads the queries from the shared folder block by block.
It keeps each query's best of the shard. The lists of a block are then merged in a tree, a few at a time. So neither side
is copied through a shuffle; what is shuffled is a short list for each query and shard.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockroom.llm.files import located
from stockroom.session import materialize, shared_folder, spread

#: Vectors and queries in a tile, components (of 8 bytes) in a shard, lists merged at once.
SHARD, QUERIES, HELD, FAN_IN = 4096, 1024, 16_000_000, 16
LISTS = "block long, task int, size int, query binary, vec binary, score binary"
KINDS = pa.schema([("block", pa.int64()), ("task", pa.int32()), ("size", pa.int32()), ("query", pa.binary()), ("vec", pa.binary()), ("score", pa.binary())])
NOBODY = np.iinfo(np.int64).max


def matrix(rows: pa.Array, width: int) -> np.ndarray:
    """List rows as a matrix of ``width`` columns. Shorter vectors are filled up with zeros, longer ones cut: zeros would meet the rest."""
    lengths = np.diff(rows.offsets.to_numpy())
    out = np.zeros((len(rows), width))
    values = rows.flatten().to_numpy(zero_copy_only=False)
    row, column = np.repeat(np.arange(len(rows)), lengths), np.arange(len(values)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    inside = column < width
    out[row[inside], column[inside]] = values[inside]
    return out


def best(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Each row's ``k`` highest scores, ties to the smaller id, in order."""
    if scores.shape[1] > k:
        # All above the k-th score stay, and of those equal to it the smallest ids.
        bound = -np.partition(-scores, k - 1, axis=1)[:, k - 1 : k]
        rank = np.where(scores > bound, ids.min(initial=0) - 1, np.where(scores == bound, ids, NOBODY))
        keep = np.argpartition(rank, k - 1, axis=1)[:, :k]
        scores, ids = np.take_along_axis(scores, keep, 1), np.take_along_axis(ids, keep, 1)
    order = np.lexsort((ids, -scores), axis=1)
    return np.take_along_axis(scores, order, 1), np.take_along_axis(ids, order, 1)


def search(queries: DataFrame, vectors: DataFrame, k: int = 5) -> DataFrame:
    """Each query's ``k`` highest inner products with all vectors but those of its own id: ``query_id, rank, vec_id, score``.

    Both tables hold ``id`` (long) and ``vector`` (array of doubles with whole-number values, so that sums below
    2**53 are exact in any order). Null vectors and those with a null or non-finite component take no part.
    Ties go to the smaller id. With fewer than ``k`` others, a query gets them all. Repeated rows each count.
    """
    whole = F.col("id").isNotNull() & F.col("vector").isNotNull() & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    path = shared_folder(queries.sparkSession)
    queries.where(whole).select("id", "vector").write.parquet(path)
    width = queries.sparkSession.read.schema("id long, vector array<double>").parquet(path).agg(F.max(F.size("vector"))).first()[0] or 1
    vectors = spread(vectors.where(whole).select("id", F.slice("vector", 1, width).alias("vector")))
    parts = vectors.rdd.getNumPartitions()

    def lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId()
        for n, shard in enumerate(shards(batches, width)):
            for block, rows in enumerate(blocks(path)):
                yield best_lists(block, task + n * parts, rows, *shard, width, k)

    return unpacked(merged(materialize(vectors.mapInArrow(lists, LISTS)), k), k)


def shards(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The ids and vectors of a task's rows, a bounded number at a time."""
    held: list[pa.RecordBatch] = []
    n = 0
    for batch in batches:
        held.append(batch)
        n += len(batch)
        if n * width >= HELD:
            yield joined(held, width)
            held, n = [], 0
    if n:
        yield joined(held, width)


def joined(batches: list[pa.RecordBatch], width: int) -> tuple[np.ndarray, np.ndarray]:
    return np.concatenate([b.column(0).to_numpy() for b in batches]), np.concatenate([matrix(b.column(1), width) for b in batches])


def blocks(path: str) -> Iterator[pa.RecordBatch]:
    """The stored queries in blocks, in the same order for every task."""
    system, folder = located(path)
    for file in sorted(f.path for f in system.get_file_info(fs.FileSelector(folder)) if f.path.endswith(".parquet")):
        with system.open_input_file(file) as source:
            yield from pq.ParquetFile(source).iter_batches(QUERIES)


def best_lists(block: int, task: int, queries: pa.RecordBatch, ids: np.ndarray, vectors: np.ndarray, width: int, k: int) -> pa.RecordBatch:
    """The best lists of a block's queries in one shard."""
    query_ids, rows = queries.column(0).to_numpy(), matrix(queries.column(1), width)
    kept = np.empty((len(rows), 0)), np.empty((len(rows), 0), np.int64)
    for at in range(0, len(ids), SHARD):
        tile = ids[at : at + SHARD]
        scores = rows @ vectors[at : at + SHARD].T
        scores[query_ids[:, None] == tile] = -np.inf
        found = best(scores, np.broadcast_to(tile, scores.shape), k)
        kept = best(np.hstack([kept[0], found[0]]), np.hstack([kept[1], found[1]]), k)
    return packed(block, task, query_ids, *kept)


def packed(block: int, task: int, queries: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> pa.RecordBatch:
    row = {"block": block, "task": task, "size": scores.shape[1], "query": queries.tobytes(), "vec": ids.tobytes(), "score": scores.tobytes()}
    return pa.RecordBatch.from_pylist([row], KINDS)


def opened(row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    queries = np.frombuffer(row["query"], np.int64)
    shape = len(queries), row["size"]
    return queries, np.frombuffer(row["score"]).reshape(shape), np.frombuffer(row["vec"], np.int64).reshape(shape)


def merged(lists: DataFrame, k: int) -> DataFrame:
    """One list for each block: up to ``FAN_IN`` of its lists are merged in a task, again and again."""

    def merge(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        parts = [opened(r) for r in rows]
        scores, ids = best(np.hstack([p[1] for p in parts]), np.hstack([p[2] for p in parts]), k)
        return pa.Table.from_batches([packed(rows[0]["block"], rows[0]["task"] // FAN_IN, parts[0][0], scores, ids)])

    left = (lists.agg(F.max("task")).first()[0] or 0) + 1
    while left > 1:
        lists = lists.groupBy("block", F.floor(F.col("task") / FAN_IN)).applyInArrow(merge, LISTS)
        left = -(-left // FAN_IN)
    return lists


def unpacked(lists: DataFrame, k: int) -> DataFrame:
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                queries, scores, ids = opened(row)
                found = np.isfinite(scores)
                rank = np.broadcast_to(np.arange(1, scores.shape[1] + 1, dtype=np.int32), scores.shape)
                columns = np.repeat(queries, found.sum(axis=1)), rank[found], ids[found], scores[found].astype(np.int64)
                yield pa.RecordBatch.from_arrays([*map(pa.array, columns)], ["query_id", "rank", "vec_id", "score"])

    return lists.mapInArrow(rows, "query_id long, rank int, vec_id long, score long")
