"""Quality of texts: a factorisation machine over words, structure and metadata.

Every feature has a weight and a short vector; the product of two features' vectors weighs
their meeting in one text. The sum over all pairs is half of the squared sum less the sum of squares,
so a text is scored in time linear in its features.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Hashed words; length of a feature's vector; words that a worker remembers.
WORDS, RANK, REMEMBERED = 1 << 16, 4, 1 << 20
#: Kinds of bytes whose share counts: by place in this list, else 0.
KINDS = (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b"#*$%&|<>", b"!?", b".,;:'\"()-", b"\n", b" \t\r", bytes(range(128, 256)))
KIND = np.zeros(256, np.uint8)
for _place, _bytes in enumerate(KINDS, 1):
    KIND[list(_bytes)] = _place
STATISTICS = len(KINDS) + 6
_places: dict[bytes, int] = {}


def described(texts: list[bytes | None], metadata: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each text's hashed distinct words, end to end with their number, and a row of statistics.

    The statistics are the shares of kinds of bytes, the number of words, their length, the shares of different words, of
    words that repeat the one before and of different lines, and the metadata value, all tame in size. Null texts are empty.
    """
    if len(_places) > REMEMBERED:
        _places.clear()
    found, sizes, rows = [], [], np.zeros((len(texts), STATISTICS + 1))
    for row, text in zip(rows, texts):
        text = text or b""
        words = text.split()
        kinds = set(words)
        _places.update((w, crc32(w.lower()) % WORDS) for w in kinds if w not in _places)
        found += map(_places.__getitem__, kinds)
        sizes.append(len(kinds))
        lines = text.split(b"\n")
        n = max(len(words), 1)
        row[: len(KINDS) + 1] = np.bincount(KIND[np.frombuffer(text, np.uint8)], minlength=len(KINDS) + 1) / max(len(text), 1)
        row[len(KINDS) + 1 :] = (
            np.log1p(len(words)) / 8,
            np.log1p(len(text) / n) / 4,
            len(kinds) / n,
            sum(map(bytes.__eq__, words, words[1:])) / n,
            len(set(lines)) / len(lines),
            0,
        )
    rows[:, -1] = np.log1p(np.maximum(np.nan_to_num(metadata), 0)) / 10
    return np.array(found, np.int64), np.array(sizes, np.int64), rows


@dataclass
class Model:
    """``table``: a row for each hashed word and each statistic, with its weight and its vector."""

    bias: float
    table: np.ndarray
    mean: np.ndarray
    scale: np.ndarray

    def inputs(self, found: np.ndarray, sizes: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Features of all texts, their values, and the text that each belongs to."""
        n, width = rows.shape
        owner = np.concatenate([np.repeat(np.arange(n), sizes), np.repeat(np.arange(n), width)])
        values = np.concatenate([np.repeat(1 / np.sqrt(np.maximum(sizes, 1)), sizes), np.clip((rows - self.mean) / self.scale, -4, 4).ravel()])
        return np.concatenate([found, np.tile(WORDS + np.arange(width), n)]), values, owner

    def score(self, features: np.ndarray, values: np.ndarray, owner: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Each text's probability, and the sums of its features' vectors."""
        parts = self.table[features] * values[:, None]
        sums = np.stack([np.bincount(owner, p, n) for p in parts.T], axis=1)
        squares = np.bincount(owner, (parts[:, 1:] ** 2).sum(axis=1), n)
        total = self.bias + sums[:, 0] + ((sums[:, 1:] ** 2).sum(axis=1) - squares) / 2
        return 1 / (1 + np.exp(-np.clip(total, -30, 30))), sums[:, 1:]


def fit(found: np.ndarray, sizes: np.ndarray, rows: np.ndarray, labels: np.ndarray, rounds: int = 5, seed: int = 5) -> Model:
    """Learn from described texts and their labels (0 or 1), in small batches with steps that shrink by feature."""
    random = np.random.default_rng(seed)
    typical = rows if len(rows) else np.zeros((1, rows.shape[1]))
    size = WORDS + rows.shape[1]
    table = np.hstack([np.zeros((size, 1)), random.normal(0, 0.05, (size, RANK))])
    share = (labels.sum() + 1) / (len(labels) + 2)
    model = Model(float(np.log(share / (1 - share))), table, typical.mean(axis=0), typical.std(axis=0) + 1e-3)
    steps, starts = np.full(table.shape, 1e-2), np.cumsum(sizes) - sizes
    for _ in range(rounds):
        for batch in np.array_split(random.permutation(len(labels)), len(labels) // 64 + 1):
            of = np.concatenate([np.arange(starts[i], starts[i] + sizes[i]) for i in batch]) if len(batch) else starts[:0]
            features, values, owner = model.inputs(found[of], sizes[batch], rows[batch])
            chance, sums = model.score(features, values, owner, len(batch))
            error = (labels[batch] - chance)[owner] * values
            slope = np.hstack([error[:, None], error[:, None] * (sums[owner] - table[features, 1:] * values[:, None])])
            touched, at = np.unique(features, return_inverse=True)
            slope = np.stack([np.bincount(at, column, len(touched)) for column in slope.T], axis=1) - 1e-3 * table[touched]
            steps[touched] += slope**2
            table[touched] += 0.1 * slope / np.sqrt(steps[touched])
    model.table = table.astype(np.float32)
    return model


def learn(docs: DataFrame, labels: DataFrame, label: str = "quality", key: str = "doc_id", text: str = "text", metadata: str = "n_chars", texts: int = 4000) -> Model:
    """Learn from about ``texts`` labelled documents, chosen by a hash of their key; only their descriptions reach the driver."""
    labelled = labels.where(F.col(label).isin(0, 1) & F.col(key).isNotNull()).groupBy(F.col(key).alias("key")).agg(F.max(label).alias("label"))
    rate = texts / max(labelled.count(), 1)
    chosen = labelled.where(F.pmod(F.xxhash64("key", F.lit("sample")), F.lit(1 << 20)) < rate * (1 << 20))
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"), F.col(metadata).cast("double").alias("metadata")).join(chosen, "key")

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, sizes, stats = described(batch.column(0).cast(pa.binary()).to_pylist(), batch.column(1).to_numpy(zero_copy_only=False))
            ends = np.cumsum([0, *sizes])
            words = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(found, pa.int32()))
            yield pa.RecordBatch.from_arrays([words, pa.array(list(stats), pa.list_(pa.float64())), batch.column(2), batch.column(3)], ["words", "stats", "label", "key"])

    kind = chosen.schema["key"].dataType.simpleString()
    sample = rows.select("text", "metadata", F.col("label").cast("int"), "key").mapInArrow(describe, f"words array<int>, stats array<double>, label int, key {kind}")
    table = sample.orderBy("key", "stats").limit(2 * texts).toArrow().combine_chunks()
    words = table["words"].to_pylist()
    stats = np.array(table["stats"].to_pylist(), float).reshape(len(words), STATISTICS + 1)
    return fit(np.array([w for row in words for w in row], np.int64), np.array([len(row) for row in words], np.int64), stats, table["label"].to_numpy().astype(float))


def score(text: Column, metadata: Column, model: Model) -> Column:
    """Each whole text's probability of label 1. Null texts are scored as empty ones, null metadata as 0."""

    @F.arrow_udf("double")
    def scored(texts: pa.Array, values: pa.Array) -> pa.Array:
        rows, values, out = texts.cast(pa.binary()).to_pylist(), values.to_numpy(zero_copy_only=False).astype(float), []
        for at in range(0, len(rows), 1000):
            described_rows = described(rows[at : at + 1000], values[at : at + 1000])
            out.append(model.score(*model.inputs(*described_rows), len(described_rows[1]))[0])
        return pa.array(np.concatenate([np.empty(0), *out]))

    return scored(text, metadata.cast("double"))
