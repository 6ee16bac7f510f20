"""Token ids in binary files: Simple-8b words of 64 bits, in document order.

A word's top four bits are its selector. It says how many ids the other 60 bits hold and
how wide each is, so small ids take little room and a reader unpacks all words of a kind at once.
Ids of over 60 bits take an escape word (selector 0) with their top bits, and then a word for the rest.
Each document starts a new block, as does every ``BLOCK``-th id in it; the blocks' offsets
are kept, so blocks are packed side by side and any of them can be read alone.

The files are Parquet, written and committed by Spark: a row for each document with its key, the
part and the place in it, the number of ids, the words and the blocks' offsets.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

#: Ids in a word, and bits of each, by selector.
COUNTS = np.array([0, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
BITS = np.array([60, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])
#: Ids in a block.
BLOCK = 1024
#: New chunks that go to the tokenizer as one text.
TOGETHER = 64
#: Characters of text, and chunks known, that an encoder holds at a time.
TEXT_AT_ONCE, KNOWN = 1 << 22, 1 << 20
#: Documents that a reader unpacks side by side.
DOCUMENTS_AT_ONCE = 256
#: A space before a visible character always starts a new piece for the tokenizer.
CHUNK = re.compile(r"(?= \S)")


def pack(ids: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pack rows of non-negative ids, given end to end with their lengths.

    Returns the words, the number of words of each block, and the number of blocks of each row.
    """
    ids, n = ids.astype(np.uint64), len(ids)
    blocks = -(-lengths // BLOCK)
    row_start = np.repeat(np.cumsum(lengths) - lengths, blocks)
    nth = np.arange(blocks.sum()) - np.repeat(np.cumsum(blocks) - blocks, blocks)
    start = row_start + nth * BLOCK
    end = np.minimum(start + BLOCK, np.repeat(np.cumsum(lengths), blocks))

    # The widest of the next k ids at every place, for growing k; the largest k that fits is taken.
    width = np.frexp(np.minimum(ids, np.uint64(1 << 53)).astype(np.float64))[1].astype(np.uint8)
    wide = np.flatnonzero(width > 53)
    width[wide] = [min(int(i).bit_length(), 61) for i in ids[wide]]
    left = np.repeat(end, end - start) - np.arange(n)
    choice, widest = np.full(n, 15, np.uint8), width.copy()
    for k in range(2, 121):
        widest = np.maximum(widest[:-1], width[k - 1 :]) if k <= n else widest[:0]
        # More ids would have to be narrower still.
        if not len(widest) or widest.min() > 60 // k:
            break
        if len(fits := np.flatnonzero(COUNTS == k)):
            choice[: len(widest)][(widest <= BITS[fits[0]]) & (left[: len(widest)] >= k)] = fits[0]

    # All blocks take a word in each turn.
    at, places, owners, open_ = start.copy(), [], [], np.arange(len(start))
    while len(open_):
        places.append(at[open_])
        owners.append(open_)
        at[open_] += COUNTS[choice[at[open_]]]
        open_ = open_[at[open_] < end[open_]]
    place = np.sort(np.concatenate([np.empty(0, np.int64), *places]))
    selector = choice[place]
    words = selector.astype(np.uint64) << np.uint64(60)
    for s in np.unique(selector):
        of = np.flatnonzero(selector == s)
        for k in range(COUNTS[s] if BITS[s] else 0):
            words[of] |= (ids[place[of] + k] & np.uint64((1 << 60) - 1)) << np.uint64(k * BITS[s])
    in_block = np.bincount(np.concatenate([np.empty(0, np.int64), *owners]), minlength=len(start))
    if len(high := np.flatnonzero(width[place] == 61)):
        words = np.insert(words, high, ids[place[high]] >> np.uint64(60))
        np.add.at(in_block, np.searchsorted(start, place[high], "right") - 1, 1)
    return words, in_block, blocks


def unpack(words: np.ndarray) -> np.ndarray:
    """The ids of any run of whole blocks."""
    selector = (words >> np.uint64(60)).astype(np.uint8)
    counts = COUNTS[selector]
    first = np.cumsum(counts) - counts
    ids = np.zeros(counts.sum(), np.uint64)
    for s in np.unique(selector[selector > 1]):
        of, mask = np.flatnonzero(selector == s), np.uint64((1 << int(BITS[s])) - 1)
        for k in range(COUNTS[s]):
            ids[first[of] + k] = (words[of] >> np.uint64(k * BITS[s])) & mask
    escapes = np.flatnonzero(selector == 0)
    ids[first[escapes]] |= words[escapes] << np.uint64(60)
    return ids


class Places(dict):
    """Numbers keys in the order in which they are first asked for, and lists the new ones."""

    new: list[str]

    def __missing__(self, key: str) -> int:
        self.new.append(key)
        self[key] = place = len(self)
        return place


class ChunkEncoder:
    """Encodes texts with the tokenizers library, each distinct chunk between spaces once.

    A chunk goes by what follows its space. One that doesn't start with a space, or holds more of them, goes by a space and the whole of it.
    """

    def __init__(self, model: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(model)
        self.tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
        # In a byte-level vocabulary each character of a token stands for a byte.
        tokens = self.tokenizer.get_vocab()
        self.n_bytes = np.zeros(max(tokens.values()) + 1, np.int64)
        self.n_bytes[list(tokens.values())] = [len(t) for t in tokens]
        self.forget()

    def forget(self) -> None:
        self.places = Places()
        self.starts, self.ids, self.alone = np.zeros(1, np.int64), np.empty(0, np.uint32), np.empty(0, bool)

    def placed(self, names: list[str]) -> np.ndarray:
        return np.fromiter(map(self.places.__getitem__, names), np.int64, len(names))

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts end to end, and how many each has."""
        if not texts:
            return np.empty(0, np.uint32), np.empty(0, np.int64)
        if len(self.places) > KNOWN:
            self.forget()
        self.places.new = new = []
        # All texts are cut at single spaces. Where white space follows one, a run of it may have been cut: such texts are cut again with care.
        split = pc.split_pattern(pa.array(texts, pa.large_string()), " ")
        chunks = split.flatten().dictionary_encode()
        firsts = split.offsets.to_numpy()[:-1]
        place = self.placed(chunks.dictionary.to_pylist())[chunks.indices.to_numpy()]
        place[firsts] = whole = self.placed([" " + t.partition(" ")[0] for t in texts])
        self.learn(new)
        alone = self.alone[place]
        again = np.flatnonzero(np.add.reduceat(alone, firsts, dtype=np.int64) > self.alone[whole])
        counts = np.diff(split.offsets.to_numpy())
        if len(again):
            places = np.split(place, firsts[1:])
            self.places.new = new = []
            for k in again:
                places[k] = self.placed([c[1:] if c[0] == " " and " " not in c[1:] else " " + c for c in CHUNK.split(texts[k]) if c])
                counts[k] = len(places[k])
            place = np.concatenate(places)
            self.learn(new)
        count = self.starts[place + 1] - self.starts[place]
        ends = np.cumsum(count)
        ids = self.ids[np.arange(ends[-1]) + np.repeat(self.starts[place] - (ends - count), count)]
        return ids, np.diff(np.r_[0, ends[np.cumsum(counts) - 1]])

    def learn(self, new: list[str]) -> None:
        """Encode chunks that were not met before. Those that start with their space keep their ids when joined to others."""
        if not new:
            return
        chunks = [" " + n for n in new]
        alone = np.array([not n or n[0].isspace() for n in new])
        for k in np.flatnonzero(alone):
            if new[k][:1] == " ":
                chunks[k] = new[k][1:]
        cuts = np.flatnonzero(alone | (np.arange(len(new)) % TOGETHER == 0)).tolist()
        joined = ["".join(chunks[a:b]) for a, b in zip(cuts, [*cuts[1:], len(new)])]
        ids = np.array([i for e in self.tokenizer.encode_batch_fast(joined, add_special_tokens=False) for i in e.ids], np.uint32)
        ends = np.searchsorted(np.cumsum(self.n_bytes[ids]), np.cumsum(pc.binary_length(pa.array(chunks, pa.large_string())).to_numpy()), "right")
        self.starts = np.concatenate([self.starts, self.starts[-1] + ends])
        self.ids = np.concatenate([self.ids, ids])
        self.alone = np.concatenate([self.alone, alone])


@lru_cache(maxsize=2)
def encoder(model: str) -> ChunkEncoder:
    return ChunkEncoder(model)


def slices(texts: list[str | None]) -> Iterator[list[str]]:
    """Texts in groups of a bounded size, but for single long ones."""
    group, size = [], 0
    for text in texts:
        group.append(text or "")
        size += len(group[-1])
        if size >= TEXT_AT_ONCE:
            yield group
            group, size = [], 0
    if group:
        yield group


def write_token_files(docs: DataFrame, path: str, model: str, end_id: int, key: str = "doc_id", text: str = "text") -> None:
    """Write every document's token ids, closed by ``end_id``, to files under ``path`` in ascending key order.

    ``model``: a tokenizer's JSON text. A null text has the ids of an empty one: the end id alone. Documents of
    equal key stand next to each other.
    """

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, start = TaskContext.get().partitionId(), 0
        for batch in batches:
            at = 0
            for texts in slices(batch.column(1).to_pylist()):
                ids, lengths = encoder(model).encode(texts)
                ids = np.insert(ids, np.cumsum(lengths), end_id)
                lengths = lengths + 1
                words, in_block, blocks = pack(ids, lengths)
                block_ends = np.cumsum([0, *blocks])
                word_ends = np.cumsum([0, *in_block])[block_ends]
                within = np.cumsum(in_block) - in_block - np.repeat(word_ends[:-1], blocks)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(at, len(texts)),
                        pa.array(np.full(len(texts), part, np.int32)),
                        pa.array(start + np.cumsum(lengths) - lengths),
                        pa.array(lengths),
                        pa.Array.from_buffers(pa.binary(), len(texts), [None, pa.py_buffer((word_ends * 8).astype(np.int32)), pa.py_buffer(words.astype("<u8"))]),
                        pa.ListArray.from_arrays(pa.array(block_ends, pa.int32()), pa.array(within.astype(np.int32))),
                    ],
                    ["key", "part", "start", "n_ids", "words", "blocks"],
                )
                start += int(lengths.sum())
                at += len(texts)

    kind = docs.select(F.col(key).alias("key")).schema["key"].dataType.simpleString()
    # Rows of one key spread by a hash of their text: the bounds of ranges pass through the driver, and texts are long.
    order = ["key", F.xxhash64("text")]
    in_order = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).repartitionByRange(*order).sortWithinPartitions(*order)
    in_order.mapInArrow(packed, f"key {kind}, part int, start long, n_ids long, words binary, blocks array<int>").write.parquet(path)


@F.arrow_udf(BinaryType())
def unpacked(words: pa.Array, skipped: pa.Array, lengths: pa.Array) -> pa.Array:
    """Ids as little-endian unsigned 32-bit integers: of each row's words all but the first ``skipped``, up to ``lengths`` of them."""
    found = []
    for at in range(0, len(words), DOCUMENTS_AT_ONCE):
        rows = words.slice(at, DOCUMENTS_AT_ONCE).to_pylist()
        values = [np.frombuffer(r, "<u8") for r in rows]
        ids = unpack(np.concatenate(values)).astype("<u4").tobytes()
        counts = [int(COUNTS[(v >> np.uint64(60)).astype(np.uint8)].sum()) for v in values]
        starts = np.cumsum([0, *counts])[:-1] + skipped.slice(at, DOCUMENTS_AT_ONCE).to_numpy()
        ends = starts + lengths.slice(at, DOCUMENTS_AT_ONCE).to_numpy()
        found += [ids[4 * a : 4 * b] for a, b in zip(starts.tolist(), ends.tolist())]
    return pa.array(found, pa.binary())


def read_token_files(spark: SparkSession, path: str, key: str = "doc_id") -> DataFrame:
    """Read the files back: ``<key>, start, n_tokens, ids``.

    ``start`` counts the ids of all documents before this one; ``ids`` are little-endian
    unsigned 32-bit integers.
    """
    stored = spark.read.parquet(path)
    # A row for each file: their lengths give each file's first place.
    lengths = stored.groupBy("part").agg(F.sum("n_ids").alias("length"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    files = lengths.select("part", F.coalesce(F.sum("length").over(before), F.lit(0)).alias("before"))
    return stored.join(files, "part").select(
        F.col("key").alias(key), (F.col("before") + F.col("start")).alias("start"), F.col("n_ids").alias("n_tokens"), unpacked("words", F.lit(0), "n_ids").alias("ids")
    )


def read_window(spark: SparkSession, path: str, first: int, n: int, key: str = "doc_id") -> DataFrame:
    """``<key>, ids``: up to ``n`` ids of each document from its ``first``-th on, counted from 0. Only the blocks that hold them are unpacked.

    Documents that end before have no ids there and no row.
    """
    stored = spark.read.parquet(path).where(F.col("n_ids") > first)
    length = F.least(F.col("n_ids") - first, F.lit(n))
    start = F.get("blocks", F.lit(first // BLOCK))
    after = F.coalesce(F.get("blocks", F.ceil((first + length) / BLOCK).cast("int")), (F.octet_length("words") / 8).cast("int"))
    words = F.expr("substring(words, 8 * start + 1, 8 * (after - start))")
    cut = stored.select("key", start.alias("start"), after.alias("after"), length.alias("length"), "words")
    return cut.select(F.col("key").alias(key), unpacked(words, F.lit(first % BLOCK), "length").alias("ids"))
