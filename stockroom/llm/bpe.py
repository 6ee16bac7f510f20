"""Byte-level BPE: texts to token ids and back to bytes, with the tiktoken library and a local rank file."""

from __future__ import annotations

import base64
import os
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column
from pyspark.sql import functions as F

#: The split pattern that belongs to the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Longer texts, in characters, are encoded in parts.
LONG = 1 << 16
#: No match of the pattern goes on from a visible character to white space.
BOUNDARY = re.compile(r"(?<=\S)(?=[ \t\n\r])")
#: White space as the pattern's library sees it, in runs too long for its backtracking.
GAP = re.compile(r"[\t-\r \x85\xa0  -     　]{4096,}")


class Vocabulary:
    """A rank file's content, read once on the driver and sent along with the tasks."""

    def __init__(self, path: str | None = None, name: str = "byte_bpe_multi_50k.tiktoken"):
        """``path``: the rank file; by default ``name`` in the folder TOKENIZER_DIR."""
        with open(path or os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
            self.ranks = file.read()

    def encoding(self) -> tiktoken.Encoding:
        return encoding(self.ranks)


@lru_cache(maxsize=4)
def encoding(ranks: bytes) -> tiktoken.Encoding:
    pairs = (line.split() for line in ranks.splitlines() if line)
    return tiktoken.Encoding("local", pat_str=PATTERN, mergeable_ranks={base64.b64decode(t): int(r) for t, r in pairs}, special_tokens={})


def encode(text: Column, vocabulary: Vocabulary) -> Column:
    """Token ids of each whole text, as ``array<int>``. A null text has the ids of an empty one: none."""

    @F.arrow_udf("array<int>")
    def ids(texts: pa.Array) -> pa.Array:
        return encode_texts(vocabulary.encoding(), texts)

    # So marked, the ids are computed once for all that is derived from them, not again for each.
    return ids.asNondeterministic()(text)


def encode_texts(known: tiktoken.Encoding, texts: pa.Array) -> pa.ListArray:
    found = [encode_text(known, t.as_py() or "") for t in texts]
    ends = np.cumsum([0, *map(len, found)])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([*found, np.empty(0, np.uint32)]).astype(np.int32)))


def encode_text(known: tiktoken.Encoding, text: str) -> np.ndarray:
    """The ids of one text. Long ones are cut where no match can span, so the ids are those of the whole."""
    if len(text) <= LONG:
        return known.encode_to_numpy(text, disallowed_special=())
    parts, start = [], 0
    for gap in GAP.finditer(text):
        # Before a visible character, the last white space of a run belongs to the next match.
        end = gap.end() - (gap.end() < len(text))
        parts += [*in_parts(known, text, start, gap.start()), known._encode_single_piece(text[gap.start() : end])]
        start = end
    parts += in_parts(known, text, start, len(text))
    return np.concatenate([np.asarray(p, np.uint32) for p in parts])


def in_parts(known: tiktoken.Encoding, text: str, start: int, end: int):
    while start < end:
        cut = BOUNDARY.search(text, start + LONG, end) if end - start > LONG else None
        stop = cut.start() if cut else end
        yield known.encode_to_numpy(text[start:stop], disallowed_special=())
        start = stop


def decode(ids: Column, vocabulary: Vocabulary) -> Column:
    """The bytes that token ids stand for, as ``binary``; they need not be whole characters. Null ids: no bytes."""

    @F.arrow_udf("binary")
    def raw(rows: pa.Array) -> pa.Array:
        return decode_ids(vocabulary.encoding(), rows)

    return raw(ids)


def decode_ids(known: tiktoken.Encoding, rows: pa.ListArray) -> pa.Array:
    values, ends = rows.values.to_numpy(zero_copy_only=False), rows.offsets.to_numpy()
    return pa.array([known.decode_bytes(values[a:b].tolist()) for a, b in zip(ends, ends[1:])], pa.binary())


def encode_and_decode(text: Column, vocabulary: Vocabulary) -> Column:
    """Each whole text's token ids, and the bytes that these decode to: ``struct<ids, decoded>``.

    Both are made by one Python worker; ``decode`` after ``encode`` takes two for each task, and the memory of two.
    """

    @F.arrow_udf("struct<ids: array<int>, decoded: binary>")
    def both(texts: pa.Array) -> pa.Array:
        known = vocabulary.encoding()
        ids = encode_texts(known, texts)
        return pa.StructArray.from_arrays([ids, decode_ids(known, ids)], ["ids", "decoded"])

    return both.asNondeterministic()(text)


def little_endian(ids: Column) -> Column:
    """Token ids as ``binary``: little-endian unsigned 32-bit integers, as NumPy and training loaders read them."""

    @F.arrow_udf("binary")
    def packed(rows: pa.Array) -> pa.Array:
        values, ends = rows.values.to_numpy(zero_copy_only=False).astype("<u4"), rows.offsets.to_numpy().astype(np.int64) * 4
        return pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(values)])

    return packed(ids)
