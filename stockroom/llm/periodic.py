"""Find and cut periodic runs of words: passages that repeat one phrase over and over.

A run of period p ends in a square, a phrase of p words twice in a row, that its next word doesn't continue. In the
suffix array such a square shows as two suffixes p words apart that share exactly p words, so they part in an interval of the
LCP array whose depth is p. Each interval's smaller side is gone through, and each suffix i in it looks up whether i + p or i - p
lies on the other side. Squares found so are rotated to the left as far as the period holds, and the multiples of a run's
period merge into it. Arrays of many texts are worked on at once; no tree is built.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Bytes of text worked on at once, but for single longer ones.
AT_ONCE = 1 << 21
#: Words compared at once when following equal stretches, and suffixes looked up at once.
WINDOW, LOOKUPS = 1 << 20, 1 << 21

RESULT = "struct<runs: array<struct<start: long, length: long, period: long>>, text: string>"
RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def suffix_array(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes in order, and each one's place in it, by prefix doubling; only suffixes that still tie are sorted again."""
    n = len(words)
    order = np.argsort(words, kind="stable")
    first = np.r_[True, words[order][1:] != words[order][:-1]]
    place = np.empty(n, np.int64)
    at = np.arange(n)
    place[order] = np.maximum.accumulate(np.where(first, at, 0))
    tied, known = at[~(first & np.r_[first[1:], True])], 1
    while len(tied):
        suffixes = order[tied]
        after = suffixes + known
        key = place[suffixes] * (n + 1) + np.where(after < n, place[np.minimum(after, n - 1)] + 1, 0)
        by_key = np.argsort(key, kind="stable")
        suffixes, key = suffixes[by_key], key[by_key]
        first = np.r_[True, key[1:] != key[:-1]]
        order[tied] = suffixes
        place[suffixes] = np.maximum.accumulate(np.where(first, tied, 0))
        tied, known = tied[~(first & np.r_[first[1:], True])], 2 * known
    return order, place


def shared(words: np.ndarray, a: np.ndarray, b: np.ndarray, step: int) -> np.ndarray:
    """How many words are equal from places ``a`` and ``b`` on, going forward (step 1) or back (-1). ``a`` and ``b`` differ in every pair."""
    fenced = np.r_[-1, words, -2]
    a, b, found = a + 1, b + 1, np.zeros(len(a), np.int64)
    open_, width = np.arange(len(a)), 1
    while len(open_):
        left = []
        for part in np.array_split(open_, -(-len(open_) * width // WINDOW)):
            reach = (found[part, None] + np.arange(width)) * step
            x, y = np.clip(a[part, None] + reach, 0, len(words) + 1), np.clip(b[part, None] + reach, 0, len(words) + 1)
            differ = fenced[x] != fenced[y]
            whole = ~differ.any(axis=1)
            found[part] += np.where(whole, width, differ.argmax(axis=1))
            left.append(part[whole])
        open_, width = np.concatenate(left), min(2 * width, WINDOW)
    return found


def common_prefixes(words: np.ndarray, order: np.ndarray) -> np.ndarray:
    """How many words each suffix shares with the one before it in order.

    Only suffixes whose word before differs from that of their neighbour are compared; going on from one of them by a word, a suffix shares one word less.
    """
    n = len(words)
    before = np.full(n, -1)
    before[order[1:]] = order[:-1]
    at = np.arange(n)
    compared = (at == 0) | (before <= 0) | (words[at - 1] != words[np.maximum(before, 1) - 1])
    pairs = np.flatnonzero(compared & (before >= 0))
    lengths = np.zeros(n, np.int64)
    lengths[pairs] = shared(words, pairs, before[pairs], 1)
    last = np.maximum.accumulate(np.where(compared, at, 0))
    return (lengths[last] - (at - last))[order]


def squares(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and half length of every square that its next word doesn't continue."""
    if not len(words):
        return words, words
    order, place = suffix_array(words)
    depth = common_prefixes(words, order)
    # Where suffixes part after a common word, and the edges of the groups that share one.
    common = depth > 0
    places = np.flatnonzero(common | np.r_[common[1:], False] | np.r_[False, common[:-1]])
    # The interval around each: to the left all share as many words or more, to the right more. -1 closes the stack.
    depths = [*depth[places].tolist(), -1]
    left, right, open_ = [-1] * len(places), [len(places)] * len(places), [-1]
    for k, d in enumerate(depths[:-1]):
        while depths[open_[-1]] >= d:
            right[open_.pop()] = k
        left[k] = open_[-1]
        open_.append(k)
    inner = np.flatnonzero(common[places])
    edges = np.r_[places, len(words)]
    return looked_up(order, place, depth, places[inner], edges[np.array(left, np.int64)[inner]], edges[np.array(right, np.int64)[inner]])


def looked_up(
    order: np.ndarray, place: np.ndarray, depth: np.ndarray, parts: np.ndarray, left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Squares whose suffixes part at ``parts``, in intervals from ``left`` up to ``right``: those of the smaller side look for their partner on the other."""
    smaller_left = parts - left <= right - parts
    start, size = np.where(smaller_left, left, parts), np.where(smaller_left, parts - left, right - parts)
    other, other_end = np.where(smaller_left, parts, left), np.where(smaller_left, right, parts)
    found = [np.empty((2, 0), np.int64)]
    ends = np.cumsum(size)
    cuts = np.searchsorted(ends, np.arange(LOOKUPS, (ends[-1] if len(ends) else 0) + LOOKUPS, LOOKUPS), "right")
    for a, b in zip(np.r_[0, cuts], np.r_[cuts, len(size)]):
        node = np.repeat(np.arange(a, b), size[a:b])
        suffix = order[start[node] + np.arange(len(node)) - np.repeat(np.cumsum(size[a:b]) - size[a:b], size[a:b])]
        half = depth[parts[node]]
        for partner in (suffix + half, suffix - half):
            inside = np.flatnonzero((partner >= 0) & (partner < len(order)))
            at = place[partner[inside]]
            inside = inside[(at >= other[node[inside]]) & (at < other_end[node[inside]])]
            found.append(np.stack([np.minimum(suffix[inside], partner[inside]), half[inside]]))
    return tuple(np.concatenate(found, axis=1))


def periodic_runs(words: np.ndarray, least: int, times: int) -> np.ndarray:
    """Rows of start, length and smallest period of every run of at least ``least`` words and ``times`` periods (2 or more), by start, then period.

    ``words`` holds numbers from 0 on.
    """
    start, period = squares(words)
    end = start + 2 * period
    order = np.lexsort((period, end))
    start, period, end = start[order], period[order], end[order]
    runs = [np.empty((3, 0), np.int64)]
    while len(end):
        # Of the squares with one end the shortest has a period of its own; longer ones are multiples of it or wait.
        shortest = np.r_[True, end[1:] != end[:-1]]
        of = np.cumsum(shortest) - 1
        begin, p, e = start[shortest], period[shortest], end[shortest]
        begin = begin - shared(words, begin - 1, begin + p - 1, -1)
        runs.append(np.stack([begin, e - begin, p]))
        rest = ~shortest & ~((period % p[of] == 0) & (start >= begin[of]))
        start, period, end = start[rest], period[rest], end[rest]
    found = np.concatenate(runs, axis=1)
    found = found[:, found[1] >= np.maximum(least, times * found[2])]
    return found[:, np.lexsort((found[2], found[0]))]


def groups(texts: list[bytes | None]) -> Iterator[list[list[bytes]]]:
    """Words of the texts, in groups of a bounded size."""
    group: list[list[bytes]] = []
    size = 0
    for text in texts:
        group.append((text or b"").split())
        size += len(text or b"")
        if size >= AT_ONCE:
            yield group
            group, size = [], 0
    if group:
        yield group


def collapsed(texts: list[list[bytes]], least: int, times: int) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
    """Runs of all texts one after the other, how many each text has, and the texts with one period left of each run."""
    # Each text numbers its words anew, so that nothing is shared between texts.
    number = count()
    numbers = []
    for words in texts:
        known = dict.fromkeys(words)
        known = dict(zip(known, number))
        numbers += map(known.__getitem__, words)
    ends = np.cumsum([0, *map(len, texts)])
    runs = periodic_runs(np.array(numbers, np.int64), least, times)
    of = np.searchsorted(ends, runs[0], "right") - 1
    change = np.zeros(ends[-1] + 1, np.int64)
    np.add.at(change, runs[0] + runs[2], 1)
    np.add.at(change, runs[0] + runs[1], -1)
    kept = np.cumsum(change)[:-1] == 0
    joined = [b" ".join(words) for words in texts]
    for k in np.unique(of):
        joined[k] = b" ".join(w for w, stays in zip(texts[k], kept[ends[k] : ends[k + 1]].tolist()) if stays)
    runs[0] -= ends[of]
    return runs, np.bincount(of, minlength=len(texts)), joined


def collapse(text: Column, least: int = 6, times: int = 4) -> Column:
    """The periodic runs of words in each whole text, and the text without their repeats: ``struct<runs, text>``.

    Words are runs without ASCII white space, numbered from 0. A run is a stretch in which words ``period`` apart are equal, for no smaller
    period, that can't be made longer; it counts from ``least`` words and ``times`` periods on. Of each run its first period stays.
    Words that stay are joined by single spaces. Null, empty and blank texts have no runs and become empty.
    """

    @F.arrow_udf(RESULT)
    def found(texts: pa.Array) -> pa.Array:
        runs, counts, kept = [np.empty((3, 0), np.int64)], [0], []
        for group in groups(texts.cast(pa.binary()).to_pylist()):
            of_group, per_text, joined = collapsed(group, least, times)
            runs.append(of_group)
            counts += per_text.tolist()
            kept += joined
        columns = [pa.array(c) for c in np.concatenate(runs, axis=1)]
        listed = pa.ListArray.from_arrays(pa.array(np.cumsum(counts), pa.int32()), pa.StructArray.from_arrays(columns, fields=list(RUN)))
        return pa.StructArray.from_arrays([listed, pa.array(kept, pa.binary()).cast(pa.string())], ["runs", "text"])

    # So marked, it is computed once for all that is derived from it.
    return found.asNondeterministic()(text)
