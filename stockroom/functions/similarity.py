"""Token-set similarity of normalised titles, scored in vectorised batches.

A normalised title holds only ``a-z``, ``0-9`` and single spaces, so every string
here is over a 37-letter alphabet. The score of two titles with token sets A and B:

* 0 when either set is empty, 100 when one set contains the other;
* otherwise, with I the sorted common tokens, X = I then sorted A-B and
  Y = I then sorted B-A (space-joined), the largest of r(I, X), r(I, Y) and
  r(X, Y), where r(s, t) = 200 * LCS(s, t) / (len s + len t).

I is a prefix of X and of Y, so LCS(I, X) = len I, and a shared prefix adds its
length to an LCS: LCS(X, Y) = len I + 1 + LCS(A-B, B-A) when I is not empty. Only
one LCS per pair is ever needed, and it is computed for many pairs at once with the
bit-parallel algorithm of Hyyrö (2004): one pass over the text, a few word
operations per character, vectorised across pairs with NumPy.

These helpers run inside Spark tasks on batches that Spark has already grouped.
"""

from __future__ import annotations

import numpy as np

# The characters of a normalised title, in code order; code 37 pads shorter strings.
ALPHABET = "abcdefghijklmnopqrstuvwxyz0123456789 "
PAD = len(ALPHABET)

_LUT = np.full(256, PAD, dtype=np.uint8)
for _code, _ch in enumerate(ALPHABET):
    _LUT[ord(_ch)] = _code

_ONES = np.uint64(0xFFFFFFFFFFFFFFFF)
_BATCH = 1024


def _codes(strings: list[str], width: int) -> np.ndarray:
    """Character codes of ``strings`` as an (n, width) array, padded with PAD."""
    if width == 0:
        return np.zeros((len(strings), 0), dtype=np.uint8)
    raw = b"".join(s.encode("ascii", "replace").ljust(width, b"\0") for s in strings)
    return _LUT[np.frombuffer(raw, dtype=np.uint8).reshape(len(strings), width)]


def _lcs_batch(patterns: list[str], texts: list[str]) -> np.ndarray:
    """LCS of each pair (patterns[i], texts[i])."""
    n = len(patterns)
    masks, low = _pattern_masks(patterns)
    words = masks.shape[2]
    rows = np.arange(n)
    tlen = max((len(t) for t in texts), default=0)
    tcodes = _codes(texts, tlen)
    v = np.full((n, words), _ONES, dtype=np.uint64)
    for k in range(tlen):
        m = masks[rows, tcodes[:, k]]
        u = v & m
        keep = v & ~m
        carry = np.zeros(n, dtype=np.uint64)
        total = np.empty_like(v)
        for w in range(words):
            s1 = v[:, w] + u[:, w]
            c1 = s1 < v[:, w]
            s2 = s1 + carry
            carry = (c1 | (s2 < s1)).astype(np.uint64)
            total[:, w] = s2
        v = total | keep
    plen = np.bitwise_count(low).sum(axis=1).astype(np.int64)
    ones = np.bitwise_count(v & low).sum(axis=1).astype(np.int64)
    return plen - ones


def lcs_lengths(left: list[str], right: list[str]) -> np.ndarray:
    """Longest-common-subsequence length of each pair ``(left[i], right[i])``.

    The shorter string of each pair is the bit pattern, and pairs are batched by
    length so that padding stays small.
    """
    n = len(left)
    out = np.zeros(n, dtype=np.int64)
    if n == 0:
        return out
    pats, txts = [], []
    for a, b in zip(left, right):
        if len(a) <= len(b):
            pats.append(a)
            txts.append(b)
        else:
            pats.append(b)
            txts.append(a)
    order = sorted(range(n), key=lambda i: (len(pats[i]) // 64, len(txts[i])))
    for start in range(0, n, _BATCH):
        idx = order[start : start + _BATCH]
        out[idx] = _lcs_batch([pats[i] for i in idx], [txts[i] for i in idx])
    return out


def _pattern_masks(patterns: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Match masks (n, 38, words) of each pattern, and the low-bit masks (n, words)."""
    n = len(patterns)
    plen = np.fromiter((len(p) for p in patterns), dtype=np.int64, count=n)
    pmax = int(plen.max()) if n else 0
    words = max(1, (pmax + 63) // 64)
    masks = np.zeros((n, PAD + 1, words), dtype=np.uint64)
    codes = _codes(patterns, pmax)
    rows = np.arange(n)
    for i in range(pmax):
        live = rows[plen > i]
        masks[live, codes[live, i], i // 64] |= np.uint64(1 << (i % 64))
    low = np.zeros((n, words), dtype=np.uint64)
    for w in range(words):
        bits = np.clip(plen - 64 * w, 0, 64)
        full = bits >= 64
        low[full, w] = _ONES
        part = ~full & (bits > 0)
        low[part, w] = (np.uint64(1) << bits[part].astype(np.uint64)) - np.uint64(1)
    return masks, low


def ratio(num: np.ndarray, den: np.ndarray) -> np.ndarray:
    """200 * num / den, and 0 where den is 0. Equal fractions give equal floats."""
    num = np.asarray(num, dtype=np.float64)
    den = np.asarray(den, dtype=np.float64)
    with np.errstate(divide="ignore", invalid="ignore"):
        r = (200.0 * num) / den
    return np.where(den > 0, r, 0.0)


def token_set_scores(
    left_tokens: list[list[str]],
    right_tokens: list[list[str]],
    pair_left: np.ndarray,
    pair_right: np.ndarray,
) -> np.ndarray:
    """Token-set score of each pair ``(left_tokens[pair_left[k]], right_tokens[pair_right[k]])``.

    Token lists must be distinct and sorted, as ``title_tokens`` produces them.
    """
    npairs = len(pair_left)
    scores = np.zeros(npairs, dtype=np.float64)
    if npairs == 0:
        return scores
    lsets = [frozenset(t) for t in left_tokens]
    rsets = [frozenset(t) for t in right_tokens]
    ljoin = [" ".join(t) for t in left_tokens]
    rjoin = [" ".join(t) for t in right_tokens]
    lcs_left: list[str] = []
    lcs_right: list[str] = []
    lcs_at: list[int] = []
    lcs_base: list[int] = []
    lens_x = np.zeros(npairs, dtype=np.int64)
    lens_y = np.zeros(npairs, dtype=np.int64)
    common = np.zeros(npairs, dtype=np.int64)
    for k in range(npairs):
        i = int(pair_left[k])
        j = int(pair_right[k])
        a, b = lsets[i], rsets[j]
        if not a or not b:
            continue
        shared = a & b
        if shared and (len(shared) == len(a) or len(shared) == len(b)):
            scores[k] = 100.0
            continue
        lens_x[k] = len(ljoin[i])
        lens_y[k] = len(rjoin[j])
        lcs_at.append(k)
        if not shared:
            lcs_left.append(ljoin[i])
            lcs_right.append(rjoin[j])
            lcs_base.append(0)
        else:
            inter = " ".join(sorted(shared))
            common[k] = len(inter)
            lcs_left.append(" ".join(t for t in left_tokens[i] if t not in shared))
            lcs_right.append(" ".join(t for t in right_tokens[j] if t not in shared))
            lcs_base.append(len(inter) + 1)
    if lcs_at:
        at = np.asarray(lcs_at, dtype=np.int64)
        lcs = lcs_lengths(lcs_left, lcs_right) + np.asarray(lcs_base, dtype=np.int64)
        r_xy = ratio(lcs, lens_x[at] + lens_y[at])
        r_ix = ratio(common[at], common[at] + lens_x[at])
        r_iy = ratio(common[at], common[at] + lens_y[at])
        scores[at] = np.maximum(np.maximum(r_ix, r_iy), r_xy)
    return scores


def letter_counts(strings: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """How often each string holds each letter of the alphabet, and its length."""
    lengths = np.array([len(s) for s in strings], np.int64)
    codes = _codes(strings, int(lengths.max(initial=0)))
    return np.stack([(codes == c).sum(axis=1, dtype=np.int16) for c in range(PAD)], axis=1), lengths


def bounds(left_tokens: list[list[str]], right_tokens: list[list[str]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """How many tokens every two titles share, a score that theirs doesn't exceed, and where this is the score itself.

    A common subsequence is no longer than the letters that both titles hold.
    """
    a, b = len(left_tokens), len(right_tokens)
    vocab: dict[str, int] = {}
    for tokens in left_tokens:
        for t in tokens:
            vocab.setdefault(t, len(vocab))
    has = [np.zeros((n, max(1, len(vocab))), np.float32) for n in (a, b)]
    for matrix, titles in zip(has, (left_tokens, right_tokens)):
        for k, tokens in enumerate(titles):
            matrix[k, [vocab[t] for t in tokens if t in vocab]] = 1.0
    shared = np.rint(has[0] @ has[1].T).astype(np.int64)
    # The common tokens joined by spaces.
    lengths = np.array([len(t) for t in vocab] or [0], np.float32)
    common = np.where(shared > 0, np.rint((has[0] * lengths) @ has[1].T).astype(np.int64) + shared - 1, 0)
    (left, left_size), (right, right_size) = (letter_counts([" ".join(t) for t in titles]) for titles in (left_tokens, right_tokens))
    letters = np.zeros((a, b), np.int16)
    for c in range(PAD):
        letters += np.minimum(left[:, c, None], right[None, :, c])
    x, y = left_size[:, None], right_size[None, :]
    found = np.maximum(np.maximum(ratio(common, common + x), ratio(common, common + y)), ratio(letters, x + y))
    sizes = [np.array([len(t) for t in titles], np.int64) for titles in (left_tokens, right_tokens)]
    contained = (shared > 0) & ((shared == sizes[0][:, None]) | (shared == sizes[1][None, :]))
    found[contained] = 100.0
    empty = (sizes[0] == 0)[:, None] | (sizes[1] == 0)[None, :]
    found[empty] = 0.0
    return shared, found, contained | empty


def best_matches(
    left_tokens: list[list[str]], right_tokens: list[list[str]], sharing: bool, floors: np.ndarray, probes: int = 4
) -> tuple[np.ndarray, np.ndarray, int]:
    """For each left title, the first of the best-scoring right titles and its score, among those that share a token (``sharing``) or none.

    Scores below ``floors`` don't count: the score is then -1. The pairs with the highest bounds are scored first, ``probes`` for
    each title, and then all whose bound reaches the best score known. Also returns how many pairs were scored.
    Token lists must be distinct and sorted, as ``title_tokens`` produces them.
    """
    shared, bound, exact = bounds(left_tokens, right_tokens)
    allowed = (shared > 0) == sharing
    scores = np.where(allowed & exact, bound, -1.0)
    rows, n_scored = np.arange(len(left_tokens)), 0
    known = np.maximum(floors, scores.max(axis=1, initial=-1.0))
    unsure = allowed & ~exact & (bound >= known[:, None])
    for last in (False, True):
        if last:
            i, j = np.nonzero(unsure & (bound >= known[:, None]))
        else:
            k = min(probes, len(right_tokens))
            j = np.argpartition(np.where(unsure, -bound, 1.0), k - 1, axis=1)[:, :k].ravel()
            i = np.repeat(rows, k)
            i, j = i[unsure[i, j]], j[unsure[i, j]]
        scores[i, j] = token_set_scores(left_tokens, right_tokens, i, j)
        unsure[i, j] = False
        n_scored += len(i)
        known = np.maximum(known, scores.max(axis=1, initial=-1.0))
    best = scores.argmax(axis=1)
    top = scores[rows, best]
    return best, np.where(top >= floors, top, -1.0), n_scored
