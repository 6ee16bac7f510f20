from __future__ import annotations

import random

from xxhash import xxh64_intdigest

from stockroom.llm import simhash
from tests.llm.conftest import made_up


def by_hand(text: str | None) -> int:
    words = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
    runs = [b" ".join(words[k : k + 3]) for k in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxh64_intdigest(r, 42) for r in runs]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def groups(prints: list[int], distance: int = 3) -> list[int]:
    """The smallest index that each one reaches, by comparing all pairs."""
    root = list(range(len(prints)))

    def top(k: int) -> int:
        while root[k] != k:
            k = root[k]
        return k

    for a in range(len(prints)):
        for b in range(a):
            if (prints[a] ^ prints[b]).bit_count() <= distance:
                x, y = sorted((top(a), top(b)))
                root[y] = x
    return [top(k) for k in range(len(prints))]


def test_documents_match_a_comparison_of_all_pairs(docs):
    rows = sorted((r["doc_id"], r["text"]) for r in docs.select("doc_id", "text").collect() if r["text"] is not None) + [(0, None)]
    prints = {key: by_hand(text) for key, text in rows if len(text or "") < 60_000}
    found = simhash.near_duplicates(docs).collect()
    assert len(found) == docs.count()
    assert all(int(r["fingerprint"], 16) == prints[r["doc_id"]] for r in found if r["doc_id"] in prints)
    all_prints = {r["doc_id"]: int(r["fingerprint"], 16) for r in found}
    keys = sorted(all_prints)
    want = dict(zip(keys, (keys[k] for k in groups([all_prints[k] for k in keys]))))
    assert {r["doc_id"]: r["component_id"] for r in found} == want


def test_links_over_chains_and_a_crowded_bucket(spark, monkeypatch):
    monkeypatch.setattr(simhash, "SLICE", 16)
    r = random.Random(4)
    prints = {r.getrandbits(64) for _ in range(60)}
    for start in list(prints)[:6]:  # chains of close neighbours
        for _ in range(25):
            for _ in range(r.randint(1, 4)):
                start ^= 1 << r.randrange(64)
            prints.add(start)
    crowd = r.getrandbits(64)  # many that share most blocks
    prints |= {crowd ^ r.getrandbits(14) for _ in range(150)}
    ordered = sorted(prints)
    signed = [p - (1 << 64) if p >> 63 else p for p in ordered]
    found = {r["fingerprint"]: r["root"] for r in simhash.near_groups(spark.createDataFrame([(p,) for p in signed], "fingerprint long")).collect()}
    want = groups(ordered)
    got = [found.get(p, p) for p in signed]
    first = {}
    assert [first.setdefault(g, k) for k, g in enumerate(got)] == want


def test_one_document_of_a_group_stays(docs, no_docs):
    kept = simhash.keep_first(docs)
    assert kept.columns == docs.columns
    found = {r["component_id"] for r in simhash.near_duplicates(docs).collect()}
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(found)
    assert simhash.keep_first(no_docs).count() == 0


def test_rows_without_a_key_of_their_own_stay(spark):
    a, b, c, d, e = made_up(5, seed=6)
    rows = [(None, a), (None, b), (None, b), (1, b), (2, c), (2, d), (2, b), (3, c), (None, e), (None, e)]
    kept = simhash.keep_first(spark.createDataFrame(rows, "doc_id long, text string").repartition(3))
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([(None, a), (1, b), (2, c), (2, d), (None, e)], key=str)
