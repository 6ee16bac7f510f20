"""The prefix trie against one built in memory. All conversations are made up."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from stockroom.llm import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, node string, KEY int"


def in_memory(conversations: dict) -> list[tuple]:
    members, children = defaultdict(list), defaultdict(list)
    for key in sorted(conversations):
        for depth in range(len(conversations[key]) + 1):
            members[tuple(conversations[key][:depth])].append(key)
    for path in members:
        if path:
            children[path[:-1]].append(path)
    totals = {}
    for path in sorted(members, key=len, reverse=True):
        below = [totals[c] for c in children[path]]
        own = (len(members[path]) - 1) * len(path[-1][1].encode()) if path else 0
        totals[path] = sum(b[0] for b in below) or 1, sum(b[1] for b in below) + own
    return sorted(
        (m[0], len(p), members[p[:-1]][0] if p else None, len(m), len(children[p]), *totals[p], ",".join(str(k) for k in m if len(conversations[k]) == len(p)))
        for p, m in members.items()
    )


def found(spark, rows: list[tuple], conversations: list[int]) -> list[tuple]:
    turns = spark.createDataFrame([(*r, "n", 1) for r in rows], SCHEMA)
    nodes, ends = prefix_trie.trie(prefix_trie.marked(turns), spark.createDataFrame([(k,) for k in conversations], "key long"))
    at = defaultdict(list)
    for r in ends.collect():
        at[r["node"]].append(r["key"])
    digests = {r["node"]: r["digest"] for r in prefix_trie.ends_digests(ends).collect()}
    lists = {node: ",".join(map(str, sorted(keys))) for node, keys in at.items()}
    assert digests == {node: hashlib.sha256(keys.encode()).hexdigest() for node, keys in lists.items()}
    columns = ("key", "depth", "parent_key", "n_members", "n_children", "leaves", "saved")
    return sorted((*(r[c] for c in columns), lists.get(r["node"], "")) for r in nodes.collect())


@pytest.mark.parametrize("seed", range(2))
def test_every_node_and_its_totals(spark, seed, monkeypatch):
    monkeypatch.setattr(prefix_trie, "PIECE", 3)
    r = random.Random(seed)
    conversations = {k: [(r.choice("ua"), r.choice(["", "é", "yes", "no"])) for _ in range(r.choice([0, 1, 2, 3, 9]))] for k in range(60)}
    conversations |= {k: conversations[1] for k in range(100, 130)}
    # A long one, so that chains are long.
    conversations[200] = [("u", str(k)) for k in range(150)]
    rows = [(k, n if n else None, role or None, text or None) for k, turns in conversations.items() for n, (role, text) in enumerate(turns)]
    r.shuffle(rows)
    assert found(spark, rows, list(conversations)) == in_memory(conversations)


def test_no_turns(spark):
    assert found(spark, [], []) == []
    assert found(spark, [], [7, 5]) == [(5, 0, None, 2, 0, 1, 0, "5,7")]
    # Turns without a conversation are left out.
    assert found(spark, [(None, 1, "u", "x"), (5, 1, "u", "x")], [5]) == in_memory({5: [("u", "x")]})
