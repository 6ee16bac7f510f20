"""Periodic runs against a search over all periods and places."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from stockroom.llm import periodic


def all_runs(words: list, least: int, times: int) -> list[tuple[int, int, int]]:
    found, stretches = [], set()
    for period in range(1, len(words) // 2 + 1):
        at = 0
        while at + period < len(words):
            start = at
            while at + period < len(words) and words[at] == words[at + period]:
                at += 1
            length = at + period - start
            # The same stretch was found before with a period that divides this one.
            if length >= 2 * period and (start, length) not in stretches:
                stretches.add((start, length))
                if length >= max(least, times * period):
                    found.append((start, length, period))
            at += 1
    return sorted(found, key=lambda r: (r[0], r[2]))


@pytest.mark.parametrize("least, times", [(6, 4), (2, 2), (1, 3)])
def test_all_runs_are_found(least, times):
    r = random.Random(least)
    for _ in range(1200):
        words = [r.randrange(r.choice([1, 2, 3, 4])) for _ in range(r.randint(0, 40))]
        if words and r.random() < 0.5:
            phrase = [r.randrange(3) for _ in range(r.randint(1, 7))]
            words[r.randrange(len(words)) :] = phrase * r.randint(1, 8)
        found = periodic.periodic_runs(np.array(words, np.int64), least, times)
        assert [tuple(x) for x in found.T.tolist()] == all_runs(words, least, times), words


def test_texts_keep_one_period(spark, docs, no_docs, monkeypatch):
    monkeypatch.setattr(periodic, "AT_ONCE", 50)
    texts = {"a b  b\tb b b\nb c": ([(1, 6, 1)], "a b c"), "x y x y x y x y": ([(0, 8, 2)], "x y"), "a a a a a": ([], "a a a a a"), None: ([], ""), "": ([], ""), " \n": ([], "")}
    rows = [(t, text) for text, (_, t) in texts.items()]
    found = spark.createDataFrame(rows, "want string, text string").select("want", "text", periodic.collapse(F.col("text")).alias("found")).collect()
    assert {r["text"]: ([tuple(x) for x in r["found"]["runs"]], r["found"]["text"]) for r in found} == texts
    for r in docs.select("text", periodic.collapse(F.col("text")).alias("found")).collect():
        words = (r["text"] or "").encode().split()
        if len(words) < 200:
            assert [tuple(x) for x in r["found"]["runs"]] == all_runs(words, 6, 4)
    # One long text repeats two words.
    assert docs.where(F.array_contains(F.transform(periodic.collapse(F.col("text"))["runs"], lambda r: r["length"]), 60_000)).count() == 1
    assert no_docs.select(periodic.collapse(F.col("text"))).count() == 0
