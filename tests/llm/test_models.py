"""Learned operators: accuracy on texts held out of training, and defined results for odd rows."""

from __future__ import annotations

import itertools
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from stockroom.llm import language, quality_model, quality_rules
from tests.llm.conftest import ODD, made_up


def speech(r: random.Random, endings: str, n: int) -> str:
    return " ".join("".join(r.choice("bdklmnrst") + r.choice("aeiou") for _ in range(r.randint(1, 3))) + r.choice(endings.split()) for _ in range(n))


def test_words_of_another_language_keep_their_label(spark, docs, no_docs):
    r = random.Random(1)
    kinds = {"aa": "ing tion the", "bb": "keit ung sch", "cc": "ción ado que"}
    rows = [(k, speech(r, kinds[lang], 30), lang) for k, lang in enumerate(list(kinds) * 40)]
    model = language.learn(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    tests = spark.createDataFrame([(speech(r, e, 25), lang) for lang, e in kinds.items() for _ in range(20)], "text string, lang string")
    assert tests.where(language.identify(F.col("text"), model)["lang"] == F.col("lang")).count() >= 58
    mixed = spark.createDataFrame([(speech(r, kinds["aa"], 20) + " " + speech(r, kinds["bb"], 10),), (None,), ("1",)], "text string")
    runs = [row[0] for row in mixed.select(language.label_words(F.col("text"), model)).collect()]
    words = Counter()
    for run in runs[0]:
        words[run["lang"]] += run["words"]
    assert abs(words["aa"] - 20) <= 2 and abs(words["bb"] - 10) <= 2 and runs[1:] == [[], []]
    found = docs.select("text", language.identify(F.col("text"), model).alias("f")).select("text", "f.*").collect()
    for row in found:
        assert (row["lang"] == "und") == (not any(map(str.isalpha, row["text"] or ""))) and 0 <= row["score"] <= 1
    assert language.keep_known(docs, model).columns == docs.columns
    assert language.keep_known(no_docs, language.learn(no_docs)).count() == 0


def test_every_labelled_language_is_learned(spark):
    r = random.Random(2)
    endings = {f"l{k:02}": " ".join("".join(r.choice("cfghjpqvwxyz") for _ in range(3)) for _ in range(3)) for k in range(70)}
    # The last languages are the rarest ones.
    rows = [(k, speech(r, e, 30), lang) for lang, e in endings.items() for k in range(12 if lang < "l60" else 8)]
    model = language.learn(spark.createDataFrame(rows, "doc_id long, text string, lang string"), texts=100)
    assert model.languages == list(endings)
    tests = spark.createDataFrame([(speech(r, e, 25), lang) for lang, e in endings.items() for _ in range(2)], "text string, lang string")
    assert tests.where(language.identify(F.col("text"), model)["lang"] == F.col("lang")).count() >= 133


def test_without_labels_all_texts_with_letters_stay(docs):
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    kept = language.keep_known(unlabelled, language.learn(unlabelled))
    with_letters = [x["text"] for x in docs.collect() if any(map(str.isalpha, x["text"] or ""))]
    assert sorted(x["text"] for x in kept.collect()) == sorted(with_letters)


def test_marginals_sum_over_all_labellings():
    random_ = np.random.default_rng(1)
    lengths, changes = np.array([3, 0, 1, 4]), random_.random((2, 2)) + 0.1
    scores = random_.random((8, 2)) + 0.1
    want = np.zeros((8, 2))
    for start, n in ((0, 3), (3, 1), (4, 4)):
        for labels in itertools.product((0, 1), repeat=n):
            weight = np.prod([scores[start + t, y] for t, y in enumerate(labels)]) * np.prod([changes[a, b] for a, b in zip(labels, labels[1:])])
            for t, y in enumerate(labels):
                want[start + t, y] += weight
    assert language.marginals(scores, lengths, changes) == pytest.approx(want / want.sum(axis=1, keepdims=True))


def labelled(spark, n: int = 400):
    """Good texts of invented words, and poor ones with symbols, repetition or capitals."""
    spoil = [lambda t: t.replace(" ", "## "), lambda t: " ".join(t.split()[:2] * 20), str.upper]
    rows = [(k, spoil[k % 3](t) if k % 4 == 0 else t, len(t), int(k % 4 != 0)) for k, t in enumerate(made_up(n, seed=9))]
    return spark.createDataFrame(rows, "doc_id long, text string, n_chars long, quality int").repartition(3).cache()


def test_factorisation_machine(spark, docs, no_docs):
    rows = labelled(spark)
    model = quality_model.learn(rows.drop("quality"), rows.where("doc_id < 300").select("doc_id", "quality"))
    scored = rows.where("doc_id >= 300").select("quality", quality_model.score(F.col("text"), F.col("n_chars"), model).alias("score"))
    assert scored.where((F.col("score") >= 0.3) == (F.col("quality") == 1)).count() >= 95
    odd = docs.select(quality_model.score(F.col("text"), F.col("n_chars"), model).alias("score"))
    assert odd.where("score BETWEEN 0 AND 1").count() == docs.count()
    nobody = quality_model.learn(no_docs, rows.limit(0))
    assert no_docs.select(quality_model.score(F.col("text"), F.col("n_chars"), nobody)).count() == 0


def test_pairs_are_summed_as_squares():
    random_ = np.random.default_rng(2)
    model = quality_model.Model(0.3, random_.normal(size=(9, 1 + quality_model.RANK)), np.zeros(1), np.ones(1))
    features, values = np.array([1, 4, 7, 2]), random_.random(4)
    table = model.table[features]
    pairs = sum(values[a] * values[b] * table[a, 1:] @ table[b, 1:] for a in range(4) for b in range(a))
    want = 1 / (1 + np.exp(-(0.3 + values @ table[:, 0] + pairs)))
    assert model.score(features, values, np.zeros(4, int), 1)[0] == pytest.approx([want])


def counted(text: str | None) -> dict:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[k : k + 8]) for k in range(len(words) - 7)]
    often = Counter(windows)
    repeated = {k + j for k, w in enumerate(windows) if often[w] > 1 for j in range(8)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text)),
        "n_marks": len(re.findall("[!?]", text)),
        "n_capitals": len(re.findall("[A-Z]", text)),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_different_words": len(set(words)),
        "n_repeat_words": len(repeated),
    }


def test_statistics_match_plain_counting(spark, no_docs):
    r = random.Random(5)
    texts = ODD + [" ".join(r.choice("ab") for _ in range(n)) for n in (7, 8, 9, 16, 17, 40, 300)]
    texts += ["a b\n\n a b\na b\n", "A# b! é🙂 <x>\n" * 3, " ".join(map(str, range(12))) + " x " + " ".join(map(str, range(12))), "\x0b a"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in quality_rules.statistics(docs).collect():
        found = row.asDict()
        assert {k: found[k] for k in found if k != "doc_id"} == counted(texts[found["doc_id"]]), texts[found["doc_id"]][:50]
    assert quality_rules.statistics(no_docs).count() == 0


def test_learned_rules_find_poor_texts(spark):
    rows = labelled(spark)
    stats = quality_rules.statistics(rows)
    rules = quality_rules.learn(stats, rows.where("doc_id < 300").select("doc_id", "quality"))
    held_out = stats.where("doc_id >= 300").join(rows.select("doc_id", "quality"), "doc_id").withColumn("kept", quality_rules.decide(rules))
    assert held_out.where("kept = (quality = 1)").count() >= 95
    assert held_out.where("quality = 1 AND NOT kept").count() <= 1
    assert quality_rules.learn(stats, rows.limit(0)) == []
