"""Encoding: the same ids as the libraries give for whole texts, and exact round trips."""

from __future__ import annotations

import os
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from stockroom.llm import bpe, jobs, packed_ids

# Texts made up to have white space of every kind next to spaces.
SPACES = ["\n \nb", " \nb c", "\n b", " a", "a ", "\xa0 b \xa0c", "a \x1c b"] + ["a  b\n\n c\t d  ", "x!\x1c! a", " \n" * 9 + "a", " " * 30, "é　　　b", "a    b     ", "    \x1c   a", "it's  'll", "", "日本語のテキスト"]


def test_texts_come_back_from_their_ids(docs, no_docs):
    vocabulary = bpe.Vocabulary()
    ids = docs.select("doc_id", "text", bpe.encode(F.col("text"), vocabulary).alias("tokens"))
    for r in ids.withColumn("raw", bpe.decode(F.col("tokens"), vocabulary)).withColumn("packed", bpe.little_endian(F.col("tokens"))).collect():
        assert bytes(r["raw"]).decode() == (r["text"] or "")
        assert np.frombuffer(r["packed"], "<u4").tolist() == r["tokens"]
        assert r["tokens"] == vocabulary.encoding().encode_ordinary(r["text"] or "")
    assert no_docs.select(bpe.encode(F.col("text"), vocabulary)).count() == 0


def test_token_ids_take_one_python_step(docs):
    """A second step would hold a second Python worker for each task."""
    found = jobs.token_ids(docs)
    assert found._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython ") == 1
    vocabulary = bpe.Vocabulary()
    ids = docs.select("doc_id", "source", bpe.encode(F.col("text"), vocabulary).alias("ids"))
    apart = ids.withColumns({"n_tokens": F.size("ids").cast("long"), "decoded_sha256": F.sha2(bpe.decode(F.col("ids"), vocabulary), 256)})
    assert found.dtypes == apart.dtypes
    assert sorted(found.collect(), key=str) == sorted(apart.collect(), key=str)


def test_cut_texts_have_the_ids_of_whole_ones(monkeypatch):
    known = bpe.Vocabulary().encoding()
    monkeypatch.setattr(bpe, "LONG", 7)
    monkeypatch.setattr(bpe, "GAP", re.compile(bpe.GAP.pattern.replace("4096", "3")))
    for text in [s * n for s in SPACES for n in (1, 9)]:
        assert bpe.encode_text(known, text).tolist() == known.encode_ordinary(text), text


@pytest.mark.parametrize("most", [1, 2, 300, 50_000, 2**31, 2**59, 2**60, 2**64 - 1])
def test_packed_ids_come_back(most):
    random = np.random.default_rng(2)
    lengths = np.array([0, 1, 5000, 0, 1024, 1025, 77])
    ids = random.integers(0, most, lengths.sum(), dtype=np.uint64, endpoint=True)
    ids[random.random(len(ids)) < 0.02] = 0
    words, in_block, blocks = packed_ids.pack(ids, lengths)
    assert (packed_ids.unpack(words) == ids).all()
    assert blocks.tolist() == [0, 1, 5, 0, 1, 2, 1]
    ends = np.cumsum([0, *in_block])
    assert ends[-1] == len(words)
    assert np.concatenate([packed_ids.unpack(words[a:b]) for a, b in zip(ends, ends[1:])]).tolist() == ids.tolist()


def test_chunks_have_the_ids_of_whole_texts():
    model = tokenizer()
    known = packed_ids.encoder(model)
    texts = [s * n for s in SPACES for n in (1, 3)] + ["<|endoftext|> x"]
    ids, counts = known.encode(texts)
    parts = np.split(ids, np.cumsum(counts)[:-1])
    assert [p.tolist() for p in parts] == [known.tokenizer.encode(t, add_special_tokens=False).ids for t in texts]


def tokenizer() -> str:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def test_files_hold_all_ids_in_order(spark, docs, no_docs, scratch_dir):
    model = tokenizer()
    packed_ids.write_token_files(docs, f"{scratch_dir}/tokens", model, end_id=2)
    rows = packed_ids.read_token_files(spark, f"{scratch_dir}/tokens").orderBy("start").collect()
    known = packed_ids.encoder(model).tokenizer
    start = 0
    texts = {r["doc_id"]: r["text"] or "" for r in docs.select("doc_id", "text").collect()}
    assert [r["doc_id"] for r in rows] == sorted(r["doc_id"] for r in docs.select("doc_id").collect())
    for r in rows:
        ids = known.encode(texts[r["doc_id"]], add_special_tokens=False).ids + [2]
        assert (r["start"], r["n_tokens"], np.frombuffer(r["ids"], "<u4").tolist()) == (start, len(ids), ids)
        start += len(ids)
    whole = {r["start"]: r for r in rows}
    for first, n in ((0, 3), (1000, 30), (1024, 1024), (5000, 10**6)):
        found = packed_ids.read_window(spark, f"{scratch_dir}/tokens", first, n).collect()
        want = [(r["doc_id"], bytes(r["ids"])[4 * first : 4 * (first + n)]) for r in whole.values() if r["n_tokens"] > first]
        assert sorted((r["doc_id"], bytes(r["ids"])) for r in found) == sorted(want)
    packed_ids.write_token_files(no_docs, f"{scratch_dir}/none", model, end_id=2)
    assert packed_ids.read_token_files(spark, f"{scratch_dir}/none").count() == 0
