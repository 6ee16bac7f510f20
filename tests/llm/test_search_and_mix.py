from __future__ import annotations

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from stockroom.llm import mixing, top_k


def test_search_matches_all_products(spark, monkeypatch):
    for name, value in (("SHARD", 7), ("QUERIES", 3), ("HELD", 30), ("FAN_IN", 2)):
        monkeypatch.setattr(top_k, name, value)
    r = random.Random(3)
    rows = [(k, [float(r.randint(-3, 3)) for _ in range(4)]) for k in range(80)]
    rows += [(5, rows[5][1]), (90, [1.0]), (91, []), (92, None), (93, [1.0, None]), (94, [float("nan")]), (95, [float("inf"), 0.0])]
    vectors = spark.createDataFrame(rows, "id long, vector array<double>").repartition(5)
    good = [x for x in rows if x[0] < 92]
    want = []
    for q, v in (x for x in good if x[0] % 10 == 0):
        scores = sorted((-sum(a * b for a, b in zip(v, w)), k) for k, w in good if k != q)[:5]
        want += [(q, n, k, -int(s)) for n, (s, k) in enumerate(scores, 1)]
    assert sorted(map(tuple, top_k.search(vectors.where("id % 10 = 0"), vectors).collect())) == sorted(want)
    assert top_k.search(vectors.limit(0), vectors).count() == 0
    few = vectors.where("id IN (1, 2, 3)")
    assert top_k.search(few.where("id = 1"), few).count() == 2


def test_queries_of_one_id_each_get_their_list(spark, monkeypatch):
    monkeypatch.setattr(top_k, "QUERIES", 50)
    rows = spark.range(300).select(F.when(F.col("id") < 200, -1).otherwise(F.col("id")).alias("id"), F.array(F.col("id") + 1.0).alias("vector"))
    found = top_k.search(rows, rows, k=1).collect()
    assert len(found) == 300 and {r["vec_id"] for r in found if r["query_id"] != 299} == {299}


def wanted(sizes: dict, weights=(5, 2, 1), share=1.5, most=2.0) -> dict:
    """Share out by weight, cap, and share out the excess again until none is above its cap."""
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[k % len(weights)] for k, s in enumerate(order)}
    capped: set = set()
    while True:
        left = share * sum(sizes.values()) - sum(most * sizes[s] for s in capped)
        total = sum(w for s, w in weight.items() if s not in capped)
        found = {s: most * sizes[s] if s in capped else left * w / total for s, w in weight.items()}
        if not (above := {s for s in found if s not in capped and found[s] > most * sizes[s]}):
            return found
        capped |= above


@pytest.mark.parametrize("seed", range(4))
def test_targets_are_shared_out_by_weight(spark, seed):
    r = random.Random(seed)
    sizes = {s: r.choice([0, 3, 50, 1000, r.randint(1, 5000)]) for s in ["", "a", "b", "é", "z", "🙂", None][: 3 + seed]}
    found = mixing.targets(spark.createDataFrame(list(sizes.items()), "source string, source_size long"), (5, 2, 1), 1.5, 2.0)
    assert {x["source"]: x["target"] for x in found.collect()} == pytest.approx(wanted(sizes))


def test_sources_come_near_their_targets(docs, no_docs):
    rows = mixing.copies(docs).collect()
    assert len(rows) == docs.count()
    assert sorted(rows) == sorted(mixing.copies(docs.repartition(7)).collect())
    by_target = defaultdict(list)
    for r in rows:
        assert 0 <= r["copies"] <= 2
        by_target[r["target"], r["source_size"]].append(r)
    for (target, size), group in by_target.items():
        assert sum(r["size"] for r in group) == size
        assert abs(sum(r["copies"] * r["size"] for r in group) - target) <= max(r["size"] for r in group)
    taken = mixing.mix(docs)
    assert taken.columns == docs.columns
    assert taken.count() == sum(r["copies"] for r in rows)
    counts = {r["doc_id"]: r["count"] for r in taken.groupBy("doc_id").count().collect()}
    want = defaultdict(int)
    for r in rows:
        want[r["doc_id"]] += r["copies"]
    assert counts == {k: n for k, n in want.items() if n}
    assert mixing.mix(no_docs).count() == 0


@pytest.mark.parametrize("key", ["NULL", "1", "id % 3"])
def test_null_and_repeated_keys_keep_their_sources_targets(spark, key):
    rows = spark.range(1200).selectExpr(f"CAST({key} AS long) AS doc_id", "concat('w ', id % 100) AS text", "concat('s', id % 3) AS source", "id AS size")
    taken = mixing.mix(rows)
    assert taken.columns == rows.columns
    counts = {r["source"]: r["count"] for r in taken.groupBy("source").count().collect()}
    want = wanted({f"s{k}": 800 for k in range(3)})
    assert all(abs(2 * counts[s] - want[s]) <= 4 for s in want)
    assert taken.groupBy("size").count().where("count > 2").count() == 0


def test_equal_rows_share_out_their_copies(spark):
    same = spark.range(4000).selectExpr("CAST(NULL AS long) AS doc_id", "'a b c' AS text", "'s' AS source")
    found = mixing.taken(mixing.sized(same, "doc_id", "text", "source", F.lit(1)), (5, 2, 1), 1.5, 2.0, 7)
    assert found.agg(F.sum("copies")).first()[0] == 6000


def test_sizes(spark):
    texts = [(None, 0), ("", 0), (" \t\n", 0), ("a b\x0bc\xa0d", 3), ("🙂", 1)]
    found = spark.createDataFrame(texts, "text string, n long").select("n", mixing.n_words(F.col("text")).alias("size")).collect()
    assert all(r["n"] == r["size"] for r in found)
