"""Fuzzy title matching: the score against a textbook definition, the Spark jobs against SQL
and against a brute-force search over every pair, and the review CSV."""

from __future__ import annotations

import csv
import datetime as dt
import glob
import os
from decimal import Decimal

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stockroom.functions.similarity import best_matches, bounds, lcs_lengths, token_set_scores
from stockroom.operators import matching
from stockroom.plans import matching as plans
from stockroom.plans.sql_fragments import CURRENT_LISTINGS, NORM_TITLE, on
from stockroom.tables import read_table, schema_of
from tests.checking import assert_same_bag, duck
from tests.conftest import data_root

NORM_CHARS = "abc xyz019"


def textbook_lcs(a: str, b: str) -> int:
    prev = [0] * (len(b) + 1)
    for ca in a:
        cur = [0]
        for j, cb in enumerate(b):
            cur.append(prev[j] + 1 if ca == cb else max(prev[j + 1], cur[j]))
        prev = cur
    return prev[-1]


def textbook_score(a: str, b: str) -> float:
    """The token-set score written out step by step, with a plain LCS."""
    sa, sb = set(a.split()), set(b.split())
    if not sa or not sb:
        return 0.0
    inter = sa & sb
    if inter and (inter == sa or inter == sb):
        return 100.0
    i = " ".join(sorted(inter))
    x = " ".join([*sorted(inter), *sorted(sa - sb)])
    y = " ".join([*sorted(inter), *sorted(sb - sa)])

    def r(s, t):
        return 0.0 if len(s) + len(t) == 0 else (200.0 * textbook_lcs(s, t)) / (len(s) + len(t))

    return max(r(i, x), r(i, y), r(x, y))


def token_set_score(a: str, b: str) -> float:
    one = np.zeros(1, np.int64)
    return float(token_set_scores([sorted(set(a.split()))], [sorted(set(b.split()))], one, one)[0])


TITLES = st.lists(st.lists(st.sampled_from(["a", "b", "ab", "abc", "cab", "x1", "x12", "9"]), max_size=4), min_size=1, max_size=9)


@settings(max_examples=200, deadline=None)
@given(TITLES, TITLES, st.booleans(), st.sampled_from([0.0, 40.0, 80.0]))
def test_pruning_loses_no_best_match(left, right, sharing, floor):
    left, right = ([sorted(set(t)) for t in titles] for titles in (left, right))
    _, bound, _ = bounds(left, right)
    best, score, _ = best_matches(left, right, sharing, np.full(len(left), floor), probes=1)
    for i, a in enumerate(left):
        scores = [textbook_score(" ".join(a), " ".join(b)) for b in right]
        assert all(s <= u + 1e-9 for s, u in zip(scores, bound[i]))
        allowed = [s if bool(set(a) & set(b)) == sharing else -1.0 for s, b in zip(scores, right)]
        if max(allowed) >= floor + 1e-9:
            assert score[i] == pytest.approx(max(allowed))
            assert best[i] == next(j for j, s in enumerate(allowed) if s >= max(allowed) - 1e-9)
        elif max(allowed) < floor - 1e-9:
            assert score[i] == -1.0


def test_few_pairs_are_scored(spark, sf_mid):
    products, listings = (read_table(spark, sf_mid, t) for t in ("supplier_products", "listings"))
    groups = [sorted(set(r.norm_title.split())) for r in matching.distinct_titles(products).orderBy("first_key").collect()]
    titles = [list(r.tokens) for r in matching.normalize_titles(matching.current_listings(listings).select("title")).select("tokens").distinct().collect()]
    _, found, sharing = best_matches(titles, groups, True, np.zeros(len(titles)))
    left = found < 100
    _, _, apart = best_matches([t for t, rest in zip(titles, left) if rest], groups, False, np.maximum(found[left], 0.0))
    assert sharing + apart < 0.15 * len(groups) * len(titles)


def test_worked_scores():
    assert round(token_set_score("abc", "abd"), 4) == 66.6667
    assert token_set_score("", "abc") == 0.0
    assert token_set_score("usb c cable", "cable usb c 2m") == 100.0
    assert token_set_score("a b", "b c") == pytest.approx(200 * 2 / 6)


@settings(max_examples=200, deadline=None)
@given(st.lists(st.tuples(st.text(NORM_CHARS, max_size=150), st.text(NORM_CHARS, max_size=90)), min_size=1, max_size=30))
def test_lcs_equals_textbook(pairs):
    got = lcs_lengths([p[0] for p in pairs], [p[1] for p in pairs])
    assert list(got) == [textbook_lcs(a, b) for a, b in pairs]


@settings(max_examples=200, deadline=None)
@given(st.text(NORM_CHARS, max_size=80), st.text(NORM_CHARS, max_size=80))
def test_score_is_textbook_and_symmetric(a, b):
    a, b = " ".join(a.split()), " ".join(b.split())
    assert token_set_score(a, b) == pytest.approx(textbook_score(a, b))
    assert token_set_score(a, b) == token_set_score(b, a)


@pytest.mark.parametrize("data", ["sf0.001", "odd", "sf0.01"])
def test_titles_match_sql(spark, data):
    folder = os.path.join(data_root(), data)
    con = duck(folder)
    assert_same_bag(plans.normalize_titles(spark, folder), con, plans.NORMALIZE_TITLES_SQL)
    assert_same_bag(plans.distinct_titles(spark, folder), con, plans.DISTINCT_TITLES_SQL)


def test_normalisation_laws(spark, sf_small):
    df = plans.normalize_titles(spark, sf_small)
    again = matching.normalize_titles(df.select("norm_title"))
    assert again.filter("title <> norm_title").count() == 0
    upper = matching.normalize_titles(df.selectExpr("upper(title) AS title")).selectExpr("norm_title AS u")
    assert upper.join(df.select("norm_title"), upper.u == df.norm_title, "left_anti").count() == 0


def _brute_force(folder: str):
    """Every listing title scored against every product group in plain Python."""
    con = duck(folder)
    groups = con.sql(plans.DISTINCT_TITLES_SQL).fetchall()
    listings = con.sql(f"SELECT store_name, sku_id, {on(NORM_TITLE, 'title')} FROM ({CURRENT_LISTINGS})").fetchall()
    want = {}
    for store, sku, norm in listings:
        best = None
        for g_norm, rep, first, _ in groups:
            s = textbook_score(norm, g_norm)
            if best is None or s > best[0] + 1e-9 or (abs(s - best[0]) <= 1e-9 and first < best[1]):
                best = (s, first, rep, g_norm)
        want[(store, sku)] = (norm, best)
    return want, groups


@pytest.mark.parametrize("data", ["sf0.001", "odd", "sf0.01"])
def test_best_match_equals_brute_force(spark, data):
    folder = os.path.join(data_root(), data)
    want, _ = _brute_force(folder)
    got = {(r.store_name, r.sku_id): r for r in plans.best_title_match(spark, folder, block_size=16).collect()}
    assert set(got) == set(want)
    for key, (norm, best) in want.items():
        row = got[key]
        assert row.listing_norm_title == norm
        if best is None:
            assert row.source_product_key is None and row.confidence_score == 0.0
        else:
            assert row.confidence_score == pytest.approx(best[0])
            assert (row.source_product_key, row.supplier_norm_title) == (best[2], best[3])


@pytest.mark.parametrize("data", ["sf0.001", "odd", "sf0.01"])
def test_blocked_match_within_its_bound(spark, data):
    folder = os.path.join(data_root(), data)
    want, groups = _brute_force(folder)
    by_norm = {g[0]: g for g in groups}
    got = {(r.store_name, r.sku_id): r for r in plans.best_title_match_blocked(spark, folder, block_size=8).collect()}
    assert set(got) == set(want)
    for key, (norm, best) in want.items():
        row = got[key]
        if row.source_product_key is None:
            assert row.confidence_score == 0.0
            sharing = [g for g in groups if set(g[0].split()) & set(norm.split())]
            assert not sharing
            continue
        assert by_norm[row.supplier_norm_title][1] == row.source_product_key
        assert row.confidence_score == pytest.approx(textbook_score(norm, row.supplier_norm_title))
        assert row.confidence_score <= best[0] + 1e-9
        reaching = [g for g in groups if abs(textbook_score(norm, g[0]) - best[0]) <= 1e-9]
        if best[0] == 100.0 or any(set(g[0].split()) & set(norm.split()) for g in reaching):
            assert row.confidence_score == pytest.approx(best[0])


def _tables(spark, products, listings):
    p = spark.createDataFrame(products, schema_of("supplier_products"))
    l_ = spark.createDataFrame(listings, schema_of("listings"))
    return p, l_


def _product(key, title, at, stock="InStock"):
    return (
        "r1", at, "VOLTRA", key, "Audio", f"https://shop.example/product/{key}", title, "", "", Decimal("10"),
        "", None, "KES", "", "", "", stock, "", "{}", at,
    )


def _listing(store, sku, title, at):
    return (
        "i1", at, store, "MARKETHUB", f"L{sku}", sku, "", title, "", Decimal("5"), None, None, "ACTIVE", "{}", at,
    )


def test_ties_long_titles_and_empty_titles(spark):
    t1 = dt.datetime(2024, 1, 1)
    t2 = dt.datetime(2024, 2, 1)
    long_title = " ".join(f"word{i}" for i in range(40))
    products = [
        _product("k2", "Alpha Beta", t1),
        _product("k1", "alpha   beta!", t1),  # same group, smaller key
        _product("k3", "Gamma Beta", t1),
        _product("k4", long_title + " extra", t1),
        _product("k5", None, t1),
        _product("k6", "", t1),
        _product("k7", "Old Title", t1),
        _product("k7", "!!!", t2),  # newest row normalises to ''
    ]
    listings = [
        _listing("S", "1", "Voltra Alpha Beta", t1),
        _listing("S", "2", long_title, t1),
        _listing("S", "3", "", t1),
        _listing("S", "4", "zzz", t1),
        _listing("T", "1", "beta", t1),
    ]
    p, l_ = _tables(spark, products, listings)
    rows = {(r.store_name, r.sku_id): r for r in matching.best_title_match(p, l_, block_size=2).collect()}
    assert rows[("S", "1")].source_product_key == "k2" and rows[("S", "1")].confidence_score == 100.0
    assert rows[("S", "2")].source_product_key == "k4" and rows[("S", "2")].confidence_score == 100.0
    # Equal scores of 0: the group with the smallest first key wins ('' groups count too).
    assert rows[("S", "3")].confidence_score == 0.0
    assert rows[("S", "3")].source_product_key == "k2"
    assert rows[("T", "1")].confidence_score == 100.0
    assert rows[("T", "1")].source_product_key == "k2"
    blocked = {(r.store_name, r.sku_id): r for r in matching.best_title_match_blocked(p, l_, block_size=2).collect()}
    assert blocked[("S", "3")].source_product_key is None and blocked[("S", "3")].confidence_score == 0.0
    assert blocked[("S", "4")].source_product_key is None
    assert blocked[("S", "1")].confidence_score == 100.0


def test_review_without_titled_products(spark):
    t1 = dt.datetime(2024, 1, 1)
    p, l_ = _tables(spark, [_product("k5", None, t1)], [_listing("S", "1", "Voltra Buds", t1)])
    (row,) = matching.mapping_review(p, l_).collect()
    assert row.source_product_key is None and row.supplier_title is None and row.confidence_score == 0.0
    assert (row.review_status, row.suggested_match_method, row.notes) == ("TODO", "FUZZY_TITLE", "")


def test_review_fails_on_empty_input(spark):
    t1 = dt.datetime(2024, 1, 1)
    p, l_ = _tables(spark, [], [_listing("S", "1", "Voltra Buds", t1)])
    with pytest.raises(matching.EmptyInput):
        matching.mapping_review(p, l_)
    p, l_ = _tables(spark, [_product("k1", "Buds", t1)], [_listing("S", "", "Voltra Buds", t1)])
    with pytest.raises(matching.EmptyInput):
        matching.mapping_review(p, l_)


def test_review_csv_round_trip(spark, sf_small, scratch_dir):
    review = plans.mapping_review(spark, sf_small)
    out = os.path.join(scratch_dir, "review")
    matching.export_review_csv(review, out)
    lines = []
    for part in sorted(glob.glob(os.path.join(out, "part-*.csv"))):
        with open(part, newline="", encoding="utf-8") as fh:
            lines.extend(list(csv.reader(fh))[1:])
    assert len(lines) == review.count()
    scores = [float(r[1]) for r in lines]
    assert scores == sorted(scores, reverse=True)
    assert all(r[-1] == "" for r in lines)
    assert review.columns[:3] == ["review_status", "confidence_score", "suggested_match_method"]


def test_block_size_does_not_change_result(spark, sf_small):
    a = plans.best_title_match(spark, sf_small, block_size=3).collect()
    b = plans.best_title_match(spark, sf_small, block_size=1000).collect()
    assert sorted(map(tuple, a), key=str) == sorted(map(tuple, b), key=str)
    assert np.isfinite([r.confidence_score for r in a]).all()


def test_suggestion_accuracy_by_band(spark):
    suggested = [("s", "1", "a", 100.0), ("s", "2", "b", 99.9), ("s", "3", "c", 90.0), ("s", "4", None, 0.0), ("s", "5", "a", 95.0)]
    suggestions = spark.createDataFrame(suggested, "store_name string, sku_id string, source_product_key string, confidence_score double")
    reviewed = [("s", "1", "a"), ("s", "1", "b"), ("s", "2", "a"), ("s", "3", "c"), ("s", "4", "a"), ("s", "5", "gone"), ("s", "6", None)]
    identity = spark.createDataFrame(reviewed, "store_name string, sku_id string, source_product_key string")
    products = spark.createDataFrame([("a",), ("a",), ("b",), ("c",)], "source_product_key string")
    found = matching.suggestion_accuracy(suggestions, identity, products)
    assert sorted(map(tuple, found.collect())) == [(0, 1, 0, 0.0, 0.5), (90, 2, 1, 0.5, 2 / 3), (100, 1, 1, 1.0, 1.0)]
