from __future__ import annotations

import base64
import json
import random
import time

import pytest
from pyspark.sql import functions as F

from stockroom.llm import secret_scan, url_filter


def test_rules_and_vocabulary(spark):
    cases = {
        "http://a.Example.COM/en/x?q#f": ("a.example.com", "/en/x", "example.com/en/", "block"),
        "https://www.example.com/en/": ("www.example.com", "/en/", "www.example.com/en/", "allow"),
        "https://notexample.com/en/1": ("notexample.com", "/en/1", "com/", "allow"),
        "http://b.net/es/1": ("b.net", "/es/1", "net/es/", "block"),
        "http://b.net/essex": ("b.net", "/essex", None, "allow"),
        "http://b.org/free-casino": ("b.org", "/free-casino", None, "block"),
        "http://b.org/casino?casino": ("b.org", "/casino", None, "allow"),
        "http://b.org/?XXX": ("b.org", "/", None, "block"),
        "http://a.com": ("a.com", "", None, "allow"),
        "a?b://c/d://e": ("c", "/d:", None, "allow"),
        "no address": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    cases["a?b://c/d://e"] = ("c", "/d://e", None, "allow")
    pages = spark.createDataFrame([(k, u, "x") for k, u in enumerate(cases)], "page_id long, url string, HOST string")
    found = {r["page_id"]: tuple(r)[1:] for r in url_filter.judge(pages).collect()}
    assert found == dict(enumerate(cases.values()))
    assert url_filter.judge(pages.limit(0)).count() == 0


def test_one_topic_in_the_host_is_enough(spark):
    blocked = ["http://adult-x.b.net/1", "https://m.casino-win.b.org/en/", "http://free-bets.b.net", "http://cheap-pills.b.org/", "http://spam-farm.b.org/", "http://poker.b.net?x"]
    blocked += ["http://b.org/cheap/pharmacy", "http://b.net/bets?bonus"]
    allowed = ["http://free.b.net/", "http://b.net/adult", "http://b.org/x://casino", "http://alphabets.b.net/", "http://essex.b.org/win", "casino"]
    rows = [(u, "block") for u in blocked] + [(u, "allow") for u in allowed]
    found = url_filter.judge(spark.createDataFrame(rows, "url string, wanted string"), key="url").collect()
    assert {r["url"]: r["verdict"] for r in found} == dict(rows)


def test_everyday_words_reject_nothing_alone(spark):
    allowed = ["cheap-flights/free-cancellation", "prize/prizes-2024", "win-free-prizes", "girls/hot-chocolate", "odds/bonus", "poker", "lottery/lotteries", "pharmacy"]
    blocked = ["free-pharmacy", "dating/hot", "poker/bonus", "milfs"]
    rows = [(f"http://shop.b.org/{p}", v) for paths, v in ((allowed, "allow"), (blocked, "block")) for p in paths]
    pages = spark.createDataFrame(rows, "url string, wanted string")
    assert {r["url"]: r["verdict"] for r in url_filter.judge(pages, key="url").collect()} == dict(rows)
    own = url_filter.judge(pages, key="url", vocabulary="strict chocolate\n\nsoft flight cancellation").where("verdict = 'block'").collect()
    assert {r["url"][18:] for r in own} == {"cheap-flights/free-cancellation", "girls/hot-chocolate"}


def der(tag: int, *parts: bytes) -> bytes:
    body = b"".join(parts)
    size = bytes([len(body)]) if len(body) < 128 else b"\x82" + len(body).to_bytes(2, "big")
    return bytes([tag]) + size + body


# Keys and tokens made up for these tests: right in structure, of no use.
NUMBERS = [der(2, bytes([1 + k]) * 40) for k in range(8)]
KEY = der(0x30, der(2, b"\0"), *NUMBERS)
FIELDS = [len(f).to_bytes(4, "big") + f for f in (b"none", b"none", b"", b"public" * 5, b"private" * 9)]
SSH = b"openssh-key-v1\0" + b"".join(FIELDS[:3]) + b"\0\0\0\1" + b"".join(FIELDS[3:])


def encoded(value: dict) -> str:
    return base64.urlsafe_b64encode(json.dumps(value).encode()).decode().rstrip("=")


def kinds(text: str) -> list[str]:
    return [s[0] for s in secret_scan.scan_text(text)]


def test_structure_confirms_keys_and_tokens():
    as_text = base64.b64encode(KEY).decode()
    assert kinds(f"see {as_text} there") == ["key"]
    assert "key" in kinds(KEY.hex())
    assert kinds(base64.b64encode(SSH).decode()) == ["key"]
    assert kinds(base64.b64encode(KEY[:-1]).decode()) == []
    assert kinds(base64.b64encode(b"nothing but a long sentence in plain words, encoded").decode()) == []
    block = f"-----BEGIN PRIVATE KEY-----\n{as_text[:64]}\n{as_text[64:]}\n-----END PRIVATE KEY-----"
    assert secret_scan.scan_text(f"a {block} b") == [("pem", 2, 2 + len(block))]
    assert kinds(block.replace(as_text[:8], "AAAAAAAA")) == []
    token = f"{encoded({'alg': 'HS256'})}.{encoded({'sub': 1})}.c2lnbmF0dXJl"
    assert kinds(token) == ["signed"]
    assert kinds(f"{encoded({'typ': 'x', 'kind': 'none'})}.{encoded({'sub': 1})}.c2ln") == []


def test_key_files_inside_other_files():
    as_text = base64.b64encode(KEY).decode()
    block = f"-----BEGIN PRIVATE KEY-----\n{as_text[:64]}\n{as_text[64:]}\n-----END PRIVATE KEY-----\n"
    for line_end in ("\\n", "\\r\\n", "\\\\n"):
        quoted = block.replace("\n", line_end)
        assert secret_scan.scan_text(f'{{"k": "{quoted}"}}') == [("pem", 7, 7 + len(quoted) - len(line_end))]
    assert kinds(json.dumps(block).replace("/", "\\/")) == ["pem"]
    for file in (block, json.dumps({"private_key": block})):
        stored = base64.b64encode(file.encode()).decode()
        assert secret_scan.scan_text(f"tls.key: {stored}\n") == [("key", 9, 9 + len(stored))]
    # The same with a broken key, and with a public one.
    assert kinds(base64.b64encode(block.replace(as_text[:8], "AAAAAAAA").encode()).decode()) == []
    assert kinds(base64.b64encode(block.replace("PRIVATE", "PUBLIC").encode()).decode()) == []


def test_plain_patterns():
    text = 'é Token = "abc123def" api_key:short AKIA' + "A" * 16 + " secret=token:abcdef PASSWD=1.2.3.4 " + "0a" * 12 + " ſecret=abcdefg"
    found = [(k, text[a:b]) for k, a, b in secret_scan.scan_text(text)]
    # "short" has five characters; so has "token", which the match before it has used up.
    assert found == [("assign", 'Token = "abc123def'), ("access", "AKIA" + "A" * 16), ("assign", "PASSWD=1.2.3.4"), ("hex", "0a" * 12)]


def test_redacted_texts_hold_no_secret(docs, no_docs, spark):
    rows = [(1, "password=abcdefgh1 x"), (2, None), (3, ""), (4, "token: " + "0a" * 20)]
    found = secret_scan.redact(spark.createDataFrame(rows, "doc_id long, text string"))
    assert [tuple(r) for r in found.orderBy("doc_id").collect()] == [(1, "[removed] x"), (2, None), (3, ""), (4, "[removed]")]
    assert found.where(F.size(secret_scan.spans(F.col("text"))) > 0).count() == 0
    assert secret_scan.redact(docs).exceptAll(docs).count() == 0
    assert secret_scan.redact(no_docs).columns == no_docs.columns


# Texts made up to make a scan slow: long runs of digits, unclosed key blocks, back-slashes, dots.
SLOW = {
    "digits": ["1" * n for n in (61, 62, 999, 100_000)],
    "digits and a letter": ["1" * n + c for n in (61, 100_000) for c in "gaF"],
    "unclosed": ["-----BEGIN PRIVATE KEY-----\n" * 36_000, "-----BEGIN PRIVATE KEY-----" + "A" * 1_000_000],
    "unopened": ["-----END PRIVATE KEY-----\n" * 36_000],
    "slashes": ["-----BEGIN PRIVATE KEY-----" + "\\" * 1_000_000 + "-----END PRIVATE KEY-----"],
    "dots": ["a." * 500_000, "aaaaaaaaaaaa." * 80_000, "-" * 1_000_000],
}


@pytest.mark.parametrize("name", SLOW)
def test_every_text_is_scanned_in_time(name):
    for text in SLOW[name]:
        began = time.process_time()
        secret_scan.scan_text(text)
        assert time.process_time() - began < 1.5


def test_a_block_after_an_unclosed_one_is_found():
    block = f"-----BEGIN PRIVATE KEY-----\n{base64.b64encode(KEY).decode()}\n-----END PRIVATE KEY-----"
    lost = "-----BEGIN PRIVATE KEY-----\nlost\n"
    assert secret_scan.scan_text(lost + block) == [("pem", len(lost), len(lost) + len(block))]


LOWER = "abcdefghijklmnopqrstuvwxyz"
DIGITS = "0123456789"


def plain(text: str) -> list[tuple[str, int, int]]:
    """The three plain kinds, character by character."""
    found = []
    runs = {"hex": (DIGITS + "abcdef", "", 24), "access": (DIGITS + LOWER.upper(), "AKIA", 20)}
    for kind, (letters, start, least) in runs.items():
        at = 0
        while at < len(text):
            end = at + len(start)
            if text[at:end] == start:
                while end < len(text) and text[end] in letters:
                    end += 1
                if end - at >= least:
                    found.append((kind, at, end))
                    at = end
                    continue
            at += 1
    at = 0
    while at < len(text):
        ends = [e for n in ("password", "passwd", "secret", "token", "api_key", "apikey") if text[at : at + len(n)].lower() == n for e in [value_end(text, at + len(n))] if e]
        if ends and ends[0][1] - ends[0][0] >= 6:
            found.append(("assign", at, ends[0][1]))
        at = ends[0][1] if ends else at + 1
    return sorted(found, key=lambda s: (s[1], secret_scan.KINDS.index(s[0])))


def value_end(text: str, at: int) -> tuple[int, int] | None:
    """Where the assigned value after a name starts and ends."""
    at += text[at : at + 1] in ("'", '"')
    while text[at : at + 1] == " ":
        at += 1
    if text[at : at + 1] not in (":", "="):
        return None
    at += 1
    while text[at : at + 1] == " ":
        at += 1
    at += text[at : at + 1] in ("'", '"')
    end = at
    while end < len(text) and text[end] in LOWER + LOWER.upper() + DIGITS + "+/_.=-":
        end += 1
    return (at, end) if end > at else None


@pytest.mark.parametrize("seed", range(5))
def test_plain_kinds_match_a_scan_by_character(seed):
    r = random.Random(seed)
    parts = ["password", "Secret", "TOKEN", "api_key", "apiKey", "'", '"', " ", ":", "=", "AKIA", "A" * 16, "AB12" * 3, "0af3" * 6, "0af3", "x", "G", "é", "\n", ".", "abc", "q9"]
    for _ in range(2000):
        text = "".join(r.choice(parts) for _ in range(r.randint(1, 14)))
        assert [s for s in secret_scan.scan_text(text) if s[0] in secret_scan.BASE] == plain(text), text
