"""Find secrets in texts: plain patterns, and encoded keys and tokens whose structure confirms them.

A run of base64 or hex characters alone proves nothing. It is decoded, and reported only if it
holds what it should: a key's nested ASN.1 lengths add up, an OpenSSH key's fields fill it exactly,
or a signed token's header names its algorithm.
"""

from __future__ import annotations

import base64
import binascii
import json
import re
from bisect import bisect
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
#: Kinds found by pattern alone, in the order in which equal starts are listed.
BASE = ("assign", "access", "hex")
#: Kinds that their structure confirms.
CONFIRMED = ("pem", "key", "signed")
KINDS = BASE + CONFIRMED

PEM_LINE = re.compile(r"-----(BEGIN|END) ([A-Z0-9 ]*)PRIVATE KEY-----")
WRITTEN_LINE_END = re.compile(r"(?<!\\)\\++[nr]")
ENCODED = re.compile(r"[A-Za-z0-9+/_-]{40,}={0,2}")
# Runs of digits fit both alternatives: without the possessive repeat, a failed match would try every mixture of them.
HEX_KEY = re.compile(r"(?<![0-9A-Fa-f])(?:[0-9A-F]{2}|[0-9a-f]{2}){30,}+(?![0-9A-Fa-f])")
SIGNED = re.compile(r"(?<![A-Za-z0-9_-])([A-Za-z0-9_-]{10,})\.([A-Za-z0-9_-]+)\.([A-Za-z0-9_-]*)(?![A-Za-z0-9_-])")

Span = tuple[str, int, int]


def base_spans(text: str) -> Iterator[Span]:
    """Leftmost matches that don't overlap within a kind: assignments of 6 or more characters, access ids of 20, hex of 24."""
    yield from (("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6)
    yield from (("access", *m.span()) for m in ACCESS.finditer(text))
    yield from (("hex", *m.span()) for m in HEX.finditer(text))


def from_base64(text: str) -> bytes:
    """Decoded standard or URL-safe base64, padded or not; nothing if it isn't any."""
    plain = "".join(text.split()).rstrip("=").replace("-", "+").replace("_", "/")
    try:
        return base64.b64decode(plain + "=" * (-len(plain) % 4), validate=True)
    except binascii.Error:
        return b""


def elements(data: bytes) -> list[tuple[int, bytes]] | None:
    """The ASN.1 elements (tag, content) that fill ``data`` exactly; None if their lengths don't add up."""
    found, at = [], 0
    while at < len(data):
        if at + 2 > len(data):
            return None
        tag, size, at = data[at], data[at + 1], at + 2
        if size > 127:
            n, size = size - 128, int.from_bytes(data[at : at + size - 128], "big")
            at += n
            if not 1 <= n <= 4:
                return None
        if at + size > len(data):
            return None
        found.append((tag, data[at : at + size]))
        at += size
    return found


def is_der_key(data: bytes) -> bool:
    """A private key in ASN.1: one sequence of a small version number and then PKCS#1, PKCS#8 or SEC1 fields."""
    outer = elements(data) if data[:1] == b"\x30" else None
    if not outer or len(outer) != 1:
        return False
    inner = elements(outer[0][1]) or []
    tags = [tag for tag, _ in inner]
    if len(inner) < 2 or tags[0] != 2 or len(inner[0][1]) != 1:
        return False
    pkcs1 = len(tags) >= 6 and set(tags) <= {2, 0x30} and tags[1:6] == [2] * 5
    pkcs8 = tags[1:3] == [0x30, 4] and (elements(inner[1][1]) or [(0, b"")])[0][0] == 6
    sec1 = tags[1] == 4 and len(inner[1][1]) >= 20 and set(tags[2:]) <= {0xA0, 0xA1}
    return pkcs1 or pkcs8 or sec1


def is_openssh_key(data: bytes) -> bool:
    """An OpenSSH private key: its mark, then fields of stated length that fill the rest exactly."""
    mark, at = b"openssh-key-v1\0", 15
    if not data.startswith(mark):
        return False
    for field in range(5):
        if field == 3:  # the number of keys comes between the options and the public key
            at += 4
        at += 4 + int.from_bytes(data[at : at + 4], "big")
    return at == len(data)


def is_key(data: bytes) -> bool:
    """A private key in binary form, or a text that holds one as a key block."""
    return is_der_key(data) or is_openssh_key(data) or b"-----BEGIN " in data and any(key_blocks(data.decode("latin-1")))


def key_blocks(text: str) -> Iterator[tuple[int, int]]:
    """Where blocks between BEGIN and END lines hold a private key. Inside quotes, their lines may end in a written-out ``\\n``.

    An END line closes the BEGIN line just before it, so each part of the text is decoded once at most.
    """
    opened = None
    for line in PEM_LINE.finditer(text):
        if line[1] == "BEGIN":
            opened = line
            continue
        if opened and opened[2] == line[2]:
            lines = WRITTEN_LINE_END.sub("\n", text[opened.end() : line.start()]).replace("\\/", "/")
            body = from_base64(re.sub(r"(?m)^[A-Za-z-]+:.*$", "", lines))
            # A body under a password can't be looked into: its header says so.
            if is_key(body) or body and ("ENCRYPTED" in line[2] or "ENCRYPTED" in lines):
                yield opened.start(), line.end()
        opened = None


def is_signed_token(header: str, payload: str) -> bool:
    """Header and payload are JSON objects, and the header names an algorithm."""
    try:
        head, body = json.loads(from_base64(header)), json.loads(from_base64(payload))
    except (ValueError, RecursionError):
        return False
    return isinstance(head, dict) and isinstance(head.get("alg"), str) and isinstance(body, dict)


def confirmed_spans(text: str) -> Iterator[Span]:
    """Key blocks, bare encoded keys outside of them, and signed tokens; each is decoded and checked."""
    blocks = list(key_blocks(text)) if "-----BEGIN " in text else []
    starts = [a for a, _ in blocks]
    yield from (("pem", *span) for span in blocks)

    def in_block(at: int) -> bool:
        before = bisect(starts, at)
        return before > 0 and at < blocks[before - 1][1]

    for pattern, decode in ((ENCODED, from_base64), (HEX_KEY, bytes.fromhex)):
        for m in pattern.finditer(text):
            if not in_block(m.start()) and is_key(decode(m[0])):
                yield "key", *m.span()
    yield from (("signed", *m.span()) for m in SIGNED.finditer(text) if is_signed_token(m[1], m[2]))


def scan_text(text: str | None) -> list[Span]:
    """All spans of a text by start, then kind as in ``KINDS``, then end; in characters, end exclusive. None: no spans."""
    found = [*base_spans(text), *confirmed_spans(text)] if text else []
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def spans(text: Column) -> Column:
    """Every secret in each whole text: ``array<struct<kind, start, end>>``, in order; empty for null texts."""

    @F.arrow_udf("array<struct<kind: string, start: int, end: int>>")
    def found(texts: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        return pa.array([[dict(zip(("kind", "start", "end"), s)) for s in scan_text(t)] for t in texts.to_pylist()], kind)

    return found(text)


def listed(found: Column) -> Column:
    """Spans as one string: ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redact(docs: DataFrame, text: str = "text", mark: str = "[removed]") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mark``; spans that overlap become one mark. Other rows stay as they are."""

    @F.arrow_udf("string")
    def cleaned(texts: pa.Array) -> pa.Array:
        return pa.array([t and without(t, scan_text(t), mark) for t in texts.to_pylist()], pa.string())

    return docs.withColumn(text, cleaned(F.col(text)))


def without(text: str, found: list[Span], mark: str) -> str:
    parts, at = [], 0
    for _, start, end in found:
        if start >= at:
            parts += [text[at:start], mark]
        at = max(at, end)
    return "".join([*parts, text[at:]])
