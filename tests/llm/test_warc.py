"""Archives: round trips, archives that other tools write, and what isn't unpacked."""

from __future__ import annotations

import base64
import glob
import gzip
import hashlib

import pytest

from stockroom.llm import warc

PAGES = [(3, "http://a/é b\n", "<p>ü</p>"), (1, None, "<p>ü</p>"), (2, "http://a/2", None), (4, "http://a/4", ""), (5, "http://a/5", "x" * 300_000), (None, "http://a/6", "<p>ü</p>")]


def pages(spark):
    return spark.createDataFrame([(*p, "d") for p in PAGES], "page_id int, url string, html string, DATE string")


def test_pages_come_back(spark, scratch_dir):
    path = f"{scratch_dir}/archives"
    warc.write(warc.with_revisits(pages(spark)), path)
    warc.write(warc.with_revisits(pages(spark).limit(0)), path)
    found = {r["record_id"]: r for r in warc.read(spark, path, verify=True).where("record_type <> 'warcinfo'").collect()}
    assert set(found) == {f"urn:page:{k or ''}" for k, _, _ in PAGES}
    for key, _, html in PAGES:
        payload, row = (html or "").encode(), found[f"urn:page:{key or ''}"]
        assert row["payload_digest"] == "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert row["payload_bytes"] == len(payload)
        first = {b"": 2, "<p>ü</p>".encode(): 1}.get(payload, key)
        assert (row["record_type"], row["refers_to"]) == (("response", None) if key == first else ("revisit", f"urn:page:{first}"))
        assert row["payload"] == (payload if key == first else None)
    assert found["urn:page:3"]["uri"] == "http://a/%C3%A9%20b%0A"
    long_ones = warc.with_revisits(pages(spark), least=1).where("record_type = 'revisit'")
    assert {r["record_id"] for r in long_ones.collect()} == {"urn:page:3", "urn:page:"}
    # Any gzip reader can unpack the archives.
    assert sum(gzip.open(f).read().count(b"WARC/1.1\r\n") for f in glob.glob(f"{path}/*.warc.gz")) > len(PAGES)


def test_unwanted_payloads_are_stepped_over(spark, scratch_dir):
    path = f"{scratch_dir}/archives"
    warc.write(warc.with_revisits(pages(spark)).coalesce(1).orderBy("payload_bytes"), path)
    [file] = glob.glob(f"{path}/*.warc.gz")
    with open(file, "rb") as f:
        whole = f.read()
    # The longest record is damaged in the middle.
    start = b"\x1f\x8b\x08\x04"
    records = whole.split(start)
    longest = max(range(len(records)), key=lambda k: len(records[k]))
    half = len(records[longest]) // 2
    records[longest] = records[longest][:half] + b"\xff" * 9 + records[longest][half + 9 :]
    with open(file, "wb") as f:
        f.write(start.join(records))
    found = warc.read(spark, path)
    assert found.where("record_type = 'revisit'").count() == 3
    assert found.where("uri LIKE 'http://a/4%' AND record_type IN ('revisit', 'response')").count() == 1
    assert warc.read(spark, path, payload=False).where("record_type = 'response'").count() == 3
    with pytest.raises(Exception, match="digest|ends within|decompress"):
        warc.read(spark, path, verify=True).where("record_type = 'response'").collect()


def test_archives_of_other_tools(spark, scratch_dir):
    # Two records made up for this test: HTTP with a folded header, and a plain resource whose content looks like a record.
    http = b"HTTP/1.1 200 OK\r\nX-Long: a\r\n b\r\n\r\nWARC/1.0\r\n\r\nbody"
    plain = b"\r\n\r\nWARC/1.0\r\nWARC-Type: response\r\n\r\n"
    records = [
        b"WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:1>\r\ncontent-type: application/http;\r\n msgtype=response\r\nContent-Length: %d\r\n\r\n%b\r\n\r\n" % (len(http), http),
        b"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:2>\r\nContent-Type: text/plain\r\nContent-Length: %d\r\n\r\n%b\r\n\r\n" % (len(plain), plain),
    ]
    for name, data in (("a.warc", b"".join(records)), ("b.warc.gz", b"".join(map(gzip.compress, records)))):
        with open(f"{scratch_dir}/{name}", "wb") as file:
            file.write(data)
        found = warc.read(spark, f"{scratch_dir}/{name}")
        assert [(r["record_id"], bytes(r["payload"])) for r in found.orderBy("record_id").collect()] == [("urn:1", b"WARC/1.0\r\n\r\nbody"), ("urn:2", plain)]
        assert found.where("record_type = 'resource'").count() == 1
    assert warc.read(spark, f"file://{scratch_dir}").count() == 4
