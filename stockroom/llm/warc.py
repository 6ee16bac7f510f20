"""WARC archives of web pages as a Spark data source that reads headers first.

``spark.read.format("warc").load(path)`` plans archives into partitions of even size and takes conditions on record headers down
to the archives. A record's headers are parsed before anything else; where they rule it out, its payload is neither
unpacked nor copied. ``df.write.format("warc").save(path)`` writes archives that other tools read too: each record is a gzip member of its
own, whose extra field ``sl`` says how long it is, so that a reader can step over it.

Payloads that repeat are stored once. ``with_revisits`` marks which records hold them and which refer to those.
"""

from __future__ import annotations

import base64
import hashlib
import io
import re
import struct
import uuid
import zlib
from collections.abc import Callable, Iterator, Sequence
from datetime import UTC, datetime
from urllib.parse import quote_from_bytes

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo, Filter, In, InputPartition, IsNotNull, StringStartsWith, WriterCommitMessage

from stockroom.llm.files import located
from stockroom.session import materialize

#: Columns that come from a record's own headers, and the headers' names.
HEADERS = {
    "record_id": "WARC-Record-ID",
    "record_type": "WARC-Type",
    "date": "WARC-Date",
    "uri": "WARC-Target-URI",
    "payload_digest": "WARC-Payload-Digest",
    "refers_to": "WARC-Refers-To",
}
SCHEMA = ", ".join(f"{c} string" for c in HEADERS) + ", payload_bytes long, payload binary"
FIELDS = pa.schema([*((c, pa.string()) for c in HEADERS), ("payload_bytes", pa.int64()), ("payload", pa.binary())])
SAME_PAYLOAD = "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"
#: Bytes of archives in a partition, of one archive as written, and of payloads in a batch.
PARTITION, ARCHIVE, BATCH = 128 << 20, 1 << 30, 4 << 20
STEP = 1 << 16


class Member(io.RawIOBase):
    """The bytes of one gzip member, unpacked only as far as they are read."""

    def __init__(self, file: io.BufferedReader):
        self.file, self.start, self.length = file, file.tell(), stated_length(file)
        file.seek(self.start)
        self.unpack = zlib.decompressobj(31)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        data = b""
        while not data and not self.unpack.eof:
            packed = self.unpack.unconsumed_tail or self.file.read(STEP)
            if not packed:
                raise EOFError("The archive ends within a record")
            data = self.unpack.decompress(packed, len(buffer))
        buffer[: len(data)] = data
        return len(data)

    def leave(self) -> None:
        """Go on to the next member: in one step if this one states its length, else by unpacking the rest."""
        if self.length:
            self.file.seek(self.start + self.length)
            return
        while self.readinto(memoryview(bytearray(STEP))):
            pass
        self.file.seek(self.file.tell() - len(self.unpack.unused_data))


def stated_length(file: io.BufferedReader) -> int | None:
    """The packed length that a gzip member's extra field ``sl`` gives."""
    head = file.read(12)
    if len(head) < 12 or not head[3] & 4:
        return None
    extra = file.read(int.from_bytes(head[10:], "little"))
    while len(extra) >= 4:
        size = int.from_bytes(extra[2:4], "little")
        if extra[:2] == b"sl" and size == 8:
            return int.from_bytes(extra[4:8], "little")
        extra = extra[4 + size :]
    return None


def header_lines(body: io.BufferedReader) -> tuple[dict[str, str], int]:
    """Header lines up to the blank one, by lower-case name, and how many bytes they take. The first line is under ''; folded ones are joined."""
    line = body.readline()
    found, name, size = {"": line.decode("utf-8", "replace").strip()}, "", len(line)
    while (line := body.readline()).strip():
        size += len(line)
        text = line.decode("utf-8", "replace")
        if text[0] in " \t" and name:
            found[name] += " " + text.strip()
            continue
        name, _, value = text.partition(":")
        name = name.strip().lower()
        found[name] = value.strip()
    return found, size + len(line)


def records(file: io.BufferedReader, wanted: Callable[[dict[str, str]], bool]) -> Iterator[tuple[dict[str, str], io.BufferedReader, int]]:
    """Headers, content and its length of each wanted record of an archive, packed or not. The content is to be read before the next record."""
    while start := file.read(2):
        file.seek(-len(start), io.SEEK_CUR)
        member = Member(file) if start == b"\x1f\x8b" else None
        body = io.BufferedReader(member) if member else file
        fields, _ = header_lines(body)
        if not fields[""].startswith("WARC/"):
            raise ValueError(f"Not a WARC record: {fields['']!r}")
        length, begin = int(fields["content-length"]), 0 if member else file.tell()
        if wanted(fields):
            yield fields, body, length
        if member:
            member.leave()
        else:
            file.seek(begin + length)
            while file.read(1) in (b"\r", b"\n"):
                begin, length = file.tell(), 0
            file.seek(begin + length)


def value(fields: dict[str, str], column: str) -> str | None:
    found = fields.get(HEADERS[column].lower())
    return found.strip("<>") if found and column in ("record_id", "refers_to") else found


def holds(condition: Filter, found: str | None) -> bool:
    """Whether a header's value meets a condition; a missing one meets none."""
    if found is None:
        return False
    if isinstance(condition, EqualTo):
        return found == condition.value
    if isinstance(condition, In):
        return found in condition.value
    return not isinstance(condition, StringStartsWith) or found.startswith(condition.value)


class WarcReader(DataSourceReader):
    def __init__(self, options: dict[str, str]):
        self.path = options["path"]
        self.with_payload, self.verify = (options.get(o, default).lower() == "true" for o, default in (("payload", "true"), ("verify", "false")))
        self.conditions: list[Filter] = []

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        for condition in filters:
            if isinstance(condition, (EqualTo, In, StringStartsWith, IsNotNull)) and condition.attribute[0] in HEADERS:
                self.conditions.append(condition)
            else:
                yield condition

    def partitions(self) -> Sequence[InputPartition]:
        """Archives in groups of about even size. Names that start with a dot or an underscore are passed over."""
        system, path = located(self.path)
        info = system.get_file_info(path)
        files = [info] if info.is_file else system.get_file_info(fs.FileSelector(path, recursive=True))
        groups: list[list[str]] = []
        free = 0
        for file in sorted((f for f in files if f.is_file and f.base_name[0] not in "._"), key=lambda f: f.path):
            if not groups or file.size > free:
                groups.append([])
                free = PARTITION
            groups[-1].append(file.path)
            free -= file.size
        return [InputPartition(g) for g in groups or [[]]]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        system, _ = located(self.path)
        rows, held = [], 0
        for path in partition.value:
            with system.open_input_file(path) as raw:
                file = io.BufferedReader(raw, STEP)
                for fields, body, length in records(file, self.wanted):
                    rows.append(self.row(fields, body, length))
                    held += len(rows[-1]["payload"] or b"") + 1000
                    if held > BATCH:
                        yield pa.RecordBatch.from_pylist(rows, FIELDS)
                        rows, held = [], 0
                file.detach()
        if rows:
            yield pa.RecordBatch.from_pylist(rows, FIELDS)

    def wanted(self, fields: dict[str, str]) -> bool:
        return all(holds(c, value(fields, c.attribute[0])) for c in self.conditions)

    def row(self, fields: dict[str, str], body: io.BufferedReader, length: int) -> dict:
        row = {c: value(fields, c) for c in HEADERS} | {"payload": None}
        http: dict[str, str] = {}
        if fields.get("content-type", "").startswith("application/http") and length:
            http, size = header_lines(body)
            length -= size
        if row["record_type"] == "revisit":
            stated = http.get("content-length", "")
            return row | {"payload_bytes": int(stated) if stated.isdigit() else None}
        if self.with_payload or self.verify:
            payload = body.read(length)
            digest = row["payload_digest"] or ""
            if self.verify and digest.startswith("sha1:") and digest[5:] != base64.b32encode(hashlib.sha1(payload).digest()).decode():
                raise ValueError(f"The payload of {row['record_id']} doesn't have the digest {digest}")
            row["payload"] = payload if self.with_payload else None
        return row | {"payload_bytes": length}


class Written(WriterCommitMessage):
    def __init__(self, paths: list[str]):
        self.paths = paths


class WarcWriter(DataSourceArrowWriter):
    """Writes archives under names that readers pass over, and renames them once all tasks are done."""

    def __init__(self, options: dict[str, str]):
        self.path = options["path"]
        self.date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        system, folder = located(self.path)
        system.create_dir(folder)
        paths, file, size = [], None, 0
        for batch in iterator:
            for row in batch.to_pylist():
                if file is None or size > ARCHIVE:
                    if file:
                        file.close()
                    paths.append(f"{folder}/_{uuid.uuid4().hex}.warc.gz")
                    file, size = system.open_output_stream(paths[-1], compression=None), 0
                    size += file.write(packed({"WARC-Type": "warcinfo", "WARC-Date": self.date, "WARC-Record-ID": f"<urn:uuid:{uuid.uuid4()}>", "Content-Type": "application/warc-fields"}, b"format: WARC File Format 1.1\r\n"))
                size += file.write(packed(*record(row, self.date)))
        if file:
            file.close()
        return Written(paths)

    def commit(self, messages: list[Written | None]) -> None:
        system, _ = located(self.path)
        for path in (p for m in messages if m for p in m.paths):
            folder, _, name = path.rpartition("/")
            system.move(path, f"{folder}/{name[1:]}")

    def abort(self, messages: list[Written | None]) -> None:
        system, _ = located(self.path)
        for path in (p for m in messages if m for p in m.paths):
            system.delete_file(path)


def record(row: dict, date: str) -> tuple[dict[str, str | None], bytes]:
    """Headers and content of a record: the HTTP headers that the payload came with, and the payload unless another record holds it."""
    payload = row["payload"] or b""
    revisit = row["record_type"] == "revisit"
    size = row["payload_bytes"] if revisit else len(payload)
    fields = {
        HEADERS["record_type"]: row["record_type"],
        HEADERS["record_id"]: f"<{row['record_id']}>",
        HEADERS["date"]: row.get("date") or date,
        # White space and control characters would break up the header.
        HEADERS["uri"]: row["uri"] and quote_from_bytes(row["uri"].encode(), safe=bytes(range(33, 127))),
        HEADERS["payload_digest"]: row["payload_digest"],
        HEADERS["refers_to"]: row["refers_to"] and f"<{row['refers_to']}>",
        "WARC-Profile": SAME_PAYLOAD if revisit else None,
        "Content-Type": "application/http; msgtype=response",
    }
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    return fields, http if revisit else http + payload


def packed(fields: dict[str, str | None], content: bytes) -> bytes:
    """A record as a gzip member that states its own length."""
    lines = ["WARC/1.1", *(f"{k}: {v}" for k, v in fields.items() if v), f"Content-Length: {len(content)}", "\r\n"]
    whole = b"".join(["\r\n".join(lines).encode(), content, b"\r\n\r\n"])
    pack = zlib.compressobj(4, zlib.DEFLATED, -15)
    data = pack.compress(whole) + pack.flush()
    start = struct.pack("<4sIBBH2sHII", b"\x1f\x8b\x08\x04", 0, 0, 255, 12, b"sl", 8, 24 + len(data) + 8, len(whole))
    return start + data + struct.pack("<II", zlib.crc32(whole), len(whole))


class Warc(DataSource):
    """Options for reading: ``payload`` (true) to return payloads, ``verify`` (false) to compare them with their SHA-1 digests."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> WarcReader:
        return WarcReader(dict(self.options))

    def writer(self, schema, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError("Archives are only added to: write with mode 'append'")
        return WarcWriter(dict(self.options))


def read(spark: SparkSession, path: str, **options: bool) -> DataFrame:
    """All records under ``path``. Conditions on columns that come from headers are checked before payloads are read."""
    spark.dataSource.register(Warc)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    return spark.read.format("warc").options(**{k: str(v).lower() for k, v in options.items()}).load(path)


def write(found: DataFrame, path: str) -> None:
    """Add archives of the records under ``path``, in the columns of ``with_revisits``."""
    found.sparkSession.dataSource.register(Warc)
    found.write.format("warc").mode("append").save(path)


def digest(payload: Column) -> Column:
    """SHA-1 in base 32, as archives give it."""
    hexed = F.sha1(payload)
    digits = F.concat(*(F.lpad(F.conv(F.substring(hexed, k, 10), 16, 32), 8, "0") for k in range(1, 41, 10)))
    return F.translate(digits, "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def with_revisits(pages: DataFrame, key: str = "page_id", uri: str = "url", payload: str = "html", least: int = 0) -> DataFrame:
    """A record for each page. Of pages with equal payloads of ``least`` bytes or more, that with the smallest key is the response and the others revisit it.

    A null payload is empty. Rows that share the smallest key are all responses, as are pages without a key where no equal one has any.
    """
    rows = pages.select(F.col(key).alias("key"), F.col(uri).alias("uri"), F.coalesce(F.col(payload).cast("binary"), F.lit(b"")).alias("payload"))
    rows = rows.withColumns({"payload_digest": F.concat(F.lit("sha1:"), digest(F.col("payload"))), "payload_bytes": F.octet_length("payload").cast("long")})
    # Only payloads that repeat; stored, so that the join knows how many there are.
    firsts = rows.where(F.col("payload_bytes") >= least).groupBy("payload_digest").agg(F.min("key").alias("first"), F.count("*").alias("n"))
    firsts = materialize(firsts.where("n > 1").drop("n"))
    revisits = F.col("first").isNotNull() & ~F.col("key").eqNullSafe(F.col("first"))

    def name(column: str) -> Column:
        return F.concat(F.lit("urn:page:"), F.coalesce(F.col(column).cast("string"), F.lit("")))

    return rows.join(firsts, "payload_digest", "left").select(
        name("key").alias("record_id"),
        F.when(revisits, "revisit").otherwise("response").alias("record_type"),
        "uri",
        "payload_digest",
        F.when(revisits, name("first")).alias("refers_to"),
        "payload_bytes",
        F.when(~revisits, F.col("payload")).alias("payload"),
    )
