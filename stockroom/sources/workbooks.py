"""Read XLSX workbooks into sheet rows: one row per data row of a sheet, with headers and cell text.

A workbook is a zip of XML parts. Decoding runs in ``mapInPandas`` on the executors,
one workbook per input row of Spark's ``binaryFile`` source, with only the standard
library: ``zipfile`` and ``xml.etree.ElementTree.iterparse``. Handled: shared, inline
and rich strings, sparse cells (positions come from cell references), sheet order
from the workbook part, cached formula results, booleans, errors, and date styles in
both the 1900 and 1904 date systems.

Cell text is what a person sees as the value: text as written, whole numbers
without a decimal part (``123``, never ``123.0``), other numbers as Python writes
them, dates as ``yyyy-MM-dd HH:mm:ss``. Missing cells are NULL. The first row of a
sheet is its header row; sheets without rows are skipped. A workbook cannot be split,
so the parallelism of a scan is one task per file at most.
"""

from __future__ import annotations

import datetime as dt
import io
import posixpath
import re
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree as ET

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.session import spread

_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"

# Built-in number formats that show dates or times.
_DATE_FORMAT_IDS = {14, 15, 16, 17, 18, 19, 20, 21, 22, 45, 46, 47}
_QUOTED = re.compile(r'"[^"]*"|\[[^\]]*\]|\\.')

DECODED_SCHEMA = (
    "source_filename string, sheet_name string, sheet_index int, row_index int, "
    "headers array<string>, cells array<string>"
)
_COLUMNS = ["source_filename", "sheet_name", "sheet_index", "row_index", "headers", "cells"]


def _column_number(ref: str) -> int:
    """0-based column of a cell reference such as ``AB12``."""
    n = 0
    for ch in ref:
        if "A" <= ch <= "Z":
            n = n * 26 + (ord(ch) - 64)
        elif "a" <= ch <= "z":
            n = n * 26 + (ord(ch) - 96)
        else:
            break
    return n - 1


def _text_of(si: ET.Element) -> str:
    """Text of a shared or inline string: plain or rich runs; phonetic hints are left out."""
    parts = []
    for child in si:
        if child.tag == f"{_MAIN}t":
            parts.append(child.text or "")
        elif child.tag == f"{_MAIN}r":
            t = child.find(f"{_MAIN}t")
            if t is not None:
                parts.append(t.text or "")
    return "".join(parts)


def _is_date_format(code: str) -> bool:
    bare = _QUOTED.sub("", code).lower()
    return any(ch in bare for ch in "ymdhs") and "general" not in bare


class _Book:
    def __init__(self, content: bytes):
        self.zip = zipfile.ZipFile(io.BytesIO(content))
        self.names = set(self.zip.namelist())
        self.strings = self._shared_strings()
        self.date_styles = self._date_styles()
        self.epoch = dt.datetime(1899, 12, 30)
        self.sheets = self._sheets()

    def _part(self, name: str) -> bytes | None:
        return self.zip.read(name) if name in self.names else None

    def _shared_strings(self) -> list[str]:
        data = self._part("xl/sharedStrings.xml")
        if data is None:
            return []
        out = []
        for _, el in ET.iterparse(io.BytesIO(data)):
            if el.tag == f"{_MAIN}si":
                out.append(_text_of(el))
                el.clear()
        return out

    def _date_styles(self) -> set[int]:
        data = self._part("xl/styles.xml")
        if data is None:
            return set()
        root = ET.fromstring(data)
        custom = {}
        fmts = root.find(f"{_MAIN}numFmts")
        if fmts is not None:
            for f in fmts.findall(f"{_MAIN}numFmt"):
                custom[int(f.get("numFmtId", "0"))] = f.get("formatCode", "")
        styles = set()
        xfs = root.find(f"{_MAIN}cellXfs")
        if xfs is not None:
            for i, xf in enumerate(xfs.findall(f"{_MAIN}xf")):
                fid = int(xf.get("numFmtId", "0"))
                if fid in _DATE_FORMAT_IDS or (fid in custom and _is_date_format(custom[fid])):
                    styles.add(i)
        return styles

    def _sheets(self) -> list[tuple[str, str]]:
        book = ET.fromstring(self.zip.read("xl/workbook.xml"))
        pr = book.find(f"{_MAIN}workbookPr")
        if pr is not None and pr.get("date1904") in ("1", "true"):
            self.epoch = dt.datetime(1904, 1, 1)
        targets = {}
        rels = self._part("xl/_rels/workbook.xml.rels")
        if rels is not None:
            for rel in ET.fromstring(rels).findall(f"{_PKG_REL}Relationship"):
                target = rel.get("Target", "")
                path = target.lstrip("/") if target.startswith("/") else posixpath.normpath(posixpath.join("xl", target))
                targets[rel.get("Id")] = path
        out = []
        sheets = book.find(f"{_MAIN}sheets")
        for i, sheet in enumerate(sheets.findall(f"{_MAIN}sheet") if sheets is not None else []):
            path = targets.get(sheet.get(f"{_REL}id"), f"xl/worksheets/sheet{i + 1}.xml")
            out.append((sheet.get("name", f"Sheet{i + 1}"), path))
        return out

    def _value(self, c: ET.Element) -> str | None:
        kind = c.get("t", "n")
        if kind == "inlineStr":
            node = c.find(f"{_MAIN}is")
            return _text_of(node) if node is not None else None
        v = c.find(f"{_MAIN}v")
        if v is None or v.text is None:
            return None
        raw = v.text
        if kind == "s":
            return self.strings[int(raw)]
        if kind in ("str", "e"):
            return raw
        if kind == "b":
            return "True" if raw.strip() in ("1", "true") else "False"
        number = float(raw)
        if int(c.get("s", "0")) in self.date_styles:
            moment = self.epoch + dt.timedelta(days=number)
            moment = (moment + dt.timedelta(microseconds=500)).replace(microsecond=0)
            return moment.strftime("%Y-%m-%d %H:%M:%S")
        if raw.strip().lstrip("-").isdecimal():
            return str(int(raw))  # long ids have more digits than a float holds
        if number.is_integer() and abs(number) < 1e16:
            return str(int(number))
        return repr(number)

    def rows(self, path: str) -> Iterator[tuple[int, list[str | None]]]:
        """(1-based row number, cells) of every row element of a sheet, in order."""
        data = self._part(path)
        if data is None:
            return
        last = 0
        for _, el in ET.iterparse(io.BytesIO(data)):
            if el.tag != f"{_MAIN}row":
                continue
            number = int(el.get("r", last + 1))
            last = number
            cells: dict[int, str | None] = {}
            nxt = 0
            for c in el.findall(f"{_MAIN}c"):
                ref = c.get("r")
                col = _column_number(ref) if ref else nxt
                cells[col] = self._value(c)
                nxt = col + 1
            el.clear()
            width = max(cells) + 1 if cells else 0
            yield number, [cells.get(i) for i in range(width)]


def decode_workbook(name: str, content: bytes, all_sheets: bool = False) -> Iterator[dict]:
    """Rows of one workbook: the first sheet (or all), first row as headers."""
    book = _Book(content)
    for index, (sheet_name, path) in enumerate(book.sheets):
        if index > 0 and not all_sheets:
            break
        rows = iter(book.rows(path))
        first = next(rows, None)
        if first is None:
            continue
        header_number, headers = first
        previous = header_number
        for number, row in rows:
            # Row numbers skipped since the previous row are blank rows.
            for gap in range(previous + 1, number):
                yield _row(name, sheet_name, index, gap - header_number - 1, headers, [])
            yield _row(name, sheet_name, index, number - header_number - 1, headers, row)
            previous = number


def _row(name, sheet_name, index, row_index, headers, cells) -> dict:
    width = max(len(cells), len(headers))
    return {
        "source_filename": name,
        "sheet_name": sheet_name,
        "sheet_index": index,
        "row_index": row_index,
        "headers": list(headers) + [None] * (width - len(headers)),
        "cells": list(cells) + [None] * (width - len(cells)),
    }


def _decode_batches(all_sheets: bool):
    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for path, content in zip(batch["path"], batch["content"]):
                out.extend(decode_workbook(posixpath.basename(path), bytes(content), all_sheets))
            yield pd.DataFrame(out, columns=_COLUMNS)

    return decode


class NoWorkbooks(FileNotFoundError):
    """Raised when a scan finds no workbook to read."""


def scan_workbooks(spark: SparkSession, path: str, sheets: str = "first", store: str | None = None) -> DataFrame:
    """Sheet rows of one XLSX file or of every XLSX file in a folder (not recursive).

    ``sheets`` is ``"first"`` or ``"all"``. ``store`` names the store the exports
    belong to (NULL for statements, which name their store inside). A path holding no
    workbook is an error.
    """
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.xlsx")
        .option("recursiveFileLookup", "false")
        .load(path)
        .select("path", "content")
    )
    if files.isEmpty():
        raise NoWorkbooks(f"no .xlsx workbook under {path}")
    decoded = spread(files).mapInPandas(_decode_batches(sheets == "all"), DECODED_SCHEMA)
    return decoded.select(
        "source_filename",
        F.lit(store).cast("string").alias("store_name"),
        "sheet_name",
        "sheet_index",
        "row_index",
        "headers",
        "cells",
    )
