"""Workbook scanning: XLSX files written from the sheet tables read back row for row, and the
cell kinds a real export holds (shared strings, sparse cells, numbers, dates, booleans)."""

from __future__ import annotations

import datetime as dt
import os
from collections import defaultdict

import pytest

from stockroom.sources import loaders
from stockroom.sources.workbooks import NoWorkbooks, decode_workbook, scan_workbooks
from stockroom.tables import read_table
from tests.conftest import data_root
from tests.xlsx import workbook_bytes


def _write_files(rows, folder: str, shared: bool = False) -> None:
    """One workbook per source file, one sheet per sheet index, from sheet-table rows."""
    books = defaultdict(lambda: defaultdict(list))
    names = {}
    for r in rows:
        books[r.source_filename][r.sheet_index].append(r)
        names[(r.source_filename, r.sheet_index)] = r.sheet_name
    for filename, sheets in books.items():
        content = []
        for index in sorted(sheets):
            sheet_rows = sorted(sheets[index], key=lambda r: r.row_index)
            body = [list(sheet_rows[0].headers)]
            expected = 0
            for r in sheet_rows:
                assert r.row_index == expected
                body.append(list(r.cells))
                expected += 1
            content.append((names[(filename, index)], body))
        with open(os.path.join(folder, filename), "wb") as fh:
            fh.write(workbook_bytes(content, shared_strings=shared))


def _key(row):
    return (row.source_filename, row.sheet_name, row.sheet_index, row.row_index, tuple(row.headers), tuple(row.cells))


@pytest.mark.parametrize("table", ["inventory_sheets", "order_sheets", "statement_sheets"])
@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_round_trip(spark, scratch_dir, data, table):
    folder = os.path.join(data_root(), data)
    source = read_table(spark, folder, table)
    rows = source.collect()
    _write_files(rows, scratch_dir, shared=table == "order_sheets")
    got = scan_workbooks(spark, scratch_dir, sheets="all").collect()
    assert sorted(map(_key, got)) == sorted(map(_key, rows))
    first = scan_workbooks(spark, scratch_dir, sheets="first")
    assert first.filter("sheet_index <> 0").count() == 0
    assert first.count() == sum(1 for r in rows if r.sheet_index == 0)


def test_loading_scanned_files_equals_loading_the_table(spark, scratch_dir, sf_mid):
    source = read_table(spark, sf_mid, "inventory_sheets")
    _write_files(source.collect(), scratch_dir)
    store = source.select("store_name").first()[0]
    at = dt.datetime(2024, 8, 1, tzinfo=dt.timezone.utc)
    scanned = loaders.load_inventory_export(scan_workbooks(spark, scratch_dir, store=store), at)
    direct = loaders.load_inventory_export(source, at)
    assert sorted(map(tuple, scanned.collect()), key=repr) == sorted(map(tuple, direct.collect()), key=repr)


def test_cell_kinds():
    # Made-up sheet: sparse cells, a blank row, numbers, dates and booleans.
    sheets = [
        ("Orders", [
            ["Order No", "Qty", "Paid", "When", None, "Note"],
            ["A1", 2, 2.5, dt.datetime(2024, 3, 1, 12, 30, 5), None, "  spaced  "],
            [],
            ["A2", 123.0, True, None, None, None, "extra"],
        ]),
        ("Empty", []),
        ("Summary", [["Total"], [99]]),
    ]
    for epoch1904 in (False, True):
        rows = list(decode_workbook("x.xlsx", workbook_bytes(sheets, shared_strings=True, date1904=epoch1904), True))
        assert [r["sheet_name"] for r in rows] == ["Orders"] * 3 + ["Summary"]
        a1, blank, a2, total = rows
        assert a1["cells"] == ["A1", "2", "2.5", "2024-03-01 12:30:05", None, "  spaced  "]
        assert blank["cells"] == [None] * 6 and blank["row_index"] == 1
        assert a2["cells"] == ["A2", "123", "True", None, None, None, "extra"]
        assert a2["headers"] == ["Order No", "Qty", "Paid", "When", None, "Note", None]
        assert (total["sheet_index"], total["cells"]) == (2, ["99"])


def test_no_workbook_is_an_error(spark, scratch_dir):
    with open(os.path.join(scratch_dir, "notes.txt"), "w") as fh:
        fh.write("not a workbook")
    with pytest.raises(NoWorkbooks):
        scan_workbooks(spark, scratch_dir)
