"""Single rules of the loads and checks that are easily lost."""

from __future__ import annotations

import os
import shutil
import xml.etree.ElementTree as ET

from pyspark.sql import functions as F

from stockroom.operators.history import repeated_loads
from stockroom.plans import reports
from stockroom.sources import loaders, pages, workbooks
from stockroom.tables import read_table


def test_long_whole_numbers_keep_their_digits():
    book = workbooks.__dict__[next(n for n, v in vars(workbooks).items() if isinstance(v, type) and hasattr(v, "_value"))]
    sheet = book.__new__(book)
    sheet.date_styles = set()
    for number in ("9007199254740993", "20240101123456789", "-12345678901234567890", "7"):
        cell = ET.fromstring(f'<c xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"><v>{number}</v></c>')
        assert sheet._value(cell) == number


def test_bare_less_than_keeps_its_spaces():
    assert pages.text(pages.parse("<p>Cable 5 < 10 m</p>")) == "Cable 5 < 10 m"
    assert pages.text(pages.parse("<p> a <!-- x --> b <i>c </i></p>"), "|") == "a|b|c"


def test_absent_tables_have_no_loads(spark, sf_small, scratch_dir):
    shutil.copy(os.path.join(sf_small, "listings.parquet"), scratch_dir)
    assert {r["table_name"] for r in reports.load_counts(spark, scratch_dir).collect()} == {"listings"}


def test_loads_that_differ_by_microseconds_are_not_repeats(spark):
    row = "SELECT '{0}' AS import_run_id, current_timestamp() AS imported_at, timestamp'2024-01-01 00:00:00.00000{1}' AS order_time"
    same, other = (spark.sql(row.format("a", 1)).union(spark.sql(row.format("b", n))) for n in (1, 2))
    assert repeated_loads({"completed_orders": same}).count() == 1
    assert repeated_loads({"completed_orders": other}).count() == 0


def test_statement_loads_of_one_second_differ(spark, sf_small):
    rows, at = read_table(spark, sf_small, "statement_sheets"), loaders.load_time()
    ids = {loaders.load_weekly_statements(rows, at).select(F.first("import_run_id")).first()[0] for _ in range(2)}
    assert len(ids) == 2


def test_money_texts_include_missing_markers(spark):
    from stockroom.operators.sheets import money_texts

    layout = "source_filename string, store_name string, sheet_name string, sheet_index int, row_index int, headers array<string>, cells array<string>"
    rows = [("a.xlsx", "Shop", "Sheet1", 0, k, ["SKU ID", "Selling Price"], ["1", price]) for k, price in enumerate(["N/A", "KES 1,299.50", None])]
    sheet, none = spark.createDataFrame(rows, layout), spark.createDataFrame([], layout)
    assert {r.raw_text: r.value and float(r.value) for r in money_texts(sheet, none, none).collect()} == {"N/A": None, "KES 1,299.50": 1299.5}
