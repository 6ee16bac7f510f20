"""Sheet-row views, cell readers and loaders: value cases, SQL checks and load round trips."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from stockroom.functions import sheets as S


def _one_column(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    return [r[0] for r in df.select(expr(F.col("t"))).collect()]


def test_header_naming(spark):
    df = spark.createDataFrame(
        [(["Non-FBK Inventory", "Price（KES）", "价格", None, "SKU ID", "sku-id", "SKU ID", " "],)], "headers array<string>"
    )
    got = df.select(S.clean_names("headers")).first()[0]
    assert got == ["non_fbk_inventory", "price_kes", "", "unnamed_3", "sku_id", "sku_id", "sku_id_1", "unnamed_7"]


MARKERS = {"", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None", "<NA>", "#N/A"}


def _py_names(headers):
    import re

    out = []
    for i, h in enumerate(headers):
        if h is None or h.strip() == "":
            name = f"Unnamed: {i}"
        else:
            k = sum(1 for e in headers[:i] if e == h)
            name = f"{h}.{k}" if k else h
        out.append(re.sub(r"[^a-z0-9]+", "_", name.strip().lower()).strip("_"))
    return out


def _py_money(text):
    import re
    from decimal import ROUND_HALF_UP

    if text is None:
        return None
    kept = re.sub(r"[^0-9.\-]", "", text.strip())
    if kept in ("", ".", "-", "-.") or not re.fullmatch(r"-?[0-9]*\.?[0-9]*", kept):
        return None
    value = Decimal(kept).quantize(Decimal("0.000001"), rounding=ROUND_HALF_UP)
    return value if abs(value) < Decimal(10) ** 18 else None


def _py_inventory(row):
    names = _py_names(row.headers)
    cells = dict(zip(names, row.cells))  # rightmost wins a clash

    def field(aliases):
        for a in aliases:
            v = cells.get(a)
            if v is not None and v not in MARKERS:
                return v
        return None

    if all(c is None or c in MARKERS for c in row.cells):
        return None
    f = {k: field(a) for k, a in S.INVENTORY_ALIASES.items()}
    if f["listing_id"] is None and f["sku_id"] is None and f["title"] is None:
        return None
    text = {k: (v or "").strip() for k, v in f.items()}
    return (
        row.store_name, "MARKETHUB", text["listing_id"], text["sku_id"], text["vendor_product_id"], text["title"],
        text["listing_url"], _py_money(f["selling_price"]), _py_money(f["fbk_inventory"]),
        _py_money(f["non_fbk_inventory"]), text["status"],
    )


def test_loads_fail_without_input(spark):
    from stockroom.sources import loaders

    empty = spark.createDataFrame(
        [], "source_filename string, store_name string, sheet_name string, sheet_index int, row_index int, "
        "headers array<string>, cells array<string>"
    )
    for load in (loaders.load_inventory_export, loaders.load_order_export, loaders.load_weekly_statements):
        with pytest.raises(loaders.EmptyInput):
            load(empty)
