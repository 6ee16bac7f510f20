"""Expressions over decoded sheet rows: ``headers`` and ``cells`` arrays of one sheet row.

Files with different layouts share one DataFrame, so every row carries its sheet's
header array, with no driver-side look at each file. Column positions are found by
name once per distinct layout (``operators.sheets.with_names``) and rows then read
their cells by position. Positions are 0-based in the helpers' arguments and results.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from stockroom.functions.text import strip_all

# Cell texts a spreadsheet reader treats as missing, beside NULL.
MISSING_MARKERS = ("", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None", "<NA>", "#N/A")

# Order exports with at least this many columns are named by position.
ORDER_POSITIONAL = (
    "order_number",
    "order_id",
    "shop_id",
    "shop_name",
    "sku_id",
    "sku_title",
    "sold_qty",
    "deal_price",
    "promotion_type",
    "discount",
    "order_time",
    "payment_time",
    "complete_time",
    "status",
)

# Inventory fields and their header aliases, in priority order.
INVENTORY_ALIASES = {
    "listing_id": ("listing_id", "listingid", "listing"),
    "sku_id": ("sku_id", "skuid", "sku"),
    "title": ("title", "product_title", "kil_title", "product_name"),
    "vendor_product_id": ("vendor_product_id", "vendor_productid", "vendor_sku", "seller_sku"),
    "listing_url": ("kil_url", "url", "product_url", "listing_url"),
    "selling_price": ("selling_price", "current_kil_sp", "price", "sale_price"),
    "fbk_inventory": ("fbk_inventory", "fbk_stock"),
    "non_fbk_inventory": ("non_fbk_inventory", "non_fbk_stock", "stock"),
    "status": ("status", "listing_status", "product_status"),
}

# Statement fields and their header aliases, in priority order (spellings as exported).
STATEMENT_ALIASES = {
    "order_sn": ("order_sn", "order_number", "order_no", "order_id"),
    "goods_id": ("goods_id", "sku_id", "sku", "product_id"),
    "store_name": ("store_name", "shop_name"),
    "store_id": ("store_id",),
    "payment_time": ("payment_time",),
    "finished_time": ("finished_time", "finnshed_time", "complete_time"),
    "goods_name": ("goods_name", "sku_title", "product_name", "title"),
    "goods_price": ("goods_price", "deal_price"),
    "goods_num": ("goods_num", "sold_qty"),
    "complete_amount": ("complete_amount", "total_valume", "total_volume"),
    "commission": ("commission", "total_commission"),
    "ds_quality_inspection_fee": ("ds_quality_inspection_fee",),
    "fine": ("fine",),
    "warehouse_operation_fee": ("warehouse_operation_fee", "operation_fee"),
    "warehouse_storage_fee": ("warehouse_storage_fee", "storage_fee"),
    "ds_processing_fee": ("ds_processing_fee",),
    "lite_shipping_fee": ("lite_shipping_fee", "ds_shipping_fee"),
    "customer_service_discount_fee": ("customer_service_discount_fee", "customer_service_discount"),
    "other_deductions": ("other_deductions",),
    "billing_appeal": ("billing_appeal",),
    "compensations": ("compensations", "compensation"),
    "settlement_payable": ("settlement_payable", "settlement"),
}

INVENTORY_MONEY = ("selling_price", "fbk_inventory", "non_fbk_inventory")
ORDER_MONEY = ("deal_price", "discount")
STATEMENT_MONEY = (
    "goods_price",
    "complete_amount",
    "commission",
    "ds_quality_inspection_fee",
    "fine",
    "warehouse_operation_fee",
    "warehouse_storage_fee",
    "ds_processing_fee",
    "lite_shipping_fee",
    "customer_service_discount_fee",
    "other_deductions",
    "billing_appeal",
    "compensations",
    "settlement_payable",
)


def reader_names(headers: str | Column = "headers") -> Column:
    """Header names as a spreadsheet reader gives them: a NULL or blank header becomes
    'Unnamed: <position>', and a repeat of an earlier header gets '.<k>', k counting
    the earlier equal headers."""
    h = F.col(headers) if isinstance(headers, str) else headers

    def name(x: Column, i: Column) -> Column:
        earlier = F.size(F.filter(F.slice(h, 1, i), lambda y: y == x))
        return (
            F.when(x.isNull() | (strip_all(x) == ""), F.concat(F.lit("Unnamed: "), i.cast("string")))
            .when(earlier > 0, F.concat(x, F.lit("."), earlier.cast("string")))
            .otherwise(x)
        )

    return F.transform(h, name)


def clean_header(name: Column) -> Column:
    """Strip, lower-case, each run outside a-z0-9 to '_', outer '_' removed."""
    cleaned = F.regexp_replace(F.lower(strip_all(name)), r"[^a-z0-9]+", "_")
    return F.regexp_replace(cleaned, r"^_+|_+$", "")


def clean_names(headers: str | Column = "headers") -> Column:
    """Cleaned column names of a sheet row, after the reader's naming."""
    return F.transform(reader_names(headers), clean_header)


def winner_index(names: Column, name: str, keep: str) -> Column:
    """0-based position of the column named ``name``: leftmost when ``keep='first'``,
    rightmost when ``keep='last'``; -1 when absent."""
    if keep == "first":
        return F.array_position(names, F.lit(name)) - 1
    found = F.array_position(F.reverse(names), F.lit(name))
    return F.when(found > 0, F.size(names) - found).otherwise(F.lit(-1))


def cell_at(cells: Column, position: Column) -> Column:
    """The cell at a 0-based position found beforehand (NULL for -1)."""
    return F.when(position >= 0, F.get(cells, position))


def first_present_at(cells: Column, positions: Column, aliases: Sequence[str]) -> Column:
    """Per row, the first alias column holding a present value, with the columns'
    positions found beforehand per sheet layout (a struct field per alias)."""
    return F.coalesce(*[present(cell_at(cells, positions[a])) for a in aliases])


def present(value: Column) -> Column:
    """The value, or NULL when it is NULL or a missing marker. Whitespace counts as present."""
    return F.when(~value.isin(*MISSING_MARKERS), value)


def all_missing(cells: str | Column = "cells") -> Column:
    """True when every cell of the row is NULL or a missing marker."""
    c = F.col(cells) if isinstance(cells, str) else cells
    return ~F.exists(c, lambda x: present(x).isNotNull())
