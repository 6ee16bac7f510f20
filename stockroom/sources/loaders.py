"""Loaders that turn decoded workbook rows into typed rows of the stored tables.

Each loader is a projection and filter over sheet rows (no shuffle), stamped with
one load time. Run ids are derived from the load time and the file name, so a
retried load produces the same ids and can overwrite its own output.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockroom.functions import sheets as S
from stockroom.functions import values as V
from stockroom.functions.text import strip_all
from stockroom.operators.sheets import statement_fields, with_names
from stockroom.shop import DEFAULT_PROFILE, ShopProfile
from stockroom.tables import LISTINGS, COMPLETED_ORDERS, STATEMENT_LINES


class EmptyInput(ValueError):
    """Raised when a load is given no file at all."""


def load_time(at: dt.datetime | None = None) -> dt.datetime:
    """The load's single UTC stamp, to the second."""
    at = at or dt.datetime.now(dt.timezone.utc)
    if at.tzinfo is None:
        at = at.replace(tzinfo=dt.timezone.utc)
    return at.astimezone(dt.timezone.utc).replace(microsecond=0)


def stamp(at: dt.datetime | Column | None) -> Column:
    """The load time as a column: one time for all rows (now, to the second, if None), or each row's own."""
    return at if isinstance(at, Column) else F.lit(load_time(at)).cast("timestamp")


def run_id(prefix: str, at: Column, salt: Column) -> Column:
    """``<prefix>_<yyyyMMddTHHmmssZ>_<8 hex>``; the hex digits come from the salt."""
    time = F.date_format(at, "yyyyMMdd'T'HHmmss'Z'")
    digest = F.substring(F.sha2(F.concat_ws("|", F.lit(prefix), time, salt), 256), 1, 8)
    return F.concat(F.lit(f"{prefix}_"), time, F.lit("_"), digest)


def _require_rows(rows: DataFrame) -> None:
    if rows.isEmpty():
        raise EmptyInput("no input file to load")


def _payload(names: Column, cells: Column, keep: str) -> Column:
    """The row's fields under their cleaned names as a JSON object; missing values are null.
    On a name clash only the winning column is kept."""
    entries = F.filter(
        F.arrays_zip(names.alias("k"), cells.alias("v")),
        lambda e, i: (
            F.array_position(names, e["k"]) - 1 == i
            if keep == "first"
            else F.size(names) - F.array_position(F.reverse(names), e["k"]) == i
        ),
    )
    as_map = F.map_from_entries(F.transform(entries, lambda e: F.struct(e["k"], S.present(e["v"]))))
    return F.to_json(as_map, {"ignoreNullFields": "false"})


def _conform(df: DataFrame, columns, carry: Sequence[str]) -> DataFrame:
    return df.select(*[F.col(name).cast(dtype).alias(name) for name, dtype, _ in columns], *[c for c in carry if c not in {name for name, _, _ in columns}])


def load_inventory_export(
    sheet_rows: DataFrame,
    at: dt.datetime | Column | None = None,
    profile: ShopProfile = DEFAULT_PROFILE,
    check_input: bool = True,
    carry: Sequence[str] = (),
) -> DataFrame:
    """First sheet of each inventory workbook to typed listings rows, one load per file.

    ``at``: the load time, or a column of the rows that holds each one's. ``carry``: columns of the rows to return too.
    """
    rows = sheet_rows.withColumn("_at", stamp(at)).filter(F.col("sheet_index") == 0)
    if check_input:
        _require_rows(sheet_rows)
    rows = with_names(rows, [a for aliases in S.INVENTORY_ALIASES.values() for a in aliases], "last")
    names, cells = F.col("names"), F.col("cells")
    fields = {f: S.first_present_at(cells, F.col("positions"), a) for f, a in S.INVENTORY_ALIASES.items()}
    keep = ~S.all_missing("cells") & (
        fields["listing_id"].isNotNull() | fields["sku_id"].isNotNull() | fields["title"].isNotNull()
    )

    def text(f: str) -> Column:
        return F.coalesce(strip_all(fields[f]), F.lit(""))

    out = rows.filter(keep).select(
        run_id("inventory", F.col("_at"), F.col("source_filename")).alias("import_run_id"),
        F.col("_at").alias("imported_at"),
        "store_name",
        F.lit(profile.marketplace).alias("marketplace"),
        text("listing_id").alias("listing_id"),
        text("sku_id").alias("sku_id"),
        text("vendor_product_id").alias("vendor_product_id"),
        text("title").alias("title"),
        text("listing_url").alias("listing_url"),
        *[V.clean_money(fields[f]).alias(f) for f in S.INVENTORY_MONEY],
        text("status").alias("status"),
        _payload(names, cells, "last").alias("raw_payload"),
        F.col("_at").alias("record_loaded_at"),
        *carry,
    )
    return _conform(out, LISTINGS, carry)


def load_order_export(
    sheet_rows: DataFrame, at: dt.datetime | Column | None = None, check_input: bool = True, carry: Sequence[str] = ()
) -> DataFrame:
    """First sheet of each completed-orders workbook to typed rows, one load per file.

    With 14 or more columns the first 14 are named by position and later ones vanish,
    even from the payload; with fewer, cleaned headers name them (rightmost wins).
    ``at`` and ``carry`` as for ``load_inventory_export``.
    """
    if check_input:
        _require_rows(sheet_rows)
    rows = sheet_rows.withColumn("_at", stamp(at)).filter(F.col("sheet_index") == 0)
    rows = with_names(rows, S.ORDER_POSITIONAL, "last")
    positional = F.size("headers") >= len(S.ORDER_POSITIONAL)
    n = len(S.ORDER_POSITIONAL)
    names = F.when(positional, F.array(*[F.lit(x) for x in S.ORDER_POSITIONAL])).otherwise(F.col("names"))
    cells = F.when(positional, F.slice("cells", 1, n)).otherwise(F.col("cells"))
    rows = rows.withColumns({"names": names, "cells": cells})
    raw = {
        f: S.present(
            F.when(positional, F.get(F.col("cells"), i)).otherwise(S.cell_at(F.col("cells"), F.col("positions")[f]))
        )
        for i, f in enumerate(S.ORDER_POSITIONAL)
    }
    keep = ~S.all_missing("cells") & (
        raw["order_number"].isNotNull() | raw["order_id"].isNotNull() | raw["sku_id"].isNotNull()
    )
    out = rows.filter(keep).select(
        run_id("orders", F.col("_at"), F.col("source_filename")).alias("import_run_id"),
        F.col("_at").alias("imported_at"),
        "store_name",
        *[strip_all(raw[f]).alias(f) for f in ("order_number", "order_id", "sku_id", "sku_title")],
        V.clean_order_quantity(raw["sold_qty"]).alias("sold_qty"),
        V.clean_money(raw["deal_price"]).alias("deal_price"),
        strip_all(raw["promotion_type"]).alias("promotion_type"),
        V.clean_money(raw["discount"]).alias("discount"),
        *[V.clean_timestamp(raw[f]).alias(f) for f in ("order_time", "payment_time", "complete_time")],
        strip_all(raw["status"]).alias("status"),
        _payload(F.col("names"), F.col("cells"), "last").alias("raw_payload"),
        F.col("_at").alias("record_loaded_at"),
        *carry,
    )
    return _conform(out, COMPLETED_ORDERS, carry)


def load_weekly_statements(
    sheet_rows: DataFrame,
    at: dt.datetime | Column | None = None,
    salt: str | None = None,
    check_input: bool = True,
    per_file: bool = False,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Every sheet of every statement workbook to statement_lines rows, as one load.

    No key is required, so summary rows stay; leftmost column wins a name clash.
    With ``per_file`` each file is its own load, its run id salted by the file name. Else the
    salt is random unless given, so that loads of the same second differ.
    ``at`` and ``carry`` as for ``load_inventory_export``.
    """
    salt = uuid.uuid4().hex if salt is None else salt
    if check_input:
        _require_rows(sheet_rows)
    others = [c for c in carry if c != "source_filename"]
    rows = statement_fields(sheet_rows.withColumn("_at", stamp(at)), ["_at", *others]).filter(~S.all_missing("cells"))
    start, end = V.statement_period("source_filename")
    money = {f: V.clean_money(F.col(f"raw_{f}")) for f in S.STATEMENT_MONEY}
    out = rows.select(
        run_id("weekly_statement", F.col("_at"), F.col("source_filename") if per_file else F.lit(salt)).alias("import_run_id"),
        F.col("_at").alias("imported_at"),
        "source_filename",
        "sheet_name",
        start.alias("statement_start_date"),
        end.alias("statement_end_date"),
        F.col("raw_store_id").alias("store_id"),
        F.col("raw_store_name").alias("store_name"),
        V.clean_order_sn(F.col("raw_order_sn")).alias("order_sn"),
        V.clean_timestamp(F.col("raw_payment_time")).alias("payment_time"),
        V.clean_timestamp(F.col("raw_finished_time")).alias("finished_time"),
        strip_all(F.col("raw_goods_id")).alias("goods_id"),
        strip_all(F.col("raw_goods_name")).alias("goods_name"),
        money["goods_price"].alias("goods_price"),
        V.clean_statement_quantity(F.col("raw_goods_num")).alias("goods_num"),
        *[money[f].alias(f) for f in S.STATEMENT_MONEY if f != "goods_price"],
        _payload(F.col("names"), F.col("cells"), "first").alias("raw_payload"),
        F.col("_at").alias("record_loaded_at"),
        *others,
    )
    return _conform(out, STATEMENT_LINES, carry)
