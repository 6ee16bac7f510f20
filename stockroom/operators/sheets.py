"""Views over decoded workbook rows: header naming, column binding, aliases and triage.

Input rows follow the sheet-row layout ``source_filename, store_name, sheet_name,
sheet_index, row_index, headers, cells``. Everything here is a per-row projection
or a grouped count, so files of any layout mix freely in one DataFrame.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockroom.functions import sheets as S
from stockroom.functions import values as V

#: Tasks over which the rows of one header layout are dealt.
SALTS = 64


def per_layout(rows: DataFrame, work_out: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Add the columns that ``work_out`` adds to a table of distinct ``headers``.

    All rows of a sheet share one header row, so what follows from it is worked out
    once per distinct header layout and joined back on the layout. Nearly all rows can
    share one layout, so they are dealt over SALTS tasks, and each task gets the layout. Per row
    only the cells are read. The layout key is the headers' JSON text, which also matches NULL headers.
    """
    salt = F.pmod(F.xxhash64("row_index"), F.lit(SALTS)).cast("int")
    keyed = rows.withColumns({"_layout": F.to_json("headers"), "_salt": salt})
    layouts = work_out(keyed.select("_layout", "headers").dropDuplicates(["_layout"])).drop("headers")
    layouts = layouts.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    return keyed.join(layouts, ["_layout", "_salt"]).drop("_layout", "_salt")


def with_names(rows: DataFrame, wanted: Sequence[str] = (), keep: str = "last") -> DataFrame:
    """Add ``names``, the cleaned column names of each row's sheet, and with ``wanted``
    also ``positions``: a struct holding the 0-based position of the column that wins
    each wanted name (rightmost with ``keep='last'``, leftmost with ``'first'``; -1 when
    absent).
    """

    def name(layouts: DataFrame) -> DataFrame:
        layouts = layouts.withColumn("names", S.clean_names("headers"))
        if not wanted:
            return layouts
        unique = list(dict.fromkeys(wanted))
        return layouts.withColumn("positions", F.struct(*[S.winner_index(F.col("names"), w, keep).alias(w) for w in unique]))

    return per_layout(rows, name)


def _aliases(table: dict[str, tuple[str, ...]]) -> list[str]:
    return [a for aliases in table.values() for a in aliases]


def normalize_headers(tables: dict[str, DataFrame]) -> DataFrame:
    """Each column of each distinct sheet layout: raw header, cleaned name, and which
    column wins when cleaned names collide (first_wins / last_wins)."""
    layouts = None
    for name, rows in tables.items():
        part = rows.select(F.lit(name).alias("source_table"), "source_filename", "sheet_index", "headers")
        layouts = part if layouts is None else layouts.unionByName(part)
    layouts = layouts.distinct().withColumn("names", S.clean_names("headers"))
    exploded = layouts.select(
        "source_table",
        "source_filename",
        "sheet_index",
        "names",
        F.posexplode(F.arrays_zip(F.col("headers").alias("raw"), F.col("names").alias("clean"))).alias("position", "col"),
    )
    first = F.array_position(F.col("names"), F.col("col.clean")) - 1
    last = F.size("names") - F.array_position(F.reverse(F.col("names")), F.col("col.clean"))
    return exploded.select(
        "source_table",
        "source_filename",
        "sheet_index",
        F.col("position").cast("int").alias("position"),
        F.col("col.raw").alias("raw_header"),
        F.col("col.clean").alias("clean_name"),
        (first == F.col("position")).alias("first_wins"),
        (last == F.col("position")).alias("last_wins"),
    )


def bind_order_columns(order_rows: DataFrame) -> DataFrame:
    """Name the cells of each first-sheet order row: by position with 14 or more columns,
    else by cleaned header (rightmost wins). Values are the cell text as given."""
    rows = with_names(order_rows.filter(F.col("sheet_index") == 0), S.ORDER_POSITIONAL, "last")
    positional = F.size("headers") >= len(S.ORDER_POSITIONAL)
    fields = [
        F.when(positional, F.get(F.col("cells"), i))
        .otherwise(S.cell_at(F.col("cells"), F.col("positions")[name]))
        .alias(name)
        for i, name in enumerate(S.ORDER_POSITIONAL)
    ]
    return rows.select(
        "source_filename",
        "store_name",
        "row_index",
        "cells",
        F.when(positional, F.lit("position")).otherwise(F.lit("header")).alias("bound_by"),
        *fields,
    )


def resolve_aliases(inventory_rows: DataFrame) -> DataFrame:
    """Each inventory field from the first alias column present on that row (raw text)."""
    rows = with_names(inventory_rows.filter(F.col("sheet_index") == 0), _aliases(S.INVENTORY_ALIASES), "last")
    cells, positions = F.col("cells"), F.col("positions")
    return rows.select(
        "source_filename",
        "store_name",
        "row_index",
        "names",
        "cells",
        *[S.first_present_at(cells, positions, aliases).alias(field) for field, aliases in S.INVENTORY_ALIASES.items()],
    )


def statement_fields(statement_rows: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Each statement field from the first alias column present on that row (leftmost wins a clash), and the columns in ``carry``."""
    rows = with_names(statement_rows, _aliases(S.STATEMENT_ALIASES), "first")
    cells, positions = F.col("cells"), F.col("positions")
    return rows.select(
        "source_filename",
        "sheet_name",
        "sheet_index",
        "row_index",
        "names",
        "cells",
        *carry,
        *[S.first_present_at(cells, positions, aliases).alias(f"raw_{field}") for field, aliases in S.STATEMENT_ALIASES.items()],
    )


def sheet_row_triage(inventory_rows: DataFrame, order_rows: DataFrame, statement_rows: DataFrame) -> DataFrame:
    """Per file: rows total, dropped as blank, dropped for lacking every identity field, kept."""

    def counts(df: DataFrame, table: str, keyless) -> DataFrame:
        blank = S.all_missing("cells")
        return (
            df.select("source_filename", blank.alias("_blank"), keyless.alias("_keyless"))
            .groupBy("source_filename")
            .agg(
                F.count(F.lit(1)).alias("rows_total"),
                F.count_if(F.col("_blank")).alias("rows_blank"),
                F.count_if(~F.col("_blank") & F.col("_keyless")).alias("rows_keyless"),
            )
            .select(F.lit(table).alias("source_table"), "*")
        )

    inv = resolve_aliases(inventory_rows)
    inv_keyless = F.col("listing_id").isNull() & F.col("sku_id").isNull() & F.col("title").isNull()
    orders = bind_order_columns(order_rows)
    order_keyless = (
        S.present(F.col("order_number")).isNull()
        & S.present(F.col("order_id")).isNull()
        & S.present(F.col("sku_id")).isNull()
    )
    out = (
        counts(inv, "inventory_sheets", inv_keyless)
        .unionByName(counts(orders, "order_sheets", order_keyless))
        .unionByName(counts(statement_rows, "statement_sheets", F.lit(False)))
    )
    return out.withColumn("rows_kept", F.col("rows_total") - F.col("rows_blank") - F.col("rows_keyless"))


def money_texts(inventory_rows: DataFrame, order_rows: DataFrame, statement_rows: DataFrame) -> DataFrame:
    """Distinct non-NULL texts in the columns the loads read as money, missing markers included, each with its value."""

    def alias_cells(rows: DataFrame, table: dict[str, tuple[str, ...]], fields: Sequence[str], keep: str) -> DataFrame:
        aliases = list(dict.fromkeys(a for f in fields for a in table[f]))
        cells = [S.cell_at(F.col("cells"), F.col("positions")[a]) for a in aliases]
        return with_names(rows, aliases, keep).select(F.explode(F.array(*cells)).alias("raw_text"))

    inventory = alias_cells(inventory_rows.filter(F.col("sheet_index") == 0), S.INVENTORY_ALIASES, S.INVENTORY_MONEY, "last")
    orders = bind_order_columns(order_rows).select(F.explode(F.array(*S.ORDER_MONEY)).alias("raw_text"))
    texts = inventory.unionByName(orders).unionByName(alias_cells(statement_rows, S.STATEMENT_ALIASES, S.STATEMENT_MONEY, "first"))
    return texts.filter(F.col("raw_text").isNotNull()).distinct().withColumn("value", V.clean_money("raw_text"))


def order_quantity_texts(order_rows: DataFrame) -> DataFrame:
    """Distinct non-NULL order quantity texts with their rounded values."""
    orders = bind_order_columns(order_rows)
    return (
        orders.select(F.col("sold_qty").alias("raw_text"))
        .filter(F.col("raw_text").isNotNull())
        .distinct()
        .withColumn("sold_qty", V.clean_order_quantity("raw_text"))
    )


def statement_quantity_texts(statement_rows: DataFrame) -> DataFrame:
    """Distinct statement quantity texts (NULL once) with their truncated values."""
    st = statement_fields(statement_rows)
    return st.select(F.col("raw_goods_num").alias("raw_text")).distinct().withColumn(
        "goods_num", V.clean_statement_quantity("raw_text")
    )


def timestamp_texts(order_rows: DataFrame, statement_rows: DataFrame) -> DataFrame:
    """Distinct non-NULL time texts of orders and statements with their readings."""
    orders = bind_order_columns(order_rows)
    st = statement_fields(statement_rows)
    texts = orders.select(F.explode(F.array("order_time", "payment_time", "complete_time")).alias("raw_text")).unionByName(
        st.select(F.explode(F.array("raw_payment_time", "raw_finished_time")).alias("raw_text"))
    )
    return texts.filter(F.col("raw_text").isNotNull()).distinct().withColumn("value", V.clean_timestamp("raw_text"))


def order_sn_texts(statement_rows: DataFrame) -> DataFrame:
    """Distinct non-NULL statement order-number texts with their cleaned form."""
    st = statement_fields(statement_rows)
    return (
        st.select(F.col("raw_order_sn").alias("raw_text"))
        .filter(F.col("raw_text").isNotNull())
        .distinct()
        .withColumn("order_sn", V.clean_order_sn("raw_text"))
    )


def statement_periods(statement_rows: DataFrame) -> DataFrame:
    """Each statement file name with the period dates read from it."""
    files = statement_rows.select("source_filename").distinct()
    start, end = V.statement_period("source_filename")
    return files.select("source_filename", start.alias("statement_start_date"), end.alias("statement_end_date"))


def _unread(rows: DataFrame, read: Sequence[str], keep: str, positional: bool = False) -> DataFrame:
    """Each cell of the columns that a load doesn't read: its header, and whether it is filled."""

    def columns(layouts: DataFrame) -> DataFrame:
        names = F.col("names")

        def is_read(header: Column, i: Column) -> Column:
            name = F.get(names, i)
            first = F.array_position(names, name) - 1
            last = F.size(names) - F.array_position(F.reverse(names), name)
            by_name = name.isin(*read) & ((first if keep == "first" else last) == i)
            if not positional:
                return by_name
            places = [i for i, name in enumerate(S.ORDER_POSITIONAL) if name in read]
            return F.when(F.size(names) >= len(S.ORDER_POSITIONAL), i.isin(*places)).otherwise(by_name)

        marked = F.transform("headers", lambda h, i: F.struct(h.alias("header"), i.alias("place"), is_read(h, i).alias("read")))
        return (
            layouts.withColumn("names", S.clean_names("headers"))
            .withColumn("_unread", F.filter(marked, lambda c: ~c["read"]))
            .drop("names")
        )

    return (
        per_layout(rows, columns)
        .select("export_kind", "source_filename", "cells", F.explode("_unread").alias("_column"))
        .select(
            "export_kind",
            "source_filename",
            F.col("_column.header").alias("raw_header"),
            S.present(F.get("cells", F.col("_column.place"))).isNotNull().alias("_filled"),
        )
    )


def unread_columns(arrivals: DataFrame) -> DataFrame:
    """Every export column that no load reads, with how often it is filled.

    ``arrivals``: sheet rows of all kinds of exports. A column is unread when its name is no alias of its load, when
    another column of that name wins, or when it lies behind the order columns that are named by position.
    Blank rows count as well. Cells are counted by file first, so no task sees all rows of a common header.
    """

    def sheets_of(kind: str) -> DataFrame:
        return arrivals.filter(F.col("export_kind") == kind)

    first_sheet = F.col("sheet_index") == 0
    order_names = [name for name in S.ORDER_POSITIONAL if name not in ("shop_id", "shop_name")]
    cells = (
        _unread(sheets_of("inventory").filter(first_sheet), _aliases(S.INVENTORY_ALIASES), "last")
        .unionByName(_unread(sheets_of("orders").filter(first_sheet), order_names, "last", positional=True))
        .unionByName(_unread(sheets_of("statement"), _aliases(S.STATEMENT_ALIASES), "first"))
    )
    return (
        cells.groupBy("export_kind", "raw_header", "source_filename")
        .agg(F.count(F.lit(1)).alias("cells"), F.count_if("_filled").alias("filled"))
        .groupBy("export_kind", "raw_header")
        .agg(F.count(F.lit(1)).alias("files"), F.sum("cells").alias("cells"), F.sum("filled").alias("filled"))
        .withColumn("fill_rate", F.col("filled") / F.col("cells"))
    )
