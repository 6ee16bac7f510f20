"""Orders and settlement statements: current views, profit per line, and finance figures.

Exports overlap and files get reloaded, so every money figure starts from the
newest-import view of its table. Heavy tables (order lines, statement lines) are
reduced by key with partial aggregation before any join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockroom.operators.snapshots import latest_listings, rows_at_latest
from stockroom.tables import FEE_COLUMNS

ORDER_KEY = ["store_name", "order_number", "sku_id"]
#: Tasks over which the lines of one SKU are dealt.
SALTS = 16


def _sum_money(c: Column) -> Column:
    return F.sum(c).cast("decimal(38,6)")


def _blank(c: Column) -> Column:
    return c.isNull() | (F.trim(c) == "")


def dedupe_order_lines(orders: DataFrame) -> DataFrame:
    """Each order line from its newest import only; repeats within that import stay."""
    return rows_at_latest(orders.drop("raw_payload"), ORDER_KEY, "imported_at")


def dedupe_statement_lines(statements: DataFrame) -> DataFrame:
    """Each statement file's rows from its newest import only, all sheets included."""
    # The newest imports are a short list, so no task has to hold and sort a whole file.
    newest = statements.groupBy(F.col("source_filename").alias("_file")).agg(F.max("imported_at").alias("_newest"))
    current = F.col("source_filename").eqNullSafe(F.col("_file")) & (F.col("imported_at") == F.col("_newest"))
    return statements.drop("raw_payload").join(newest, current, "left_semi")


def order_statement_rows(statements: DataFrame) -> DataFrame:
    """Newest-import statement rows that name an order (non-blank order_sn)."""
    return dedupe_statement_lines(statements).filter(~_blank(F.col("order_sn")))


def gross_sales(qty: str = "sold_qty", price: str = "deal_price") -> Column:
    """sold_qty * deal_price, 0 when either is NULL."""
    return F.coalesce(F.col(qty) * F.col(price), F.lit(0)).cast("decimal(38,6)")


def completed_lines(orders: DataFrame) -> DataFrame:
    """Newest-import order lines whose trimmed status is 'completed' in any case, with a completion time."""
    lines = dedupe_order_lines(orders)
    return lines.filter((_status() == "completed") & F.col("complete_time").isNotNull())


def with_fee_share(orders: DataFrame, statements: DataFrame, fee_sign: int = 1) -> DataFrame:
    """Current order lines with ``gross_sales``, ``order_fees`` (NULL if no statement names the order) and ``fee_share``.

    An order's statement fees are shared over its lines by gross sales, equally when the order grossed 0.
    """
    lines = dedupe_order_lines(orders).withColumn("gross_sales", gross_sales())
    fee_total = sum((F.coalesce(F.col(c), F.lit(0)) for c in FEE_COLUMNS[1:]), F.coalesce(F.col(FEE_COLUMNS[0]), F.lit(0)))
    fees = (
        order_statement_rows(statements)
        .select(
            F.trim(F.col("store_name")).alias("store_name"),
            F.trim(F.col("order_sn")).alias("order_number"),
            fee_total.alias("_fee"),
        )
        .groupBy("store_name", "order_number")
        .agg((F.sum("_fee") * F.lit(fee_sign)).alias("order_fees"))
    )
    per_order = (
        lines.filter(F.col("order_number").isNotNull())
        .groupBy("store_name", "order_number")
        .agg(F.sum("gross_sales").alias("order_gross"), F.count(F.lit(1)).alias("order_lines"))
        .join(fees, ["store_name", "order_number"], "inner")
    )
    order_fees = F.col("order_fees").cast("double")
    share = (
        F.when(F.col("order_fees").isNull(), F.lit(0.0))
        .when(F.col("order_gross") == 0, order_fees / F.col("order_lines").cast("double"))
        .otherwise(order_fees * F.col("gross_sales").cast("double") / F.col("order_gross").cast("double"))
    )
    return (
        lines.join(per_order, ["store_name", "order_number"], "left")
        .withColumn("fee_share", share)
        .drop("order_gross", "order_lines")
    )


def order_profit(orders: DataFrame, statements: DataFrame, identity: DataFrame, fee_sign: int = 1) -> DataFrame:
    """Net profit estimate per order line.

    gross_sales less sold_qty * unit_cost (least mapped supplier price) plus the line's share of the
    order's statement fees. ``identity`` is the resolve_sku_identity result.
    """
    # One SKU can hold a large part of all lines: they are dealt over SALTS tasks, and each task gets the SKU's cost.
    salts = F.sequence(F.lit(0), F.lit(SALTS - 1))
    costs = (
        identity.groupBy("store_name", "sku_id")
        .agg(F.min("supplier_price_now").alias("unit_cost"))
        .filter(F.col("unit_cost").isNotNull())
        .withColumn("_salt", F.explode(salts))
    )
    lines = with_fee_share(orders, statements, fee_sign).withColumn(
        "_salt", F.pmod(F.xxhash64("order_number"), F.lit(SALTS)).cast("int")
    )
    net = F.when(
        F.col("unit_cost").isNotNull() & F.col("sold_qty").isNotNull(),
        F.col("gross_sales").cast("double")
        - (F.col("sold_qty") * F.col("unit_cost")).cast("double")
        + F.col("fee_share"),
    )
    return lines.join(costs, ["store_name", "sku_id", "_salt"], "left").select(
        "store_name",
        "order_number",
        "sku_id",
        "status",
        "sold_qty",
        "gross_sales",
        "unit_cost",
        "fee_share",
        net.alias("net_profit"),
    )


def finance_summary(profit: DataFrame, statements: DataFrame, fee_sign: int = 1) -> DataFrame:
    """Headline figures: gross sales, estimated net profit, platform fees, fines, DS and shipping fees."""
    totals = profit.agg(
        _sum_money(F.col("gross_sales")).alias("gross_sales"),
        F.sum("net_profit").alias("est_net_profit"),
        F.count(F.lit(1)).alias("lines"),
    )

    def fee(c: str) -> Column:
        return (F.coalesce(F.sum(F.coalesce(F.col(c), F.lit(0))), F.lit(0)) * F.lit(fee_sign)).cast("decimal(38,6)")

    fees = order_statement_rows(statements).agg(
        fee("commission").alias("platform_fees"),
        fee("fine").alias("fines"),
        fee("ds_processing_fee").alias("ds_processing_fees"),
        fee("lite_shipping_fee").alias("shipping_fees"),
    )
    # Both sides are global aggregates of exactly one row; a constant key pairs them.
    one = F.lit(1).alias("_one")
    return totals.select("*", one).join(fees.select("*", one), "_one").select(
        F.coalesce(F.col("gross_sales"), F.lit(0).cast("decimal(38,6)")).alias("gross_sales"),
        "est_net_profit",
        "platform_fees",
        "fines",
        "ds_processing_fees",
        "shipping_fees",
        "lines",
    )


def profit_by_sku(profit: DataFrame) -> DataFrame:
    """Lines, units, gross sales, fee share and net profit per SKU (stores merged)."""
    return profit.groupBy("sku_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.coalesce(F.col("sold_qty"), F.lit(0))).cast("bigint").alias("units"),
        _sum_money(F.col("gross_sales")).alias("gross_sales"),
        F.sum("fee_share").alias("fee_share"),
        F.sum("net_profit").alias("est_net_profit"),
    )


def unsettled_orders(orders: DataFrame, statements: DataFrame) -> DataFrame:
    """Completed lines that no statement mentions yet (store and order number, trimmed)."""
    lines = completed_lines(orders)
    settled = (
        order_statement_rows(statements)
        .select(F.trim(F.col("store_name")).alias("_s"), F.trim(F.col("order_sn")).alias("_o"))
        .distinct()
    )
    return lines.join(
        settled, (lines["store_name"] == settled["_s"]) & (lines["order_number"] == settled["_o"]), "left_anti"
    ).select(
        "store_name",
        "order_number",
        "sku_id",
        "sold_qty",
        "deal_price",
        "complete_time",
        (F.col("sold_qty") * F.col("deal_price")).alias("gross_sales"),
    )


def unmatched_statement_rows(statements: DataFrame, orders: DataFrame) -> DataFrame:
    """Statement rows naming an order that no order export contains."""
    rows = order_statement_rows(statements)
    known = orders.select(F.col("store_name").alias("_s"), F.col("order_number").alias("_o")).distinct()
    return rows.join(
        known,
        (F.trim(rows["store_name"]) == known["_s"]) & (F.trim(rows["order_sn"]) == known["_o"]),
        "left_anti",
    ).select("source_filename", "sheet_name", "store_name", "order_sn", "goods_id", "complete_amount", "settlement_payable")


def statement_file_totals(statements: DataFrame) -> DataFrame:
    """Per statement file: loads seen, and order-row versus other-row totals of its newest import."""
    loads = statements.groupBy("source_filename").agg(F.countDistinct("import_run_id").alias("loads"))
    current = dedupe_statement_lines(statements).withColumn("_order", ~_blank(F.col("order_sn")))

    def when_order(c: str, is_order: bool) -> Column:
        return F.when(F.col("_order") == F.lit(is_order), F.col(c))

    totals = current.groupBy("source_filename").agg(
        F.count_if(F.col("_order")).alias("order_rows"),
        F.count_if(~F.col("_order")).alias("other_rows"),
        _sum_money(when_order("complete_amount", True)).alias("order_complete_amount"),
        _sum_money(when_order("commission", True)).alias("order_commission"),
        _sum_money(when_order("settlement_payable", True)).alias("order_settlement"),
        _sum_money(when_order("commission", False)).alias("other_commission"),
        _sum_money(when_order("settlement_payable", False)).alias("other_settlement"),
        F.min("statement_start_date").alias("statement_start_date"),
        F.min("statement_end_date").alias("statement_end_date"),
    )
    return _join_null_safe(loads, totals, "source_filename")


def _join_null_safe(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    right = right.withColumnRenamed(key, "_rkey")
    joined = left.join(right, left[key].eqNullSafe(right["_rkey"]), "inner").drop("_rkey")
    return joined


def sales_by_sku_week(orders: DataFrame) -> DataFrame:
    """Weekly completed sales per SKU: lines, orders, units, gross sales (weeks start Monday, UTC)."""
    lines = completed_lines(orders)
    return (
        lines.withColumn("week_start", F.to_date(F.date_trunc("week", F.col("complete_time"))))
        .groupBy("sku_id", "week_start")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_distinct(F.struct("store_name", "order_number")).alias("orders"),
            F.sum(F.coalesce(F.col("sold_qty"), F.lit(0))).cast("bigint").alias("units"),
            _sum_money(gross_sales()).alias("gross_sales"),
        )
    )


def top_selling_skus(orders: DataFrame, k: int = 20) -> DataFrame:
    """The k SKUs with the greatest completed gross sales, ties by sku_id, ranked 1..k."""
    lines = completed_lines(orders).filter(F.col("sku_id").isNotNull())
    per_sku = lines.groupBy("sku_id").agg(
        _sum_money(gross_sales()).alias("gross_sales"),
        F.sum(F.coalesce(F.col("sold_qty"), F.lit(0))).cast("bigint").alias("units"),
        F.count_distinct(F.struct("store_name", "order_number")).alias("orders"),
    )
    top = per_sku.orderBy(F.col("gross_sales").desc(), F.col("sku_id").asc()).limit(k)
    # The limit leaves at most k rows, so numbering them in one partition is bounded.
    w = Window.orderBy(F.col("gross_sales").desc(), F.col("sku_id").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "sku_id", "gross_sales", "units", "orders")


def _status() -> Column:
    return F.lower(F.trim(F.col("status")))


def return_rate_by_sku(orders: DataFrame) -> DataFrame:
    """Share of current order lines returned or refunded per SKU; NULL is a SKU of its own."""
    counts = dedupe_order_lines(orders).groupBy("sku_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(_status() == "returned").alias("returned_lines"),
        F.count_if(_status() == "refunded").alias("refunded_lines"),
    )
    return counts.withColumn("return_rate", (F.col("returned_lines") + F.col("refunded_lines")) / F.col("lines"))


def fee_rate_by_store_week(orders: DataFrame, statements: DataFrame) -> DataFrame:
    """Statement fees as a share of completed gross sales per store and week; fees count as positive.

    ``settled_sales`` is the part of the sales whose orders a statement names.
    """
    lines = with_fee_share(orders, statements).filter(
        (_status() == "completed") & F.col("complete_time").isNotNull()
    )
    settled = F.when(F.col("order_fees").isNotNull(), F.col("gross_sales")).otherwise(0)
    weeks = lines.groupBy("store_name", F.to_date(F.date_trunc("week", F.col("complete_time"))).alias("week_start")).agg(
        _sum_money(F.col("gross_sales")).alias("gross_sales"),
        _sum_money(settled).alias("settled_sales"),
        (F.lit(0.0) - F.sum("fee_share")).alias("fees"),
    )
    return weeks.withColumn("fee_rate", F.try_divide(F.col("fees"), F.col("gross_sales").cast("double")))


def monthly_profit_and_loss(orders: DataFrame, statements: DataFrame, sku_costs: DataFrame) -> DataFrame:
    """Profit and loss per store and month of completion, at the supplier cost in force on the day of the order.

    Returned and refunded lines bring no sales and no cost, only their fees. Sales without a known cost are
    shown, but stay out of the net profit. Lines are summed up by day and SKU before costs are looked up,
    so a SKU's cost history meets a few rows per day, however many lines it sold.
    """
    days = (
        with_fee_share(orders, statements)
        .groupBy(
            "store_name",
            F.to_date(F.date_trunc("month", F.col("complete_time"))).alias("month"),
            "sku_id",
            F.to_date("order_time").alias("_day"),
            F.coalesce(_status().isin("returned", "refunded"), F.lit(False)).alias("_back"),
        )
        .agg(
            _sum_money(F.col("gross_sales")).alias("_gross"),
            F.sum(F.coalesce(F.col("sold_qty"), F.lit(0))).alias("_units"),
            F.sum("fee_share").alias("_fees"),
        )
    )
    costs = (
        sku_costs.filter(F.col("unit_cost").isNotNull())
        .groupBy(F.col("sku_id").alias("_sku"), F.col("cost_date").alias("_from"))
        .agg(F.max("unit_cost").alias("_unit_cost"))
        .withColumn("_until", F.lead("_from").over(Window.partitionBy("_sku").orderBy("_from")))
    )
    in_force = (F.col("_day") >= F.col("_from")) & (F.col("_until").isNull() | (F.col("_day") < F.col("_until")))
    costed = days.join(costs, (F.col("sku_id") == F.col("_sku")) & in_force, "left").withColumn(
        "_cost", (F.col("_units") * F.col("_unit_cost")).cast("decimal(38,6)")
    )
    back, known = F.col("_back"), F.col("_cost").isNotNull()

    def total(rows: Column, value: str) -> Column:
        return F.coalesce(_sum_money(F.when(rows, F.col(value))), F.lit(0)).cast("decimal(38,6)")

    earned = F.when(back, F.col("_fees")).when(
        known, F.col("_gross").cast("double") - F.col("_cost").cast("double") + F.col("_fees")
    )
    return costed.groupBy("store_name", "month").agg(
        total(F.lit(True), "_gross").alias("gross_sales"),
        total(back, "_gross").alias("returned_sales"),
        total(~back, "_cost").alias("cost_of_goods"),
        total(~back & ~known, "_gross").alias("uncosted_sales"),
        F.sum("_fees").alias("fees"),
        F.coalesce(F.sum(earned), F.lit(0.0)).alias("net_profit"),
    )


def reorder_list(
    listings: DataFrame, orders: DataFrame, identity: DataFrame, window_days: int = 28, cover_days: int = 14
) -> DataFrame:
    """Listings whose stock lasts less than ``cover_days`` at the rate of the last ``window_days`` of sales.

    The window ends at the newest completed sale. ``supplier_in_stock`` is NULL for listings without a known
    supplier product. ``identity`` is the resolve_sku_identity result.
    """
    lines = completed_lines(orders)
    newest = lines.agg(F.max("complete_time").alias("_newest"))
    recent = lines.join(F.broadcast(newest), F.col("complete_time") > F.col("_newest") - F.expr(f"INTERVAL {int(window_days)} DAYS"))
    sold = recent.groupBy("store_name", "sku_id").agg(F.sum(F.coalesce(F.col("sold_qty"), F.lit(0))).cast("bigint").alias("units_sold"))
    supplier = identity.groupBy("store_name", "sku_id").agg(F.max(F.col("supplier_stock_status") == "InStock").alias("supplier_in_stock"))
    stock = F.coalesce(F.col("fbk_inventory"), F.lit(0)) + F.coalesce(F.col("non_fbk_inventory"), F.lit(0))
    current = latest_listings(listings).select("store_name", "sku_id", "title", "status", stock.cast("decimal(38,6)").alias("stock"))
    days_left = F.col("stock").cast("double") * window_days / F.col("units_sold")
    missing = F.col("units_sold") * cover_days / F.lit(window_days).cast("double") - F.col("stock").cast("double")
    return (
        current.join(sold.filter("units_sold > 0"), ["store_name", "sku_id"])
        .withColumn("days_left", days_left)
        .filter(F.col("days_left") < cover_days)
        .withColumn("reorder_units", F.ceil(missing))
        .join(supplier, ["store_name", "sku_id"], "left")
    )
