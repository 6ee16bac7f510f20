"""Compare what the marketplace settled for each order with what the order exports say it owes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockroom.operators.finance import dedupe_order_lines, gross_sales, order_statement_rows


def _with_payload_digest(df: DataFrame) -> DataFrame:
    """Rows that differ only in their payload stay apart, but the shuffle carries its digest alone."""
    return df.withColumn("_payload", F.sha2("raw_payload", 256))


def _total(value: Column) -> Column:
    return F.sum(F.coalesce(value, F.lit(0))).cast("decimal(38,6)")


def reconcile_settlements(orders: DataFrame, statements: DataFrame) -> DataFrame:
    """One row per order with its due and settled amounts and a verdict.

    Completed lines are due at their gross sales less the discount; all others at 0. Both sides are current
    views, and a row stored twice in every column counts once. ``verdict``: 'unknown_order' when no export has
    the order, 'unsettled' when money is due and no statement names it, 'short' or 'over' when the settled amount
    differs, else 'ok'. An order without a store or number matches nothing on the other side.

    Both sides are summed up per order before they meet, so a hot order is one row of the join.
    """
    completed = F.lower(F.trim(F.col("status"))) == "completed"
    due = F.when(completed, gross_sales() - F.coalesce(F.col("discount"), F.lit(0)))
    owed = (
        dedupe_order_lines(_with_payload_digest(orders))
        .distinct()
        .groupBy("store_name", "order_number")
        .agg(_total(due).alias("_due"))
    )
    settled = (
        order_statement_rows(_with_payload_digest(statements))
        .distinct()
        .groupBy(F.trim("store_name").alias("_store"), F.trim("order_sn").alias("_order"))
        .agg(_total(F.col("complete_amount")).alias("_settled"), _total(F.col("settlement_payable")).alias("_payable"))
    )
    both = owed.join(settled, (F.col("store_name") == F.col("_store")) & (F.col("order_number") == F.col("_order")), "full_outer")
    known, named = F.col("_due").isNotNull(), F.col("_settled").isNotNull()

    def amount(name: str) -> Column:
        return F.coalesce(F.col(name), F.lit(0)).cast("decimal(38,6)")

    difference = amount("_settled") - amount("_due")
    verdict = (
        F.when(~known, "unknown_order")
        .when(~named, F.when(F.col("_due") != 0, "unsettled").otherwise("ok"))
        .when(difference < 0, "short")
        .when(difference > 0, "over")
        .otherwise("ok")
    )
    return both.select(
        F.when(known, F.col("store_name")).otherwise(F.col("_store")).alias("store_name"),
        F.when(known, F.col("order_number")).otherwise(F.col("_order")).alias("order_number"),
        amount("_due").alias("due_amount"),
        amount("_settled").alias("settled_amount"),
        amount("_payable").alias("payable"),
        difference.cast("decimal(38,6)").alias("difference"),
        verdict.alias("verdict"),
    )
