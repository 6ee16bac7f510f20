"""How listings sell: at each price they have had, and in the weeks to come."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockroom.operators.finance import completed_lines
from stockroom.operators.snapshots import latest_per_key, table_order
from stockroom.session import materialize

DAY_MICROS = 86_400_000_000
#: Weeks that are held back to test the forecast, and weeks that are forecast.
WEEKS = 4


def sales_by_price(listings: DataFrame, orders: DataFrame) -> DataFrame:
    """Days on sale, units sold and units per day of every listing at each price it has had.

    A price and status hold from one import of the listing to its next; the last ones hold until the newest order.
    Only time on sale (status exactly ACTIVE, with a price) counts. ``units_per_day`` is NULL for 0 days.

    Sales are summed up by second first, so however often a listing sells, its price history
    meets a number of rows that is bounded by time.
    """
    listing = Window.partitionBy("store_name", "sku_id").orderBy("_from")
    imports = latest_per_key(
        listings.filter(F.col("sku_id") != ""), ["store_name", "sku_id", "imported_at"], table_order("listings", "status")
    )
    spans = (
        imports.select("store_name", "sku_id", "selling_price", "status", F.col("imported_at").alias("_from"))
        .withColumn("_until", F.lead("_from").over(listing))
        .filter((F.col("status") == "ACTIVE") & F.col("selling_price").isNotNull())
    )
    newest = orders.agg(F.max("order_time")).scalar()
    days = (
        spans.withColumn("_end", F.coalesce("_until", F.greatest("_from", newest)))
        .groupBy("store_name", "sku_id", "selling_price")
        .agg((F.sum(F.unix_micros("_end") - F.unix_micros("_from")) / F.lit(float(DAY_MICROS))).alias("days"))
    )
    sold = (
        completed_lines(orders)
        .groupBy(F.col("store_name").alias("_store"), F.col("sku_id").alias("_sku"), "order_time")
        .agg(F.sum(F.coalesce("sold_qty", F.lit(0))).alias("_units"))
    )
    in_span = (F.col("order_time") >= F.col("_from")) & (F.col("_until").isNull() | (F.col("order_time") < F.col("_until")))
    units = (
        sold.join(spans, (F.col("_store") == F.col("store_name")) & (F.col("_sku") == F.col("sku_id")) & in_span)
        .groupBy("store_name", "sku_id", "selling_price")
        .agg(F.sum("_units").alias("_units"))
    )
    return days.join(units, ["store_name", "sku_id", "selling_price"], "left").select(
        "store_name",
        "sku_id",
        "selling_price",
        "days",
        F.coalesce("_units", F.lit(0)).cast("bigint").alias("units"),
        F.try_divide(F.coalesce("_units", F.lit(0)).cast("double"), F.col("days")).alias("units_per_day"),
    )


def demand_forecast(orders: DataFrame, fade: float = 0.85) -> DataFrame:
    """Weekly units of every SKU: the last four complete weeks as a test, and the four weeks after them.

    The forecast is the mean of a SKU's past weeks, each weighing ``fade`` times the week after it, since its first
    sale or over four weeks at least. Test weeks are forecast from the weeks before the test alone; ``units`` is NULL
    for weeks to come. SKUs without a sale in a complete week have no rows, nor has anything before there are
    eight complete weeks.

    Each SKU needs only sums with fixed weights, so its history is never gathered in one place.
    """
    weeks = materialize(
        completed_lines(orders)
        .groupBy("sku_id", F.to_date(F.date_trunc("week", "complete_time")).alias("week"))
        .agg(F.sum(F.coalesce("sold_qty", F.lit(0))).cast("bigint").alias("units"), F.max("complete_time").alias("newest"))
    )
    last_complete = weeks.agg(F.date_sub(F.to_date(F.date_trunc("week", F.max("newest"))), 7)).scalar()
    sold = weeks.filter(F.col("sku_id").isNotNull())
    first = sold.agg(F.min("week")).scalar()
    past = (
        sold.withColumns({"_last": last_complete, "_first": first})
        .filter((F.col("week") <= F.col("_last")) & (F.date_diff("_last", "_first") >= 7 * (2 * WEEKS - 1)))
        .withColumn("_age", (F.date_diff("_last", "week") / 7).cast("int"))
    )

    def faded(since: int) -> F.Column:
        """Faded sum of the weeks that are at least ``since`` weeks old."""
        return F.sum(F.when(F.col("_age") >= since, F.col("units") * F.pow(F.lit(fade), F.col("_age") - since)).otherwise(0.0))

    def mean(total: str, since: int) -> F.Column:
        known = F.greatest(F.col("_oldest") + 1 - since, F.lit(WEEKS))
        return F.greatest(F.col(total) * (1 - fade) / (1 - F.pow(F.lit(fade), known)), F.lit(0.0))

    skus = past.groupBy("sku_id", "_last").agg(
        F.max("_age").alias("_oldest"),
        faded(WEEKS).alias("_before"),
        faded(0).alias("_all"),
        *[F.sum(F.when(F.col("_age") == k, F.col("units")).otherwise(0)).alias(f"_sold_{k}") for k in range(WEEKS)],
    )
    tested = [(-k, F.col(f"_sold_{k}"), mean("_before", WEEKS)) for k in range(WEEKS)]
    coming = [(k + 1, F.lit(None).cast("bigint"), mean("_all", 0)) for k in range(WEEKS)]
    rows = F.array(
        *[
            F.struct(F.date_add("_last", 7 * k).alias("week_start"), units.alias("units"), forecast.alias("forecast_units"))
            for k, units, forecast in tested + coming
        ]
    )
    return skus.select("sku_id", F.inline(rows))
