"""Repair stored listings from their kept source rows, once the loader has learnt a new column name."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockroom.functions import values as V
from stockroom.functions.sheets import INVENTORY_ALIASES, INVENTORY_MONEY
from stockroom.functions.text import strip_all

EXTRA_ALIASES = {"selling_price": ("price_kes",)}


def _first(payload: Column, names: Sequence[str]) -> Column:
    return F.coalesce(*[F.try_element_at(payload, F.lit(name)) for name in names])


def reread_listings(listings: DataFrame, extra_aliases: Mapping[str, Sequence[str]] = EXTRA_ALIASES) -> DataFrame:
    """Stored listings with the fields of ``extra_aliases`` read anew from ``raw_payload``, and whether a row ``_changed``.

    The new column names count after a field's existing ones: where an older column holds a value, even an unreadable
    one, the stored field stays. So it does where the new cell can't be read. Reading twice changes nothing more.
    """
    payload = F.from_json("raw_payload", "map<string,string>")
    fields, changed = {}, F.lit(False)
    for field, names in extra_aliases.items():
        text = _first(F.col("_payload"), names)
        value = V.clean_money(text).cast("decimal(24,6)") if field in INVENTORY_MONEY else strip_all(text)
        use = _first(F.col("_payload"), INVENTORY_ALIASES[field]).isNull() & value.isNotNull()
        fields[field] = F.when(use, value).otherwise(F.col(field))
        changed = changed | (use & ~value.eqNullSafe(F.col(field)))
    return listings.withColumn("_payload", payload).withColumns({**fields, "_changed": changed}).drop("_payload")


def refill_listings(listings: DataFrame, output: str, extra_aliases: Mapping[str, Sequence[str]] = EXTRA_ALIASES) -> DataFrame:
    """Write the repaired table to the new folder ``output`` and return the rows that changed, with their new values."""
    repaired = reread_listings(listings, extra_aliases)
    repaired.drop("_changed").write.parquet(output)
    return repaired.filter("_changed").select("store_name", "imported_at", "listing_id", "sku_id", "title", "selling_price")
