"""Suggest a supplier product for each marketplace listing by fuzzy title match.

The score is the token-set similarity of normalised titles (see
``stockroom.functions.similarity``). Work happens on distinct normalised titles only:
many listings and products share a title, and the best match of a title does not
depend on which listing carries it.

Titles are compared in two steps, each a similarity join of blocks in which one cogrouped task scores pairs in
vectorised batches and emits only the best product per listing:

* An index from tokens to titles brings together those that share a token; a hot token is split into several blocks.
  This finds every score of 100 and nearly all best matches. ``best_title_match_blocked`` stops here.
* For ``best_title_match``, listings below 100 then meet the products that share no token with them, block against block.
  What the first step found is the score to beat.

In both steps only pairs whose letters allow a score as high as the best one known are scored in full, a few in a hundred.
No task holds more than about two blocks, whatever the skew of the titles, and no pair is ever materialised as a row.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockroom.functions.similarity import best_matches
from stockroom.functions.text import normalize_title, title_tokens
from stockroom.operators.snapshots import current_listings, latest_products
from stockroom.session import materialize

DEFAULT_BLOCK = 1024

_CELL_RESULT = "listing_norm string, score double, first_key string, representative_key string, supplier_norm string"


def normalize_titles(*titles: DataFrame) -> DataFrame:
    """Every distinct title of the given single-column frames, normalised and tokenised."""
    frames = [t.select(F.col(t.columns[0]).alias("title")) for t in titles]
    union = frames[0]
    for other in frames[1:]:
        union = union.unionByName(other)
    return union.distinct().select(
        "title",
        normalize_title("title").alias("norm_title"),
        title_tokens(normalize_title("title")).alias("tokens"),
    )


def distinct_titles(products: DataFrame) -> DataFrame:
    """One candidate per normalised title of the current products.

    The current row of each product is chosen first, then NULL and '' titles are
    dropped. The representative of a group is its largest key; ties between groups
    go to the group with the smallest key (``first_key``).
    """
    current = latest_products(products).filter(F.coalesce(F.col("title"), F.lit("")) != "")
    return (
        current.select("source_product_key", normalize_title("title").alias("norm_title"))
        .groupBy("norm_title")
        .agg(
            F.max("source_product_key").alias("representative_key"),
            F.min("source_product_key").alias("first_key"),
            F.count(F.lit(1)).alias("product_count"),
        )
    )


def _best_in_cell(left: pd.DataFrame, right: pd.DataFrame, sharing: bool) -> pd.DataFrame:
    """The best product of a cell for each of its listing titles, among those that share a token or among the rest."""
    # A title is in a cell once for each of its tokens that belong there.
    left = left.drop_duplicates("norm_title")
    right = right.drop_duplicates("norm_title").sort_values("first_key", kind="stable")
    if left.empty or right.empty:
        left, best, top = left.iloc[:0], np.empty(0, np.int64), np.empty(0)
    else:
        # The first maximum has the smallest first_key among ties.
        best, top, _ = best_matches([list(t) for t in left["tokens"]], [list(t) for t in right["tokens"]], sharing, left["floor"].to_numpy())
    hit = top >= 0
    found = right.iloc[best[hit]]
    return pd.DataFrame(
        {
            "listing_norm": left["norm_title"].to_numpy()[hit],
            "score": top[hit],
            "first_key": found["first_key"].to_numpy(),
            "representative_key": found["representative_key"].to_numpy(),
            "supplier_norm": found["norm_title"].to_numpy(),
        }
    )


def _reduce(scored: DataFrame) -> DataFrame:
    """Each listing title's best over all cells: highest score, then smallest first_key."""
    order = F.struct((-F.col("score")).alias("neg_score"), "first_key", "representative_key", "supplier_norm")
    best = scored.groupBy("listing_norm").agg(F.min(order).alias("m"))
    return best.select("listing_norm", (-F.col("m.neg_score")).alias("score"), "m.first_key", "m.representative_key", "m.supplier_norm")


def _blocks(df: DataFrame, block_size: int) -> Column:
    """ceil(rows / block_size), at least 1, as a scalar subquery run once."""
    return df.agg(F.greatest(F.ceil(F.count(F.lit(1)) / F.lit(block_size)), F.lit(1)).cast("int")).scalar()


def _all_pairs(listing_side: DataFrame, group_side: DataFrame, block_size: int) -> DataFrame:
    """Every listing title against every product title that shares no token with it, block against block.

    Each side is hashed into ceil(n / block_size) blocks. A listing row is copied to
    every product block and a product row to every listing block, so each (lb, gb)
    task holds one block of each side; the block counts are scalar subqueries.
    """
    lblocks = _blocks(listing_side, block_size)
    gblocks = _blocks(group_side, block_size)
    left = listing_side.select(
        F.pmod(F.xxhash64("norm_title"), lblocks).cast("int").alias("lb"),
        F.explode(F.sequence(F.lit(0), gblocks - 1)).alias("gb"),
        "norm_title",
        "tokens",
        "floor",
    )
    right = group_side.select(
        F.explode(F.sequence(F.lit(0), lblocks - 1)).alias("lb"),
        F.pmod(F.xxhash64("norm_title"), gblocks).cast("int").alias("gb"),
        "norm_title",
        "tokens",
        "first_key",
        "representative_key",
    )
    scored = left.groupBy("lb", "gb").cogroup(right.groupBy("lb", "gb")).applyInPandas(
        lambda l_, r_: _best_in_cell(l_, r_, sharing=False), _CELL_RESULT
    )
    return _reduce(scored)


def _token_pairs(listing_side: DataFrame, group_side: DataFrame, block_size: int) -> DataFrame:
    """Listing and product titles that share a token, cell by cell.

    Rows are exploded by token (``cell_key``). A token with more than block_size
    rows on a side is split into hashed blocks, as in ``_all_pairs``; the per-token
    counts come from one join on the token. Tokens are hashed into buckets of about
    block_size listing rows, so one task handles many small tokens at once and no
    task holds more than about one block of each side per token.
    """
    nl = listing_side.groupBy("cell_key").agg(F.count(F.lit(1)).alias("nl"))
    ng = group_side.groupBy("cell_key").agg(F.count(F.lit(1)).alias("ng"))
    sizes = nl.join(ng, "cell_key").select(
        "cell_key",
        F.ceil(F.col("nl") / F.lit(block_size)).cast("int").alias("lblocks"),
        F.ceil(F.col("ng") / F.lit(block_size)).cast("int").alias("gblocks"),
    )
    buckets = _blocks(listing_side, block_size)
    bucket = F.pmod(F.xxhash64("cell_key"), buckets).cast("int").alias("bucket")
    left = listing_side.join(sizes, "cell_key").select(
        bucket,
        F.pmod(F.xxhash64("norm_title"), F.col("lblocks")).cast("int").alias("lb"),
        F.explode(F.sequence(F.lit(0), F.col("gblocks") - 1)).alias("gb"),
        "norm_title",
        "tokens",
        F.lit(0.0).alias("floor"),
    )
    right = group_side.join(sizes, "cell_key").select(
        bucket,
        F.explode(F.sequence(F.lit(0), F.col("lblocks") - 1)).alias("lb"),
        F.pmod(F.xxhash64("norm_title"), F.col("gblocks")).cast("int").alias("gb"),
        "norm_title",
        "tokens",
        "first_key",
        "representative_key",
    )
    keys = ["bucket", "lb", "gb"]
    scored = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(
        lambda l_, r_: _best_in_cell(l_, r_, sharing=True), _CELL_RESULT
    )
    return _reduce(scored)


def _listing_titles(current: DataFrame) -> DataFrame:
    norms = current.select(normalize_title("title").alias("norm_title")).distinct()
    return norms.select("norm_title", title_tokens("norm_title").alias("tokens"))


def _group_titles(groups: DataFrame) -> DataFrame:
    return groups.select("norm_title", title_tokens("norm_title").alias("tokens"), "first_key", "representative_key")


def _attach(current: DataFrame, best: DataFrame) -> DataFrame:
    keyed = current.select("store_name", "sku_id", normalize_title("title").alias("listing_norm_title"))
    joined = keyed.join(best, keyed["listing_norm_title"] == best["listing_norm"], "left")
    return joined.select(
        "store_name",
        "sku_id",
        "listing_norm_title",
        F.col("representative_key").alias("source_product_key"),
        F.col("supplier_norm").alias("supplier_norm_title"),
        F.coalesce("score", F.lit(0.0)).alias("confidence_score"),
    )


def _sharing_pairs(lt: DataFrame, gt: DataFrame, block_size: int) -> DataFrame:
    """The best product for each listing title among those that share a token with it."""
    return _token_pairs(lt.withColumn("cell_key", F.explode("tokens")), gt.withColumn("cell_key", F.explode("tokens")), block_size)


def best_title_match(products: DataFrame, listings: DataFrame, block_size: int = DEFAULT_BLOCK) -> DataFrame:
    """Exact best supplier product for every current listing (per store and SKU).

    Highest score wins, even 0; among equal scores the group with the smallest
    ``first_key``. Product columns are NULL only when no product has a title.
    """
    current = current_listings(listings)
    lt = materialize(_listing_titles(current))
    gt = materialize(_group_titles(distinct_titles(products)))
    sharing = materialize(_sharing_pairs(lt, gt, block_size))
    # A product that contains a title's tokens, or is contained, shares them: nothing else reaches 100.
    floors = sharing.select(F.col("listing_norm").alias("norm_title"), F.col("score").alias("floor"))
    rest = lt.join(floors, "norm_title", "left").withColumn("floor", F.coalesce("floor", F.lit(0.0))).where("floor < 100")
    return _attach(current, _reduce(sharing.union(_all_pairs(materialize(rest), gt, block_size))))


def best_title_match_blocked(products: DataFrame, listings: DataFrame, block_size: int = DEFAULT_BLOCK) -> DataFrame:
    """Approximate best match that only scores products sharing a token with the listing.

    The reported score is always the true score of the reported pair and never above
    the exact best. It equals the exact best whenever a best-scoring product shares a
    token with the listing. Listings sharing no token get NULL products and score 0.
    """
    current = current_listings(listings)
    lt = materialize(_listing_titles(current))
    gt = materialize(_group_titles(distinct_titles(products)))
    return _attach(current, _sharing_pairs(lt, gt, block_size))


def suggestion_accuracy(suggestions: DataFrame, identity: DataFrame, products: DataFrame) -> DataFrame:
    """How often suggested products agree with the reviewed mapping, by score in bands of ten.

    ``suggestions`` is a best_title_match result and ``identity`` the resolve_sku_identity result. Listings without a reviewed
    product among ``products`` are left out. ``accuracy_from_here`` covers a band and all higher ones.
    """
    known = products.select("source_product_key").distinct()
    reviewed = identity.join(known, "source_product_key", "left_semi").select(
        "store_name", "sku_id", F.col("source_product_key").alias("_reviewed")
    )
    judged = (
        suggestions.join(reviewed, ["store_name", "sku_id"])
        .groupBy("store_name", "sku_id")
        .agg(
            F.first("confidence_score").alias("_score"),
            F.max(F.coalesce(F.col("source_product_key") == F.col("_reviewed"), F.lit(False))).alias("_correct"),
        )
    )
    bands = judged.groupBy((F.floor(F.col("_score") / 10) * 10).cast("int").alias("score_band")).agg(
        F.count(F.lit(1)).alias("listings"), F.count_if("_correct").alias("correct")
    )
    # There are eleven bands at most.
    upwards = Window.orderBy(F.col("score_band").desc())
    return bands.withColumns(
        {
            "accuracy": F.col("correct") / F.col("listings"),
            "accuracy_from_here": F.sum("correct").over(upwards) / F.sum("listings").over(upwards),
        }
    )


class EmptyInput(ValueError):
    """Raised when the review has nothing to match from or to."""


def mapping_review(products: DataFrame, listings: DataFrame, block_size: int = DEFAULT_BLOCK) -> DataFrame:
    """Review table: one suggested supplier product per current listing, for a person to confirm.

    Fails when there are no supplier products or no current listings. Supplier
    fields come from the suggested product's latest row, with its stored title.
    """
    current = current_listings(listings)
    if products.isEmpty() or current.isEmpty():
        raise EmptyInput("mapping review needs supplier products and current listings")
    match = best_title_match(products, listings, block_size)
    supplier = latest_products(products).select(
        F.col("source_product_key").alias("_product_key"),
        F.col("title").alias("supplier_title"),
        F.col("product_url").alias("supplier_url"),
        F.col("price_now_num").alias("supplier_price_now"),
        F.col("stock_status").alias("supplier_stock_status"),
    )
    rows = current.join(match, ["store_name", "sku_id"], "left")
    rows = rows.join(supplier, rows["source_product_key"] == supplier["_product_key"], "left")
    return rows.select(
        F.lit("TODO").alias("review_status"),
        F.coalesce(F.col("confidence_score"), F.lit(0.0)).alias("confidence_score"),
        F.lit("FUZZY_TITLE").alias("suggested_match_method"),
        "store_name",
        "listing_id",
        "sku_id",
        "vendor_product_id",
        F.col("title").alias("listing_title"),
        "listing_url",
        F.col("selling_price").alias("listing_selling_price"),
        F.col("status").alias("listing_status"),
        "source_product_key",
        "supplier_title",
        "supplier_url",
        "supplier_price_now",
        "supplier_stock_status",
        F.lit("").alias("notes"),
    )


def export_review_csv(review: DataFrame, path: str) -> None:
    """Write the review as CSV with a header, highest score first.

    Quotes are doubled, spaces kept and empty text written bare, as spreadsheet
    tools expect. The output is a folder of part files in score order.
    """
    (
        review.orderBy(
            F.col("confidence_score").desc(), F.col("store_name").asc_nulls_first(), F.col("sku_id").asc_nulls_first()
        )
        .write.mode("overwrite")
        .option("header", True)
        .option("escape", '"')
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )

