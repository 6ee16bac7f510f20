"""URL expressions: resolve against a base, path slug, query parameter, product key."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stockroom.functions.text import strip_all

_SCHEME = r"^[A-Za-z][A-Za-z0-9+.\-]*:"


def resolve(href: Column, base: str) -> Column:
    """Absolute URL of ``href`` against a site root ``base`` ('' stays '').

    Absolute URLs stay; '//host/x' takes the base's scheme; '/x', '?q' and '#f' hang
    off the base; a bare relative path is joined with '/'. Dot segments are kept as
    written.
    """
    base = base.rstrip("/")
    scheme = base.split(":", 1)[0]
    return (
        F.when(href.isNull() | (href == ""), F.lit(""))
        .when(href.rlike(_SCHEME), href)
        .when(href.startswith("//"), F.concat(F.lit(f"{scheme}:"), href))
        .when(href.startswith("/") | href.startswith("?") | href.startswith("#"), F.concat(F.lit(base), href))
        .otherwise(F.concat(F.lit(base + "/"), href))
    )


def url_path(url: Column) -> Column:
    """The path of an absolute URL (scheme, host, query and fragment removed)."""
    return F.regexp_extract(url, r"^(?:[A-Za-z][A-Za-z0-9+.\-]*:)?(?://[^/?#]*)?([^?#]*)", 1)


def product_slug(url: Column) -> Column:
    """Segment after '/product/' up to the next '/', else the path without outer slashes."""
    path = url_path(url)
    pos = F.instr(path, "/product/")
    after = F.regexp_replace(F.substring(path, pos + 9, 1 << 30), r"^/+|/+$", "")
    return F.when(pos > 0, F.split_part(after, F.lit("/"), F.lit(1))).otherwise(
        F.regexp_replace(path, r"^/+|/+$", "")
    )


def _decode(text: Column) -> Column:
    return F.coalesce(F.try_url_decode(text), F.regexp_replace(text, r"\+", " "))


def query_value(href: Column, name: str) -> Column:
    """First non-blank value of query parameter ``name``, decoded; '' when absent."""
    query = F.regexp_extract(href, r"\?([^#]*)", 1)
    pairs = F.filter(
        F.split(query, "&"),
        lambda p: (F.instr(p, "=") > 0)
        & (_decode(F.substring_index(p, "=", 1)) == name)
        & (F.length(F.substring(p, F.instr(p, "=") + 1, 1 << 30)) > 0),
    )
    first = F.get(pairs, 0)
    return F.coalesce(_decode(F.substring(first, F.instr(first, "=") + 1, 1 << 30)), F.lit(""))


def product_key(ean: Column, model: Column, slug: Column, url: Column) -> Column:
    """Supplier identity: 'ean:', 'model:' or 'slug:' plus the first non-blank of those
    (stripped), else 'url_hash:' plus 16 hex digits of the SHA-1 of the stripped,
    lower-cased URL."""
    def clean(c: Column) -> Column:
        return F.coalesce(strip_all(c), F.lit(""))

    digest = F.substring(F.sha1(F.lower(clean(url)).cast("binary")), 1, 16)
    return (
        F.when(clean(ean) != "", F.concat(F.lit("ean:"), clean(ean)))
        .when(clean(model) != "", F.concat(F.lit("model:"), clean(model)))
        .when(clean(slug) != "", F.concat(F.lit("slug:"), clean(slug)))
        .otherwise(F.concat(F.lit("url_hash:"), digest))
    )
