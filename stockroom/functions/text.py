"""Text expressions: display labels, match keys, title normalisation, stripping."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PREFIX_LENGTH = 18

# Runs of Unicode letters and digits, and runs of everything else.
_WORD_OR_GAP = r"[\p{L}\p{N}]+|[^\p{L}\p{N}]+"
# Unicode whitespace (what Python's str.isspace accepts) at either end of a string.
_SPACE_CLASS = r"[\s\x{1C}-\x{1F}\x{85}\p{Z}]"
_OUTER_SPACE = f"^{_SPACE_CLASS}+|{_SPACE_CLASS}+$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def display_label(title: str | Column) -> Column:
    """Title case with every non-alphanumeric character as a word break.

    In each run of letters and digits the first character is upper-cased and the
    rest lower-cased; other characters are kept ('usb-c men's' -> 'Usb-C Men'S').
    """
    t = _col(title)
    runs = F.regexp_extract_all(t, F.lit(f"({_WORD_OR_GAP})"), 1)
    cased = F.transform(
        runs,
        lambda r: F.when(
            r.rlike(r"^[\p{L}\p{N}]"),
            F.concat(F.upper(F.substring(r, 1, 1)), F.lower(F.substring(r, 2, 1 << 30))),
        ).otherwise(r),
    )
    return F.when(t.isNull(), F.lit(None).cast("string")).otherwise(F.array_join(cased, ""))


def supplier_match_key(title: str | Column, length: int = PREFIX_LENGTH) -> Column:
    """Supplier side of the lossy match key: spaces trimmed, first 18 characters, lower-cased."""
    return F.lower(F.left(F.trim(_col(title)), F.lit(length)))


def listing_match_key(title: str | Column, length: int = PREFIX_LENGTH) -> Column:
    """Listing side of the match key: the first word and the space after it dropped
    (empty without a space), then as the supplier key. The first word is usually the
    brand, but it is dropped whatever it is."""
    t = _col(title)
    pos = F.instr(t, " ")
    rest = F.when(pos > 0, F.substring(t, pos + 1, 1 << 30)).otherwise(F.lit(""))
    return F.lower(F.left(F.trim(rest), F.lit(length)))


def normalize_title(title: str | Column) -> Column:
    """Lower-case, each run outside a-z and 0-9 to one space, trimmed; NULL gives ''."""
    t = F.lower(F.coalesce(_col(title), F.lit("")))
    return F.trim(F.regexp_replace(t, r"[^a-z0-9]+", " "))


def title_tokens(norm_title: str | Column) -> Column:
    """Distinct words of a normalised title, sorted in binary order ([] for '')."""
    n = _col(norm_title)
    return F.when(n == "", F.array().cast("array<string>")).otherwise(F.array_sort(F.array_distinct(F.split(n, " "))))


def strip_all(value: str | Column) -> Column:
    """Remove leading and trailing Unicode whitespace, as Python's str.strip does."""
    return F.regexp_replace(_col(value), _OUTER_SPACE, "")


def contains_brand(title: str | Column, brand: str) -> Column:
    """True when the lower-cased title holds the brand anywhere."""
    return F.lower(_col(title)).contains(brand.lower())
