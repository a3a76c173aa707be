"""Small scalar helpers as column expressions: conversions, categories, formats, names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from larder.sources.tables import epoch_to_timestamp

__all__ = ["epoch_to_timestamp", "percentage_change", "threshold_category", "currency", "sanitize_name",
           "dataset_key", "looks_like_email", "display_name", "to_number"]


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def percentage_change(old, new) -> Column:
    """100 x (new - old) / old; null when the base is 0 or null (no division error)."""
    o, n = _c(old), _c(new)
    return F.try_divide((n - o) * 100.0, o)


def threshold_category(value, thresholds=(50, 70, 90)) -> Column:
    """'poor' below the first threshold, then 'fair', 'good', 'excellent'."""
    v = _c(value)
    low, mid, high = thresholds
    return (F.when(v >= high, "excellent").when(v >= mid, "good").when(v >= low, "fair")
            .when(v.isNotNull(), "poor"))


def currency(value, code: str = "DKK") -> Column:
    """'DKK 1,250.50' style amount text."""
    return F.concat(F.lit(code + " "), F.format_number(_c(value), 2))


def sanitize_name(name) -> Column:
    """Lower case, each run of characters outside [a-z0-9_-] to one '-', leading/trailing '-' removed, 64 chars."""
    s = F.regexp_replace(F.lower(_c(name)), "[^a-z0-9_-]+", "-")
    s = F.regexp_replace(s, "^-+|-+$", "")
    return F.substring(s, 1, 64)


def dataset_key(name) -> Column:
    """Dataset key from a file or table name: lower case, without '.csv' and punctuation.

    Blanks, hyphens and underscores inside the name stay; a missing name gives an empty key.
    """
    s = F.regexp_replace(F.lower(F.coalesce(_c(name), F.lit(""))), r"\.csv$", "")
    return F.regexp_replace(F.regexp_replace(s, r"[^a-z0-9_\s-]", ""), r"^\s+|\s+$", "")


def looks_like_email(text) -> Column:
    """Has an '@' and a '.' in the part after it."""
    t = _c(text)
    return F.coalesce(t.contains("@") & F.split(t, "@", 2)[1].contains("."), F.lit(False))


def display_name(name, item_id) -> Column:
    """The name, or 'Item <id>' when missing."""
    return F.coalesce(_c(name), F.concat(F.lit("Item "), _c(item_id).cast("string")))


def to_number(text) -> Column:
    """Text to a finite double; anything else (including NaN and infinities) null."""
    d = _c(text).try_cast("double")
    return F.when(~F.isnan(d) & (F.abs(d) != float("inf")), d)
