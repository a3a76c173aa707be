"""Shelf-life estimate from item title and type keywords."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Keyword rules, tried in this order; the first rule with a matching substring
# wins.  (field, keywords, shelf-life days).  Items matching none get 14 days.
SHELF_LIFE_RULES = (
    ("title", ("milk", "cream", "yogurt", "cheese", "salad", "sandwich", "fresh", "juice",
               "smoothie"), 3),
    ("title", ("bread", "pastry", "cake", "muffin", "croissant", "coffee", "latte",
               "cappuccino"), 7),
    ("type", ("packaged", "canned", "bottled"), 30),
    ("type", ("frozen", "dry", "grain", "pasta", "rice"), 90),
    ("type", ("beverage", "snack", "condiment"), 60),
)
DEFAULT_SHELF_LIFE = 14


def estimated_shelf_life(title: Column | str = "title", item_type: Column | str = "type") -> Column:
    """Shelf life in days guessed from keywords (case-insensitive substring match)."""
    fields = {
        "title": F.lower(F.coalesce(F.col(title) if isinstance(title, str) else title, F.lit(""))),
        "type": F.lower(F.coalesce(F.col(item_type) if isinstance(item_type, str) else item_type,
                                   F.lit(""))),
    }
    expr = None
    for field, words, days in SHELF_LIFE_RULES:
        cond = reduce(lambda a, b: a | b, [fields[field].contains(w) for w in words])
        expr = F.when(cond, F.lit(days)) if expr is None else expr.when(cond, F.lit(days))
    return expr.otherwise(F.lit(DEFAULT_SHELF_LIFE))


def shelf_life_or_estimate(shelf: str = "shelf_life_days", title: str = "title",
                           item_type: str = "type") -> Column:
    return F.coalesce(F.col(shelf), estimated_shelf_life(title, item_type)).cast("int")
