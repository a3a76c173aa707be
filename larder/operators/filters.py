"""Row filters used across the jobs, written so they reach the Parquet scan where possible."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

AT_RISK = ("critical", "high", "medium")


def active_merchants(places: DataFrame) -> DataFrame:
    """Places that are still under contract (no termination date)."""
    return places.where(F.col("termination_date").isNull())


def date_range(df: DataFrame, column: str, start=None, end=None) -> DataFrame:
    """Rows whose date lies in [start, end] (either bound optional)."""
    c = F.col(column)
    if start is not None:
        df = df.where(c >= F.lit(start).cast("date"))
    if end is not None:
        df = df.where(c <= F.lit(end).cast("date"))
    return df


def last_n_days(df: DataFrame, column: str, days: int) -> DataFrame:
    """Rows within ``days`` of the table's latest date (one-row max, broadcast)."""
    latest = df.agg(F.max(column).alias("_latest"))
    return (df.crossJoin(F.broadcast(latest))
            .where(F.col(column) >= F.date_sub(F.col("_latest"), days)).drop("_latest"))


def at_risk(priority: DataFrame) -> DataFrame:
    """Risk rows in the critical, high or medium category (case and blanks ignored)."""
    return priority.where(F.lower(F.trim(F.col("risk_category"))).isin(*AT_RISK))


def positive_quantity(df: DataFrame, column: str) -> DataFrame:
    return df.where(F.col(column) > 0)


def resolve_dataset(registry: DataFrame, columns: list[str], threshold: float = 0.6) -> DataFrame:
    """Registry rows whose columns overlap the given columns by more than ``threshold``,
    best match first (overlap = shared columns / registry columns)."""
    given = F.array(*[F.lit(c.strip().lower()) for c in columns])
    cols = F.transform("columns", lambda c: F.lower(c))
    overlap = F.size(F.array_intersect(cols, given)) / F.greatest(F.size(cols), F.lit(1))
    return (registry.withColumn("overlap", overlap).where(F.col("overlap") > threshold)
            .withColumn("missing_columns", F.array_except(cols, given))
            .orderBy(F.desc("overlap"), "table_name"))


def fields_to_columns(rows: DataFrame, fields: str = "fields") -> DataFrame:
    """Key-value maps to a wide table: one column per distinct key.

    The distinct key list is collected from the data (it is the set of column
    names, bounded by what users paste), then every map is projected onto it.
    """
    keys = sorted(r["k"] for r in rows.select(F.explode(F.map_keys(fields)).alias("k")).distinct().collect())
    others = [c for c in rows.columns if c != fields]
    return rows.select(*others, *[F.col(fields)[k].alias(k) for k in keys])


def forecast_items_only(inventory: DataFrame, forecast: DataFrame) -> DataFrame:
    """Inventory rows whose item has a forecast (semi-join; the forecast side is not widened)."""
    return inventory.join(forecast.select("item_id"), "item_id", "left_semi")
