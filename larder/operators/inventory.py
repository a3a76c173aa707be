"""Stock operators: movement-based stock, report snapshots, expiry and reorder views.

Global scalars (latest report date, catalog counts) are computed as one-row
aggregates and attached with a broadcast cross join of that single row, never
with an unpartitioned window that would pull a whole table into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.functions.shelf_life import estimated_shelf_life, shelf_life_or_estimate

DEFAULT_UNIT_COST = 30.0
DEFAULT_DAYS_IN_STOCK = 3


def _z(c: str):
    return F.coalesce(F.col(c), F.lit(0.0))


def shelf_life_estimate(items: DataFrame) -> DataFrame:
    """Every catalog row's shelf life: given, or estimated from title and type keywords."""
    return items.select(
        F.col("id").alias("item_id"), shelf_life_or_estimate().alias("shelf_life_days"),
        F.when(F.col("shelf_life_days").isNotNull(), "given").otherwise("estimated").alias("source"))


def managed_items(items: DataFrame) -> DataFrame:
    return items.where(F.col("manage_inventory") == 1)


def stock_from_movements(items: DataFrame, invoices: DataFrame, lines: DataFrame) -> DataFrame:
    """Purchased minus sold per managed catalog row, floored at 0 and rounded half-even."""
    bought = (invoices.where(F.col("item_id").isNotNull()).groupBy("item_id")
              .agg(F.sum(_z("quantity")).alias("total_purchased"),
                   F.avg("unit_price").alias("avg_purchase_cost")))
    sold = (lines.where(F.col("item_id").isNotNull()).groupBy("item_id")
            .agg(F.sum(_z("quantity")).alias("total_sold")))
    m = (managed_items(items).select(F.col("id").alias("item_id"))
         .join(bought, "item_id", "left").join(sold, "item_id", "left"))
    purchased = F.coalesce(F.col("total_purchased"), F.lit(0.0))
    sold_q = F.coalesce(F.col("total_sold"), F.lit(0.0))
    stock = F.bround(F.greatest(purchased - sold_q, F.lit(0.0)), 0).cast("long")
    cost = F.coalesce(F.col("avg_purchase_cost"), F.lit(DEFAULT_UNIT_COST))
    return m.select("item_id", purchased.alias("total_purchased"), sold_q.alias("total_sold"),
                    stock.alias("current_stock"), cost.alias("unit_cost"),
                    (stock * cost).alias("total_value"))


def inventory_snapshot(items: DataFrame, invoices: DataFrame, lines: DataFrame) -> DataFrame:
    """Canonical inventory for the decisions: movement stock plus catalog attributes."""
    stock = stock_from_movements(items, invoices, lines).dropDuplicates(["item_id"])
    cat = managed_items(items).select(
        F.col("id").alias("item_id"), F.col("title").alias("item_name"),
        F.col("price").alias("catalog_price"), shelf_life_or_estimate().alias("shelf_life_days"))
    j = cat.join(stock, "item_id", "left")
    days_in = F.lit(DEFAULT_DAYS_IN_STOCK)
    return j.select(
        "item_id", "item_name", F.col("current_stock").alias("quantity_on_hand"), "unit_cost",
        F.coalesce(F.col("catalog_price"), F.col("unit_cost") / 0.6).alias("price"),
        "total_value", "shelf_life_days", days_in.alias("days_in_stock"),
        F.greatest(F.col("shelf_life_days") - days_in, F.lit(0)).alias("days_until_expiration"),
        F.lit(10.0).alias("reorder_point"), F.lit(50.0).alias("reorder_quantity"),
        F.lit(0.0).alias("stock_variance_rate"))


def latest_report_rows(reports: DataFrame) -> DataFrame:
    """Report rows dated on the greatest report_date (one-row max, broadcast)."""
    latest = reports.agg(F.max("report_date").alias("_latest"))
    return (reports.join(F.broadcast(latest), F.col("report_date") == F.col("_latest"))
            .drop("_latest"))


def managed_set(items: DataFrame) -> DataFrame:
    """Managed catalog rows, or every row when managed ones are too sparse to be real."""
    counts = items.agg(F.count_if(F.col("manage_inventory") == 1).alias("_n_managed"),
                       F.count(F.lit(1)).alias("_n_rows"))
    sparse = F.col("_n_managed") < F.greatest(F.lit(5.0), 0.01 * F.col("_n_rows"))
    return (items.crossJoin(F.broadcast(counts))
            .where((F.col("manage_inventory") == 1) | sparse)
            .drop("_n_managed", "_n_rows"))


def latest_stock_snapshot(reports: DataFrame, items: DataFrame,
                          with_estimate: bool = False) -> DataFrame:
    """Stock counts of managed items on the latest report date, exact repeats once.

    ``with_estimate`` adds ``_shelf_estimate`` (given or keyword-estimated shelf
    life) for the expiry views built on top of the snapshot.
    """
    rows = latest_report_rows(reports).dropDuplicates()
    cat = managed_set(items).select(F.col("id").alias("item_id"), "title",
                                    F.col("shelf_life_days").alias("cat_shelf"),
                                    F.col("type").alias("cat_type"))
    out = (rows.join(cat, "item_id")
           .select("report_date", "location_id", "item_id", "title", "quantity_on_hand",
                    "unit_cost", "total_value", "variance", "days_in_stock", "expiry_date",
                    F.col("cat_shelf").alias("shelf_life_days"),
                    F.coalesce(F.col("cat_shelf"), estimated_shelf_life("title", "cat_type"))
                    .alias("_shelf_estimate")))
    return out if with_estimate else out.drop("_shelf_estimate")


def estimated_stock(items: DataFrame, daily: DataFrame) -> DataFrame:
    """Deterministic stock estimate from each managed item's average daily sales."""
    avg = daily.groupBy("item_id").agg(F.avg("quantity_sold").alias("avg_daily_sales"))
    j = managed_items(items).select(F.col("id").alias("item_id")).join(avg, "item_id", "left")
    a = F.col("avg_daily_sales")
    stock = F.greatest(F.bround(F.coalesce(a, F.lit(5.0)) * 10.5, 0), F.lit(0.0)).cast("long")
    return j.select("item_id", "avg_daily_sales", stock.alias("current_stock"),
                    F.coalesce(3 * a, F.lit(10.0)).alias("reorder_point"),
                    F.coalesce(7 * a, F.lit(50.0)).alias("reorder_quantity"))


def stock_kpis(stock: DataFrame) -> DataFrame:
    """Total units, items in stock, out of stock and availability percent (one row)."""
    k = stock.agg(F.sum("current_stock").alias("total_stock"),
                  F.count(F.lit(1)).alias("items"),
                  F.count_if(F.col("current_stock") > 0).alias("items_in_stock"),
                  F.count_if(F.col("current_stock") == 0).alias("out_of_stock"))
    return k.select(F.coalesce("total_stock", F.lit(0)).cast("long").alias("total_stock"), "items",
                    "items_in_stock", "out_of_stock",
                    F.when(F.col("items") > 0, 100.0 * F.col("items_in_stock") / F.col("items"))
                    .alias("availability_pct"))


def expiring_within_days(snapshot: DataFrame, threshold: int = 7) -> DataFrame:
    """Latest stock rows with at most ``threshold`` shelf days left, soonest first."""
    days_in = F.coalesce(F.col("days_in_stock"), F.lit(DEFAULT_DAYS_IN_STOCK))
    dte = F.greatest(F.col("_shelf_estimate") - days_in, F.lit(0)).cast("int")
    return (snapshot.select("location_id", "item_id", "quantity_on_hand",
                            dte.alias("days_until_expiration"))
            .where(F.col("days_until_expiration") <= threshold)
            .orderBy("days_until_expiration", "item_id", F.asc_nulls_last("location_id")))


def expiring_by_date(reports: DataFrame, days: int = 7, as_of: str | None = None) -> DataFrame:
    """Latest-report rows whose expiry date is on or before as_of + days, earliest first."""
    rows = latest_report_rows(reports).dropDuplicates()
    if as_of is None:
        limit = F.date_add(F.col("report_date"), days)
    else:
        limit = F.date_add(F.to_date(F.lit(as_of)), days)
    return (rows.where(F.col("expiry_date").isNotNull() & (F.col("expiry_date") <= limit))
            .select("location_id", "item_id", "quantity_on_hand", "expiry_date")
            .orderBy("expiry_date", "item_id", "location_id"))


def markdown_strategy(discount_percent) -> str:
    d = "a promotional" if discount_percent is None else f"{discount_percent:g}%"
    return f"Bundle near-expiry items with top sellers and apply {d} markdown."


def expiry_promotion(expiring: DataFrame, discount_percent=None, scope: str | None = None,
                     k: int = 10) -> DataFrame:
    """The k soonest-expiring rows with a markdown strategy; no rows for scope 'all'."""
    top = expiring.limit(k)
    if scope == "all":
        top = top.limit(0)
    w = Window.orderBy("expiry_date", "item_id", "location_id")
    return top.select(F.row_number().over(w).alias("rank"), "location_id", "item_id",
                      "expiry_date", F.lit(markdown_strategy(discount_percent)).alias("strategy"))


def stock_variance_trend(reports: DataFrame) -> DataFrame:
    """Count variance per location, item and report date, as a rate and as change."""
    g = (reports.where(F.col("location_id").isNotNull()).dropDuplicates()
         .groupBy("location_id", "item_id", "report_date")
         .agg(F.sum(_z("variance")).alias("variance"),
              F.sum(_z("quantity_on_hand")).alias("quantity_on_hand")))
    w = Window.partitionBy("location_id", "item_id").orderBy("report_date")
    rate = F.when(F.col("quantity_on_hand") != 0, F.col("variance") / F.col("quantity_on_hand")) \
        .otherwise(F.lit(0.0))
    return g.select("location_id", "item_id", "report_date", "variance", "quantity_on_hand",
                    rate.alias("variance_rate"),
                    (F.col("variance") - F.lag("variance").over(w)).alias("variance_change"))


def item_price_profile(items: DataFrame) -> DataFrame:
    """Price tier 1-5 from price quintile edges and clipped profit margin per catalog row."""
    edges = (items.where(F.col("price").isNotNull())
             .agg(F.percentile("price", [0.2, 0.4, 0.6, 0.8]).alias("_edges")))
    j = items.crossJoin(F.broadcast(edges))
    below = F.size(F.filter(F.array_distinct("_edges"), lambda e: e < F.col("price")))
    tier = F.when(F.col("price").isNotNull(), (1 + below).cast("int"))
    margin = F.when(F.col("price").isNotNull() & F.col("unit_cost").isNotNull() & (F.col("price") != 0),
                    F.least(F.greatest((F.col("price") - F.col("unit_cost")) / F.col("price"),
                                       F.lit(0.0)), F.lit(1.0)))
    return j.select(F.col("id").alias("item_id"), "price", tier.alias("price_tier"),
                    margin.alias("profit_margin"))


def item_search(items: DataFrame, q: str) -> DataFrame:
    """Catalog rows whose title contains ``q``, ignoring case."""
    return (items.where(F.col("title").isNotNull()
                        & F.lower("title").contains(q.lower()))
            .select(F.col("id").alias("item_id"), "title", "type"))
