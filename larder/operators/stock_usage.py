"""What happened to counted stock: explained by sales and recipes, lost, expired or soon to expire.

Usage is worked out per place, item and day before it meets the counts, so the joins and windows
here see one row per series and day, however often an item is sold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.operators.sales import dealt

SERIES = ["location_id", "item_id"]
USE_DAYS = 28


def daily_usage(daily_sales: DataFrame, consumption: DataFrame, parts: int | None = None) -> DataFrame:
    """Units that leave the shelf per location, item and date: sold as they are, or used in what was sold.

    A location's item lies whole in one of the ``parts``.  Without them, rows stay where they are:
    inputs that are both dealt out by place and item, into equally many parts, need no further shuffle.
    """
    sold = daily_sales.select(F.col("place_id").alias("location_id"), "item_id", "date", F.col("quantity_sold").alias("used"))
    used = consumption.select(F.col("place_id").alias("location_id"), F.col("ingredient_id").alias("item_id"), "date",
                              F.col("consumed").alias("used"))
    both = sold.unionByName(used)
    return (dealt(both, parts, *SERIES) if parts else both).groupBy(*SERIES, "date").agg(F.sum("used").alias("used"))


def _counted(reports: DataFrame) -> DataFrame:
    return reports.where("location_id is not null and quantity_on_hand is not null").distinct()


def stock_usage_reconciliation(reports: DataFrame, usage: DataFrame, parts: int | None = None) -> DataFrame:
    """Each stock count against the one before it and the usage between them.

    Counts and usage are put in one order by date, a count before the usage of its day.  The number
    of counts so far names the interval that a day's usage falls into, so it falls into one only.
    With the ``parts`` of ``usage``, counts meet the usage where it lies.
    """
    counts = _counted(dealt(reports, parts, *SERIES)).groupBy(*SERIES, F.col("report_date").alias("date")) \
        .agg(F.sum("quantity_on_hand").alias("quantity"))
    both = counts.select(*SERIES, "date", "quantity", F.lit(0.0).alias("used")) \
        .unionByName(usage.select(*SERIES, "date", F.lit(None).cast("double").alias("quantity"), "used"))
    in_order = Window.partitionBy(*SERIES).orderBy("date", F.col("quantity").isNull())
    spans = both.withColumn("span", F.count("quantity").over(in_order)).where("span > 0").groupBy(*SERIES, "span").agg(
        F.max("quantity").alias("quantity"), F.min("date").alias("date"), F.sum("used").alias("used"))
    before = Window.partitionBy(*SERIES).orderBy("span")
    pairs = spans.select(*SERIES, F.col("date").alias("report_date"), F.lag("date").over(before).alias("previous_date"),
                         F.lag("quantity").over(before).alias("previous_quantity"), F.col("quantity").alias("quantity_on_hand"),
                         F.lag("used").over(before).alias("usage")).where("previous_date is not null")
    gap = F.col("previous_quantity") - F.col("quantity_on_hand") - F.col("usage")
    return pairs.select("*", F.greatest(gap, F.lit(0.0)).alias("unexplained_loss"), F.greatest(-gap, F.lit(0.0)).alias("received"))


def expected_waste_by_batch(reports: DataFrame, usage: DataFrame, parts: int | None = None) -> DataFrame:
    """How much of each batch of the latest count will expire before it is used.

    Use goes on at the pace of the last 28 days and takes what expires first.  Up to a batch's
    expiry at most pace x days can be used of it and the batches before it; the largest excess of
    stock over that so far is what all these batches waste together.  With the ``parts`` of
    ``usage``, counts meet the usage where it lies.
    """
    counted = _counted(dealt(reports, parts, *SERIES))
    latest = counted.groupBy(*SERIES).agg(F.max("report_date").alias("report_date"))
    recent = usage.join(latest, SERIES).where(F.datediff("report_date", "date").between(1, USE_DAYS)) \
        .groupBy(*SERIES).agg((F.greatest(F.sum("used"), F.lit(0.0)) / USE_DAYS).alias("daily_use"))
    cost = F.sum(F.col("quantity_on_hand") * F.coalesce("unit_cost", F.lit(0.0))) / F.sum("quantity_on_hand")
    batches = counted.where("quantity_on_hand > 0 and expiry_date is not null").join(latest, [*SERIES, "report_date"]) \
        .groupBy(*SERIES, "report_date", "expiry_date").agg(F.sum("quantity_on_hand").alias("quantity"), cost.alias("cost")) \
        .join(recent, SERIES, "left").withColumn("daily_use", F.coalesce("daily_use", F.lit(0.0)))
    by_expiry = Window.partitionBy(*SERIES).orderBy("expiry_date")
    usable = F.col("daily_use") * F.greatest(F.datediff("expiry_date", "report_date"), F.lit(0))
    excess = batches.withColumn("excess", F.sum("quantity").over(by_expiry) - usable)
    wasted = excess.withColumn("wasted", F.greatest(F.max("excess").over(by_expiry), F.lit(0.0)))
    waste = F.least(F.col("wasted") - F.coalesce(F.lag("wasted").over(by_expiry), F.lit(0.0)), F.col("quantity"))
    return wasted.withColumn("expected_waste", waste).select(
        *SERIES, "expiry_date", "report_date", "quantity", "daily_use", "expected_waste",
        (F.col("expected_waste") * F.col("cost")).alias("waste_value"))


def expired_stock_loss(reports: DataFrame) -> DataFrame:
    """Units and value of stock that was found expired, per location and month; each batch counts when first found."""
    expired = reports.where("quantity_on_hand > 0 and expiry_date <= report_date").distinct()
    first = F.rank().over(Window.partitionBy(*SERIES, "expiry_date").orderBy("report_date"))
    value = F.coalesce("total_value", F.col("quantity_on_hand") * F.col("unit_cost"), F.lit(0.0))
    return expired.withColumn("_found", first).where("_found = 1") \
        .groupBy("location_id", F.trunc("report_date", "month").alias("month")).agg(
            F.countDistinct("item_id").alias("expired_items"), F.sum("quantity_on_hand").alias("expired_units"),
            F.sum(value).alias("expired_value"))
