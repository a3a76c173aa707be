"""Drafts of promotions that were asked for in chat, with what was about to expire at that time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.operators.messages import message_entities, message_intent

DRAFT_DAYS = 7
DEFAULT_EXPIRING_DAYS = 3
ITEMS_PER_DRAFT = 10


def _strategy(discount: Column, scope: Column) -> Column:
    amount = F.coalesce(discount.try_cast("decimal(38,10)").cast("string"), discount.cast("string"))
    shown = F.when(discount != 0, F.concat(F.regexp_replace(amount, r"\.?0+$", ""), F.lit("%"))).otherwise("a promotional")
    shown = F.coalesce(shown, F.lit("a promotional"))
    return F.when(scope == "all", F.concat(F.lit("Apply "), shown, F.lit(" discount across all products and monitor margin impact."))) \
        .otherwise(F.concat(F.lit("Bundle near-expiry items with top sellers and apply "), shown, F.lit(" markdown.")))


def soonest_expiring(reports: DataFrame, dates: DataFrame, rows: int = ITEMS_PER_DRAFT) -> DataFrame:
    """For each of ``dates`` (date), the latest stock report up to it and its rows that expire first, in order.

    Rows that expire within some days are the first of the report in this order, so one list
    per report serves every number of days.
    """
    wanted = dates.select("date").distinct()
    known = reports.select(F.col("report_date").alias("date")).distinct()
    # Both sides have a row per calendar day at most.
    latest = wanted.join(F.broadcast(known.withColumnRenamed("date", "report_date")), F.col("report_date") <= F.col("date")) \
        .groupBy("date").agg(F.max("report_date").alias("report_date"))
    order = Window.partitionBy("report_date").orderBy("expiry_date", "item_id")
    # The first rows lie within the first distinct places; repeated rows are merged only there.
    early = reports.where("expiry_date is not null").withColumn("_place", F.dense_rank().over(order)) \
        .where(F.col("_place") <= rows).distinct().withColumn("_row", F.row_number().over(order)).where(F.col("_row") <= rows)
    lists = early.groupBy("report_date").agg(F.array_sort(F.collect_list(F.struct("_row", "item_id", "expiry_date"))).alias("soonest"))
    return latest.join(lists, "report_date").select("date", "soonest")


def promotion_drafts(messages: DataFrame, reports: DataFrame) -> DataFrame:
    """One draft per message that asks for a promotion."""
    asked = message_intent(messages).where("intent = 'promotion_planning'").select("id")
    said = messages.select("id", F.to_date("created_at").alias("start_date")).join(asked, "id").join(message_entities(messages), "id")
    days = F.when(~F.col("scope_all"), F.coalesce(F.nullif("expiring_days", F.lit(0)), F.lit(DEFAULT_EXPIRING_DAYS)))
    drafts = said.select("id", "start_date", F.date_add("start_date", DRAFT_DAYS).alias("end_date"),
                         F.when(F.col("scope_all"), "all").otherwise("expiring").alias("scope"),
                         days.alias("expiring_days"), "discount_percent")
    soonest = soonest_expiring(reports, drafts.select(F.col("start_date").alias("date"))).withColumnRenamed("date", "start_date")
    due = F.filter("soonest", lambda r: F.datediff(r["expiry_date"], F.col("start_date")) <= F.col("expiring_days"))
    return drafts.join(soonest, "start_date", "left").select(
        "id", "start_date", "end_date", "scope", "expiring_days", "discount_percent",
        F.coalesce(F.transform(due, lambda r: r["item_id"]), F.array().cast("array<bigint>")).alias("items"),
        _strategy(F.col("discount_percent"), F.col("scope")).alias("strategy"))
