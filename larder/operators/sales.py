"""Sales operators: sale lines, daily sales, item series and sales analytics.

Scale notes: the only large join is order lines to orders on ``order_id`` (a
unique key on the orders side, so no key skew).  Everything else aggregates
first and joins small aggregates afterwards; hot items and the hub place are
absorbed by partial (map-side) aggregation.  Orders grow with the lines, and their
compressed files look small enough to broadcast long after their rows are not, so
both sides are always dealt out by order.  Lines keep their order, and sums their last digits.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.sources.tables import epoch_to_date

CLOSED = "Closed"


def _z(c: str):
    return F.coalesce(F.col(c), F.lit(0.0))


def dealt(df: DataFrame, parts: int | None, *keys: str) -> DataFrame:
    """The rows dealt out by their keys into ``parts``, or as many as Spark chooses."""
    return df.repartition(*([parts] if parts else []), *keys)


def closed_sale_lines(lines: DataFrame, orders: DataFrame, keep_null_items: bool = False) -> DataFrame:
    """Order lines of orders whose status is exactly 'Closed', with place and UTC date.

    Lines without a matching order drop out (inner join); repeated lines stay.
    The status filter is a plain equality on the raw column, so it reaches the
    Parquet scan as a pushed filter.
    """
    closed = (orders.where(F.col("status") == CLOSED)
              .select(F.col("id").alias("order_id"), "place_id", "created",
                      epoch_to_date("created").alias("date"),
                      "channel", F.col("type").alias("order_type"), "platform"))
    out = lines.join(closed.hint("shuffle_hash"), "order_id")
    if not keep_null_items:
        out = out.where(F.col("item_id").isNotNull())
    return out


def catalog_titles(items: DataFrame) -> DataFrame:
    """One title per catalog id (ids may repeat in dirty exports; any title is fine)."""
    return items.groupBy(F.col("id").alias("item_id")).agg(F.min("title").alias("item_title"))


def daily_sales(sale_lines: DataFrame, items: DataFrame | None = None, parts: int | None = None) -> DataFrame:
    """Units, summed unit prices and gross revenue per place, item and day.

    With ``parts``, each series of a place and item lies whole in one of them, so windows over
    the series need no further shuffle.
    """
    if parts:
        sale_lines = dealt(sale_lines, parts, "place_id", "item_id")
    out = (sale_lines.groupBy("place_id", "item_id", "date")
           .agg(F.sum(_z("quantity")).alias("quantity_sold"),
                F.sum(_z("price")).alias("revenue"),
                F.sum(_z("price") * _z("quantity")).alias("gross_revenue")))
    if items is not None:
        out = out.join(catalog_titles(items), "item_id", "left")
    cols = ["place_id", "item_id", "date", "quantity_sold", "revenue", "gross_revenue"]
    return out.select(*cols, *(["item_title"] if items is not None else []))


def item_daily_series(sale_lines: DataFrame, parts: int | None = None) -> DataFrame:
    """Per item and day across places: units, gross revenue, distinct orders; summed up in ``parts``."""
    if parts:
        sale_lines = dealt(sale_lines, parts, "item_id", "date")
    return (sale_lines.groupBy("item_id", "date")
            .agg(F.sum(_z("quantity")).alias("quantity_sold"),
                 F.sum(_z("price") * _z("quantity")).alias("gross_revenue"),
                 F.countDistinct("order_id").alias("order_count")))


def campaign_days(dates: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Campaign flags per sales date (active, type and discount of the latest campaign).

    ``dates`` holds distinct dates (bounded by the calendar span of the data);
    campaigns are a short platform-wide list, so the range join is a broadcast
    nested loop over two small inputs.  Among covering campaigns the highest
    campaign_id with a non-null type (resp. discount) wins.
    """
    camp = campaigns.select(
        "campaign_id", "type", "discount_value",
        epoch_to_date("start_date").alias("c_start"), epoch_to_date("end_date").alias("c_end"))
    cov = dates.join(F.broadcast(camp),
                     (F.col("date") >= F.col("c_start")) & (F.col("date") <= F.col("c_end")))
    return (cov.groupBy("date")
            .agg(F.lit(1).alias("is_campaign_active"),
                 F.max_by("type", F.when(F.col("type").isNotNull(), F.col("campaign_id")))
                 .alias("campaign_type"),
                 F.max_by("discount_value",
                          F.when(F.col("discount_value").isNotNull(), F.col("campaign_id")))
                 .alias("campaign_discount_pct")))


def daily_sales_enriched(sale_lines: DataFrame, invoices: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Daily sales by place, item, day, channel, order type and platform, with cost and campaigns.

    Line cost is the item's mean invoice unit price, else the line cost, else
    0.6 x price.  Because the invoice mean depends on the item only, lines are
    aggregated first and the invoice figure joins the (much smaller) groups.
    """
    keys = ["place_id", "item_id", "date", "channel", "order_type", "platform"]
    grouped = (sale_lines.groupBy(*keys)
               .agg(F.sum(_z("quantity")).alias("quantity_sold"),
                    F.sum(_z("price")).alias("revenue"),
                    F.count(F.lit(1)).alias("n_lines"),
                    F.sum(F.coalesce(F.col("cost"), 0.6 * F.col("price"), F.lit(0.0)))
                    .alias("fallback_cost"),
                    F.countDistinct("order_id").alias("num_orders")))
    inv = (invoices.where(F.col("item_id").isNotNull() & F.col("unit_price").isNotNull())
           .groupBy("item_id").agg(F.avg("unit_price").alias("invoice_cost")))
    out = grouped.join(inv, "item_id", "left")
    flags = campaign_days(out.select("date").distinct(), campaigns)
    out = out.join(F.broadcast(flags), "date", "left")
    return out.select(
        "place_id", "item_id", "date", "channel", F.col("order_type").alias("type"), "platform",
        "quantity_sold", "revenue",
        F.coalesce(F.col("invoice_cost") * F.col("n_lines"), F.col("fallback_cost")).alias("cost"),
        "num_orders",
        F.coalesce(F.col("is_campaign_active"), F.lit(0)).alias("is_campaign_active"),
        "campaign_type",
        F.coalesce(F.col("campaign_discount_pct"), F.lit(0.0)).alias("campaign_discount_pct"))


def top_selling_items(sale_lines: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The k items with the most units sold; a global top-k (TakeOrdered, no full sort)."""
    totals = sale_lines.groupBy("item_id").agg(F.sum(_z("quantity")).alias("quantity_sold"))
    top = totals.orderBy(F.desc("quantity_sold"), F.asc("item_id")).limit(k)
    w = Window.orderBy(F.desc("quantity_sold"), F.asc("item_id"))
    return (top.join(catalog_titles(items), "item_id", "left")
            .select(F.row_number().over(w).alias("rank"), "item_id",
                    F.col("item_title").alias("title"), "quantity_sold"))


def top_sellers_by_period(sale_lines: DataFrame, parts: int | None = None) -> DataFrame:
    """Most-ordered view: orders and revenue per place, month and item, ranked in place and month; summed up in ``parts``."""
    if parts:
        sale_lines = dealt(sale_lines, parts, "place_id", "item_id")
    g = (sale_lines.withColumn("period", F.date_format("date", "yyyy-MM"))
         .groupBy("place_id", "period", "item_id")
         .agg(F.countDistinct("order_id").alias("order_count"),
              F.sum(_z("price") * _z("quantity")).alias("total_revenue")))
    w = Window.partitionBy("place_id", "period").orderBy(F.desc("order_count"))
    return g.select(F.col("item_id").alias("menu_item_id"), "place_id", "period", "order_count",
                    "total_revenue", F.rank().over(w).alias("rank"))


def item_sales_stats(daily: DataFrame) -> DataFrame:
    """Per item: mean, sample deviation (0 for one row), max and total of daily units."""
    return daily.groupBy("item_id").agg(
        F.avg("quantity_sold").alias("avg_daily_sales"),
        F.coalesce(F.stddev_samp("quantity_sold"), F.lit(0.0)).alias("std_daily_sales"),
        F.max("quantity_sold").alias("max_daily_sales"),
        F.sum("quantity_sold").alias("total_sales"),
        F.count(F.lit(1)).alias("days_sold"))


def period_end(date_col, period: str):
    """End date of the D / W (Monday-Sunday) / M period containing a date."""
    d = F.col(date_col) if isinstance(date_col, str) else date_col
    if period == "D":
        return d
    if period == "W":
        return F.date_add(F.date_trunc("week", d).cast("date"), 6)
    if period == "M":
        return F.last_day(d)
    raise ValueError(f"period must be D, W or M, not {period!r}")


def sales_by_period(series: DataFrame, period: str = "W") -> DataFrame:
    """Resample each item's units to D/W/M periods, empty periods filled with 0."""
    agg = (series.withColumn("period_end", period_end("date", period))
           .groupBy("item_id", "period_end").agg(F.sum("quantity_sold").alias("quantity_sold")))
    bounds = agg.groupBy("item_id").agg(F.min("period_end").alias("lo"), F.max("period_end").alias("hi"))
    if period == "M":
        spine_dates = F.transform(
            F.sequence(F.trunc("lo", "month"), F.trunc("hi", "month"), F.expr("INTERVAL 1 MONTH")),
            lambda x: F.last_day(x))
    else:
        step = F.expr("INTERVAL 7 DAYS") if period == "W" else F.expr("INTERVAL 1 DAY")
        spine_dates = F.sequence("lo", "hi", step)
    spine = bounds.select("item_id", F.explode(spine_dates).alias("period_end"))
    return (spine.join(agg, ["item_id", "period_end"], "left")
            .select("item_id", "period_end",
                    F.coalesce(F.col("quantity_sold"), F.lit(0.0)).alias("quantity_sold")))


def distinct_orders_approx(sale_lines: DataFrame, rsd: float = 0.03, parts: int | None = None) -> DataFrame:
    """HyperLogLog++ distinct closed orders per place, item and day (no distinct shuffle).

    A sketch takes about 1.5 kB at 3 % error; at 1 % it would take 13 kB for every group.  The
    lines of a group are brought together first, so a group has one sketch, and a task those of
    one of the ``parts``.
    """
    keys = ["place_id", "item_id", "date"]
    return (dealt(sale_lines.select(*keys, "order_id"), parts, *keys).groupBy(*keys)
            .agg(F.approx_count_distinct("order_id", rsd).alias("approx_orders")))


def daily_quantity_quantiles_approx(daily: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50/p90/p99 of daily units per item (Greenwald-Khanna sketch, mergeable)."""
    q = F.percentile_approx("quantity_sold", [0.5, 0.9, 0.99], accuracy)
    return (daily.groupBy("item_id").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("item_id", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99")))


def menu_engineering_quadrants(sale_lines: DataFrame, items: DataFrame) -> DataFrame:
    """Star / plowhorse / puzzle / dog per place and item from units against unit margin."""
    units = sale_lines.groupBy("place_id", "item_id").agg(F.sum(_z("quantity")).alias("units"))
    margin = (items.where(F.col("price").isNotNull() & F.col("unit_cost").isNotNull())
              .groupBy(F.col("id").alias("item_id"))
              .agg(F.first(F.col("price") - F.col("unit_cost")).alias("unit_margin")))
    j = units.join(margin, "item_id")
    means = j.groupBy("place_id").agg(F.avg("units").alias("avg_units"), F.avg("unit_margin").alias("avg_margin"))
    j = j.join(means.withColumnRenamed("place_id", "_place"), F.col("place_id").eqNullSafe(F.col("_place")))
    hi_u = F.col("units") >= F.col("avg_units")
    hi_m = F.col("unit_margin") >= F.col("avg_margin")
    quad = (F.when(hi_u & hi_m, "star").when(hi_u, "plowhorse").when(hi_m, "puzzle")
            .otherwise("dog"))
    return j.select("place_id", "item_id", "units", "unit_margin", quad.alias("quadrant"))


def campaign_effectiveness(sale_lines: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Average daily units and revenue inside versus outside each campaign, and the uplift.

    Day totals are bounded by the calendar; the campaign range join runs on
    them, and 'outside' figures come from overall totals minus inside totals.
    """
    days = (sale_lines.groupBy("date")
            .agg(F.sum(_z("quantity")).alias("qty"),
                 F.sum(_z("price") * _z("quantity")).alias("rev")))
    overall = days.agg(F.count(F.lit(1)).alias("all_days"), F.sum("qty").alias("all_qty"))
    camp = campaigns.select("campaign_id", epoch_to_date("start_date").alias("c_start"),
                            epoch_to_date("end_date").alias("c_end"))
    inside = (days.join(F.broadcast(camp),
                        (F.col("date") >= F.col("c_start")) & (F.col("date") <= F.col("c_end")))
              .groupBy("campaign_id")
              .agg(F.count(F.lit(1)).alias("days_in"), F.sum("qty").alias("qty_in"),
                   F.avg("qty").alias("avg_qty_in"), F.avg("rev").alias("avg_revenue_in")))
    out = (camp.select("campaign_id").join(inside, "campaign_id", "left")
           .crossJoin(F.broadcast(overall))
           .withColumn("days_in", F.coalesce(F.col("days_in"), F.lit(0)).cast("long")))
    out_days = F.col("all_days") - F.col("days_in")
    avg_out = F.when(out_days > 0, (F.col("all_qty") - F.coalesce(F.col("qty_in"), F.lit(0.0))) / out_days)
    out = out.withColumn("avg_qty_out", avg_out)
    uplift = F.when(F.col("avg_qty_out") != 0,
                    100 * (F.col("avg_qty_in") / F.col("avg_qty_out") - 1))
    return out.select("campaign_id", "days_in", "avg_qty_in", "avg_qty_out", "avg_revenue_in",
                      uplift.alias("uplift_pct"))


def merchant_performance_churn(places: DataFrame, orders: DataFrame, as_of: str = "2025-01-01") -> DataFrame:
    """Per merchant: active or churned, tenure in whole days, closed orders and their revenue."""
    closed = (orders.where(F.col("status") == CLOSED).groupBy("place_id")
              .agg(F.count(F.lit(1)).alias("closed_orders"),
                   F.sum(_z("total_amount")).alias("revenue")))
    day = dt.date.fromisoformat(as_of)
    as_of_secs = int(dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc).timestamp())
    end = F.coalesce(F.col("termination_date"), F.lit(as_of_secs))
    tenure = F.floor((end - F.col("contract_start")) / 86400).cast("int")
    return (places.withColumnRenamed("id", "place_id").join(closed, "place_id", "left")
            .select("place_id", "title", F.col("termination_date").isNull().alias("is_active"),
                    tenure.alias("tenure_days"),
                    F.coalesce(F.col("closed_orders"), F.lit(0)).alias("closed_orders"),
                    F.coalesce(F.col("revenue"), F.lit(0.0)).alias("revenue")))


def platform_vs_merchant_revenue(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Closed-order revenue beside settled payment volume per place and UTC month."""
    def monthly(df, status, amount, name):
        return (df.where((F.col("status") == status) & F.col("place_id").isNotNull()
                         & F.col("created").isNotNull())
                .groupBy("place_id", F.trunc(epoch_to_date("created"), "month").alias("month"))
                .agg(F.sum(_z(amount)).alias(name)))
    m = monthly(orders, CLOSED, "total_amount", "merchant_revenue")
    p = monthly(payments, "Settled", "amount", "settled_payments")
    return (m.join(p, ["place_id", "month"], "full")
            .select("place_id", "month",
                    F.coalesce(F.col("merchant_revenue"), F.lit(0.0)).alias("merchant_revenue"),
                    F.coalesce(F.col("settled_payments"), F.lit(0.0)).alias("settled_payments")))


def cash_variance_by_place_day(cash: DataFrame) -> DataFrame:
    """Expected versus counted cash per place and day, repeated rows once."""
    row_var = F.coalesce(F.col("variance"), F.col("actual_cash") - F.col("expected_cash"), F.lit(0.0))
    return (cash.dropDuplicates().groupBy("place_id", "balance_date")
            .agg(F.sum("expected_cash").alias("expected_cash"),
                 F.sum("actual_cash").alias("actual_cash"),
                 F.sum(row_var).alias("variance")))


def item_ingredient_consumption(sale_lines: DataFrame, recipes: DataFrame, parts: int | None = None) -> DataFrame:
    """Ingredient use implied by sales per place, ingredient and day.

    Lines are summed per (place, item, day) before the recipe join, so the
    join sees one row per group instead of one per line (hot items included).
    What the items use is dealt out before it is summed up, so a task has the sums of one
    of the ``parts`` only, and a place's ingredient lies whole in it.  The lines are summed up in as many.
    """
    if parts:
        sale_lines = dealt(sale_lines, parts, "place_id", "item_id")
    per_item = (sale_lines.groupBy("place_id", "item_id", "date")
                .agg(F.sum(_z("quantity")).alias("qty")))
    per_serving = (recipes.dropDuplicates().groupBy(F.col("menu_item_id").alias("item_id"), "ingredient_id")
                   .agg(F.sum(_z("quantity_per_serving")).alias("per_serving")))
    used = (per_item.join(per_serving, "item_id")
            .select("place_id", "ingredient_id", "date", (F.col("qty") * F.col("per_serving")).alias("used")))
    return (dealt(used, parts, "place_id", "ingredient_id").groupBy("place_id", "ingredient_id", "date")
            .agg(F.sum("used").alias("consumed"), F.count(F.lit(1)).alias("menu_items")))
