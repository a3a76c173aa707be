"""Views for planning shifts, menus, prices and merchant relations."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.sources.tables import epoch_to_date

LEAST_PRICE_STEP = 0.001


def hourly_order_load(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Closed orders and units per place, weekday and hour, as a mean over all such days and at the peak."""
    units = lines.groupBy(F.col("order_id").alias("id")).agg(F.sum("quantity").alias("units"))
    closed = orders.where("status = 'Closed'").select("id", "place_id", epoch_to_date("created").alias("date"),
                                                      F.pmod(F.floor(F.col("created") / 3600), F.lit(24)).cast("int").alias("hour"))
    hours = closed.join(units, "id", "left").groupBy("place_id", "date", "hour") \
        .agg(F.count("*").alias("orders"), F.sum("units").alias("units")).withColumn("day_of_week", F.weekday("date"))
    span = hours.groupBy("place_id").agg(F.min("date").alias("first"), F.max("date").alias("last"))
    loads = hours.groupBy("place_id", "day_of_week", "hour").agg(
        F.sum("orders").alias("orders"), F.max("orders").alias("peak_orders"), F.coalesce(F.sum("units"), F.lit(0.0)).alias("units"))
    until = F.pmod(F.col("day_of_week") - F.weekday("first"), F.lit(7))  # days from the first date to the first such weekday
    days = F.floor((F.datediff("last", "first") - until) / 7) + 1
    return loads.join(span, "place_id").withColumn("days", days).select(
        "place_id", "day_of_week", "hour", "days", (F.col("orders") / F.col("days")).alias("avg_orders"), "peak_orders",
        (F.col("units") / F.col("days")).alias("avg_units"))


def menu_item_costing(recipes: DataFrame, invoices: DataFrame, series: DataFrame) -> DataFrame:
    """Ingredient cost per serving at supplier prices, selling price and margin of every item with a recipe."""
    total = F.coalesce("total_amount", F.col("quantity") * F.col("unit_price"))
    paid = invoices.withColumn("_total", total).where("_total is not null and quantity is not null") \
        .groupBy(F.col("item_id").alias("ingredient_id")).agg(F.try_divide(F.sum("_total"), F.sum("quantity")).alias("_paid"))
    cost = F.col("quantity_per_serving") * F.coalesce("_paid", "unit_cost")
    servings = recipes.distinct().join(paid, "ingredient_id", "left").groupBy(F.col("menu_item_id").alias("item_id")).agg(
        F.coalesce(F.sum(cost), F.lit(0.0)).alias("serving_cost"), F.count_if(cost.isNull()).alias("uncosted_rows"))
    sales = series.groupBy("item_id").agg(F.sum("quantity_sold").alias("_units"), F.sum("gross_revenue").alias("_revenue"))
    units, revenue = F.coalesce("_units", F.lit(0.0)), F.coalesce("_revenue", F.lit(0.0))
    return servings.join(sales, "item_id", "left").select(
        F.col("item_id").alias("menu_item_id"), "serving_cost", "uncosted_rows", units.alias("units_sold"), revenue.alias("gross_revenue")) \
        .withColumns({"avg_price": F.try_divide("gross_revenue", "units_sold"),
                      "margin": F.col("gross_revenue") - F.col("units_sold") * F.col("serving_cost")}) \
        .withColumn("margin_pct", F.try_divide(100 * F.col("margin"), F.col("gross_revenue")))


def merchant_retention_cohorts(places: DataFrame, orders: DataFrame, as_of: str) -> DataFrame:
    """Per month of signup and month since: merchants still under contract, those selling, and their revenue.

    Places and orders are added up per cohort and month first; the rest works on these few rows.
    """
    def month(column: str):
        return F.trunc(epoch_to_date(column), "month")

    signed = places.where("contract_start is not null").select("id", month("contract_start").alias("cohort_month"),
                                                               month("termination_date").alias("left_month"))
    sizes = signed.groupBy("cohort_month").agg(F.count("*").alias("cohort_size"))
    last = F.add_months(F.trunc(F.lit(as_of).cast("date"), "month"), -1)
    spine = sizes.where(F.col("cohort_month") <= last) \
        .select("*", F.posexplode(F.sequence("cohort_month", last, F.expr("interval 1 month"))).alias("month_number", "month"))
    leavers = signed.groupBy("cohort_month", "left_month").agg(F.count("*").alias("n"))
    gone = spine.select("cohort_month", "month").join(leavers, "cohort_month").where("left_month < month") \
        .groupBy("cohort_month", "month").agg(F.sum("n").alias("gone"))
    sold = orders.where("status = 'Closed'").groupBy(F.col("place_id").alias("id"), month("created").alias("month")) \
        .agg(F.sum(F.coalesce("total_amount", F.lit(0.0))).alias("revenue"))
    first = sold.agg(F.min("month").alias("first_month"))
    earned = sold.join(signed, "id").groupBy("cohort_month", "month").agg(F.count("*").alias("selling"), F.sum("revenue").alias("revenue"))
    known = F.col("month") >= F.col("first_month")
    active = F.col("cohort_size") - F.coalesce("gone", F.lit(0))
    return spine.join(gone, ["cohort_month", "month"], "left").join(earned, ["cohort_month", "month"], "left") \
        .crossJoin(F.broadcast(first)).select(
            "cohort_month", "month", "month_number", "cohort_size", active.alias("active_places"),
            (active / F.col("cohort_size")).alias("retention"),
            F.when(known, F.coalesce("selling", F.lit(0))).alias("selling_places"),
            F.when(known, F.coalesce("revenue", F.lit(0.0))).alias("revenue"))


def price_elasticity(sale_lines: DataFrame) -> DataFrame:
    """Per item, how units react to price: the slope between their logarithms within a place and month."""
    q = F.sum("quantity")
    days = sale_lines.where("price > 0 and quantity > 0").groupBy("item_id", "place_id", "date") \
        .agg(q.alias("q"), (F.sum(F.col("price") * F.col("quantity")) / q).alias("p"))
    alike = Window.partitionBy("item_id", "place_id", F.trunc("date", "month"))
    x, y = F.log("p"), F.log("q")
    near = days.select("item_id", "p", (x - F.avg(x).over(alike)).alias("x"), (y - F.avg(y).over(alike)).alias("y"),
                       (F.max("p").over(alike) - F.min("p").over(alike)).alias("step"))
    slope = F.try_divide(F.sum(F.col("x") * F.col("y")), F.sum(F.col("x") * F.col("x")))
    return near.groupBy("item_id").agg(F.count("*").alias("sales_days"), F.min("p").alias("lowest_price"), F.max("p").alias("highest_price"),
                                       F.when(F.max("step") > LEAST_PRICE_STEP, slope).alias("elasticity"))
