"""Sales are summed up in parts whose number follows the order lines.  All rows are made up for the tests."""

import re

from pyspark.sql import functions as F

from larder.operators import sales as ops
from larder.operators.features import advanced_feature_set, sales_with_order_counts
from larder.operators.inventory import inventory_snapshot
from larder.operators.stock_usage import daily_usage, expected_waste_by_batch, stock_usage_reconciliation
from larder.plans import sales_jobs
from larder.sources.tables import SCHEMAS, Tables


def sale_lines(spark):
    return spark.createDataFrame([(1, 10, 100, "2024-01-01", 2.0), (1, 10, 101, "2024-01-01", 1.0), (1, 11, 100, "2024-01-01", 3.0),
                                  (1, 12, 100, "2024-01-01", 5.0), (2, 10, 102, "2024-01-02", None)],
                                 "place_id long, item_id long, order_id long, date string, quantity double")


def test_order_lines_are_dealt_out_before_they_are_summed(spark, tmp_path):
    spark.range(600_000).selectExpr("id AS order_id", "1L AS item_id", "1D AS quantity", "1D AS price", "'' AS title", "1D AS cost") \
        .coalesce(1).write.parquet(f"{tmp_path}/order_lines.parquet")
    spark.createDataFrame([(1, 1, 0, "Closed", 1.0, None, None, None)], SCHEMAS["shop_orders"]).write.parquet(f"{tmp_path}/shop_orders.parquet")
    lines = sales_jobs.sale_lines(Tables(spark, str(tmp_path)))
    assert lines.rdd.getNumPartitions() == 3 and lines.count() == 1


def test_ingredient_use_in_parts(spark):
    recipes = spark.createDataFrame([(10, 7, 0.5), (10, 7, 0.5), (10, 7, 0.25), (11, 7, 1.0), (11, 8, None)],
                                    "menu_item_id long, ingredient_id long, quantity_per_serving double")
    found = ops.item_ingredient_consumption(sale_lines(spark), recipes, parts=3)
    assert found.rdd.getNumPartitions() == 3
    assert sorted(map(tuple, found.select("place_id", "ingredient_id", "consumed", "menu_items").collect())) == \
        [(1, 7, 5.25, 2), (1, 8, 0.0, 1), (2, 7, 0.0, 1)]


def test_distinct_orders_in_parts(spark):
    found = ops.distinct_orders_approx(sale_lines(spark), parts=3)
    assert found.rdd.getNumPartitions() == 3
    assert sorted(map(tuple, found.select("place_id", "item_id", "approx_orders").collect())) == [(1, 10, 2), (1, 11, 1), (1, 12, 1), (2, 10, 1)]


def test_item_series_in_parts(spark):
    found = ops.item_daily_series(sale_lines(spark).withColumn("price", F.lit(2.0)), parts=3)
    assert found.rdd.getNumPartitions() == 3
    assert sorted(map(tuple, found.collect())) == \
        [(10, "2024-01-01", 3.0, 6.0, 2), (10, "2024-01-02", 0.0, 0.0, 1), (11, "2024-01-01", 3.0, 6.0, 1), (12, "2024-01-01", 5.0, 10.0, 1)]


def test_top_sellers_are_counted_in_parts(spark):
    lines = sale_lines(spark).withColumns({"price": F.lit(2.0), "date": F.to_date("date")})
    found = ops.top_sellers_by_period(lines, parts=3)
    assert "place_id, item_id" in re.sub(r"#\d+L?", "", found._jdf.queryExecution().optimizedPlan().toString()).split("RepartitionByExpression")[1]
    assert sorted(map(tuple, found.collect())) == [(10, 1, "2024-01", 2, 6.0, 1), (10, 2, "2024-01", 1, 0.0, 1), (11, 1, "2024-01", 1, 6.0, 2),
                                                   (12, 1, "2024-01", 1, 10.0, 2)]


def test_series_for_features_lie_whole_in_their_parts(spark):
    orders = spark.createDataFrame([(n, 1 + n % 3, 86400 * n, "Closed", 1.0, None, None, None) for n in range(60)], SCHEMAS["shop_orders"])
    lines = spark.createDataFrame([(n, n % 2, 1.0, 2.0, "", None) for n in range(60)], SCHEMAS["order_lines"])
    found = sales_with_order_counts(lines, orders, parts=5)
    assert found.rdd.getNumPartitions() == 5 and found.count() == 60
    assert found.select("place_id", "item_id", F.spark_partition_id()).distinct().count() == 6


def test_daily_sales_of_a_series_lie_in_one_part(spark):
    found = ops.daily_sales(sale_lines(spark).withColumn("price", F.lit(2.0)), parts=3)
    assert found.rdd.getNumPartitions() == 3
    assert sorted(map(tuple, found.collect())) == [(1, 10, "2024-01-01", 3.0, 4.0, 6.0), (1, 11, "2024-01-01", 3.0, 2.0, 6.0),
                                                   (1, 12, "2024-01-01", 5.0, 2.0, 10.0), (2, 10, "2024-01-02", 0.0, 2.0, 0.0)]


def test_wide_item_features_lie_in_parts(spark):
    series = spark.range(60).selectExpr("id % 6 AS item_id", "date_add(date'2024-01-01', CAST(id / 6 AS INT)) AS date",
                                        "CAST(id AS DOUBLE) AS quantity_sold", "2D AS gross_revenue", "1L AS order_count")
    empty = {name: spark.createDataFrame([], SCHEMAS[name]) for name in ("campaigns", "catalog_items", "recipe_lines", "invoice_lines", "order_lines")}
    snapshot = inventory_snapshot(empty["catalog_items"], empty["invoice_lines"], empty["order_lines"])
    found = advanced_feature_set(series, empty["campaigns"], snapshot, empty["catalog_items"], empty["recipe_lines"], parts=7)
    assert found.rdd.getNumPartitions() == 7 and found.count() == 60
    assert found.select("item_id", F.spark_partition_id()).distinct().count() == 6


def test_expected_waste_in_parts(spark):
    reports = spark.createDataFrame([("2024-02-01", i, 7, 10.0, 1.0, "2024-02-05") for i in range(8)],
                                    "report_date string, item_id long, location_id long, quantity_on_hand double, unit_cost double, expiry_date string") \
        .withColumns({c: F.to_date(c) for c in ("report_date", "expiry_date")})
    sold = spark.createDataFrame([(7, i, "2024-01-20", 28.0) for i in range(8)], "place_id long, item_id long, date string, quantity_sold double") \
        .withColumn("date", F.to_date("date"))
    used = sold.select("place_id", F.col("item_id").alias("ingredient_id"), "date", F.lit(28.0).alias("consumed"))
    usage = daily_usage(sold, used, parts=7)
    assert usage.rdd.getNumPartitions() == 7
    found = expected_waste_by_batch(reports, usage, parts=7)
    assert found.rdd.getNumPartitions() == 7
    assert [(r.daily_use, r.expected_waste) for r in found.collect()] == [(2.0, 2.0)] * 8


def test_orders_are_never_broadcast(spark, tmp_path):
    spark.createDataFrame([(1, 7, 0, "Closed", 1.0, None, None, None)], SCHEMAS["shop_orders"]).write.parquet(f"{tmp_path}/shop_orders.parquet")
    spark.createDataFrame([(1, 5, 2.0, 3.0, "", None)], SCHEMAS["order_lines"]).write.parquet(f"{tmp_path}/order_lines.parquet")
    t = Tables(spark, str(tmp_path))
    counted = sales_with_order_counts(sales_jobs.dealt_lines(t), sales_jobs.dealt_orders(t), parts=2)
    for joined, exchanges in ((sales_jobs.sale_lines(t), 2), (counted, 3)):  # the sums need a third
        plan = joined._jdf.queryExecution().executedPlan().toString()
        assert "ShuffledHashJoin" in plan and "Broadcast" not in plan and plan.count("Exchange") == exchanges
        assert [(r.place_id, r.item_id) for r in joined.select("place_id", "item_id").collect()] == [(7, 5)]


def test_counts_meet_usage_where_it_lies(spark):
    # Item 5 of place 7 is sold as it is and used in item 6; its first count is reported twice, its second in two rows.
    sold = spark.createDataFrame([(7, 5, "2024-01-01", 3.0), (7, 5, "2024-01-02", -1.0), (7, 6, "2024-01-02", 2.0), (8, 5, "2024-01-01", 9.0), (7, 5, "2024-01-03", 4.0)],
                                 "place_id long, item_id long, date string, quantity_sold double")
    used = spark.createDataFrame([(7, 5, "2024-01-02", 1.5), (7, 9, "2024-01-02", 1.0)], "place_id long, ingredient_id long, date string, consumed double")
    reports = spark.createDataFrame([("2024-01-01", 5, 7, 10.0, 1), ("2024-01-01", 5, 7, 10.0, 1), ("2024-01-03", 5, 7, 4.0, 1), ("2024-01-03", 5, 7, 2.0, 2),
                                     ("2024-01-03", 5, None, 2.0, 1), ("2024-01-02", 5, 7, None, 1), ("2024-01-01", 5, 8, 1.0, 1)],
                                    "report_date string, item_id long, location_id long, quantity_on_hand double, days_in_stock int")
    usage = daily_usage(ops.dealt(sold, 7, "place_id", "item_id"), ops.dealt(used, 7, "place_id", "ingredient_id"))
    found = stock_usage_reconciliation(reports, usage, parts=7)
    assert found._jdf.queryExecution().executedPlan().toString().count("Exchange") == 3  # one for each input
    assert [(r.location_id, r.item_id, r.report_date, r.previous_quantity, r.quantity_on_hand, r.usage, r.unexplained_loss, r.received)
            for r in found.collect()] == [(7, 5, "2024-01-03", 10.0, 6.0, 3.5, 0.5, 0.0)]
