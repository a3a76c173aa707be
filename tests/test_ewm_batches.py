"""EWM series cut across many Arrow batches must equal the uncut computation, and stay where daily sales put them."""

import pytest

from larder.plans import feature_jobs
from larder.sources.tables import SCHEMAS
from tests.compare import assert_same, duckdb_result
from tests.conftest import data_root


def test_ewm_with_tiny_batches_matches_sql(spark):
    root = data_root("sf0.001")
    old = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        got = feature_jobs.ewm_features(spark, root)
        assert_same(got, duckdb_result(root, feature_jobs.EWM_FEATURES_SQL))
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", old)


def test_daily_sales_are_not_dealt_out_again(spark, tmp_path):
    # Made-up sales: two items, two days, one line without units, one without an item.
    spark.createDataFrame([(n, 7, 86400 * n, "Closed", 1.0, None, None, None) for n in range(2)], SCHEMAS["shop_orders"]) \
        .write.parquet(f"{tmp_path}/shop_orders.parquet")
    spark.createDataFrame([(0, 1, 4.0, 1.0, "", None), (1, 1, 8.0, 1.0, "", None), (1, 2, None, 1.0, "", None), (1, None, 5.0, 1.0, "", None)],
                          SCHEMAS["order_lines"]).write.parquet(f"{tmp_path}/order_lines.parquet")
    found = feature_jobs.ewm_features(spark, str(tmp_path))
    assert found._jdf.queryExecution().executedPlan().toString().count("Exchange") == 3  # lines, orders, and series
    assert sorted((r.item_id, r.date.day, r.ewm_3) for r in found.collect()) == [(1, 1, 4.0), (1, 2, pytest.approx(6.0)), (2, 2, 0.0)]
