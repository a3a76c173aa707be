"""Load validation, dataset registry, integrity and source health jobs, and catalog edits."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from larder import sinks

from larder.operators import quality
from larder.operators.sales import closed_sale_lines
from larder.plans import daily_run
from larder.plans.sales_jobs import daily_sales_of
from larder.plans.sql_common import DAILY_SALES_CTE, epoch_date
from larder.sources.tables import TABLE_NAMES, Tables


def source_load_validation(spark: SparkSession, root: str) -> DataFrame:
    """Rows, declared columns and load status of the twelve raw tables, written as the load summary."""
    folder = sinks.run_folder(spark, "load_summary")
    return sinks.write_and_reload(quality.load_summary(spark, root), os.path.join(folder, "summary"))


SOURCE_LOAD_VALIDATION_SQL = " UNION ALL ".join(
    f"SELECT '{n}' AS table_name, count(*) AS rows, "
    f"(SELECT count(*) FROM (DESCRIBE {n})) AS columns, "
    f"CASE WHEN count(*) > 0 THEN 'loaded' ELSE 'empty' END AS status FROM {n}" for n in TABLE_NAMES)


def dataset_registry(spark: SparkSession, root: str) -> DataFrame:
    """Columns, inferred keys and key uniqueness of the twelve raw tables."""
    t = Tables(spark, root)
    return quality.dataset_registry({n: getattr(t, n) for n in TABLE_NAMES})


def integrity_checks(spark: SparkSession, root: str) -> DataFrame:
    """One-row integrity report over sales and stock."""
    t = Tables(spark, root)
    lines = closed_sale_lines(t.order_lines, t.shop_orders, keep_null_items=True)
    return quality.integrity_checks(lines, t.stock_reports)


INTEGRITY_CHECKS_SQL = f"""
WITH s AS (SELECT l.*, {epoch_date('o.created')} AS date FROM order_lines l JOIN shop_orders o ON l.order_id = o.id
           WHERE o.status = 'Closed'),
d AS (SELECT date, date - lag(date) OVER (ORDER BY date) AS step FROM (SELECT DISTINCT date FROM s WHERE date IS NOT NULL)),
x AS (SELECT (SELECT count(*) FROM s WHERE item_id IS NULL) AS null_item_lines,
             (SELECT count(*) FROM s WHERE quantity IS NULL) AS null_quantity_lines,
             (SELECT count(*) FROM s WHERE quantity < 0) AS negative_quantity_lines,
             (SELECT count(*) FROM stock_reports WHERE quantity_on_hand < 0) AS negative_stock_rows,
             (SELECT count(*) FROM d WHERE step > 7) AS large_date_gaps)
SELECT *, CASE WHEN null_item_lines = 0 AND null_quantity_lines = 0 AND negative_quantity_lines = 0
                    AND negative_stock_rows = 0 AND large_date_gaps <= 5 THEN 'PASS' ELSE 'WARN' END AS status
FROM x"""


def data_quality_checks(spark: SparkSession, root: str) -> DataFrame:
    """Five source health checks with status."""
    t = Tables(spark, root)
    return quality.data_quality_checks(daily_sales_of(t), t.invoice_lines, t.order_lines, t.campaigns,
                                       t.recipe_lines)


DATA_QUALITY_CHECKS_SQL = "WITH " + DAILY_SALES_CTE + """,
c AS (SELECT CAST(max(date) - min(date) AS BIGINT) AS n FROM daily_sales)
SELECT 'Sales Data Coverage' AS "check", CASE WHEN n >= 90 THEN 'PASS' ELSE 'WARNING' END AS status,
       coalesce(n, 0) AS record_count, coalesce(n, 0) || ' days' AS details FROM c
UNION ALL SELECT 'Invoice/Purchase Data', CASE WHEN count(*) > 0 THEN 'PASS' ELSE 'WARNING' END, count(*),
                 count(*) || ' invoice lines' FROM invoice_lines
UNION ALL SELECT 'Order/Sales Data', CASE WHEN count(*) > 0 THEN 'PASS' ELSE 'FAIL' END, count(*),
                 count(*) || ' order lines' FROM order_lines
UNION ALL SELECT 'Campaign Data', CASE WHEN count(*) > 0 THEN 'PASS' ELSE 'INFO' END, count(*),
                 count(*) || ' campaigns' FROM campaigns
UNION ALL SELECT 'Bill of Materials', CASE WHEN count(*) > 0 THEN 'PASS' ELSE 'WARNING' END, count(*),
                 count(*) || ' recipe lines' FROM recipe_lines"""


def catalog_upsert(spark: SparkSession, root: str, catalog_base: str | None = None) -> DataFrame:
    """The item catalog after applying the edit log (inserts, updates, deletes in order).

    The result is written as a new catalog version under ``catalog_base``
    (default: a run folder in the shared checkpoint folder) next to the rejected
    edits and the edit counts; the version that was read is left untouched.
    """
    base = catalog_base or os.path.join(sinks.run_folder(spark, "catalog"), "catalog_items")
    return spark.read.parquet(daily_run.catalog_upsert_run(spark, root, base))
