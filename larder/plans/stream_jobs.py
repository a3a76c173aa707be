"""Streaming jobs run over the raw tables as their input streams."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from larder.plans.sql_common import DAILY_SALES_CTE
from larder.session import checkpoint_dir
from larder.sources.tables import Tables, table_path
from larder.streaming import running_totals as rt


def _run_folder(spark: SparkSession, name: str) -> tuple[str, str]:
    base = os.path.join(checkpoint_dir(spark), "streams", f"{name}-{uuid.uuid4().hex}")
    return os.path.join(base, "table"), os.path.join(base, "checkpoint")


def daily_sales_stream(spark: SparkSession, root: str) -> DataFrame:
    """Daily sales kept current from the order-line stream (orders as lookup)."""
    out, ckpt = _run_folder(spark, "daily_sales")
    return rt.run_daily_sales_stream(spark, table_path(root, "order_lines"), Tables(spark, root).shop_orders,
                                     out, ckpt)


DAILY_SALES_STREAM_SQL = "WITH " + DAILY_SALES_CTE + " SELECT * FROM daily_sales"


def settled_payments_stream(spark: SparkSession, root: str) -> DataFrame:
    """Hourly settled payment totals kept current from the payment stream."""
    out, ckpt = _run_folder(spark, "settled_payments")
    return rt.run_settled_payments_stream(spark, table_path(root, "payments"), out, ckpt)


SETTLED_PAYMENTS_STREAM_SQL = """
SELECT place_id, CAST(to_timestamp((created // 3600) * 3600) AT TIME ZONE 'UTC' AS TIMESTAMP) AS hour_start,
       sum(coalesce(amount, 0)) AS settled_amount, count(*) AS payment_count
FROM payments WHERE status = 'Settled' AND place_id IS NOT NULL AND created IS NOT NULL GROUP BY ALL"""
