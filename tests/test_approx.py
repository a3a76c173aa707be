"""Approximate aggregates stay within their stated error bounds."""

import math

import numpy as np
import pandas as pd

from larder.plans import sales_jobs
from tests.compare import duckdb_result
from larder.plans.sql_common import DAILY_SALES_CTE, SALE_LINES_CTE


def test_distinct_orders_within_bounds(spark, root):
    got = sales_jobs.distinct_orders_approx(spark, root).toPandas()
    exact = duckdb_result(root, "WITH " + SALE_LINES_CTE + """
        SELECT place_id, item_id, date, count(DISTINCT order_id) AS n FROM sale_lines GROUP BY ALL""")
    exact["date"] = pd.to_datetime(exact["date"]).dt.date
    j = got.merge(exact, on=["place_id", "item_id", "date"], how="outer")
    assert j.approx_orders.notna().all() and j.n.notna().all()
    err = (j.approx_orders - j.n).abs()
    assert (err <= 0.10 * j.n + 1).all()
    assert (err / j.n).mean() <= 0.03


def test_daily_quantiles_are_data_values_near_target_rank(spark, root):
    got = sales_jobs.daily_quantity_quantiles_approx(spark, root).toPandas().set_index("item_id")
    daily = duckdb_result(root, "WITH " + DAILY_SALES_CTE + " SELECT item_id, quantity_sold FROM daily_sales")
    for item, g in daily.groupby("item_id"):
        v = np.sort(g.quantity_sold.to_numpy())
        n = len(v)
        row = got.loc[item]
        assert row.n == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(q * n)
            ranks = np.nonzero(v == row[col])[0] + 1
            assert len(ranks) and np.min(np.abs(ranks - target)) <= 0.01 * n + 1
