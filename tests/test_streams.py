"""Streaming jobs over files that arrive in several parts, with a restart in between."""

import os
import tempfile

import pandas as pd
import pyarrow.parquet as pq

from larder.plans import sales_jobs
from larder.sources.tables import read_table
from larder.streaming import running_totals as rt
from tests.compare import assert_same
from tests.conftest import data_root


def _write_parts(path: str, folder: str, parts: int, first: int, last: int, order=None):
    """Copy a table's rows, in arrival order, into ``parts`` files; write parts first..last-1."""
    table = pq.read_table(path)
    if order is not None:
        table = table.take(order)
    size = (table.num_rows + parts - 1) // parts
    for i in range(first, last):
        pq.write_table(table.slice(i * size, size), os.path.join(folder, f"part-{i:03d}.parquet"))


def test_daily_sales_stream_survives_restart(spark):
    root = data_root("sf0.001")
    work = tempfile.mkdtemp(prefix="larder-stream-")
    incoming = os.path.join(work, "incoming")
    os.makedirs(incoming)
    lines = os.path.join(root, "order_lines.parquet")
    # Lines arrive with their order: order them by the arrival position of their order.
    pos = pd.read_parquet(os.path.join(root, "shop_orders.parquet"), columns=["id"]).reset_index()
    ids = pd.read_parquet(lines, columns=["order_id"]).reset_index(names="line")
    arrival = ids.merge(pos.rename(columns={"id": "order_id", "index": "order_pos"}), how="left")
    arrival = arrival.sort_values(["order_pos", "line"], na_position="last", kind="stable")["line"].to_numpy()
    orders = read_table(spark, root, "shop_orders")
    out, ckpt = os.path.join(work, "table"), os.path.join(work, "ckpt")
    _write_parts(lines, incoming, 6, 0, 3, arrival)
    rt.run_daily_sales_stream(spark, incoming, orders, out, ckpt, max_files_per_trigger=1)
    _write_parts(lines, incoming, 6, 3, 6, arrival)
    got = rt.run_daily_sales_stream(spark, incoming, orders, out, ckpt, max_files_per_trigger=1)
    expected = sales_jobs.daily_sales(spark, root).drop("item_title").toPandas()
    assert_same(got.select("place_id", "item_id", "date", "quantity_sold", "revenue", "gross_revenue"), expected)
    batches = os.listdir(os.path.join(out, "updates"))
    assert len(batches) >= 6


def test_settled_payments_stream_in_parts(spark):
    root = data_root("sf0.001")
    work = tempfile.mkdtemp(prefix="larder-stream-")
    incoming = os.path.join(work, "incoming")
    os.makedirs(incoming)
    _write_parts(os.path.join(root, "payments.parquet"), incoming, 4, 0, 4)
    pay = pd.read_parquet(os.path.join(root, "payments.parquet"))
    got = rt.run_settled_payments_stream(spark, incoming, os.path.join(work, "t"), os.path.join(work, "c"),
                                         max_files_per_trigger=1)
    p = pay[(pay.status == "Settled") & pay.place_id.notna() & pay.created.notna()].copy()
    p["hour_start"] = pd.to_datetime((p.created // 3600) * 3600, unit="s").astype(str)
    p["amount"] = p.amount.fillna(0.0)
    exp = p.groupby(["place_id", "hour_start"]).agg(settled_amount=("amount", "sum"),
                                                     payment_count=("amount", "size")).reset_index()
    assert_same(got, exp)


def test_late_lines_count_and_runs_are_merged(spark):
    """Lines arrive in the reverse order of time, so that every batch is months late."""
    root = data_root("sf0.001")
    work = tempfile.mkdtemp(prefix="larder-stream-")
    incoming, out = os.path.join(work, "incoming"), os.path.join(work, "table")
    os.makedirs(incoming)
    lines = os.path.join(root, "order_lines.parquet")
    created = pd.read_parquet(os.path.join(root, "shop_orders.parquet"), columns=["id", "created"])
    dated = pd.read_parquet(lines, columns=["order_id"]).reset_index(names="line").merge(
        created.rename(columns={"id": "order_id"}), how="left")
    newest_first = dated.sort_values("created", ascending=False, kind="stable")["line"].to_numpy()
    orders = read_table(spark, root, "shop_orders")
    _write_parts(lines, incoming, 9, 0, 9, newest_first)
    got = rt.run_daily_sales_stream(spark, incoming, orders, out, os.path.join(work, "c"), max_files_per_trigger=1, width=2)
    assert_same(got, sales_jobs.daily_sales(spark, root).drop("item_title").toPandas())
    runs = [os.path.basename(r).rsplit("-", 1)[0] for r in rt.daily_totals(spark, out, 2).runs()]
    assert runs == ["0-8", "8-1"]


def test_a_repeated_or_broken_batch_counts_once(spark):
    """Payment totals made up for the test."""
    folder = tempfile.mkdtemp(prefix="larder-totals-")
    totals = rt.RunningTotals(spark, folder, "place_id long", "amount double", width=2)
    assert totals.read().count() == 0 and totals.read().columns == ["place_id", "amount"]
    batches = [spark.createDataFrame(rows, "place_id long, amount double") for rows in ([(1, 2.0), (1, 3.0)], [(1, 4.0), (2, 1.0)], [(2, 5.0)])]
    os.makedirs(os.path.join(folder, "1-1-broken"))  # what a batch leaves behind that fails before its end
    for number in (0, 0, 1, 1, 2, 2):
        totals.add(batches[number], number)
    assert sorted(map(tuple, totals.read().collect())) == [(1, 9.0), (2, 6.0)]
    assert len(totals.runs()) == 2
