"""Small hand-built inputs with hand-computed answers, including edge rows."""

import datetime as dt
import time

import pytest
from pyspark.sql import functions as F

from larder.functions import helpers as H
from larder.operators.filters import fields_to_columns, resolve_dataset


def test_scalar_helpers(spark):
    row = spark.range(1).select(
        F.to_date(H.epoch_to_timestamp(F.lit(1609459200))).alias("d"),
        H.percentage_change(F.lit(100), F.lit(150)).alias("up"),
        H.percentage_change(F.lit(200), F.lit(150)).alias("down"),
        H.percentage_change(F.lit(0), F.lit(100)).alias("zero"),
        H.threshold_category(F.lit(40)).alias("c40"), H.threshold_category(F.lit(60)).alias("c60"),
        H.threshold_category(F.lit(80)).alias("c80"), H.threshold_category(F.lit(95)).alias("c95"),
        H.currency(F.lit(1250.50)).alias("dkk"), H.currency(F.lit(1250.50), "USD").alias("usd"),
        H.sanitize_name(F.lit("  My Sales!.CSV ")).alias("san"), H.dataset_key(F.lit(" Order-Items (new) 2.CSV")).alias("key"),
        H.looks_like_email(F.lit("a@b.dk")).alias("e1"), H.looks_like_email(F.lit("a@bdk")).alias("e2"),
        H.display_name(F.lit(None).cast("string"), F.lit(7)).alias("dn"),
        H.to_number(F.lit("NaN")).alias("nan"), H.to_number(F.lit("2.5")).alias("num")).first()
    assert row.d == dt.date(2021, 1, 1)
    assert row.up == pytest.approx(50.0) and row.down == pytest.approx(-25.0) and row.zero is None
    assert (row.c40, row.c60, row.c80, row.c95) == ("poor", "fair", "good", "excellent")
    assert row.dkk == "DKK 1,250.50" and row.usd == "USD 1,250.50"
    assert row.san == "my-sales-csv" and row.key == "order-items new 2"
    assert row.e1 and not row.e2 and row.dn == "Item 7" and row.nan is None and row.num == 2.5


def test_resolve_dataset_and_wide_rows(spark):
    reg = spark.createDataFrame([("order_lines", ["order_id", "item_id", "quantity"]),
                                 ("payments", ["payment_id", "amount"])], "table_name string, columns array<string>")
    best = resolve_dataset(reg, ["Order_ID", "item_id", "quantity", "extra"]).first()
    assert best.table_name == "order_lines" and list(best.missing_columns) == []
    rows = spark.createDataFrame([(1, {"a": "1", "b": "x"}), (2, {"a": "2"})], "id long, fields map<string,string>")
    wide = {r.id: r for r in fields_to_columns(rows).collect()}
    assert wide[1].b == "x" and wide[2].b is None


def test_csv_reader_falls_back_to_latin1(spark, tmp_path):
    from larder.sources.tables import SCHEMAS, read_csv_with_fallback
    # A made-up two-row places export saved in Latin-1.
    path = tmp_path / "places.csv"
    path.write_bytes("id,title,contract_start\n1,Café Ærø,1609459200\n2,Smørrebrød,\n".encode("latin-1"))
    df = read_csv_with_fallback(spark, str(path), SCHEMAS["places"])
    titles = sorted(r.title for r in df.collect())
    assert titles == ["Café Ærø", "Smørrebrød"]


def test_modify_dataset_insert_update_delete(spark):
    from larder.operators.datasets import modify_dataset
    # A made-up inventory table and pasted rows, including a blank value and a new column.
    cur = spark.createDataFrame([(1, "milk", 5.0), (2, "bread", 3.0)], "item_id long, item_name string, qty double")
    new = spark.createDataFrame([(3, "eggs", "2025-01-01"), (4, None, None)],
                                "item_id long, item_name string, expiry_date string")
    ins = modify_dataset(cur, new, ["item_id"], "insert", required=["item_name"])
    assert sorted(r.item_id for r in ins.collect()) == [1, 2, 3] and "expiry_date" in ins.columns
    upd_rows = spark.createDataFrame([(1, " ", "7.5"), (9, "x", "1")], "item_id long, item_name string, qty string")
    upd = {r.item_id: r for r in modify_dataset(cur, upd_rows, ["item_id"], "update").collect()}
    assert upd[1].item_name == "milk" and upd[1].qty == 7.5 and 9 not in upd
    dele = modify_dataset(cur, spark.createDataFrame([(2,)], "item_id long"), ["item_id"], "Delete ")
    assert [r.item_id for r in dele.collect()] == [1]


def test_row_filters(spark):
    from larder.operators import filters
    # Made-up rows: dates around a cut, risk labels with odd casing, a forecast for one item.
    rows = spark.createDataFrame([(1, dt.date(2024, 1, 1), 2.0), (2, dt.date(2024, 1, 20), -1.0),
                                  (3, dt.date(2024, 1, 31), 0.0)], "item_id long, date date, q double")
    assert [r.item_id for r in filters.last_n_days(rows, "date", 11).collect()] == [2, 3]
    assert [r.item_id for r in filters.date_range(rows, "date", "2024-01-02", "2024-01-31").collect()] == [2, 3]
    assert [r.item_id for r in filters.positive_quantity(rows, "q").collect()] == [1]
    risk_rows = spark.createDataFrame([(1, " High"), (2, "low"), (3, "CRITICAL")], "item_id long, risk_category string")
    assert sorted(r.item_id for r in filters.at_risk(risk_rows).collect()) == [1, 3]
    fc = spark.createDataFrame([(3,), (3,)], "item_id long")
    assert [r.item_id for r in filters.forecast_items_only(rows, fc).collect()] == [3]
    places = spark.createDataFrame([(1, None), (2, 1700000000)], "id long, termination_date long")
    assert [r.id for r in filters.active_merchants(places).collect()] == [1]


def test_versioned_writes_and_latest_report(spark, tmp_path):
    from larder import sinks
    base = str(tmp_path / "catalog")
    df = spark.createDataFrame([(1, "a")], "id long, title string")
    p1 = sinks.write_new_version(df, base)
    p2 = sinks.write_new_version(df.union(spark.createDataFrame([(2, "b")], "id long, title string")), base)
    assert p1.endswith("version=1") and p2.endswith("version=2")
    assert spark.read.parquet(p1).count() == 1 and sinks.latest_version_path(spark, base) == p2
    reports = str(tmp_path / "reports")
    sinks.write_report(df, reports, "summary", "2024-01-01-a")
    time.sleep(1.1)
    sinks.write_report(df.union(df), reports, "summary", "2024-01-02-b")
    assert sinks.latest_report(spark, reports, "summary").count() == 2
    widened = sinks.append_rows(df, spark.createDataFrame([(3, " ", 1.5)], "id long, title string, price double"))
    assert widened.where("id = 3").first().title is None and "price" in widened.columns
