"""Jobs that keep tables over several runs, and features on series with refunds."""

import datetime as dt

import pytest

from larder import sinks
from larder.operators import features
from larder.plans import quality_jobs
from larder.sources.tables import SCHEMAS
from tests.conftest import data_root


def test_catalog_edits_apply_once(spark, tmp_path):
    root, base = data_root(), str(tmp_path / "catalog")
    first = quality_jobs.catalog_upsert(spark, root, base)
    again = quality_jobs.catalog_upsert(spark, root, base)
    assert first.count() == again.count() and first.exceptAll(again).isEmpty()


def test_late_edits_take_their_place(spark, tmp_path, monkeypatch):
    """Edits made up for this test arrive in two exports; the result is that of one export with all of them."""
    def edit(number, op, day, **given):
        return {**dict.fromkeys(SCHEMAS["catalog_edits"].names), "edit_id": number, "op": op, "item_id": 1, "edited_at": dt.datetime(2024, 1, day), **given}

    edits = [edit(1, "update", 5, price=5.0), edit(2, "update", 9, title="Nine"), edit(3, "delete", 7),
             edit(4, "insert", 8, title="Eight", manage_inventory=1, price=8.0), edit(5, "update", 3, unit_cost=3.0)]
    items = [(1, "One", None, 1, 1.0, 1.0, 2, None), (2, "Two", None, 1, 1.0, 1.0, 2, None)]

    def export(name, rows):
        root = str(tmp_path / name)
        spark.createDataFrame(items, SCHEMAS["catalog_items"]).write.parquet(f"{root}/catalog_items.parquet")
        spark.createDataFrame(rows, SCHEMAS["catalog_edits"]).write.parquet(f"{root}/catalog_edits.parquet")
        return root

    first, second, both = export("first", edits[:2]), export("second", edits[2:]), export("both", edits)
    base = str(tmp_path / "catalog")
    assert {r.title for r in quality_jobs.catalog_upsert(spark, first, base).collect()} == {"Nine", "Two"}
    with monkeypatch.context() as m:
        m.setattr(sinks, "write_new_version", lambda df, base: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            quality_jobs.catalog_upsert(spark, second, base)
    late = quality_jobs.catalog_upsert(spark, second, base)
    whole = quality_jobs.catalog_upsert(spark, both, str(tmp_path / "other"))
    assert sorted(map(str, late.collect())) == sorted(map(str, whole.collect()))
    assert {(r.title, r.price) for r in late.collect()} == {("Nine", 8.0), ("Two", 1.0)}
    counts = spark.read.parquet(sinks.latest_version_path(spark, base) + "_counts").first()
    assert tuple(counts) == (1, 3, 1, 0)


def test_features_of_a_series_that_starts_with_a_refund(spark):
    # Made up: the first day's mean is -1, so mean + 1 is 0.
    daily = spark.createDataFrame([(1, 1, dt.date(2024, 1, 1), -1.0), (1, 1, dt.date(2024, 1, 2), 3.0)],
                                  "place_id long, item_id long, date date, quantity_sold double")
    rows = features.volatility_trend_features(daily).orderBy("date").collect()
    assert rows[0].volatility_7 == 0.0 and rows[1].volatility_7 > 0
