"""The wide item table against the jobs that build its blocks one by one."""

import math

from larder.operators.features import ADVANCED_FEATURES
from larder.plans import feature_jobs, sales_jobs


def test_wide_table_agrees_with_its_blocks(spark, root):
    wide = feature_jobs.advanced_feature_set(spark, root).cache()
    assert len(ADVANCED_FEATURES) == 136 and wide.columns == ["item_id", "date", "quantity_sold", *ADVANCED_FEATURES]
    found = {(r.item_id, r.date): r for r in wide.collect()}
    series = {(r.item_id, r.date): r.quantity_sold for r in sales_jobs.item_daily_series(spark, root).collect()}
    assert {k: r.quantity_sold for k, r in found.items()} == series
    assert all(v is not None for r in found.values() for v in r)

    for (_, day), r in found.items():
        flags = [r.is_monday, r.is_tuesday, r.is_wednesday, r.is_thursday, r.is_friday, r.is_saturday, r.is_sunday]
        assert flags.index(1) == day.weekday() and sum(flags) == 1
        assert math.isclose(r.day_sin, math.sin(2 * math.pi * day.day / 31), abs_tol=1e-9)
        assert math.isclose(r.quarter_cos, math.cos(math.pi / 2 * r.quarter), abs_tol=1e-9)

    blocks = {feature_jobs.calendar_features: ["date"], feature_jobs.danish_holiday_features: ["date"],
              feature_jobs.season_proxy_features: ["date"], feature_jobs.campaign_features: ["date"],
              feature_jobs.inventory_features: ["item_id", "date"], feature_jobs.stock_to_sales_ratio: ["item_id", "date"],
              feature_jobs.item_popularity_velocity: ["item_id"], feature_jobs.recipe_features: ["item_id"]}
    for job, keys in blocks.items():
        block = job(spark, root)
        shared = [c for c in block.columns if c in ADVANCED_FEATURES]
        values = {tuple(r[k] for k in keys): [r[c] for c in shared] for r in block.collect()}
        assert shared
        for r in found.values():
            for c, value in zip(shared, values[tuple(r[k] for k in keys)], strict=True):
                assert math.isclose(r[c], value or 0, rel_tol=1e-9, abs_tol=1e-9), (job.__name__, c)
