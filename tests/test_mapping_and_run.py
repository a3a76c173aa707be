"""Positional item-name mapping and the daily run's reports."""

import datetime as dt
import os
import tempfile

import pandas as pd
from larder.operators.datasets import ordinal_positions
from larder.plans import inventory_jobs


def test_ordinal_positions_are_a_dense_ranking(spark):
    df = spark.range(0, 5000).selectExpr("(id * 7919) % 5003 AS k").repartition(5)
    got = ordinal_positions(df, ["k"]).toPandas().sort_values("k")
    assert got["position"].tolist() == list(range(5000))


def test_item_name_mapping_pairs_by_position(spark, root):
    got = inventory_jobs.item_name_mapping(spark, root).toPandas()
    cat = pd.read_parquet(os.path.join(root, "catalog_items.parquet"))
    assert len(got) == len(cat)
    menu = cat[cat["type"].fillna("").str.strip().str.lower() == "menu"].sort_values("id")
    simple = cat[cat["type"].fillna("").str.strip().str.lower() != "menu"].sort_values("id")
    for i, (sid, title) in enumerate(zip(simple["id"], simple["title"])):
        row = got[(got.item_id == sid) & (got.mapping_type != "menu")].iloc[0]
        if i < len(menu):
            assert row.real_name == menu["title"].iloc[i] or (pd.isna(menu["title"].iloc[i]))
        else:
            assert row.mapping_type == "fallback"
    assert got["display_name"].notna().all()
