"""Jobs of many stored steps don't pile up shuffle files."""

import os
import time

from larder.llm.components import connected_components

SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def shuffle_files(spark):
    folders = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirsString()
    return {f for folder in folders for _, _, files in os.walk(folder) for f in files if f.startswith("shuffle_")}


def test_stored_steps_leave_no_shuffle_files(spark):
    before, setting = shuffle_files(spark), spark.conf.get(SETTING)
    edges = spark.range(1, 40).selectExpr("id AS a", "id DIV 2 AS b")
    found = connected_components(edges)
    for _ in range(50):  # removed in the background
        left = shuffle_files(spark) - before
        if not left:
            break
        time.sleep(0.1)
    assert not left and spark.conf.get(SETTING) == setting
    assert {tuple(r) for r in found.collect()} == {(n, 0) for n in range(40)}
