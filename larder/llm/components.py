"""Connected components of a graph whose edges lie in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.sinks import run_folder, short_lived_shuffles, write_and_reload


def _least(edges: DataFrame) -> DataFrame:
    """For each ``a``, the smallest of ``a`` and its neighbours ``b``."""
    return edges.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))


def _each(df: DataFrame, *pairs: tuple[str, str]) -> DataFrame:
    """Several edges ``a``-``b`` from each row, without planning its source more than once."""
    return df.select(F.inline(F.array(*[F.struct(F.col(a).alias("a"), F.col(b).alias("b")) for a, b in pairs])))


def connected_components(edges: DataFrame, folder: str | None = None) -> DataFrame:
    """(node, component) for every node of the edges ``a``-``b``; the smallest node names the component.

    Alternates two steps until nothing changes: neighbours larger than a node are tied to
    its smallest neighbour, then the smaller ones are.  The number of rounds grows with the
    logarithm of the graph; edges never outnumber those given.  Each round is stored in the
    shared work folder, so that lost executors don't bring back earlier rounds.
    """
    spark = edges.sparkSession
    folder = folder or run_folder(spark, "components")
    with short_lived_shuffles(spark):
        current = edges.select(F.least("a", "b").alias("b"), F.greatest("a", "b").alias("a")).where("a <> b").distinct()
        current = write_and_reload(current, f"{folder}/edges")
        state, turn = None, 0
        while True:
            # The minima are stored, so that a join can split the edges of a hub among tasks.
            both = _each(current, ("a", "b"), ("b", "a"))
            least = write_and_reload(_least(both), f"{folder}/{turn}-least-of-all")
            large = _each(both.join(least, "a").where("b > a"), ("b", "m")).where("a <> b").distinct()
            large = write_and_reload(large, f"{folder}/{turn}-large")
            least = write_and_reload(_least(large), f"{folder}/{turn}-least-of-large")
            small = _each(large.join(least, "a"), ("b", "m"), ("a", "m"))
            current = write_and_reload(small.where("a <> b").distinct(), f"{folder}/{turn}")
            now = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
            if now == state:
                break
            state, turn = now, turn + 1
    return current.select(F.col("a").alias("node"), F.col("b").alias("component")) \
        .union(current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
