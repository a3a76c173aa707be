"""Removes lines that many documents share: menus, notices, signatures and other boilerplate.

A line's key is the line without white space (ASCII) at its ends, with A-Z in lower case.  The
documents are taken in batches.  Each batch counts, for every key, its documents that hold it,
and stores the counts as a run sorted by the key's hash:

1. The batch is anti-joined with the runs: keys known to be common already needn't be counted.
2. The rest becomes a run of its own on the lowest level.
3. A level with ``fan`` runs is compacted into one run of the next, so few runs stay.

Runs are bucketed by the hash, so a batch is joined with them without dealing them out again.
Keys have 128-bit hashes.  A line held by a third of all documents sends one row per document,
and these rows are added up before they are dealt out.

Null and empty texts are one empty line; empty lines always stay.  Every row counts as a
document, also one that repeats another row or its id.  An empty table gives an empty result.
"""

from __future__ import annotations

import uuid

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from larder.llm.arrays import batch, utf8
from larder.llm.suffix_dedup import text_keys
from larder.sinks import run_folder, write_and_reload

KEY = ["k1", "k2"]
BLANK = b" \t\n\v\f\r"
LINES_PER_BATCH = 1 << 16
_LINES = "t1 bigint, t2 bigint, k1 bigint, k2 bigint, places array<int>"


def line_places(text: bytes) -> dict[bytes, list[int]]:
    """The hash of every key in a text, with the numbers of its lines; empty keys are left out."""
    found: dict[bytes, list[int]] = {}
    for number, line in enumerate(text.lower().split(b"\n")):  # bytes.lower() changes A-Z alone
        if key := line.strip(BLANK):
            found.setdefault(xxhash.xxh3_128_digest(key), []).append(number)
    return found


def _hashed_lines(batches):
    """One row for each text and distinct key."""
    schema = pa.schema([(c, pa.int64()) for c in ("t1", "t2", "k1", "k2")] + [("places", pa.list_(pa.int32()))])

    def rows(texts, keys, places):
        halves = np.frombuffer(b"".join(keys), "<i8").reshape(-1, 2)
        t = np.array(texts, np.int64).reshape(-1, 2)
        return batch(schema, t[:, 0], t[:, 1], halves[:, 0], halves[:, 1], places)

    for part in batches:
        texts, keys, places = [], [], []
        for t1, t2, text in zip(part["t1"].to_pylist(), part["t2"].to_pylist(), part["text"], strict=True):
            found = line_places(text.as_py())
            texts += [(t1, t2)] * len(found)
            keys += found.keys()
            places += found.values()
            if len(keys) > LINES_PER_BATCH:
                yield rows(texts, keys, places)
                texts, keys, places = [], [], []
        if keys:
            yield rows(texts, keys, places)


class SortedRuns:
    """Counts of keys in levelled runs; ``close`` drops them."""

    def __init__(self, spark: SparkSession, least: int, fan: int = 3, buckets: int | None = None):
        self.spark, self.least, self.fan = spark, least, fan
        self.buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.name, self.made = f"line_runs_{uuid.uuid4().hex}", 0
        self.levels: list[list[str]] = [[]]

    def _write(self, counts: DataFrame) -> str:
        self.made += 1
        table = f"{self.name}_{self.made}"
        counts.repartition(self.buckets, *KEY).write.bucketBy(self.buckets, *KEY).sortBy(*KEY).saveAsTable(table)
        return table

    def _tables(self) -> list[str]:
        return [t for level in self.levels for t in level]

    def _total(self, tables: list[str]) -> DataFrame:
        """The runs merged in the order of their keys, with counts added up."""
        merged = self.spark.table(tables[0])
        for t in tables[1:]:
            n = F.coalesce(merged["n"], F.lit(0)) + F.coalesce((run := self.spark.table(t))["n"], F.lit(0))
            merged = merged.join(run, KEY, "full").select(*KEY, n.alias("n"))
        return merged

    def add(self, counts: DataFrame) -> None:
        """Add a batch (k1, k2, n) as a run, without the keys that a run knows as common."""
        for t in self._tables():
            counts = counts.join(self.spark.table(t).where(F.col("n") >= self.least), KEY, "left_anti")
        self.levels[0].append(self._write(counts))
        for depth, level in enumerate(self.levels):
            if len(level) < self.fan:
                break
            if depth + 1 == len(self.levels):
                self.levels.append([])
            self.levels[depth + 1].append(self._write(self._total(level)))
            self.levels[depth] = []
            self._drop(level)

    def common(self) -> DataFrame:
        """The keys that ``least`` documents or more hold."""
        return self._total(self._tables()).where(F.col("n") >= self.least).select(*KEY)

    def _drop(self, tables: list[str]) -> None:
        for t in tables:
            self.spark.sql(f"DROP TABLE {t}")

    def close(self) -> None:
        self._drop(self._tables())
        self.levels = [[]]


def common_line_places(df: DataFrame, least: int = 10, batches: int = 6, fan: int = 3, text: str = "text") -> DataFrame:
    """The texts that hold common lines, as k1 and k2 (see ``text_keys``), with the lines' numbers in ``gone``."""
    spark, folder = df.sparkSession, run_folder(df.sparkSession, "common-lines")
    keys = [k.alias(name) for k, name in zip(text_keys(text), ("t1", "t2"), strict=True)]
    df.select(*keys, utf8(text).alias("text")).mapInArrow(_hashed_lines, _LINES) \
        .withColumn("part", F.pmod("t1", F.lit(batches))).write.partitionBy("part").parquet(f"{folder}/lines")
    lines = spark.read.schema(f"{_LINES}, part bigint").parquet(f"{folder}/lines")
    runs = SortedRuns(spark, least, fan)
    try:
        for number in range(batches):
            runs.add(lines.where(F.col("part") == number).groupBy(*KEY).agg(F.count("*").alias("n")))
        common = write_and_reload(runs.common(), f"{folder}/common")
    finally:
        runs.close()
    # Copies of a text have the same lines in the same places; one of them is enough.
    found = lines.join(common, KEY).groupBy("t1", "t2", *KEY).agg(F.first("places").alias("places")) \
        .groupBy("t1", "t2").agg(F.array_sort(F.flatten(F.collect_list("places"))).alias("gone"))
    return write_and_reload(found.withColumnsRenamed({"t1": "k1", "t2": "k2"}), f"{folder}/places")


@F.arrow_udf(StringType())
def _without_lines(texts: pa.Array, gone: pa.Array) -> pa.Array:
    out = []
    for text, numbers in zip(texts.to_pylist(), gone, strict=True):
        if len(numbers):
            lines = np.array(text.split("\n"), object)
            text = "\n".join(np.delete(lines, numbers.values.to_numpy()))
        out.append(text)
    return pa.array(out, pa.string())


def without_common_lines(df: DataFrame, least: int = 10, batches: int = 6, fan: int = 3, text: str = "text") -> DataFrame:
    """All rows of ``df`` with ``kept`` (the text without common lines), ``n_lines`` and ``n_dropped``.

    Other columns stay; those that already have one of these three names are replaced.
    """
    places = common_line_places(df, least, batches, fan, text).alias("p")
    k1, k2 = text_keys(text)
    joined = df.select("*", k1.alias("__k1"), k2.alias("__k2")).alias("d") \
        .join(places, (F.col("__k1") == F.col("p.k1")) & (F.col("__k2") == F.col("p.k2")), "left")
    whole = F.coalesce(F.col(f"d.`{text}`").cast("string"), F.lit(""))
    gone = F.coalesce("p.gone", F.array().cast("array<int>"))
    return joined.select(
        *[F.col(f"d.`{c}`") for c in df.columns if c not in ("kept", "n_lines", "n_dropped")],
        _without_lines(whole, gone).alias("kept"),
        (F.length(whole) - F.length(F.replace(whole, F.lit("\n"), F.lit(""))) + 1).cast("long").alias("n_lines"),
        F.size(gone).cast("long").alias("n_dropped"))
