"""Daily sales and hourly settled payments, kept current from streams.

A row counts however late it arrives.  Each micro-batch sums its own rows and stores them as
a run of partial totals, so no watermark closes a day and no state waits in memory.  The
current total of a key is the sum over the runs.

Runs are merged by levels: ``width`` runs of one level make one run of the next.  A read goes
through fewer than ``width`` runs a level, and a total is rewritten once a level, however long
the stream has been running.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.sinks import files_in, write_and_reload
from larder.sources.tables import SCHEMAS, epoch_to_timestamp

MERGE_WIDTH = 8


class RunningTotals:
    """Sums by key in ``folder``, which belongs to one stream and its checkpoint.

    A run covers the batches from ``first`` on, ``count`` of them, and lies in a folder of its own
    named for both.  No folder is ever overwritten: a batch that is repeated after a failure finds
    its run complete, or writes it again beside the broken one, which is never read.  Runs that a
    merged one replaces are left in place, since a reader may still be using them.
    """

    def __init__(self, spark: SparkSession, folder: str, keys: str, values: str, width: int = MERGE_WIDTH):
        self.spark, self.folder, self.width, self.schema = spark, folder, width, f"{keys}, {values}"
        self.keys, self.values = ([c.split()[0] for c in part.split(", ")] for part in (keys, values))

    def _folders(self) -> dict[tuple[int, int], list[str]]:
        found: dict[tuple[int, int], list[str]] = {}
        for name in sorted(files_in(self.spark, self.folder)):
            first, count, _ = name.split("-")
            found.setdefault((int(first), int(count)), []).append(os.path.join(self.folder, name))
        return found

    def _complete(self, folders: list[str]) -> str | None:
        return next((f for f in folders if "_SUCCESS" in files_in(self.spark, f)), None)

    def runs(self, first: int = 0, stop: int | None = None) -> list[str]:
        """The fewest complete runs that hold the batches from ``first`` to before ``stop`` (default: all)."""
        folders, chosen = self._folders(), []
        stop = max((f + n for f, n in folders), default=0) if stop is None else stop
        while first < stop:
            sizes = [n for f, n in folders if f == first and first + n <= stop]
            run = next(((n, path) for n in sorted(sizes, reverse=True) if (path := self._complete(folders[first, n]))), None)
            if run:
                chosen.append(run[1])
            first += run[0] if run else 1
        return chosen

    def _sums(self, rows: DataFrame) -> DataFrame:
        return rows.groupBy(*self.keys).agg(*[F.sum(v).alias(v) for v in self.values])

    def _write(self, rows: DataFrame, first: int, count: int) -> None:
        if not self._complete(self._folders().get((first, count), [])):
            write_and_reload(self._sums(rows), os.path.join(self.folder, f"{first}-{count}-{uuid.uuid4().hex}"))

    def add(self, rows: DataFrame, batch: int) -> None:
        """Count the rows of a micro-batch, once however often it is repeated, and merge the levels it fills."""
        self._write(rows, batch, 1)
        count = self.width
        while (batch + 1) % count == 0:
            first = batch + 1 - count
            self._write(self.spark.read.schema(self.schema).parquet(*self.runs(first, batch + 1)), first, count)
            count *= self.width

    def read(self) -> DataFrame:
        """The current totals, one row per key; an empty table before the first batch."""
        runs = self.runs()
        return self._sums(self.spark.read.schema(self.schema).parquet(*runs)) if runs else self.spark.createDataFrame([], self.schema)


def _filled(column: str):
    return F.coalesce(F.col(column), F.lit(0.0))


def sale_amounts(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Place, item, UTC day and amounts of every order line of a closed order; lines without an order or item are left out."""
    closed = orders.where(F.col("status") == "Closed").select(
        F.col("id").alias("order_id"), "place_id", F.date_from_unix_date(F.floor(F.col("created") / 86400).cast("int")).alias("date"))
    return lines.where(F.col("item_id").isNotNull()).join(closed, "order_id").select(
        "place_id", "item_id", "date", _filled("quantity").alias("quantity_sold"), _filled("price").alias("revenue"),
        (_filled("price") * _filled("quantity")).alias("gross_revenue"))


def settled_amounts(payments: DataFrame) -> DataFrame:
    """Place, UTC hour and amount of every settled payment; those without a place or time are left out."""
    settled = payments.where((F.col("status") == "Settled") & F.col("place_id").isNotNull() & F.col("created").isNotNull())
    return settled.select("place_id", F.date_trunc("hour", epoch_to_timestamp("created")).alias("hour_start"),
                          _filled("amount").alias("settled_amount"), F.lit(1).cast("long").alias("payment_count"))


def daily_totals(spark: SparkSession, out_dir: str, width: int = MERGE_WIDTH) -> RunningTotals:
    return RunningTotals(spark, os.path.join(out_dir, "updates"), "place_id long, item_id long, date date",
                         "quantity_sold double, revenue double, gross_revenue double", width)


def hourly_totals(spark: SparkSession, out_dir: str, width: int = MERGE_WIDTH) -> RunningTotals:
    return RunningTotals(spark, os.path.join(out_dir, "updates"), "place_id long, hour_start timestamp",
                         "settled_amount double, payment_count long", width)


def as_glob(path: str) -> str:
    """A glob matching exactly ``path``: the file source then accepts a single
    Parquet file as well as a folder of arriving files."""
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"


def stream_source(spark: SparkSession, path: str, table: str, max_files_per_trigger: int | None = None
                  ) -> DataFrame:
    reader = spark.readStream.schema(SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(as_glob(path))


def take_available(source: DataFrame, amounts, totals: RunningTotals, checkpoint: str) -> DataFrame:
    """Count everything that has arrived since the last call, by ``amounts`` of each micro-batch, and return the totals."""
    query = (source.writeStream.option("checkpointLocation", checkpoint).trigger(availableNow=True)
             .foreachBatch(lambda rows, batch: totals.add(amounts(rows), batch)).start())
    query.awaitTermination()
    return totals.read()


def run_daily_sales_stream(spark: SparkSession, lines_path: str, orders: DataFrame, out_dir: str,
                           checkpoint: str, max_files_per_trigger: int | None = None, width: int = MERGE_WIDTH) -> DataFrame:
    """Process everything available under ``lines_path`` and return the current day totals."""
    source = stream_source(spark, lines_path, "order_lines", max_files_per_trigger)
    return take_available(source, lambda lines: sale_amounts(lines, orders), daily_totals(spark, out_dir, width), checkpoint)


def run_settled_payments_stream(spark: SparkSession, payments_path: str, out_dir: str, checkpoint: str,
                                max_files_per_trigger: int | None = None, width: int = MERGE_WIDTH) -> DataFrame:
    """Process everything available under ``payments_path`` and return the current hourly totals."""
    source = stream_source(spark, payments_path, "payments", max_files_per_trigger)
    return take_available(source, settled_amounts, hourly_totals(spark, out_dir, width), checkpoint)
