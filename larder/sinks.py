"""Writers: dated reports, versioned tables and appends with schema widening.

A writer never overwrites what it reads: a new table version goes to a new
folder and the previous version stays in place.
"""

from __future__ import annotations

import hashlib
import os
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job under the cluster's shared checkpoint folder."""
    from larder.session import checkpoint_dir
    return os.path.join(checkpoint_dir(spark), "runs", f"{name}-{uuid.uuid4().hex}")


def write_and_reload(df: DataFrame, path: str) -> DataFrame:
    """Write a table once and continue from the stored copy (cuts lineage, reused by later steps)."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Queries run inside leave no shuffle files behind.

    Otherwise these stay until the driver happens to collect its garbage, so a job of many
    stored steps needs disk for all of them at once.
    """
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name, None)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


def write_report(df: DataFrame, base: str, name: str, run_stamp: str, fmt: str = "parquet") -> DataFrame:
    """Write one report once under ``base/<name>/run=<stamp>`` and return the written table.

    Reading the written table back cuts the lineage, so later reports of the
    same run start from stored data instead of recomputing their inputs.
    """
    path = os.path.join(base, name, f"run={run_stamp}")
    df.write.mode("errorifexists").format(fmt).save(path)
    return df.sparkSession.read.format(fmt).load(path)


def lasting_folder(spark: SparkSession, name: str, root: str) -> str:
    """Where a job keeps what it derives from the tables in ``root`` from one run to the next."""
    from larder.session import checkpoint_dir
    source = hashlib.sha256(root.rstrip("/").encode()).hexdigest()[:16]
    return os.path.join(checkpoint_dir(spark), name, source)


def files_in(spark: SparkSession, folder: str) -> set[str]:
    """Names of the files and folders in a folder of any store that Spark reads; none if it is missing."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return {s.getPath().getName() for s in fs.listStatus(path)} if fs.exists(path) else set()


def _versions(spark: SparkSession, base: str) -> list[int]:
    found = (re.fullmatch(r"version=(\d+)", name) for name in files_in(spark, base))
    return sorted(int(m.group(1)) for m in found if m)


def latest_version_path(spark: SparkSession, base: str) -> str | None:
    """The newest version that was written completely, or None."""
    paths = [os.path.join(base, f"version={v}") for v in _versions(spark, base)]
    return next((p for p in reversed(paths) if "_SUCCESS" in files_in(spark, p)), None)


def write_new_version(df: DataFrame, base: str) -> str:
    """Write ``df`` as ``base/version=<n+1>``; earlier versions are kept untouched."""
    v = _versions(df.sparkSession, base)
    path = os.path.join(base, f"version={(v[-1] + 1) if v else 1}")
    df.write.mode("errorifexists").parquet(path)
    return path


def append_rows(current: DataFrame, rows: DataFrame) -> DataFrame:
    """Union of existing and new rows by column name; new columns widen the table,
    blank strings become null."""
    out = current.unionByName(rows, allowMissingColumns=True)
    return out.select(*[F.when(F.trim(F.col(c)) != "", F.col(c)).alias(c) if t == "string" else F.col(c)
                        for c, t in out.dtypes])


def append_with_timestamp(df: DataFrame, path: str, column: str = "generated_at") -> None:
    """Append rows to a table with a generation timestamp (predictions, promotions)."""
    df.withColumn(column, F.current_timestamp()).write.mode("append").parquet(path)


def latest_report(spark: SparkSession, base: str, name: str) -> DataFrame | None:
    """The most recently written run of a report (by folder modification time), or None."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(os.path.join(base, name))
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return None
    runs = [(s.getModificationTime(), s.getPath().toString()) for s in fs.listStatus(hpath)
            if s.isDirectory() and s.getPath().getName().startswith("run=")]
    return spark.read.parquet(max(runs)[1]) if runs else None
