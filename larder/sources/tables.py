"""Declared schemas of the twelve raw tables and their readers.

Every table is read with an explicit schema (no inference).  A missing table is
replaced by an empty table of the declared schema so that a daily run never
stops because one export is absent.  ``normalize`` is the boundary step:
column names trimmed, blank text to null, epoch seconds to UTC timestamps.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

L, I, D, S = T.LongType(), T.IntegerType(), T.DoubleType(), T.StringType()
DT, TS = T.DateType(), T.TimestampType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "places": _schema(("id", L), ("title", S), ("contract_start", L), ("termination_date", L),
                      ("onboarded_by", S), ("area", S), ("cuisine", S), ("is_seasonal", I),
                      ("is_dormant", I)),
    "catalog_items": _schema(("id", L), ("title", S), ("type", S), ("manage_inventory", I),
                             ("price", D), ("unit_cost", D), ("shelf_life_days", I),
                             ("stock_unit", S)),
    "catalog_edits": _schema(("edit_id", L), ("op", S), ("item_id", L), ("title", S), ("type", S),
                             ("manage_inventory", I), ("price", D), ("unit_cost", D),
                             ("shelf_life_days", I), ("edited_at", TS)),
    "recipe_lines": _schema(("menu_item_id", L), ("ingredient_id", L), ("ingredient_name", S),
                            ("quantity_per_serving", D), ("stock_unit", S), ("unit_cost", D),
                            ("shelf_life_days", I)),
    "shop_orders": _schema(("id", L), ("place_id", L), ("created", L), ("status", S),
                           ("total_amount", D), ("type", S), ("channel", S), ("platform", S)),
    "order_lines": _schema(("order_id", L), ("item_id", L), ("quantity", D), ("price", D),
                           ("title", S), ("cost", D)),
    "stock_reports": _schema(("report_date", DT), ("item_id", L), ("location_id", L),
                             ("quantity_on_hand", D), ("unit_cost", D), ("total_value", D),
                             ("variance", D), ("days_in_stock", I), ("expiry_date", DT)),
    "invoice_lines": _schema(("invoice_id", L), ("item_id", L), ("item_description", S),
                             ("quantity", D), ("unit_price", D), ("total_amount", D),
                             ("tax_amount", D)),
    "campaigns": _schema(("campaign_id", L), ("name", S), ("type", S), ("start_date", L),
                         ("end_date", L), ("discount_value", D), ("target_audience", S),
                         ("status", S)),
    "payments": _schema(("payment_id", L), ("place_id", L), ("amount", D), ("type", S),
                        ("status", S), ("created", L)),
    "cash_balances": _schema(("balance_date", DT), ("place_id", L), ("opening_balance", D),
                             ("closing_balance", D), ("expected_cash", D), ("actual_cash", D),
                             ("variance", D)),
    "chat_messages": _schema(("id", L), ("conversation_id", S), ("user_message", S),
                             ("assistant_message", S), ("created_at", TS)),
}

TABLE_NAMES = tuple(SCHEMAS)

# Columns holding UNIX seconds; normalize() turns them into UTC timestamps.
EPOCH_COLUMNS = ("created", "contract_start", "termination_date", "start_date", "end_date")

# Largest epoch second that still maps to a valid timestamp (9999-12-31).
_MAX_EPOCH = 253402300799


def table_path(root: str, name: str, fmt: str = "parquet") -> str:
    return os.path.join(root, f"{name}.{fmt}")


def read_table(spark: SparkSession, root: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one raw table with its declared schema; empty table when missing."""
    schema = SCHEMAS[name]
    df, _ = read_table_status(spark, root, name, fmt)
    return df if df is not None else spark.createDataFrame([], schema)


def read_table_status(spark: SparkSession, root: str, name: str, fmt: str = "parquet"):
    """Return (DataFrame or None, found flag) for one raw table."""
    schema = SCHEMAS[name]
    path = table_path(root, name, fmt)
    reader = spark.read.schema(schema)
    try:
        if fmt == "parquet":
            df = reader.parquet(path)
        elif fmt == "csv":
            df = reader.option("header", True).option("mode", "PERMISSIVE").csv(path)
        else:
            raise ValueError(f"unsupported format {fmt!r}")
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc).lower():
            return None, False
        raise
    return df, True


def epoch_to_timestamp(col: Column | str) -> Column:
    """UNIX seconds to a UTC timestamp; out-of-range or non-numeric values give null."""
    c = F.col(col) if isinstance(col, str) else col
    secs = c.try_cast("long")
    return F.when(secs.between(-_MAX_EPOCH, _MAX_EPOCH), F.timestamp_seconds(secs))


def epoch_to_date(col: Column | str) -> Column:
    """UTC calendar date of UNIX seconds, independent of any session time zone."""
    c = F.col(col) if isinstance(col, str) else col
    secs = c.try_cast("long")
    return F.when(secs.between(-_MAX_EPOCH, _MAX_EPOCH),
                  F.date_from_unix_date(F.floor(secs / 86400).cast("int")))


def blank_to_null(col: str) -> Column:
    return F.when(F.trim(F.col(col)) != "", F.col(col))


def normalize(df: DataFrame) -> DataFrame:
    """Boundary normalization: trimmed names, blank text to null, epochs to timestamps.

    Keeps every row and column; nothing is dropped or deduplicated.
    """
    df = df.toDF(*[c.strip() for c in df.columns])
    exprs = []
    for field in df.schema.fields:
        name = field.name
        if name in EPOCH_COLUMNS:
            exprs.append(epoch_to_timestamp(name).alias(name))
        elif isinstance(field.dataType, T.StringType):
            exprs.append(blank_to_null(name).alias(name))
        else:
            exprs.append(F.col(name))
    return df.select(*exprs)


class Tables:
    """Lazy access to the raw tables under one folder: ``Tables(spark, root).order_lines``."""

    def __init__(self, spark: SparkSession, root: str, fmt: str = "parquet"):
        self.spark, self.root, self.fmt = spark, root, fmt
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.root, name, self.fmt)
        return self._cache[name]


def read_csv_with_fallback(spark: SparkSession, path: str, schema: T.StructType,
                           encodings=("UTF-8", "ISO-8859-1")) -> DataFrame:
    """Read a headed CSV export with a declared schema, trying encodings in order.

    A decode that produces replacement characters (U+FFFD) in any text column
    is taken as the wrong encoding and the next one is tried; the check is one
    distributed filter-and-limit, not a read of the whole file on the driver.
    """
    text_cols = [f.name for f in schema.fields if isinstance(f.dataType, T.StringType)]
    df = None
    for enc in encodings:
        df = (spark.read.schema(schema).option("header", True).option("mode", "PERMISSIVE")
              .option("encoding", enc).csv(path))
        df = df.toDF(*[c.strip() for c in df.columns])
        if not text_cols:
            return df
        bad = df.where(F.exists(F.array(*[F.col(c) for c in text_cols]),
                                lambda v: F.coalesce(v.contains("�"), F.lit(False))))
        if not bad.limit(1).collect():
            return df
    return df
