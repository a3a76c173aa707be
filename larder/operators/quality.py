"""Load summaries, integrity checks and source health checks.

Each check is a one-row aggregate; several checks are unioned, never looped
over on the driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.sources.tables import SCHEMAS, normalize, read_table_status

# Key-column rules tried in order; the first whose columns all exist wins.
KEY_RULES = (("id",), ("order_id", "item_id"), ("report_date", "item_id"), ("menu_item_id", "ingredient_id"),
             ("menu_item_id", "add_on_id"), ("code",), ("campaign_id",))


def load_summary(spark: SparkSession, root: str, tables=tuple(SCHEMAS), fmt: str = "parquet") -> DataFrame:
    """Rows, declared columns and load status per table; missing tables never stop the job.

    The rows counted are those of the normalized view that later jobs read.
    """
    parts = []
    for name in tables:
        df, found = read_table_status(spark, root, name, fmt)
        ncols = len(SCHEMAS[name].fields)
        if not found:
            parts.append(spark.range(1).select(F.lit(name).alias("table_name"), F.lit(0).cast("long").alias("rows"),
                                               F.lit(ncols).alias("columns"), F.lit("missing").alias("status")))
            continue
        parts.append(normalize(df).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table_name"), "rows", F.lit(ncols).alias("columns"),
            F.when(F.col("rows") > 0, "loaded").otherwise("empty").alias("status")))
    return reduce(DataFrame.unionByName, parts)


def infer_keys(columns) -> list[str]:
    for rule in KEY_RULES:
        if all(c in columns for c in rule):
            return list(rule)
    return []


def dataset_registry(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table: columns, inferred keys and whether the keys are unique in the data."""
    parts = []
    for name, df in tables.items():
        keys = infer_keys(df.columns)
        cols = F.array(*[F.lit(c) for c in df.columns])
        key_arr = F.array(*[F.lit(k) for k in keys]).cast("array<string>")
        if keys:
            dup = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).agg(F.max("_n").alias("_max"))
            part = dup.select(F.lit(name.lower()).alias("table_name"), cols.alias("columns"),
                              key_arr.alias("keys"),
                              (F.coalesce(F.col("_max"), F.lit(0)) <= 1).alias("keys_unique"))
        else:
            part = df.sparkSession.range(1).select(
                F.lit(name.lower()).alias("table_name"), cols.alias("columns"), key_arr.alias("keys"),
                F.lit(None).cast("boolean").alias("keys_unique"))
        parts.append(part)
    return reduce(DataFrame.unionByName, parts)


def integrity_checks(sale_lines: DataFrame, reports: DataFrame, max_gap: int = 7,
                     allowed_gaps: int = 5) -> DataFrame:
    """Nulls, negatives and large date gaps in one row, with PASS / WARN."""
    s = sale_lines.agg(F.count_if(F.col("item_id").isNull()).alias("null_item_lines"),
                       F.count_if(F.col("quantity").isNull()).alias("null_quantity_lines"),
                       F.count_if(F.col("quantity") < 0).alias("negative_quantity_lines"))
    r = reports.agg(F.count_if(F.col("quantity_on_hand") < 0).alias("negative_stock_rows"))
    dates = sale_lines.select("date").where(F.col("date").isNotNull()).distinct()
    step = F.datediff("date", F.lag("date").over(Window.orderBy("date")))
    g = dates.select(step.alias("_step")).agg(F.count_if(F.col("_step") > max_gap).alias("large_date_gaps"))
    j = s.crossJoin(r).crossJoin(g)
    ok = ((F.col("null_item_lines") == 0) & (F.col("null_quantity_lines") == 0)
          & (F.col("negative_quantity_lines") == 0) & (F.col("negative_stock_rows") == 0)
          & (F.col("large_date_gaps") <= allowed_gaps))
    return j.select("null_item_lines", "null_quantity_lines", "negative_quantity_lines", "negative_stock_rows",
                    "large_date_gaps", F.when(ok, "PASS").otherwise("WARN").alias("status"))


def data_quality_checks(daily: DataFrame, invoices: DataFrame, lines: DataFrame, campaigns: DataFrame,
                        recipes: DataFrame) -> DataFrame:
    """Five source health checks with status and details."""
    days = daily.agg(F.datediff(F.max("date"), F.min("date")).alias("n"))
    coverage = days.select(
        F.lit("Sales Data Coverage").alias("check"),
        F.when(F.col("n") >= 90, "PASS").otherwise("WARNING").alias("status"),
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("record_count"),
        F.concat(F.coalesce(F.col("n"), F.lit(0)).cast("string"), F.lit(" days")).alias("details"))

    def presence(df, check, missing_status, what):
        return df.agg(F.count(F.lit(1)).alias("n")).select(
            F.lit(check).alias("check"), F.when(F.col("n") > 0, "PASS").otherwise(missing_status).alias("status"),
            F.col("n").alias("record_count"), F.concat(F.col("n").cast("string"), F.lit(f" {what}")).alias("details"))

    return reduce(DataFrame.unionByName, [
        coverage,
        presence(invoices, "Invoice/Purchase Data", "WARNING", "invoice lines"),
        presence(lines, "Order/Sales Data", "FAIL", "order lines"),
        presence(campaigns, "Campaign Data", "INFO", "campaigns"),
        presence(recipes, "Bill of Materials", "WARNING", "recipe lines"),
    ])
