"""Keyed dataset changes: catalog inserts, updates and deletes applied in edit order.

The edit log is replayed per item key with window functions (no pairing of
rows with edits): events of one key are ordered newest first, so for every
catalog row the latest later update of each field, and whether a later delete
exists, are running aggregates over the preceding events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.session import checkpoint_dir

CATALOG_COLUMNS = ["id", "title", "type", "manage_inventory", "price", "unit_cost", "shelf_life_days",
                   "stock_unit"]
EDIT_FIELDS = ["title", "type", "manage_inventory", "price", "unit_cost", "shelf_life_days"]
VALID_OPS = ("insert", "update", "delete")


def _given(c: str) -> F.Column:
    """The edit's field when it is given (non-null and, for text, non-blank)."""
    col = F.col(c)
    if c in ("title", "type"):
        return F.when(F.regexp_replace(col, r"^\s+|\s+$", "") != "", col)
    return col


def classify_edits(edits: DataFrame) -> DataFrame:
    """Edits with a normalized op and a rejection reason (null when the edit is valid)."""
    op = F.lower(F.regexp_replace(F.col("op"), r"^\s+|\s+$", ""))
    e = edits.withColumn("_op", op)
    reason = (F.when(~F.coalesce(F.col("_op").isin(*VALID_OPS), F.lit(False)), "unknown operation")
              .when(F.col("item_id").isNull(), "missing item_id")
              .when((F.col("_op") == "insert") & _given("title").isNull(), "insert without title")
              .when((F.col("_op") == "insert") & F.col("manage_inventory").isNull(),
                    "insert without manage_inventory"))
    return e.withColumn("reject_reason", reason)


def apply_catalog_edits(catalog: DataFrame, edits: DataFrame) -> DataFrame:
    """The catalog after all valid edits, applied in (edited_at, edit_id) order."""
    e = classify_edits(edits).where(F.col("reject_reason").isNull())
    rows = catalog.select(*CATALOG_COLUMNS, F.lit(None).cast("timestamp").alias("_at"),
                          F.lit(None).cast("long").alias("_eid"), F.lit("row").alias("_kind"),
                          *[F.lit(None).cast(catalog.schema[c].dataType).alias(f"_u_{c}") for c in EDIT_FIELDS])
    inserts = e.where(F.col("_op") == "insert").select(
        F.col("item_id").alias("id"), *[F.col(c).cast(catalog.schema[c].dataType) for c in EDIT_FIELDS],
        F.lit(None).cast("string").alias("stock_unit"), F.col("edited_at").alias("_at"),
        F.col("edit_id").alias("_eid"), F.lit("row").alias("_kind"),
        *[F.lit(None).cast(catalog.schema[c].dataType).alias(f"_u_{c}") for c in EDIT_FIELDS])
    changes = e.where(F.col("_op").isin("update", "delete")).select(
        F.col("item_id").alias("id"), *[F.lit(None).cast(catalog.schema[c].dataType).alias(c) for c in EDIT_FIELDS],
        F.lit(None).cast("string").alias("stock_unit"), F.col("edited_at").alias("_at"),
        F.col("edit_id").alias("_eid"), F.col("_op").alias("_kind"),
        *[F.when(F.col("_op") == "update", _given(c)).cast(catalog.schema[c].dataType).alias(f"_u_{c}")
          for c in EDIT_FIELDS])
    events = rows.unionByName(inserts).unionByName(changes)
    later = (Window.partitionBy("id")
             .orderBy(F.desc_nulls_last("_at"), F.desc_nulls_last("_eid"))
             .rowsBetween(Window.unboundedPreceding, -1))
    deleted_later = F.max((F.col("_kind") == "delete").cast("int")).over(later)
    replayed = events.select(
        "id", "_kind", deleted_later.alias("_deleted"),
        *[F.coalesce(F.first(f"_u_{c}", True).over(later), F.col(c)).alias(c) for c in EDIT_FIELDS],
        "stock_unit")
    return (replayed.where((F.col("_kind") == "row") & (F.coalesce(F.col("_deleted"), F.lit(0)) == 0))
            .select(*CATALOG_COLUMNS))


def rejected_edits(edits: DataFrame) -> DataFrame:
    return classify_edits(edits).where(F.col("reject_reason").isNotNull()).select("edit_id", "reject_reason")


def edit_counts(edits: DataFrame) -> DataFrame:
    """One row: edits inserted, updated, deleted and rejected."""
    c = classify_edits(edits)
    ok = F.col("reject_reason").isNull()
    return c.agg(F.count_if(ok & (F.col("_op") == "insert")).alias("inserted"),
                 F.count_if(ok & (F.col("_op") == "update")).alias("updated"),
                 F.count_if(ok & (F.col("_op") == "delete")).alias("deleted"),
                 F.count_if(~ok).alias("rejected"))


def ordinal_positions(df: DataFrame, order_cols: list[str], name: str = "position") -> DataFrame:
    """0-based position of every row in ``order_cols`` order, computed in parallel.

    Rows are range-partitioned and sorted, the result is checkpointed (so the
    sampled range bounds cannot change between the two passes that read it),
    and each row's position is its partition's offset plus its index inside the
    partition.  Only the per-partition counts meet in one place.
    """
    checkpoint_dir(df.sparkSession)
    parts = (df.repartitionByRange(*order_cols).sortWithinPartitions(*order_cols)
             .withColumn("_pid", F.spark_partition_id())
             .withColumn("_mono", F.monotonically_increasing_id())
             .checkpoint())
    counts = parts.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    in_part = F.col("_mono") - F.shiftleft(F.col("_pid").cast("long"), 33)
    return (parts.join(F.broadcast(offsets), "_pid")
            .withColumn(name, (F.col("_off") + in_part).cast("long"))
            .drop("_pid", "_mono", "_off"))


def item_name_mapping(items: DataFrame) -> DataFrame:
    """Pair the n-th non-menu catalog item with the n-th menu item (both in id order).

    A paired item shows the menu item's name and price; others keep their own
    title (or 'Item <id>' without one) and price (50 without one).
    """
    is_menu = F.lower(F.trim(F.coalesce(F.col("type"), F.lit("")))) == "menu"
    simple = ordinal_positions(items.where(~is_menu).select("id", "title", "price"), ["id"], "pos")
    menu = ordinal_positions(items.where(is_menu).select(F.col("id").alias("menu_id"),
                                                         F.col("title").alias("menu_title"),
                                                         F.col("price").alias("menu_price")),
                             ["menu_id"], "pos")
    j = simple.join(menu, "pos", "left")
    paired = F.col("menu_id").isNotNull()
    own = F.coalesce(F.col("title"), F.concat(F.lit("Item "), F.col("id").cast("string")))
    mapped = j.select(
        F.col("id").alias("item_id"), own.alias("simple_name"),
        F.when(paired, F.col("menu_title")).otherwise(own).alias("real_name"),
        F.coalesce(F.when(paired, F.col("menu_price")), F.col("price"), F.lit(50.0)).alias("price"),
        F.when(paired, "sequential").otherwise("fallback").alias("mapping_type"))
    menus = items.where(is_menu).select(
        F.col("id").alias("item_id"), own.alias("simple_name"), own.alias("real_name"),
        F.coalesce(F.col("price"), F.lit(50.0)).alias("price"), F.lit("menu").alias("mapping_type"))
    out = mapped.unionByName(menus)
    return out.withColumn("display_name", F.coalesce(F.col("real_name"),
                                                     F.concat(F.lit("Item "), F.col("item_id").cast("string"))))


def modify_dataset(current: DataFrame, rows: DataFrame, keys: list[str], operation: str,
                   required: list[str] | None = None) -> DataFrame:
    """Keyed insert / update / delete of pasted rows against a table (all columns as given).

    insert: rows lacking a required column value are dropped, the rest appended
    with the column union of both tables (new columns widen the table).
    update: for each key present in ``rows`` the non-null, non-blank incoming
    values replace the old ones (last incoming row per key wins).
    delete: rows whose key appears in ``rows`` are removed (anti-join).
    """
    missing = [k for k in keys if k not in rows.columns]
    if missing:
        raise ValueError(f"rows lack key columns {missing}")
    op = operation.strip().lower()
    if op == "insert":
        ok = rows
        for c in required or []:
            ok = ok.where(F.col(c).isNotNull() & (F.trim(F.col(c).cast("string")) != ""))
        return current.unionByName(ok, allowMissingColumns=True)
    if op == "delete":
        return current.join(rows.select(*keys).distinct(), keys, "left_anti")
    if op == "update":
        w = Window.partitionBy(*keys).orderBy(F.monotonically_increasing_id().desc())
        latest = rows.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")
        incoming = [c for c in latest.columns if c not in keys and c in current.columns]
        upd = latest.select(*keys, *[F.col(c).alias(f"_new_{c}") for c in incoming])
        j = current.join(upd, keys, "left")

        def given(c):
            v = F.col(f"_new_{c}")
            blank = F.trim(v.cast("string")) == ""
            return F.when(v.isNotNull() & ~blank, v.cast(current.schema[c].dataType))

        return j.select(*[F.coalesce(given(c), F.col(c)).alias(c) if c in incoming else F.col(c)
                          for c in current.columns])
    raise ValueError(f"unknown operation {operation!r}")
