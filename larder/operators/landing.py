"""Finds the table that records pasted into chat belong to, and shapes them for it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.operators.messages import message_entities, message_intent, message_rows
from larder.operators.quality import infer_keys
from larder.sources.tables import SCHEMAS

# Columns without which a record can't be added to a table; the other tables ask for none.
REQUIRED_COLUMNS = {
    "shop_orders": ["id", "place_id", "created", "status"],
    "order_lines": ["order_id", "item_id", "quantity", "price"],
    "catalog_items": ["id", "title", "manage_inventory"],
    "places": ["id", "title"],
    "stock_reports": ["report_date", "item_id", "quantity_on_hand"],
    "recipe_lines": SCHEMAS["recipe_lines"].names,
}
LEAST_SHARE = 0.6


def _names(columns: list[str]) -> Column:
    return F.array(*[F.lit(c) for c in columns]).cast("array<string>")


def _best(candidates: list[tuple[str, Column]]) -> Column:
    """The name with the highest score, the first by name if several have it; null scores don't count."""
    scored = [F.when(score.isNotNull(), F.struct((-score).alias("score"), F.lit(name).alias("name"))) for name, score in candidates]
    return F.array_min(F.array(*scored))["name"]


def dataset_for(given: Column) -> Column:
    """The table whose required columns are all among ``given``, or else the one that most of ``given`` fits."""
    by_required = [(name, F.when(F.size(F.array_except(_names(columns), given)) == 0, F.lit(len(columns))))
                   for name, columns in REQUIRED_COLUMNS.items()]
    shares = [(name, F.try_divide(F.size(F.array_intersect(_names(schema.names), given)), F.size(given)))
              for name, schema in SCHEMAS.items() if name not in REQUIRED_COLUMNS]
    by_share = [(name, F.when(share > LEAST_SHARE, share)) for name, share in shares]
    return F.coalesce(_best(by_required), _best(by_share))


def _by_dataset(dataset: Column, columns: dict[str, list[str]]) -> Column:
    return F.create_map(*[x for name, names in columns.items() for x in (F.lit(name), _names(names))])[dataset]


def assign_messages(messages: DataFrame, records: DataFrame) -> DataFrame:
    """One row per message with records: the table they go to, and whether it can take them.

    ``records`` are the message's rows as ``message_rows`` gives them.  Column names match in any case.
    """
    named = F.transform(F.map_keys("fields"), F.lower)
    pasted = records.groupBy("id").agg(F.count("*").alias("records"),
                                       F.array_distinct(F.flatten(F.collect_set(named))).alias("given"))
    said = message_entities(messages).select("id", "dataset")
    dataset = F.when(F.col("dataset") == "inventory", "stock_reports").otherwise(dataset_for(F.col("given")))
    found = pasted.join(said, "id").join(message_intent(messages).select("id", "operation"), "id") \
        .select("id", dataset.alias("dataset"), "operation", "records", "given")
    keys = _by_dataset(F.col("dataset"), {name: infer_keys(schema.names) for name, schema in SCHEMAS.items()})
    required = _by_dataset(F.col("dataset"), {name: REQUIRED_COLUMNS.get(name, []) for name in SCHEMAS})
    needed = F.when(F.col("operation") == "insert", required).otherwise(keys)
    missing = F.coalesce(F.array_sort(F.array_except(needed, "given")), _names([]))
    refused = (F.size(missing) > 0) | ((F.col("operation") != "insert") & (F.size(needed) == 0))
    return found.select("id", "dataset", "operation", "records", missing.alias("missing_columns"),
                        F.when(F.col("dataset").isNull(), "unassigned").when(refused, "rejected").otherwise("accepted")
                        .alias("status"))


def refusal_reason() -> Column:
    """Why the records of a rejected message weren't stored."""
    return F.when(F.size("missing_columns") > 0, F.concat(F.lit("missing columns: "), F.array_join("missing_columns", ", "))) \
        .otherwise(F.concat("dataset", F.lit(" has no key columns")))


def _field(name: str) -> Column:
    return F.get(F.map_values(F.map_filter("fields", lambda key, _: F.lower(key) == name)), 0)


def as_table_rows(records: DataFrame, name: str) -> DataFrame:
    """Pasted records with the columns of a table, and one more text column for each other name in them.

    Values that don't fit a column's type are null there; ``pasted`` keeps each record as it was
    written, with its message.  The other names are collected, since they become the schema.
    """
    columns = SCHEMAS[name]
    known = [*columns.names, "pasted", ""]
    others = records.select(F.explode(F.map_keys("fields")).alias("key")).select(F.lower("key").alias("key")).distinct() \
        .where(~F.col("key").isin(known)).collect()
    return records.select(*[_field(c.name).try_cast(c.dataType).alias(c.name) for c in columns],
                          *[_field(key).alias(key) for key in sorted(r.key for r in others)],
                          F.struct(F.col("id").alias("message_id"), "row_index", "fields").alias("pasted"))
