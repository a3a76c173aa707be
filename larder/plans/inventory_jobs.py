"""Stock jobs: movement stock, report snapshots, expiry views and catalog profiles."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder import sinks

from larder.operators import datasets
from larder.operators import inventory as ops
from larder.plans.sales_jobs import daily_sales_of
from larder.plans.sql_common import (DAILY_SALES_CTE, SHELF_LIFE_SQL_EXPR, SNAPSHOT_CTE, STOCK_CTE,
                                     shelf_life_sql)
from larder.sources.tables import Tables, epoch_to_date


def snapshot_of(t: Tables) -> DataFrame:
    return ops.inventory_snapshot(t.catalog_items, t.invoice_lines, t.order_lines)


def shelf_life_estimate(spark: SparkSession, root: str) -> DataFrame:
    """Shelf life of every catalog row, estimated from keywords where missing."""
    return ops.shelf_life_estimate(Tables(spark, root).catalog_items)


SHELF_LIFE_ESTIMATE_SQL = f"""
SELECT id AS item_id, CAST({SHELF_LIFE_SQL_EXPR} AS INTEGER) AS shelf_life_days,
       CASE WHEN shelf_life_days IS NOT NULL THEN 'given' ELSE 'estimated' END AS source
FROM catalog_items"""


def stock_from_movements(spark: SparkSession, root: str) -> DataFrame:
    """Current stock per managed item from purchases minus sales."""
    t = Tables(spark, root)
    return ops.stock_from_movements(t.catalog_items, t.invoice_lines, t.order_lines)


STOCK_FROM_MOVEMENTS_SQL = "WITH " + STOCK_CTE + """
SELECT *, current_stock * unit_cost AS total_value FROM stock"""


def inventory_snapshot(spark: SparkSession, root: str, snapshot_base: str | None = None) -> DataFrame:
    """Canonical inventory of managed items, written as a table dated by the day after the last order."""
    t = Tables(spark, root)
    day = t.shop_orders.agg(F.date_add(F.max(epoch_to_date("created")), 1).alias("d")).first()["d"]
    base = snapshot_base or os.path.join(sinks.run_folder(spark, "snapshot"), "inventory_snapshot")
    path = os.path.join(base, f"snapshot_date={day.isoformat() if day else 'none'}")
    return sinks.write_and_reload(snapshot_of(t), path)


INVENTORY_SNAPSHOT_SQL = "WITH " + SNAPSHOT_CTE + """
SELECT *, 10.0 AS reorder_point, 50.0 AS reorder_quantity, 0.0 AS stock_variance_rate
FROM inventory_snapshot"""


def latest_stock_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Report-based stock of managed items on the latest report date."""
    t = Tables(spark, root)
    return ops.latest_stock_snapshot(t.stock_reports, t.catalog_items)


LATEST_SNAPSHOT_CTE = """
cnt AS (SELECT count(*) FILTER (WHERE manage_inventory = 1) nm, count(*) n FROM catalog_items),
ms AS (SELECT c.* FROM catalog_items c, cnt WHERE c.manage_inventory = 1 OR cnt.nm < greatest(5, 0.01 * cnt.n)),
lr AS (SELECT DISTINCT * FROM stock_reports WHERE report_date = (SELECT max(report_date) FROM stock_reports)),
snap AS (
  SELECT r.report_date, r.location_id, r.item_id, ms.title, r.quantity_on_hand, r.unit_cost, r.total_value,
         r.variance, r.days_in_stock, r.expiry_date, ms.shelf_life_days,
         """ + shelf_life_sql("ms.") + """ AS shelf
  FROM lr r JOIN ms ON ms.id = r.item_id)"""

LATEST_STOCK_SNAPSHOT_SQL = "WITH " + LATEST_SNAPSHOT_CTE + " SELECT * EXCLUDE (shelf) FROM snap"


def estimated_stock(spark: SparkSession, root: str) -> DataFrame:
    """Sales-pace stock estimate for managed items (last-resort inventory source)."""
    t = Tables(spark, root)
    return ops.estimated_stock(t.catalog_items, daily_sales_of(t))


ESTIMATED_STOCK_SQL = "WITH " + DAILY_SALES_CTE + """,
a AS (SELECT item_id, avg(quantity_sold) a FROM daily_sales GROUP BY item_id)
SELECT c.id AS item_id, a.a AS avg_daily_sales,
       CAST(greatest(round_even(coalesce(a.a, 5) * 10.5, 0), 0) AS BIGINT) AS current_stock,
       coalesce(3 * a.a, 10) AS reorder_point, coalesce(7 * a.a, 50) AS reorder_quantity
FROM catalog_items c LEFT JOIN a ON a.item_id = c.id WHERE c.manage_inventory = 1"""


def stock_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Headline stock figures over movement-based stock."""
    t = Tables(spark, root)
    return ops.stock_kpis(ops.stock_from_movements(t.catalog_items, t.invoice_lines, t.order_lines))


STOCK_KPIS_SQL = "WITH " + STOCK_CTE + """
SELECT CAST(coalesce(sum(current_stock), 0) AS BIGINT) AS total_stock, count(*) AS items,
       count(*) FILTER (WHERE current_stock > 0) AS items_in_stock,
       count(*) FILTER (WHERE current_stock = 0) AS out_of_stock,
       CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE current_stock > 0) / count(*) END
         AS availability_pct
FROM stock"""


def expiring_within_days(spark: SparkSession, root: str, threshold: int = 7) -> DataFrame:
    """Latest stock rows at or below the remaining-shelf-days threshold."""
    t = Tables(spark, root)
    snap = ops.latest_stock_snapshot(t.stock_reports, t.catalog_items, with_estimate=True)
    return ops.expiring_within_days(snap, threshold)


EXPIRING_WITHIN_DAYS_SQL = "WITH " + LATEST_SNAPSHOT_CTE + """
SELECT * FROM (
  SELECT location_id, item_id, quantity_on_hand,
         CAST(greatest(shelf - coalesce(days_in_stock, 3), 0) AS INTEGER) AS days_until_expiration
  FROM snap) WHERE days_until_expiration <= 7
ORDER BY days_until_expiration, item_id, location_id NULLS LAST"""


def expiring_by_date(spark: SparkSession, root: str, days: int = 7, as_of: str | None = None) -> DataFrame:
    """Latest-report rows expiring on or before as_of plus N days."""
    return ops.expiring_by_date(Tables(spark, root).stock_reports, days, as_of)


EXPIRING_BY_DATE_SQL = """
SELECT location_id, item_id, quantity_on_hand, expiry_date
FROM (SELECT DISTINCT * FROM stock_reports WHERE report_date = (SELECT max(report_date) FROM stock_reports))
WHERE expiry_date IS NOT NULL AND expiry_date <= report_date + 7
ORDER BY expiry_date, item_id, location_id"""


def expiry_promotion(spark: SparkSession, root: str, days: int = 7, discount_percent=None,
                     scope: str | None = None) -> DataFrame:
    """Markdown proposal for the ten soonest-expiring stock rows."""
    exp = ops.expiring_by_date(Tables(spark, root).stock_reports, days)
    return ops.expiry_promotion(exp, discount_percent, scope)


EXPIRY_PROMOTION_SQL = """
SELECT CAST(row_number() OVER (ORDER BY expiry_date, item_id, location_id) AS INTEGER) AS rank,
       location_id, item_id, expiry_date,
       'Bundle near-expiry items with top sellers and apply a promotional markdown.' AS strategy
FROM (SELECT DISTINCT * FROM stock_reports WHERE report_date = (SELECT max(report_date) FROM stock_reports))
WHERE expiry_date IS NOT NULL AND expiry_date <= report_date + 7
ORDER BY expiry_date, item_id, location_id LIMIT 10"""


def stock_variance_trend(spark: SparkSession, root: str) -> DataFrame:
    """Count variance per location and item over report dates."""
    return ops.stock_variance_trend(Tables(spark, root).stock_reports)


STOCK_VARIANCE_TREND_SQL = """
WITH g AS (SELECT location_id, item_id, report_date, sum(coalesce(variance, 0)) variance,
                  sum(coalesce(quantity_on_hand, 0)) quantity_on_hand
           FROM (SELECT DISTINCT * FROM stock_reports WHERE location_id IS NOT NULL) GROUP BY ALL)
SELECT *, CASE WHEN quantity_on_hand <> 0 THEN variance / quantity_on_hand ELSE 0 END AS variance_rate,
       variance - lag(variance) OVER (PARTITION BY location_id, item_id ORDER BY report_date) AS variance_change
FROM g"""


def item_price_profile(spark: SparkSession, root: str) -> DataFrame:
    """Price tier and clipped profit margin of every catalog row."""
    return ops.item_price_profile(Tables(spark, root).catalog_items)


ITEM_PRICE_PROFILE_SQL = """
WITH e AS (SELECT list_distinct(quantile_cont(price, [0.2, 0.4, 0.6, 0.8])) AS edges
           FROM catalog_items WHERE price IS NOT NULL)
SELECT id AS item_id, price,
       CASE WHEN price IS NOT NULL THEN CAST(1 + len(list_filter(e.edges, lambda x: x < price)) AS INTEGER) END
         AS price_tier,
       CASE WHEN price IS NOT NULL AND unit_cost IS NOT NULL AND price <> 0
            THEN least(greatest((price - unit_cost) / price, 0), 1) END AS profit_margin
FROM catalog_items, e"""


def item_search(spark: SparkSession, root: str, q: str = "croissant") -> DataFrame:
    """Catalog rows whose title contains the search text, ignoring case."""
    return ops.item_search(Tables(spark, root).catalog_items, q)


ITEM_SEARCH_SQL = """
SELECT id AS item_id, title, type FROM catalog_items
WHERE title IS NOT NULL AND contains(lower(title), 'croissant')"""


def item_name_mapping(spark: SparkSession, root: str) -> DataFrame:
    """Display names: catalog items paired with menu items by position, fallback 'Item <id>'."""
    return datasets.item_name_mapping(Tables(spark, root).catalog_items)
