"""Planning jobs: stock losses and expected waste, shift load, menu costs, retention and price response."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.operators import business_views, features, stock_usage
from larder.operators.sales import item_ingredient_consumption
from larder.plans.sales_jobs import daily_sales_of, item_series_of, line_parts, sale_lines
from larder.plans.sql_common import DAILY_SALES_CTE, ITEM_SERIES_CTE, SALE_LINES_CTE, epoch_date
from larder.sources.tables import Tables

AS_OF = "2025-01-01"


def _usage(t: Tables, parts: int | None = None) -> DataFrame:
    """Daily usage in ``parts``: sales and ingredient use of a place's item lie in the same one already."""
    parts = parts or line_parts(t)
    return stock_usage.daily_usage(daily_sales_of(t, parts), item_ingredient_consumption(sale_lines(t), t.recipe_lines, parts))


def _stock_parts(t: Tables) -> int:
    return line_parts(t) + t.stock_reports.count() // 100_000


def stock_usage_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Unexplained losses and least deliveries between consecutive stock counts of a place and item."""
    t = Tables(spark, root)
    parts = _stock_parts(t)
    return stock_usage.stock_usage_reconciliation(t.stock_reports, _usage(t, parts), parts)


STOCK_USAGE_RECONCILIATION_SQL = "WITH " + DAILY_SALES_CTE + """,
usage AS (
  SELECT place_id, item_id, date, quantity_sold AS used FROM daily_sales
  UNION ALL
  SELECT s.place_id, r.ingredient_id, s.date, coalesce(s.quantity * r.quantity_per_serving, 0)
  FROM sale_lines s JOIN (SELECT DISTINCT * FROM recipe_lines) r ON r.menu_item_id = s.item_id),
counts AS (
  SELECT location_id, item_id, report_date, sum(quantity_on_hand) AS quantity_on_hand
  FROM (SELECT DISTINCT * FROM stock_reports) WHERE location_id IS NOT NULL AND quantity_on_hand IS NOT NULL GROUP BY ALL),
pairs AS (
  SELECT *, lag(report_date) OVER w AS previous_date, lag(quantity_on_hand) OVER w AS previous_quantity
  FROM counts WINDOW w AS (PARTITION BY location_id, item_id ORDER BY report_date)),
explained AS (
  SELECT p.*, coalesce((SELECT sum(used) FROM usage u WHERE u.place_id = p.location_id AND u.item_id = p.item_id
                        AND u.date >= p.previous_date AND u.date < p.report_date), 0) AS usage
  FROM pairs p WHERE previous_date IS NOT NULL)
SELECT *, greatest(previous_quantity - quantity_on_hand - usage, 0) AS unexplained_loss,
       greatest(usage + quantity_on_hand - previous_quantity, 0) AS received
FROM explained"""


def expected_waste_by_batch(spark: SparkSession, root: str) -> DataFrame:
    """Units and value of counted stock that will expire before it is used."""
    t = Tables(spark, root)
    parts = _stock_parts(t)
    return stock_usage.expected_waste_by_batch(t.stock_reports, _usage(t, parts), parts)


def expired_stock_loss(spark: SparkSession, root: str) -> DataFrame:
    """Stock found expired on the shelf, per location and month."""
    return stock_usage.expired_stock_loss(Tables(spark, root).stock_reports)


EXPIRED_STOCK_LOSS_SQL = """
WITH e AS (SELECT DISTINCT * FROM stock_reports WHERE quantity_on_hand > 0 AND expiry_date <= report_date),
f AS (SELECT location_id, item_id, expiry_date, min(report_date) AS report_date FROM e GROUP BY ALL)
SELECT e.location_id, CAST(date_trunc('month', e.report_date) AS DATE) AS month, count(DISTINCT e.item_id) AS expired_items,
       sum(quantity_on_hand) AS expired_units, sum(coalesce(total_value, quantity_on_hand * unit_cost, 0)) AS expired_value
FROM e JOIN f ON e.location_id IS NOT DISTINCT FROM f.location_id AND e.item_id = f.item_id
  AND e.expiry_date = f.expiry_date AND e.report_date = f.report_date
GROUP BY ALL"""


def hourly_order_load(spark: SparkSession, root: str) -> DataFrame:
    """Orders and units that each place handles per weekday and hour."""
    t = Tables(spark, root)
    return business_views.hourly_order_load(t.shop_orders, t.order_lines)


HOURLY_ORDER_LOAD_SQL = f"""
WITH o AS (SELECT id, place_id, {epoch_date('created')} AS date, CAST(created // 3600 % 24 AS INTEGER) AS hour
           FROM shop_orders WHERE status = 'Closed'),
calendar AS (SELECT place_id, unnest(generate_series(min(date), max(date), INTERVAL 1 DAY)) AS d FROM o GROUP BY place_id),
days AS (SELECT place_id, isodow(d) - 1 AS day_of_week, count(*) AS days FROM calendar GROUP BY ALL),
per_date AS (
  SELECT place_id, date, hour, count(*) AS orders,
         sum(coalesce((SELECT sum(quantity) FROM order_lines l WHERE l.order_id = o.id), 0)) AS units
  FROM o GROUP BY ALL)
SELECT p.place_id, isodow(p.date) - 1 AS day_of_week, hour, any_value(days) AS days, sum(orders) / any_value(days) AS avg_orders,
       max(orders) AS peak_orders, sum(units) / any_value(days) AS avg_units
FROM per_date p JOIN days d ON d.place_id = p.place_id AND d.day_of_week = isodow(p.date) - 1
GROUP BY p.place_id, isodow(p.date), hour"""


def menu_item_costing(spark: SparkSession, root: str) -> DataFrame:
    """Cost per serving, selling price and margin of every menu item with a recipe."""
    t = Tables(spark, root)
    return business_views.menu_item_costing(t.recipe_lines, t.invoice_lines, item_series_of(t))


MENU_ITEM_COSTING_SQL = "WITH " + ITEM_SERIES_CTE + """,
paid AS (
  SELECT item_id, sum(coalesce(total_amount, quantity * unit_price)) / nullif(sum(quantity), 0) AS price
  FROM invoice_lines WHERE quantity IS NOT NULL AND coalesce(total_amount, quantity * unit_price) IS NOT NULL GROUP BY item_id),
c AS (
  SELECT menu_item_id, r.quantity_per_serving * coalesce(p.price, r.unit_cost) AS cost
  FROM (SELECT DISTINCT * FROM recipe_lines) r LEFT JOIN paid p ON p.item_id = r.ingredient_id),
m AS (SELECT menu_item_id, coalesce(sum(cost), 0) AS serving_cost, count(*) - count(cost) AS uncosted_rows FROM c GROUP BY 1),
s AS (SELECT item_id, sum(quantity_sold) AS units, sum(gross_revenue) AS revenue FROM item_daily_series GROUP BY 1),
j AS (SELECT m.*, coalesce(units, 0) AS units_sold, coalesce(revenue, 0) AS gross_revenue FROM m LEFT JOIN s ON s.item_id = m.menu_item_id)
SELECT *, gross_revenue / nullif(units_sold, 0) AS avg_price, gross_revenue - units_sold * serving_cost AS margin,
       100 * (gross_revenue - units_sold * serving_cost) / nullif(gross_revenue, 0) AS margin_pct
FROM j"""


def merchant_retention_cohorts(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """How many merchants of each signup month stay, sell and earn in the months after."""
    t = Tables(spark, root)
    return business_views.merchant_retention_cohorts(t.places, t.shop_orders, as_of)


MERCHANT_RETENTION_COHORTS_SQL = f"""
WITH p AS (SELECT id, CAST(date_trunc('month', {epoch_date('contract_start')}) AS DATE) AS cohort_month,
                  {epoch_date('termination_date')} AS ended FROM places WHERE contract_start IS NOT NULL),
m AS (SELECT cohort_month, CAST(unnest(generate_series(cohort_month, DATE '{AS_OF}' - INTERVAL 1 MONTH, INTERVAL 1 MONTH)) AS DATE) AS month
      FROM (SELECT DISTINCT cohort_month FROM p)),
o AS (SELECT place_id, CAST(date_trunc('month', {epoch_date('created')}) AS DATE) AS month, coalesce(total_amount, 0) AS amount
      FROM shop_orders WHERE status = 'Closed'),
s AS (SELECT cohort_month, month, count(DISTINCT id) AS selling, sum(amount) AS revenue FROM o JOIN p ON p.id = o.place_id GROUP BY ALL)
SELECT m.cohort_month, m.month, date_diff('month', m.cohort_month, m.month) AS month_number, count(*) AS cohort_size,
       count(*) FILTER (WHERE ended IS NULL OR ended >= m.month) AS active_places,
       count(*) FILTER (WHERE ended IS NULL OR ended >= m.month) / count(*) AS retention,
       CASE WHEN m.month >= (SELECT min(month) FROM o) THEN coalesce(any_value(selling), 0) END AS selling_places,
       CASE WHEN m.month >= (SELECT min(month) FROM o) THEN coalesce(any_value(revenue), 0) END AS revenue
FROM m JOIN p ON p.cohort_month = m.cohort_month LEFT JOIN s ON s.cohort_month = m.cohort_month AND s.month = m.month
GROUP BY m.cohort_month, m.month"""


def price_elasticity(spark: SparkSession, root: str) -> DataFrame:
    """How strongly each item sells more when it is cheaper."""
    return business_views.price_elasticity(sale_lines(Tables(spark, root)))


PRICE_ELASTICITY_SQL = "WITH " + SALE_LINES_CTE + """,
d AS (SELECT item_id, place_id, date, date_trunc('month', date) AS month, sum(quantity) AS q, sum(price * quantity) / sum(quantity) AS p
      FROM sale_lines WHERE price > 0 AND quantity > 0 GROUP BY ALL),
g AS (SELECT item_id, place_id, month, avg(ln(p)) AS mx, avg(ln(q)) AS my, max(p) - min(p) AS step FROM d GROUP BY ALL)
SELECT item_id, count(*) AS sales_days, min(p) AS lowest_price, max(p) AS highest_price,
       CASE WHEN max(step) > 0.001 THEN sum((ln(p) - mx) * (ln(q) - my)) / sum((ln(p) - mx) * (ln(p) - mx)) END AS elasticity
FROM d JOIN g USING (item_id, place_id, month) GROUP BY item_id"""


def campaign_features_fixed(spark: SparkSession, root: str) -> DataFrame:
    """Ten campaign features per sales date; campaigns without a type share a type code of their own."""
    t = Tables(spark, root)
    typed = t.campaigns.withColumn("type", F.coalesce(F.concat(F.lit("type "), "type"), F.lit("none")))
    return features.campaign_features(daily_sales_of(t).select("date").distinct(), typed)


CAMPAIGN_FEATURES_FIXED_SQL = "WITH " + DAILY_SALES_CTE + f""",
c AS (SELECT campaign_id, type, discount_value, {epoch_date('start_date')} AS s, {epoch_date('end_date')} AS e FROM campaigns),
code AS (SELECT type, row_number() OVER (ORDER BY min(campaign_id)) AS code FROM c GROUP BY type),
d AS (SELECT DISTINCT date FROM daily_sales),
a AS (SELECT d.date, count(*) AS n, min(campaign_id) AS campaign_id FROM d JOIN c ON d.date BETWEEN s AND e GROUP BY d.date)
SELECT d.date, CASE WHEN n > 0 THEN 1 ELSE 0 END AS is_campaign_active, coalesce(discount_value, 0) AS campaign_discount_pct,
       coalesce(d.date - s, 999) AS days_since_campaign_start, coalesce(e - d.date, 999) AS days_until_campaign_end,
       coalesce(n, 0) AS campaign_intensity,
       CASE WHEN EXISTS (SELECT 1 FROM c x WHERE x.s - d.date BETWEEN 1 AND 3) THEN 1 ELSE 0 END AS is_pre_campaign,
       CASE WHEN EXISTS (SELECT 1 FROM c x WHERE d.date - x.e BETWEEN 1 AND 3) THEN 1 ELSE 0 END AS is_post_campaign,
       coalesce(e - s, 0) AS campaign_duration, coalesce((d.date - s) / (e - s + 1), 0) AS campaign_progress,
       coalesce(code, 0) AS campaign_type_encoded
FROM d LEFT JOIN a USING (date) LEFT JOIN c USING (campaign_id)
LEFT JOIN code ON c.campaign_id IS NOT NULL AND code.type IS NOT DISTINCT FROM c.type"""
