"""Sales jobs: daily sales, item series and sales analytics over the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from larder.operators import sales as ops
from larder.plans.sql_common import DAILY_SALES_CTE, ITEM_SERIES_CTE, SALE_LINES_CTE, epoch_date
from larder.sources.tables import Tables


def line_parts(t: Tables, each: int = 100_000) -> int:
    """A number of parts with about ``each`` order lines, so that a task's memory doesn't grow with the tables."""
    return t.order_lines.count() // each + 1


def dealt_lines(t: Tables) -> DataFrame:
    """Order lines dealt out by order: what a task sums up before the next exchange then stays small."""
    return ops.dealt(t.order_lines, line_parts(t, 250_000), "order_id")


def dealt_orders(t: Tables) -> DataFrame:
    """Orders in the same parts as their ``dealt_lines``, so that the two join without a further exchange."""
    return ops.dealt(t.shop_orders, line_parts(t, 250_000), "id")


def sale_lines(t: Tables) -> DataFrame:
    return ops.closed_sale_lines(dealt_lines(t), dealt_orders(t))


def daily_sales_of(t: Tables, parts: int | None = None) -> DataFrame:
    return ops.daily_sales(sale_lines(t), parts=parts or line_parts(t))


def item_series_of(t: Tables) -> DataFrame:
    return ops.item_daily_series(sale_lines(t), line_parts(t))


def daily_sales(spark: SparkSession, root: str) -> DataFrame:
    """Units, summed unit prices and gross revenue per place, item and day of closed orders."""
    t = Tables(spark, root)
    return ops.daily_sales(sale_lines(t), t.catalog_items, line_parts(t))


DAILY_SALES_SQL = "WITH " + DAILY_SALES_CTE + """
SELECT d.*, c.item_title FROM daily_sales d
LEFT JOIN (SELECT id, min(title) AS item_title FROM catalog_items GROUP BY id) c ON c.id = d.item_id"""


def item_daily_series(spark: SparkSession, root: str) -> DataFrame:
    """Dense per-item daily series across places, the input of features and forecasts."""
    return item_series_of(Tables(spark, root))


ITEM_DAILY_SERIES_SQL = "WITH " + ITEM_SERIES_CTE + " SELECT * FROM item_daily_series"


def daily_sales_enriched(spark: SparkSession, root: str) -> DataFrame:
    """Daily sales by channel, order type and platform with cost of goods and campaign flags."""
    t = Tables(spark, root)
    return ops.daily_sales_enriched(sale_lines(t), t.invoice_lines, t.campaigns)


DAILY_SALES_ENRICHED_SQL = "WITH " + SALE_LINES_CTE + f""",
inv AS (SELECT item_id, avg(unit_price) AS c FROM invoice_lines
        WHERE item_id IS NOT NULL AND unit_price IS NOT NULL GROUP BY item_id),
g AS (
  SELECT s.place_id, s.item_id, s.date, s.channel, s.order_type AS type, s.platform,
         sum(coalesce(quantity, 0)) AS quantity_sold, sum(coalesce(price, 0)) AS revenue,
         sum(coalesce(coalesce(inv.c, s.cost, 0.6 * s.price), 0)) AS cost,
         count(DISTINCT order_id) AS num_orders
  FROM sale_lines s LEFT JOIN inv ON inv.item_id = s.item_id
  GROUP BY ALL),
camp AS (SELECT campaign_id, type, discount_value, {epoch_date('start_date')} AS cs,
                {epoch_date('end_date')} AS ce FROM campaigns),
flags AS (
  SELECT d.date, 1 AS active,
         arg_max(c.type, c.campaign_id) FILTER (WHERE c.type IS NOT NULL) AS ctype,
         arg_max(c.discount_value, c.campaign_id) FILTER (WHERE c.discount_value IS NOT NULL) AS cdisc
  FROM (SELECT DISTINCT date FROM g) d JOIN camp c ON d.date BETWEEN c.cs AND c.ce
  GROUP BY d.date)
SELECT g.*, coalesce(f.active, 0) AS is_campaign_active, f.ctype AS campaign_type,
       coalesce(f.cdisc, 0) AS campaign_discount_pct
FROM g LEFT JOIN flags f ON f.date = g.date"""


def top_selling_items(spark: SparkSession, root: str) -> DataFrame:
    """The ten items with most units sold in closed orders."""
    t = Tables(spark, root)
    return ops.top_selling_items(sale_lines(t), t.catalog_items, 10)


TOP_SELLING_ITEMS_SQL = "WITH " + SALE_LINES_CTE + """,
tot AS (SELECT item_id, sum(coalesce(quantity, 0)) AS quantity_sold FROM sale_lines GROUP BY item_id)
SELECT CAST(row_number() OVER (ORDER BY quantity_sold DESC, item_id) AS INTEGER) AS rank,
       t.item_id, c.title, t.quantity_sold
FROM tot t LEFT JOIN (SELECT id, min(title) AS title FROM catalog_items GROUP BY id) c ON c.id = t.item_id
ORDER BY quantity_sold DESC, item_id LIMIT 10"""


def top_sellers_by_period(spark: SparkSession, root: str) -> DataFrame:
    """Most-ordered items per place and month with their rank."""
    t = Tables(spark, root)
    return ops.top_sellers_by_period(sale_lines(t), line_parts(t))


TOP_SELLERS_BY_PERIOD_SQL = "WITH " + SALE_LINES_CTE + """,
g AS (SELECT item_id AS menu_item_id, place_id, strftime(date, '%Y-%m') AS period,
             count(DISTINCT order_id) AS order_count,
             sum(coalesce(price, 0) * coalesce(quantity, 0)) AS total_revenue
      FROM sale_lines GROUP BY ALL)
SELECT *, CAST(rank() OVER (PARTITION BY place_id, period ORDER BY order_count DESC) AS INTEGER) AS rank
FROM g"""


def item_sales_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per item statistics of daily units sold over place-days with sales."""
    return ops.item_sales_stats(daily_sales_of(Tables(spark, root)))


ITEM_SALES_STATS_SQL = "WITH " + DAILY_SALES_CTE + """
SELECT item_id, avg(quantity_sold) AS avg_daily_sales,
       coalesce(stddev_samp(quantity_sold), 0) AS std_daily_sales,
       max(quantity_sold) AS max_daily_sales, sum(quantity_sold) AS total_sales,
       count(*) AS days_sold
FROM daily_sales GROUP BY item_id"""


def sales_by_period(spark: SparkSession, root: str, period: str = "W") -> DataFrame:
    """Weekly (or daily / monthly) units per item with empty periods as zero."""
    return ops.sales_by_period(item_series_of(Tables(spark, root)), period)


SALES_BY_PERIOD_SQL = "WITH " + ITEM_SERIES_CTE + """,
w AS (SELECT item_id, CAST(date_trunc('week', date) AS DATE) + 6 AS period_end, sum(quantity_sold) AS q
      FROM item_daily_series GROUP BY ALL),
b AS (SELECT item_id, min(period_end) lo, max(period_end) hi FROM w GROUP BY item_id),
spine AS (SELECT item_id, CAST(unnest(generate_series(lo, hi, INTERVAL 7 DAY)) AS DATE) AS period_end FROM b)
SELECT s.item_id, s.period_end, coalesce(w.q, 0) AS quantity_sold
FROM spine s LEFT JOIN w USING (item_id, period_end)"""


def distinct_orders_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct closed orders per place, item and day."""
    t = Tables(spark, root)
    return ops.distinct_orders_approx(sale_lines(t), parts=line_parts(t))


def daily_quantity_quantiles_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, p90 and p99 of daily units per item."""
    return ops.daily_quantity_quantiles_approx(daily_sales_of(Tables(spark, root)))


def menu_engineering_quadrants(spark: SparkSession, root: str) -> DataFrame:
    """Menu engineering classes per place and item."""
    t = Tables(spark, root)
    return ops.menu_engineering_quadrants(sale_lines(t), t.catalog_items)


MENU_ENGINEERING_QUADRANTS_SQL = "WITH " + SALE_LINES_CTE + """,
u AS (SELECT place_id, item_id, sum(coalesce(quantity, 0)) AS units FROM sale_lines GROUP BY ALL),
m AS (SELECT id AS item_id, first(price - unit_cost) AS unit_margin FROM catalog_items
      WHERE price IS NOT NULL AND unit_cost IS NOT NULL GROUP BY id),
j AS (SELECT u.*, m.unit_margin, avg(units) OVER (PARTITION BY place_id) au,
             avg(unit_margin) OVER (PARTITION BY place_id) am FROM u JOIN m USING (item_id))
SELECT place_id, item_id, units, unit_margin,
       CASE WHEN units >= au AND unit_margin >= am THEN 'star' WHEN units >= au THEN 'plowhorse'
            WHEN unit_margin >= am THEN 'puzzle' ELSE 'dog' END AS quadrant
FROM j"""


def campaign_effectiveness(spark: SparkSession, root: str) -> DataFrame:
    """Daily units and revenue inside versus outside each campaign, with uplift."""
    t = Tables(spark, root)
    return ops.campaign_effectiveness(sale_lines(t), t.campaigns)


CAMPAIGN_EFFECTIVENESS_SQL = "WITH " + SALE_LINES_CTE + f""",
days AS (SELECT date, sum(coalesce(quantity, 0)) q, sum(coalesce(price, 0) * coalesce(quantity, 0)) r
         FROM sale_lines GROUP BY date),
camp AS (SELECT campaign_id, {epoch_date('start_date')} cs, {epoch_date('end_date')} ce FROM campaigns),
x AS (SELECT c.campaign_id, count(*) FILTER (WHERE d.date BETWEEN c.cs AND c.ce) AS days_in,
             avg(d.q) FILTER (WHERE d.date BETWEEN c.cs AND c.ce) AS avg_qty_in,
             avg(d.q) FILTER (WHERE NOT coalesce(d.date BETWEEN c.cs AND c.ce, false)) AS avg_qty_out,
             avg(d.r) FILTER (WHERE d.date BETWEEN c.cs AND c.ce) AS avg_revenue_in
      FROM camp c, days d GROUP BY c.campaign_id)
SELECT *, CASE WHEN avg_qty_out <> 0 THEN 100 * (avg_qty_in / avg_qty_out - 1) END AS uplift_pct FROM x"""


def merchant_performance_churn(spark: SparkSession, root: str, as_of: str = "2025-01-01") -> DataFrame:
    """Merchant status, tenure, closed orders and order revenue."""
    t = Tables(spark, root)
    return ops.merchant_performance_churn(t.places, t.shop_orders, as_of)


MERCHANT_PERFORMANCE_CHURN_SQL = """
WITH o AS (SELECT place_id, count(*) n, sum(coalesce(total_amount, 0)) r FROM shop_orders
           WHERE status = 'Closed' GROUP BY place_id)
SELECT p.id AS place_id, p.title, p.termination_date IS NULL AS is_active,
       CAST(floor((coalesce(p.termination_date, epoch(TIMESTAMP '2025-01-01')) - p.contract_start) / 86400)
            AS INTEGER) AS tenure_days,
       coalesce(o.n, 0) AS closed_orders, coalesce(o.r, 0) AS revenue
FROM places p LEFT JOIN o ON o.place_id = p.id"""


def platform_vs_merchant_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Merchant order revenue beside settled payments per place and month."""
    t = Tables(spark, root)
    return ops.platform_vs_merchant_revenue(t.shop_orders, t.payments)


PLATFORM_VS_MERCHANT_REVENUE_SQL = f"""
WITH m AS (SELECT place_id, date_trunc('month', {epoch_date('created')}) AS month,
                  sum(coalesce(total_amount, 0)) v FROM shop_orders
           WHERE status = 'Closed' AND place_id IS NOT NULL AND created IS NOT NULL GROUP BY ALL),
p AS (SELECT place_id, date_trunc('month', {epoch_date('created')}) AS month,
             sum(coalesce(amount, 0)) v FROM payments
      WHERE status = 'Settled' AND place_id IS NOT NULL AND created IS NOT NULL GROUP BY ALL)
SELECT coalesce(m.place_id, p.place_id) AS place_id, CAST(coalesce(m.month, p.month) AS DATE) AS month,
       coalesce(m.v, 0) AS merchant_revenue, coalesce(p.v, 0) AS settled_payments
FROM m FULL JOIN p ON m.place_id = p.place_id AND m.month = p.month"""


def cash_variance_by_place_day(spark: SparkSession, root: str) -> DataFrame:
    """Cash drawer reconciliation per place and day."""
    return ops.cash_variance_by_place_day(Tables(spark, root).cash_balances)


CASH_VARIANCE_BY_PLACE_DAY_SQL = """
SELECT place_id, balance_date, sum(expected_cash) AS expected_cash, sum(actual_cash) AS actual_cash,
       sum(coalesce(variance, actual_cash - expected_cash, 0)) AS variance
FROM (SELECT DISTINCT * FROM cash_balances) GROUP BY place_id, balance_date"""


def item_ingredient_consumption(spark: SparkSession, root: str) -> DataFrame:
    """Ingredient use implied by closed sales per place, ingredient and day."""
    t = Tables(spark, root)
    return ops.item_ingredient_consumption(sale_lines(t), t.recipe_lines, line_parts(t))


ITEM_INGREDIENT_CONSUMPTION_SQL = "WITH " + SALE_LINES_CTE + """,
r AS (SELECT DISTINCT * FROM recipe_lines)
SELECT s.place_id, r.ingredient_id, s.date,
       sum(coalesce(s.quantity * r.quantity_per_serving, 0)) AS consumed,
       count(DISTINCT r.menu_item_id) AS menu_items
FROM sale_lines s JOIN r ON r.menu_item_id = s.item_id GROUP BY ALL"""
