"""SQL fragments shared by the result SQL of several jobs (DuckDB dialect)."""

# Closed-order sale lines with place, UTC date and order attributes.
SALE_LINES_CTE = """
sale_lines AS (
  SELECT l.order_id, l.item_id, l.quantity, l.price, l.title, l.cost,
         o.place_id, o.created, o.channel, o.type AS order_type, o.platform,
         DATE '1970-01-01' + CAST(o.created // 86400 AS INTEGER) AS date
  FROM order_lines l JOIN shop_orders o ON l.order_id = o.id
  WHERE o.status = 'Closed' AND l.item_id IS NOT NULL)"""

DAILY_SALES_CTE = SALE_LINES_CTE + """,
daily_sales AS (
  SELECT place_id, item_id, date,
         sum(coalesce(quantity, 0)) AS quantity_sold,
         sum(coalesce(price, 0)) AS revenue,
         sum(coalesce(price, 0) * coalesce(quantity, 0)) AS gross_revenue
  FROM sale_lines GROUP BY place_id, item_id, date)"""

ITEM_SERIES_CTE = SALE_LINES_CTE + """,
item_daily_series AS (
  SELECT item_id, date, sum(coalesce(quantity, 0)) AS quantity_sold,
         sum(coalesce(price, 0) * coalesce(quantity, 0)) AS gross_revenue,
         count(DISTINCT order_id) AS order_count
  FROM sale_lines GROUP BY item_id, date)"""


def epoch_date(col: str) -> str:
    return f"(DATE '1970-01-01' + CAST({col} // 86400 AS INTEGER))"

def shelf_life_sql(p: str = "") -> str:
    """Shelf life given in the catalog row (alias prefix ``p``), else guessed from keywords."""
    return f"""coalesce({p}shelf_life_days, CASE
  WHEN regexp_matches(lower(coalesce({p}title, '')), 'milk|cream|yogurt|cheese|salad|sandwich|fresh|juice|smoothie') THEN 3
  WHEN regexp_matches(lower(coalesce({p}title, '')), 'bread|pastry|cake|muffin|croissant|coffee|latte|cappuccino') THEN 7
  WHEN regexp_matches(lower(coalesce({p}type, '')), 'packaged|canned|bottled') THEN 30
  WHEN regexp_matches(lower(coalesce({p}type, '')), 'frozen|dry|grain|pasta|rice') THEN 90
  WHEN regexp_matches(lower(coalesce({p}type, '')), 'beverage|snack|condiment') THEN 60
  ELSE 14 END)"""


SHELF_LIFE_SQL_EXPR = shelf_life_sql()

STOCK_CTE = """
stock AS (
  SELECT c.id AS item_id, coalesce(b.p, 0) AS total_purchased, coalesce(s.q, 0) AS total_sold,
         CAST(round_even(greatest(coalesce(b.p, 0) - coalesce(s.q, 0), 0), 0) AS BIGINT) AS current_stock,
         coalesce(b.c, 30) AS unit_cost
  FROM catalog_items c
  LEFT JOIN (SELECT item_id, sum(coalesce(quantity, 0)) p, avg(unit_price) c FROM invoice_lines
             WHERE item_id IS NOT NULL GROUP BY item_id) b ON b.item_id = c.id
  LEFT JOIN (SELECT item_id, sum(coalesce(quantity, 0)) q FROM order_lines
             WHERE item_id IS NOT NULL GROUP BY item_id) s ON s.item_id = c.id
  WHERE c.manage_inventory = 1)"""

SNAPSHOT_CTE = STOCK_CTE + """,
inventory_snapshot AS (
  SELECT s.item_id, c.title AS item_name, s.current_stock AS quantity_on_hand, s.unit_cost,
         coalesce(c.price, s.unit_cost / 0.6) AS price, s.current_stock * s.unit_cost AS total_value,
         CAST(""" + shelf_life_sql("c.") + """ AS INTEGER) AS shelf_life_days, 3 AS days_in_stock,
         greatest(CAST(""" + shelf_life_sql("c.") + """ AS INTEGER) - 3, 0) AS days_until_expiration
  FROM stock s JOIN (SELECT * FROM catalog_items WHERE manage_inventory = 1) c ON c.id = s.item_id)"""
