"""Daily decision jobs: baseline forecast, expiry risk, actions, bundles, prep and summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.operators import demand, inventory, promo, recipes, reports, risk
from larder.plans.inventory_jobs import snapshot_of
from larder.plans.sales_jobs import daily_sales_of, line_parts
from larder.plans.sql_common import DAILY_SALES_CTE, SNAPSHOT_CTE, STOCK_CTE
from larder.sources.tables import Tables

PRIORITY_COLUMNS = ["item_id", "quantity_on_hand", "days_until_expiration", "predicted_daily_demand",
                    "days_of_inventory", "risk_score", "risk_category"]
ACTION_COLUMNS = ["item_id", "item_name", "risk_category", "recommended_action", "discount_percentage",
                  "priority", "estimated_revenue_loss", "potential_recovery"]


class DecisionChain:
    """The daily decision chain over one set of tables, each step built once."""

    def __init__(self, spark: SparkSession, root: str, as_of: str | None = None):
        self.t = Tables(spark, root)
        self.daily = daily_sales_of(self.t)
        self.forecast = demand.historical_mean_forecast(self.daily)
        self.rollup = demand.item_forecast_rollup(self.forecast)
        self.snapshot = snapshot_of(self.t)
        self.priority = risk.prioritize_inventory(self.snapshot, self.rollup)
        self.actions = risk.recommend_actions(self.priority)
        self._as_of = as_of

    @property
    def as_of(self):
        """Run date: given, or the forecast date (day after the latest sale)."""
        if self._as_of is not None:
            return F.to_date(F.lit(self._as_of))
        return F.col("_run_date")

    def bundles(self) -> DataFrame:
        comps = promo.complementary_items(promo.co_purchase_counts(self.t.order_lines, line_parts(self.t, 250_000)), 3)
        acts = self.actions
        if self._as_of is None:
            run = demand.latest_date(self.daily).select(F.date_add("_latest", 1).alias("_run_date"))
            acts = acts.crossJoin(F.broadcast(run))
        return promo.bundle_offers(acts, comps, self.as_of)

    def prep(self) -> DataFrame:
        return recipes.prep_plan(self.rollup, self.t.recipe_lines, self.snapshot, 1)


def historical_mean_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Mean daily units per place and item as the next day's forecast."""
    return demand.historical_mean_forecast(daily_sales_of(Tables(spark, root)))


FORECAST_CTE = DAILY_SALES_CTE + """,
hmf AS (SELECT place_id, item_id, (SELECT max(date) FROM daily_sales) + 1 AS forecast_date,
               avg(quantity_sold) AS predicted_daily_demand, 0.5 AS confidence
        FROM daily_sales GROUP BY place_id, item_id),
rollup AS (SELECT item_id, max(forecast_date) AS forecast_date, sum(predicted_daily_demand) AS predicted_daily_demand,
                  count(DISTINCT place_id) AS place_count FROM hmf GROUP BY item_id)"""

HISTORICAL_MEAN_FORECAST_SQL = "WITH " + FORECAST_CTE + " SELECT * FROM hmf"


def item_forecast_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Item-level demand: place forecasts summed, with the number of places."""
    return DecisionChain(spark, root).rollup


ITEM_FORECAST_ROLLUP_SQL = "WITH " + FORECAST_CTE + " SELECT * FROM rollup"

PRIORITY_CTE = FORECAST_CTE + "," + SNAPSHOT_CTE + """,
j AS (SELECT s.*, r.predicted_daily_demand AS dm FROM inventory_snapshot s LEFT JOIN rollup r USING (item_id)),
j2 AS (SELECT *, coalesce(dm, (SELECT avg(dm) FROM j)) AS predicted_daily_demand FROM j),
j3 AS (SELECT *, CASE WHEN predicted_daily_demand > 0 THEN predicted_daily_demand ELSE 0.1 END AS p,
              CAST(quantity_on_hand AS DOUBLE) AS q, days_until_expiration AS e FROM j2),
scored AS (
  SELECT *, q / CASE WHEN predicted_daily_demand = 0 THEN 0.1 ELSE predicted_daily_demand END AS days_of_inventory,
         0.40 * (CASE WHEN e <= 0 THEN 1.0 WHEN e >= 7 THEN 0.0 ELSE (7 - e) / 7.0 END)
       + 0.35 * (CASE WHEN q / p > e AND e > 0 THEN least((q / p - e) / (q / p), 1.0) ELSE 0.0 END)
       + 0.25 * least(unit_cost * q / 1000.0, 1.0) AS risk_score
  FROM j3),
priority AS (
  SELECT *, CASE WHEN risk_score >= 0.8 THEN 'critical' WHEN risk_score >= 0.6 THEN 'high'
                 WHEN risk_score >= 0.4 THEN 'medium' ELSE 'low' END AS risk_category FROM scored),
actions AS (
  SELECT *, CASE WHEN recommended_action = 'monitor' THEN 0.0
                 ELSE total_value * (1 - discount_percentage) END AS potential_recovery
  FROM (SELECT *,
          CASE risk_category WHEN 'critical' THEN 'urgent_discount' WHEN 'high' THEN 'bundle_promotion'
               WHEN 'medium' THEN 'featured_item' ELSE 'monitor' END AS recommended_action,
          CASE risk_category WHEN 'critical' THEN 0.40 WHEN 'high' THEN 0.25 WHEN 'medium' THEN 0.15
               ELSE 0.0 END AS discount_percentage,
          CAST(CASE risk_category WHEN 'critical' THEN 1 WHEN 'high' THEN 2 WHEN 'medium' THEN 3
               ELSE 4 END AS INTEGER) AS priority,
          CASE WHEN days_until_expiration <= 0 THEN total_value ELSE 0.0 END AS estimated_revenue_loss
        FROM priority))"""


def inventory_risk_priority(spark: SparkSession, root: str) -> DataFrame:
    """Expiry risk score and category of every stocked item, highest first."""
    return DecisionChain(spark, root).priority.select(*PRIORITY_COLUMNS)


INVENTORY_RISK_PRIORITY_SQL = "WITH " + PRIORITY_CTE + """
SELECT item_id, quantity_on_hand, days_until_expiration, predicted_daily_demand, days_of_inventory,
       risk_score, risk_category FROM priority ORDER BY risk_score DESC, item_id"""


def action_recommendations(spark: SparkSession, root: str) -> DataFrame:
    """Action, discount and priority for every risk row."""
    return DecisionChain(spark, root).actions.select(*ACTION_COLUMNS)


ACTION_RECOMMENDATIONS_SQL = "WITH " + PRIORITY_CTE + """
SELECT item_id, item_name, risk_category, recommended_action, discount_percentage, priority,
       estimated_revenue_loss, potential_recovery FROM actions"""


def risk_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Stock rows and value per risk category."""
    return risk.risk_distribution(DecisionChain(spark, root).priority)


RISK_DISTRIBUTION_SQL = "WITH " + PRIORITY_CTE + """
SELECT lower(trim(risk_category)) AS risk_category, count(*) AS items, sum(total_value) AS total_value
FROM priority GROUP BY 1"""


def co_purchase_counts(spark: SparkSession, root: str) -> DataFrame:
    """Orders containing both items, for every ordered pair of distinct items."""
    return promo.co_purchase_counts(Tables(spark, root).order_lines)


PAIRS_CTE = """
basket AS (SELECT DISTINCT order_id, item_id FROM order_lines WHERE item_id IS NOT NULL),
pairs AS (SELECT a.item_id, b.item_id AS other_item_id, count(*) AS copurchase_count
          FROM basket a JOIN basket b ON a.order_id = b.order_id AND a.item_id <> b.item_id GROUP BY ALL),
comp AS (SELECT item_id, list(other_item_id ORDER BY copurchase_count DESC, other_item_id) AS complements,
                list(copurchase_count ORDER BY copurchase_count DESC, other_item_id) AS counts
         FROM (SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY copurchase_count DESC, other_item_id) rn
               FROM pairs) WHERE rn <= 3 GROUP BY item_id)"""

CO_PURCHASE_COUNTS_SQL = "WITH " + PAIRS_CTE + " SELECT * FROM pairs"


def complementary_items(spark: SparkSession, root: str, n: int = 3) -> DataFrame:
    """Each item's most co-purchased partners."""
    return promo.complementary_items(promo.co_purchase_counts(Tables(spark, root).order_lines), n)


COMPLEMENTARY_ITEMS_SQL = "WITH " + PAIRS_CTE + " SELECT * FROM comp"


def bundle_offers(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Bundle promotions for urgent items with their top two complements."""
    return DecisionChain(spark, root, as_of).bundles()


BUNDLES_CTE = PRIORITY_CTE + "," + PAIRS_CTE + """,
bundles AS (
  SELECT 'BUNDLE_' || CAST(a.item_id AS VARCHAR) || '_' || strftime((SELECT max(date) FROM daily_sales) + 1, '%Y%m%d')
           AS bundle_id,
         a.item_id AS primary_item_id, c.complements[1:2] AS complements, a.discount_percentage, a.priority,
         (SELECT max(date) FROM daily_sales) + 1 AS valid_from,
         (SELECT max(date) FROM daily_sales) + 1 + CAST(least(a.days_until_expiration, 3) AS INTEGER) AS valid_until,
         0.6 * a.quantity_on_hand AS estimated_units_to_move, a.potential_recovery AS potential_revenue
  FROM actions a JOIN comp c USING (item_id)
  WHERE a.recommended_action IN ('urgent_discount', 'bundle_promotion'))"""

BUNDLE_OFFERS_SQL = "WITH " + BUNDLES_CTE + " SELECT * FROM bundles"


def prep_plan(spark: SparkSession, root: str) -> DataFrame:
    """Ingredient prep list for the next day."""
    return DecisionChain(spark, root).prep()


PREP_CTE = FORECAST_CTE + "," + SNAPSHOT_CTE + """,
rec AS (SELECT DISTINCT * FROM recipe_lines),
pp AS (
  SELECT r.ingredient_id, coalesce(st.s, 0) AS stock,
         CASE WHEN coalesce(r.shelf_life_days, 3) <= 1 THEN 'critical'
              WHEN coalesce(r.shelf_life_days, 3) <= 2 THEN 'high' ELSE 'normal' END AS priority,
         least(greatest(r.quantity_per_serving * d.predicted_daily_demand - coalesce(st.s, 0), 0),
               d.predicted_daily_demand * least(coalesce(r.shelf_life_days, 3), 3) * r.quantity_per_serving) AS prep,
         coalesce(r.unit_cost, 0) AS uc
  FROM rec r JOIN rollup d ON d.item_id = r.menu_item_id
  LEFT JOIN (SELECT item_id, CAST(max(quantity_on_hand) AS DOUBLE) s FROM inventory_snapshot GROUP BY item_id) st
    ON st.item_id = r.ingredient_id
  WHERE r.quantity_per_serving IS NOT NULL),
prep AS (SELECT ingredient_id, priority, sum(prep) AS prep_quantity, max(stock) AS current_stock,
                sum(prep * uc) AS estimated_cost FROM pp GROUP BY ALL)"""

PREP_PLAN_SQL = "WITH " + PREP_CTE + """
SELECT * FROM prep
ORDER BY CASE priority WHEN 'critical' THEN 1 WHEN 'high' THEN 2 ELSE 3 END, ingredient_id"""


def prep_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Prep dashboard figures."""
    return recipes.prep_kpis(DecisionChain(spark, root).prep())


PREP_KPIS_SQL = "WITH " + PREP_CTE + """
SELECT count(DISTINCT ingredient_id) AS ingredients, count(*) FILTER (WHERE prep_quantity > 0) AS to_prepare,
       sum(estimated_cost) AS total_cost, count(*) FILTER (WHERE priority = 'critical') AS critical_lines
FROM prep"""


def forecast_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Forecast dashboard: top ten items with overall count, mean and total demand."""
    c = DecisionChain(spark, root)
    return reports.forecast_kpis(c.rollup, c.t.catalog_items, 10)


FORECAST_KPIS_SQL = "WITH " + FORECAST_CTE + """
SELECT CAST(row_number() OVER (ORDER BY predicted_daily_demand DESC, item_id) AS INTEGER) AS rank, r.item_id,
       c.title, r.predicted_daily_demand,
       (SELECT count(*) FROM rollup) AS items, (SELECT avg(predicted_daily_demand) FROM rollup) AS mean_demand,
       (SELECT sum(predicted_daily_demand) FROM rollup) AS total_demand
FROM rollup r LEFT JOIN (SELECT id, min(title) title FROM catalog_items GROUP BY id) c ON c.id = r.item_id
ORDER BY predicted_daily_demand DESC, item_id LIMIT 10"""


def operations_summary(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """One-row summary of the daily decision run."""
    c = DecisionChain(spark, root, as_of)
    return reports.operations_summary(c.rollup, c.priority, c.actions, c.bundles(), c.prep())


OPERATIONS_SUMMARY_SQL = "WITH " + BUNDLES_CTE + """,
rec AS (SELECT DISTINCT * FROM recipe_lines),
pp AS (
  SELECT r.ingredient_id,
         CASE WHEN coalesce(r.shelf_life_days, 3) <= 1 THEN 'critical'
              WHEN coalesce(r.shelf_life_days, 3) <= 2 THEN 'high' ELSE 'normal' END AS priority,
         least(greatest(r.quantity_per_serving * d.predicted_daily_demand - coalesce(st.s, 0), 0),
               d.predicted_daily_demand * least(coalesce(r.shelf_life_days, 3), 3) * r.quantity_per_serving)
           * coalesce(r.unit_cost, 0) AS cost
  FROM rec r JOIN rollup d ON d.item_id = r.menu_item_id
  LEFT JOIN (SELECT item_id, CAST(max(quantity_on_hand) AS DOUBLE) s FROM inventory_snapshot GROUP BY item_id) st
    ON st.item_id = r.ingredient_id
  WHERE r.quantity_per_serving IS NOT NULL),
prep AS (SELECT ingredient_id, priority, sum(cost) AS estimated_cost FROM pp GROUP BY ALL)
SELECT (SELECT count(*) FROM rollup) AS items_forecast,
       (SELECT sum(predicted_daily_demand) FROM rollup) AS total_predicted_demand,
       (SELECT count(*) FROM priority WHERE risk_category IN ('critical', 'high', 'medium')) AS at_risk_items,
       (SELECT count(*) FROM actions WHERE priority = 1) AS urgent_actions,
       (SELECT count(*) FROM bundles) AS bundles,
       (SELECT count(*) FROM prep) AS prep_lines,
       (SELECT sum(estimated_cost) FROM prep) AS prep_cost,
       (SELECT sum(estimated_revenue_loss) FROM actions) AS revenue_at_risk,
       (SELECT sum(potential_recovery) FROM actions) AS potential_recovery"""


def reorder_recommendations(spark: SparkSession, root: str, lead_time: int = 3) -> DataFrame:
    """Moving-average demand and simple reorder point per item."""
    return demand.reorder_recommendations(daily_sales_of(Tables(spark, root)), lead_time)


REORDER_CTE = DAILY_SALES_CTE + """,
rn AS (SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY date DESC, place_id DESC) AS rn FROM daily_sales),
reco AS (SELECT item_id, round_even(avg(quantity_sold) FILTER (WHERE rn <= 7), 2) AS daily_demand,
                round_even(avg(quantity_sold) FILTER (WHERE rn <= 4), 2) AS weekly_demand
         FROM rn GROUP BY item_id)"""

REORDER_RECOMMENDATIONS_SQL = "WITH " + REORDER_CTE + """
SELECT item_id, daily_demand, weekly_demand, CAST(ceil(1.5 * daily_demand * 3) AS BIGINT) AS reorder_point,
       'optimal' AS status, 'monitor' AS action FROM reco"""


def reorder_service_level(spark: SparkSession, root: str, lead_time: int = 3) -> DataFrame:
    """Service-level reorder point and stock risk class per item."""
    t = Tables(spark, root)
    daily = daily_sales_of(t)
    reco = demand.reorder_recommendations(daily, lead_time)
    stock = inventory.stock_from_movements(t.catalog_items, t.invoice_lines, t.order_lines)
    return demand.reorder_service_level(reco, daily, stock, lead_time)


REORDER_SERVICE_LEVEL_SQL = "WITH " + REORDER_CTE + "," + STOCK_CTE + """,
x AS (SELECT r.item_id, r.daily_demand AS d,
             CAST(ceil(r.daily_demand * 3 + 1.6448536 * s.s * sqrt(3)) AS BIGINT) AS reorder_point,
             st.current_stock
      FROM reco r
      JOIN (SELECT item_id, coalesce(stddev_samp(quantity_sold), 0) s FROM daily_sales GROUP BY item_id) s USING (item_id)
      LEFT JOIN (SELECT item_id, max(current_stock) current_stock FROM stock GROUP BY item_id) st USING (item_id))
SELECT item_id, reorder_point, current_stock,
       CASE WHEN current_stock IS NULL THEN 'UNKNOWN' WHEN current_stock <= 0 THEN 'CRITICAL - OUT OF STOCK'
            WHEN current_stock < 0.5 * reorder_point THEN 'CRITICAL' WHEN current_stock < reorder_point THEN 'HIGH'
            WHEN d > 0 AND current_stock / d < 7 THEN 'MEDIUM' ELSE 'LOW' END AS risk
FROM x"""


def item_recommendations(spark: SparkSession, root: str, lead_time: int = 3) -> DataFrame:
    """Nested per-item recommendation: demand, reorder points, stock risk, trend and action."""
    t = Tables(spark, root)
    daily = daily_sales_of(t)
    reco = demand.reorder_recommendations(daily, lead_time)
    stock = inventory.stock_from_movements(t.catalog_items, t.invoice_lines, t.order_lines)
    service = demand.reorder_service_level(reco, daily, stock, lead_time)
    return demand.comprehensive_recommendation(reco, service, demand.recent_trend(daily))
