"""Feature jobs: calendar blocks per sales date and window blocks per sales series."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from larder import sinks

from larder.operators import features as ops
from larder.operators.evaluation import error_metrics, train_mean_baseline
from larder.plans.inventory_jobs import snapshot_of
from larder.plans.sales_jobs import daily_sales_of, dealt_lines, dealt_orders, item_series_of, line_parts
from larder.plans.sql_common import DAILY_SALES_CTE, ITEM_SERIES_CTE, SNAPSHOT_CTE
from larder.sources.tables import Tables


def dates_of(t: Tables) -> DataFrame:
    return ops.sales_dates(daily_sales_of(t))


def calendar_features(spark: SparkSession, root: str) -> DataFrame:
    """Calendar attributes of each sales date."""
    return ops.calendar_features(dates_of(Tables(spark, root)))


DATES_CTE = DAILY_SALES_CTE + ", dates AS (SELECT DISTINCT date FROM daily_sales)"

CALENDAR_FEATURES_SQL = "WITH " + DATES_CTE + """
SELECT date, isodow(date) - 1 AS day_of_week, day(date) AS day_of_month, weekofyear(date) AS week_of_year,
       month(date) AS month, quarter(date) AS quarter, year(date) AS year, dayofyear(date) AS day_of_year,
       CAST(isodow(date) >= 6 AS INTEGER) AS is_weekend, CAST(day(date) = 1 AS INTEGER) AS is_month_start,
       CAST(date = last_day(date) AS INTEGER) AS is_month_end,
       CAST(date = date_trunc('quarter', date) AS INTEGER) AS is_quarter_start,
       CAST(date = CAST(date_trunc('quarter', date) + INTERVAL 3 MONTH - INTERVAL 1 DAY AS DATE) AS INTEGER)
         AS is_quarter_end,
       day(last_day(date)) AS days_in_month, CAST((day(date) - 1) // 7 + 1 AS INTEGER) AS week_of_month,
       CASE WHEN month(date) IN (12, 1, 2) THEN 1 WHEN month(date) IN (3, 4, 5) THEN 2
            WHEN month(date) IN (6, 7, 8) THEN 3 ELSE 4 END AS season,
       sin(2 * pi() * month(date) / 12) AS month_sin, cos(2 * pi() * month(date) / 12) AS month_cos,
       sin(2 * pi() * (isodow(date) - 1) / 7) AS dow_sin, cos(2 * pi() * (isodow(date) - 1) / 7) AS dow_cos,
       sin(2 * pi() * weekofyear(date) / 52) AS week_sin, cos(2 * pi() * weekofyear(date) / 52) AS week_cos,
       12 AS hour_of_day, 0 AS is_ramadan
FROM dates"""


def _obs(x: str) -> str:
    return f"(CASE isodow({x}) WHEN 6 THEN {x} - 1 WHEN 7 THEN {x} + 1 ELSE {x} END)"


def _nth(m: int, iso: int, n: int) -> str:
    f = f"make_date(y, {m}, 1)"
    return f"({f} + CAST(({iso} - isodow({f}) + 7) % 7 + {7 * (n - 1)} AS INTEGER))"


US_HOLIDAYS_CTE = """
yrs AS (SELECT DISTINCT y FROM (SELECT year(date) AS y FROM dates UNION ALL SELECT year(date) + 1 FROM dates)),
hol AS (SELECT DISTINCT unnest([""" + ", ".join(
    [_obs(f"make_date(y, {m}, {d})") for m, d in ((1, 1), (6, 19), (7, 4), (11, 11), (12, 25))]
    + [_nth(1, 1, 3), _nth(2, 1, 3), _nth(9, 1, 1), _nth(10, 1, 2), _nth(11, 4, 4),
       "(make_date(y, 5, 31) - CAST((isodow(make_date(y, 5, 31)) + 6) % 7 AS INTEGER))"]) + """]) AS h FROM yrs),
us AS (SELECT d.date, CAST(EXISTS (SELECT 1 FROM hol WHERE h = d.date) AS INTEGER) AS is_holiday,
              CAST((SELECT min(h) FROM hol WHERE h >= d.date) - d.date AS INTEGER) AS days_to_holiday
       FROM dates d)"""


def us_holiday_features(spark: SparkSession, root: str) -> DataFrame:
    """US federal holiday flag and days to the next holiday per sales date."""
    return ops.us_holiday_features(dates_of(Tables(spark, root)))


US_HOLIDAY_FEATURES_SQL = "WITH " + DATES_CTE + "," + US_HOLIDAYS_CTE + " SELECT * FROM us"


def danish_holiday_features(spark: SparkSession, root: str) -> DataFrame:
    """Danish fixed-date holiday flags, type and distances per sales date."""
    return ops.danish_holiday_features(dates_of(Tables(spark, root)))


DANISH_HOLIDAY_FEATURES_SQL = "WITH " + DATES_CTE + """,
h AS (SELECT date, [make_date(year(date), 1, 1), make_date(year(date), 4, 13), make_date(year(date), 4, 14),
                    make_date(year(date), 4, 17), make_date(year(date), 5, 12), make_date(year(date), 5, 25),
                    make_date(year(date), 6, 5), make_date(year(date), 12, 24), make_date(year(date), 12, 25),
                    make_date(year(date), 12, 26), make_date(year(date), 12, 31)] AS hs FROM dates),
x AS (SELECT date, CAST(list_contains(hs, date) AS INTEGER) AS is_holiday,
             CASE WHEN strftime(date, '%m-%d') IN ('12-24', '12-25') THEN 1
                  WHEN strftime(date, '%m-%d') IN ('04-13', '04-14', '04-17') THEN 2
                  WHEN strftime(date, '%m-%d') IN ('01-01', '12-31') THEN 3 ELSE 0 END AS holiday_type,
             coalesce(CAST(list_min(list_filter(hs, lambda v: v > date)) - date AS INTEGER), 999) AS days_to_holiday,
             coalesce(CAST(date - list_max(list_filter(hs, lambda v: v < date)) AS INTEGER), 999) AS days_from_holiday
      FROM h)
SELECT *, CAST(days_to_holiday <= 3 AS INTEGER) AS is_pre_holiday, CAST(days_from_holiday <= 3 AS INTEGER)
       AS is_post_holiday, CAST(days_to_holiday <= 7 AS INTEGER) AS is_holiday_week FROM x"""


def season_proxy_features(spark: SparkSession, root: str) -> DataFrame:
    """Deterministic weather proxies, month-period and commercial-window flags per sales date."""
    return ops.season_proxy_features(dates_of(Tables(spark, root)))


SEASON_PROXY_FEATURES_SQL = "WITH " + DATES_CTE + """,
s AS (SELECT date, day(date) AS d, month(date) AS m,
             CASE WHEN month(date) IN (12, 1, 2) THEN 1 WHEN month(date) IN (3, 4, 5) THEN 2
                  WHEN month(date) IN (6, 7, 8) THEN 3 ELSE 4 END AS season FROM dates),
t AS (SELECT *, [5.0, 15.0, 25.0, 15.0][season] AS temperature_proxy,
             [0.6, 0.5, 0.2, 0.4][season] AS precipitation_proxy FROM s)
SELECT date, temperature_proxy, precipitation_proxy, CAST(temperature_proxy < 10 AS INTEGER) AS is_cold,
       CAST(temperature_proxy BETWEEN 10 AND 20 AS INTEGER) AS is_mild, CAST(temperature_proxy > 20 AS INTEGER) AS is_warm,
       CAST(d <= 7 AS INTEGER) AS is_first_week, CAST(d BETWEEN 8 AND 23 AS INTEGER) AS is_mid_month,
       CAST(d > 23 AS INTEGER) AS is_last_week, CAST(d <= 7 OR d BETWEEN 15 AND 21 AS INTEGER) AS is_payday_week,
       CAST(m IN (8, 9) AS INTEGER) AS is_back_to_school, CAST(m IN (3, 4) AS INTEGER) AS is_tax_season,
       CAST(m = 11 AND d BETWEEN 22 AND 29 AS INTEGER) AS is_black_friday,
       CAST(m = 11 AND isodow(date) = 1 AND d >= 23 AS INTEGER) AS is_cyber_monday,
       CAST(m = 12 AS INTEGER) AS is_christmas_season, CAST(m IN (7, 8) AS INTEGER) AS is_summer_vacation,
       CAST(m IN (1, 2) AS INTEGER) AS is_winter_sale
FROM t"""


def campaign_features(spark: SparkSession, root: str) -> DataFrame:
    """Ten campaign features per sales date."""
    t = Tables(spark, root)
    return ops.campaign_features(dates_of(t), t.campaigns)


W_PI = "PARTITION BY place_id, item_id ORDER BY date"


def lag_difference_features(spark: SparkSession, root: str) -> DataFrame:
    """Lags, differences, percentage changes and momentum per place-item series."""
    return ops.lag_difference_features(daily_sales_of(Tables(spark, root)))


LAG_CTE = DAILY_SALES_CTE + """,
lags AS (SELECT place_id, item_id, date, quantity_sold AS q, """ + ", ".join(
    f"lag(quantity_sold, {k}) OVER ({W_PI}) AS lag_{k}" for k in (1, 2, 3, 7, 14, 21, 28, 30)) + """
  FROM daily_sales)"""

LAG_DIFFERENCE_FEATURES_SQL = "WITH " + LAG_CTE + """
SELECT place_id, item_id, date, lag_1, lag_2, lag_3, lag_7, lag_14, lag_21, lag_28, lag_30,
       q - lag_1 AS diff_1, q - lag_7 AS diff_7, q - lag_14 AS diff_14,
       CASE WHEN lag_1 <> 0 THEN q / lag_1 - 1 ELSE 0 END AS pct_change_1,
       CASE WHEN lag_7 <> 0 THEN q / lag_7 - 1 ELSE 0 END AS pct_change_7,
       q - lag_3 AS momentum_3, q - lag_7 AS momentum_7
FROM lags"""


def rolling_window_stats(spark: SparkSession, root: str) -> DataFrame:
    """Trailing statistics of units sold per place-item series."""
    return ops.rolling_window_stats(daily_sales_of(Tables(spark, root)))


def _fr(w: int, part: str = W_PI) -> str:
    return f"({part} ROWS BETWEEN {w - 1} PRECEDING AND CURRENT ROW)"


ROLLING_WINDOW_STATS_SQL = "WITH " + DAILY_SALES_CTE + """
SELECT place_id, item_id, date, """ + ",\n  ".join(
    f"avg(quantity_sold) OVER {_fr(w)} AS mean_{w}, coalesce(stddev_samp(quantity_sold) OVER {_fr(w)}, 0) AS std_{w}, "
    f"min(quantity_sold) OVER {_fr(w)} AS min_{w}, max(quantity_sold) OVER {_fr(w)} AS max_{w}, "
    f"quantile_cont(quantity_sold, 0.25) OVER {_fr(w)} AS q25_{w}, "
    f"quantile_cont(quantity_sold, 0.75) OVER {_fr(w)} AS q75_{w}" for w in (3, 7, 14, 21, 30)) + """
FROM daily_sales"""


def ewm_features(spark: SparkSession, root: str) -> DataFrame:
    """Exponentially weighted means of units sold per place-item series."""
    return ops.ewm_features(daily_sales_of(Tables(spark, root)), partitioned=True)


def _ewm_sql(span: int, part: str = W_PI) -> str:
    a = 2.0 / (span + 1)
    return (f"list_reduce(list(quantity_sold) OVER ({part} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), "
            f"lambda acc, x: {a!r} * x + {1 - a!r} * acc)")


EWM_FEATURES_SQL = "WITH " + DAILY_SALES_CTE + """
SELECT place_id, item_id, date, """ + ", ".join(f"{_ewm_sql(s)} AS ewm_{s}" for s in (3, 7, 14, 21, 30)) + """
FROM daily_sales"""


def volatility_trend_features(spark: SparkSession, root: str) -> DataFrame:
    """Trailing volatility and least-squares trend per place-item series."""
    return ops.volatility_trend_features(daily_sales_of(Tables(spark, root)))


VOLATILITY_TREND_FEATURES_SQL = "WITH " + DAILY_SALES_CTE + f""",
p AS (SELECT *, CAST(row_number() OVER ({W_PI}) AS DOUBLE) AS pos FROM daily_sales)
SELECT place_id, item_id, date,
  coalesce(stddev_samp(quantity_sold) OVER {_fr(7)}, 0) / (avg(quantity_sold) OVER {_fr(7)} + 1) AS volatility_7,
  coalesce(stddev_samp(quantity_sold) OVER {_fr(30)}, 0) / (avg(quantity_sold) OVER {_fr(30)} + 1) AS volatility_30,
  CASE WHEN count(*) OVER {_fr(7)} >= 2 THEN regr_slope(quantity_sold, pos) OVER {_fr(7)} ELSE 0 END AS trend_7,
  CASE WHEN count(*) OVER {_fr(14)} >= 2 THEN regr_slope(quantity_sold, pos) OVER {_fr(14)} ELSE 0 END AS trend_14
FROM p"""


LAG_NAMES = ["lag_1", "lag_2", "lag_3", "lag_7", "lag_14", "lag_21", "lag_28", "lag_30"]


def series_gap_fill(spark: SparkSession, root: str) -> DataFrame:
    """Lag columns with gaps filled inside each series (forward, backward, zero)."""
    lags = ops.lag_difference_features(daily_sales_of(Tables(spark, root)))
    return ops.series_gap_fill(lags, LAG_NAMES)


SERIES_GAP_FILL_SQL = "WITH " + LAG_CTE + """
SELECT place_id, item_id, date, """ + ", ".join(
    f"coalesce({c}, last_value({c} IGNORE NULLS) OVER ({W_PI} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), "
    f"first_value({c} IGNORE NULLS) OVER ({W_PI} ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING), 0) AS {c}"
    for c in LAG_NAMES) + " FROM lags"


def date_gap_detection(spark: SparkSession, root: str) -> DataFrame:
    """Gaps of more than seven days between an item's consecutive sales dates."""
    return ops.date_gap_detection(item_series_of(Tables(spark, root)))


DATE_GAP_DETECTION_SQL = "WITH " + ITEM_SERIES_CTE + """
SELECT * FROM (SELECT item_id, lag(date) OVER (PARTITION BY item_id ORDER BY date) AS gap_start, date AS gap_end,
                      CAST(date - lag(date) OVER (PARTITION BY item_id ORDER BY date) AS INTEGER) AS gap_days
               FROM item_daily_series) WHERE gap_days > 7"""


def sequence_windows(spark: SparkSession, root: str) -> DataFrame:
    """Fourteen previous daily values per item with the next value as label."""
    return ops.sequence_windows(item_series_of(Tables(spark, root)))


SEQUENCE_WINDOWS_SQL = "WITH " + ITEM_SERIES_CTE + """
SELECT * FROM (SELECT item_id, date,
  list(quantity_sold) OVER (PARTITION BY item_id ORDER BY date ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING) AS "window",
  quantity_sold AS label FROM item_daily_series) WHERE len("window") = 14"""


def series_scaling(spark: SparkSession, root: str) -> DataFrame:
    """Min-max scaled and z-scored units per item series."""
    return ops.series_scaling(item_series_of(Tables(spark, root)))


SERIES_SCALING_SQL = "WITH " + ITEM_SERIES_CTE + """,
s AS (SELECT *, min(quantity_sold) OVER w AS mn, max(quantity_sold) OVER w AS mx, avg(quantity_sold) OVER w AS mu,
             stddev_pop(quantity_sold) OVER w AS sd FROM item_daily_series WINDOW w AS (PARTITION BY item_id))
SELECT item_id, date, CASE WHEN mx = mn THEN 0 ELSE (quantity_sold - mn) / (mx - mn) END AS minmax,
       (quantity_sold - mu) / (sd + 0.00000001) AS zscore FROM s"""


def chronological_split(spark: SparkSession, root: str) -> DataFrame:
    """First 80 % of each item's series for training, the rest for testing."""
    return ops.chronological_split(item_series_of(Tables(spark, root))).drop("quantity_sold")


SPLIT_CTE = ITEM_SERIES_CTE + """,
split AS (SELECT item_id, date, quantity_sold,
                 CASE WHEN row_number() OVER (PARTITION BY item_id ORDER BY date)
                           <= floor(0.8 * count(*) OVER (PARTITION BY item_id)) THEN 'train' ELSE 'test' END AS split
          FROM item_daily_series)"""

CHRONOLOGICAL_SPLIT_SQL = "WITH " + SPLIT_CTE + " SELECT item_id, date, split FROM split"


def future_rows(spark: SparkSession, root: str, days_ahead: int = 7) -> DataFrame:
    """Placeholder rows for the next seven days after each item's last sale."""
    return ops.future_rows(item_series_of(Tables(spark, root)), days_ahead)


FUTURE_ROWS_SQL = "WITH " + ITEM_SERIES_CTE + """
SELECT item_id, CAST(last + CAST(step AS INTEGER) AS DATE) AS date, CAST(step AS INTEGER) AS step, 0.0 AS quantity_sold
FROM (SELECT item_id, max(date) AS last FROM item_daily_series GROUP BY item_id), range(1, 8) t(step)"""


def inventory_features(spark: SparkSession, root: str) -> DataFrame:
    """Stock, cost, price and expiry risk per item and date of the item series."""
    t = Tables(spark, root)
    return ops.inventory_features(item_series_of(t), snapshot_of(t))


INVENTORY_FEATURES_SQL = "WITH " + ITEM_SERIES_CTE + "," + SNAPSHOT_CTE + """,
inv AS (SELECT item_id, CAST(max(quantity_on_hand) AS DOUBLE) stock, max(days_in_stock) dis,
               max(shelf_life_days) shelf, max(unit_cost) cost, max(price) price
        FROM inventory_snapshot GROUP BY item_id),
x AS (SELECT s.item_id, s.date, coalesce(i.stock, 0.0) AS current_stock_level, coalesce(i.dis, 0) AS days_in_stock,
             coalesce(i.shelf, 14) AS shelf_life_days, coalesce(i.cost, 30.0) AS item_unit_cost,
             coalesce(i.price, 50.0) AS item_price
      FROM item_daily_series s LEFT JOIN inv i USING (item_id)),
y AS (SELECT *, greatest(shelf_life_days - days_in_stock, 0) AS shelf_life_remaining FROM x)
SELECT *, CASE WHEN shelf_life_days = 0 THEN 1.0
               ELSE least(greatest(1 - shelf_life_remaining / shelf_life_days, 0), 1) END AS expiration_risk_score,
       CAST(shelf_life_remaining <= 3 AS INTEGER) AS is_near_expiration,
       CAST(shelf_life_remaining <= 1 AS INTEGER) AS is_critical_expiration
FROM y"""


def recipe_features(spark: SparkSession, root: str) -> DataFrame:
    """Recipe size and complexity of every sold item."""
    t = Tables(spark, root)
    items = item_series_of(t).select("item_id").distinct()
    return ops.recipe_features(items, t.recipe_lines)


RECIPE_FEATURES_SQL = "WITH " + ITEM_SERIES_CTE + """,
c AS (SELECT menu_item_id AS item_id, count(DISTINCT ingredient_id) n FROM recipe_lines GROUP BY 1),
i AS (SELECT DISTINCT s.item_id, coalesce(c.n, 0) AS n FROM item_daily_series s LEFT JOIN c USING (item_id))
SELECT item_id, n AS ingredient_count, CAST(n > 0 AS INTEGER) AS has_bom, CAST(n > 1 AS INTEGER) AS is_composite,
       n / (coalesce((SELECT max(n) FROM c), 0) + 1) AS complexity FROM i"""


def stock_to_sales_ratio(spark: SparkSession, root: str) -> DataFrame:
    """Stock relative to the trailing seven-row mean of units per item and date."""
    t = Tables(spark, root)
    return ops.stock_to_sales_ratio(item_series_of(t), snapshot_of(t))


STOCK_TO_SALES_RATIO_SQL = "WITH " + ITEM_SERIES_CTE + "," + SNAPSHOT_CTE + """
SELECT s.item_id, s.date,
       coalesce(i.stock, 0.0) / (avg(s.quantity_sold) OVER (PARTITION BY s.item_id ORDER BY s.date
                                 ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) + 1) AS stock_to_sales_ratio
FROM item_daily_series s
LEFT JOIN (SELECT item_id, CAST(max(quantity_on_hand) AS DOUBLE) stock FROM inventory_snapshot GROUP BY 1) i
  USING (item_id)"""


def item_popularity_velocity(spark: SparkSession, root: str) -> DataFrame:
    """Popularity percentile, velocity class and sales consistency per item."""
    return ops.item_popularity_velocity(item_series_of(Tables(spark, root)))


ITEM_POPULARITY_VELOCITY_SQL = "WITH " + ITEM_SERIES_CTE + """,
p AS (SELECT item_id, sum(quantity_sold) AS total_qty, avg(quantity_sold) m,
             coalesce(stddev_samp(quantity_sold), 0) s FROM item_daily_series GROUP BY item_id),
q AS (SELECT quantile_cont(total_qty, [0.25, 0.5, 0.75]) qs FROM p)
SELECT item_id, total_qty,
       (rank() OVER (ORDER BY total_qty) + (count(*) OVER (PARTITION BY total_qty) - 1) / 2.0) / count(*) OVER ()
         AS popularity_pct,
       CASE WHEN total_qty > qs[3] THEN 3 WHEN total_qty > qs[2] THEN 2 WHEN total_qty > qs[1] THEN 1 ELSE 0 END
         AS velocity_class,
       1 / (1 + s / (m + 1)) AS sales_consistency
FROM p, q"""


def base_features_of(t: Tables) -> DataFrame:
    return ops.base_feature_set(ops.sales_with_order_counts(dealt_lines(t), dealt_orders(t), line_parts(t)))


def base_feature_set(spark: SparkSession, root: str) -> DataFrame:
    """The 25-feature model input per place, item and sales day, persisted for training and scoring."""
    path = os.path.join(sinks.run_folder(spark, "features"), "base_features")
    return sinks.write_and_reload(base_features_of(Tables(spark, root)), path)


BASE_FEATURES_CTE = DATES_CTE + "," + US_HOLIDAYS_CTE + """,
oc AS (SELECT o.place_id, l.item_id, DATE '1970-01-01' + CAST(o.created // 86400 AS INTEGER) AS date,
              count(DISTINCT l.order_id) AS order_count
       FROM order_lines l JOIN shop_orders o ON l.order_id = o.id WHERE l.item_id IS NOT NULL GROUP BY ALL),
b AS (SELECT d.*, CASE WHEN quantity_sold > 0 THEN revenue / quantity_sold ELSE 0 END AS avg_price,
             coalesce(oc.order_count, 0) AS order_count
      FROM daily_sales d LEFT JOIN oc USING (place_id, item_id, date)),
f AS (
  SELECT b.place_id, b.item_id, b.date, quantity_sold, isodow(b.date) - 1 AS day_of_week, day(b.date) AS day_of_month,
         weekofyear(b.date) AS week_of_year, month(b.date) AS month, quarter(b.date) AS quarter, 12 AS hour_of_day,
         CAST(isodow(b.date) >= 6 AS INTEGER) AS is_weekend, us.is_holiday, us.days_to_holiday, 0 AS is_ramadan,
         lag(quantity_sold, 1) OVER w AS quantity_lag_1d, lag(quantity_sold, 7) OVER w AS quantity_lag_7d,
         lag(quantity_sold, 14) OVER w AS quantity_lag_14d, lag(quantity_sold, 28) OVER w AS quantity_lag_28d,
         avg(quantity_sold) OVER (w ROWS 6 PRECEDING) AS quantity_rolling_mean_7d,
         coalesce(stddev_samp(quantity_sold) OVER (w ROWS 6 PRECEDING), 0) AS quantity_rolling_std_7d,
         avg(quantity_sold) OVER (w ROWS 13 PRECEDING) AS quantity_rolling_mean_14d,
         coalesce(stddev_samp(quantity_sold) OVER (w ROWS 13 PRECEDING), 0) AS quantity_rolling_std_14d,
         avg(quantity_sold) OVER (w ROWS 29 PRECEDING) AS quantity_rolling_mean_30d,
         coalesce(stddev_samp(quantity_sold) OVER (w ROWS 29 PRECEDING), 0) AS quantity_rolling_std_30d,
         """ + _ewm_sql(7) + """ AS quantity_ewm,
         avg(quantity_sold) OVER (PARTITION BY b.place_id, b.item_id, isodow(b.date)) AS dow_avg, avg_price,
         CASE WHEN lag(avg_price) OVER w <> 0 THEN avg_price / lag(avg_price) OVER w - 1 ELSE 0 END AS price_change,
         order_count
  FROM b JOIN us USING (date) WINDOW w AS (PARTITION BY b.place_id, b.item_id ORDER BY b.date))"""

BASE_FEATURE_SET_SQL = "WITH " + BASE_FEATURES_CTE + """
SELECT * REPLACE (coalesce(quantity_lag_1d, 0) AS quantity_lag_1d, coalesce(quantity_lag_7d, 0) AS quantity_lag_7d,
                  coalesce(quantity_lag_14d, 0) AS quantity_lag_14d, coalesce(quantity_lag_28d, 0) AS quantity_lag_28d)
FROM f"""


def time_series_folds(spark: SparkSession, root: str) -> DataFrame:
    """Five expanding time-ordered validation folds; daily sales have the base feature table's rows."""
    return ops.time_series_folds(daily_sales_of(Tables(spark, root)))


TIME_SERIES_FOLDS_SQL = "WITH " + DAILY_SALES_CTE + """,
p AS (SELECT place_id, item_id, date, row_number() OVER (ORDER BY date, place_id, item_id) - 1 AS position,
             count(*) OVER () AS n FROM daily_sales),
t AS (SELECT *, n // 6 AS t FROM p)
SELECT place_id, item_id, date, position,
       CAST(CASE WHEN t > 0 AND position >= n - 5 * t THEN least((position - (n - 5 * t)) // t + 1, 5) ELSE 0 END
            AS INTEGER) AS test_fold
FROM t"""


def forecast_accuracy_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Errors of the per-item training-mean forecast on each item's chronological test split."""
    split = ops.chronological_split(item_series_of(Tables(spark, root)))
    return error_metrics(train_mean_baseline(split))


FORECAST_ACCURACY_METRICS_SQL = "WITH " + SPLIT_CTE + """,
p AS (SELECT s.quantity_sold AS y, coalesce(m.mu, 0) AS f FROM split s
      LEFT JOIN (SELECT item_id, avg(quantity_sold) mu FROM split WHERE split = 'train' GROUP BY 1) m USING (item_id)
      WHERE s.split = 'test')
SELECT count(*) AS rows, avg(abs(y - f)) AS mae, sqrt(avg((y - f) * (y - f))) AS rmse,
       100 * avg(abs(y - f) / abs(y)) FILTER (WHERE y <> 0) AS mape,
       100 * avg(abs(y - f) / abs(y)) FILTER (WHERE y > 0) AS mape_positive,
       CASE WHEN sum((y - (SELECT avg(y) FROM p)) ^ 2) > 0
            THEN 1 - sum((y - f) ^ 2) / sum((y - (SELECT avg(y) FROM p)) ^ 2) END AS r2
FROM p"""


def advanced_feature_set(spark: SparkSession, root: str) -> DataFrame:
    """The wide item-level feature table for the item forecasters.

    The item series and the inventory snapshot feed several blocks each, so
    both are written once and every block reads the stored copies.  Its rows are wide,
    so the items are dealt out in parts of about 50,000 rows.
    """
    t = Tables(spark, root)
    folder = sinks.run_folder(spark, "advanced_features")
    series = sinks.write_and_reload(item_series_of(t), os.path.join(folder, "series"))
    snapshot = sinks.write_and_reload(snapshot_of(t), os.path.join(folder, "snapshot"))
    return ops.advanced_feature_set(series, t.campaigns, snapshot, t.catalog_items, t.recipe_lines, series.count() // 50_000 + 1)
