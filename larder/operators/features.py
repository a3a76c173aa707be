"""Demand features: calendar blocks per date and window blocks per sales series.

A series is the rows of one key (place-item or item) ordered by date; positions
count rows, not calendar days.  All window features of a key share one window
specification, so a feature block costs one shuffle and one sort.  The only
Python in this module is the exponentially weighted mean, a recursion with no
built-in equivalent; it runs per series through ``applyInPandas`` on the same
partitioning the windows already use.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larder.functions.calendar import (WEEKDAYS, calendar_columns, calendar_exprs, danish_holiday_columns,
                                       season_proxy_columns, us_holiday_columns, us_holiday_table,
                                       us_holidays_near, weekday_and_cycle_columns)
from larder.operators.datasets import ordinal_positions
from larder.operators.inventory import item_price_profile
from larder.operators.sales import dealt
from larder.sources.tables import epoch_to_date

PLACE_ITEM = ("place_id", "item_id")
ITEM = ("item_id",)
LAGS = (1, 2, 3, 7, 14, 21, 28, 30)
ROLLING_WINDOWS = (3, 7, 14, 21, 30)
EWM_SPANS = (3, 7, 14, 21, 30)


def series_window(keys=PLACE_ITEM) -> Window:
    return Window.partitionBy(*keys).orderBy("date")


def trailing(keys, w: int) -> Window:
    return series_window(keys).rowsBetween(-(w - 1), 0)


def sales_dates(df: DataFrame) -> DataFrame:
    """Distinct sales dates (bounded by the calendar span of the data)."""
    return df.select("date").distinct()


# --- per-date blocks --------------------------------------------------------------

def calendar_features(dates: DataFrame) -> DataFrame:
    return dates.select("date", *calendar_columns("date"))


def us_holiday_features(dates: DataFrame) -> DataFrame:
    hol = us_holiday_table(dates)
    return dates.crossJoin(F.broadcast(hol)).select("date", *us_holiday_columns("date"))


def danish_holiday_features(dates: DataFrame) -> DataFrame:
    return dates.select("date", *danish_holiday_columns("date"))


def season_proxy_features(dates: DataFrame) -> DataFrame:
    return dates.select("date", *season_proxy_columns("date"))


def campaign_features(dates: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Ten campaign features per date.

    Among campaigns covering a date (UTC start <= date <= UTC end) the one with
    the lowest campaign_id is 'the' campaign; intensity counts all of them.
    Type codes number campaign types by first appearance (campaign_id order).
    Pre/post flags mark 1-3 days before a start or after an end.  Campaigns are
    a short list and dates are bounded by the calendar, so both range joins
    broadcast the campaign side.
    """
    camp = campaigns.select("campaign_id", "type", "discount_value",
                            epoch_to_date("start_date").alias("cs"), epoch_to_date("end_date").alias("ce"))
    first_seen = (camp.where(F.col("type").isNotNull()).groupBy("type")
                  .agg(F.min("campaign_id").alias("_first")))
    codes = first_seen.select("type", F.row_number().over(Window.orderBy("_first")).alias("type_code"))
    camp = camp.join(F.broadcast(codes), "type", "left")
    d = F.col("date")
    active = (dates.join(F.broadcast(camp), (d >= F.col("cs")) & (d <= F.col("ce")))
              .groupBy("date")
              .agg(F.count(F.lit(1)).alias("campaign_intensity"),
                   F.min_by(F.struct("discount_value", "cs", "ce", "type_code"), F.col("campaign_id"))
                   .alias("_c")))
    near = (dates.join(F.broadcast(camp),
                       F.datediff(F.col("cs"), d).between(1, 3) | F.datediff(d, F.col("ce")).between(1, 3))
            .groupBy("date")
            .agg(F.max(F.datediff(F.col("cs"), d).between(1, 3).cast("int")).alias("is_pre_campaign"),
                 F.max(F.datediff(d, F.col("ce")).between(1, 3).cast("int")).alias("is_post_campaign")))
    j = dates.join(active, "date", "left").join(near, "date", "left")
    on = F.col("_c").isNotNull()
    dur = F.datediff(F.col("_c.ce"), F.col("_c.cs"))
    elapsed = F.datediff(d, F.col("_c.cs"))
    return j.select(
        "date",
        on.cast("int").alias("is_campaign_active"),
        F.coalesce(F.col("campaign_intensity"), F.lit(0)).cast("int").alias("campaign_intensity"),
        F.when(on, F.coalesce(F.col("_c.discount_value"), F.lit(0.0))).otherwise(0.0)
        .alias("campaign_discount_pct"),
        F.when(on, elapsed).otherwise(999).alias("days_since_campaign_start"),
        F.when(on, F.datediff(F.col("_c.ce"), d)).otherwise(999).alias("days_until_campaign_end"),
        F.when(on, dur).otherwise(0).alias("campaign_duration"),
        F.when(on, elapsed / (dur + 1)).otherwise(0.0).alias("campaign_progress"),
        F.coalesce(F.col("is_pre_campaign"), F.lit(0)).alias("is_pre_campaign"),
        F.coalesce(F.col("is_post_campaign"), F.lit(0)).alias("is_post_campaign"),
        F.when(on, F.coalesce(F.col("_c.type_code"), F.lit(0))).otherwise(0).cast("int")
        .alias("campaign_type_encoded"))


# --- per-series window blocks ----------------------------------------------------

def _q():
    return F.col("quantity_sold")


def lag_columns(keys=PLACE_ITEM, lags=LAGS) -> list[Column]:
    w = series_window(keys)
    return [F.lag(_q(), k).over(w).alias(f"lag_{k}") for k in lags]


def lag_difference_features(daily: DataFrame, keys=PLACE_ITEM) -> DataFrame:
    """Lags, differences, percentage changes and momentum of units sold."""
    base = daily.select(*keys, "date", "quantity_sold", *lag_columns(keys))
    q = _q()

    def pct(k):
        lag = F.col(f"lag_{k}")
        return F.when(lag.isNotNull() & (lag != 0), q / lag - 1).otherwise(0.0)

    return base.select(
        *keys, "date", *[F.col(f"lag_{k}") for k in LAGS],
        *[(q - F.col(f"lag_{k}")).alias(f"diff_{k}") for k in (1, 7, 14)],
        pct(1).alias("pct_change_1"), pct(7).alias("pct_change_7"),
        (q - F.col("lag_3")).alias("momentum_3"), (q - F.col("lag_7")).alias("momentum_7"))


def rolling_columns(keys=PLACE_ITEM, windows=ROLLING_WINDOWS, quantiles: bool = True) -> list[Column]:
    cols = []
    q = _q()
    for w in windows:
        fr = trailing(keys, w)
        cols += [F.avg(q).over(fr).alias(f"mean_{w}"),
                 F.coalesce(F.stddev_samp(q).over(fr), F.lit(0.0)).alias(f"std_{w}")]
        if quantiles:
            cols += [F.min(q).over(fr).alias(f"min_{w}"), F.max(q).over(fr).alias(f"max_{w}"),
                     F.percentile(q, 0.25).over(fr).alias(f"q25_{w}"),
                     F.percentile(q, 0.75).over(fr).alias(f"q75_{w}")]
    return cols


def rolling_window_stats(daily: DataFrame, keys=PLACE_ITEM) -> DataFrame:
    """Trailing mean, deviation, min, max and quartiles for windows of 3..30 rows."""
    return daily.select(*keys, "date", *rolling_columns(keys))


def _ewm_batches(keys, spans, names, value):
    """Per-partition EWM over rows sorted by (keys, date), carrying state across Arrow batches.

    pandas' grouped EWM runs in compiled code over all series of a batch at once.
    A series cut by a batch boundary resumes exactly: its last value y is
    prepended as a synthetic first row, since an adjust=False EWM started at
    y continues the same recursion.
    """
    import numpy as np
    import pandas as pd

    def run(batches):
        carry_key, carry = None, {}
        for pdf in batches:
            if pdf.empty:
                continue
            k = pdf[keys].to_numpy()
            starts = np.ones(len(pdf), dtype=bool)
            starts[1:] = (k[1:] != k[:-1]).any(axis=1)
            gid = np.cumsum(starts)
            x = pdf[value].to_numpy(dtype="float64")
            cont = carry_key is not None and tuple(k[0]) == carry_key
            for s, n in zip(spans, names):
                xs, g = (np.concatenate([[carry[n]], x]), np.concatenate([[gid[0]], gid])) if cont else (x, gid)
                y = pd.Series(xs).groupby(g).ewm(span=s, adjust=False).mean().to_numpy()
                pdf[n] = y[1:] if cont else y
            carry_key = tuple(k[-1])
            carry = {n: float(pdf[n].iloc[-1]) for n in names}
            yield pdf

    return run


def with_ewm(df: DataFrame, keys=PLACE_ITEM, spans=EWM_SPANS, names=None,
             value: str = "quantity_sold", partitioned: bool = False) -> DataFrame:
    """Append exponentially weighted means of ``value`` to every row of each series.

    y0 = x0 and y = a x + (1 - a) y_prev with a = 2 / (span + 1).  Rows are
    hash-partitioned by the series keys and sorted by date inside partitions,
    then scanned once.  ``partitioned=True`` states that ``df`` is already
    hash-partitioned by the keys (the output of a window over them, or daily sales
    summed up in parts), so only the (usually already satisfied) sort is added and
    the block costs no extra shuffle.
    """
    keys = list(keys)
    names = list(names or [f"ewm_{s}" for s in spans])
    schema = T.StructType(list(df.schema.fields) + [T.StructField(n, T.DoubleType()) for n in names])
    ordered = (df if partitioned else df.repartition(*keys)).sortWithinPartitions(*keys, "date")
    return ordered.mapInPandas(_ewm_batches(keys, list(spans), names, value), schema)


def ewm_features(daily: DataFrame, keys=PLACE_ITEM, spans=EWM_SPANS, partitioned: bool = False) -> DataFrame:
    """Exponentially weighted means of units sold for several spans; ``partitioned`` as in ``with_ewm``."""
    base = daily.select(*keys, "date", "quantity_sold")
    return with_ewm(base, keys, spans, partitioned=partitioned).drop("quantity_sold")


def per_unit_sold(value: Column, mean: Column) -> Column:
    """value / (mean + 1); 0 where refunds bring the mean to exactly -1."""
    return F.coalesce(F.try_divide(value, mean + 1), F.lit(0.0))


def volatility_trend_features(daily: DataFrame, keys=PLACE_ITEM) -> DataFrame:
    """Trailing volatility (std / (mean + 1)) and least-squares slope of units sold."""
    q = _q()
    pos = F.row_number().over(series_window(keys)).cast("double")
    base = daily.select(*keys, "date", "quantity_sold", pos.alias("_pos"))
    cols = []
    for w in (7, 30):
        fr = trailing(keys, w)
        cols.append(per_unit_sold(F.coalesce(F.stddev_samp(q).over(fr), F.lit(0.0)), F.avg(q).over(fr))
                    .alias(f"volatility_{w}"))
    for w in (7, 14):
        fr = trailing(keys, w)
        slope = F.regr_slope(q, F.col("_pos")).over(fr)
        cols.append(F.when(F.count(q).over(fr) >= 2, F.coalesce(slope, F.lit(0.0))).otherwise(0.0)
                    .alias(f"trend_{w}"))
    return base.select(*keys, "date", *cols)


def series_gap_fill(df: DataFrame, columns, keys=PLACE_ITEM) -> DataFrame:
    """Fill nulls within each series: carry forward, then backward, then 0.

    Only rows before the first known value are filled backward, so that is the series' first value.
    """
    w = series_window(keys)
    back = w.rowsBetween(Window.unboundedPreceding, 0)
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    filled = [F.coalesce(F.col(c), F.last(c, True).over(back), F.first(c, True).over(whole),
                         F.lit(0.0)).alias(c) for c in columns]
    return df.select(*keys, "date", *filled)


def date_gap_detection(series: DataFrame, max_gap: int = 7) -> DataFrame:
    """Consecutive sales dates of an item more than ``max_gap`` days apart."""
    prev = F.lag("date").over(series_window(ITEM))
    g = series.select("item_id", prev.alias("gap_start"), F.col("date").alias("gap_end"))
    g = g.withColumn("gap_days", F.datediff("gap_end", "gap_start"))
    return g.where(F.col("gap_days") > max_gap)


def sequence_windows(series: DataFrame, length: int = 14) -> DataFrame:
    """Previous ``length`` daily values (oldest first) with the row's value as label."""
    fr = series_window(ITEM).rowsBetween(-length, -1)
    s = series.select("item_id", "date", F.collect_list(_q()).over(fr).alias("window"),
                      _q().alias("label"))
    return s.where(F.size("window") == length)


def series_scaling(series: DataFrame) -> DataFrame:
    """Min-max scaled and z-scored units per item series."""
    w = Window.partitionBy("item_id")
    q = _q()
    mn, mx = F.min(q).over(w), F.max(q).over(w)
    mu, sd = F.avg(q).over(w), F.stddev_pop(q).over(w)
    return series.select("item_id", "date",
                         F.when(mx == mn, 0.0).otherwise((q - mn) / (mx - mn)).alias("minmax"),
                         ((q - mu) / (sd + 1e-8)).alias("zscore"))


def chronological_split(series: DataFrame, train_share: float = 0.8) -> DataFrame:
    """First floor(0.8 n) rows of each item's series train, the rest test."""
    rn = F.row_number().over(series_window(ITEM))
    n = F.count(F.lit(1)).over(Window.partitionBy("item_id"))
    return series.select("item_id", "date", "quantity_sold", rn.alias("_rn"), n.alias("_n")) \
        .select("item_id", "date", "quantity_sold",
                F.when(F.col("_rn") <= F.floor(train_share * F.col("_n")), "train").otherwise("test")
                .alias("split"))


def future_rows(series: DataFrame, days_ahead: int = 7) -> DataFrame:
    """Placeholder rows for the ``days_ahead`` days after each item's last date."""
    last = series.groupBy("item_id").agg(F.max("date").alias("_last"))
    return last.select("item_id", F.explode(F.sequence(F.lit(1), F.lit(days_ahead))).alias("step"),
                       "_last") \
        .select("item_id", F.date_add("_last", F.col("step")).alias("date"), "step",
                F.lit(0.0).alias("quantity_sold"))


def time_series_folds(features: DataFrame, folds: int = 5) -> DataFrame:
    """Expanding time-ordered folds: fold k tests the k-th of the last ``folds`` blocks.

    Only the keys are read, so any table with one row per place, item and day serves.
    """
    pos = ordinal_positions(features.select("place_id", "item_id", "date"), ["date", "place_id", "item_id"])
    total = pos.agg((F.coalesce(F.max("position"), F.lit(-1)) + 1).alias("_total"))
    j = pos.crossJoin(F.broadcast(total))
    t = F.floor(F.col("_total") / (folds + 1))
    start = F.col("_total") - folds * t
    k = F.floor((F.col("position") - start) / t) + 1
    fold = F.when((t > 0) & (F.col("position") >= start), F.least(k, F.lit(folds))).otherwise(0)
    return j.select("place_id", "item_id", "date", "position", fold.cast("int").alias("test_fold"))


# --- item attribute blocks -----------------------------------------------------

# Defaults for items missing from the inventory snapshot.
INVENTORY_DEFAULTS = {"stock": 0.0, "days_in_stock": 0, "shelf_life_days": 14, "unit_cost": 30.0,
                      "price": 50.0}


def item_inventory(snapshot: DataFrame) -> DataFrame:
    return snapshot.groupBy("item_id").agg(
        F.max("quantity_on_hand").cast("double").alias("_stock"), F.max("days_in_stock").alias("_dis"),
        F.max("shelf_life_days").alias("_shelf"), F.max("unit_cost").alias("_cost"),
        F.max("price").alias("_price"))


def inventory_features(series: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Stock, cost, price and expiry risk per item and date of the item series."""
    j = series.select("item_id", "date").join(item_inventory(snapshot), "item_id", "left")
    d = INVENTORY_DEFAULTS
    shelf = F.coalesce(F.col("_shelf"), F.lit(d["shelf_life_days"]))
    dis = F.coalesce(F.col("_dis"), F.lit(d["days_in_stock"]))
    rem = F.greatest(shelf - dis, F.lit(0))
    risk = F.when(shelf == 0, 1.0).otherwise(
        F.least(F.greatest(1 - rem / shelf, F.lit(0.0)), F.lit(1.0)))
    return j.select(
        "item_id", "date", F.coalesce(F.col("_stock"), F.lit(d["stock"])).alias("current_stock_level"),
        dis.cast("int").alias("days_in_stock"), shelf.cast("int").alias("shelf_life_days"),
        F.coalesce(F.col("_cost"), F.lit(d["unit_cost"])).alias("item_unit_cost"),
        F.coalesce(F.col("_price"), F.lit(d["price"])).alias("item_price"),
        rem.cast("int").alias("shelf_life_remaining"), risk.alias("expiration_risk_score"),
        (rem <= 3).cast("int").alias("is_near_expiration"),
        (rem <= 1).cast("int").alias("is_critical_expiration"))


def recipe_features(items: DataFrame, recipes: DataFrame) -> DataFrame:
    """Recipe size, composite flag, relative complexity and has-recipe flag per item."""
    counts = (recipes.groupBy(F.col("menu_item_id").alias("item_id"))
              .agg(F.countDistinct("ingredient_id").alias("_n")))
    biggest = counts.agg(F.max("_n").alias("_max"))
    n = F.coalesce(F.col("_n"), F.lit(0)).cast("long")
    return (items.join(counts, "item_id", "left").crossJoin(F.broadcast(biggest))
            .select("item_id", n.alias("ingredient_count"), (n > 0).cast("int").alias("has_bom"),
                    (n > 1).cast("int").alias("is_composite"),
                    (n / (F.coalesce(F.col("_max"), F.lit(0)) + 1)).alias("complexity")))


def stock_to_sales_ratio(series: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Stock over (trailing 7-row mean units + 1) per item and date."""
    stock = snapshot.groupBy("item_id").agg(F.max("quantity_on_hand").cast("double").alias("_stock"))
    m = F.avg(_q()).over(trailing(ITEM, 7))
    return (series.join(stock, "item_id", "left")
            .select("item_id", "date",
                    per_unit_sold(F.coalesce(F.col("_stock"), F.lit(0.0)), m).alias("stock_to_sales_ratio")))


def item_popularity_velocity(series: DataFrame) -> DataFrame:
    """Popularity percentile (average rank / n), velocity class from quartiles, consistency.

    Items are numbered by their totals in parallel; those with equal totals share
    the mean of their numbers.
    """
    per_item = series.groupBy("item_id").agg(
        F.sum("quantity_sold").alias("total_qty"), F.avg("quantity_sold").alias("_m"),
        F.coalesce(F.stddev_samp("quantity_sold"), F.lit(0.0)).alias("_s"))
    placed = ordinal_positions(per_item.select("total_qty"), ["total_qty"])
    ranks = placed.groupBy("total_qty").agg(((F.min("position") + F.max("position")) / 2 + 1).alias("_avg_rank"))
    stats = per_item.agg(F.count(F.lit(1)).alias("_n"),
                         F.percentile("total_qty", [0.25, 0.5, 0.75]).alias("_qs"))
    j = per_item.join(ranks, "total_qty").crossJoin(F.broadcast(stats))
    t = F.col("total_qty")
    vel = (F.when(t > F.col("_qs")[2], 3).when(t > F.col("_qs")[1], 2).when(t > F.col("_qs")[0], 1)
           .otherwise(0))
    return j.select("item_id", "total_qty", (F.col("_avg_rank") / F.col("_n")).alias("popularity_pct"),
                    vel.alias("velocity_class"),
                    F.coalesce(F.try_divide(F.lit(1.0), 1 + per_unit_sold(F.col("_s"), F.col("_m"))), F.lit(0.0))
                    .alias("sales_consistency"))


# --- model input tables ------------------------------------------------------------

def sales_with_order_counts(lines: DataFrame, orders: DataFrame, parts: int | None = None) -> DataFrame:
    """Closed-order daily sales per place, item and day, plus distinct orders of any status.

    One join of lines to orders serves both: closed-only sums use conditional
    aggregates, the order count uses every status.  Days with no closed line
    are dropped (they are not sales rows).  With ``parts``, each series lies whole in one of them.
    """
    o = orders.select(F.col("id").alias("order_id"), "place_id", epoch_to_date("created").alias("date"),
                      (F.col("status") == "Closed").alias("_closed"))
    j = lines.where(F.col("item_id").isNotNull()).join(o.hint("shuffle_hash"), "order_id")
    if parts:
        j = dealt(j, parts, *PLACE_ITEM)
    closed = F.col("_closed")
    g = j.groupBy("place_id", "item_id", "date").agg(
        F.sum(F.when(closed, F.coalesce(F.col("quantity"), F.lit(0.0)))).alias("quantity_sold"),
        F.sum(F.when(closed, F.coalesce(F.col("price"), F.lit(0.0)))).alias("revenue"),
        F.count_if(closed).alias("_n_closed"),
        F.countDistinct("order_id").alias("order_count"))
    return g.where(F.col("_n_closed") > 0).drop("_n_closed")


BASE_FEATURES = ["day_of_week", "day_of_month", "week_of_year", "month", "quarter", "hour_of_day",
                 "is_weekend", "is_holiday", "days_to_holiday", "is_ramadan", "quantity_lag_1d",
                 "quantity_lag_7d", "quantity_lag_14d", "quantity_lag_28d", "quantity_rolling_mean_7d",
                 "quantity_rolling_std_7d", "quantity_rolling_mean_14d", "quantity_rolling_std_14d",
                 "quantity_rolling_mean_30d", "quantity_rolling_std_30d", "quantity_ewm", "dow_avg",
                 "avg_price", "price_change", "order_count"]


def base_feature_set(sales: DataFrame, keys=PLACE_ITEM, as_of_row: bool = False) -> DataFrame:
    """The 25 model features per series key and sales day (nulls replaced by 0).

    ``sales`` has the keys, date, quantity_sold, revenue and order_count (for
    place-item series it comes from ``sales_with_order_counts``).  Window
    features share one series window; the weekday mean is taken from seven
    conditional averages over the same partition, so the table costs one shuffle.
    With ``as_of_row`` the weekday mean ends at the row, so nothing in a row depends on later sales.
    """
    keys = tuple(keys)
    w = series_window(keys)
    whole = w.rowsBetween(Window.unboundedPreceding, 0) if as_of_row else Window.partitionBy(*keys)
    q = _q()
    cal = calendar_exprs("date")
    avg_price = F.when(q > 0, F.col("revenue") / q).otherwise(0.0)
    dow = F.weekday("date")
    dow_avgs = F.array(*[F.avg(F.when(dow == k, q)).over(whole) for k in range(7)])
    base = sales.select(
        *keys, "date", "quantity_sold", "order_count", avg_price.alias("avg_price"),
        *[F.lag(q, k).over(w).alias(f"quantity_lag_{k}d") for k in (1, 7, 14, 28)],
        *[e for n in (7, 14, 30) for e in (
            F.avg(q).over(trailing(keys, n)).alias(f"quantity_rolling_mean_{n}d"),
            F.coalesce(F.stddev_samp(q).over(trailing(keys, n)), F.lit(0.0))
            .alias(f"quantity_rolling_std_{n}d"))],
        F.element_at(dow_avgs, dow + 1).alias("dow_avg"))
    prev = F.lag("avg_price").over(w)
    base = base.withColumn("price_change", F.when(prev.isNotNull() & (prev != 0),
                                                   F.col("avg_price") / prev - 1).otherwise(0.0))
    base = with_ewm(base, keys, (7,), ["quantity_ewm"], partitioned=True)
    hol = us_holiday_columns("date", us_holidays_near("date"))
    extra = {"is_holiday": hol[0], "days_to_holiday": hol[1]}
    out = base.select(*keys, "date", "quantity_sold",
                      *[(cal[c] if c in cal else extra[c] if c in extra else F.col(c)).alias(c)
                        for c in BASE_FEATURES])
    return out.na.fill(0)


# Features of the item-level table, block by block.
ADVANCED_FEATURES = [
    "year", "month", "day_of_month", "day_of_week", "day_of_year", "week_of_year", "quarter", "is_weekend",
    *[f"is_{day}" for day in WEEKDAYS], "is_month_start", "is_month_end", "is_quarter_start", "is_quarter_end", "days_in_month",
    "week_of_month", "season", *[f"{cycle}_{f}" for cycle in ("month", "day", "dow", "week", "quarter") for f in ("sin", "cos")],
    *[f"lag_{k}" for k in LAGS], "diff_1", "diff_7", "diff_14", "pct_change_1", "pct_change_7",
    *[f"{what}_{w}" for w in ROLLING_WINDOWS for what in ("mean", "std", "min", "max", "q25", "q75")],
    *[f"ewm_{s}" for s in EWM_SPANS], "volatility_7", "volatility_30", "trend_7", "trend_14",
    "current_stock_level", "days_in_stock", "shelf_life_days", "item_unit_cost", "item_price", "shelf_life_remaining",
    "expiration_risk_score", "is_near_expiration", "is_critical_expiration", "stock_to_sales_ratio",
    "temperature_proxy", "precipitation_proxy", "is_cold", "is_mild", "is_warm", "is_first_week", "is_mid_month", "is_last_week",
    "is_payday_week", "is_back_to_school", "is_tax_season",
    "popularity_pct", "price_tier", "velocity_class", "sales_consistency", "profit_margin",
    "ingredient_count", "is_composite", "complexity", "has_bom",
    "is_campaign_active", "campaign_discount_pct", "days_since_campaign_start", "days_until_campaign_end", "campaign_intensity",
    "is_pre_campaign", "is_post_campaign", "campaign_duration", "campaign_progress", "campaign_type_encoded",
    "is_holiday", "holiday_type", "days_to_holiday", "days_from_holiday", "is_pre_holiday", "is_post_holiday", "is_holiday_week",
    "is_black_friday", "is_cyber_monday", "is_christmas_season", "is_summer_vacation", "is_winter_sale"]


def advanced_feature_set(series: DataFrame, campaigns: DataFrame, snapshot: DataFrame, items: DataFrame,
                         recipes: DataFrame, parts: int | None = None) -> DataFrame:
    """``ADVANCED_FEATURES`` beside each item, date and its units sold: calendar, cyclical, holiday, campaign, proxy, lag, rolling,
    smoothing, trend, inventory, price, popularity and recipe blocks.

    Per-date blocks are column expressions or a join with a table of one row per
    calendar day; per-item blocks are joins on item_id; all series windows use
    one (item_id, date) window.  Each item lies whole in one of the ``parts``, in the EWM scan as in the windows.
    """
    keys = ITEM
    q = _q()
    whole_items = dealt(series.select("item_id", "date", "quantity_sold", "gross_revenue", "order_count"), parts, *keys)
    smoothed = dealt(with_ewm(whole_items, keys, EWM_SPANS, partitioned=True), parts, *keys)
    w = series_window(keys)
    s1 = smoothed.select("*", F.row_number().over(w).cast("double").alias("_pos"),
                         *lag_columns(keys), *rolling_columns(keys))

    def pct(k):
        lag = F.col(f"lag_{k}")
        return F.when(lag.isNotNull() & (lag != 0), q / lag - 1).otherwise(0.0)

    vol_trend = []
    for n in (7, 30):
        fr = trailing(keys, n)
        vol_trend.append(per_unit_sold(F.coalesce(F.stddev_samp(q).over(fr), F.lit(0.0)), F.avg(q).over(fr))
                         .alias(f"volatility_{n}"))
    for n in (7, 14):
        fr = trailing(keys, n)
        vol_trend.append(F.when(F.count(q).over(fr) >= 2,
                                F.coalesce(F.regr_slope(q, F.col("_pos")).over(fr), F.lit(0.0)))
                         .otherwise(0.0).alias(f"trend_{n}"))
    s2 = s1.select("*", *[(q - F.col(f"lag_{k}")).alias(f"diff_{k}") for k in (1, 7, 14)],
                   pct(1).alias("pct_change_1"), pct(7).alias("pct_change_7"),
                   (q - F.col("lag_3")).alias("momentum_3"), (q - F.col("lag_7")).alias("momentum_7"),
                   *vol_trend).drop("_pos")
    lag_names = [f"lag_{k}" for k in LAGS]
    fill_w = w.rowsBetween(Window.unboundedPreceding, 0)
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    s3 = s2.select(*[F.coalesce(F.col(c), F.last(c, True).over(fill_w), F.first(c, True).over(whole),
                                F.lit(0.0)).alias(c) if c in lag_names else F.col(c) for c in s2.columns])
    dates = sales_dates(series)
    per_date = campaign_features(dates, campaigns).select(
        "*", *calendar_columns("date"), *weekday_and_cycle_columns("date"), *danish_holiday_columns("date"), *season_proxy_columns("date"))
    inv = (inventory_features(series.select("item_id", "date"), snapshot).drop("date")
           .dropDuplicates(["item_id"]))
    price = (item_price_profile(items).groupBy("item_id")
             .agg(F.max("price_tier").alias("price_tier"), F.max("profit_margin").alias("profit_margin")))
    pop = item_popularity_velocity(series)
    rec = recipe_features(series.select("item_id").distinct(), recipes)
    stock = snapshot.groupBy("item_id").agg(F.max("quantity_on_hand").cast("double").alias("_stock"))
    out = (s3.join(F.broadcast(per_date), "date", "left")
           .join(inv, "item_id", "left").join(price, "item_id", "left").join(pop, "item_id", "left")
           .join(rec, "item_id", "left").join(stock, "item_id", "left"))
    out = out.withColumn("stock_to_sales_ratio", per_unit_sold(F.coalesce(F.col("_stock"), F.lit(0.0)), F.col("mean_7")))
    return out.select("item_id", "date", "quantity_sold", *ADVANCED_FEATURES).na.fill(0)
