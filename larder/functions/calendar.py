"""Calendar, holiday and seasonal-proxy expressions over a date column.

Everything here is a built-in column expression; the US holiday list is
generated per year by rule inside Spark and attached as one small array.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def season(d) -> Column:
    """1 for Dec-Feb, 2 Mar-May, 3 Jun-Aug, 4 Sep-Nov."""
    m = F.month(_c(d))
    return (F.when(m.isin(12, 1, 2), 1).when(m.isin(3, 4, 5), 2).when(m.isin(6, 7, 8), 3)
            .otherwise(4))


def calendar_exprs(d="date") -> dict[str, Column]:
    """Calendar attributes by name (weekday Monday=0, ISO week, flags, cyclical encodings)."""
    d = _c(d)
    dow = F.weekday(d)
    woy = F.weekofyear(d)
    month = F.month(d)
    dom = F.dayofmonth(d)
    two_pi = 2 * math.pi
    return {
        "day_of_week": dow, "day_of_month": dom, "week_of_year": woy, "month": month,
        "quarter": F.quarter(d), "year": F.year(d), "day_of_year": F.dayofyear(d),
        "is_weekend": (dow >= 5).cast("int"),
        "is_month_start": (dom == 1).cast("int"),
        "is_month_end": (d == F.last_day(d)).cast("int"),
        "is_quarter_start": (d == F.trunc(d, "quarter")).cast("int"),
        "is_quarter_end": (d == F.date_sub(F.add_months(F.trunc(d, "quarter"), 3), 1)).cast("int"),
        "days_in_month": F.dayofmonth(F.last_day(d)),
        "week_of_month": (F.floor((dom - 1) / 7) + 1).cast("int"),
        "season": season(d),
        "month_sin": F.sin(two_pi * month / 12), "month_cos": F.cos(two_pi * month / 12),
        "dow_sin": F.sin(two_pi * dow / 7), "dow_cos": F.cos(two_pi * dow / 7),
        "week_sin": F.sin(two_pi * woy / 52), "week_cos": F.cos(two_pi * woy / 52),
        "hour_of_day": F.lit(12), "is_ramadan": F.lit(0),
    }


def calendar_columns(d="date") -> list[Column]:
    return [e.alias(n) for n, e in calendar_exprs(d).items()]


WEEKDAYS = ("monday", "tuesday", "wednesday", "thursday", "friday", "saturday", "sunday")


def weekday_and_cycle_columns(d="date") -> list[Column]:
    """A flag for each weekday, and the day of the month and the quarter as points on a circle."""
    d = _c(d)
    turns = {"day": F.dayofmonth(d) / 31, "quarter": F.quarter(d) / 4}
    return [*[(F.weekday(d) == i).cast("int").alias(f"is_{name}") for i, name in enumerate(WEEKDAYS)],
            *[f(2 * math.pi * turn).alias(f"{name}_{f.__name__}") for name, turn in turns.items() for f in (F.sin, F.cos)]]


# --- US federal holidays -------------------------------------------------------

# Fixed-date holidays (month, day), moved to Friday when on Saturday and to
# Monday when on Sunday: New Year's Day, Juneteenth, Independence Day,
# Veterans Day, Christmas.
US_FIXED_HOLIDAYS = ((1, 1), (6, 19), (7, 4), (11, 11), (12, 25))
# Floating holidays (month, weekday Monday=0, nth occurrence; -1 = last):
# Martin Luther King Day, Presidents Day, Memorial Day, Labor Day, Columbus Day,
# Thanksgiving.
US_FLOATING_HOLIDAYS = ((1, 0, 3), (2, 0, 3), (5, 0, -1), (9, 0, 1), (10, 0, 2), (11, 3, 4))


def _observed(d: Column) -> Column:
    wd = F.weekday(d)
    return F.when(wd == 5, F.date_sub(d, 1)).when(wd == 6, F.date_add(d, 1)).otherwise(d)


def _nth_weekday(y: Column, month: int, weekday: int, n: int) -> Column:
    if n > 0:
        first = F.make_date(y, F.lit(month), F.lit(1))
        offset = (F.lit(weekday) - F.weekday(first) + 7) % 7
        return F.date_add(first, (offset + 7 * (n - 1)).cast("int"))
    last = F.last_day(F.make_date(y, F.lit(month), F.lit(1)))
    back = (F.weekday(last) - F.lit(weekday) + 7) % 7
    return F.date_sub(last, back.cast("int"))


def us_holidays_of_year(y: Column) -> Column:
    """Array of the US federal holiday dates of year ``y``."""
    fixed = [_observed(F.make_date(y, F.lit(m), F.lit(d))) for m, d in US_FIXED_HOLIDAYS]
    floating = [_nth_weekday(y, m, wd, n) for m, wd, n in US_FLOATING_HOLIDAYS]
    return F.array(*fixed, *floating)


def us_holiday_table(dates: DataFrame, date_col: str = "date") -> DataFrame:
    """One row holding the sorted array of holidays for every year of ``dates`` and the next.

    Its size is 11 dates per year in the data, so it is safe to broadcast.
    """
    years = dates.select(F.year(date_col).alias("y")).distinct()
    years = years.select(F.explode(F.array("y", F.col("y") + 1)).alias("y")).distinct()
    hol = years.select(F.explode(us_holidays_of_year(F.col("y"))).alias("h"))
    return hol.agg(F.array_sort(F.collect_set("h")).alias("_us_holidays"))


def us_holidays_near(d) -> Column:
    """Holidays of the date's year and the next one, computed inline (no lookup table)."""
    y = F.year(_c(d))
    return F.concat(us_holidays_of_year(y), us_holidays_of_year(y + 1))


def us_holiday_columns(d="date", holidays="_us_holidays") -> list[Column]:
    """is_holiday and days_to_holiday (to the first holiday on or after the date)."""
    d = _c(d)
    hol = F.col(holidays) if isinstance(holidays, str) else holidays
    nxt = F.array_min(F.filter(hol, lambda h: h >= d))
    return [F.array_contains(hol, d).cast("int").alias("is_holiday"),
            F.datediff(nxt, d).alias("days_to_holiday")]


# --- Danish fixed-date holidays ---------------------------------------------

# Month-day of the fixed Danish holidays used by the demand features.
DANISH_HOLIDAYS = ("01-01", "04-13", "04-14", "04-17", "05-12", "05-25", "06-05", "12-24", "12-25",
                   "12-26", "12-31")
# Holiday type codes: 1 Christmas, 2 Easter, 3 New Year.
DANISH_HOLIDAY_TYPES = {"12-24": 1, "12-25": 1, "04-13": 2, "04-14": 2, "04-17": 2, "01-01": 3,
                        "12-31": 3}


def danish_holiday_columns(d="date") -> list[Column]:
    d = _c(d)
    y = F.year(d)
    same_year = F.array(*[F.make_date(y, F.lit(int(md[:2])), F.lit(int(md[3:])))
                          for md in DANISH_HOLIDAYS])
    md = F.date_format(d, "MM-dd")
    htype = F.lit(0)
    for code in (3, 2, 1):
        htype = F.when(md.isin(*[k for k, v in DANISH_HOLIDAY_TYPES.items() if v == code]), code) \
            .otherwise(htype)
    to_next = F.coalesce(F.datediff(F.array_min(F.filter(same_year, lambda h: h > d)), d), F.lit(999))
    from_prev = F.coalesce(F.datediff(d, F.array_max(F.filter(same_year, lambda h: h < d))), F.lit(999))
    return [md.isin(*DANISH_HOLIDAYS).cast("int").alias("is_holiday"), htype.alias("holiday_type"),
            to_next.alias("days_to_holiday"), from_prev.alias("days_from_holiday"),
            (to_next <= 3).cast("int").alias("is_pre_holiday"),
            (from_prev <= 3).cast("int").alias("is_post_holiday"),
            (to_next <= 7).cast("int").alias("is_holiday_week")]


# --- Seasonal proxies ---------------------------------------------------------

# Temperature and precipitation proxies by season 1-4 (winter, spring, summer, autumn).
SEASON_TEMPERATURE = (5.0, 15.0, 25.0, 15.0)
SEASON_PRECIPITATION = (0.6, 0.5, 0.2, 0.4)


def season_proxy_columns(d="date") -> list[Column]:
    d = _c(d)
    s = season(d)
    temp = F.element_at(F.array(*[F.lit(v) for v in SEASON_TEMPERATURE]), s)
    rain = F.element_at(F.array(*[F.lit(v) for v in SEASON_PRECIPITATION]), s)
    dom, month = F.dayofmonth(d), F.month(d)

    def flag(c):
        return c.cast("int")

    return [
        temp.alias("temperature_proxy"), rain.alias("precipitation_proxy"),
        flag(temp < 10).alias("is_cold"), flag((temp >= 10) & (temp <= 20)).alias("is_mild"),
        flag(temp > 20).alias("is_warm"),
        flag(dom <= 7).alias("is_first_week"), flag((dom >= 8) & (dom <= 23)).alias("is_mid_month"),
        flag(dom > 23).alias("is_last_week"),
        flag((dom <= 7) | ((dom >= 15) & (dom <= 21))).alias("is_payday_week"),
        flag(month.isin(8, 9)).alias("is_back_to_school"), flag(month.isin(3, 4)).alias("is_tax_season"),
        flag((month == 11) & (dom >= 22) & (dom <= 29)).alias("is_black_friday"),
        flag((month == 11) & (F.weekday(d) == 0) & (dom >= 23)).alias("is_cyber_monday"),
        flag(month == 12).alias("is_christmas_season"), flag(month.isin(7, 8)).alias("is_summer_vacation"),
        flag(month.isin(1, 2)).alias("is_winter_sale"),
    ]
