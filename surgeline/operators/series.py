"""Per-area growth series and the chart points built from them.

All lags count the area's own rows, not calendar days; gaps are never filled.
Windows run after the daily aggregation, so an area's partition holds at most
one row per calendar day, whatever the number of base rows behind it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from surgeline.config import CHART_TITLES, PARENT_COUNTRY, RATE_METRICS, RATE_TAIL_DAYS
from surgeline.functions.names import clean_country, clean_province, raw_name_candidates
from surgeline.functions.ratios import ieee_divide
from surgeline.operators.sql_parts import CLEAN, LEVELS, ieee
from surgeline.operators.areas import (
    AREA_KEYS,
    COUNTRY,
    LOCALE,
    LOCALE_ALL,
    WORLD,
    WORLD_NAME,
    area_daily,
    area_window,
    with_calendar_rows,
)

SERIES_COLUMNS = ("day", "confirmed", "new", "growth_rate", "new_weekly", "growth_rate_weekly")


def with_lags(daily: DataFrame) -> DataFrame:
    """Adds new, growth_rate, new_weekly and growth_rate_weekly over each area's rows."""
    w = area_window()
    c = F.col("confirmed")
    back1 = F.lag(c, 1).over(w)
    back7 = F.lag(c, 7).over(w)
    return daily.withColumns(
        {
            "new": c - back1,
            "growth_rate": ieee_divide(c - back1, back1),
            "new_weekly": c - back7,
            "growth_rate_weekly": ieee_divide(c - back7, back7),
        }
    )


def level_series(base: DataFrame, parent: str = PARENT_COUNTRY) -> DataFrame:
    """Lagged series of every area at the world, country and parent-locale levels."""
    return with_lags(area_daily(base, [WORLD, COUNTRY, LOCALE], parent))


def daily_new(base: DataFrame, parent: str = PARENT_COUNTRY) -> DataFrame:
    return level_series(base, parent).select(*AREA_KEYS, "day", "confirmed", "new")


def weekly_new(base: DataFrame, parent: str = PARENT_COUNTRY) -> DataFrame:
    return level_series(base, parent).select(*AREA_KEYS, "day", "confirmed", "new_weekly")


def daily_growth_series(base: DataFrame, parent: str = PARENT_COUNTRY) -> DataFrame:
    return level_series(base, parent).select(*AREA_KEYS, "day", "growth_rate")


def weekly_growth_series(base: DataFrame, parent: str = PARENT_COUNTRY) -> DataFrame:
    return level_series(base, parent).select(*AREA_KEYS, "day", "growth_rate_weekly")


def _active_only(daily: DataFrame, calendar: DataFrame) -> DataFrame:
    """Keeps the areas with an activating row on the latest calendar day."""
    latest = calendar.agg(F.max("day")).scalar()
    flagged = daily.withColumn(
        "active",
        F.max(F.when((F.col("day") == latest) & (F.col("marks") == 1), 1)).over(Window.partitionBy(*AREA_KEYS)),
    )
    return flagged.where(F.col("active") == 1).drop("active")


def growth_series(
    base: DataFrame,
    parent: str = PARENT_COUNTRY,
    calendar: DataFrame | None = None,
) -> DataFrame:
    """Chart series of World, active countries and active parent-country locales.

    A locale's count sums every row with that province name, in any country;
    it is active when a parent-country row names it on the latest day.
    ``calendar`` has further days on which World has a row.
    """
    daily = area_daily(with_calendar_rows(base, calendar), [WORLD, COUNTRY, LOCALE_ALL], parent)
    cal = calendar if calendar is not None else base.select("day")
    return growth_series_from_daily(daily, cal)


def growth_series_from_daily(daily: DataFrame, calendar: DataFrame) -> DataFrame:
    """``growth_series`` from already aggregated area-days (other levels are ignored)."""
    picked = daily.where(F.col("level").isin(WORLD, COUNTRY, LOCALE_ALL))
    series = with_lags(_active_only(picked, calendar))
    breakdown = F.when(F.col("level") == LOCALE_ALL, F.lit(LOCALE)).otherwise(F.lit(COUNTRY))
    return series.select(breakdown.alias("breakdown"), "area", *SERIES_COLUMNS)


def locale_series_scoped(base: DataFrame, parent: str = PARENT_COUNTRY) -> DataFrame:
    """Series of active parent-country locales summed over parent-country rows only."""
    daily = area_daily(base, [LOCALE], parent)
    series = with_lags(_active_only(daily, base.select("day")))
    return series.select("area", *SERIES_COLUMNS)


def _with_tail_flag(series: DataFrame, keys: Sequence[str]) -> DataFrame:
    last = F.max("day").over(Window.partitionBy(*keys))
    return series.withColumn("in_tail", F.col("day") > F.date_sub(last, RATE_TAIL_DAYS))


def trailing_rates(series: DataFrame) -> DataFrame:
    """Rate points of each area's last fourteen calendar days, lags from full history."""
    keys = ("breakdown", "area")
    return (
        _with_tail_flag(series, keys)
        .where("in_tail")
        .select(*keys, "day", "growth_rate", "growth_rate_weekly")
    )


def _metric(name: str, value: Column, keep: Column) -> Column:
    point = F.struct(
        F.lit(name).alias("metric"),
        F.lit(CHART_TITLES[name]).alias("title"),
        value.cast("double").alias("value"),
    )
    return F.when(keep, point)


def chart_points(series: DataFrame) -> DataFrame:
    """The five charts' points: full history for counts, the trailing days for rates."""
    keys = ("breakdown", "area")
    flagged = _with_tail_flag(series, keys)
    points = [
        _metric(name, F.col(name.lower() if name == "Confirmed" else name),
                F.col("in_tail") if name in RATE_METRICS else F.lit(True))
        for name in CHART_TITLES
    ]
    kept = F.filter(F.array(*points), lambda p: p.isNotNull())
    return flagged.select(*keys, "day", F.inline(kept)).select(
        *keys, "metric", "title", "day", "value"
    )


def area_history(
    base: DataFrame,
    breakdown: str = COUNTRY,
    area: str = PARENT_COUNTRY,
) -> DataFrame:
    """The growth series of one area by exact cleaned name, active or not.

    ``('country', 'World')`` is the world series. Rows are filtered before the
    aggregation, so only the named area's rows are shuffled.
    """
    if breakdown == COUNTRY and area == WORLD_NAME:
        rows = base
    elif breakdown in (COUNTRY, LOCALE):
        column = "country_region" if breakdown == COUNTRY else "province_state"
        cleaned = clean_country(F.col(column)) if breakdown == COUNTRY else clean_province(F.col(column))
        raw = raw_name_candidates(area, None if breakdown == COUNTRY else {})
        rows = base.where(F.col(column).isin(raw)) if raw is not None else base
        rows = rows.where(cleaned == F.lit(area))
    else:
        raise ValueError(f"breakdown must be 'country' or 'locale', not {breakdown!r}")
    daily = (
        rows.groupBy("day")
        .agg(F.coalesce(F.sum("confirmed"), F.lit(0)).cast("bigint").alias("confirmed"))
        .withColumns({"level": F.lit(breakdown), "area": F.lit(area)})
    )
    return with_lags(daily).select(*SERIES_COLUMNS)


# Reference SQL (DuckDB) over a ``case_counts`` view -----------------------------

_LAGGED = f"""
WITH {CLEAN}, {LEVELS},
lagged AS (
  SELECT *, lag(confirmed, 1) OVER w AS back1, lag(confirmed, 7) OVER w AS back7
  FROM daily WINDOW w AS (PARTITION BY level, area ORDER BY day)
)
"""

DAILY_NEW_SQL = _LAGGED + "SELECT level, area, day, confirmed, confirmed - back1 AS new FROM lagged"

WEEKLY_NEW_SQL = _LAGGED + "SELECT level, area, day, confirmed, confirmed - back7 AS new_weekly FROM lagged"

DAILY_GROWTH_SERIES_SQL = _LAGGED + (
    f"SELECT level, area, day, {ieee('confirmed - back1', 'back1')} AS growth_rate FROM lagged"
)

WEEKLY_GROWTH_SERIES_SQL = _LAGGED + (
    f"SELECT level, area, day, {ieee('confirmed - back7', 'back7')} AS growth_rate_weekly FROM lagged"
)

GROWTH_SERIES_SQL = f"""
WITH {CLEAN},
latest AS (SELECT max(day) AS d FROM case_counts),
active_countries AS (
  SELECT DISTINCT country_region AS area FROM clean
  WHERE country_region IS NOT NULL AND day = (SELECT d FROM latest)
),
active_locales AS (
  SELECT DISTINCT province_state AS area FROM clean
  WHERE country_region = 'US' AND province_state IS NOT NULL AND day = (SELECT d FROM latest)
),
daily AS (
  SELECT 'country' AS breakdown, 'World' AS area, day, CAST(coalesce(sum(confirmed), 0) AS BIGINT) AS confirmed
  FROM clean GROUP BY day
  UNION ALL
  SELECT 'country', country_region, day, CAST(coalesce(sum(confirmed), 0) AS BIGINT)
  FROM clean WHERE country_region IN (SELECT area FROM active_countries) GROUP BY country_region, day
  UNION ALL
  SELECT 'locale', province_state, day, CAST(coalesce(sum(confirmed), 0) AS BIGINT)
  FROM clean WHERE province_state IN (SELECT area FROM active_locales) GROUP BY province_state, day
),
lagged AS (
  SELECT *, lag(confirmed, 1) OVER w AS back1, lag(confirmed, 7) OVER w AS back7
  FROM daily WINDOW w AS (PARTITION BY breakdown, area ORDER BY day)
)
SELECT breakdown, area, day, confirmed, confirmed - back1 AS new,
       {ieee('confirmed - back1', 'back1')} AS growth_rate,
       confirmed - back7 AS new_weekly,
       {ieee('confirmed - back7', 'back7')} AS growth_rate_weekly
FROM lagged
"""

TRAILING_RATES_SQL = f"""
WITH series AS ({GROWTH_SERIES_SQL}),
tails AS (SELECT *, max(day) OVER (PARTITION BY breakdown, area) AS last_day FROM series)
SELECT breakdown, area, day, growth_rate, growth_rate_weekly FROM tails WHERE day > last_day - 14
"""

CHART_POINTS_SQL = f"""
WITH series AS ({GROWTH_SERIES_SQL}),
tails AS (SELECT *, day > max(day) OVER (PARTITION BY breakdown, area) - 14 AS in_tail FROM series)
SELECT breakdown, area, 'Confirmed' AS metric, 'Confirmed Cases' AS title, day, CAST(confirmed AS DOUBLE) AS value FROM tails
UNION ALL SELECT breakdown, area, 'new', 'Daily New Cases', day, CAST(new AS DOUBLE) FROM tails
UNION ALL SELECT breakdown, area, 'new_weekly', 'New Cases Last 7 Days', day, CAST(new_weekly AS DOUBLE) FROM tails
UNION ALL SELECT breakdown, area, 'growth_rate', 'Daily Growth Rate', day, growth_rate FROM tails WHERE in_tail
UNION ALL SELECT breakdown, area, 'growth_rate_weekly', 'Weekly Growth Rate', day, growth_rate_weekly FROM tails WHERE in_tail
"""

LOCALE_SERIES_SCOPED_SQL = f"""
WITH {CLEAN},
us AS (SELECT * FROM clean WHERE country_region = 'US' AND province_state IS NOT NULL),
daily AS (
  SELECT province_state AS area, day, CAST(coalesce(sum(confirmed), 0) AS BIGINT) AS confirmed
  FROM us WHERE province_state IN (SELECT province_state FROM us WHERE day = (SELECT max(day) FROM case_counts))
  GROUP BY province_state, day
),
lagged AS (
  SELECT *, lag(confirmed, 1) OVER w AS back1, lag(confirmed, 7) OVER w AS back7
  FROM daily WINDOW w AS (PARTITION BY area ORDER BY day)
)
SELECT area, day, confirmed, confirmed - back1 AS new, {ieee('confirmed - back1', 'back1')} AS growth_rate,
       confirmed - back7 AS new_weekly, {ieee('confirmed - back7', 'back7')} AS growth_rate_weekly
FROM lagged
"""

# The default lookup: the country 'US'.
AREA_HISTORY_SQL = f"""
WITH {CLEAN},
daily AS (
  SELECT day, CAST(coalesce(sum(confirmed), 0) AS BIGINT) AS confirmed
  FROM clean WHERE country_region = 'US' GROUP BY day
),
lagged AS (
  SELECT *, lag(confirmed, 1) OVER w AS back1, lag(confirmed, 7) OVER w AS back7
  FROM daily WINDOW w AS (ORDER BY day)
)
SELECT day, confirmed, confirmed - back1 AS new, {ieee('confirmed - back1', 'back1')} AS growth_rate,
       confirmed - back7 AS new_weekly, {ieee('confirmed - back7', 'back7')} AS growth_rate_weekly
FROM lagged
"""

FILTER_AREA_SQL = AREA_HISTORY_SQL
TRAILING_DAYS_SQL = TRAILING_RATES_SQL
