"""Area levels and their daily cumulative counts.

Every base row belongs to several areas at once: World, its country, and its
province (as a locale of the parent country, or as a locale name across all
countries). ``area_daily`` emits those memberships with one generator per row
and sums them in a single aggregation, so one scan and one shuffle serve every
level. The aggregation is partial on the map side, so a country holding a
third of all rows still ships at most one row per task, area and day.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from surgeline.config import EXCLUDED_LOCALES, PARENT_COUNTRY
from surgeline.functions.names import clean_country, clean_province, raw_name_candidates
from surgeline.operators.sql_parts import CLEAN, LEVELS

WORLD = "world"
COUNTRY = "country"
LOCALE = "locale"
LOCALE_ALL = "locale_all"
WORLD_NAME = "World"

AREA_KEYS = ("level", "area")


def _membership(level: str, area: Column, when: Column, marks: Column) -> Column:
    entry = F.struct(F.lit(level).alias("level"), area.alias("area"), marks.alias("marks"))
    return F.when(when, entry)


def area_members(
    base: DataFrame,
    levels: Sequence[str] = (WORLD, COUNTRY, LOCALE),
    parent: str = PARENT_COUNTRY,
    clean: bool = True,
    keys: Sequence[str] = (),
) -> DataFrame:
    """One row per (base row, area it belongs to): ``keys``, level, area, marks, day, confirmed.

    Levels: ``world`` (every row), ``country`` (non-null country), ``locale``
    (non-null province of a parent-country row) and ``locale_all`` (non-null
    province of any row). ``marks`` tells whether the row makes its area
    active: for ``locale_all`` only parent-country rows do.
    """
    if set(levels) <= {LOCALE}:
        base = parent_prefilter(base, parent, clean)
    country = clean_country(F.col("country_region")) if clean else F.col("country_region")
    province = clean_province(F.col("province_state")) if clean else F.col("province_state")
    is_parent = F.coalesce(country == F.lit(parent), F.lit(False))
    entries = []
    for level in levels:
        if level == WORLD:
            entries.append(_membership(WORLD, F.lit(WORLD_NAME), F.lit(True), F.lit(True)))
        elif level == COUNTRY:
            entries.append(_membership(COUNTRY, country, country.isNotNull(), F.lit(True)))
        elif level == LOCALE:
            entries.append(_membership(LOCALE, province, is_parent & province.isNotNull(), F.lit(True)))
        elif level == LOCALE_ALL:
            entries.append(_membership(LOCALE_ALL, province, province.isNotNull(), is_parent))
        else:
            raise ValueError(f"unknown area level {level!r}")
    exploded = base.select(*keys, F.explode(F.array(*entries)).alias("m"), "day", "confirmed")
    return exploded.where(F.col("m").isNotNull()).select(*keys, "m.level", "m.area", "m.marks", "day", "confirmed")


def area_daily(
    base: DataFrame,
    levels: Sequence[str] = (WORLD, COUNTRY, LOCALE),
    parent: str = PARENT_COUNTRY,
    clean: bool = True,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Cumulative count per level, area and day with rows, and per value of the columns ``keys``.

    Columns: ``keys``, level, area, day, confirmed (null adds 0, an all-null day is 0,
    repeated rows add) and marks (the area-day has a row that makes the area
    active).
    """
    return (
        area_members(base, levels, parent, clean, keys)
        .groupBy(*keys, "level", "area", "day")
        .agg(
            F.coalesce(F.sum("confirmed"), F.lit(0)).cast("bigint").alias("confirmed"),
            F.max(F.col("marks").cast("int")).alias("marks"),
        )
    )


def with_calendar_rows(base: DataFrame, calendar: DataFrame | None) -> DataFrame:
    """Add a row without names and with count 0 for each calendar day, so that World has a row on all of them.

    With the calendar taken from the base itself this changes no sum; with one of accepted files it adds the
    days on which all of them hold only a header.
    """
    if calendar is None:
        return base
    columns = ["country_region", "province_state", "day", "confirmed"]
    nothing = F.lit(None).cast("string")
    days = calendar.select(nothing.alias(columns[0]), nothing.alias(columns[1]), "day", F.lit(0).cast("bigint").alias(columns[3]))
    return base.select(*columns).unionByName(days)


def world_daily(base: DataFrame) -> DataFrame:
    """Sum of every row per day, null names and inactive areas included."""
    return (
        base.groupBy("day")
        .agg(F.coalesce(F.sum("confirmed"), F.lit(0)).cast("bigint").alias("confirmed"))
    )


def country_daily(base: DataFrame) -> DataFrame:
    return (
        area_daily(base, [COUNTRY])
        .select(F.col("area").alias("country_region"), "day", "confirmed")
    )


def locale_daily(base: DataFrame, parent: str = PARENT_COUNTRY) -> DataFrame:
    return area_daily(base, [LOCALE], parent).select(F.col("area").alias("locale"), "day", "confirmed")


def locale_daily_all_countries(base: DataFrame) -> DataFrame:
    return area_daily(base, [LOCALE_ALL]).select(F.col("area").alias("locale"), "day", "confirmed")


def latest_day(base: DataFrame) -> DataFrame:
    """Latest day of the table and the number of distinct days.

    Days are counted exactly; they are bounded by the calendar span, not by the
    number of rows.
    """
    return base.agg(
        F.max("day").alias("latest_day"),
        F.count_distinct("day").cast("bigint").alias("days"),
    )


def distinct_areas(base: DataFrame, parent: str = PARENT_COUNTRY) -> DataFrame:
    """Distinct cleaned country names and parent-country locale names."""
    return area_members(base, [COUNTRY, LOCALE], parent).select("level", "area").distinct()


def area_spans(daily_with_latest: DataFrame) -> DataFrame:
    """Per area: first and last day, days reported, count on the last day, active flag.

    The input carries the table's latest day in a ``latest`` column.
    """
    return daily_with_latest.groupBy(*AREA_KEYS).agg(
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        F.count("day").cast("bigint").alias("days_reported"),
        F.max_by("confirmed", "day").alias("last_count"),
        F.max("latest").alias("table_latest"),
        F.max(F.when((F.col("day") == F.col("latest")) & (F.col("marks") == 1), 1)).alias("active"),
    )


def _spans(base: DataFrame, parent: str) -> DataFrame:
    daily = area_daily(base, [WORLD, COUNTRY, LOCALE], parent)
    latest = base.agg(F.max("day")).scalar()
    return area_spans(daily.where(F.col("level") != WORLD).withColumn("latest", latest))


def active_areas(base: DataFrame, parent: str = PARENT_COUNTRY) -> DataFrame:
    """Countries and parent-country locales with a row on the latest day of the table."""
    spans = _spans(base, parent)
    return spans.where(F.col("active") == 1).select(*AREA_KEYS, "first_day", "days_reported")


def inactive_areas(base: DataFrame, parent: str = PARENT_COUNTRY) -> DataFrame:
    """Areas with history but no row on the latest day of the table."""
    spans = _spans(base, parent)
    return spans.where(F.col("active").isNull()).select(
        *AREA_KEYS,
        "last_day",
        F.datediff("table_latest", "last_day").cast("int").alias("days_silent"),
        "last_count",
    )


def parent_prefilter(base: DataFrame, parent: str = PARENT_COUNTRY, clean: bool = True) -> DataFrame:
    """Keep only rows whose raw country can clean to ``parent``; pushed to the scan."""
    raw = raw_name_candidates(parent) if clean else [parent]
    return base if raw is None else base.where(F.col("country_region").isin(raw))


def parent_rows(base: DataFrame, parent: str = PARENT_COUNTRY) -> DataFrame:
    """Rows of the parent country, by cleaned name."""
    cleaned = parent_prefilter(base, parent)
    return cleaned.where(clean_country(F.col("country_region")) == F.lit(parent))


def exclude_areas(active: DataFrame, excluded: Sequence[str] = EXCLUDED_LOCALES) -> DataFrame:
    """Parent-country locales without the excluded names."""
    return active.where((F.col("level") == LOCALE) & ~F.col("area").isin(list(excluded)))


def area_window() -> Window:
    return Window.partitionBy(*AREA_KEYS).orderBy("day")


# Reference SQL (DuckDB) over a ``case_counts`` view -----------------------------

WORLD_DAILY_SQL = """
SELECT day, CAST(coalesce(sum(confirmed), 0) AS BIGINT) AS confirmed FROM case_counts GROUP BY day
"""

COUNTRY_DAILY_SQL = f"""
WITH {CLEAN}
SELECT country_region, day, CAST(coalesce(sum(confirmed), 0) AS BIGINT) AS confirmed
FROM clean WHERE country_region IS NOT NULL GROUP BY country_region, day
"""

LOCALE_DAILY_SQL = f"""
WITH {CLEAN}
SELECT province_state AS locale, day, CAST(coalesce(sum(confirmed), 0) AS BIGINT) AS confirmed
FROM clean WHERE country_region = 'US' AND province_state IS NOT NULL GROUP BY province_state, day
"""

LOCALE_DAILY_ALL_COUNTRIES_SQL = f"""
WITH {CLEAN}
SELECT province_state AS locale, day, CAST(coalesce(sum(confirmed), 0) AS BIGINT) AS confirmed
FROM clean WHERE province_state IS NOT NULL GROUP BY province_state, day
"""

LATEST_DAY_SQL = """
SELECT max(day) AS latest_day, CAST(count(DISTINCT day) AS BIGINT) AS days FROM case_counts
"""

DISTINCT_AREAS_SQL = f"""
WITH {CLEAN}
SELECT DISTINCT 'country' AS level, country_region AS area FROM clean WHERE country_region IS NOT NULL
UNION
SELECT DISTINCT 'locale', province_state FROM clean WHERE country_region = 'US' AND province_state IS NOT NULL
"""

NORMALIZE_AREA_NAMES_SQL = f"""
WITH {CLEAN}
SELECT country_region, province_state, admin2, day, confirmed FROM clean
"""

_SPANS = f"""
WITH {CLEAN}, {LEVELS},
latest AS (SELECT max(day) AS d FROM case_counts),
spans AS (
  SELECT level, area, min(day) AS first_day, max(day) AS last_day,
         CAST(count(*) AS BIGINT) AS days_reported,
         arg_max(confirmed, day) AS last_count,
         bool_or(day = (SELECT d FROM latest)) AS active
  FROM daily WHERE level <> 'world' GROUP BY level, area
)
"""

ACTIVE_AREAS_SQL = _SPANS + "SELECT level, area, first_day, days_reported FROM spans WHERE active"

INACTIVE_AREAS_SQL = _SPANS + """
SELECT level, area, last_day, CAST((SELECT d FROM latest) - last_day AS INTEGER) AS days_silent, last_count
FROM spans WHERE NOT active
"""

FILTER_PARENT_SQL = f"WITH {CLEAN} SELECT country_region, province_state, admin2, day, confirmed FROM clean WHERE country_region = 'US'"

SORT_BY_DAY_SQL = NORMALIZE_AREA_NAMES_SQL

EXCLUDE_AREAS_SQL = (
    ACTIVE_AREAS_SQL
    + " AND level = 'locale' AND area NOT IN ('France', 'Netherlands', 'United Kingdom', 'Denmark')"
)

CLEAN_NAMES_SQL = """
SELECT DISTINCT 'country_region' AS "column", country_region AS name, replace(country_region, ', ', ' - ') AS cleaned
FROM case_counts WHERE country_region IS NOT NULL
UNION
SELECT DISTINCT 'province_state', province_state, replace(province_state, ', ', ' - ')
FROM case_counts WHERE province_state IS NOT NULL
"""

ALIAS_AREAS_SQL = """
SELECT DISTINCT replace(country_region, ', ', ' - ') AS name, 'China' AS aliased
FROM case_counts WHERE replace(country_region, ', ', ' - ') = 'Mainland China'
"""

DATE_TEXT_SQL = """
SELECT DISTINCT day, strftime(day, '%m-%d-%Y') AS text, day AS parsed FROM case_counts
"""
