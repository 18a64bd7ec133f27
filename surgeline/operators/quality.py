"""Coverage and data-quality checks over the typed feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from surgeline.config import PARENT_COUNTRY
from surgeline.functions.names import clean_country, clean_province, fold_name
from surgeline.operators.sql_parts import CLEAN, LEVELS
from surgeline.operators.areas import (
    AREA_KEYS,
    COUNTRY,
    LOCALE,
    WORLD,
    area_daily,
    area_members,
    area_window,
)


def reporting_areas_per_day(base: DataFrame, parent: str = PARENT_COUNTRY) -> DataFrame:
    """Distinct reporting countries and parent-country locales per day, and all rows.

    Exact distinct counts without a count-distinct expansion: the first
    aggregation dedupes (level, area, day) with map-side combining, the second
    counts per day.
    """
    members = area_members(base, [WORLD, COUNTRY, LOCALE], parent)
    per_area = members.groupBy("level", "area", "day").agg(F.count(F.lit(1)).alias("n"))
    return per_area.groupBy("day").agg(
        F.count(F.when(F.col("level") == COUNTRY, 1)).cast("bigint").alias("countries"),
        F.count(F.when(F.col("level") == LOCALE, 1)).cast("bigint").alias("locales"),
        F.coalesce(F.sum(F.when(F.col("level") == WORLD, F.col("n"))), F.lit(0)).cast("bigint").alias("n_rows"),
    )


def approx_reporting_areas(base: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Per day, HyperLogLog++ estimates of distinct leaves and distinct countries.

    A leaf is the (country, province, admin2) triple with null as a value of
    its own; names are as given. Sketches merge on the map side, so the
    shuffle carries one sketch per task and day.
    """
    # Null-safe leaf key: each name travels with its own null flag, because the
    # sketch's hash skips null fields and would merge (a, null, b) with (a, b, null).
    leaf = F.struct(
        *[F.struct(F.col(c).isNull(), F.coalesce(F.col(c), F.lit(""))) for c in ("country_region", "province_state", "admin2")]
    )
    return base.groupBy("day").agg(
        F.approx_count_distinct(leaf, relative_sd).cast("double").alias("leaves"),
        F.approx_count_distinct("country_region", relative_sd).cast("double").alias("countries"),
    )


def world_reconciliation(base: DataFrame, parent: str = PARENT_COUNTRY) -> DataFrame:
    """Per day: World against countries plus unnamed rows, parent against its states."""
    country = clean_country(F.col("country_region"))
    province = clean_province(F.col("province_state"))
    count = F.coalesce(F.col("confirmed"), F.lit(0))

    def total(cond, name):
        return F.coalesce(F.sum(F.when(cond, count)), F.lit(0)).cast("bigint").alias(name)

    is_parent = country == F.lit(parent)
    return base.groupBy("day").agg(
        total(F.lit(True), "world_total"),
        total(country.isNotNull(), "countries_total"),
        total(country.isNull(), "unnamed_total"),
        total(is_parent, "us_total"),
        total(is_parent & province.isNotNull(), "us_states_total"),
    )


def repeated_rows(base: DataFrame) -> DataFrame:
    """Distinct rows occurring more than once; null equals null, names compare exactly."""
    cols = ["country_region", "province_state", "admin2", "day", "confirmed"]
    return (
        base.groupBy(*cols)
        .agg(F.count(F.lit(1)).cast("bigint").alias("copies"))
        .where(F.col("copies") > 1)
    )


def count_decreases(base: DataFrame, parent: str = PARENT_COUNTRY) -> DataFrame:
    """Area-days whose count fell below the area's previous reporting day."""
    w = area_window()
    daily = area_daily(base, [WORLD, COUNTRY, LOCALE], parent)
    stepped = daily.withColumns(
        {"prior_day": F.lag("day", 1).over(w), "prior_count": F.lag("confirmed", 1).over(w)}
    )
    return stepped.where(F.col("confirmed") < F.col("prior_count")).select(
        *AREA_KEYS,
        "day",
        "prior_day",
        "prior_count",
        (F.col("prior_count") - F.col("confirmed")).alias("fall"),
    )


def numbered_calendar(base: DataFrame) -> DataFrame:
    """Distinct days numbered from 0 in day order.

    The calendar is bounded by the date range, not by the row count, so the
    single ordered window over it is small.
    """
    days = base.select("day").distinct()
    return days.withColumn("idx", (F.row_number().over(Window.orderBy("day")) - 1).cast("int"))


def reporting_gaps(base: DataFrame, parent: str = PARENT_COUNTRY) -> DataFrame:
    """Calendar days an area skips between its first and last report.

    Each area-day looks back at the previous day it reported; only the skipped
    positions in between are generated, so the output is built without listing
    all area-day pairs. The calendar joins are broadcast: the calendar has one
    row per distinct day.
    """
    cal = numbered_calendar(base)
    daily = area_daily(base, [COUNTRY, LOCALE], parent).select(*AREA_KEYS, "day")
    indexed = daily.join(F.broadcast(cal), "day")
    w = area_window()
    stepped = indexed.withColumns(
        {
            "prev_idx": F.lag("idx", 1).over(w),
            "first_idx": F.min("idx").over(Window.partitionBy(*AREA_KEYS)),
        }
    )
    gaps = stepped.where(F.col("idx") - F.col("prev_idx") > 1).select(
        *AREA_KEYS,
        "first_idx",
        F.explode(F.sequence(F.col("prev_idx") + 1, F.col("idx") - 1)).alias("idx"),
    )
    named = gaps.join(F.broadcast(cal.withColumnRenamed("day", "gap_day")), "idx")
    return named.select(
        *AREA_KEYS,
        F.col("gap_day").alias("day"),
        (F.col("idx") - F.col("first_idx")).cast("int").alias("gap_position"),
    )


def name_variants(base: DataFrame) -> DataFrame:
    """Cleaned country names that collide once trimmed, NFC-composed and lower-cased.

    Names are counted first, so the normalising UDF runs once per distinct
    name, never per row.
    """
    names = (
        base.select(clean_country(F.col("country_region")).alias("name"))
        .where(F.col("name").isNotNull())
        .groupBy("name")
        .agg(F.count(F.lit(1)).cast("bigint").alias("n_rows"))
        .withColumn("folded", fold_name(F.col("name")))
    )
    shared = names.withColumn("names", F.count(F.lit(1)).over(Window.partitionBy("folded")))
    return shared.where(F.col("names") > 1).select("folded", "name", "n_rows")


# Reference SQL (DuckDB) over a ``case_counts`` view -----------------------------

REPORTING_AREAS_PER_DAY_SQL = f"""
WITH {CLEAN}
SELECT day,
       CAST(count(DISTINCT country_region) AS BIGINT) AS countries,
       CAST(count(DISTINCT CASE WHEN country_region = 'US' THEN province_state END) AS BIGINT) AS locales,
       CAST(count(*) AS BIGINT) AS n_rows
FROM clean GROUP BY day
"""

# Exact values the estimates approximate.
EXACT_REPORTING_AREAS_SQL = """
SELECT day,
       CAST(count(DISTINCT (country_region, province_state, admin2)) AS DOUBLE) AS leaves,
       CAST(count(DISTINCT country_region) AS DOUBLE) AS countries
FROM case_counts GROUP BY day
"""

WORLD_RECONCILIATION_SQL = f"""
WITH {CLEAN}
SELECT day,
  CAST(coalesce(sum(coalesce(confirmed, 0)), 0) AS BIGINT) AS world_total,
  CAST(coalesce(sum(coalesce(confirmed, 0)) FILTER (WHERE country_region IS NOT NULL), 0) AS BIGINT) AS countries_total,
  CAST(coalesce(sum(coalesce(confirmed, 0)) FILTER (WHERE country_region IS NULL), 0) AS BIGINT) AS unnamed_total,
  CAST(coalesce(sum(coalesce(confirmed, 0)) FILTER (WHERE country_region = 'US'), 0) AS BIGINT) AS us_total,
  CAST(coalesce(sum(coalesce(confirmed, 0)) FILTER (
      WHERE country_region = 'US' AND province_state IS NOT NULL), 0) AS BIGINT) AS us_states_total
FROM clean GROUP BY day
"""

REPEATED_ROWS_SQL = """
SELECT country_region, province_state, admin2, day, confirmed, CAST(count(*) AS BIGINT) AS copies
FROM case_counts GROUP BY ALL HAVING count(*) > 1
"""

COUNT_DECREASES_SQL = f"""
WITH {CLEAN}, {LEVELS},
stepped AS (
  SELECT *, lag(day) OVER w AS prior_day, lag(confirmed) OVER w AS prior_count
  FROM daily WINDOW w AS (PARTITION BY level, area ORDER BY day)
)
SELECT level, area, day, prior_day, prior_count, prior_count - confirmed AS fall
FROM stepped WHERE confirmed < prior_count
"""

REPORTING_GAPS_SQL = f"""
WITH {CLEAN}, {LEVELS},
cal AS (SELECT day, row_number() OVER (ORDER BY day) - 1 AS idx FROM (SELECT DISTINCT day FROM case_counts)),
spans AS (
  SELECT level, area, min(c.idx) AS first_idx, max(c.idx) AS last_idx
  FROM daily d JOIN cal c USING (day) WHERE level <> 'world' GROUP BY level, area
)
SELECT s.level, s.area, c.day, CAST(c.idx - s.first_idx AS INTEGER) AS gap_position
FROM spans s JOIN cal c ON c.idx > s.first_idx AND c.idx < s.last_idx
WHERE NOT EXISTS (SELECT 1 FROM daily d WHERE d.level = s.level AND d.area = s.area AND d.day = c.day)
"""

NAME_VARIANTS_SQL = f"""
WITH {CLEAN},
names AS (
  SELECT country_region AS name, CAST(count(*) AS BIGINT) AS n_rows
  FROM clean WHERE country_region IS NOT NULL GROUP BY country_region
),
folded AS (SELECT lower(nfc_normalize(trim(name))) AS folded, name, n_rows FROM names)
SELECT folded, name, n_rows FROM folded
WHERE folded IN (SELECT folded FROM folded GROUP BY folded HAVING count(*) > 1)
"""


def area_rankings(base: DataFrame, parent: str = PARENT_COUNTRY, level: str = COUNTRY) -> DataFrame:
    """Per day, each reporting area of one level ranked by daily new cases, and its move since its last report.

    rank is the dense rank by ``new`` descending among the areas with a known
    increase that day (1 = most new cases); rank_change is the previous
    reporting day's rank minus today's, so climbing is positive. The ranking
    window is per day, whose partition holds one row per reporting area.
    Levels: ``country`` (key country_region) or ``locale`` (the parent
    country's states, key locale).
    """
    key = "country_region" if level == COUNTRY else "locale"
    daily = area_daily(base, [level], parent)
    stepped = daily.withColumn("new", F.col("confirmed") - F.lag("confirmed", 1).over(area_window()))
    ranked = stepped.where(F.col("new").isNotNull()).withColumn(
        "rank", F.dense_rank().over(Window.partitionBy("day").orderBy(F.desc("new"))).cast("int")
    )
    moved = ranked.withColumn("rank_change", F.lag("rank", 1).over(area_window()) - F.col("rank"))
    return moved.select(F.col("area").alias(key), "day", "new", "rank", "rank_change")


def _rankings_sql(level: str, key: str) -> str:
    return f"""
WITH {CLEAN}, {LEVELS},
stepped AS (
  SELECT area, day, confirmed - lag(confirmed) OVER (PARTITION BY area ORDER BY day) AS new
  FROM daily WHERE level = '{level}'
),
ranked AS (
  SELECT area, day, new, CAST(dense_rank() OVER (PARTITION BY day ORDER BY new DESC) AS INTEGER) AS rank
  FROM stepped WHERE new IS NOT NULL
)
SELECT area AS {key}, day, new, rank,
       lag(rank) OVER (PARTITION BY area ORDER BY day) - rank AS rank_change
FROM ranked
"""


# Reference SQL (DuckDB) for the daily country and state rankings.
AREA_RANKINGS_SQL = _rankings_sql("country", "country_region")
LOCALE_RANKINGS_SQL = _rankings_sql("locale", "locale")


def doubling_days(base: DataFrame, parent: str = PARENT_COUNTRY) -> DataFrame:
    """Days each active area's cumulative count took to double up to the latest day.

    For World, every country and every parent-country state with a row on
    the table's latest day: current_day is its count that day, half_day the
    latest earlier-or-same day whose count was at most half of it, and
    doubling_days the days between (null when the count is not positive or
    never was that low). One window and one aggregate over the same area
    partitioning; the latest day is a scalar subquery.
    """
    latest = base.agg(F.max("day")).scalar()
    daily = area_daily(base, [WORLD, COUNTRY, LOCALE], parent)
    current = F.max(F.when(F.col("day") == latest, F.col("confirmed"))).over(Window.partitionBy(*AREA_KEYS))
    flagged = daily.withColumn("current_day", current).where(F.col("current_day").isNotNull())
    half = F.max(F.when((F.col("current_day") > 0) & (F.col("confirmed") * 2 <= F.col("current_day")), F.col("day")))
    rows = flagged.groupBy(*AREA_KEYS).agg(F.max("current_day").alias("current_day"), half.alias("half_day"))
    return rows.select(
        *AREA_KEYS,
        "current_day",
        "half_day",
        F.datediff(latest, F.col("half_day")).cast("int").alias("doubling_days"),
    )


DOUBLING_DAYS_SQL = f"""
WITH {CLEAN}, {LEVELS},
latest AS (SELECT max(day) AS d FROM case_counts),
cur AS (SELECT level, area, confirmed AS current_day FROM daily WHERE day = (SELECT d FROM latest))
SELECT c.level, c.area, c.current_day,
       max(d.day) FILTER (WHERE c.current_day > 0 AND d.confirmed * 2 <= c.current_day) AS half_day,
       CAST((SELECT d FROM latest) - max(d.day) FILTER (WHERE c.current_day > 0 AND d.confirmed * 2 <= c.current_day)
            AS INTEGER) AS doubling_days
FROM cur c JOIN daily d USING (level, area)
GROUP BY c.level, c.area, c.current_day
"""
