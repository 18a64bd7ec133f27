"""Summary tables: focus days, anchors, peaks, deltas and rounded ratios per area.

The plan per table is: one aggregation to daily area counts, one window over
each area's days (lag and peak), and one aggregation per area that reuses the
window's partitioning. The focus days are a scalar subquery (the newest
fifteen distinct days, a top-k), so they reach every area as constants. No
loop over areas and nothing but the focus days is ever gathered in one place.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from surgeline.config import (
    ACCELERATION_POSITIONS,
    EXCLUDED_LOCALES,
    FOCUS_POSITIONS,
    PARENT_COUNTRY,
)
from surgeline.functions.ratios import (
    ieee_divide,
    null_if_negative,
    round_ratio,
    summary_factor,
    summary_ratio,
)
from surgeline.operators.areas import (
    AREA_KEYS,
    COUNTRY,
    LOCALE,
    LOCALE_ALL,
    WORLD,
    area_daily,
    area_window,
    with_calendar_rows,
)
from surgeline.operators.sql_parts import CLEAN, LEVELS, ieee
from surgeline.schemas import ACCELERATION_COUNTS, ACCELERATION_RATIOS, SUMMARY_COLUMNS


def _newest_days(calendar: DataFrame, need: int) -> DataFrame:
    """One row: the newest ``need`` distinct days, newest first, or a clear error if fewer exist.

    Only the newest days are kept (a top-k, not a full sort), so the row is
    bounded by ``need`` whatever the data size.
    """
    newest = calendar.select("day").distinct().orderBy(F.desc("day")).limit(need)
    days = F.sort_array(F.collect_list("day"), asc=False)
    message = (
        f"the calendar needs at least {need} distinct days for the focus days; "
        "fewer were found"
    )
    checked = F.when(F.size(days) >= need, days).otherwise(F.raise_error(F.lit(message)))
    return newest.agg(checked.alias("days"))


def focus_values(calendar: DataFrame, positions: Mapping[str, int] = FOCUS_POSITIONS) -> dict[str, Column]:
    """The focus days as scalar-subquery columns, one per label.

    Positions count distinct calendar days back from the latest (1 = latest),
    so a missing day shifts the older labels. Spark runs the subquery once
    and inlines its value; a calendar that is too short fails the query with
    a clear message when it runs.
    """
    days = _newest_days(calendar, max(positions.values())).scalar()
    return {label: F.element_at(days, pos) for label, pos in positions.items()}


def focus_record(calendar: DataFrame, positions: Mapping[str, int] = FOCUS_POSITIONS) -> DataFrame:
    """One row with a column per focus label, holding the day at that position."""
    record = _newest_days(calendar, max(positions.values()))
    return record.select(
        *[F.element_at("days", pos).alias(label) for label, pos in positions.items()]
    )


def focus_days(calendar: DataFrame, positions: Mapping[str, int] = FOCUS_POSITIONS) -> DataFrame:
    """The focus days as rows: label, position, day."""
    record = focus_record(calendar, positions)
    pairs = [
        F.struct(F.lit(label).alias("label"), F.lit(pos).cast("int").alias("position"), F.col(label).alias("day"))
        for label, pos in positions.items()
    ]
    return record.select(F.inline(F.array(*pairs)))


def with_daily_new(daily: DataFrame) -> DataFrame:
    """Adds ``new`` (change from the area's previous row) and ``peak`` (its area maximum)."""
    w = area_window()
    new = F.col("confirmed") - F.lag("confirmed", 1).over(w)
    return daily.withColumn("new", new).withColumn(
        "peak", F.max("new").over(Window.partitionBy(*AREA_KEYS))
    )


def anchor_rows(
    daily: DataFrame,
    calendar: DataFrame,
    positions: Mapping[str, int] = FOCUS_POSITIONS,
) -> DataFrame:
    """Per area: the count on each focus day (0 without a row), peak and activity.

    Columns: level, area, one column per label, peak_new, peak_day, latest
    (the first label's day) and active (the area has an activating row on it).
    """
    focus = focus_values(calendar, positions)
    current = focus[next(iter(positions))]
    series = with_daily_new(daily)
    anchors = [
        F.coalesce(F.sum(F.when(F.col("day") == day, F.col("confirmed"))), F.lit(0)).cast("bigint").alias(label)
        for label, day in focus.items()
    ]
    return series.groupBy(*AREA_KEYS).agg(
        *anchors,
        F.max("new").cast("bigint").alias("peak_new"),
        F.min(F.when(F.col("new") == F.col("peak"), F.col("day"))).alias("peak_day"),
        F.max(current).alias("latest"),
        F.max(F.when((F.col("day") == current) & (F.col("marks") == 1), 1)).alias("active"),
    )


ANCHOR_LABELS = tuple(FOCUS_POSITIONS)


def with_period_deltas(rows: DataFrame) -> DataFrame:
    """Adds days since the peak and the four period increases to anchor rows."""
    c = F.col
    return rows.withColumns(
        {
            "since_peak_new": F.datediff(c("latest"), c("peak_day")).cast("bigint"),
            "new_cases": c("current_day") - c("previous_day"),
            "new_prev": c("previous_day") - c("two_days_ago"),
            "new_week": c("current_day") - c("one_week_ago"),
            "new_week_prev": c("one_week_ago") - c("two_weeks_ago"),
        }
    )


def raw_ratio(numerator: str, denominator: str) -> Column:
    """Unrounded ratio with IEEE semantics (a zero denominator gives an infinity)."""
    return ieee_divide(F.col(numerator), F.col(denominator))


def rounded(x: Column) -> Column:
    return round_ratio(x)


def finite(x: Column) -> Column:
    """Null for an infinity, the value otherwise."""
    return F.when(F.abs(x) != F.lit(float("inf")), x)


def non_negative(x: Column) -> Column:
    return null_if_negative(x)


def rate_columns() -> list[Column]:
    """growth_rate and growth_rate_week: rounded, null on a zero denominator."""
    return [
        summary_ratio(F.col("new_cases"), F.col("previous_day")).alias("growth_rate"),
        summary_ratio(F.col("new_week"), F.col("one_week_ago")).alias("growth_rate_week"),
    ]


def factor_columns() -> list[Column]:
    """growth_factor and growth_factor_week: rounded first, then negatives nulled."""
    return [
        summary_factor(F.col("new_cases"), F.col("new_prev")).alias("growth_factor"),
        summary_factor(F.col("new_week"), F.col("new_week_prev")).alias("growth_factor_week"),
    ]


def summary_from_anchors(rows: DataFrame, key: str, leading: Sequence[str] = ()) -> DataFrame:
    """Deltas, rounded rates and factors with their null rules, in published order."""
    out = with_period_deltas(rows).select("*", *rate_columns(), *factor_columns())
    return out.select(*leading, F.col("area").alias(key), *SUMMARY_COLUMNS)


def attach_focus_days(daily: DataFrame, calendar: DataFrame, positions: Mapping[str, int] = FOCUS_POSITIONS) -> DataFrame:
    """Every row with the global focus days beside it (scalar-subquery values)."""
    return daily.withColumns(focus_values(calendar, positions))


def summary_rows(
    base: DataFrame,
    parent: str = PARENT_COUNTRY,
    calendar: DataFrame | None = None,
) -> DataFrame:
    """Anchor rows of World, active countries and active parent-country locales.

    Both summary tables filter this one frame, so a query using both shares
    the scan, the aggregation and the window (Spark reuses the identical
    exchange). ``calendar`` (a ``day`` column) overrides the distinct days of
    the base; World then has a row, possibly 0, on each of its days.
    """
    daily = area_daily(with_calendar_rows(base, calendar), [WORLD, COUNTRY, LOCALE], parent)
    cal = calendar if calendar is not None else base.select("day")
    return summary_rows_from_daily(daily, cal)


def summary_rows_from_daily(daily: DataFrame, calendar: DataFrame) -> DataFrame:
    """``summary_rows`` from already aggregated area-days (other levels are ignored)."""
    picked = daily.where(F.col("level").isin(WORLD, COUNTRY, LOCALE))
    return anchor_rows(picked, calendar).where(F.col("active") == 1)


def country_rows_table(rows: DataFrame) -> DataFrame:
    """The country table from ``summary_rows``: World and active countries."""
    picked = rows.where(F.col("level").isin(WORLD, COUNTRY))
    return summary_from_anchors(picked, "country_region").orderBy(F.desc("current_day"), "country_region")


def locale_rows_table(rows: DataFrame, excluded: Sequence[str] = EXCLUDED_LOCALES) -> DataFrame:
    """The locale table from ``summary_rows``: active locales minus the excluded names."""
    picked = rows.where((F.col("level") == LOCALE) & ~F.col("area").isin(list(excluded)))
    return summary_from_anchors(picked, "locale").orderBy(F.desc("current_day"), "locale")


def country_table(base: DataFrame, calendar: DataFrame | None = None) -> DataFrame:
    """World and every country with a row on the latest day, by current count descending."""
    return country_rows_table(summary_rows(base, calendar=calendar))


def locale_table(
    base: DataFrame,
    parent: str = PARENT_COUNTRY,
    excluded: Sequence[str] = EXCLUDED_LOCALES,
    calendar: DataFrame | None = None,
) -> DataFrame:
    """The parent country's active provinces, without World and the excluded names."""
    return locale_rows_table(summary_rows(base, parent, calendar), excluded)


def anchor_values(base: DataFrame, parent: str = PARENT_COUNTRY) -> DataFrame:
    """Focus-day counts of World, active countries and active parent-country locales."""
    return summary_rows(base, parent).select(*AREA_KEYS, *FOCUS_POSITIONS)


def area_peaks(base: DataFrame, parent: str = PARENT_COUNTRY) -> DataFrame:
    """Largest one-step increase of every area ever reported, its first day and days since."""
    daily = area_daily(base, [WORLD, COUNTRY, LOCALE], parent)
    latest = base.agg(F.max("day")).scalar()
    peaks = (
        with_daily_new(daily)
        .groupBy(*AREA_KEYS)
        .agg(
            F.max("new").cast("bigint").alias("peak_new"),
            F.min(F.when(F.col("new") == F.col("peak"), F.col("day"))).alias("peak_day"),
        )
        .withColumn("latest", latest)
    )
    return peaks.select(
        *AREA_KEYS,
        "peak_new",
        "peak_day",
        F.datediff("latest", "peak_day").cast("bigint").alias("since_peak_new"),
    )


def _acceleration(base: DataFrame, area_level: str, key: str, include_world: bool) -> DataFrame:
    daily = area_daily(base, [WORLD, area_level], clean=False)
    rows = anchor_rows(daily, base.select("day"), ACCELERATION_POSITIONS)
    if not include_world:
        rows = rows.where(F.col("level") != WORLD)
    c = F.col
    out = rows.withColumns(
        {
            "since_peak_new": F.datediff(c("latest"), c("peak_day")).cast("bigint"),
            "new": c("current_day") - c("previous_day"),
            "new_prev": c("previous_day") - c("two_days_ago"),
            "new_prev_prev": c("two_days_ago") - c("three_days_ago"),
            "new_5": c("current_day") - c("five_days_ago"),
            "new_5_prev": c("five_days_ago") - c("ten_days_ago"),
            "new_5_prev_prev": c("ten_days_ago") - c("fifteen_days_ago"),
        }
    ).withColumns(
        {
            "growth_rate": ieee_divide(c("new") - c("new_prev"), c("new_prev")),
            "growth_rate_prev": ieee_divide(c("new_prev") - c("new_prev_prev"), c("new_prev_prev")),
            "growth_rate_5": ieee_divide(c("new_5") - c("new_5_prev"), c("new_5_prev")),
            "growth_rate_5_prev": ieee_divide(c("new_5_prev") - c("new_5_prev_prev"), c("new_5_prev_prev")),
        }
    ).withColumns(
        {
            "growth_factor": ieee_divide(c("growth_rate"), c("growth_rate_prev")),
            "growth_factor_5": ieee_divide(c("growth_rate_5"), c("growth_rate_5_prev")),
        }
    )
    table = out.select(c("area").alias(key), *ACCELERATION_COUNTS, *ACCELERATION_RATIOS)
    return table.orderBy(F.desc("new"), key)


def acceleration_table(base: DataFrame) -> DataFrame:
    """The older 22-column layout for World and every country ever reported; names as given."""
    return _acceleration(base, COUNTRY, "country_region", include_world=True)


def locale_acceleration_table(base: DataFrame) -> DataFrame:
    """The 22-column layout for province names of all countries, summed across countries."""
    return _acceleration(base, LOCALE_ALL, "locale", include_world=False)


def _summary_sql(area_rows: str, key: str, world: bool, where: str = "TRUE") -> str:
    world_rows = (
        "SELECT 0 AS lvl, 'World' AS area, day, CAST(coalesce(sum(confirmed), 0) AS BIGINT) AS c, "
        "TRUE AS marks FROM base GROUP BY day UNION ALL "
        if world
        else ""
    )
    return f"""
WITH base AS (
  SELECT CASE WHEN replace(country_region, ', ', ' - ') = 'Mainland China' THEN 'China'
              ELSE replace(country_region, ', ', ' - ') END AS country_region,
         replace(province_state, ', ', ' - ') AS province_state, day, confirmed
  FROM case_counts
),
cal AS (SELECT day, row_number() OVER (ORDER BY day DESC) AS pos FROM (SELECT DISTINCT day FROM base)),
focus AS (
  SELECT max(day) FILTER (WHERE pos = 1) AS d1, max(day) FILTER (WHERE pos = 2) AS d2,
         max(day) FILTER (WHERE pos = 3) AS d3, max(day) FILTER (WHERE pos = 8) AS d8,
         max(day) FILTER (WHERE pos = 15) AS d15
  FROM cal
),
daily AS ({world_rows}{area_rows}),
stepped AS (SELECT *, c - lag(c) OVER (PARTITION BY lvl, area ORDER BY day) AS new FROM daily),
peaked AS (SELECT *, max(new) OVER (PARTITION BY lvl, area) AS peak FROM stepped),
anchored AS (
  SELECT lvl, area, max(new) AS peak_new, min(CASE WHEN new = peak THEN day END) AS peak_day,
         any_value(f.d1) AS latest,
         CAST(coalesce(sum(c) FILTER (WHERE day = f.d1), 0) AS BIGINT) AS current_day,
         CAST(coalesce(sum(c) FILTER (WHERE day = f.d2), 0) AS BIGINT) AS previous_day,
         CAST(coalesce(sum(c) FILTER (WHERE day = f.d3), 0) AS BIGINT) AS two_days_ago,
         CAST(coalesce(sum(c) FILTER (WHERE day = f.d8), 0) AS BIGINT) AS one_week_ago,
         CAST(coalesce(sum(c) FILTER (WHERE day = f.d15), 0) AS BIGINT) AS two_weeks_ago,
         bool_or(day = f.d1 AND marks) AS active
  FROM peaked, focus f GROUP BY lvl, area
),
deltas AS (
  SELECT *, current_day - previous_day AS new_cases, previous_day - two_days_ago AS new_prev,
         current_day - one_week_ago AS new_week, one_week_ago - two_weeks_ago AS new_week_prev
  FROM anchored WHERE active AND ({where})
),
ratios AS (
  SELECT *,
    CASE WHEN previous_day <> 0 THEN round_even(CAST(new_cases AS DOUBLE) / previous_day * 100, 0) / 100 + 0.0 END AS growth_rate,
    CASE WHEN new_prev <> 0 THEN round_even(CAST(new_cases AS DOUBLE) / new_prev * 100, 0) / 100 + 0.0 END AS gf,
    CASE WHEN one_week_ago <> 0 THEN round_even(CAST(new_week AS DOUBLE) / one_week_ago * 100, 0) / 100 + 0.0 END AS growth_rate_week,
    CASE WHEN new_week_prev <> 0 THEN round_even(CAST(new_week AS DOUBLE) / new_week_prev * 100, 0) / 100 + 0.0 END AS gfw
  FROM deltas
)
SELECT area AS {key}, CAST(peak_new AS BIGINT) AS peak_new, CAST(latest - peak_day AS BIGINT) AS since_peak_new,
       current_day, previous_day, two_days_ago, one_week_ago, two_weeks_ago,
       new_cases, new_prev, new_week, new_week_prev,
       growth_rate, CASE WHEN gf >= 0 THEN gf END AS growth_factor,
       growth_rate_week, CASE WHEN gfw >= 0 THEN gfw END AS growth_factor_week
FROM ratios
ORDER BY current_day DESC
"""


# Reference SQL (DuckDB) for the country table over a ``case_counts`` view.
COUNTRY_TABLE_SQL = _summary_sql(
    "SELECT 1, country_region, day, CAST(coalesce(sum(confirmed), 0) AS BIGINT), TRUE "
    "FROM base WHERE country_region IS NOT NULL GROUP BY country_region, day",
    "country_region",
    world=True,
)

# Reference SQL (DuckDB) for the locale table over a ``case_counts`` view.
LOCALE_TABLE_SQL = _summary_sql(
    "SELECT 2 AS lvl, province_state AS area, day, CAST(coalesce(sum(confirmed), 0) AS BIGINT) AS c, "
    "TRUE AS marks FROM base WHERE country_region = 'US' AND province_state IS NOT NULL "
    "GROUP BY province_state, day",
    "locale",
    world=False,
    where="area NOT IN ('France', 'Netherlands', 'United Kingdom', 'Denmark')",
)


def table_history(
    base: DataFrame,
    area_level: str,
    key: str,
    include_world: bool,
    parent: str = PARENT_COUNTRY,
    excluded: Sequence[str] = (),
) -> DataFrame:
    """A summary table as it would have been published on every past day.

    One pass of windows replaces one table per day: each calendar day gets an
    index, the anchors of as-of day D are range-frame lookups at index offsets
    1, 2, 7 and 14 within the area (0 when the area has no row there), and the
    peak is a running maximum of (new, -day), so only rows up to D count. An
    area is listed for D when it has a row on D; days with fewer than 14
    earlier days are skipped.
    """
    from surgeline.operators.quality import numbered_calendar

    offsets = {
        label: pos - 1 for label, pos in FOCUS_POSITIONS.items() if label != "current_day"
    }
    need = max(offsets.values())
    cal = numbered_calendar(base)
    levels = [WORLD, area_level] if include_world else [area_level]
    daily = area_daily(base, levels, parent).join(F.broadcast(cal), "day")
    if excluded:
        daily = daily.where(~((F.col("level") == area_level) & F.col("area").isin(list(excluded))))
    ordered = Window.partitionBy(*AREA_KEYS).orderBy("idx")
    running = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    stepped = daily.withColumn("new", F.col("confirmed") - F.lag("confirmed", 1).over(ordered))
    best = F.max(F.when(F.col("new").isNotNull(), F.struct(F.col("new"), (-F.unix_date("day")).alias("neg_day"))))
    columns = {
        "peak": best.over(running),
        "current_day": F.col("confirmed"),
        **{
            label: F.coalesce(F.sum("confirmed").over(ordered.rangeBetween(-k, -k)), F.lit(0)).cast("bigint")
            for label, k in offsets.items()
        },
    }
    rows = (
        stepped.withColumns(columns)
        .where(F.col("idx") >= need)
        .select(
            F.col("day").alias("as_of"),
            *AREA_KEYS,
            *FOCUS_POSITIONS,
            F.col("peak.new").cast("bigint").alias("peak_new"),
            F.date_from_unix_date(-F.col("peak.neg_day")).alias("peak_day"),
            F.col("day").alias("latest"),
        )
    )
    return summary_from_anchors(rows, key, leading=["as_of"])


def country_table_history(base: DataFrame) -> DataFrame:
    """The country table (World and active countries) for every past day."""
    return table_history(base, COUNTRY, "country_region", include_world=True)


def locale_table_history(
    base: DataFrame, parent: str = PARENT_COUNTRY, excluded: Sequence[str] = EXCLUDED_LOCALES
) -> DataFrame:
    """The locale table (active parent-country provinces, exclusions removed) for every past day.

    As-of days come from the whole table's calendar, as for the current table.
    """
    return table_history(base, LOCALE, "locale", include_world=False, parent=parent, excluded=excluded)

FOCUS_DAYS_SQL = """
WITH cal AS (SELECT day, row_number() OVER (ORDER BY day DESC) AS pos FROM (SELECT DISTINCT day FROM case_counts)),
labels(label, position) AS (VALUES ('current_day', 1), ('previous_day', 2), ('two_days_ago', 3),
                                   ('one_week_ago', 8), ('two_weeks_ago', 15))
SELECT label, CAST(position AS INTEGER) AS position, day FROM labels JOIN cal ON cal.pos = labels.position
"""

ANCHOR_VALUES_SQL = f"""
WITH {CLEAN}, {LEVELS},
cal AS (SELECT day, row_number() OVER (ORDER BY day DESC) AS pos FROM (SELECT DISTINCT day FROM case_counts)),
f AS (SELECT max(day) FILTER (WHERE pos = 1) AS d1, max(day) FILTER (WHERE pos = 2) AS d2,
             max(day) FILTER (WHERE pos = 3) AS d3, max(day) FILTER (WHERE pos = 8) AS d8,
             max(day) FILTER (WHERE pos = 15) AS d15 FROM cal)
SELECT level, area,
  CAST(coalesce(sum(confirmed) FILTER (WHERE day = f.d1), 0) AS BIGINT) AS current_day,
  CAST(coalesce(sum(confirmed) FILTER (WHERE day = f.d2), 0) AS BIGINT) AS previous_day,
  CAST(coalesce(sum(confirmed) FILTER (WHERE day = f.d3), 0) AS BIGINT) AS two_days_ago,
  CAST(coalesce(sum(confirmed) FILTER (WHERE day = f.d8), 0) AS BIGINT) AS one_week_ago,
  CAST(coalesce(sum(confirmed) FILTER (WHERE day = f.d15), 0) AS BIGINT) AS two_weeks_ago
FROM daily, f GROUP BY level, area, f.d1 HAVING bool_or(day = f.d1)
"""

AREA_PEAKS_SQL = f"""
WITH {CLEAN}, {LEVELS},
stepped AS (SELECT *, confirmed - lag(confirmed) OVER (PARTITION BY level, area ORDER BY day) AS new FROM daily),
peaks AS (SELECT level, area, max(new) AS peak_new FROM stepped GROUP BY level, area)
SELECT p.level, p.area, CAST(p.peak_new AS BIGINT) AS peak_new,
       (SELECT min(s.day) FROM stepped s WHERE s.level = p.level AND s.area = p.area AND s.new = p.peak_new) AS peak_day,
       CAST((SELECT max(day) FROM case_counts) - (SELECT min(s.day) FROM stepped s
             WHERE s.level = p.level AND s.area = p.area AND s.new = p.peak_new) AS BIGINT) AS since_peak_new
FROM peaks p
"""


def _acceleration_sql(area_rows: str, key: str) -> str:
    return f"""
WITH cal AS (SELECT day, row_number() OVER (ORDER BY day DESC) AS pos FROM (SELECT DISTINCT day FROM case_counts)),
f AS (SELECT max(day) FILTER (WHERE pos = 1) AS d1, max(day) FILTER (WHERE pos = 2) AS d2,
             max(day) FILTER (WHERE pos = 3) AS d3, max(day) FILTER (WHERE pos = 4) AS d4,
             max(day) FILTER (WHERE pos = 6) AS d6, max(day) FILTER (WHERE pos = 11) AS d11,
             max(day) FILTER (WHERE pos = 16) AS d16 FROM cal),
daily AS ({area_rows}),
stepped AS (SELECT *, c - lag(c) OVER (PARTITION BY area ORDER BY day) AS new FROM daily),
peaked AS (SELECT *, max(new) OVER (PARTITION BY area) AS peak FROM stepped),
a AS (
  SELECT area, CAST(max(new) AS BIGINT) AS peak_new,
    CAST(any_value(f.d1) - min(CASE WHEN new = peak THEN day END) AS BIGINT) AS since_peak_new,
    CAST(coalesce(sum(c) FILTER (WHERE day = f.d1), 0) AS BIGINT) AS current_day,
    CAST(coalesce(sum(c) FILTER (WHERE day = f.d2), 0) AS BIGINT) AS previous_day,
    CAST(coalesce(sum(c) FILTER (WHERE day = f.d3), 0) AS BIGINT) AS two_days_ago,
    CAST(coalesce(sum(c) FILTER (WHERE day = f.d4), 0) AS BIGINT) AS three_days_ago,
    CAST(coalesce(sum(c) FILTER (WHERE day = f.d6), 0) AS BIGINT) AS five_days_ago,
    CAST(coalesce(sum(c) FILTER (WHERE day = f.d11), 0) AS BIGINT) AS ten_days_ago,
    CAST(coalesce(sum(c) FILTER (WHERE day = f.d16), 0) AS BIGINT) AS fifteen_days_ago
  FROM peaked, f GROUP BY area
),
n AS (
  SELECT *, current_day - previous_day AS new, previous_day - two_days_ago AS new_prev,
         two_days_ago - three_days_ago AS new_prev_prev, current_day - five_days_ago AS new_5,
         five_days_ago - ten_days_ago AS new_5_prev, ten_days_ago - fifteen_days_ago AS new_5_prev_prev
  FROM a
),
r AS (
  SELECT *, {ieee('new - new_prev', 'new_prev')} AS growth_rate,
         {ieee('new_prev - new_prev_prev', 'new_prev_prev')} AS growth_rate_prev,
         {ieee('new_5 - new_5_prev', 'new_5_prev')} AS growth_rate_5,
         {ieee('new_5_prev - new_5_prev_prev', 'new_5_prev_prev')} AS growth_rate_5_prev
  FROM n
)
SELECT area AS {key}, peak_new, since_peak_new, current_day, previous_day, two_days_ago, three_days_ago,
       five_days_ago, ten_days_ago, fifteen_days_ago, new, new_prev, new_prev_prev, new_5, new_5_prev,
       new_5_prev_prev, growth_rate, growth_rate_prev, {ieee('growth_rate', 'growth_rate_prev')} AS growth_factor,
       growth_rate_5, growth_rate_5_prev, {ieee('growth_rate_5', 'growth_rate_5_prev')} AS growth_factor_5
FROM r ORDER BY new DESC
"""


# Reference SQL (DuckDB) for the 22-column country layout; names as given.
ACCELERATION_TABLE_SQL = _acceleration_sql(
    "SELECT 'World' AS area, day, CAST(coalesce(sum(confirmed), 0) AS BIGINT) AS c FROM case_counts GROUP BY day "
    "UNION ALL SELECT country_region, day, CAST(coalesce(sum(confirmed), 0) AS BIGINT) FROM case_counts "
    "WHERE country_region IS NOT NULL GROUP BY country_region, day",
    "country_region",
)

# Reference SQL (DuckDB) for the 22-column locale layout across all countries.
LOCALE_ACCELERATION_TABLE_SQL = _acceleration_sql(
    "SELECT province_state AS area, day, CAST(coalesce(sum(confirmed), 0) AS BIGINT) AS c FROM case_counts "
    "WHERE province_state IS NOT NULL GROUP BY province_state, day",
    "locale",
)

def _history_sql(area_rows: str, key: str) -> str:
    return f"""
WITH {CLEAN},
cal AS (SELECT day, row_number() OVER (ORDER BY day) - 1 AS idx FROM (SELECT DISTINCT day FROM clean)),
daily AS ({area_rows}),
stepped AS (SELECT d.*, cal.idx, c - lag(c) OVER (PARTITION BY lvl, area ORDER BY d.day) AS new
            FROM daily d JOIN cal USING (day)),
as_of_days AS (SELECT day AS as_of, idx AS i FROM cal WHERE idx >= 14),
rows AS (
  SELECT a.as_of, s.lvl, s.area, max(s.new) AS peak_new,
    CAST(coalesce(sum(s.c) FILTER (WHERE s.idx = a.i), 0) AS BIGINT) AS current_day,
    CAST(coalesce(sum(s.c) FILTER (WHERE s.idx = a.i - 1), 0) AS BIGINT) AS previous_day,
    CAST(coalesce(sum(s.c) FILTER (WHERE s.idx = a.i - 2), 0) AS BIGINT) AS two_days_ago,
    CAST(coalesce(sum(s.c) FILTER (WHERE s.idx = a.i - 7), 0) AS BIGINT) AS one_week_ago,
    CAST(coalesce(sum(s.c) FILTER (WHERE s.idx = a.i - 14), 0) AS BIGINT) AS two_weeks_ago,
    bool_or(s.idx = a.i) AS active
  FROM as_of_days a JOIN stepped s ON s.idx <= a.i GROUP BY a.as_of, s.lvl, s.area
),
peaks AS (
  SELECT r.*, (SELECT min(s.day) FROM stepped s WHERE s.lvl = r.lvl AND s.area = r.area
               AND s.day <= r.as_of AND s.new = r.peak_new) AS peak_day
  FROM rows r WHERE active
),
deltas AS (
  SELECT *, current_day - previous_day AS new_cases, previous_day - two_days_ago AS new_prev,
         current_day - one_week_ago AS new_week, one_week_ago - two_weeks_ago AS new_week_prev
  FROM peaks
),
ratios AS (
  SELECT *,
    CASE WHEN previous_day <> 0 THEN round_even(CAST(new_cases AS DOUBLE) / previous_day * 100, 0) / 100 + 0.0 END AS gr,
    CASE WHEN new_prev <> 0 THEN round_even(CAST(new_cases AS DOUBLE) / new_prev * 100, 0) / 100 + 0.0 END AS gf,
    CASE WHEN one_week_ago <> 0 THEN round_even(CAST(new_week AS DOUBLE) / one_week_ago * 100, 0) / 100 + 0.0 END AS grw,
    CASE WHEN new_week_prev <> 0 THEN round_even(CAST(new_week AS DOUBLE) / new_week_prev * 100, 0) / 100 + 0.0 END AS gfw
  FROM deltas
)
SELECT as_of, area AS {key}, CAST(peak_new AS BIGINT) AS peak_new,
       CAST(as_of - peak_day AS BIGINT) AS since_peak_new,
       current_day, previous_day, two_days_ago, one_week_ago, two_weeks_ago,
       new_cases, new_prev, new_week, new_week_prev,
       gr AS growth_rate, CASE WHEN gf >= 0 THEN gf END AS growth_factor,
       grw AS growth_rate_week, CASE WHEN gfw >= 0 THEN gfw END AS growth_factor_week
FROM ratios
"""


# Reference SQL (DuckDB) for the backfilled country table, one table per as-of day.
COUNTRY_TABLE_HISTORY_SQL = _history_sql(
    "SELECT 'World' AS area, 0 AS lvl, day, CAST(coalesce(sum(confirmed), 0) AS BIGINT) AS c FROM clean GROUP BY day "
    "UNION ALL SELECT country_region, 1, day, CAST(coalesce(sum(confirmed), 0) AS BIGINT) FROM clean "
    "WHERE country_region IS NOT NULL GROUP BY country_region, day",
    "country_region",
)

# Reference SQL (DuckDB) for the backfilled locale table.
LOCALE_TABLE_HISTORY_SQL = _history_sql(
    "SELECT province_state AS area, 2 AS lvl, day, CAST(coalesce(sum(confirmed), 0) AS BIGINT) AS c FROM clean "
    "WHERE country_region = 'US' AND province_state IS NOT NULL "
    "AND province_state NOT IN ('France', 'Netherlands', 'United Kingdom', 'Denmark') GROUP BY province_state, day",
    "locale",
)


PEAK_NEW_SQL = f"SELECT level, area, peak_new FROM ({AREA_PEAKS_SQL})"
PEAK_DAY_SQL = f"SELECT level, area, peak_new, peak_day FROM ({AREA_PEAKS_SQL})"
DAYS_SINCE_PEAK_SQL = f"SELECT level, area, peak_day, since_peak_new FROM ({AREA_PEAKS_SQL})"
SORT_BY_CURRENT_SQL = f"SELECT country_region, current_day FROM ({COUNTRY_TABLE_SQL})"
UNION_WORLD_ROW_SQL = f"""
SELECT CASE WHEN country_region = 'World' THEN 'world' ELSE 'country' END AS level, country_region, current_day
FROM ({COUNTRY_TABLE_SQL})
"""
PERIOD_DELTAS_SQL = f"""
SELECT country_region, current_day, previous_day, two_days_ago, one_week_ago, two_weeks_ago,
       new_cases, new_prev, new_week, new_week_prev
FROM ({COUNTRY_TABLE_SQL})
"""
GROWTH_RATES_SQL = f"SELECT country_region, growth_rate, growth_rate_week FROM ({COUNTRY_TABLE_SQL})"
GROWTH_FACTORS_SQL = f"SELECT country_region, growth_factor, growth_factor_week FROM ({COUNTRY_TABLE_SQL})"
ROUND_RATIO_SQL = f"""
WITH t AS ({COUNTRY_TABLE_SQL}), r AS (SELECT country_region, {ieee('new_cases', 'previous_day')} AS ratio FROM t)
SELECT country_region, ratio, round_even(ratio * 100, 0) / 100 + 0.0 AS rounded FROM r
"""
NULL_IF_INFINITE_SQL = f"""
WITH t AS ({COUNTRY_TABLE_SQL}), r AS (SELECT country_region, {ieee('new_cases', 'previous_day')} AS ratio FROM t)
SELECT country_region, ratio, CASE WHEN NOT isinf(ratio) THEN ratio END AS finite FROM r
"""
NULL_IF_NEGATIVE_SQL = f"""
WITH t AS ({COUNTRY_TABLE_SQL}),
r AS (SELECT country_region, round_even({ieee('new_cases', 'new_prev')} * 100, 0) / 100 + 0.0 AS rounded FROM t)
SELECT country_region, rounded, CASE WHEN rounded >= 0 THEN rounded END AS factor FROM r
"""
