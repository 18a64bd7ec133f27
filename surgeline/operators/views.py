"""The published, searchable view of the summary tables.

Search is a case-insensitive exact match on the area key against the full
table; a null term resets the view. Everything here is a narrow projection or
filter of the summary tables, except the logged-search join, which broadcasts
the summary side only under a checked row count and otherwise leaves the hot
search terms to the adaptive planner's skew-join splitting.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from surgeline.functions.names import fold_name
from surgeline.functions.rows import number_rows
from surgeline.operators.summary import COUNTRY_TABLE_SQL, LOCALE_TABLE_SQL
from surgeline.functions.text import double_text, integer_text
from surgeline.schemas import SUMMARY_COLUMNS
from surgeline.sources.reports import bounded_broadcast

COUNTRY = "country"
LOCALE = "locale"
KEYS = {COUNTRY: "country_region", LOCALE: "locale"}

SEARCH_COLUMNS = (
    "current_day",
    "new_cases",
    "peak_new",
    "since_peak_new",
    "growth_rate",
    "growth_factor",
    "growth_rate_week",
    "growth_factor_week",
)


def chart_page(breakdown: Column, area: Column) -> Column:
    """Relative link of an area's chart data, with no escaping."""
    return F.concat(F.lit("./chart_pages/"), breakdown, F.lit("_"), area, F.lit(".html"))


def chart_label(area: Column) -> Column:
    return F.concat(area, F.lit(" Charts"))


def tagged(table: DataFrame, breakdown: str) -> DataFrame:
    """A summary table with its key renamed to ``area`` and a breakdown column."""
    return table.select(
        F.lit(breakdown).alias("breakdown"), F.col(KEYS[breakdown]).alias("area"), *SUMMARY_COLUMNS
    )


def display_table(country: DataFrame, locale: DataFrame, as_of: DataFrame) -> DataFrame:
    """Ten titled columns with formatted numbers and chart links, for both tables.

    ``as_of`` is a one-row frame with the latest day (``latest_day``).
    """
    both = tagged(country, COUNTRY).unionByName(tagged(locale, LOCALE))

    def counts(name: str) -> Column:
        return F.format_number(F.col(name), 0)

    def ratios(name: str) -> Column:
        return F.format_number(F.col(name), 2)

    return both.select(
        "breakdown",
        "area",
        as_of.select("latest_day").scalar().alias("as_of"),
        counts("current_day").alias("confirmed_cases"),
        counts("new_cases").alias("new_cases_current_day"),
        counts("peak_new").alias("peak_new_cases"),
        counts("since_peak_new").alias("days_since_peak"),
        ratios("growth_rate").alias("daily_growth_rate"),
        ratios("growth_factor").alias("daily_growth_factor"),
        ratios("growth_rate_week").alias("weekly_growth_rate"),
        ratios("growth_factor_week").alias("weekly_growth_factor"),
        chart_page(F.col("breakdown"), F.col("area")).alias("charts_page"),
        chart_label(F.col("area")).alias("link_label"),
    )


def search_area(table: DataFrame, key: str, term: str | None) -> DataFrame:
    """Rows of a summary table whose key equals ``term`` ignoring case; None resets."""
    rows = table if term is None else table.where(F.lower(F.col(key)) == F.lower(F.lit(term)))
    return rows.select(F.col(key).alias("area"), *SEARCH_COLUMNS)


def batch_search(
    searches: DataFrame,
    country: DataFrame,
    locale: DataFrame,
    published_rows: int | None = None,
) -> DataFrame:
    """Every logged search answered at once: one row per search and matching area.

    Terms join on their lower-cased form; null terms (a reset) join every row
    of their scope's table. The reset join has only two key values, so the
    published side is broadcast when ``published_rows`` (the tables' known row
    count) is under the broadcast limit; otherwise the searches stay in a
    shuffle join whose hot keys the adaptive planner splits.
    """
    published = (
        tagged(country, COUNTRY)
        .unionByName(tagged(locale, LOCALE))
        .select(F.col("breakdown").alias("scope"), "area", F.lower("area").alias("folded"))
    )
    if published_rows is not None:
        published = bounded_broadcast(published, published_rows)
    typed = searches.where(F.col("term").isNotNull()).select(
        "search_id", "scope", F.lower("term").alias("folded")
    )
    by_term = typed.join(published, ["scope", "folded"]).select("search_id", "scope", "area")
    resets = searches.where(F.col("term").isNull()).select("search_id", "scope")
    by_reset = resets.join(published.select("scope", "area"), "scope").select("search_id", "scope", "area")
    return by_term.unionByName(by_reset)


def search_suggestions(searches: DataFrame, country: DataFrame, locale: DataFrame) -> DataFrame:
    """Searches that found nothing, by scope and exact term, with the published names they probably meant.

    A name is suggested if it equals the term once both are trimmed, composed and in lower case. Searches are
    counted first, so names are folded and compared once per different term.
    """
    terms = searches.groupBy("scope", "term").agg(
        F.count(F.lit(1)).alias("searches"), F.max("searched_at").alias("last_searched_at")
    )
    published = tagged(country, COUNTRY).unionByName(tagged(locale, LOCALE)).select(F.col("breakdown").alias("scope"), F.col("area").alias("suggestion"))
    found = published.select("scope", F.lower("suggestion").alias("found")).distinct()
    typed = terms.where(F.col("term").isNotNull()).withColumn("found", F.lower("term"))
    failed = typed.join(found, ["scope", "found"], "left_anti").drop("found")
    # A cleared box shows the whole table, so it only finds nothing if there is no table.
    cleared = terms.where(F.col("term").isNull()).join(found.select("scope").distinct(), "scope", "left_anti")
    failed = failed.unionByName(cleared).withColumn("folded", fold_name(F.col("term")))
    known = published.distinct().withColumn("folded", fold_name(F.col("suggestion")))
    return failed.join(known, ["scope", "folded"], "left").select("scope", "term", "suggestion", "searches", "last_searched_at")


def search_terms(country: DataFrame, locale: DataFrame) -> DataFrame:
    """Autocomplete list: each published key and its lower-case form, duplicates kept."""
    keys = (
        tagged(country, COUNTRY).select("breakdown", "area")
        .unionByName(tagged(locale, LOCALE).select("breakdown", "area"))
        .distinct()
    )
    forms = F.array(
        F.struct(F.lit("original").alias("form"), F.col("area").alias("term")),
        F.struct(F.lit("lower").alias("form"), F.lower("area").alias("term")),
    )
    return keys.select("breakdown", "area", F.inline(forms))


def _plain_text(col: Column, kind: str) -> Column:
    if kind == "double":
        return double_text(col, keep_point=False)
    if kind in ("bigint", "int"):
        return integer_text(col)
    return col


def export_csv(table: DataFrame, breakdown: str, term: str | None = None) -> DataFrame:
    """The download button: a header line and one comma-joined line per view row.

    No quoting or escaping, null as empty, doubles in their shortest form
    without a trailing '.0'. Line numbers follow current_day descending.
    """
    key = KEYS[breakdown]
    view = table if term is None else table.where(F.lower(F.col(key)) == F.lower(F.lit(term)))
    view = view.withColumn("charts_page", chart_page(F.lit(breakdown), F.col(key)))
    kinds = dict(view.dtypes)
    fields = [F.coalesce(_plain_text(F.col(c), kinds[c]), F.lit("")) for c in view.columns]
    body = view.select(
        F.col("current_day").alias("_order"), F.col(key).alias("_key"), F.concat_ws(",", *fields).alias("line")
    )
    numbered = number_rows(body, [F.desc("_order"), F.asc("_key")], first=2)
    header = table.sparkSession.createDataFrame([(1, ",".join(view.columns))], "line_no int, line string")
    return header.unionByName(numbered.select(F.col("row_no").cast("int").alias("line_no"), "line"))


# Reference SQL (DuckDB) over ``case_counts`` and ``area_searches`` views ------------

_PUBLISHED = f"""
WITH ct AS ({COUNTRY_TABLE_SQL}), lt AS ({LOCALE_TABLE_SQL}),
pub AS (
  SELECT 'country' AS breakdown, country_region AS area, * EXCLUDE (country_region) FROM ct
  UNION ALL
  SELECT 'locale', locale, * EXCLUDE (locale) FROM lt
)
"""

# The default search: the country table, term 'us'.
SEARCH_AREA_SQL = _PUBLISHED + """
SELECT area, current_day, new_cases, peak_new, since_peak_new, growth_rate, growth_factor,
       growth_rate_week, growth_factor_week
FROM pub WHERE breakdown = 'country' AND lower(area) = lower('us')
"""

BATCH_SEARCH_SQL = _PUBLISHED + """
SELECT s.search_id, s.scope, p.area
FROM area_searches s JOIN pub p ON p.breakdown = s.scope AND (s.term IS NULL OR lower(s.term) = lower(p.area))
"""

# White space that surrounds typed terms; DuckDB's trim takes the characters to remove.
SEARCH_SUGGESTIONS_SQL = _PUBLISHED + """,
failed AS (
  SELECT scope, term, CAST(count(*) AS BIGINT) AS searches, max(searched_at) AS last_searched_at
  FROM area_searches s
  WHERE NOT EXISTS (SELECT 1 FROM pub p WHERE p.breakdown = s.scope AND (s.term IS NULL OR lower(s.term) = lower(p.area)))
  GROUP BY scope, term
)
SELECT f.scope, f.term, p.area AS suggestion, f.searches, f.last_searched_at
FROM failed f LEFT JOIN (SELECT DISTINCT breakdown, area FROM pub) p
  ON p.breakdown = f.scope AND lower(nfc_normalize(trim(p.area, chr(9) || chr(10) || chr(13) || ' '))) = lower(nfc_normalize(trim(f.term, chr(9) || chr(10) || chr(13) || ' ')))
"""

SEARCH_TERMS_SQL = _PUBLISHED + """
SELECT breakdown, area, 'original' AS form, area AS term FROM (SELECT DISTINCT breakdown, area FROM pub)
UNION ALL
SELECT breakdown, area, 'lower', lower(area) FROM (SELECT DISTINCT breakdown, area FROM pub)
"""

DISPLAY_TABLE_SQL = _PUBLISHED + """
SELECT breakdown, area, (SELECT max(day) FROM case_counts) AS as_of,
  format('{:,}', current_day) AS confirmed_cases,
  format('{:,}', new_cases) AS new_cases_current_day,
  CASE WHEN peak_new IS NOT NULL THEN format('{:,}', peak_new) END AS peak_new_cases,
  CASE WHEN since_peak_new IS NOT NULL THEN format('{:,}', since_peak_new) END AS days_since_peak,
  CASE WHEN growth_rate IS NOT NULL THEN format('{:,.2f}', growth_rate) END AS daily_growth_rate,
  CASE WHEN growth_factor IS NOT NULL THEN format('{:,.2f}', growth_factor) END AS daily_growth_factor,
  CASE WHEN growth_rate_week IS NOT NULL THEN format('{:,.2f}', growth_rate_week) END AS weekly_growth_rate,
  CASE WHEN growth_factor_week IS NOT NULL THEN format('{:,.2f}', growth_factor_week) END AS weekly_growth_factor,
  './chart_pages/' || breakdown || '_' || area || '.html' AS charts_page,
  area || ' Charts' AS link_label
FROM pub
"""

CHART_LINK_SQL = f"SELECT breakdown, area, charts_page, link_label FROM ({DISPLAY_TABLE_SQL})"
FORMAT_NUMBERS_SQL = f"SELECT * EXCLUDE (charts_page, link_label) FROM ({DISPLAY_TABLE_SQL})"
