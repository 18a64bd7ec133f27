"""Ready-to-run jobs: each takes a session and a folder of input tables.

A job reads the tables it needs with their fixed schemas and returns the
result DataFrame of one operator. Jobs that publish files write them under a
fresh folder of the session's shared output root and return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surgeline.config import fresh_dir, output_dir, output_root
from surgeline.functions import names
from surgeline.functions.names import normalize_area_names as _normalize
from surgeline.operators import areas, hotspots, quality, series, summary, trends, views
from surgeline.plans import ingest, rebuild, repair, revisions
from surgeline.sources import io, reports
from surgeline.sources.tables import area_searches, case_counts, relay_files, relay_lines, report_files, report_lines


# Typed feed: daily aggregates -------------------------------------------------


def world_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return areas.world_daily(case_counts(spark, tables_dir))


def country_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return areas.country_daily(case_counts(spark, tables_dir))


def locale_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return areas.locale_daily(case_counts(spark, tables_dir))


def locale_daily_all_countries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return areas.locale_daily_all_countries(case_counts(spark, tables_dir))


def latest_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return areas.latest_day(case_counts(spark, tables_dir))


def distinct_areas(spark: SparkSession, tables_dir: str) -> DataFrame:
    return areas.distinct_areas(case_counts(spark, tables_dir))


def normalize_area_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _normalize(case_counts(spark, tables_dir))


def active_areas(spark: SparkSession, tables_dir: str) -> DataFrame:
    return areas.active_areas(case_counts(spark, tables_dir))


def inactive_areas(spark: SparkSession, tables_dir: str) -> DataFrame:
    return areas.inactive_areas(case_counts(spark, tables_dir))


# Typed feed: quality ----------------------------------------------------------


def reporting_areas_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.reporting_areas_per_day(case_counts(spark, tables_dir))


def approx_reporting_areas(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.approx_reporting_areas(case_counts(spark, tables_dir))


def world_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.world_reconciliation(case_counts(spark, tables_dir))


def repeated_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.repeated_rows(case_counts(spark, tables_dir))


def count_decreases(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.count_decreases(case_counts(spark, tables_dir))


def reporting_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.reporting_gaps(case_counts(spark, tables_dir))


def name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.name_variants(case_counts(spark, tables_dir))


# Typed feed: summaries --------------------------------------------------------


def country_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The country summary, written as the current country table."""
    return rebuild.publish_summary(spark, summary.country_table(case_counts(spark, tables_dir)), output_dir(spark, "country_table"))


def locale_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The locale summary, written as the current locale table."""
    return rebuild.publish_summary(spark, summary.locale_table(case_counts(spark, tables_dir)), output_dir(spark, "locale_table"))


def focus_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summary.focus_days(case_counts(spark, tables_dir).select("day"))


def anchor_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summary.anchor_values(case_counts(spark, tables_dir))


def area_peaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summary.area_peaks(case_counts(spark, tables_dir))


def acceleration_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summary.acceleration_table(case_counts(spark, tables_dir))


def locale_acceleration_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summary.locale_acceleration_table(case_counts(spark, tables_dir))


# Typed feed: series -----------------------------------------------------------


def daily_new(spark: SparkSession, tables_dir: str) -> DataFrame:
    return series.daily_new(case_counts(spark, tables_dir))


def weekly_new(spark: SparkSession, tables_dir: str) -> DataFrame:
    return series.weekly_new(case_counts(spark, tables_dir))


def daily_growth_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return series.daily_growth_series(case_counts(spark, tables_dir))


def weekly_growth_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return series.weekly_growth_series(case_counts(spark, tables_dir))


def growth_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return series.growth_series(case_counts(spark, tables_dir))


def chart_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return series.chart_points(series.growth_series(case_counts(spark, tables_dir)))


def trailing_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return series.trailing_rates(series.growth_series(case_counts(spark, tables_dir)))


def smoothed_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.smoothed_series(case_counts(spark, tables_dir))


def growth_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.growth_forecast(case_counts(spark, tables_dir))


def growth_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.growth_drivers(case_counts(spark, tables_dir))


def growth_phases(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.growth_phases(case_counts(spark, tables_dir))


def stage_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.stage_comparison(case_counts(spark, tables_dir))


def similar_outbreaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.similar_outbreaks(case_counts(spark, tables_dir))


def locale_series_scoped(spark: SparkSession, tables_dir: str) -> DataFrame:
    return series.locale_series_scoped(case_counts(spark, tables_dir))


def area_history(spark: SparkSession, tables_dir: str, breakdown: str = "country", area: str = "US") -> DataFrame:
    return series.area_history(case_counts(spark, tables_dir), breakdown, area)


# Published views --------------------------------------------------------------


def _tables(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Base and both published tables, computed once from one checkpointed set of summary rows."""
    output_root(spark)
    base = case_counts(spark, tables_dir)
    rows = summary.summary_rows(base).checkpoint()
    return base, summary.country_rows_table(rows), summary.locale_rows_table(rows)


def display_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    base, country, locale = _tables(spark, tables_dir)
    return views.display_table(country, locale, areas.latest_day(base))


def search_area(spark: SparkSession, tables_dir: str, breakdown: str = "country", term: str | None = "us") -> DataFrame:
    base, country, locale = _tables(spark, tables_dir)
    table = country if breakdown == views.COUNTRY else locale
    return views.search_area(table, views.KEYS[breakdown], term)


def batch_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logged searches against the published tables, materialised once and counted."""
    base, country, locale = _tables(spark, tables_dir)
    rows = country.count() + locale.count()
    return views.batch_search(area_searches(spark, tables_dir), country, locale, published_rows=rows)


def search_suggestions(spark: SparkSession, tables_dir: str) -> DataFrame:
    base, country, locale = _tables(spark, tables_dir)
    return views.search_suggestions(area_searches(spark, tables_dir), country, locale)


def search_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    base, country, locale = _tables(spark, tables_dir)
    return views.search_terms(country, locale)


def export_csv(spark: SparkSession, tables_dir: str, breakdown: str = "country", term: str | None = None) -> DataFrame:
    base, country, locale = _tables(spark, tables_dir)
    table = country if breakdown == views.COUNTRY else locale
    return views.export_csv(table, breakdown, term)


# Landed report files ----------------------------------------------------------


def _judged(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    files, lines = report_files(spark, tables_dir), report_lines(spark, tables_dir)
    return files, lines, reports.judged_files(files, lines)


def file_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.file_days(report_files(spark, tables_dir))


def latest_file_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.latest_file_versions(report_files(spark, tables_dir))


def late_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.late_reports(report_files(spark, tables_dir))


def report_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.report_calendar(report_files(spark, tables_dir))


def header_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.header_map(report_lines(spark, tables_dir))


def scan_daily_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.scan_daily_reports(report_files(spark, tables_dir), report_lines(spark, tables_dir))


def file_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    files, lines, judged = _judged(spark, tables_dir)
    return reports.file_verdicts(judged)


def accepted_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    files, lines, judged = _judged(spark, tables_dir)
    return reports.accepted_calendar(judged)


def report_day_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    files, lines, judged = _judged(spark, tables_dir)
    return reports.report_day_totals(judged)


def quarantined_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    files, lines, judged = _judged(spark, tables_dir)
    return reports.quarantined_lines(judged, lines, files.count())


def feed_daily_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    files, lines, judged = _judged(spark, tables_dir)
    return reports.feed_daily_status(files, judged)


def count_vintages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revisions.count_vintages(report_files(spark, tables_dir), report_lines(spark, tables_dir))


def feed_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    main = report_files(spark, tables_dir), report_lines(spark, tables_dir)
    return revisions.feed_agreement([main, (relay_files(spark, tables_dir), relay_lines(spark, tables_dir))])


def outcome_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    base, _ = ingest.judged_base(report_files(spark, tables_dir), report_lines(spark, tables_dir), outcomes=True)
    return trends.outcome_series(base)


def regional_hotspots(spark: SparkSession, tables_dir: str) -> DataFrame:
    base, _ = ingest.judged_base(report_files(spark, tables_dir), report_lines(spark, tables_dir), coordinates=True)
    return hotspots.regional_hotspots(base)


def merge_feeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    main = report_files(spark, tables_dir), report_lines(spark, tables_dir)
    relay = relay_files(spark, tables_dir), relay_lines(spark, tables_dir)
    return repair.merge_feeds(spark, main, relay, output_dir(spark, "merged_feeds"))


def repair_base(spark: SparkSession, tables_dir: str) -> DataFrame:
    return repair.repair_base(spark, case_counts(spark, tables_dir), output_dir(spark, "repaired"))


def build_base(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest the landed files: writes the base by day, the verdicts and the calendar."""
    files, lines = report_files(spark, tables_dir), report_lines(spark, tables_dir)
    root = output_dir(spark, "base")
    run = rebuild.new_run_dir(root)
    base = ingest.ingest_reports(spark, files, lines, run).base
    rebuild.mark_current(spark, root, run)
    return base



def country_table_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backfilled country tables, written partitioned by as-of day and read back."""
    history = summary.country_table_history(case_counts(spark, tables_dir))
    out = fresh_dir(spark, "country_table_history")
    history.repartition("as_of").write.mode("overwrite").partitionBy("as_of").parquet(out)
    return spark.read.parquet(out).select(*history.columns)


# Publishing and rebuilds -------------------------------------------------------


def publish_summary_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    base, country, locale = _tables(spark, tables_dir)
    root = output_dir(spark, "published")
    run = rebuild.new_run_dir(root)
    lines = io.publish_summary_csv(country, locale, run)
    rebuild.mark_current(spark, root, run)
    return lines


def scan_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    base, country, locale = _tables(spark, tables_dir)
    out = fresh_dir(spark, "published")
    io.publish_summary_csv(country, locale, out)
    return io.scan_summary(spark, out)


def scan_base(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The normalised feed stored as CSV and as Parquet, each read back with the base schema."""
    base = _normalize(case_counts(spark, tables_dir))
    out = fresh_dir(spark, "stored_base")
    parts = []
    for fmt in ("csv", "parquet"):
        io.write_base(base, f"{out}/{fmt}", fmt)
        parts.append(io.scan_base(spark, f"{out}/{fmt}", fmt).select(F.lit(fmt).alias("source"), "*"))
    return parts[0].unionByName(parts[1])


def write_series_by_area(spark: SparkSession, tables_dir: str) -> DataFrame:
    points = series.chart_points(series.growth_series(case_counts(spark, tables_dir)))
    root = output_dir(spark, "chart_points")
    run = rebuild.new_run_dir(root)
    counts = io.write_series_by_area(points, f"{run}/points")
    rebuild.mark_current(spark, root, run)
    return counts


def full_rebuild(spark: SparkSession, tables_dir: str) -> DataFrame:
    files, lines = report_files(spark, tables_dir), report_lines(spark, tables_dir)
    return rebuild.full_rebuild(spark, files, lines, output_dir(spark, "rebuild"))


def merge_base_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    files, lines = report_files(spark, tables_dir), report_lines(spark, tables_dir)
    return rebuild.merge_base_days(spark, files, lines, output_dir(spark, "merge"))


# Single steps of the composite jobs, each over the whole input tables ------------


def _summary_steps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """World and active-country anchor rows with the key named and the deltas added."""
    rows = summary.summary_rows(case_counts(spark, tables_dir)).where(F.col("level") != "locale")
    return summary.with_period_deltas(rows)


def harmonize_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed file: where its header puts each base column (either spelling)."""
    headers = reports.file_headers(report_lines(spark, tables_dir))
    return headers.select("file_id", "pos_country_region", "pos_province_state", "pos_admin2", "pos_confirmed")


def stamp_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each landed file's report day, taken from its name."""
    return reports.file_days(report_files(spark, tables_dir))


def union_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All dated files' lines stacked by column name across header layouts."""
    return reports.scan_daily_reports(report_files(spark, tables_dir), report_lines(spark, tables_dir)).select(
        "day", "country_region", "province_state", "admin2", "confirmed_text"
    )


def project_base(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted report lines projected to the five base columns, before name cleaning."""
    return ingest.judged_base(report_files(spark, tables_dir), report_lines(spark, tables_dir), clean=False)[0].drop("feed")


def skip_bad_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed files the ingest leaves out, with why."""
    files, lines, judged = _judged(spark, tables_dir)
    return reports.file_verdicts(judged).where(F.col("verdict") != reports.ACCEPTED)


def clean_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct country and province names and their separator-cleaned forms."""
    return names.separator_changes(case_counts(spark, tables_dir))


def alias_areas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct country names and their aliased forms, only where the alias applies."""
    return names.alias_changes(case_counts(spark, tables_dir))


def date_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every reported day as report-file text and parsed back."""
    days = case_counts(spark, tables_dir).select("day").distinct()
    return days.select("day", reports.day_text("day").alias("text")).withColumn(
        "parsed", reports.day_of_name(F.concat(F.col("text"), F.lit(".csv")))
    )


def filter_parent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The normalised rows of the parent country."""
    return _normalize(areas.parent_rows(case_counts(spark, tables_dir)))


def filter_area(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One area's series by exact name (the parent country by default)."""
    return series.area_history(case_counts(spark, tables_dir))


def exclude_areas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active parent-country locales left after the exclusion list."""
    return areas.exclude_areas(areas.active_areas(case_counts(spark, tables_dir)))


def attach_focus_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every area-day with the five global focus days beside it."""
    base = case_counts(spark, tables_dir)
    return summary.attach_focus_days(areas.area_daily(base), base.select("day"))


def peak_new(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summary.area_peaks(case_counts(spark, tables_dir)).select("level", "area", "peak_new")


def peak_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summary.area_peaks(case_counts(spark, tables_dir)).select("level", "area", "peak_new", "peak_day")


def days_since_peak(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summary.area_peaks(case_counts(spark, tables_dir)).select("level", "area", "peak_day", "since_peak_new")


def trailing_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trailing_rates(spark, tables_dir)


def sort_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The normalised base in day order, as it is written out."""
    return _normalize(case_counts(spark, tables_dir)).orderBy("day", "country_region", "province_state", "admin2", "confirmed")


def sort_by_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summary rows by latest count, descending."""
    return summary.country_table(case_counts(spark, tables_dir)).select("country_region", "current_day")


def union_world_row(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The World row stacked with the active countries, with its level kept apart."""
    rows = summary.summary_rows(case_counts(spark, tables_dir)).where(F.col("level") != "locale")
    return rows.select("level", F.col("area").alias("country_region"), "current_day")


def period_deltas(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = _summary_steps(spark, tables_dir)
    return rows.select(
        F.col("area").alias("country_region"), *summary.ANCHOR_LABELS, "new_cases", "new_prev", "new_week", "new_week_prev"
    )


def growth_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = _summary_steps(spark, tables_dir)
    return rows.select(F.col("area").alias("country_region"), *summary.rate_columns())


def growth_factors(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = _summary_steps(spark, tables_dir)
    return rows.select(F.col("area").alias("country_region"), *summary.factor_columns())


def round_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each unrounded daily rate next to its two-decimal rounding."""
    rows = _summary_steps(spark, tables_dir)
    raw = summary.raw_ratio("new_cases", "previous_day")
    return rows.select(
        F.col("area").alias("country_region"), raw.alias("ratio"), summary.rounded(raw).alias("rounded")
    )


def null_if_infinite(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each daily rate with a zero denominator as an infinity, then as null."""
    rows = _summary_steps(spark, tables_dir)
    raw = summary.raw_ratio("new_cases", "previous_day")
    return rows.select(F.col("area").alias("country_region"), raw.alias("ratio"), summary.finite(raw).alias("finite"))


def null_if_negative(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each rounded daily factor, then with negative factors nulled."""
    rows = _summary_steps(spark, tables_dir)
    rounded = summary.rounded(summary.raw_ratio("new_cases", "new_prev"))
    return rows.select(
        F.col("area").alias("country_region"), rounded.alias("rounded"), summary.non_negative(rounded).alias("factor")
    )


def chart_link(spark: SparkSession, tables_dir: str) -> DataFrame:
    return display_table(spark, tables_dir).select("breakdown", "area", "charts_page", "link_label")


def format_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return display_table(spark, tables_dir).drop("charts_page", "link_label")


def write_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The normalised base written as headered CSV; returns the written lines."""
    out = fresh_dir(spark, "base_csv")
    io.write_base(_normalize(case_counts(spark, tables_dir)), out, "csv")
    return spark.read.text(out).withColumnRenamed("value", "line")


def run_pipeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    return full_rebuild(spark, tables_dir)


# Further reports of the same data ------------------------------------------------


def locale_table_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backfilled locale tables, written partitioned by as-of day and read back."""
    history = summary.locale_table_history(case_counts(spark, tables_dir))
    out = fresh_dir(spark, "locale_table_history")
    history.repartition("as_of").write.mode("overwrite").partitionBy("as_of").parquet(out)
    return spark.read.parquet(out).select(*history.columns)


def area_rankings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.area_rankings(case_counts(spark, tables_dir))


def locale_rankings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.area_rankings(case_counts(spark, tables_dir), level=areas.LOCALE)


def reporting_lag_by_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.reporting_lag_by_feed(report_files(spark, tables_dir))


def doubling_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.doubling_days(case_counts(spark, tables_dir))
