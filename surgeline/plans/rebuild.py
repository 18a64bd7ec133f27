"""Scheduled rebuilds: the full job and the day-level merge of new landings.

Every run writes into its own folder ``<out>/runs/<UTC time>-<id>``; only
when all outputs are complete does it get a ``_complete`` marker, and readers
take the newest marked run, so they never see a half-written set. Intermediate tables are written and read back (the
verdicts, the base), which cuts lineage and lets every later output reuse them
instead of recomputing the ingest.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surgeline import schemas
from surgeline.config import FOCUS_POSITIONS
from surgeline.operators import areas, series, summary
from surgeline.plans import ingest
from surgeline.sources import io, reports
from surgeline.sources.folder import report_tables


class ShortHistoryError(RuntimeError):
    """Fewer accepted report days than the oldest focus day needs."""


def new_run_dir(out_root: str) -> str:
    return f"{out_root.rstrip('/')}/runs/{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"


def current_run(spark: SparkSession, out_root: str) -> str:
    """The folder of the latest completed run: the newest one holding a completion marker."""
    markers = spark.read.text(f"{out_root.rstrip('/')}/runs/*/_complete")
    return markers.agg(F.max("value")).first()[0]


def mark_current(spark: SparkSession, out_root: str, run: str) -> None:
    """Mark ``run`` complete; run names start with a UTC time, so the newest marked run is current.

    Nothing earlier is overwritten or removed, and a run that fails before
    this point never becomes current.
    """
    marker = spark.createDataFrame([(run,)], "value string").coalesce(1)
    marker.write.mode("errorifexists").text(f"{run}/_complete")


def ordered_summary(table: DataFrame) -> DataFrame:
    """A summary table by current count, descending; areas with equal counts by name."""
    return table.orderBy(F.desc("current_day"), table.columns[0])


def publish_summary(spark: SparkSession, table: DataFrame, out_root: str) -> DataFrame:
    """Write a summary table as the current one under ``out_root``, and read it back in order."""
    run = new_run_dir(out_root)
    table.write.parquet(f"{run}/table")
    mark_current(spark, out_root, run)
    return ordered_summary(spark.read.schema(table.schema).parquet(f"{run}/table"))


def _limit_to(files: DataFrame, as_of: dt.date | None) -> DataFrame:
    if as_of is None:
        return files
    day = reports.day_of_name(reports.file_name(F.col("path")))
    return files.where(day.isNull() | (day <= F.lit(as_of)))


def check_history(calendar: DataFrame, need: int = max(FOCUS_POSITIONS.values())) -> int:
    """Count accepted days (a small table) and fail clearly when there are too few."""
    days = calendar.count()
    if days < need:
        raise ShortHistoryError(f"only {days} report days are accepted; the summaries need at least {need}")
    return days


def all_levels_daily(base: DataFrame, calendar: DataFrame) -> DataFrame:
    """Counts per area and day at every level that an output needs: areas times days, far fewer rows than the base."""
    levels = [areas.WORLD, areas.COUNTRY, areas.LOCALE, areas.LOCALE_ALL]
    return areas.area_daily(areas.with_calendar_rows(base, calendar), levels)


def publish_outputs(spark: SparkSession, daily: DataFrame, calendar: DataFrame, run: str) -> DataFrame:
    """Summary tables, growth series and per-area chart data from ``all_levels_daily``; returns the country table."""
    rows = summary.summary_rows_from_daily(daily, calendar)
    country = summary.country_rows_table(rows)
    locale = summary.locale_rows_table(rows)
    country.write.mode("overwrite").parquet(f"{run}/country_table")
    locale.write.mode("overwrite").parquet(f"{run}/locale_table")
    country = ordered_summary(spark.read.parquet(f"{run}/country_table"))
    io.publish_summary_csv(country, spark.read.parquet(f"{run}/locale_table"), f"{run}/csv")
    growth = series.growth_series_from_daily(daily, calendar)
    growth.write.mode("overwrite").parquet(f"{run}/growth_series")
    growth = spark.read.parquet(f"{run}/growth_series")
    io.write_area_folders(series.chart_points(growth), f"{run}/chart_points")
    return country


def full_rebuild(
    spark: SparkSession,
    files: DataFrame,
    lines: DataFrame,
    out_root: str,
    as_of: dt.date | None = None,
) -> DataFrame:
    """Ingest every landed report and rebuild all outputs; returns the country table.

    Writes, under a new run folder: the base by day, file
    verdicts, quarantined lines, the accepted calendar, both summary tables
    (Parquet and published CSV), the growth series and the per-area chart
    data. The run becomes current only after all of them exist.
    """
    files = _limit_to(files, as_of)
    run = new_run_dir(out_root)
    ingested = ingest.ingest_reports(spark, files, lines, run)
    check_history(ingested.calendar)
    calendar = ingested.calendar.select("day")
    all_levels_daily(ingested.base, calendar).write.parquet(f"{run}/area_daily")
    country = publish_outputs(spark, spark.read.parquet(f"{run}/area_daily"), calendar, run)
    mark_current(spark, out_root, run)
    return country


def publish_report_folder(spark: SparkSession, reports_dir: str, out_root: str, as_of: dt.date | None = None) -> DataFrame:
    """Publish everything from a folder of daily report files; returns both summary tables.

    ``reports_dir`` holds files named ``MM-DD-YYYY.csv`` at any depth; reports after ``as_of``
    are left out. The outputs are those of ``full_rebuild``, and become current together.
    """
    files, lines = report_tables(spark, reports_dir)
    full_rebuild(spark, files, lines, out_root, as_of)
    run, parts = current_run(spark, out_root), []
    for breakdown, key in (("country", "country_region"), ("locale", "locale")):
        table = spark.read.schema(schemas.summary_schema(key)).parquet(f"{run}/{breakdown}_table")
        parts.append(table.select(F.lit(breakdown).alias("breakdown"), F.col(key).alias("area"), *schemas.SUMMARY_COLUMNS))
    return parts[0].unionByName(parts[1])


def merge_base_days(
    spark: SparkSession,
    files: DataFrame,
    lines: DataFrame,
    out_root: str,
    landed_before: F.Column | None = None,
) -> DataFrame:
    """Build a base from earlier landings, then merge the later ones into it.

    ``landed_before`` is a timestamp column expression; by default the median
    arrival time of ``files``. Only the later files' lines are parsed then. The
    verdicts and the accepted calendar are derived anew over all files, so a revised
    landing replaces its path's earlier file. Of the base, only the days that the
    later files name are written again.
    """
    run = new_run_dir(out_root)
    parsed = f"{run}/parsed"
    if landed_before is None:
        micros = F.percentile_approx(F.unix_micros("arrived_at"), 0.5, 100000)
        cut = files.agg(F.timestamp_micros(micros)).scalar()
    else:
        cut = landed_before
    earlier = files.where(F.col("arrived_at") <= cut)
    later = files.where(F.col("arrived_at") > cut)

    n_files = files.count()
    earlier_ids = reports.bounded_broadcast(earlier.select("file_id"), n_files)
    first = ingest.ingest_reports(spark, earlier, lines.join(earlier_ids, "file_id", "left_semi"), run)

    later_ids = later.select("file_id")
    later_lines = lines.join(reports.bounded_broadcast(later_ids, n_files), "file_id", "left_semi")
    later_headers = ingest.parse_into(spark, later, later_lines, parsed, n_files, batch=1)
    headers = first.headers.unionByName(later_headers)
    checks = ingest.checks_from_store(spark, files, lines, headers, parsed, n_files)
    verdicts, _ = ingest.publish_verdicts(spark, checks, lines, run, n_files)
    accepted = io.read_file_rows(spark, parsed, verdicts, n_files)
    base = io.replace_days(spark, accepted, reports.dated_files(later).select("day"), f"{run}/base")
    mark_current(spark, out_root, run)
    return base
