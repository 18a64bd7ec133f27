"""Ingest of landed daily report files into the base table.

A landed file is one ``report_files`` row; its text is its ``report_lines``
rows, line 1 being the header. Headers drift (order, spelling, a byte-order
mark), so every line is bound to names through its own file's header:

1. ``file_headers``: line 1 of each file, split with CSV quoting, gives the
   position of each base column in that file (one small row per file).
2. ``bound_lines``: data lines are split the same way and joined to their
   header row. That join broadcasts the header side, whose size is bounded by
   the number of landed files and is checked against a row limit first, so
   the lines are never shuffled however large one file is.
3. ``judged_files``: one partial aggregation per file over its bound lines
   feeds the whole-file verdict; a file is accepted or rejected whole.

Everything runs as Spark expressions (regex splitting, array lookups), with no
Python per line.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from surgeline.config import BROADCAST_ROW_LIMIT, COORDINATE_NAMES, HEADER_NAMES, OUTCOME_NAMES, START_DAY
from surgeline.functions.names import clean_country, clean_province
from surgeline.functions.text import (
    bad_count,
    count_value,
    csv_fields,
    drop_bom,
    degrees,
    null_token,
    unclosed_quote,
    unquote,
)

BASE_FIELDS = ("country_region", "province_state", "admin2", "confirmed")
COORDINATES = ("latitude", "longitude")

ACCEPTED = "accepted"
REJECTED = "rejected"
SUPERSEDED = "superseded"
IGNORED = "ignored"


def bounded_broadcast(small: DataFrame, bound_rows: int, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Broadcast ``small`` only when its known row bound is under the limit.

    Beyond the limit the join falls back to a shuffle join, which the adaptive
    planner may still convert once it has measured the real sizes.
    """
    return F.broadcast(small) if bound_rows <= limit else small


def file_name(path: Column) -> Column:
    return F.regexp_extract(path, r"([^/]*)$", 1)


def day_of_name(name: Column) -> Column:
    """The date of a name exactly 'MM-DD-YYYY.csv' for a real date, else null."""
    return F.when(
        name.rlike(r"^[0-9]{2}-[0-9]{2}-[0-9]{4}\.csv$"),
        F.try_to_date(F.substring(name, 1, 10), "MM-dd-yyyy"),
    )


def day_text(day: Column | str) -> Column:
    """A day written as in report file names: MM-DD-YYYY."""
    return F.date_format(day, "MM-dd-yyyy")


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))


def file_days(files: DataFrame) -> DataFrame:
    """Each landed file with its name and the report date its name encodes."""
    name = file_name(F.col("path"))
    return files.select("file_id", "path", name.alias("name"), day_of_name(name).alias("day"))


def latest_file_versions(files: DataFrame) -> DataFrame:
    """Per path: the landing that counts (latest arrival, then larger id) and landing counts."""
    order = F.struct("arrived_at", "file_id")
    return files.groupBy("path").agg(
        F.max_by("file_id", order).alias("file_id"),
        F.count(F.lit(1)).cast("bigint").alias("landings"),
        F.min("arrived_at").alias("first_arrived_at"),
        F.max("arrived_at").alias("last_arrived_at"),
    )


def late_reports(files: DataFrame) -> DataFrame:
    """Landings that arrived more than one UTC day after the day they report."""
    dated = files.withColumn("day", day_of_name(file_name(F.col("path"))))
    late = dated.withColumn("days_late", F.datediff(utc_date(F.col("arrived_at")), F.col("day")))
    return late.where(F.col("days_late") > 1).select(
        "file_id", "path", "day", "arrived_at", F.col("days_late").cast("int")
    )


def _as_of_record(files: DataFrame, as_of: dt.date | None) -> DataFrame:
    """One row holding the calendar's last day: ``as_of`` or the latest named day."""
    if as_of is None:
        return files.select(day_of_name(file_name(F.col("path"))).alias("day")).agg(F.max("day").alias("as_of"))
    return files.sparkSession.range(1).select(F.lit(as_of).cast("date").alias("as_of"))


def _calendar_days(start: dt.date) -> Column:
    """The days from ``start`` through the ``as_of`` column; empty when as_of is earlier."""
    first = F.lit(start).cast("date")
    return F.when(F.col("as_of") >= first, F.sequence(first, F.col("as_of"))).otherwise(
        F.array().cast("array<date>")
    )


def report_calendar(files: DataFrame, as_of: dt.date | None = None, start: dt.date = START_DAY) -> DataFrame:
    """Every date from the start day through ``as_of`` (default: the latest named day)."""
    out = _as_of_record(files, as_of).select(F.explode(_calendar_days(start)).alias("day"))
    return out.select("day", F.concat(day_text("day"), F.lit(".csv")).alias("file_name"))


def _position(fields: Column, *names: str) -> Column:
    found = [F.nullif(F.array_position(fields, n), F.lit(0)) for n in names]
    return F.coalesce(*found).cast("int")


def file_headers(lines: DataFrame) -> DataFrame:
    """Per file, from line 1: header fields and the position of each base column, further count and coordinate."""
    header = lines.where(F.col("line_no") == 1)
    raw = csv_fields(drop_bom(F.col("line")))
    parsed = header.select("file_id", raw.alias("raw"))
    names = F.transform("raw", unquote)
    spellings: dict[str, list[str]] = {}
    for source, target in (HEADER_NAMES | OUTCOME_NAMES | COORDINATE_NAMES).items():
        spellings.setdefault(target, []).append(source)
    return parsed.select(
        "file_id",
        names.alias("header"),
        F.size("raw").alias("n_fields"),
        F.exists("raw", unclosed_quote).alias("header_unclosed"),
        *[_position(names, *spelled).alias(f"pos_{target}") for target, spelled in spellings.items()],
    )


def header_map(lines: DataFrame) -> DataFrame:
    """One row per header field of every file: position, text and canonical column."""
    headers = file_headers(lines)
    mapping = F.create_map(*[F.lit(x) for pair in HEADER_NAMES.items() for x in pair])
    return headers.select("file_id", F.posexplode("header").alias("position", "source_name")).select(
        "file_id",
        (F.col("position") + 1).cast("int").alias("position"),
        "source_name",
        F.try_element_at(mapping, F.col("source_name")).alias("canonical"),
    )


def _field_at(fields: Column, pos: Column) -> Column:
    return unquote(F.try_element_at(fields, pos))


def bound_lines(lines: DataFrame, headers: DataFrame, header_bound: int) -> DataFrame:
    """Data lines with their fields bound by their own file's header, as raw text.

    Columns: file_id, line_no, the four base fields, the further counts and the coordinates as text (null when
    the file lacks the column or the line is short), too_many (more fields than the
    header) and unclosed (a field's quote never closes).
    """
    data = lines.where(F.col("line_no") >= 2).select("file_id", "line_no", csv_fields(F.col("line")).alias("raw"))
    joined = data.join(bounded_broadcast(headers, header_bound), "file_id")
    return joined.select(
        "file_id",
        "line_no",
        *[_field_at(F.col("raw"), F.col(f"pos_{c}")).alias(c) for c in (*BASE_FIELDS, *OUTCOME_NAMES.values(), *COORDINATES)],
        (F.size("raw") > F.col("n_fields")).alias("too_many"),
        F.exists("raw", unclosed_quote).alias("unclosed"),
    )


def outcome_value(text: Column) -> Column:
    """A further count; unlike a confirmed one, it may not start with a plus sign, and a bad one is just null."""
    return F.when(~text.startswith("+"), count_value(text))


def parsed_rows(
    bound: DataFrame, dated: DataFrame, file_bound: int, clean: bool = True, outcomes: bool = False, coordinates: bool = False
) -> DataFrame:
    """Bound lines of dated files as typed base rows plus their verdict evidence; names are cleaned unless told not to.

    ``outcomes`` adds the further counts that the lines carry, ``coordinates`` where their places lie.

    One parse serves both the verdicts (``parsed_stats``) and the base: the
    base is these rows restricted to accepted files.
    """
    country, province = null_token(F.col("country_region")), null_token(F.col("province_state"))
    joined = bound.join(bounded_broadcast(dated, file_bound), "file_id")
    return joined.select(
        "file_id",
        "line_no",
        (clean_country(country) if clean else country).alias("country_region"),
        (clean_province(province) if clean else province).alias("province_state"),
        null_token(F.col("admin2")).alias("admin2"),
        "day",
        count_value(F.col("confirmed")).alias("confirmed"),
        "too_many",
        "unclosed",
        bad_count(F.col("confirmed")).alias("bad_count"),
        *[outcome_value(F.col(c)).alias(c) for c in OUTCOME_NAMES.values() if outcomes],
        *[degrees(F.col(c)).alias(c) for c in COORDINATES if coordinates],
    )


def parsed_stats(parsed: DataFrame) -> DataFrame:
    """Per file, from parsed rows: the same statistics as ``file_stats``."""
    return parsed.groupBy("file_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("data_rows"),
        F.max(F.col("too_many").cast("int")).alias("too_many"),
        F.max(F.col("unclosed").cast("int")).alias("unclosed"),
        F.max(F.col("bad_count").cast("int")).alias("bad_counts"),
        F.max(F.col("province_state").isNotNull().cast("int")).alias("has_province"),
        F.coalesce(F.sum("confirmed"), F.lit(0)).cast("bigint").alias("confirmed_total"),
    )


def dated_files(files: DataFrame, start: dt.date = START_DAY) -> DataFrame:
    """Files whose name is a report day on or after the start day: the ingest's candidates."""
    days = file_days(files)
    return days.where(F.col("day") >= F.lit(start).cast("date")).select("file_id", "day")


def file_stats(bound: DataFrame) -> DataFrame:
    """Per file: line counts, verdict evidence and the sum of its counts."""
    count = count_value(F.col("confirmed"))
    return bound.groupBy("file_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("data_rows"),
        F.max(F.col("too_many").cast("int")).alias("too_many"),
        F.max(F.col("unclosed").cast("int")).alias("unclosed"),
        F.max(bad_count(F.col("confirmed")).cast("int")).alias("bad_counts"),
        F.max(null_token(F.col("province_state")).isNotNull().cast("int")).alias("has_province"),
        F.coalesce(F.sum(count), F.lit(0)).cast("bigint").alias("confirmed_total"),
    )


def file_checks(
    files: DataFrame,
    lines: DataFrame,
    file_bound: int,
    headers: DataFrame | None = None,
    stats: DataFrame | None = None,
) -> DataFrame:
    """Per landed file: its name and day, the first content problem, and line statistics.

    ``problem`` is missing_column, parse_error, bad_count or blank_province,
    or null for a file whose content passes. It depends only on the file's own
    text, so checks of earlier files never change when new files land.
    ``headers`` and ``stats`` may be passed in when already computed (see
    ``parsed_rows`` and ``parsed_stats``).
    """
    headers = file_headers(lines) if headers is None else headers
    stats = file_stats(bound_lines(lines, headers, file_bound)) if stats is None else stats
    named = file_days(files).join(files.select("file_id", "feed", "arrived_at"), "file_id")
    checked = named.join(headers.drop("header"), "file_id", "left").join(stats, "file_id", "left")
    c = F.col
    lacks_column = (
        c("pos_confirmed").isNull() | c("pos_country_region").isNull() | c("pos_province_state").isNull()
    )
    parse_error = F.coalesce((c("too_many") == 1) | (c("unclosed") == 1) | c("header_unclosed"), F.lit(False))
    blank_province = (F.coalesce(c("data_rows"), F.lit(0)) > 0) & (F.coalesce(c("has_province"), F.lit(0)) == 0)
    problem = (
        F.when(lacks_column, F.lit("missing_column"))
        .when(parse_error, F.lit("parse_error"))
        .when(c("bad_counts") == 1, F.lit("bad_count"))
        .when(blank_province, F.lit("blank_province"))
    )
    return checked.select(
        "file_id",
        "feed",
        "path",
        "name",
        "day",
        "arrived_at",
        problem.alias("problem"),
        F.coalesce(c("data_rows"), F.lit(0)).cast("bigint").alias("data_rows"),
        F.coalesce(c("confirmed_total"), F.lit(0)).cast("bigint").alias("confirmed_total"),
    )


def verdicts_from_checks(checks: DataFrame, start: dt.date = START_DAY) -> DataFrame:
    """Whole-file verdicts; the first rule that applies wins.

    ignored (name is no report date, or before the start day), superseded (the
    path landed again later: larger arrival time, then larger id), rejected
    (a content problem), otherwise accepted.
    """
    c = F.col
    latest = Window.partitionBy("path").orderBy(F.desc("arrived_at"), F.desc("file_id"))
    ranked = checks.withColumn("landing_rank", F.row_number().over(latest))
    ignored = c("day").isNull() | (c("day") < F.lit(start).cast("date"))
    superseded = c("landing_rank") > 1
    verdict = (
        F.when(ignored, F.lit(IGNORED))
        .when(superseded, F.lit(SUPERSEDED))
        .when(c("problem").isNotNull(), F.lit(REJECTED))
        .otherwise(F.lit(ACCEPTED))
    )
    reason = (
        F.when(ignored, F.lit("not_a_report"))
        .when(superseded, F.lit(SUPERSEDED))
        .otherwise(c("problem"))
    )
    return ranked.withColumns({"verdict": verdict, "reason": reason}).drop("landing_rank", "problem")


def judged_files(files: DataFrame, lines: DataFrame, start: dt.date = START_DAY) -> DataFrame:
    """Every landed file with its verdict, reason and per-file statistics."""
    return verdicts_from_checks(file_checks(files, lines, files.count()), start)


def file_verdicts(judged: DataFrame) -> DataFrame:
    return judged.select("file_id", "path", "name", "day", "verdict", "reason")


def accepted_files(judged: DataFrame) -> DataFrame:
    return judged.where(F.col("verdict") == ACCEPTED).select("file_id", "day")


def accepted_calendar(judged: DataFrame) -> DataFrame:
    """Days with at least one accepted file, numbered from the latest (1).

    The numbering window sees one row per accepted day, which the calendar
    span bounds.
    """
    days = accepted_files(judged).select("day").distinct()
    return days.withColumn("position", F.row_number().over(Window.orderBy(F.desc("day"))).cast("int"))


def report_day_totals(judged: DataFrame) -> DataFrame:
    """Per accepted day: accepted files, their data lines and their count total."""
    accepted = judged.where(F.col("verdict") == ACCEPTED)
    return accepted.groupBy("day").agg(
        F.count(F.lit(1)).cast("bigint").alias("files"),
        F.sum("data_rows").cast("bigint").alias("data_rows"),
        F.sum("confirmed_total").cast("bigint").alias("confirmed_total"),
    )


def quarantined_lines(judged: DataFrame, lines: DataFrame, file_bound: int) -> DataFrame:
    """Every line of every rejected file, unchanged, with the file's reason."""
    rejected = judged.where(F.col("verdict") == REJECTED).select("file_id", "reason")
    return lines.join(bounded_broadcast(rejected, file_bound), "file_id").select(
        "file_id", "line_no", "line", "reason"
    )


def scan_daily_reports(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Every line of every dated file bound by its own header, as unvalidated text.

    Quotes are removed; nothing is trimmed and no null tokens apply, so a blank
    field is ''. A column the file lacks, or a field a short line lacks, is null.
    """
    n_files = files.count()
    dated = file_days(files).where(F.col("day").isNotNull()).select("file_id", "day")
    bound = bound_lines(lines, file_headers(lines), n_files)
    return bound.join(bounded_broadcast(dated, n_files), "file_id").select(
        "file_id",
        "line_no",
        "day",
        "country_region",
        "province_state",
        "admin2",
        F.col("confirmed").alias("confirmed_text"),
    )


def accepted_rows(bound: DataFrame, accepted: DataFrame, file_bound: int) -> DataFrame:
    """Cleaned base rows of the accepted files' bound lines, with file_id and line_no."""
    joined = bound.join(bounded_broadcast(accepted, file_bound), "file_id")
    return joined.select(
        "file_id",
        "line_no",
        clean_country(null_token(F.col("country_region"))).alias("country_region"),
        clean_province(null_token(F.col("province_state"))).alias("province_state"),
        null_token(F.col("admin2")).alias("admin2"),
        "day",
        count_value(F.col("confirmed")).alias("confirmed"),
    )


def build_base(files: DataFrame, lines: DataFrame, judged: DataFrame | None = None) -> DataFrame:
    """The cleaned base table: one row per data line of every accepted file."""
    n_files = files.count()
    judged = judged_files(files, lines) if judged is None else judged
    bound = bound_lines(lines, file_headers(lines), n_files)
    return accepted_rows(bound, accepted_files(judged), n_files).drop("file_id", "line_no")


def feed_daily_status(files: DataFrame, judged: DataFrame, as_of: dt.date | None = None,
                      start: dt.date = START_DAY) -> DataFrame:
    """Per feed and calendar day: accepted, rejected or missing, with the counting file.

    Each feed gets its own run of days (a date sequence up to the as-of day,
    a scalar subquery), so the grid is built row by row, never by pairing
    tables; its size is the size of the answer.
    """
    feeds = files.select("feed").distinct()
    last = _as_of_record(files, as_of).scalar()
    grid = feeds.withColumn("as_of", last).select("feed", F.explode(_calendar_days(start)).alias("day"))
    live = judged.where(F.col("verdict").isin(ACCEPTED, REJECTED)).select(
        "feed", "day", "file_id", "verdict", "arrived_at"
    )
    newest = live.groupBy("feed", "day").agg(
        F.max_by(F.struct("file_id", "verdict"), F.struct("arrived_at", "file_id")).alias("pick")
    )
    out = grid.join(newest, ["feed", "day"], "left")
    return out.select(
        "feed",
        "day",
        F.coalesce(F.col("pick.verdict"), F.lit("missing")).alias("status"),
        F.col("pick.file_id").alias("file_id"),
    )

# Reference SQL (DuckDB) over a ``report_files`` view ----------------------------

FILE_DAYS_SQL = r"""
WITH named AS (SELECT file_id, path, regexp_extract(path, '[^/]*$') AS name FROM report_files)
SELECT file_id, path, name,
       CASE WHEN regexp_full_match(name, '[0-9]{2}-[0-9]{2}-[0-9]{4}\.csv')
            THEN CAST(try_strptime(substr(name, 1, 10), '%m-%d-%Y') AS DATE) END AS day
FROM named
"""

LATEST_FILE_VERSIONS_SQL = """
SELECT path, max_by(file_id, (arrived_at, file_id)) AS file_id, CAST(count(*) AS BIGINT) AS landings,
       min(arrived_at) AS first_arrived_at, max(arrived_at) AS last_arrived_at
FROM report_files GROUP BY path
"""

LATE_REPORTS_SQL = f"""
WITH days AS ({FILE_DAYS_SQL}),
late AS (
  SELECT f.file_id, f.path, d.day, f.arrived_at,
         CAST(CAST(timezone('UTC', f.arrived_at) AS DATE) - d.day AS INTEGER) AS days_late
  FROM report_files f JOIN days d USING (file_id) WHERE d.day IS NOT NULL
)
SELECT * FROM late WHERE days_late > 1
"""

REPORT_CALENDAR_SQL = f"""
WITH days AS ({FILE_DAYS_SQL}),
last AS (SELECT max(day) AS d FROM days)
SELECT CAST(g.day AS DATE) AS day, strftime(CAST(g.day AS DATE), '%m-%d-%Y') || '.csv' AS file_name
FROM last, generate_series(DATE '2020-01-22', last.d, INTERVAL 1 DAY) AS g(day)
WHERE last.d >= DATE '2020-01-22'
"""


def reporting_lag_by_feed(files: DataFrame) -> DataFrame:
    """Per feed, how many landings arrived how many UTC days after their report day.

    Every landing with a dated name counts, revisions included; days_late may
    be 0 or negative for early deliveries.
    """
    dated = files.withColumn("day", day_of_name(file_name(F.col("path")))).where(F.col("day").isNotNull())
    lag = F.datediff(utc_date(F.col("arrived_at")), F.col("day")).cast("int")
    return dated.groupBy("feed", lag.alias("days_late")).agg(F.count(F.lit(1)).cast("bigint").alias("landings"))


REPORTING_LAG_BY_FEED_SQL = f"""
WITH days AS ({FILE_DAYS_SQL})
SELECT f.feed, CAST(CAST(timezone('UTC', f.arrived_at) AS DATE) - d.day AS INTEGER) AS days_late,
       CAST(count(*) AS BIGINT) AS landings
FROM report_files f JOIN days d USING (file_id) WHERE d.day IS NOT NULL GROUP BY ALL
"""
