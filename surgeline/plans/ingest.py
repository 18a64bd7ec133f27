"""One-parse ingest of landed report files into a stored base.

Report lines are scanned three times and parsed once:

1. line 1 of every file gives its header positions (one small row per file,
   materialised in the shared checkpoint folder and reused);
2. every data line of every dated file is parsed, bound to its header,
   cleaned and typed, and written by day with its verdict evidence (too many
   fields, an open quote, a bad count);
3. the per-file verdicts are aggregated from the written columns, which is a
   cheap columnar read, not a second parse;
4. the lines of rejected files are copied to the quarantine;
5. the rows of accepted files are written as the base, partitioned by day.

The parsed rows of all files stay in a folder of their own, from which later runs
rebuild the days that a new landing touches.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surgeline import schemas
from surgeline.config import OUTCOME_NAMES, START_DAY, output_root
from surgeline.sources import io, reports


@dataclass
class IngestResult:
    base: DataFrame
    verdicts: DataFrame
    calendar: DataFrame
    file_count: int
    headers: DataFrame


def parse_into(
    spark: SparkSession,
    files: DataFrame,
    lines: DataFrame,
    base_path: str,
    file_bound: int,
    start: dt.date = START_DAY,
    batch: int = 0,
) -> DataFrame:
    """Parse the dated files' lines once and write them as the rows of one batch.

    Returns the files' header rows, materialised in the shared checkpoint
    folder so that the verdicts reuse them without another scan.
    """
    output_root(spark)
    headers = reports.file_headers(lines).checkpoint()
    bound = reports.bound_lines(lines, headers, file_bound)
    parsed = reports.parsed_rows(bound, reports.dated_files(files, start), file_bound)
    io.write_file_rows(parsed, base_path, batch)
    return headers


def checks_from_store(
    spark: SparkSession,
    files: DataFrame,
    lines: DataFrame,
    headers: DataFrame,
    base_path: str,
    file_bound: int,
) -> DataFrame:
    """Per-file content checks of ``files``, with line statistics read from the stored base."""
    stored = io.read_stored_rows(spark, base_path)
    mine = stored.join(reports.bounded_broadcast(files.select("file_id"), file_bound), "file_id", "left_semi")
    stats = reports.parsed_stats(mine)
    return reports.file_checks(files, lines, file_bound, headers=headers.drop("header"), stats=stats)


def parse_once(
    files: DataFrame, lines: DataFrame, start: dt.date = START_DAY, clean: bool = True, outcomes: bool = False, coordinates: bool = False
) -> tuple[DataFrame, DataFrame]:
    """The typed rows of all dated files, and the content checks of every file, from one parse of the lines.

    The rows are those of accepted and rejected files alike; they are written to the shared output root once
    and serve the checks as well as what follows.
    """
    n_files = files.count()
    output_root(files.sparkSession)
    headers = reports.file_headers(lines).checkpoint()
    bound = reports.bound_lines(lines, headers, n_files)
    rows = io.stored(reports.parsed_rows(bound, reports.dated_files(files, start), n_files, clean, outcomes, coordinates), "parsed")
    checks = reports.file_checks(files, lines, n_files, headers=headers.drop("header"), stats=reports.parsed_stats(rows))
    return rows, checks


def judged_base(
    files: DataFrame, lines: DataFrame, start: dt.date = START_DAY, clean: bool = True, outcomes: bool = False, coordinates: bool = False
) -> tuple[DataFrame, DataFrame]:
    """The base columns and the feed of all accepted lines, and the verdict on every file, without storing a base."""
    rows, checks = parse_once(files, lines, start, clean, outcomes, coordinates)
    verdicts = io.stored(reports.verdicts_from_checks(checks, start), "verdicts")
    accepted = verdicts.where(F.col("verdict") == reports.ACCEPTED).select("file_id", "feed")
    joined = rows.join(reports.bounded_broadcast(accepted, files.count()), "file_id")
    further = [*[c for c in OUTCOME_NAMES.values() if outcomes], *[c for c in reports.COORDINATES if coordinates]]
    return joined.select(*schemas.BASE.fieldNames(), *further, "feed"), verdicts


def publish_verdicts(spark: SparkSession, checks: DataFrame, lines: DataFrame, out_dir: str, file_bound: int,
                     start: dt.date = START_DAY) -> tuple[DataFrame, DataFrame]:
    """Write verdicts, quarantine and accepted calendar; return (verdicts, calendar) read back."""
    reports.verdicts_from_checks(checks, start).write.mode("overwrite").parquet(f"{out_dir}/file_verdicts")
    verdicts = spark.read.parquet(f"{out_dir}/file_verdicts")
    quarantine = reports.quarantined_lines(verdicts, lines, file_bound)
    quarantine.write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    reports.accepted_calendar(verdicts).write.mode("overwrite").parquet(f"{out_dir}/accepted_calendar")
    return verdicts, spark.read.parquet(f"{out_dir}/accepted_calendar")


def ingest_reports(
    spark: SparkSession,
    files: DataFrame,
    lines: DataFrame,
    out_dir: str,
    start: dt.date = START_DAY,
) -> IngestResult:
    """Write the parsed rows, verdicts, quarantine and accepted calendar under ``out_dir``."""
    n_files = files.count()
    parsed = f"{out_dir}/parsed"
    headers = parse_into(spark, files, lines, parsed, n_files, start)
    checks = checks_from_store(spark, files, lines, headers, parsed, n_files)
    verdicts, calendar = publish_verdicts(spark, checks, lines, out_dir, n_files, start)
    accepted = io.read_file_rows(spark, parsed, verdicts, n_files)
    base = io.write_days(accepted, f"{out_dir}/base")
    return IngestResult(base=base, verdicts=verdicts, calendar=calendar, file_count=n_files, headers=headers)
