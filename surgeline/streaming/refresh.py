"""Streaming ingest and refresh of landed report files.

Landings arrive as rows of a file-backed stream (one ``report_files`` row per
landed file, in arrival order). Each micro-batch, in ``foreachBatch``:

1. parses its own files only, once: their lines are found by a join with the
   batch, dealt out evenly and kept, so that all lines are read only once and every
   task parses as many; the parsed rows go to a folder of the batch by day, which a
   replay overwrites;
2. checks those files from the written rows and rewrites its own
   ``batch_id=`` partition of the check log (idempotent on replay);
3. re-derives every verdict from the check log (a later landing supersedes
   its path's earlier file) and writes the snapshot, then rewrites the days of
   the base that its files name, and sums every area's counts for these days;
4. quarantines the lines of the files that are rejected now, and rewrites the
   accepted calendar and the per-day totals;
5. optionally republishes every summary output from the stored daily sums, since
   one late file can move focus days, peaks and any area's history; the base, which
   is far larger, is only read for the batch's days;
   a batch that leaves the set of accepted files unchanged (only rejected,
   ignored or superseded-and-rejected landings) publishes nothing new.

Stream progress lives in the checkpoint, so a restart resumes with the first
uncommitted batch and no file is lost or counted twice. Summaries are not
watermarked windows: lags and peaks need the full history, which is why the
recompute runs per batch rather than as a stateful streaming aggregation.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

from surgeline import schemas
from surgeline.config import FOCUS_POSITIONS
from surgeline.operators import views
from surgeline.plans import ingest, rebuild
from surgeline.sources import io, reports


class LandingStore:
    """Folder layout of the streamed ingest under one root."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")
        self.checks = f"{self.root}/file_checks"
        self.verdicts = f"{self.root}/file_verdicts"
        self.parsed = f"{self.root}/parsed"
        self.base = f"{self.root}/base"
        self.area_daily = f"{self.root}/area_daily"
        self.rejected = f"{self.root}/rejected_lines"
        self.quarantine = f"{self.root}/quarantine"
        self.calendar = f"{self.root}/accepted_calendar"
        self.day_totals = f"{self.root}/day_totals"
        self.outputs = f"{self.root}/outputs"

    def read_verdicts(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(self.verdicts)

    def read_base(self, spark: SparkSession) -> DataFrame:
        return io.read_days(spark, self.base)

    def read_day_totals(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(self.day_totals)


def landed_lines(lines: DataFrame, ids: DataFrame) -> DataFrame:
    """The lines of the files in ``ids``, stored in parts of equal size.

    Files that land together often lie side by side in ``lines``, even in one part of it, which a single task would parse.
    """
    return io.stored(lines.join(ids, "file_id", "left_semi").repartition("file_id", "line_no"), "landed_lines")


def ingest_batch(batch: DataFrame, batch_id: int, lines: DataFrame, store: LandingStore, publish: bool) -> None:
    """Process one micro-batch of landed files (see the module notes)."""
    spark = batch.sparkSession
    n_batch = batch.count()
    if not n_batch:
        return
    ids = reports.bounded_broadcast(batch.select("file_id").distinct(), n_batch)
    batch_lines = landed_lines(lines, ids)
    headers = ingest.parse_into(spark, batch, batch_lines, store.parsed, n_batch, batch=batch_id)
    checks = ingest.checks_from_store(spark, batch, batch_lines, headers, io.batch_folder(store.parsed, batch_id), n_batch)
    (
        checks.withColumn("batch_id", F.lit(batch_id))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(store.checks)
    )
    all_checks = spark.read.parquet(store.checks).drop("batch_id")
    verdicts = reports.verdicts_from_checks(all_checks)
    verdicts.write.mode("overwrite").parquet(store.verdicts)
    verdicts = store.read_verdicts(spark)
    n_files = verdicts.count()

    accepted = io.read_file_rows(spark, store.parsed, verdicts, n_files)
    days = reports.dated_files(batch).select("day").distinct()
    base = io.replace_days(spark, accepted, days, store.base)
    sum_days(spark, base, reports.accepted_calendar(verdicts), days, store)
    mine = verdicts.join(ids, "file_id", "left_semi")
    rejected = reports.quarantined_lines(mine, batch_lines, n_batch).withColumn("batch_id", F.lit(batch_id))
    (
        rejected.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(store.rejected)
    )
    # A rejected file may have been superseded since; no file becomes rejected later.
    still = reports.bounded_broadcast(verdicts.where(F.col("verdict") == reports.REJECTED).select("file_id"), n_files)
    kept = spark.read.schema(rejected.schema).parquet(store.rejected).drop("batch_id").join(still, "file_id", "left_semi")
    kept.write.mode("overwrite").parquet(store.quarantine)
    reports.accepted_calendar(verdicts).write.mode("overwrite").parquet(store.calendar)
    reports.report_day_totals(verdicts).write.mode("overwrite").parquet(store.day_totals)

    if publish:
        republish(spark, store, verdicts, n_files)


def sum_days(spark: SparkSession, base: DataFrame, calendar: DataFrame, days: DataFrame, store: LandingStore) -> None:
    """Bring the stored counts per area and day up to date for ``days``, reading only these days of the base."""
    touched, accepted = (rows.join(F.broadcast(days), "day", "left_semi") for rows in (base, calendar))
    io.replace_days(spark, rebuild.all_levels_daily(touched, accepted), days, store.area_daily)


def _published_files(spark: SparkSession, store: LandingStore) -> DataFrame | None:
    """Accepted file ids behind the latest completed refresh, or None before the first."""
    try:
        run = rebuild.current_run(spark, store.outputs)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return None if run is None else spark.read.parquet(f"{run}/accepted_files")


def republish(spark: SparkSession, store: LandingStore, verdicts: DataFrame, n_files: int) -> bool:
    """Recompute and publish every output when the accepted files differ from the last refresh.

    The comparison is with the accepted files recorded by the latest completed
    run, not with the previous verdict snapshot, so a batch replayed after a
    stop during publishing still publishes. Returns whether it published.
    """
    accepted = verdicts.where(F.col("verdict") == reports.ACCEPTED).select("file_id")
    before = _published_files(spark, store)
    if before is not None and accepted.exceptAll(before).count() == 0 and before.exceptAll(accepted).count() == 0:
        return False
    calendar = reports.accepted_calendar(verdicts)
    if calendar.count() < max(FOCUS_POSITIONS.values()):
        return False
    run = rebuild.new_run_dir(store.outputs)
    rebuild.publish_outputs(spark, spark.read.parquet(store.area_daily), calendar.select("day"), run)
    accepted.write.mode("overwrite").parquet(f"{run}/accepted_files")
    rebuild.mark_current(spark, store.outputs, run)
    return True


def landing_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int) -> DataFrame:
    """Landed-file rows as a stream from Parquet files dropped into ``landing_dir``."""
    return (
        spark.readStream.schema(schemas.REPORT_FILES)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(landing_dir)
    )


def drain(stream: DataFrame, each_batch: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Hand everything available by now to ``each_batch`` in bounded batches, from where the checkpoint left off."""
    query = stream.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def run_ingest_stream(
    spark: SparkSession,
    landings: DataFrame,
    lines: DataFrame,
    root: str,
    checkpoint: str,
    publish: bool = False,
) -> LandingStore:
    """Drain the available landings through ``ingest_batch`` and return the store.

    ``availableNow`` processes everything landed so far in bounded batches and
    stops; scheduled again, it resumes from the checkpoint.
    """
    store = LandingStore(root)
    drain(landings, lambda df, i: ingest_batch(df, i, lines, store, publish), checkpoint)
    return store


def current_country_table(spark: SparkSession, store: LandingStore) -> DataFrame:
    """The country table of the latest published refresh."""
    return rebuild.ordered_summary(spark.read.parquet(f"{rebuild.current_run(spark, store.outputs)}/country_table"))


def run_search_stream(
    spark: SparkSession,
    searches: DataFrame,
    country: DataFrame,
    locale: DataFrame,
    sink: str,
    checkpoint: str,
) -> DataFrame:
    """Answer streamed searches against fixed published tables, which are counted first; return all answers.

    The published tables are static sides of stream-static joins; the file
    sink with a checkpoint writes each batch's answers exactly once, so a
    restart never answers a search twice.
    """
    answers = views.batch_search(searches, country, locale, published_rows=country.count() + locale.count())
    query = (
        answers.writeStream.format("parquet")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return spark.read.parquet(sink).select("search_id", "scope", "area")
