"""Rebuild plans: the full job and the day-level merge against the batch ingest."""

from __future__ import annotations

import datetime as dt
import tempfile
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from helpers import assert_same_bag, spark_rows
from surgeline.operators import summary
from surgeline.plans import rebuild
from surgeline.sources import io, reports
from surgeline.sources.tables import report_files, report_lines


@pytest.fixture(scope="module")
def inputs(spark, data_root):
    tables = f"{data_root}/sf0.001"
    return report_files(spark, tables), report_lines(spark, tables)


def test_full_rebuild_matches_batch_parts(spark, inputs):
    files, lines = inputs
    out = tempfile.mkdtemp(prefix="surgeline-rebuild-")
    country = rebuild.full_rebuild(spark, files, lines, out)
    judged = reports.judged_files(files, lines)
    base = reports.build_base(files, lines, judged)
    calendar = reports.accepted_calendar(judged).select("day")
    assert_same_bag(spark_rows(country), spark_rows(summary.country_table(base, calendar)))
    run = rebuild.current_run(spark, out)
    world = spark.read.parquet(f"{run}/growth_series").where("area = 'World' AND breakdown = 'country'")
    assert world.count() == calendar.count()
    local = run.removeprefix("file:")
    for part in ("base", "file_verdicts", "quarantine", "accepted_calendar", "area_daily", "country_table",
                 "locale_table", "csv/country_table.csv", "csv/locale_table.csv", "growth_series",
                 "chart_points", "_complete"):
        assert Path(local, part).is_dir(), part
    assert any(Path(local, "chart_points").glob("folder_breakdown=country/folder_area=*"))

    again = rebuild.full_rebuild(spark, files, lines, out)
    assert_same_bag(spark_rows(again), spark_rows(country))
    assert rebuild.current_run(spark, out) != run


def test_full_rebuild_needs_history(spark, inputs):
    files, lines = inputs
    out = tempfile.mkdtemp(prefix="surgeline-rebuild-")
    with pytest.raises(rebuild.ShortHistoryError, match="at least 15"):
        rebuild.full_rebuild(spark, files, lines, out, as_of=dt.date(2020, 1, 30))


def test_merge_equals_batch_base(spark, inputs):
    files, lines = inputs
    out = tempfile.mkdtemp(prefix="surgeline-merge-")
    merged = rebuild.merge_base_days(spark, files, lines, out)
    assert_same_bag(spark_rows(merged), spark_rows(reports.build_base(files, lines)))


def test_merge_with_late_revisions(spark, inputs):
    files, lines = inputs
    revised = files.groupBy("path").count().where("count > 1").select("path")
    cut = files.join(revised, "path").agg(F.min("arrived_at")).first()[0]
    out = tempfile.mkdtemp(prefix="surgeline-merge-")
    merged = rebuild.merge_base_days(spark, files, lines, out, landed_before=F.lit(cut))
    assert_same_bag(spark_rows(merged), spark_rows(reports.build_base(files, lines)))


def test_streamed_refresh_skips_unchanged_batches(spark, inputs, tmp_path):
    from surgeline.plans import ingest
    from surgeline.streaming import refresh

    files, lines = inputs
    store = refresh.LandingStore(str(tmp_path / "store"))
    n_files = files.count()
    ingest.parse_into(spark, files, lines, store.parsed, n_files)
    reports.judged_files(files, lines).write.parquet(store.verdicts)
    verdicts = store.read_verdicts(spark)
    days = reports.dated_files(files).select("day").distinct()
    base = io.replace_days(spark, io.read_file_rows(spark, store.parsed, verdicts, n_files), days, store.base)
    refresh.sum_days(spark, base, reports.accepted_calendar(verdicts), days, store)
    assert refresh.republish(spark, store, verdicts, n_files) is True
    assert refresh.republish(spark, store, verdicts, n_files) is False


def test_merge_leaves_earlier_folders_untouched(spark, inputs, tmp_path):
    from surgeline.plans import ingest

    files, lines = inputs
    cut = files.agg(F.percentile_approx(F.unix_micros("arrived_at"), 0.5)).first()[0]
    earlier = files.where(F.unix_micros("arrived_at") <= cut)
    later = files.where(F.unix_micros("arrived_at") > cut)
    out = str(tmp_path / "run")
    ingest.ingest_reports(spark, earlier, lines, out)
    base = tmp_path / "run" / "parsed"
    before = {p: p.stat().st_mtime_ns for p in base.rglob("*.parquet")}
    ingest.parse_into(spark, later, lines, str(base), files.count(), batch=1)
    after = {p: p.stat().st_mtime_ns for p in base.rglob("*.parquet")}
    assert all(after.get(p) == t for p, t in before.items())
    new_ids = {r.file_id for r in spark.read.parquet(*[str(p) for p in after if p not in before]).select("file_id").distinct().collect()}
    assert new_ids and new_ids <= {r.file_id for r in later.collect()}


def test_replayed_stream_batch_is_idempotent(spark, inputs, tmp_path):
    from surgeline.streaming import refresh

    files, lines = inputs
    store = refresh.LandingStore(str(tmp_path / "store"))
    refresh.ingest_batch(files, 0, lines, store, publish=False)
    once = (spark_rows(store.read_base(spark)), spark_rows(store.read_verdicts(spark)), spark_rows(store.read_day_totals(spark)))
    refresh.ingest_batch(files, 0, lines, store, publish=False)
    twice = (spark_rows(store.read_base(spark)), spark_rows(store.read_verdicts(spark)), spark_rows(store.read_day_totals(spark)))
    for a, b in zip(once, twice):
        assert_same_bag(b, a)
    assert_same_bag(once[0], spark_rows(reports.build_base(files, lines)))
