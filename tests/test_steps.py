"""Single steps of the ingest and the summaries, with worked answers."""

from __future__ import annotations

import datetime as dt

import pytest

from surgeline import jobs, schemas
from surgeline.sources.tables import case_counts

DAY = dt.date(2020, 3, 1)
AT = dt.datetime(2020, 3, 2)


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """A folder with four made-up report files in three layouts, and a small base."""
    folder = str(tmp_path_factory.mktemp("tables"))
    texts = {
        1: ("landing/f/03-01-2020.csv", ["Province/State,Country/Region,Confirmed", '"P, Q",Mainland China,7.0', "NA, X,12", "R,Y,"]),
        2: ("landing/f/03-02-2020.csv", ["﻿Confirmed,Admin2,Country_Region,Province_State", "3,C,US,S", "4,,US"]),
        3: ("landing/f/03-03-2020.csv", ["Province/State,Country/Region,Confirmed", "P,Y,99999999999999999999"]),
        4: ("landing/f/README.csv", ["Confirmed"]),
    }
    files = [(i, "f", path, 1, AT) for i, (path, _) in texts.items()]
    lines = [(i, n + 1, line) for i, (_, own) in texts.items() for n, line in enumerate(own)]
    spark.createDataFrame(files, schemas.REPORT_FILES).write.parquet(f"{folder}/report_files.parquet")
    spark.createDataFrame(lines, schemas.REPORT_LINES).write.parquet(f"{folder}/report_lines.parquet")
    days = [DAY + dt.timedelta(n) for n in range(16)]
    base = [(name, None, None, day, count + n) for n, day in enumerate(reversed(days)) for name, count in (("A", 5), ("B", 500), ("C", 50))]
    base += [("US", name, None, days[-1], count) for name, count in (("S", 3), ("T", 30), ("U", 12))]
    spark.createDataFrame(base, schemas.BASE).repartition(7).write.parquet(f"{folder}/case_counts.parquet")
    return folder


def rows(df) -> list[tuple]:
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_bad_reports_are_left_out(spark, tables):
    found = jobs.skip_bad_reports(spark, tables).select("file_id", "verdict", "reason")
    assert rows(found) == [(3, "rejected", "bad_count"), (4, "ignored", "not_a_report")]


def test_columns_are_found_in_either_spelling(spark, tables):
    assert rows(jobs.harmonize_columns(spark, tables)) == [(1, 2, 1, None, 3), (2, 3, 4, 2, 1), (3, 2, 1, None, 3), (4, None, None, None, 1)]


def test_reports_are_stacked_by_column_name(spark, tables):
    day2, day3 = DAY + dt.timedelta(1), DAY + dt.timedelta(2)
    assert rows(jobs.union_reports(spark, tables)) == sorted([
        (DAY, "Mainland China", "P, Q", None, "7.0"), (DAY, " X", "NA", None, "12"), (DAY, "Y", "R", None, ""),
        (day2, "US", "S", "C", "3"), (day2, "US", None, "", "4"), (day3, "Y", "P", None, "99999999999999999999"),
    ], key=str)


def test_accepted_lines_before_names_are_cleaned(spark, tables):
    assert rows(jobs.project_base(spark, tables)) == sorted([
        ("Mainland China", "P, Q", None, DAY, 7), (" X", None, None, DAY, 12), ("Y", "R", None, DAY, None),
        ("US", "S", "C", DAY + dt.timedelta(1), 3), ("US", None, None, DAY + dt.timedelta(1), 4),
    ], key=str)


def test_focus_days_stand_beside_every_area(spark, tables):
    found = jobs.attach_focus_days(spark, tables)
    last = DAY + dt.timedelta(15)
    focus = {tuple(r) for r in found.select("current_day", "previous_day", "two_days_ago", "one_week_ago", "two_weeks_ago").distinct().collect()}
    assert focus == {tuple(last - dt.timedelta(n) for n in (0, 1, 2, 7, 14))}
    assert found.count() == jobs.daily_new(spark, tables).count()


def test_base_is_written_in_day_order(spark, tables):
    days = [r.day for r in jobs.sort_by_day(spark, tables).collect()]
    assert days == sorted(days) and len(days) == case_counts(spark, tables).count()


@pytest.mark.parametrize("adaptive", ["true", "false"])
def test_summaries_come_in_order(spark, tables, adaptive):
    spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    try:
        assert [r.country_region for r in jobs.country_table(spark, tables).collect()] == ["World", "B", "C", "US", "A"]
        assert [r.locale for r in jobs.locale_table(spark, tables).collect()] == ["T", "U", "S"]
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
