"""The report-file ingest against a plain-Python walk over the same files."""

from __future__ import annotations

import datetime as dt

import pytest

import brute_ingest
from helpers import assert_same_bag, spark_rows
from surgeline.sources import reports
from surgeline.sources.tables import report_files, report_lines


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def brute(tables):
    return brute_ingest.verdicts(tables)


@pytest.fixture(scope="module")
def judged(spark, tables):
    files, lines = report_files(spark, tables), report_lines(spark, tables)
    return files, lines, reports.judged_files(files, lines).cache()


def test_file_verdicts(judged, brute):
    files, lines, j = judged
    got = spark_rows(reports.file_verdicts(j))
    expected = [
        (r["file_id"], r["path"], r["name"], r["day"], r["verdict"], r["reason"]) for r in brute.values()
    ]
    assert_same_bag(got, expected)


def test_verdicts_cover_every_rule(judged, brute):
    reasons = {r["reason"] for r in brute.values()}
    assert {"not_a_report", "superseded", "parse_error", "bad_count"} <= reasons


def test_build_base(judged, brute):
    files, lines, j = judged
    got = spark_rows(reports.build_base(files, lines, j))
    assert_same_bag(got, brute_ingest.base_rows(brute))


def test_accepted_calendar(judged, brute):
    files, lines, j = judged
    days = sorted({r["day"] for r in brute.values() if r["verdict"] == "accepted"}, reverse=True)
    expected = [(d, i + 1) for i, d in enumerate(days)]
    assert_same_bag(spark_rows(reports.accepted_calendar(j)), expected)


def test_report_day_totals(judged, brute):
    files, lines, j = judged
    totals: dict[dt.date, list[int]] = {}
    for rec in brute.values():
        if rec["verdict"] != "accepted":
            continue
        t = totals.setdefault(rec["day"], [0, 0, 0])
        t[0] += 1
        t[1] += len(rec["rows"])
        t[2] += sum(brute_ingest.count(r["confirmed"]) or 0 for r in rec["rows"])
    expected = [(d, *v) for d, v in totals.items()]
    assert_same_bag(spark_rows(reports.report_day_totals(j)), expected)


def test_quarantined_lines(judged, brute):
    files, lines, j = judged
    expected = [
        (r["file_id"], no, text, r["reason"])
        for r in brute.values()
        if r["verdict"] == "rejected"
        for no, text in r["lines"]
    ]
    assert_same_bag(spark_rows(reports.quarantined_lines(j, lines, 10_000)), expected)


def test_scan_daily_reports(judged, brute):
    files, lines, j = judged
    expected = []
    for r in brute.values():
        if r["day"] is None:
            continue
        data = [no for no, _ in r["lines"] if no >= 2]
        for no, row in zip(data, r["rows"]):
            expected.append(
                (r["file_id"], no, r["day"], row["country_region"], row["province_state"], row["admin2"], row["confirmed"])
            )
    assert_same_bag(spark_rows(reports.scan_daily_reports(files, lines)), expected)


def test_header_map(judged, brute):
    files, lines, j = judged
    canon = {s: c for c, spelled in brute_ingest.SPELLINGS.items() for s in spelled}
    expected = []
    for r in brute.values():
        if r["lines"] and r["lines"][0][0] == 1:
            header, _ = brute_ingest.split_line(r["lines"][0][1].lstrip("﻿"))
            expected += [(r["file_id"], i + 1, h, canon.get(h)) for i, h in enumerate(header)]
    assert_same_bag(spark_rows(reports.header_map(lines)), expected)


def test_file_days_and_late_reports(judged, brute):
    files, lines, j = judged
    expected = [(r["file_id"], r["path"], r["name"], r["day"]) for r in brute.values()]
    assert_same_bag(spark_rows(reports.file_days(files)), expected)
    late = []
    for r in brute.values():
        if r["day"] is None:
            continue
        arrived = r["arrived_at"].astimezone(dt.timezone.utc).date()
        if (arrived - r["day"]).days > 1:
            late.append((r["file_id"], r["path"], r["day"], r["arrived_at"], (arrived - r["day"]).days))
    assert_same_bag(spark_rows(reports.late_reports(files)), late)


def test_latest_file_versions(judged, brute):
    files, lines, j = judged
    by_path: dict[str, list] = {}
    for r in brute.values():
        by_path.setdefault(r["path"], []).append(r)
    expected = []
    for path, recs in by_path.items():
        newest = max(recs, key=lambda r: (r["arrived_at"], r["file_id"]))
        arrivals = [r["arrived_at"] for r in recs]
        expected.append((path, newest["file_id"], len(recs), min(arrivals), max(arrivals)))
    assert_same_bag(spark_rows(reports.latest_file_versions(files)), expected)


def test_report_calendar_and_feed_status(judged, brute):
    files, lines, j = judged
    last = max(r["day"] for r in brute.values() if r["day"] is not None)
    days = [brute_ingest.START + dt.timedelta(days=i) for i in range((last - brute_ingest.START).days + 1)]
    cal = [(d, d.strftime("%m-%d-%Y") + ".csv") for d in days]
    assert_same_bag(spark_rows(reports.report_calendar(files)), cal)
    status = []
    feeds = {r["feed"] for r in brute.values()}
    live = {
        (r["feed"], r["day"]): r for r in brute.values() if r["verdict"] in ("accepted", "rejected")
    }
    for feed in feeds:
        for d in days:
            r = live.get((feed, d))
            status.append((feed, d, r["verdict"] if r else "missing", r["file_id"] if r else None))
    assert_same_bag(spark_rows(reports.feed_daily_status(files, j)), status)


def test_report_calendar_before_start_is_empty(spark, tables):
    files = report_files(spark, tables)
    assert reports.report_calendar(files, as_of=dt.date(2020, 1, 1)).count() == 0
