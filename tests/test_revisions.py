"""Restated counts and feeds in dispute against a plain-Python walk over the same files."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest

import brute_ingest
from helpers import assert_same_bag, spark_rows
from surgeline import jobs
from surgeline.plans import ingest, revisions

HEADER = "Province/State,Country/Region,Confirmed"


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_root):
    return f"{data_root}/{request.param}"


def accepted_alone(files, lines):
    """Base rows of each file that passes when it is the only one."""
    judged = {f[0]: brute_ingest.judge([f], {f[0]: lines.get(f[0], [])}) for f in files}
    return {i: brute_ingest.base_rows(j) for i, j in judged.items() if j[i]["verdict"] == "accepted"}


def vintages(files, lines) -> list[tuple]:
    """What is known at each arrival, then joined into spans."""
    rows, known, spans = accepted_alone(files, lines), {}, defaultdict(list)
    for now in sorted({f[3] for f in files}):
        for file_id, _, path, _ in sorted(f for f in files if f[3] == now):
            known[path] = file_id
        counts = defaultdict(int)
        for file_id in known.values():
            for country, _, _, day, count in rows.get(file_id, []):
                if country is not None:
                    counts[country, day] += count or 0
        for key in counts.keys() | spans.keys():
            before = spans[key][-1] if spans[key] else (None, now, None)
            if before[1] is None and before[2] != counts.get(key) or before[1] is not None and key in counts:
                if before[1] is None:
                    spans[key][-1] = before[0], now, before[2]
                if key in counts:
                    spans[key].append((now, None, counts[key]))
    return [(*key, i + 1, *span) for key, own in spans.items() for i, span in enumerate(own)]


def test_count_vintages(spark, tables):
    assert_same_bag(spark_rows(jobs.count_vintages(spark, tables)), vintages(*brute_ingest.load(tables)))


def test_last_vintages_are_the_base(spark, tables):
    found = jobs.count_vintages(spark, tables).where("known_until is null").select("country_region", "day", "confirmed")
    base = jobs.build_base(spark, tables).where("country_region is not null").groupBy("country_region", "day")
    assert_same_bag(spark_rows(found), spark_rows(base.agg({"confirmed": "sum"}).fillna(0)))


def test_a_count_that_goes_and_comes_back(spark):
    """Made-up landings of one path: counts, the same counts, a broken file, two at once, and a late one of another path."""
    at = [dt.datetime(2020, 3, 2, h, tzinfo=dt.timezone.utc) for h in range(6)]
    texts = [["P,A,5"], ["P,A,2", "Q,A,3", "P,B,NA"], ["P,A,x"], ["P,A,9"], ["P,A,5"], ["P,A,1"]]
    path, other = "landing/f/03-01-2020.csv", "landing/g/03-01-2020.csv"
    files = [(i, "f", other if i == 5 else path, 1, at[min(i, 3)] if i < 5 else at[5]) for i in range(6)]
    lines = [(i, n + 1, line) for i, own in enumerate(texts) for n, line in enumerate([HEADER, *own])]
    files_df = spark.createDataFrame(files, "file_id long, feed string, path string, n_bytes long, arrived_at timestamp")
    lines_df = spark.createDataFrame(lines, "file_id long, line_no int, line string")
    day = dt.date(2020, 3, 1)
    expected = [
        ("A", day, 1, at[0], at[2], 5), ("B", day, 1, at[1], at[2], 0), ("A", day, 2, at[3], at[5], 5), ("A", day, 3, at[5], None, 6),
    ]
    found = revisions.count_vintages(files_df, lines_df)
    assert_same_bag(spark_rows(found), [tuple(v.replace(tzinfo=None) if isinstance(v, dt.datetime) else v for v in row) for row in expected])
    raw = ingest.judged_base(files_df, lines_df, clean=False)[0]
    assert_same_bag(spark_rows(raw), [("A", "P", None, day, 5, "f"), ("A", "P", None, day, 1, "f")])


def test_feed_agreement(spark, tables):
    counts = defaultdict(dict)
    for kind in ("report", "relay"):
        judged = brute_ingest.judge(*brute_ingest.load(tables, kind))
        for record in judged.values():
            for country, province, _, day, count in brute_ingest.base_rows({0: record}):
                areas = [("country", country)] if country is not None else []
                areas += [("locale", province)] if country == "US" and province is not None else []
                for level, area in areas:
                    feeds = counts[day, level, area]
                    feeds[record["feed"]] = feeds.get(record["feed"], 0) + (count or 0)
    expected = [(*key, feed, c) for key, feeds in counts.items() if len(set(feeds.values())) > 1 for feed, c in feeds.items()]
    assert expected
    assert_same_bag(spark_rows(jobs.feed_agreement(spark, tables)), expected)
