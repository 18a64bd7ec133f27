"""Merged feeds, repaired bases, drivers of growth and outcomes against plain Python."""

from __future__ import annotations

import datetime as dt
import re
import unicodedata
from collections import Counter, defaultdict
from fractions import Fraction

import pytest

import brute_ingest
from helpers import assert_same_bag, spark_rows
from surgeline import jobs
from surgeline.config import output_dir
from surgeline.plans import rebuild
from surgeline.sources.tables import case_counts

DAY = dt.timedelta(1)
FIRST = dt.date(2020, 3, 1)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def cleaned(spark, tables):
    """The base's rows with cleaned names."""
    return [(brute_clean(c, True), brute_clean(p), a, day, n) for c, p, a, day, n in case_counts(spark, tables).collect()]


def brute_clean(name, country=False):
    name = name and name.replace(", ", " - ")
    return "China" if country and name == "Mainland China" else name


def place_counts(rows) -> dict:
    """Each place's counts by day; repeated rows count once."""
    out = defaultdict(lambda: defaultdict(int))
    for *place, day, n in set(rows):
        if n is not None:
            out[tuple(place)][day] += n
    return out


def test_growth_drivers(spark, tables, cleaned):
    last, areas = max(row[3] for row in cleaned), Counter()
    for place, counts in place_counts(cleaned).items():
        days = sorted(counts)
        new = sum(counts[b] - counts[a] for a, b in zip(days, days[1:], strict=False) if b > last - 7 * DAY)
        for n, level in enumerate(("country", "province", "district"), 1):
            if None not in place[:n]:
                areas[level, *place[:n], *[None] * (3 - n)] += new
    expected = []
    for area, new in areas.items():
        depth = ("country", "province", "district").index(area[0])
        siblings = [n for other, n in areas.items() if other[0] == area[0] and other[1 : 1 + depth] == area[1 : 1 + depth] and n > 0]
        if new > 0 and sum(n for n in siblings if n > new) < Fraction(4, 5) * sum(siblings):
            expected.append((*area, new, new / sum(siblings)))
    assert len(expected) > 5
    assert_same_bag(spark_rows(jobs.growth_drivers(spark, tables)), expected)


def repaired(rows) -> tuple[list[tuple], list[tuple]]:
    """Mended counts and quarantined rows."""
    def fold(name):
        return unicodedata.normalize("NFC", name.strip()).lower()

    calendar, names, alike = {row[3] for row in rows}, Counter(row[0] for row in rows if row[0] is not None), defaultdict(list)
    for name in names:
        alike[fold(name)].append(name)
    best = {name: min(own, key=lambda x: (-names[x], x)) for own in alike.values() for name in own}
    rows = [(best.get(c), *rest) for c, *rest in rows]
    owners = defaultdict(set)
    for c, p, a, *_ in rows:
        if c is not None:
            owners[p, a].add(c)
    known, unknown = [], []
    for c, p, a, *rest in rows:
        own = {c} if c is not None else owners[p, a]
        (known if len(own) == 1 else unknown).append((next(iter(own)) if len(own) == 1 else None, p, a, *rest))
    out = []
    for place, counts in place_counts(known).items():
        days, value = sorted(counts), None
        for k in range((days[-1] - days[0]).days + 8):
            day = days[0] + k * DAY
            if day in counts:
                i, value, origin = days.index(day), counts[day], "reported"
                beside = [counts[days[j]] for j in (i - 1, i + 1) if 0 <= j < len(days)]
                if len(beside) == 2 and value < min(beside):
                    value, origin = min(beside), "dip"
                out.append((*place, day, value, origin))
            elif day in calendar:
                out.append((*place, day, value, "carried"))
    return out, unknown


def test_repair_base(spark, tables, cleaned):
    expected, unknown = repaired(cleaned)
    assert_same_bag(spark_rows(jobs.repair_base(spark, tables)), expected)
    run = rebuild.current_run(spark, output_dir(spark, "repaired"))
    assert_same_bag(spark_rows(spark.read.parquet(f"{run}/quarantine")), unknown)
    assert spark.read.parquet(f"{run}/country_table").where("country_region = 'World'").count() == 1


def feed_counts(tables, kind):
    """Counts by (level, area, day) and feed."""
    out = defaultdict(Counter)
    for record in brute_ingest.judge(*brute_ingest.load(tables, kind)).values():
        for country, province, _, day, count in brute_ingest.base_rows({0: record}):
            if country is not None:
                out["country", country, day][record["feed"]] += count or 0
            if country == "US" and province is not None:
                out["locale", province, day][record["feed"]] += count or 0
    return out


def test_merge_feeds(spark, tables):
    main, relay = feed_counts(tables, "report"), feed_counts(tables, "relay")
    expected = [(*key, sum(feeds.values()), "main") for key, feeds in main.items()]
    known = {(level, area.strip(), day) for level, area, day in main}
    expected += [(level, area, day, max(feeds.values()), "relay") for (level, area, day), feeds in relay.items() if (level, area.strip(), day) not in known]
    assert {source for *_, source in expected} == {"main", "relay"}
    assert_same_bag(spark_rows(jobs.merge_feeds(spark, tables)), expected)
    run = rebuild.current_run(spark, output_dir(spark, "merged_feeds"))
    last = max(day for _, _, day, *_ in expected)
    world = spark.read.parquet(f"{run}/country_table").where("country_region = 'World'").first()
    assert world.current_day == sum(count for level, _, day, count, _ in expected if level == "country" and day == last)
    files = spark.read.parquet(f"{run}/file_verdicts").groupBy("source").count().collect()
    assert {r.source: r["count"] for r in files} == {kind: len(brute_ingest.load(tables, t)[0]) for kind, t in (("main", "report"), ("relay", "relay"))}


def test_outcome_series(spark, tables):
    sums = defaultdict(lambda: defaultdict(lambda: [0, [], []]))
    for record in brute_ingest.judge(*brute_ingest.load(tables)).values():
        if record["verdict"] != "accepted":
            continue
        header = brute_ingest.split_line(record["lines"][0][1].lstrip("﻿"))[0]
        for (_, line), row in zip([x for x in record["lines"] if x[0] >= 2], record["rows"], strict=True):
            fields, country = brute_ingest.split_line(line)[0], brute_ingest.clean(row["country_region"], country=True)
            for area in [("world", "World")] + ([("country", country)] if country is not None else []):
                own = sums[area][record["day"]]
                own[0] += brute_ingest.count(row["confirmed"]) or 0
                for k, name in enumerate(("Deaths", "Recovered"), 1):
                    text = fields[header.index(name)] if name in header and header.index(name) < len(fields) else ""
                    own[k] += [int(text.split(".")[0])] if re.fullmatch(r"-?[0-9]+(\.0*)?", text) else []
    expected = []
    for area, days in sums.items():
        order = sorted(days)
        deaths = [sum(days[d][1]) if days[d][1] else None for d in order]
        for i, day in enumerate(order):
            confirmed, own, healed = days[day][0], deaths[i], sum(days[day][2]) if days[day][2] else None
            active = None if own is None or healed is None else confirmed - own - healed
            changes = [None if i < n or own is None or deaths[i - n] is None else own - deaths[i - n] for n in (1, 7)]
            expected.append((*area, day, confirmed, own, healed, active, own / confirmed if own is not None and confirmed else None, *changes))
    assert_same_bag(spark_rows(jobs.outcome_series(spark, tables)), expected)
