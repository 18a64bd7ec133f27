"""Regional hotspots against plain Python that compares all places of a day."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter, defaultdict

import numpy as np
import pytest

import brute_ingest
from surgeline import jobs
from surgeline.operators import hotspots

DAY = dt.timedelta(1)


def kilometres(a, b) -> float:
    (p, q), (r, s) = (map(math.radians, x) for x in (a, b))
    h = math.sin((r - p) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((s - q) / 2) ** 2
    return 2 * 6371 * math.asin(min(1, math.sqrt(h)))


def groups(spots: dict, radius: float) -> set[frozenset]:
    left, found = set(spots), set()
    while left:
        group, edge = set(), {left.pop()}
        while edge:
            group |= edge
            edge = {y for y in left if any(kilometres(spots[x], spots[y]) <= radius for x in edge)}
            left -= edge
        found.add(frozenset(group))
    return found


def number(text, limit):
    try:
        return float(text) if abs(float(text)) <= limit else None
    except (TypeError, ValueError):
        return None


def rising(tables: str):
    """For each day, the new cases and position of each place in which they rise."""
    rows, spots = defaultdict(set), defaultdict(list)
    for record in brute_ingest.verdicts(tables).values():
        if record["verdict"] != "accepted":
            continue
        header = brute_ingest.split_line(record["lines"][0][1].lstrip("﻿"))[0]
        at = [next((header.index(n) for n in names if n in header), None) for names in (("Lat", "Latitude"), ("Long_", "Longitude"))]
        for (_, line), (*place, day, count) in zip(record["lines"][1:], brute_ingest.base_rows({0: record}), strict=True):
            fields = brute_ingest.split_line(line)[0]
            spot = [number(fields[i], limit) if i is not None and i < len(fields) else None for i, limit in zip(at, (90, 180), strict=True)]
            rows[tuple(place), day].add(count)
            if None not in spot:
                spots[tuple(place), day].append(tuple(spot))
    new, last = defaultdict(dict), {}
    for place, day in sorted(rows, key=lambda k: k[1]):
        counts = [c for c in rows[place, day] if c is not None]
        if counts:
            new[place][day] = sum(counts) - last.get(place, sum(counts))
            last[place] = sum(counts)
    out = defaultdict(dict)
    for place, day in rows:
        week, before = (sum(new[place].get(day - (k + i) * DAY, 0) for i in range(7)) for k in (0, 7))
        if place[0] is not None and week > before and spots[place, day]:
            out[day][place] = week, max(spots[place, day])
    return out


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_hotspots(spark, data_root, tables):
    found, expected = defaultdict(dict), rising(f"{data_root}/{tables}")
    for r in jobs.regional_hotspots(spark, f"{data_root}/{tables}").collect():
        found[r.day][r.country_region, r.province_state, r.admin2] = r
    assert found.keys() == expected.keys() and found
    for day, places in expected.items():
        own = found[day]
        assert {p: r.new_week for p, r in own.items()} == {p: week for p, (week, _) in places.items()}
        together = defaultdict(set)
        for place, r in own.items():
            together[r.hotspot].add(place)
        assert {frozenset(g) for g in together.values()} == groups({p: spot for p, (_, spot) in places.items()}, 1000)
        for group in together.values():
            assert {(own[p].places, own[p].hotspot_new) for p in group} == {(len(group), sum(places[p][0] for p in group))}


@pytest.mark.parametrize("radius", [0, 50, 700, 3000, 30000])
def test_links_over_poles_and_the_date_line(radius):
    random = np.random.default_rng(3)
    latitude, longitude = np.append(random.uniform(-90, 90, 150), [90, 89, 10, 10, 10]), np.append(random.uniform(-180, 180, 150), [0, 180, -180, 180, 179.9])
    linked, spots = hotspots.linked_places(latitude, longitude, radius), dict(enumerate(zip(latitude, longitude, strict=True)))
    sizes = Counter(len(g) for g in groups(spots, max(radius, 1e-6)))
    assert Counter(Counter(linked.tolist()).values()) == sizes
