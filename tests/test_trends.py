"""Smoothing, forecasts, phases and stages, worked out by hand or in plain Python."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import defaultdict

import pytest

from surgeline import jobs

DAY = dt.timedelta(1)
FIRST = dt.date(2020, 3, 1)


def panel(spark, counts: dict[str, dict[int, int]]):
    """A base with one country row per named day, counted from the first."""
    rows = [(name, None, None, FIRST + n * DAY, c) for name, days in counts.items() for n, c in days.items()]
    return spark.createDataFrame(rows, "country_region string, province_state string, admin2 string, day date, confirmed long")


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def history(request, spark, data_root):
    """Tables folder, and each area's counts by day."""
    tables, areas = f"{data_root}/{request.param}", defaultdict(dict)
    for level, area, day, count, _ in jobs.daily_new(spark, tables).collect():
        areas[level, area][day] = count
    return tables, areas


def close(a, b) -> bool:
    return a is b is None or (a is not None and b is not None and math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9))


def test_smoothed_series(spark, history):
    tables, areas = history
    found = {(r.level, r.area, r.day): r for r in jobs.smoothed_series(spark, tables).collect()}
    n = 0
    for area, counts in areas.items():
        days, new = sorted(counts), {}
        for a, b in zip(days, days[1:], strict=False):
            new |= {a + k * DAY: (counts[b] - counts[a]) / (b - a).days for k in range(1, (b - a).days + 1)}
        for k in range((days[-1] - days[0]).days + 1):
            day = days[0] + k * DAY
            row, week = found[(*area, day)], [new.get(day - i * DAY) for i in range(7)]
            assert row.confirmed == counts.get(day) and close(row.new, new.get(day))
            assert close(row.new_average, None if None in week else sum(week) / 7)
            n += 1
    assert n == len(found)


def test_growth_forecast(spark, history):
    tables, areas = history
    found = jobs.growth_forecast(spark, tables).collect()
    assert len(found) == sum(map(len, areas.values()))
    for r in found:
        counts = areas[r.level, r.area]
        points = [(-k, math.log(counts[r.day - k * DAY])) for k in range(14) if counts.get(r.day - k * DAY, 0) > 0]
        factor = forecast = None
        if len(points) > 1:
            x0, y0 = (sum(c) / len(points) for c in zip(*points, strict=True))
            slope = sum((x - x0) * (y - y0) for x, y in points) / sum((x - x0) ** 2 for x, _ in points)
            factor, forecast = math.exp(slope), math.exp(y0 + slope * (7 - x0))
        actual = counts.get(r.day + 7 * DAY)
        assert close(r.daily_factor, factor) and close(r.forecast, forecast) and r.actual == actual
        assert close(r.ratio, forecast / actual if forecast is not None and actual else None)
