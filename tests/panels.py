"""Small hand-built panels with the awkward cases the rules must get right.

The names and counts are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from surgeline.schemas import BASE

# 2020-03-01 .. 2020-03-17 without 03-12: sixteen calendar days numbered 1..16.
PANEL_DAYS = [dt.date(2020, 3, d) for d in range(1, 18) if d != 12]


def _day(i: int) -> dt.date:
    return PANEL_DAYS[i - 1]


def edge_panel_rows() -> list[tuple]:
    rows = []
    for i in range(1, 17):
        rows.append(("Linear", None, None, _day(i), 10 * i))
    for i in range(1, 16):
        rows.append(("Gone", None, None, _day(i), 7))
    rows += [
        ("Gap", None, None, _day(14), 5),
        ("Gap", None, None, _day(16), 11),
        ("New", "Ship", None, _day(16), 3),
        ("Down", None, None, _day(14), 30),
        ("Down", None, None, _day(15), 20),
        ("Down", None, None, _day(16), 15),
        ("Tie", None, None, _day(14), 0),
        ("Tie", None, None, _day(15), 40),
        ("Tie", None, None, _day(16), 63),
        ("Tiny", None, None, _day(14), 0),
        ("Tiny", None, None, _day(15), 1000),
        ("Tiny", None, None, _day(16), 999),
        ("Blank", None, None, _day(15), 4),
        ("Blank", None, None, _day(16), None),
        (None, None, None, _day(16), 100),
        ("US", "Washington", "A", _day(15), 1),
        ("US", "Washington", "A", _day(16), 2),
        ("US", "Washington", "B", _day(15), 2),
        ("US", "Washington", "B", _day(16), 4),
        ("US", "Ship", None, _day(16), 2),
        ("US", "France", None, _day(16), 1),
        ("US", None, None, _day(16), 1),
    ]
    return rows


def edge_panel(spark):
    return spark.createDataFrame(edge_panel_rows(), BASE)


# Expected country table: area, peak_new, since_peak_new, current_day, previous_day,
# two_days_ago, one_week_ago, two_weeks_ago, growth_rate, growth_factor,
# growth_rate_week, growth_factor_week.
EDGE_COUNTRY_TABLE = [
    ("World", 1042, 1, 1361, 1224, 182, 97, 27, 0.11, 0.13, 13.03, 18.06),
    ("Tiny", 1000, 1, 999, 1000, 0, 0, 0, 0.0, 0.0, None, None),
    ("Linear", 10, 15, 160, 150, 140, 90, 20, 0.07, 1.0, 0.78, 1.0),
    ("Tie", 40, 1, 63, 40, 0, 0, 0, 0.57, 0.57, None, None),
    ("Down", -5, 0, 15, 20, 30, 0, 0, -0.25, 0.5, None, None),
    ("Gap", 6, 0, 11, 0, 5, 0, 0, None, None, None, None),
    ("US", 7, 0, 10, 3, 0, 0, 0, 2.33, 2.33, None, None),
    ("New", None, None, 3, 0, 0, 0, 0, None, None, None, None),
    ("Blank", -4, 0, 0, 4, 0, 0, 0, -1.0, None, None, None),
]

EDGE_LOCALE_TABLE = [
    ("Washington", 3, 0, 6, 3, 0, 0, 0, 1.0, 1.0, None, None),
    ("Ship", None, None, 2, 0, 0, 0, 0, None, None, None, None),
]
