"""Growth series and chart points on the hand-built panel."""

from __future__ import annotations

import datetime as dt
import math

from panels import edge_panel
from surgeline.operators import quality, series, summary


def _series(spark):
    return {(r.breakdown, r.area, r.day): r for r in series.growth_series(edge_panel(spark)).collect()}


def test_locale_series_sum_across_countries(spark):
    rows = _series(spark)
    assert rows[("locale", "Ship", dt.date(2020, 3, 17))].confirmed == 5
    assert any(k[:2] == ("locale", "France") for k in rows)
    assert not any(k[1] == "Gone" for k in rows)


def test_infinite_rate_kept(spark):
    rows = _series(spark)
    assert math.isinf(rows[("country", "Tie", dt.date(2020, 3, 16))].growth_rate)
    assert rows[("country", "Tie", dt.date(2020, 3, 16))].growth_rate > 0


def test_chart_point_counts(spark):
    points = series.chart_points(series.growth_series(edge_panel(spark)))
    linear = points.where("breakdown = 'country' AND area = 'Linear'").groupBy("metric").count().collect()
    counts = {r.metric: r["count"] for r in linear}
    assert counts == {"Confirmed": 16, "new": 16, "new_weekly": 16, "growth_rate": 13, "growth_rate_weekly": 13}


def test_scoped_locale_series_counts_us_rows_only(spark):
    rows = {(r.area, r.day): r for r in series.locale_series_scoped(edge_panel(spark)).collect()}
    assert rows[("Ship", dt.date(2020, 3, 17))].confirmed == 2


def test_gaps_and_lags(spark):
    panel = edge_panel(spark)
    gaps = {(r.area, r.day, r.gap_position) for r in quality.reporting_gaps(panel).collect()}
    assert ("Gap", dt.date(2020, 3, 16), 1) in gaps
    new = {(r.area, r.day): r.new for r in series.daily_new(panel).collect()}
    assert new[("Gap", dt.date(2020, 3, 17))] == 6
    assert new[("Gap", dt.date(2020, 3, 15))] is None


def test_history_ends_with_the_current_table(spark):
    panel = edge_panel(spark)
    history = summary.country_table_history(panel)
    last = history.where("as_of = DATE'2020-03-17'").drop("as_of")
    assert sorted(map(tuple, last.collect())) == sorted(map(tuple, summary.country_table(panel).collect()))
    assert history.select("as_of").distinct().count() == 2
