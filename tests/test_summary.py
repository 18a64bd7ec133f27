"""Summary tables on the hand-built panel and against DuckDB on the shared tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from helpers import assert_same_bag, duck_rows, spark_rows
from panels import EDGE_COUNTRY_TABLE, EDGE_LOCALE_TABLE, edge_panel
from surgeline.operators import summary
from surgeline.sources.tables import case_counts

PICK = (
    "peak_new",
    "since_peak_new",
    "current_day",
    "previous_day",
    "two_days_ago",
    "one_week_ago",
    "two_weeks_ago",
    "growth_rate",
    "growth_factor",
    "growth_rate_week",
    "growth_factor_week",
)


def test_country_table_edge_panel(spark):
    table = summary.country_table(edge_panel(spark))
    got = spark_rows(table.select("country_region", *PICK))
    assert_same_bag(got, EDGE_COUNTRY_TABLE)
    currents = [r.current_day for r in table.collect()]
    assert currents == sorted(currents, reverse=True)


def test_locale_table_edge_panel(spark):
    table = summary.locale_table(edge_panel(spark))
    assert_same_bag(spark_rows(table.select("locale", *PICK)), EDGE_LOCALE_TABLE)


def test_focus_days_are_positions(spark):
    days = summary.focus_days(edge_panel(spark).select("day"))
    got = {r.label: (r.position, r.day.isoformat()) for r in days.collect()}
    assert got == {
        "current_day": (1, "2020-03-17"),
        "previous_day": (2, "2020-03-16"),
        "two_days_ago": (3, "2020-03-15"),
        "one_week_ago": (8, "2020-03-09"),
        "two_weeks_ago": (15, "2020-03-02"),
    }


def test_short_history_fails_clearly(spark):
    short = edge_panel(spark).where(F.col("day") > "2020-03-05")
    with pytest.raises(Exception, match="at least 15 distinct days"):
        summary.country_table(short).collect()


def test_country_table_matches_sql(spark, sf_mid):
    got = spark_rows(summary.country_table(case_counts(spark, sf_mid)))
    assert_same_bag(got, duck_rows(summary.COUNTRY_TABLE_SQL, sf_mid))


def test_locale_table_matches_sql(spark, sf_mid):
    got = spark_rows(summary.locale_table(case_counts(spark, sf_mid)))
    assert_same_bag(got, duck_rows(summary.LOCALE_TABLE_SQL, sf_mid))
