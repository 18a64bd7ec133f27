"""Explicit schemas of the input tables and of the published outputs."""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, kind, True) for name, kind in fields])


BASE = _schema(
    ("country_region", StringType()),
    ("province_state", StringType()),
    ("admin2", StringType()),
    ("day", DateType()),
    ("confirmed", LongType()),
)

REPORT_FILES = _schema(
    ("file_id", LongType()),
    ("feed", StringType()),
    ("path", StringType()),
    ("n_bytes", LongType()),
    ("arrived_at", TimestampType()),
)

REPORT_LINES = _schema(
    ("file_id", LongType()),
    ("line_no", IntegerType()),
    ("line", StringType()),
)

AREA_SEARCHES = _schema(
    ("search_id", LongType()),
    ("scope", StringType()),
    ("term", StringType()),
    ("searched_at", TimestampType()),
)

SUMMARY_COUNTS = (
    "peak_new",
    "since_peak_new",
    "current_day",
    "previous_day",
    "two_days_ago",
    "one_week_ago",
    "two_weeks_ago",
    "new_cases",
    "new_prev",
    "new_week",
    "new_week_prev",
)
SUMMARY_RATIOS = ("growth_rate", "growth_factor", "growth_rate_week", "growth_factor_week")
SUMMARY_COLUMNS = SUMMARY_COUNTS + SUMMARY_RATIOS


def summary_schema(key: str) -> StructType:
    """Schema of a published summary table whose key column is ``key``."""
    return _schema(
        (key, StringType()),
        *[(c, LongType()) for c in SUMMARY_COUNTS],
        *[(c, DoubleType()) for c in SUMMARY_RATIOS],
    )


ACCELERATION_COUNTS = (
    "peak_new",
    "since_peak_new",
    "current_day",
    "previous_day",
    "two_days_ago",
    "three_days_ago",
    "five_days_ago",
    "ten_days_ago",
    "fifteen_days_ago",
    "new",
    "new_prev",
    "new_prev_prev",
    "new_5",
    "new_5_prev",
    "new_5_prev_prev",
)
ACCELERATION_RATIOS = (
    "growth_rate",
    "growth_rate_prev",
    "growth_factor",
    "growth_rate_5",
    "growth_rate_5_prev",
    "growth_factor_5",
)

GROWTH_SERIES = _schema(
    ("breakdown", StringType()),
    ("area", StringType()),
    ("day", DateType()),
    ("confirmed", LongType()),
    ("new", LongType()),
    ("growth_rate", DoubleType()),
    ("new_weekly", LongType()),
    ("growth_rate_weekly", DoubleType()),
)

CHART_POINTS = _schema(
    ("breakdown", StringType()),
    ("area", StringType()),
    ("metric", StringType()),
    ("title", StringType()),
    ("day", DateType()),
    ("value", DoubleType()),
)
