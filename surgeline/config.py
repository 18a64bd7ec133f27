"""Fixed rules of the growth analytics, and where jobs keep their outputs.

The values below are the defaults every operator takes as keyword arguments,
so a different feed (another parent country, other exclusions) only changes
arguments, never code.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import SparkSession

# First day for which daily report files exist.
START_DAY = dt.date(2020, 1, 22)

# The one country whose provinces form the locale level of the tables.
PARENT_COUNTRY = "US"

# Country names rewritten before grouping: the one alias of the feed.
COUNTRY_ALIASES = {"Mainland China": "China"}

# Locale names removed from the finished locale table.
EXCLUDED_LOCALES = ("France", "Netherlands", "United Kingdom", "Denmark")

# Separator inside names, and what it is replaced with.
NAME_SEPARATOR = ", "
NAME_SEPARATOR_REPLACEMENT = " - "

# Focus days of the summary tables: label and position from the latest day.
FOCUS_POSITIONS = {
    "current_day": 1,
    "previous_day": 2,
    "two_days_ago": 3,
    "one_week_ago": 8,
    "two_weeks_ago": 15,
}

# Anchors of the older acceleration layout: label and position from the latest day.
ACCELERATION_POSITIONS = {
    "current_day": 1,
    "previous_day": 2,
    "two_days_ago": 3,
    "three_days_ago": 4,
    "five_days_ago": 6,
    "ten_days_ago": 11,
    "fifteen_days_ago": 16,
}

# Chart metrics in chart order, with their titles.
CHART_TITLES = {
    "Confirmed": "Confirmed Cases",
    "new": "Daily New Cases",
    "new_weekly": "New Cases Last 7 Days",
    "growth_rate": "Daily Growth Rate",
    "growth_rate_weekly": "Weekly Growth Rate",
}

# Metrics whose charts show only the trailing days below.
RATE_METRICS = ("growth_rate", "growth_rate_weekly")
RATE_TAIL_DAYS = 14

# Field texts that mean "no value" in a report file.
NULL_TOKENS = ("", "NA", "N/A", "NULL", "null", "NaN", "nan", "n/a")

# Header spellings of the columns the base table keeps.
HEADER_NAMES = {
    "Country/Region": "country_region",
    "Country_Region": "country_region",
    "Province/State": "province_state",
    "Province_State": "province_state",
    "Admin2": "admin2",
    "Confirmed": "confirmed",
}

# Further counts that report files carry, by the spelling of their headers.
OUTCOME_NAMES = {"Deaths": "deaths", "Recovered": "recovered"}

# Where a report line's place lies, by the spelling of the headers.
COORDINATE_NAMES = {"Lat": "latitude", "Latitude": "latitude", "Long_": "longitude", "Longitude": "longitude"}

# Largest side, in rows, that a join may broadcast.
BROADCAST_ROW_LIMIT = 2_000_000


def output_root(spark: SparkSession) -> str:
    """Shared folder for outputs and lineage cuts: the session's checkpoint folder.

    On a cluster this is the shared location named by ``spark.checkpoint.dir``,
    which must be set. Only a local session without one uses the warehouse
    folder, and registers it as the checkpoint folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.conf.get("spark.master", "local").startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = warehouse.rstrip("/") + "/_checkpoints"
        spark.sparkContext.setCheckpointDir(root)
    elif spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def output_dir(spark: SparkSession, name: str) -> str:
    """The lasting place of an output; each run adds a folder of its own there."""
    return f"{output_root(spark)}/surgeline/{name}"


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the shared output root."""
    return f"{output_root(spark)}/surgeline/{name}-{uuid.uuid4().hex}"
