"""Sinks and readers: published CSV tables, the stored base, per-area chart data.

CSV output keeps names intact: no trimming, '"' quoting with doubled quotes
only where a field needs it, null as an empty field. Doubles are written as
their shortest exact text, so a read-back gives the same values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from surgeline import schemas
from surgeline.config import fresh_dir
from surgeline.functions.text import double_text
from surgeline.sources.reports import ACCEPTED, bounded_broadcast

CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def as_text_columns(df: DataFrame) -> DataFrame:
    """Every column as text: doubles in shortest exact form with a decimal point."""
    kinds = dict(df.dtypes)
    return df.select(
        *[
            (double_text(F.col(c)) if kinds[c] == "double" else F.col(c).cast("string")).alias(c)
            for c in df.columns
        ]
    )


def write_csv(df: DataFrame, path: str, single_file: bool = False, order: Sequence[Column | str] = ()) -> None:
    """Overwrite ``path`` with a headered CSV folder.

    ``single_file`` writes one part file, sorted by the columns in ``order``; use it only
    for tables bounded by the number of areas, such as the summaries.
    """
    if single_file:
        df = df.repartition(1).sortWithinPartitions(*order)
    out = as_text_columns(df)
    out.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


# On read, only an unquoted empty field is null; a quoted empty field ("") stays
# an empty string. The reader's null marker is therefore a character that never
# occurs in the data, which univocity substitutes for unquoted empty fields.
CSV_READ_OPTIONS = {**CSV_OPTIONS, "nullValue": "\u0000"}


def read_csv(spark: SparkSession, path: str, schema) -> DataFrame:
    return spark.read.schema(schema).options(**CSV_READ_OPTIONS).csv(path)


def publish_summary_csv(country: DataFrame, locale: DataFrame, out_dir: str) -> DataFrame:
    """Write country_table.csv and locale_table.csv; return their lines with a breakdown.

    Each table is written as one file with the header first and rows by
    current count descending.
    """
    spark = country.sparkSession
    written = []
    for breakdown, table in (("country", country), ("locale", locale)):
        path = f"{out_dir}/{breakdown}_table.csv"
        key = "country_region" if breakdown == "country" else "locale"
        write_csv(table, path, single_file=True, order=[F.desc("current_day"), F.asc(key)])
        written.append(spark.read.text(path).select(F.lit(breakdown).alias("breakdown"), F.col("value").alias("line")))
    return written[0].unionByName(written[1])


def read_summary(spark: SparkSession, out_dir: str, breakdown: str) -> DataFrame:
    key = "country_region" if breakdown == "country" else "locale"
    return read_csv(spark, f"{out_dir}/{breakdown}_table.csv", schemas.summary_schema(key))


def scan_summary(spark: SparkSession, out_dir: str) -> DataFrame:
    """Both published tables read back with their schemas, key renamed to ``area``."""
    parts = []
    for breakdown, key in (("country", "country_region"), ("locale", "locale")):
        table = read_summary(spark, out_dir, breakdown)
        parts.append(
            table.select(F.lit(breakdown).alias("breakdown"), F.col(key).alias("area"), *schemas.SUMMARY_COLUMNS)
        )
    return parts[0].unionByName(parts[1])


def write_base(base: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Overwrite a stored base table (CSV with a header, or Parquet)."""
    if fmt == "csv":
        write_csv(base, path)
    else:
        base.write.mode("overwrite").parquet(path)


def scan_base(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read a stored base table with the fixed base schema."""
    if fmt == "csv":
        return read_csv(spark, path, schemas.BASE)
    return spark.read.schema(schemas.BASE).parquet(path)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder under the shared output root and read it back, so that it is computed once."""
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


# Parsed rows of the ingest: those of each batch of landed files under a folder of their own, by day.


def batch_folder(path: str, batch: int) -> str:
    """Where the parsed rows of one batch of landed files lie."""
    return f"{path}/batch={batch}"


def write_file_rows(rows: DataFrame, path: str, batch: int) -> None:
    """Write the rows of one batch of landed files, by day; writing it again replaces only its own rows."""
    _by_day(rows.drop("line_no")).mode("overwrite").parquet(batch_folder(path, batch))


def _by_day(rows: DataFrame) -> DataFrameWriter:
    """A writer of one folder per day. The adaptive planner splits a day that is too large for one task."""
    return rows.hint("rebalance", "day").write.partitionBy("day")


# Stored rows of the ingest: base columns, verdict evidence, and the file's id.
STORED_ROWS = StructType(
    [
        *schemas.BASE.fields,
        StructField("too_many", BooleanType(), True),
        StructField("unclosed", BooleanType(), True),
        StructField("bad_count", BooleanType(), True),
        StructField("file_id", LongType(), True),
    ]
)


def read_stored_rows(spark: SparkSession, path: str) -> DataFrame:
    """Every stored row, accepted or not, with an explicit schema (no inference pass)."""
    return spark.read.schema(STORED_ROWS).parquet(path)


def read_file_rows(spark: SparkSession, path: str, verdicts: DataFrame, file_bound: int) -> DataFrame:
    """Parsed rows of the files whose verdict is accepted, as base rows.

    A revised landing supersedes its path's earlier file, whose rows stay on disk but
    are no longer taken. Rows lie by day, so a join with some days reads only these.
    """
    stored = read_stored_rows(spark, path)
    accepted = verdicts.where(F.col("verdict") == ACCEPTED).select("file_id")
    kept = stored.join(bounded_broadcast(accepted, file_bound), "file_id", "left_semi")
    return kept.select(*schemas.BASE.fieldNames())


def write_days(rows: DataFrame, path: str) -> DataFrame:
    """Write rows under ``day=`` folders of a new path, and read them back."""
    _by_day(rows).parquet(path)
    return read_days(rows.sparkSession, path, rows.schema)


def replace_days(spark: SparkSession, rows: DataFrame, days: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` on the given days under ``day=`` folders, replacing these days only.

    A day that has no row left gets an empty file in place of its old ones.
    """
    days = days.select("day").distinct()
    mine = rows.join(F.broadcast(days), "day", "left_semi").select(*rows.columns)
    _by_day(mine).mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(path)
    emptied = days.join(mine.select("day").distinct(), "day", "left_anti").collect()
    for row in emptied:  # days of the calendar, so few
        mine.drop("day").limit(0).write.mode("overwrite").parquet(f"{path}/day={row.day}")
    return read_days(spark, path, rows.schema)


def read_days(spark: SparkSession, path: str, schema: StructType = schemas.BASE) -> DataFrame:
    """A table stored by day, with its columns in order; by default a base."""
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def write_area_folders(points: DataFrame, out_dir: str) -> None:
    """Write chart points into one folder per (breakdown, area).

    Folder names carry the breakdown and a SHA-256 of the area name, so any
    name (long, numeric-looking, with commas or non-ASCII letters) makes a
    valid path; the files keep breakdown and area as ordinary string columns,
    so one folder read with the chart-point schema gives exactly that area.
    """
    keyed = points.withColumns(
        {"folder_breakdown": F.col("breakdown"), "folder_area": F.sha2(F.col("area"), 256)}
    )
    (
        keyed.repartition("folder_breakdown", "folder_area")
        .write.mode("overwrite")
        .partitionBy("folder_breakdown", "folder_area")
        .parquet(out_dir)
    )


def write_series_by_area(points: DataFrame, out_dir: str) -> DataFrame:
    """Write chart points into one folder per (breakdown, area); return points per area."""
    write_area_folders(points, out_dir)
    written = points.sparkSession.read.schema(schemas.CHART_POINTS).parquet(out_dir)
    return written.groupBy("breakdown", "area").agg(F.count(F.lit(1)).cast("bigint").alias("points"))


def area_folder(out_dir: str, breakdown: str, area: str) -> str:
    """Folder holding one area's chart points."""
    import hashlib

    digest = hashlib.sha256(area.encode("utf-8")).hexdigest()
    return f"{out_dir}/folder_breakdown={breakdown}/folder_area={digest}"
