"""Readers of the input tables, always with explicit schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from surgeline import schemas

_SCHEMAS = {
    "case_counts": schemas.BASE,
    "report_files": schemas.REPORT_FILES,
    "report_lines": schemas.REPORT_LINES,
    "area_searches": schemas.AREA_SEARCHES,
    "relay_files": schemas.REPORT_FILES,
    "relay_lines": schemas.REPORT_LINES,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of ``tables_dir`` with its fixed schema."""
    reader = spark.read
    if name in _SCHEMAS:
        reader = reader.schema(_SCHEMAS[name])
    return reader.parquet(table_path(tables_dir, name))


def case_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "case_counts")


def report_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "report_files")


def report_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "report_lines")


def area_searches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "area_searches")


def relay_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "relay_files")


def relay_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "relay_lines")
