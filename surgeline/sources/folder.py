"""Daily report files in a folder, as the two tables that the ingest reads."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

_FILES = "uri string, path string, n_bytes long, arrived_at timestamp"


def list_files(spark: SparkSession, folder: str, suffix: str = ".csv") -> DataFrame:
    """All files at any depth whose name ends in ``suffix``, however they and their folders are named.

    Spark's own readers pass over names that start with a dot or an underscore, and over empty files.
    The driver walks the folder, which holds a file for each feed and day.
    """
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    found, rows = path.getFileSystem(spark._jsc.hadoopConfiguration()).listFiles(path, True), []
    while found.hasNext():
        status = found.next()
        uri = status.getPath().toUri()
        if uri.getPath().endswith(suffix):
            changed = dt.datetime.fromtimestamp(status.getModificationTime() / 1000, dt.timezone.utc)
            rows.append((uri.toString(), uri.getPath(), status.getLen(), changed))
    return spark.createDataFrame(rows, _FILES)


def _file_id(uri: Column) -> Column:
    """A hash of the file's address. Addresses of local files come with one slash or three."""
    return F.xxhash64(F.regexp_replace(uri, "^file:/+", "/"))


def report_tables(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """(files, lines) of all CSV files at any depth of ``folder``.

    A file's id is a hash of its address, and it arrived when it was last changed. Lines end with a line feed,
    and a carriage return before it is dropped. They are numbered within each block that a task reads and
    shifted by the lines of the blocks before, so one huge file is still read by many tasks.
    """
    found = list_files(spark, folder)
    files = found.select(_file_id(F.col("uri")).alias("file_id"), F.lit("folder").alias("feed"), "path", "n_bytes", "arrived_at")
    scheme = re.match(r"[a-z0-9]+://[^/]*", folder)
    named = [re.sub(r"([\\{}\[\]*?])", r"\\\1", row.path) for row in found.where("n_bytes > 0").select("path").collect()]
    if not named:
        return files, spark.createDataFrame([], "file_id long, line_no int, line string")
    text = spark.read.option("lineSep", "\n").text([(scheme[0] if scheme else "") + path for path in named]).select(
        _file_id(F.col("_metadata.file_path")).alias("file_id"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("place"),
        F.regexp_replace("value", r"\r\z", "").alias("line"),
    )
    sizes = text.groupBy("file_id", "block").agg(F.min("place").alias("first"), F.count("*").alias("n"))
    before = Window.partitionBy("file_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    shifts = sizes.withColumn("shift", F.coalesce(F.sum("n").over(before), F.lit(0))).select("file_id", "block", "first", "shift")
    numbered = text.join(shifts, ["file_id", "block"])
    line_no = (F.col("place") - F.col("first") + F.col("shift") + 1).cast("int")
    return files, numbered.select("file_id", line_no.alias("line_no"), "line")
