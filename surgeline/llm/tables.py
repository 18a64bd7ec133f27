"""Reading the text tables, and cutting lineage by writing a table and reading it back."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from surgeline.config import fresh_dir
from surgeline.sources.tables import table_path


#: Most documents that Spark hands to a Python worker at once. Documents are long, so the usual
#: 10,000 would fill a worker's memory.
BATCH_DOCUMENTS = 1000
_BATCH_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A text table; from now on the session also keeps its batches small."""
    if not 0 < int(spark.conf.get(_BATCH_SETTING)) <= BATCH_DOCUMENTS:
        spark.conf.set(_BATCH_SETTING, BATCH_DOCUMENTS)
    return spark.read.parquet(table_path(tables_dir, name))


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder under the shared output root and read it back.

    The result survives lost executors, and the planner knows its size.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def column_or_null(df: DataFrame, name: str, kind: str) -> Column:
    """A column of ``df``, or typed nulls where it has none of that name."""
    return F.col(name) if name in df.columns else F.lit(None).cast(kind)
