"""Consecutive row numbers in a global order without a single-task window."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from surgeline.config import output_root

_ROW_BITS = 33


def number_rows(df: DataFrame, order: Sequence[Column], first: int = 1, name: str = "row_no") -> DataFrame:
    """Adds ``name``: 1-based (or ``first``-based) position in ``order``.

    The frame is range-sorted and checkpointed so that its partitioning is
    fixed; each partition then counts its rows, a prefix sum over the small
    per-partition counts gives offsets, and every row adds its offset to its
    index inside the partition. No task ever sees more than its own partition.
    The order should be total for the numbering to be reproducible.
    """
    output_root(df.sparkSession)
    sorted_rows = df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id()).checkpoint()
    part = F.shiftright(F.col("_mid"), _ROW_BITS)
    local = F.col("_mid") - F.shiftleft(part, _ROW_BITS)
    counts = sorted_rows.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"),
    )
    return (
        sorted_rows.withColumn("_part", part)
        .join(F.broadcast(offsets), "_part")
        .withColumn(name, F.coalesce(F.col("_offset"), F.lit(0)) + local + F.lit(first))
        .drop("_mid", "_part", "_offset")
    )
