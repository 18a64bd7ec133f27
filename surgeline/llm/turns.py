"""The order of turns within conversations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Characters of a role and of a text that order turns of the same number.
ORDER_CHARS = 64


def in_order(turns: DataFrame) -> DataFrame:
    """conv_id, turn, role and text, ordered by conversation and turn over all partitions, nulls first.

    Turns of the same number are ordered by the start of their role and text, then by a hash of both.
    A conversation may run over several partitions. The driver only sees samples of the short keys.
    """
    start = [F.left(c, F.lit(ORDER_CHARS)).alias(f"{c}_start") for c in ("role", "text")]
    keyed = turns.select(F.col("conv_id").cast("long").alias("conv_id"), "turn", "role", "text", *start, F.xxhash64("role", "text").alias("rest"))
    keys = ["conv_id", "turn", "role_start", "text_start", "rest"]
    return keyed.repartitionByRange(*keys).sortWithinPartitions(*keys).select("conv_id", "turn", "role", "text")
