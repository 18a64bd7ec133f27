"""How a streamed batch finds the lines of its files."""

from __future__ import annotations

from pyspark.sql import functions as F

from surgeline.streaming.refresh import landed_lines


def test_a_batch_deals_out_its_lines_evenly(spark):
    """All lines lie in one part; copies of a line stay, and other files' lines are left out."""
    lines = spark.range(200_000, numPartitions=1).select(
        (F.col("id") % 4).alias("file_id"), (F.col("id") / 8).cast("int").alias("line_no"), F.sha2(F.col("id").cast("string"), 256).alias("line")
    )
    lines = lines.unionByName(lines.where("line_no < 10")).coalesce(1)
    ids = spark.createDataFrame([(1,), (2,), (3,)], "file_id long")
    found = landed_lines(lines, ids)
    assert found.exceptAll(lines.where("file_id > 0")).count() == 0 == lines.where("file_id > 0").exceptAll(found).count()
    parts = [r["count"] for r in found.groupBy(F.input_file_name()).count().collect()]
    assert max(parts) <= sum(parts) / 2
