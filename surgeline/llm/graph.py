"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surgeline.llm.tables import written


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (columns a, b), the component being its smallest node.

    Alternates two steps until every node points straight at its component: each node
    hands its larger neighbours its smallest neighbour, then its smaller ones. Both add up
    minima before they shuffle, so one node may have any number of links. The number of
    rounds grows with the logarithm of the longest path.
    """
    ends = links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("component"))
    edges = written(ends.where("node > component").distinct(), "links")
    while True:
        both = edges.unionByName(edges.select(F.col("component").alias("node"), F.col("node").alias("component")))
        lowest = both.groupBy("node").agg(F.least(F.min("component"), F.col("node")).alias("low"))
        larger = both.join(lowest, "node").where("component > node").select(F.col("component").alias("node"), F.col("low").alias("component"))
        larger = larger.distinct()
        lowest = larger.groupBy("node").agg(F.min("component").alias("low"))
        rest = larger.join(lowest, "node").where("component > low").select(F.col("component").alias("node"), F.col("low").alias("component"))
        edges = written(lowest.withColumnRenamed("low", "component").unionByName(rest).distinct(), "links")
        points = edges.select("node", F.lit(1).alias("down"), F.lit(0).alias("up"))
        points = points.unionByName(edges.select(F.col("component").alias("node"), F.lit(0).alias("down"), F.lit(1).alias("up")))
        if points.groupBy("node").agg(F.sum("down").alias("down"), F.max("up").alias("up")).where("down > 1 or down = 1 and up = 1").isEmpty():
            return edges
