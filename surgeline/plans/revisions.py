"""What reports said at different times and in different feeds."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from surgeline.config import PARENT_COUNTRY, START_DAY
from surgeline.operators.areas import AREA_KEYS, COUNTRY, LOCALE, area_daily
from surgeline.plans.ingest import judged_base, parse_once
from surgeline.sources.reports import bounded_broadcast


def valid_files(checks: DataFrame, start: dt.date) -> DataFrame:
    """Files that count for some time: from when they arrive until their path lands again, if it does.

    A later landing ends an earlier one even if it is rejected itself. Files of one path that arrive together
    leave only the one with the largest id.
    """
    landings = Window.partitionBy("path").orderBy("arrived_at", "file_id")
    spans = checks.withColumn("replaced_at", F.lead("arrived_at").over(landings))
    usable = F.col("problem").isNull() & (F.col("day") >= F.lit(start))
    lasting = F.col("replaced_at").isNull() | (F.col("replaced_at") > F.col("arrived_at"))
    return spans.where(usable & lasting).select("file_id", "day", "arrived_at", "replaced_at")


def count_vintages(files: DataFrame, lines: DataFrame, start: dt.date = START_DAY) -> DataFrame:
    """What each country's count for a day was known to be, and from when until when.

    Each file adds its rows when it arrives and takes them back when its path lands again. Swept in time order,
    these changes give the count at every moment; moments without a change of the count join into one row.
    ``known_until`` is null for what is known at the end.
    """
    rows, checks = parse_once(files, lines, start)
    named = rows.where(F.col("country_region").isNotNull()).groupBy("file_id", "country_region", "day")
    sums = named.agg(F.count(F.lit(1)).alias("rows"), F.coalesce(F.sum("confirmed"), F.lit(0)).alias("confirmed"))
    spans = sums.join(bounded_broadcast(valid_files(checks, start).drop("day"), files.count()), "file_id")
    comes = F.struct(F.col("arrived_at").alias("at"), F.lit(1).alias("sign"))
    goes = F.struct(F.col("replaced_at").alias("at"), F.lit(-1).alias("sign"))
    events = spans.select("country_region", "day", "rows", "confirmed", F.inline(F.array(comes, goes))).where(F.col("at").isNotNull())
    keys = ("country_region", "day")
    changes = events.groupBy(*keys, "at").agg(*[F.sum(F.col(c) * F.col("sign")).alias(c) for c in ("rows", "confirmed")])
    sweep = Window.partitionBy(*keys).orderBy("at")
    known = changes.select(*keys, "at", F.when(F.sum("rows").over(sweep) > 0, F.sum("confirmed").over(sweep)).alias("confirmed"))
    turns = known.withColumn("before", F.lag("confirmed").over(sweep)).where(~F.col("confirmed").eqNullSafe(F.col("before")))
    spans = turns.withColumn("known_until", F.lead("at").over(sweep)).where(F.col("confirmed").isNotNull())
    revision = F.row_number().over(sweep).alias("revision")
    return spans.select(*keys, revision, F.col("at").alias("known_from"), "known_until", "confirmed")


def feed_agreement(landed: list[tuple[DataFrame, DataFrame]], parent: str = PARENT_COUNTRY) -> DataFrame:
    """The countries and parent-country locales whose count for a day differs between feeds, a row for each feed.

    ``landed`` has pairs of (files, lines), each judged by itself, so ids and paths may recur between pairs.
    Feeds that say nothing about an area that day are not compared.
    """
    bases = [judged_base(files, lines)[0] for files, lines in landed]
    base = bases[0]
    for other in bases[1:]:
        base = base.unionByName(other)
    counts = area_daily(base, [COUNTRY, LOCALE], parent, clean=False, keys=["feed"])
    same = Window.partitionBy("day", *AREA_KEYS)
    compared = counts.withColumns({"low": F.min("confirmed").over(same), "high": F.max("confirmed").over(same)})
    return compared.where(F.col("low") < F.col("high")).select("day", *AREA_KEYS, "feed", "confirmed")
