"""Growth alerts: which areas grow fast after each landing, and from when until when.

A landing is all files that arrive at the same time. Each micro-batch parses its own files once and
keeps their sums per area, which are few. From these it works out the state after each of its landings:
the accepted days, the three of them that the weekly growth factor compares, and every area's factor.
All landings of a batch are worked out together, so a batch may hold any number of them.

Everything a batch writes goes to folders of its own, so a batch that runs again after a stop replaces
what it wrote. If a landing is spread over batches, the last of them counts. Alerts are read from the
states, hence no stop can lose or repeat one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from surgeline.config import FOCUS_POSITIONS, START_DAY
from surgeline.functions.ratios import summary_factor
from surgeline.functions.rows import number_rows
from surgeline.operators.areas import AREA_KEYS, COUNTRY, WORLD, area_daily
from surgeline.plans.ingest import parse_once
from surgeline.plans.revisions import valid_files
from surgeline.sources import io
from surgeline.sources.reports import bounded_broadcast
from surgeline.streaming.refresh import drain, landed_lines

#: Weekly growth factor from which on an area is in alert.
THRESHOLD = 2.0
#: The days that the weekly factor compares, by position from the latest accepted one.
WEEKLY = ("current_day", "one_week_ago", "two_weeks_ago")


class AlertStore:
    """What the batches have written under one root."""

    def __init__(self, root: str):
        self.checks, self.counts, self.landings, self.states = (f"{root.rstrip('/')}/{part}" for part in ("file_checks", "area_counts", "landings", "states"))


def _covers(at: str) -> F.Column:
    """Whether what holds from ``arrived_at`` until ``replaced_at`` holds at a moment."""
    return (F.col("arrived_at") <= F.col(at)) & (F.col("replaced_at").isNull() | (F.col("replaced_at") > F.col(at)))


def _accepted_days(files: DataFrame) -> DataFrame:
    """(day, arrived_at, replaced_at) spans in which a day has an accepted file; those of a day don't overlap."""
    comes, goes = (F.struct(F.col(c).alias("at"), F.lit(sign).alias("sign")) for c, sign in (("arrived_at", 1), ("replaced_at", -1)))
    changes = files.select("day", F.inline(F.array(comes, goes))).where("at is not null").groupBy("day", "at").agg(F.sum("sign").alias("sign"))
    sweep = Window.partitionBy("day").orderBy("at")
    spans = changes.select("day", F.col("at").alias("arrived_at"), F.lead("at").over(sweep).alias("replaced_at"), F.sum("sign").over(sweep).alias("files"))
    return spans.where("files > 0").drop("files")


def landing_states(landings: DataFrame, checks: DataFrame, counts: DataFrame, threshold: float = THRESHOLD, start: dt.date = START_DAY) -> DataFrame:
    """The areas in alert after each of ``landings`` (column at): at, as_of, level, area, factor.

    ``checks`` has a row for every file landed so far, and ``counts`` its sums by area. As in the country table,
    World is always listed and a country only if it reports on the latest accepted day. With fewer accepted days
    than the table needs, nothing is in alert.
    """
    files = valid_files(checks, start)
    n_files = checks.count()
    held = landings.join(bounded_broadcast(_accepted_days(files), 2 * n_files), _covers("at"))
    position = F.row_number().over(Window.partitionBy("at").orderBy(F.desc("day")))
    positions = [FOCUS_POSITIONS[label] for label in WEEKLY]
    focus = held.select("at", "day", position.alias("position")).where(F.col("position").isin(positions))
    whole = Window.partitionBy("at")
    focus = focus.withColumns({"oldest": F.max("position").over(whole), "as_of": F.max("day").over(whole)}).where(F.col("oldest") == max(positions))

    days = io.stored(focus.join(bounded_broadcast(files, n_files), "day").where(_covers("at")).drop("day"), "landing_days")
    # The counts grow with the areas and compress well, so Spark would take them for the smaller side and send them to every executor.
    sums = counts.join(bounded_broadcast(days, days.count()), "file_id").groupBy("at", "as_of", *AREA_KEYS)
    on = {label: F.col("position") == FOCUS_POSITIONS[label] for label in WEEKLY}
    values = [F.coalesce(F.sum(F.when(when, F.col("confirmed"))), F.lit(0)).alias(label) for label, when in on.items()]
    table = sums.agg(*values, F.max(on["current_day"]).alias("reports")).where((F.col("level") == WORLD) | F.col("reports"))
    now, week, before = (F.col(label) for label in WEEKLY)
    return table.select("at", "as_of", *AREA_KEYS, summary_factor(now - week, week - before).alias("factor")).where(F.col("factor") >= threshold)


def watch_batch(batch: DataFrame, batch_id: int, lines: DataFrame, store: AlertStore, threshold: float = THRESHOLD, start: dt.date = START_DAY) -> None:
    """Add one micro-batch of landed files, and work out the state after each landing since its first."""
    n_batch = batch.count()
    if not n_batch:
        return

    def keep(rows: DataFrame, path: str) -> DataFrame:
        rows.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")
        return batch.sparkSession.read.schema(rows.schema).parquet(path).where(F.col("batch_id") <= batch_id)

    ids = bounded_broadcast(batch.select("file_id").distinct(), n_batch)
    rows, checks = parse_once(batch, landed_lines(lines, ids), start)
    checks = keep(checks, store.checks)
    counts = keep(area_daily(rows, [WORLD, COUNTRY], clean=False, keys=["file_id"]).select("file_id", *AREA_KEYS, "confirmed"), store.counts)
    first = batch.agg(F.min("arrived_at")).scalar()
    landings = checks.where(F.col("arrived_at") >= first).select(F.col("arrived_at").alias("at")).distinct()
    landings.write.mode("overwrite").parquet(f"{store.landings}/batch_id={batch_id}")
    keep(landing_states(landings, checks, counts, threshold, start), store.states)


def growth_alerts(spark: SparkSession, store: AlertStore) -> DataFrame:
    """A row for each area and longest run of successive landings in alert; ``cleared_at`` is null while it lasts."""
    landings = spark.read.parquet(store.landings).groupBy("at").agg(F.max("batch_id").alias("batch_id"))
    landings = number_rows(landings, [F.col("at")], name="landing")
    states = spark.read.parquet(store.states).join(bounded_broadcast(landings, landings.count()), ["at", "batch_id"])
    run = F.col("landing") - F.row_number().over(Window.partitionBy(*AREA_KEYS).orderBy("landing"))
    alerts = states.withColumn("run", run).groupBy(*AREA_KEYS, "run").agg(
        F.min("at").alias("raised_at"), F.min_by("as_of", "at").alias("as_of"), F.max("factor").alias("peak_factor"), (F.max("landing") + 1).alias("landing")
    )
    after = landings.select("landing", F.col("at").alias("cleared_at"))
    return alerts.join(after, "landing", "left").select(F.col("area").alias("country_region"), "raised_at", "as_of", "cleared_at", "peak_factor")


def run_alert_stream(landings: DataFrame, lines: DataFrame, root: str, checkpoint: str, threshold: float = THRESHOLD) -> DataFrame:
    """Go through the landings available by now, and return all alerts so far."""
    store = AlertStore(root)
    drain(landings, lambda batch, batch_id: watch_batch(batch, batch_id, lines, store, threshold), checkpoint)
    return growth_alerts(landings.sparkSession, store)
