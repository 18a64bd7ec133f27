"""Growth alerts from a stream, against a plain-Python walk over the landings."""

from __future__ import annotations

import datetime as dt
import itertools
from collections import defaultdict

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

import brute_ingest
from helpers import assert_same_bag, spark_rows
from surgeline.schemas import REPORT_FILES
from surgeline.sources.tables import report_files, report_lines
from surgeline.streaming import alerts, refresh


def factors(held: dict[str, int], files: dict[int, tuple], rows: dict[int, list]) -> tuple[dt.date | None, dict[str, float]]:
    """The latest accepted day, and the weekly growth factor of World and each country that reports on it."""
    days = defaultdict(dict)
    for file_id in held.values():
        if file_id in rows:
            counts = days[brute_ingest.name_day(files[file_id][2])[1]]
            counts.setdefault("World", 0)
            for country, _, _, _, count in rows[file_id]:
                counts["World"] += count or 0
                if country is not None:
                    counts[country] = counts.get(country, 0) + (count or 0)
    order, found = sorted(days, reverse=True), {}
    if len(order) < 15:
        return None, {}
    for area, now in days[order[0]].items():
        week, before = (days[order[i]].get(area, 0) for i in (7, 14))
        if week != before:
            factor = round(100 * ((now - week) / (week - before))) / 100
            if factor >= 0:
                found[area] = factor
    return order[0], found


def walked(files: list[tuple], lines: dict, threshold: float) -> list[tuple]:
    judged = {f[0]: brute_ingest.judge([f], {f[0]: lines.get(f[0], [])}) for f in files}
    rows = {i: brute_ingest.base_rows(j) for i, j in judged.items() if j[i]["verdict"] == "accepted"}
    by_id, held, standing, out = {f[0]: f for f in files}, {}, {}, []
    for at in sorted({f[3] for f in files}):
        for file_id, _, path, _ in sorted(f for f in files if f[3] == at):
            held[path] = file_id
        as_of, found = factors(held, by_id, rows)
        for area in [a for a in standing if found.get(a, 0) < threshold]:
            raised = standing.pop(area)
            out.append((area, *raised[:2], at, raised[2]))
        for area, factor in found.items():
            if factor >= threshold:
                raised = standing.get(area, (at, as_of, factor))
                standing[area] = (*raised[:2], max(raised[2], factor))
    return out + [(area, raised, as_of, None, peak) for area, (raised, as_of, peak) in standing.items()]


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_alerts_over_two_sittings(spark, data_root, tmp_path, tables):
    """The stream stops half-way; one landing is spread over both sittings."""
    folder = f"{data_root}/{tables}"
    files, lines = report_files(spark, folder).orderBy("arrived_at", "file_id").collect(), report_lines(spark, folder)
    twin = max(i for i in range(2, len(files)) if files[i].arrived_at == files[i - 1].arrived_at)
    for part in (files[: twin // 2], files[twin // 2 : twin]), (files[twin:],):
        for rows in part:
            spark.createDataFrame(rows, REPORT_FILES).coalesce(1).write.mode("append").parquet(f"{tmp_path}/landing")
        stream = refresh.landing_stream(spark, f"{tmp_path}/landing", max_files_per_trigger=1)
        found = alerts.run_alert_stream(stream, lines, f"{tmp_path}/store", f"{tmp_path}/checkpoint")
    expected = walked(*brute_ingest.load(folder), alerts.THRESHOLD)
    assert expected
    assert_same_bag(spark_rows(found), [tuple(v.replace(tzinfo=None) if isinstance(v, dt.datetime) else v for v in row) for row in expected])


def broadcast_parts(df: DataFrame) -> list[str]:
    """The parts of a query's plan whose rows go to every executor."""
    lines, parts = df._jdf.queryExecution().executedPlan().toString().split("\n"), []
    for i, line in enumerate(lines):
        if "BroadcastExchange" in line:
            depth = line.index("BroadcastExchange")
            below = itertools.takewhile(lambda x: len(x) - len(x.lstrip(" :+-*()0123456789")) > depth, lines[i + 1 :])
            parts.append("\n".join(below))
    return parts


def test_only_files_and_landings_are_broadcast(spark, tmp_path):
    """Counts and states grow with the areas, so they must stay where they are, however small Spark takes them to be."""
    times = [dt.datetime(2020, 3, 1) + dt.timedelta(days=i) for i in range(16)]
    files = [(i, f"{i}.csv", at.date(), at, None) for i, at in enumerate(times)]
    counts = [(i, "country", f"area {k}", 2**i) for i in range(16) for k in range(50)]
    store = alerts.AlertStore(str(tmp_path))
    spark.createDataFrame(counts, "file_id long, level string, area string, confirmed long").write.parquet(store.counts)
    checks = spark.createDataFrame(files, "file_id long, path string, day date, arrived_at timestamp, problem string")
    landings = checks.select(F.col("arrived_at").alias("at"))
    states = alerts.landing_states(landings, checks, spark.read.parquet(store.counts), start=times[0].date())
    assert (parts := broadcast_parts(states)) and not any("confirmed" in part for part in parts)
    states.write.parquet(f"{store.states}/batch_id=0")
    landings.write.parquet(f"{store.landings}/batch_id=0")
    found = alerts.growth_alerts(spark, store)
    assert (parts := broadcast_parts(found)) and not any("factor" in part for part in parts)
    assert {(r.raised_at, r.cleared_at) for r in found.collect()} == {(times[14], None)} and found.count() == 50
