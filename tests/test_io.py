"""Round trips through the sinks keep names, nulls and values intact."""

from __future__ import annotations

import csv
import io as textio
import tempfile

from pyspark.sql import functions as F

from helpers import assert_same_bag, spark_rows
from panels import edge_panel
from surgeline.functions.names import normalize_area_names
from surgeline.operators import series, summary, views
from surgeline.schemas import BASE, CHART_POINTS
from surgeline.sources import io
from surgeline.sources.tables import case_counts

# Made-up awkward names: spaces, commas, quotes, accents and a numeric-looking name.
ODD_NAMES = [
    (" Leading", "a, b", 'quote "q"', "2020-03-01", 1),
    ("Ünïcode", None, "", "2020-03-01", None),
    ("12345", "x,y", None, "2020-03-02", 3),
    ("12345", "x,y", None, "2020-03-02", 3),
]


def _scratch():
    return tempfile.mkdtemp(prefix="surgeline-io-")


def test_base_round_trips_csv_and_parquet(spark):
    rows = [(a, b, c, __import__("datetime").date.fromisoformat(d), e) for a, b, c, d, e in ODD_NAMES]
    base = spark.createDataFrame(rows, BASE)
    out = _scratch()
    for fmt in ("csv", "parquet"):
        io.write_base(base, f"{out}/{fmt}", fmt)
        assert_same_bag(spark_rows(io.scan_base(spark, f"{out}/{fmt}", fmt)), rows)


def test_base_round_trips_on_odd_tables(spark, data_root):
    base = normalize_area_names(case_counts(spark, f"{data_root}/odd"))
    out = _scratch()
    io.write_base(base, f"{out}/csv", "csv")
    assert_same_bag(spark_rows(io.scan_base(spark, f"{out}/csv", "csv")), spark_rows(base))


def test_published_csv_reads_back_and_quotes(spark, data_root):
    base = case_counts(spark, f"{data_root}/odd")
    country, locale = summary.country_table(base), summary.locale_table(base)
    out = _scratch()
    lines = io.publish_summary_csv(country, locale, out)
    back = io.scan_summary(spark, out)
    expected = views.tagged(country, "country").unionByName(views.tagged(locale, "locale"))
    assert_same_bag(spark_rows(back), spark_rows(expected))
    text = [r.line for r in lines.where("breakdown = 'country'").collect()]
    parsed = list(csv.reader(textio.StringIO("\n".join(text))))
    assert parsed[0][0] == "country_region" and len(parsed[0]) == 16
    assert all(len(row) == 16 for row in parsed)
    assert any(row[0].startswith(" ") for row in parsed[1:])


def test_published_rows_keep_descending_order(spark):
    panel = edge_panel(spark)
    out = _scratch()
    io.publish_summary_csv(summary.country_table(panel), summary.locale_table(panel), out)
    files = spark.read.text(f"{out}/country_table.csv").collect()
    counts = [int(r.value.split(",")[3]) for r in files[1:]]
    assert counts == sorted(counts, reverse=True)


def test_series_by_area_folders(spark):
    points = series.chart_points(series.growth_series(edge_panel(spark)))
    out = _scratch()
    written = {(r.breakdown, r.area): r.points for r in io.write_series_by_area(points, out).collect()}
    expected = {(r.breakdown, r.area): r["count"] for r in points.groupBy("breakdown", "area").count().collect()}
    assert written == expected
    one = spark.read.schema(CHART_POINTS).parquet(io.area_folder(out, "country", "Linear"))
    assert one.select("area").distinct().collect()[0].area == "Linear"
    assert one.count() == expected[("country", "Linear")]


def test_export_lines(spark):
    panel = edge_panel(spark)
    lines = views.export_csv(summary.country_table(panel), "country").orderBy("line_no").collect()
    assert lines[0].line.startswith("country_region,peak_new,")
    assert lines[0].line.endswith(",charts_page")
    assert [r.line_no for r in lines] == list(range(1, len(lines) + 1))
    tie = next(r.line for r in lines if r.line.startswith("Tie,"))
    assert tie.split(",")[12:16] == ["0.57", "0.57", "", ""]
    assert tie.endswith("./chart_pages/country_Tie.html")
    one = views.export_csv(summary.country_table(panel), "country", "LINEAR").collect()
    assert len(one) == 2
