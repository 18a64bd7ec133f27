"""Names with overlapping separators, the folder reader, and stored outputs read straight from disk."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from helpers import assert_same_bag, spark_rows
from surgeline import schemas
from surgeline.operators import areas, series
from surgeline.plans import rebuild
from surgeline.sources import reports
from surgeline.sources.folder import report_tables
from surgeline.sources.tables import report_files, report_lines

DAYS = [dt.date(2021, 1, 1), dt.date(2021, 1, 2)]


def test_overlapping_separators_lose_no_row(spark):
    rows = [("a -, b", None, None, DAYS[0], 1), ("a - - b", None, None, DAYS[1], 3)]
    base = spark.createDataFrame(rows, schemas.BASE)
    history = series.area_history(base, "country", "a - - b").orderBy("day").collect()
    assert [(r.day, r.confirmed) for r in history] == [(DAYS[0], 1), (DAYS[1], 3)]
    assert areas.parent_rows(base, "a - - b").count() == 2


def test_folder_gives_the_lines_it_holds(spark, tmp_path):
    (tmp_path / "a").mkdir()
    (tmp_path / "a" / "01-22-2020.csv").write_text("h\n1,x y\n\n2", encoding="utf-8")
    (tmp_path / "01-23-2020.csv").write_text("h\n", encoding="utf-8")
    files, lines = report_tables(spark, str(tmp_path))
    joined = files.join(lines, "file_id", "left").select(reports.file_name(F.col("path")), "line_no", "line")
    assert sorted(map(tuple, joined.collect()), key=str) == sorted(
        [("01-22-2020.csv", 1, "h"), ("01-22-2020.csv", 2, "1,x y"), ("01-22-2020.csv", 3, ""), ("01-22-2020.csv", 4, "2"), ("01-23-2020.csv", 1, "h")],
        key=str,
    )


def test_folder_reads_every_report_file(spark, tmp_path):
    """Made-up reports under awkward names: hidden folders, signs that paths escape, other line ends, and an empty file."""
    header = "Province/State,Country/Region,Confirmed"
    texts = {
        "_late/01-22-2020.csv": f"{header}\nP,A,1\n", ".x/01-23-2020.csv": f"{header}\r\nP,A,2\r\n", "100%/01-24-2020.csv": f"{header}\nP,A\rB,3\n",
        "a b+c/[1]*/01-25-2020.csv": f"{header}\nP,A,4", "é%20/01-26-2020.csv": f"{header}\nP,A,5\n", "01-27-2020.csv": "", "_notes.csv": "x\n",
    }
    for name, text in texts.items():
        target = tmp_path / name
        target.parent.mkdir(parents=True, exist_ok=True)
        target.write_bytes(text.encode())
    (tmp_path / "README.md").write_text("no report")
    for folder in (str(tmp_path), f"file://{tmp_path}"):
        files, lines = report_tables(spark, folder)
        judged = reports.judged_files(files, lines)
        verdicts = {r.path.removeprefix(f"{tmp_path}/"): (r.verdict, r.reason) for r in judged.collect()}
        expected = dict.fromkeys(texts, ("accepted", None)) | {"01-27-2020.csv": ("rejected", "missing_column"), "_notes.csv": ("ignored", "not_a_report")}
        assert verdicts == expected
        base = reports.build_base(files, lines, judged).select("country_region", "day", "confirmed")
        assert_same_bag(spark_rows(base), [("A\rB" if n == 3 else "A", dt.date(2020, 1, 21 + n), n) for n in range(1, 6)])


def test_folder_without_reports(spark, tmp_path):
    files, lines = report_tables(spark, str(tmp_path))
    assert files.count() == lines.count() == 0


def test_merged_outputs_on_disk(spark, data_root, tmp_path):
    """The base folder holds accepted rows only, and every file has one verdict."""
    tables = f"{data_root}/sf0.001"
    files, lines = report_files(spark, tables), report_lines(spark, tables)
    rebuild.merge_base_days(spark, files, lines, str(tmp_path))
    run = rebuild.current_run(spark, str(tmp_path))
    stored = spark.read.schema(schemas.BASE).parquet(f"{run}/base").select(*schemas.BASE.fieldNames())
    assert_same_bag(spark_rows(stored), spark_rows(reports.build_base(files, lines)))
    judged = reports.file_verdicts(reports.judged_files(files, lines))
    verdicts = spark.read.parquet(f"{run}/file_verdicts").select(*judged.columns)
    assert_same_bag(spark_rows(verdicts), spark_rows(judged))
