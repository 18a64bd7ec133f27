"""The ingest on generated report files with every awkward case, against the Python model."""

from __future__ import annotations

import datetime as dt
import random

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

import brute_ingest
from helpers import assert_same_bag, spark_rows
from surgeline.schemas import REPORT_FILES, REPORT_LINES
from surgeline.sources import reports

# Made-up header layouts and names; the rows are deliberately corrupted at random.
LAYOUTS = [
    ["Province/State", "Country/Region", "Last Update", "Confirmed", "Deaths"],
    ["FIPS", "Admin2", "Province_State", "Country_Region", "Confirmed", "Combined_Key"],
    ["Confirmed", "Country_Region", "Admin2", "Province_State"],
    ["Province/State", "Country/Region", "Deaths"],
    ["Admin2", "Country_Region", "Confirmed"],
]
NAMES = ["Alpha", "Beta, North", 'Say "hi"', " Spaced", "Mainland China", "Ünï", "NA", ""]
COUNTS = ["7", "7.0", "28.00", "", "NA", "n/a", "12x", "-3", "0"]


def _quote(value: str) -> str:
    if "," in value or '"' in value:
        return '"' + value.replace('"', '""') + '"'
    return value


@st.composite
def report_sets(draw):
    rng = random.Random(draw(st.integers(0, 10_000)))
    files, lines = [], {}
    base_time = dt.datetime(2020, 3, 1, 6, tzinfo=dt.timezone.utc)
    n = draw(st.integers(2, 6))
    for fid in range(1, n + 1):
        day = dt.date(2020, 1, 20) + dt.timedelta(days=rng.randint(0, 8))
        name = day.strftime("%m-%d-%Y") + ".csv" if rng.random() > 0.1 else "notes.txt"
        path = f"landing/feed/{name}"
        arrived = base_time + dt.timedelta(hours=fid)
        files.append((fid, "feed", path, arrived))
        if rng.random() < 0.08:
            continue
        layout = list(rng.choice(LAYOUTS))
        rng.shuffle(layout)
        header = ",".join(layout)
        text = [("﻿" if rng.random() < 0.3 else "") + header]
        for _ in range(rng.randint(0, 5)):
            fields = []
            for col in layout:
                if col == "Confirmed":
                    fields.append(rng.choice(COUNTS))
                elif col in ("Country/Region", "Country_Region", "Province/State", "Province_State", "Admin2"):
                    fields.append(_quote(rng.choice(NAMES)))
                else:
                    fields.append(str(rng.randint(0, 9)))
            roll = rng.random()
            if roll < 0.06:
                fields.append("extra")
            elif roll < 0.12:
                fields = fields[: max(1, len(fields) - 2)]
            line = ",".join(fields)
            if rng.random() < 0.04:
                line += ',"open'
            text.append(line)
        lines[fid] = list(enumerate(text, start=1))
    if rng.random() < 0.5 and files:
        fid = n + 1
        again = files[0]
        files.append((fid, "feed", again[2], again[3] + dt.timedelta(days=2)))
        lines[fid] = list(lines.get(again[0], []))
    return files, lines


@settings(max_examples=20, deadline=None, suppress_health_check=list(HealthCheck))
@given(data=report_sets())
def test_generated_reports(spark, data):
    files, lines = data
    files_df = spark.createDataFrame([(f, feed, p, 100, a) for f, feed, p, a in files], REPORT_FILES)
    lines_df = spark.createDataFrame(
        [(f, no, text) for f, rows in lines.items() for no, text in rows], REPORT_LINES
    )
    model = brute_ingest.judge(files, lines)
    judged = reports.judged_files(files_df, lines_df)
    expected = [(r["file_id"], r["path"], r["name"], r["day"], r["verdict"], r["reason"]) for r in model.values()]
    assert_same_bag(spark_rows(reports.file_verdicts(judged)), expected)
    assert_same_bag(spark_rows(reports.build_base(files_df, lines_df, judged)), brute_ingest.base_rows(model))
