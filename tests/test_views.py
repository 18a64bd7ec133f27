"""Exported and published text lines against lines built in Python from DuckDB rows."""

from __future__ import annotations

import csv
import io as textio
import tempfile

import pytest

from helpers import duck_rows
from surgeline import jobs
from surgeline.operators import summary, views
from surgeline.sources import io
from surgeline.sources.tables import case_counts


def _plain(value) -> str:
    if value is None:
        return ""
    if isinstance(value, float):
        text = repr(value)
        return text[:-2] if text.endswith(".0") else text
    return str(value)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_export_lines(spark, data_root, tables):
    folder = f"{data_root}/{tables}"
    rows = duck_rows(summary.COUNTRY_TABLE_SQL, folder)
    current = {",".join([*map(_plain, r), f"./chart_pages/country_{r[0]}.html"]): r[3] for r in rows}
    lines = jobs.export_csv(spark, folder).orderBy("line_no").collect()
    assert [r.line_no for r in lines] == list(range(1, len(rows) + 2))
    assert lines[0].line.split(",")[-1] == "charts_page"
    assert sorted(r.line for r in lines[1:]) == sorted(current)
    counts = [current[r.line] for r in lines[1:]]
    assert counts == sorted(counts, reverse=True)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_published_lines(spark, data_root, tables):
    folder = f"{data_root}/{tables}"
    base = case_counts(spark, folder)
    out = tempfile.mkdtemp(prefix="surgeline-publish-")
    lines = io.publish_summary_csv(summary.country_table(base), summary.locale_table(base), out)
    for breakdown, sql in (("country", summary.COUNTRY_TABLE_SQL), ("locale", summary.LOCALE_TABLE_SQL)):
        buffer = textio.StringIO()
        writer = csv.writer(buffer, lineterminator="\n")
        for r in duck_rows(sql, folder):
            writer.writerow(["" if v is None else repr(v) if isinstance(v, float) else v for v in r])
        expected = sorted(buffer.getvalue().splitlines())
        got = [r.line for r in lines.where(f"breakdown = '{breakdown}'").collect()]
        assert got[0].startswith(views.KEYS[breakdown] + ",")
        assert sorted(got[1:]) == expected
