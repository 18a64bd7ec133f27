"""Every query with reference SQL, compared with DuckDB on the shared and odd tables."""

from __future__ import annotations

import pytest

from helpers import duck_rows, spark_rows
from surgeline import jobs
from surgeline.operators import quality


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_approx_reporting_areas_within_bounds(spark, data_root, tables):
    folder = f"{data_root}/{tables}"
    exact = {r[0]: r[1:] for r in duck_rows(quality.EXACT_REPORTING_AREAS_SQL, folder)}
    got = {r[0]: r[1:] for r in spark_rows(jobs.approx_reporting_areas(spark, folder))}
    assert got.keys() == exact.keys()
    for i in range(2):
        errors = [abs(got[d][i] - exact[d][i]) / exact[d][i] for d in exact if exact[d][i]]
        assert max(errors) <= 0.10
        assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)
