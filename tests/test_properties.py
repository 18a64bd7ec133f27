"""Properties of the summary table over generated panels, and plan shape checks."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from helpers import normalize, spark_rows
from surgeline.operators import series, summary
from surgeline.schemas import BASE
from surgeline.sources.tables import case_counts

DAYS = [dt.date(2020, 4, 1) + dt.timedelta(days=i) for i in range(18)]
# Made-up area names for generated panels.
NAMES = ["Aland", "Borvia", "Celest", "US"]

rows_strategy = st.lists(
    st.tuples(
        st.sampled_from(NAMES + [None]),
        st.sampled_from(["North", "South", None]),
        st.sampled_from(DAYS),
        st.one_of(st.none(), st.integers(min_value=0, max_value=500)),
    ),
    min_size=1,
    max_size=60,
)


def _panel(spark, rows):
    # Every calendar day gets one anchor row so the focus days always exist.
    anchors = [("Aland", None, None, d, 1) for d in DAYS]
    full = anchors + [(c, p, None, d, n) for c, p, d, n in rows]
    return spark.createDataFrame(full, BASE), full


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=rows_strategy, seed=st.randoms())
def test_order_and_splitting_change_nothing(spark, rows, seed):
    base, full = _panel(spark, rows)
    shuffled = list(full)
    seed.shuffle(shuffled)
    split = []
    for c, p, a, d, n in shuffled:
        if n is not None and n > 1:
            split += [(c, p, "county-1", d, n // 2), (c, p, "county-2", d, n - n // 2)]
        else:
            split.append((c, p, a, d, n))
    other = spark.createDataFrame(split, BASE)
    table = normalize(spark_rows(summary.country_table(base)))
    assert table == normalize(spark_rows(summary.country_table(other)))


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=rows_strategy)
def test_world_and_factor_laws(spark, rows):
    base, full = _panel(spark, rows)
    table = {r.country_region: r for r in summary.country_table(base).collect()}
    latest = max(d for *_, d, _ in full)
    assert table["World"].current_day == sum(n or 0 for *_, d, n in full if d == latest)
    for r in table.values():
        for factor in (r.growth_factor, r.growth_factor_week):
            assert factor is None or factor >= 0


def _python_nodes(df) -> list[str]:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [n for n in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF") if n in plan]


def test_hot_queries_run_without_python(spark, sf_mid):
    base = case_counts(spark, sf_mid)
    for df in (summary.country_table(base), summary.locale_table(base), series.growth_series(base)):
        assert _python_nodes(df) == []


def _jobs_for(spark, df) -> int:
    tracker = spark.sparkContext.statusTracker()
    before = set(tracker.getJobIdsForGroup(None))
    df.collect()
    return len(set(tracker.getJobIdsForGroup(None)) - before)


def test_job_count_does_not_grow_with_areas(spark, data_root):
    small = case_counts(spark, f"{data_root}/sf0.001")
    larger = case_counts(spark, f"{data_root}/sf0.01")
    assert small.select("country_region").distinct().count() < larger.select("country_region").distinct().count()
    assert _jobs_for(spark, summary.country_table(small)) == _jobs_for(spark, summary.country_table(larger))
