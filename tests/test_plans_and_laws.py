"""Plan shape (no Python in dashboard queries, filters at the scan) and result laws."""

import re

import pytest
from pyspark.sql import functions as F

from progmon.operators import curriculum, national, regional, schools
from progmon.operators.prepare import prepare
from progmon.operators.scope import Scope, all_scope, held_scope
from progmon.plans import jobs
from progmon.sources import tables
from tests.conftest import same_rows

DASHBOARD_JOBS = ["national_kpis", "national_overview_card", "followup_schools", "school_summary",
                  "school_profile", "school_quadrants", "priority_schools", "school_timeline",
                  "theme_region_matrix", "regional_scorecard", "kpis_by_year_region",
                  "submission_records", "filter_domains"]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", DASHBOARD_JOBS)
def test_no_python_in_dashboard_plans(spark, data_root, name):
    plan = _plan(getattr(jobs, name)(spark, f"{data_root}/sf0.001"))
    assert not re.search(r"BatchEvalPython|ArrowEvalPython|FlatMapGroupsInPandas|MapInPandas", plan)


def test_scope_filter_reaches_the_scan(spark, data_root):
    df = jobs.national_kpis(spark, f"{data_root}/sf0.001")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "StringStartsWith(session_date_raw,2025)" in plan


def test_windows_over_facts_are_partitioned(spark, data_root):
    """Any window over school-sized data has a partition key (no single-task sort)."""
    for name in ["followup_schools", "school_timeline", "filter_domains"]:
        plan = _plan(getattr(jobs, name)(spark, f"{data_root}/sf0.001"))
        for line in plan.splitlines():
            if "Window [" in line and "sum(_seq_n" not in line:
                assert "], [" in line and not re.search(r"Window \[.*\], \[\], \[", line), line


@pytest.fixture(scope="module")
def facts(spark, data_root):
    return prepare(tables.session_reports(spark, f"{data_root}/odd"), with_week=False).cache()


def test_prepare_keeps_every_row(spark, data_root, facts):
    raw = tables.session_reports(spark, f"{data_root}/odd")
    assert facts.count() == raw.count()
    def ids(df):
        return sorted(r[0] for r in df.select("submission_id").collect())
    assert ids(facts) == ids(raw)


@pytest.mark.parametrize("scope", [Scope(), Scope(year=None), Scope(region="Amberfield"),
                                   Scope(session="Session 2"), Scope(year="2031/2032")])
def test_held_within_all(facts, scope):
    held = held_scope(facts, scope).select("submission_id")
    everything = all_scope(facts, scope).select("submission_id")
    assert held.subtract(everything).count() == 0


def test_followup_parts_are_disjoint(facts):
    none = schools.no_session_schools(facts).select("school", "region")
    low = schools.low_participation_schools(facts).select("school", "region")
    assert none.join(low, [none.school.eqNullSafe(low.school), none.region.eqNullSafe(low.region)]).count() == 0
    positions = sorted(r.position for r in schools.followup_schools(facts).collect())
    assert positions == list(range(1, len(positions) + 1))


def test_one_row_per_theme_and_dense_ranks(spark, data_root, facts):
    catalogue = tables.session_catalogue(spark, f"{data_root}/odd")
    registry = tables.region_registry(spark, f"{data_root}/odd")
    themes = curriculum.theme_distribution(facts, catalogue).collect()
    assert len(themes) == len({r.value_theme for r in themes}) == 11
    card = regional.regional_scorecard(facts, registry).collect()
    assert sorted(r.rank for r in card) == list(range(1, registry.count() + 1))
    assert all(0 <= r.score <= 100 for r in card)


def test_results_do_not_depend_on_partitioning(spark, data_root, facts):
    registry = tables.region_registry(spark, f"{data_root}/odd")
    shuffled = facts.repartition(13, F.col("submission_id"))
    for build in [lambda f: national.national_kpis(f, registry),
                  lambda f: schools.school_rollup(f),
                  lambda f: schools.followup_schools(f),
                  lambda f: schools.quadrant_table(f)]:
        a = [tuple(r) for r in build(facts).collect()]
        b = [tuple(r) for r in build(shuffled).collect()]
        same_rows(a, b, rel=0.0)


@pytest.mark.parametrize("scope", [Scope(region="Amberfield"), Scope(region="AMBERFIELD"),
                                   Scope(session="Session 2"), Scope(year=None, region="Amberfield ")])
def test_scope_filters_are_exact(facts, data_root, scope):
    from tests.oracle import duck_rows
    from progmon.operators.prepare import FACTS_CTE
    conds = ["held_status = 'Held'"]
    if scope.year is not None:
        conds.append(f"academic_year = '{scope.year}'")
    if scope.region is not None:
        conds.append(f"region = '{scope.region}'")
    if scope.session is not None:
        conds.append(f"session_clean = '{scope.session}'")
    _, want = duck_rows(f"{data_root}/odd", f"WITH {FACTS_CTE} SELECT count(*) FROM facts WHERE "
                        + " AND ".join(conds))
    assert held_scope(facts, scope).count() == want[0][0]
