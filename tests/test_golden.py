"""Hand-worked results over the twelve golden reports (scope: academic year 2025/2026)."""

import datetime

import pytest

from progmon.operators import curriculum, equity, national, regional, schools
from progmon.operators.prepare import prepare
from progmon.operators.scope import Scope
from tests import golden

SCOPE = Scope(year="2025/2026")


@pytest.fixture(scope="module")
def facts(spark):
    return prepare(golden.reports(spark)).cache()


@pytest.fixture(scope="module")
def registry(spark):
    return golden.registry(spark)


@pytest.fixture(scope="module")
def catalogue(spark):
    return golden.catalogue(spark)


def by_id(facts, column):
    return [r[1] for r in facts.select("submission_id", column).orderBy("submission_id").collect()]


def test_academic_year(facts):
    assert by_id(facts, "academic_year")[9:] == ["2024/2025", None, "2025/2026"]


def test_participation_rate(facts):
    assert by_id(facts, "participation_pct") == [90.0, 71.0, 100.0, 6.2, None, None, None, 75.0,
                                                 None, 40.0, 60.0, 85.0]


def test_session_numbers(facts):
    assert by_id(facts, "session_num") == [0, 2, 10, 1, 2, 0, None, 4, None, 23, 2, 2]


def test_row_count_unchanged(facts):
    assert facts.count() == 12


def test_national_kpis(facts, registry):
    row = national.national_kpis(facts, registry, SCOPE).collect()[0].asDict()
    assert row == {
        "schools_reporting": 7, "schools_held": 5, "total_submissions": 10,
        "total_sessions_held": 8, "total_students": 324, "avg_participation": 71.2,
        "ht_present_pct": 71.4, "gcc_present_pct": 57.1, "sessions_with_disab": 2,
        "disability_rate": 33.3, "coverage_pct": 70.0, "latest_date": datetime.date(2026, 1, 20),
    }


def test_followup_order(facts):
    rows = schools.followup_schools(facts, SCOPE).orderBy("position").collect()
    assert [(r.position, r.school, r.reason) for r in rows] == [
        (1, "C", "no_session"), (2, "F", "no_session"), (3, "B", "low_participation")]
    assert rows[2].avg_participation == pytest.approx(6.2)


def test_top_session_and_region(facts):
    assert national.top_session(facts, SCOPE).collect()[0].top_session == "Session 0"
    assert national.top_region(facts, SCOPE).collect()[0].top_region == "North"


def test_weekly_trend(facts):
    row = national.weekly_trend(facts, SCOPE).collect()[0]
    assert (row.trend, row.last_n, row.prev_n) == ("declining", 1, 2)
    # over all years the undated row forms the last week
    assert national.weekly_trend(facts, Scope(year=None)).collect()[0].trend == "stable"


def test_funnel(facts, registry):
    rows = national.implementation_funnel(facts, registry, SCOPE).orderBy("stage_order").collect()
    assert [r.n for r in rows] == [10, 7, 5, 4]


def test_rollout(facts):
    k = curriculum.rollout_kpis(facts, SCOPE).collect()[0]
    assert (k.pct_orientation, k.pct_two_plus, k.avg_sessions) == (40.0, 40.0, 1.6)
    stages = curriculum.rollout_stages(facts, SCOPE).orderBy("stage_order").collect()
    assert [r.schools for r in stages] == [1, 2, 1, 1]


def test_theme_distribution(facts, catalogue):
    rows = {r.value_theme: r.n for r in curriculum.theme_distribution(facts, catalogue, SCOPE).collect()}
    assert len(rows) == 11
    assert (rows["Responsible Citizenship"], rows["Honesty"], rows["Equity"]) == (3, 1, 1)
    assert sum(rows.values()) == 5


def test_theme_region_matrix(facts, catalogue):
    rows = curriculum.theme_region_matrix(facts, catalogue, SCOPE).collect()
    assert len(rows) == 33
    nonzero = {(r.region, r.value_theme): r.sessions_per_school for r in rows if r.n > 0}
    assert nonzero == {("North", "Responsible Citizenship"): 1.0, ("North", "Equity"): 0.5,
                       ("South", "Honesty"): 0.5, ("Elsewhere", "Responsible Citizenship"): 1.0}


def test_gender(facts):
    gaps = {r.region: r.gap for r in equity.gender_gap_by_region(facts, SCOPE).collect()}
    assert gaps == {"Elsewhere": -5.9, "North": 7.1, "South": 31.4}
    share = equity.gender_share(facts, SCOPE).collect()[0]
    assert (share.female_pct, share.male_pct) == (54.5, 45.5)


def test_disability_types(facts):
    rows = {r.label: r.n for r in equity.disability_types(facts, SCOPE).collect()}
    assert rows == {"Visual": 2, "Hearing Loss": 1}


def test_scorecard(facts, registry):
    rows = regional.regional_scorecard(facts, registry, SCOPE).orderBy("rank").collect()
    assert [(r.rank, r.region, r.score) for r in rows] == [
        (1, "North", 68.8), (2, "South", 60.4), (3, "West", 0.0)]
    assert rows[2].avg_attend_pct is None


def test_school_summary(facts):
    rows = {r.school: r for r in schools.school_summary(facts, SCOPE).collect()}
    assert rows["A"].topics == "Session 0, Session 10, Session 2"
    assert (rows["A"].att_pct, rows["A"].learners_with_disabilities) == (93.7, 4)
    assert rows["D"].att_pct == 0.0
    assert rows["E"].att_pct == 100.0
    recent = {r.school: r for r in schools.school_summary_recent(facts, SCOPE).collect()}
    assert (recent["A"].sessions, recent["A"].att_pct) == (2, 95.5)


def test_school_profile(facts):
    rows = {r.school: r for r in schools.school_profile(facts, SCOPE).collect()}
    assert rows["A"].last_session == "Session 10"
    every_year = {r.school: r for r in schools.school_profile(facts, Scope(year=None)).collect()}
    assert every_year["G"].last_session == "Session 2"


def test_quadrants(facts):
    rows = {r.school: r for r in schools.school_quadrants(facts, SCOPE).collect()}
    assert set(rows) == {"A", "B", "E", "H"}
    assert (rows["A"].med_sessions, rows["A"].med_att) == (1.5, 80.0)
    assert rows["A"].quadrant == "High Delivery / High Attendance"
    assert rows["E"].quadrant == "High Delivery / Low Attendance"
    assert rows["H"].quadrant == "Low Delivery / High Attendance"
    assert rows["B"].quadrant == "Low Delivery / Low Attendance"


def test_priority_schools(facts):
    rows = schools.priority_schools(facts, SCOPE).orderBy("position").collect()
    assert [r.school for r in rows] == ["B", "E"]
    assert rows[0].why_flagged == "6.2% attendance below median (80%)"
    assert rows[1].why_flagged == "75% attendance below median (80%)"


def test_empty_scope(facts, registry):
    empty = Scope(year="2030/2031")
    row = national.national_kpis(facts, registry, empty).collect()[0]
    assert (row.schools_reporting, row.total_sessions_held, row.avg_participation) == (0, 0, None)
    assert national.weekly_trend(facts, empty).collect()[0].trend == "developing"
    assert national.top_session(facts, empty).collect()[0].top_session == "N/A"


def test_report_pages(facts, registry):
    from progmon.operators import records
    first = records.records_page(facts, SCOPE, sort_by="attend_pct", descending=True, page=1).collect()
    assert [r.position for r in first] == list(range(1, 9))
    rates = [r.attend_pct for r in sorted(first, key=lambda r: r.position)]
    known = [x for x in rates if x is not None]
    assert rates == known + [None] * (len(rates) - len(known))
    assert known == sorted(known, reverse=True)
    assert records.records_page(facts, SCOPE, page=2).count() == 0
    card = records.scorecard_page(facts, registry, SCOPE, sort_by="score", descending=True).collect()
    assert [r.region for r in sorted(card, key=lambda r: r.position)] == ["North", "South", "West"]
    assert records.scorecard_page(facts, registry, SCOPE, page=2).count() == 0
