"""Approximate results within their bounds, and the risk model on held-out labels."""

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from progmon.functions.exprs import week_start
from progmon.operators import approx, models, schools
from progmon.operators.prepare import prepare
from progmon.operators.scope import Scope, held_scope
from progmon.sources import tables


@pytest.fixture(scope="module")
def facts(spark, data_root):
    return prepare(tables.session_reports(spark, f"{data_root}/sf0.01"), with_week=False).cache()


def test_schools_estimate_within_bound(facts):
    est = {(r.academic_year, r.region): (r.schools_est, r.rows)
           for r in approx.approx_schools_by_region(facts).collect()}
    rows = facts.where(F.col("academic_year").isNotNull() & F.col("region").isNotNull()
                       & F.col("school").isNotNull())
    exact = rows.groupBy("academic_year", "region").agg(
        F.count_distinct("school").alias("n"), F.count(F.lit(1)).alias("rows")).collect()
    assert len(exact) == len(est)
    for r in exact:
        e, n_rows = est[(r.academic_year, r.region)]
        assert n_rows == r.rows
        if r.n < 100:
            assert e == r.n
        else:
            assert abs(e - r.n) <= 0.05 * r.n


def test_quantiles_within_rank_bound(facts):
    got = {r.region: r for r in approx.approx_participation_quantiles(facts).collect()}
    held = held_scope(facts).where(F.col("region").isNotNull() & F.col("participation_pct").isNotNull())
    values = {}
    for r in held.select("region", "participation_pct").collect():
        values.setdefault(r.region, []).append(r.participation_pct)
    for region, vals in values.items():
        vals.sort()
        n = len(vals)
        slack = max(1, 0.01 * n)
        for q, name in [(0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.9, "p90")]:
            v = getattr(got[region], name)
            positions = [i + 1 for i, x in enumerate(vals) if x == v]
            assert positions and min(abs(p - q * n) for p in positions) <= slack + 1


def test_top_schools_are_the_heaviest(facts):
    got = approx.approx_top_schools(facts).orderBy("rank").collect()
    counts = (held_scope(facts).where(F.col("school").isNotNull()).groupBy("school").count()
              .orderBy(F.desc("count"), "school").limit(20).collect())
    assert [(r.school, r.n_est) for r in got] == [(r.school, r["count"]) for r in counts]


def test_approx_quadrants_agree_away_from_the_medians(facts):
    exact = {(r.school, r.region): r for r in schools.school_quadrants(facts).collect()}
    est = approx.approx_school_quadrants(facts).collect()
    assert len(est) == len(exact)
    for r in est:
        e = exact[(r.school, r.region)]
        between_s = min(e.med_sessions, r.med_sessions) <= r.sessions < max(e.med_sessions, r.med_sessions)
        between_a = (min(e.med_att, r.med_att) <= r.avg_participation
                     < max(e.med_att, r.med_att))
        if not (between_s or between_a):
            assert r.quadrant == e.quadrant


def test_risk_model_beats_the_bar_on_held_out_labels(facts):
    risk = models.followup_risk_model(facts)
    labels = models.followup_labels(facts, "2024/2025")
    joined = risk.join(labels, [risk.school.eqNullSafe(labels.school),
                                risk.region.eqNullSafe(labels.region)]).select("risk", "label")
    assert risk.where((F.col("risk") < 0) | (F.col("risk") > 1)).count() == 0
    auc = BinaryClassificationEvaluator(rawPredictionCol="risk", labelCol="label").evaluate(joined)
    assert auc >= 0.6


def test_forecast_is_non_negative_and_covers_each_region(facts):
    fc = models.forecast_weekly_sessions(facts).collect()
    regions = {r.region for r in held_scope(facts).where(F.col("region").isNotNull()
                                                         & F.col("session_date").isNotNull())
               .select("region").distinct().collect()}
    assert {r.region for r in fc} == regions
    assert all(r.forecast_sessions >= 0 for r in fc)
    assert {r.weeks_ahead for r in fc} == {1, 2, 3, 4}


def test_forecast_beats_the_recent_mean(facts):
    real = {(r.region, r.week): r["count"] for r in facts.where("held_status = 'Held'").groupBy(
        "region", week_start("session_date").alias("week")).count().collect()}
    off = flat = 0.0
    for cut in ("2025-01-05", "2025-04-06", "2025-07-06", "2025-12-07", "2026-03-01", "2026-05-31"):
        year = "2024/2025" if cut < "2025-09" else "2025/2026"
        known = models.forecast_weekly_sessions(facts.where(F.col("session_date") < cut), Scope(year=year)).collect()
        off += sum(abs(r.forecast_sessions - real.get((r.region, r.week_start), 0)) for r in known)
        flat += sum(abs(r.recent_mean - real.get((r.region, r.week_start), 0)) for r in known)
    assert off < flat


def test_anomalies_have_a_reason(facts):
    rows = models.participation_anomalies(facts).collect()
    assert rows and all(r.reason in {"negative_count", "attended_over_enrolled",
                                     "far_from_school_median"} for r in rows)
    over = [r for r in rows if r.reason == "attended_over_enrolled"]
    assert all(r.total_attended > r.total_enrolled for r in over)
    counts = ["male_enrolled", "female_enrolled", "male_attended", "female_attended"]
    wrong = " OR ".join(f"{c} < 0" for c in counts) + " OR total_attended > total_enrolled"
    assert len(rows) - sum(r.reason == "far_from_school_median" for r in rows) == facts.where(wrong).count()
