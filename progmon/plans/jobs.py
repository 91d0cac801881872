"""Runnable jobs: each reads the project tables from a folder and returns one result.

Every job takes ``(spark, base)`` where ``base`` is a folder holding ``session_reports``,
``region_registry`` and ``session_catalogue`` as Parquet, and uses the default scope (the
2025/2026 academic year, all regions, all sessions). Facts are derived on the fly; a
production dashboard stores them once (``plans.facts_store``) and calls the operators on the
stored table instead, which adds partition pruning by academic year.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from progmon.operators import (
    activity, approx, consolidation, curriculum, equity, history, journeys, models, national, quality, records, regional, schools, sessions,
)
from progmon.operators.prepare import prepare
from progmon.operators.scope import Scope, prefilter_reports
from progmon.operators.scope import all_scope as _all_scope
from progmon.operators.scope import held_scope as _held_scope
from progmon.plans import facts_store, refresh, register, storage
from progmon.sources import sinks, tables


def _facts(spark: SparkSession, base: str, with_week: bool = False) -> DataFrame:
    return prepare(tables.session_reports(spark, base), with_week=with_week)


def _scoped_facts(spark: SparkSession, base: str, scope: Scope = Scope()) -> DataFrame:
    """FACTS rows that can fall in ``scope``, the scope's filters pushed to the scan."""
    raw = prefilter_reports(tables.session_reports(spark, base, spread=False), scope)
    return prepare(tables.spread_small_input(spark, raw), with_week=False)


def _registry(spark: SparkSession, base: str) -> DataFrame:
    return tables.region_registry(spark, base)


def _catalogue(spark: SparkSession, base: str) -> DataFrame:
    return tables.session_catalogue(spark, base)


FACTS_COLUMNS = ["submission_id", "school", "region", "session_date", "academic_year", "week_of_term",
                 "held_status", "participation_pct", "participation_tier", "session_clean",
                 "session_num", "leadership_score", "disability_included"]


def build_session_facts(spark: SparkSession, base: str) -> DataFrame:
    """Clean the reports into FACTS, store them partitioned by academic year, read back."""
    path = storage.new_folder(spark, "facts")
    stored = facts_store.build_session_facts(spark, tables.session_reports(spark, base), path)
    return stored.select(*FACTS_COLUMNS)


def parse_report_dates(spark: SparkSession, base: str) -> DataFrame:
    return _facts(spark, base, with_week=True).select(
        "submission_id", "session_date", "submission_date", "next_session_date", "week_of_term",
        "academic_year", "has_next_plan")


def participation_fields(spark: SparkSession, base: str) -> DataFrame:
    return _facts(spark, base).select("submission_id", "total_enrolled", "total_attended",
                                      "participation_pct", "gender_gap", "participation_tier")


def presence_flags(spark: SparkSession, base: str) -> DataFrame:
    return _facts(spark, base).select(
        "submission_id", "held_status", "disability_included", "disability_learners_n",
        "leadership_score", "leadership_pct", "headteacher_present", "gcc_present",
        "session_valuable", "high_impact", "values_applied_high", "external_visit", "is_transitional")


def session_numbering(spark: SparkSession, base: str) -> DataFrame:
    return _facts(spark, base).select("submission_id", "session_clean", "session_num")


def held_scope(spark: SparkSession, base: str) -> DataFrame:
    return _held_scope(_scoped_facts(spark, base), Scope()).select(
        "submission_id", "school", "region", "academic_year", "session_clean", "session_date",
        "participation_pct")


def submission_scope(spark: SparkSession, base: str) -> DataFrame:
    return _all_scope(_scoped_facts(spark, base), Scope()).select(
        "submission_id", "school", "region", "academic_year", "held_status", "session_date")


def national_total(spark: SparkSession, base: str) -> DataFrame:
    return tables.national_total(_registry(spark, base))


def national_kpis(spark: SparkSession, base: str) -> DataFrame:
    return national.national_kpis(_scoped_facts(spark, base), _registry(spark, base))


def weekly_status_counts(spark: SparkSession, base: str) -> DataFrame:
    return national.weekly_status_counts(_scoped_facts(spark, base))


def weekly_trend(spark: SparkSession, base: str) -> DataFrame:
    return national.weekly_trend(_scoped_facts(spark, base))


def top_session(spark: SparkSession, base: str) -> DataFrame:
    return national.top_session(_scoped_facts(spark, base))


def top_region(spark: SparkSession, base: str) -> DataFrame:
    return national.top_region(_scoped_facts(spark, base))


def implementation_funnel(spark: SparkSession, base: str) -> DataFrame:
    return national.implementation_funnel(_scoped_facts(spark, base), _registry(spark, base))


def kpi_status(spark: SparkSession, base: str) -> DataFrame:
    return national.kpi_status(_scoped_facts(spark, base), _registry(spark, base))


def national_narrative(spark: SparkSession, base: str) -> DataFrame:
    return national.national_narrative(_scoped_facts(spark, base), _registry(spark, base))


def national_overview_card(spark: SparkSession, base: str) -> DataFrame:
    return national.overview_card(_scoped_facts(spark, base), _registry(spark, base))


def rollout_kpis(spark: SparkSession, base: str) -> DataFrame:
    return curriculum.rollout_kpis(_scoped_facts(spark, base))


def rollout_stages(spark: SparkSession, base: str) -> DataFrame:
    return curriculum.rollout_stages(_scoped_facts(spark, base))


def session_themes(spark: SparkSession, base: str) -> DataFrame:
    return curriculum.session_themes(_scoped_facts(spark, base), _catalogue(spark, base))


def planned_session_outcomes(spark: SparkSession, base: str) -> DataFrame:
    return sessions.planned_session_outcomes(_scoped_facts(spark, base))


def session_quality_by_topic(spark: SparkSession, base: str) -> DataFrame:
    return sessions.session_quality_by_topic(_scoped_facts(spark, base), _catalogue(spark, base))


def session_text_resolution(spark: SparkSession, base: str) -> DataFrame:
    return sessions.session_text_resolution(tables.session_reports(spark, base), _catalogue(spark, base))


def theme_distribution(spark: SparkSession, base: str) -> DataFrame:
    return curriculum.theme_distribution(_scoped_facts(spark, base), _catalogue(spark, base))


def theme_region_matrix(spark: SparkSession, base: str) -> DataFrame:
    return curriculum.theme_region_matrix(_scoped_facts(spark, base), _catalogue(spark, base))


def gender_gap_by_region(spark: SparkSession, base: str) -> DataFrame:
    return equity.gender_gap_by_region(_scoped_facts(spark, base))


def gender_share(spark: SparkSession, base: str) -> DataFrame:
    return equity.gender_share(_scoped_facts(spark, base))


def disability_by_region(spark: SparkSession, base: str) -> DataFrame:
    return equity.disability_by_region(_scoped_facts(spark, base))


def disability_types(spark: SparkSession, base: str) -> DataFrame:
    return equity.disability_types(_scoped_facts(spark, base))


def leadership_by_region(spark: SparkSession, base: str) -> DataFrame:
    return equity.leadership_by_region(_scoped_facts(spark, base))


def leadership_roles_long(spark: SparkSession, base: str) -> DataFrame:
    return equity.leadership_roles_long(_scoped_facts(spark, base))


def regional_metrics(spark: SparkSession, base: str) -> DataFrame:
    return regional.regional_metrics(_scoped_facts(spark, base))


def registry_coverage(spark: SparkSession, base: str) -> DataFrame:
    return regional.registry_coverage(_scoped_facts(spark, base), _registry(spark, base))


def regional_scorecard(spark: SparkSession, base: str) -> DataFrame:
    return regional.regional_scorecard(_scoped_facts(spark, base), _registry(spark, base))


def school_rollup(spark: SparkSession, base: str) -> DataFrame:
    return schools.school_rollup(_scoped_facts(spark, base))


def low_participation_schools(spark: SparkSession, base: str) -> DataFrame:
    return schools.low_participation_schools(_scoped_facts(spark, base))


def no_session_schools(spark: SparkSession, base: str) -> DataFrame:
    return schools.no_session_schools(_scoped_facts(spark, base))


def followup_schools(spark: SparkSession, base: str) -> DataFrame:
    return schools.followup_schools(_scoped_facts(spark, base))


def school_summary(spark: SparkSession, base: str) -> DataFrame:
    return schools.school_summary(_scoped_facts(spark, base))


def school_summary_recent(spark: SparkSession, base: str) -> DataFrame:
    return schools.school_summary_recent(_scoped_facts(spark, base))


def school_profile(spark: SparkSession, base: str) -> DataFrame:
    return schools.school_profile(_scoped_facts(spark, base))


def school_quadrants(spark: SparkSession, base: str) -> DataFrame:
    return schools.school_quadrants(_scoped_facts(spark, base))


def quadrant_table(spark: SparkSession, base: str) -> DataFrame:
    return schools.quadrant_table(_scoped_facts(spark, base))


def priority_schools(spark: SparkSession, base: str) -> DataFrame:
    return schools.priority_schools(_scoped_facts(spark, base))


def priority_school_bands(spark: SparkSession, base: str) -> DataFrame:
    return schools.priority_school_bands(_scoped_facts(spark, base))


def late_reporting_schools(spark: SparkSession, base: str) -> DataFrame:
    return schools.late_reporting_schools(_scoped_facts(spark, base))


def school_timeline(spark: SparkSession, base: str) -> DataFrame:
    return schools.school_timeline(_scoped_facts(spark, base))


def school_gender_trend(spark: SparkSession, base: str) -> DataFrame:
    return schools.school_gender_trend(_scoped_facts(spark, base))


def school_narrative(spark: SparkSession, base: str) -> DataFrame:
    return schools.school_narrative(_scoped_facts(spark, base))


def submission_records(spark: SparkSession, base: str) -> DataFrame:
    return records.submission_records(_scoped_facts(spark, base))


def table_search(spark: SparkSession, base: str) -> DataFrame:
    """Records of the default scope whose text mentions 'school' and whose rate is 50-100."""
    search = records.Search(text="school", ranges={"attend_pct": (50.0, 100.0)})
    return records.table_search(_scoped_facts(spark, base), Scope(), search).select(
        "submission_id", "school", "region", "date", "session", "attend_pct")


def report_page(spark: SparkSession, base: str) -> DataFrame:
    """Page 1 of the submission records sorted by attendance, highest first."""
    return records.records_page(_scoped_facts(spark, base), Scope(), sort_by="attend_pct", descending=True, page=1)


def filter_domains(spark: SparkSession, base: str) -> DataFrame:
    return quality.filter_domains(_facts(spark, base))


def report_quality_summary(spark: SparkSession, base: str) -> DataFrame:
    raw = tables.session_reports(spark, base)
    return quality.report_quality_summary(raw, prepare(raw, with_week=False),
                                          _registry(spark, base), _catalogue(spark, base))


def quarantine_invalid_reports(spark: SparkSession, base: str) -> DataFrame:
    """Write the clean and quarantine tables, then list every row with its verdict."""
    tagged = quality.tag_quarantine(_facts(spark, base), _registry(spark, base))
    clean_path = storage.new_folder(spark, "clean_facts")
    quarantine_path = storage.new_folder(spark, "quarantine")
    quality.write_quarantine(tagged, clean_path, quarantine_path)
    clean = spark.read.parquet(clean_path).select(
        "submission_id", F.lit(False).alias("quarantined"), F.lit(None).cast("string").alias("reason"))
    held_back = spark.read.parquet(quarantine_path).select(
        "submission_id", F.lit(True).alias("quarantined"), "reason")
    return clean.unionByName(held_back)


def repeated_submissions(spark: SparkSession, base: str) -> DataFrame:
    return quality.repeated_submissions(tables.session_reports(spark, base))


def resubmitted_sessions(spark: SparkSession, base: str) -> DataFrame:
    return quality.resubmitted_sessions(_facts(spark, base))


def school_identity_resolution(spark: SparkSession, base: str) -> DataFrame:
    return quality.school_identity_resolution(tables.session_reports(spark, base),
                                              _registry(spark, base))


def school_name_clusters(spark: SparkSession, base: str) -> DataFrame:
    storage.storage_root(spark)
    identity = quality.school_identity_resolution(tables.session_reports(spark, base),
                                                  _registry(spark, base))
    return quality.school_name_clusters(identity)


def kpis_by_year_region(spark: SparkSession, base: str) -> DataFrame:
    return history.kpis_by_year_region(_facts(spark, base), _registry(spark, base))


def scorecard_by_year(spark: SparkSession, base: str) -> DataFrame:
    return history.scorecard_by_year(_facts(spark, base), _registry(spark, base))


def followup_counts_by_year_region(spark: SparkSession, base: str) -> DataFrame:
    return history.followup_counts_by_year_region(_facts(spark, base))


def theme_distribution_by_year(spark: SparkSession, base: str) -> DataFrame:
    return history.theme_distribution_by_year(_facts(spark, base), _catalogue(spark, base))


def school_year_progress(spark: SparkSession, base: str) -> DataFrame:
    return history.school_year_progress(_facts(spark, base))


def reporting_delay_by_region(spark: SparkSession, base: str) -> DataFrame:
    return history.reporting_delay_by_region(_facts(spark, base))


EXPORT_RUN_DATE = date(2026, 8, 31)


def export_filtered_reports(spark: SparkSession, base: str) -> DataFrame:
    """Export HELD of the default scope (every FACTS column) and read the export back."""
    held = _held_scope(_facts(spark, base, with_week=True), Scope())
    path = sinks.export_filtered_reports(held, storage.new_folder(spark, "exports"), EXPORT_RUN_DATE)
    back = sinks.read_csv(spark, path, held.schema)
    return back.select("submission_id", "school", "region", "session_date", "session_clean",
                       "participation_pct", "held_status")


def export_regional_scorecard(spark: SparkSession, base: str) -> DataFrame:
    report = regional.regional_scorecard_bands(_scoped_facts(spark, base), _registry(spark, base)).select(
        "rank", "region", "avg_attend_pct", "score", "attend_band", "rank_band")
    path = sinks.export_report_csv(report, storage.new_folder(spark, "exports"),
                                   "regional_scorecard", [F.col("rank")])
    return sinks.read_csv(spark, path, report.schema)


def export_school_summary(spark: SparkSession, base: str) -> DataFrame:
    report = schools.school_summary_bands(_scoped_facts(spark, base)).select(
        "region", "school", "sessions", "att_pct", "att_band", "male_band", "female_band",
        "sessions_band", "disab_band")
    order = [F.col("region").asc_nulls_last(), F.col("school").asc_nulls_last()]
    path = sinks.export_report_csv(report, storage.new_folder(spark, "exports"), "school_summary", order)
    return sinks.read_csv(spark, path, report.schema)


def export_quadrant_tsv(spark: SparkSession, base: str) -> DataFrame:
    table = schools.quadrant_table(_scoped_facts(spark, base))
    path = sinks.export_tsv(table, storage.new_folder(spark, "exports"), "school_quadrants")
    return sinks.read_csv(spark, path, table.schema, sep="\t")


def approx_schools_by_region(spark: SparkSession, base: str) -> DataFrame:
    return approx.approx_schools_by_region(_facts(spark, base))


def approx_participation_quantiles(spark: SparkSession, base: str) -> DataFrame:
    return approx.approx_participation_quantiles(_scoped_facts(spark, base))


def approx_school_quadrants(spark: SparkSession, base: str) -> DataFrame:
    return approx.approx_school_quadrants(_scoped_facts(spark, base))


def approx_top_schools(spark: SparkSession, base: str) -> DataFrame:
    return approx.approx_top_schools(_scoped_facts(spark, base))


def followup_risk_model(spark: SparkSession, base: str) -> DataFrame:
    return models.followup_risk_model(_facts(spark, base))


def forecast_weekly_sessions(spark: SparkSession, base: str) -> DataFrame:
    return models.forecast_weekly_sessions(_facts(spark, base))


def participation_anomalies(spark: SparkSession, base: str) -> DataFrame:
    return models.participation_anomalies(_facts(spark, base))


def refresh_dashboard(spark: SparkSession, base: str) -> DataFrame:
    """Store the facts, then write every dashboard output of the default scope."""
    stored = facts_store.build_session_facts(spark, tables.session_reports(spark, base),
                                             storage.new_folder(spark, "facts"))
    return refresh.refresh_dashboard(spark, stored, _registry(spark, base), _catalogue(spark, base),
                                     Scope(), storage.new_folder(spark, "dashboard"))


def followup_history(spark: SparkSession, base: str) -> DataFrame:
    return history.followup_history(_facts(spark, base))


def region_weekly_sessions(spark: SparkSession, base: str) -> DataFrame:
    return history.region_weekly_sessions(_facts(spark, base))


def curriculum_completion(spark: SparkSession, base: str) -> DataFrame:
    return history.curriculum_completion(_facts(spark, base), _catalogue(spark, base))


def consolidate_session_reports(spark: SparkSession, base: str) -> DataFrame:
    """Write one record per session, and each replaced form with its successor; return the records."""
    folder = storage.new_folder(spark, "consolidated")
    tagged = consolidation.tag_replaced(tables.session_reports(spark, base), _registry(spark, base), _catalogue(spark, base)).checkpoint()
    consolidation.consolidated(tagged).write.parquet(f"{folder}/records")
    consolidation.replaced(tagged).write.parquet(f"{folder}/replaced")
    return spark.read.parquet(f"{folder}/records")


def _repaired(spark: SparkSession, base: str) -> DataFrame:
    return consolidation.repair_session_reports(tables.session_reports(spark, base), _registry(spark, base))


def repair_session_reports(spark: SparkSession, base: str) -> DataFrame:
    """Write the repaired reports, and every repaired value with its old text; return the reports."""
    folder = storage.new_folder(spark, "repaired")
    _repaired(spark, base).write.parquet(f"{folder}/reports")
    repaired = spark.read.parquet(f"{folder}/reports")
    consolidation.repairs(repaired).write.parquet(f"{folder}/repairs")
    return repaired.select(*consolidation.REPAIRED_COLUMNS)


def build_school_register(spark: SparkSession, base: str) -> DataFrame:
    """A first register of all schools; later runs update one folder, see ``plans.register``."""
    return register.update_register(spark, storage.new_folder(spark, "schools"), tables.session_reports(spark, base), _registry(spark, base))


def kpi_revision_history(spark: SparkSession, base: str) -> DataFrame:
    return history.kpi_revision_history(_facts(spark, base), _registry(spark, base))


def school_dropout_curve(spark: SparkSession, base: str) -> DataFrame:
    return journeys.school_dropout_curve(_repaired(spark, base), _registry(spark, base))


def session_paths(spark: SparkSession, base: str) -> DataFrame:
    storage.storage_root(spark)
    return journeys.session_paths(_repaired(spark, base), _catalogue(spark, base))


def headteacher_continuity(spark: SparkSession, base: str) -> DataFrame:
    return journeys.headteacher_continuity(_repaired(spark, base))


def active_schools_by_period(spark: SparkSession, base: str) -> DataFrame:
    """Store the monthly counts, then answer every period from them."""
    stored = storage.new_folder(spark, "monthly-activity")
    activity.monthly_activity(_repaired(spark, base)).write.parquet(stored)
    return activity.active_schools_by_period(spark.read.parquet(stored), _registry(spark, base))


def activity_breaks(spark: SparkSession, base: str) -> DataFrame:
    storage.storage_root(spark)
    return activity.activity_breaks(_repaired(spark, base))
