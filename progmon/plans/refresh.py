"""Refreshing a whole dashboard for one scope from the stored fact table.

Each output is an independent Spark job over the stored facts (partition-pruned to the
scope's year) and is written to its own folder under the output root. The returned
summary lists every output (its folder is ``out_root/<output>``) with its row count, read
back from what was written.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from progmon.operators import curriculum, equity, national, quality, records, regional, schools
from progmon.operators.scope import Scope, held_scope

Output = Callable[[DataFrame, DataFrame, DataFrame, Scope], DataFrame]

# Every dashboard output of a scope: name -> builder(facts, registry, catalogue, scope).
DASHBOARD_OUTPUTS: dict[str, Output] = {
    "national_kpis": lambda f, r, c, s: national.national_kpis(f, r, s),
    "overview_card": lambda f, r, c, s: national.overview_card(f, r, s),
    "kpi_status": lambda f, r, c, s: national.kpi_status(f, r, s),
    "national_narrative": lambda f, r, c, s: national.national_narrative(f, r, s),
    "weekly_status_counts": lambda f, r, c, s: national.weekly_status_counts(f, s),
    "weekly_trend": lambda f, r, c, s: national.weekly_trend(f, s),
    "implementation_funnel": lambda f, r, c, s: national.implementation_funnel(f, r, s),
    "rollout_kpis": lambda f, r, c, s: curriculum.rollout_kpis(f, s),
    "rollout_stages": lambda f, r, c, s: curriculum.rollout_stages(f, s),
    "theme_distribution": lambda f, r, c, s: curriculum.theme_distribution(f, c, s),
    "theme_region_matrix": lambda f, r, c, s: curriculum.theme_region_matrix(f, c, s),
    "gender_gap_by_region": lambda f, r, c, s: equity.gender_gap_by_region(f, s),
    "gender_share": lambda f, r, c, s: equity.gender_share(f, s),
    "disability_by_region": lambda f, r, c, s: equity.disability_by_region(f, s),
    "disability_types": lambda f, r, c, s: equity.disability_types(f, s),
    "leadership_roles_long": lambda f, r, c, s: equity.leadership_roles_long(f, s),
    "regional_scorecard": lambda f, r, c, s: regional.regional_scorecard_bands(f, r, s),
    "school_summary": lambda f, r, c, s: schools.school_summary_bands(f, s),
    "school_summary_recent": lambda f, r, c, s: schools.school_summary_recent(f, s),
    "school_quadrants": lambda f, r, c, s: schools.school_quadrants(f, s),
    "quadrant_table": lambda f, r, c, s: schools.quadrant_table(f, s),
    "priority_schools": lambda f, r, c, s: schools.priority_schools(f, s),
    "followup_schools": lambda f, r, c, s: schools.followup_schools(f, s),
    "school_profile": lambda f, r, c, s: schools.school_profile(f, s),
    "school_narrative": lambda f, r, c, s: schools.school_narrative(f, s),
    "school_timeline": lambda f, r, c, s: schools.school_timeline(f, s),
    "school_gender_trend": lambda f, r, c, s: schools.school_gender_trend(f, s),
    "submission_records": lambda f, r, c, s: records.submission_records(f, s),
    "filter_domains": lambda f, r, c, s: quality.filter_domains(f),
    "held_reports": lambda f, r, c, s: held_scope(f, s),
}


def refresh_dashboard(spark: SparkSession, facts: DataFrame, registry: DataFrame,
                      catalogue: DataFrame, scope: Scope, out_root: str,
                      outputs: dict[str, Output] | None = None) -> DataFrame:
    """Write every dashboard output of ``scope`` under ``out_root``; return the summary."""
    summary = None
    for name, build in (outputs or DASHBOARD_OUTPUTS).items():
        path = f"{out_root.rstrip('/')}/{name}"
        build(facts, registry, catalogue, scope).write.mode("errorifexists").parquet(path)
        written = spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("output"), "rows")
        summary = written if summary is None else summary.unionByName(written)
    return summary
