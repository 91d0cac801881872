"""Every academic year at once: headline measures, scorecards, follow-up sizes, theme
coverage, school progress and reporting delays, each in one job instead of one dashboard
scope at a time.

Each result reuses the per-scope partial aggregates with the year (and region) as extra
grouping keys, so the whole history costs one shuffle of per-school partials rather than
one scan per year. Year lists (a handful of values) are attached as small arrays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from progmon.functions.exprs import exact_mean_tenths, r1, week_start
from progmon.operators.curriculum import mark_extremes, stage_of, theme_counts, theme_domain
from progmon.operators.dimensions import small
from progmon.operators.national import kpis_from_partials, national_total_value, school_partials
from progmon.functions.sqltext import mean_tenths_sql, pct_true_sql, r1_sql, week_start_sql
from progmon.operators.prepare import FACTS_CTE, HELD
from progmon.operators.regional import (
    coverage_from_metrics, metrics_from_partials, region_partials, scorecard_from_coverage,
)
from progmon.operators.schools import LOW_PARTICIPATION_BELOW
from progmon.operators.scope import Scope

YEAR = "academic_year"
ADDITIVE = ["rows_all", "rows_held", "students", "pct_tenths", "pct_n", "ht_true", "ht_known",
            "gcc_true", "gcc_known", "dis_true", "dis_known"]


def _dated(facts: DataFrame) -> DataFrame:
    return facts.where(F.col(YEAR).isNotNull())


def years_array(facts: DataFrame) -> Column:
    """The sorted distinct academic years of the facts, as a scalar array (a few values)."""
    return _dated(facts).agg(F.sort_array(F.collect_set(YEAR))).scalar()


KPI_HISTORY_COLUMNS = ["academic_year", "region", "schools_reporting", "schools_held",
                       "total_submissions", "total_sessions_held", "total_students",
                       "avg_participation", "ht_present_pct", "disability_rate", "coverage_pct"]


def kpis_by_year_region(facts: DataFrame, registry: DataFrame) -> DataFrame:
    """Headline measures per academic year, nationally (region NULL) and per region."""
    total = national_total_value(registry)
    partials = school_partials(_dated(facts), Scope(year=None), keys=[YEAR, "region"])
    regional = kpis_from_partials(partials.where(F.col("region").isNotNull()), total,
                                  keys=[YEAR, "region"])
    per_name = (partials.groupBy(YEAR, "school")
                .agg(*[F.sum(c).alias(c) for c in ADDITIVE], F.max("latest").alias("latest")))
    national = (kpis_from_partials(per_name, total, keys=[YEAR])
                .withColumn("region", F.lit(None).cast("string")))
    return regional.unionByName(national).select(*KPI_HISTORY_COLUMNS)


def kpi_revision_history(facts: DataFrame, registry: DataFrame) -> DataFrame:
    """Each academic year's headline measures as they stood at the end of every month.

    Only forms that had arrived by then count. Nothing is computed again for each month: every
    school is counted in the month of its first form (and of its first held session), all
    other measures are sums, and the months of a year are then added up in order.
    """
    arrived = _dated(facts).where("submission_date IS NOT NULL").withColumn("as_of", F.last_day("submission_date"))
    partials = school_partials(arrived, Scope(year=None), keys=[YEAR, "as_of"])
    earlier = Window.partitionBy(YEAR, "school").orderBy("as_of").rowsBetween(Window.unboundedPreceding, -1)
    named = F.col("school").isNotNull()
    counts = {"schools_reporting": F.count_if(named & F.col("before").isNull()),
              "schools_held": F.count_if(named & (F.col("rows_held") > 0) & (F.coalesce("before", F.lit(0)) == 0))}
    monthly = (partials.withColumn("before", F.sum("rows_held").over(earlier)).groupBy(YEAR, "as_of")
               .agg(*[c.alias(name) for name, c in counts.items()], *[F.sum(c).alias(c) for c in ADDITIVE]))
    so_far = Window.partitionBy(YEAR).orderBy("as_of")
    known = monthly.select(YEAR, "as_of", *[F.sum(c).over(so_far).alias(c) for c in [*counts, *ADDITIVE]])
    share = lambda part, whole: r1(F.try_divide(F.col(part).cast("double"), F.col(whole).cast("double")) * 100.0)
    return known.withColumn("total", national_total_value(registry)).select(
        YEAR, "as_of", "schools_reporting", "schools_held", F.col("rows_all").alias("total_submissions"), F.col("rows_held").alias("total_sessions_held"),
        F.coalesce("students", F.lit(0)).cast("long").alias("total_students"),
        r1(F.try_divide(F.col("pct_tenths").cast("double"), F.col("pct_n") * 10.0)).alias("avg_participation"),
        share("ht_true", "ht_known").alias("ht_present_pct"), share("dis_true", "dis_known").alias("disability_rate"),
        share("schools_reporting", "total").alias("coverage_pct"))


def scorecard_by_year(facts: DataFrame, registry: DataFrame) -> DataFrame:
    """The ranked regional scorecard of every academic year (ranks restart each year)."""
    metrics = metrics_from_partials(region_partials(_dated(facts), Scope(year=None), keys=[YEAR]),
                                    keys=[YEAR])
    per_year = registry.select("*", F.explode(years_array(facts)).alias(YEAR))
    cov = coverage_from_metrics(per_year, metrics, keys=[YEAR])
    return scorecard_from_coverage(cov, keys=[YEAR]).select(
        YEAR, "region", "rank", "schools", "coverage_pct", "sessions_held", "avg_attend_pct",
        "ht_pct", "inclusion_pct", "score")


def followup_counts_by_year_region(facts: DataFrame) -> DataFrame:
    """Follow-up list sizes per academic year, nationally and per region, by reason.

    Within one region a pair's name is matched inside that region only; nationally a name
    held in any region is not a no-session school, so the two levels are computed apart.
    """
    held = F.col("held_status") == HELD
    pairs = (_dated(facts).withColumn("_held", held)
             .groupBy(YEAR, "school", "region")
             .agg(F.count_if(F.col("_held")).alias("sessions"),
                  exact_mean_tenths("participation_pct", F.col("_held")).alias("avg")))
    low = (F.col("sessions") > 0) & (F.col("avg") < LOW_PARTICIPATION_BELOW)

    def counts(df, none_cond, keys):
        return df.groupBy(*keys).agg(F.count_if(none_cond).cast("long").alias("no_session"),
                                     F.count_if(low).cast("long").alias("low_participation"))

    regional = counts(pairs.where(F.col("region").isNotNull()), F.col("sessions") == 0,
                      [YEAR, "region"])
    name_held = F.max("sessions").over(Window.partitionBy(YEAR, "school")) > 0
    national = counts(pairs.withColumn("_name_held", name_held), ~F.col("_name_held"), [YEAR]) \
        .withColumn("region", F.lit(None).cast("string"))
    both = regional.unionByName(national)
    return both.select(YEAR, "region", "no_session", "low_participation",
                       (F.col("no_session") + F.col("low_participation")).alias("followup"))


def theme_distribution_by_year(facts: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Held sessions per value theme for every academic year, zero-filled, with marks."""
    held = _dated(facts).where(F.col("held_status") == HELD)
    counts = theme_counts(held, catalogue, keys=[YEAR])
    grid = theme_domain(catalogue).select("value_theme", F.explode(years_array(facts)).alias(YEAR))
    filled = (grid.join(counts, [YEAR, "value_theme"], "left")
              .select(YEAR, "value_theme", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n")))
    return mark_extremes(filled, keys=[YEAR]).select(YEAR, "value_theme", "n", "mark")


def school_year_progress(facts: DataFrame) -> DataFrame:
    """Highest session reached and rollout stage of every school name in every year."""
    rows = _dated(facts).where((F.col("held_status") == HELD) & F.col("school").isNotNull()
                               & F.col("session_num").isNotNull())
    top = rows.groupBy(YEAR, "school").agg(F.max("session_num").alias("max_session"),
                                           F.count(F.lit(1)).alias("sessions"))
    _, stage = stage_of(F.col("max_session"))
    return top.select(YEAR, "school", "max_session", "sessions", stage.alias("stage"))


def reporting_delay_by_region(facts: DataFrame) -> DataFrame:
    """Days from session to arrival per academic year and region (NULL region kept).

    The exact median keeps one counter per distinct delay, which the calendar bounds.
    """
    delay = F.datediff(F.col("submission_date"), F.col("session_date"))
    rows = (_dated(facts).where(F.col("session_date").isNotNull() & F.col("submission_date").isNotNull())
            .withColumn("delay", delay))
    return (rows.groupBy(YEAR, "region")
            .agg(F.count(F.lit(1)).alias("n"),
                 F.median("delay").cast("double").alias("median_delay"),
                 F.max("delay").alias("max_delay"), F.min("delay").alias("min_delay"),
                 F.count_if(F.col("delay") > 30).cast("long").alias("over_30")))


# DuckDB reference SQL over the whole tables.
_KPI_SELECT = f"""CAST(count(DISTINCT school) AS BIGINT) AS schools_reporting,
       CAST(count(DISTINCT CASE WHEN held_status = 'Held' THEN school END) AS BIGINT) AS schools_held,
       CAST(count(*) AS BIGINT) AS total_submissions,
       CAST(count_if(held_status = 'Held') AS BIGINT) AS total_sessions_held,
       CAST(coalesce(sum(CASE WHEN held_status = 'Held' THEN total_attended END), 0) AS BIGINT) AS total_students,
       {r1_sql(mean_tenths_sql("CASE WHEN held_status = 'Held' THEN participation_pct END"))} AS avg_participation,
       {r1_sql(pct_true_sql("CASE WHEN held_status = 'Held' THEN headteacher_present END"))} AS ht_present_pct,
       {r1_sql(pct_true_sql("CASE WHEN held_status = 'Held' THEN disability_included END"))} AS disability_rate,
       {r1_sql("CAST(count(DISTINCT school) AS DOUBLE) / (SELECT sum(region_total) FROM region_registry) * 100.0")} AS coverage_pct"""

KPIS_BY_YEAR_REGION_SQL = f"""WITH {FACTS_CTE},
d AS (SELECT * FROM facts WHERE academic_year IS NOT NULL)
SELECT academic_year, region, {_KPI_SELECT} FROM d WHERE region IS NOT NULL GROUP BY academic_year, region
UNION ALL
SELECT academic_year, CAST(NULL AS VARCHAR), {_KPI_SELECT} FROM d GROUP BY academic_year"""

FOLLOWUP_COUNTS_BY_YEAR_REGION_SQL = f"""WITH {FACTS_CTE},
d AS (SELECT * FROM facts WHERE academic_year IS NOT NULL),
pairs AS (SELECT academic_year, school, region, count_if(held_status = 'Held') AS sessions,
                 {mean_tenths_sql("CASE WHEN held_status = 'Held' THEN participation_pct END")} AS avg
          FROM d GROUP BY ALL),
names AS (SELECT academic_year, school, max(sessions) AS best FROM pairs GROUP BY ALL),
r AS (SELECT academic_year, region, CAST(count_if(sessions = 0) AS BIGINT) AS no_session,
             CAST(count_if(coalesce(sessions > 0 AND avg < 50, FALSE)) AS BIGINT) AS low_participation
      FROM pairs WHERE region IS NOT NULL GROUP BY ALL),
n AS (SELECT p.academic_year, CAST(NULL AS VARCHAR) AS region,
             CAST(count_if(m.best = 0) AS BIGINT) AS no_session,
             CAST(count_if(coalesce(p.sessions > 0 AND p.avg < 50, FALSE)) AS BIGINT) AS low_participation
      FROM pairs p JOIN names m ON p.academic_year = m.academic_year
                              AND p.school IS NOT DISTINCT FROM m.school
      GROUP BY p.academic_year)
SELECT academic_year, region, no_session, low_participation, no_session + low_participation AS followup
FROM (SELECT * FROM r UNION ALL SELECT * FROM n)"""

THEME_DISTRIBUTION_BY_YEAR_SQL = f"""WITH {FACTS_CTE},
years AS (SELECT DISTINCT academic_year FROM facts WHERE academic_year IS NOT NULL),
themes AS (SELECT DISTINCT value_theme FROM session_catalogue WHERE value_theme <> 'Orientation'),
c AS (SELECT f.academic_year, c.value_theme, count(*) AS n FROM facts f
      JOIN session_catalogue c ON f.session_clean = c.session_clean
      WHERE f.held_status = 'Held' AND f.academic_year IS NOT NULL AND c.value_theme <> 'Orientation'
      GROUP BY ALL),
g AS (SELECT y.academic_year, t.value_theme, CAST(coalesce(c.n, 0) AS BIGINT) AS n
      FROM years y CROSS JOIN themes t
      LEFT JOIN c ON c.academic_year = y.academic_year AND c.value_theme = t.value_theme)
SELECT academic_year, value_theme, n,
       CASE WHEN n = max(n) OVER (PARTITION BY academic_year) THEN 'max'
            WHEN n = min(n) OVER (PARTITION BY academic_year) THEN 'min' ELSE 'middle' END AS mark
FROM g"""

SCHOOL_YEAR_PROGRESS_SQL = f"""WITH {FACTS_CTE},
t AS (SELECT academic_year, school, max(session_num) AS max_session, CAST(count(*) AS BIGINT) AS sessions
      FROM facts WHERE held_status = 'Held' AND academic_year IS NOT NULL AND school IS NOT NULL
                   AND session_num IS NOT NULL GROUP BY ALL)
SELECT academic_year, school, max_session, sessions,
       CASE WHEN max_session >= 7 THEN 'Sessions 7+' WHEN max_session >= 4 THEN 'Sessions 4–6'
            WHEN max_session >= 1 THEN 'Sessions 1–3' ELSE 'Session 0 only' END AS stage
FROM t"""

REPORTING_DELAY_BY_REGION_SQL = f"""WITH {FACTS_CTE},
d AS (SELECT academic_year, region, CAST(date_diff('day', session_date, submission_date) AS INTEGER) AS delay
      FROM facts WHERE session_date IS NOT NULL AND submission_date IS NOT NULL
                   AND academic_year IS NOT NULL)
SELECT academic_year, region, CAST(count(*) AS BIGINT) AS n, CAST(median(delay) AS DOUBLE) AS median_delay,
       max(delay) AS max_delay, min(delay) AS min_delay, CAST(count_if(delay > 30) AS BIGINT) AS over_30
FROM d GROUP BY ALL"""


def _quarter_sql(c: str) -> str:
    return f"0.25 * (CASE WHEN coalesce({c}, 0.0) > 100 THEN 100.0 ELSE coalesce({c}, 0.0) END)"


SCORECARD_BY_YEAR_SQL = f"""WITH {FACTS_CTE},
d AS (SELECT * FROM facts WHERE academic_year IS NOT NULL),
years AS (SELECT DISTINCT academic_year FROM d),
m AS (SELECT academic_year, region, count(DISTINCT school) AS schools,
             count_if(held_status = 'Held') AS sessions_held,
             {r1_sql(mean_tenths_sql("CASE WHEN held_status = 'Held' THEN participation_pct END"))} AS avg_attend,
             {r1_sql(pct_true_sql("CASE WHEN held_status = 'Held' THEN headteacher_present END"))} AS ht_pct,
             {r1_sql(pct_true_sql("CASE WHEN held_status = 'Held' THEN disability_included END"))} AS disab_pct
      FROM d WHERE region IS NOT NULL GROUP BY academic_year, region),
cov AS (SELECT y.academic_year, g.region, g.region_order,
               CAST(coalesce(m.schools, 0) AS BIGINT) AS schools,
               {r1_sql('CAST(coalesce(m.schools, 0) AS DOUBLE) / g.region_total * 100.0')} AS coverage_pct,
               CAST(coalesce(m.sessions_held, 0) AS BIGINT) AS sessions_held,
               m.avg_attend, m.ht_pct, m.disab_pct
        FROM years y CROSS JOIN region_registry g
        LEFT JOIN m ON m.academic_year = y.academic_year AND m.region = g.region),
s AS (SELECT *, {r1_sql(' + '.join(_quarter_sql(c) for c in ['coverage_pct', 'avg_attend', 'ht_pct', 'disab_pct']))} AS score
      FROM cov)
SELECT academic_year, region,
       CAST(row_number() OVER (PARTITION BY academic_year ORDER BY score DESC, region_order) AS INTEGER) AS rank,
       schools, coverage_pct, sessions_held, avg_attend AS avg_attend_pct, ht_pct,
       disab_pct AS inclusion_pct, score
FROM s"""


def followup_history(facts: DataFrame) -> DataFrame:
    """Every (school, region) pair of every academic year with its follow-up status that
    year (national scope): 'no_session', 'low_participation' or NULL when not listed."""
    held = F.col("held_status") == HELD
    pairs = (_dated(facts).withColumn("_held", held)
             .groupBy(YEAR, "school", "region")
             .agg(F.count_if(F.col("_held")).alias("sessions"),
                  exact_mean_tenths("participation_pct", F.col("_held")).alias("avg_participation")))
    name_held = F.max("sessions").over(Window.partitionBy(YEAR, "school")) > 0
    reason = (F.when(~name_held, F.lit("no_session"))
              .when((F.col("sessions") > 0) & (F.col("avg_participation") < LOW_PARTICIPATION_BELOW),
                    F.lit("low_participation")))
    return (pairs.withColumn("reason", reason)
            .select(YEAR, "school", "region", "sessions", "avg_participation", "reason",
                    F.col("reason").isNotNull().alias("on_list")))


def region_weekly_sessions(facts: DataFrame) -> DataFrame:
    """Held sessions per region and Sunday-start week over the whole history."""
    rows = facts.where((F.col("held_status") == HELD) & F.col("region").isNotNull()
                       & F.col("session_date").isNotNull())
    return rows.groupBy("region", week_start("session_date").alias("week_start")) \
        .agg(F.count(F.lit(1)).alias("n"))


FOLLOWUP_HISTORY_SQL = f"""WITH {FACTS_CTE},
d AS (SELECT * FROM facts WHERE academic_year IS NOT NULL),
p AS (SELECT academic_year, school, region, CAST(count_if(held_status = 'Held') AS BIGINT) AS sessions,
             {mean_tenths_sql("CASE WHEN held_status = 'Held' THEN participation_pct END")} AS avg_participation
      FROM d GROUP BY ALL),
r AS (SELECT *, CASE WHEN max(sessions) OVER (PARTITION BY academic_year, school) = 0 THEN 'no_session'
                     WHEN sessions > 0 AND avg_participation < 50 THEN 'low_participation' END AS reason
      FROM p)
SELECT academic_year, school, region, sessions, avg_participation, reason, reason IS NOT NULL AS on_list
FROM r"""

REGION_WEEKLY_SESSIONS_SQL = f"""WITH {FACTS_CTE}
SELECT region, {week_start_sql('session_date')} AS week_start, CAST(count(*) AS BIGINT) AS n
FROM facts WHERE held_status = 'Held' AND region IS NOT NULL AND session_date IS NOT NULL
GROUP BY ALL"""


def curriculum_completion(facts: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Per academic year and school name: catalogue sessions held at least once, and that
    count as a share of the whole catalogue (r1). Sessions outside the catalogue do not
    count; repeats of a session count once."""
    sessions = small(catalogue.select("session_clean").distinct())
    size = catalogue.select("session_clean").distinct().agg(F.count(F.lit(1))).scalar()
    held = (_dated(facts).where((F.col("held_status") == HELD) & F.col("school").isNotNull())
            .select(YEAR, "school", "session_clean").distinct()
            .join(sessions, "session_clean"))
    return (held.groupBy(YEAR, "school").agg(F.count(F.lit(1)).alias("sessions_covered"))
            .withColumn("_size", size)
            .select(YEAR, "school", "sessions_covered",
                    r1(F.col("sessions_covered") / F.col("_size") * 100.0).alias("pct_covered")))


CURRICULUM_COMPLETION_SQL = f"""WITH {FACTS_CTE},
h AS (SELECT DISTINCT f.academic_year, f.school, f.session_clean FROM facts f
      JOIN (SELECT DISTINCT session_clean FROM session_catalogue) c ON f.session_clean = c.session_clean
      WHERE f.held_status = 'Held' AND f.academic_year IS NOT NULL AND f.school IS NOT NULL),
g AS (SELECT academic_year, school, CAST(count(*) AS BIGINT) AS sessions_covered FROM h GROUP BY ALL)
SELECT academic_year, school, sessions_covered,
       {r1_sql('CAST(sessions_covered AS DOUBLE) / (SELECT count(DISTINCT session_clean) FROM session_catalogue) * 100.0')} AS pct_covered
FROM g"""

KPI_REVISION_HISTORY_SQL = f"""WITH {FACTS_CTE},
known AS (SELECT DISTINCT academic_year, last_day(submission_date) AS as_of FROM facts WHERE academic_year IS NOT NULL AND submission_date IS NOT NULL),
forms AS (SELECT k.as_of, f.*, held_status = 'Held' AS held FROM known k JOIN facts f ON f.academic_year = k.academic_year AND f.submission_date <= k.as_of)
SELECT academic_year, as_of, count(DISTINCT school) AS schools_reporting, count(DISTINCT CASE WHEN held THEN school END) AS schools_held,
       count(*) AS total_submissions, CAST(count_if(held) AS BIGINT) AS total_sessions_held,
       CAST(coalesce(sum(CASE WHEN held THEN total_attended END), 0) AS BIGINT) AS total_students,
       {r1_sql(mean_tenths_sql("CASE WHEN held THEN participation_pct END"))} AS avg_participation,
       {r1_sql(pct_true_sql("CASE WHEN held THEN headteacher_present END"))} AS ht_present_pct,
       {r1_sql(pct_true_sql("CASE WHEN held THEN disability_included END"))} AS disability_rate,
       {r1_sql("count(DISTINCT school) / (SELECT sum(region_total) FROM region_registry) * 100.0")} AS coverage_pct
FROM forms GROUP BY academic_year, as_of"""
