"""National headline results of a scope: KPIs, weekly counts and trend, top session and
region, the delivery funnel, traffic-light statuses and the narrative.

Every measure is computed from one pass over ALL: rows are first reduced per school name
(partial aggregation absorbs a heavy school inside each input partition), and the school
partials are then summed into one row, so distinct-school counts need no second shuffle.
The registry total enters as a scalar subquery over the 16-row registry.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from progmon.functions.exprs import num_text, r1, tenths, week_start
from progmon.operators.scope import Scope, all_scope, held_scope, held_within_all
from progmon.operators.schools import followup_from_pairs
from progmon.plans.storage import storage_root
from progmon.functions.sqltext import mean_tenths_sql, pct_true_sql, r1_sql, week_start_sql
from progmon.operators.prepare import FACTS_CTE

KPI_COLUMNS = ["schools_reporting", "schools_held", "total_submissions", "total_sessions_held",
               "total_students", "avg_participation", "ht_present_pct", "gcc_present_pct",
               "sessions_with_disab", "disability_rate", "coverage_pct", "latest_date"]


def national_total_value(registry: DataFrame) -> Column:
    """The registry's school total as a scalar (the coverage denominator)."""
    return registry.agg(F.sum("region_total").cast("long")).scalar()


def _partial_aggs(held) -> list[Column]:
    sd = F.col("session_date")

    def when_held(c):
        return F.when(held, F.col(c))

    return [F.count(F.lit(1)).alias("rows_all"),
            F.count_if(held).alias("rows_held"),
            F.sum(when_held("total_attended")).alias("students"),
            F.sum(tenths(when_held("participation_pct"))).alias("pct_tenths"),
            F.count(when_held("participation_pct")).alias("pct_n"),
            F.count_if(held & F.col("headteacher_present")).alias("ht_true"),
            F.count(when_held("headteacher_present")).alias("ht_known"),
            F.count_if(held & F.col("gcc_present")).alias("gcc_true"),
            F.count(when_held("gcc_present")).alias("gcc_known"),
            F.count_if(held & F.col("disability_included")).alias("dis_true"),
            F.count(when_held("disability_included")).alias("dis_known"),
            F.max(F.when(held, sd)).alias("latest")]


def school_partials(facts: DataFrame, scope: Scope, keys: list[str] | None = None) -> DataFrame:
    """Per school name (and ``keys``) of ALL: additive partials of every headline measure."""
    return (all_scope(facts, scope)
            .withColumn("_held", held_within_all(scope))
            .groupBy(*(keys or []), "school")
            .agg(*_partial_aggs(F.col("_held"))))


def kpis_from_partials(partials: DataFrame, total: Column, keys: list[str] | None = None) -> DataFrame:
    """Combine school partials into the twelve headline measures (per ``keys``)."""
    def ratio(a, b):
        return r1(F.try_divide(F.sum(a).cast("double"), F.sum(b).cast("double")) * 100.0)

    named = F.col("school").isNotNull()
    aggs = [
        F.count_if(named).cast("long").alias("schools_reporting"),
        F.count_if(named & (F.col("rows_held") > 0)).cast("long").alias("schools_held"),
        F.coalesce(F.sum("rows_all"), F.lit(0)).cast("long").alias("total_submissions"),
        F.coalesce(F.sum("rows_held"), F.lit(0)).cast("long").alias("total_sessions_held"),
        F.coalesce(F.sum("students"), F.lit(0)).cast("long").alias("total_students"),
        r1(F.try_divide(F.sum("pct_tenths").cast("double"), F.sum("pct_n") * 10.0)).alias("avg_participation"),
        ratio("ht_true", "ht_known").alias("ht_present_pct"),
        ratio("gcc_true", "gcc_known").alias("gcc_present_pct"),
        F.coalesce(F.sum("dis_true"), F.lit(0)).cast("long").alias("sessions_with_disab"),
        ratio("dis_true", "dis_known").alias("disability_rate"),
        F.max("latest").alias("latest_date"),
    ]
    out = partials.groupBy(*(keys or [])).agg(*aggs) if keys else partials.agg(*aggs)
    # bind the scalar to a column once; rounding then refers to the column, not the subquery
    out = out.withColumn("_total", total.cast("double")).withColumn(
        "coverage_pct", r1(F.try_divide(F.col("schools_reporting").cast("double"), F.col("_total")) * 100.0))
    return out.select(*(keys or []), *KPI_COLUMNS)


def national_kpis(facts: DataFrame, registry: DataFrame, scope: Scope = Scope()) -> DataFrame:
    """One row of the twelve headline measures for the scope, also when it is empty.

    Coverage always divides by the national registry total, even under a region filter.
    """
    return kpis_from_partials(school_partials(facts, scope), national_total_value(registry))


def weekly_status_counts(facts: DataFrame, scope: Scope = Scope()) -> DataFrame:
    """Dated submissions of ALL per Sunday-start week and held status (empty weeks absent)."""
    return (all_scope(facts, scope)
            .where(F.col("session_date").isNotNull())
            .groupBy(week_start("session_date").alias("week_start"), "held_status")
            .agg(F.count(F.lit(1)).alias("n")))


def trend_from_weeks(weeks: DataFrame) -> DataFrame:
    """Trend row from weekly counts (``week``, ``n``); the NULL week sorts last."""
    key = F.struct(F.col("week").isNull().alias("undated"), F.col("week").alias("week"))
    last_key = weeks.agg(F.max(key)).scalar()
    item = F.struct(F.col("week").alias("week"), F.col("n").alias("n"))
    picked = weeks.agg(F.max_by(item, key).alias("last"),
                       F.max_by(item, F.when(key < last_key, key)).alias("prev"),
                       F.count(F.lit(1)).alias("weeks"))
    last_n = F.col("last.n")
    prev_n = F.col("prev.n")
    trend = (F.when(F.col("weeks") < 2, "developing").when(last_n > prev_n, "increasing")
             .when(last_n < prev_n, "declining").otherwise("stable"))
    return picked.select(trend.alias("trend"),
                         F.col("last.week").alias("last_week"), last_n.cast("long").alias("last_n"),
                         F.col("prev.week").alias("prev_week"), prev_n.cast("long").alias("prev_n"))


def weekly_trend(facts: DataFrame, scope: Scope = Scope()) -> DataFrame:
    """Compare the held-session counts of the last two observed weeks.

    Undated rows form one week that sorts after every dated week. The weekly table has one
    row per calendar week; the last two are picked with ``max_by`` aggregates.
    """
    weeks = (held_scope(facts, scope)
             .groupBy(week_start("session_date").alias("week"))
             .agg(F.count(F.lit(1)).alias("n")))
    return trend_from_weeks(weeks)


def top_from_counts(counts: DataFrame, column: str, out: str) -> DataFrame:
    """Most frequent value of ``counts`` (``column``, ``n``); ties to the smallest value,
    NULL after all values; 'N/A' and 0 when there are no counts."""
    order = F.struct((-F.col("n")).alias("neg_n"), F.col(column).isNull().alias("is_null"),
                     F.col(column).alias("value"))
    best = counts.agg(F.min(order).alias("best"))
    found = F.col("best").isNotNull()
    return best.select(F.when(found, F.col("best.value")).otherwise(F.lit("N/A")).alias(out),
                       F.when(found, -F.col("best.neg_n")).otherwise(F.lit(0)).cast("long").alias("n"))


def _top_value(held: DataFrame, column: str, out: str) -> DataFrame:
    counts = held.groupBy(column).agg(F.count(F.lit(1)).alias("n"))
    return top_from_counts(counts, column, out)


def top_session(facts: DataFrame, scope: Scope = Scope()) -> DataFrame:
    return _top_value(held_scope(facts, scope), "session_clean", "top_session")


def top_region(facts: DataFrame, scope: Scope = Scope()) -> DataFrame:
    return _top_value(held_scope(facts, scope), "region", "top_region")


FUNNEL_STAGES = [
    (1, "Schools in programme"),
    (2, "Schools submitted data"),
    (3, "Schools: session held"),
    (4, "Sessions with ≥75% attendance"),
]


def implementation_funnel(facts: DataFrame, registry: DataFrame, scope: Scope = Scope()) -> DataFrame:
    """Registered schools -> schools reporting -> schools holding -> well-attended sessions.

    Each stage is a share of the national total; the last stage counts sessions, so it can
    pass 100%.
    """
    held = F.col("_held")
    total = national_total_value(registry)
    parts = (all_scope(facts, scope)
             .withColumn("_held", held_within_all(scope))
             .groupBy("school")
             .agg(F.count_if(held).alias("held_rows"),
                  F.count_if(held & (F.col("participation_pct") >= 75)).alias("good_rows")))
    named = F.col("school").isNotNull()
    one = parts.agg(
        F.count_if(named).cast("long").alias("s2"),
        F.count_if(named & (F.col("held_rows") > 0)).cast("long").alias("s3"),
        F.coalesce(F.sum("good_rows"), F.lit(0)).cast("long").alias("s4"),
    ).withColumn("s1", total)
    stages = F.array(*[F.struct(F.lit(order).alias("stage_order"), F.lit(label).alias("stage"),
                                F.col(f"s{order}").alias("n")) for order, label in FUNNEL_STAGES])
    return (one.select(F.inline(stages), F.col("s1").cast("double").alias("_total"))
            .withColumn("pct", r1(F.try_divide(F.col("n").cast("double"), F.col("_total")) * 100.0))
            .select(F.col("stage_order").cast("int"), "stage", F.col("n").cast("long"), "pct"))


# Traffic-light thresholds of the headline KPIs: (green at or above, amber at or above).
COVERAGE_GREEN, COVERAGE_AMBER = 70, 50
ATTENDANCE_GREEN, ATTENDANCE_AMBER = 75, 55
FOLLOWUP_GREEN, FOLLOWUP_AMBER = 20, 50  # at or below
HEADTEACHER_GREEN, HEADTEACHER_AMBER = 60, 40
DISABILITY_GREEN, DISABILITY_AMBER = 20, 10


def _at_least(v: Column, green: float, amber: float, low: str = "red") -> Column:
    return F.when(v.isNull(), F.lit(None).cast("string")).when(v >= green, "green") \
        .when(v >= amber, "amber").otherwise(low)


def status_columns() -> dict[str, Column]:
    """Status expressions over a row holding the card measures."""
    fu = F.col("followup_schools")
    trend = F.col("trend")
    return {
        "coverage_status": _at_least(F.col("coverage_pct"), COVERAGE_GREEN, COVERAGE_AMBER, "neutral"),
        "attendance_status": _at_least(F.col("avg_participation"), ATTENDANCE_GREEN, ATTENDANCE_AMBER),
        "followup_status": (F.when(fu.isNull(), F.lit(None).cast("string"))
                            .when(fu <= FOLLOWUP_GREEN, "green").when(fu <= FOLLOWUP_AMBER, "amber")
                            .otherwise("red")),
        "headteacher_status": _at_least(F.col("ht_present_pct"), HEADTEACHER_GREEN, HEADTEACHER_AMBER),
        "disability_status": _at_least(F.col("disability_rate"), DISABILITY_GREEN, DISABILITY_AMBER),
        "trend_status": (F.when(trend == "increasing", "green")
                         .when(trend.isin("stable", "developing"), "amber")
                         .when(trend == "declining", "red")),
    }


def _scalar(df: DataFrame, column: str) -> Column:
    return df.select(column).scalar()


# Groupings the overview card needs, computed in one pass over the scope.
_CARD_SETS = {"school": ["school"], "pair": ["school", "region"],
              "session": ["session_clean"], "region": ["region"], "week": ["_week"]}
_CARD_KEYS = ["school", "region", "session_clean", "_week"]


def card_parts(facts: DataFrame, scope: Scope = Scope()) -> DataFrame:
    """One scan of the scope: per school, per (school, region), per session, per region and
    per week, with a ``part`` label. The result has one row per school, pair, session,
    region and week, so it is checkpointed once and every card figure is read from it."""
    base = (all_scope(facts, scope)
            .withColumn("_held", held_within_all(scope))
            .withColumn("_week", week_start("session_date")))
    flags = [F.grouping(k).alias(f"_g_{k}") for k in _CARD_KEYS]
    parts = base.groupingSets(list(_CARD_SETS.values()), *_CARD_KEYS) \
        .agg(*_partial_aggs(F.col("_held")), *flags)
    label = None
    for name, keys in _CARD_SETS.items():
        cond = None
        for k in _CARD_KEYS:
            c = F.col(f"_g_{k}") == (0 if k in keys else 1)
            cond = c if cond is None else cond & c
        label = F.when(cond, F.lit(name)) if label is None else label.when(cond, F.lit(name))
    storage_root(facts.sparkSession)
    return parts.withColumn("part", label).drop(*[f"_g_{k}" for k in _CARD_KEYS]) \
        .checkpoint(eager=True)


def national_overview_card(facts: DataFrame, registry: DataFrame, scope: Scope = Scope()) -> DataFrame:
    """One row: headline figures, follow-up count, top session and region, trend, statuses."""
    parts = card_parts(facts, scope)

    def part(name):
        return parts.where(F.col("part") == name)

    kpis = kpis_from_partials(part("school"), national_total_value(registry))
    pairs = part("pair").select(
        "school", "region", F.col("rows_held").alias("sessions"),
        F.try_divide(F.col("pct_tenths").cast("double"), F.col("pct_n") * 10.0).alias("avg_participation"),
        F.col("latest").alias("last_session"))
    followups = followup_from_pairs(pairs).agg(F.count(F.lit(1)).cast("long").alias("followup"))

    def held_counts(name, column):
        return part(name).where(F.col("rows_held") > 0).select(
            F.col(column), F.col("rows_held").alias("n"))

    top_s = top_from_counts(held_counts("session", "session_clean"), "session_clean", "top_session")
    top_r = top_from_counts(held_counts("region", "region"), "region", "top_region")
    trend = trend_from_weeks(held_counts("week", "_week").withColumnRenamed("_week", "week"))
    card = kpis.select(
        "schools_reporting", "coverage_pct", "total_sessions_held", "avg_participation",
        "ht_present_pct", "disability_rate", "latest_date", "total_students",
        _scalar(followups, "followup").alias("followup_schools"),
        _scalar(top_s, "top_session").alias("top_session"),
        _scalar(top_r, "top_region").alias("top_region"),
        _scalar(trend, "trend").alias("trend"))
    return card.withColumns(status_columns())


CARD_COLUMNS = ["schools_reporting", "coverage_pct", "total_sessions_held", "avg_participation",
                "ht_present_pct", "disability_rate", "followup_schools", "top_session",
                "top_region", "trend", "coverage_status", "attendance_status", "followup_status",
                "headteacher_status", "disability_status", "trend_status"]


def overview_card(facts: DataFrame, registry: DataFrame, scope: Scope = Scope()) -> DataFrame:
    return national_overview_card(facts, registry, scope).select(*CARD_COLUMNS)


KPI_STATUS_ROWS = [
    ("coverage_pct", "coverage_pct", "coverage_status"),
    ("avg_participation", "avg_participation", "attendance_status"),
    ("followup_schools", "followup_schools", "followup_status"),
    ("ht_present_pct", "ht_present_pct", "headteacher_status"),
    ("disability_rate", "disability_rate", "disability_status"),
    ("weekly_trend", None, "trend_status"),
]


def kpi_status(facts: DataFrame, registry: DataFrame, scope: Scope = Scope()) -> DataFrame:
    """Six rows (kpi, value, status): each headline KPI rated green, amber or red."""
    card = national_overview_card(facts, registry, scope)
    rows = F.array(*[F.struct(F.lit(kpi).alias("kpi"),
                              (F.col(v).cast("double") if v else F.lit(None).cast("double")).alias("value"),
                              F.col(s).alias("status")) for kpi, v, s in KPI_STATUS_ROWS])
    return card.select(F.inline(rows))


def national_narrative(facts: DataFrame, registry: DataFrame, scope: Scope = Scope()) -> DataFrame:
    """A one-paragraph national summary of the scope in plain English."""
    card = national_overview_card(facts, registry, scope)
    date_text = F.coalesce(F.date_format("latest_date", "dd MMMM yyyy"), F.lit("no sessions recorded"))

    def txt(c):
        return F.coalesce(F.col(c), F.lit("n/a"))

    text = F.concat(
        num_text("schools_reporting", 0, grouping=True),
        F.lit(" schools have submitted reports, a coverage of "), num_text("coverage_pct", 1),
        F.lit("% of the schools in the programme. They held "),
        num_text("total_sessions_held", 0),
        F.lit(" sessions with an average attendance of "), num_text("avg_participation", 1),
        F.lit("%. The most delivered session is "), txt("top_session"),
        F.lit(" and the most active region is "), txt("top_region"),
        F.lit(". Weekly activity is "), txt("trend"), F.lit("; "),
        num_text("followup_schools", 0),
        F.lit(" schools need follow-up. Latest session: "), date_text, F.lit("."))
    return card.select(text.alias("narrative"), date_text.alias("latest_date_text"))


# DuckDB reference SQL for the default scope (academic year 2025/2026, no other filter).
_SCOPE_CTES = f"""{FACTS_CTE},
all_rows AS (SELECT * FROM facts WHERE academic_year = '2025/2026'),
held AS (SELECT * FROM all_rows WHERE held_status = 'Held')"""

NATIONAL_KPIS_SQL = f"""WITH {_SCOPE_CTES},
a AS (SELECT count(DISTINCT school) AS schools_reporting, count(*) AS total_submissions FROM all_rows),
h AS (
  SELECT count(DISTINCT school) AS schools_held, count(*) AS total_sessions_held,
         coalesce(sum(total_attended), 0) AS total_students,
         {mean_tenths_sql('participation_pct')} AS avg_raw,
         {pct_true_sql('headteacher_present')} AS ht_raw,
         {pct_true_sql('gcc_present')} AS gcc_raw,
         count_if(disability_included) AS sessions_with_disab,
         {pct_true_sql('disability_included')} AS dis_raw,
         max(session_date) AS latest_date
  FROM held),
t AS (SELECT sum(region_total) AS total FROM region_registry)
SELECT CAST(schools_reporting AS BIGINT) AS schools_reporting,
       CAST(schools_held AS BIGINT) AS schools_held,
       CAST(total_submissions AS BIGINT) AS total_submissions,
       CAST(total_sessions_held AS BIGINT) AS total_sessions_held,
       CAST(total_students AS BIGINT) AS total_students,
       {r1_sql('avg_raw')} AS avg_participation,
       {r1_sql('ht_raw')} AS ht_present_pct,
       {r1_sql('gcc_raw')} AS gcc_present_pct,
       CAST(sessions_with_disab AS BIGINT) AS sessions_with_disab,
       {r1_sql('dis_raw')} AS disability_rate,
       {r1_sql('CAST(schools_reporting AS DOUBLE) / total * 100.0')} AS coverage_pct,
       latest_date
FROM a, h, t"""

WEEKLY_STATUS_COUNTS_SQL = f"""WITH {_SCOPE_CTES}
SELECT {week_start_sql('session_date')} AS week_start, held_status, CAST(count(*) AS BIGINT) AS n
FROM all_rows WHERE session_date IS NOT NULL
GROUP BY ALL"""

WEEKLY_TREND_SQL = f"""WITH {_SCOPE_CTES},
w AS (SELECT {week_start_sql('session_date')} AS week, count(*) AS n FROM held GROUP BY 1),
r AS (SELECT week, n, row_number() OVER (ORDER BY week DESC NULLS FIRST) AS k FROM w),
l AS (SELECT week, n FROM r WHERE k = 1),
p AS (SELECT week, n FROM r WHERE k = 2),
one AS (SELECT 1 AS x)
SELECT CASE WHEN p.n IS NULL THEN 'developing'
            WHEN l.n > p.n THEN 'increasing' WHEN l.n < p.n THEN 'declining' ELSE 'stable' END AS trend,
       l.week AS last_week, CAST(l.n AS BIGINT) AS last_n,
       p.week AS prev_week, CAST(p.n AS BIGINT) AS prev_n
FROM one LEFT JOIN l ON TRUE LEFT JOIN p ON TRUE"""

_TOP_SQL = """WITH {ctes},
c AS (SELECT {col} AS v, count(*) AS n FROM held GROUP BY 1),
b AS (SELECT v, n FROM c ORDER BY n DESC, v ASC NULLS LAST LIMIT 1),
one AS (SELECT 1 AS x)
SELECT CASE WHEN b.n IS NULL THEN 'N/A' ELSE b.v END AS {out}, CAST(coalesce(b.n, 0) AS BIGINT) AS n
FROM one LEFT JOIN b ON TRUE"""

TOP_SESSION_SQL = _TOP_SQL.format(ctes=_SCOPE_CTES, col="session_clean", out="top_session")
TOP_REGION_SQL = _TOP_SQL.format(ctes=_SCOPE_CTES, col="region", out="top_region")

IMPLEMENTATION_FUNNEL_SQL = f"""WITH {_SCOPE_CTES},
t AS (SELECT sum(region_total) AS total FROM region_registry),
s AS (
  SELECT 1 AS stage_order, 'Schools in programme' AS stage, (SELECT total FROM t) AS n
  UNION ALL SELECT 2, 'Schools submitted data', (SELECT count(DISTINCT school) FROM all_rows)
  UNION ALL SELECT 3, 'Schools: session held', (SELECT count(DISTINCT school) FROM held)
  UNION ALL SELECT 4, 'Sessions with ≥75% attendance',
                   (SELECT count(*) FROM held WHERE participation_pct >= 75))
SELECT CAST(stage_order AS INTEGER) AS stage_order, stage, CAST(n AS BIGINT) AS n,
       {r1_sql('CAST(n AS DOUBLE) / (SELECT total FROM t) * 100.0')} AS pct
FROM s"""


def _status_sql(value: str, green: float, amber: float, low: str = "red") -> str:
    return (f"CASE WHEN {value} IS NULL THEN NULL WHEN {value} >= {green} THEN 'green' "
            f"WHEN {value} >= {amber} THEN 'amber' ELSE '{low}' END")


def _kpi_status_sql() -> str:
    """Six statuses from the KPI row, the follow-up list size and the weekly trend."""
    from progmon.operators.schools import FOLLOWUP_SCHOOLS_SQL as followup_sql
    fu = "CAST(f.n AS DOUBLE)"
    return f"""WITH k AS ({NATIONAL_KPIS_SQL}),
f AS (SELECT count(*) AS n FROM ({followup_sql})),
t AS ({WEEKLY_TREND_SQL})
SELECT 'coverage_pct' AS kpi, k.coverage_pct AS value,
       {_status_sql('k.coverage_pct', COVERAGE_GREEN, COVERAGE_AMBER, 'neutral')} AS status FROM k
UNION ALL SELECT 'avg_participation', k.avg_participation,
       {_status_sql('k.avg_participation', ATTENDANCE_GREEN, ATTENDANCE_AMBER)} FROM k
UNION ALL SELECT 'followup_schools', {fu},
       CASE WHEN f.n <= {FOLLOWUP_GREEN} THEN 'green' WHEN f.n <= {FOLLOWUP_AMBER} THEN 'amber' ELSE 'red' END FROM f
UNION ALL SELECT 'ht_present_pct', k.ht_present_pct,
       {_status_sql('k.ht_present_pct', HEADTEACHER_GREEN, HEADTEACHER_AMBER)} FROM k
UNION ALL SELECT 'disability_rate', k.disability_rate,
       {_status_sql('k.disability_rate', DISABILITY_GREEN, DISABILITY_AMBER)} FROM k
UNION ALL SELECT 'weekly_trend', CAST(NULL AS DOUBLE),
       CASE t.trend WHEN 'increasing' THEN 'green' WHEN 'declining' THEN 'red' ELSE 'amber' END FROM t"""


KPI_STATUS_SQL = _kpi_status_sql()
