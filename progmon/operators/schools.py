"""School-level results: rollups, follow-up lists, summaries, profiles and segments.

A school is identified by its name as written. Some results keep one row per (school,
region) pair, so a name used in two regions is two schools there; others (profile,
timeline, the follow-up name match) treat the name alone as the school. Every per-school
aggregate is a plain ``groupBy`` with map-side partial aggregation, so the heaviest school
(a tenth or more of all forms) is reduced inside each input partition before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from progmon.functions.exprs import (
    band_index, exact_mean_tenths, num_text, pct_of_known, r0, r1,
)
from progmon.operators.ordering import number_small, sequence_number
from progmon.operators.scope import Scope, all_scope, held_scope, held_within_all
from progmon.functions.sqltext import band_sql, mean_tenths_sql, pct_true_sql, r0_sql, r1_sql
from progmon.operators.prepare import FACTS_CTE

ROLLUP_COLUMNS = ["school", "region", "sessions", "avg_participation", "last_session"]

NO_SESSION = "no_session"
LOW_PARTICIPATION = "low_participation"
LOW_PARTICIPATION_BELOW = 50.0

HIGH_HIGH = "High Delivery / High Attendance"
HIGH_LOW = "High Delivery / Low Attendance"
LOW_HIGH = "Low Delivery / High Attendance"
LOW_LOW = "Low Delivery / Low Attendance"


def pair_stats(facts: DataFrame, scope: Scope) -> DataFrame:
    """Per (school, region) of ALL: held rows and held-row participation statistics."""
    held = held_within_all(scope)
    return (all_scope(facts, scope)
            .withColumn("_held", held)
            .groupBy("school", "region")
            .agg(F.count_if(F.col("_held")).alias("sessions"),
                 exact_mean_tenths("participation_pct", F.col("_held")).alias("avg_participation"),
                 F.max(F.when(F.col("_held"), F.col("session_date"))).alias("last_session")))


def school_rollup(facts: DataFrame, scope: Scope = Scope()) -> DataFrame:
    """Per (school, region) of HELD: sessions, exact mean participation, last session date."""
    return (held_scope(facts, scope)
            .groupBy("school", "region")
            .agg(F.count(F.lit(1)).alias("sessions"),
                 exact_mean_tenths("participation_pct").alias("avg_participation"),
                 F.max("session_date").alias("last_session")))


def low_participation_schools(facts: DataFrame, scope: Scope = Scope()) -> DataFrame:
    """Rollup rows whose mean participation is strictly below 50 (a NULL mean is not)."""
    return school_rollup(facts, scope).where(F.col("avg_participation") < LOW_PARTICIPATION_BELOW)


def followup_from_pairs(pairs: DataFrame) -> DataFrame:
    """Both follow-up parts from the (school, region) statistics of ALL, with their reason.

    A pair has no session when its *name* is never the school of a HELD row in any region
    (NULL matching NULL); the per-name flag is a window over the pair table, which holds
    at most one row per region for each name, so no group is large.
    """
    name_held = F.max(F.col("sessions")).over(Window.partitionBy("school")) > 0
    tagged = pairs.withColumn("_name_held", name_held)
    none = (tagged.where(~F.col("_name_held"))
            .select("school", "region", F.lit(0).cast("long").alias("sessions"),
                    F.lit(None).cast("double").alias("avg_participation"),
                    F.lit(None).cast("date").alias("last_session"),
                    F.lit(NO_SESSION).alias("reason")))
    low = (tagged.where((F.col("sessions") > 0)
                        & (F.col("avg_participation") < LOW_PARTICIPATION_BELOW))
           .select(*ROLLUP_COLUMNS, F.lit(LOW_PARTICIPATION).alias("reason")))
    return none.unionByName(low)


def _followup_candidates(facts: DataFrame, scope: Scope) -> DataFrame:
    return followup_from_pairs(pair_stats(facts, scope))


def number_followup(candidates: DataFrame) -> DataFrame:
    """Number follow-up rows 1..n in follow-up order (distributed)."""
    numbered = sequence_number(candidates, followup_order(), name="position")
    return numbered.select("position", *ROLLUP_COLUMNS, "reason")


def no_session_schools(facts: DataFrame, scope: Scope = Scope()) -> DataFrame:
    """(school, region) pairs of ALL whose name has no held session in the scope."""
    return (_followup_candidates(facts, scope)
            .where(F.col("reason") == NO_SESSION).select(*ROLLUP_COLUMNS))


def followup_order() -> list[Column]:
    return [F.col("sessions").asc(), F.col("avg_participation").asc_nulls_last(),
            F.col("school").asc_nulls_last(), F.col("region").asc_nulls_last()]


def followup_schools(facts: DataFrame, scope: Scope = Scope()) -> DataFrame:
    """No-session schools, then low-participation schools, numbered in follow-up order."""
    return number_followup(_followup_candidates(facts, scope))


def followup_counts(facts: DataFrame, scope: Scope = Scope()) -> DataFrame:
    """One row: the follow-up list size and its split by reason (the follow-up KPI)."""
    c = _followup_candidates(facts, scope)
    return c.agg(F.count_if(F.col("reason") == NO_SESSION).cast("long").alias("no_session"),
                 F.count_if(F.col("reason") == LOW_PARTICIPATION).cast("long").alias("low_participation"),
                 F.count(F.lit(1)).cast("long").alias("followup"))


def _summary_aggs() -> list[Column]:
    def total(c):
        return F.coalesce(F.sum(c), F.lit(0)).cast("long")
    return [
        F.count(F.lit(1)).alias("sessions"),
        F.array_join(F.sort_array(F.collect_set("session_clean")), ", ").alias("topics"),
        total("total_enrolled").alias("total_enrolled"),
        total("total_attended").alias("total_attended"),
        total("male_enrolled").alias("male_enrolled"),
        total("male_attended").alias("male_attended"),
        total("female_enrolled").alias("female_enrolled"),
        total("female_attended").alias("female_attended"),
        total("disability_learners_n").alias("learners_with_disabilities"),
    ]


def _pooled_rate(attended: str, enrolled: str) -> Column:
    ratio = F.col(attended) / F.greatest(F.col(enrolled), F.lit(1))
    return r1(F.least(ratio, F.lit(1.0)) * 100.0)


SUMMARY_COLUMNS = ["region", "school", "sessions", "topics", "total_enrolled", "total_attended",
                   "male_enrolled", "male_attended", "female_enrolled", "female_attended",
                   "learners_with_disabilities", "att_pct", "male_att_pct", "female_att_pct",
                   "attended_label"]


def summarise_schools(held: DataFrame) -> DataFrame:
    """Per (region, school): meetings, topics, summed counts and pooled attendance rates.

    Rates are ratios of sums (not means of ratios): zero enrolment with attendance gives
    100, and topics sort as text, so 'Session 10' comes before 'Session 2'.
    """
    return (held.groupBy("region", "school").agg(*_summary_aggs())
            .withColumns({
                "att_pct": _pooled_rate("total_attended", "total_enrolled"),
                "male_att_pct": _pooled_rate("male_attended", "male_enrolled"),
                "female_att_pct": _pooled_rate("female_attended", "female_enrolled"),
                "attended_label": F.concat(F.format_number(F.col("total_attended"), 0), F.lit(" / "),
                                           F.format_number(F.col("total_enrolled"), 0)),
            })
            .select(*SUMMARY_COLUMNS))


def school_summary(facts: DataFrame, scope: Scope = Scope()) -> DataFrame:
    return summarise_schools(held_scope(facts, scope))


def latest_date_rows(held: DataFrame) -> DataFrame:
    """Every row on its school name's latest session date (ties kept, undated dropped).

    The latest date per name comes from a partially aggregated group-by; joining back on
    (name, date) spreads a heavy school's rows over many partitions instead of one window.
    """
    latest = (held.where(F.col("session_date").isNotNull())
              .groupBy("school").agg(F.max("session_date").alias("_latest")))
    cond = [held["school"].eqNullSafe(latest["school"]), held["session_date"] == latest["_latest"]]
    return held.join(latest, cond, "left_semi")


def school_summary_recent(facts: DataFrame, scope: Scope = Scope()) -> DataFrame:
    """The school summary over each school's most recent session date only."""
    return (summarise_schools(latest_date_rows(held_scope(facts, scope)))
            .select("region", "school", "sessions", "topics", "total_enrolled", "total_attended",
                    "att_pct", "learners_with_disabilities"))


def school_profile(facts: DataFrame, scope: Scope = Scope()) -> DataFrame:
    """One row per school name: latest date, sessions, mean rate, headteacher %, last session.

    Rows are ordered by session date (undated last), then submission id; the last row
    gives the last session and the first row the home region (max_by / min_by, which
    aggregate partially instead of sorting a school's rows).
    """
    order = F.struct(F.col("session_date").isNull(), F.col("session_date"), F.col("submission_id"))
    return (held_scope(facts, scope)
            .where(F.col("school").isNotNull())
            .groupBy("school")
            .agg(F.max("session_date").alias("latest_date"),
                 F.count(F.lit(1)).alias("sessions"),
                 r1(exact_mean_tenths("participation_pct")).alias("avg_participation"),
                 r0(pct_of_known("headteacher_present")).alias("ht_pct"),
                 F.coalesce(F.sum("total_attended"), F.lit(0)).cast("long").alias("total_attended"),
                 F.max_by("session_clean", order).alias("last_session"),
                 F.min_by("region", order).alias("region")))


def school_narrative(facts: DataFrame, scope: Scope = Scope()) -> DataFrame:
    """A one-sentence profile per school, built from ``school_profile``."""
    p = school_profile(facts, scope)
    date_text = F.coalesce(F.date_format("latest_date", "dd MMM yyyy"), F.lit("n/a"))
    known = lambda c: F.coalesce(F.col(c), F.lit("n/a"))
    text = F.concat(
        F.lit("Held sessions at "), F.col("school"), F.lit(", "), known("region"), F.lit(": "), num_text("sessions", 0),
        F.lit(", the last of them "), known("last_session"), F.lit(" on "), date_text, F.lit(". On average "),
        num_text("avg_participation", 1), F.lit("% of those enrolled came ("), num_text("total_attended", 0, grouping=True),
        F.lit(" in all), and the headteacher joined "), num_text("ht_pct", 0), F.lit("% of the time."))
    return p.select("school", date_text.alias("latest_date_text"), text.alias("narrative"))


def _quadrant(sessions: Column, rate: Column, med_sessions: Column, med_rate: Column) -> Column:
    high_d = sessions >= med_sessions
    high_a = rate >= med_rate
    return (F.when(high_d & high_a, HIGH_HIGH).when(high_d, HIGH_LOW)
            .when(high_a, LOW_HIGH).otherwise(LOW_LOW))


def _quadrant_pairs(facts: DataFrame, scope: Scope) -> DataFrame:
    return (held_scope(facts, scope)
            .groupBy("school", "region")
            .agg(F.count(F.lit(1)).alias("sessions"),
                 exact_mean_tenths("participation_pct").alias("avg_participation"),
                 F.coalesce(F.sum("total_enrolled"), F.lit(0)).cast("long").alias("total_enrolled")))


def school_quadrants(facts: DataFrame, scope: Scope = Scope()) -> DataFrame:
    """Delivery / attendance quadrant of each (school, region) against the scope's medians.

    The medians are exact and over the unrounded means; they are attached as scalar
    subqueries over the pair table (one row per school), not as a window.
    """
    pairs = _quadrant_pairs(facts, scope).where(F.col("avg_participation").isNotNull())
    med_s = pairs.agg(F.median("sessions")).scalar()
    med_a = pairs.agg(F.median("avg_participation")).scalar()
    return (pairs.withColumns({"med_sessions": med_s.cast("double"), "med_att": med_a.cast("double")})
            .withColumn("quadrant", _quadrant(F.col("sessions"), F.col("avg_participation"),
                                              F.col("med_sessions"), F.col("med_att")))
            .select("school", "region", "sessions", "avg_participation", "total_enrolled",
                    "med_sessions", "med_att", "quadrant"))


def quadrant_table(facts: DataFrame, scope: Scope = Scope()) -> DataFrame:
    """As ``school_quadrants`` but each mean is rounded to one decimal before the medians.

    Rounded rates take at most 1,001 distinct values, so the exact median's state is small.
    """
    pairs = (_quadrant_pairs(facts, scope)
             .withColumn("avg_att_pct", r1("avg_participation"))
             .where(F.col("avg_att_pct").isNotNull()))
    pairs = pairs.withColumns({"_ms": pairs.agg(F.median("sessions")).scalar(),
                               "_ma": pairs.agg(F.median("avg_att_pct")).scalar()})
    return pairs.select(
        "school", "region", "sessions", "avg_att_pct",
        F.col("total_enrolled").alias("enrolled"),
        _quadrant(F.col("sessions"), F.col("avg_att_pct"), F.col("_ms"), F.col("_ma")).alias("classification"))


PRIORITY_LIMIT = 10


def priority_schools(facts: DataFrame, scope: Scope = Scope(), k: int = PRIORITY_LIMIT) -> DataFrame:
    """The ``k`` schools most in need of support, with a worded reason.

    Flags pairs below the median session count (over all pairs) or below the median
    rounded attendance (over pairs with a rate); a distributed top-k keeps the first ``k``.
    """
    pairs = (held_scope(facts, scope).groupBy("school", "region")
             .agg(F.count(F.lit(1)).alias("sessions"),
                  r1(exact_mean_tenths("participation_pct")).alias("att_pct")))
    # the medians are bound to columns once, so the texts below refer to columns
    pairs = pairs.withColumns({"_ms": pairs.agg(F.median("sessions")).scalar(),
                               "_ma": pairs.agg(F.median("att_pct")).scalar()})
    ms, ma = F.col("_ms"), F.col("_ma")
    low_s = F.col("sessions") < ms
    low_a = F.col("att_pct").isNotNull() & (F.col("att_pct") < ma)
    ms_text = num_text(r0(ms), 0)
    ma_text = num_text(r1(ma), 1)
    att_text = num_text("att_pct", 1)
    why = (F.when(low_s & low_a,
                  F.concat(F.col("sessions").cast("string"), F.lit(" sessions (median: "), ms_text,
                           F.lit("); "), att_text, F.lit("% att (median: "), ma_text, F.lit("%)")))
           .when(low_s, F.concat(F.lit("Only "), F.col("sessions").cast("string"),
                                 F.lit(" session(s) — median is "), ms_text))
           .otherwise(F.concat(att_text, F.lit("% attendance below median ("), ma_text, F.lit("%)"))))
    order = [F.col("sessions").asc(), F.col("att_pct").asc_nulls_last(),
             F.col("school").asc_nulls_last(), F.col("region").asc_nulls_last()]
    top = pairs.where(low_s | low_a).withColumn("why_flagged", why).orderBy(*order).limit(k)
    return number_small(top, order).select("position", "school", "region", "sessions", "att_pct",
                                           "why_flagged")


def priority_school_bands(facts: DataFrame, scope: Scope = Scope()) -> DataFrame:
    """``priority_schools`` with bands of how serious each session count and attendance is."""
    return priority_schools(facts, scope).withColumns({
        "sessions_band": band_index("sessions", [0, 3]), "att_band": band_index("att_pct", [40, 60])})


def late_reporting_schools(facts: DataFrame, scope: Scope = Scope(), most_days: int = 30) -> DataFrame:
    """Schools with forms for held sessions that came more than ``most_days`` days late.

    Copies of a form count once; a name in two regions is two schools.
    """
    delay = F.date_diff("submission_date", "session_date")
    forms = (held_scope(facts, scope).where(F.col("school").isNotNull() & delay.isNotNull())
             .groupBy("submission_id").agg(F.first(F.struct("school", "region", delay.alias("delay"))).alias("form")).select("form.*"))
    return (forms.groupBy("school", "region")
            .agg(F.count(F.lit(1)).alias("forms"), F.count_if(F.col("delay") > most_days).alias("late_forms"),
                 F.max("delay").alias("max_delay"))
            .where("late_forms > 0"))


def timeline_order() -> list[Column]:
    return [F.col("session_date").asc_nulls_last(), F.col("submission_id").asc()]


def school_timeline(facts: DataFrame, scope: Scope = Scope(), school: str | None = None) -> DataFrame:
    """Each school's held sessions in date order, with rate, tier and the 75% target flag."""
    rows = held_scope(facts, scope).where(F.col("school").isNotNull())
    if school is not None:
        rows = rows.where(F.col("school") == F.lit(school))
    rows = rows.select("school", "submission_id", "session_date", "session_clean",
                       "participation_pct", "participation_tier",
                       (F.col("participation_pct") >= 75).alias("meets_target"))
    numbered = sequence_number(rows, timeline_order(), partition_by=["school"], name="seq")
    return numbered.select("school", "seq", "submission_id", "session_date", "session_clean",
                           "participation_pct", "participation_tier", "meets_target")


def school_gender_trend(facts: DataFrame, scope: Scope = Scope(), school: str | None = None) -> DataFrame:
    """Two rows per held session (Male, Female attendance) for the gender trend chart."""
    rows = held_scope(facts, scope).where(F.col("school").isNotNull())
    if school is not None:
        rows = rows.where(F.col("school") == F.lit(school))
    wide = rows.select("school", "submission_id", "session_date",
                       F.col("male_attended").alias("Male"), F.col("female_attended").alias("Female"))
    return wide.unpivot(["school", "submission_id", "session_date"], ["Male", "Female"], "gender", "n")


SUMMARY_BANDS = {
    "att_band": ("att_pct", [40, 60, 85]),
    "male_band": ("male_att_pct", [40, 70]),
    "female_band": ("female_att_pct", [40, 70]),
    "sessions_band": ("sessions", [2, 5, 10]),
    "disab_band": ("learners_with_disabilities", [0]),
}


def school_summary_bands(facts: DataFrame, scope: Scope = Scope()) -> DataFrame:
    """The school summary with its colour-band indices (value above each cut, strictly)."""
    s = school_summary(facts, scope)
    return s.withColumns({name: band_index(col, cuts) for name, (col, cuts) in SUMMARY_BANDS.items()})


__all__ = [
    "school_rollup", "low_participation_schools", "no_session_schools", "followup_schools",
    "followup_counts", "school_summary", "school_summary_recent", "school_profile",
    "school_narrative", "school_quadrants", "quadrant_table", "priority_schools",
    "school_timeline", "school_gender_trend", "school_summary_bands", "summarise_schools",
    "latest_date_rows", "followup_from_pairs", "pair_stats", "number_followup",
]


# DuckDB reference SQL for the default scope (academic year 2025/2026, no other filter).
_SCOPE_CTES = f"""{FACTS_CTE},
all_rows AS (SELECT * FROM facts WHERE academic_year = '2025/2026'),
held AS (SELECT * FROM all_rows WHERE held_status = 'Held')"""

_ROLLUP_SELECT = f"""SELECT school, region, CAST(count(*) AS BIGINT) AS sessions,
       {mean_tenths_sql('participation_pct')} AS avg_participation,
       max(session_date) AS last_session
FROM held GROUP BY school, region"""

SCHOOL_ROLLUP_SQL = f"""WITH {_SCOPE_CTES}
{_ROLLUP_SELECT}"""

LOW_PARTICIPATION_SCHOOLS_SQL = f"""WITH {_SCOPE_CTES},
r AS ({_ROLLUP_SELECT})
SELECT * FROM r WHERE avg_participation < 50"""

_NO_SESSION_SELECT = """SELECT DISTINCT a.school, a.region, CAST(0 AS BIGINT) AS sessions,
       CAST(NULL AS DOUBLE) AS avg_participation, CAST(NULL AS DATE) AS last_session
FROM all_rows a
WHERE NOT EXISTS (SELECT 1 FROM held h WHERE h.school IS NOT DISTINCT FROM a.school)"""

NO_SESSION_SCHOOLS_SQL = f"""WITH {_SCOPE_CTES}
{_NO_SESSION_SELECT}"""

FOLLOWUP_SCHOOLS_SQL = f"""WITH {_SCOPE_CTES},
r AS ({_ROLLUP_SELECT}),
u AS (SELECT *, 'no_session' AS reason FROM ({_NO_SESSION_SELECT})
      UNION ALL
      SELECT *, 'low_participation' FROM r WHERE avg_participation < 50)
SELECT CAST(row_number() OVER (ORDER BY sessions, avg_participation NULLS LAST, school NULLS LAST,
                                region NULLS LAST) AS INTEGER) AS position,
       school, region, sessions, avg_participation, last_session, reason
FROM u"""


def _pooled_sql(att: str, enr: str) -> str:
    ratio = f"(CAST({att} AS DOUBLE) / greatest({enr}, 1))"
    return r1_sql(f"least({ratio}, 1.0) * 100.0")


def _summary_select(source: str) -> str:
    sums = ", ".join(f"CAST(coalesce(sum({c}), 0) AS BIGINT) AS {c}" for c in [
        "total_enrolled", "total_attended", "male_enrolled", "male_attended", "female_enrolled",
        "female_attended"])
    return f"""SELECT region, school, CAST(count(*) AS BIGINT) AS sessions,
       coalesce(array_to_string(list_sort(list_distinct(list(session_clean))), ', '), '') AS topics,
       {sums},
       CAST(coalesce(sum(disability_learners_n), 0) AS BIGINT) AS learners_with_disabilities
FROM {source} GROUP BY region, school"""


def _summary_rates(inner: str) -> str:
    return f"""SELECT *, {_pooled_sql('total_attended', 'total_enrolled')} AS att_pct,
       {_pooled_sql('male_attended', 'male_enrolled')} AS male_att_pct,
       {_pooled_sql('female_attended', 'female_enrolled')} AS female_att_pct,
       format('{{:,}}', total_attended) || ' / ' || format('{{:,}}', total_enrolled) AS attended_label
FROM ({inner})"""


SCHOOL_SUMMARY_SQL = f"""WITH {_SCOPE_CTES}
{_summary_rates(_summary_select('held'))}"""

SCHOOL_SUMMARY_RECENT_SQL = f"""WITH {_SCOPE_CTES},
latest AS (SELECT school, max(session_date) AS d FROM held GROUP BY school),
recent AS (SELECT h.* FROM held h JOIN latest l
           ON h.school IS NOT DISTINCT FROM l.school AND h.session_date = l.d)
SELECT region, school, sessions, topics, total_enrolled, total_attended, att_pct,
       learners_with_disabilities
FROM ({_summary_rates(_summary_select('recent'))})"""

EXPORT_SCHOOL_SUMMARY_SQL = f"""WITH {_SCOPE_CTES},
s AS ({_summary_rates(_summary_select('held'))})
SELECT region, school, sessions, att_pct, {band_sql('att_pct', [40, 60, 85])} AS att_band,
       {band_sql('male_att_pct', [40, 70])} AS male_band,
       {band_sql('female_att_pct', [40, 70])} AS female_band,
       {band_sql('sessions', [2, 5, 10])} AS sessions_band,
       {band_sql('learners_with_disabilities', [0])} AS disab_band
FROM s"""

SCHOOL_PROFILE_SQL = f"""WITH {_SCOPE_CTES},
o AS (SELECT *, row_number() OVER (PARTITION BY school ORDER BY session_date ASC NULLS LAST,
                                   submission_id ASC) AS k_first,
             row_number() OVER (PARTITION BY school ORDER BY session_date DESC NULLS FIRST,
                                submission_id DESC) AS k_last
      FROM held WHERE school IS NOT NULL)
SELECT school, max(session_date) AS latest_date, CAST(count(*) AS BIGINT) AS sessions,
       {r1_sql(mean_tenths_sql('participation_pct'))} AS avg_participation,
       {r0_sql(pct_true_sql('headteacher_present'))} AS ht_pct,
       CAST(coalesce(sum(total_attended), 0) AS BIGINT) AS total_attended,
       max(CASE WHEN k_last = 1 THEN session_clean END) AS last_session,
       max(CASE WHEN k_first = 1 THEN region END) AS region
FROM o GROUP BY school"""

_PAIRS = f"""SELECT school, region, CAST(count(*) AS BIGINT) AS sessions,
       {mean_tenths_sql('participation_pct')} AS avg_participation,
       CAST(coalesce(sum(total_enrolled), 0) AS BIGINT) AS total_enrolled
FROM held GROUP BY school, region"""

SCHOOL_QUADRANTS_SQL = f"""WITH {_SCOPE_CTES},
p AS (SELECT * FROM ({_PAIRS}) WHERE avg_participation IS NOT NULL),
m AS (SELECT CAST(median(sessions) AS DOUBLE) AS ms, CAST(median(avg_participation) AS DOUBLE) AS ma FROM p)
SELECT school, region, sessions, avg_participation, total_enrolled, ms AS med_sessions, ma AS med_att,
       CASE WHEN sessions >= ms AND avg_participation >= ma THEN 'High Delivery / High Attendance'
            WHEN sessions >= ms THEN 'High Delivery / Low Attendance'
            WHEN avg_participation >= ma THEN 'Low Delivery / High Attendance'
            ELSE 'Low Delivery / Low Attendance' END AS quadrant
FROM p, m"""

QUADRANT_TABLE_SQL = f"""WITH {_SCOPE_CTES},
p AS (SELECT school, region, sessions, {r1_sql('avg_participation')} AS avg_att_pct, total_enrolled AS enrolled
      FROM ({_PAIRS}) WHERE avg_participation IS NOT NULL),
m AS (SELECT median(sessions) AS ms, median(avg_att_pct) AS ma FROM p)
SELECT school, region, sessions, avg_att_pct, enrolled,
       CASE WHEN sessions >= ms AND avg_att_pct >= ma THEN 'High Delivery / High Attendance'
            WHEN sessions >= ms THEN 'High Delivery / Low Attendance'
            WHEN avg_att_pct >= ma THEN 'Low Delivery / High Attendance'
            ELSE 'Low Delivery / Low Attendance' END AS classification
FROM p, m"""

EXPORT_QUADRANT_TSV_SQL = QUADRANT_TABLE_SQL


def _num_sql(x: str) -> str:
    """A number without trailing zeros (one decimal at most)."""
    return f"regexp_replace(printf('%.1f', {x}), '\\.0$', '')"


PRIORITY_SCHOOLS_SQL = f"""WITH {_SCOPE_CTES},
p AS (SELECT school, region, CAST(count(*) AS BIGINT) AS sessions,
             {r1_sql(mean_tenths_sql('participation_pct'))} AS att_pct
      FROM held GROUP BY school, region),
m AS (SELECT median(sessions) AS ms, median(att_pct) AS ma FROM p),
f AS (SELECT p.*, sessions < ms AS low_s, att_pct IS NOT NULL AND att_pct < ma AS low_a,
             {_num_sql(r0_sql('ms'))} AS ms_t, {_num_sql(r1_sql('ma'))} AS ma_t,
             {_num_sql('att_pct')} AS att_t
      FROM p, m)
SELECT CAST(row_number() OVER (ORDER BY sessions, att_pct NULLS LAST, school NULLS LAST,
                               region NULLS LAST) AS INTEGER) AS position,
       school, region, sessions, att_pct,
       CASE WHEN low_s AND low_a THEN CAST(sessions AS VARCHAR) || ' sessions (median: ' || ms_t || '); '
                                      || att_t || '% att (median: ' || ma_t || '%)'
            WHEN low_s THEN 'Only ' || CAST(sessions AS VARCHAR) || ' session(s) — median is ' || ms_t
            ELSE att_t || '% attendance below median (' || ma_t || '%)' END AS why_flagged
FROM f WHERE low_s OR low_a
ORDER BY position LIMIT 10"""

PRIORITY_SCHOOL_BANDS_SQL = f"""SELECT *, {band_sql('sessions', [0, 3])} AS sessions_band,
       {band_sql('att_pct', [40, 60])} AS att_band FROM ({PRIORITY_SCHOOLS_SQL})"""

LATE_REPORTING_SCHOOLS_SQL = f"""WITH {_SCOPE_CTES},
f AS (SELECT DISTINCT submission_id, school, region, date_diff('day', session_date, submission_date) AS delay
      FROM held WHERE school IS NOT NULL AND session_date IS NOT NULL AND submission_date IS NOT NULL)
SELECT school, region, CAST(count(*) AS BIGINT) AS forms, CAST(count_if(delay > 30) AS BIGINT) AS late_forms,
       CAST(max(delay) AS INTEGER) AS max_delay
FROM f GROUP BY school, region HAVING count_if(delay > 30) > 0"""

SCHOOL_TIMELINE_SQL = f"""WITH {_SCOPE_CTES}
SELECT school, CAST(row_number() OVER (PARTITION BY school ORDER BY session_date ASC NULLS LAST,
                                       submission_id) AS INTEGER) AS seq,
       submission_id, session_date, session_clean, participation_pct, participation_tier,
       participation_pct >= 75 AS meets_target
FROM held WHERE school IS NOT NULL"""

SCHOOL_GENDER_TREND_SQL = f"""WITH {_SCOPE_CTES}
SELECT school, submission_id, session_date, 'Male' AS gender, male_attended AS n
FROM held WHERE school IS NOT NULL
UNION ALL
SELECT school, submission_id, session_date, 'Female', female_attended
FROM held WHERE school IS NOT NULL"""
