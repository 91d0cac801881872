"""Cleaning raw session reports into the typed fact table (FACTS).

Every function here is a per-row projection (no shuffle) except ``add_week_of_term``, which
needs the earliest session date of the whole input: it is attached as a scalar subquery,
so Spark computes one global minimum with partial aggregation and never funnels the facts
through a single task. Queries that do not need the week column skip that extra scan by
calling ``prepare(raw, with_week=False)``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from progmon.functions.exprs import r0, r1
from progmon.functions.sqltext import date_sql, r0_sql, r1_sql

HELD = "Held"
NOT_HELD = "Not Held"
UNKNOWN = "Unknown"

# Participation tier labels, from the highest band down.
TIER_HIGH = "High (≥85%)"
TIER_MEDIUM = "Medium (60-84%)"
TIER_LOW = "Low (40-59%)"
TIER_VERY_LOW = "Very Low (<40%)"
TIER_UNKNOWN = "Unknown"

# The six leadership roles whose presence (code 1) makes up the leadership score.
ROLE_CODES = [
    "headteacher_code", "asst_academic_code", "asst_admin_code",
    "asst_domestic_code", "senior_house_code", "counsellor_code",
]

# Raw columns of a session report and their types.
RAW_SCHEMA = [
    ("submission_id", "bigint"), ("instance_uuid", "string"), ("submitted_at_raw", "string"),
    ("region", "string"), ("district", "string"), ("school", "string"), ("term", "string"),
    ("session_date_raw", "string"), ("next_date_raw", "string"), ("held_code", "int"),
    ("session_text", "string"), ("male_enrolled", "int"), ("female_enrolled", "int"),
    ("male_attended", "int"), ("female_attended", "int"), ("disability_answer", "string"),
    ("disability_count_raw", "string"), ("disability_types_raw", "string"),
    ("headteacher_code", "int"), ("asst_academic_code", "int"), ("asst_admin_code", "int"),
    ("asst_domestic_code", "int"), ("senior_house_code", "int"), ("counsellor_code", "int"),
    ("useful_code", "int"), ("impact_code", "int"), ("applying_code", "int"),
    ("visit_code", "int"), ("transitional_code", "int"),
]
RAW_COLUMNS = [name for name, _ in RAW_SCHEMA]

DATE_PREFIX = r"^([0-9]{4})[-/]([0-9]{1,2})[-/]([0-9]{1,2})"
DATE_PREFIX_ALL = r"^[0-9]{4}[-/][0-9]{1,2}[-/][0-9]{1,2}"


def require_columns(df: DataFrame, columns, what: str = "input") -> None:
    """Fail early, before any job runs, when expected columns are absent."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"{what} is missing required columns: {', '.join(missing)}")


def blank_to_null(df: DataFrame) -> DataFrame:
    """Empty strings become NULL in every string column; nothing else changes."""
    exprs = []
    for field in df.schema.fields:
        if field.dataType.simpleString() == "string":
            c = F.col(field.name)
            exprs.append(F.when(c == "", F.lit(None).cast("string")).otherwise(c).alias(field.name))
        else:
            exprs.append(F.col(field.name))
    return df.select(*exprs)


def parse_leading_date(text) -> Column:
    """Date at the start of a text: yyyy, then 1-2 digit month and day, '-' or '/' between.

    Anything after the date is ignored; other layouts and impossible dates give NULL.
    One regular-expression match per value, then a cast, which takes one-digit months and days.
    """
    t = F.col(text) if isinstance(text, str) else text
    prefix = F.regexp_extract(t, DATE_PREFIX_ALL, 0)
    return F.translate(prefix, "/", "-").try_cast("date")


def academic_year_of(d) -> Column:
    """'Y/Y+1' from September on, otherwise 'Y-1/Y'; NULL without a date."""
    d = F.col(d) if isinstance(d, str) else d
    y = F.year(d)
    start = F.when(F.month(d) >= 9, y).otherwise(y - 1)
    return F.when(d.isNotNull(), F.concat(start.cast("string"), F.lit("/"), (start + 1).cast("string")))


def with_dates(df: DataFrame) -> DataFrame:
    """session_date, submission_date, next_session_date, academic_year, has_next_plan."""
    sd = F.col("session_date")
    nd = F.col("next_session_date")
    return (df
            .withColumns({
                "session_date": parse_leading_date("session_date_raw"),
                "submission_date": parse_leading_date(
                    F.regexp_extract(F.col("submitted_at_raw"), r"^[0-9-]*", 0)),
                "next_session_date": parse_leading_date("next_date_raw"),
            })
            .withColumns({
                "academic_year": academic_year_of(sd),
                "has_next_plan": (F.when(nd.isNull(), F.lit(False))
                                  .when(sd.isNull(), F.lit(None).cast("boolean"))
                                  .otherwise(nd > sd)),
            }))


def participation_tier_of(p) -> Column:
    p = F.col(p) if isinstance(p, str) else p
    return (F.when(p >= 85, TIER_HIGH).when(p >= 60, TIER_MEDIUM).when(p >= 40, TIER_LOW)
            .when(p.isNotNull(), TIER_VERY_LOW).otherwise(TIER_UNKNOWN))


def with_participation(df: DataFrame) -> DataFrame:
    """Totals, the capped one-decimal participation rate, the gender gap and the tier."""
    te = F.col("total_enrolled")
    ta = F.col("total_attended")
    rate = F.try_divide(ta, te) * 100.0
    return (df
            .withColumns({
                "total_enrolled": F.try_add(F.col("male_enrolled"), F.col("female_enrolled")),
                "total_attended": F.try_add(F.col("male_attended"), F.col("female_attended")),
            })
            # Rounding names its value many times, so the value is a column of its own.
            .withColumn("_rate", F.when((te > 0) & ta.isNotNull(),
                                        F.when(rate > 100, F.lit(100.0)).otherwise(rate)))
            .withColumns({
                "participation_pct": r1("_rate"),
                "gender_gap": F.when(ta > 0, (F.col("female_attended") - F.col("male_attended"))
                                     / ta * 100.0),
            })
            .withColumn("participation_tier", participation_tier_of("participation_pct"))
            .drop("_rate"))


def with_flags(df: DataFrame) -> DataFrame:
    """Held status, disability fields, leadership score and the coded yes/no flags."""
    held = F.col("held_code")
    answer = F.col("disability_answer")
    score = None
    for code in ROLE_CODES:
        term = F.when(F.col(code) == 1, 1).otherwise(0)
        score = term if score is None else score + term
    return (df
            .withColumns({
                "held_status": (F.when(held == 1, HELD).when(held.isin(2, 3), NOT_HELD)
                                .otherwise(UNKNOWN)),
                "disability_included": (F.when(answer == "yes", F.lit(True))
                                        .when(answer == "no", F.lit(False))),
                # a cast alone would take '2d' and '3f' for numbers
                "disability_learners_n": F.when(
                    F.col("disability_count_raw").rlike(r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"),
                    F.col("disability_count_raw").try_cast("double").try_cast("int")),
                "leadership_score": score.cast("int"),
                "headteacher_present": F.col("headteacher_code") == 1,
                "gcc_present": F.col("counsellor_code") == 1,
                "session_valuable": F.col("useful_code") == 1,
                "high_impact": F.col("impact_code") == 1,
                "values_applied_high": F.coalesce(F.col("applying_code").isin(3, 4), F.lit(False)),
                "external_visit": F.col("visit_code") == 1,
                "is_transitional": F.col("transitional_code") == 1,
            })
            .withColumn("leadership_pct", r0(F.col("leadership_score") / 6.0 * 100).cast("int")))


def session_clean_of(text) -> Column:
    """'Session <n>' from free text; the first matching rule wins.

    1. the lower-cased text contains 'session 0' or 'session zero' -> 'Session 0'
    2. the text contains 'Session 1:' or 'Session 1 ' -> 'Session 1'
    3. the first case-sensitive 'Session <digits>'; otherwise NULL.
    """
    t = F.col(text) if isinstance(text, str) else text
    low = F.lower(t)
    return (F.when(low.contains("session 0") | low.contains("session zero"), F.lit("Session 0"))
            .when(t.contains("Session 1:") | t.contains("Session 1 "), F.lit("Session 1"))
            .otherwise(F.regexp_substr(t, F.lit("Session [0-9]+"))))


def with_session(df: DataFrame) -> DataFrame:
    return (df
            .withColumn("session_clean", session_clean_of("session_text"))
            .withColumn("session_num",
                        F.regexp_extract(F.col("session_clean"), "[0-9]+", 0).try_cast("int")))


def add_week_of_term(facts: DataFrame, earliest: Column | None = None) -> DataFrame:
    """Fractional weeks since the earliest session date of the whole input, plus one.

    ``earliest`` defaults to a scalar subquery over ``facts`` itself (one global MIN with
    partial aggregation); it never resets at a term or year boundary.
    """
    if earliest is None:
        earliest = facts.agg(F.min("session_date")).scalar()
    return facts.withColumn(
        "week_of_term", F.datediff(F.col("session_date"), earliest) / 7.0 + 1.0)


def prepare(raw: DataFrame, with_week: bool = True) -> DataFrame:
    """Raw reports -> FACTS: same rows, every input column kept, 25 derived columns."""
    require_columns(raw, RAW_COLUMNS, "session reports")
    facts = (blank_to_null(raw)
             .transform(with_dates)
             .transform(with_participation)
             .transform(with_flags)
             .transform(with_session))
    if with_week:
        facts = add_week_of_term(facts)
    return facts


DERIVED_COLUMNS = [
    "session_date", "submission_date", "next_session_date", "week_of_term", "academic_year",
    "held_status", "total_enrolled", "total_attended", "participation_pct", "gender_gap",
    "disability_included", "disability_learners_n", "leadership_score", "leadership_pct",
    "headteacher_present", "gcc_present", "session_valuable", "high_impact",
    "values_applied_high", "external_visit", "session_clean", "session_num", "has_next_plan",
    "is_transitional", "participation_tier",
]


def _facts_sql(with_week: bool) -> str:
    strings = {name for name, kind in RAW_SCHEMA if kind == "string"}
    cleaned = ",\n    ".join(f"NULLIF({n}, '') AS {n}" if n in strings else n for n in RAW_COLUMNS)
    role_sum = " + ".join(f"(CASE WHEN {c} = 1 THEN 1 ELSE 0 END)" for c in ROLE_CODES)
    rate = "(CAST(total_attended AS DOUBLE) / total_enrolled * 100.0)"
    week = ("date_diff('day', (SELECT min(session_date) FROM facts_step2), session_date) / 7.0 + 1.0"
            if with_week else "CAST(NULL AS DOUBLE)")
    return f"""facts_raw AS (
  SELECT
    {cleaned}
  FROM session_reports
),
facts_step1 AS (
  SELECT *,
    {date_sql('session_date_raw')} AS session_date,
    {date_sql("regexp_extract(submitted_at_raw, '^[0-9-]*')")} AS submission_date,
    {date_sql('next_date_raw')} AS next_session_date,
    male_enrolled + female_enrolled AS total_enrolled,
    male_attended + female_attended AS total_attended,
    CASE WHEN held_code = 1 THEN 'Held' WHEN held_code IN (2, 3) THEN 'Not Held'
         ELSE 'Unknown' END AS held_status,
    CASE WHEN disability_answer = 'yes' THEN TRUE WHEN disability_answer = 'no' THEN FALSE
         END AS disability_included,
    TRY_CAST(trunc(TRY_CAST(disability_count_raw AS DOUBLE)) AS INTEGER) AS disability_learners_n,
    CAST({role_sum} AS INTEGER) AS leadership_score,
    headteacher_code = 1 AS headteacher_present,
    counsellor_code = 1 AS gcc_present,
    useful_code = 1 AS session_valuable,
    impact_code = 1 AS high_impact,
    coalesce(applying_code IN (3, 4), FALSE) AS values_applied_high,
    visit_code = 1 AS external_visit,
    transitional_code = 1 AS is_transitional,
    CASE WHEN contains(lower(session_text), 'session 0')
              OR contains(lower(session_text), 'session zero') THEN 'Session 0'
         WHEN contains(session_text, 'Session 1:') OR contains(session_text, 'Session 1 ')
              THEN 'Session 1'
         ELSE NULLIF(regexp_extract(session_text, 'Session [0-9]+'), '') END AS session_clean
  FROM facts_raw
),
facts_step2 AS (
  SELECT *,
    CASE WHEN session_date IS NULL THEN NULL
         WHEN month(session_date) >= 9
           THEN CAST(year(session_date) AS VARCHAR) || '/' || CAST(year(session_date) + 1 AS VARCHAR)
         ELSE CAST(year(session_date) - 1 AS VARCHAR) || '/' || CAST(year(session_date) AS VARCHAR)
    END AS academic_year,
    CASE WHEN next_session_date IS NULL THEN FALSE WHEN session_date IS NULL THEN NULL
         ELSE next_session_date > session_date END AS has_next_plan,
    CASE WHEN total_enrolled > 0 AND total_attended IS NOT NULL
         THEN {r1_sql(f"CASE WHEN {rate} > 100 THEN 100.0 ELSE {rate} END")} END AS participation_pct,
    CASE WHEN total_attended > 0
         THEN CAST(female_attended - male_attended AS DOUBLE) / total_attended * 100.0
         END AS gender_gap,
    CAST({r0_sql('leadership_score / 6.0 * 100.0')} AS INTEGER) AS leadership_pct,
    TRY_CAST(regexp_extract(session_clean, '[0-9]+') AS INTEGER) AS session_num
  FROM facts_step1
),
facts AS (
  SELECT *,
    {week} AS week_of_term,
    CASE WHEN participation_pct >= 85 THEN '{TIER_HIGH}'
         WHEN participation_pct >= 60 THEN '{TIER_MEDIUM}'
         WHEN participation_pct >= 40 THEN '{TIER_LOW}'
         WHEN participation_pct IS NOT NULL THEN '{TIER_VERY_LOW}'
         ELSE '{TIER_UNKNOWN}' END AS participation_tier
  FROM facts_step2
)"""


# DuckDB CTEs defining FACTS over the session_reports table (with and without week_of_term).
FACTS_CTE = _facts_sql(with_week=False)
FACTS_WEEK_CTE = _facts_sql(with_week=True)

BUILD_SESSION_FACTS_SQL = f"""WITH {FACTS_WEEK_CTE}
SELECT submission_id, school, region, session_date, academic_year, week_of_term, held_status,
       participation_pct, participation_tier, session_clean, session_num, leadership_score,
       disability_included
FROM facts"""

PARSE_REPORT_DATES_SQL = f"""WITH {FACTS_WEEK_CTE}
SELECT submission_id, session_date, submission_date, next_session_date, week_of_term,
       academic_year, has_next_plan
FROM facts"""

PARTICIPATION_FIELDS_SQL = f"""WITH {FACTS_CTE}
SELECT submission_id, total_enrolled, total_attended, participation_pct, gender_gap,
       participation_tier
FROM facts"""

PRESENCE_FLAGS_SQL = f"""WITH {FACTS_CTE}
SELECT submission_id, held_status, disability_included, disability_learners_n, leadership_score,
       leadership_pct, headteacher_present, gcc_present, session_valuable, high_impact,
       values_applied_high, external_visit, is_transitional
FROM facts"""

SESSION_NUMBERING_SQL = f"""WITH {FACTS_CTE}
SELECT submission_id, session_clean, session_num FROM facts"""
