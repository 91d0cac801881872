"""Sessions as planned, named and judged: what became of planned dates, which session each
wording means, and how useful every curriculum session was found."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from progmon.functions.exprs import pct_of_known, r1
from progmon.functions.sqltext import pct_true_sql, r1_sql
from progmon.operators.dimensions import small
from progmon.operators.prepare import FACTS_CTE, with_session
from progmon.operators.scope import Scope, held_scope

# 'session', 'lesson' or 's', not inside a word, before a number or 'zero'.
SESSION_NUMBER = r"(?i)(?<!\p{L})(?:session|lesson|s)\s*([0-9]+|zero)"


def planned_session_outcomes(facts: DataFrame, scope: Scope = Scope()) -> DataFrame:
    """Each planned next session date beside the date of the school's next held session.

    One row per held form with a plan, copies of a form counted once; the scope's session is
    ignored. ``days_late`` is negative for a session that came early and NULL if none came.
    Next dates come from the distinct dates of each school, at most one a day, so a school
    with very many forms is never sorted whole.
    """
    forms = (held_scope(facts, Scope(year=scope.year, region=scope.region, session=None))
             .where(F.col("school").isNotNull()).dropDuplicates(["submission_id"]))
    dates = forms.select("school", "region", "session_date").distinct()
    following = dates.select(
        F.col("school").alias("at_school"), F.col("region").alias("in_region"), F.col("session_date").alias("held_date"),
        F.lead("session_date").over(Window.partitionBy("school", "region").orderBy("session_date")).alias("next_held_date"))
    same = ((F.col("school") == F.col("at_school")) & F.col("region").eqNullSafe(F.col("in_region"))
            & (F.col("session_date") == F.col("held_date")))
    return (forms.where("has_next_plan").join(following, same, "left")
            .select("submission_id", "school", "region", "session_date", F.col("next_session_date").alias("planned_date"),
                    "next_held_date", F.datediff("next_held_date", "next_session_date").alias("days_late")))


def session_quality_by_topic(facts: DataFrame, catalogue: DataFrame, scope: Scope = Scope()) -> DataFrame:
    """Per catalogue session, the shares of held sessions judged valuable, of high impact and applied.

    Unanswered questions are left out of the first two shares and count as not applied in the
    third. Sessions never held have n = 0 and no shares.
    """
    judged = held_scope(facts, scope).groupBy("session_clean").agg(
        F.count(F.lit(1)).alias("n"), r1(pct_of_known("session_valuable")).alias("valuable_pct"),
        r1(pct_of_known("high_impact")).alias("impact_pct"), r1(pct_of_known("values_applied_high")).alias("applied_pct"))
    return (small(catalogue).join(judged, "session_clean", "left")
            .select("session_number", "session_label", "value_theme", F.coalesce("n", F.lit(0)).cast("long").alias("n"),
                    "valuable_pct", "impact_pct", "applied_pct"))


def with_catalogue_number(rows: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Add the number of the catalogue session that ``session_text`` means, NULL if there is none."""
    digits = F.regexp_extract("session_text", SESSION_NUMBER, 1)
    number = F.when(F.lower(digits) == "zero", 0).otherwise(digits.try_cast("int"))
    known = small(catalogue.select("session_number"))
    return rows.withColumn("_number", number).join(known, F.col("_number") == F.col("session_number"), "left").drop("_number")


def session_text_resolution(reports: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Every wording of a session name with the number the standard rules give it and the
    catalogue number it means, and how many forms use it.

    ``catalogue_number`` reads the first number after 'session', 'lesson' or 's' in any case,
    with all its digits; it is NULL if there is none or the catalogue lacks that session.
    """
    wordings = (reports.where("session_text != ''").groupBy("session_text")
                .agg(F.count_distinct("submission_id").alias("forms")))
    return with_catalogue_number(with_session(wordings), catalogue).select(
        "session_text", F.col("session_num").alias("standard_number"), F.col("session_number").alias("catalogue_number"), "forms")


# The catalogue number that a row's ``session_text`` means, in DuckDB's dialect.
CATALOGUE_NUMBER_SQL = r"""(SELECT session_number FROM session_catalogue WHERE session_number = TRY_CAST(replace(
  lower(regexp_extract(session_text, '(?i)(?:^|[^\pL])(?:session|lesson|s)\s*([0-9]+|zero)', 1)), 'zero', '0') AS INTEGER))"""

# DuckDB reference SQL for the default scope (academic year 2025/2026, no other filter).
_HELD_CTE = f"""{FACTS_CTE},
held AS (SELECT * FROM facts WHERE academic_year = '2025/2026' AND held_status = 'Held')"""

PLANNED_SESSION_OUTCOMES_SQL = f"""WITH {_HELD_CTE},
forms AS (SELECT DISTINCT ON (submission_id) * FROM held WHERE school IS NOT NULL),
outcomes AS (
  SELECT submission_id, school, region, session_date, next_session_date AS planned_date,
    (SELECT min(o.session_date) FROM forms o
     WHERE o.school = f.school AND o.region IS NOT DISTINCT FROM f.region
       AND o.session_date > f.session_date) AS next_held_date
  FROM forms f WHERE has_next_plan
)
SELECT *, CAST(date_diff('day', planned_date, next_held_date) AS INTEGER) AS days_late FROM outcomes"""

SESSION_QUALITY_BY_TOPIC_SQL = f"""WITH {_HELD_CTE}
SELECT session_number, session_label, value_theme, count(h.submission_id) AS n,
  {r1_sql(pct_true_sql("session_valuable"))} AS valuable_pct,
  {r1_sql(pct_true_sql("high_impact"))} AS impact_pct,
  {r1_sql(pct_true_sql("values_applied_high"))} AS applied_pct
FROM session_catalogue c LEFT JOIN held h ON h.session_clean = c.session_clean
GROUP BY ALL"""

SESSION_TEXT_RESOLUTION_SQL = rf"""WITH {FACTS_CTE},
wordings AS (
  SELECT session_text, any_value(session_num) AS standard_number, count(DISTINCT submission_id) AS forms,
    lower(regexp_extract(session_text, '(?i)(?:^|[^\pL])(?:session|lesson|s)\s*([0-9]+|zero)', 1)) AS digits
  FROM facts WHERE session_text IS NOT NULL GROUP BY session_text
)
SELECT session_text, standard_number, session_number AS catalogue_number, forms
FROM wordings LEFT JOIN session_catalogue
  ON session_number = CASE WHEN digits = 'zero' THEN 0 ELSE TRY_CAST(digits AS INTEGER) END"""
