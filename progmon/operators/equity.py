"""Inclusion and leadership: gender balance of attendance, learners with disabilities and
presence of school leaders, nationally and per region."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from progmon.functions.exprs import pct_of_known, r1
from progmon.operators.scope import Scope, held_scope
from progmon.functions.sqltext import pct_true_sql, r1_sql
from progmon.operators.prepare import FACTS_CTE

GENDER_TARGET_POINTS = 10.0


def gender_gap_by_region(facts: DataFrame, scope: Scope = Scope()) -> DataFrame:
    """Male and female attendance per region, the rounded gap and the +/-10 point target."""
    per_region = (held_scope(facts, scope).where(F.col("region").isNotNull())
                  .groupBy("region")
                  .agg(F.coalesce(F.sum("male_attended"), F.lit(0)).cast("long").alias("male"),
                       F.coalesce(F.sum("female_attended"), F.lit(0)).cast("long").alias("female")))
    total = F.col("male") + F.col("female")
    gap = r1((F.col("female") - F.col("male")) / total * 100.0)
    return (per_region.where(total > 0).withColumn("gap", gap)
            .withColumn("leans", F.when(F.col("gap") >= 0, "female").otherwise("male"))
            .withColumn("within_target", F.abs(F.col("gap")) <= GENDER_TARGET_POINTS))


def gender_share(facts: DataFrame, scope: Scope = Scope()) -> DataFrame:
    """National female and male shares of attendances; no row when there are none."""
    sums = held_scope(facts, scope).agg(
        F.coalesce(F.sum("female_attended"), F.lit(0)).alias("f"),
        F.coalesce(F.sum("male_attended"), F.lit(0)).alias("m"))
    total = F.col("f") + F.col("m")
    female = r1(F.col("f") / total * 100.0)
    return (sums.where(total != 0).select(female.alias("female_pct"))
            .withColumn("male_pct", F.lit(100.0) - F.col("female_pct")))


def disability_by_region(facts: DataFrame, scope: Scope = Scope()) -> DataFrame:
    """Per region: held sessions with a known answer, inclusive ones and the inclusion rate."""
    known = (held_scope(facts, scope)
             .where(F.col("region").isNotNull() & F.col("disability_included").isNotNull()))
    return (known.groupBy("region")
            .agg(F.count(F.lit(1)).alias("sessions_total"),
                 F.count_if(F.col("disability_included")).cast("long").alias("sessions_incl"))
            .withColumn("incl_rate", r1(F.col("sessions_incl") / F.col("sessions_total") * 100.0)))


def disability_types(facts: DataFrame, scope: Scope = Scope()) -> DataFrame:
    """Occurrences of each reported disability type token, with a readable label and share.

    Answers are split at single spaces (empty pieces dropped); tokens compare exactly.
    """
    tokens = (held_scope(facts, scope).where(F.col("disability_types_raw").isNotNull())
              .select(F.explode(F.split(F.col("disability_types_raw"), " ")).alias("token"))
              .where(F.col("token") != ""))
    counts = tokens.groupBy("token").agg(F.count(F.lit(1)).alias("n"))
    all_tokens = counts.agg(F.sum("n")).scalar()
    return counts.select(
        "token",
        F.initcap(F.regexp_replace(F.col("token"), "_", " ")).alias("label"),
        "n",
        (F.col("n") / all_tokens * 100.0).alias("share"))


def leadership_by_region(facts: DataFrame, scope: Scope = Scope()) -> DataFrame:
    """Per region: headteacher and counsellor presence rates and mean leadership %."""
    return (held_scope(facts, scope).where(F.col("region").isNotNull())
            .groupBy("region")
            .agg(pct_of_known("headteacher_present").alias("ht_pct"),
                 pct_of_known("gcc_present").alias("gcc_pct"),
                 (F.sum("leadership_pct").cast("double") / F.count("leadership_pct"))
                 .alias("avg_leadership_pct")))


def leadership_roles_long(facts: DataFrame, scope: Scope = Scope()) -> DataFrame:
    """Two rows per region ('Headteacher', 'G&C Officer') with the rounded presence rate."""
    wide = leadership_by_region(facts, scope)
    roles = F.array(
        F.struct(F.lit("Headteacher").alias("role"), r1("ht_pct").alias("pct")),
        F.struct(F.lit("G&C Officer").alias("role"), r1("gcc_pct").alias("pct")))
    return wide.select("region", F.inline(roles), "avg_leadership_pct")


# DuckDB reference SQL for the default scope (academic year 2025/2026, no other filter).
_HELD_CTES = f"""{FACTS_CTE},
held AS (SELECT * FROM facts WHERE academic_year = '2025/2026' AND held_status = 'Held')"""

GENDER_GAP_BY_REGION_SQL = f"""WITH {_HELD_CTES},
g AS (SELECT region, CAST(coalesce(sum(male_attended), 0) AS BIGINT) AS male,
             CAST(coalesce(sum(female_attended), 0) AS BIGINT) AS female
      FROM held WHERE region IS NOT NULL GROUP BY region),
r AS (SELECT *, {r1_sql('CAST(female - male AS DOUBLE) / (male + female) * 100.0')} AS gap
      FROM g WHERE male + female > 0)
SELECT region, male, female, gap, CASE WHEN gap >= 0 THEN 'female' ELSE 'male' END AS leans,
       abs(gap) <= 10 AS within_target
FROM r"""

GENDER_SHARE_SQL = f"""WITH {_HELD_CTES},
s AS (SELECT coalesce(sum(female_attended), 0) AS f, coalesce(sum(male_attended), 0) AS m FROM held),
r AS (SELECT {r1_sql('CAST(f AS DOUBLE) / (m + f) * 100.0')} AS female_pct FROM s WHERE f + m <> 0)
SELECT female_pct, 100.0 - female_pct AS male_pct FROM r"""

DISABILITY_BY_REGION_SQL = f"""WITH {_HELD_CTES}
SELECT region, CAST(count(*) AS BIGINT) AS sessions_total,
       CAST(count_if(disability_included) AS BIGINT) AS sessions_incl,
       {r1_sql('CAST(count_if(disability_included) AS DOUBLE) / count(*) * 100.0')} AS incl_rate
FROM held WHERE region IS NOT NULL AND disability_included IS NOT NULL
GROUP BY region"""

DISABILITY_TYPES_SQL = f"""WITH {_HELD_CTES},
t AS (SELECT unnest(string_split(disability_types_raw, ' ')) AS token
      FROM held WHERE disability_types_raw IS NOT NULL),
c AS (SELECT token, count(*) AS n FROM t WHERE token <> '' GROUP BY token)
SELECT token,
       array_to_string(list_transform(string_split(replace(token, '_', ' '), ' '),
                                      lambda w: upper(w[1]) || lower(w[2:])), ' ') AS label,
       CAST(n AS BIGINT) AS n, CAST(n AS DOUBLE) / (SELECT sum(n) FROM c) * 100.0 AS share
FROM c"""

_LEADERSHIP_SELECT = f"""SELECT region, {pct_true_sql('headteacher_present')} AS ht_pct, {pct_true_sql('gcc_present')} AS gcc_pct,
       avg(leadership_pct) AS avg_leadership_pct
FROM held WHERE region IS NOT NULL GROUP BY region"""

LEADERSHIP_BY_REGION_SQL = f"""WITH {_HELD_CTES}
{_LEADERSHIP_SELECT}"""

LEADERSHIP_ROLES_LONG_SQL = f"""WITH {_HELD_CTES},
w AS ({_LEADERSHIP_SELECT})
SELECT region, 'Headteacher' AS role, {r1_sql('ht_pct')} AS pct, avg_leadership_pct FROM w
UNION ALL
SELECT region, 'G&C Officer', {r1_sql('gcc_pct')}, avg_leadership_pct FROM w"""
