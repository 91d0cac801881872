"""How schools go through the programme over time: how long they stay, which routes they take
through the curriculum, and whether a present headteacher keeps them going.

All functions take reports as ``consolidation.repair_session_reports`` returns them, so a
school is a normalised name in a region and dates are repaired.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from progmon.functions.exprs import r1, week_start
from progmon.functions.sqltext import r1_sql, week_start_sql
from progmon.operators.consolidation import REPAIR_SESSION_REPORTS_SQL
from progmon.operators.dimensions import small
from progmon.operators.prepare import academic_year_of
from progmon.operators.sessions import CATALOGUE_NUMBER_SQL, with_catalogue_number

SCHOOL = ["region_key", "school_key"]
SILENT_DAYS = 56
LEAST_SHARE = 100  # a path is listed if at least one in so many school-years takes it


def held_forms(repaired: DataFrame) -> DataFrame:
    """Forms of held sessions whose school, region and date are known."""
    return repaired.where("held_code = 1 AND school_key IS NOT NULL AND region_key IS NOT NULL AND session_date IS NOT NULL")


def school_dropout_curve(repaired: DataFrame, registry: DataFrame) -> DataFrame:
    """Share of schools still holding sessions so many weeks after their first one.

    A Kaplan-Meier estimate: schools heard of in the last eight weeks count as long as they
    have been seen and then leave observation, neither lost nor kept. ``region`` is NULL for
    all schools together. Schools are reduced to a count per week before any running sum.
    """
    held = held_forms(repaired)
    latest = held.agg(F.max("session_date")).scalar()
    schools = (held.groupBy(*SCHOOL).agg(F.min("session_date").alias("start"), F.max("session_date").alias("end"), F.max("region").alias("region"))
               .withColumn("latest", latest)
               .select("region", F.floor(F.datediff("end", "start") / 7).cast("int").alias("week"),
                       (F.datediff("latest", "end") > SILENT_DAYS).alias("lost")))
    own = small(registry.select("region")).join(schools, "region")
    weeks = (own.unionByName(schools.withColumn("region", F.lit(None).cast("string"))).groupBy("region", "week")
             .agg(F.count(F.lit(1)).alias("n"), F.count_if("lost").alias("dropouts")))
    later = Window.partitionBy("region").orderBy(F.desc("week"))
    earlier = Window.partitionBy("region").orderBy("week")
    kept = weeks.withColumn("at_risk", F.sum("n").over(later)).where("dropouts > 0")
    # A product of shares by their logarithms would not be exact, so the few weeks are multiplied in order.
    steps = F.collect_list(1 - F.col("dropouts") / F.col("at_risk")).over(earlier)
    return kept.withColumn("survival", F.aggregate(steps, F.lit(1.0), lambda a, b: a * b)).select("region", "week", "at_risk", "dropouts", "survival")


def session_paths(repaired: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Runs of sessions that schools held one directly after another, with how many did so.

    A school-year is the order in which a school first held each session in that year. All
    its runs of two or more sessions are counted; there are at most as many as pairs of
    catalogue sessions, since each session stands in it once.
    """
    held = with_catalogue_number(held_forms(repaired), catalogue).where("session_number IS NOT NULL")
    firsts = (held.withColumn("year", academic_year_of("session_date")).groupBy(*SCHOOL, "year", "session_number")
              .agg(F.min("session_date").alias("first")))
    route = F.transform(F.array_sort(F.collect_list(F.struct("first", "session_number"))), lambda s: s["session_number"].cast("string"))
    routes = firsts.groupBy(*SCHOOL, "year").agg(route.alias("route")).select("route").checkpoint()
    size = F.size("route")
    runs = (routes.where(size > 1).select("route", F.explode(F.sequence(F.lit(1), size - 1)).alias("start"))
            .select("route", "start", F.explode(F.sequence(F.lit(2), size - F.col("start") + 1)).alias("sessions"))
            .select(F.array_join(F.slice("route", F.col("start"), F.col("sessions")), ">").alias("path"), "sessions"))
    return (runs.groupBy("path", "sessions").agg(F.count(F.lit(1)).alias("support"))
            .withColumn("total", routes.agg(F.count(F.lit(1))).scalar()).where(F.col("support") * LEAST_SHARE >= F.col("total"))
            .select("path", "sessions", "support", r1(F.col("support") / F.col("total") * 100).alias("share_pct")))


def headteacher_continuity(repaired: DataFrame) -> DataFrame:
    """Per year and band of headteacher presence: how many schools, their active weeks, and how many returned.

    Years in which nothing is known of a school's headteacher are left out, but still count
    as a return from the year before. The last year has no returns yet.
    """
    held = held_forms(repaired).select(*SCHOOL, "headteacher_code", academic_year_of("session_date").alias("academic_year"),
                                       week_start("session_date").alias("week"))
    # Weeks first, so that a school with very many forms is reduced before its weeks are counted.
    weeks = held.groupBy(*SCHOOL, "academic_year", "week").agg(F.count_if(F.col("headteacher_code") == 1).alias("present"), F.count("headteacher_code").alias("known"))
    years = weeks.groupBy(*SCHOOL, "academic_year").agg(F.sum("present").alias("present"), F.sum("known").alias("known"), F.count(F.lit(1)).alias("weeks"))
    start = F.substring("academic_year", 1, 4).cast("int")
    following = F.lead(start).over(Window.partitionBy(*SCHOOL).orderBy("academic_year"))
    share = F.col("present") * 100 / F.col("known")
    schools = years.withColumns({"returned": F.coalesce(following == start + 1, F.lit(False)), "latest": years.agg(F.max("academic_year")).scalar()}).where("known > 0")
    band = F.when(share >= 60, "green").when(share >= 40, "amber").otherwise("red")
    return (schools.groupBy("academic_year", "latest", band.alias("presence_band"))
            .agg(F.count(F.lit(1)).alias("schools"), F.avg("weeks").alias("avg_weeks"), F.count_if("returned").alias("returned"))
            .select("academic_year", "presence_band", "schools", "avg_weeks",
                    F.when(F.col("academic_year") != F.col("latest"), r1(F.col("returned") / F.col("schools") * 100)).alias("returned_pct")))


# DuckDB reference SQL.
_HELD = f"""repaired AS ({REPAIR_SESSION_REPORTS_SQL}),
held AS (
  SELECT r.*, f.session_text, f.headteacher_code, year(session_date) - CAST(month(session_date) < 9 AS INTEGER) AS start
  FROM repaired r JOIN (SELECT DISTINCT ON (submission_id) * FROM session_reports) f USING (submission_id)
  WHERE held_code = 1 AND school_key IS NOT NULL AND region_key IS NOT NULL AND session_date IS NOT NULL)"""

SCHOOL_DROPOUT_CURVE_SQL = f"""WITH {_HELD},
schools AS (
  SELECT any_value(region) AS region, (max(session_date) - min(session_date)) // 7 AS week,
         (SELECT max(session_date) FROM held) - max(session_date) > {SILENT_DAYS} AS lost
  FROM held GROUP BY region_key, school_key),
members AS (SELECT * FROM schools WHERE region IS NOT NULL UNION ALL SELECT NULL, week, lost FROM schools),
steps AS (
  SELECT region, week, count_if(lost) AS dropouts,
         (SELECT count(*) FROM members o WHERE o.region IS NOT DISTINCT FROM m.region AND o.week >= m.week) AS at_risk
  FROM members m GROUP BY region, week HAVING count_if(lost) > 0)
SELECT region, CAST(week AS INTEGER) AS week, at_risk, CAST(dropouts AS BIGINT) AS dropouts,
       product(1 - dropouts / at_risk) OVER (PARTITION BY region ORDER BY week) AS survival
FROM steps"""

SESSION_PATHS_SQL = f"""WITH {_HELD},
firsts AS (
  SELECT region_key, school_key, start, number, row_number() OVER (PARTITION BY region_key, school_key, start ORDER BY min(session_date), number) AS place
  FROM (SELECT *, {CATALOGUE_NUMBER_SQL} AS number FROM held) WHERE number IS NOT NULL GROUP BY region_key, school_key, start, number),
routes AS (SELECT list(CAST(number AS VARCHAR) ORDER BY place) AS route FROM firsts GROUP BY region_key, school_key, start),
paths AS (
  SELECT array_to_string(route[i:j], '>') AS path, j - i + 1 AS sessions
  FROM routes, range(1, 24) a(i), range(2, 24) b(j) WHERE i < j AND j <= len(route))
SELECT path, CAST(sessions AS INTEGER) AS sessions, count(*) AS support, {r1_sql("count(*) / (SELECT count(*) FROM routes) * 100")} AS share_pct
FROM paths GROUP BY path, sessions HAVING count(*) * {LEAST_SHARE} >= (SELECT count(*) FROM routes)"""

HEADTEACHER_CONTINUITY_SQL = f"""WITH {_HELD},
years AS (
  SELECT region_key, school_key, start, count(DISTINCT {week_start_sql('session_date')}) AS weeks,
         count_if(headteacher_code = 1) AS present, count(headteacher_code) AS known
  FROM held GROUP BY region_key, school_key, start),
schools AS (
  SELECT *, CASE WHEN present * 100 >= 60 * known THEN 'green' WHEN present * 100 >= 40 * known THEN 'amber' ELSE 'red' END AS presence_band,
         EXISTS (FROM years n WHERE n.region_key = y.region_key AND n.school_key = y.school_key AND n.start = y.start + 1) AS returned
  FROM years y WHERE known > 0)
SELECT CAST(start AS VARCHAR) || '/' || CAST(start + 1 AS VARCHAR) AS academic_year, presence_band, count(*) AS schools, avg(weeks) AS avg_weeks,
       CASE WHEN start < (SELECT max(start) FROM years) THEN {r1_sql("count_if(returned) / count(*) * 100")} END AS returned_pct
FROM schools GROUP BY start, presence_band"""
