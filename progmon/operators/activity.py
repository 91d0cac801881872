"""Where and when schools are active: how many in any period, and lasting changes in a region.

All functions take reports as ``consolidation.repair_session_reports`` returns them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from progmon.functions.exprs import week_start
from progmon.operators.consolidation import REPAIR_SESSION_REPORTS_SQL
from progmon.operators.journeys import SCHOOL, held_forms

CUT_PENALTY = 3.0


def monthly_activity(repaired: DataFrame) -> DataFrame:
    """Schools that held sessions, counted by month, region and the month they were last active before.

    ``previous`` is NULL in a school's first month, and ``region`` is NULL in the rows for all
    schools together. These counts answer every period exactly: a school counts in the one
    month of the period before which it was last active outside of it. Their number grows with
    the square of the months and not with the schools.
    """
    active = (held_forms(repaired).groupBy(*SCHOOL, F.trunc("session_date", "month").alias("month"))
              .agg(F.max("region").alias("region")))
    before = F.lag("month").over(Window.partitionBy(*SCHOOL).orderBy("month"))
    counts = active.withColumn("previous", before).groupBy("region", "month", "previous").agg(F.count(F.lit(1)).alias("n"))
    own_and_all = F.explode(F.array_distinct(F.array("region", F.lit(None).cast("string"))))
    return (counts.select(own_and_all.alias("region"), "month", "previous", "n")
            .groupBy("region", "month", "previous").agg(F.sum("n").alias("schools")))


def active_schools_by_period(activity: DataFrame, registry: DataFrame) -> DataFrame:
    """Different schools active between any two months, from the counts of ``monthly_activity`` alone.

    Only months in which some school was active begin or end a period. Every registry region
    has all periods, and ``region`` is NULL for all schools together.
    """
    months = activity.where("region IS NULL").select("month").distinct()
    first, last = months.agg(F.min("month")).scalar(), months.agg(F.max("month")).scalar()
    step = F.expr("INTERVAL 1 MONTH")
    # A school active in ``month`` is new to the periods that begin after the month it was active in before.
    begin = F.coalesce(F.add_months("previous", 1), "earliest")
    new = (activity.withColumn("earliest", first)
           .select("region", F.explode(F.sequence(begin, F.col("month"), step)).alias("from_month"), F.col("month").alias("to_month"), "schools")
           .groupBy("region", "from_month", "to_month").agg(F.sum("schools").alias("new")))
    regions = registry.select("region").unionByName(registry.select(F.lit(None).cast("string").alias("region")).limit(1))
    periods = (regions.withColumns({"first": first, "last": last})
               .select("region", "last", F.explode(F.sequence("first", "last", step)).alias("from_month"))
               .select("region", "from_month", F.explode(F.sequence("from_month", "last", step)).alias("to_month"))
               .join(months.withColumnRenamed("month", "from_month"), "from_month", "left_semi")
               .join(months.withColumnRenamed("month", "to_month"), "to_month", "left_semi"))
    p, n = periods.alias("p"), new.alias("n")
    same = F.col("p.region").eqNullSafe(F.col("n.region")) & (F.col("p.from_month") == F.col("n.from_month")) & (F.col("p.to_month") == F.col("n.to_month"))
    so_far = Window.partitionBy("p.region", "p.from_month").orderBy("p.to_month")
    return p.join(n, same, "left").select("p.region", "p.from_month", "p.to_month", F.coalesce(F.sum("new").over(so_far), F.lit(0)).alias("schools_est"))


def best_cuts(x: np.ndarray, penalty: float = CUT_PENALTY) -> list[int]:
    """Where to cut a series so that squared deviations from the means of its runs, plus a price per cut, are smallest.

    The price is ``penalty`` times the noise (half the mean squared step) times the logarithm
    of the length. Equally good choices differ by rounding only; of those the fewest and then
    the earliest cuts are taken.
    """
    n = len(x)
    if n < 2:
        return []
    price = penalty * float(np.mean(np.diff(x) ** 2)) / 2 * np.log(n)
    sums, squares = (np.concatenate([[0.0], np.cumsum(v)]) for v in (x, x * x))
    tie = 1e-9 * squares[-1]
    # From each place to the end: the smallest cost, its number of runs, and where its first run ends.
    cost, runs, end = np.zeros(n + 1), np.zeros(n + 1, int), np.full(n + 1, n)
    cost[n] = -price
    for i in range(n - 1, -1, -1):
        j = np.arange(i + 1, n + 1)
        total = squares[j] - squares[i] - (sums[j] - sums[i]) ** 2 / (j - i) + price + cost[j]
        good = j[total <= total.min() + tie]
        end[i] = good[np.argmin(runs[good])]
        cost[i], runs[i] = total[end[i] - i - 1], runs[end[i]] + 1
    cuts, at = [], end[0]
    while at < n:
        cuts.append(int(at))
        at = end[at]
    return cuts


def _breaks(regions: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for part in regions:
        rows = []
        for region, weeks, x in zip(part["region"], part["weeks"], part["x"]):
            edges = [0, *best_cuts(np.asarray(x, float)), len(x)]
            level = [float(np.mean(x[a:b])) for a, b in zip(edges, edges[1:])]
            rows += [(region, weeks[at], *level[k:k + 2]) for k, at in enumerate(edges[1:-1])]
        yield pd.DataFrame(rows, columns=["region", "week_start", "level_before", "level_after"])


def activity_breaks(repaired: DataFrame) -> DataFrame:
    """Weeks in which a region's sessions lastingly rose or fell against the whole country.

    A region's level is its number of forms beyond its usual share of all forms that week, so
    holidays and seasons cancel out. Forms are reduced to a count per region and week before a
    region's weeks, and nothing else, meet in one task.
    """
    weekly = (repaired.where("held_code = 1 AND region IS NOT NULL AND session_date IS NOT NULL")
              .groupBy("region", week_start("session_date").alias("week")).agg(F.count(F.lit(1)).alias("n"))).checkpoint()
    whole = weekly.groupBy("week").agg(F.sum("n").alias("n")).agg(F.array_sort(F.collect_list(F.struct("week", "n")))).scalar()
    own = F.map_from_entries(F.collect_list(F.struct("week", "n")))
    series = (weekly.groupBy("region").agg(own.alias("own"), F.sum("n").alias("forms"))
              .withColumns({"whole": whole, "all_forms": weekly.agg(F.sum("n")).scalar()}))
    beyond = lambda w: F.coalesce(F.try_element_at("own", w["week"]), F.lit(0)) - w["n"] * F.col("forms") / F.col("all_forms")
    series = series.select("region", F.col("whole.week").alias("weeks"), F.transform("whole", beyond).alias("x"))
    return series.repartition("region").mapInPandas(_breaks, "region string, week_start date, level_before double, level_after double")


# DuckDB reference SQL.
ACTIVE_SCHOOLS_BY_PERIOD_SQL = f"""WITH repaired AS ({REPAIR_SESSION_REPORTS_SQL}),
active AS (
  SELECT DISTINCT region, region_key || chr(0) || school_key AS school, CAST(date_trunc('month', session_date) AS DATE) AS month
  FROM repaired JOIN (SELECT DISTINCT submission_id, held_code FROM session_reports) USING (submission_id)
  WHERE held_code = 1 AND school_key IS NOT NULL AND region_key IS NOT NULL AND session_date IS NOT NULL),
months AS (SELECT DISTINCT month FROM active),
regions AS (SELECT region FROM region_registry UNION ALL SELECT NULL)
SELECT r.region, f.month AS from_month, t.month AS to_month, count(DISTINCT a.school) AS schools_est
FROM regions r JOIN months f ON TRUE JOIN months t ON f.month <= t.month
LEFT JOIN active a ON (r.region IS NULL OR a.region = r.region) AND a.month BETWEEN f.month AND t.month
GROUP BY ALL"""
