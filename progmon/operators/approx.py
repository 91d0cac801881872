"""Cheap estimates for very large scopes, each with a stated error bound.

* distinct schools per year and region: HyperLogLog++ (``approx_count_distinct``), with
  the groups whose estimate is small recounted exactly (where a relative bound would be
  loose and an exact count is cheap);
* participation quantiles per region and school-quadrant medians: ``percentile_approx``,
  whose rank error is 1 / accuracy of the group size;
* top schools: exact per-school counts with map-side partial aggregation, then a
  distributed top-k -- the count table has one row per school, so exact counting is as
  cheap as a sketch here and its error is zero.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from progmon.operators.ordering import number_small
from progmon.operators.schools import HIGH_HIGH, HIGH_LOW, LOW_HIGH, LOW_LOW
from progmon.operators.scope import Scope, held_scope
from progmon.operators.schools import _quadrant_pairs

HLL_RSD = 0.01
EXACT_BELOW = 200
QUANTILE_ACCURACY = 10_000


def approx_schools_by_region(facts: DataFrame, rsd: float = HLL_RSD,
                             exact_below: int = EXACT_BELOW) -> DataFrame:
    """Estimated distinct school names per (academic year, region), rows exact."""
    rows = facts.where(F.col("academic_year").isNotNull() & F.col("region").isNotNull()
                       & F.col("school").isNotNull())
    keys = ["academic_year", "region"]
    est = rows.groupBy(*keys).agg(F.approx_count_distinct("school", rsd).alias("schools_est"),
                                  F.count(F.lit(1)).alias("rows"))
    small_groups = est.where(F.col("schools_est") < exact_below).select(*keys)
    exact = (rows.join(small_groups, keys, "left_semi")
             .groupBy(*keys).agg(F.count_distinct("school").alias("_exact")))
    return (est.join(exact, keys, "left")
            .select(*keys, F.coalesce(F.col("_exact"), F.col("schools_est")).cast("long").alias("schools_est"),
                    "rows"))


def approx_participation_quantiles(facts: DataFrame, scope: Scope = Scope(),
                                   accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate 25th, 50th, 75th and 90th percentiles of participation per region."""
    rows = held_scope(facts, scope).where(F.col("region").isNotNull()
                                          & F.col("participation_pct").isNotNull())
    q = F.percentile_approx("participation_pct", [0.25, 0.5, 0.75, 0.9], accuracy)
    return (rows.groupBy("region").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("region", "n", *[F.col("q")[i].alias(name) for i, name in
                                     enumerate(["p25", "p50", "p75", "p90"])]))


def approx_school_quadrants(facts: DataFrame, scope: Scope = Scope(),
                            accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """School quadrants against approximate medians (exact per-school figures)."""
    pairs = _quadrant_pairs(facts, scope).where(F.col("avg_participation").isNotNull())
    meds = pairs.agg(F.percentile_approx("sessions", 0.5, accuracy).alias("ms"),
                     F.percentile_approx("avg_participation", 0.5, accuracy).alias("ma"))
    ms = meds.select(F.col("ms").cast("double")).scalar()
    ma = meds.select(F.col("ma").cast("double")).scalar()
    high_d = F.col("sessions") >= F.col("med_sessions")
    high_a = F.col("avg_participation") >= F.col("med_att")
    return (pairs.withColumns({"med_sessions": ms, "med_att": ma})
            .withColumn("quadrant", F.when(high_d & high_a, HIGH_HIGH).when(high_d, HIGH_LOW)
                        .when(high_a, LOW_HIGH).otherwise(LOW_LOW))
            .select("school", "region", "sessions", "avg_participation", "total_enrolled",
                    "med_sessions", "med_att", "quadrant"))


TOP_SCHOOLS = 20


def approx_top_schools(facts: DataFrame, scope: Scope = Scope(), k: int = TOP_SCHOOLS) -> DataFrame:
    """The ``k`` school names with the most held sessions in the scope."""
    counts = (held_scope(facts, scope).where(F.col("school").isNotNull())
              .groupBy("school").agg(F.count(F.lit(1)).alias("n_est")))
    order = [F.col("n_est").desc(), F.col("school").asc()]
    return number_small(counts.orderBy(*order).limit(k), order, name="rank") \
        .select("rank", "school", "n_est")
