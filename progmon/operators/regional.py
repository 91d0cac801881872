"""Regional results: metrics per reporting region, coverage against the registry and the
ranked scorecard.

Rows are reduced per (region, school) first, so the distinct-school count and the held-row
rates come out of one shuffle of small partials. The registry (16 rows) drives the outer
join, so silent regions stay and spellings outside the registry drop out; the ranking
window runs over registry-sized rows only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from progmon.functions.exprs import band_index, r1, tenths
from progmon.operators.prepare import HELD
from progmon.operators.scope import Scope, all_scope
from progmon.functions.sqltext import band_sql, pct_true_sql, mean_tenths_sql, r1_sql
from progmon.operators.prepare import FACTS_CTE

METRIC_COLUMNS = ["region", "schools", "sessions_held", "avg_attend", "ht_pct", "disab_pct"]


def region_partials(facts: DataFrame, scope: Scope, keys: list[str] | None = None) -> DataFrame:
    """Per (keys, region, school) of ALL (session filter ignored): additive partials."""
    held = F.col("held_status") == HELD

    def when_held(c):
        return F.when(held, F.col(c))

    return (all_scope(facts, Scope(year=scope.year, region=scope.region))
            .where(F.col("region").isNotNull())
            .groupBy(*(keys or []), "region", "school")
            .agg(F.count_if(held).alias("held_rows"),
                 F.sum(tenths(when_held("participation_pct"))).alias("pct_tenths"),
                 F.count(when_held("participation_pct")).alias("pct_n"),
                 F.count_if(held & F.col("headteacher_present")).alias("ht_true"),
                 F.count(when_held("headteacher_present")).alias("ht_known"),
                 F.count_if(held & F.col("disability_included")).alias("dis_true"),
                 F.count(when_held("disability_included")).alias("dis_known")))


def metrics_from_partials(partials: DataFrame, keys: list[str] | None = None) -> DataFrame:
    def ratio(a, b):
        return r1(F.try_divide(F.sum(a).cast("double"), F.sum(b).cast("double")) * 100.0)

    return (partials.groupBy(*(keys or []), "region")
            .agg(F.count("school").alias("schools"),
                 F.sum("held_rows").cast("long").alias("sessions_held"),
                 r1(F.try_divide(F.sum("pct_tenths").cast("double"), F.sum("pct_n") * 10.0)).alias("avg_attend"),
                 ratio("ht_true", "ht_known").alias("ht_pct"),
                 ratio("dis_true", "dis_known").alias("disab_pct")))


def regional_metrics(facts: DataFrame, scope: Scope = Scope()) -> DataFrame:
    """Per reporting region: submitting schools, held sessions and held-row rates."""
    return metrics_from_partials(region_partials(facts, scope)).select(*METRIC_COLUMNS)


COVERAGE_COLUMNS = ["region", "region_total", "region_order", "schools", "coverage_pct",
                    "sessions_held", "avg_sessions", "avg_attend", "ht_pct", "disab_pct"]


def coverage_from_metrics(registry: DataFrame, metrics: DataFrame,
                          keys: list[str] | None = None) -> DataFrame:
    """Registry left join metrics. With ``keys`` (e.g. academic_year) the registry rows must
    already carry those columns, one copy of the registry per key value."""
    keys = list(keys or [])
    reg = registry.select(*keys, "region", "region_total", "region_order")
    joined = reg.join(metrics, keys + ["region"], "left")
    schools = F.coalesce(F.col("schools"), F.lit(0)).cast("long")
    held = F.coalesce(F.col("sessions_held"), F.lit(0)).cast("long")
    return joined.select(
        *keys, "region", "region_total", "region_order", schools.alias("schools"),
        r1(F.try_divide(schools.cast("double"), F.col("region_total").cast("double")) * 100.0).alias("coverage_pct"),
        held.alias("sessions_held"),
        r1(held / F.greatest(schools, F.lit(1))).alias("avg_sessions"),
        "avg_attend", "ht_pct", "disab_pct")


def registry_coverage(facts: DataFrame, registry: DataFrame, scope: Scope = Scope()) -> DataFrame:
    """Every registry region with its metrics (zeros and NULL rates when silent), coverage
    (uncapped) and mean held sessions per submitting school."""
    return coverage_from_metrics(registry, regional_metrics(facts, scope))


def composite_score(coverage: Column, attend: Column, ht: Column, disab: Column) -> Column:
    """r1 of a quarter of each (capped at 100, NULL as 0), added in this order."""
    def part(c):
        v = F.coalesce(c, F.lit(0.0))
        return F.lit(0.25) * F.when(v > 100, F.lit(100.0)).otherwise(v)
    return r1(part(coverage) + part(attend) + part(ht) + part(disab))


SCORECARD_COLUMNS = ["rank", "region", "total_schools", "schools", "coverage_pct", "sessions_held",
                     "avg_sessions", "avg_attend_pct", "ht_pct", "inclusion_pct", "score"]


def scorecard_from_coverage(cov: DataFrame, keys: list[str] | None = None) -> DataFrame:
    keys = list(keys or [])
    score = composite_score(F.col("coverage_pct"), F.col("avg_attend"), F.col("ht_pct"), F.col("disab_pct"))
    order = Window.partitionBy(*keys).orderBy(F.col("score").desc(), F.col("region_order").asc()) \
        if keys else Window.orderBy(F.col("score").desc(), F.col("region_order").asc())
    return (cov.withColumn("score", score)
            .withColumn("rank", F.row_number().over(order).cast("int"))
            .select(*keys, "rank", "region", F.col("region_total").alias("total_schools"), "schools",
                    "coverage_pct", "sessions_held", "avg_sessions",
                    F.col("avg_attend").alias("avg_attend_pct"), "ht_pct",
                    F.col("disab_pct").alias("inclusion_pct"), "score", "region_order"))


def regional_scorecard(facts: DataFrame, registry: DataFrame, scope: Scope = Scope()) -> DataFrame:
    """Registry regions ranked by the composite score; ties keep registry order."""
    return scorecard_from_coverage(registry_coverage(facts, registry, scope)).select(*SCORECARD_COLUMNS)


SCORECARD_BANDS = {"attend_band": ("avg_attend_pct", [40, 60, 85]), "rank_band": ("rank", [4, 8, 12])}


def regional_scorecard_bands(facts: DataFrame, registry: DataFrame, scope: Scope = Scope()) -> DataFrame:
    """The scorecard with its colour-band indices, in rank order."""
    s = regional_scorecard(facts, registry, scope)
    return (s.withColumns({n: band_index(c, cuts) for n, (c, cuts) in SCORECARD_BANDS.items()})
            .orderBy("rank"))


# DuckDB reference SQL for the default scope (academic year 2025/2026, no other filter).
_ALL_CTES = f"""{FACTS_CTE},
all_rows AS (SELECT * FROM facts WHERE academic_year = '2025/2026')"""

_METRICS_SELECT = f"""SELECT region, CAST(count(DISTINCT school) AS BIGINT) AS schools,
       CAST(count_if(held_status = 'Held') AS BIGINT) AS sessions_held,
       {r1_sql(mean_tenths_sql("CASE WHEN held_status = 'Held' THEN participation_pct END"))} AS avg_attend,
       {r1_sql(pct_true_sql("CASE WHEN held_status = 'Held' THEN headteacher_present END"))} AS ht_pct,
       {r1_sql(pct_true_sql("CASE WHEN held_status = 'Held' THEN disability_included END"))} AS disab_pct
FROM all_rows WHERE region IS NOT NULL GROUP BY region"""

REGIONAL_METRICS_SQL = f"""WITH {_ALL_CTES}
{_METRICS_SELECT}"""

_COVERAGE_SELECT = f"""SELECT g.region, g.region_total, g.region_order,
       CAST(coalesce(m.schools, 0) AS BIGINT) AS schools,
       {r1_sql('CAST(coalesce(m.schools, 0) AS DOUBLE) / g.region_total * 100.0')} AS coverage_pct,
       CAST(coalesce(m.sessions_held, 0) AS BIGINT) AS sessions_held,
       {r1_sql('CAST(coalesce(m.sessions_held, 0) AS DOUBLE) / greatest(coalesce(m.schools, 0), 1)')} AS avg_sessions,
       m.avg_attend, m.ht_pct, m.disab_pct
FROM region_registry g LEFT JOIN m ON g.region = m.region"""

REGISTRY_COVERAGE_SQL = f"""WITH {_ALL_CTES},
m AS ({_METRICS_SELECT})
{_COVERAGE_SELECT}"""


def _quarter(c: str) -> str:
    return f"0.25 * (CASE WHEN coalesce({c}, 0.0) > 100 THEN 100.0 ELSE coalesce({c}, 0.0) END)"


REGIONAL_SCORECARD_SQL = f"""WITH {_ALL_CTES},
m AS ({_METRICS_SELECT}),
cov AS ({_COVERAGE_SELECT}),
s AS (SELECT *, {r1_sql(' + '.join(_quarter(c) for c in ['coverage_pct', 'avg_attend', 'ht_pct', 'disab_pct']))} AS score
      FROM cov)
SELECT CAST(row_number() OVER (ORDER BY score DESC, region_order ASC) AS INTEGER) AS rank,
       region, region_total AS total_schools, schools, coverage_pct, sessions_held, avg_sessions,
       avg_attend AS avg_attend_pct, ht_pct, disab_pct AS inclusion_pct, score
FROM s"""

EXPORT_REGIONAL_SCORECARD_SQL = f"""WITH sc AS ({REGIONAL_SCORECARD_SQL})
SELECT rank, region, avg_attend_pct, score, {band_sql('avg_attend_pct', [40, 60, 85])} AS attend_band,
       {band_sql('rank', [4, 8, 12])} AS rank_band
FROM sc"""
