"""Curriculum rollout: orientation and progression shares, rollout stages, and sessions per
value theme nationally and per region.

Held rows are first counted per session (a handful of distinct values) and only those
counts meet the 23-row catalogue, so the catalogue join never touches fact-sized data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from progmon.functions.exprs import r1, r2
from progmon.operators.dimensions import small
from progmon.operators.scope import Scope, held_scope
from progmon.functions.sqltext import r1_sql, r2_sql
from progmon.operators.prepare import FACTS_CTE

ORIENTATION = "Orientation"

# Rollout stages by the highest session number reached: (order, label, lowest number).
ROLLOUT_STAGES = [
    (1, "Session 0 only", 0),
    (2, "Sessions 1–3", 1),
    (3, "Sessions 4–6", 4),
    (4, "Sessions 7+", 7),
]


def rollout_kpis(facts: DataFrame, scope: Scope = Scope()) -> DataFrame:
    """Shares of school names with an orientation, with two or more held rows, and the mean
    held rows per name (a NULL name is one group); all NULL when HELD is empty."""
    per_school = (held_scope(facts, scope).groupBy("school")
                  .agg(F.count(F.lit(1)).alias("rows"),
                       F.coalesce(F.bool_or(F.col("session_num") == 0), F.lit(False)).alias("has_s0")))
    groups = F.count(F.lit(1)).cast("double")
    return per_school.agg(
        r1(F.try_divide(F.count_if(F.col("has_s0")).cast("double"), groups) * 100.0).alias("pct_orientation"),
        r1(F.try_divide(F.count_if(F.col("rows") >= 2).cast("double"), groups) * 100.0).alias("pct_two_plus"),
        r1(F.try_divide(F.sum("rows").cast("double"), groups)).alias("avg_sessions"))


def stage_of(max_session: Column) -> tuple[Column, Column]:
    """(stage_order, stage) for the highest session number a school has reached."""
    order = None
    label = None
    for o, name, lowest in reversed(ROLLOUT_STAGES):
        cond = max_session >= lowest
        order = F.when(cond, F.lit(o)) if order is None else order.when(cond, F.lit(o))
        label = F.when(cond, F.lit(name)) if label is None else label.when(cond, F.lit(name))
    return order, label


def rollout_stages(facts: DataFrame, scope: Scope = Scope()) -> DataFrame:
    """Number of school names per rollout stage; empty stages are absent."""
    top = (held_scope(facts, scope).where(F.col("session_num").isNotNull())
           .groupBy("school").agg(F.max("session_num").alias("max_session")))
    order, label = stage_of(F.col("max_session"))
    return (top.groupBy(order.cast("int").alias("stage_order"), label.alias("stage"))
            .agg(F.count(F.lit(1)).alias("schools")))


def session_themes(facts: DataFrame, catalogue: DataFrame, scope: Scope = Scope()) -> DataFrame:
    """Held rows that name a session, with the catalogue's label, theme and type (NULL when
    the session is not in the catalogue). The catalogue key is unique, so rows are never
    multiplied."""
    rows = held_scope(facts, scope).where(F.col("session_clean").isNotNull())
    cat = small(catalogue.select("session_clean", "session_label", "value_theme", "session_type"))
    return (rows.join(cat, "session_clean", "left")
            .select("submission_id", "session_clean", "session_label", "value_theme", "session_type"))


def theme_domain(catalogue: DataFrame) -> DataFrame:
    """The value themes of the catalogue other than Orientation."""
    return catalogue.where(F.col("value_theme") != ORIENTATION).select("value_theme").distinct()


def _session_theme_map(catalogue: DataFrame) -> DataFrame:
    return small(catalogue.where(F.col("value_theme") != ORIENTATION)
                 .select("session_clean", "value_theme"))


def theme_counts(held: DataFrame, catalogue: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Held rows per (keys, theme), counting only sessions of a non-Orientation theme."""
    keys = list(keys or [])
    per_session = (held.where(F.col("session_clean").isNotNull())
                   .groupBy(*keys, "session_clean").agg(F.count(F.lit(1)).alias("n")))
    return (per_session.join(_session_theme_map(catalogue), "session_clean", "inner")
            .groupBy(*keys, "value_theme").agg(F.sum("n").cast("long").alias("n")))


def mark_extremes(df: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """'max' where n is the largest of its group, else 'min' where smallest, else 'middle'."""
    w = Window.partitionBy(*keys) if keys else Window.partitionBy(F.lit(0))
    return df.withColumn("mark", F.when(F.col("n") == F.max("n").over(w), "max")
                         .when(F.col("n") == F.min("n").over(w), "min").otherwise("middle"))


def theme_distribution(facts: DataFrame, catalogue: DataFrame, scope: Scope = Scope()) -> DataFrame:
    """Held sessions per value theme, zero-filled to all themes, marking max and min.

    The window for the marks runs over the theme rows only (one per catalogue theme).
    """
    counts = theme_counts(held_scope(facts, scope), catalogue)
    filled = (small(theme_domain(catalogue)).join(counts, "value_theme", "left")
              .select("value_theme", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n")))
    return mark_extremes(filled).select("value_theme", "n", "mark")


def theme_region_matrix(facts: DataFrame, catalogue: DataFrame, scope: Scope = Scope()) -> DataFrame:
    """Sessions per active school for each region with a themed session x each theme.

    The matrix is regions x themes by definition: each region row is expanded with the
    catalogue's theme list (an array of the ~11 themes, read once as a scalar subquery).
    """
    held = held_scope(facts, scope).where(F.col("region").isNotNull())
    counts = theme_counts(held, catalogue, ["region"])
    active = held.groupBy("region").agg(F.count_distinct("school").alias("active_schools"))
    themes = theme_domain(catalogue).agg(F.sort_array(F.collect_list("value_theme"))).scalar()
    regions = counts.select("region").distinct()
    grid = regions.select("region", F.explode(themes).alias("value_theme"))
    n = F.coalesce(F.col("n"), F.lit(0)).cast("long")
    return (grid.join(counts, ["region", "value_theme"], "left")
            .join(active, "region", "left")
            .select("region", "value_theme", n.alias("n"),
                    F.when(n > 0, F.col("active_schools")).cast("long").alias("active_schools"),
                    F.when(n > 0, r2(n / F.greatest(F.col("active_schools"), F.lit(1))))
                    .otherwise(F.lit(0.0)).alias("sessions_per_school")))


# DuckDB reference SQL for the default scope (academic year 2025/2026, no other filter).
_HELD_CTES = f"""{FACTS_CTE},
held AS (SELECT * FROM facts WHERE academic_year = '2025/2026' AND held_status = 'Held')"""

ROLLOUT_KPIS_SQL = f"""WITH {_HELD_CTES},
g AS (SELECT school, count(*) AS rows, coalesce(bool_or(session_num = 0), FALSE) AS s0
      FROM held GROUP BY school)
SELECT {r1_sql('CAST(count_if(s0) AS DOUBLE) / NULLIF(count(*), 0) * 100.0')} AS pct_orientation,
       {r1_sql('CAST(count_if(rows >= 2) AS DOUBLE) / NULLIF(count(*), 0) * 100.0')} AS pct_two_plus,
       {r1_sql('CAST(sum(rows) AS DOUBLE) / NULLIF(count(*), 0)')} AS avg_sessions
FROM g"""

ROLLOUT_STAGES_SQL = f"""WITH {_HELD_CTES},
g AS (SELECT school, max(session_num) AS m FROM held WHERE session_num IS NOT NULL GROUP BY school)
SELECT CAST(CASE WHEN m >= 7 THEN 4 WHEN m >= 4 THEN 3 WHEN m >= 1 THEN 2 ELSE 1 END AS INTEGER) AS stage_order,
       CASE WHEN m >= 7 THEN 'Sessions 7+' WHEN m >= 4 THEN 'Sessions 4–6'
            WHEN m >= 1 THEN 'Sessions 1–3' ELSE 'Session 0 only' END AS stage,
       CAST(count(*) AS BIGINT) AS schools
FROM g GROUP BY ALL"""

SESSION_THEMES_SQL = f"""WITH {_HELD_CTES}
SELECT h.submission_id, h.session_clean, c.session_label, c.value_theme, c.session_type
FROM held h LEFT JOIN session_catalogue c ON h.session_clean = c.session_clean
WHERE h.session_clean IS NOT NULL"""

THEME_DISTRIBUTION_SQL = f"""WITH {_HELD_CTES},
themes AS (SELECT DISTINCT value_theme FROM session_catalogue WHERE value_theme <> 'Orientation'),
c AS (SELECT c.value_theme, count(*) AS n FROM held h
      JOIN session_catalogue c ON h.session_clean = c.session_clean
      WHERE c.value_theme <> 'Orientation' GROUP BY 1),
f AS (SELECT t.value_theme, CAST(coalesce(c.n, 0) AS BIGINT) AS n FROM themes t
      LEFT JOIN c ON t.value_theme = c.value_theme)
SELECT value_theme, n,
       CASE WHEN n = (SELECT max(n) FROM f) THEN 'max' WHEN n = (SELECT min(n) FROM f) THEN 'min'
            ELSE 'middle' END AS mark
FROM f"""

THEME_REGION_MATRIX_SQL = f"""WITH {_HELD_CTES},
themes AS (SELECT DISTINCT value_theme FROM session_catalogue WHERE value_theme <> 'Orientation'),
c AS (SELECT h.region, c.value_theme, count(*) AS n FROM held h
      JOIN session_catalogue c ON h.session_clean = c.session_clean
      WHERE c.value_theme <> 'Orientation' AND h.region IS NOT NULL GROUP BY 1, 2),
regions AS (SELECT DISTINCT region FROM c),
active AS (SELECT region, count(DISTINCT school) AS a FROM held WHERE region IS NOT NULL GROUP BY 1),
grid AS (SELECT r.region, t.value_theme FROM regions r, themes t)
SELECT g.region, g.value_theme, CAST(coalesce(c.n, 0) AS BIGINT) AS n,
       CAST(CASE WHEN coalesce(c.n, 0) > 0 THEN a.a END AS BIGINT) AS active_schools,
       CASE WHEN coalesce(c.n, 0) > 0 THEN {r2_sql('CAST(c.n AS DOUBLE) / greatest(a.a, 1)')}
            ELSE 0.0 END AS sessions_per_school
FROM grid g LEFT JOIN c ON g.region = c.region AND g.value_theme = c.value_theme
LEFT JOIN active a ON g.region = a.region"""
