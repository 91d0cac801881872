"""Data quality of the raw reports: filter choices, dirt counts, quarantine, repeated and
re-submitted forms, and school identity (normalised names and likely typo clusters)."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from progmon.operators.components import connected_components
from progmon.operators.dimensions import small
from progmon.operators.ordering import sequence_number
from progmon.operators.prepare import FACTS_CTE, UNKNOWN
from progmon.plans.storage import open_partitions

# Quality checks in report order.
QUALITY_CHECKS = [
    "repeated_row", "session_date_missing", "session_date_unparsed", "held_unknown",
    "session_unmatched", "session_outside_catalogue", "region_missing", "region_unlisted",
    "school_missing", "counts_missing", "attended_over_enrolled", "negative_count",
]

HEAD_COUNTS = ["male_enrolled", "female_enrolled", "male_attended", "female_attended"]


def filter_domains(facts: DataFrame) -> DataFrame:
    """Sorted distinct regions, sessions and schools of all facts, numbered per dimension.

    Values compare exactly (binary order); the numbering is distributed, because the school
    dimension grows with the data.
    """
    dims = [("region", "region"), ("session", "session_clean"), ("school", "school")]
    values = None
    for dim, col in dims:
        part = (facts.where(F.col(col).isNotNull()).select(F.lit(dim).alias("dimension"),
                                                           F.col(col).alias("value")).distinct())
        values = part if values is None else values.unionByName(part)
    return sequence_number(values, [F.col("value").asc()], partition_by=["dimension"], name="order")


def _any(conditions: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, conditions)


def report_quality_summary(raw: DataFrame, facts: DataFrame, registry: DataFrame,
                           catalogue: DataFrame) -> DataFrame:
    """One row per check: rows failing it and all rows. ``raw`` and ``facts`` are the same
    rows before and after cleaning (``facts`` keeps the raw text columns)."""
    listed = small(registry.select(F.col("region").alias("_listed")).distinct())
    numbers = small(catalogue.select(F.col("session_number").alias("_catalogued")).distinct())
    rows = (facts.join(listed, facts["region"] == listed["_listed"], "left")
            .join(numbers, facts["session_num"] == numbers["_catalogued"], "left"))
    ids = raw.agg(F.count(F.lit(1)).alias("total"),
                  F.count_distinct("submission_id").alias("ids"))
    te, ta = F.col("total_enrolled"), F.col("total_attended")
    counts = rows.agg(
        F.count_if(F.col("session_date_raw").isNull()).alias("session_date_missing"),
        F.count_if(F.col("session_date_raw").isNotNull() & F.col("session_date").isNull())
        .alias("session_date_unparsed"),
        F.count_if(F.col("held_status") == UNKNOWN).alias("held_unknown"),
        F.count_if(F.col("session_text").isNotNull() & F.col("session_clean").isNull())
        .alias("session_unmatched"),
        F.count_if(F.col("session_num").isNotNull() & F.col("_catalogued").isNull())
        .alias("session_outside_catalogue"),
        F.count_if(F.col("region").isNull()).alias("region_missing"),
        F.count_if(F.col("region").isNotNull() & F.col("_listed").isNull()).alias("region_unlisted"),
        F.count_if(F.col("school").isNull()).alias("school_missing"),
        F.count_if(_any([F.col(c).isNull() for c in HEAD_COUNTS])).alias("counts_missing"),
        F.count_if(ta > te).alias("attended_over_enrolled"),
        F.count_if(_any([F.coalesce(F.col(c) < 0, F.lit(False)) for c in HEAD_COUNTS]))
        .alias("negative_count"))
    total = ids.select("total").scalar()
    repeated = ids.select(F.col("total") - F.col("ids")).scalar()
    checks = F.array(*[F.struct(F.lit(c).alias("check"),
                                (repeated if c == "repeated_row" else F.col(c)).cast("long")
                                .alias("failing_rows")) for c in QUALITY_CHECKS])
    return counts.select(F.inline(checks)).withColumn("total_rows", total.cast("long"))


# Quarantine reasons, first match wins.
NO_SESSION_DATE = "no_session_date"
UNLISTED_REGION = "unlisted_region"
NO_SCHOOL = "no_school"
UNKNOWN_STATUS = "unknown_status"


def tag_quarantine(facts: DataFrame, registry: DataFrame) -> DataFrame:
    """Facts with ``reason`` (first failing placement rule, NULL when usable) and
    ``quarantined``. Region matching is exact text against the registry."""
    listed = small(registry.select(F.col("region").alias("_listed")).distinct())
    rows = facts.join(listed, facts["region"] == listed["_listed"], "left")
    reason = (F.when(F.col("session_date").isNull(), NO_SESSION_DATE)
              .when(F.col("_listed").isNull(), UNLISTED_REGION)
              .when(F.col("school").isNull(), NO_SCHOOL)
              .when(F.col("held_status") == UNKNOWN, UNKNOWN_STATUS))
    return (rows.withColumn("reason", reason)
            .withColumn("quarantined", F.col("reason").isNotNull())
            .drop("_listed"))


def write_quarantine(tagged: DataFrame, clean_path: str, quarantine_path: str) -> None:
    """Usable rows to the clean table (by academic year), the rest with their reason."""
    with open_partitions(tagged.sparkSession):
        (tagged.where(~F.col("quarantined")).drop("reason", "quarantined")
         .write.mode("errorifexists").partitionBy("academic_year").parquet(clean_path))
        (tagged.where(F.col("quarantined")).drop("quarantined")
         .write.mode("errorifexists").partitionBy("reason").parquet(quarantine_path))


def repeated_submissions(raw: DataFrame) -> DataFrame:
    """Submission ids exported more than once, and whether all copies are identical.

    Ids are counted first (only the id column is shuffled, partially aggregated); whole
    rows are compared only for the few ids that repeat.
    """
    repeated = (raw.groupBy("submission_id").agg(F.count(F.lit(1)).alias("copies"))
                .where(F.col("copies") > 1))
    everything = F.struct(*[F.col(c) for c in raw.columns])
    variants = (raw.join(repeated.select("submission_id"), "submission_id", "left_semi")
                .groupBy("submission_id").agg(F.count_distinct(everything).alias("_variants")))
    return (repeated.join(variants, "submission_id")
            .select("submission_id", "copies", (F.col("_variants") == 1).alias("identical")))


def resubmitted_sessions(facts: DataFrame) -> DataFrame:
    """Sessions (school, region, date, session) reported by two or more distinct forms."""
    keys = ["school", "region", "session_date", "session_clean"]
    rows = facts.where(~_any([F.col(k).isNull() for k in keys]))
    return (rows.groupBy(*keys)
            .agg(F.count_distinct("submission_id").alias("forms"),
                 F.min("submission_id").alias("first_id"),
                 F.max("submission_id").alias("last_id"),
                 F.count_distinct("total_attended").alias("attended_values"))
            .where(F.col("forms") >= 2))


def norm_text(c) -> Column:
    """Trim white space, collapse inner runs to one space, then lower-case (Unicode)."""
    c = F.col(c) if isinstance(c, str) else c
    return F.lower(F.trim(F.regexp_replace(c, r"(?U)\s+", " ")))


def school_identity_resolution(raw: DataFrame, registry: DataFrame) -> DataFrame:
    """Each raw (school, region) spelling with normalised keys and its registry region."""
    pairs = (raw.where(F.col("school").isNotNull() & (F.col("school") != ""))
             .groupBy("school", "region").agg(F.count(F.lit(1)).alias("rows")))
    region_key = F.when(F.col("region").isNull() | (F.col("region") == ""), F.lit(None)) \
        .otherwise(norm_text("region"))
    keyed = pairs.select("school", "region", norm_text("school").alias("school_key"),
                         region_key.alias("region_key"), "rows")
    reg = small(registry.select(F.col("region").alias("registry_region"),
                                norm_text("region").alias("_rk")))
    return (keyed.join(reg, keyed["region_key"] == reg["_rk"], "left")
            .select("school", "region", "school_key", "region_key", "registry_region", "rows"))


def _one_deletions(s: Column) -> Column:
    """Array of (position, s without the character at that position), by code point."""
    n = F.char_length(s)
    return F.transform(
        F.sequence(F.lit(1), n),
        lambda i: F.struct(i.alias("pos"),
                           F.concat(F.substring(s, F.lit(1), i - 1), F.substring(s, i + 1, n))
                           .alias("rest")))


def one_edit_links(nodes: DataFrame) -> DataFrame:
    """Edges (a, b) within a region whose names differ by exactly one code point edit.

    Without comparing all pairs: names of equal length that differ only at position i share
    the key (region, name without position i, i), and every pair in such a bucket is a true
    edge, so each member is linked to the bucket's smallest name (enough for connectivity).
    A name one character longer than another turns into it by one deletion, found by
    joining each deletion variant to the existing names.
    """
    variants = nodes.where(F.char_length("school_key") > 0).select("region_key", "school_key",
                            F.explode(_one_deletions(F.col("school_key"))).alias("v"))
    variants = variants.select("region_key", "school_key", F.col("v.pos").alias("pos"),
                               F.col("v.rest").alias("rest"))
    bucket_min = variants.groupBy("region_key", "pos", "rest").agg(F.min("school_key").alias("hub"))
    substitutions = (variants.join(bucket_min, ["region_key", "pos", "rest"])
                     .where(F.col("school_key") != F.col("hub"))
                     .select("region_key", F.col("hub").alias("a"), F.col("school_key").alias("b")))
    targets = nodes.select("region_key", F.col("school_key").alias("rest"))
    indels = (variants.join(targets, ["region_key", "rest"])
              .select("region_key", F.col("rest").alias("a"), F.col("school_key").alias("b")))
    return substitutions.unionByName(indels).distinct()


def school_name_clusters(identity: DataFrame) -> DataFrame:
    """Clusters of normalised school names within a region linked by single edits.

    Chains of single edits of any length join; the smallest name stands for its cluster.
    """
    nodes = (identity.where(F.col("region_key").isNotNull())
             .select("region_key", "school_key").distinct())
    name = lambda end: F.struct("region_key", F.col(end).alias("school_key")).alias(end)
    roots = connected_components(one_edit_links(nodes).select(name("a"), name("b")))
    roots = roots.select("node.*", F.col("component.school_key").alias("root"))
    labels = (nodes.join(roots, ["region_key", "school_key"], "left")
              .select("region_key", "school_key", F.coalesce("root", "school_key").alias("cluster_key")))
    sizes = labels.groupBy("region_key", "cluster_key").agg(F.count(F.lit(1)).alias("cluster_size"))
    return (labels.join(sizes, ["region_key", "cluster_key"])
            .select("region_key", "school_key", "cluster_key", "cluster_size"))



# DuckDB reference SQL over the whole tables.
FILTER_DOMAINS_SQL = f"""WITH {FACTS_CTE},
v AS (SELECT DISTINCT 'region' AS dimension, region AS value FROM facts WHERE region IS NOT NULL
      UNION ALL SELECT DISTINCT 'session', session_clean FROM facts WHERE session_clean IS NOT NULL
      UNION ALL SELECT DISTINCT 'school', school FROM facts WHERE school IS NOT NULL)
SELECT dimension, value,
       CAST(row_number() OVER (PARTITION BY dimension ORDER BY value COLLATE "binary") AS INTEGER) AS "order"
FROM v"""

REPORT_QUALITY_SUMMARY_SQL = f"""WITH {FACTS_CTE},
r AS (SELECT * FROM facts),
c AS (
  SELECT 'repeated_row' AS "check", count(*) - count(DISTINCT submission_id) AS failing_rows FROM r
  UNION ALL SELECT 'session_date_missing', count_if(session_date_raw IS NULL) FROM r
  UNION ALL SELECT 'session_date_unparsed', count_if(session_date_raw IS NOT NULL AND session_date IS NULL) FROM r
  UNION ALL SELECT 'held_unknown', count_if(held_status = 'Unknown') FROM r
  UNION ALL SELECT 'session_unmatched', count_if(session_text IS NOT NULL AND session_clean IS NULL) FROM r
  UNION ALL SELECT 'session_outside_catalogue',
    count_if(session_num IS NOT NULL AND session_num NOT IN (SELECT session_number FROM session_catalogue)) FROM r
  UNION ALL SELECT 'region_missing', count_if(region IS NULL) FROM r
  UNION ALL SELECT 'region_unlisted',
    count_if(region IS NOT NULL AND region NOT IN (SELECT region FROM region_registry)) FROM r
  UNION ALL SELECT 'school_missing', count_if(school IS NULL) FROM r
  UNION ALL SELECT 'counts_missing', count_if(male_enrolled IS NULL OR female_enrolled IS NULL
                                              OR male_attended IS NULL OR female_attended IS NULL) FROM r
  UNION ALL SELECT 'attended_over_enrolled', count_if(total_attended > total_enrolled) FROM r
  UNION ALL SELECT 'negative_count', count_if(coalesce(male_enrolled < 0, FALSE) OR coalesce(female_enrolled < 0, FALSE)
                                              OR coalesce(male_attended < 0, FALSE) OR coalesce(female_attended < 0, FALSE)) FROM r)
SELECT "check", CAST(failing_rows AS BIGINT) AS failing_rows,
       CAST((SELECT count(*) FROM session_reports) AS BIGINT) AS total_rows
FROM c"""

QUARANTINE_INVALID_REPORTS_SQL = f"""WITH {FACTS_CTE},
t AS (SELECT submission_id,
        CASE WHEN session_date IS NULL THEN 'no_session_date'
             WHEN region IS NULL OR region NOT IN (SELECT region FROM region_registry) THEN 'unlisted_region'
             WHEN school IS NULL THEN 'no_school'
             WHEN held_status = 'Unknown' THEN 'unknown_status' END AS reason
      FROM facts)
SELECT submission_id, reason IS NOT NULL AS quarantined, reason FROM t"""

REPEATED_SUBMISSIONS_SQL = """WITH d AS (SELECT DISTINCT * FROM session_reports)
SELECT r.submission_id, CAST(r.copies AS BIGINT) AS copies, v.variants = 1 AS identical
FROM (SELECT submission_id, count(*) AS copies FROM session_reports GROUP BY 1 HAVING count(*) > 1) r
JOIN (SELECT submission_id, count(*) AS variants FROM d GROUP BY 1) v USING (submission_id)"""

RESUBMITTED_SESSIONS_SQL = f"""WITH {FACTS_CTE}
SELECT school, region, session_date, session_clean, CAST(count(DISTINCT submission_id) AS BIGINT) AS forms,
       min(submission_id) AS first_id, max(submission_id) AS last_id,
       CAST(count(DISTINCT total_attended) AS BIGINT) AS attended_values
FROM facts
WHERE school IS NOT NULL AND region IS NOT NULL AND session_date IS NOT NULL AND session_clean IS NOT NULL
GROUP BY ALL HAVING count(DISTINCT submission_id) >= 2"""


def norm_sql(x: str) -> str:
    return f"lower(regexp_replace(regexp_replace({x}, '^\\s+|\\s+$', '', 'g'), '\\s+', ' ', 'g'))"


SCHOOL_IDENTITY_RESOLUTION_SQL = f"""WITH p AS (
  SELECT school, region, count(*) AS rows FROM session_reports
  WHERE school IS NOT NULL AND school <> '' GROUP BY school, region),
k AS (SELECT school, region, {norm_sql('school')} AS school_key,
             CASE WHEN region IS NULL OR region = '' THEN NULL ELSE {norm_sql('region')} END AS region_key,
             rows FROM p)
SELECT k.school, k.region, k.school_key, k.region_key, g.region AS registry_region,
       CAST(k.rows AS BIGINT) AS rows
FROM k LEFT JOIN region_registry g ON k.region_key = {norm_sql('g.region')}"""
