"""The three project tables, read from a folder of Parquet files.

``session_reports`` holds the raw form exports; ``region_registry`` (16 rows) and
``session_catalogue`` (23 rows) are small fixed dimensions. Paths are always arguments.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from progmon.operators.prepare import RAW_COLUMNS, prepare, require_columns

REGISTRY_COLUMNS = ["region", "region_total", "region_order"]
CATALOGUE_COLUMNS = ["session_number", "session_clean", "session_label", "value_theme",
                     "session_type"]


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def spread_small_input(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Spread an input that arrives in fewer splits than there are cores.

    Cleaning is per-row work; a small export in one Parquet row group would otherwise be
    cleaned by a single task. A large table already has far more splits than cores and
    is returned as it is (no shuffle).
    """
    cores = spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def session_reports(spark: SparkSession, base: str, spread: bool = True) -> DataFrame:
    """The raw reports; ``spread=False`` leaves the scan as it is (to filter it first)."""
    df = read_table(spark, base, "session_reports")
    require_columns(df, RAW_COLUMNS, "session_reports")
    return spread_small_input(spark, df) if spread else df


def region_registry(spark: SparkSession, base: str) -> DataFrame:
    df = read_table(spark, base, "region_registry")
    require_columns(df, REGISTRY_COLUMNS, "region_registry")
    return df.select(*REGISTRY_COLUMNS)


def session_catalogue(spark: SparkSession, base: str) -> DataFrame:
    df = read_table(spark, base, "session_catalogue")
    require_columns(df, CATALOGUE_COLUMNS, "session_catalogue")
    return df.select(*CATALOGUE_COLUMNS)


def facts_from_reports(spark: SparkSession, base: str, with_week: bool = False) -> DataFrame:
    """FACTS derived on the fly from the raw reports of a folder.

    Dashboards normally read the stored fact table (see ``plans.facts_store``); this is
    the same derivation without the write, for one-off runs over a folder of exports.
    """
    return prepare(session_reports(spark, base), with_week=with_week)


def national_total(registry: DataFrame) -> DataFrame:
    """One row: the registry's school total (the coverage denominator) and region count."""
    return registry.agg(F.coalesce(F.sum("region_total"), F.lit(0)).cast("long").alias("national_total"),
                        F.count(F.lit(1)).cast("long").alias("regions"))


# DuckDB reference SQL of the registry total.
NATIONAL_TOTAL_SQL = """SELECT CAST(coalesce(sum(region_total), 0) AS BIGINT) AS national_total,
       CAST(count(*) AS BIGINT) AS regions
FROM region_registry"""
