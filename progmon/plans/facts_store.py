"""Storing FACTS once, partitioned by academic year, for every dashboard read.

Cleaning is per row and only ``week_of_term`` needs a global minimum, so the build is one
scan with a scalar subquery and a partitioned write. Rows without a year land in their own
partition (``academic_year=__HIVE_DEFAULT_PARTITION__``). A scope's year filter on the
stored table prunes whole partitions at the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from progmon.operators.prepare import prepare
from progmon.plans.storage import open_partitions

ROW_GROUP = 16 << 20  # bytes; a task holds one unfinished row group for every year it writes


def write_facts(facts: DataFrame, path: str) -> None:
    with open_partitions(facts.sparkSession):
        (facts.write.mode("errorifexists")
         .option("parquet.block.size", ROW_GROUP)
         .partitionBy("academic_year")
         .parquet(path))


def read_facts(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def build_session_facts(spark: SparkSession, raw: DataFrame, path: str) -> DataFrame:
    """Prepare raw reports into FACTS, store them at ``path`` and return the stored table."""
    write_facts(prepare(raw, with_week=True), path)
    return read_facts(spark, path)
