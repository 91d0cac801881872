"""Ordered numbering and top-k without funnelling a large input through one task.

``row_number()`` over a window with no partition, or partitioned by a key that can hold a
third of all rows (one school sends ~10% of all forms), sorts that whole group in a single
task. ``sequence_number`` instead range-partitions the input by the full ordering (a hot
key is split across many partitions), counts rows per (partition, group) -- a table about
as large as the number of groups plus the number of partitions -- turns those counts into
offsets with a window partitioned by group (at most one row per partition per group), and
adds the offset back to each row's place inside its partition. The sorted, tagged rows
are checkpointed once (to the session's checkpoint folder) because both steps read them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from progmon.plans.storage import storage_root


def sequence_number(df: DataFrame, order: list[Column], partition_by: list[str] | None = None,
                    name: str = "position") -> DataFrame:
    """Add a 1-based number within ``partition_by`` groups following ``order``.

    ``order`` must be a total order (end it with unique columns) so that the numbering is
    deterministic; NULL group keys form a group of their own.
    """
    groups = list(partition_by or [])
    sort_cols = [F.col(g).asc_nulls_last() for g in groups] + list(order)
    tagged = (df.repartitionByRange(*sort_cols)
              .sortWithinPartitions(*sort_cols)
              .withColumn("_seq_part", F.spark_partition_id())
              .withColumn("_seq_mid", F.monotonically_increasing_id()))
    # The rows and their ids are read twice (counts, then the join back). A reliable
    # checkpoint computes them once and keeps both reads identical even when an executor
    # is lost and a task re-runs.
    storage_root(df.sparkSession)
    tagged = tagged.checkpoint(eager=True)
    renamed = [f"_seq_g{i}" for i in range(len(groups))]
    counts = (tagged.groupBy(F.col("_seq_part").alias("_seq_p"),
                             *[F.col(g).alias(r) for g, r in zip(groups, renamed)])
              .agg(F.count(F.lit(1)).alias("_seq_n"), F.min("_seq_mid").alias("_seq_first")))
    before = (Window.partitionBy(*renamed) if renamed else Window.partitionBy(F.lit(0))) \
        .orderBy("_seq_p").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_seq_offset", F.coalesce(F.sum("_seq_n").over(before), F.lit(0)))
    cond = [F.col("_seq_part") == F.col("_seq_p")] + [
        F.col(g).eqNullSafe(F.col(r)) for g, r in zip(groups, renamed)]
    joined = tagged.join(offsets, cond, "inner")
    number = (F.col("_seq_offset") + (F.col("_seq_mid") - F.col("_seq_first")) + 1).cast("int")
    return joined.select(*df.columns, number.alias(name))


def number_small(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Number a result that is bounded by construction (a top-k, a registry, a page)."""
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))
