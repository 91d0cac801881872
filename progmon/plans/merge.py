"""Upserting arrival batches of reports into the stored fact table, restartable.

The table is partitioned by academic year and, inside a year, by the month of the session
(``session_month``). A batch writes its own rows only. Ids that already stood in the
partitions it touches are looked up by their id column alone, and their earlier rows are
listed as replaced, so no stored row is ever written again.

Layout under the table folder (nothing is ever overwritten or deleted):

* ``parts/run=<run>/academic_year=.../session_month=.../`` -- the rows of a batch;
* ``replaced/by=<run>/`` -- the earlier rows (submission_id, run) that they replace;
* ``manifests/sequence=<n>/run=<id>/`` -- a one-file table (academic_year, session_month,
  part, applied batches) naming, for every partition, the runs that wrote its rows. Its file appears only when Spark commits the write, so a readable manifest
  is a committed batch, and the one with the greatest sequence is the current table.

Applying a batch: one that the manifest lists as applied is skipped, so re-running is a
no-op and batches may arrive in any order. Otherwise the batch's facts (one row per
submission id) replace same-id rows in just the partitions the batch touches, and a new
manifest commits both. A stop mid-batch leaves no committed manifest, so the next run
redoes that batch from the last commit. One writer at a time: two manifests with the same
sequence are an error, never a mixed table.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from progmon.operators.prepare import prepare
from progmon.plans.storage import open_partitions

YEAR = "academic_year"
MONTH = "session_month"
KEYS = [YEAR, MONTH]
MANIFEST = f"{YEAR} string, {MONTH} string, part string, applied array<int>"
REPLACED = "submission_id bigint, run string, by string"


@dataclass(frozen=True)
class Committed:
    """What the newest manifest says: batches applied, and (partition, run) pairs."""

    sequence: int
    applied: frozenset[int]
    entries: list[tuple[tuple[str | None, str | None], str]]


def _committed(spark: SparkSession, table: str) -> Committed | None:
    """The newest manifest, or None before the first commit. Any other failure to read is raised."""
    try:
        manifests = spark.read.schema(MANIFEST + ", sequence int, run string").parquet(f"{table}/manifests")
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise
    last = manifests.agg(F.max("sequence")).first()[0]
    if last is None:
        return None
    rows = manifests.where(F.col("sequence") == last).collect()  # a row for each month and batch
    if len({r.run for r in rows}) > 1:
        raise RuntimeError(f"two writers committed manifest {last} of {table}")
    return Committed(last, frozenset(rows[0].applied), [((r[YEAR], r[MONTH]), r.part) for r in rows])


def _is(key) -> Column:
    year, month = key
    return F.col(YEAR).eqNullSafe(F.lit(year)) & F.col(MONTH).eqNullSafe(F.lit(month))


def _stored(spark: SparkSession, table: str, state: Committed, schema: str | None = None) -> DataFrame:
    """All rows that committed batches wrote, with their ``run``. With ``schema`` no file footer is read to infer it."""
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(f"{table}/parts").where(F.col("run").isin(sorted({run for _, run in state.entries})))


def _read(spark: SparkSession, table: str, state: Committed | None) -> DataFrame | None:
    """The current rows: all that were written, less those that a later batch replaced."""
    if state is None:
        return None
    replaced = spark.read.schema(REPLACED).parquet(f"{table}/replaced")
    replaced = replaced.where(F.col("by").isin(sorted({run for _, run in state.entries})))
    return _stored(spark, table, state).join(replaced, ["submission_id", "run"], "left_anti").drop("run")


def current_table(spark: SparkSession, table: str) -> DataFrame | None:
    """The fact table as of the latest committed batch (None before the first commit)."""
    return _read(spark, table, _committed(spark, table))


def apply_batch(spark: SparkSession, table: str, batch: int, reports: DataFrame, state=None):
    """Upsert one batch of raw reports by submission_id.

    ``state`` is the committed state as returned by a previous call (read from the
    manifests when omitted); the new state is returned, unchanged when the batch had
    already been applied.
    """
    if state is None:
        state = _committed(spark, table)
    if state is not None and batch in state.applied:
        return state
    run = f"b{batch:06d}-{uuid.uuid4().hex[:8]}"
    incoming = (prepare(reports.dropDuplicates(["submission_id"]), with_week=False)
                .withColumn(MONTH, F.date_format("session_date", "yyyy-MM")))
    parts = f"{table}/parts/run={run}"
    with open_partitions(spark):
        incoming.write.mode("errorifexists").partitionBy(*KEYS).parquet(parts)
    ids = f"submission_id bigint, {YEAR} string, {MONTH} string"
    written = spark.read.schema(ids).parquet(parts)
    touched = [tuple(r) for r in written.select(*KEYS).distinct().collect()]  # a few months
    if state is None or not touched:
        replaced = spark.createDataFrame([], "submission_id bigint, run string")
    else:
        # literal keys, so Spark prunes every other partition before reading
        earlier = _stored(spark, table, state, ids + ", run string").where(reduce(or_, map(_is, touched)))
        replaced = earlier.join(written, "submission_id", "left_semi").select("submission_id", "run")
    replaced.write.mode("errorifexists").parquet(f"{table}/replaced/by={run}")
    entries = [(k, run) for k in sorted(touched, key=lambda k: tuple((v is None, v or "") for v in k))]
    entries += state.entries if state else []
    applied = sorted({batch} | (state.applied if state else set()))
    sequence = state.sequence + 1 if state else 1
    manifest = spark.createDataFrame([(y, m, part, applied) for (y, m), part in entries], MANIFEST)
    manifest.coalesce(1).write.mode("errorifexists").parquet(f"{table}/manifests/sequence={sequence}/run={run}")
    return Committed(sequence, frozenset(applied), entries)


def merge_report_batches(spark: SparkSession, table: str,
                         batches: list[tuple[int, DataFrame]]) -> DataFrame:
    """Apply numbered batches in order (skipping committed ones) and return the table."""
    state = _committed(spark, table)
    for number, reports in sorted(batches, key=lambda b: b[0]):
        state = apply_batch(spark, table, number, reports, state)
    return _read(spark, table, state)
