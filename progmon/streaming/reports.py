"""Reports arriving as a stream of files, cleaned and de-duplicated exactly once.

Every query here reads the reports folder as a file stream (oldest files first), cleans
each row exactly as the batch fact build does, and drops repeated submission ids across
micro-batches with ``dropDuplicates`` -- its state keeps every id seen, because copies of
a form may arrive months apart and late rows must never be dropped (no watermark). On a
large history set ``spark.sql.streaming.stateStore.providerClass`` to the RocksDB provider
so that this state lives on local disk rather than in executor memory.

Results are kept in two ways:

* fact rows are appended to a Parquet table partitioned by academic year; the file sink's
  metadata log makes the append exactly once across restarts;
* aggregated results (weekly counts, headline KPIs, the follow-up list) keep their small
  state per week or per school in the stream, and every micro-batch appends a full
  snapshot of the result tagged with its ``batch_id``. Readers take the latest batch, so a
  re-run of a batch after a failure cannot change the answer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from progmon.functions.exprs import week_start
from progmon.operators.consolidation import identity_key, with_repaired_date
from progmon.operators.national import KPI_COLUMNS, kpis_from_partials, national_total_value, school_partials
from progmon.operators.prepare import RAW_SCHEMA, prepare
from progmon.operators.schools import followup_from_pairs, number_followup, pair_stats
from progmon.operators.scope import Scope
from progmon.plans.storage import storage_root

SILENT_DAYS = 56
RAW_DDL = ", ".join(f"{n} {t}" for n, t in RAW_SCHEMA)
STREAM_FACT_COLUMNS = ["submission_id", "school", "region", "session_date", "academic_year",
                       "held_status", "participation_pct", "session_clean", "session_num"]


def report_stream(spark: SparkSession, source: str, files_per_batch: int = 1) -> DataFrame:
    """Raw reports from Parquet files dropped into ``source``, oldest first."""
    return (spark.readStream.schema(RAW_DDL)
            .option("maxFilesPerTrigger", files_per_batch)
            .parquet(source))


def deduplicated_facts(reports: DataFrame) -> DataFrame:
    """Cleaned fact rows, each submission id once however far apart its copies arrive."""
    return prepare(reports, with_week=False).dropDuplicates(["submission_id"])


def _run(writer) -> None:
    """Process everything available now (in several micro-batches), then stop."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()


def stream_session_facts(spark: SparkSession, source: str, output: str, checkpoint: str,
                         files_per_batch: int = 1) -> DataFrame:
    """Append de-duplicated fact rows to ``output`` (partitioned by academic year)."""
    facts = deduplicated_facts(report_stream(spark, source, files_per_batch))
    _run(facts.writeStream.format("parquet").outputMode("append")
         .option("checkpointLocation", checkpoint).option("path", output)
         .partitionBy("academic_year"))
    return spark.read.parquet(output)


def _snapshot_sink(path: str, finish):
    def write(batch: DataFrame, batch_id: int) -> None:
        storage_root(batch.sparkSession)
        # A result may read the batch several times, but the state should be updated once.
        (finish(batch.checkpoint()).withColumn("batch_id", F.lit(batch_id))
         .write.mode("append").partitionBy("batch_id").parquet(path))
    return write


def latest_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """The result as of the latest completed micro-batch (repeated writes collapse)."""
    snapshots = spark.read.parquet(path)
    last = snapshots.agg(F.max("batch_id")).scalar()
    return snapshots.where(F.col("batch_id") == last).drop("batch_id").distinct()


def _run_snapshots(spark, aggregated: DataFrame, output: str, checkpoint: str, finish) -> DataFrame:
    _run(aggregated.writeStream.outputMode("complete")
         .option("checkpointLocation", checkpoint)
         .foreachBatch(_snapshot_sink(output, finish)))
    return latest_snapshot(spark, output)


def stream_weekly_status_counts(spark: SparkSession, source: str, output: str, checkpoint: str,
                                files_per_batch: int = 1) -> DataFrame:
    """Distinct submissions per Sunday-start week and held status, all years; late rows
    update their old week."""
    facts = deduplicated_facts(report_stream(spark, source, files_per_batch))
    weekly = (facts.where(F.col("session_date").isNotNull())
              .groupBy(week_start("session_date").alias("week_start"), "held_status")
              .agg(F.count(F.lit(1)).alias("n")))
    return _run_snapshots(spark, weekly, output, checkpoint, lambda b: b)


def stream_national_kpis(spark: SparkSession, source: str, registry: DataFrame, output: str,
                         checkpoint: str, scope: Scope = Scope(), files_per_batch: int = 1) -> DataFrame:
    """The headline measures of a scope, kept current; the stream's state is one row of
    additive partials per school name."""
    facts = deduplicated_facts(report_stream(spark, source, files_per_batch))
    partials = school_partials(facts, scope)

    def finish(batch: DataFrame) -> DataFrame:
        return kpis_from_partials(batch, national_total_value(registry)).select(*KPI_COLUMNS)

    return _run_snapshots(spark, partials, output, checkpoint, finish)


def stream_followup_schools(spark: SparkSession, source: str, output: str, checkpoint: str,
                            scope: Scope = Scope(), files_per_batch: int = 1) -> DataFrame:
    """The follow-up list of a scope, recomputed from per-(school, region) state each
    micro-batch, so schools leave it as soon as a held session or better attendance
    arrives."""
    facts = deduplicated_facts(report_stream(spark, source, files_per_batch))
    pairs = pair_stats(facts, scope)

    def finish(batch: DataFrame) -> DataFrame:
        return number_followup(followup_from_pairs(batch))

    return _run_snapshots(spark, pairs, output, checkpoint, finish)


def silences(schools: DataFrame, days: int = SILENT_DAYS) -> DataFrame:
    """Every time a school held no session for ``days`` days, from its ``dates`` and the latest arrival of any form."""
    latest = schools.agg(F.max("arrived")).scalar()
    # Sorted in a column of its own: inside the transformation they would be sorted again for every date.
    ordered = schools.where("school_key IS NOT NULL").select("region_key", "school_key", F.sort_array("dates").alias("dates"))
    gaps = F.transform("dates", lambda day, i: F.struct(day.alias("last_session"), F.date_add(day, days).alias("alert_date"),
                                                        F.get("dates", i + 1).alias("resumed_on")))
    standing = (F.col("alert_date") <= F.col("latest")) & (F.col("resumed_on").isNull() | (F.col("resumed_on") > F.col("alert_date")))
    return (ordered.select("region_key", "school_key", F.explode(gaps).alias("gap"))
            .select("region_key", "school_key", "gap.*").withColumn("latest", latest).where(standing).drop("latest"))


def stream_silent_schools(spark: SparkSession, source: str, output: str, checkpoint: str,
                          days: int = SILENT_DAYS, files_per_batch: int = 1) -> DataFrame:
    """Alerts for schools that held no session for ``days`` days, withdrawn when a late form shows that they did.

    The state is each school's set of days with a session, so copies of a form and the order
    of arrival make no difference and no ids are kept. Time is the latest arrival of any form.
    Forms without a school, region or day only move time on, in a group of their own.
    """
    forms = with_repaired_date(report_stream(spark, source, files_per_batch)).select(
        identity_key("region").alias("region_key"), identity_key("school").alias("school_key"),
        F.when(F.col("held_code") == 1, F.col("session_date")).alias("day"), "arrived")
    known = F.col("region_key").isNotNull() & F.col("school_key").isNotNull() & F.col("day").isNotNull()
    schools = (forms.select(*[F.when(known, F.col(c)).alias(c) for c in ("region_key", "school_key", "day")], "arrived")
               .groupBy("region_key", "school_key").agg(F.collect_set("day").alias("dates"), F.max("arrived").alias("arrived")))

    def with_marker(batch: DataFrame) -> DataFrame:
        # A row without a school stands for the batch itself, which may leave no alert at all.
        alerts = silences(batch, days)
        marker = batch.agg(F.count(F.lit(1))).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in alerts.schema.fields])
        return alerts.unionByName(marker)

    return _run_snapshots(spark, schools, output, checkpoint, with_marker).where("school_key IS NOT NULL")
