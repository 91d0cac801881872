"""Stored totals per school and year, kept current batch by batch.

Each batch changes the totals by what its forms add, less what the forms they correct had
added. Layout under the table's folder; nothing is ever overwritten or deleted:

* ``arrived/run=<run>/`` -- the latest form of each session in a batch;
* ``records/run=<run>/academic_year=.../`` -- those of them that now stand for their
  sessions, each with the one it replaced;
* ``totals/run=<run>/academic_year=.../`` -- the totals of all schools in the years it touched;
* ``commits/sequence=<n>/`` -- one row that names the batch, its run and those years. It appears
  only after the tables are complete, so a batch that stopped half way is done again.

The totals of a year are those of the latest run that touched it, so a batch reads them once
however many came before. One writer at a time: a second one that ends at the same number fails.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from progmon.operators.consolidation import CONSOLIDATE_SESSION_REPORTS_SQL, identity_key
from progmon.operators.prepare import FACTS_CTE, HELD, prepare
from progmon.operators.sessions import with_catalogue_number

SCHOOL_YEAR = ["academic_year", "region_key", "school_key"]
SESSION = [*SCHOOL_YEAR, "session_date", "session_number", "lone_id"]
MONTH = "trunc(session_date, 'month')"
SENT_SESSIONS = 100_000
ADDED = ["sessions", "enrolled", "attended", "rates", "rated"]
FORM = "struct<submission_id:bigint,sessions:bigint,enrolled:bigint,attended:bigint,rates:decimal(18,1),rated:bigint>"
ARRIVED = f"academic_year string, region_key string, school_key string, session_date date, session_number int, lone_id bigint, form {FORM}"
RECORDS = f"{ARRIVED}, replaced {FORM}, run string"
TOTALS = ("region_key string, school_key string, sessions bigint, enrolled bigint, attended bigint, rates decimal(38,1), "
          "rated bigint, days map<date,bigint>, run string, academic_year string")


def _commits(spark: SparkSession, folder: str) -> list:
    """A row for each batch, in the order in which they were applied."""
    try:
        commits = spark.read.schema("batch int, run string, years array<string>, sequence int").parquet(f"{folder}/commits").collect()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return []
    return sorted(commits, key=lambda c: c.sequence)


def _stored(spark: SparkSession, folder: str, table: str, schema: str, runs: list[str]) -> DataFrame:
    if not runs:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", f"{folder}/{table}").parquet(*[f"{folder}/{table}/run={run}" for run in runs])


def _latest_forms(forms: DataFrame, name: str) -> DataFrame:
    """The latest form of each session. Numbers one by one are aggregated by hashing, whole structs only by sorting."""
    latest = forms.groupBy(*SESSION).agg(F.max("submission_id").alias("submission_id"), *[F.max_by(c, "submission_id").alias(c) for c in ADDED])
    return latest.select(*SESSION, F.struct("submission_id", *ADDED).cast(FORM).alias(name))


def session_forms(reports: DataFrame, catalogue: DataFrame) -> DataFrame:
    """The latest form of each session with what it adds to the totals: nothing, unless it was held.

    A form without a session number stands alone (``lone_id``). Forms without a school,
    region or date belong to no total and are left out.
    """
    named = F.col("school").rlike(r"(?U)\S") & F.col("region").rlike(r"(?U)\S")  # cheaper than to make the keys twice
    forms = with_catalogue_number(prepare(reports, with_week=False).where(named & F.col("session_date").isNotNull()).withColumns(
        {"school_key": identity_key("school"), "region_key": identity_key("region")}), catalogue)
    held = lambda value: F.coalesce(F.when(F.col("held_status") == HELD, value), F.lit(0))
    added = (held(F.lit(1)), held(F.col("total_enrolled")), held(F.col("total_attended")), held(F.col("participation_pct")),
             held(F.col("participation_pct").isNotNull().cast("int")))
    lone = F.when(F.col("session_number").isNull(), F.col("submission_id"))
    return _latest_forms(forms.withColumns({"lone_id": lone, **dict(zip(ADDED, added))}), "form")


def _same(left: str, right: str, columns: list[str]) -> Column:
    same = F.lit(True)
    for c in columns:
        same = same & F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}"))
    return same


def _known_forms(records: DataFrame, arrived: DataFrame, months: list) -> DataFrame:
    """The forms that stood for the sessions of a batch.

    Most forms are about the last weeks and a few about any month before. Those few are sent to
    the records of their months, up to ``SENT_SESSIONS``; only the other months are shuffled.
    """
    few, rows = [], 0
    for m in months:  # those with the fewest forms first
        rows += m["count"]
        if rows <= SENT_SESSIONS:
            few.append(m.month)
    in_few = F.expr(MONTH).isin(few)
    sent = F.broadcast(arrived.where(in_few).select(*SESSION))
    found = records.where(in_few).alias("r").join(sent.alias("s"), _same("r", "s", SESSION), "left_semi")
    others = records.where(F.expr(MONTH).isin([m.month for m in months if m.month not in few]))
    return _latest_forms(found.unionByName(others).select(*SESSION, "form.*"), "replaced")


def apply_batch(spark: SparkSession, folder: str, batch: int, reports: DataFrame, catalogue: DataFrame) -> None:
    """Bring the totals up to date with one numbered batch; one that is already in them changes nothing."""
    commits = _commits(spark, folder)
    if batch in {c.batch for c in commits}:
        return
    runs, sequence = [c.run for c in commits], len(commits) + 1
    run = f"r{sequence:08d}-{uuid.uuid4().hex[:8]}"

    session_forms(reports, catalogue).write.parquet(f"{folder}/arrived/run={run}")
    arrived = spark.read.schema(ARRIVED).parquet(f"{folder}/arrived/run={run}")
    months = arrived.groupBy("academic_year", F.expr(MONTH).alias("month")).count().orderBy("count", "month").collect()  # the few that a batch touches
    years = sorted({m.academic_year for m in months})
    in_years = F.col("academic_year").isin(years)
    known = _known_forms(_stored(spark, folder, "records", RECORDS, runs).where(in_years), arrived, months)
    standing = (arrived.alias("a").join(known.alias("k"), _same("a", "k", SESSION), "left")
                .where("replaced IS NULL OR form.submission_id > replaced.submission_id").select("a.*", "replaced"))
    _write_years(standing, f"{folder}/records/run={run}")

    change = lambda name: F.col(f"form.{name}") - F.coalesce(F.col(f"replaced.{name}"), F.lit(0))
    by_day = (_stored(spark, folder, "records", RECORDS, [run]).groupBy(*SCHOOL_YEAR, "session_date")
              .agg(*[F.sum(change(name)).alias(name) for name in ADDED]))
    delta = by_day.groupBy(*SCHOOL_YEAR).agg(*[F.sum(name).alias(name) for name in ADDED],
                                             F.map_from_entries(F.collect_list(F.struct("session_date", "sessions"))).alias("days"))
    before = _latest(spark, folder, commits).where(in_years)
    add = lambda name: (F.coalesce(f"d.{name}", F.lit(0)) + F.coalesce(f"b.{name}", F.lit(0))).alias(name)
    none = F.create_map().cast("map<date,bigint>")
    days = F.map_zip_with(F.coalesce("d.days", none), F.coalesce("b.days", none),
                          lambda day, new, old: F.coalesce(new, F.lit(0)) + F.coalesce(old, F.lit(0)))
    totals = delta.alias("d").join(before.alias("b"), SCHOOL_YEAR, "full").select(
        *SCHOOL_YEAR, *map(add, ADDED), F.map_filter(days, lambda day, n: n > 0).alias("days"))
    _write_years(totals.withColumn("rates", F.col("rates").cast("decimal(38,1)")), f"{folder}/totals/run={run}")
    commit = spark.createDataFrame([(batch, run, years)], "batch int, run string, years array<string>")
    commit.coalesce(1).write.mode("errorifexists").parquet(f"{folder}/commits/sequence={sequence}")


def _write_years(rows: DataFrame, path: str) -> None:
    """Store rows by year, a small year in one file and a large one in several."""
    rows.hint("rebalance", "academic_year").write.partitionBy("academic_year").parquet(path)


def _latest(spark: SparkSession, folder: str, commits: list) -> DataFrame:
    """The totals of each year from the last batch that touched it."""
    last = {year: c.run for c in commits for year in c.years}
    totals = _stored(spark, folder, "totals", TOTALS, sorted(set(last.values())))
    current = F.lit(False)
    for year, run in last.items():
        current = current | ((F.col("academic_year") == year) & (F.col("run") == run))
    return totals.where(current)


def read_totals(spark: SparkSession, folder: str) -> DataFrame:
    """The totals of every school and year with a held session, as of the last complete batch."""
    return _latest(spark, folder, _commits(spark, folder)).where("sessions > 0").select(
        *SCHOOL_YEAR, F.col("sessions").alias("sessions_held"), F.col("enrolled").alias("total_enrolled"), F.col("attended").alias("total_attended"),
        F.when(F.col("rated") > 0, F.col("rates").cast("double") / F.col("rated")).alias("avg_participation"),
        F.array_max(F.map_keys("days")).alias("last_session"))


# DuckDB reference SQL: the totals computed afresh.
SCHOOL_TOTALS_SQL = f"""WITH kept AS ({CONSOLIDATE_SESSION_REPORTS_SQL}),
forms AS (WITH {FACTS_CTE} SELECT DISTINCT ON (submission_id) submission_id, academic_year, total_enrolled FROM facts)
SELECT academic_year, region_key, school_key, count(*) AS sessions_held, CAST(coalesce(sum(total_enrolled), 0) AS BIGINT) AS total_enrolled,
       CAST(coalesce(sum(total_attended), 0) AS BIGINT) AS total_attended, avg(participation_pct) AS avg_participation, max(session_date) AS last_session
FROM kept JOIN forms USING (submission_id)
WHERE held_status = 'Held' AND academic_year IS NOT NULL AND region_key IS NOT NULL AND school_key IS NOT NULL
GROUP BY academic_year, region_key, school_key"""
