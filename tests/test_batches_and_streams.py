"""Batch upserts with restarts, and the streaming jobs, against one clean batch run."""

import pytest
from pyspark.sql import functions as F

from progmon.operators import national, schools
from progmon.operators.prepare import prepare
from progmon.plans.merge import merge_report_batches
from progmon.streaming import reports as streams
from tests import golden


def _cols(df):
    return df.select("submission_id", "school", "region", "session_date", "academic_year",
                     "held_status", "participation_pct", "session_clean")


def test_merge_is_idempotent_and_restartable(spark, tmp_path):
    raw = golden.reports(spark)
    copies = raw.where(F.col("submission_id").isin(2, 7))  # a repeated export of two forms
    batches = [(1, raw.where("submission_id <= 4")), (2, raw.where("submission_id > 4")),
               (3, copies)]
    table = str(tmp_path / "facts")
    merge_report_batches(spark, table, batches[:1])
    merge_report_batches(spark, table, batches)
    again = merge_report_batches(spark, table, batches)
    expected = _cols(prepare(raw, with_week=False)).collect()
    assert sorted(_cols(again).collect()) == sorted(expected)


def test_batches_apply_in_any_order_and_once(spark, tmp_path):
    raw = golden.reports(spark)
    parts = {1: raw.where("submission_id <= 3"), 3: raw.where("submission_id > 6"),
             2: raw.where("submission_id BETWEEN 4 AND 6")}
    table = str(tmp_path / "facts")
    for number, part in parts.items():  # 1, 3, 2
        got = merge_report_batches(spark, table, [(number, part)])
    got = merge_report_batches(spark, table, [(2, parts[2])])
    assert sorted(_cols(got).collect()) == sorted(_cols(prepare(raw, with_week=False)).collect())


def test_a_batch_writes_its_own_rows_only_and_replaces_earlier_ones(spark, tmp_path):
    raw = golden.reports(spark)
    table = str(tmp_path / "facts")
    changed = raw.where("submission_id = 2").withColumn("school", F.lit("Made-up School"))
    merge_report_batches(spark, table, [(1, raw)])
    got = merge_report_batches(spark, table, [(2, changed), (3, changed)])
    want = raw.where("submission_id != 2").unionByName(changed)
    assert sorted(_cols(got).collect()) == sorted(_cols(prepare(want, with_week=False)).collect())
    assert spark.read.option("recursiveFileLookup", True).parquet(f"{table}/parts").count() == raw.count() + 2


def test_unreadable_manifest_is_an_error_not_an_empty_table(spark, tmp_path):
    broken = tmp_path / "facts" / "manifests" / "sequence=1" / "run=x"
    broken.mkdir(parents=True)
    (broken / "part-0.parquet").write_bytes(b"made up for the test: not a Parquet file")
    with pytest.raises(Exception, match="(?i)parquet|footer|read"):
        merge_report_batches(spark, str(tmp_path / "facts"), [(1, golden.reports(spark))])


def _drop(df, folder):
    df.coalesce(1).write.mode("append").parquet(folder)


def test_streams_match_batch_results(spark, tmp_path):
    raw = golden.reports(spark)
    source = str(tmp_path / "incoming")
    _drop(raw.where("submission_id <= 6"), source)
    _drop(raw.where("submission_id in (2, 3)"), source)  # copies arriving later
    facts_out, facts_ck = str(tmp_path / "facts"), str(tmp_path / "facts_ck")
    streams.stream_session_facts(spark, source, facts_out, facts_ck)
    _drop(raw.where("submission_id > 6"), source)       # the rest arrives after a restart
    got = streams.stream_session_facts(spark, source, facts_out, facts_ck)
    batch = prepare(raw, with_week=False)
    assert sorted(_cols(got).collect()) == sorted(_cols(batch).collect())

    registry = golden.registry(spark)
    kpis = streams.stream_national_kpis(spark, source, registry, str(tmp_path / "k"), str(tmp_path / "kc"))
    assert kpis.collect() == national.national_kpis(batch, registry).collect()
    follow = streams.stream_followup_schools(spark, source, str(tmp_path / "f"), str(tmp_path / "fc"))
    assert sorted(follow.collect()) == sorted(schools.followup_schools(batch).collect())
    weekly = streams.stream_weekly_status_counts(spark, source, str(tmp_path / "w"), str(tmp_path / "wc"))
    want = national.weekly_status_counts(batch, national.Scope(year=None)).collect()
    assert sorted(weekly.collect()) == sorted(want)


def test_a_batch_is_computed_once_however_often_its_result_reads_it(spark, tmp_path):
    rows = spark.sparkContext.accumulator(0)

    def counted(batches):
        for b in batches:
            rows.add(b.num_rows)
            yield b

    batch = spark.range(5).mapInArrow(counted, "id long")
    streams._snapshot_sink(str(tmp_path / "out"), lambda b: b.unionByName(b))(batch, 0)
    assert spark.read.parquet(str(tmp_path / "out")).count() == 10
    assert rows.value == 5
