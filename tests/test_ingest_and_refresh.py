"""CSV export ingest (prefixes, typing, failures) and the one-scope dashboard refresh."""

import pyarrow.parquet as pq
import pytest

from progmon.operators import quality
from progmon.operators.prepare import RAW_COLUMNS, prepare
from progmon.operators.scope import Scope
from progmon.plans import facts_store, refresh
from progmon.sources import csv_reports, sinks
from tests import golden


def _write(path, header, rows):
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(",".join(header) + "\n")
        for r in rows:
            f.write(",".join(r) + "\n")


def _row(**values):
    out = []
    for c in RAW_COLUMNS:
        out.append(values.get(c, "NA"))
    return out


def test_ingest_strips_one_prefix_and_types_columns(spark, tmp_path):
    header = ["form_" + c for c in RAW_COLUMNS] + ["form_form_note"]
    # invented exports: a quoted comma, an accent, padding, an empty field and a bad number
    rows = [_row(submission_id="1", school='"Kiro, Academy"', region=" Nördlich ", held_code="1",
                 male_attended="2.5", session_text='"Session 4: ""Respect"""') + ["x"],
            _row(submission_id="2", school="", region="NA", held_code="abc") + ["NA"]]
    _write(tmp_path / "a.csv", header, rows[:1])
    _write(tmp_path / "b.csv", header, rows[1:])
    df = csv_reports.read_report_exports(spark, [str(tmp_path / "a.csv"), str(tmp_path / "b.csv")],
                                         prefix="form_")
    assert df.columns == RAW_COLUMNS + ["form_note"]
    got = {r.submission_id: r for r in df.collect()}
    assert got[1].school == "Kiro, Academy" and got[1].region == " Nördlich "
    assert got[1].session_text == 'Session 4: "Respect"'
    assert got[1].held_code == 1 and got[1].male_attended is None
    assert got[2].school is None and got[2].region is None and got[2].held_code is None
    assert dict(df.dtypes)["submission_id"] == "bigint" and dict(df.dtypes)["held_code"] == "int"


def test_ingest_fails_early_on_missing_or_colliding_columns(spark, tmp_path):
    missing = [c for c in RAW_COLUMNS if c != "school"]
    _write(tmp_path / "m.csv", missing, [["NA"] * len(missing)])
    with pytest.raises(ValueError, match="school"):
        csv_reports.read_report_exports(spark, [str(tmp_path / "m.csv")])
    colliding = ["p_" + c for c in RAW_COLUMNS] + ["region"]
    _write(tmp_path / "c.csv", colliding, [["NA"] * len(colliding)])
    with pytest.raises(ValueError, match="region"):
        csv_reports.read_report_exports(spark, [str(tmp_path / "c.csv")], prefix="p_")


def test_every_file_is_read_by_its_own_header(spark, tmp_path):
    _write(tmp_path / "a.csv", RAW_COLUMNS, [_row(submission_id="1", school="S", region="R")])
    _write(tmp_path / "b.csv", RAW_COLUMNS[::-1] + ["note"], [_row(submission_id="2", school="S", region="R")[::-1] + ["x"]])
    rows = csv_reports.read_report_exports(spark, [str(tmp_path)]).orderBy("submission_id").collect()
    assert [(r.submission_id, r.school, r.region, r.note) for r in rows] == [(1, "S", "R", None), (2, "S", "R", "x")]
    for name, header in (("missing", RAW_COLUMNS[:-1]), ("twice", [*RAW_COLUMNS, "note", "note"])):
        _write(tmp_path / f"c-{name}.csv", header, [["NA"] * len(header)])
        with pytest.raises(ValueError):
            csv_reports.read_report_exports(spark, [str(tmp_path / "a.csv"), str(tmp_path / f"c-{name}.csv")])


def test_refresh_writes_every_output(spark, tmp_path):
    facts = prepare(golden.reports(spark))
    summary = refresh.refresh_dashboard(spark, facts, golden.registry(spark), golden.catalogue(spark),
                                        Scope(year="2025/2026"), str(tmp_path / "dash"))
    rows = {r.output: r.rows for r in summary.collect()}
    assert set(rows) == set(refresh.DASHBOARD_OUTPUTS)
    assert rows["regional_scorecard"] == 3 and rows["followup_schools"] == 3
    assert (tmp_path / "dash" / "school_summary").is_dir()


def test_exports_are_split_so_that_tasks_can_share_reading(spark, tmp_path):
    rows = spark.createDataFrame([(i, "made up\nfor the test") for i in range(10)], "id int, note string").coalesce(1)
    path = sinks.write_csv(rows, str(tmp_path / "out"), rows_per_file=4)
    assert len(list((tmp_path / "out").glob("part-*"))) == 3
    assert sorted(sinks.read_csv(spark, path, rows.schema).collect()) == sorted(rows.collect())


def test_partitioned_tables_are_written_without_a_sort(spark, tmp_path, monkeypatch):
    name, seen = "spark.sql.maxConcurrentOutputFileWriters", []
    kind = type(spark.range(0).write)
    write = kind.parquet
    monkeypatch.setattr(kind, "parquet", lambda self, path: (seen.append(spark.conf.get(name, None)), write(self, path))[1])
    facts = facts_store.build_session_facts(spark, golden.reports(spark), str(tmp_path / "facts"))
    quality.write_quarantine(quality.tag_quarantine(facts, golden.registry(spark)), str(tmp_path / "clean"), str(tmp_path / "rest"))
    assert seen == ["64"] * 3 and spark.conf.get(name, None) is None


def test_facts_are_stored_in_small_row_groups(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(facts_store, "ROW_GROUP", 20_000)
    raw = golden.reports(spark).crossJoin(spark.range(2000).select()).coalesce(1)
    facts_store.build_session_facts(spark, raw, str(tmp_path / "facts"))
    groups = [pq.ParquetFile(f).metadata.num_row_groups for f in (tmp_path / "facts").glob("*/*.parquet")]
    assert max(groups) > 1
