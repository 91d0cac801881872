"""Connected components, long chains of school names, and the worded summaries."""

import random

from pyspark.sql import functions as F

from progmon.operators import national, prepare, quality, schools
from progmon.operators.components import connected_components
from progmon.operators.scope import Scope
from tests import golden


def _expected(links):
    links = [(a, b) for a, b in links if None not in (a, b) and a != b]
    root = {node: node for link in links for node in link}
    for a, b in links:
        low, high = sorted((root[a], root[b]))
        root = {node: low if r == high else r for node, r in root.items()}
    return root


def test_components_match_a_plain_union(spark):
    random.seed(4)
    links = [(random.randint(0, 60), random.randint(0, 60)) for _ in range(45)] + [(None, 3), (7, None), (70, 70)]
    links += [(i, i + 1) for i in range(100, 200)] + [(300, i) for i in range(301, 340)]
    got = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.component for r in got} == _expected(links)
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_a_chain_of_300_names_is_one_cluster(spark):
    letters = "abcdefghijklmnopqrst"
    names, name = [], list("a" * 18)
    for i in range(300):  # each name differs from the one before in one place
        names.append("".join(name))
        name[i % 18] = letters[1 + i // 18]
    rows = [(n, "r", n, "r", "r", 1) for n in names] + [("zz unlike", "r", "zz unlike", "r", "r", 1)]
    table = spark.createDataFrame(rows, "school string, region string, school_key string, region_key string, registry_region string, rows long")
    got = {r.school_key: (r.cluster_key, r.cluster_size) for r in quality.school_name_clusters(table).collect()}
    assert {got[n] for n in names} == {(min(names), 300)} and got["zz unlike"] == ("zz unlike", 1)


def test_narratives_hold_their_figures_as_written(spark):
    raw = golden.reports(spark).where("submission_id = 1")
    many = raw.crossJoin(spark.range(1200)).withColumn("submission_id", F.col("id")).drop("id")
    facts = prepare.prepare(many)
    scope = Scope(year=facts.first().academic_year)
    registry = spark.createDataFrame([("R", 2000, 1)], "region string, region_total long, region_order int")
    text = national.national_narrative(facts, registry, scope).first().narrative
    assert "1200" in text and "1,200" not in text
    row, profile = schools.school_narrative(facts, scope).first(), schools.school_profile(facts, scope).first()
    assert "1200" in row.narrative and f"{profile.total_attended:,}" in row.narrative
    assert profile.school in row.narrative and row.latest_date_text in row.narrative and profile.last_session in row.narrative
    empty = national.national_narrative(facts, registry, Scope(year="1999/2000")).first()
    assert empty.latest_date_text == "no sessions recorded" and empty.latest_date_text in empty.narrative


def test_only_whole_decimals_count_as_numbers(spark):
    raw = golden.reports(spark).limit(1).drop("disability_count_raw")
    answers = {"2d": None, "3f": None, "2.5": 2, " 4 ": 4, "none": None, "1e1": 10, "": None}
    rows = raw.crossJoin(spark.createDataFrame([(k,) for k in answers], "disability_count_raw string"))
    got = {r.disability_count_raw: r.disability_learners_n for r in prepare.prepare(rows).collect()}
    assert all(got.get(k) == v for k, v in answers.items() if k)
