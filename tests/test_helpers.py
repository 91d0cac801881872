"""Numbering, typo clusters, CSV round trips and rounding against brute-force versions."""

import decimal
import random

from pyspark.sql import functions as F

from progmon.functions.exprs import r1, r2
from progmon.operators.ordering import sequence_number
from progmon.operators.prepare import prepare
from progmon.operators.quality import school_name_clusters
from progmon.sources import sinks
from tests import golden


def test_rounding_ties_go_to_even_digit(spark):
    values = [6.25, 6.35, 0.05, 0.15, -6.25, 71.25, 100.0, 2.675, None]
    rows = spark.createDataFrame([(v,) for v in values], "x double") \
        .select(r1("x").alias("a"), r2("x").alias("b")).collect()
    # 6.35 and 0.15 are stored just below their ties, so they round down
    assert [r.a for r in rows] == [6.2, 6.3, 0.0, 0.1, -6.2, 71.2, 100.0, 2.7, None]
    assert rows[7].b == 2.67  # 2.675 is stored just below the tie


def test_rounding_matches_decimal_brute_force(spark):
    rng = random.Random(7)
    pairs = [(rng.randint(0, 800), rng.randint(1, 800)) for _ in range(3000)]
    df = spark.createDataFrame(pairs, "a int, b int").select(
        "a", "b", r1(F.col("a") / F.col("b") * 100.0).alias("r"))
    for a, b, got in df.collect():
        x = a / b * 100.0
        lo = decimal.Decimal(str(int(x * 10) / 10)) if x >= 0 else None
        candidates = sorted({float(lo), float(lo + decimal.Decimal("0.1"))})
        best = min(candidates, key=lambda c: (abs(c - x), int(round(c * 10)) % 2))
        assert got == best, (a, b, got, best)


def test_sequence_number_is_dense_per_group_with_a_hot_key(spark):
    rng = random.Random(3)
    rows = []
    for i in range(3000):
        school = "hot" if i % 3 == 0 else (None if i % 97 == 0 else f"s{rng.randint(1, 40)}")
        rows.append((school, rng.randint(0, 50), i))
    df = spark.createDataFrame(rows, "school string, d int, id int").repartition(7)
    got = sequence_number(df, [F.col("d").asc(), F.col("id").asc()], ["school"], "seq").collect()
    expected = {}
    for school in {r[0] for r in rows}:
        members = sorted((r for r in rows if r[0] == school), key=lambda r: (r[1], r[2]))
        for k, r in enumerate(members, start=1):
            expected[r[2]] = k
    assert len(got) == len(rows)
    assert {r.id: r.seq for r in got} == expected


def test_sequence_number_without_groups(spark):
    df = spark.createDataFrame([(i % 11, i) for i in range(500)], "k int, id int").repartition(5)
    got = sequence_number(df, [F.col("k").desc(), F.col("id").asc()]).collect()
    order = sorted(range(500), key=lambda i: (-(i % 11), i))
    assert {r.id: r.position for r in got} == {i: p for p, i in enumerate(order, start=1)}


def _edit_distance(a, b):
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, start=1):
        cur = [i]
        for j, cb in enumerate(b, start=1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


def test_name_clusters_match_brute_force(spark):
    # invented school names with one-edit variants, a chain, accents and a transposition
    names = ["kiro academy", "kiro academi", "kiro acadeny", "kira academy", "kiro  academy",
             "kiroacademy", "iko academy", "mwana school", "mwana schol", "mwana schools",
             "mwaan school", "école nord", "ecole nord", "école nord.", "zeta", "zetas", "zeta s",
             "b", "a", "ab", "ba"]
    nodes = [("north", n) for n in names] + [("south", "kiro academy"), ("south", "kiro academz")]
    identity = spark.createDataFrame(nodes, "region_key string, school_key string")
    got = {(r.region_key, r.school_key): (r.cluster_key, r.cluster_size)
           for r in school_name_clusters(identity).collect()}
    parent = {n: n for n in nodes}

    def find(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a in nodes:
        for b in nodes:
            if a < b and a[0] == b[0] and _edit_distance(a[1], b[1]) == 1:
                parent[find(a)] = find(b)
    comps = {}
    for n in nodes:
        comps.setdefault(find(n), []).append(n)
    expected = {}
    for members in comps.values():
        key = min(m[1] for m in members)
        for m in members:
            expected[m] = (key, len(members))
    assert got == expected


def test_csv_round_trip_keeps_text_byte_for_byte(spark, tmp_path):
    # invented awkward values: quotes, commas, tabs, line breaks, spaces, accents, 'NA' lookalikes
    rows = [(1, 'He said "hi", twice', "  padded ", True, 2.5),
            (2, "tab\there\nand a new line", "Ünïcödé", False, None),
            (3, None, "n/a", None, 80.0)]
    df = spark.createDataFrame(rows, "id long, a string, b string, flag boolean, x double")
    path = sinks.write_csv(df, str(tmp_path / "out.csv"))
    back = sinks.read_csv(spark, path, df.schema)
    assert sorted(back.collect()) == sorted(df.collect())
    tsv = sinks.export_tsv(df, str(tmp_path), "t")
    back_tsv = sinks.read_csv(spark, tsv, df.schema, sep="\t")
    assert sorted(back_tsv.collect()) == sorted(df.collect())
    text = "".join(r.value for r in spark.read.text(tsv).collect())
    assert "80\t" in text or text.endswith("80") or "\t80" in text


def test_the_participation_rate_is_a_short_expression(spark):
    raw = golden.reports(spark)
    plan = prepare(raw, with_week=False).select("participation_pct")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count(" * 100.0") <= 2  # the rate itself is not worked out again for each step of its rounding
