"""Merkle roots and proofs against trees that are built whole in memory."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from progmon.llm import manifest


def h(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return h(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row])


def tree(nodes):
    """The root of ``nodes`` and, for each of them, the nodes beside its path."""
    paths = [([], i) for i in range(len(nodes))]
    while len(nodes) > 1:
        for beside, at in paths:
            beside += [n for i, n in enumerate(nodes) if i // 3 == at // 3 and i != at]
        paths = [(beside, at // 3) for beside, at in paths]
        nodes = [h(*nodes[i:i + 3]) for i in range(0, len(nodes), 3)]
    return nodes[0], [beside for beside, _ in paths]


@pytest.mark.parametrize("sizes", [[1], [4, 1, 3], [9, 10, 2, 27, 28, 1, 5, 5, 5, 1], [243]])
def test_proofs_equal_whole_trees(spark, sizes):
    names = [None, "", "Z", "a", "é", "漢", "b", "b ", "c", "d"]
    rows = [(i, s, "en" if i % 3 else None, i * 10, None if i % 7 == 0 else f"é{i}\n") for s, n in zip(names, sizes) for i in range(n)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string")
    damaged = manifest.leaf_digest("doc_id", "source", "lang", "n_chars", F.translate("text", "\n", ""))
    proved = manifest.prove(docs.repartition(5).withColumns({"leaf": F.lit("x"), "tree": F.lit("x")}), damaged, block=9)
    got = {(r.source, r.doc_id): r for r in proved.withColumns({"own": manifest.fold("leaf", "proof"), "other": manifest.fold("claim", "proof")}).collect()}
    assert len(got) == len(rows)
    sources = sorted(names[:len(sizes)], key=lambda s: (s is not None, (s or "").encode()))
    inner = {s: tree([leaf(r) for r in rows if r[1] == s]) for s in sources}
    root, above = tree([inner[s][0] for s in sources])
    for row in rows:
        r = got[row[1], row[0]]
        beside = inner[row[1]][1][row[0]] + above[sources.index(row[1])]
        assert (r.leaf, r.subroot, r.root, r.own) == (leaf(row), inner[row[1]][0], root, root)
        assert "".join(s.before + s.after for s in r.proof) == "".join(beside)
        assert (r.other == root) == (row[4] is None)


def test_equal_rows_missing_ids_and_empty_tables(spark):
    rows = [(None, None, None, None, None), (5, "a", "en", 1, "x"), (5, "a", "en", 1, "x"), (5, "a", "en", 1, "w"), (None, "a", None, None, "")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string")
    got = manifest.prove(docs).select("root", manifest.fold("leaf", "proof").alias("own")).collect()
    assert len(got) == 5 and {v for r in got for v in r} == {got[0].root}
    assert manifest.prove(docs.limit(0)).count() == 0
