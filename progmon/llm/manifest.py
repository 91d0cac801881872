"""Merkle manifest of a table: one root digest for all rows, and a proof for each of them.

Every source has a tree of digests over its rows in doc_id order, three nodes to a run, and
the roots of all sources are the leaves of one more tree. Proofs come from an octopus
multiproof: rows lie in blocks of ``BLOCK`` neighbours. A block names the nodes outside it
that any of its proofs needs, shared ones once, fetches just those in one join, derives all
nodes inside it from its own leaves, and then writes the proof of each row without looking
anything up again. So no task holds more than one block, however large a source is.
"""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from progmon.operators.ordering import sequence_number
from progmon.plans.storage import storage_root

RUN = 3
BLOCK = RUN ** 6
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
ROOTS = -1  # number of the tree over the roots of all sources
PROOF = "array<struct<before: string, after: string>>"
STEPS = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))


def leaf_digest(*values: Column | str) -> Column:
    """Digest of a row's values, each told apart from its neighbours by its length; NULL is '-'."""
    texts = [(F.col(v) if isinstance(v, str) else v).cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def fold(leaf: Column | str, proof: Column | str) -> Column:
    """The root that a leaf leads to by its proof; a changed row leads to another one."""
    start = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(proof, start, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def _digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def _height(nodes: int) -> int:
    """Levels above a level of so many nodes."""
    height = 0
    while nodes > 1:
        nodes, height = -(-nodes // RUN), height + 1
    return height


def _levels(leaves: list[str], height: int) -> list[list[str]]:
    levels = [leaves]
    for _ in range(height):
        below = levels[-1]
        levels.append([_digest("".join(below[i:i + RUN])) for i in range(0, len(below), RUN)])
    return levels


def _grow(nodes: DataFrame, height: int) -> DataFrame:
    """Add the levels above the lowest one; ``nodes`` is the number of nodes of a level."""
    level = nodes.withColumn("height", F.lit(0))
    found = level
    for above in range(1, height + 1):
        run = F.array_sort(F.collect_list(F.struct("index", "digest")))
        level = (level.where("nodes > 1").groupBy("tree", F.expr(f"index div {RUN}").alias("index"))
                 .agg(F.first("nodes").alias("nodes"), run.alias("run"))
                 .select("tree", "index", F.ceil(F.col("nodes") / RUN).alias("nodes"),
                         F.sha2(F.array_join("run.digest", ""), 256).alias("digest"), F.lit(above).alias("height"))).checkpoint()
        found = found.unionByName(level)
    return found


def _needs(points: DataFrame) -> DataFrame:
    """Coordinates of all nodes beside the path from a point up to the root of its tree.

    A point has an ``at`` in ``tree``, and ``height`` levels above it. Places past the end
    of a level are named too and found nowhere.
    """
    path = points.where("height > 0").select(
        "*", F.explode(F.expr("sequence(0, height - 1)")).alias("step")).withColumn(
        "here", F.expr(f"at div cast(pow({RUN}, step) AS bigint)"))
    return (path.select("owner", "block", F.col("tree").alias("in_tree"), F.col("step").alias("at_height"), "here",
                        F.explode(F.expr(f"sequence(here - here % {RUN}, here - here % {RUN} + {RUN - 1})")).alias("wanted"))
            .where("wanted != here"))


def prove(docs: DataFrame, claim: Column | None = None, block: int = BLOCK) -> DataFrame:
    """(doc_id, source, leaf, claim, subroot, root, proof) for every row of ``docs``.

    ``leaf`` is the digest of the columns ``FIELDS``, ``subroot`` that of the row's source and
    ``root`` that of the table. ``proof`` leads from the leaf to the root, see ``fold``. A
    ``claim`` is a digest to be checked later against the proof, such as the leaf of
    another copy of the row; it is carried along unchanged. ``block`` is the number of
    neighbouring rows that a task proves together, a power of three.

    Rows without source form a source of their own, which comes first, as do rows without
    doc_id within theirs. Rows with equal doc_id are in the order of their leaves, equal rows
    stay, other columns are ignored, and an empty table gives an empty one.
    """
    storage_root(docs.sparkSession)
    order = [F.col("source").asc_nulls_first(), F.col("doc_id").asc_nulls_first(), F.col("leaf"), F.col("claim")]
    leaves = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"),
                          leaf_digest(*FIELDS).alias("leaf"), (F.lit(None) if claim is None else claim).cast("string").alias("claim"))
              .repartitionByRange(*order).sortWithinPartitions(*order)
              .select("*", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("number"))).checkpoint()

    # Places within a source: each partition holds a run of its rows.
    counts = leaves.groupBy("part", "source").agg(F.count(F.lit(1)).alias("size"), F.min("number").alias("first")).checkpoint()
    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = counts.groupBy("source").agg(F.sum("size").alias("rows"))
    sources = sequence_number(sizes, [F.col("source").asc_nulls_first()], name="tree").select(
        F.col("source").alias("of"), (F.col("tree") - 1).cast("long").alias("tree"), "rows").checkpoint()
    spans = (counts.withColumn("ahead", F.coalesce(F.sum("size").over(earlier), F.lit(0)))
             .join(sources, F.col("source").eqNullSafe(F.col("of")))
             .select(F.col("part").alias("in_part"), "of", "tree", "rows", (F.col("ahead") - F.col("first")).alias("shift")))
    placed = (leaves.join(spans, (F.col("part") == F.col("in_part")) & F.col("source").eqNullSafe(F.col("of")))
              .withColumn("place", F.col("number") + F.col("shift"))
              .select("tree", F.expr(f"place div {block}").alias("block"), "place", "rows", "doc_id", "source", "leaf", "claim")).checkpoint()
    many, largest = sources.agg(F.count(F.lit(1)), F.coalesce(F.max("rows"), F.lit(0))).first()

    def block_top(own: pa.Table) -> pa.Table:
        tree, at, rows = (own.column(c)[0].as_py() for c in ("tree", "block", "rows"))
        levels = _levels(own.sort_by("place").column("leaf").to_pylist(), min(_height(rows), _height(block)))
        return pa.table({"tree": [tree], "index": [at], "nodes": [-(-rows // block)], "digest": levels[-1]})

    # The one node of each block that others may need, and all nodes above those.
    tops = placed.groupBy("tree", "block").applyInArrow(block_top, "tree long, index long, nodes long, digest string").checkpoint()
    inner = _grow(tops, _height(-(-largest // block)))
    roots = inner.where("nodes = 1").select(F.lit(ROOTS).cast("long").alias("tree"), F.col("tree").alias("index"),
                                            F.lit(many).cast("long").alias("nodes"), "digest")
    nodes = inner.unionByName(_grow(roots, _height(many)))

    owner = tops.select(F.col("tree").alias("owner"), F.col("index").alias("block"), "nodes")
    height = F.aggregate(F.expr("sequence(0, 40)"), F.struct(F.col("nodes").alias("n"), F.lit(0).alias("h")),
                         lambda s, _: F.struct(F.ceil(s["n"] / RUN).alias("n"), (s["h"] + (s["n"] > 1).cast("int")).alias("h")), lambda s: s["h"])
    points = owner.select("owner", "block", F.col("owner").alias("tree"), F.col("block").alias("at"), height.alias("height")).unionByName(
        owner.select("owner", "block", F.lit(ROOTS).cast("long").alias("tree"), F.col("owner").alias("at"), F.lit(_height(many)).alias("height")))
    fetched = (_needs(points).join(nodes, (F.col("in_tree") == F.col("tree")) & (F.col("at_height") == F.col("height")) & (F.col("wanted") == F.col("index")))
               .select(F.col("owner").alias("tree"), "block", (F.col("in_tree") == ROOTS).alias("above"), F.col("at_height").alias("height"),
                       (F.col("wanted") < F.col("here")).alias("left"), "index", "digest"))

    def expand(own: pa.Table, others: pa.Table) -> pa.Table:
        own, rows = own.sort_by("place"), own.column("rows")[0].as_py()
        levels = _levels(own.column("leaf").to_pylist(), min(_height(rows), _height(block)))
        heights = (_height(-(-rows // block)), _height(many))
        sides = {(above, step): ["", ""] for above in (0, 1) for step in range(heights[above])}
        for other in others.sort_by("index").to_pylist():
            sides[int(other["above"]), other["height"]][not other["left"]] += other["digest"]
        node, ends = levels[-1][0], []
        for above in (0, 1):
            for step in range(heights[above]):
                before, after = sides[above, step]
                node = _digest(before + node + after)
            ends.append(node)
        shared = [{"before": before, "after": after} for before, after in sides.values()]
        steps = []
        for level in levels[:-1]:
            runs = [level[i:i + RUN] for i in range(0, len(level), RUN)]
            steps.append([{"before": "".join(run[:i]), "after": "".join(run[i + 1:])} for run in runs for i in range(len(run))])
        proofs = [[step[at // RUN ** level] for level, step in enumerate(steps)] + shared for at in range(len(own))]
        return own.select(["doc_id", "source", "leaf", "claim"]).append_column("subroot", pa.repeat(ends[0], len(own))).append_column(
            "root", pa.repeat(ends[1], len(own))).append_column("proof", pa.array(proofs, STEPS))

    return placed.groupBy("tree", "block").cogroup(fetched.groupBy("tree", "block")).applyInArrow(
        expand, f"doc_id long, source string, leaf string, claim string, subroot string, root string, proof {PROOF}")
