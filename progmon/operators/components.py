"""Connected components of a graph given as a table of links.

Every node points at the smallest node next to it; pointers are then doubled until they
reach the root of their tree, and the links are rewritten between roots. Each rewrite at
least merges every node with a neighbour, so the rounds grow with the logarithm of the
longest chain, not with its length, and no limit on rounds is needed. All steps are joins
and aggregations with map-side combining; each is checkpointed, so a lost executor never
forces earlier rounds to run again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from progmon.plans.storage import storage_root


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (columns a, b of one orderable type).

    The component is its smallest node. Links with a NULL end and links from a node to
    itself are ignored, direction and repeats do not matter, and an empty table gives an
    empty result. Nodes without links are not returned.
    """
    storage_root(links.sparkSession)
    ends = links.where(F.col("a") != F.col("b")).select("a", "b").checkpoint()
    ends = ends.unionByName(ends.select(F.col("b").alias("a"), F.col("a").alias("b")))
    found = None
    while True:
        parents = (ends.groupBy(F.col("a").alias("node"))
                   .agg(F.min("b").alias("near"))
                   .select("node", F.least("node", "near").alias("parent"))).checkpoint()
        if parents.isEmpty():
            break
        parents = _roots(parents)
        found = parents if found is None else _follow(found, parents)
        root = parents.select(F.col("node").alias("_node"), F.col("parent").alias("_root"))
        for end in ("a", "b"):
            ends = (ends.join(root, F.col(end) == F.col("_node"))
                    .drop(end, "_node").withColumnRenamed("_root", end))
        ends = ends.where(F.col("a") != F.col("b")).select("a", "b").distinct().checkpoint()
    if found is None:
        found = parents
    return found.withColumnRenamed("parent", "component")


def _roots(parents: DataFrame) -> DataFrame:
    """Double the pointers until each leads to the root of its tree."""
    while True:
        above = parents.select(F.col("node").alias("_node"), F.col("parent").alias("_above"))
        parents = (parents.join(above, F.col("parent") == F.col("_node"))
                   .select("node", F.col("_above").alias("parent"),
                           (F.col("_above") != F.col("parent")).alias("moved"))).checkpoint()
        moved = not parents.where("moved").isEmpty()
        parents = parents.drop("moved")
        if not moved:
            return parents


def _follow(found: DataFrame, parents: DataFrame) -> DataFrame:
    """Carry roots of earlier rounds to the roots their merged links lead to."""
    later = parents.select(F.col("node").alias("_node"), F.col("parent").alias("_root"))
    return (found.join(later, F.col("parent") == F.col("_node"), "left")
            .select("node", F.coalesce("_root", "parent").alias("parent")))
