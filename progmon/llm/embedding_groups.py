"""Near-duplicate embeddings by cosine, from quantised tile products.

Vectors are scaled to length one and put into tiles. Every two tiles meet in one task,
which multiplies them as 8-bit integers (held as floats, where such sums are exact). For
each vector the length of what quantising left out is known, so the integer product bounds
the cosine from both sides. Only pairs whose upper bound reaches the threshold are computed
again in double precision, and only those decide.

Equal vectors are compared once and counted. A task returns a count for each vector and
links that connect what it found (never more than it has vectors), not its pairs. The work
grows with the square of the number of distinct vectors, as any exact search must where
distances rule nothing out; what a task holds does not grow. Tiles are stored once and read
by each task that needs them, so the disk space taken does not grow with the pairs of tiles.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from progmon.operators.components import connected_components
from progmon.plans.storage import storage_root

TILE = 4096
STRIP = 512
ROUNDING = float(np.finfo(np.float32).eps)


def quantised(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """8-bit values as float32, the scale of each row, and the length of what is left out."""
    scale = np.abs(unit).max(1, keepdims=True) / 127
    whole = np.rint(unit / scale)
    return whole.astype(np.float32), scale[:, 0], np.linalg.norm(unit - whole * scale, axis=1)


def near_one(vectors: np.ndarray) -> np.ndarray:
    """Each vector times a power of two, which changes no digit, so that its squares neither over- nor underflow."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(1, keepdims=True))[1])


def close_pairs(left: np.ndarray, right: np.ndarray, threshold: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places (i, j) of all rows of two sets with cosine >= threshold, strip by strip."""
    left, right = near_one(left), near_one(right)
    size = [np.linalg.norm(x, axis=1, keepdims=True) for x in (left, right)]
    (a, scale_a, rest_a), (b, scale_b, rest_b) = quantised(left / size[0]), quantised(right / size[1])
    # A float32 sum of d products is off by at most about d roundings of the sum of their sizes, here at most
    # the product of two lengths (each below 1 + rest); scaling adds a few roundings more.
    slack = (left.shape[1] + 8) * ROUNDING * (1 + rest_a.max(initial=0)) * (1 + rest_b.max(initial=0))
    for at in range(0, len(a), STRIP):
        part = slice(at, at + STRIP)
        # cosine <= product + rest_a |quantised b| + rest_b, and |quantised b| <= 1 + rest_b
        low = threshold - slack - rest_b - rest_a[part].max() * (1 + rest_b)
        near = (a[part] * scale_a[part, None].astype(np.float32)) @ b.T >= (low / scale_b).astype(np.float32)
        i, j = np.nonzero(near)
        for k in range(0, len(i), 1 << 16):
            x, y = i[k:k + (1 << 16)] + at, j[k:k + (1 << 16)]
            cosine = np.einsum("nd,nd->n", left[x], right[y]) / (size[0][x, 0] * size[1][y, 0])
            yield x[cosine >= threshold], y[cosine >= threshold]


def _forest(n: int, links: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """For each of n places, the smallest place connected to it."""
    root = np.arange(n)
    a, b = (np.concatenate([x[k] for x in links] or [np.empty(0, np.int64)]) for k in (0, 1))
    while len(a):
        least = np.minimum(root[a], root[b])
        before = root.copy()
        for x in (a, b, before[a], before[b]):
            np.minimum.at(root, x, least)
        root = root[root]
        if (root == before).all():
            break
    return root


def _compared(threshold: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                a, b, ids_a, ids_b, copies_a, copies_b, one, two = (c[row] for c in batch.columns)
                ids = np.concatenate([ids_a.values.to_numpy(), ids_b.values.to_numpy()])
                n, same = len(ids_a.values), a.as_py() == b.as_py()
                left, right = (x.values.to_numpy().reshape(m, -1).astype(np.float64) for x, m in ((one, n), (two, len(ids) - n)))
                copies = copies_a.values.to_numpy(), copies_b.values.to_numpy()
                count, links = np.zeros(len(ids), np.int64), []
                for i, j in close_pairs(left, right, threshold):
                    if same:
                        i, j = i[i != j], j[i != j]
                    np.add.at(count, i, copies[1][j])
                    if not same:
                        np.add.at(count, j + n, copies[0][i])
                    links.append((i, j if same else j + n))
                root = ids[_forest(len(ids), links)]
                keep = (count > 0) | (root != ids)
                yield pa.RecordBatch.from_arrays([pa.array(ids[keep]), pa.array(count[keep]), pa.array(root[keep])],
                                                 ["vec_id", "links", "linked"])
    return run


def tile_pairs(tiles: DataFrame, n: int) -> DataFrame:
    """Every two of the tiles 0 to n-1 in a row (each also with itself), read where they are stored, not shuffled."""
    left, right = (tiles.select(*[F.col(c).alias(side + c) for c in tiles.columns]) for side in ("a_", "b_"))
    # Tile a meets the tiles from itself to half way round, so each two meet once.
    step = F.pmod(F.col("b_tile") - F.col("a_tile"), F.lit(n)) * 2
    met = (step < n) | ((step == n) & (F.col("a_tile") < F.col("b_tile")))
    return left.join(right.hint("shuffle_replicate_nl"), met).select(*[side + c for c in tiles.columns for side in ("a_", "b_")])


def similar_embeddings(vectors: DataFrame, threshold: float = 0.9, tile: int = TILE) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of ``vectors`` (vec_id, embedding).

    Two vectors are linked if their cosine in double precision is at least ``threshold``.
    ``n_links`` counts the other vectors linked directly, ``component_id`` is the smallest
    vec_id reachable through links and ``kept`` marks the vector that has it. A vector that
    is NULL, empty, zero or holds NULL, NaN or an infinity links with nothing, and so do
    vectors of different lengths. Other columns are ignored; an empty table gives no rows.
    """
    storage_root(vectors.sparkSession)
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("v"))
    finite = F.forall("v", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    usable = F.col("vec_id").isNotNull() & finite & F.exists("v", lambda x: x != 0)
    rows = rows.withColumn("v", F.when(usable, F.col("v")))
    distinct = (rows.where("v IS NOT NULL").groupBy("v")
                .agg(F.min("vec_id").alias("first"), F.count(F.lit(1)).alias("copies"))).checkpoint()
    sizes = {r["size"]: -(-r["n"] // tile) for r in distinct.groupBy(F.size("v").alias("size")).agg(F.count(F.lit(1)).alias("n")).collect()}
    found = None
    for size, tiles in sizes.items():
        placed = distinct.where(F.size("v") == size).withColumn("tile", F.pmod(F.xxhash64("first"), F.lit(tiles)))
        # About two tiles lie in a partition, and every two partitions meet in a task.
        one = (placed.repartitionByRange(-(-tiles // 2), "tile").groupBy("tile")
               .agg(F.array_sort(F.collect_list(F.struct("first", "copies", "v"))).alias("rows"))
               .select("tile", F.col("rows.first").alias("ids"), F.col("rows.copies").alias("copies"),
                       F.flatten("rows.v").alias("values"))).checkpoint()
        part = tile_pairs(one, tiles).mapInArrow(_compared(threshold), "vec_id long, links long, linked long")
        found = part if found is None else found.unionByName(part)
    if found is None:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    found = found.checkpoint()
    groups = connected_components(found.select(F.col("linked").alias("a"), F.col("vec_id").alias("b")))
    counts = found.groupBy(F.col("vec_id").alias("first")).agg(F.sum("links").alias("links"))
    known = (distinct.join(counts, "first", "left").join(groups, F.col("first") == F.col("node"), "left")
             .select("v", F.coalesce("component", "first").alias("component"),
                     (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links")))
    return (rows.join(known, "v", "left")
            .select("vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))
