"""Near-duplicate documents by SimHash fingerprints, linked through Golay-code keys.

A fingerprint is cut into three segments. If two fingerprints differ in at most two bits,
then, going round the segments, some segment is equal and the next one differs in at most
one bit. The equal segment is used as it is. The next one is decoded with the perfect
(23, 12) Golay code: a segment yields the index of the nearest codeword and, when that is
three bits away, of the five codewords at four bits as well, so that two segments one bit
apart always share an index. Fingerprints that share a key are compared bit by bit.

A key shared by many fingerprints would mean comparing all their pairs. Such crowded
fingerprints are linked another way that stays linear and misses nothing: two fingerprints
lie within two bits exactly if some 64-bit value is at most one bit from both, so each one
is filed under the 65 values around it and linked to the smallest one filed there.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from progmon.operators.components import connected_components
from progmon.plans.storage import new_folder

SEED = 42
GOLAY = 0b110001110101  # generator polynomial of the (23, 12) code
SEGMENTS = ((0, 22), (22, 21), (43, 21))  # first bit and length
CROWDED = 16  # fingerprints under one key from which the 65-value way is taken


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The SimHash of one text as a signed 64-bit integer; zero where there is no word."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()  # ASCII letters and blanks
    if not words:
        return 0
    n = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(n))))
    total, ones, digest = len(words) - n + 1, np.zeros(64, np.int64), xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(s, SEED) for s in shingles), "<u8", total)
    for at in range(0, total, 1 << 16):
        part = hashes[at:at + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(0, dtype=np.uint32)
    return int(np.packbits(ones * 2 > total, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """(doc_id, fingerprint long) of every document of ``docs`` (doc_id, text)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(t.as_py(), shingle_words) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(prints, pa.int64())], ["doc_id", "fingerprint"])

    ids = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return ids.mapInArrow(run, "doc_id long, fingerprint long")


@lru_cache(1)
def golay_errors() -> np.ndarray:
    """For each 11-bit syndrome, the error patterns to the codewords near it, six at most.

    The first leads to the nearest codeword; unused places repeat it.
    """
    near: list[list[int]] = [[] for _ in range(2048)]
    for weight in range(5):
        for bits in combinations(range(23), weight):
            error = sum(1 << b for b in bits)
            near[int(syndrome(np.array([error]))[0])].append(error)
    return np.array([(x + x[:1] * 5)[:6] for x in near])


def syndrome(words: np.ndarray) -> np.ndarray:
    rest = words.astype(np.int64)
    for bit in range(22, 10, -1):
        rest = np.where(rest >> bit & 1, rest ^ (GOLAY << (bit - 11)), rest)
    return rest


def golay_indices(words: np.ndarray) -> np.ndarray:
    """Six codeword indices (12 bits, some repeated) for each 23-bit word."""
    return (words[:, None] ^ golay_errors()[syndrome(words)]) >> 11


def keys_of(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys, and the position of the fingerprint that each belongs to."""
    cut = [(prints.view(np.uint64) >> np.uint64(at) & np.uint64((1 << n) - 1)).astype(np.int64)
           for at, n in SEGMENTS]
    keys, owners = [], []
    for i, same in enumerate(cut):
        found = np.sort(golay_indices(cut[(i + 1) % 3]), axis=1)
        new = np.ones(found.shape, bool)
        new[:, 1:] = found[:, 1:] != found[:, :-1]
        keys.append((((i << 22 | same)[:, None] << 12) | found)[new])
        owners.append(np.nonzero(new)[0])
    return np.concatenate(keys), np.concatenate(owners)


def _with_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys, owners = keys_of(batch.column(0).to_numpy(zero_copy_only=False))
        rows = batch.take(pa.array(owners))
        yield pa.RecordBatch.from_arrays([pa.array(keys), *rows.columns], ["key", "fingerprint", "doc_id"])


def near_links(prints: DataFrame, max_bits: int = 2) -> DataFrame:
    """Links (a, b) between documents that stand for distinct fingerprints (fingerprint, doc_id).

    Enough links to connect every two fingerprints that differ in ``max_bits`` or fewer
    bits, and none between others.
    """
    if not 0 <= max_bits <= 2:
        raise ValueError("fingerprints can be linked at up to two differing bits")
    keys = prints.select("fingerprint", "doc_id").mapInArrow(_with_keys, "key long, fingerprint long, doc_id long")
    keys = keys.join(keys.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1"), "key").checkpoint()
    few = keys.where(F.col("n") <= CROWDED)
    other = few.select("key", F.col("fingerprint").alias("_print"), F.col("doc_id").alias("b"))
    pairs = (few.join(other, "key")
             .where((F.col("doc_id") < F.col("b"))
                    & (F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("_print"))) <= max_bits))
             .select(F.col("doc_id").alias("a"), "b"))
    if max_bits < 2:
        return pairs.unionByName(_crowded_exact(keys.where(F.col("n") > CROWDED), max_bits))
    return pairs.unionByName(_around(keys.where(F.col("n") > CROWDED)))


def _around(crowded: DataFrame) -> DataFrame:
    """Links between crowded fingerprints within two bits, by the values around them."""
    flips = F.array(F.lit(0).cast("long"), *[F.lit(1 << i if i < 63 else -(1 << 63)).cast("long") for i in range(64)])
    filed = (crowded.select("fingerprint", "doc_id").distinct()
             .select("doc_id", F.explode(F.transform(flips, lambda f: F.col("fingerprint").bitwiseXOR(f))).alias("value")))
    first = filed.groupBy("value").agg(F.min("doc_id").alias("a"), F.count(F.lit(1)).alias("n")).where("n > 1")
    return (filed.join(first, "value").where(F.col("a") != F.col("doc_id"))
            .select("a", F.col("doc_id").alias("b")))


def _crowded_exact(crowded: DataFrame, max_bits: int) -> DataFrame:
    """Links at one bit: the other fingerprint is looked up under each flipped bit."""
    one = crowded.select("fingerprint", "doc_id").distinct()
    flips = F.array(*[F.lit(1 << i if i < 63 else -(1 << 63)).cast("long") for i in range(64 if max_bits else 0)])
    wanted = one.select(F.col("doc_id").alias("a"), F.explode(
        F.transform(flips.cast("array<bigint>"), lambda f: F.col("fingerprint").bitwiseXOR(f))).alias("fingerprint"))
    return wanted.join(one, "fingerprint").where(F.col("a") < F.col("doc_id")).select("a", F.col("doc_id").alias("b"))


def simhash_groups(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """Near-duplicate group of every document: (doc_id, fingerprint, component_id).

    ``docs`` needs doc_id and text; other columns are ignored. ``fingerprint`` is 16 hex
    digits. Documents whose fingerprints differ in at most ``max_bits`` bits are linked,
    and ``component_id`` is the smallest doc_id reachable through links, the document's
    own included. NULL and blank texts have the fingerprint zero and are linked like any
    other; repeated rows are returned as often as they come; a row without doc_id gets the
    component of its fingerprint but never names one. An empty table gives no rows.
    """
    spark, folder = docs.sparkSession, new_folder(docs.sparkSession, "simhash")
    fingerprints(docs, shingle_words).write.parquet(folder)
    prints = spark.read.schema("doc_id long, fingerprint long").parquet(folder)
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id")).where("doc_id IS NOT NULL").checkpoint()
    found = connected_components(near_links(distinct, max_bits))
    groups = (distinct.join(found, F.col("doc_id") == F.col("node"), "left")
              .select("fingerprint", F.coalesce("component", "doc_id").alias("component_id")))
    return (prints.join(groups, "fingerprint", "left")
            .select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"))
