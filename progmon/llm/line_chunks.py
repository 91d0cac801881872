"""Removal of passages that repeat across documents, found as runs of lines.

Two kinds of runs are compared. A rolling hash over the last lines cuts each text into chunks
whose boundaries follow the content, so text put in before a shared passage does not shift
them. And the shortest run that reaches the length of a passage is taken forward and
backward from every line. Any shared passage of that length is covered whole by such runs:
forward ones up to its last words, and the backward one from its last line.

Only hashes are compared across the corpus at first. Neighbouring runs that repeat the same
earlier text are joined, the joined text is compared byte by byte with the earlier one, and
only true copies are cut out.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from progmon.plans.storage import storage_root

ROLLING_LINES = 2
BOUNDARY_ODDS = 2  # a boundary follows one line in so many
PASSAGE_WORDS = 50
MODULUS, BASE = (1 << 61) - 1, 0x1B873593CC9E2D51


def _passages(sizes: list[int]) -> Iterator[tuple[int, int]]:
    """(first, last) of the shortest run of lines from each line on that has PASSAGE_WORDS."""
    last, words = -1, 0
    for first, size in enumerate(sizes):
        while words < PASSAGE_WORDS:
            last += 1
            if last == len(sizes):
                return
            words += sizes[last]
        yield first, last
        words -= size


def chunks_of(text: bytes) -> list[tuple[int, int, int]]:
    """(hash, start, end) of the runs of lines that may be removed, without their last line break."""
    lines = text.split(b"\n")
    sizes, top = [len(line.split()) for line in lines], len(lines) - 1
    runs = {*_passages(sizes), *((top - last, top - first) for first, last in _passages(sizes[::-1]))}
    # Hashes of all beginnings of the text, from which that of any run follows.
    starts, hashes, powers = [0], [0], [1]
    recent, first = [0] * ROLLING_LINES, 0
    for at, line in enumerate(lines):
        own = xxhash.xxh3_64_intdigest(line)
        starts.append(starts[-1] + len(line) + 1)
        hashes.append((hashes[-1] * BASE + own) % MODULUS)
        powers.append(powers[-1] * BASE % MODULUS)
        recent = [*recent[1:], own]
        rolled = 0
        for known in recent:
            rolled = (rolled * 31 + known) & 0xFFFFFFFFFFFF
        alone = sizes[at] >= PASSAGE_WORDS
        if alone and at - first > 1:
            runs.add((first, at - 1))
        if alone or (rolled >> 16) % BOUNDARY_ODDS == 0 or at == top:
            if not alone and at > first:
                runs.add((first, at))
            first = at + 1
    return [((hashes[b + 1] - hashes[a] * powers[b + 1 - a]) % MODULUS, starts[a], starts[b + 1] - 1) for a, b in sorted(runs)]


def _chunked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows, found = [], []
        for row, text in enumerate(batch.column(2)):
            chunks = chunks_of(text.as_py().encode("utf-8", "surrogatepass")) if text.is_valid else []
            rows += [row] * len(chunks)
            found += chunks
        kept = batch.select([0, 1]).take(pa.array(rows, pa.int32()))
        columns = list(zip(*found)) or [(), (), ()]
        yield pa.RecordBatch.from_arrays(
            [*kept.columns, pa.array(columns[0], pa.int64()), *[pa.array(c, pa.int32()) for c in columns[1:]]],
            ["doc_id", "version", "hash", "start", "end"])


def joined_copies(runs: list[dict]) -> list[tuple[int, int, int, int, int]]:
    """(start, end, of_id, of_version, of_start) of stretches that cover all ``runs`` once.

    Runs that follow each other here and in the text they repeat become one stretch.
    """
    stretches: dict[tuple, list[list[int]]] = {}
    for run in sorted(runs, key=lambda r: (r["start"], r["end"])):
        known = stretches.setdefault((run["of_id"], run["of_version"], run["of_start"] - run["start"]), [])
        if known and run["start"] <= known[-1][1] + 1:
            known[-1][1] = max(known[-1][1], run["end"])
        else:
            known.append([run["start"], run["end"]])
    order = sorted((start, end, *of) for of, known in stretches.items() for start, end in known)
    found, upto, at = [], 0, 0
    while at < len(order):
        upto, best = max(upto, order[at][0]), None
        while at < len(order) and order[at][0] <= upto:
            best = order[at] if best is None or order[at][1] > best[1] else best
            at += 1
        start, end, of_id, of_version, shift = best
        if end >= upto:
            found.append((upto, end, of_id, of_version, upto + shift))
            upto = end + 1
    return found


def _joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    types = [pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.int32()]
    for batch in batches:
        rows, found = [], []
        for row, runs in enumerate(batch.column(2)):
            copies = joined_copies(runs.as_py())
            rows += [row] * len(copies)
            found += copies
        kept = batch.select([0, 1]).take(pa.array(rows, pa.int32()))
        columns = list(zip(*found)) or [()] * len(types)
        yield pa.RecordBatch.from_arrays([*kept.columns, *map(pa.array, columns, types)],
                                         ["doc_id", "version", "start", "end", "of_id", "of_version", "of_start"])


def repeated_spans(docs: DataFrame) -> DataFrame:
    """(doc_id, version, spans) of the passages to cut from ``docs`` (doc_id, version, text).

    Of equal runs of lines the first one stays, by doc_id, version and place, and so does
    what overlaps it in the same text. Spans count bytes, are in order and do not overlap.
    """
    storage_root(docs.sparkSession)
    key = ["doc_id", "version"]
    chunks = docs.mapInArrow(_chunked, "doc_id long, version long, hash long, start int, end int")
    place = F.struct("doc_id", "version", "start", "end")
    first = chunks.groupBy("hash").agg(F.count(F.lit(1)).alias("n"), F.min(place).alias("first")).where("n > 1").drop("n")
    apart = (F.col("doc_id") != F.col("first.doc_id")) | (F.col("version") != F.col("first.version")) | (F.col("start") > F.col("first.end"))
    runs = (chunks.join(first, "hash").where(apart).groupBy(*key).agg(F.collect_set(F.struct(
        "start", "end", F.col("first.doc_id").alias("of_id"), F.col("first.version").alias("of_version"),
        F.col("first.start").alias("of_start"))).alias("runs")))
    copies = runs.mapInArrow(_joined, "doc_id long, version long, start int, end int, of_id long, of_version long, of_start int").checkpoint()

    size = F.col("end") - F.col("start")
    of = F.struct("of_id", "of_version", "of_start", size.alias("size")).alias("of")
    earlier = copies.select(of).distinct().select(
        F.col("of.of_id").alias("doc_id"), F.col("of.of_version").alias("version"), F.col("of.of_start").alias("start"),
        (F.col("of.of_start") + F.col("of.size")).alias("end"), "of", F.lit(True).alias("earlier"))
    places = (copies.select(*key, "start", "end", of, F.lit(False).alias("earlier")).unionByName(earlier)
              .groupBy(*key).agg(F.collect_list(F.struct("start", "end", "of", "earlier")).alias("places")))
    texts = (docs.join(places, key).select(*key, F.col("text").cast("binary").alias("bytes"), F.explode("places").alias("p"))
             .select(*key, "p.*", F.expr("substring(bytes, p.start + 1, p.end - p.start)").alias("chunk"),
                     F.expr("least(p.end + 1, octet_length(bytes))").alias("stop")))
    known = texts.where("earlier").groupBy("of").agg(F.min("chunk").alias("known"))
    same = texts.where("NOT earlier").join(known, "of").where("chunk = known")
    return same.groupBy(*key).agg(F.array_sort(F.collect_set(F.struct("start", F.col("stop").alias("end")))).alias("spans"))


def remove_repeated_chunks(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated passages cut out of ``text``, and n_removed (passages cut) added.

    Needs doc_id and text; other columns pass through. A passage that stands in several
    places stays where it comes first by doc_id. NULL texts stay NULL, and rows without
    doc_id stay as they are. Rows that are equal in doc_id and text count as one document.
    """
    keyed = docs.withColumn("_version", F.xxhash64("text"))
    ids = keyed.where("doc_id IS NOT NULL").select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("_version").alias("version"), F.col("text").cast("string").alias("text"))
    cut = repeated_spans(ids).select(F.col("doc_id").alias("_id"), F.col("version").alias("_of"), F.col("spans").alias("_spans"))
    joined = keyed.join(cut, (F.col("doc_id") == F.col("_id")) & (F.col("_version") == F.col("_of")), "left")
    pieces = F.expr("""transform(sequence(0, size(_spans)), i -> CAST(substring(CAST(text AS BINARY),
        IF(i = 0, 0, _spans[i - 1].end) + 1,
        IF(i = size(_spans), octet_length(text), get(_spans, i).start) - IF(i = 0, 0, _spans[i - 1].end)) AS STRING))""")
    text = F.when(F.col("_spans").isNull(), F.col("text")).otherwise(F.array_join(pieces, ""))
    return (joined.withColumn("text", text)
            .withColumn("n_removed", F.coalesce(F.size("_spans"), F.lit(0)).cast("long"))
            .drop("_version", "_id", "_of", "_spans"))
