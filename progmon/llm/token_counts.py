"""Document lengths in flat token files that have no index.

A flat file holds 16-bit little-endian ids and nothing else; a document ends with the
end-of-document id. Each file is cut into blocks, which are spread over tasks, read one at a
time and searched for that id with one array comparison each. A block cannot know where the document at its start began: that is
the last end found in any earlier block of the file, which a running maximum over the
blocks (a prefix scan over a row for each block) supplies.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BLOCK_BYTES = 1 << 22
TASK_BYTES = 1 << 27
ID_BYTES = 2


def write_flat(encoded: DataFrame, folder: str, end_id: int) -> None:
    """Write ``encoded`` (ids array<int>) as flat files, ``end_id`` after each row's ids.

    Ids must be below 65,536, and the end id must be below 128 (its two bytes are then
    valid text, which Spark's text writer puts after each row). A NULL row has no ids.
    """
    if not 0 <= end_id < 128:
        raise ValueError("the end id must be below 128")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [np.asarray(ids.values, "<u2").tobytes() if ids.is_valid else b"" for ids in batch.column(0)]
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.binary())], ["value"])

    (encoded.select("ids").mapInArrow(run, "value binary").select(F.col("value").cast("string"))
     .write.option("lineSep", chr(end_id) + "\0").text(folder))


def _ends(end_id: int, block_bytes: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, block, data in zip(*batch.columns):
                at = block.as_py() * block_bytes
                if data.is_valid:
                    part = data.as_buffer()
                else:
                    with open("/" + file.as_py().removeprefix("file:").lstrip("/"), "rb") as source:
                        source.seek(at)
                        part = source.read(block_bytes)
                ids, first = np.frombuffer(part, "<u2", len(part) // ID_BYTES), at // ID_BYTES
                yield pa.RecordBatch.from_arrays(
                    [pa.array([file.as_py()]), pa.array([block.as_py()], pa.int32()), pa.array([first + len(ids)], pa.int64()),
                     pa.array([np.flatnonzero(ids == end_id) + 1 + first], pa.list_(pa.int64()))], ["file", "block", "upto", "ends"])
    return run


def document_lengths(spark: SparkSession, folder: str, end_id: int, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """(file, document, start, n_tokens, ended) for every document in the files of ``folder``.

    Documents are numbered from 0 in each file; ``start`` is the place of the first id in
    the file and ``n_tokens`` leaves the end id out, so an empty document has 0. Ids after
    the last end are a document that has not ``ended``. An empty file gives no rows, and an
    odd last byte is ignored. Files in a folder that all machines mount may have any size.
    Those in other stores are read by Spark, each in one piece, and stay below 2 GB.
    """
    if block_bytes % ID_BYTES:
        raise ValueError("a block must hold whole ids")
    files = spark.read.format("binaryFile").load(folder).where(F.col("length") >= ID_BYTES)
    block = F.explode(F.sequence(F.lit(0), F.floor((F.col("length") - 1) / block_bytes).cast("int"))).alias("block")
    total, mounted = files.agg(F.sum("length"), F.every(F.col("path").startswith("file:"))).first()
    if mounted:
        tasks = max(spark.sparkContext.defaultParallelism, -(-total // TASK_BYTES))
        blocks = files.select(F.col("path").alias("file"), block).repartition(tasks).withColumn("data", F.lit(None).cast("binary"))
    else:
        blocks = files.select(F.col("path").alias("file"), "content", block).select("file", "block", F.substring(
            "content", (F.col("block") * block_bytes + 1).cast("int"), F.lit(block_bytes)).alias("data"))
    found = blocks.mapInArrow(_ends(end_id, block_bytes), "file string, block int, upto long, ends array<long>")
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    last = F.row_number().over(Window.partitionBy("file").orderBy(F.desc("block"))) == 1
    stitched = (found.withColumn("open", F.coalesce(F.max(F.try_element_at("ends", F.lit(-1))).over(earlier), F.lit(0)))
                .withColumn("before", F.coalesce(F.sum(F.size("ends")).over(earlier), F.lit(0)))
                .withColumn("last", last))
    # The ids left after a file's last end, if any, are closed by the end of the file.
    tail = F.when(F.col("last") & (F.coalesce(F.try_element_at("ends", F.lit(-1)), "open") < F.col("upto")), F.array("upto")) \
        .otherwise(F.array().cast("array<long>"))
    starts = F.concat(F.array("open"), "ends")
    return (stitched.withColumn("closed", F.size("ends")).withColumn("stops", F.concat("ends", tail)).withColumn("starts", starts)
            .select("file", "before", "closed", "starts", F.posexplode("stops").alias("k", "stop"))
            .select("file", (F.col("before") + F.col("k")).alias("document"), F.col("starts")[F.col("k")].alias("start"),
                    (F.col("stop") - F.col("starts")[F.col("k")] - (F.col("k") < F.col("closed")).cast("long")).alias("n_tokens"),
                    (F.col("k") < F.col("closed")).alias("ended")))
