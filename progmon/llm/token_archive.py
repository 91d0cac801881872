"""Compressed archives of token ids: one row for each block, written and read by Spark.

Documents are laid out in ascending doc_id order. A block holds whole documents, so each
can be read alone, and closes once it has ``BLOCK_IDS`` ids. See ``id_coder`` for how the
ids of a block are coded and checked. Being an ordinary Parquet dataset of blocks, an
archive lies wherever Spark can write, and lost or repeated tasks leave no half files.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from progmon.llm.byte_pairs import JOINED, MIXED_SPACE, TIKTOKEN_PATTERN, WORD_START, read_definition, text_ids
from progmon.llm.id_coder import decode_block, encode_block
from progmon.llm.units import UnitTable, flat, parts, runs

END = 0
BLOCK_IDS = 1 << 21
SCHEMA = "part int, block int, doc_ids array<long>, lengths array<int>, ids binary"


class _Encoder:
    """Ids of texts by a byte-level BPE.

    New words go through the tiktoken library, which is several times faster than the
    tokenizers library and gives the same ids for the same vocabulary. Only texts with the
    name of a special token, which becomes that token, are left to the latter.
    """

    def __init__(self, definition: str):
        own, (tokens, _) = Tokenizer.from_str(definition), read_definition(definition)
        self._special = [t.content for t in own.get_added_tokens_decoder().values()]
        self._apart = "|".join([MIXED_SPACE, *map(re.escape, self._special)])
        self.alphabet = own.get_vocab_size()
        self._own, self._length = own, np.array([*map(len, tokens)])
        self._fast = tiktoken.Encoding("words", pat_str=TIKTOKEN_PATTERN, mergeable_ranks={t: i for i, t in enumerate(tokens)}, special_tokens={})
        self._table = UnitTable(self._encode, 600_000)

    def _named(self, text: str) -> bool:
        return any(name in text for name in self._special)

    def _split(self, text: str) -> list[str]:
        return [text] if self._named(text) else WORD_START.split(text)

    def _encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        # Words that begin with their space can be encoded in one go and told apart by their bytes.
        own = pa.array(words, pa.string())
        joined = pc.match_substring_regex(own, JOINED).to_numpy(zero_copy_only=False)
        for name in self._special:
            joined &= ~pc.match_substring(own, name).to_numpy(zero_copy_only=False)
        together, alone = own.filter(pa.array(joined)), own.filter(pa.array(~joined)).to_pylist()
        text = pc.binary_join(pa.array([together], pa.list_(pa.string())), "")[0].as_py()
        ids = self._fast.encode_to_numpy(text, disallowed_special=()).astype(np.int32)
        ends = np.searchsorted(np.cumsum(self._length[ids]), np.cumsum(pc.binary_length(together).to_numpy()), "right")
        single, sizes = flat([self._own.encode(w, add_special_tokens=False).ids if self._named(w) else self._fast.encode_ordinary(w) for w in alone])
        begin, length = np.empty(len(words), np.int64), np.empty(len(words), np.int64)
        length[joined], length[~joined] = np.diff(ends, prepend=0), sizes
        begin[joined], begin[~joined] = ends - length[joined], len(ids) + np.cumsum(sizes) - sizes
        return runs(np.concatenate([ids, single]), begin, length)[0], length

    def ids(self, texts: pa.Array) -> pa.ListArray:
        return text_ids(self._table, texts, self._apart, self._split)


@lru_cache(1)
def _encoder(definition: str) -> _Encoder:
    """One for all tasks that a Python worker runs."""
    return _Encoder(definition)


def write_archive(docs: DataFrame, tokenizer_file: str, folder: str) -> None:
    """Encode ``docs`` (doc_id, text) into a new archive in ``folder``.

    Ids are those of the byte-level BPE in ``tokenizer_file`` without special tokens added,
    and each document ends with the id ``END``. NULL and empty texts have that id only. Rows
    without doc_id come first; rows with equal doc_id follow in the order of their texts.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = _encoder(definition)
        part, block, names, lengths, ids, size = TaskContext.get().partitionId(), 0, [], [], [], 0

        def packed() -> pa.RecordBatch:
            row = {"part": part, "block": block, "doc_ids": names, "lengths": lengths,
                   "ids": encode_block(np.concatenate(ids), own.alphabet)}
            return pa.RecordBatch.from_pylist([row], ARROW)

        for batch in parts(batches, 1):
            found = own.ids(batch.column(1))
            ends, values = found.offsets.to_numpy(), found.values.to_numpy()
            for name, start, end in zip(batch.column(0).to_pylist(), ends, ends[1:]):
                names.append(name)
                lengths.append(int(end - start) + 1)
                ids += [values[start:end], np.array([END], np.int32)]
                size += lengths[-1]
                if size >= BLOCK_IDS:
                    yield packed()
                    block, names, lengths, ids, size = block + 1, [], [], [], 0
        if names:
            yield packed()

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(run, SCHEMA).write.parquet(folder)


ARROW = pa.schema([("part", pa.int32()), ("block", pa.int32()), ("doc_ids", pa.list_(pa.int64())),
                   ("lengths", pa.list_(pa.int32())), ("ids", pa.binary())])


def read_archive(spark: SparkSession, folder: str, tokenizer_file: str) -> DataFrame:
    """(doc_id, start, ids) of every document in an archive; start counts the ids before it."""
    return _read(spark, folder, tokenizer_file, "ids array<int>",
                 lambda ids, ends: pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids.astype(np.int32))))


def archive_index(spark: SparkSession, folder: str, tokenizer_file: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of every document, from its decoded ids.

    The checksum covers the ids as little-endian unsigned 32-bit integers.
    """
    return _read(spark, folder, tokenizer_file, "ids_crc32 long",
                 lambda ids, ends: pa.array([crc32(ids[a:b]) for a, b in zip(ends, ends[1:])], pa.int64()))


def _read(spark, folder, tokenizer_file, column, make) -> DataFrame:
    alphabet = Tokenizer.from_file(tokenizer_file).get_vocab_size()
    blocks = spark.read.schema(SCHEMA).parquet(folder)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                part, block, names, lengths, data = (c[row] for c in batch.columns)
                ids, lengths = decode_block(data.as_py(), alphabet), lengths.values.to_numpy()
                ends = np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])
                n = len(lengths)
                yield pa.RecordBatch.from_arrays(
                    [pa.repeat(part, n), pa.repeat(block, n), names.values, pa.array(ends[:-1]),
                     pa.array(lengths.astype(np.int64)), make(ids, ends)],
                    ["part", "block", "doc_id", "within", "n_tokens", column.split()[0]])

    docs = blocks.mapInArrow(run, f"part int, block int, doc_id long, within long, n_tokens long, {column}")
    # Offsets of parts (one row for each task that wrote) and of the blocks in each.
    size = F.aggregate("lengths", F.lit(0).cast("long"), lambda n, x: n + x)
    sizes = blocks.select("part", "block", size.alias("size"))
    before = lambda w: F.coalesce(F.sum("size").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = (sizes.groupBy("part").agg(F.sum("size").alias("size"))
             .select("part", before(Window.orderBy("part")).alias("ahead")))
    starts = (sizes.withColumn("before", before(Window.partitionBy("part").orderBy("block")))
              .join(parts, "part").select("part", "block", (F.col("ahead") + F.col("before")).alias("ahead")))
    return (docs.join(starts, ["part", "block"])
            .select("doc_id", (F.col("ahead") + F.col("within")).alias("start"), "n_tokens", column.split()[0]))
