"""Which tokens of two tokenizers cover the same bytes of a text.

Both token sequences of a text are cut at every place where a token of each ends. What lies
between two cuts is a group. Long texts are tokenized in chunks, each by its own task. A
chunk alone knows only the groups between its own cuts: the tokens before its first cut and
after its last one stay open, as their groups may reach into the neighbouring chunks. Two
such fragments side by side make one fragment again, whatever is joined first, so a tree of
tasks puts the fragments of a text together.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache, reduce
from hashlib import sha256
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from progmon.llm.byte_pairs import WORD_START, BytePairs, read_definition
from progmon.llm.units import UnitTable, distinct, flat, parts, runs, split_words
from progmon.plans.storage import storage_root

CHUNK = 1 << 16
FAN_IN = 8
MOST_WORDS, BATCH_BYTES = 100_000, 1 << 20  # for each tokenizer, and of text at once
PIECE_START = re.compile(r"(?<! ) (?!\Z)")
SPARE_SPACE = "^ |  | $"
ALIGNED = "a_ids array<int>, b_ids array<int>, a_counts array<int>, b_counts array<int>"


class Tokens(NamedTuple):
    """Tokens of both tokenizers and the bytes of the text before the end of each."""

    a_ids: np.ndarray
    b_ids: np.ndarray
    a_ends: np.ndarray
    b_ends: np.ndarray

    def __add__(self, other: Tokens) -> Tokens:
        return Tokens(*map(np.concatenate, zip(self, other)))


class Groups(NamedTuple):
    """Tokens in groups, and how many of each tokenizer every group has."""

    a_ids: np.ndarray
    b_ids: np.ndarray
    a_counts: np.ndarray
    b_counts: np.ndarray

    def __add__(self, other: Groups) -> Groups:
        return Groups(*map(np.concatenate, zip(self, other)))

    @classmethod
    def one(cls, tokens: Tokens) -> Groups:
        return cls(tokens.a_ids, tokens.b_ids, np.array([len(tokens.a_ids)]), np.array([len(tokens.b_ids)]))


NO_TOKENS, NO_GROUPS = Tokens(*[np.empty(0, np.int64)] * 4), Groups(*[np.empty(0, np.int64)] * 4)


def shared_ends(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How many tokens of each tokenizer end up to each place where both have an end."""
    if not len(a_ends) or not len(b_ends):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    low = min(a_ends[0], b_ends[0])
    a_here, b_here = (np.zeros(max(a_ends[-1], b_ends[-1]) - low + 1, bool) for _ in range(2))
    a_here[a_ends - low] = b_here[b_ends - low] = True
    return np.flatnonzero(b_here[a_ends - low]) + 1, np.flatnonzero(a_here[b_ends - low]) + 1


@dataclass
class Fragment:
    """A stretch of both token sequences: open prefix, closed groups, open suffix.

    The prefix reaches up to the first cut, with it. A fragment without any cut is all
    prefix, and its ``groups`` and ``suffix`` are None.
    """

    prefix: Tokens
    groups: Groups | None = None
    suffix: Tokens | None = None

    @classmethod
    def of(cls, tokens: Tokens) -> Fragment:
        a, b = shared_ends(tokens.a_ends, tokens.b_ends)
        if not len(a):
            return cls(tokens)
        part = lambda i, j, k, n: Tokens(tokens.a_ids[i:j], tokens.b_ids[k:n], tokens.a_ends[i:j], tokens.b_ends[k:n])
        groups = Groups(tokens.a_ids[a[0]:a[-1]], tokens.b_ids[b[0]:b[-1]], np.diff(a), np.diff(b))
        return cls(part(0, a[0], 0, b[0]), groups, part(a[-1], None, b[-1], None))

    def __add__(self, other: Fragment) -> Fragment:
        # Cuts that neither fragment sees alone lie among the tokens that were open between them.
        middle = Fragment.of((self.prefix if self.groups is None else self.suffix) + other.prefix)
        if self.groups is None:
            prefix, groups = middle.prefix, middle.groups
        elif middle.groups is None:
            prefix, groups = self.prefix, self.groups
        else:
            prefix, groups = self.prefix, self.groups + Groups.one(middle.prefix) + middle.groups
        if other.groups is not None:
            return Fragment(prefix, groups + other.groups, other.suffix)
        return Fragment(prefix, groups, middle.prefix if self.groups is not None and middle.groups is None else middle.suffix)

    def whole(self) -> Groups:
        """All groups, if the fragment is a whole text: its start and end are cuts."""
        return NO_GROUPS if self.groups is None else Groups.one(self.prefix) + self.groups


class Tokenizers:
    """Tokenizer A, a byte-level BPE, and tokenizer B, a SentencePiece model."""

    def __init__(self, definition: str, model: bytes):
        self._a = BytePairs(*read_definition(definition), MOST_WORDS)
        own = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = [bytes([int(p[3:5], 16)]) if own.is_byte(i) else p.replace("▁", " ").encode()
                  for i, p in enumerate(map(own.id_to_piece, range(own.get_piece_size())))]
        self._table = UnitTable(lambda words: flat(own.encode(words, num_threads=1)), MOST_WORDS)
        self._b_bytes, self._b_ends = np.frombuffer(b"".join(pieces), np.uint8), np.cumsum([0, *map(len, pieces)])

    def _b_encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts (each without the one space before it) in a row, and how many each has."""
        words, bounds = split_words(texts, SPARE_SPACE, lambda text: [text])
        words, at = distinct(words)
        lists = self._table.lists(self._table.find(words)[at], bounds)
        return lists.flatten().to_numpy().astype(np.int64), pc.list_value_length(lists).to_numpy()

    def tokens(self, a_texts: pa.Array, b_texts: pa.Array) -> tuple[Tokens, np.ndarray, np.ndarray]:
        """Tokens of all texts, as if they were one, and how many of A and B each text has.

        Every text begins with a space. Texts that the tokens do not spell exactly have none.
        """
        a_lists = self._a.encode(a_texts)
        a_ids, a_sizes = a_lists.flatten().to_numpy().astype(np.int64), pc.list_value_length(a_lists).to_numpy()
        b_ids, b_sizes = self._b_encode(pc.utf8_slice_codeunits(b_texts, 1))
        spelt = self._a.decode(a_lists), self._spell(b_ids, b_sizes)
        exact = np.logical_and(*(pc.equal(own, text.cast(pa.binary())).to_numpy(zero_copy_only=False) for own, text in zip(spelt, (a_texts, b_texts))))
        a_ids, b_ids = a_ids[np.repeat(exact, a_sizes)], b_ids[np.repeat(exact, b_sizes)]
        tokens = Tokens(a_ids, b_ids, np.cumsum(self._a.lengths[a_ids]), np.cumsum(np.diff(self._b_ends)[b_ids]))
        return tokens, a_sizes * exact, b_sizes * exact

    def _spell(self, ids: np.ndarray, sizes: np.ndarray) -> pa.Array:
        data, offsets = runs(self._b_bytes, self._b_ends[ids], np.diff(self._b_ends)[ids])
        ends = offsets[np.concatenate([[0], np.cumsum(sizes)])]
        return pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(data)])


@lru_cache(1)
def tokenizers(definition: str, model: bytes) -> Tokenizers:
    """Both tokenizers, kept by a Python worker for all its tasks."""
    return Tokenizers(definition, model)


def _lists(values: np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32()), pa.array(values, pa.int32()))


def _chunks(text: str, size: int) -> Iterator[tuple[int, int, str, str]]:
    """Chunks of a text for both tokenizers: bytes before each, and the text itself.

    Each tokenizer is cut at its own first safe place after every ``size`` characters, so the
    two texts of a chunk may begin and end apart from each other.
    """
    def cuts(safe: re.Pattern) -> list[int]:
        found = [m.start() if (m := safe.search(text, at)) else len(text) for at in range(size, len(text), size)]
        return [0, *found, len(text)]

    a_at = b_at = 0
    a_cuts, b_cuts = cuts(WORD_START), cuts(PIECE_START)
    for a, a_end, b, b_end in zip(a_cuts, a_cuts[1:], b_cuts, b_cuts[1:]):
        yield a_at, b_at, text[a:a_end], text[b:b_end]
        a_at, b_at = a_at + len(text[a:a_end].encode()), b_at + len(text[b:b_end].encode())


FRAGMENT = ("row long, part int, doc_id long, exact boolean, cut boolean, " + ALIGNED
            + ", " + ", ".join(f"{side}_{name} array<long>" for side in ("prefix", "suffix") for name in Tokens._fields))


def _pack(row: int, part: int, doc_id: int | None, exact: bool, own: Fragment) -> dict:
    groups, suffix = own.groups or NO_GROUPS, own.suffix or NO_TOKENS
    return ({"row": row, "part": part, "doc_id": doc_id, "exact": exact, "cut": own.groups is not None}
            | groups._asdict() | {f"prefix_{k}": v for k, v in own.prefix._asdict().items()}
            | {f"suffix_{k}": v for k, v in suffix._asdict().items()})


def _unpack(row: dict) -> Fragment:
    pick = lambda kind, start: kind(*[row[start + f].values.to_numpy().astype(np.int64) for f in kind._fields])
    if not row["cut"].as_py():
        return Fragment(pick(Tokens, "prefix_"))
    return Fragment(pick(Tokens, "prefix_"), pick(Groups, ""), pick(Tokens, "suffix_"))


def _table(rows: list[dict]) -> pa.RecordBatch:
    schema = pa.schema([(n, {"long": pa.int64(), "int": pa.int32(), "boolean": pa.bool_(), "array<int>": pa.list_(pa.int32()),
                              "array<long>": pa.list_(pa.int64())}[t]) for n, t in (c.split(" ") for c in FRAGMENT.split(", "))])
    return pa.RecordBatch.from_pylist(rows, schema)


def _join(table: pa.Table) -> pa.Table:
    """Neighbouring fragments of one text as one."""
    rows = [{n: table.column(n)[i] for n in table.column_names} for i in np.argsort(table.column("part").to_numpy())]
    own = reduce(Fragment.__add__, map(_unpack, rows))
    first = {n: rows[0][n].as_py() for n in ("row", "part", "doc_id")}
    exact = all(r["exact"].as_py() for r in rows)
    return pa.Table.from_batches([_table([_pack(first["row"], first["part"] // FAN_IN, first["doc_id"], exact, own)])])


def align(docs: DataFrame, bpe_file: str, piece_file: str, chunk: int = CHUNK,
          then: Callable[[pa.RecordBatch], pa.RecordBatch] | None = None, schema: str = "doc_id long, " + ALIGNED) -> DataFrame:
    """(doc_id, a_ids, b_ids, a_counts, b_counts) for every row of ``docs`` (doc_id, text).

    A are the tokens of the byte-level BPE in ``bpe_file`` and B those of the SentencePiece
    model in ``piece_file``, both of the text with one space before it and without special
    tokens. Group after group, the counts say how many tokens of each belong to it.

    NULL and empty texts, and those that the tokens of A or B do not spell exactly, have
    no tokens. Repeated rows stay, other columns are ignored, an empty table gives an empty
    one. Texts of more than ``chunk`` characters are shared out over tasks.

    ``then`` turns each batch of this result into one of ``schema`` before it leaves the
    worker, for results that need not carry all tokens along, such as ``summary``.
    """
    with open(bpe_file, encoding="utf-8") as a, open(piece_file, "rb") as b:
        files = a.read(), b.read()

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = tokenizers(*files)
        for batch in parts(batches, 1, BATCH_BYTES):
            texts = pc.fill_null(batch.column(1), "")
            texts = pc.if_else(pc.equal(texts, ""), "", pc.binary_join_element_wise(" ", texts, ""))
            tokens, a_sizes, b_sizes = own.tokens(texts, texts)
            a, b = shared_ends(tokens.a_ends, tokens.b_ends)
            # Texts end at cuts, so each has the groups up to its last token.
            ends = np.searchsorted(a, np.concatenate([[0], np.cumsum(a_sizes)]), "right")
            counts = [_lists(np.diff(x, prepend=0), np.diff(ends)) for x in (a, b)]
            yield then(pa.RecordBatch.from_arrays([batch.column(0), _lists(tokens.a_ids, a_sizes), _lists(tokens.b_ids, b_sizes), *counts],
                                                  ["doc_id", *Groups._fields]))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, doc_id, text in zip(*(c.to_pylist() for c in batch.columns)):
                for part, own in enumerate(_chunks(" " + text, chunk)):
                    yield pa.RecordBatch.from_pylist([dict(zip(cut_names, (row, part, doc_id, *own)))], pa.schema(
                        list(zip(cut_names, (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string())))))

    def fragments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = tokenizers(*files)
        for batch in batches:
            for at in range(len(batch)):
                row, part, doc_id, a_at, b_at, _, _ = (c[at].as_py() for c in batch.columns)
                texts = [batch.column(c).slice(at, 1) for c in (5, 6)]
                tokens, a_sizes, b_sizes = own.tokens(*texts)
                exact = all(bool(n) == bool(text[0].as_py()) for n, text in zip((a_sizes[0], b_sizes[0]), texts))
                tokens = tokens._replace(a_ends=tokens.a_ends + a_at, b_ends=tokens.b_ends + b_at)
                yield _table([_pack(row, part, doc_id, exact, Fragment.of(tokens))])

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(len(batch)):
                row = {n: batch.column(n)[at] for n in batch.schema.names}
                groups = _unpack(row).whole() if row["exact"].as_py() else NO_GROUPS
                yield then(pa.RecordBatch.from_arrays([batch.column("doc_id").slice(at, 1), *[_lists(v, [len(v)]) for v in groups]],
                                                      ["doc_id", *Groups._fields]))

    then = then or (lambda batch: batch)
    storage_root(docs.sparkSession)
    cut_names = ("row", "part", "doc_id", "a_at", "b_at", "a_text", "b_text")
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    long = F.coalesce(F.char_length("text") > chunk, F.lit(False))
    short = rows.where(~long).mapInArrow(whole, schema)
    pieces = (rows.where(long).select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
              .mapInArrow(cut, "row long, part int, doc_id long, a_at long, b_at long, a_text string, b_text string")).checkpoint()
    most = pieces.agg(F.max("part")).first()[0]
    if most is None:
        return short
    found = pieces.repartition("row", "part").mapInArrow(fragments, FRAGMENT)
    while most > 0:
        found = found.groupBy("row", F.expr(f"part div {FAN_IN}")).applyInArrow(_join, FRAGMENT)
        most //= FAN_IN
    # Stored here, so that no task needs workers for joining and for unpacking at once.
    return short.unionByName(found.checkpoint().mapInArrow(finish, schema))


SUMMARY = "doc_id long, n_a long, n_b long, groups_sha256 string, a_last array<int>, b_last array<int>"
_NUMBERS = [f"{i},".encode() for i in range(1 << 17)]
NUMBER_TEXT, NUMBER_ENDS = np.frombuffer(b"".join(_NUMBERS), np.uint8), np.cumsum([0, *map(len, _NUMBERS)])


def summary(batch: pa.RecordBatch) -> pa.RecordBatch:
    """(doc_id, n_a, n_b, groups_sha256, a_last, b_last) of aligned texts; ``SUMMARY`` is the schema.

    The digest covers all groups as text: decimal ids of A and B with commas, '|' between A
    and B and ';' between groups. Texts without tokens have '' instead. The last two columns
    are the linked tokens of each group, those that end together at its end.
    """
    (a, b, a_counts, b_counts), many = (c.flatten().to_numpy() for c in batch.columns[1:]), batch.column(3)
    a_ends, b_ends = np.cumsum(a_counts), np.cumsum(b_counts)
    # All ids in the order of the text: the groups' A tokens, each followed by its B tokens.
    ids = np.empty(len(a) + len(b), np.int64)
    ids[np.arange(len(a)) + np.repeat(b_ends - b_counts, a_counts)] = a
    ids[np.arange(len(b)) + np.repeat(a_ends, b_counts)] = b
    text, offsets = runs(NUMBER_TEXT, NUMBER_ENDS[ids], np.diff(NUMBER_ENDS)[ids])
    text[offsets[a_ends + b_ends - b_counts] - 1] = ord("|")
    text[offsets[a_ends + b_ends] - 1] = ord(";")
    groups = np.concatenate([[0], np.cumsum(pc.list_value_length(many).to_numpy())])
    ends = offsets[np.concatenate([[0], a_ends + b_ends])[groups]]
    digests = [sha256(text[i:j - 1]).hexdigest() if j > i else "" for i, j in zip(ends, ends[1:])]
    sizes = [pc.list_value_length(batch.column(c)).cast(pa.int64()) for c in (1, 2)]
    last = [_lists(x[end - 1], np.diff(groups)) for x, end in ((a, a_ends), (b, b_ends))]
    return pa.RecordBatch.from_arrays([batch.column(0), *sizes, pa.array(digests, pa.string()), *last], [c.split()[0] for c in SUMMARY.split(", ")])


def link_counts(summaries: DataFrame) -> DataFrame:
    """(a, b, links): how often each token of A is linked with each of B.

    Of two linked tokens one ends with the bytes of the other. So however large the corpus,
    there are at most as many rows as both vocabularies together have bytes.
    """
    links = summaries.select(F.explode(F.arrays_zip(F.col("a_last").alias("a"), F.col("b_last").alias("b"))).alias("link"))
    return links.groupBy("link.a", "link.b").agg(F.count(F.lit(1)).alias("links"))


def score_links(summaries: DataFrame, counts: DataFrame) -> DataFrame:
    """(doc_id, n_a, n_b, n_links, n_best, count_sum, groups_sha256) for every row of ``summaries``.

    ``count_sum`` adds up the counts of a text's links, and ``n_best`` says how many of them
    are the most frequent link of their token of B, ties included. ``summaries`` has a
    column ``row`` besides, which tells its rows apart. All of ``counts``, which both vocabularies bound,
    goes to each executor.
    """
    most = counts.groupBy("b").agg(F.max("links").alias("most"))
    known = counts.join(most, "b").select("a", "b", "links", (F.col("links") == F.col("most")).cast("long").alias("best"))
    links = summaries.select("row", F.explode(F.arrays_zip(F.col("a_last").alias("a"), F.col("b_last").alias("b"))).alias("link")).select("row", "link.*")
    scores = links.join(F.broadcast(known), ["a", "b"]).groupBy("row").agg(
        F.count(F.lit(1)).alias("n_links"), F.sum("best").alias("n_best"), F.sum("links").alias("count_sum"))
    number = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_links", "n_best", "count_sum")]
    return summaries.drop("a_last", "b_last").join(scores, "row", "left").select("doc_id", "n_a", "n_b", *number, "groups_sha256")
