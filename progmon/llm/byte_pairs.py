"""Exact byte-level BPE by segment trees over the bytes of a text, and decoding.

The split pattern cuts a text into pieces. Each piece has a segment tree over its byte
positions whose nodes hold the lowest rank of any pair of neighbouring tokens below them,
the leftmost first. The root names the next merge, which changes three leaves (the pair
itself, the one before it and the token that is gone) and the nodes above them. The trees
of all new pieces of a batch are worked on together, one merge in each tree at a time.
"""

from __future__ import annotations

import json
import re
from base64 import b64decode
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from progmon.llm.units import UnitTable, distinct, parts, runs, split_words

# The split pattern of the rank files, in the dialects of two libraries. White space is what Unicode calls so.
TIKTOKEN_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
SPACE = r"\p{White_Space}"
PATTERN = rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{SPACE}\p{{L}}\p{{N}}]+|{SPACE}+(?![^{SPACE}])|{SPACE}+"

NEVER = np.iinfo(np.int64).max
TREE_BYTES = 1 << 15
# In Arrow's dialect: spaces before other white space or the end, and words that begin with a space.
MIXED_SPACE = r" ([\s\pZ\x0b\x1c-\x1f\x{85}]|$)"
JOINED = r"^ [^\s\pZ\x0b\x1c-\x1f\x{85}]"
WORD_START = re.compile(r" (?=\S)")


class BytePairs:
    """Tokens by rank: token ``i`` is the bytes ``tokens[i]``, and lower ranks merge first.

    Any two neighbours that make up a token may merge, and a piece that is a token stays
    whole. With ``merges``, a list of such pairs, only those merge, also within tokens.
    ``most_words`` words are remembered with their ids.
    """

    def __init__(self, tokens: list[bytes], merges: list[tuple[bytes, bytes]] | None = None, most_words: int = 300_000):
        rank = {token: i for i, token in enumerate(tokens)}
        allowed = None if merges is None else set(merges)
        self._first = np.array([rank[bytes([b])] for b in range(256)])
        self._many = len(tokens)
        pairs, self._touching, self._bytewise = [], np.zeros(1 << 16, bool), np.full(1 << 16, NEVER)
        for token, joined in rank.items():
            for cut in range(1, len(token)):
                self._touching[token[cut - 1] << 8 | token[cut]] = True
                left, right = rank.get(token[:cut]), rank.get(token[cut:])
                if left is not None and right is not None and (allowed is None or (token[:cut], token[cut:]) in allowed):
                    pairs.append((left * self._many + right, joined))
            if len(token) == 2 and (allowed is None or (token[:1], token[1:]) in allowed):
                self._bytewise[token[0] << 8 | token[1]] = joined
        pairs.append((NEVER, 0))
        self._pair, self._joined = np.array(sorted(pairs)).T.copy()
        self._bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self._ends = np.cumsum([0, *map(len, tokens)])
        self.lengths = np.diff(self._ends)
        self._pattern = regex.compile(PATTERN)
        whole, self._whole = {t.decode(): i for t, i in rank.items() if _is_text(t)}, {}
        if merges is not None:
            ids, starts = self._tokens(list(whole))
            whole = {t: i for (t, i), at, n in zip(whole.items(), starts, np.diff(starts)) if n == 1 and ids[at] == i}
        self._whole = whole
        self._table = UnitTable(self._encode, most_words)

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each joined pair; ``NEVER`` if it is no token or a side is missing (-1)."""
        wanted = left * self._many + right
        at = np.searchsorted(self._pair, wanted)
        return np.where((self._pair[at] == wanted) & (left >= 0) & (right >= 0), self._joined[at], NEVER)

    def _merge(self, tokens: np.ndarray, ranks: np.ndarray) -> np.ndarray:
        """Merge each row of byte tokens (-1 past its end), given the ranks of all pairs in it.

        Tokens that are gone become -1.
        """
        rows, width = tokens.shape
        # Neighbours and tokens have a spare place at each end, so that every token has both.
        own = np.full((rows, width + 2), -1)
        own[:, 1:-1] = tokens
        after, before = (np.tile(np.arange(width + 2) + step, (rows, 1)) for step in (1, -1))
        tree = np.full((rows, 2 * width), NEVER)
        tree[:, width:] = np.where(ranks < NEVER, ranks * width + np.arange(width), NEVER)
        level = width
        while level > 1:
            level //= 2
            tree[:, level:2 * level] = np.minimum(tree[:, 2 * level:4 * level:2], tree[:, 2 * level + 1:4 * level:2])
        own, after, before, tree = (a.ravel() for a in (own, after, before, tree))
        live = np.arange(rows)
        while True:
            best = tree[live * 2 * width + 1]
            live, best = live[best < NEVER], best[best < NEVER]
            if not len(live):
                return own.reshape(rows, width + 2)[:, 1:-1]
            base = live * (width + 2)
            at = best % width + 1
            gone = after[base + at]
            right, left = after[base + gone], before[base + at]
            joined = best // width
            own[base + at], own[base + gone] = joined, -1
            after[base + at], before[base + np.minimum(right, width + 1)] = right, at
            ranks = self._ranks(np.concatenate([own[base + left], joined]), np.concatenate([joined, own[base + np.minimum(right, width + 1)]]))
            place = np.concatenate([left, at]) - 1
            keys = np.where(ranks < NEVER, ranks * width + place, NEVER)
            # A token at the start has no pair before it: its missing left neighbour is at place -1.
            trees = live * 2 * width
            node = np.concatenate([np.where(left > 0, left - 1, gone - 1), at - 1, gone - 1]) + width
            trees = np.concatenate([trees, trees, trees])
            tree[trees + node] = np.concatenate([np.where(left > 0, keys[:len(live)], NEVER), keys[len(live):], np.full(len(live), NEVER)])
            while node[0] > 1:
                tree[trees + node // 2] = np.minimum(tree[trees + node], tree[trees + (node ^ 1)])
                node //= 2

    def _tokens(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all pieces in a row, and where in it each piece begins (and the last ends)."""
        data = np.frombuffer("".join(pieces).encode(), np.uint8)
        starts = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))[np.cumsum([0, *map(len, pieces)])]
        found = np.full(len(data) + 1, -1)
        whole = np.fromiter((self._whole.get(p, -1) for p in pieces), np.int64, len(pieces))
        found[starts[:-1]] = whole
        # Between two bytes that touch in no token nothing is ever merged, so a tree may end there.
        cut, ranks = np.ones(len(data) + 1, bool), np.full(len(data) + 1, NEVER)
        both = data[:-1].astype(np.int32) << 8 | data[1:]
        cut[1:-1], ranks[:-2] = ~self._touching[both], self._bytewise[both]
        cut[starts] = True
        ranks[np.flatnonzero(cut)[1:] - 1] = NEVER
        merged = np.repeat(whole < 0, np.diff(starts))
        begin = np.flatnonzero(cut)
        begin, length = begin[:-1], np.diff(begin)
        begin, length = begin[merged[begin]], length[merged[begin]]
        width = 1
        while len(begin):
            fit = length <= width
            places = begin[fit, None] + np.arange(width)
            inside = np.arange(width) < length[fit, None]
            places[~inside] = len(data)
            tokens = np.where(inside, self._first[np.append(data, 0)[places]], -1)
            step = max(1, TREE_BYTES // width)  # trees that are worked on together stay in the processor's cache
            for at in range(0, len(tokens) if width > 1 else 0, step):
                tokens[at:at + step] = self._merge(tokens[at:at + step], ranks[places[at:at + step]])
            found[places] = tokens
            begin, length, width = begin[~fit], length[~fit], width * 2
        found[-1] = -1
        kept = found >= 0
        return found[kept], np.concatenate([[0], np.cumsum(kept)])[starts]

    def _encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words in a row, and how many each has."""
        # Before a space with a character after it there is always a cut, so such words are split in one go.
        joined = pc.match_substring_regex(pa.array(words, pa.string()), JOINED).to_numpy(zero_copy_only=False)
        order, alone = np.argsort(joined, kind="stable"), len(words) - joined.sum()
        words = [words[i] for i in order]
        pieces = [p for w in words[:alone] for p in self._pattern.findall(w)] + self._pattern.findall("".join(words[alone:]))
        ids, starts = self._tokens(pieces)
        cuts = starts[np.searchsorted(np.cumsum([0, *map(len, pieces)]), np.cumsum([0, *map(len, words)]))]
        back = np.argsort(order)
        return runs(ids, cuts[:-1][back], np.diff(cuts)[back])[0].astype(np.int32), np.diff(cuts)[back]

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Ids of each text."""
        return text_ids(self._table, texts, MIXED_SPACE, WORD_START.split)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Bytes of each list of ids."""
        own, ends = ids.flatten().to_numpy(), np.concatenate([[0], np.cumsum(pc.fill_null(pc.list_value_length(ids), 0).to_numpy())])
        data, offsets = runs(self._bytes, self._ends[own], self._ends[own + 1] - self._ends[own])
        return pa.Array.from_buffers(pa.binary(), len(ids), [None, pa.py_buffer(offsets[ends].astype(np.int32)), pa.py_buffer(data)])


def text_ids(table: UnitTable, texts: pa.Array, apart: str, split: Callable[[str], list[str]]) -> pa.ListArray:
    """Ids of each text from those of its words; see ``split_words`` for the last two arguments."""
    words, bounds = split_words(pc.fill_null(texts, ""), apart, split)
    # A word begins with the space before it, but for the first of a text.
    first, first_at = distinct(words.take(pa.array(bounds[:-1])))
    every, at = distinct(words)
    places = table.find([" " + w for w in every])[at]
    places[bounds[:-1]] = table.find(first)[first_at]
    return table.lists(places, bounds)


def read_definition(definition: str) -> tuple[list[bytes], list[tuple[bytes, bytes]]]:
    """Tokens and merges of a byte-level BPE in the JSON format of the tokenizers library."""
    model = json.loads(definition)["model"]
    # Printable characters of Latin-1 stand for their own bytes, those from 256 on for all others in order.
    own = [b for b in range(256) if 33 <= b <= 126 or 161 <= b != 173]
    sign = {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(sorted({*range(256)} - {*own}))}
    text = lambda token: bytes(map(sign.__getitem__, token))
    merges = [tuple(map(text, m.split(" ") if isinstance(m, str) else m)) for m in model["merges"]]
    tokens = [text(t) for t in sorted(model["vocab"], key=model["vocab"].get)]
    if tokens[256:] != [left + right for left, right in merges]:
        raise ValueError("the ids of this tokenizer are not in the order of its merges")
    return tokens, merges


@lru_cache(2)
def byte_pairs(ranks: bytes) -> BytePairs:
    """The tokens of a rank file, kept by a Python worker for all its tasks."""
    lines = map(bytes.split, ranks.splitlines())
    own = {int(rank): b64decode(token) for token, rank in lines}
    return BytePairs([own[i] for i in range(len(own))])


def encode(docs: DataFrame, ranks_file: str) -> DataFrame:
    """(doc_id, ids array<int>) for every row of ``docs`` (doc_id, text).

    The ids are those of the tiktoken library without special tokens. NULL and empty texts
    have no ids, repeated rows stay, other columns are ignored, and an empty table gives an
    empty one.
    """
    with open(ranks_file, "rb") as file:
        ranks = file.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = byte_pairs(ranks)
        for batch in parts(batches, 1):
            yield pa.RecordBatch.from_arrays([batch.column(0), own.encode(batch.column(1))], ["doc_id", "ids"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(run, "doc_id long, ids array<int>")


def round_trip(docs: DataFrame, ranks_file: str) -> DataFrame:
    """(doc_id, ids, bytes) for every row of ``docs``, as ``encode`` and then ``decode`` give them.

    Both are done in one pass, so the ids need not leave the worker in between.
    """
    with open(ranks_file, "rb") as file:
        ranks = file.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = byte_pairs(ranks)
        for batch in parts(batches, 1):
            ids = own.encode(batch.column(1))
            yield pa.RecordBatch.from_arrays([batch.column(0), ids, own.decode(ids)], ["doc_id", "ids", "bytes"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(run, "doc_id long, ids array<int>, bytes binary")


def decode(encoded: DataFrame, ranks_file: str) -> DataFrame:
    """(doc_id, ids, bytes) for every row of ``encoded`` (doc_id, ids); NULL ids give no bytes."""
    with open(ranks_file, "rb") as file:
        ranks = file.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = byte_pairs(ranks)
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, own.decode(batch.column(1))], ["doc_id", "ids", "bytes"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids array<int>, bytes binary")


def _is_text(token: bytes) -> bool:
    return token.decode("utf-8", "ignore").encode() == token
