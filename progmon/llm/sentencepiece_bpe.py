"""Exact SentencePiece encoding by backtracking over longest matches, and decoding.

A BPE encoding is the only sequence of pieces in which every two neighbours stay as they
are when their joined text is merged anew. So a word is encoded without a merge queue: an
Aho-Corasick pass finds the longest piece at each place, a piece is taken if it is
compatible with the one before it, shorter pieces are tried next, and places from which no
sequence reached the end are marked in a bitfield and never tried again. Compatibility is
tested once for each pair, by merging its text.

Only BPE models are supported whose text is not rewritten (identity normalisation, a
space before the text) and whose pieces have spaces at their start only.
"""

from __future__ import annotations

import codecs
import re
from collections.abc import Iterator, Sequence
from functools import lru_cache
from heapq import heapify, heappop, heappush

import ahocorasick
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from progmon.llm.units import UnitTable, distinct, flat, parts, split_words

SPACE = "▁"
SPACED = re.compile(" *[^ ]+| +")
ODD_SPACE = "^$|^ |  | $"
BATCH_ROWS = 500
MOST_WORDS = 400_000

codecs.register_error("each-byte", lambda e: ("�" * (e.end - e.start), e.end))


class PieceModel:
    """Encoder and decoder of one model, given as the bytes of its file."""

    def __init__(self, model: bytes):
        own = sentencepiece.SentencePieceProcessor(model_proto=model)
        self._bytes, self._score, self._id, self._text = [0] * 256, {}, {}, []
        for i in range(own.get_piece_size()):
            piece = own.id_to_piece(i)
            if own.is_byte(i):
                self._bytes[int(piece[3:5], 16)] = i
                self._text.append(bytes([int(piece[3:5], 16)]))
            elif own.is_control(i) or own.is_unknown(i):
                self._text.append(b"" if own.is_control(i) else " ⁇ ".encode())
            else:
                if SPACE in piece.lstrip(SPACE):
                    raise ValueError(f"piece {i} has a space after its start")
                self._id[piece], self._score[piece] = i, own.get_score(i)
                self._text.append(piece.replace(SPACE, " ").encode())
        self._compatible: dict[tuple[str, str], bool] = {}
        self._matches, self._shorter = ahocorasick.Automaton(), {}
        whole = {p for p in self._id if self.merge(p) == [p]}
        for piece in whole:
            if len(piece) > 1:
                self._matches.add_word(piece, (len(piece) - 1, piece))
            self._shorter[piece] = next((piece[:n] for n in range(len(piece) - 1, 0, -1) if piece[:n] in whole), None)
        self._matches.make_automaton()

    def merge(self, text: str) -> list[str]:
        """Join the neighbours with the best score, the leftmost first, until none can be joined."""
        parts: list[str | None] = list(text)
        after, before = list(range(1, len(parts) + 1)), list(range(-1, len(parts) - 1))
        score = self._score
        queue = [(-score[p], i, p) for i, p in enumerate(map(str.__add__, text, text[1:])) if p in score]
        heapify(queue)
        while queue:
            _, left, joined = heappop(queue)
            right = after[left]
            if parts[left] is None or right >= len(parts) or parts[left] + parts[right] != joined:
                continue
            parts[left], parts[right], after[left] = joined, None, after[right]
            if after[left] < len(parts):
                before[after[left]] = left
                if (p := joined + parts[after[left]]) in score:
                    heappush(queue, (-score[p], left, p))
            if before[left] >= 0 and (p := parts[before[left]] + joined) in score:
                heappush(queue, (-score[p], before[left], p))
        return [p for p in parts if p is not None]

    def compatible(self, left: str, right: str) -> bool:
        known = self._compatible.get((left, right))
        if known is None:
            if len(self._compatible) > 250_000:
                self._compatible.clear()
            known = self._compatible[left, right] = self.merge(left + right) == [left, right]
        return known

    def pieces(self, text: str) -> list[str]:
        """Pieces of ``text`` (spaces already replaced); characters without a piece stay single."""
        if SPACE * 2 in text:  # pieces of spaces alone share one score, so their order of merging counts
            return self.merge(text)
        longest: list[str | None] = [None] * (len(text) + 1)
        for end, (before, piece) in self._matches.iter(text):
            longest[end - before] = piece
        taken: list[str] = []
        failed, at, piece = bytearray(len(text) + 1), 0, longest[0] or text[:1]
        while at < len(text):
            while piece and (failed[at + len(piece)] or taken and not self.compatible(taken[-1], piece)):
                piece = self._shorter.get(piece)
            if piece:
                taken.append(piece)
                at += len(piece)
                piece = longest[at] or text[at:at + 1]
            else:
                failed[at] = 1
                piece = taken.pop()
                at -= len(piece)
        return taken

    def encode(self, text: str) -> list[int]:
        """Ids of a text that begins with the space put before it."""
        ids: list[int] = []
        for piece in self.pieces(text.replace(" ", SPACE)):
            known = self._id.get(piece)
            ids += [known] if known is not None else [self._bytes[b] for b in piece.encode()]
        return ids

    def decode(self, ids: Sequence[int]) -> str:
        """Text of ids; bytes that form no character become one replacement mark each."""
        text = b"".join(map(self._text.__getitem__, ids))
        spaced = len(ids) > 0 and ids[0] not in self._bytes
        return (text.removeprefix(b" ") if spaced else text).decode("utf-8", "each-byte")


@lru_cache(1)
def piece_model(model: bytes, most_words: int = MOST_WORDS) -> tuple[PieceModel, UnitTable]:
    """The model and the words it has met, one for all tasks that a Python worker runs."""
    own = PieceModel(model)
    return own, UnitTable(lambda words: flat([own.encode(" " + word) for word in words]), most_words)


def _words(text: str) -> list[str]:
    """Parts of a text that are encoded alone, each without the one space before it."""
    return [word[1:] for word in SPACED.findall(" " + text)] if text else []


def encode(docs: DataFrame, model_file: str, most_words: int = MOST_WORDS) -> DataFrame:
    """(doc_id, ids array<int>) for every row of ``docs`` (doc_id, text).

    The ids are those of the sentencepiece library without begin or end ids. NULL and
    empty texts have no ids; other columns are ignored and repeated rows stay. A Python
    worker remembers ``most_words`` words; fewer take less memory and more time.
    """
    with open(model_file, "rb") as file:
        model = file.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _, table = piece_model(model, most_words)
        for batch in parts(batches, 1):
            texts = pc.replace_substring(pc.fill_null(batch.column(1), ""), SPACE, " ")
            words, bounds = split_words(texts, ODD_SPACE, _words)
            words, at = distinct(words)
            yield pa.RecordBatch.from_arrays([batch.column(0), table.lists(table.find(words)[at], bounds)], ["doc_id", "ids"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(run, "doc_id long, ids array<int>")


def decode(encoded: DataFrame, model_file: str) -> DataFrame:
    """(doc_id, ids, text) for every row of ``encoded`` (doc_id, ids); NULL ids give ''."""
    with open(model_file, "rb") as file:
        model = file.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, _ = piece_model(model)
        for batch in batches:
            for at in range(0, len(batch), BATCH_ROWS):
                part = batch.slice(at, BATCH_ROWS)
                texts = [own.decode(ids.values.to_numpy(zero_copy_only=False) if ids.is_valid else ())
                         for ids in part.column(1)]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], ["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids array<int>, text string")
