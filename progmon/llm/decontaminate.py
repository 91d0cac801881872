"""Benchmark passages in training documents, found with a generalised suffix automaton.

The automaton accepts every run of words of every benchmark item. Each document is
streamed through it word by word while the length of the longest match that ends at the
word is tracked. A match of ``window`` words or more makes all its words hits; an item
shorter than that counts where the whole of it stands.

Items go to the tasks as automata of bounded size: a benchmark with more words than
``shard_words`` is cut into several, every document is streamed through each of them, and
the hits are merged by row.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from progmon.llm.words import words_of
from progmon.plans.storage import storage_root

WINDOW = 13
SHARD_WORDS = 1_000_000
SPANS = "array<struct<start:int,end:int>>"


class ItemAutomaton:
    """Suffix automaton over the word sequences of several items."""

    def __init__(self, items: Iterable[tuple[int | str, list[bytes]]], window: int = WINDOW):
        self.window = window
        self.next: list[dict[bytes, int]] = [{}]
        self.link, self.length, self._own = [-1], [0], [set()]
        shorter = []
        for item, words in items:
            state = 0
            for word in words:
                state = self._extend(state, word)
                self._own[state].add(item)
            if 0 < len(words) < window:
                shorter.append((item, words))
        # States above each state, by its suffix link, hold the shorter suffixes.
        self._below: list[list[int]] = [[] for _ in self.link]
        for state, link in enumerate(self.link[1:], 1):
            self._below[link].append(state)
        self._items: dict[int, frozenset] = {}
        self.whole: dict[int, list[tuple[int, int | str]]] = {}
        for item, words in shorter:
            state = 0
            for word in words:
                state = self.next[state][word]
            self.whole.setdefault(state, []).append((len(words), item))
        #: The nearest state, from each one upwards, at which a short item ends.
        self.short: list[int] = [-1] * len(self.link)
        if self.whole:
            for state in sorted(range(len(self.link)), key=self.length.__getitem__):
                above = self.link[state]
                self.short[state] = state if state in self.whole else self.short[above] if above >= 0 else -1

    def _new(self, length: int, link: int, following: dict[bytes, int]) -> int:
        self.next.append(following)
        self.length.append(length)
        self.link.append(link)
        self._own.append(set())
        return len(self.next) - 1

    def _extend(self, last: int, word: bytes) -> int:
        """Add ``word`` after the state of an item's words so far; the state that follows."""
        known = self.next[last].get(word)
        if known is not None:
            return known if self.length[known] == self.length[last] + 1 else self._split(last, word, known)
        state, at = self._new(self.length[last] + 1, 0, {}), last
        while at >= 0 and word not in self.next[at]:
            self.next[at][word] = state
            at = self.link[at]
        if at >= 0:
            known = self.next[at][word]
            self.link[state] = known if self.length[known] == self.length[at] + 1 else self._split(at, word, known)
        return state

    def _split(self, at: int, word: bytes, known: int) -> int:
        """Give the shorter strings of a state one of their own."""
        copy = self._new(self.length[at] + 1, self.link[known], dict(self.next[known]))
        self.link[known] = copy
        while at >= 0 and self.next[at].get(word) == known:
            self.next[at][word] = copy
            at = self.link[at]
        return copy

    def _items_with(self, state: int) -> frozenset:
        """Items in which the strings of a state occur."""
        if state not in self._items:
            found, todo = set(), [state]
            while todo:
                at = todo.pop()
                found |= self._own[at]
                todo += self._below[at]
            self._items[state] = frozenset(found)
        return self._items[state]

    def scan(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set]:
        """Hit spans of ``words`` (start, end after the last word) and the items found."""
        following, link, length, short, window = self.next, self.link, self.length, self.short, self.window
        spans: list[tuple[int, int]] = []
        items: set = set()
        state = matched = 0
        for end, word in enumerate(words, 1):
            to = following[state].get(word)
            if to is None:
                while to is None and state:
                    state = link[state]
                    to = following[state].get(word)
                if to is None:
                    matched = 0
                    continue
                matched = length[state]
            state = to
            matched += 1
            hit = matched if matched >= window else 0
            if hit:
                at = state
                while length[link[at]] >= window:
                    at = link[at]
                items |= self._items_with(at)
            at = short[state]
            while at >= 0:
                for size, item in self.whole[at]:
                    if size <= matched:
                        hit = max(hit, size)
                        items.add(item)
                at = short[link[at]]
            if hit:
                start = end - hit
                while spans and spans[-1][1] >= start:
                    start = min(start, spans.pop()[0])
                spans.append((start, end))
        return spans, items


def _shards(benchmark: DataFrame, shard_words: int) -> Iterator[list[tuple[int | str, list[bytes]]]]:
    """Items in groups of bounded size; equal texts are not told apart by the automaton."""
    shard, size = [], 0
    for item, text in benchmark.toLocalIterator():
        words = words_of(text)
        if item is None or not words:
            continue
        if shard and size + len(words) > shard_words:
            yield shard
            shard, size = [], 0
        shard.append((item, words))
        size += len(words)
    yield shard


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW,
                   shard_words: int = SHARD_WORDS) -> DataFrame:
    """(doc_id, n_words, spans, items) for every row of ``docs`` (doc_id, text).

    ``benchmark`` has item_id and text. ``spans`` are the hit words, in order and apart
    (start and the word after the end, counted from 0); ``items`` are the ids, as strings,
    of the items found. NULL and blank texts have no words; items without id or words
    match nothing; other columns are ignored. Rows with equal doc_id, or none, stay apart. If
    the benchmark needs more than one shard, the documents are stored once with a row number,
    by which the hits are merged.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"),
                       F.monotonically_increasing_id().alias("row"))
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), F.col("text").cast("string").alias("text"))

    def scanned(rows: DataFrame, shard: list[tuple[int | str, list[bytes]]]) -> DataFrame:
        shared = spark.sparkContext.broadcast(shard)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            automaton = ItemAutomaton(shared.value, window)
            for batch in batches:
                sizes, spans, found = [], [], []
                for text in batch.column(1):
                    words = words_of(text.as_py())
                    hits, names = automaton.scan(words)
                    sizes.append(len(words))
                    spans.append([{"start": a, "end": b} for a, b in hits])
                    found.append(sorted(names))
                span = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(2), batch.column(0), pa.array(sizes, pa.int64()), pa.array(spans, span),
                     pa.array(found, pa.list_(pa.string()))], ["row", "doc_id", "n_words", "spans", "items"])

        return rows.mapInArrow(run, f"row long, doc_id long, n_words long, spans {SPANS}, items array<string>")

    shards = _shards(items, shard_words)
    first, second = next(shards), next(shards, None)
    if second is None:
        return scanned(rows, first).drop("row")
    storage_root(spark)
    stored = rows.checkpoint()
    every = scanned(stored, first)
    for shard in chain([second], shards):
        every = every.unionByName(scanned(stored, shard))
    merged = (every.groupBy("row", "doc_id", "n_words")
              .agg(F.array_sort(F.flatten(F.collect_list("spans"))).alias("spans"),
                   F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items")))
    return merged.drop("row").withColumn("spans", _joined("spans"))


def _joined(spans: str) -> F.Column:
    """Sorted spans with those that overlap or touch made one."""
    empty = F.array().cast(SPANS)
    return F.aggregate(spans, empty, lambda done, s: F.when(
        (F.size(done) > 0) & (F.element_at(done, -1)["end"] >= s["start"]),
        F.concat(F.slice(done, 1, F.size(done) - 1), F.array(F.struct(
            F.element_at(done, -1)["start"].alias("start"),
            F.greatest(F.element_at(done, -1)["end"], s["end"]).alias("end")))))
        .otherwise(F.concat(done, F.array(s))))


def contamination(hits: DataFrame) -> DataFrame:
    """Judge ``benchmark_hits``: contaminated if at least one word in twenty is a hit.

    Adds n_hit (words hit), n_items and contaminated to doc_id, n_words, spans and items.
    """
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return (hits.withColumn("n_hit", n_hit).withColumn("n_items", F.size("items").cast("long"))
            .withColumn("contaminated", (F.col("n_hit") > 0) & (F.col("n_hit") * 20 >= F.col("n_words"))))
