"""Token ids of many texts from the ids of their words, which a worker remembers.

Tokenizers whose tokens never reach over the start of a word can encode each distinct word
once. Arrow finds the distinct words of a batch, so only those pass through Python, and the
ids of whole texts are then put together with array operations.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BATCH_BYTES = 6 << 20
LONGEST = 40
RUNS = 1 << 15


def parts(batches: Iterable[pa.RecordBatch], column: int, most: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most so many bytes of text in a column, or of one row.

    After the last one, memory that is no longer used goes back to the machine.
    """
    for batch in batches:
        size = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(), dtype=np.int64)
        at = 0
        while at < len(batch):
            end = max(at + 1, int(np.searchsorted(size, (size[at - 1] if at else 0) + most, "right")))
            yield batch.slice(at, end - at)
            at = end
    # The worker stays for later tasks, and Arrow would keep what this one needed.
    batch = None
    pa.default_memory_pool().release_unused()


def runs(values: np.ndarray, begin: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The runs of ``values`` one after another, and the offset of each (and of the end)."""
    offsets = np.concatenate([[0], np.cumsum(length)])
    found, shift = np.empty(offsets[-1], values.dtype), begin - offsets[:-1]
    for at in range(0, len(length), RUNS):  # a part at a time, since places take eight bytes each
        start, end = offsets[at], offsets[min(at + RUNS, len(length))]
        found[start:end] = values[np.repeat(shift[at:at + RUNS], length[at:at + RUNS]) + np.arange(start, end)]
    return found, offsets


def flat(lists: Sequence[Sequence[int]]) -> tuple[np.ndarray, np.ndarray]:
    """All numbers in a row, and how many each list has."""
    sizes = np.fromiter(map(len, lists), np.int64, len(lists))
    return np.fromiter(chain.from_iterable(lists), np.int32, sizes.sum()), sizes


class UnitTable:
    """Words and their ids, got from ``encode`` as ``flat`` gives them.

    It remembers up to ``most`` words and then forgets those not met again since it last
    did so. Words of more than ``LONGEST`` characters are never kept, such as whole texts in
    scripts without spaces. So its memory does not depend on the data.
    """

    def __init__(self, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]], most: int = 300_000):
        self._encode, self._most = encode, most
        self._place: dict[str, int] = {}
        self._ids, self._begin, self._size = np.empty(0, np.int32), np.empty(0, np.int64), np.empty(0, np.int64)
        self._met = np.empty(0, bool)

    def __len__(self) -> int:
        return len(self._place)

    def find(self, words: Sequence[str]) -> np.ndarray:
        """A place for each of the distinct ``words``, valid until ``lists`` is called."""
        places = np.fromiter(map(self._place.get, words, repeat(-1)), np.int64, len(words))
        self._met[places[places >= 0]] = True
        missing = np.flatnonzero(places < 0)
        if len(missing):
            new = [words[i] for i in missing]
            ids, sizes = self._encode(new)
            first = len(self._begin)
            places[missing] = np.arange(first, first + len(new))
            self._begin = np.concatenate([self._begin, len(self._ids) + np.cumsum(sizes) - sizes])
            self._size = np.concatenate([self._size, sizes])
            self._ids = np.concatenate([self._ids, ids])
            self._met = np.concatenate([self._met, np.zeros(len(new), bool)])
            self._place.update(zip(new, range(first, first + len(new))))
            for word in [w for w in new if len(w) > LONGEST]:
                del self._place[word]
        return places

    def lists(self, places: np.ndarray, bounds: np.ndarray) -> pa.ListArray:
        """The ids of each text, whose words lie between two of ``bounds`` in ``places``."""
        values, offsets = runs(self._ids, self._begin[places], self._size[places])
        if len(self._begin) > self._most or len(self._ids) > 8 * self._most:
            self._forget()
        return pa.ListArray.from_arrays(pa.array(offsets[bounds], pa.int32()), pa.array(values, pa.int32()))

    def _forget(self) -> None:
        kept = [(w, i) for w, i in self._place.items() if self._met[i]]
        if len(kept) > self._most // 2:
            kept = []
        at = np.array([i for _, i in kept], np.int64)
        self._ids, offsets = runs(self._ids, self._begin[at], self._size[at])
        self._begin, self._size = offsets[:-1], np.diff(offsets)
        self._place, self._met = {w: i for i, (w, _) in enumerate(kept)}, np.zeros(len(kept), bool)


def split_words(texts: pa.Array, apart: str, split: Callable[[str], list[str]]) -> tuple[pa.Array, np.ndarray]:
    """Words between single spaces, all in a row, and where those of each text begin and end.

    Texts in which the pattern ``apart`` is found are cut by ``split`` instead.
    """
    odd = pc.match_substring_regex(texts, apart)
    if pc.any(odd).as_py():
        words = pa.array([split(t) if o else t.split(" ") for t, o in zip(texts.to_pylist(), odd.to_pylist())], pa.list_(pa.string()))
    else:
        words = pc.split_pattern(texts, " ")
    return words.flatten(), words.offsets.to_numpy() - words.offsets[0].as_py()


def distinct(words: pa.Array) -> tuple[list[str], np.ndarray]:
    """Distinct words, and which of them each word is."""
    coded = words.dictionary_encode()
    return coded.dictionary.to_numpy(zero_copy_only=False).tolist(), coded.indices.to_numpy()
