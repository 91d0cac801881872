"""Lossless coding of token ids by mixed order-0 to order-2 predictions and a range coder.

One block is coded in many lanes at once: lane k holds the k-th run of consecutive ids,
and each step codes the next id of every lane with array operations. All lanes share one
model, which learns from their ids after each step, so the decoder can follow it exactly.

For each id the last two ids (order 2) and the last one (order 1) each predict the id that
followed them before, with a confidence from how often that held. How much range the two
predictions and "something else" get is learned for each pair of confidences. What neither
predicts is coded by the frequencies of ids so far (order 0).

A block starts with nothing learned and carries a checksum, so blocks are read alone.
Layout, little-endian: ``IDCM``, ids (u64), crc32 of the ids as u32 (u32), lanes (u32),
16-bit words of each lane (u32 each), the lanes' words (u16).
"""

from __future__ import annotations

import struct
from zlib import crc32

import numpy as np

HEAD = struct.Struct("<4sQII")
MOST_LANES, LEAST_STEPS = 8192, 128
CONTEXTS = 1 << 18  # slots for pairs of ids
LEARN = 24  # what one occurrence adds to an id's frequency of 1
U = np.uint64
TOP, LOW, WORD, SHIFT = U(1 << 48), U((1 << 44) - 1), U(16), U(48)
MOST_GATES, MOST_COUNTS = 1 << 15, 1 << 26  # their product stays below the least span


class _Model:
    """What has been learned; used alike by both directions."""

    def __init__(self, lanes: int, alphabet: int):
        self.last = self.before = np.zeros(lanes, np.int64)
        # Four times the id expected next, plus how sure that is (0 to 3).
        self.after2, self.after1 = np.zeros(CONTEXTS, np.int32), np.zeros(alphabet, np.int32)
        self.gates = np.tile(np.array([2, 1, 4], np.int64), (16, 1))
        self.counts = np.ones(alphabet, np.int64)
        self.step = 0
        self._sum()

    def _sum(self) -> None:
        self.sums = np.concatenate([[0], np.cumsum(self.counts)]).astype(U)

    def predict(self) -> None:
        self.slot = (self.before * 40503 + self.last * 7919) & (CONTEXTS - 1)
        next2, next1 = self.after2[self.slot], self.after1[self.last]
        self.guess2, self.guess1 = next2 >> 2, next1 >> 2
        self.held2, self.held1 = next2 & 3, next1 & 3
        self.cell = self.held2 * 4 + self.held1
        gates = self.gates.astype(U)
        ends = np.cumsum(gates, 1)
        self.ends, self.total = ends[self.cell], ends[:, 2][self.cell]

    def learn(self, ids: np.ndarray, way: np.ndarray) -> None:
        self.after2[self.slot] = self._revised(ids, self.guess2, self.held2)
        self.after1[self.last] = self._revised(ids, self.guess1, self.held1)
        self.gates += np.bincount(self.cell * 3 + way, minlength=48).reshape(16, 3)
        while (full := self.gates.sum(1) > MOST_GATES).any():
            self.gates[full] >>= 1
        self.gates |= self.gates == 0
        np.add.at(self.counts, ids, LEARN)
        if int(self.sums[-1]) + 16 * LEARN * len(ids) > MOST_COUNTS:
            self.counts = (self.counts >> 1) | 1
        self.before, self.last, self.step = self.last, ids, self.step + 1
        if self.step < 16 or self.step % 16 == 0:
            self._sum()

    @staticmethod
    def _revised(ids: np.ndarray, guess: np.ndarray, held: np.ndarray) -> np.ndarray:
        """Surer after a right guess; a wrong one is dropped unless it had held before."""
        missed = np.where(held > 1, guess * 4 + held - 1, ids * 4 + 1)
        return np.where(ids == guess, guess * 4 + np.minimum(held + 1, 3), missed)

    def keep(self, lanes: int) -> None:
        """The last lanes end one id earlier."""
        self.before, self.last = self.before[:lanes], self.last[:lanes]


def _narrow(low: np.ndarray, span: np.ndarray, start: np.ndarray, size: np.ndarray, total: np.ndarray) -> None:
    span //= total
    low += start * span
    span *= size


def _ready(low: np.ndarray, span: np.ndarray) -> np.ndarray:
    """Lanes whose first word is settled, after forcing that where the span is too small."""
    crosses = (low ^ (low + span)) >= TOP
    small = crosses & (span <= LOW)
    if small.any():
        span[small] = (~low[small] + U(1)) & LOW
    return np.nonzero(~crosses | small)[0]


def _lanes(n: int) -> tuple[int, int, np.ndarray]:
    """Lanes, steps, and the first place of each lane."""
    lanes = max(1, min(MOST_LANES, n // LEAST_STEPS))
    long = n % lanes or lanes
    steps = -(-n // lanes)
    lane = np.arange(lanes)
    return long, steps, lane * steps - np.maximum(lane - long, 0)


def encode_block(ids: np.ndarray, alphabet: int) -> bytes:
    """Code ids below ``alphabet``; an empty block is only a header."""
    n, check = len(ids), crc32(ids.astype("<u4").tobytes())
    if not n:
        return HEAD.pack(b"IDCM", 0, check, 0)
    long, steps, first = _lanes(n)
    lanes = len(first)
    model, ids = _Model(lanes, alphabet), ids.astype(np.int64)
    low, span = np.zeros(lanes, U), np.full(lanes, ~U(0))
    out, at = np.zeros((lanes, steps * 2 + 8), np.uint16), np.zeros(lanes, np.int64)

    def settle(k: int) -> None:
        nonlocal out
        lane = _ready(low[:k], span[:k])
        while len(lane):
            if at[lane].max() + 5 > out.shape[1]:
                out = np.concatenate([out, np.zeros_like(out)], 1)
            a = low[lane]
            out[lane, at[lane]] = a >> SHIFT
            at[lane] += 1
            low[lane] = a = a << WORD
            b = span[lane] << WORD
            again = _ready(a, b)
            span[lane] = b
            lane = lane[again]

    every = np.arange(lanes)
    for step in range(steps):
        if step == steps - 1 and long < lanes:
            model.keep(long)
            every = every[:long]
        now = ids[first[every] + step]
        model.predict()
        way = np.where((now == model.guess2) & (model.held2 > 0), 0, np.where((now == model.guess1) & (model.held1 > 0), 1, 2))
        ends = model.ends[np.arange(len(way)), way]
        size = model.gates[model.cell, way].astype(U)
        _narrow(low[:len(way)], span[:len(way)], ends - size, size, model.total)
        other = np.nonzero(way == 2)[0]
        start = model.sums[now[other]]
        a, b = low[other], span[other]
        _narrow(a, b, start, model.sums[now[other] + 1] - start, model.sums[-1])
        low[other], span[other] = a, b
        settle(len(way))
        model.learn(now, way)
    if at.max() + 4 > out.shape[1]:
        out = np.concatenate([out, np.zeros((lanes, 4), np.uint16)], 1)
    for k in range(4):
        out[np.arange(lanes), at + k] = (low >> U(48 - 16 * k)) & U(0xFFFF)
    at += 4
    words = out[np.arange(out.shape[1]) < at[:, None]]
    return HEAD.pack(b"IDCM", n, check, lanes) + at.astype("<u4").tobytes() + words.astype("<u2").tobytes()


def decode_block(block: bytes, alphabet: int) -> np.ndarray:
    """The ids of a block as unsigned 32-bit integers; ValueError if it is damaged."""
    magic, n, check, lanes = HEAD.unpack_from(block)
    if magic != b"IDCM":
        raise ValueError("not a block of token ids")
    ids = np.zeros(n, np.int64)
    if n:
        long, steps, first = _lanes(n)
        sizes = np.frombuffer(block, "<u4", lanes, HEAD.size).astype(np.int64)
        words = np.concatenate([np.frombuffer(block, "<u2", offset=HEAD.size + 4 * lanes), np.zeros(4, np.uint16)]).astype(U)
        at = np.cumsum(sizes) - sizes
        model, low, span, code = _Model(lanes, alphabet), np.zeros(lanes, U), np.full(lanes, ~U(0)), np.zeros(lanes, U)
        for _ in range(4):
            code = code << WORD | words[at]
            at += 1

        def settle(k: int) -> None:
            lane = _ready(low[:k], span[:k])
            while len(lane):
                code[lane] = code[lane] << WORD | words[np.minimum(at[lane], len(words) - 1)]
                at[lane] += 1
                low[lane] = a = low[lane] << WORD
                b = span[lane] << WORD
                again = _ready(a, b)
                span[lane] = b
                lane = lane[again]

        every = np.arange(lanes)
        for step in range(steps):
            if step == steps - 1 and long < lanes:
                model.keep(long)
                every = every[:long]
            model.predict()
            k = len(every)
            value = np.minimum((code[:k] - low[:k]) // (span[:k] // model.total), model.total - U(1))
            way = (value >= model.ends[:, 0]).astype(np.int64) + (value >= model.ends[:, 1])
            size = model.gates[model.cell, way].astype(U)
            _narrow(low[:k], span[:k], model.ends[np.arange(k), way] - size, size, model.total)
            now = np.where(way == 0, model.guess2, model.guess1).astype(np.int64)
            other = np.nonzero(way == 2)[0]
            a, b, total = low[other], span[other], model.sums[-1]
            value = np.minimum((code[other] - a) // (b // total), total - U(1))
            now[other] = found = np.searchsorted(model.sums, value, side="right") - 1
            _narrow(a, b, model.sums[found], model.sums[found + 1] - model.sums[found], total)
            low[other], span[other] = a, b
            settle(k)
            ids[first[every] + step] = now
            model.learn(now, way)
    ids = ids.astype("<u4")
    if crc32(ids.tobytes()) != check:
        raise ValueError("a block of token ids fails its checksum")
    return ids
