"""Elias-Fano sequences and an n-gram trie made of them, searched for whole arrays at once."""

from __future__ import annotations

import tempfile

import numpy as np


class EliasFano:
    """A rising sequence of integers in about ``2 + log2(range / length)`` bits each.

    The low bits of a value are stored as they are. The high bits are gaps in a
    bit vector, in which value i is the i-th one.
    """

    def __init__(self, values: np.ndarray):
        n = len(values)
        top = int(values[-1]) if n else 0
        self.length, self.shift = n, np.uint64(max(0, (top // max(n, 1)).bit_length() - 1))
        kind = np.min_scalar_type((1 << int(self.shift)) - 1)
        values = values.astype(np.uint64)
        self.low = (values & ((np.uint64(1) << self.shift) - np.uint64(1))).astype(kind)
        at = (values >> self.shift).astype(np.int64) + np.arange(n)
        bits = np.zeros((int(at[-1]) // 64 + 2 if n else 1) * 64, np.uint8)
        bits[at] = 1
        self.high = np.packbits(bits, bitorder="little").view(np.uint64)
        self.ones = np.concatenate([[0], np.cumsum(np.bitwise_count(self.high), dtype=np.int64)])[:-1]

    def _select(self, rank: np.ndarray, bit: int) -> np.ndarray:
        """Where the ``rank``-th bit of this kind is."""
        before = self.ones if bit else np.arange(len(self.ones)) * 64 - self.ones
        word = np.searchsorted(before, rank, side="right") - 1
        bits = np.unpackbits(self.high[word].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little") == bit
        seen = np.cumsum(bits, axis=1, dtype=np.uint8)
        return word * 64 + (seen > (rank - before[word])[:, None]).argmax(axis=1)

    def get(self, index: np.ndarray) -> np.ndarray:
        """The values at these places."""
        return ((self._select(index, 1) - index).astype(np.uint64) << self.shift) | self.low[index]

    def successor(self, wanted: np.ndarray) -> np.ndarray:
        """The place of the first value that is not below each wanted one; the length if there is none."""
        last = int(self.get(np.array([self.length - 1]))[0] >> self.shift) if self.length else -1
        high = (wanted >> self.shift).astype(np.int64)
        out = np.full(len(wanted), self.length)
        inside = np.flatnonzero(high <= last)
        high = high[inside]
        # Values with these high bits lie between two gaps.
        begin = np.where(high > 0, self._select(np.maximum(high - 1, 0), 0) - high + 1, 0)
        end = self._select(high, 0) - high
        low = wanted[inside] & ((np.uint64(1) << self.shift) - np.uint64(1))
        while len(open_ := np.flatnonzero(begin < end)):
            middle = (begin[open_] + end[open_]) // 2
            less = self.low[middle] < low[open_]
            begin[open_[less]] = middle[less] + 1
            end[open_[~less]] = middle[~less]
        out[inside] = begin
        return out

    def map_to(self, file) -> None:
        """Move the arrays to a file, from which only what is read comes into memory."""
        for name in ("low", "high", "ones"):
            setattr(self, name, mapped(file, getattr(self, name)))


def mapped(file, values: np.ndarray) -> np.ndarray:
    if not len(values):
        return values
    file.seek(0, 2)
    at = file.tell() + -file.tell() % 8
    file.seek(at)
    file.write(values.tobytes())
    file.flush()
    return np.memmap(file, values.dtype, "r", at, values.shape)


#: Probabilities are kept as eighths of a bit, up to 2 ** -31.75; 255 is none.
NONE = 255


def quantise(p: np.ndarray) -> np.ndarray:
    with np.errstate(divide="ignore"):
        return np.where(p > 0, np.clip(np.round(-8 * np.log2(np.maximum(p, 1e-300))), 0, NONE - 1), NONE).astype(np.uint8)


LEVELS = np.append(2.0 ** (-np.arange(NONE) / 8), 0.0)


class Trie:
    """Contexts, pointers to their successors, and successors with discounted probabilities.

    ``context`` (64 bits) and ``word`` (32 bits) are parallel, in rising order
    without repeats, with their ``count``.
    """

    def __init__(self, context: np.ndarray, word: np.ndarray, count: np.ndarray, discount: float):
        new = np.ones(len(context), bool)
        new[1:] = context[1:] != context[:-1]
        first = np.flatnonzero(new)
        total = np.add.reduceat(count, first) if len(first) else np.zeros(0, np.int64)
        node = np.cumsum(new) - 1
        self.contexts = EliasFano(context[first])
        self.pointers = EliasFano(np.append(first, len(context)).astype(np.uint64))
        # A word counts from its context's place on, so that the whole level rises.
        self.words = EliasFano(node.astype(np.uint64) << np.uint64(32) | word.astype(np.uint64))
        self.seen = quantise((count - discount) / total[node]) if len(node) else np.zeros(0, np.uint8)
        self.total, self.discount = total, discount
        self.file = tempfile.TemporaryFile()
        for level in (self.contexts, self.pointers, self.words):
            level.map_to(self.file)
        self.seen, self.total = mapped(self.file, self.seen), mapped(self.file, self.total)

    def find(self, context: np.ndarray, sizes: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For words after each context (``sizes`` says how many), the quantised shares of
        what was seen there, and for each context that of what is left for the lower order."""
        if not self.contexts.length:
            return np.full(len(word), NONE, np.uint8), np.zeros(len(context), np.uint8)
        node = np.minimum(self.contexts.successor(context), self.contexts.length - 1)
        known = self.contexts.get(node) == context
        kinds = (self.pointers.get(node + 1) - self.pointers.get(node)).astype(np.int64)
        left = np.where(known, quantise(np.minimum(self.discount * kinds / self.total[node], 1)), 0).astype(np.uint8)
        share = np.full(len(word), NONE, np.uint8)
        asked = np.flatnonzero(np.repeat(known, sizes))
        node = np.repeat(node, sizes)[asked].astype(np.uint64)
        for part in np.array_split(np.arange(len(asked)), len(asked) // (1 << 17) + 1):
            wanted = node[part] << np.uint64(32) | word[asked[part]].astype(np.uint64)
            at = np.minimum(self.words.successor(wanted), self.words.length - 1)
            share[asked[part]] = np.where(self.words.get(at) == wanted, self.seen[at], NONE)
        return share, left
