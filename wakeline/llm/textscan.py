"""Vectorised word scanning of UTF-8 text with numpy.

Separators are ASCII characters, so words can be found on bytes. Words are
compared by 64-bit hashes.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

_BYTES = np.arange(256)
#: A-Z to a-z, all else unchanged.
LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)
#: Space and the control characters from tab to carriage return.
WHITE = (_BYTES == 32) | ((_BYTES >= 9) & (_BYTES <= 13))
_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_powers = {_BASE: np.ones(1, np.uint64), _BASE_INVERSE: np.ones(1, np.uint64)}


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit integers whose output bits all depend on all input bits."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def _power(base: int, n: int) -> np.ndarray:
    known = _powers[base]
    if len(known) < n:
        with np.errstate(over="ignore"):
            known = np.full(max(n, 1 << 16), base, np.uint64)
            known[0] = 1
            known = _powers[base] = np.multiply.accumulate(known)
    return known[:n]


def runs(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The positions ``starts[i] .. starts[i] + sizes[i] - 1`` for every i, one after the other."""
    upto = np.cumsum(sizes)
    return np.arange(upto[-1] if len(upto) else 0) + np.repeat(starts - upto + sizes, sizes)


class Text(NamedTuple):
    data: np.ndarray      # bytes of all rows, one after the other
    offsets: np.ndarray   # start of each row, and the end


class Words(NamedTuple):
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray     # index of each row's first word, and the number of words


def text_bytes(texts: pa.Array) -> Text:
    """The bytes and row offsets of a string array; null rows are empty."""
    if texts.null_count:
        texts = texts.fill_null("")
    if pa.types.is_large_string(texts.type):
        kind = np.int64
    else:
        texts, kind = texts.cast(pa.string()), np.int32
    _, offsets, data = texts.buffers()
    if not len(texts):
        return Text(np.zeros(0, np.uint8), np.zeros(1, np.int64))
    offsets = np.frombuffer(offsets, kind)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return Text(raw[offsets[0]:offsets[-1]], offsets - offsets[0])


def find_words(text: Text, separators: np.ndarray = WHITE) -> Words:
    """Longest runs of bytes that are no separators, within each row."""
    inside = np.zeros(len(text.data) + 1, bool)
    inside[:-1] = ~separators[text.data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    cuts = text.offsets[1:-1]
    begins[cuts] = inside[cuts]
    ends = np.zeros(len(inside), bool)
    ends[1:] = inside[:-1] & ~inside[1:]
    ends[cuts] |= (cuts > 0) & inside[np.maximum(cuts - 1, 0)]
    starts = np.flatnonzero(begins)
    return Words(starts, np.flatnonzero(ends), np.searchsorted(starts, text.offsets))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of byte spans, equal for equal contents."""
    with np.errstate(over="ignore"):
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[data] * _power(_BASE, len(data)), out=sums[1:])
        return mix((sums[ends] - sums[starts]) * _power(_BASE_INVERSE, len(data) + 1)[starts]
                   + (ends - starts).astype(np.uint64))


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Each row's set of ``width``-word shingles, as sorted hashes, and the row offsets.

    Words are lower-cased A-Z. A row with fewer words has its whole word
    sequence as its one shingle, a row without words has none.
    """
    text = text_bytes(texts)
    data = LOWER[text.data]
    words = find_words(Text(data, text.offsets))
    hashes = hash_spans(data, words.starts, words.ends)
    counts = np.diff(words.first)
    n = np.where(counts >= width, counts - width + 1, (counts > 0).astype(np.int64))
    rows = np.repeat(np.arange(len(counts)), n)
    at = words.first[:-1][rows] + np.arange(len(rows)) - (np.cumsum(n) - n)[rows]
    last = words.first[1:][rows]
    value = np.zeros(len(rows), np.uint64)
    with np.errstate(over="ignore"):
        for k in range(width):
            there = at + k < last
            value = mix(value * np.uint64(3) + np.where(there, hashes[np.minimum(at + k, len(hashes) - 1)] if len(hashes) else 0, np.uint64(0)) + np.uint64(k + 1))
    order = np.lexsort((value, rows))
    value, rows = value[order], rows[order]
    new = np.ones(len(value), bool)
    new[1:] = (value[1:] != value[:-1]) | (rows[1:] != rows[:-1])
    return value[new], np.searchsorted(rows[new], np.arange(len(counts) + 1))
