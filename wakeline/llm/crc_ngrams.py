"""CRC-32 values of word n-grams from one scan of the text.

The scan keeps the running CRC of the whole text. A CRC is a remainder of
polynomials over GF(2), so the CRC of a span is the running value at its end,
with the one at its start, shifted by the span's length, taken away again.
"""

from __future__ import annotations

import math
from functools import cache

import numpy as np
import pyarrow as pa

from wakeline.llm.textscan import LOWER, Text, find_words, runs, text_bytes

_POLYNOMIAL = np.uint32(0xEDB88320)
#: Bytes that one lookup shifts by at most.
_REACH = 2048
#: All ASCII characters but digits and lower-case letters.
SEPARATORS = np.array([b < 128 and not (48 <= b <= 57 or 97 <= b <= 122) for b in range(256)])


@cache
def _byte_table() -> np.ndarray:
    value = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        value = np.where(value & 1, value >> 1 ^ _POLYNOMIAL, value >> 1)
    return value


@cache
def _shifts() -> np.ndarray:
    """For every length up to ``_REACH`` and every byte of a CRC, its share in the shifted CRC."""
    table = _byte_table()
    out = np.empty((_REACH + 1, 4, 256), np.uint32)
    out[0] = np.arange(256, dtype=np.uint32) << np.arange(0, 32, 8, dtype=np.uint32)[:, None]
    for length in range(_REACH):
        out[length + 1] = table[out[length] & 0xFF] ^ out[length] >> 8
    return out.reshape(-1)


def shift(crcs: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Each CRC times x to the power of eight times its length: what it adds to a text that goes on for so many bytes."""
    now = np.minimum(lengths, _REACH)
    table, at = _shifts(), now << 10
    out = table[at + (crcs & 0xFF)]
    for k in (1, 2, 3):
        out ^= table[at + (k << 8) + (crcs >> np.uint32(8 * k) & 0xFF)]
    far = np.flatnonzero(lengths > _REACH)
    if len(far):
        out[far] = shift(out[far], lengths[far] - _REACH)
    return out


def running_crcs(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The CRC of the bytes before each position of ``at``. Stretches of the data are scanned side by side."""
    steps = math.isqrt(len(data)) + 1
    width = -(-max(len(data), 1) // steps)
    lanes = np.zeros(steps * width, np.uint8)
    lanes[:len(data)] = data
    table = _byte_table()
    state = np.full(width, 0xFFFFFFFF, np.uint32)
    inside = np.zeros((steps + 1, width), np.uint32)
    for i, row in enumerate(np.ascontiguousarray(lanes.reshape(width, steps).T)):
        state = table[(state ^ row) & 0xFF] ^ state >> 8
        inside[i + 1] = ~state
    before = np.zeros(width + 1, np.uint32)
    for lane in range(width):
        before[lane + 1] = shift(before[lane:lane + 1], np.array([steps]))[0] ^ inside[steps, lane]
    lane, step = np.divmod(at, steps)
    lane, step = np.where(lane == width, width - 1, lane), np.where(lane == width, steps, step)
    return shift(before[lane], step) ^ inside[step, lane]


def ngram_crcs(texts: pa.Array, longest: int = 1) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """CRC-32 of every run of 1 to ``longest`` consecutive words, joined by one space.

    Words are runs of digits, letters and non-ASCII characters, lower-cased
    A-Z. Returns the values grouped by text, how many each text has, and its
    number of words.
    """
    text = text_bytes(texts)
    data = LOWER[text.data]
    words = find_words(Text(data, text.offsets), SEPARATORS)
    sizes = words.ends - words.starts
    # The words with one space after each.
    ends = np.cumsum(sizes + 1) - 1
    joined = np.full(int(ends[-1]) + 1 if len(ends) else 0, 32, np.uint8)
    joined[runs(ends - sizes, sizes)] = data[runs(words.starts, sizes)]
    crcs = running_crcs(joined, np.concatenate([ends - sizes, ends]))
    at_start, at_end = crcs[:len(ends)], crcs[len(ends):]
    n_words = np.diff(words.first)
    last = np.repeat(words.first[1:], n_words)
    values, rows = [], []
    for n in range(longest):
        first = np.flatnonzero(np.arange(len(ends)) + n < last)
        values.append(at_end[first + n] ^ shift(at_start[first], ends[first + n] - (ends - sizes)[first]))
        rows.append(np.searchsorted(words.first, first, "right") - 1)
    value, row = np.concatenate(values), np.concatenate(rows)
    if longest > 1:
        value = value[np.argsort(row, kind="stable")]
    return value, np.bincount(row, minlength=len(n_words)), n_words
