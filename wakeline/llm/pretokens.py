"""Cutting text into pre-tokens without a regular expression.

The cuts are those of the split pattern
``'s|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+``.
Every code point has a class, and an automaton over classes tells where a
pre-token starts. Its transitions are functions from state to state, and
composing them is associative, so stretches of text are scanned side by side.
"""

from __future__ import annotations

import math
import sys
import unicodedata
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wakeline.llm.textscan import text_bytes

# Classes of code points. The apostrophes are those that the letters of a contraction follow.
LETTER, NUMBER, OTHER, SPACE, WHITE, APOSTROPHE_1, APOSTROPHE_2, END = range(8)
# States: what the last code point belongs to. AFTER_2 and AFTER_1 wait for letters of a contraction.
FRESH, IN_LETTERS, IN_NUMBERS, IN_OTHERS, ON_SPACE, ON_WHITE, AFTER_1, AFTER_2 = range(8)

_WHITE_SPACE = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]


def _next_state(state: int, kind: int) -> int:
    if kind == LETTER and state in (AFTER_1, AFTER_2):
        return FRESH if state == AFTER_1 else AFTER_1
    if kind in (APOSTROPHE_1, APOSTROPHE_2):
        if state in (IN_OTHERS, ON_SPACE):
            return IN_OTHERS
        return AFTER_1 if kind == APOSTROPHE_1 else AFTER_2
    return {LETTER: IN_LETTERS, NUMBER: IN_NUMBERS, OTHER: IN_OTHERS, SPACE: ON_SPACE, WHITE: ON_WHITE, END: FRESH}[kind]


def _starts(state: int, kind: int) -> bool:
    """Whether a code point of this class starts a pre-token after ``state``."""
    run = {LETTER: IN_LETTERS, NUMBER: IN_NUMBERS, OTHER: IN_OTHERS, APOSTROPHE_1: IN_OTHERS, APOSTROPHE_2: IN_OTHERS}
    if state in (AFTER_1, AFTER_2) or kind == END:
        return False
    if kind in (SPACE, WHITE):
        return state not in (ON_SPACE, ON_WHITE)
    return state not in (run[kind], ON_SPACE)


_NEXT = np.array([[_next_state(s, k) for k in range(8)] for s in range(8)], np.uint8)
_START = np.array([[_starts(s, k) for k in range(8)] for s in range(8)])


@cache
def _code_point_classes() -> np.ndarray:
    first = {"L": LETTER, "N": NUMBER}
    kinds = np.fromiter((first.get(unicodedata.category(chr(c))[0], OTHER) for c in range(sys.maxunicode + 1)), np.uint8)
    kinds[_WHITE_SPACE] = WHITE
    kinds[0x20] = SPACE
    return kinds


@cache
def _compositions() -> tuple[np.ndarray, np.ndarray]:
    """Every state-to-state function that a text can have, and each one's successor by class."""
    functions, after = [tuple(range(8))], []
    number = {functions[0]: 0}
    for f in functions:
        row = []
        for kind in range(8):
            g = tuple(int(_NEXT[s, kind]) for s in f)
            if g not in number:
                number[g] = len(functions)
                functions.append(g)
            row.append(number[g])
        after.append(row)
    return np.array(functions, np.uint8), np.array(after, np.uint16)


def _scan(kinds: np.ndarray) -> np.ndarray:
    """The state before each code point."""
    width = math.isqrt(len(kinds)) + 1
    steps = -(-len(kinds) // width)
    lanes = np.full(steps * width, END, np.uint8)
    lanes[:len(kinds)] = kinds
    lanes = np.ascontiguousarray(lanes.reshape(width, steps).T)
    functions, after = _compositions()
    whole = np.zeros(width, np.uint16)
    for row in lanes:
        whole = after[whole, row]
    state, entry = FRESH, np.zeros(width, np.uint8)
    for lane, f in enumerate(functions[whole].tolist()):
        entry[lane] = state
        state = f[state]
    before = np.empty((steps, width), np.uint8)
    for i, row in enumerate(lanes):
        before[i] = entry
        entry = _NEXT[entry, row]
    return before.T.reshape(-1)[:len(kinds)]


class Pretokens(NamedTuple):
    data: np.ndarray        # UTF-8 bytes
    starts: np.ndarray      # in bytes
    ends: np.ndarray
    first: np.ndarray       # index of each text's first pre-token, and the number of pre-tokens
    characters: np.ndarray  # where each pre-token starts in its text


def cut_texts(texts: pa.Array) -> Pretokens:
    """The pre-tokens of every text of a string array; a null text has none."""
    mark = "\x00"
    data, offsets = text_bytes(pc.binary_join_element_wise(texts.fill_null(""), mark, ""))
    points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
    at_byte = np.zeros(len(points) + 1, np.int64)
    np.cumsum(np.uint8(1) + (points >= 0x80) + (points >= 0x800) + (points >= 0x10000), out=at_byte[1:])
    marks = np.searchsorted(at_byte, offsets[1:] - 1)
    kinds = _code_point_classes()[points]
    quotes = np.flatnonzero(points[:-1] == ord("'"))
    one, two = points[quotes + 1], points[np.minimum(quotes + 2, len(points) - 1)]
    kinds[quotes[np.isin(one, [ord(c) for c in "stmd"])]] = APOSTROPHE_1
    for a, b in ("re", "ve", "ll"):
        kinds[quotes[(one == ord(a)) & (two == ord(b))]] = APOSTROPHE_2
    kinds[marks] = END
    starts = _START[_scan(kinds), kinds]
    white = (kinds == SPACE) | (kinds == WHITE)
    # The last of several white spaces goes with what follows, or stands alone.
    starts[:-1] |= white[:-1] & ~white[1:] & (kinds[1:] != END)
    starts = np.flatnonzero(starts)
    first = np.concatenate([[0], np.searchsorted(starts, marks)])
    sizes = np.diff(first)
    ends = np.minimum(np.append(starts[1:], len(points)), np.repeat(marks, sizes))
    origin = np.repeat(np.concatenate([[0], marks[:-1] + 1])[:len(marks)], sizes)
    return Pretokens(data, at_byte[starts], at_byte[ends], first, starts - origin)


def split_text(text: str) -> list[str]:
    """The pre-tokens of one text."""
    cut = cut_texts(pa.array([text]))
    return [cut.data[a:b].tobytes().decode() for a, b in zip(cut.starts.tolist(), cut.ends.tolist())]
