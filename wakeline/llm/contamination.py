"""Finding benchmark passages in documents, also with edits.

Every run of a set number of bytes in a benchmark text is a piece. A place in a
document that matches a piece within its edit budget shares a known number of
character q-grams with it, all near one diagonal. Counting shared q-grams in
overlapping bands of diagonals therefore misses no such place, and a banded
alignment checks what is left.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wakeline.llm.columns import append_columns
from wakeline.llm.textscan import LOWER, WHITE, Text, mix, runs, text_bytes

HITS = T.ArrayType(T.StructType([T.StructField("item_id", T.LongType()), T.StructField("start", T.IntegerType()),
                                 T.StructField("stop", T.IntegerType()), T.StructField("edits", T.IntegerType())]))
Q = 10


class Settings(NamedTuple):
    piece: int = 80       # bytes of a benchmark piece
    rate: float = 0.075   # edits per byte that a match may have; below 1 / Q


def plain_bytes(texts: pa.Array) -> tuple[Text, np.ndarray]:
    """Western European letters lower-cased and every run of white space as one space; also where each byte was."""
    data, offsets = text_bytes(texts)
    white = WHITE[data]
    kept = np.ones(len(data), bool)
    kept[1:] = ~(white[1:] & white[:-1])
    kept[offsets[:-1][offsets[:-1] < len(data)]] = True
    source = np.flatnonzero(kept)
    plain = np.where(white, 32, LOWER[data]).astype(np.uint8)
    accented = np.flatnonzero((data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E) & (data[1:] != 0x97)) + 1
    plain[accented] += 32  # capitals from A grave to Thorn
    return Text(plain[source], np.searchsorted(source, offsets)), source


def gram_hashes(data: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the ``Q`` bytes from each place on."""
    n = max(len(data) - Q + 1, 0)
    first, last = np.zeros(n, np.uint64), np.zeros(n, np.uint64)
    for k in range(8):
        first |= data[k:k + n].astype(np.uint64) << np.uint64(8 * k)
    for k in range(8, Q):
        last |= data[k:k + n].astype(np.uint64) << np.uint64(8 * (k - 8))
    return (first ^ mix(last + np.uint64(1))) * np.uint64(0x9E3779B97F4A7C15)


class Passages:
    """The benchmark's items, and the places of their q-grams."""

    BITS = 22
    ALIGNED = 1 << 12  # pieces aligned at once

    def __init__(self, items: list[tuple[int, str | None]], settings: Settings):
        text, _ = plain_bytes(pa.array([t for _, t in items], pa.string()))
        spans = []
        for (item, _), a, b in zip(items, text.offsets.tolist(), text.offsets[1:].tolist()):
            while a < b and text.data[a] == 32:
                a += 1
            while a < b and text.data[b - 1] == 32:
                b -= 1
            if b > a:
                spans.append((item, a, b))
        self.data = text.data
        self.item, self.start, self.stop = np.array(spans, np.int64).reshape(-1, 3).T
        self.size = np.minimum(self.stop - self.start, settings.piece)  # of the item's pieces
        self.budget = (self.size * settings.rate).astype(np.int64)
        self.needed = self.size - Q + 1 - Q * self.budget
        self.band = int(self.budget.max(initial=0)) + 1
        # A piece too short to have a q-gram left after its edits is looked for without edits.
        none_left = self.needed < 1
        self.budget[none_left] = 0
        self.needed[none_left] = np.maximum(self.size[none_left] - Q + 1, 1)
        grams = gram_hashes(text.data)
        n = np.maximum(self.stop - self.start - Q + 1, 0)
        places, owner = runs(self.start, n), np.repeat(np.arange(len(n)), n)
        order = np.argsort(grams[places], kind="stable")
        self.grams, self.owner, self.at = grams[places][order], owner[order], places[order]
        self.filter = np.zeros(1 << self.BITS, bool)
        self.filter[self.grams >> np.uint64(64 - self.BITS)] = True

    def find(self, texts: pa.Array) -> list[list[dict]]:
        """For each text, the best match of every benchmark item in it."""
        text, source = plain_bytes(texts)
        grams = gram_hashes(text.data)
        here = np.flatnonzero(self.filter[grams >> np.uint64(64 - self.BITS)])
        low, high = (np.searchsorted(self.grams, grams[here], side=s) for s in ("left", "right"))
        n = high - low
        match = runs(low, n)
        here, owner, at = np.repeat(here, n), self.owner[match], self.at[match]
        found: list[dict[int, tuple]] = [{} for _ in range(len(texts))]

        def add(row: int, owner: int, edits: int, start: int, stop: int) -> None:
            offset, item = source[text.offsets[row]], int(self.item[owner])
            hit = edits, int(source[start] - offset), int(source[stop - 1] - offset) + 1
            found[row][item] = min(found[row].get(item, hit), hit)

        rows, owners, starts = self._unedited(text, here, owner, at)
        for r, o, start in zip(rows.tolist(), owners.tolist(), starts.tolist()):
            add(r, o, 0, start, start + int(self.size[o]))
        owner, at, begin = self._candidates(here, owner, at)
        # Where an item has an unedited piece in a text, no other piece is better.
        first, last = (self._row(text, x) for x in (begin - self.band, begin + 3 * self.band + self.size[owner]))
        left = (first != last) | ~np.isin(first * len(self.item) + owner, rows * len(self.item) + owners)
        owner, at, begin = owner[left], at[left], begin[left]
        for i in range(0, len(owner), self.ALIGNED):
            o = owner[i:i + self.ALIGNED]
            edits, stop = self._align(text.data, at[i:i + self.ALIGNED], self.size[o], begin[i:i + self.ALIGNED])
            row = self._row(text, stop - 1)
            inside = stop - text.offsets[row] >= self.size[o] - self.budget[o]  # else it reaches into the text before
            start = np.maximum(stop - self.size[o], text.offsets[row])
            for k in np.flatnonzero((edits <= self.budget[o]) & inside).tolist():
                add(int(row[k]), int(o[k]), int(edits[k]), int(start[k]), int(stop[k]))
        return [[{"item_id": k, "start": a, "stop": b, "edits": e} for k, (e, a, b) in sorted(f.items())] for f in found]

    @staticmethod
    def _row(text: Text, at: np.ndarray) -> np.ndarray:
        return np.searchsorted(text.offsets, np.clip(at, 0, max(len(text.data) - 1, 0)), side="right") - 1

    def _unedited(self, text: Text, here: np.ndarray, owner: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The first unedited piece of each item in each text: the text's row, the item and the place."""
        order = np.lexsort((at, here - at))
        here, owner, at = here[order], owner[order], at[order]
        more = self.size[owner] - Q  # q-grams of a piece after its first
        last = np.minimum(np.arange(len(at)) + more, len(at) - 1)
        whole = (owner[last] == owner) & (here[last] - here == more) & (at[last] - at == more)
        here, owner = here[whole], owner[whole]
        row = self._row(text, here)
        one = row == self._row(text, here + self.size[owner] - 1)
        here, owner, row = here[one], owner[one], row[one]
        order = np.lexsort((here, owner, row))
        here, owner, row = here[order], owner[order], row[order]
        new = np.ones(len(row), bool)
        new[1:] = (row[1:] != row[:-1]) | (owner[1:] != owner[:-1])
        return row[new], owner[new], here[new]

    def _candidates(self, here: np.ndarray, owner: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Pieces that share enough q-grams with a band of diagonals: item, start, and where the band has that start in the text."""
        shift = len(self.data) + self.band
        diagonal = (here - at + shift) // self.band
        # Any run of `band` diagonals lies within one of these bands of twice that width.
        key = np.concatenate([owner << 40 | diagonal, owner << 40 | diagonal - 1])
        at = np.concatenate([at, at])
        order = np.lexsort((at, key))
        key, at = key[order], at[order]
        owner = key >> 40
        last = np.arange(len(key)) + self.needed[owner] - 1
        enough = last < len(key)
        last = np.minimum(last, len(key) - 1)
        enough &= (key[last] == key) & (at[last] - at <= self.size[owner] - Q)
        key, owner, low, high = key[enough], owner[enough], at[last[enough]], at[enough]
        low = np.maximum(low - self.size[owner] + Q, self.start[owner])
        high = np.minimum(high, self.stop[owner] - self.size[owner])
        same = key[1:] == key[:-1]
        low[1:][same] = np.maximum(low[1:], high[:-1] + 1)[same]
        n = np.maximum(high - low + 1, 0)
        key, at = np.repeat(key, n), runs(low, n)
        # The alignment around a band covers the band before as well.
        order = np.lexsort((key, at))
        key, at = key[order], at[order]
        followed = np.zeros(len(key) + 1, bool)
        followed[:-2] = (key[1:] == key[:-1] + 1) & (at[1:] == at[:-1]) if len(key) else False
        left = ~(followed[:-1] & ~followed[1:])
        key, at = key[left], at[left]
        return key >> 40, at, at + (key & (1 << 40) - 1) * self.band - shift

    def _align(self, data: np.ndarray, piece: np.ndarray, size: np.ndarray, begin: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The fewest edits that turn each piece into text near its band of diagonals, and where that text ends."""
        width, margin, longest = 4 * self.band + 1, self.band, int(size.max(initial=0))
        at = begin - margin + np.arange(longest + width)[:, None]
        letters = np.where((at >= 0) & (at < len(data)), data[np.clip(at, 0, max(len(data) - 1, 0))], 0)
        wanted = self.data[np.minimum(piece + np.arange(longest)[:, None], len(self.data) - 1)]
        shift = np.arange(width, dtype=np.int32)[:, None]
        done = np.zeros((width, len(piece)), np.int32)  # the text may start at any diagonal of the band
        for i in range(longest):
            cost = done + (letters[i:i + width] != wanted[i])
            np.minimum(cost[:-1], done[1:] + 1, out=cost[:-1])  # a byte of the piece that the text lacks
            cost = np.minimum.accumulate(cost - shift, axis=0) + shift  # bytes that only the text has
            done = np.where(i < size, cost, done)
        best = done.argmin(axis=0)
        return done[best, np.arange(len(piece))], begin - margin + size + best


def find_passages(docs: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id", item_text: str = "text",
                  settings: Settings = Settings(), max_benchmark_bytes: int = 256 << 20, drop: tuple[str, ...] = ()) -> DataFrame:
    """Add ``passages``: the benchmark items that a text holds ``piece`` bytes of, or the whole item if it is shorter.

    Each has the item's id, the place of its best piece in bytes of the text, and
    that piece's edits. Case and the amount of white space don't count. Null and
    empty texts hold none and aren't looked for; an item without an id has the id -1. The benchmark is broadcast; one
    over ``max_benchmark_bytes`` is refused, to be given in parts.
    """
    items = benchmark.select(F.coalesce(F.col(item_id).cast("long"), F.lit(-1)).alias("id"), F.col(item_text).alias("text")).dropna()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    if size > max_benchmark_bytes:
        raise ValueError(f"the benchmark has {size} bytes of text; give it in parts of up to {max_benchmark_bytes}")
    passages = docs.sparkSession.sparkContext.broadcast(Passages([tuple(r) for r in items.distinct().sort("id", "text").collect()], settings))
    return append_columns(docs, text, [T.StructField("passages", HITS)], lambda: lambda texts: [passages.value.find(texts)], drop)
