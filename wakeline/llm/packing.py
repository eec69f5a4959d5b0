"""Training sequences of several context sizes, packed from whole texts.

A text goes to the shortest context that holds it; longer texts first give off
whole windows of the longest one. Each tier of texts is packed into windows of
its context, longest first, and gaps are filled from the shorter tiers: by the
longest text that fits, and by a part of one where none fits exactly. So
windows are full, and only the last one of a partition is padded. Windows of
one context are then dealt to steps of equal token counts so that the steps
have about the same attention work.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from wakeline.llm.bpe import RANK_FILE, open_merger
from wakeline.llm.columns import text_slices
from wakeline.llm.pretokens import cut_texts

CONTEXTS = (2048, 1024, 512, 256)
#: Tokens that a task packs together.
POOL_TOKENS = 1 << 21
#: A text is cut into parts of at least so many tokens, where there is a choice.
LEAST_PART = 32

FIELDS = [T.StructField("start", T.LongType()), T.StructField("length", T.LongType()), T.StructField("ids", T.BinaryType()),
          T.StructField("doc_tokens", T.LongType()), T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType()),
          T.StructField("context", T.IntegerType()), T.StructField("step_id", T.LongType())]


@dataclass
class Piece:
    """A run of one text's tokens."""

    row: int
    start: int
    ids: np.ndarray
    total: int

    def cut(self, size: int) -> tuple[Piece, Piece]:
        return Piece(self.row, self.start, self.ids[:size], self.total), Piece(self.row, self.start + size, self.ids[size:], self.total)


class Shelves:
    """Pieces by length; the set of lengths present is one integer's bits."""

    def __init__(self, longest: int):
        self.pieces: list[list[Piece]] = [[] for _ in range(longest + 1)]
        self.present = 0

    def put(self, piece: Piece) -> None:
        self.pieces[len(piece.ids)].append(piece)
        self.present |= 1 << len(piece.ids)

    def take(self, length: int) -> Piece:
        piece = self.pieces[length].pop()
        if not self.pieces[length]:
            self.present ^= 1 << length
        return piece

    def longest(self, at_most: int) -> int:
        """The greatest length present up to ``at_most``, else 0."""
        return max((self.present & ((1 << at_most + 1) - 1)).bit_length() - 1, 0) if at_most > 0 else 0

    def shortest(self, at_least: int) -> int:
        """The smallest length present from ``at_least`` on, else 0."""
        above = self.present >> at_least
        return at_least + (above & -above).bit_length() - 1 if above else 0

    def fitting(self, gap: int) -> Piece | None:
        """What to put into a gap: a whole piece, or the start of one; None if all pieces together don't fill it."""
        if self.present >> gap & 1:
            return self.take(gap)
        if length := self.longest(gap - LEAST_PART):
            return self.take(length)
        if length := self.shortest(gap + LEAST_PART) or self.shortest(gap):
            part, rest = self.take(length).cut(gap)
            self.put(rest)
            return part
        length = self.longest(gap)
        return self.take(length) if length else None


@dataclass
class Packer:
    """Packs the texts of one partition; holds about ``POOL_TOKENS`` tokens at a time."""

    contexts: Sequence[int]
    step_tokens: int
    first_id: int
    shelves: Shelves = field(init=False)
    windows: dict[int, list[list[Piece]]] = field(init=False)
    sequences: int = 0
    steps: int = 0

    def __post_init__(self):
        self.shelves = Shelves(self.contexts[0])
        self.windows = {c: [] for c in self.contexts}

    def add(self, piece: Piece) -> None:
        longest = self.contexts[0]
        while len(piece.ids) > longest:
            window, piece = piece.cut(longest)
            self.windows[longest].append([window])
        self.shelves.put(piece)

    def pack(self) -> None:
        """Fill windows, from the longest context on, until what is left fills none."""
        for context, shorter in zip(self.contexts, [*self.contexts[1:], 0]):
            while (length := self.shelves.longest(context)) > shorter:
                window = [self.shelves.take(length)]
                gap = context - length
                while gap and (piece := self.shelves.fitting(gap)):
                    window.append(piece)
                    gap -= len(piece.ids)
                if gap:
                    for piece in window:
                        self.shelves.put(piece)
                    return
                self.windows[context].append(window)

    def last(self) -> None:
        """Put what is left into one window of the longest context, which is then not full."""
        rest = [piece for pieces in self.shelves.pieces for piece in pieces]
        if rest:
            self.windows[self.contexts[0]].append(rest)
            self.shelves = Shelves(self.contexts[0])

    def deal(self, all_: bool) -> Iterator[tuple[Piece, int, int, int, int]]:
        """Pieces of whole steps as (piece, sequence, offset, context, step); ``all_`` adds one smaller step for each context."""
        for context, windows in self.windows.items():
            width = max(self.step_tokens // context, 1)
            whole = len(windows) // width * width
            yield from self._to_steps(windows[:whole], whole // width, context)
            self.windows[context] = windows[whole:]
            if all_ and windows[whole:]:
                yield from self._to_steps(windows[whole:], 1, context)
                self.windows[context] = []

    def _to_steps(self, windows: list[list[Piece]], steps: int, context: int) -> Iterator[tuple[Piece, int, int, int, int]]:
        # Attention work grows with the squares of the lengths; dealt back and forth, each step gets large and small ones.
        for i, window in enumerate(sorted(windows, key=lambda window: -sum(len(piece.ids) ** 2 for piece in window))):
            turn, place = divmod(i, steps)
            step, offset = self.steps + (steps - 1 - place if turn % 2 else place), 0
            for piece in window:
                yield piece, self.first_id + self.sequences, offset, context, self.first_id + step
                offset += len(piece.ids)
            self.sequences += 1
        self.steps += steps

    def held(self) -> list[Piece]:
        return [piece for pieces in self.shelves.pieces for piece in pieces] + [
            piece for windows in self.windows.values() for window in windows for piece in window]


def pack_texts(docs: DataFrame, text: str = "text", contexts: Sequence[int] = CONTEXTS, end_id: int = 1, step_tokens: int = 16384,
               tokenizers: str | None = None, rank_file: str = RANK_FILE, drop: Sequence[str] = ()) -> DataFrame:
    """The token ids of all texts, each followed by ``end_id``, as pieces of packed sequences.

    One row for each piece, with the columns of its row in ``docs`` and

    * ``start``, ``length``, ``doc_tokens``: which of its text's tokens it holds, and how many the text has;
    * ``ids``: these tokens as little-endian 32-bit integers;
    * ``sequence_id``, ``offset``, ``context``: where it lies, and the sequence's size;
    * ``step_id``: the training step; steps have ``step_tokens`` tokens in sequences of one context.

    Sequences are full but for the last one of each partition. Each partition
    is packed on its own in bounded memory, so nothing is shuffled and a lost
    task is simply run again. A null or empty text is packed as its end token.
    Repeated rows and ids are texts of their own. A column of ``docs`` that has
    the name of a new one is replaced; ``drop`` names columns to leave out.
    ``contexts`` are descending powers of two.
    """
    gone = {f.name for f in FIELDS} | {c.lower() for c in drop}
    kept = [f for f in docs.schema.fields if f.name.lower() not in gone]
    schema = T.StructType([*kept, *FIELDS])
    read = [text, *(f.name for f in kept if f.name != text)]
    passed = [read.index(f.name) for f in kept]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merger = open_merger(tokenizers, rank_file)
        packer = Packer(contexts, step_tokens, TaskContext.get().partitionId() << 33)
        rows: list[pa.Table] = []
        known = tokens = 0

        def packed(all_: bool) -> Iterator[pa.RecordBatch]:
            nonlocal rows, known, tokens
            packer.pack()
            if all_:
                packer.last()
            table = pa.concat_tables(rows).combine_chunks() if rows else None
            out: list[tuple[Piece, int, int, int, int]] = []
            size = 0
            for item in packer.deal(all_):
                out.append(item)
                size += len(item[0].ids)
                if size >= POOL_TOKENS:
                    yield from to_batches(out, table)
                    out, size = [], 0
            if out:
                yield from to_batches(out, table)
            held = packer.held()
            known, tokens = len(held), sum(len(piece.ids) for piece in held)
            rows = [table.take(pa.array([piece.row for piece in held], pa.int64()))] if held else []
            for row, piece in enumerate(held):
                piece.row, piece.ids = row, piece.ids.copy()

        def to_batches(out: list, table: pa.Table) -> list[pa.RecordBatch]:
            pieces, sequence, offset, context, step = zip(*out)
            sizes = np.fromiter((len(p.ids) for p in pieces), np.int64, len(pieces))
            ids = np.concatenate([p.ids for p in pieces]).astype("<u4")
            ends = np.concatenate([[0], np.cumsum(sizes * 4)]).astype(np.int32)
            made = [pa.array([p.start for p in pieces], pa.int64()), pa.array(sizes),
                    pa.Array.from_buffers(pa.binary(), len(pieces), [None, pa.py_buffer(ends), pa.py_buffer(ids)]),
                    pa.array([p.total for p in pieces], pa.int64()), pa.array(sequence, pa.int64()), pa.array(offset, pa.int64()),
                    pa.array(context, pa.int32()), pa.array(step, pa.int64())]
            taken = table.take(pa.array([p.row for p in pieces], pa.int64()))
            return pa.Table.from_arrays([*(taken.column(i) for i in range(len(kept))), *made], names=schema.names).combine_chunks().to_batches()

        for batch in batches:
            done = 0
            for part in text_slices(batch.column(0)):
                here = batch.slice(done, len(part))
                done += len(part)
                # One column at least, so that the table knows its length.
                rows.append(pa.Table.from_arrays([*(here.column(i) for i in passed), pa.nulls(len(part))], names=[str(i) for i in range(len(passed) + 1)]))
                cut = cut_texts(part)
                ids, sizes = merger.encode(cut)
                ends = np.concatenate([[0], np.cumsum(sizes)])[cut.first].tolist()
                for row, (a, b) in enumerate(zip(ends, ends[1:])):
                    packer.add(Piece(known + row, 0, np.append(ids[a:b], np.int32(end_id)), b - a + 1))
                known += len(part)
                tokens += ends[-1] + len(part)
                if tokens >= POOL_TOKENS:
                    yield from packed(False)
        yield from packed(True)

    return docs.select(*[f"`{c}`" for c in read]).mapInArrow(run, schema)
