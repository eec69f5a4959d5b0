"""Thinning of tracks to the reports that carry their shape."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

# Rows of whole legs that a task thins together.
TOGETHER = 200_000


def shape_points(x: np.ndarray, y: np.ndarray, starts: np.ndarray, tolerance: float) -> np.ndarray:
    """Which points carry the shape of their line; ``starts`` are the lines' first indices.

    A line's ends are kept. Between two kept points, the one farthest from the
    segment that joins them (the earliest of equals) is kept if it is farther
    than ``tolerance``, and both sides are then treated alike; otherwise all
    between them are dropped. The open segments of all lines are a list that is
    worked through side by side, so that deep lines need no recursion.
    """
    n = len(x)
    kept = np.zeros(n, bool)
    a, b = starts, np.append(starts[1:], n) - 1
    kept[a] = kept[b] = True
    while True:
        inner = b - a > 1
        a, b = a[inner], b[inner]
        if not len(a):
            return kept
        sizes = b - a - 1
        first = np.cumsum(sizes) - sizes
        of = np.repeat(np.arange(len(a)), sizes)
        at = np.arange(len(of)) - first[of] + a[of] + 1
        dx, dy = x[b] - x[a], y[b] - y[a]
        square = dx * dx + dy * dy
        px, py = x[at] - x[a][of], y[at] - y[a][of]
        with np.errstate(divide="ignore", invalid="ignore"):
            along = np.where(square[of] > 0, (px * dx[of] + py * dy[of]) / square[of], 0.0)
        along = np.clip(along, 0.0, 1.0)
        away = np.hypot(px - along * dx[of], py - along * dy[of])
        farthest = np.maximum.reduceat(away, first)
        split = farthest > tolerance
        top = np.flatnonzero(away == farthest[of])
        middle = at[top[np.searchsorted(top, first)]][split]
        kept[middle] = True
        a, b = np.concatenate([a[split], middle]), np.concatenate([middle, b[split]])


def _differs(column: pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks()
    return pc.not_equal(column.slice(1), column.slice(0, len(column) - 1)).to_numpy(zero_copy_only=False)


def simplify_legs(clean: DataFrame, tolerance: float = 50.0, row_id: str = "report_id") -> DataFrame:
    """The rows of each leg that carry its shape, unchanged; dropped ones lie within ``tolerance`` metres of what is left.

    A task reads its legs in track order and thins several at a time; it holds
    no more than ``TOGETHER`` rows and one leg, which the span of its reports
    bounds to one row a second.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def thinned(table: pa.Table, starts: np.ndarray) -> list[pa.RecordBatch]:
            x, y = (table.column(c).to_numpy() for c in ("x", "y"))
            return table.take(pa.array(np.flatnonzero(shape_points(x, y, starts, tolerance)))).combine_chunks().to_batches()

        held: list[pa.RecordBatch] = []
        waiting, enough = 0, TOGETHER
        for batch in batches:
            held.append(batch)
            waiting += len(batch)
            if waiting < enough:
                continue
            table = pa.Table.from_batches(held)
            starts = np.concatenate([[0], np.flatnonzero(_differs(table.column("id")) | _differs(table.column("leg_seq"))) + 1])
            # The last leg may go on in the next batch.
            last = int(starts[-1])
            if last:
                yield from thinned(table.slice(0, last), starts[:-1])
            held = table.slice(last).combine_chunks().to_batches()
            waiting = len(table) - last
            enough = max(TOGETHER, 2 * waiting)
        if waiting:
            table = pa.Table.from_batches(held)
            starts = np.concatenate([[0], np.flatnonzero(_differs(table.column("id")) | _differs(table.column("leg_seq"))) + 1])
            yield from thinned(table, starts)

    ordered = clean.repartition("id", "leg_seq").sortWithinPartitions("id", "leg_seq", "t", row_id)
    return ordered.mapInArrow(run, clean.schema)
