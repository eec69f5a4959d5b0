"""Vessels that transmit under one id, told apart by what a vessel can sail."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wakeline.sources.workspace import materialize, new_run_dir


class Tracks:
    """The tracks begun so far in one leg, each with its latest report."""

    def __init__(self, max_speed: float):
        self.max_speed = max_speed
        self.latest: list[tuple[int, float, float]] = []

    def join(self, t: int, x: float, y: float) -> int:
        """Number of the track that a report joins: the nearest one that could have sailed there, or else a new one."""
        nearest, away = len(self.latest), math.inf
        for number, (before, u, v) in enumerate(self.latest):
            dx, dy = x - u, y - v
            distance = math.sqrt(dx * dx + dy * dy)
            if distance < away and t > before and distance / (t - before) <= self.max_speed:
                nearest, away = number, distance
        self.latest[nearest:nearest + 1] = [(t, x, y)]
        return nearest


def track_numbers(rows: DataFrame, max_speed: float = 25.0, row_id: str = "report_id") -> DataFrame:
    """Rows with ``track_no`` (0, 1, ... per leg): which of the vessels sharing the id sent the report.

    ``rows`` has ``id, leg_seq, t, x, y``. A task reads its legs in track order
    and holds one batch and the latest report of each track. Up to a leg's first
    step that no vessel could sail, all of it is one track and needs no search.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        leg, tracks = None, Tracks(max_speed)
        for batch in batches:
            ids, legs, t, x, y = (batch.column(c).to_numpy() for c in ("id", "leg_seq", "t", "x", "y"))
            n = len(t)
            numbers = np.zeros(n, np.int64)
            starts = np.flatnonzero(np.concatenate([[True], (ids[1:] != ids[:-1]) | (legs[1:] != legs[:-1])])) if n else []
            dx, dy = np.diff(x), np.diff(y)
            with np.errstate(divide="ignore", invalid="ignore"):
                jumps = np.flatnonzero(~(np.sqrt(dx * dx + dy * dy) / np.diff(t) <= max_speed)) + 1
            for start, end in zip(starts, np.append(starts[1:], n)):
                at = start
                if (ids[start], legs[start]) != leg:
                    leg, tracks = (ids[start], legs[start]), Tracks(max_speed)
                    next_jump = np.searchsorted(jumps, start, side="right")
                    at = min(end, jumps[next_jump]) if next_jump < len(jumps) else end
                    tracks.latest.append((int(t[at - 1]), float(x[at - 1]), float(y[at - 1])))
                numbers[at:end] = [tracks.join(*report) for report in zip(t[at:end].tolist(), x[at:end].tolist(), y[at:end].tolist())]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(numbers)], [*batch.schema.names, "track_no"])

    ordered = rows.repartition("id", "leg_seq").sortWithinPartitions("id", "leg_seq", "t", row_id)
    return ordered.mapInArrow(run, T.StructType([*rows.schema.fields, T.StructField("track_no", T.LongType())]))


def shared_id_tracks(rows: DataFrame, max_speed: float = 25.0, row_id: str = "report_id") -> DataFrame:
    """Every row with its ``track_no`` and ``main``, true on the leg's track with the most reports (of equals the first)."""
    numbered = materialize(track_numbers(rows, max_speed, row_id), new_run_dir(rows.sparkSession, "shared_ids"))
    sizes = numbered.groupBy("id", "leg_seq", "track_no").agg(F.count(F.lit(1)).alias("n"))
    # In nearly all legs the first track is the main one, so only the others take part in the join.
    others = sizes.groupBy("id", "leg_seq").agg(F.max_by("track_no", F.struct("n", -F.col("track_no"))).alias("_main")).where("_main > 0")
    main = F.col("track_no") == F.coalesce("_main", F.lit(0))
    return numbered.join(others, ["id", "leg_seq"], "left").select(*numbered.columns, main.alias("main"))
