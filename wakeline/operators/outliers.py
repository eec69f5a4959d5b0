"""Speed-outlier removal to a fixpoint, in one streaming pass per vessel.

The rule works in whole-table passes: each pass removes, at once, every
row whose step from the previous remaining row has ``dt <= leg_gap`` and breaks
the speed limit; steps are recomputed and passes repeat until one removes
nothing. First the too-fast limit runs to its fixpoint, then the too-slow one.

Repeating passes over the table would cost one sort per pass. The same result
comes from a single ordered scan that tells, for each row, the pass in which it
is removed (or that it survives), using a stack of earlier rows:

* rows are read in track order; the stack holds ``(row, pass)`` pairs whose
  pass numbers strictly decrease from bottom to top, the bottom being the last
  survivor;
* a new row is compared with the top entry, which is its predecessor during
  passes ``k .. pass(entry)`` (``k`` starts at 1). If that step breaks the
  limit, the row goes in pass ``k``; otherwise ``k = pass(entry) + 1`` and the
  next entry down is tried. A step longer than ``leg_gap`` or reaching a
  survivor without a violation means the row survives;
* entries whose pass is not later than the new row's are popped, since the new
  row outlives them and shadows them for every later row; then it is pushed.

Each row is pushed and popped once, so the scan is linear. Pass numbers equal
the whole-table pass numbers because removals only widen gaps, which makes the
passes independent between stretches separated by gaps above ``leg_gap``.

The same scan then emits, for every survivor, its final step from the previous
survivor, its leg number within the vessel and whether the vessel has enough survivors.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from wakeline.functions.geo import EARTH_RADIUS
from wakeline.settings import CleaningSettings

SCAN_FIELDS = [
    T.StructField("drop_phase", T.StringType()),
    T.StructField("drop_pass", T.IntegerType()),
    T.StructField("dt", T.DoubleType()),
    T.StructField("dlon", T.DoubleType()),
    T.StructField("dlat", T.DoubleType()),
    T.StructField("dist_m", T.DoubleType()),
    T.StructField("speed", T.DoubleType()),
    T.StructField("leg_seq", T.LongType()),
]

SCAN_TYPES = {"drop_pass": pa.int32(), "leg_seq": pa.int64()}

_INF = math.inf

# Ship this module's code with the task, so executors need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _haversine(lon1, lat1, lon2, lat2):
    p1, p2 = math.radians(lat1), math.radians(lat2)
    dphi = p2 - p1
    dlam = math.radians(lon2) - math.radians(lon1)
    a = math.sin(dphi / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(dlam / 2) ** 2
    return 2 * EARTH_RADIUS * math.asin(math.sqrt(a))


class _Removal:
    """Stack state of one fixpoint phase along one vessel's track."""

    __slots__ = ("stack", "gap", "limit", "too_fast", "haversine")

    def __init__(self, gap, limit, too_fast, haversine):
        self.stack = []
        self.gap = gap
        self.limit = limit
        self.too_fast = too_fast
        self.haversine = haversine

    def reset(self):
        self.stack = []

    def decide(self, t, x, y, lon, lat):
        """Return the pass that removes this row, or infinity if it survives."""
        stack = self.stack
        k = 1
        d = _INF
        for i in range(len(stack) - 1, -1, -1):
            ti, xi, yi, loi, lai, di = stack[i]
            dt = t - ti
            if dt > self.gap:
                break
            if self.haversine:
                dist = _haversine(loi, lai, lon, lat)
            else:
                dx, dy = x - xi, y - yi
                dist = math.sqrt(dx * dx + dy * dy)
            if dt != 0:
                speed = dist / dt
                if (speed > self.limit) if self.too_fast else (speed < self.limit):
                    d = k
                    break
            if di == _INF:
                break
            k = di + 1
        while stack and stack[-1][5] <= d:
            stack.pop()
        stack.append((t, x, y, lon, lat, d))
        return d


class _Phase:
    """One fixpoint phase over a stream of rows, with the trivial runs taken in bulk.

    A row whose predecessor survived and whose step from it breaks no limit
    survives as well, and the stack then holds just that row. Such runs are
    found with array operations; the stack is walked only from a violating
    step until the next survivor.
    """

    def __init__(self, removal: _Removal):
        self.removal = removal
        self.last = None          # (id, t, x, y, lon, lat) of the last row seen
        self.last_survived = False

    def _violations(self, ids, t, x, y, lon, lat):
        """Whether the step from the previous row breaks the limit; False across vessels."""
        r = self.removal
        n = len(t)
        if n == 0:
            return np.zeros(0, bool), np.zeros(0, bool)
        if self.last is not None:
            pid, pt, px, py, plo, pla = self.last
            p_ids = np.concatenate([[pid], ids[:-1]])
            p_t = np.concatenate([[pt], t[:-1]])
            p_x, p_y = np.concatenate([[px], x[:-1]]), np.concatenate([[py], y[:-1]])
            p_lo, p_la = np.concatenate([[plo], lon[:-1]]), np.concatenate([[pla], lat[:-1]])
            new_vessel = p_ids != ids
        else:
            p_t = np.concatenate([[t[0]], t[:-1]])
            p_x, p_y = np.concatenate([[x[0]], x[:-1]]), np.concatenate([[y[0]], y[:-1]])
            p_lo, p_la = np.concatenate([[lon[0]], lon[:-1]]), np.concatenate([[lat[0]], lat[:-1]])
            new_vessel = np.concatenate([[True], ids[1:] != ids[:-1]])
        dt = (t - p_t).astype(float)
        if r.haversine:
            dist = _haversine_np(p_lo, p_la, lon, lat)
        else:
            dx, dy = x - p_x, y - p_y
            dist = np.sqrt(dx * dx + dy * dy)
        with np.errstate(divide="ignore", invalid="ignore"):
            speed = np.where(dt != 0, dist / np.where(dt != 0, dt, 1.0), np.nan)
        bad = (dt <= r.gap) & ((speed > r.limit) if r.too_fast else (speed < r.limit))
        return bad & ~new_vessel, new_vessel

    def run(self, ids, t, x, y, lon, lat):
        """Removal pass per row (infinity for survivors) for rows given in track order."""
        n = len(t)
        d = np.full(n, _INF)
        bad, new_vessel = self._violations(ids, t, x, y, lon, lat)
        idx_bad = np.flatnonzero(bad)
        r = self.removal
        simple = self.last_survived
        j = 0
        b = 0
        while j < n:
            if new_vessel[j]:
                r.reset()
                simple = True
            if simple and not bad[j]:
                while b < len(idx_bad) and idx_bad[b] < j:
                    b += 1
                k = idx_bad[b] if b < len(idx_bad) else n
                j = k
                continue
            if simple:
                if j > 0:
                    r.stack = [(t[j - 1], x[j - 1], y[j - 1], lon[j - 1], lat[j - 1], _INF)]
                else:
                    _, pt, px, py, plo, pla = self.last
                    r.stack = [(pt, px, py, plo, pla, _INF)]
            dj = r.decide(t[j], x[j], y[j], lon[j], lat[j])
            d[j] = dj
            simple = dj == _INF
            j += 1
        if n:
            self.last = (ids[-1], t[-1], x[-1], y[-1], lon[-1], lat[-1])
            self.last_survived = bool(d[-1] == _INF)
        return d


def _haversine_np(lon1, lat1, lon2, lat2):
    p1, p2 = np.radians(lat1), np.radians(lat2)
    dphi = p2 - p1
    dlam = np.radians(lon2) - np.radians(lon1)
    a = np.sin(dphi / 2) ** 2 + np.cos(p1) * np.cos(p2) * np.sin(dlam / 2) ** 2
    return 2 * EARTH_RADIUS * np.arcsin(np.sqrt(a))


def _scanner(settings: CleaningSettings, slow_enabled: bool):
    gap = float(settings.leg_gap)
    haversine = settings.metric == "haversine"
    fast = _Phase(_Removal(gap, settings.max_speed_ms, True, haversine))
    slow = _Phase(_Removal(gap, settings.min_speed_ms, False, haversine))
    carry = {"prev": None, "leg": -1}

    def final_steps(ids, t, x, y, lon, lat):
        """Steps from the previous survivor and leg numbers within each vessel."""
        n = len(t)
        prev = carry["prev"]
        if prev is not None:
            pid, pt, px, py, plo, pla = prev
            p_ids = np.concatenate([[pid], ids[:-1]])
            p_t, p_x, p_y = np.concatenate([[pt], t[:-1]]), np.concatenate([[px], x[:-1]]), np.concatenate([[py], y[:-1]])
            p_lo, p_la = np.concatenate([[plo], lon[:-1]]), np.concatenate([[pla], lat[:-1]])
            new_vessel = p_ids != ids
        else:
            p_t, p_x, p_y = np.concatenate([[t[0]], t[:-1]]), np.concatenate([[x[0]], x[:-1]]), np.concatenate([[y[0]], y[:-1]])
            p_lo, p_la = np.concatenate([[lon[0]], lon[:-1]]), np.concatenate([[lat[0]], lat[:-1]])
            new_vessel = np.concatenate([[True], ids[1:] != ids[:-1]])
        dt = (t - p_t).astype(float)
        dx, dy = x - p_x, y - p_y
        dist = _haversine_np(p_lo, p_la, lon, lat) if haversine else np.sqrt(dx * dx + dy * dy)
        with np.errstate(divide="ignore", invalid="ignore"):
            speed = np.where(dt != 0, dist / np.where(dt != 0, dt, 1.0), np.nan)
        for a in (dt, dx, dy, dist, speed):
            a[new_vessel] = np.nan
        start = new_vessel | (dt > gap)
        seg = np.cumsum(new_vessel)
        cs = np.cumsum(start)
        seg_first = np.flatnonzero(np.concatenate([[True], seg[1:] != seg[:-1]]))
        before = cs[seg_first] - start[seg_first]
        base = np.full(len(seg_first), -1, dtype=np.int64)
        if prev is not None and not new_vessel[0]:
            base[0] = carry["leg"]
        leg = base[np.searchsorted(seg_first, np.arange(n), side="right") - 1] + cs - before[
            np.searchsorted(seg_first, np.arange(n), side="right") - 1]
        carry["prev"] = (ids[-1], t[-1], x[-1], y[-1], lon[-1], lat[-1])
        carry["leg"] = int(leg[-1])
        return dt, dx, dy, dist, speed, leg

    def run(batches):
        for batch in batches:
            n = batch.num_rows
            ids, t, x, y, lon, lat = (batch.column(c).to_numpy(zero_copy_only=False)
                                      for c in ("id", "t", "x", "y", "lon", "lat"))
            phase = np.full(n, None, dtype=object)
            cols = {f.name: np.full(n, np.nan) for f in SCAN_FIELDS[1:]}
            d1 = fast.run(ids, t, x, y, lon, lat)
            gone = d1 != _INF
            phase[gone], cols["drop_pass"][gone] = "too_fast", d1[gone]
            keep = np.flatnonzero(~gone)
            if slow_enabled and len(keep):
                d2 = slow.run(ids[keep], t[keep], x[keep], y[keep], lon[keep], lat[keep])
                gone2 = keep[d2 != _INF]
                phase[gone2], cols["drop_pass"][gone2] = "too_slow", d2[d2 != _INF]
                keep = keep[d2 == _INF]
            if len(keep):
                steps = final_steps(ids[keep], t[keep], x[keep], y[keep], lon[keep], lat[keep])
                for name, values in zip(("dt", "dlon", "dlat", "dist_m", "speed", "leg_seq"), steps):
                    cols[name][keep] = values
            # The input columns go on as they came; NaN stands for missing only in the new ones.
            new = [pa.array(phase, pa.string())]
            new += [pa.array(v, pa.float64(), from_pandas=True).cast(SCAN_TYPES.get(c, pa.float64()))
                    for c, v in cols.items()]
            yield pa.RecordBatch.from_arrays(batch.columns + new, batch.schema.names + ["drop_phase", *cols])

    return run


def _with_sizes(batches, min_rows: int):
    """Add ``large``: whether the row's vessel has more than ``min_rows`` survivors; NULL for removed rows.

    Only a vessel's first ``min_rows`` survivors wait for the answer, however long its track is.
    """
    def marked(batch, large):
        return pa.RecordBatch.from_arrays([*batch.columns, pa.array(large, pa.bool_())], [*batch.schema.names, "large"])

    waiting, last, count = [], None, 0
    for batch in batches:
        survived = batch.column("drop_phase").is_null()
        removed, batch = batch.filter(pc.invert(survived)), batch.filter(survived)
        if removed.num_rows:
            yield marked(removed, [None] * removed.num_rows)
        if not batch.num_rows:
            continue
        ids = batch.column("id").to_numpy(zero_copy_only=False)
        starts = np.flatnonzero(np.concatenate([[True], ids[1:] != ids[:-1]]))
        rows = np.diff(np.append(starts, len(ids)))
        sizes = rows.copy()
        if last is not None and ids[0] == last:
            sizes[0] += count
        # The waiting vessel either goes on here or was complete, and then too small.
        known = len(starts) > 1 or sizes[0] > min_rows or ids[0] != last
        if known:
            large = ids[0] == last and bool(sizes[0] > min_rows)
            yield from (marked(b, [large] * b.num_rows) for b in waiting)
            waiting = []
        last, count = ids[-1], sizes[-1]
        end = len(ids) if count > min_rows else int(starts[-1])
        if end:
            yield marked(batch.slice(0, end), np.repeat(sizes > min_rows, rows)[:end])
        if end < len(ids):
            waiting.append(batch.slice(end))
    yield from (marked(b, [False] * b.num_rows) for b in waiting)


def scan_tracks(complete: DataFrame, settings: CleaningSettings = CleaningSettings(),
                row_id: str = "report_id", slow: bool | None = None,
                locate: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Run both outlier fixpoints and the final step kinematics over complete rows.

    Input: deduplicated rows with ``id, t, x, y, lon, lat`` and ``row_id``.
    Output: every input column plus ``drop_phase`` ('too_fast', 'too_slow' or
    NULL for a survivor), ``drop_pass`` (the pass that removed the row) and, for
    survivors, ``dt, dlon, dlat, dist_m, speed`` from the previous survivor and
    ``leg_seq`` and ``large``, whether their vessel has more than ``min_rows`` of them. The too-slow phase runs only when its limit can fire
    (``min_speed > 0``) unless ``slow`` forces it.

    Rows are hash-partitioned by vessel and sorted by ``(t, row_id)``; each task
    then streams through its vessels keeping only the stack, so memory does not
    grow with track length. ``locate`` adds ``x`` and ``y`` to rows that lack them;
    with it they are computed again after the shuffle instead of being moved.
    """
    if slow is None:
        slow = settings.min_speed_ms > 0
    drop = [c for c in complete.columns if c in {"large", *(f.name for f in SCAN_FIELDS)}]
    complete = complete.drop(*drop)
    moved = complete.drop("x", "y") if locate else complete
    ordered = moved.repartition("id").sortWithinPartitions("id", "t", row_id)
    if locate:
        ordered = locate(ordered)
    schema = T.StructType([*ordered.schema.fields, *SCAN_FIELDS, T.StructField("large", T.BooleanType())])
    scan, min_rows = _scanner(settings, slow), int(settings.min_rows)
    return ordered.mapInArrow(lambda batches: _with_sizes(scan(batches), min_rows), schema)
