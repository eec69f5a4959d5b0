"""Collision warnings against a plain restatement, over a made-up feed that arrives in two parts."""

import math
import random
from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from wakeline.functions import geo
from wakeline.sources import schemas
from wakeline.streaming.collisions import approaches, live_collision_warnings

START = datetime(2026, 3, 28, tzinfo=timezone.utc)


def feed(rng):
    """Vessels that meet in a small bay after ten minutes, two that lie in it, with late messages and one that jumps."""
    rows = []
    for v in range(14):
        x, y = rng.uniform(-0.02, 0.02), rng.uniform(-0.02, 0.02)
        speed = 0.0 if v < 2 else rng.uniform(2, 12) / 111_000
        course = rng.uniform(0, 2 * math.pi)
        if v < 2:
            x, y = 0.001 * v, 0.0
        for i in range(30):
            t = 40 * i + rng.randrange(30) + (400 if i > 20 and v % 3 == 0 else 0)
            late = rng.choice([2, 5, 90, 300]) if rng.random() < 0.3 else 1
            jump = 0.5 if v == 5 and i == 12 else 0.0
            rows.append((v, t, t + late, x + speed * (t - 600) * math.cos(course) + jump, y + speed * (t - 600) * math.sin(course)))
    rows.sort(key=lambda r: (r[2], r[0]))
    return [(i, v, START + timedelta(seconds=t), START + timedelta(seconds=r), lon, lat, 0.0, "RX-0000") for i, (v, t, r, lon, lat) in enumerate(rows)]


def plain_warnings(rows):
    """``rows`` are ``(mmsi, event s, received s, x, y)``."""
    out = {}
    for now in range(0, int(max(r[2] for r in rows)) + 1, 60):
        moving = []
        for v in sorted({r[0] for r in rows}):
            seen = sorted((r[1], r[3], r[4]) for r in rows if r[0] == v and r[2] <= now)[-2:]
            if len(seen) == 2:
                (s, x, y), (t, u, w) = seen
                vx, vy = (u - x) / (t - s), (w - y) / (t - s)
                if now - t < 180 and t - s <= 1800 and math.hypot(vx, vy) <= 25:
                    moving.append((v, u + vx * (now - t), w + vy * (now - t), vx, vy))
        for a in moving:
            for b in moving:
                x, y, vx, vy = (q - p for p, q in zip(a[1:], b[1:]))
                if a[0] < b[0] and max(math.hypot(*a[3:]), math.hypot(*b[3:])) >= 0.5:
                    at = min(max(-(x * vx + y * vy) / (vx * vx + vy * vy), 0), 600) if vx or vy else 0
                    if math.hypot(x + vx * at, y + vy * at) <= 500:
                        out[now, a[0], b[0]] = (round(at, 3), round(math.hypot(x + vx * at, y + vy * at), 3))
    return out


def test_warnings_equal_a_plain_search_also_after_a_stop(spark, tmp_path):
    rows = feed(random.Random(3))
    live = f"{tmp_path}/ais_live.parquet"

    def deliver(part):
        spark.createDataFrame(part, schemas.LIVE).coalesce(1).write.mode("append").parquet(live)

    def positions(part):
        s = F.lit(START.timestamp())
        return [tuple(r) for r in spark.createDataFrame(part, schemas.LIVE).select(
            "mmsi", F.unix_micros("event_time") / 1e6 - s, F.unix_micros("received_at") / 1e6 - s,
            geo.mercator_x("lon", "lat"), geo.mercator_y("lon", "lat")).collect()]

    def warned():
        got = live_collision_warnings(spark, str(tmp_path), f"{tmp_path}/job").withColumn("s", F.unix_seconds("minute")).collect()
        found = {(r["s"] - int(START.timestamp()), r["mmsi_a"], r["mmsi_b"]): (round(r["cpa_s"], 3), round(r["cpa_m"], 3)) for r in got}
        assert len(found) == len(got)
        return found

    half = 217
    deliver(rows[:half])
    assert warned() == plain_warnings(positions(rows[:half]))
    deliver(rows[half:])
    want = plain_warnings(positions(rows))
    assert warned() == want
    assert len(want) > 30


def test_a_pair_comes_up_once_without_a_shuffle_of_pairs(spark):
    """Forty vessels in one bay, a few at rest: every pair is near for the whole ten minutes."""
    known = spark.range(40).selectExpr("1L AS minute_no", "id AS mmsi", "CAST(id AS DOUBLE) AS x", "0D AS y",
                                       "IF(id < 5, 0D, 1D + id / 1000) AS vx", "0D AS vy")
    found = approaches(known)
    pairs = [(r["mmsi_a"], r["mmsi_b"]) for r in found.collect()]
    assert sorted(pairs) == [(a, b) for a in range(40) for b in range(a + 1, 40) if b >= 5]
    assert "Aggregate" not in found._jdf.queryExecution().optimizedPlan().toString()
