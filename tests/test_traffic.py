"""Voyages, shared ids, inferred statuses and forecasts against plain restatements on small made-up tracks."""

import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from helpers import tracks
from wakeline.operators import forecast, kinematics, legs, places, sharedids, statuses, voyages


# ------------------------------------------------------------ voyages

def test_voyages_equal_a_plain_log(spark):
    rng = random.Random(5)
    stops, reports = [], []
    for v in range(6):
        t = rng.randrange(1000)
        for _ in range(12):
            end = t + rng.randrange(600, 4000)
            stops.append((v, t, end, rng.choice([0.0, 5e3, 9e4]) + rng.uniform(0, 400), 0.0))
            t = end + rng.randrange(60, 90_000)
        before, t = None, stops[-12][1]
        due = {s for stop in stops[-12:] for s in stop[1:3]}
        times = sorted(due | {rng.randrange(t, stops[-1][2]) for _ in range(300)})
        for t in times:
            reports.append((v, t, None if before is None else float(t - before), None if before is None else rng.uniform(0, 900)))
            before = t
    placed = places.in_places(spark.createDataFrame(stops, "id long, start_t long, end_t long, x double, y double"))
    clean = spark.createDataFrame(reports, "id long, t long, dt double, dist_m double")
    got = voyages.voyages(placed, clean, 1800).collect()

    def place(stop):
        return min((s[1], s[0]) for s in stops if abs(s[3] - stop[3]) < 1000)

    want = {}
    for a, b in zip(stops, stops[1:]):
        if a[0] == b[0] and place(a) != place(b):
            way = [r for r in reports if r[0] == a[0] and a[2] < r[1] <= b[1]]
            want[a[0], a[2]] = (b[1], *place(a), *place(b), round(sum(r[3] for r in way), 6), sum(r[2] for r in way if r[2] > 1800))
    assert {(r["id"], r["depart_t"]): (r["arrive_t"], r["from_start_t"], r["from_id"], r["to_start_t"], r["to_id"], round(r["distance_m"], 6), r["gap_s"])
            for r in got} == want
    assert len(want) > 30 and all(r["duration_s"] == r["arrive_t"] - r["depart_t"] for r in got)


# ------------------------------------------------------------ shared ids

def plain_tracks(points, max_speed=25.0):
    latest, numbers = [], []
    for t, x, y in points:
        able = [(math.hypot(x - u, y - w), i) for i, (s, u, w) in enumerate(latest) if math.hypot(x - u, y - w) / (t - s) <= max_speed]
        i = min(able)[1] if able else len(latest)
        latest[i:i + 1] = [(t, x, y)]
        numbers.append(i)
    sizes = Counter(numbers)
    main = min(sizes, key=lambda i: (-sizes[i], i))
    return [(i, i == main) for i in numbers]


def test_two_vessels_under_one_id(spark):
    rows = legs.segment_legs(tracks(spark, {1: [(0, 0), (10, 9000), (20, 100), (30, 9100), (40, 200)]}), 1800)
    got = sharedids.shared_id_tracks(rows).orderBy("t").collect()
    assert [(r["track_no"], r["main"]) for r in got] == [(0, True), (1, False), (0, True), (1, False), (0, True)]
    assert sharedids.shared_id_tracks(rows.limit(0)).count() == 0


@pytest.mark.parametrize("batch", [7, 10_000])
def test_shared_ids_equal_a_plain_search(spark, batch):
    rng = random.Random(8)
    vessels = {}
    for v in range(12):
        at = [[rng.uniform(0, 2e4), rng.uniform(0, 2e4)] for _ in range(1 + v % 4)]
        t, points = 0, []
        for i in range(150):
            t += 5000 if i % 60 == 59 else rng.randrange(1, 60)
            # The first vessel is alone for a while; the last ones outnumber it.
            ship = at[0 if i % 60 < 10 else rng.randrange(len(at))]
            ship[0] += rng.uniform(-20, 20)
            points.append((t, ship[0], ship[1] + (rng.random() < 0.02) * 5e4))
        vessels[v] = points
    rows = legs.segment_legs(tracks(spark, vessels), 1800)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    try:
        got = defaultdict(list)
        for r in sharedids.shared_id_tracks(rows).orderBy("t").collect():
            got[r["id"], r["leg_seq"]].append((r["t"], r["x"], r["y"], r["track_no"], r["main"]))
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert len(got) == 36
    for leg in got.values():
        assert [r[3:] for r in leg] == plain_tracks([r[:3] for r in leg])
    assert any(r[4] and r[3] for leg in got.values() for r in leg)


# ------------------------------------------------------------ statuses

def moving(spark, statuses_of):
    """Vessels 0 to 5 lie still, 6 to 11 sail at 5 m/s; ``statuses_of`` gives a vessel's reported status."""
    clean = kinematics.add_steps(legs.segment_legs(tracks(spark, {
        v: [(60 * i, 300.0 * i * (v > 5)) for i in range(20)] for v in range(12)}), 1800).drop("dt"))
    known = spark.createDataFrame([(v, statuses_of(v)) for v in range(12)], "id long, nav_status int")
    return clean.join(known, "id")


def answers(rows):
    found = defaultdict(set)
    for r in statuses.likely_status(rows, 1800).where("dt is not null").select("id", "likely_status").distinct().collect():
        found[r[0]].add(r[1])
    return {v: found[v].pop() if len(found[v]) == 1 else found[v] for v in found}


def test_status_follows_movement(spark):
    want = {v: 5 if v < 6 else 0 for v in range(12)}
    assert answers(moving(spark, lambda v: 5 if v < 6 else 0)) == want
    # Vessels that are wrong, undefined or silent about themselves get the same answers.
    assert answers(moving(spark, lambda v: {0: 0, 1: 15, 6: None, 7: 5}.get(v, want[v]))) == want


def test_status_of_the_only_vessel_that_knows_one(spark):
    got = answers(moving(spark, lambda v: 8 if v == 3 else 15))
    assert got == {v: None if v == 3 else 8 for v in range(12)}


# ------------------------------------------------------------ forecasts

def circling(spark, vessels):
    """Positions of vessels that sail the same circle of 4 km radius at 8 m/s, one a minute."""
    rows = [(v, 0, 60 * i, 4000 * math.cos(v + 0.12 * i), 4000 * math.sin(v + 0.12 * i)) for v in vessels for i in range(200)]
    return spark.createDataFrame(rows, "id long, leg_seq long, t long, x double, y double")


def test_forecast_learns_a_bend(spark):
    learned = forecast.learn(forecast.moments(circling(spark, range(10)), 600), 600)
    fresh = forecast.moments(circling(spark, [77]), 600).where("vx is not null and dx is not null")
    off = forecast.predict(fresh, learned, 600).agg(
        F.avg(F.hypot(F.expr("to_x - x - dx"), F.expr("to_y - y - dy"))), F.avg(F.hypot(F.expr("vx * 600 - dx"), F.expr("vy * 600 - dy")))).first()
    assert off[0] < off[1] / 3


def test_forecast_without_knowledge(spark):
    latest = spark.createDataFrame([(1, 10.0, 20.0, 3.0, 4.0), (2, 1.0, 2.0, 0.1, 0.0), (3, 5.0, 6.0, None, None)],
                                   "id long, x double, y double, vx double, vy double")
    nothing = forecast.learn(forecast.moments(circling(spark, [1]).limit(0), 600), 600)
    got = {r["id"]: (r["to_x"], r["to_y"]) for r in forecast.predict(latest, nothing, 600).collect()}
    assert got == {1: (pytest.approx(1810.0), pytest.approx(2420.0)), 2: (1.0, 2.0), 3: (5.0, 6.0)}
