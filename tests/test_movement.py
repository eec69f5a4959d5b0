"""Resampled positions, encounters, stop places, thinned legs and ports against plain restatements."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from helpers import tracks
from wakeline import jobs
from wakeline.functions.folding import fold_name
from wakeline.operators import encounters, kinematics, legs, places, ports, simplify, summaries
from wakeline.operators.components import connected_labels


def cleaned(spark, vessels, gap=1800):
    """Hand-made tracks with steps and legs, as the clean leaves them."""
    return kinematics.add_steps(legs.segment_legs(tracks(spark, vessels), gap).drop("dt"))


# ------------------------------------------------------------ even times

def test_positions_at_full_minutes(spark):
    clean = cleaned(spark, {1: [(50, 0), (130, 80), (180, 80), (2000, 5), (2041, 6)], 2: [(60, 7)], 3: [(61, 7), (100, 9)], 4: [(-130, 0), (-50, 80)]})
    out = encounters.resample(clean, 1800, 60).collect()
    assert sorted((r["id"], r["t"], r["leg_seq"], round(r["x"], 9)) for r in out) == [
        (1, 60, 0, 10), (1, 120, 0, 70), (1, 180, 0, 80), (1, 2040, 1, round(5 + 40 / 41, 9)),
        (2, 60, 0, 7), (4, -120, 0, 10), (4, -60, 0, 70)]


# ------------------------------------------------------------ encounters

def plain_encounters(positions, reach, step):
    at = defaultdict(list)
    for v, t, x, y in positions:
        at[t].append((v, x, y))
    close = defaultdict(dict)
    for t, here in at.items():
        for v, x, y in here:
            for w, u, z in here:
                if v < w and math.hypot(x - u, y - z) <= reach:
                    close[v, w][t] = (math.hypot(x - u, y - z), x, y)
    out = set()
    for (v, w), times in close.items():
        for t in times:
            if t - step not in times:
                end = t
                while end + step in times:
                    end += step
                out.add((v, w, t, end, round(min(times[s][0] for s in range(t, end + 1, step)), 6), *times[t][1:]))
    return out


def test_encounters_equal_all_pairs(spark):
    rng = random.Random(4)
    rows = []
    for v in range(25):
        x, y = rng.uniform(-4000, 4000), rng.uniform(-4000, 4000)
        for t in range(0, 1800, 60):
            x, y = x + rng.uniform(-400, 400), y + rng.uniform(-400, 400)
            if rng.random() < 0.9:
                rows.append((v, t, x, y))
    rows += [(90, 0, 2000.0, 0.0), (91, 0, 1000.0, 0.0), (92, 0, -2000.0, -2000.0), (93, 0, -2000.0, -3000.0)]
    got = encounters.encounters(spark.createDataFrame(rows, "id long, t long, x double, y double"), 1000.0, 60).collect()
    want = plain_encounters(rows, 1000.0, 60)
    assert {(r["id_a"], r["id_b"], r["start_t"], r["end_t"], round(r["min_dist_m"], 6), r["x"], r["y"]) for r in got} == want
    assert len(got) == len(want) > 50


# ------------------------------------------------------------ places

def plain_groups(nodes, linked):
    """Sets of nodes connected by ``linked``."""
    left, out = set(nodes), []
    while left:
        group, todo = set(), [left.pop()]
        while todo:
            node = todo.pop()
            group.add(node)
            near = {n for n in left if linked(node, n)}
            left -= near
            todo += near
        out.append(frozenset(group))
    return set(out)


def test_connected_labels(spark):
    rng = random.Random(2)
    links = [(i, i + 1) for i in range(200)] + [(1000, i) for i in range(1001, 1100)] + [(5000 + rng.randrange(80), 5000 + rng.randrange(80)) for _ in range(60)]
    got = defaultdict(set)
    for node, label in connected_labels(spark.createDataFrame(links, "a long, b long")).select("node", "label").collect():
        got[label].add(node)
    both = {(a, b) for a, b in links if a != b} | {(b, a) for a, b in links if a != b}
    assert {frozenset(g) for g in got.values()} == plain_groups({a for a, _ in both}, lambda a, b: (a, b) in both)


@pytest.mark.parametrize("spread", [300.0, 6000.0, 30000.0])
def test_places_equal_all_pairs(spark, spread):
    rng = random.Random(spread)
    stops = [(i % 7, i * 10, i * 10 + rng.randrange(600, 900), rng.gauss(0, spread), rng.gauss(0, spread)) for i in range(150)]
    # Exactly at, and just beyond, the distance that links.
    stops += [(8, 9000, 9700, 5e5, 0.0), (8, 9900, 9990, 5e5 + 1000.0, 0.0), (9, 9000, 9700, 7e5, 0.0), (9, 9900, 9990, 7e5 + 1000.01, 0.0)]
    stops += [stops[0]]
    got = places.stop_places(spark.createDataFrame(stops, "id long, start_t long, end_t long, x double, y double")).collect()
    groups = plain_groups(range(len(stops)), lambda a, b: math.hypot(stops[a][3] - stops[b][3], stops[a][4] - stops[b][4]) <= 1000)
    want = set()
    for group in groups:
        rows = [stops[i] for i in group]
        first = min((r[1], r[0]) for r in rows)
        want.add((first[1], first[0], len(rows), len({r[0] for r in rows}), sum(r[2] - r[1] for r in rows),
                  round(sum(r[3] for r in rows) / len(rows), 3)))
    assert {(*tuple(r)[:5], round(r["x"], 3)) for r in got} == want and len(got) == len(want)


def test_squares_linked_only_by_single_positions(spark):
    """Two busy berths whose nearest stops decide: boxes alone can't tell."""
    left = [(1, i, i + 600, -0.01 * (i % 30), 0.5 * i) for i in range(60)]
    for distance, n in ((999.9, 1), (1000.1, 2)):
        right = [(2, i, i + 600, distance + 0.01 * (i % 30), 0.5 * i) for i in range(60)]
        stops = spark.createDataFrame(left + right, "id long, start_t long, end_t long, x double, y double")
        assert places.stop_places(stops).count() == n


# ------------------------------------------------------------ thinned legs

def plain_shape(points, tolerance):
    """Indices kept, by recursion over one line."""
    def away(p, a, b):
        dx, dy = b[0] - a[0], b[1] - a[1]
        s = dx * dx + dy * dy
        u = min(max(((p[0] - a[0]) * dx + (p[1] - a[1]) * dy) / s, 0), 1) if s else 0.0
        return math.hypot(p[0] - a[0] - u * dx, p[1] - a[1] - u * dy)

    def between(i, j):
        if j - i < 2:
            return []
        d, k = max((away(points[k], points[i], points[j]), -k) for k in range(i + 1, j))
        return [*between(i, -k), -k, *between(-k, j)] if d > tolerance else []

    return sorted({0, len(points) - 1, *between(0, len(points) - 1)})


def test_shape_equals_recursion(spark, monkeypatch):
    rng = random.Random(6)
    monkeypatch.setattr(simplify, "TOGETHER", 100)
    vessels = {}
    for v in range(12):
        x = y = 0.0
        vessels[v] = []
        for t in range(rng.choice([1, 2, 3, 40, 300])):
            x, y = x + rng.randrange(-60, 61), y + rng.randrange(-20, 61)
            vessels[v].append((t * 10, x, y))
    vessels[20] = [(0, 0, 0), (10, 500, 0), (20, 0, 0)]
    vessels[21] = [(0, 0, 0), (10, 100, 60), (20, 200, 60), (30, 300, 0)]
    out = simplify.simplify_legs(cleaned(spark, vessels), 50.0)
    got = defaultdict(list)
    for r in out.orderBy("t").collect():
        got[r["id"]].append((r["t"], r["x"], r["y"]))
    for v, points in vessels.items():
        assert got[v] == [tuple(map(float, points[i])) for i in plain_shape([p[1:] for p in points], 50.0)], v
    assert simplify.simplify_legs(out, 50.0).count() == out.count()


# ------------------------------------------------------------ ports

def test_names_are_folded(spark):
    names = {"Östra Kajen": "ostra kajen", " ÖSTRA  KAJEN ": "ostra kajen", "Nordhavn\tØst": "nordhavn ost", "Straße Æ": "straße æ",
             "  ": None, "": None, None: None, "İzmir": "izmir", "Łódź": "lodz", "한국": "한국"}
    rows = spark.createDataFrame(list(names.items()), "name string, want string").select("want", fold_name("name").alias("got")).collect()
    assert [r["got"] for r in rows] == [r["want"] for r in rows]


def test_a_leg_counts_for_the_name_most_of_its_rows_carry(spark):
    clean = cleaned(spark, {1: [(0, 0), (10, 30), (20, 60), (30, 60), (9000, 0), (9010, 5)], 2: [(0, 0), (10, 10)], 3: [(0, 0)]})
    names = {0: "B", 1: " b", 2: "ä", 3: None, 4: "b", 5: "A", 6: None, 7: None, 8: None}
    named = clean.join(spark.createDataFrame(list(names.items()), "report_id long, departure_port string"), "report_id")
    got = {tuple(r) for r in ports.port_traffic(named, 1800).collect()}
    assert got == {("b", 1, 1, 60.0), ("a", 1, 1, 5.0), (None, 2, 2, 10.0)}


def test_port_traffic_covers_all_legs(spark, data_root):
    folder = f"{data_root}/odd"
    clean = jobs.clean_text_feed(spark, folder)
    rows = clean.select("id", "leg_seq", fold_name("departure_port").alias("port")).collect()
    carried = defaultdict(Counter)
    for r in rows:
        carried[r["id"], r["leg_seq"]][r["port"]] += 1
    legs_of = Counter(min(((-n, p) for p, n in c.items() if p), default=(0, None))[1] for c in carried.values())
    got = jobs.departure_port_traffic(spark, folder)
    assert {r["port"]: r["n_legs"] for r in got.collect()} == legs_of
    sailed = clean.where("dt <= 1800").agg(F.sum("dist_m")).first()[0]
    assert np.isclose(got.agg(F.sum("distance_m")).first()[0], sailed)


# ------------------------------------------------------------ stops

def test_stops_are_still_for_ten_minutes_within_a_leg(spark):
    still = [(t, 1000.0) for t in range(100, 801, 100)]
    clean = cleaned(spark, {
        1: [(0, 0.0), *still, (900, 2000.0)],                                # from 100 to 800
        2: [(0, 0.0), *still[:-2], (900, 2000.0)],                           # only 500 s
        3: [(0, 5.0), (600, 5.0), (3000, 5.0), (3599, 5.0)],                 # 600 s, a gap, 599 s
        4: [(0, 0.0), (700, 349.0), (1400, 700.0)]})                         # 0.499 m/s, then 0.501 m/s
    stops = summaries.stop_periods(clean, 1800).collect()
    assert sorted((r["id"], r["leg_seq"], r["start_t"], r["end_t"], r["n_reports"]) for r in stops) == [
        (1, 0, 100, 800, 8), (3, 0, 0, 600, 2), (4, 0, 0, 700, 2)]
