"""Hand-made tracks for each boundary of the cleaning rules."""

import math

import pytest

from helpers import track, tracks
from wakeline.plans.clean import CleanRun
from wakeline.settings import CleaningSettings

NO_SIZE = CleaningSettings(min_rows=0)


def kept_times(spark, points, settings=NO_SIZE):
    run = CleanRun(track(spark, points), settings, checkpoint=False, numbered=False)
    return [r.t for r in run.kept.orderBy("t").collect()]


def test_first_duplicate_wins(spark):
    run = CleanRun(track(spark, [(0, 0), (0, 50)]), NO_SIZE, checkpoint=False)
    assert [r.x for r in run.kept.collect()] == [0.0]


def test_null_first_duplicate_removes_the_key(spark):
    assert kept_times(spark, [(0, None), (0, 50)]) == []


def test_step_kinematics(spark):
    run = CleanRun(track(spark, [(0, 0, 0), (10, 30, 40)]), NO_SIZE, checkpoint=False)
    rows = run.kept.orderBy("t").collect()
    assert rows[0].dt is None and rows[0].speed is None
    assert (rows[1].dt, rows[1].dist_m, rows[1].speed) == (10.0, 50.0, 5.0)


def test_speed_exactly_at_limit_stays(spark):
    assert kept_times(spark, [(0, 0), (10, 250)]) == [0, 10]


def test_spike_takes_the_next_report_with_it(spark):
    assert kept_times(spark, [(0, 0), (10, 100), (20, 9000), (30, 300), (40, 400)]) == [0, 10, 40]


def test_lasting_jump_needs_four_passes(spark):
    pts = [(0, 0), (10, 1000), (20, 1010), (30, 1020), (40, 1030), (50, 1040)]
    run = CleanRun(track(spark, pts), NO_SIZE, checkpoint=False, numbered=False)
    assert [r.t for r in run.kept.orderBy("t").collect()] == [0, 50]
    passes = sorted(r.drop_pass for r in run.scanned.where("drop_phase is not null").collect())
    assert passes == [1, 2, 3, 4]


def test_bad_first_row_survives_and_opens_a_leg(spark):
    pts = [(0, 90000), (600, 0), (1200, 10), (1800, 20), (2400, 30)]
    run = CleanRun(track(spark, pts), NO_SIZE, checkpoint=False)
    rows = run.kept.orderBy("t").collect()
    assert [(r.t, r.leg_seq) for r in rows] == [(0, 0), (2400, 1)]


def test_jump_across_a_gap_stays(spark):
    run = CleanRun(track(spark, [(0, 0), (1801, 1000000)]), NO_SIZE, checkpoint=False)
    assert [(r.t, r.leg_seq) for r in run.kept.orderBy("t").collect()] == [(0, 0), (1801, 1)]


def test_too_slow(spark):
    s = NO_SIZE.with_(min_speed=1.0)
    assert kept_times(spark, [(0, 0), (10, 1), (20, 2), (30, 200)], s) == [0, 30]


def test_leg_boundary_is_strict(spark):
    run = CleanRun(track(spark, [(0, 0), (1800, 0), (3601, 0)]), NO_SIZE, checkpoint=False)
    assert [r.leg_seq for r in run.kept.orderBy("t").collect()] == [0, 0, 1]


def test_global_leg_numbering(spark):
    df = tracks(spark, {1: [(0, 0), (5000, 0)], 2: [(100, 0)]})
    run = CleanRun(df, NO_SIZE, checkpoint=False)
    got = {(r.id, r.t): r.leg_num for r in run.kept.collect()}
    assert got == {(1, 0): 0, (1, 5000): 2, (2, 100): 1}


def test_size_filter_counts_vessels_strictly(spark):
    a = [(i * 10, i) for i in range(20)]
    b = [(i * 10, i) for i in range(20)] + [(5000, 20)]
    run = CleanRun(tracks(spark, {1: a, 2: b}), CleaningSettings(), checkpoint=False)
    rows = run.kept.collect()
    assert {r.id for r in rows} == {2} and len(rows) == 21
    assert {r.leg_seq for r in rows} == {0, 1}


def test_short_leg_variant(spark):
    b = [(i * 10, i) for i in range(20)] + [(5000, 20)]
    run = CleanRun(tracks(spark, {2: b}), CleaningSettings(), checkpoint=False, size_filter="leg")
    rows = run.kept.collect()
    assert len(rows) == 20 and {r.leg_seq for r in rows} == {0}


def test_haversine_metric_uses_degrees(spark):
    df = spark.createDataFrame([(0, 1, 0, 0.0, 0.0, 0.0, 0.0), (1, 1, 100, 0.0, 0.01, 0.0, 0.0)],
                               "report_id long, id long, t long, lon double, lat double, x double, y double")
    run = CleanRun(df, NO_SIZE.with_(metric="haversine"), checkpoint=False)
    r = run.kept.orderBy("t").collect()[1]
    assert r.dist_m == pytest.approx(2 * 6371008.8 * math.radians(0.01) / 2, rel=1e-9)
    assert r.dlat == 0.0


def test_knots_convert_limits(spark):
    s = NO_SIZE.with_(speed_unit="knots")
    # 13 m/s breaks 25 kn (12.86 m/s) but not 25 m/s.
    assert kept_times(spark, [(0, 0), (10, 130), (20, 140)], s) == [0, 20]
    assert kept_times(spark, [(0, 0), (10, 130), (20, 140)]) == [0, 10, 20]


def test_other_columns_pass_unchanged(spark):
    rows = track(spark, [(0, 0), (10, 100), (20, 200)]).selectExpr(
        "*", "CASE t WHEN 0 THEN double('NaN') WHEN 10 THEN 1.5D END AS sog", "timestamp_seconds(t) AS seen")
    got = CleanRun(rows, NO_SIZE, checkpoint=False, numbered=False).kept
    assert got.filter("t = 0 AND isnan(sog)").count() == 1
    assert got.filter("t = 20 AND sog IS NULL AND NOT isnan(dist_m)").count() == 1
    assert got.filter("seen = timestamp_seconds(t)").count() == 3
