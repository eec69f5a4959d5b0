"""Worked examples for the column functions and small operators."""

import math

import pytest
from pyspark.sql import functions as F
from wakeline.functions import geo
from wakeline.functions.timeparse import text_to_seconds


def test_text_times(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        rows = [("2024-01-01T02:00:00+02:00",), ("1969-12-31 23:59:00",), ("  2026-03-05T14:22:10Z ",),
                ("03/05/2026 14:22:10",), ("2026-03-05T14:22:10.500",), ("2026-02-30 10:00:00",), ("N/A",), ("",),
                (None,)]
        df = spark.createDataFrame(rows, "s string").select(text_to_seconds("s").alias("t"))
        got = [r.t for r in df.collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert got[:5] == [1704067200.0, 60.0, 1772720530.0, 1772720530.0, 1772720530.5]
    assert got[5:] == [None, None, None, None]


def test_projection_examples(spark):
    df = spark.createDataFrame([(180.0, 0.0), (10.0, 60.0), (181.0, 91.0), (0.0, 90.0), (float("nan"), 1.0)],
                               "lon double, lat double")
    rows = df.select(geo.mercator_x("lon", "lat").alias("x"), geo.mercator_y("lon", "lat").alias("y")).collect()
    assert rows[0].x == pytest.approx(20037508.343, abs=1e-3) and rows[0].y == pytest.approx(0.0, abs=1e-6)
    assert rows[1].x == pytest.approx(1113194.908, abs=1e-3) and rows[1].y == pytest.approx(8399737.890, abs=1e-3)
    assert all(r.x is None and r.y is None for r in rows[2:])


def test_bearing_and_haversine(spark):
    df = spark.createDataFrame([(0.0, 0.0, 0.0, 1.0), (0.0, 0.0, 1.0, 0.0), (0.0, 0.0, 0.0, -1.0),
                                (5.0, 5.0, 5.0, 5.0)], "lo1 double, la1 double, lo2 double, la2 double")
    rows = df.select(geo.forward_bearing("lo1", "la1", "lo2", "la2").alias("b"),
                     geo.haversine_distance("lo1", "la1", "lo2", "la2").alias("d")).collect()
    assert [round(r.b, 9) for r in rows] == [0.0, 90.0, 180.0, 0.0]
    assert rows[0].d == pytest.approx(6371008.8 * math.radians(1.0), rel=1e-12)


def test_text_time_between_other_white_space(spark):
    from wakeline.functions.timeparse import _canonical

    row = spark.createDataFrame([("\t2026-03-05 14:22:10\n",)], "s string").select(_canonical(F.col("s")).alias("t")).first()
    assert row["t"] == "2026-03-05T14:22:10Z"


def test_first_report_keeps_undefined_coordinates(spark, data_root):
    from wakeline import jobs

    raw = spark.read.parquet(f"{data_root}/odd/ais_reports.parquet").select("report_id", F.col("lat").alias("raw"))
    rows = jobs.dedup_first_report(spark, f"{data_root}/odd").join(raw, "report_id")
    assert rows.filter(F.isnan("raw")).count() > 0 and rows.filter("NOT lat <=> raw").count() == 0
