"""Live jobs against batch restatements over the same rows."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from wakeline.functions import geo
from wakeline.sources import tables
from wakeline.streaming import live, sinks


@pytest.fixture(scope="module")
def sf(data_root):
    return f"{data_root}/sf0.01"


def batch_dedup(spark, sf):
    raw = tables.read_live(spark, sf)
    adm = raw.where(F.col("event_time").isNotNull()
                    & ((F.unix_micros("received_at") - F.unix_micros("event_time")) <= 3600 * 10**6))
    w = Window.partitionBy("mmsi", "event_time").orderBy("received_at", "msg_id")
    return adm.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def same(a, b, cols):
    ra = sorted(tuple(r) for r in a.select(*cols).collect())
    rb = sorted(tuple(r) for r in b.select(*cols).collect())
    return ra == rb


def test_dedup_is_first_in_stream_order(spark, sf):
    got = live.live_dedup(spark, sf)
    exp = batch_dedup(spark, sf)
    assert same(got, exp, exp.columns)


def test_kinematics_and_alerts(spark, sf):
    valid = batch_dedup(spark, sf).where(geo.valid_position("lon", "lat")).withColumns(
        {"x": geo.mercator_x("lon", "lat"), "y": geo.mercator_y("lon", "lat")})
    w = Window.partitionBy("mmsi").orderBy("event_time")
    exp = valid.select("msg_id", "mmsi", "event_time",
                       ((F.unix_micros("event_time") - F.lag(F.unix_micros("event_time")).over(w)) / 1e6).alias("dt"),
                       geo.planar_distance(F.col("x") - F.lag("x").over(w), F.col("y") - F.lag("y").over(w)).alias("dist_m"))
    got = live.live_kinematics(spark, sf)
    g = {(r.mmsi, r.event_time): (r.dt, r.dist_m) for r in got.collect()}
    e = {(r.mmsi, r.event_time): (r.dt, r.dist_m) for r in exp.collect()}
    assert g.keys() == e.keys()
    for k, (dt, d) in e.items():
        assert g[k][0] == pytest.approx(dt, nan_ok=True) if dt is not None else g[k][0] is None
        assert g[k][1] == pytest.approx(d, rel=1e-9) if d is not None else g[k][1] is None
    alerts = live.live_speed_alerts(spark, sf).collect()
    exp_alerts = {(k[0], k[1]) for k, (dt, d) in e.items() if dt is not None and dt <= 1800 and d / dt > 25}
    assert {(r.mmsi, r.event_time) for r in alerts} == exp_alerts


def test_sessions_latest_and_hourly(spark, sf):
    d = batch_dedup(spark, sf)
    valid = d.where(geo.valid_position("lon", "lat"))
    w = Window.partitionBy("mmsi").orderBy("event_time")
    gap = F.unix_micros("event_time") - F.lag(F.unix_micros("event_time")).over(w)
    s = valid.withColumn("_s", F.sum(F.when(gap.isNull() | (gap > 1800 * 10**6), 1).otherwise(0))
                         .over(w.rowsBetween(Window.unboundedPreceding, 0)))
    exp = s.groupBy("mmsi", "_s").agg(F.min("event_time").alias("first_event"),
                                      F.max("event_time").alias("last_event"), F.count("*").alias("n_reports"))
    assert same(live.live_leg_sessions(spark, sf), exp, ["mmsi", "first_event", "last_event", "n_reports"])
    latest = valid.withColumn("_r", F.row_number().over(Window.partitionBy("mmsi").orderBy(F.desc("event_time"))))
    latest = latest.where("_r = 1")
    assert same(live.live_latest_position(spark, sf), latest, ["mmsi", "msg_id", "event_time", "lon", "lat", "sog"])
    hourly = (d.withColumn("window_start", F.window("event_time", "1 hour").start).groupBy("window_start")
              .agg(F.count("*").alias("n_reports"), F.count_distinct("mmsi").alias("n_vessels")))
    assert same(live.live_hourly_vessel_counts(spark, sf), hourly, ["window_start", "n_reports", "n_vessels"])


def write_batches(spark, folder, rows, first=0):
    """Deliver one file per list of (event second, arrival second, lon) of vessel 1, made up for the test."""
    for i, batch in enumerate(rows, first):
        reports = [(i * 100_000 + j, 1, e, r, lon, 10.0, 5.0, "RX") for j, (e, r, lon) in enumerate(batch)]
        df = spark.createDataFrame(reports, "msg_id long, mmsi long, e long, r long, lon double, lat double, "
                                            "sog double, station_id string")
        df = df.select("msg_id", "mmsi", F.timestamp_seconds("e").alias("event_time"),
                       F.timestamp_seconds("r").alias("received_at"),
                       "lon", "lat", "sog", "station_id")
        df.coalesce(1).write.mode("append").parquet(f"{folder}/ais_live.parquet")


def test_a_vessel_that_never_pauses_is_cleaned_in_bounded_steps(spark, tmp_path):
    feed, job_dir = str(tmp_path / "feed"), str(tmp_path / "job")
    start = 1_774_656_000
    for i in range(4):  # three hours of a report a minute each; every 50th position is a spike
        times = [start + (i * 180 + j) * 60 for j in range(180)]
        write_batches(spark, feed, [[(t, t + 1, 1 + (t - start) * 1e-5 + (t // 60 % 50 == 0)) for t in times]], i)
        got = live.live_clean_tracks(spark, feed, job_dir)
    assert same(got, live._clean_vessels(batch_dedup(spark, feed)), ["msg_id", "mmsi", "event_time", "dt", "leg_seq"])
    written = spark.read.parquet(f"{job_dir}/tracks").groupBy("_batch").count()
    assert {r["count"] for r in written.collect()} == {180}


def test_future_dates_sessions_alerts_and_latest(spark, tmp_path):
    feed = str(tmp_path / "feed")
    start = 1_774_656_000
    hour = 3600
    batches = [
        [(start, start, 1.0), (start + 600, start + 600, 1.001), (start + 90 * hour, start + 601, 1.0)],
        [(start + hour, start + hour, 1.0), (start + 1200, start + hour + 1, 3.0)],
        [(start + 9 * hour, start + 9 * hour, 1.0), (start + 9 * hour + 60, start + 9 * hour + 60, 2.0)],
        # this one comes between the two above and takes the spike's first alert back
        [(start + 9 * hour + 59, start + 9 * hour + 90, 1.9999), (start + 20 * hour, start + 20 * hour, 1.0)],
    ]
    dirs = {name: str(tmp_path / name) for name in ("dedup", "sessions", "alerts", "latest")}
    for i, batch in enumerate(batches):
        write_batches(spark, feed, [batch], i)
        dedup = live.live_dedup(spark, feed, dirs["dedup"])
        sessions = live.live_leg_sessions(spark, feed, dirs["sessions"])
        alerts = live.live_speed_alerts(spark, feed, dirs["alerts"])
        latest = live.live_latest_position(spark, feed, dirs["latest"])
    assert dedup.count() == 9
    found = sessions.select((F.unix_seconds("first_event") - start).alias("a"),
                            (F.unix_seconds("last_event") - start).alias("b"), "n_reports").collect()
    assert sorted(tuple(r) for r in found) == [
        (0, 1200, 3), (hour, hour, 1), (9 * hour, 9 * hour + 60, 3), (20 * hour, 20 * hour, 1), (90 * hour, 90 * hour, 1)]
    closed = spark.read.parquet(f"{dirs['sessions']}/sessions").where("closed")
    assert closed.count() == closed.select("first_us").distinct().count() == 3
    seconds = [r[0] - start for r in alerts.select(F.unix_seconds("event_time")).collect()]
    assert sorted(seconds) == [1200, 9 * hour + 59]
    assert [r.event_time.timestamp() for r in latest.collect()] == [start + 90 * hour]


def test_newest_rows_of_appended_batches(spark, tmp_path):
    feed, out, schema = str(tmp_path / "feed"), str(tmp_path / "table"), "k long, at long, v string"

    def read():
        return sinks.newest_rows(sinks.read_versions(spark, out, schema).drop("_batch"), "k", "at")

    assert read().count() == 0
    for i in range(5):
        spark.createDataFrame([(1, 10 - i, f"old{i}"), (i + 2, i, "x")], schema).coalesce(1).write.mode("append").parquet(feed)
        sinks.run_versions(spark.readStream.schema(schema).parquet(feed), out, str(tmp_path / "checkpoint"),
                           lambda batch: sinks.newest_rows(batch, "k", "at"))
    want = [(1, 10, "old0")] + [(i + 2, i, "x") for i in range(5)]
    assert sorted(tuple(r) for r in read().collect()) == want
    # A micro-batch that is written again after a failure changes nothing.
    spark.read.parquet(out).where("_batch = 2").write.mode("append").parquet(out)
    assert sorted(tuple(r) for r in read().collect()) == want


def test_late_reports(spark, sf):
    raw = tables.read_live(spark, sf)
    late = (F.unix_micros("received_at") - F.unix_micros("event_time")) > 3600 * 10**6
    exp = (raw.groupBy("station_id", F.window("received_at", "1 hour").start.alias("hour"))
           .agg(F.count("*").alias("n_messages"), F.count_if(F.coalesce(late, F.lit(False))).alias("n_late"),
                F.count_if(F.col("event_time").isNull()).alias("n_no_time")))
    assert same(live.live_late_reports(spark, sf), exp, exp.columns)


def test_live_clean_equals_batch_clean(spark, sf):
    got = live.live_clean_tracks(spark, sf)
    exp = live._clean_vessels(batch_dedup(spark, sf))
    assert same(got, exp, ["msg_id", "mmsi", "event_time", "leg_seq"])
    g = {(r.mmsi, r.event_time): r for r in got.collect()}
    for r in exp.collect():
        o = g[(r.mmsi, r.event_time)]
        for c in ("dt", "dist_m", "speed", "x", "y"):
            a, b = getattr(o, c), getattr(r, c)
            assert (a is None and b is None) or a == pytest.approx(b, rel=1e-12, abs=1e-9)


@pytest.fixture(scope="module")
def split_feed(spark, sf, tmp_path_factory):
    """The live table split into six files in arrival order, written one after another,
    so the stream reads them as six micro-batches."""
    root = tmp_path_factory.mktemp("split_feed")
    raw = tables.read_live(spark, sf).withColumn("_part", F.ntile(6).over(Window.orderBy("received_at", "msg_id")))
    parts = []
    for i in range(1, 7):
        part = str(root / f"part{i}")
        raw.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(part)
        parts.append(part)
    return str(root), parts


def _stage(spark, parts, upto, folder):
    """Expose the first ``upto`` files as ``folder/ais_live.parquet`` (copies, in order)."""
    import glob
    import os
    import shutil
    import time
    target = os.path.join(folder, "ais_live.parquet")
    os.makedirs(target, exist_ok=True)
    for i, part in enumerate(parts[:upto]):
        name = os.path.join(target, f"part-{i:05d}.parquet")
        if not os.path.exists(name):
            src = [f for f in glob.glob(os.path.join(part, "*.parquet"))][0]
            shutil.copyfile(src, name)
            time.sleep(0.05)
    return folder


def test_multi_batch_and_resume(spark, sf, split_feed, tmp_path):
    _, parts = split_feed
    feed = _stage(spark, parts, 3, str(tmp_path / "feed"))
    jobs_dir = str(tmp_path / "jobs")
    live.live_kinematics(spark, feed, f"{jobs_dir}/kin")
    live.live_leg_sessions(spark, feed, f"{jobs_dir}/ses")
    live.live_dedup(spark, feed, f"{jobs_dir}/dedup")
    live.live_late_reports(spark, feed, f"{jobs_dir}/late")
    _stage(spark, parts, 6, feed)
    late = live.live_late_reports(spark, feed, f"{jobs_dir}/late")
    assert same(late, live.live_late_reports(spark, sf), late.columns)
    again = live.live_late_reports(spark, feed, f"{jobs_dir}/late")
    assert same(again, late, late.columns)
    dedup = live.live_dedup(spark, feed, f"{jobs_dir}/dedup")
    assert same(dedup, batch_dedup(spark, sf), dedup.columns)
    kin = live.live_kinematics(spark, feed, f"{jobs_dir}/kin")
    fresh = live.live_kinematics(spark, sf)
    assert same(kin, fresh, ["msg_id", "mmsi", "event_time", "dt", "dist_m"])
    ses = live.live_leg_sessions(spark, feed, f"{jobs_dir}/ses")
    assert same(ses, live.live_leg_sessions(spark, sf), ["mmsi", "first_event", "last_event", "n_reports"])
    hourly = live.live_hourly_vessel_counts(spark, feed)
    assert same(hourly, live.live_hourly_vessel_counts(spark, sf), ["window_start", "n_reports", "n_vessels"])
    clean = live.live_clean_tracks(spark, feed)
    assert same(clean, live._clean_vessels(batch_dedup(spark, sf)), ["msg_id", "mmsi", "event_time", "leg_seq"])
