"""Collision warnings from the live feed: vessels that will come close if they keep their course and speed.

A stateful stream turns each vessel's messages into its course at every minute.
Each micro-batch writes the warnings of the minutes it touches while the stream
goes on. A minute that straddles two micro-batches is written again, whole, and
readers take its newest version; so a micro-batch that is run again changes nothing.
"""

from __future__ import annotations

import math
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from wakeline.functions import geo
from wakeline.sources.tables import table_path
from wakeline.sources.workspace import read_if_written
from wakeline.streaming.live import LEG_GAP_S, MAX_SPEED, LiveJob, with_position

AHEAD_S = 600
CLOSE_M = 500.0
# A position this old is no longer moved on.
STALE_S = 180
# Vessels below this speed (m/s) don't warn of each other.
RESTING = 0.5
# Candidates are found where vessels are in the middle of each slice of time, give or take their way until its ends.
SLICE_S = 60
REACH_M = CLOSE_M + MAX_SPEED * SLICE_S + 1.0

MINUTE_US = 60_000_000
COURSE = ["x", "y", "vx", "vy"]
COURSE_SCHEMA = "mmsi long, minute_no long, x double, y double, vx double, vy double, known boolean"
COURSE_STATE = "t_us array<long>, x array<double>, y array<double>"
WARNING_SCHEMA = "minute timestamp, mmsi_a long, mmsi_b long, cpa_s double, cpa_m double"

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _course(latest: list[tuple[int, float, float]]) -> tuple[float, float] | None:
    """Velocity between a vessel's two newest positions, if it has two that tell one."""
    if len(latest) < 2:
        return None
    (t0, x0, y0), (t1, x1, y1) = latest
    dt = (t1 - t0) / 1e6
    if not 0 < dt <= LEG_GAP_S or math.hypot(x1 - x0, y1 - y0) / dt > MAX_SPEED:
        return None
    return (x1 - x0) / dt, (y1 - y0) / dt


def _vessel_courses(key, pdfs, state):
    """The vessel's position and velocity at each minute, from the messages received by then.

    A message counts from the first full minute after its arrival until the
    next message does or the position is stale. What a later micro-batch says of the same
    minute replaces this, also if it says that the course is no longer known. State is the two newest positions.
    """
    rows = pd.concat(list(pdfs), ignore_index=True).sort_values(["r_us", "t_us"], kind="mergesort")
    latest = list(zip(*state.get)) if state.exists else []
    since = (-(-rows["r_us"] // MINUTE_US)).tolist()
    out = []
    for t, x, y, minute, following in zip(rows["t_us"].tolist(), rows["x"].tolist(), rows["y"].tolist(), since, [*since[1:], math.inf]):
        latest = sorted([*latest, (t, x, y)])[-2:]
        at, u, w = latest[-1]
        course = _course(latest)
        vx, vy = course or (0.0, 0.0)
        for m in range(minute, min(following, -(-(at + STALE_S * 1_000_000) // MINUTE_US))):
            age = m * 60 - at / 1e6
            out.append((key[0], m, u + vx * age, w + vy * age, vx, vy, course is not None))
    state.update(tuple(list(c) for c in zip(*latest)))
    if out:
        yield pd.DataFrame(out, columns=["mmsi", "minute_no", *COURSE, "known"])


def courses(messages: DataFrame) -> DataFrame:
    """The stream of vessels' courses per minute, from deduplicated messages."""
    return with_position(messages).select(
        "mmsi", F.unix_micros("event_time").alias("t_us"), F.unix_micros("received_at").alias("r_us"),
        geo.mercator_x("lon", "lat").alias("x"), geo.mercator_y("lon", "lat").alias("y")).groupBy("mmsi").applyInPandasWithState(
        _vessel_courses, COURSE_SCHEMA, COURSE_STATE, "update", GroupStateTimeout.NoTimeout)


def approaches(known: DataFrame) -> DataFrame:
    """Pairs of vessels that will be within 500 m of each other in the next ten minutes, per minute.

    Each moving vessel looks for others near its way, one slice of time after
    the other; vessels at rest only wait to be found, so a full harbour makes no pairs of its own.
    A pair counts in the slice of its closest approach alone, and of two moving vessels the one with
    the smaller id finds the other. So each pair comes up once, and pairs need no shuffle to tell repeats.
    """
    at = F.explode(F.sequence(F.lit(SLICE_S // 2), F.lit(AHEAD_S), F.lit(SLICE_S)))
    ways = known.select("minute_no", F.struct("mmsi", *COURSE).alias("v"), at.alias("at"))
    place = {c: F.col(f"v.{c}") + F.col(f"v.v{c}") * F.col("at") for c in "xy"}

    def square(c, by=0.0):
        return F.floor((place[c] + F.lit(by)) / F.lit(2 * REACH_M))

    def around(c):
        return F.explode(F.array_distinct(F.array(square(c, -REACH_M), square(c, REACH_M))))

    others = ways.select("minute_no", "at", F.col("v").alias("w"), square("x").alias("cx"), square("y").alias("cy"))
    moving = ways.where(F.hypot("v.vx", "v.vy") >= F.lit(RESTING))
    seeking = moving.withColumn("cx", around("x")).withColumn("cy", around("y"))
    resting = F.hypot("w.vx", "w.vy") < F.lit(RESTING)
    met = seeking.join(others, ["minute_no", "at", "cx", "cy"]).where((F.col("v.mmsi") < F.col("w.mmsi")) | (resting & (F.col("v.mmsi") > F.col("w.mmsi"))))
    first = F.col("v.mmsi") < F.col("w.mmsi")
    pairs = met.select("minute_no", "at", F.when(first, F.col("v")).otherwise(F.col("w")).alias("a"), F.when(first, F.col("w")).otherwise(F.col("v")).alias("b"))
    apart = pairs.select("minute_no", "at", F.col("a.mmsi").alias("mmsi_a"), F.col("b.mmsi").alias("mmsi_b"),
                         *[(F.col(f"b.{c}") - F.col(f"a.{c}")).alias(c) for c in COURSE])
    square_speed = F.col("vx") * F.col("vx") + F.col("vy") * F.col("vy")
    nearest = F.when(square_speed > 0, -(F.col("x") * F.col("vx") + F.col("y") * F.col("vy")) / square_speed).otherwise(F.lit(0.0))
    timed = apart.withColumn("cpa_s", F.least(F.greatest(nearest, F.lit(0.0)), F.lit(float(AHEAD_S))))
    timed = timed.withColumn("cpa_m", geo.planar_distance(F.col("x") + F.col("vx") * F.col("cpa_s"), F.col("y") + F.col("vy") * F.col("cpa_s")))
    own_slice = F.least(F.floor(F.col("cpa_s") / F.lit(SLICE_S)) * F.lit(SLICE_S), F.lit(AHEAD_S - SLICE_S)) + F.lit(SLICE_S // 2)
    return timed.where((F.col("cpa_m") <= F.lit(CLOSE_M)) & (F.col("at") == own_slice)).select(
        F.timestamp_seconds(F.col("minute_no") * 60).alias("minute"), "mmsi_a", "mmsi_b", "cpa_s", "cpa_m")


def live_collision_warnings(spark: SparkSession, data_dir: str, job_dir: str | None = None) -> DataFrame:
    """Per minute, pairs of vessels that will come within 500 m in the next ten minutes if they keep course and speed."""
    job = LiveJob(spark, data_dir, "collisions", job_dir)
    held, out = f"{job.root}/courses", f"{job.root}/warnings"

    def write(batch: DataFrame, batch_id: int) -> None:
        version = F.lit(batch_id).cast("long")
        batch.withColumn("_batch", version).write.mode("append").parquet(held)
        written = batch.sparkSession.read.parquet(held).where(F.col("_batch") <= version)
        minutes = written.where(F.col("_batch") == version).select("minute_no").distinct()
        first = minutes.agg(F.min("minute_no")).first()[0]
        if first is None:
            return
        touched = written.where(F.col("minute_no") >= F.lit(first)).join(minutes, "minute_no", "left_semi")
        newest = touched.groupBy("minute_no", "mmsi").agg(F.max_by(F.struct(*COURSE, "known"), "_batch").alias("c"))
        found = approaches(newest.select("minute_no", "mmsi", "c.*").where("known"))
        # A row without vessels says that this version of the minute is the newest, also if it has no warnings.
        marks = minutes.select(F.timestamp_seconds(F.col("minute_no") * 60).alias("minute"))
        found.unionByName(marks, allowMissingColumns=True).withColumn("_batch", version).write.mode("append").parquet(out)

    query = (courses(job.silver_stream()).writeStream.outputMode("update").foreachBatch(write)
             .option("checkpointLocation", f"{job.root}/_checkpoints/courses").trigger(availableNow=True).start())
    query.awaitTermination()
    written = read_if_written(spark, out)
    if written is None:
        return spark.createDataFrame([], WARNING_SCHEMA)
    # One row per minute of the feed, however many vessels and warnings it has.
    newest = written.groupBy("minute").agg(F.max("_batch").alias("_batch"))
    heard = spark.read.parquet(table_path(data_dir, "ais_live")).agg(F.max("received_at")).first()[0]
    return written.where(F.col("mmsi_a").isNotNull() & (F.col("minute") <= F.lit(heard))).join(F.broadcast(newest), ["minute", "_batch"]).drop("_batch").distinct()
