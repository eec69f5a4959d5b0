"""Live-feed jobs: deduplication, lateness counts, hourly counts, sessions,
latest positions, step kinematics, speed alerts and the live clean.

The deduplicated stream (silver) is written once per job run by an
append-mode query with exactly-once file output; the other jobs read it as a
stream. Lateness: a message is admitted when it arrives at most
``MAX_LATENESS_S`` after its position time. The feed arrives in ``received_at``
order, so the stream's clock is the earlier of both times: a message dated in
the future cannot push it ahead, and no admitted message is older than the
watermark, which trails the clock by ``WATERMARK``. What an admitted message
can no longer change is final and leaves the state.
"""

from __future__ import annotations

import math
import sys
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupStateTimeout

from wakeline.functions import geo
from wakeline.operators.normalise import normalise
from wakeline.operators.outliers import _INF, _Removal
from wakeline.plans.clean import CleanRun
from wakeline.settings import CleaningSettings
from wakeline.sources import schemas
from wakeline.sources.tables import table_path
from wakeline.sources.workspace import new_run_dir
from wakeline.streaming import sinks

MAX_LATENESS_S = 3600
WATERMARK = "2 hours"
LEG_GAP_S = 1800
MAX_SPEED = 25.0
# The feed arrives in received_at order; this only absorbs disorder between files.
ARRIVAL_WATERMARK = "1 minute"

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def admitted(stream: DataFrame) -> DataFrame:
    """Messages with a position time that arrived at most an hour after it (earlier is fine)."""
    lag_s = F.unix_micros("received_at") - F.unix_micros("event_time")
    return stream.where(F.col("event_time").isNotNull() & (lag_s <= F.lit(MAX_LATENESS_S * 1_000_000)))


def with_clock(stream: DataFrame) -> DataFrame:
    """Add the column ``clock``, the earlier of position and arrival time, and the watermark on it."""
    return stream.withColumn("clock", F.least("event_time", "received_at")).withWatermark("clock", WATERMARK)


def _wake_after(state, t_us: int) -> None:
    """Have the group called again once the watermark has passed ``t_us``."""
    state.setTimeoutTimestamp(max(int(t_us) // 1000, state.getCurrentWatermarkMs()) + 1)


def _first_in_stream(key, pdfs, state):
    """Per vessel and day: emit the first message of every position time not seen before.

    State is the emitted position times that an admitted copy could still
    repeat. It is removed once the watermark has passed the last of them.
    """
    pdf = pd.concat(list(pdfs), ignore_index=True)
    if state.hasTimedOut:
        state.remove()
        return
    seen = np.asarray(state.get[0], dtype="int64") if state.exists else np.zeros(0, dtype="int64")
    first = (pdf.sort_values(["_t_us", "_r_us", "msg_id"], kind="mergesort")
                .drop_duplicates("_t_us", keep="first"))
    fresh = first[~first["_t_us"].isin(seen)]
    times = np.concatenate([seen, fresh["_t_us"].to_numpy("int64")])
    state.update((np.sort(times[times >= state.getCurrentWatermarkMs() * 1000]).tolist(),))
    _wake_after(state, times.max())
    if len(fresh):
        yield fresh[schemas.LIVE.names]


def deduplicated(stream: DataFrame) -> DataFrame:
    """One message per (mmsi, event_time): the first in stream order, columns unchanged."""
    helpers = {"_t_us": F.unix_micros("event_time"), "_r_us": F.unix_micros("received_at"),
               "_day": F.to_date("event_time")}
    return (with_clock(admitted(stream)).withColumns(helpers)
            .groupBy("mmsi", "_day")
            .applyInPandasWithState(_first_in_stream, schemas.LIVE, "seen array<long>", "append",
                                    GroupStateTimeout.EventTimeTimeout))


@dataclass
class LiveJob:
    """One live job: its folders and its source.

    ``job_dir`` names the job's folder (checkpoints and outputs). Starting a
    job again with the same folder resumes from its checkpoints: input already
    processed is skipped and output already written is not repeated. Without
    one, a new folder is taken under the session's checkpoint directory.
    """

    spark: SparkSession
    data_dir: str
    name: str
    job_dir: str | None = None

    def __post_init__(self):
        self.root = self.job_dir.rstrip("/") if self.job_dir else new_run_dir(self.spark, f"live_{self.name}")

    def source(self) -> DataFrame:
        return sinks.live_stream(self.spark, table_path(self.data_dir, "ais_live"))

    def silver(self) -> str:
        """Write the deduplicated stream; return its folder."""
        out = f"{self.root}/silver"
        sinks.run_append(deduplicated(self.source()), out, f"{self.root}/_checkpoints/silver")
        return out

    def silver_stream(self) -> DataFrame:
        return self.spark.readStream.schema(schemas.LIVE).parquet(self.silver())

    def versions(self, df: DataFrame, stage: str) -> str:
        out = f"{self.root}/{stage}"
        sinks.run_versions(df, out, f"{self.root}/_checkpoints/{stage}")
        return out


def with_position(df: DataFrame) -> DataFrame:
    return df.where(geo.valid_position("lon", "lat"))


# ---------------------------------------------------------------- jobs

def live_dedup(spark: SparkSession, data_dir: str, job_dir: str | None = None) -> DataFrame:
    """Deduplicated live feed: first message per vessel and position time."""
    job = LiveJob(spark, data_dir, "dedup", job_dir)
    return spark.read.schema(schemas.LIVE).parquet(job.silver())


def _late_counts(df: DataFrame) -> DataFrame:
    late = (F.unix_micros("received_at") - F.unix_micros("event_time")) > F.lit(MAX_LATENESS_S * 1_000_000)
    return (df.groupBy("station_id", F.window("received_at", "1 hour").alias("w"))
              .agg(F.count(F.lit(1)).alias("n_messages"),
                   F.count_if(F.coalesce(late, F.lit(False))).alias("n_late"),
                   F.count_if(F.col("event_time").isNull()).alias("n_no_time"))
              .select("station_id", F.col("w.start").alias("hour"), "n_messages", "n_late", "n_no_time"))


def live_late_reports(spark: SparkSession, data_dir: str, job_dir: str | None = None) -> DataFrame:
    """Per station and arrival hour: messages, late messages, messages without a position time.

    Messages arrive in ``received_at`` order, so an hour is final once the
    arrival-time watermark passes its end; each final hour is written once
    (append mode, exactly-once file sink). Hours still open when the input
    ends are reported from their rows as they stand.
    """
    job = LiveJob(spark, data_dir, "late", job_dir)
    out, ckpt = f"{job.root}/hours", f"{job.root}/_checkpoints/hours"
    counts = _late_counts(job.source().withWatermark("received_at", ARRIVAL_WATERMARK))
    q = (counts.writeStream.format("parquet").outputMode("append").option("path", out)
         .option("checkpointLocation", ckpt).trigger(availableNow=True).start())
    q.awaitTermination()
    closed = spark.read.schema(counts.schema).parquet(out)
    # Hours close in arrival order, so every hour after the last closed one is still open.
    last = closed.agg(F.max("hour")).first()[0]
    rows = spark.read.schema(schemas.LIVE).parquet(table_path(data_dir, "ais_live"))
    if last is not None:
        rows = rows.where(F.col("received_at") >= F.lit(last) + F.expr("INTERVAL 1 HOUR"))
    return closed.unionByName(_late_counts(rows))


def live_hourly_vessel_counts(spark: SparkSession, data_dir: str, job_dir: str | None = None) -> DataFrame:
    """Tumbling one-hour windows of position time: deduplicated reports and distinct vessels.

    Counts add up, so each micro-batch writes its own and the stream keeps no state.
    """
    job = LiveJob(spark, data_dir, "hourly", job_dir)
    hour = F.window("event_time", "1 hour").start.alias("window_start")
    out = f"{job.root}/per_vessel"
    sinks.run_versions(job.silver_stream(), out, f"{job.root}/_checkpoints/per_vessel",
                       lambda batch: batch.groupBy(hour, "mmsi").agg(F.count(F.lit(1)).alias("n")))
    counts = sinks.read_versions(spark, out, "window_start timestamp, mmsi long, n long")
    per_vessel = (counts.dropDuplicates(["window_start", "mmsi", "_batch"])
                  .groupBy("window_start", "mmsi").agg(F.sum("n").alias("n")))
    return per_vessel.groupBy("window_start").agg(F.sum("n").alias("n_reports"), F.count(F.lit(1)).alias("n_vessels"))


POSITION_SCHEMA = "mmsi long, msg_id long, event_time timestamp, lon double, lat double, sog double"


def live_latest_position(spark: SparkSession, data_dir: str, job_dir: str | None = None) -> DataFrame:
    """Each vessel's newest valid live position.

    A micro-batch appends one row per vessel it hears of, and a reader takes the newest of those.
    """
    job = LiveJob(spark, data_dir, "latest", job_dir)
    positions = with_position(job.silver_stream()).select("mmsi", "msg_id", "event_time", "lon", "lat", "sog")
    out = f"{job.root}/positions"
    sinks.run_versions(positions, out, f"{job.root}/_checkpoints/positions", lambda batch: sinks.newest_rows(batch, "mmsi", "event_time"))
    return sinks.newest_rows(sinks.read_versions(spark, out, POSITION_SCHEMA).drop("_batch"), "mmsi", "event_time")


SESSION_SCHEMA = "mmsi long, first_us long, last_us long, n_reports long, closed boolean"
SESSION_STATE = "first_us array<long>, last_us array<long>, n array<long>"


def _vessel_sessions(key, pdfs, state):
    """Merge new report times into the vessel's open sessions; emit them, closed ones for the last time.

    Two reports belong to one session when no gap between consecutive ones
    exceeds the leg gap. A session closes when its end plus the gap lies below
    the watermark; the vessel is called again when the next one is due.
    """
    gap_us = LEG_GAP_S * 1_000_000
    rows = pd.concat(list(pdfs), ignore_index=True)
    t = np.zeros(0, dtype="int64") if state.hasTimedOut else rows["t_us"].to_numpy("int64")
    held = state.get if state.exists else ([], [], [])
    first, last, n = (np.concatenate([np.asarray(a, dtype="int64"), b])
                      for a, b in zip(held, (t, t, np.ones_like(t))))
    order = np.argsort(first, kind="mergesort")
    first, last, n = first[order], np.maximum.accumulate(last[order]), n[order]
    starts = np.flatnonzero(np.concatenate([[True], first[1:] - last[:-1] > gap_us]))
    first, last, n = first[starts], np.maximum.reduceat(last, starts), np.add.reduceat(n, starts)
    closed = last + gap_us < state.getCurrentWatermarkMs() * 1000
    if closed.all():
        state.remove()
    else:
        state.update((first[~closed].tolist(), last[~closed].tolist(), n[~closed].tolist()))
        _wake_after(state, last[~closed].min() + gap_us)
    yield pd.DataFrame({"mmsi": key[0], "first_us": first, "last_us": last, "n_reports": n, "closed": closed})


def live_leg_sessions(spark: SparkSession, data_dir: str, job_dir: str | None = None) -> DataFrame:
    """Per vessel, sessions of valid reports with no gap above 1800 s.

    A closed session is written once. Sessions still open when the input ends
    are those that the vessel's last micro-batch wrote.
    """
    job = LiveJob(spark, data_dir, "sessions", job_dir)
    sessions = (with_position(with_clock(job.silver_stream()))
                .select("mmsi", "clock", F.unix_micros("event_time").alias("t_us")).groupBy("mmsi")
                .applyInPandasWithState(_vessel_sessions, SESSION_SCHEMA, SESSION_STATE, "update",
                                        GroupStateTimeout.EventTimeTimeout))
    written = sinks.read_versions(spark, job.versions(sessions, "sessions"), SESSION_SCHEMA)
    newest = F.max("_batch").over(Window.partitionBy("mmsi"))
    return (written.withColumn("_newest", newest).where("closed OR _batch = _newest")
            .select("mmsi", F.timestamp_micros("first_us").alias("first_event"),
                    F.timestamp_micros("last_us").alias("last_event"), "n_reports").distinct())


KIN_SCHEMA = T.StructType([
    T.StructField("msg_id", T.LongType()), T.StructField("mmsi", T.LongType()),
    T.StructField("t_us", T.LongType()), T.StructField("dt", T.DoubleType()),
    T.StructField("dist_m", T.DoubleType()), T.StructField("speed", T.DoubleType()),
    T.StructField("alert", T.BooleanType()), T.StructField("was_alert", T.BooleanType()),
])
KIN_STATE = "t_us array<long>, x array<double>, y array<double>, msg array<long>"


def _steps(t_us, x, y):
    dt = np.diff(t_us) / 1e6
    dist = np.sqrt(np.diff(x) ** 2 + np.diff(y) ** 2)
    with np.errstate(divide="ignore", invalid="ignore"):
        speed = np.where(dt != 0, dist / dt, np.nan)
    return dt, dist, speed


def _too_fast(dt, dist, speed):
    return (dt <= LEG_GAP_S) & (speed > MAX_SPEED)


def _vessel_steps(key, pdfs, state):
    """Keep a vessel's recent reports; emit (new versions of) the steps that new reports change.

    Reports older than the watermark can no longer gain a predecessor, so only
    the newest of them stays as the anchor for later steps; a vessel's state
    is one anchor row plus the reports of the last watermark delay. ``alert``
    says that the step is too fast, ``was_alert`` that its last version was.
    """
    new = pd.concat(list(pdfs), ignore_index=True)
    if state.exists:
        t_us, x, y, msg = state.get
        old = pd.DataFrame({"t_us": list(t_us), "x": list(x), "y": list(y), "msg_id": list(msg), "_new": False})
    else:
        old = pd.DataFrame({"t_us": [], "x": [], "y": [], "msg_id": [], "_new": []})
    add = pd.DataFrame({"t_us": new["t_us"],
                        "x": new["x"], "y": new["y"], "msg_id": new["msg_id"], "_new": True})
    buf = pd.concat([old, add], ignore_index=True).sort_values("t_us", kind="mergesort").reset_index(drop=True)
    buf["t_us"] = buf["t_us"].astype("int64")
    buf["msg_id"] = buf["msg_id"].astype("int64")
    dt, dist, speed = _steps(buf["t_us"].to_numpy(), buf["x"].to_numpy(float), buf["y"].to_numpy(float))
    isnew = buf["_new"].to_numpy(bool)
    was_alert = np.zeros(len(buf), bool)
    was_alert[np.flatnonzero(~isnew)[1:]] = _too_fast(*_steps(*(old[c].to_numpy(float) for c in ("t_us", "x", "y"))))
    changed = isnew.copy()
    changed[1:] |= isnew[:-1]
    out = pd.DataFrame({
        "msg_id": buf["msg_id"], "mmsi": key[0],
        "t_us": buf["t_us"],
        "dt": np.concatenate([[np.nan], dt]), "dist_m": np.concatenate([[np.nan], dist]),
        "speed": np.concatenate([[np.nan], speed]),
        "alert": np.concatenate([[False], _too_fast(dt, dist, speed)]), "was_alert": was_alert,
    })[changed]
    wm_us = state.getCurrentWatermarkMs() * 1000
    keep_from = max(int(np.searchsorted(buf["t_us"].to_numpy(), wm_us, side="left")) - 1, 0)
    kept = buf.iloc[keep_from:]
    state.update((kept["t_us"].tolist(), kept["x"].tolist(), kept["y"].tolist(), kept["msg_id"].tolist()))
    if len(out):
        yield out


def kinematics_stream(job: LiveJob) -> DataFrame:
    valid = with_position(with_clock(job.silver_stream())).withColumns(
        {"x": geo.mercator_x("lon", "lat"), "y": geo.mercator_y("lon", "lat")})
    return (valid.select("msg_id", "mmsi", "clock", F.unix_micros("event_time").alias("t_us"), "x", "y")
            .groupBy("mmsi")
            .applyInPandasWithState(_vessel_steps, KIN_SCHEMA, KIN_STATE, "update",
                                    GroupStateTimeout.NoTimeout)
            .withColumn("event_time", F.timestamp_micros("t_us")).drop("t_us"))


def live_kinematics(spark: SparkSession, data_dir: str, job_dir: str | None = None) -> DataFrame:
    """Step time, distance and speed of each valid live report from the vessel's previous one."""
    job = LiveJob(spark, data_dir, "kinematics", job_dir)
    steps = kinematics_stream(job).drop("alert", "was_alert")
    out = job.versions(steps, "steps")
    return sinks.latest_versions(spark, out, ["mmsi", "event_time"], steps).select(
        "msg_id", "mmsi", "event_time", "dt", "dist_m", "speed")


def live_speed_alerts(spark: SparkSession, data_dir: str, job_dir: str | None = None) -> DataFrame:
    """Live reports whose step from the previous report is too fast (one comparison, no fixpoint).

    The stream writes an alert when it finds it, and takes it back when a report
    that arrives later comes between and shows the step to be slower.
    """
    job = LiveJob(spark, data_dir, "alerts", job_dir)
    alerts = kinematics_stream(job).where("alert OR was_alert").select("msg_id", "mmsi", "event_time", "speed", "alert")
    out = job.versions(alerts, "alerts")
    return sinks.latest_versions(spark, out, ["mmsi", "event_time"], alerts).where("alert").select(
        "msg_id", "mmsi", "event_time", "speed")


CLEAN_OUT = T.StructType([
    T.StructField("msg_id", T.LongType()), T.StructField("mmsi", T.LongType()),
    T.StructField("t_us", T.LongType()), T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType()),
    T.StructField("dt", T.DoubleType()), T.StructField("dist_m", T.DoubleType()),
    T.StructField("speed", T.DoubleType()), T.StructField("leg_seq", T.LongType()),
    T.StructField("kept", T.BooleanType()),
])
CLEAN_STATE = ("n_legs long, stack_t array<double>, stack_x array<double>, stack_y array<double>, "
               "stack_pass array<double>, t_us array<long>, x array<double>, y array<double>, msg_id array<long>")


def _clean_vessels(rows: DataFrame) -> DataFrame:
    """The flagship clean over deduplicated live rows, as a batch: id = mmsi, t = epoch seconds."""
    s = CleaningSettings(id_column="mmsi", time_column="event_time")
    run = CleanRun(normalise(rows.withColumn("event_time_ts", F.col("event_time")), s), s,
                   row_id="msg_id", numbered=False, checkpoint=False)
    return run.kept.select("msg_id", F.col("id").alias("mmsi"), F.col("event_time_ts").alias("event_time"),
                           "x", "y", "dt", "dist_m", "speed", "leg_seq")


def _vessel_clean(key, pdfs, state):
    """Clean one vessel's track as reports arrive; emit the reports from the first new one on.

    Whether a report is kept depends on earlier ones alone. Below the watermark
    nothing new can come, so what happened there is summed up in the number of
    legs and the stack of the outlier scan, whose lowest entry is the last kept
    report. Only the reports above the watermark are held to be scanned again.
    The too-slow limit of the default settings never removes a report.
    """
    s = CleaningSettings()
    gap = float(s.leg_gap)
    scan = _Removal(gap, s.max_speed_ms, True, False)
    columns = ["t_us", "x", "y", "msg_id"]
    new = pd.concat(list(pdfs), ignore_index=True)[columns]
    legs, rows = 0, new
    if state.exists:
        legs, st, sx, sy, sp, *held = state.get
        scan.stack = [(t, x, y, 0.0, 0.0, p) for t, x, y, p in zip(st, sx, sy, sp)]
        if held[0]:
            rows = pd.concat([pd.DataFrame(dict(zip(columns, held))), new], ignore_index=True)
    rows = rows.sort_values("t_us", kind="mergesort")
    n_final = int(np.searchsorted(rows["t_us"].to_numpy(), state.getCurrentWatermarkMs() * 1000))
    first_new = new["t_us"].min()
    final = None
    out = []
    for i, (t_us, x, y, msg) in enumerate(zip(*(rows[c].tolist() for c in columns))):
        if i == n_final:
            final = legs, list(scan.stack)
        t = t_us / 1e6
        last = scan.stack[0] if scan.stack else None
        kept = scan.decide(t, x, y, 0.0, 0.0) == _INF
        dt = dist = speed = leg = None
        if kept:
            if last:
                dt = t - last[0]
                dist = math.sqrt((x - last[1]) ** 2 + (y - last[2]) ** 2)
                speed = dist / dt if dt else None
            legs += last is None or dt > gap
            leg = legs - 1
        if t_us >= first_new:
            out.append((msg, key[0], t_us, x, y, dt, dist, speed, leg, kept))
    legs, stack = final or (legs, scan.stack)
    st, sx, sy, _, _, sp = (list(c) for c in zip(*stack)) if stack else [[]] * 6
    state.update((legs, st, sx, sy, sp, *(rows[c].iloc[n_final:].tolist() for c in columns)))
    yield pd.DataFrame(out, columns=CLEAN_OUT.names).astype(
        {"dt": float, "dist_m": float, "speed": float, "leg_seq": "Int64"})


def live_clean_tracks(spark: SparkSession, data_dir: str, job_dir: str | None = None) -> DataFrame:
    """The flagship clean over the deduplicated live feed, kept current per vessel.

    Results are versions per report (see :func:`_vessel_clean`). The final table
    takes each report's latest version, keeps the kept ones and applies the
    vessel-size filter (more than 20 kept reports).
    """
    job = LiveJob(spark, data_dir, "clean", job_dir)
    valid = with_position(with_clock(job.silver_stream())).withColumns(
        {"x": geo.mercator_x("lon", "lat"), "y": geo.mercator_y("lon", "lat"),
         "t_us": F.unix_micros("event_time")})
    cleaned = (valid.select("msg_id", "mmsi", "clock", "t_us", "x", "y").groupBy("mmsi")
               .applyInPandasWithState(_vessel_clean, CLEAN_OUT, CLEAN_STATE, "update",
                                       GroupStateTimeout.NoTimeout))
    out = job.versions(cleaned, "tracks")
    kept = sinks.latest_versions(spark, out, ["mmsi", "t_us"], cleaned).where("kept")
    large = kept.groupBy("mmsi").count().where(F.col("count") > CleaningSettings().min_rows)
    return (kept.join(large, "mmsi", "left_semi")
                .select("msg_id", "mmsi", F.timestamp_micros("t_us").alias("event_time"), "x", "y", "dt",
                        "dist_m", "speed", "leg_seq"))
