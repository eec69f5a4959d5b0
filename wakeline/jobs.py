"""Job catalogue: one function per job, each taking ``(spark, data_dir)``.

``data_dir`` is the folder holding the input tables as ``<name>.parquet``.
Jobs whose purpose is to produce a table write it under the session's
checkpoint folder (``spark.checkpoint.dir``) and return it read back; the
others return a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wakeline.functions import geo
from wakeline.functions.timeparse import text_to_seconds
from wakeline.operators import (
    dedup, encounters, forecast, kinematics, legs, places, ports, rawtrack, repair, reports, sharedids, simplify, sketches, statuses, summaries,
)
from wakeline.operators import normalise as norm
from wakeline.operators import voyages as voyage_log
from wakeline.operators.repair import fill_from_means, rolling_means
from wakeline.plans import backfill, backfill_audit, job, resume
from wakeline.plans.clean import CleanRun, clean_reports, ruled_columns
from wakeline.settings import CleaningSettings
from wakeline.sources import csv, tables
from wakeline.sources.workspace import materialize, new_run_dir

SHIPPED = CleaningSettings()
PASS_THROUGH = ["sog", "cog", "heading", "nav_status"]


def _normalised(spark: SparkSession, data_dir: str, settings: CleaningSettings = SHIPPED) -> DataFrame:
    return norm.normalise(tables.read_reports(spark, data_dir), settings)


def _run(spark: SparkSession, data_dir: str, settings: CleaningSettings = SHIPPED, **options) -> CleanRun:
    return clean_reports(tables.read_reports(spark, data_dir), settings, **options)


def _complete(spark, data_dir, settings=SHIPPED) -> DataFrame:
    return dedup.complete_rows(_normalised(spark, data_dir, settings))


# ---------------------------------------------------------------- loading

def load_normalise_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw report with roles bound, NaN coordinates nulled and Web Mercator x, y."""
    return _normalised(spark, data_dir).select("report_id", "id", "t", "lon", "lat", "x", "y", *PASS_THROUGH)


def project_web_mercator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Web Mercator metres of every report; NULL for missing or impossible positions."""
    raw = tables.read_reports(spark, data_dir)
    return raw.select("report_id", geo.mercator_x("lon", "lat").alias("x"), geo.mercator_y("lon", "lat").alias("y"))


def validation_rules() -> list:
    """Rules a raw report must pass to enter cleaning, in the order they are checked."""
    return [
        ("null_id", F.col("shipid").isNull()),
        ("null_time", F.col("t").isNull()),
        ("missing_position", F.col("lon").isNull() | F.col("lat").isNull() | F.isnan("lon") | F.isnan("lat")),
        ("impossible_position", (F.abs("lon") > 180) | (F.abs("lat") >= 90)),
    ]


def quarantine(raw: DataFrame) -> DataFrame:
    """Rows breaking a validation rule, with all input columns and the first rule broken."""
    reason = None
    for name, cond in reversed(validation_rules()):
        reason = F.when(cond, F.lit(name)) if reason is None else F.when(cond, F.lit(name)).otherwise(reason)
    return raw.withColumn("reason", reason).where(F.col("reason").isNotNull())


def validate_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine reports that cannot enter cleaning; writes them to their own table."""
    out = materialize(quarantine(tables.read_reports(spark, data_dir)), new_run_dir(spark, "quarantine"))
    return out.select("report_id", "reason")


# ---------------------------------------------------------------- clean steps

def dedup_first_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One report per (vessel, time): the first in file order, with its columns as delivered."""
    raw = tables.bind_roles(tables.read_reports(spark, data_dir), SHIPPED.id_column, SHIPPED.lon_column, SHIPPED.lat_column, SHIPPED.time_column)
    keyed = dedup.drop_unkeyed(raw.select("report_id", "id", "t", "lon", "lat"))
    return dedup.first_per_key(keyed).select("report_id", "id", "t", "lon", "lat")


def drop_missing_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicated reports with a usable projected position (the complete rows)."""
    return _complete(spark, data_dir).select("report_id", "id", "t", "x", "y")


def step_kinematics_by_vessel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Step time, displacement, distance and speed along each vessel's complete rows."""
    steps = kinematics.add_steps(_complete(spark, data_dir))
    return steps.select("report_id", "id", "t", *kinematics.STEP_COLUMNS)


def step_kinematics_by_leg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Step kinematics restarting at every leg, so no step spans a gap above the leg gap."""
    segmented = legs.segment_legs(_complete(spark, data_dir), SHIPPED.leg_gap)
    steps = kinematics.add_steps(segmented.drop("dt"), partition=("id", "leg_seq"))
    return steps.select("report_id", "id", "leg_seq", "t", *kinematics.STEP_COLUMNS)


def _survivors(spark, data_dir, settings, phases):
    run = _run(spark, data_dir, settings, checkpoint=False, slow=("too_slow" in phases))
    return run.scanned.where(F.col("drop_phase").isNull() | ~F.col("drop_phase").isin(*phases))


def too_fast_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete rows surviving the too-fast passes (max_speed 25 m/s, leg gap 1800 s)."""
    return _survivors(spark, data_dir, SHIPPED, ["too_fast"]).select("report_id", "id", "t")


def too_slow_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows surviving the too-fast and then the too-slow passes, with min_speed 0.5 m/s."""
    s = SHIPPED.with_(min_speed=0.5)
    return _survivors(spark, data_dir, s, ["too_fast", "too_slow"]).select("report_id", "id", "t")


def leg_segmentation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Legs of the complete rows: a new leg after every gap above 1800 s."""
    return legs.segment_legs(_complete(spark, data_dir), SHIPPED.leg_gap).select("report_id", "id", "t", "leg_seq")


def global_leg_numbering(spark: SparkSession, data_dir: str) -> DataFrame:
    """One number for every leg of every vessel, in order of leg start."""
    segmented = legs.segment_legs(_complete(spark, data_dir), SHIPPED.leg_gap)
    return legs.with_leg_numbers(segmented).select("report_id", "id", "leg_seq", "leg_num")


def vessel_size_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete rows of vessels with more than 20 of them."""
    return legs.keep_large_vessels(_complete(spark, data_dir), SHIPPED.min_rows).select("report_id", "id")


# ---------------------------------------------------------------- the clean

CLEAN_COLUMNS = ["report_id", "id", "t", "lon", "lat", "x", "y", *PASS_THROUGH,
                 "dt", "dlon", "dlat", "dist_m", "speed", "leg_seq", "leg_num"]


def clean_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagship clean of ais_reports with the shipped settings, written to an output folder."""
    kept = _run(spark, data_dir).kept.select(*CLEAN_COLUMNS)
    return materialize(kept, new_run_dir(spark, "clean_tracks"))


def drop_short_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean with the size rule applied per leg: drop legs with fewer than 20 rows."""
    kept = _run(spark, data_dir, size_filter="leg").kept
    return kept.select("report_id", "id", "t", "x", "y", "dt", "dlon", "dlat", "dist_m", "speed",
                       "leg_seq", "leg_num")


def split_long_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned legs cut into consecutive pieces of at most 1000 rows."""
    kept = _run(spark, data_dir, numbered=False).kept
    return legs.split_long_legs(kept, SHIPPED.max_rows).select("report_id", "id", "leg_seq", "leg_part")


def step_bearing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward bearing of each cleaned step within its leg, degrees from north."""
    kept = _run(spark, data_dir, numbered=False).kept
    w = Window.partitionBy("id", "leg_seq").orderBy("t", "report_id")
    b = geo.forward_bearing(F.lag("lon").over(w), F.lag("lat").over(w), "lon", "lat")
    return kept.select("report_id", "id", "leg_seq", b.alias("bearing"))


def clean_tracks_haversine(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean with great-circle step distances in the outlier passes and output."""
    kept = _run(spark, data_dir, SHIPPED.with_(metric="haversine")).kept
    return kept.select("report_id", "id", "t", "dt", "dist_m", "speed", "leg_seq", "leg_num")


def clean_tracks_knots(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean with its speed limits read as knots."""
    kept = _run(spark, data_dir, SHIPPED.with_(speed_unit="knots")).kept
    return kept.select("report_id", "id", "t", "dt", "dist_m", "speed", "leg_seq", "leg_num")


def clean_tracks_unprojected(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean taking the coordinate columns as metres, with no projection."""
    kept = _run(spark, data_dir, SHIPPED.with_(project=False)).kept
    return kept.select("report_id", "id", "t", "x", "y", "dt", "dist_m", "speed", "leg_seq", "leg_num")


# ---------------------------------------------------------------- audit

def _audited(spark, data_dir) -> CleanRun:
    """A clean that counts what it removes; columns that no rule looks at are not read."""
    raw = tables.read_reports(spark, data_dir).drop(*PASS_THROUGH)
    return clean_reports(raw, SHIPPED, numbered=False, audited=True)


def rejected_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw report the clean removed, with the first step that removed it."""
    return _audited(spark, data_dir).rejected()


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Input rows, rows removed at each step and rows kept."""
    return _audited(spark, data_dir).audit()


def drop_reasons_by_vessel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vessel: input rows, rows removed for each reason and rows kept."""
    return _audited(spark, data_dir).reasons_by_vessel()


def outlier_pass_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows removed in each pass of the too-fast and too-slow fixpoints (min_speed 0.5)."""
    run = _run(spark, data_dir, SHIPPED.with_(min_speed=0.5), checkpoint=False)
    return (run.scanned.where(F.col("drop_phase").isNotNull())
            .groupBy(F.col("drop_phase").alias("phase"), F.col("drop_pass").alias("pass"))
            .agg(F.count(F.lit(1)).alias("rows_dropped")))


# ---------------------------------------------------------------- text layout

TEXT_SETTINGS = SHIPPED.with_(id_column="vessel_hash", time_column="report_time")
TEXT_PASS_THROUGH = ["speed", "course", "heading", "departure_port", "reported_draught"]


def parse_text_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text report times of the second layout as absolute epoch seconds."""
    feed = tables.read_text_feed(spark, data_dir)
    return feed.select("row_no", "report_time", text_to_seconds("report_time").alias("t"))


def _text_run(spark, data_dir, **options) -> CleanRun:
    feed = tables.read_text_feed(spark, data_dir).withColumnRenamed("speed", "reported_speed")
    return CleanRun(norm.normalise(feed, TEXT_SETTINGS), TEXT_SETTINGS, row_id="row_no", **options)


def clean_text_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flagship clean over the text layout; unreadable times go to a quarantine table."""
    run = _text_run(spark, data_dir)
    feed = tables.read_text_feed(spark, data_dir)
    bad = feed.where(text_to_seconds("report_time").isNull())
    materialize(bad, new_run_dir(spark, "text_bad_time"))
    kept = (run.kept.withColumnRenamed("speed", "speed_ms")
            .withColumnRenamed("reported_speed", "speed"))
    cols = ["row_no", "id", "t", "lon", "lat", "x", "y", *TEXT_PASS_THROUGH,
            "dt", "dlon", "dlat", "dist_m", "speed_ms", "leg_seq", "leg_num"]
    return materialize(kept.select(*cols), new_run_dir(spark, "clean_text_feed"))


def text_feed_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaning audit of the text layout, with unreadable times as their own stage."""
    feed = tables.read_text_feed(spark, data_dir).drop(*TEXT_PASS_THROUGH)
    run = CleanRun(norm.normalise(feed, TEXT_SETTINGS), TEXT_SETTINGS, row_id="row_no", numbered=False, audited=True)
    audit = run.audit()
    return audit.select(F.when(F.col("stage") == "null_time", "bad_time").otherwise(F.col("stage")).alias("stage"),
                        "rows")


# ---------------------------------------------------------------- repair

REPAIR_COLUMNS = ["report_id", "id", "t", "lon", "lat", "x", "y", *PASS_THROUGH, "dt", "leg_seq", "leg_num",
                  "kept"]


def _repaired(spark, data_dir, settings=SHIPPED) -> DataFrame:
    return job.repaired(tables.read_reports(spark, data_dir), settings)


def masked_counts(repaired: DataFrame) -> DataFrame:
    return repaired.agg(F.count_if(F.col("lat").isNull()).alias("missing_lat"),
                        F.count_if(F.col("lon").isNull()).alias("missing_lon"))


def mask_rejected_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw reports with known vessel and time; coordinates blanked where the clean removed them."""
    run = _run(spark, data_dir, numbered=False)
    return repair.mask_rejected(run.keyed, run.kept).select("report_id", "id", "t", "lon", "lat", "x", "y", "kept")


def clean_mask_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """The masking repair run: masked raw table with legs and sizes recomputed, written with its counts."""
    out = materialize(_repaired(spark, data_dir).select(*REPAIR_COLUMNS), new_run_dir(spark, "mask_repair"))
    materialize(masked_counts(out), new_run_dir(spark, "mask_repair_counts"))
    return out


def masked_coordinate_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing latitudes and longitudes in the masked repair table."""
    return masked_counts(_repaired(spark, data_dir))


def rolling_mean_by_leg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Centred ten-row rolling mean of x and y within each leg of the masked repair table."""
    return rolling_means(_repaired(spark, data_dir)).select("report_id", "id", "leg_seq", "x_mean", "y_mean")


def clean_fill_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """The filling repair run: masked projected positions filled from rolling means, written."""
    filled = fill_from_means(rolling_means(_repaired(spark, data_dir), settings=SHIPPED))
    cols = ["report_id", "id", "t", "lon", "lat", "x", "y", "dt", "leg_seq", "leg_num", "filled"]
    return materialize(filled.select(*cols), new_run_dir(spark, "fill_repair"))


# ---------------------------------------------------------------- statistics

RAW_VIEW_COLUMNS = ["report_id", "id", "t", "x", "y", "dt", "dlon", "dlat", "dist_m", "speed"]


def _bare_run(spark, data_dir, settings=SHIPPED, **options) -> CleanRun:
    """A clean of the columns that its rules look at."""
    return clean_reports(ruled_columns(tables.read_reports(spark, data_dir), settings), settings, **options)


def _views(run: CleanRun) -> tuple[DataFrame, DataFrame]:
    """The raw rows with their steps and the clean, both on disk since reports read them repeatedly."""
    raw = rawtrack.raw_steps(run.keyed).select(*RAW_VIEW_COLUMNS)
    return materialize(raw, new_run_dir(raw.sparkSession, "raw_steps")), run.sized.select(*RAW_VIEW_COLUMNS, "leg_seq")


def _steps(spark, data_dir) -> dict[str, DataFrame]:
    """The raw rows with their steps and the clean, not stored."""
    run = _bare_run(spark, data_dir, checkpoint=False)
    return {"raw": rawtrack.raw_steps(run.keyed), "clean": run.sized}


def numeric_profile_raw_vs_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact before-and-after profile of t, x, y and the step measures."""
    # Exact quartiles take several passes, so the measures are stored.
    views = {view: materialize(rows.select(*reports.PROFILE_MEASURES), new_run_dir(spark, f"{view}_measures"))
             for view, rows in _steps(spark, data_dir).items()}
    return reports.numeric_profile(views)


def approx_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """The before-and-after profile with sketched quartiles, for tables too large for exact ones."""
    return reports.numeric_profile(_steps(spark, data_dir), approx=True)


def _stationary_by_vessel(raw, clean) -> DataFrame:
    parts = [reports.stationary_share(df, "id").select(F.lit(v).alias("view"), "*")
             for v, df in (("raw", raw), ("clean", clean))]
    return parts[0].unionByName(parts[1])


def stationary_share_by_vessel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vessel, raw and cleaned: reports and percentages of zero dlat, dlon and speed."""
    return _stationary_by_vessel(**_steps(spark, data_dir)).orderBy("n", "view", "id")


def _by_leg_steps(clean: DataFrame, leg_gap: float = SHIPPED.leg_gap) -> DataFrame:
    """A cleaned table whose legs each start without a step."""
    return clean.withColumns({c: F.when(summaries.in_leg(leg_gap), F.col(c)) for c in kinematics.STEP_COLUMNS})


def stationary_share_by_leg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cleaned leg: reports and percentages of zero-displacement and zero-speed steps."""
    clean = _run(spark, data_dir).kept
    return reports.stationary_share(_by_leg_steps(clean), "leg_num").orderBy("n", "leg_num")


def _distance_by_vessel(raw, clean) -> DataFrame:
    cols = ["report_id", "id", "dt_cum", "dlon", "dlat", "dist_cum"]
    parts = [reports.running_totals(df, ("id",)).select(F.lit(v).alias("view"), *cols) for v, df in (("raw", raw), ("clean", clean))]
    return parts[0].unionByName(parts[1])


def distance_over_time_by_vessel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running elapsed time and distance along each vessel's raw and cleaned track."""
    run = _bare_run(spark, data_dir, checkpoint=False)
    clean = run.sized.select("report_id", "id", "t", "dt", "dlon", "dlat", "dist_m")
    # Running sums read their rows twice; the raw ones come from one shuffle, the clean ones would be scanned again.
    return _distance_by_vessel(rawtrack.raw_steps(run.keyed, keep_days=True), materialize(clean, new_run_dir(spark, "clean_steps")))


def distance_over_time_by_leg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running elapsed time and distance within each cleaned leg."""
    clean = _run(spark, data_dir).kept
    steps = reports.running_totals(_by_leg_steps(clean), ("leg_num",))
    return steps.select("report_id", "leg_num", "dt_cum", "dlon", "dlat", "dist_cum")


def cleaning_statistics_report(spark: SparkSession, data_dir: str, settings: CleaningSettings = SHIPPED) -> DataFrame:
    """The whole statistics run as one long table: ``report, view, group_key, metric, value``.

    Profiles of the raw and cleaned views, stationary shares by vessel (raw,
    cleaned) and by leg, and the running distance series of the three views.
    """
    run = _bare_run(spark, data_dir, settings)
    raw, clean = _views(run)
    prof = reports.numeric_profile({"raw": raw, "clean": clean})
    metrics = ["count", "mean", "std", "min", "p25", "p50", "p75", "max"]
    prof = prof.select("view", F.col("measure").alias("group_key"),
                       *[F.col(m).cast("double").alias(m) for m in metrics]).unpivot(
        ["view", "group_key"], metrics, "metric", "value").withColumn("report", F.lit("profile"))
    share_cols = ["n", "pct_zero_dlat", "pct_zero_dlon", "pct_zero_speed"]
    vs = _stationary_by_vessel(raw, clean).select("view", F.col("id").cast("string").alias("group_key"),
                                                  *[F.col(c).cast("double").alias(c) for c in share_cols])
    by_leg = _by_leg_steps(clean, settings.leg_gap)
    numbers = run.lookup.select("id", "leg_seq", "leg_num")
    ls = reports.stationary_share(by_leg, "id", "leg_seq").join(numbers, ["id", "leg_seq"]).select(
        F.lit("leg").alias("view"), F.col("leg_num").cast("string").alias("group_key"),
        *[F.col(c).cast("double").alias(c) for c in share_cols])
    shares = vs.unionByName(ls).unpivot(["view", "group_key"], share_cols, "metric", "value").withColumn(
        "report", F.lit("stationary_share"))
    series_cols = ["dt_cum", "dlon", "dlat", "dist_cum"]
    dv = _distance_by_vessel(raw, clean).select("view", F.col("report_id").cast("string").alias("group_key"),
                                                *series_cols)
    dl = reports.running_totals(by_leg, ("id", "leg_seq")).select(
        F.lit("leg").alias("view"), F.col("report_id").cast("string").alias("group_key"), *series_cols)
    series = dv.unionByName(dl).unpivot(["view", "group_key"], series_cols, "metric", "value").withColumn(
        "report", F.lit("distance_series"))
    cols = ["report", "view", "group_key", "metric", "value"]
    return prof.select(*cols).unionByName(shares.select(*cols)).unionByName(series.select(*cols))


# ---------------------------------------------------------------- summaries

def leg_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per cleaned leg: start, end, reports, distance, mean and top speed."""
    return summaries.leg_summary(_run(spark, data_dir).kept, SHIPPED.leg_gap)


def vessel_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per cleaned vessel: reports, legs, first and last time, distance within legs."""
    return summaries.vessel_summary(_run(spark, data_dir, numbered=False).kept, SHIPPED.leg_gap)


def daily_distance_by_vessel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distance sailed and reports sent per vessel and UTC day."""
    return summaries.daily_distance(_run(spark, data_dir, numbered=False).kept, SHIPPED.leg_gap)


def stop_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stops of at least ten minutes below 0.5 m/s within cleaned legs."""
    return summaries.stop_periods(_run(spark, data_dir, numbered=False).kept, SHIPPED.leg_gap)


def report_interval_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vessel: reporting interval minimum, median, 90th percentile, maximum and long gaps."""
    keyed = dedup.drop_unkeyed(_normalised(spark, data_dir))
    return summaries.report_intervals(dedup.first_per_key(keyed), SHIPPED.leg_gap)


def reported_vs_derived_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vessel: reported speed over ground against derived speed, in knots."""
    return summaries.reported_vs_derived(_run(spark, data_dir, numbered=False).kept, SHIPPED.leg_gap)


def duplicate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated (vessel, time) reports and whether the repeats disagree on position."""
    keyed = dedup.drop_unkeyed(_normalised(spark, data_dir))
    pos = F.concat_ws("|", F.coalesce(F.col("lon").cast("string"), F.lit("missing")),
                      F.coalesce(F.col("lat").cast("string"), F.lit("missing")))
    first = F.struct(F.col("report_id").alias("r"),
                     (F.col("lon").isNull() | F.col("lat").isNull()).alias("m"))
    g = keyed.groupBy("id", "t").agg(F.count(F.lit(1)).alias("n_rows"),
                                     F.count_distinct(pos).alias("n_positions"), F.min(first).alias("_f"))
    return g.where(F.col("n_rows") >= 2).select("id", "t", "n_rows", "n_positions",
                                                F.col("_f.r").alias("first_report_id"),
                                                F.col("_f.m").alias("first_missing"))


def grid_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned reports and distinct vessels per 10 km square."""
    return summaries.grid_density(_run(spark, data_dir, numbered=False).kept)


def longest_legs_top100(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hundred cleaned legs with the longest sailed distance."""
    return summaries.longest_legs(summaries.leg_summary(_run(spark, data_dir, numbered=False).kept, SHIPPED.leg_gap), 100)


def speed_profile_by_nav_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derived speed distribution per reported navigation status."""
    return summaries.speed_by_status(_run(spark, data_dir, numbered=False).kept, SHIPPED.leg_gap)


# ---------------------------------------------------------------- sketches

def approx_distinct_vessels_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact reports and sketched distinct vessels per UTC day."""
    return sketches.distinct_vessels_per_day(dedup.drop_unkeyed(_normalised(spark, data_dir)))


def approx_speed_quantiles_by_vessel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vessel: median and 95th percentile of derived in-leg speed, at the nearest rank."""
    clean = _run(spark, data_dir, numbered=False).kept
    speeds = clean.where(summaries.in_leg(SHIPPED.leg_gap) & F.col("speed").isNotNull())
    q = sketches.grouped_quantiles(speeds, "id", "speed", {"p50_speed": 0.5, "p95_speed": 0.95})
    return q.select("id", "n", "p50_speed", "p95_speed")


def approx_busy_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 km squares holding at least about a thousandth of the cleaned reports."""
    return sketches.busy_cells(summaries.grid_cells(_run(spark, data_dir, numbered=False).kept))


def approx_leg_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deciles of cleaned leg durations."""
    return sketches.deciles(summaries.leg_summary(_run(spark, data_dir, numbered=False).kept, SHIPPED.leg_gap), "duration_s")


# ---------------------------------------------------------------- jobs over settings, batches, restarts

def run_cleaning_job(spark: SparkSession, data_dir: str, config_id: int = 1, statistics: bool = False) -> DataFrame:
    """Clean or repair ais_reports with one stored settings row; writes the result."""
    s = job.settings_row(tables.read_settings(spark, data_dir), config_id)
    raw = tables.read_reports(spark, data_dir)
    out = materialize(job.run_with_settings(raw, s), new_run_dir(spark, f"cleaning_job_{config_id}"))
    if statistics:
        materialize(cleaning_statistics_report(spark, data_dir, s), new_run_dir(spark, "statistics"))
    return out


def settings_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports, vessels and legs kept under every stored settings row that fits ais_reports."""
    return job.sweep(tables.read_reports(spark, data_dir), tables.read_settings(spark, data_dir))


def backfill_merge_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each late-batch row as invalid, resend, conflict or new against held reports."""
    return backfill_audit.classify(tables.read_reports(spark, data_dir),
                                   tables.read_reports(spark, data_dir, "ais_backfill"))


def merge_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean of ais_reports, written, and brought up to date with ais_backfill."""
    reports_df = tables.read_reports(spark, data_dir)
    cleaned = materialize(backfill.clean_vessels(reports_df), new_run_dir(spark, "cleaned"))
    merged = backfill.merge_batch(cleaned, reports_df, tables.read_reports(spark, data_dir, "ais_backfill"))
    return materialize(merged, new_run_dir(spark, "merged"))


def clean_tracks_resume(spark: SparkSession, data_dir: str, job_dir: str | None = None) -> DataFrame:
    """The clean committed per vessel unit; called again with its ``job_dir``, a stopped run resumes."""
    job_dir = job_dir or new_run_dir(spark, "resumable")
    return resume.resumable_clean(spark, tables.read_reports(spark, data_dir), job_dir)


CSV_COLUMNS = ["report_id", "id", "t", "lon", "lat", *PASS_THROUGH, "dt", "dlon", "dlat", "dist_m", "speed",
               "leg_num"]


def write_cleaned_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned reports as a CSV folder in time order, projected metres in lon and lat; read back."""
    kept = _run(spark, data_dir, checkpoint=False).kept
    layout = kept.drop("lon", "lat").withColumnsRenamed({"x": "lon", "y": "lat"}).select(*CSV_COLUMNS)
    path = new_run_dir(spark, "cleaned_csv")
    csv.write_sorted_csv(layout, path, ["t", "report_id"])
    return csv.read_csv(spark, path, layout.schema)


def vessel_gap_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reporting gaps above the leg gap in the cleaned tracks, with the distance jumped across each."""
    return summaries.gap_events(_run(spark, data_dir, numbered=False).kept, SHIPPED.leg_gap)


def write_repaired_csv(spark: SparkSession, data_dir: str, repair: str = "mask") -> DataFrame:
    """The repaired reports as a CSV folder in time order, projected metres in lon and lat; read back.

    ``repair`` is ``"mask"``, which leaves rejected positions blank, or
    ``"fill"``, which fills them from rolling means.
    """
    if repair not in ("mask", "fill"):
        raise ValueError(f"repair must be 'mask' or 'fill', not {repair!r}")
    repaired = _repaired(spark, data_dir)
    if repair == "fill":
        repaired = fill_from_means(rolling_means(repaired, settings=SHIPPED))
    layout = repaired.drop("lon", "lat").withColumnsRenamed({"x": "lon", "y": "lat"}).select(
        "report_id", "id", "t", "lon", "lat", *PASS_THROUGH, "dt", "leg_num")
    path = new_run_dir(spark, "repaired_csv")
    csv.write_sorted_csv(layout, path, ["t", "report_id"])
    return csv.read_csv(spark, path, layout.schema)


def leg_od_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned legs per pair of origin and destination square."""
    return summaries.leg_od_pairs(_run(spark, data_dir, numbered=False).kept)


def repeated_position_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of consecutive cleaned reports at exactly the same position."""
    return summaries.repeated_position_runs(_run(spark, data_dir, numbered=False).kept)


# ---------------------------------------------------------------- movement

def resample_tracks(spark: SparkSession, data_dir: str, step_s: int = 60) -> DataFrame:
    """Positions along every cleaned leg at each full minute, to compare tracks at the same times."""
    return encounters.resample(_run(spark, data_dir, numbered=False).kept, SHIPPED.leg_gap, step_s)


def vessel_encounters(spark: SparkSession, data_dir: str, reach_m: float = 1000.0) -> DataFrame:
    """Periods in which two vessels were within 1000 m of each other, to study close passages and meetings at sea."""
    positions = materialize(resample_tracks(spark, data_dir).drop("leg_seq"), new_run_dir(spark, "positions"))
    return encounters.encounters(positions, reach_m)


def _stops(run: CleanRun) -> DataFrame:
    """The stops of a clean with projected positions, written once."""
    stops = summaries.stop_periods(run.kept, run.settings.leg_gap).select(
        "id", "start_t", "end_t", geo.mercator_x("lon", "lat").alias("x"), geo.mercator_y("lon", "lat").alias("y"))
    return materialize(stops, new_run_dir(stops.sparkSession, "stops"))


def stop_places(spark: SparkSession, data_dir: str, reach_m: float = 1000.0) -> DataFrame:
    """Berths and anchorages where vessels stopped, with visits, vessels and time spent."""
    return places.stop_places(_stops(_run(spark, data_dir, numbered=False)), reach_m)


def voyages(spark: SparkSession, data_dir: str, reach_m: float = 1000.0) -> DataFrame:
    """The voyage log: when a vessel left one berth or anchorage and reached the next, and how far it sailed."""
    run = _run(spark, data_dir, numbered=False)
    placed = places.in_places(_stops(run), reach_m)
    return voyage_log.voyages(materialize(placed, new_run_dir(spark, "placed_stops")), run.kept, SHIPPED.leg_gap)


def shared_id_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports told apart by the vessel that sent them, where several transmit under one id."""
    segmented = legs.segment_legs(_complete(spark, data_dir), SHIPPED.leg_gap).select("report_id", "id", "leg_seq", "t", "x", "y")
    return sharedids.shared_id_tracks(segmented, SHIPPED.max_speed_ms).drop("t", "x", "y")


def inferred_nav_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reported navigation statuses beside those that the vessels' movement suggests, to fill undefined and find forgotten ones."""
    kept = _run(spark, data_dir, numbered=False).kept
    return statuses.likely_status(kept, SHIPPED.leg_gap).select("report_id", "id", "t", "nav_status", "likely_status")


def position_forecast(spark: SparkSession, data_dir: str, ahead_s: int = 600) -> DataFrame:
    """Where each vessel will be ten minutes after its last report, learned from how all vessels went on from the same waters."""
    kept = _run(spark, data_dir, numbered=False).kept
    seen = materialize(forecast.moments(encounters.resample(kept, SHIPPED.leg_gap), ahead_s), new_run_dir(spark, "moments"))
    learned = materialize(forecast.learn(seen, ahead_s), new_run_dir(spark, "learned_ways"))
    found = forecast.predict(forecast.latest_positions(kept, seen), learned, ahead_s)
    return found.select("id", "t", "x", "y", (F.col("t") + F.lit(ahead_s)).alias("to_t"), "to_x", "to_y", "spread_m")


def simplify_tracks(spark: SparkSession, data_dir: str, tolerance_m: float = 50.0) -> DataFrame:
    """The cleaned reports that carry their leg's shape to within 50 m, for maps and compact storage."""
    clean = _run(spark, data_dir, numbered=False).kept.select("report_id", "id", "leg_seq", "t", "x", "y")
    return simplify.simplify_legs(clean, tolerance_m)


def departure_port_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Legs, vessels and distance per departure port of the text feed, whatever way its name is spelt."""
    return ports.port_traffic(_text_run(spark, data_dir, numbered=False).kept, TEXT_SETTINGS.leg_gap)
