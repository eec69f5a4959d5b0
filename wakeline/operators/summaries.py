"""Summaries of cleaned tracks: legs, vessels, days, stops, grid cells, speeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wakeline.functions.timeparse import utc_date_of_seconds
from wakeline.operators.quantiles import exact_quantiles

KNOTS_PER_MS = 3600.0 / 1852.0


def leg_start(leg_gap: float) -> F.Column:
    """True on a leg's first row of a cleaned table (its step crosses a gap or is missing)."""
    return F.col("dt").isNull() | (F.col("dt") > F.lit(float(leg_gap)))


def in_leg(leg_gap: float) -> F.Column:
    return ~leg_start(leg_gap)


def leg_summary(clean: DataFrame, leg_gap: float) -> DataFrame:
    """One row per leg: start, end, duration, reports, sailed distance, mean and top speed; its number if ``clean`` has it."""
    inside = in_leg(leg_gap)
    numbered = "leg_num" in clean.columns
    agg = clean.groupBy("id", "leg_seq").agg(
        *([F.first("leg_num").alias("leg_num")] if numbered else []),
        F.min("t").alias("start_t"), F.max("t").alias("end_t"),
        F.count(F.lit(1)).alias("n_reports"),
        F.coalesce(F.sum(F.when(inside, F.col("dist_m"))), F.lit(0.0)).alias("distance_m"),
        F.max(F.when(inside, F.col("speed"))).alias("max_speed"))
    dur = F.col("end_t") - F.col("start_t")
    return agg.select("id", "leg_seq", *(["leg_num"] if numbered else []), "start_t", "end_t", dur.alias("duration_s"), "n_reports",
                      "distance_m", F.try_divide(F.col("distance_m"), F.when(dur != 0, dur)).alias("mean_speed"),
                      "max_speed")


def vessel_summary(clean: DataFrame, leg_gap: float) -> DataFrame:
    """One row per vessel: reports, legs, first and last time, distance within legs."""
    return clean.groupBy("id").agg(
        F.count(F.lit(1)).alias("n_reports"), F.count_distinct("leg_seq").alias("n_legs"),
        F.min("t").alias("first_t"), F.max("t").alias("last_t"),
        F.coalesce(F.sum(F.when(in_leg(leg_gap), F.col("dist_m"))), F.lit(0.0)).alias("distance_m"))


def daily_distance(clean: DataFrame, leg_gap: float) -> DataFrame:
    """Reports and distance within legs per vessel and UTC day; a step counts on its later report's day."""
    return (clean.withColumn("day", utc_date_of_seconds("t"))
                 .groupBy("id", "day").agg(
                     F.count(F.lit(1)).alias("n_reports"),
                     F.coalesce(F.sum(F.when(in_leg(leg_gap), F.col("dist_m"))), F.lit(0.0)).alias("distance_m")))


def stop_periods(clean: DataFrame, leg_gap: float, max_speed: float = 0.5, min_duration: float = 600,
                 row_id: str = "report_id") -> DataFrame:
    """Periods in which a vessel stayed practically still within a leg.

    A stop is a maximal run of in-leg rows slower than ``max_speed`` plus the
    row just before it (where the stop starts); kept when it lasts at least
    ``min_duration`` seconds. Rows are grouped by the count of non-still rows
    so far, which gives every run the same group as its starting row.
    """
    still = in_leg(leg_gap) & (F.col("speed") < F.lit(max_speed))
    w = Window.partitionBy("id", "leg_seq").orderBy("t", row_id).rowsBetween(Window.unboundedPreceding, 0)
    g = clean.withColumn("_still", F.coalesce(still, F.lit(False)))
    g = g.withColumn("_grp", F.sum(F.when(~F.col("_still"), 1).otherwise(0)).over(w))
    anchor = F.struct(F.col("t").alias("t"), F.col("lon").alias("lon"), F.col("lat").alias("lat"))
    runs = g.groupBy("id", "leg_seq", "_grp").agg(
        F.min_by(anchor, F.when(~F.col("_still"), F.col("t"))).alias("_a"),
        F.max("t").alias("end_t"), F.count(F.lit(1)).alias("n_reports"),
        F.count_if("_still").alias("_run"))
    return (runs.where((F.col("_run") > 0) & (F.col("end_t") - F.col("_a.t") >= F.lit(min_duration)))
                .select("id", "leg_seq", F.col("_a.t").alias("start_t"), "end_t", "n_reports",
                        F.col("_a.lon").alias("lon"), F.col("_a.lat").alias("lat")))


def grid_cells(clean: DataFrame, cell_m: float = 10000.0) -> DataFrame:
    return clean.withColumns({
        "cell_x": F.floor(F.col("x") / F.lit(cell_m)).cast("bigint"),
        "cell_y": F.floor(F.col("y") / F.lit(cell_m)).cast("bigint"),
    })


def grid_density(clean: DataFrame, cell_m: float = 10000.0) -> DataFrame:
    """Reports and distinct vessels per square cell of the projected plane."""
    return (grid_cells(clean, cell_m).groupBy("cell_x", "cell_y")
            .agg(F.count(F.lit(1)).alias("n_reports"), F.count_distinct("id").alias("n_vessels")))


def longest_legs(legs: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` legs with the longest sailed distance (a top-k report)."""
    top = legs.orderBy(F.desc("distance_m"), "id", "leg_seq").limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("distance_m"), "id", "leg_seq"))
    return top.select(rank.cast("int").alias("rank"), "id", "leg_seq", "distance_m", "duration_s")


def report_intervals(rows: DataFrame, leg_gap: float) -> DataFrame:
    """Per vessel: reports and the min, median, 90th percentile and max interval, and long gaps."""
    w = Window.partitionBy("id").orderBy("t")
    d = rows.withColumn("_dt", (F.col("t") - F.lag("t").over(w)).cast("double"))
    return d.groupBy("id").agg(
        F.count(F.lit(1)).alias("n_reports"), F.min("_dt").alias("min_dt"),
        F.percentile("_dt", F.lit(0.5)).alias("p50_dt"), F.percentile("_dt", F.lit(0.9)).alias("p90_dt"),
        F.max("_dt").alias("max_dt"), F.count_if(F.col("_dt") > F.lit(float(leg_gap))).alias("n_gaps"))


def reported_vs_derived(clean: DataFrame, leg_gap: float, not_available: float = 102.3) -> DataFrame:
    """Per vessel: how far the transponder's speed over ground is from the derived speed, in knots."""
    ok = in_leg(leg_gap) & F.col("speed").isNotNull() & F.col("sog").isNotNull() & (F.col("sog") != not_available)
    diff = F.abs(F.col("speed") * F.lit(KNOTS_PER_MS) - F.col("sog"))
    return (clean.where(ok).groupBy("id")
            .agg(F.count(F.lit(1)).alias("n_compared"), F.avg(diff).alias("mean_abs_diff_kn"),
                 F.max(diff).alias("max_abs_diff_kn")))


def speed_by_status(clean: DataFrame, leg_gap: float) -> DataFrame:
    """Derived speed per navigation status: count, mean, median and 95th percentile."""
    ok = in_leg(leg_gap) & F.col("speed").isNotNull()
    # A NULL status is a group of its own; a sentinel key keeps it through the joins.
    missing = -(2 ** 31)
    rows = clean.where(ok).withColumn("_s", F.coalesce("nav_status", F.lit(missing)))
    stats = rows.groupBy("_s").agg(F.count(F.lit(1)).alias("n"), F.avg("speed").alias("mean_speed"))
    q = exact_quantiles(rows, ["_s"], "speed", [0.5, 0.95]).groupBy("_s").agg(
        F.max(F.when(F.col("q") == 0.5, F.col("quantile"))).alias("p50_speed"),
        F.max(F.when(F.col("q") == 0.95, F.col("quantile"))).alias("p95_speed"))
    out = stats.join(q, "_s", "left")
    return out.select(F.when(F.col("_s") != missing, F.col("_s")).alias("nav_status"), "n", "mean_speed",
                      "p50_speed", "p95_speed")


def gap_events(clean: DataFrame, leg_gap: float) -> DataFrame:
    """Reporting gaps above the leg gap in cleaned tracks: one row per leg start after the first.

    ``gap_start_t``/``gap_end_t`` are the reports either side of the silence,
    ``jump_m`` the distance between them, ``implied_speed`` that distance over
    the gap, to spot transponder outages and dark periods.
    """
    gaps = clean.where(F.col("dt") > F.lit(float(leg_gap)))
    return gaps.select("id", (F.col("t") - F.col("dt")).cast("bigint").alias("gap_start_t"),
                       F.col("t").alias("gap_end_t"), F.col("dt").alias("gap_s"),
                       F.col("dist_m").alias("jump_m"), F.col("speed").alias("implied_speed"),
                       F.col("leg_seq").alias("next_leg_seq"))


def leg_od_pairs(clean: DataFrame, row_id: str = "report_id") -> DataFrame:
    """Legs and distinct vessels per pair of origin and destination cell, to summarise traffic flows.

    A leg's origin and destination are the cells of its first and last report;
    a leg that ends where it began counts for the pair of that cell with itself.
    """
    order = F.struct("t", row_id)
    cell = F.struct("cell_x", "cell_y")
    legs = grid_cells(clean).groupBy("id", "leg_seq").agg(
        F.min_by(cell, order).alias("_o"), F.max_by(cell, order).alias("_d"))
    return (legs.groupBy(F.col("_o.cell_x").alias("orig_x"), F.col("_o.cell_y").alias("orig_y"),
                         F.col("_d.cell_x").alias("dest_x"), F.col("_d.cell_y").alias("dest_y"))
                .agg(F.count(F.lit(1)).alias("n_legs"), F.count_distinct("id").alias("n_vessels")))


def repeated_position_runs(clean: DataFrame, row_id: str = "report_id", not_available: float = 102.3) -> DataFrame:
    """Runs of two or more consecutive reports of a leg at exactly the same position.

    ``max_sog`` is the highest speed reported meanwhile: a high one suggests a
    frozen transponder, a low one a vessel that lies still.
    """
    w = Window.partitionBy("id", "leg_seq").orderBy("t", row_id)
    moved = (F.col("lon") != F.lag("lon").over(w)) | (F.col("lat") != F.lag("lat").over(w))
    rows = clean.withColumn("_moved", F.coalesce(moved, F.lit(False)).cast("int"))
    rows = rows.withColumn("_run", F.sum("_moved").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    sog = F.when(~F.isnan("sog") & (F.col("sog") != not_available), F.col("sog"))
    runs = rows.groupBy("id", "leg_seq", "_run").agg(
        F.min("t").alias("start_t"), F.max("t").alias("end_t"), F.count(F.lit(1)).alias("n_reports"),
        F.first("lon").alias("lon"), F.first("lat").alias("lat"), F.max(sog).alias("max_sog"))
    return runs.where(F.col("n_reports") > 1).select(
        "id", "leg_seq", "start_t", "end_t", (F.col("end_t") - F.col("start_t")).alias("duration_s"), "n_reports",
        "lon", "lat", "max_sog")
