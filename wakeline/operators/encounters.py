"""Positions at even times, and vessels that came close to each other."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wakeline.functions.geo import planar_distance
from wakeline.operators.summaries import in_leg


def resample(clean: DataFrame, leg_gap: float, step: int = 60) -> DataFrame:
    """Positions at every multiple of ``step`` seconds within each leg: ``id, t, leg_seq, x, y``.

    Between two reports a vessel is taken to move in a straight line at constant
    speed. A cleaned row carries its step from the previous one, so each
    row yields the times after that one up to its own, and no row needs another:
    nothing is sorted or shuffled.
    """
    every = F.lit(int(step))
    since = F.when(in_leg(leg_gap), F.col("t") - F.col("dt")).otherwise(F.col("t") - 1)
    first = (F.floor(since / every) + 1) * every
    first = F.when(in_leg(leg_gap), first).otherwise(F.ceil(F.col("t") / every) * every)
    last = F.floor(F.col("t") / every) * every
    times = F.when(first <= last, F.sequence(first.cast("bigint"), last.cast("bigint"), every.cast("bigint")))
    rows = clean.select("id", "leg_seq", "x", "y", "dlon", "dlat", "dt", F.col("t").alias("_t"), F.explode(times).alias("t"))
    back = (F.col("_t") - F.col("t")) / F.col("dt")

    def at(position, moved):
        return F.when(F.col("t") == F.col("_t"), F.col(position)).otherwise(F.col(position) - F.col(moved) * back)

    return rows.select("id", "t", "leg_seq", at("x", "dlon").alias("x"), at("y", "dlat").alias("y"))


def close_pairs(positions: DataFrame, reach: float) -> DataFrame:
    """Pairs of different vessels within ``reach`` metres at the same time.

    Squares are twice as wide as ``reach``. Each position meets those of its own
    square, and those of the squares to the right and above that it can reach,
    so the join is on time and square, and every pair is found once.
    """
    side = F.lit(2.0 * reach)

    def square(v, by=0.0):
        return F.floor((F.col(v) + F.lit(by)) / side)

    home = positions.select(F.col("id").alias("_id"), "t", F.col("x").alias("_x"), F.col("y").alias("_y"),
                            square("x").alias("_cx"), square("y").alias("_cy"))
    cx, cy = square("x"), square("y")
    right, above, below = square("x", reach) > cx, square("y", reach) > cy, square("y", -reach) < cy

    def visit(when, dx, dy):
        return F.when(when, F.struct((cx + dx).alias("_cx"), (cy + dy).alias("_cy"), F.lit(dx == dy == 0).alias("_own")))

    visits = F.array_compact(F.array(visit(F.lit(True), 0, 0), visit(right, 1, 0), visit(above, 0, 1),
                                     visit(right & above, 1, 1), visit(right & below, 1, -1)))
    visitors = positions.select("id", "t", "x", "y", F.inline(visits))
    met = visitors.join(home, ["t", "_cx", "_cy"]).where(
        F.when(F.col("_own"), F.col("id") < F.col("_id")).otherwise(F.col("id") != F.col("_id")))
    met = met.withColumn("dist_m", planar_distance(F.col("x") - F.col("_x"), F.col("y") - F.col("_y")))
    lower = F.col("id") < F.col("_id")
    return met.where(F.col("dist_m") <= F.lit(float(reach))).select(
        F.least("id", "_id").alias("id_a"), F.greatest("id", "_id").alias("id_b"), "t", "dist_m",
        F.when(lower, F.col("x")).otherwise(F.col("_x")).alias("x"), F.when(lower, F.col("y")).otherwise(F.col("_y")).alias("y"))


def encounters(positions: DataFrame, reach: float = 1000.0, step: int = 60) -> DataFrame:
    """Unbroken periods in which two vessels were within ``reach`` metres of each other.

    ``positions`` are those of :func:`resample`. One row per period and pair
    (``id_a < id_b``) with its first and last time, the smallest distance, and
    where ``id_a`` was at its start.
    """
    pairs = close_pairs(positions, reach)
    # Times in a row keep their distance from their rank.
    turn = F.row_number().over(Window.partitionBy("id_a", "id_b").orderBy("t"))
    runs = pairs.withColumn("_run", F.col("t") - turn * F.lit(int(step)))
    return runs.groupBy("id_a", "id_b", "_run").agg(
        F.min("t").alias("start_t"), F.max("t").alias("end_t"), F.min("dist_m").alias("min_dist_m"),
        F.min_by("x", "t").alias("x"), F.min_by("y", "t").alias("y")).drop("_run")
