"""Berths and anchorages: places where vessels stop, found from their stops."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.functions.geo import planar_distance
from wakeline.operators.components import connected_labels
from wakeline.sources.workspace import materialize, new_run_dir

# Parts of a square's side: positions are first compared as boxes this fine, then as they are.
PARTS = (16, 256)
ENDS = ["x0", "x1", "y0", "y1"]


def _in_squares(rows: DataFrame, reach: float) -> DataFrame:
    """Rows with their square, whose diagonal is just below ``reach``, and their place on the finest grid of boxes."""
    finest = PARTS[-1]
    width = F.lit(0.7071 * reach / finest)
    return rows.withColumns({"_gx": F.floor(F.col("x") / width), "_gy": F.floor(F.col("y") / width)}).withColumns(
        {"cx": F.floor(F.col("_gx") / finest), "cy": F.floor(F.col("_gy") / finest)})


def _square_id() -> F.Column:
    return F.col("cx") * F.lit(1 << 32) + F.col("cy")


def _boxes(points: DataFrame, level: int) -> DataFrame:
    """Extents of the positions in each box of a level, and the box of the level before; after the last level, the positions."""
    def box(part):
        width = PARTS[-1] // part
        return F.struct(F.floor(F.col("_gx") / width).alias("bx"), F.floor(F.col("_gy") / width).alias("by"))

    outer = box(PARTS[level - 1]) if level else F.lit(0)
    if level == len(PARTS):
        ends = [F.col(c[0]).alias(c) for c in ENDS]
        return points.select("cx", "cy", outer.alias("outer"), F.lit(0).alias("box"), *ends)
    return points.groupBy("cx", "cy", outer.alias("outer"), box(PARTS[level]).alias("box")).agg(
        F.min("x").alias("x0"), F.max("x").alias("x1"), F.min("y").alias("y0"), F.max("y").alias("y1"))


def linked_squares(points: DataFrame, reach: float) -> DataFrame:
    """Pairs ``a, b`` of different squares that hold positions within ``reach`` metres of each other.

    However many positions two squares hold, their boxes are compared first:
    the squares are linked if all of one box is near all of another, and
    apart if no boxes are. Only boxes that could be either are opened.
    """
    folder = new_run_dir(points.sparkSession, "linked_squares")
    # Half of the squares around one; it is in the other half of the rest.
    ahead = F.array(*[F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy"))
                      for dx in range(3) for dy in range(-2, 3) if (dx, dy) > (0, 0)])
    open_, links = None, None
    for level in range(len(PARTS) + 1):
        boxes = _boxes(points, level).withColumn("a", _square_id())
        other = boxes.withColumnsRenamed({c: f"{c}_b" for c in [*ENDS, "box", "outer"]} | {"a": "b"})
        if open_ is None:
            near = boxes.select("a", "box", *ENDS, "cx", "cy", F.inline(ahead)).withColumns(
                {"cx": F.col("cx") + F.col("dx"), "cy": F.col("cy") + F.col("dy")}).join(other, ["cx", "cy"])
        else:
            near = open_.join(boxes.drop("cx", "cy"), ["a", "outer"]).join(other.drop("cx", "cy"), ["b", "outer_b"])

        def apart(low, high):
            return F.greatest(F.lit(0.0), F.col(f"{low}_b") - F.col(high), F.col(low) - F.col(f"{high}_b"))

        def across(low, high):
            return F.greatest(F.abs(F.col(f"{high}_b") - F.col(low)), F.abs(F.col(high) - F.col(f"{low}_b")))

        near = near.where(planar_distance(apart("x0", "x1"), apart("y0", "y1")) <= F.lit(float(reach)))
        near = near.select("a", "b", F.col("box").alias("outer"), F.col("box_b").alias("outer_b"),
                           (planar_distance(across("x0", "x1"), across("y0", "y1")) <= F.lit(float(reach))).alias("_sure"))
        near = materialize(near, f"{folder}/{level}")
        sure = near.where("_sure").select("a", "b").distinct()
        links = sure if links is None else links.union(sure)
        open_ = near.join(sure, ["a", "b"], "left_anti").drop("_sure")
        if open_.isEmpty():
            break
    return links


def in_places(stops: DataFrame, reach: float = 1000.0) -> DataFrame:
    """Stops with ``place``, a number that two stops share if they are within ``reach`` metres of each other, also through others.

    ``stops`` has ``id, start_t, end_t, x, y`` and is read several times. All
    stops in one square are within reach of each other, so squares are
    connected instead of stops, and a busy berth counts as one.
    """
    squared = _in_squares(stops, reach)
    points = materialize(squared.select("x", "y", "_gx", "_gy", "cx", "cy").distinct(), new_run_dir(stops.sparkSession, "stop_positions"))
    labels = connected_labels(linked_squares(points, reach))
    return squared.withColumn("node", _square_id()).join(labels, "node", "left").select(
        *stops.columns, F.coalesce("label", "node").alias("place"))


def first_stop() -> F.Column:
    """The stop by which a place is known: its earliest, of equals the one with the smallest vessel id."""
    return F.min(F.struct(F.col("start_t").alias("t"), F.col("id").alias("id")))


def stop_places(stops: DataFrame, reach: float = 1000.0) -> DataFrame:
    """One row per place of :func:`in_places`: its first stop, stops, vessels, time spent and mean position."""
    return in_places(stops, reach).groupBy("place").agg(
        first_stop().alias("_first"), F.count(F.lit(1)).alias("n_stops"), F.count_distinct("id").alias("n_vessels"),
        F.sum(F.col("end_t") - F.col("start_t")).alias("total_s"), F.avg("x").alias("x"), F.avg("y").alias("y")).select(
        F.col("_first.id").alias("first_id"), F.col("_first.t").alias("first_start_t"), "n_stops", "n_vessels", "total_s", "x", "y")
