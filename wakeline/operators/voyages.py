"""Voyages: what vessels sailed between one stop place and the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wakeline.operators.places import first_stop

# Seconds of a vessel's time in which its reports meet its voyages.
SPAN_S = 6 * 3600


def between_places(placed: DataFrame) -> DataFrame:
    """One row per two successive stops of a vessel in different places, named by the first stop ever made in each."""
    names = placed.groupBy("place").agg(first_stop().alias("_place"))
    along = Window.partitionBy("id").orderBy("start_t", "end_t")
    stops = placed.join(names, "place").withColumns({
        "depart_t": F.lag("end_t").over(along), "_left": F.lag("_place").over(along)})
    return stops.where(F.col("_left") != F.col("_place")).select(
        "id", "depart_t", F.col("start_t").alias("arrive_t"), (F.col("start_t") - F.col("depart_t")).alias("duration_s"),
        F.col("_left.id").alias("from_id"), F.col("_left.t").alias("from_start_t"),
        F.col("_place.id").alias("to_id"), F.col("_place.t").alias("to_start_t"))


def voyages(placed: DataFrame, clean: DataFrame, leg_gap: float) -> DataFrame:
    """Voyages between the places of ``placed`` stops, with the distance sailed and the time without reports.

    ``clean`` holds the cleaned reports that the stops were found in. Reports
    meet voyages by vessel and span of time, so a vessel that never rests has
    its rows in many tasks. The report that ends a voyage belongs to it, the one that starts it doesn't.
    """
    trips = between_places(placed)
    span = F.lit(SPAN_S)
    spans = F.sequence(F.floor(F.col("depart_t") / span), F.floor(F.col("arrive_t") / span))
    steps = clean.select("id", "t", "dt", "dist_m", F.floor(F.col("t") / span).alias("_span"))
    sailed = trips.withColumn("_span", F.explode(spans)).join(steps, ["id", "_span"]).where(
        (F.col("t") > F.col("depart_t")) & (F.col("t") <= F.col("arrive_t")))
    gap = F.when(F.col("dt") > F.lit(float(leg_gap)), F.col("dt")).otherwise(F.lit(0.0))
    return sailed.groupBy(*trips.columns).agg(F.sum("dist_m").alias("distance_m"), F.sum(gap).alias("gap_s"))
