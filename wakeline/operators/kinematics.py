"""Step kinematics: time, displacement, distance and speed from the previous report."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wakeline.functions import geo

STEP_COLUMNS = ["dt", "dlon", "dlat", "dist_m", "speed"]


def add_steps(df: DataFrame, partition=("id",), order=("t", "report_id"), metric: str = "planar") -> DataFrame:
    """Add ``dt, dlon, dlat, dist_m, speed`` from the previous row of each group.

    ``dlon``/``dlat`` are projected differences; ``dist_m`` is planar or, with
    ``metric="haversine"``, great-circle metres from ``lon``/``lat``. Steps are
    NULL on a group's first row and where either side lacks a value; speed is
    NULL where ``dt`` is 0.
    """
    w = Window.partitionBy(*partition).orderBy(*order)
    df = df.withColumns({
        "dt": (F.col("t") - F.lag("t").over(w)).cast("double"),
        "dlon": F.col("x") - F.lag("x").over(w),
        "dlat": F.col("y") - F.lag("y").over(w),
    })
    if metric == "haversine":
        dist = F.when(F.col("dlon").isNotNull(),
                      geo.haversine_distance(F.lag("lon").over(w), F.lag("lat").over(w), "lon", "lat"))
    else:
        dist = geo.planar_distance("dlon", "dlat")
    return (df.withColumn("dist_m", dist)
              .withColumn("speed", geo.safe_speed("dist_m", "dt")))
