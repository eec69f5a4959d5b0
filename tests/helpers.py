"""Small builders for hand-made tracks."""

from pyspark.sql import types as T

TRACK = T.StructType([
    T.StructField("report_id", T.LongType()),
    T.StructField("id", T.LongType()),
    T.StructField("t", T.LongType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("x", T.DoubleType()),
    T.StructField("y", T.DoubleType()),
])


def track(spark, points, vessel=1):
    """Points ``(t, x)`` or ``(t, x, y)`` in projected metres for one vessel."""
    rows = []
    for i, p in enumerate(points):
        t, x = p[0], p[1]
        y = p[2] if len(p) > 2 else 0.0
        rows.append((i, vessel, t, 0.0, 0.0, None if x is None else float(x), None if y is None else float(y)))
    return spark.createDataFrame(rows, TRACK)


def tracks(spark, vessels):
    """``{vessel: [(t, x[, y]), ...]}`` -> one DataFrame with unique report ids."""
    rows = []
    rid = 0
    for v, pts in vessels.items():
        for p in pts:
            t, x = p[0], p[1]
            y = p[2] if len(p) > 2 else 0.0
            rows.append((rid, v, t, 0.0, 0.0, float(x), float(y)))
            rid += 1
    return spark.createDataFrame(rows, TRACK)
