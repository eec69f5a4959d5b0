"""Cheap aggregates: sketched distinct counts, nearest-rank quantiles and heavy hitters.

Distinct counts use HyperLogLog++ (``approx_count_distinct``). Quantiles give a
value that occurs, at the nearest rank, without interpolation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wakeline.functions.timeparse import utc_date_of_seconds

DECILES = [round(0.1 * i, 1) for i in range(1, 10)]


def _nearest_rank(q: F.Column, n: F.Column) -> F.Column:
    """The 1-based rank closest to ``q * n``, within 1..n."""
    return F.greatest(F.lit(1), F.least(n, F.round(q * n)))


def grouped_quantiles(df: DataFrame, key: str, value: str, quantiles: dict[str, float]) -> DataFrame:
    """Per group: count ``n`` and the value at the nearest rank of each named quantile.

    Meant for cleaned tracks: a vessel has one row per report time at most, so
    a group's sort is bounded by the time span, and it spills.
    """
    group = Window.partitionBy(key)
    ranked = df.where(F.col(value).isNotNull()).select(
        key, value, F.row_number().over(group.orderBy(value)).alias("_rank"), F.count(F.lit(1)).over(group).alias("n"))
    return ranked.groupBy(key).agg(F.first("n").alias("n"), *[
        F.max(F.when(F.col("_rank") == _nearest_rank(F.lit(q), F.col("n")), F.col(value))).alias(name)
        for name, q in quantiles.items()])


def deciles(df: DataFrame, value: str) -> DataFrame:
    """Rows ``(q, <value>)`` for q = 0.1 .. 0.9 over the whole table: the value at the nearest rank.

    Equal values are counted first. Leg durations are whole seconds, so the
    table that gets ranked is bounded by the longest leg, not by their number.
    """
    counts = df.where(F.col(value).isNotNull()).groupBy(value).agg(F.count(F.lit(1)).alias("_m"))
    ordered = Window.orderBy(value)
    ranked = counts.withColumns({
        "_end": F.sum("_m").over(ordered.rowsBetween(Window.unboundedPreceding, 0)),
        "_n": F.sum("_m").over(ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))})
    qs = F.explode(F.array(*[F.lit(q) for q in DECILES]))
    rank = _nearest_rank(F.col("q"), F.col("_n"))
    return (ranked.select("*", qs.alias("q")).where((rank > F.col("_end") - F.col("_m")) & (rank <= F.col("_end")))
                  .select("q", F.col(value).cast("double").alias(value)))


def distinct_vessels_per_day(keyed: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per UTC day: exact report count and HyperLogLog estimate of distinct vessels."""
    return (keyed.withColumn("day", utc_date_of_seconds("t")).groupBy("day")
                 .agg(F.count(F.lit(1)).alias("n_reports"),
                      F.approx_count_distinct("id", rsd).alias("approx_vessels")))


def busy_cells(cells: DataFrame, share: float = 0.00075) -> DataFrame:
    """Cells holding at least ``share`` of all reports, with their report counts.

    Counts are added up map-side; the total is one number, summed from them.
    """
    per = cells.groupBy("cell_x", "cell_y").agg(F.count(F.lit(1)).alias("approx_reports"))
    total = per.agg(F.sum("approx_reports")).scalar()
    return per.where(F.col("approx_reports") >= F.lit(share) * total)
