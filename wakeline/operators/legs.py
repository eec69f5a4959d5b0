"""Legs: segmentation at time gaps, global numbering, size filters, splitting."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RUN = (Window.unboundedPreceding, Window.currentRow)
# Row ids per block when numbering legs that start at the same time.
RID_BLOCK = 100_000


def segment_legs(df: DataFrame, leg_gap: float, partition=("id",), order=("t", "report_id"),
                 dt_col: str = "dt") -> DataFrame:
    """Add ``dt`` to the previous row and ``leg_seq`` (0, 1, ... per vessel).

    A leg starts at a vessel's first row and wherever ``dt`` is strictly above
    ``leg_gap``; a gap of exactly ``leg_gap`` stays in the leg.
    """
    w = Window.partitionBy(*partition).orderBy(*order)
    df = df.withColumn(dt_col, (F.col("t") - F.lag("t").over(w)).cast("double"))
    start = (F.col(dt_col).isNull() | (F.col(dt_col) > F.lit(float(leg_gap)))).cast("bigint")
    return df.withColumn("leg_seq", F.sum(start).over(w.rowsBetween(*RUN)) - F.lit(1))


def leg_table(rows: DataFrame, row_id: str = "report_id") -> DataFrame:
    """One row per leg ``(id, leg_seq)``: its start ``(start_t, start_rid)`` and row count."""
    return (rows.groupBy("id", "leg_seq")
                .agg(F.min("t").alias("start_t"), F.min_by(row_id, F.struct("t", row_id)).alias("start_rid"),
                     F.count(F.lit(1)).alias("n_leg")))


def number_legs(legs: DataFrame) -> DataFrame:
    """Add ``leg_num``: 0, 1, ... over all legs ordered by ``(start_t, start_rid)``.

    A single-partition rank would put every leg in one task. Instead legs are
    counted per start time and block of ``RID_BLOCK`` row ids; offsets come from
    a running total per hour (one row per hour present) and within each hour
    (one row per start time and block), and a leg adds its rank in its block.
    Row ids are unique, so a block is bounded however many legs start at once.
    """
    block = F.floor(F.col("start_rid") / F.lit(RID_BLOCK))
    blocked = legs.withColumn("_b", block)
    per_b = (blocked.groupBy("start_t", "_b").agg(F.count(F.lit(1)).alias("_n"))
                    .withColumn("_h", F.floor(F.col("start_t") / F.lit(3600))))
    per_h = per_b.groupBy("_h").agg(F.sum("_n").alias("_hn"))
    before = (Window.unboundedPreceding, -1)
    h_off = per_h.select("_h", F.coalesce(F.sum("_hn").over(Window.orderBy("_h").rowsBetween(*before)),
                                          F.lit(0)).alias("_ho"))
    in_hour = Window.partitionBy("_h").orderBy("start_t", "_b").rowsBetween(*before)
    offsets = per_b.join(h_off, "_h").select(
        "start_t", "_b", (F.col("_ho") + F.coalesce(F.sum("_n").over(in_hour), F.lit(0))).alias("_off"))
    rank = F.row_number().over(Window.partitionBy("start_t", "_b").orderBy("start_rid"))
    return (blocked.join(offsets, ["start_t", "_b"])
                   .withColumn("leg_num", (F.col("_off") + rank - F.lit(1)).cast("bigint"))
                   .drop("_b", "_off"))


def leg_lookup(rows: DataFrame, row_id: str = "report_id", numbered: bool = True) -> DataFrame:
    """Per leg: ``leg_num`` (optional), leg row count and the vessel's row count.

    The vessel total is a window over the leg table, whose size per vessel is
    bounded by the number of gaps, not by the number of reports.
    """
    legs = leg_table(rows, row_id)
    if numbered:
        legs = number_legs(legs)
    return legs.withColumn("n_vessel", F.sum("n_leg").over(Window.partitionBy("id")))


def with_leg_numbers(rows: DataFrame, row_id: str = "report_id") -> DataFrame:
    """Attach the global ``leg_num`` of each row's leg."""
    look = number_legs(leg_table(rows, row_id)).select("id", "leg_seq", "leg_num")
    return rows.join(look, ["id", "leg_seq"])


def keep_large_vessels(rows: DataFrame, min_rows: int) -> DataFrame:
    """Keep vessels with **more than** ``min_rows`` rows, counted per vessel.

    Meant for deduplicated rows, whose count per vessel is bounded by its
    distinct report times: one shuffle by vessel serves count and filter,
    instead of computing the rows twice for a count joined back.
    """
    n = F.count(F.lit(1)).over(Window.partitionBy("id"))
    return rows.withColumn("_n", n).where(F.col("_n") > min_rows).drop("_n")


def split_long_legs(rows: DataFrame, max_rows: int, order=("t", "report_id")) -> DataFrame:
    """Add ``leg_part``: consecutive pieces of at most ``max_rows`` rows within each leg."""
    w = Window.partitionBy("id", "leg_seq").orderBy(*order)
    return rows.withColumn(
        "leg_part", F.floor((F.row_number().over(w) - F.lit(1)) / F.lit(int(max_rows))).cast("bigint"))
