"""Removal of repeated reports and of reports without a usable position."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def drop_unkeyed(df: DataFrame) -> DataFrame:
    """Rows with a NULL vessel key or time cannot be placed on a track."""
    return df.where(F.col("id").isNotNull() & F.col("t").isNotNull())


def first_per_key(df: DataFrame, keys=("id", "t"), row_id: str = "report_id", copies: str | None = None) -> DataFrame:
    """One row per ``keys``: the one with the smallest ``row_id``, whatever its other values.

    Planned as a grouped ``min_by`` per column (row ids are unique, so every
    column comes from the same row, NULLs included) so duplicates collapse
    map-side before the shuffle: a vessel repeated thousands of times per
    second ships at most one row per key per map task. With fixed-width
    columns the aggregation is hash-based. ``copies`` names a column to add with
    the number of rows of the key.
    """
    others = [c for c in df.columns if c not in keys and c != row_id]
    aggs = [F.min(row_id).alias(row_id)] + [F.min_by(c, F.col(row_id)).alias(c) for c in others]
    counted = [F.count(F.lit(1)).alias(copies)] if copies else []
    return df.groupBy(*keys).agg(*aggs, *counted).select(*df.columns, *([copies] if copies else []))


def drop_missing_positions(df: DataFrame) -> DataFrame:
    """Keep rows with both projected coordinates; run after :func:`first_per_key`."""
    return df.where(F.col("x").isNotNull() & F.col("y").isNotNull())


def complete_rows(df: DataFrame, row_id: str = "report_id") -> DataFrame:
    """Normalised rows -> deduplicated rows with a usable position (the complete rows)."""
    return drop_missing_positions(first_per_key(drop_unkeyed(df), row_id=row_id))
