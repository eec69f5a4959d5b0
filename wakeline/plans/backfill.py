"""Merging late batches into a cleaned table, cleaning only the vessels they touch."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.plans.clean import clean_reports, ruled_columns
from wakeline.settings import CleaningSettings

MERGE_COLUMNS = ["report_id", "id", "t", "lon", "lat", "x", "y", "dt", "dlon", "dlat", "dist_m", "speed",
                 "leg_seq"]


def clean_vessels(reports: DataFrame, settings: CleaningSettings = CleaningSettings(), checkpoint: bool = False) -> DataFrame:
    """The cleaned table that batches are merged into. Vessels are cleaned one by one, so it has no global leg numbers.

    With ``checkpoint`` true the scanned reports are written first, for results that are read more than once.
    """
    return clean_reports(ruled_columns(reports, settings), settings, numbered=False, checkpoint=checkpoint).kept.select(*MERGE_COLUMNS)


def clean_touched(reports: DataFrame, batch: DataFrame, settings: CleaningSettings = CleaningSettings()) -> DataFrame:
    """The clean of those vessels that ``batch`` has reports of, over ``reports`` and ``batch``."""
    touched = batch.select(settings.id_column).distinct()
    return clean_vessels(reports.unionByName(batch).join(touched, settings.id_column, "left_semi"), settings, checkpoint=True)


def merge_batch(cleaned: DataFrame, reports: DataFrame, batch: DataFrame,
                settings: CleaningSettings = CleaningSettings()) -> DataFrame:
    """``cleaned``, which is the clean of ``reports``, brought up to date with ``batch``.

    Vessels without a row in the batch stay as they are. Rows that
    ``reports`` already has change nothing, so a merge can be repeated. Write the result to a new folder:
    until that is done, the old table stays valid.
    """
    touched = batch.select(F.col(settings.id_column).alias("id")).distinct()
    return cleaned.join(touched, "id", "left_anti").unionByName(clean_touched(reports, batch, settings)).select(*MERGE_COLUMNS)
