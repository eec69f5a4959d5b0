"""Jobs write no table that is read only once, and cut tracks without losing a step."""

import os
import random
import re

import pytest
from pyspark.sql import functions as F

from helpers import tracks
from wakeline import jobs
from wakeline.plans.clean import CleanRun
from wakeline.settings import CleaningSettings
from wakeline.sources import schemas
from wakeline.sources.workspace import checkpoint_root

# The tables that a job writes to the session's folder, its result included.
WRITTEN = {
    "cleaning_statistics_report": ["legs", "raw_steps", "scanned"],
    "distance_over_time_by_vessel": ["clean_steps"],
    "settings_sweep": [],
    "merge_backfill": ["cleaned", "merged", "scanned"],
    "write_repaired_csv": ["repaired_csv"],
    "clean_fill_repair": ["fill_repair"],
    "clean_mask_repair": ["mask_repair", "mask_repair_counts"],
    "write_cleaned_csv": ["cleaned_csv"],
    "approx_profile": [],
    "numeric_profile_raw_vs_clean": ["clean_measures", "raw_measures"],
    "stationary_share_by_vessel": [],
}


@pytest.fixture(scope="module")
def small(spark, tmp_path_factory):
    """Three vessels that each report every minute, a late batch and one row of settings."""
    folder = str(tmp_path_factory.mktemp("small"))
    rows = [(v * 100 + i, v, 60 * i, 10.0 + 0.001 * i, 50.0 + v, 3.0, 90.0, 90, 0) for v in range(3) for i in range(30)]
    spark.createDataFrame(rows, schemas.REPORTS).write.parquet(f"{folder}/ais_reports.parquet")
    late = [(1000 + r[0], r[1], r[2] + 30, *r[3:]) for r in rows[:5]]
    spark.createDataFrame(late, schemas.REPORTS).write.parquet(f"{folder}/ais_backfill.parquet")
    s = CleaningSettings()
    names = {f.name for f in schemas.SETTINGS.fields} & set(s.__dataclass_fields__)
    one = spark.range(1).select(F.lit(1).alias("config_id"), F.lit("shipped").alias("label"), *[F.lit(getattr(s, c)).alias(c) for c in names])
    one.select(*[F.col(f.name).cast(f.dataType) for f in schemas.SETTINGS.fields]).write.parquet(f"{folder}/cleaning_settings.parquet")
    return folder


@pytest.mark.parametrize("name", WRITTEN)
def test_a_job_writes_no_table_that_is_read_only_once(spark, small, name):
    place = f"{checkpoint_root(spark).removeprefix('file:')}/wakeline"
    before = set(os.listdir(place)) if os.path.isdir(place) else set()
    assert getattr(jobs, name)(spark, small).count() > 0
    now = set(os.listdir(place)) if os.path.isdir(place) else set()
    assert sorted(f.rsplit("-", 1)[0] for f in now - before) == WRITTEN[name]


def test_vessel_sizes_hold_across_batches(spark):
    """Vessels of 1 to 45 reports, some of which jump away and back, are scanned seven reports at a time."""
    made = {v: [(60 * i, 5000.0 * 60 if i % 9 == 4 else 10.0 * i) for i in range(v)] for v in range(1, 46)}
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        run = CleanRun(tracks(spark, made), CleaningSettings(), checkpoint=False, numbered=False)
        kept = {r["id"]: r["count"] for r in run.kept.groupBy("id").count().collect()}
        total = run.totals().first()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    left = {v: sum(i % 9 not in (4, 5) for i in range(v)) for v in made}
    assert kept == {v: n for v, n in left.items() if n > 20}
    assert (total["kept_rows"], total["vessels"]) == (sum(kept.values()), len(kept))


def test_a_repair_shuffles_by_report_time_only_to_deduplicate(spark, small, capsys):
    jobs._repaired(spark, small).explain()
    assert len(re.findall(r"Exchange hashpartitioning\(id#\d+L?, t#\d+L?,", capsys.readouterr().out)) == 1
