"""Plan shape and properties of the clean."""

import pytest
from pyspark.sql import functions as F

from helpers import TRACK
from wakeline import jobs
from wakeline.plans.clean import CleanRun
from wakeline.settings import CleaningSettings


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.001"


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_dedup_combines_before_shuffling_and_scan_follows_two_shuffles(spark, folder):
    run = jobs._run(spark, folder, checkpoint=False)
    text = plan_text(run.scanned)
    assert text.count("Exchange hashpartitioning") == 2
    assert "hashpartitioning(id" in text and "partial_min" in text
    first_exchange = text.index("Exchange")
    assert text.index("MapInArrow") < first_exchange
    assert text.rindex("partial_min") > text.rindex("Exchange")


def test_projection_reads_only_needed_columns(spark, folder):
    text = plan_text(jobs.project_web_mercator(spark, folder))
    assert "ReadSchema: struct<report_id:bigint,lon:double,lat:double>" in text


def test_clean_is_idempotent_and_respects_limits(spark, folder):
    kept = jobs.clean_tracks(spark, folder)
    again = CleanRun(kept.select("report_id", "id", "t", "lon", "lat", "x", "y"), CleaningSettings(),
                     checkpoint=False).kept
    assert sorted(r.report_id for r in again.collect()) == sorted(r.report_id for r in kept.collect())
    assert kept.groupBy("id", "t").count().where("count > 1").count() == 0
    assert kept.where((F.col("dt") <= 1800) & (F.col("speed") > 25)).count() == 0


def test_partitioning_does_not_change_the_result(spark, folder):
    cols = ["report_id", "leg_seq", "leg_num", "dt", "speed"]
    base = sorted(tuple(r) for r in jobs.clean_tracks(spark, folder).select(*cols).collect())
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        for n in ("1", "5"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            got = sorted(tuple(r) for r in jobs.clean_tracks(spark, folder).select(*cols).collect())
            assert got == base
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)


def test_hot_vessel_with_many_copies(spark):
    # Made up for the test: one vessel repeats every report 300 times, the first copy per second
    # being the only one at the true position; a second vessel reports once per time.
    rows = []
    rid = 0
    for k in range(120):
        t = k * 30
        for c in range(300):
            x = k * 300.0 if c == 0 else k * 300.0 + 5000.0
            rows.append((rid, 1, t, 0.0, 0.0, x, 0.0))
            rid += 1
    for k in range(25):
        rows.append((rid, 2, k * 40, 0.0, 0.0, k * 100.0, 0.0))
        rid += 1
    df = spark.createDataFrame(rows, TRACK).repartition(16)
    run = CleanRun(df, CleaningSettings(), checkpoint=False)
    kept = run.kept.collect()
    hot = [r for r in kept if r.id == 1]
    assert len(hot) == 120 and all(r.x == (r.t // 30) * 300.0 for r in hot)
    assert all(r.speed is None or r.speed == pytest.approx(10.0) for r in hot)
    assert len([r for r in kept if r.id == 2]) == 25
    audit = {r.stage: r.rows for r in run.audit().collect()}
    assert audit["duplicate"] == 120 * 299


def test_an_audit_reads_the_raw_table_once(spark, folder):
    """Rows of the raw table are counted as they are read."""
    raw = jobs.tables.read_reports(spark, folder)
    seen = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            seen.add(len(batch))
            yield batch

    n = raw.count()
    run = CleanRun(jobs.norm.normalise(raw.mapInArrow(count, raw.schema)), audited=True, numbered=False)
    stages = {r["stage"]: r["rows"] for r in run.audit().collect()}
    assert stages["input"] == n == seen.value
    run.reasons_by_vessel().collect()
    assert seen.value == n
    assert run.rejected().count() == n - stages["kept"]
    assert seen.value == 2 * n, "one more pass names the repeats"
