"""Jobs over the given tables: brute force, laws, round trips and restarts."""


import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

import bruteforce
from wakeline import jobs
from wakeline.operators import legs, summaries
from wakeline.plans import backfill, resume
from wakeline.sources import tables
from wakeline.sources.workspace import materialize, new_run_dir


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def data_dir(request, data_root):
    return f"{data_root}/{request.param}"


def test_clean_matches_brute_force(spark, data_dir):
    got = jobs.clean_tracks(spark, data_dir).toPandas()
    comp = jobs.drop_missing_coordinates(spark, data_dir).toPandas().rename(columns={"report_id": "rid"})
    exp, fast_counts, _ = bruteforce.clean(comp)
    g = got.set_index("report_id").sort_index()
    e = exp.set_index("rid").sort_index()
    assert list(g.index) == list(e.index)
    for c in ["leg_seq", "leg_num"]:
        assert (g[c].astype(int).values == e[c].astype(int).values).all()
    for c in ["dt", "dist_m", "speed"]:
        a, b = g[c].astype(float).values, e[c].astype(float).values
        assert np.allclose(a, b, rtol=1e-9, equal_nan=True)
    passes = jobs.outlier_pass_counts(spark, data_dir).where("phase = 'too_fast'").orderBy("pass").collect()
    assert [r.rows_dropped for r in passes] == fast_counts


def test_too_slow_matches_brute_force(spark, data_dir):
    got = {r.report_id for r in jobs.too_slow_filter(spark, data_dir).collect()}
    comp = jobs.drop_missing_coordinates(spark, data_dir).toPandas().rename(columns={"report_id": "rid"})
    df, _ = bruteforce.fixpoint(comp, 1800.0, 25.0, True)
    df, _ = bruteforce.fixpoint(df, 1800.0, 0.5, False)
    assert got == set(df["rid"])


def test_rejected_and_kept_partition_the_input(spark, data_dir):
    raw = tables.read_reports(spark, data_dir)
    kept = jobs.clean_tracks(spark, data_dir).select("report_id")
    rej = jobs.rejected_reports(spark, data_dir).select("report_id")
    both = kept.unionByName(rej)
    assert both.count() == raw.count() == both.distinct().count()
    audit = {r.stage: r.rows for r in jobs.cleaning_audit(spark, data_dir).collect()}
    assert len(audit) == 9 and audit["input"] == sum(v for k, v in audit.items() if k != "input")
    per_vessel = jobs.drop_reasons_by_vessel(spark, data_dir)
    cols = ["n_null_time", "n_duplicate", "n_missing_position", "n_too_fast", "n_too_slow", "n_sparse", "n_kept"]
    assert per_vessel.where(F.col("n_input") != sum(F.col(c) for c in cols)).count() == 0


def test_validate_partitions_input(spark, data_dir):
    raw = tables.read_reports(spark, data_dir)
    q = jobs.validate_reports(spark, data_dir)
    assert q.select("report_id").distinct().count() == q.count()
    good = raw.where("shipid is not null and t is not null and lon is not null and lat is not null "
                     "and not isnan(lon) and not isnan(lat) and abs(lon) <= 180 and abs(lat) < 90")
    assert good.count() + q.count() == raw.count()


def test_csv_round_trip(spark, data_dir):
    back = jobs.write_cleaned_csv(spark, data_dir).collect()
    clean = {r.report_id: r for r in jobs.clean_tracks(spark, data_dir).collect()}
    assert len(back) == len(clean)
    keys = [(r.t, r.report_id) for r in back]
    assert keys == sorted(keys)
    for r in back[:500]:
        c = clean[r.report_id]
        assert r.lon == pytest.approx(c.x) and r.lat == pytest.approx(c.y) and r.leg_num == c.leg_num
        assert (r.speed is None and c.speed is None) or r.speed == pytest.approx(c.speed)


def test_repair_rows_and_fill(spark, data_dir):
    masked = jobs.clean_mask_repair(spark, data_dir)
    kept_ids = {r.report_id for r in jobs.clean_tracks(spark, data_dir).select("report_id").collect()}
    rows = masked.collect()
    assert {r.report_id for r in rows if r.kept} <= kept_ids
    assert all(r.x is None and r.lon is None for r in rows if not r.kept)
    filled = {r.report_id: r for r in jobs.clean_fill_repair(spark, data_dir).collect()}
    assert filled.keys() == {r.report_id for r in rows}
    for r in rows:
        f = filled[r.report_id]
        if r.x is not None:
            assert f.x == r.x and not (f.filled and f.y == r.y)


def test_settings_sweep_config_one_equals_clean(spark, data_dir):
    sweep = {r.config_id: r for r in jobs.settings_sweep(spark, data_dir).collect()}
    assert set(sweep) == {1, 2, 4, 5}
    clean = jobs.clean_tracks(spark, data_dir)
    assert sweep[1].kept_rows == clean.count() == sweep[2].kept_rows
    assert sweep[1].vessels == clean.select("id").distinct().count()
    assert sweep[1].legs == clean.select("id", "leg_seq").distinct().count()


def test_run_cleaning_job(spark, data_dir):
    a = jobs.run_cleaning_job(spark, data_dir, 1).select("report_id", "leg_num").collect()
    b = jobs.clean_tracks(spark, data_dir).select("report_id", "leg_num").collect()
    assert sorted(a) == sorted(b)
    with pytest.raises(ValueError):
        jobs.run_cleaning_job(spark, data_dir, 3)
    rep = jobs.run_cleaning_job(spark, data_dir, 2)
    assert rep.where("speed is not null").count() == 0
    assert rep.count() == jobs.clean_mask_repair(spark, data_dir).count()


def test_merge_backfill_equals_clean_over_union(spark, data_dir):
    reports = tables.read_reports(spark, data_dir)
    batch = tables.read_reports(spark, data_dir, "ais_backfill")
    before = {r.report_id: r for r in backfill.clean_vessels(reports).collect()}
    merged = jobs.merge_backfill(spark, data_dir)
    cols = backfill.MERGE_COLUMNS
    union = jobs.clean_reports(reports.unionByName(batch)).kept.select(*cols)
    got = sorted(tuple(r) for r in merged.select(*cols).collect())
    assert got == sorted(tuple(r) for r in union.collect())
    again = backfill.merge_batch(merged, reports.unionByName(batch), batch)
    assert sorted(tuple(r) for r in again.select(*cols).collect()) == got
    touched = {r.shipid for r in batch.select("shipid").distinct().collect()}
    after = {r.report_id: r for r in merged.collect()}
    for rid, r in before.items():
        if r.id not in touched:
            assert after[rid] == r


def test_failed_merge_can_be_repeated(spark, data_root, monkeypatch):
    """A merge that stops before its end leaves the cleaned table as it was."""
    reports = tables.read_reports(spark, f"{data_root}/sf0.001")
    batch = tables.read_reports(spark, f"{data_root}/sf0.001", "ais_backfill")
    cleaned = materialize(backfill.clean_vessels(reports), new_run_dir(spark, "merge_test"))
    before = sorted(map(tuple, cleaned.collect()))

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as m:
        m.setattr("wakeline.plans.clean.materialize", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            backfill.merge_batch(cleaned, reports, batch)
    assert sorted(map(tuple, cleaned.collect())) == before
    union = jobs.clean_reports(reports.unionByName(batch), numbered=False).kept.select(*backfill.MERGE_COLUMNS)
    merged = backfill.merge_batch(cleaned, reports, batch)
    assert sorted(map(tuple, merged.collect())) == sorted(map(tuple, union.collect()))


def test_merges_in_turn_clean_only_touched_vessels(spark, data_root):
    reports = tables.read_reports(spark, f"{data_root}/sf0.001")
    batch = tables.read_reports(spark, f"{data_root}/sf0.001", "ais_backfill").where("shipid IS NOT NULL")
    one = batch.where(F.col("shipid") == batch.agg(F.min("shipid")).first()[0])
    assert backfill.clean_touched(reports, one).select("id").distinct().count() <= 1
    first = materialize(backfill.merge_batch(backfill.clean_vessels(reports), reports, one), new_run_dir(spark, "merge_test"))
    everything = backfill.merge_batch(first, reports.unionByName(one), batch)
    union = jobs.clean_reports(reports.unionByName(batch), numbered=False).kept.select(*backfill.MERGE_COLUMNS)
    assert sorted(map(tuple, everything.collect())) == sorted(map(tuple, union.collect()))


def test_resume_refuses_other_units(spark, data_root):
    reports = tables.read_reports(spark, f"{data_root}/sf0.001")
    job_dir = new_run_dir(spark, "resume_test")
    with pytest.raises(resume.StopRequested):
        resume.resumable_clean(spark, reports, job_dir, stop_after=1)
    with pytest.raises(ValueError, match="started with 8 units"):
        resume.resumable_clean(spark, reports, job_dir, units=4)
    out = jobs.clean_tracks_resume(spark, f"{data_root}/sf0.001", job_dir)
    assert out.count() == jobs.clean_tracks(spark, f"{data_root}/sf0.001").count()


def test_legs_that_start_together_are_numbered_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(legs, "RID_BLOCK", 10)
    starts = [(i, 0, 0 if i % 3 else 5000 * (i % 4), i * 7 % 1000) for i in range(1000)]
    df = spark.createDataFrame(starts, "id long, leg_seq long, start_t long, start_rid long")
    got = [r.id for r in legs.number_legs(df).orderBy("leg_num").collect()]
    assert got == [r[0] for r in sorted(starts, key=lambda r: r[2:])]
    assert [r.leg_num for r in legs.number_legs(df).orderBy("leg_num").collect()] == list(range(1000))


def test_repaired_csv_keeps_positions_of_the_clean(spark, data_dir):
    out = jobs.write_repaired_csv(spark, data_dir).where("lon IS NOT NULL").select("report_id", "lon", "lat")
    clean = jobs.clean_tracks(spark, data_dir).select("report_id", "x", "y")
    assert sorted(map(tuple, out.collect())) == sorted(map(tuple, clean.collect()))


def test_position_runs_and_leg_pairs(spark):
    positions = "AABAAAC"
    rows = [(i, 1, i * 60, ord(p) * 1.0, 1.0, ord(p) * 10000.0, 0.0, 0, 102.3 if i == 3 else float(i))
            for i, p in enumerate(positions)]
    df = spark.createDataFrame(rows, "report_id long, id long, t long, lon double, lat double, x double, y double, "
                                     "leg_seq long, sog double")
    runs = summaries.repeated_position_runs(df).orderBy("start_t").collect()
    assert [(r.start_t, r.duration_s, r.n_reports, r.max_sog) for r in runs] == [(0, 60, 2, 1.0), (180, 120, 3, 5.0)]
    assert [tuple(r) for r in summaries.leg_od_pairs(df).collect()] == [(ord("A"), 0, ord("C"), 0, 1, 1)]


def test_resume_after_stop(spark, data_dir):
    reports = tables.read_reports(spark, data_dir)
    job_dir = new_run_dir(spark, "resume_test")
    with pytest.raises(resume.StopRequested):
        resume.resumable_clean(spark, reports, job_dir, units=4, stop_after=2)
    out = resume.resumable_clean(spark, reports, job_dir, units=4)
    got = sorted(tuple(r) for r in out.select(*resume.RESUME_COLUMNS).collect())
    exp = jobs.clean_tracks(spark, data_dir).select(*resume.RESUME_COLUMNS)
    assert got == sorted(tuple(r) for r in exp.collect())


def test_text_feed_clean(spark, data_dir):
    out = jobs.clean_text_feed(spark, data_dir)
    assert out.select("row_no").distinct().count() == out.count()
    audit = {r.stage: r.rows for r in jobs.text_feed_audit(spark, data_dir).collect()}
    assert audit["kept"] == out.count()
    assert audit["input"] == sum(v for k, v in audit.items() if k != "input")
    feed = tables.read_text_feed(spark, data_dir)
    assert audit["input"] == feed.count()
    assert feed.agg(F.min("row_no"), F.max("row_no")).first() == (0, audit["input"] - 1)


def test_profile_exact_quartiles(spark, data_dir):
    prof = {(r.view, r.measure): r for r in jobs.numeric_profile_raw_vs_clean(spark, data_dir).collect()}
    clean = jobs.clean_tracks(spark, data_dir).toPandas()
    r = prof[("clean", "speed")]
    s = clean["speed"].dropna()
    assert r["count"] == len(s)
    assert r.p25 == pytest.approx(s.quantile(0.25)) and r.p75 == pytest.approx(s.quantile(0.75))
    assert r.std == pytest.approx(s.std())
    approx = {(a.view, a.measure): a for a in jobs.approx_profile(spark, data_dir).collect()}
    a = approx[("clean", "speed")]
    ranks = np.sort(s.values)
    pos = np.searchsorted(ranks, a.p50)
    assert abs(pos - 0.5 * len(s)) <= 0.01 * len(s) + 1
    assert a.mean == pytest.approx(r.mean, rel=1e-9)


def test_statistics_report_holds_the_single_reports(spark, data_dir):
    report = jobs.cleaning_statistics_report(spark, data_dir)
    rows = {(r["report"], r["view"], r["metric"]): r["n"] for r in report.groupBy("report", "view", "metric").agg(F.count("*").alias("n")).collect()}
    clean = jobs.clean_tracks(spark, data_dir)
    assert rows["distance_series", "clean", "dist_cum"] == rows["distance_series", "leg", "dt_cum"] == clean.count()
    assert rows["stationary_share", "leg", "n"] == clean.select("leg_num").distinct().count()
    assert rows["stationary_share", "clean", "n"] == clean.select("id").distinct().count()
    means = {r["group_key"]: r["value"] for r in report.where("report = 'profile' AND view = 'clean' AND metric = 'mean'").collect()}
    want = clean.agg(F.avg("speed"), F.avg("x")).first()
    assert (means["speed"], means["x"]) == pytest.approx(tuple(want))
    last = report.where("report = 'distance_series' AND view = 'leg' AND metric = 'dist_cum'").agg(F.max("value")).first()[0]
    assert last == pytest.approx(jobs.leg_summary(spark, data_dir).agg(F.max("distance_m")).first()[0])
