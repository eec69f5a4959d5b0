"""Each job that has an SQL statement of its result, compared with DuckDB over the same tables."""

import datetime
import math

import duckdb
import pandas as pd
import pytest

from wakeline import jobs
from wakeline.sql import expected_result_sql

TABLES = ["ais_reports", "ais_backfill", "ais_feed_text", "ais_live", "cleaning_settings"]


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT or (isinstance(v, float) and math.isnan(v)):
        return None
    if isinstance(v, (datetime.date, pd.Timestamp)):
        return pd.Timestamp(v).isoformat()
    if hasattr(v, "item"):
        v = v.item()
    return v


def _rows(pdf, cols):
    out = []
    for r in pdf[cols].astype(object).itertuples(index=False):
        out.append(tuple(_norm(v) for v in r))
    def key(x):
        if x is None:
            return (1, 0.0, "")
        if isinstance(x, (bool, int, float)):
            return (0, float(x), "")
        return (0, 0.0, str(x))

    return sorted(out, key=lambda r: tuple(key(x) for x in r))


def _close(a, b):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)
    return a == b


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.mark.parametrize("name", sorted(expected_result_sql()))
def test_job_equals_sql(spark, folder, name):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    want = con.execute(expected_result_sql()[name]).fetchdf()
    got = getattr(jobs, name)(spark, folder).toPandas()
    cols = list(want.columns)
    assert set(cols) <= set(got.columns)
    g, w = _rows(got, cols), _rows(want, cols)
    assert len(g) == len(w)
    for rg, rw in zip(g, w):
        assert all(_close(a, b) for a, b in zip(rg, rw)), (rg, rw)
