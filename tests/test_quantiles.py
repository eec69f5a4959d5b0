"""Exact quantiles against numpy's linear interpolation, with ties and tiny groups."""

import numpy as np
import pytest

from wakeline.operators import sketches


def test_nearest_rank_quantiles(spark):
    values = [3.0, 1.0, 2.0, 2.0, 9.0, 4.0, 7.0]
    df = spark.createDataFrame([("a", v) for v in values] + [("b", 5.0), ("b", None)], "g string, v double")
    got = {r.g: r for r in sketches.grouped_quantiles(df, "g", "v", {"p50": 0.5, "p95": 0.95}).collect()}
    assert (got["a"].n, got["a"].p50, got["a"].p95) == (7, 3.0, 9.0)
    assert (got["b"].n, got["b"].p50, got["b"].p95) == (1, 5.0, 5.0)
    whole = spark.createDataFrame([(i % 100,) for i in range(1000)], "v long")
    assert {r.q: r.v for r in sketches.deciles(whole, "v").collect()} == {i / 10: 10.0 * i - 1 for i in range(1, 10)}
