"""Direct pandas restatement of the cleaning rules, pass by pass, for small inputs.

It recomputes every step after every pass exactly as the rules are worded,
so it is slow (quadratic in the number of passes) but obviously right.
"""

from __future__ import annotations

import numpy as np
import pandas as pd


def steps(df: pd.DataFrame) -> pd.DataFrame:
    df = df.sort_values(["id", "t", "rid"]).copy()
    g = df.groupby("id", sort=False)
    df["dt"] = g["t"].diff().astype(float)
    df["dlon"] = g["x"].diff()
    df["dlat"] = g["y"].diff()
    df["dist_m"] = np.sqrt(df["dlon"] ** 2 + df["dlat"] ** 2)
    with np.errstate(divide="ignore", invalid="ignore"):
        df["speed"] = np.where(df["dt"] != 0, df["dist_m"] / df["dt"], np.nan)
    return df


def fixpoint(df: pd.DataFrame, gap: float, limit: float, fast: bool):
    """Return (survivors, list of rows dropped per pass)."""
    counts = []
    df = steps(df)
    while True:
        bad = (df["dt"] <= gap) & ((df["speed"] > limit) if fast else (df["speed"] < limit))
        if not bad.any():
            return df, counts
        counts.append(int(bad.sum()))
        df = steps(df[~bad])


def clean(complete: pd.DataFrame, gap=1800.0, max_speed=25.0, min_speed=-0.5, min_rows=20):
    """complete: columns rid, id, t, x, y (deduplicated, positions known)."""
    df, fast_counts = fixpoint(complete, gap, max_speed, True)
    df, slow_counts = fixpoint(df, gap, min_speed, False)
    df = steps(df)
    start = df["dt"].isna() | (df["dt"] > gap)
    df["leg_seq"] = start.astype(int).groupby(df["id"]).cumsum() - 1
    starts = df[start].sort_values(["t", "rid"]).reset_index(drop=True)
    starts["leg_num"] = np.arange(len(starts))
    df = df.merge(starts[["id", "leg_seq", "leg_num"]], on=["id", "leg_seq"])
    n = df.groupby("id")["rid"].transform("size")
    return df[n > min_rows], fast_counts, slow_counts
