"""Connected components of link tables too large for one machine."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.sources.workspace import materialize, new_run_dir


HUBS = 1000


def local_components(linked: np.ndarray) -> np.ndarray:
    """For a symmetric matrix of links, the lowest index that each row is connected with."""
    label = np.arange(len(linked))
    linked = linked | np.eye(len(linked), dtype=bool)
    while True:
        low = np.where(linked, label, len(label)).min(axis=1, initial=len(label))
        low = low[low]
        if (low == label).all():
            return label
        label = low


def connected_components(links: DataFrame, name: str = "components") -> DataFrame:
    """The smallest id reachable from each id of ``links`` (columns ``a`` and ``b``), as ``id`` and ``component``.

    Every round points neighbours at the smallest id around them, first those
    above a node, then those below it, until all links form stars. The rounds
    needed grow with the logarithm of the longest path. Each round is written to
    the shared folder, which also keeps the plan short.

    The links of a hub stay where they are: its smallest neighbour is sent to
    them. A hub has more than one in ``HUBS`` of all links, so there are fewer than ``HUBS``.
    """
    spark = links.sparkSession
    folder = new_run_dir(spark, name)

    def star(edges: DataFrame, most: int) -> DataFrame:
        """Each edge's ends joined with the smallest neighbour of ``u``. There are at most ``most`` edges."""
        lowest = edges.groupBy("u").agg(F.min("v").alias("low"), F.count("*").alias("n"))
        hub = F.col("n") > most / HUBS
        marked = edges.join(F.broadcast(lowest.filter(hub).select("u", "low")), "u", "left")
        others = marked.filter("low IS NULL").drop("low").join(lowest.filter(~hub).select("u", "low"), "u")
        return marked.filter("low IS NOT NULL").unionByName(others).select("u", "v", F.least("u", "low").alias("low"))

    down = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).filter("u > v").distinct()
    down = materialize(down, f"{folder}/0")
    state, turn = None, 0
    while True:
        facts = down.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if facts == state or not facts[0]:
            return down.select(F.col("u").alias("id"), F.col("v").alias("component")).union(down.select("v", "v")).distinct()
        state, turn = facts, turn + 1
        both = down.union(down.select("v", "u"))
        above = star(both, 2 * facts[0]).filter("v > u").select(F.col("v").alias("u"), F.col("low").alias("v")).filter("u > v").distinct()
        below = star(above, 2 * facts[0])
        down = below.select(F.col("v").alias("u"), F.col("low").alias("v")).union(below.select("u", "low")).filter("u > v").distinct()
        down = materialize(down, f"{folder}/{turn}")
