"""Groups of nodes that links connect, directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.sources.workspace import materialize, new_run_dir


def connected_labels(links: DataFrame) -> DataFrame:
    """``node, label`` for every node of ``links`` (columns ``a`` and ``b``); connected nodes share a label.

    In every round each node gives way to one of its neighbours or itself,
    whichever a new random order puts first, and links between nodes that gave
    way to the same one vanish. A fixed share of the nodes gives way each time,
    so rounds grow with the logarithm of the largest group, however it is
    shaped. Rounds are written to the shared folder; nodes without links to others have no row.
    """
    folder = new_run_dir(links.sparkSession, "components")
    links = links.where(F.col("a") != F.col("b")).select("a", "b")
    links = materialize(links.union(links.select("b", "a")).distinct(), f"{folder}/links-0")
    labels, turn = links.select(F.col("a").alias("node"), F.col("a").alias("label")).distinct(), 0
    while not links.isEmpty():
        turn += 1

        def place(node):
            return F.struct(F.xxhash64(F.col(node), F.lit(turn)).alias("place"), F.col(node).alias("to"))

        lowest = links.groupBy("a").agg(F.min(place("b")).alias("b")).select("a", F.least(place("a"), "b")["to"].alias("to"))
        lowest = materialize(lowest, f"{folder}/steps-{turn}")
        labels = labels.join(lowest.withColumnRenamed("a", "label"), "label", "left").select("node", F.coalesce("to", "label").alias("label"))
        labels = materialize(labels, f"{folder}/labels-{turn}")
        links = (links.join(lowest, "a").select(F.col("to").alias("_a"), F.col("b").alias("a"))
                 .join(lowest, "a").select(F.col("_a").alias("a"), F.col("to").alias("b"))
                 .where(F.col("a") != F.col("b")).distinct())
        links = materialize(links, f"{folder}/links-{turn}")
    return labels
