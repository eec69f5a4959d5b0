"""Exact k-means over integer vectors; the nearest centroid is found by the threshold algorithm.

For each dimension the centroids are sorted by their value there. From a
vector's own value the lists are walked outwards, and each centroid met is
compared exactly. No centroid that was not met yet can be nearer than the sum
of the squared distances at which the walk stands, so the walk ends where that
sum exceeds the best distance.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wakeline.sources.workspace import materialize, new_run_dir

#: Vectors that are searched side by side.
_TOGETHER = 4096


def largest_component(size: int) -> int:
    """Up to this absolute value, the squared distance of any two vectors fits 64 bits."""
    return math.isqrt((1 << 62) // size) // 2


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Each vector's nearest centroid (the smaller number of equals), its squared distance, and how many were compared."""
    (n, size), k = vectors.shape, len(centroids)
    order = np.argsort(centroids, axis=0, kind="stable").T
    values = np.take_along_axis(centroids.T, order, 1)
    # An end of a list lies as far away as two values can.
    beyond = 2 * largest_component(size)
    cluster, best = np.full(n, k), np.full(n, np.iinfo(np.int64).max)
    seen = np.zeros((n, k), bool)
    right = np.stack([np.searchsorted(values[j], vectors[:, j]) for j in range(size)], 1)
    left = right - 1
    rows, dimensions, compared = np.arange(n), np.arange(size), 0
    for _ in range(k):
        here = vectors[rows]
        below = np.where(left >= 0, here - values[dimensions, np.maximum(left, 0)], beyond)
        above = np.where(right < k, values[dimensions, np.minimum(right, k - 1)] - here, beyond)
        frontier = np.minimum(below, above)
        open_ = (frontier * frontier).sum(1) <= best[rows]
        if not open_.all():
            rows, left, right, below, above = rows[open_], left[open_], right[open_], below[open_], above[open_]
            if not len(rows):
                break
        back = below <= above
        met = np.zeros((len(rows), k), bool)
        met[np.arange(len(rows))[:, None], order[dimensions, np.clip(np.where(back, left, right), 0, k - 1)]] = True
        met &= ~seen[rows]
        seen[rows] |= met
        for c in np.flatnonzero(met.any(0)).tolist():
            at = rows[met[:, c]]
            apart = vectors[at] - centroids[c]
            distance = np.einsum("ij,ij->i", apart, apart)
            better = (distance < best[at]) | (distance == best[at]) & (c < cluster[at])
            best[at[better]], cluster[at[better]] = distance[better], c
            compared += len(at)
        left, right = left - back, right + ~back
    return cluster, best, compared


def _blocks(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        for at in range(0, len(batch), _TOGETHER):
            rows = batch.slice(at, _TOGETHER)
            yield rows, rows.column(0).flatten().to_numpy().reshape(-1, size).astype(np.int64)


def to_grid(vector: Column, scale: int) -> Column:
    """Each component times ``scale``, rounded down."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * F.lit(scale)).cast("int"))


def is_whole(vector: Column, size: int, scale: int) -> Column:
    """Whether a vector has ``size`` components, all of them finite numbers that the grid holds."""
    bound = largest_component(size) / scale
    return F.coalesce(F.size(vector) == size, F.lit(False)) & F.forall(
        vector, lambda x: F.coalesce(F.abs(x.cast("double")) < F.lit(bound), F.lit(False)))


def update(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """One round: each centroid becomes the mean of its vectors, rounded down; one without vectors stays.

    Tasks add up their own vectors, so the driver receives one number for each component of each centroid.
    """
    k, size = centroids.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros((k, size), np.int64), np.zeros(k, np.int64)
        for _, block in _blocks(batches, size):
            cluster = nearest(block, centroids)[0]
            for c in np.unique(cluster).tolist():
                sums[c] += block[cluster == c].sum(0)
            counts += np.bincount(cluster, minlength=k)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(used, size), pa.int32()), pa.array(np.tile(np.arange(size), len(used)), pa.int32()),
             pa.array(sums[used].reshape(-1)), pa.array(np.repeat(counts[used], size))], names=["cluster", "dimension", "total", "n"])

    added = (vectors.select("_grid").mapInArrow(run, "cluster int, dimension int, total long, n long")
             .groupBy("cluster", "dimension").agg(F.sum("total"), F.sum("n")))
    out = centroids.copy()
    for cluster, dimension, total, n in added.collect():
        out[cluster, dimension] = total // n
    return out


def assign(vectors: DataFrame, centroids: np.ndarray) -> DataFrame:
    """The rows of ``vectors`` with ``cluster`` and ``distance`` in place of their grid values."""
    size = centroids.shape[1]
    kept = [f for f in vectors.schema.fields if f.name != "_grid"]
    schema = T.StructType([*kept, T.StructField("cluster", T.IntegerType()), T.StructField("distance", T.LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, block in _blocks(batches, size):
            cluster, distance, _ = nearest(block, centroids)
            yield pa.RecordBatch.from_arrays([*rows.columns[1:], pa.array(cluster, pa.int32()), pa.array(distance)], names=schema.names)

    return vectors.select("_grid", *[f"`{f.name}`" for f in kept]).mapInArrow(run, schema)


def cluster_vectors(vectors: DataFrame, k: int = 8, rounds: int = 10, size: int = 64, scale: int = 1024, seed: int = 3,
                    vector: str = "embedding", key: str = "vec_id") -> DataFrame:
    """Group vectors around ``k`` centroids, in integers, so that a run gives the same result on any cluster.

    Components are counted in steps of 1/``scale``. The first centroids are the vectors whose
    key has the smallest hash with ``seed``. Returns the rows without the vector column and with

    * ``cluster`` and ``distance``, the squared distance from its centroid;
    * ``cluster_inertia`` and ``inertia``, distances added up over the cluster and over all;
    * ``centroid_sha256``, a digest of the centroid's components.

    Rows are left out whose vector is null, has another number of components,
    or has one that is null, not finite, or so large that distances would not
    fit 64 bits (2**17 with 64 components in steps of 1/1024). With fewer than
    ``k`` rows each is a centroid. Repeated rows count each time. Columns with the new names are replaced.
    """
    new = ("cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256", "_grid")
    others = [f"`{c}`" for c in vectors.columns if c != vector and c.lower() not in new]
    spark = vectors.sparkSession
    whole = vectors.filter(is_whole(F.col(vector), size, scale)).select(*others, to_grid(F.col(vector), scale).alias("_grid"))
    whole = materialize(whole, new_run_dir(spark, "grid_vectors"))
    hashed = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))), 256)
    first = whole.select(hashed.alias("_hash"), "_grid").orderBy("_hash", "_grid").limit(k).collect()
    centroids = np.array([row["_grid"] for row in first], np.int64).reshape(-1, size)
    for _ in range(rounds if len(centroids) else 0):
        moved = update(whole, centroids)
        if (moved == centroids).all():
            break
        centroids = moved
    placed = materialize(assign(whole, centroids), new_run_dir(spark, "clusters"))
    inertia = dict(placed.groupBy("cluster").agg(F.sum("distance")).collect())
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    summary = spark.createDataFrame([(c, inertia[c], sum(inertia.values()), digests[c]) for c in sorted(inertia)],
                                    "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return placed.join(F.broadcast(summary), "cluster").select(*others, "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
