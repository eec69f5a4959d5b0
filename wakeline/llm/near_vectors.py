"""Near-duplicate vectors by spherical-cap filters.

A filter is a direction; a vector falls into the filters whose directions lie
nearest to it. Directions are products of short random codes, so that a
vector's filters can be listed without trying them all. Only vectors that share
a filter are compared.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wakeline.llm.columns import append_columns
from wakeline.llm.components import connected_components, local_components
from wakeline.sources.workspace import materialize, new_run_dir


#: A filter's number holds the length of its vectors from this bit on.
SIZE_BIT = 40


class CapFilters(NamedTuple):
    """``codes`` independent sets of ``words`` squared directions each.

    A vector takes all directions whose product with it is within ``slack`` of
    its best one. With these values, and with those of ``for_rows``, two vectors
    at a cosine of 0.95 share no filter with a probability of about 1 in 100,000.
    """

    codes: int = 4
    words: int = 64
    slack: float = 0.08
    seed: int = 11

    @classmethod
    def for_rows(cls, n: int) -> CapFilters:
        """Filters in proportion to a table's rows.

        Vectors without near ones are then compared with about as many others in
        a large table as in a small one. More directions lie near each vector, so
        that less slack finds the same pairs.
        """
        words = max(cls().words, int(0.64 * n ** 0.5))
        return cls(words=words, slack=cls().slack * (cls().words / words) ** 0.115)

    def directions(self, size: int) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """For each code a random rotation and the words of its two halves."""
        out = []
        for code in range(self.codes):
            rng = np.random.default_rng([self.seed, code, size])
            rotation = np.linalg.qr(rng.normal(size=(size, size)))[0]
            halves = [rng.normal(size=(self.words, n)) for n in (size // 2, size - size // 2)]
            out.append((rotation, *(h / np.maximum(np.linalg.norm(h, axis=1, keepdims=True), 1e-300) for h in halves)))
        return out

    def decode(self, unit: np.ndarray, directions: list) -> tuple[np.ndarray, np.ndarray]:
        """All filters of each unit vector, as parallel arrays of row and filter."""
        rows, filters = [], []
        half = unit.shape[1] // 2
        for code, (rotation, left, right) in enumerate(directions):
            turned = unit @ rotation
            a, b = turned[:, :half] @ left.T, turned[:, half:] @ right.T
            best_b = b.max(axis=1)
            least = a.max(axis=1) + best_b
            least -= self.slack * np.abs(least)
            # First the words that reach the bound with the best partner, then their partners.
            row, first = np.nonzero(a + best_b[:, None] >= least[:, None])
            pair, second = np.nonzero(a[row, first][:, None] + b[row] >= least[row][:, None])
            rows.append(row[pair])
            filters.append((code * self.words + first[pair]) * self.words + second)
        return np.concatenate(rows), np.concatenate(filters)


def _unit(vectors: pa.Array) -> np.ndarray:
    x = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)
    x = x / np.abs(x).max(axis=1, keepdims=True, initial=1e-300)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _compare(least: float):
    """Links within some filters' blocks, each counted in the lowest filter that its two vectors share."""

    def compare_one(filter_: int, unit: np.ndarray, sides: np.ndarray, ids: np.ndarray, copies: np.ndarray, filters: pa.ListArray):
        linked = unit @ unit.T >= least
        np.fill_diagonal(linked, False)
        if sides[0] != sides[-1]:
            linked &= sides[:, None] != sides  # pairs of one side are compared elsewhere
        some = np.flatnonzero(linked.any(axis=1))
        if not len(some):
            return None
        ids, copies, linked = ids[some], copies[some], linked[np.ix_(some, some)]
        filters = filters.take(pa.array(some))
        flat, row = filters.flatten().to_numpy(), np.repeat(np.arange(len(some)), filters.value_lengths().to_numpy())
        lower = flat < filter_
        _, column = np.unique(flat[lower], return_inverse=True)
        holds = np.zeros((len(some), int(column.max(initial=-1)) + 1), np.float32)
        holds[row[lower], column] = 1
        counted = linked & ~(holds @ holds.T > 0)
        keep = counted.any(axis=1)
        return ids[keep], ids[local_components(counted)][keep], (counted @ copies)[keep]

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by([("filter", "ascending"), ("side", "ascending")]).combine_chunks()
        filter_, sides, ids, copies = (table[c].to_numpy() for c in ("filter", "side", "rep", "copies"))
        unit, filters = _unit(table["vector"].combine_chunks()), table["filters"].combine_chunks()
        first = np.flatnonzero(np.diff(filter_, prepend=-1))
        found = [(np.zeros(0, np.int64),) * 3]
        for a, b in zip(first.tolist(), np.append(first[1:], len(ids)).tolist()):
            if b - a > 1 and (links := compare_one(filter_[a], unit[a:b], sides[a:b], ids[a:b], copies[a:b], filters.slice(a, b - a))):
                found.append(links)
        return pa.table(dict(zip("abn", map(np.concatenate, zip(*found)))))

    return compare


def link_vectors(vectors: DataFrame, least: float = 0.95, row_id: str = "vec_id", vector: str = "embedding",
                 filters: CapFilters | None = None, block: int = 2048) -> DataFrame:
    """Link vectors whose cosine, in double precision, is at least ``least``.

    Returns ``row_id``, ``n_links`` (other rows linked directly),
    ``component_id`` (the smallest id reachable by links) and ``kept`` (whether
    that is the row itself). A vector that is null, empty, zero, or holds a null,
    infinite or undefined component links with nothing, and vectors of
    different lengths don't link.

    Equal vectors are compared once. Small filters share groups. A filter that
    holds more than ``block`` vectors is cut into blocks, and every pair of
    blocks is its own group. ``filters`` follow the number of rows by default.
    """
    usable = F.col("vector").isNotNull() & F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
    rows = vectors.select(F.col(row_id).alias("id"), F.col(vector).alias("vector")).withColumn(
        "same", F.when(F.coalesce(usable, F.lit(False)), F.struct(F.xxhash64("vector"), F.xxhash64(F.lit(1), "vector"))))
    folder = new_run_dir(vectors.sparkSession, "near-vectors")
    n_rows = vectors.count()
    filters = filters or CapFilters.for_rows(n_rows)
    distinct = rows.filter("same IS NOT NULL").groupBy("same").agg(F.min("id").alias("rep"), F.count("*").alias("copies"), F.first("vector").alias("vector")).filter("rep IS NOT NULL")

    def start():
        known: dict[int, list] = {}
        chunk_rows = max(16, min(2048, (1 << 18) // filters.words))

        def decode(vectors_: pa.Array):
            sizes = vectors_.value_lengths().to_numpy()
            out: list = [None] * len(sizes)
            for size in np.unique(sizes).tolist():
                at = np.flatnonzero(sizes == size)
                if size not in known:
                    known[size] = filters.directions(size)
                for chunk in np.array_split(at, -(-len(at) // chunk_rows)):
                    row, found = filters.decode(_unit(vectors_.take(pa.array(chunk))), known[size])
                    found = found[np.argsort(row, kind="stable")] + (size << SIZE_BIT)
                    for i, f in zip(chunk.tolist(), np.split(found, np.cumsum(np.bincount(row, minlength=len(chunk)))[:-1])):
                        out[i] = f
            return [out]

        return decode

    decoded = materialize(append_columns(distinct, "vector", [T.StructField("filters", T.ArrayType(T.LongType()))], start), f"{folder}/filters")
    entries = decoded.withColumn("filter", F.explode("filters"))
    full = decoded.select(F.explode("filters").alias("filter")).groupBy("filter").count().filter(F.col("count") > block)
    # Written, its size is known: Spark then moves the entries only once unless this table is large.
    full = materialize(full.select("filter", F.ceil(F.col("count") / block).cast("int").alias("blocks")), f"{folder}/full")
    entries = entries.join(full, "filter", "left").withColumn("own", F.coalesce(F.pmod(F.xxhash64("rep"), "blocks"), F.lit(0)).cast("int"))
    entries = entries.withColumn("other", F.explode(F.sequence(F.lit(0), F.coalesce("blocks", F.lit(1)) - 1)))
    # Filters of one bucket hold about two blocks of vectors together; a vector has some 20 filters.
    bucket = F.when(F.col("blocks").isNull(), F.pmod(F.xxhash64("filter"), F.lit(20 * n_rows // (2 * block) + 1))).otherwise(-F.col("filter") - 1)
    entries = entries.select(F.shiftright("filter", SIZE_BIT).alias("size"), bucket.alias("bucket"), "filter", F.least("own", "other").alias("x"), F.greatest("own", "other").alias("y"),
                             F.col("own").alias("side"), "rep", "copies", "vector", "filters")
    found = entries.groupBy("size", "bucket", "x", "y").applyInArrow(_compare(least), "a long, b long, n long")
    found = materialize(found, f"{folder}/links")
    component = connected_components(found.select("a", "b"), "near-vectors")
    links = found.groupBy(F.col("a").alias("rep")).agg(F.sum("n").alias("n"))
    of = decoded.select("same", "rep", "copies").join(links, "rep", "left").join(component.withColumnRenamed("id", "rep"), "rep", "left")
    out = rows.select("id", "same").join(of.drop("vector"), "same", "left")
    component_id = F.coalesce("component", "rep", "id")
    return out.select(F.col("id").alias(row_id), F.coalesce(F.col("copies") - 1 + F.coalesce("n", F.lit(0)), F.lit(0)).alias("n_links"),
                      component_id.alias("component_id"), (F.col("id") == component_id).alias("kept"))
