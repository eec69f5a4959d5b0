"""Joining texts by the Jaccard similarity of their word n-grams.

Texts that may be similar are partitioned into groups. A matrix of tokens by
groups holds each group's token union, which bounds how much any member can
share with a text. Only groups whose bound reaches the threshold are opened and
compared member by member.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wakeline.llm.columns import append_columns
from wakeline.llm.components import connected_components
from wakeline.llm.textscan import mix, runs, shingle_sets
from wakeline.sources.workspace import materialize, new_run_dir

#: A text's signature has ``BANDS`` keys of ``ROWS`` minima each. Two texts with a
#: similarity of 0.85 share no key with a probability of 7e-11, of 0.8 of 1e-7.
BANDS, ROWS = 40, 5
#: Texts of one group: a bit each in the token-group matrix.
GROUP = 64
_FACTORS = (mix(np.arange(1, BANDS * ROWS + 1, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)


def signatures(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Band keys of each non-empty set; sets start at ``starts`` within ``values``."""
    short = (values >> np.uint64(32)).astype(np.uint32)
    keys = np.empty((len(starts), BANDS), np.uint64)
    held = np.empty_like(short)
    for band in range(BANDS):
        key = np.full(len(starts), band + 1, np.uint64)
        for factor in _FACTORS[band * ROWS:(band + 1) * ROWS]:
            np.multiply(short, factor, out=held)
            key = mix(key * np.uint64(3) + np.minimum.reduceat(held, starts))
        keys[:, band] = key
    return keys


def sketch_texts(docs: DataFrame, width: int, text: str = "text") -> DataFrame:
    """Add the size of each text's shingle set, two hashes of the whole set, and its band keys; drop the text."""
    fields = [T.StructField("n_shingles", T.LongType()), T.StructField("set_1", T.LongType()), T.StructField("set_2", T.LongType()),
              T.StructField("bands", T.ArrayType(T.LongType()))]

    def start():
        def sketch(texts: pa.Array):
            values, first = shingle_sets(texts, width)
            n = np.diff(first)
            full = np.flatnonzero(n)
            sums = np.zeros((2, len(n)), np.uint64)
            keys = np.zeros((0, BANDS), np.uint64)
            if len(full):
                for i in range(2):
                    sums[i, full] = np.add.reduceat(mix(values + np.uint64(i)), first[full])
                keys = signatures(values, first[full])
            offsets = np.concatenate([[0], np.cumsum(n > 0)]) * BANDS
            return (n, sums[0].view(np.int64), sums[1].view(np.int64),
                    pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(keys.reshape(-1).view(np.int64))))

        return sketch

    return append_columns(docs, text, fields, start, drop=(text,))


def _members(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    lists = table["tokens"].combine_chunks()
    return lists.flatten().to_numpy(), np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy())])


def compare_groups(ids: np.ndarray, sides: np.ndarray, tokens: np.ndarray, first: np.ndarray, percent: int) -> np.ndarray:
    """For each text, the smallest id that it is connected with by links of at least ``percent`` similarity.

    Texts with similar neighbours in order make tighter groups. If there are
    two ``sides``, only links between them are looked for.
    """
    _, column = np.unique(tokens, return_inverse=True)
    sizes = np.diff(first)
    label = np.arange(len(ids))
    two = sides.min() != sides.max()
    width = int(column.max(initial=-1)) + 1
    for low in range(0, len(ids), GROUP):
        group = np.arange(low, min(low + GROUP, len(ids)))
        if two:
            group = group[sides[group] == sides.min()]
        if not len(group):
            continue
        matrix = np.zeros(width, np.uint64)
        for bit, member in enumerate(group.tolist()):
            matrix[column[first[member]:first[member + 1]]] |= np.uint64(1 << bit)
        asked = np.flatnonzero(sides != sides.min()) if two else np.arange(low, len(ids))
        if (label[group] == label[group[0]]).all():
            asked = asked[label[asked] != label[group[0]]]  # these are connected already
        asked = asked[(100 * sizes[asked] >= percent * sizes[group].min()) & (percent * sizes[asked] <= 100 * sizes[group].max())]
        if not len(asked):
            continue
        held = matrix[column[runs(first[asked], sizes[asked])]]
        begin = np.cumsum(sizes[asked]) - sizes[asked]
        bound = np.add.reduceat((held > 0).astype(np.int64), begin)
        opened = np.flatnonzero(100 * bound >= percent * sizes[asked])
        for part in np.array_split(opened, -(-len(opened) // 256) or 1):
            if not len(part):
                continue
            bits = np.unpackbits(held[runs(begin[part], sizes[asked[part]])].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
            shared = np.add.reduceat(bits[:, :len(group)], np.cumsum(sizes[asked[part]]) - sizes[asked[part]], axis=0, dtype=np.int64)
            linked = 100 * shared >= percent * (sizes[asked[part]][:, None] + sizes[group] - shared)
            for bit in np.flatnonzero(linked.any(axis=0)).tolist():
                joined = np.append(label[asked[part][linked[:, bit]]], label[group[bit]])
                if joined.min() != joined.max():
                    label[np.isin(label, joined)] = joined.min()
    return ids[label]


def join_similar(docs: DataFrame, width: int = 5, percent: int = 80, row_id: str = "doc_id", text: str = "text", block: int = 1024) -> DataFrame:
    """Link texts whose sets of ``width``-word shingles have a Jaccard similarity of at least ``percent``.

    Words are runs without ASCII white space, with A-Z lower-cased. A text with
    fewer words has them all as its one shingle. A null text, or one without
    words, has an empty set and links with nothing. Returns ``row_id``,
    ``n_shingles`` and ``component_id``, the smallest id reachable by links.

    Equal sets are compared once. A candidate cluster with more than ``block``
    texts is cut by a hash of the id into blocks of about that size, however
    similar the texts are, and every pair of blocks is its own task.
    """
    folder = new_run_dir(docs.sparkSession, "similar-texts")
    docs = docs.select(F.col(row_id).alias("id"), F.col(text).alias("text"))
    sketches = materialize(sketch_texts(docs, width), f"{folder}/sketches")
    same = ["n_shingles", "set_1", "set_2"]
    distinct = sketches.filter("n_shingles > 0 AND id IS NOT NULL").groupBy(*same).agg(F.min(F.struct("id", "bands")).alias("r")).select(*same, "r.*")
    distinct = materialize(distinct, f"{folder}/distinct")

    keys = distinct.select("id", F.explode("bands").alias("key"))
    shared = keys.groupBy("key").agg(F.min("id").alias("low"), F.max("id").alias("high")).filter("low < high").select("key", "low")
    candidates = keys.join(shared, "key").filter("id > low").select(F.col("id").alias("a"), F.col("low").alias("b")).distinct()
    clusters = connected_components(candidates, "similar-texts")
    clusters = materialize(clusters.withColumnRenamed("component", "cluster"), f"{folder}/clusters")
    blocks = clusters.groupBy("cluster").agg(F.ceil(F.count("*") / block).cast("int").alias("blocks"))
    members = clusters.join(blocks, "cluster").join(distinct.select("id", F.element_at("bands", 1).alias("near")), "id")

    def start():
        def collect(texts: pa.Array):
            values, first = shingle_sets(texts, width)
            return [pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(values.view(np.int64)))]

        return collect

    sets = append_columns(members.join(docs, "id"), "text", [T.StructField("tokens", T.ArrayType(T.LongType()))], start, drop=("text",))
    sets = sets.withColumn("own", F.pmod(F.xxhash64("id"), "blocks").cast("int")).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    sets = sets.select("cluster", F.least("own", "other").alias("x"), F.greatest("own", "other").alias("y"), F.col("own").alias("side"), "near", "id", "tokens")

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by([("side", "ascending"), ("near", "ascending"), ("id", "ascending")])
        ids = table["id"].to_numpy()
        label = compare_groups(ids, table["side"].to_numpy(), *_members(table), percent)
        return pa.table({"a": ids, "b": label}).filter(pa.array(ids != label))

    links = sets.groupBy("cluster", "x", "y").applyInArrow(compare, "a long, b long")
    component = connected_components(links, "similar-texts")
    component = distinct.select(*same, "id").join(component, "id", "left").select(*same, F.coalesce("component", "id").alias("component"))
    out = sketches.select("id", *same).join(component, same, "left")
    return out.select(F.col("id").alias(row_id), "n_shingles", F.coalesce("component", "id").alias("component_id"))
