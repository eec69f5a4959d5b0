"""Packing, importance resampling and clustering against plain restatements."""

import hashlib
import math
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from wakeline.llm.centroids import cluster_vectors, nearest
from wakeline.llm.crc_ngrams import ngram_crcs, running_crcs
from wakeline.llm.importance import resample
from wakeline.llm.packing import pack_texts

ODD_TEXTS = [None, "", " \n", "One two", "äöü ß 漢字 漢字", "a" * 5000, "x-y_z 12,5", "<|endoftext|> it's", "\x00null\x7f", "tab\tand  spaces  "]


# ------------------------------------------------------------ packing

@pytest.fixture(scope="module")
def texts():
    random = np.random.default_rng(5)
    words = [" ".join(random.choice(["ship", "harbour", "Tide", "42", "été", "wind,"], n)) for n in random.integers(1, 900, 400)]
    return [*ODD_TEXTS, *words, " ".join(["long"] * 30_000), *words[:20]]


def token_ids(texts):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    return [e.ids + [1] for e in tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)]


def test_packed_sequences_hold_every_token_once(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3, "doc_id")
    out = pack_texts(docs, drop=("text",)).toPandas()
    got = defaultdict(list)
    for row in out.sort_values(["doc_id", "start"]).itertuples():
        ids = np.frombuffer(row.ids, "<u4")
        assert row.start == len(got[row.doc_id]) and row.length == len(ids) > 0
        got[row.doc_id] += ids.tolist()
    want = token_ids(texts)
    assert [got[i] for i in range(len(texts))] == want
    assert (out["doc_tokens"] == out["doc_id"].map(lambda i: len(want[i]))).all()

    used = []
    for _, rows in out.sort_values("offset").groupby("sequence_id"):
        assert rows["offset"].tolist() == [0, *rows["length"].cumsum().tolist()[:-1]]
        assert rows["context"].nunique() == rows["step_id"].nunique() == 1
        used.append((rows["context"].iat[0], int(rows["length"].sum())))
    assert all(tokens <= context for context, tokens in used)
    assert sum(tokens < context for context, tokens in used) <= 3, "one padded sequence for each partition"
    assert {context for context, _ in used} == {2048, 1024, 512, 256}
    whole = out.groupby("doc_id")["start"].count()[lambda n: n == 1]
    assert len(whole) > 0.8 * len(texts), "most texts are not cut"


def test_steps_have_equal_tokens_and_similar_work(spark, texts):
    docs = spark.createDataFrame([(t,) for t in texts if t] * 4, "text string").coalesce(1)
    out = pack_texts(docs, step_tokens=8192, drop=("text",)).withColumn("work", F.col("length") ** 2)
    steps = out.groupBy("context", "step_id").agg(F.sum("length").alias("n"), F.sum("work").alias("work")).toPandas()
    full = steps[steps["n"] == 8192]
    assert len(steps) - len(full) <= 4, "only the last step of each context is smaller"
    mixed = full[(full["context"] == 1024)]["work"]
    assert mixed.max() < 1.5 * mixed.min()


def test_pack_empty_table_and_clashing_columns(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert pack_texts(docs).count() == 0
    docs = spark.createDataFrame([(None, "a b", "own", 7)], "doc_id long, text string, ids string, Offset int")
    row = pack_texts(docs).collect()[0]
    assert (row["doc_id"], row["text"], row["offset"], len(row["ids"])) == (None, "a b", 0, 12)


# ------------------------------------------------------------ CRCs of n-grams and resampling

def plain_words(text):
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


@pytest.mark.parametrize("longest", [1, 3])
def test_ngram_crcs_equal_zlib(longest, texts):
    rows = texts[:60] + ["w" * 9000 + " b"]
    value, sizes, n_words = ngram_crcs(pa.array(rows), longest)
    ends = np.cumsum(sizes)
    for text, a, b, n in zip(rows, ends - sizes, ends, n_words):
        words = plain_words(text)
        grams = [" ".join(words[i:i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1)]
        assert n == len(words)
        assert Counter(value[a:b].tolist()) == Counter(zlib.crc32(g.encode()) for g in grams)


def test_running_crcs_at_every_position():
    data = np.random.default_rng(1).integers(0, 256, 700).astype(np.uint8)
    for size in (0, 1, 2, 15, 16, 17, 700):
        at = np.arange(size + 1)
        assert running_crcs(data[:size], at).tolist() == [zlib.crc32(data[:i].tobytes()) for i in at]


def plain_resample(docs, target, percent, seed, least, buckets):
    """Made from the definition, one text at a time."""
    def bucket(word):
        return zlib.crc32(word.encode()) % buckets

    s, t = (Counter(bucket(w) for _, text in rows for w in plain_words(text)) for rows in (docs, target))
    S, T = sum(s.values()), sum(t.values())
    gain = {b: math.floor(1000 * math.log((t[b] + 1.0) * (S + buckets) / ((s[b] + 1.0) * (T + buckets)))) for b in range(buckets)}
    out = {}
    for key, text in docs:
        words = plain_words(text)
        weight = sum(gain[bucket(w)] for w in words) // len(words) if words else 0
        h = int(hashlib.sha256(f"{seed}:{key}".encode()).hexdigest()[:8], 16)
        out[key] = [len(words), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None]
    able = sorted((-v[2], k) for k, v in out.items() if v[0] >= least)
    for rank, (_, key) in enumerate(able[:percent * len(able) // 100], 1):
        out[key][3] = rank
    return out


def test_resampling_equals_its_definition(spark, texts):
    docs = list(enumerate(texts))
    target = [(0, "harbour tide harbour"), (1, None), (2, "Wind 42")]
    out = resample(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(target, "item_id long, text string"),
                   percent=30, seed=9, buckets=50).collect()
    got = {r["doc_id"]: [r["n_features"], r["weight"], r["score"], r["rank"]] for r in out}
    assert len(out) == len(docs) and got == plain_resample(docs, target, 30, 9, 20, 50)


def test_resampling_of_ties_nulls_and_empty_tables(spark):
    schema = "doc_id long, text string, score string"
    target = spark.createDataFrame([], "text string")
    assert resample(spark.createDataFrame([], schema), target).count() == 0
    text = "word " * 25
    docs = spark.createDataFrame([(1, text, "own"), (1, text, "own"), (None, text, "own"), (2, None, "own"), (3, "few words", "own")], schema)
    out = resample(docs, target, percent=100).toPandas()
    assert sorted(out["rank"].dropna()) == [1, 2, 3]
    assert out[out["doc_id"].isin([2, 3])]["rank"].isna().all()
    assert out["score"].map(type).eq(int).all()


# ------------------------------------------------------------ clustering

def plain_clusters(rows, k, rounds, scale, seed, size):
    """Whole-number k-means with every distance computed."""
    kept = {key: [math.floor(scale * x) for x in v] for key, v in rows
            if v is not None and len(v) == size and all(x is not None and math.isfinite(x) for x in v)}
    order = sorted(kept, key=lambda key: hashlib.sha256(f"{seed}:{key}".encode()).hexdigest())
    centres = [kept[key] for key in order[:k]]

    def place(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), i) for i, c in enumerate(centres))

    for _ in range(rounds):
        groups = defaultdict(list)
        for v in kept.values():
            groups[place(v)[1]].append(v)
        centres = [[sum(x) // len(groups[i]) for x in zip(*groups[i])] if groups[i] else c for i, c in enumerate(centres)]
    out = {key: place(v) for key, v in kept.items()}
    inertia = Counter()
    for distance, cluster in out.values():
        inertia[cluster] += distance
    return {key: (c, d, inertia[c], sum(inertia.values()), hashlib.sha256(",".join(map(str, centres[c])).encode()).hexdigest())
            for key, (d, c) in out.items()}


def test_clusters_equal_plain_k_means(spark):
    random = np.random.default_rng(3)
    rows = [(i, (random.normal(size=6) + 3 * (i % 4)).tolist()) for i in range(300)]
    rows += [(300 + i, rows[0][1]) for i in range(30)]
    rows += [(400, None), (401, []), (402, [1.0] * 5), (403, [1.0] * 5 + [None]), (404, [math.nan] * 6), (405, [math.inf] * 6), (406, [0.0] * 6)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(4)
    out = cluster_vectors(df, k=5, rounds=4, size=6, scale=100, seed=3).collect()
    got = {r[0]: tuple(r)[1:] for r in out}
    assert len(out) == len(got) and got == plain_clusters(rows, 5, 4, 100, 3, 6)


def test_nearest_centroid_takes_the_smaller_number_of_equals_and_skips_far_ones():
    random = np.random.default_rng(8)
    centroids = np.concatenate([random.integers(-9, 9, (40, 3)), random.integers(-9, 9, (40, 3)) + 1000])
    centroids[7] = centroids[3]
    vectors = random.integers(-9, 9, (500, 3))
    cluster, distance, compared = nearest(vectors, centroids)
    every = ((vectors[:, None] - centroids) ** 2).sum(2)
    assert (cluster == every.argmin(1)).all() and (distance == every.min(1)).all()
    assert compared <= 500 * 40, "centroids beyond the frontier are not compared"


def test_cluster_small_and_clashing_tables(spark):
    schema = "vec_id long, embedding array<float>, cluster string"
    assert cluster_vectors(spark.createDataFrame([], schema), size=2).count() == 0
    same = spark.createDataFrame([(None, [0.5, 1.0], "own"), (1, [0.5, 1.0], "own"), (1, [0.5, 1.0], "own")], schema)
    assert [(r["cluster"], r["distance"]) for r in cluster_vectors(same, size=2).collect()] == [(0, 0)] * 3
