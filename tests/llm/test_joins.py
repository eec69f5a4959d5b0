"""Corpus operators that compare rows, against brute force."""

import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from wakeline.llm import similar_texts
from wakeline.llm.components import connected_components
from wakeline.llm.elias_fano import EliasFano
from wakeline.llm.language import held_out
from wakeline.llm.near_vectors import CapFilters, link_vectors
from wakeline.llm.similar_texts import join_similar
from wakeline.llm.text_scores import score_texts


def lowest(ids, linked):
    """The smallest id reachable from each id, by walking all links."""
    out = {}
    for i in sorted(ids):
        todo = [] if i in out else [i]
        while todo:
            j = todo.pop()
            if j not in out:
                out[j] = i
                todo += [k for k in ids if k not in out and linked(j, k)]
    return out


def test_components_of_a_long_path(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(90, 80), (80, 80), (90, 80)], "a long, b long")
    found = {r["id"]: r["component"] for r in connected_components(links).collect()}
    assert found == {**dict.fromkeys(range(41), 0), 80: 80, 90: 80}


def test_components_of_hubs_and_small_groups(spark):
    hub = [(0, i) for i in range(1, 3000)] + [(5000, i) for i in range(2990, 4000)]
    small = [(10_000 + 3 * i, 10_000 + 3 * i + j) for i in range(500) for j in (1, 2)]
    links = spark.createDataFrame(hub + small, "a long, b long")
    found = {r["id"]: r["component"] for r in connected_components(links).collect()}
    assert found == {**dict.fromkeys([*range(4000), 5000], 0), **{i: i - (i - 10_000) % 3 for i in range(10_000, 11_500)}}


def test_filters_follow_the_number_of_rows():
    rng = np.random.default_rng(3)
    unit = lambda x: x / np.linalg.norm(x, axis=1, keepdims=True)
    x, other = unit(rng.normal(size=(2000, 64))), unit(rng.normal(size=(2000, 64)))
    across = rng.normal(size=x.shape)
    near = 0.95 * x + (1 - 0.95 ** 2) ** 0.5 * unit(across - (across * x).sum(axis=1, keepdims=True) * x)
    compared = []
    for n in (10_000, 160_000, 640_000):
        filters = CapFilters.for_rows(n)
        directions = filters.directions(64)
        held = [filters.decode(v, directions) for v in (x, near, other)]
        rows, numbers = held[0]
        pairs = np.intersect1d(rows << 40 | numbers, held[1][0] << 40 | held[1][1])
        assert len(np.unique(pairs >> 40)) >= 1999
        counts = [np.bincount(h[1], minlength=4 * filters.words ** 2) for h in (held[0], held[2])]
        compared.append(n * (counts[0] @ counts[1]) / len(x) / len(other))
    assert max(compared) < 4 * compared[0]  # the table grows by a factor of 64


@pytest.mark.parametrize("block", [2048, 7])
def test_vectors(spark, block):
    rng = np.random.default_rng(5)
    base = rng.normal(size=(6, 64))
    rows = [(i, (base[i % 6] + rng.normal(size=64) * rng.choice([0, 0.1, 0.25])).tolist()) for i in range(60)]
    odd = [(100, None), (101, [0.0] * 64), (102, [float("nan")] * 64), (103, [None] + [1.0] * 63), (104, []), (105, [float("inf")] + [1.0] * 63)]
    x = {i: np.array(v) / np.linalg.norm(v) for i, v in rows}
    linked = lambda a, b: a != b and x[a] @ x[b] >= 0.95
    component = lowest(list(x), linked)
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = {r["vec_id"]: (r["n_links"], r["component_id"], r["kept"]) for r in link_vectors(frame, block=block).collect()}
    assert found == {**{i: (sum(linked(i, j) for j in x), component[i], component[i] == i) for i in x}, **{i: (0, i, True) for i, _ in odd}}


@pytest.mark.parametrize("block", [1024, 8])
def test_similar_texts(spark, block):
    rng = random.Random(2)
    base = [[rng.choice("abcdefghijklmnop") * rng.randint(1, 3) for _ in range(60)] for _ in range(3)]
    texts = {}
    for i in range(60):
        words = list(base[i % 3])
        for _ in range(rng.choice([0, 0, 1, 2, 5])):
            words[rng.randrange(60)] = f"w{rng.randrange(99)}"
        texts[i] = " ".join(words)
    texts |= {70: None, 71: " \n", 72: "One two", 73: "one\ttwo ", 74: "one"}

    def shingles(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        return {tuple(words[i:i + 4]) for i in range(max(len(words) - 3, min(len(words), 1)))}

    sets = {i: shingles(t) for i, t in texts.items()}
    component = lowest(list(sets), lambda a, b: bool(sets[a]) and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]))
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in join_similar(docs, 4, 85, block=block).collect()}
    assert found == {i: (len(s), component[i]) for i, s in sets.items()}


def test_blocks_of_near_copies_are_bounded(spark, monkeypatch):
    compare = similar_texts.compare_groups

    def small(ids, *rest):
        assert len(ids) <= 4 * 16  # two blocks of about 16 texts
        return compare(ids, *rest)

    monkeypatch.setattr(similar_texts, "compare_groups", small)
    words = [f"w{i}" for i in range(300)]
    rows = [(i, " ".join([*words[:i], f"own{i}", *words[i + 1:]])) for i in range(200)]
    found = join_similar(spark.createDataFrame(rows, "doc_id long, text string"), block=16).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == dict.fromkeys(range(200), 0)


def test_rising_sequence():
    rng = np.random.default_rng(1)
    for n in (0, 1, 7, 900):
        values = np.sort(rng.integers(0, 1 << 50, n)).astype(np.uint64)
        wanted = np.concatenate([values, rng.integers(0, 1 << 51, 50).astype(np.uint64)])
        sequence = EliasFano(values)
        assert (sequence.successor(wanted) == np.searchsorted(values, wanted)).all()
        assert (sequence.get(np.arange(n)) == values).all()


def test_scores(spark):
    texts = {i: "the cat sat on the mat" if i % 2 else f"a dog {i} ran" for i in range(40)} | {50: None, 51: ""}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {r["doc_id"]: r for r in score_texts(docs, held_out("doc_id", 5, 1)).collect()}
    tokens = {i: (t or "").split() + [""] for i, t in texts.items()}
    out = {i for i in texts if zlib.crc32(str(i).encode()) % 5 == 1}
    counts = Counter(w for i, t in tokens.items() if i not in out for w in t)
    total = sum(counts.values())
    for i, t in tokens.items():
        r = found[i]
        assert (r["held_out"], r["n_tokens"], r["n_known"], r["train_tokens"]) == (i in out, len(t), sum(w in counts for w in t), total)
        assert r["base_score"] == pytest.approx(sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in t))
    assert sum(found[i]["score"] for i in out) > sum(found[i]["base_score"] for i in out)
