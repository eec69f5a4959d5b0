"""Scoring texts with a bigram language model learnt from the corpus itself.

Texts are cut into chunks of some million tokens. Each chunk sends its distinct
words, and then its distinct word pairs with their counts, to shards by hash.
A shard adds up what all chunks send, builds its part of the n-gram trie and
answers each chunk from it. So neither the vocabulary nor the model is ever
in one place, and the text itself doesn't move.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.llm.columns import text_slices
from wakeline.llm.elias_fano import LEVELS, Trie
from wakeline.llm.textscan import LOWER, Text, find_words, hash_spans, text_bytes
from wakeline.sources.workspace import materialize, new_run_dir

#: The token that ends a text, and that the next text's first word follows.
END = np.uint64(0x5BD1E9955BD1E995)
CHUNK_TOKENS = 1_500_000
_ZSTD = pa.Codec("zstd")


def _pack(values: np.ndarray) -> bytes:
    return _ZSTD.compress(values.tobytes(), asbytes=True)


def _unpack(data: bytes, n: int, kind) -> np.ndarray:
    return np.frombuffer(_ZSTD.decompress(data, n * np.dtype(kind).itemsize, asbytes=True), kind)


def _list(values: np.ndarray) -> pa.Array:
    values = values.view(np.int64) if values.dtype == np.uint64 else values
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), pa.array(values))


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all texts, with an end after each, and how many each has."""
    text = text_bytes(texts)
    data = LOWER[text.data]
    words = find_words(Text(data, text.offsets))
    sizes = np.diff(words.first)
    return np.insert(hash_spans(data, words.starts, words.ends), words.first[1:], END), sizes + 1


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    part, number, held, size = TaskContext.get().partitionId(), 0, [], 0

    def chunk() -> pa.RecordBatch:
        hashes, sizes, outs = (np.concatenate(x) for x in list(zip(*held))[:3])
        ids = pa.concat_arrays([h[3] for h in held])  # may hold nulls
        words, codes = np.unique(hashes, return_inverse=True)
        return pa.RecordBatch.from_arrays(
            [pa.array([part << 32 | number]), pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids), _list(outs), _list(sizes), _list(words), pa.array([_pack(codes.astype(np.int32))], pa.binary())],
            ["chunk", "ids", "outs", "sizes", "words", "codes"])

    for batch in batches:
        done = 0
        for texts in text_slices(batch.column(0)):
            rows = batch.slice(done, len(texts))
            done += len(texts)
            held.append((*_tokens(texts), rows.column(2).to_numpy().astype(np.int64), rows.column(1)))
            size += len(held[-1][0])
            if size >= CHUNK_TOKENS:
                yield chunk()
                number, held, size = number + 1, [], 0
    if held:
        yield chunk()


def _shard_bounds(words: np.ndarray, shards: int) -> np.ndarray:
    """Where each shard begins among sorted hashes."""
    starts = np.array([(s << 64) // shards for s in range(shards)], np.uint64)
    return np.append(np.searchsorted(words, starts), len(words))


def _read_chunk(row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """A chunk's words, the token codes, how many tokens each text has, and whether each token is held out."""
    sizes = np.array(row["sizes"].values)
    words = np.array(row["words"].values).view(np.uint64)
    codes = _unpack(row["codes"].as_py(), int(sizes.sum()), np.int32)
    return words, codes, sizes, np.repeat(np.array(row["outs"].values, bool), sizes)


def _pairs(words: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each token with the one before it, as one number that sorts by the one before."""
    before = np.empty(len(codes), np.int64)
    before[1:] = codes[:-1]
    before[:1] = np.searchsorted(words, END)
    return np.unique(before * len(words) + codes, return_inverse=True)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for i in range(len(batch)):
            yield {name: batch.column(k)[i] for k, name in enumerate(batch.schema.names)}


def score_texts(docs: DataFrame, held_out: Column, row_id: str = "doc_id", text: str = "text", discount: float = 0.75) -> DataFrame:
    """Score every text by a model of those that aren't ``held_out``.

    Tokens are words without ASCII white space, A-Z lower-cased, and one end per
    text. The score is the sum of log10 probabilities of each token after the
    one before it: an absolutely discounted share of what followed there in
    training, and for the rest the word's own share. Words unknown in training
    are one event, as likely as words seen once were. Null texts count as empty.

    Returns ``row_id``, ``held_out``, ``n_tokens``, ``n_known``, ``train_tokens``,
    ``base_score`` (by word counts with half a count more) and ``score``. There are
    as many shards as shuffle partitions.
    """
    spark = docs.sparkSession
    shards = int(spark.conf.get("spark.sql.shuffle.partitions"))
    folder = new_run_dir(spark, "text-scores")
    read = docs.select(F.col(text).alias("text"), F.col(row_id).cast("long").alias("id"), F.coalesce(held_out, F.lit(False)).cast("int").alias("out"))
    chunks = materialize(read.mapInArrow(_chunks, "chunk long, ids array<long>, outs array<long>, sizes array<long>, words array<long>, codes binary"), f"{folder}/chunks")

    def send_words(batches):
        for row in _rows(batches):
            words, codes, _, out = _read_chunk(row)
            counts = np.bincount(codes[~out], minlength=len(words))
            bounds = _shard_bounds(words, shards).tolist()
            for shard, (a, b) in enumerate(zip(bounds, bounds[1:])):
                yield pa.RecordBatch.from_arrays([pa.array([shard], pa.int32()), pa.array([row["chunk"].as_py()]), _list(words[a:b]), _list(counts[a:b].astype(np.int32))],
                                                 ["shard", "chunk", "words", "counts"])

    def add_words(table: pa.Table) -> pa.Table:
        words, which = np.unique(table["words"].combine_chunks().flatten().to_numpy(), return_inverse=True)
        counts = np.zeros(len(words), np.int64)
        np.add.at(counts, which, table["counts"].combine_chunks().flatten().to_numpy())
        ends = np.concatenate([[0], np.cumsum(table["words"].combine_chunks().value_lengths().to_numpy())])
        facts = np.array([counts.sum(), (counts > 0).sum(), (counts == 1).sum()])
        lists = pa.ListArray.from_arrays(pa.array(np.append(ends, ends[-1] + 3), pa.int32()), pa.array(np.append(counts[which], facts)))
        return pa.table({"chunk": pa.array([*table["chunk"].to_pylist(), None], pa.int64()), "shard": pa.array(table["shard"].to_pylist() + [0], pa.int32()), "totals": lists})

    sent = chunks.select("chunk", "outs", "sizes", "words", "codes").mapInArrow(send_words, "shard int, chunk long, words array<long>, counts array<int>")
    totals = materialize(sent.groupBy("shard").applyInArrow(add_words, "chunk long, shard int, totals array<long>"), f"{folder}/words")
    facts = totals.filter("chunk IS NULL").agg(*(F.coalesce(F.sum(F.col("totals")[i]), F.lit(0)) for i in range(3))).first()
    n_train, n_words, n_once = map(int, facts)

    def send_pairs(batches):
        for row in _rows(batches):
            words, codes, _, out = _read_chunk(row)
            pairs, which = _pairs(words, codes)
            counts = np.bincount(which[~out], minlength=len(pairs)).astype(np.int32)
            before, after = np.divmod(pairs, len(words))
            first = np.flatnonzero(np.diff(before, prepend=-1))
            contexts, sizes = words[before[first]], np.diff(np.append(first, len(pairs))).astype(np.int32)
            bounds = _shard_bounds(contexts, shards).tolist()
            first = np.append(first, len(pairs))
            for shard, (a, b) in enumerate(zip(bounds, bounds[1:])):
                at = slice(first[a], first[b])
                yield pa.RecordBatch.from_arrays(
                    [pa.array([shard], pa.int32()), pa.array([row["chunk"].as_py()]), _list(contexts[a:b]), _list(sizes[a:b]),
                     _list(words[after[at]].astype(np.uint32).view(np.int32)), _list(counts[at])],
                    ["shard", "chunk", "contexts", "sizes", "words", "counts"])

    def answer_pairs(table: pa.Table) -> pa.Table:
        contexts, sizes, words, counts = (table[c].combine_chunks() for c in ("contexts", "sizes", "words", "counts"))
        context = np.repeat(contexts.flatten().to_numpy().view(np.uint64), sizes.flatten().to_numpy())
        word, count = words.flatten().to_numpy().view(np.uint32), counts.flatten().to_numpy().astype(np.int64)
        kept = np.flatnonzero(count)
        order = kept[np.lexsort((word[kept], context[kept]))]
        context, word, count = context[order], word[order], count[order]
        new = np.flatnonzero(np.r_[True, (context[1:] != context[:-1]) | (word[1:] != word[:-1])][:len(order)])
        trie = Trie(context[new], word[new], np.add.reduceat(count, new) if len(new) else count, discount)
        out = [trie.find(np.array(c.values).view(np.uint64), np.array(s.values), np.array(w.values).view(np.uint32)) for c, s, w in zip(contexts, sizes, words)]
        return pa.table({"chunk": table["chunk"], "shard": table["shard"], "seen": pa.array([s.tobytes() for s, _ in out], pa.binary()),
                         "left": pa.array([rest.tobytes() for _, rest in out], pa.binary())})

    sent = chunks.select("chunk", "outs", "sizes", "words", "codes").mapInArrow(
        send_pairs, "shard int, chunk long, contexts array<long>, sizes array<int>, words array<int>, counts array<int>")
    answers = materialize(sent.groupBy("shard").applyInArrow(answer_pairs, "chunk long, shard int, seen binary, left binary"), f"{folder}/pairs")

    def score(batches):
        unknown = (n_once + 1) / (n_train + n_once + 1)
        for row in _rows(batches):
            sizes, parts = np.array(row["sizes"].values), row["parts"].values
            codes = _unpack(row["codes"].as_py(), int(sizes.sum()), np.int32)
            count = parts.field("totals").flatten().to_numpy()
            own = np.where(count > 0, (1 - unknown) * count / max(n_train, 1), unknown)
            base = np.log10((count + 0.5) / (n_train + 0.5 * (n_words + 1)))
            before = np.empty(len(codes), np.int64)
            before[1:] = codes[:-1]
            before[:1] = codes[-1:]  # a chunk's last token is an end
            pairs, which = np.unique(before * len(count) + codes, return_inverse=True)
            contexts = np.cumsum(np.diff(pairs // len(count), prepend=-1) > 0) - 1
            seen, left = (LEVELS[np.frombuffer(b"".join(parts.field(k).to_pylist()), np.uint8)] for k in ("seen", "left"))
            p = np.log10(seen + left[contexts] * own[pairs % len(count)])
            first = np.cumsum(sizes) - sizes
            yield pa.RecordBatch.from_arrays(
                [row["ids"].values, pa.array(np.array(row["outs"].values, bool)), pa.array(sizes), pa.array(np.add.reduceat((count > 0)[codes].astype(np.int64), first)),
                 pa.array(np.full(len(sizes), n_train)), pa.array(np.add.reduceat(base[codes], first)), pa.array(np.add.reduceat(p[which], first))],
                ["id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    parts = totals.join(answers, ["chunk", "shard"]).groupBy("chunk").agg(F.array_sort(F.collect_list(F.struct("shard", "totals", "seen", "left"))).alias("parts"))
    scored = chunks.select("chunk", "ids", "outs", "sizes", "codes").join(parts, "chunk").drop("chunk")
    scored = scored.mapInArrow(score, "id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")
    return scored.withColumnRenamed("id", row_id)
