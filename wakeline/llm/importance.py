"""Importance resampling: draw the texts whose word n-grams look most like a target's.

N-grams are hashed to buckets. A bucket's gain is the log ratio of its share in
the target to its share in the raw texts, a text's weight the mean gain of its
n-grams. Gumbel noise makes taking the highest scores a draw without
replacement in proportion to the exponential of the weights.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wakeline.llm.columns import append_columns, text_slices
from wakeline.llm.crc_ngrams import ngram_crcs
from wakeline.sources.workspace import materialize, new_run_dir

BUCKETS = 10_000


def count_buckets(texts: DataFrame, text: str = "text", longest: int = 1, buckets: int = BUCKETS) -> np.ndarray:
    """How many n-grams of all texts fall into each bucket. The driver receives one number for each bucket."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for part in text_slices(batch.column(0)):
                total += np.bincount(ngram_crcs(part, longest)[0] % np.uint32(buckets), minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(total[used])], names=["bucket", "n"])

    counted = texts.select(text).mapInArrow(run, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    out = np.zeros(buckets, np.int64)
    for bucket, n in counted.collect():
        out[bucket] = n
    return out


def learn_gains(raw: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of target to raw share for each bucket, one added to every count, rounded down."""
    size = float(len(raw))
    of_target = (target + 1.0) * (float(raw.sum()) + size)
    of_raw = (raw + 1.0) * (float(target.sum()) + size)
    return np.floor(1000 * np.log(of_target / of_raw)).astype(np.int64)


def weigh_texts(docs: DataFrame, gains: np.ndarray, text: str = "text", longest: int = 1, drop: Sequence[str] = ()) -> DataFrame:
    """Add ``n_words``, ``n_features`` (n-grams with repeats) and ``weight``, their mean gain rounded down; 0 without any."""

    def start():
        def weigh(texts: pa.Array):
            crcs, sizes, n_words = ngram_crcs(texts, longest)
            upto = np.concatenate([[0], np.cumsum(gains[crcs % np.uint32(len(gains))])])
            ends = np.cumsum(sizes)
            return n_words, sizes, (upto[ends] - upto[ends - sizes]) // np.maximum(sizes, 1)

        return weigh

    return append_columns(docs, text, [T.StructField(c, T.LongType()) for c in ("n_words", "n_features", "weight")], start, drop)


def gumbel(key: Column, seed: int) -> Column:
    """Thousandths of a Gumbel variate, rounded down, that depends on the seed and the key alone."""
    bits = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256), 1, 8), 16, 10)
    return F.floor(F.lit(-1000) * F.log(-F.log((bits.cast("double") + F.lit(0.5)) / F.lit(4294967296.0))))


def draw_weighted(docs: DataFrame, percent: int, seed: int, least_words: int = 20, key: str = "doc_id") -> DataFrame:
    """Add ``score`` and, to the drawn rows, ``rank`` from 1 on; other rows have a null rank.

    Drawn are the highest scores of the rows with ``least_words`` words, as
    many as ``percent`` of those rows, rounded down; ties go to the smaller key. ``docs`` is
    the result of :func:`weigh_texts` and is read twice. Ranks follow from a
    count for each score, and scores are whole numbers of a narrow range, so
    no task ranks more than the rows of one score.
    """
    able = F.col("n_words") >= F.lit(least_words)
    scored = docs.withColumn("score", F.col("weight") + gumbel(F.col(key), seed))
    everything, higher = Window.partitionBy(), Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)
    before = (scored.filter(able).groupBy("score").agg(F.count(F.lit(1)).alias("_n"))
              .select("score", F.coalesce(F.sum("_n").over(higher), F.lit(0)).alias("_before"),
                      F.expr(f"sum(_n) OVER () * {int(percent)} DIV 100").alias("_drawn"))
              .filter("_before < _drawn"))
    place = F.col("_before") + F.row_number().over(Window.partitionBy("score", able).orderBy(F.col(key), "n_features", "weight"))
    return (scored.join(before, "score", "left")
            .withColumn("rank", F.when(able & (place <= F.col("_drawn")), place).cast("long"))
            .select(*[f"`{c}`" for c in docs.columns if c.lower() not in ("score", "rank")], "score", "rank"))


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, seed: int = 2024, text: str = "text", longest: int = 1,
             buckets: int = BUCKETS, least_words: int = 20, key: str = "doc_id", drop: Sequence[str] = ()) -> DataFrame:
    """Draw ``percent`` of ``docs`` by how much their n-grams look like those of ``target``.

    Returns every row with ``n_words``, ``n_features``, ``weight``, ``score``
    and ``rank`` (null if not drawn). Null and empty texts have no n-grams and
    a weight of 0. Rows that repeat a key have the same noise and rank one after the other; columns of
    ``docs`` with the new names are replaced.
    """
    gains = learn_gains(count_buckets(docs, text, longest, buckets), count_buckets(target, text, longest, buckets))
    weighed = materialize(weigh_texts(docs, gains, text, longest, drop), new_run_dir(docs.sparkSession, "text_weights"))
    return draw_weighted(weighed, percent, seed, least_words, key)
