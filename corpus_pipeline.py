"""From raw documents to token ids for training, in stages that each write their result."""

from __future__ import annotations

import secrets
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.llm.bpe import encode_texts
from wakeline.llm.contamination import find_passages
from wakeline.llm.language import UNDETERMINED, identify_language, learn_languages
from wakeline.llm.pseudonyms import pseudonymise
from wakeline.llm.similar_texts import join_similar
from wakeline.sources.workspace import materialize, new_run_dir


#: Session setting with the secret that pseudonyms depend on. Runs with the same one give equal values equal pseudonyms.
KEY_SETTING = "spark.wakeline.pseudonymKey"


def _beside(docs: DataFrame, made: tuple[str, ...], work: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """What ``work`` returns for ``docs``, whose own columns with the names of ``made`` stay out of its way and come back after it."""
    aside = {c: f"_own_{c}" for c in docs.columns if c.lower() in made}
    return work(docs.withColumnsRenamed(aside)).select(*[F.col(f"`{aside.get(c, c)}`").alias(c) for c in docs.columns])


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without any language, those with no letter in them, and name the language of those that had no label."""
    def work(own: DataFrame) -> DataFrame:
        found = identify_language(own, learn_languages(own)).filter(~F.col("lang_pred").eqNullSafe(UNDETERMINED))
        return found.withColumn("lang", F.coalesce("lang", "lang_pred"))

    return _beside(docs, ("lang_pred", "score"), work)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of documents linked by similar five-word shingles, keep the one with the smallest id.

    Rows that share an id stay or go together; a row without an id stays.
    """
    others = join_similar(docs, width=5, percent=80).filter("doc_id <> component_id").select("doc_id")
    return docs.join(others, "doc_id", "left_anti").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark passage."""
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    return _beside(docs, ("passages",), lambda own: find_passages(own, benchmark).filter(F.size("passages") == 0))


def replace_personal_values(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Put pseudonyms for personal values, with the session's key, or else one that nobody knows and that no other run has."""
    key = spark.conf.get(KEY_SETTING, None) or secrets.token_hex(32)
    return _beside(docs, ("edits",), lambda own: pseudonymise(own, key).withColumn("n_chars", F.char_length("text").cast("long")))


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The token ids of each document."""
    encoded = encode_texts(docs.select("doc_id", "lang", "source", "text"), drop=("text",))
    return encoded.select("doc_id", "lang", "source", F.size("ids").cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("language", keep_known_languages),
    ("similar", keep_one_of_similar),
    ("benchmark", drop_contaminated),
    ("personal", replace_personal_values),
    ("tokens", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over ``documents`` in ``data_dir``. Each result is written below the checkpoint folder."""
    folder = new_run_dir(spark, "corpus")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), f"{folder}/{name}")
    return docs
