"""Corpus jobs: functions of ``(spark, data_dir)`` over the tables in ``data_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.llm.bpe import decode_ids, encode_texts
from wakeline.llm.centroids import cluster_vectors
from wakeline.llm.contamination import find_passages
from wakeline.llm.importance import resample
from wakeline.llm.language import held_out, identify_language, learn_languages
from wakeline.llm.near_vectors import link_vectors
from wakeline.llm.packing import pack_texts
from wakeline.llm.page_text import extract_text
from wakeline.llm.pseudonyms import find_edits, pseudonymise
from wakeline.llm.similar_texts import join_similar
from wakeline.llm.text_scores import score_texts
from wakeline.llm.token_counts import count_after_edits, plant_trees
from wakeline.llm.url_filter import filter_urls
from wakeline.sources.workspace import materialize, new_run_dir

BLOCKED = ("net/", "example.com/de/")
ALLOWED = ("example.net/en/", "org/fr/")
#: Serves repeatable runs; a production run passes a secret of its own.
PSEUDONYM_KEY = "wakeline"


def _read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learnt from three quarters of the labelled ones."""
    docs = _read(spark, data_dir, "documents")
    model = learn_languages(docs.filter(~held_out("doc_id", 4, 2)))
    out = identify_language(docs.select("doc_id", "text"), model, drop=("text",))
    return out.select("doc_id", held_out("doc_id", 4, 2).alias("held_out"), "lang_pred", "score")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_text(_read(spark, data_dir, "pages").select("page_id", "url", "html"), drop=("html",))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of every document, with digests of its tokens and of what they decode to."""
    ids = encode_texts(_read(spark, data_dir, "documents").select("doc_id", "text"), drop=("text",))
    return decode_ids(ids).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"), F.size("offsets").cast("long").alias("n_pretokens"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the allow and block lists let each page's URL through."""
    pages = _read(spark, data_dir, "pages").select("page_id", "url")
    return filter_urls(pages, BLOCKED, ALLOWED).drop("url")


def pseudonymised_documents(spark: SparkSession, data_dir: str, key: str = PSEUDONYM_KEY) -> DataFrame:
    """Every document with pseudonyms for personal values, and how many it had."""
    docs = pseudonymise(_read(spark, data_dir, "documents").select("doc_id", "text"), key)
    return docs.select("doc_id", "text", F.size("edits").cast("long").alias("n_replaced"), F.array_distinct("edits.kind").alias("kinds"))


def token_counts_after_redaction(spark: SparkSession, data_dir: str, key: str = PSEUDONYM_KEY) -> DataFrame:
    """Token counts of every document before and after pseudonyms replace its personal values.

    The trees are written first, beside the edits; edits that come later can start from that table.
    """
    docs = _read(spark, data_dir, "documents").select("doc_id", "text")
    trees = materialize(plant_trees(find_edits(docs, key)), f"{new_run_dir(spark, 'token-trees')}/trees")
    return count_after_edits(trees, keep_trees=False)


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and components of all embeddings at a cosine of 0.95 or more."""
    return link_vectors(_read(spark, data_dir, "embeddings"), least=0.95)


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The benchmark passages that documents hold, one row for each document and benchmark item."""
    docs = _read(spark, data_dir, "documents").select("doc_id", "text")
    found = find_passages(docs, _read(spark, data_dir, "benchmark"), drop=("text",))
    return found.select("doc_id", F.inline("passages"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components of all documents by four-word shingles at a similarity of 85 % or more."""
    return join_similar(_read(spark, data_dir, "documents"), width=4, percent=85)


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probabilities of all documents under a model learnt from four fifths of them."""
    return score_texts(_read(spark, data_dir, "documents"), held_out("doc_id", 5, 1))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where the tokens of every document lie in training sequences of at most 2048 tokens."""
    pieces = pack_texts(_read(spark, data_dir, "documents").select("doc_id", "text"), drop=("text",))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "context", "step_id")


def resampled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A tenth of all documents of 20 words or more, drawn by how much their words look like the benchmark's."""
    docs = _read(spark, data_dir, "documents").select("doc_id", "text")
    drawn = resample(docs, _read(spark, data_dir, "benchmark"), percent=10, seed=2024, drop=("text",))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """All well-formed embeddings in eight clusters."""
    return cluster_vectors(_read(spark, data_dir, "embeddings").select("vec_id", "embedding"))
