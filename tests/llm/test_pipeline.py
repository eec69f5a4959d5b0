"""The pipeline's stages on odd rows."""

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_take_odd_rows(spark, data_root):
    folder = f"{data_root}/sf0.001"
    like = spark.read.parquet(f"{folder}/documents.parquet")
    rows = [(1, None, "en", None, None), (2, "", "en", "s", 0), (3, "The same short text.", "en", "s", 1), (4, "The same short text.", None, "s", 1),
            (5, "word " * 30_000, "en", "s", 1), (6, "Un texte en langue humaine", "fr", "s", 1)]
    docs = spark.createDataFrame(rows, like.schema)
    for table in (docs, docs.limit(0)):
        for name, stage in corpus_pipeline.STAGES:
            table = stage(spark, table, folder)
            if name != "tokens":
                assert table.columns == like.columns
        kept = {r["doc_id"] for r in table.collect()}
        assert kept in ({3, 5, 6}, set())


def test_stages_keep_own_columns_and_name_languages(spark, tmp_path):
    text = "The harbour was quiet, and the ship left early in the morning."
    docs = spark.createDataFrame(
        [(1, text, "en", "own", [1], "own"), (2, f"{text} Call 012-345-6789.", None, "own", [2], "own"), (3, "123", "en", "own", [3], "own")],
        "doc_id long, text string, lang string, score string, edits array<int>, Passages string")
    docs = docs.withColumn("n_chars", F.char_length("text").cast("long"))
    spark.createDataFrame([(1, "Nothing of that is in here at all, so that no passage is found." * 2)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    known = corpus_pipeline.keep_known_languages(spark, docs, str(tmp_path))
    assert {r["doc_id"]: (r["lang"], r["score"]) for r in known.collect()} == {1: ("en", "own"), 2: ("en", "own")}
    clean = corpus_pipeline.drop_contaminated(spark, known, str(tmp_path))
    out = corpus_pipeline.replace_personal_values(spark, clean, str(tmp_path))
    assert known.columns == clean.columns == out.columns == docs.columns
    rows = {r["doc_id"]: r for r in out.collect()}
    assert rows[1]["text"] == text and rows[2]["edits"] == [2] and rows[2]["Passages"] == "own"
    assert rows[2]["text"] != f"{text} Call 012-345-6789."


def test_pseudonyms_depend_on_the_session_s_key(spark):
    # An invented phone number.
    docs = spark.createDataFrame([(1, "Call 012-345-6789.", 18)], "doc_id long, text string, n_chars long")

    def text():
        return corpus_pipeline.replace_personal_values(spark, docs, "").first()["text"]

    assert text() != text()
    spark.conf.set(corpus_pipeline.KEY_SETTING, "secret")
    try:
        assert text() == text()
    finally:
        spark.conf.unset(corpus_pipeline.KEY_SETTING)
