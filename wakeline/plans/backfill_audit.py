"""Classification of a late batch against the reports already held."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.functions.geo import nan_to_null

CATEGORIES = ["invalid", "resend", "conflict", "new"]


def _position_key() -> F.Column:
    return F.concat_ws("|", F.coalesce(nan_to_null("lon").cast("string"), F.lit("missing")),
                       F.coalesce(nan_to_null("lat").cast("string"), F.lit("missing")))


def classify_rows(reports: DataFrame, batch: DataFrame) -> DataFrame:
    """Each batch row with its category: invalid, resend (same vessel, time and position,
    missing equal to missing), conflict (same vessel and time) or new."""
    held = (reports.where(F.col("shipid").isNotNull() & F.col("t").isNotNull())
                   .groupBy("shipid", "t").agg(F.collect_set(_position_key()).alias("_pos")))
    b = batch.withColumn("_key", _position_key())
    j = b.join(held, ["shipid", "t"], "left")
    cat = (F.when(F.col("shipid").isNull() | F.col("t").isNull(), "invalid")
            .when(F.array_contains(F.col("_pos"), F.col("_key")), "resend")
            .when(F.col("_pos").isNotNull(), "conflict")
            .otherwise("new"))
    return j.withColumn("category", cat).drop("_key", "_pos")


def classify(reports: DataFrame, batch: DataFrame) -> DataFrame:
    """Row count per category; all four categories appear."""
    spark = reports.sparkSession
    counts = classify_rows(reports, batch).groupBy("category").agg(F.count(F.lit(1)).alias("rows"))
    cats = spark.createDataFrame([(c, i) for i, c in enumerate(CATEGORIES)], "category string, _o int")
    return (F.broadcast(cats).join(counts, "category", "left")
            .select("category", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"), "_o")
            .orderBy("_o").drop("_o"))
