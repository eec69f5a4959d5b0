"""Stream plumbing: sources, exactly-once sinks and versioned result tables.

Update-mode results are written by ``foreachBatch`` as versions stamped with
the micro-batch id. A replayed micro-batch writes the same versions again, so
reading "the latest version of every key" is idempotent and needs no file to
be overwritten or deleted.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.sources import schemas
from wakeline.sources.workspace import read_if_written


def stream_path(path: str) -> str:
    """A path the file stream source accepts for one file or one folder.

    The source lists a folder or a glob; bracketing the last character turns
    a single file into a glob that matches only itself.
    """
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"


def live_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """The live feed as a stream, in file (arrival) order.

    ``files_per_batch`` bounds a micro-batch; by default one takes all files that have arrived.
    """
    source = spark.readStream.schema(schemas.LIVE)
    if files_per_batch:
        source = source.option("maxFilesPerTrigger", files_per_batch)
    return source.parquet(stream_path(path))


def run_append(df: DataFrame, out: str, checkpoint: str) -> None:
    """Run an append-mode stream to the end of its input into a parquet file sink (exactly once)."""
    q = (df.writeStream.format("parquet").outputMode("append").option("path", out)
           .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()


def run_versions(df: DataFrame, out: str, checkpoint: str,
                 summarise: Callable[[DataFrame], DataFrame] = lambda batch: batch) -> None:
    """Run an update-mode stream to the end of its input, appending each (summarised) micro-batch as versions."""
    def write(batch: DataFrame, batch_id: int) -> None:
        summarise(batch).withColumn("_batch", F.lit(batch_id).cast("long")).write.mode("append").parquet(out)

    q = (df.writeStream.outputMode("update").foreachBatch(write)
           .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()


def read_versions(spark: SparkSession, out: str, schema: str) -> DataFrame:
    """All versions in a folder, with the micro-batch that wrote them in ``_batch``."""
    written = read_if_written(spark, out)
    return spark.createDataFrame([], f"{schema}, _batch long") if written is None else written


def latest_versions(spark: SparkSession, out: str, keys: list[str], schema_like: DataFrame) -> DataFrame:
    """The latest version of every key in a versioned result folder."""
    v = read_if_written(spark, out)
    if v is None:
        return spark.createDataFrame([], schema_like.schema)
    values = [c for c in v.columns if c not in keys and c != "_batch"]
    latest = v.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("_batch")).alias("_v"))
    return latest.select(*keys, *[F.col("_v")[c].alias(c) for c in values])


def newest_rows(rows: DataFrame, key: str, order: str) -> DataFrame:
    """For each ``key`` its row with the greatest ``order``."""
    newest = rows.groupBy(key).agg(F.max_by(F.struct(*rows.columns), order).alias("row"))
    return newest.select("row.*")
