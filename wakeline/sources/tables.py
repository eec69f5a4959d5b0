"""Table access: parquet reads with declared schemas, row numbering, role binding."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wakeline.sources import schemas


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_parquet(spark: SparkSession, data_dir: str, name: str, schema) -> DataFrame:
    """Read one parquet table with a declared schema."""
    return spark.read.schema(schema).parquet(table_path(data_dir, name))


def read_reports(spark: SparkSession, data_dir: str, name: str = "ais_reports") -> DataFrame:
    return read_parquet(spark, data_dir, name, schemas.REPORTS)


def read_text_feed(spark: SparkSession, data_dir: str, name: str = "ais_feed_text") -> DataFrame:
    """The text layout, numbered ``row_no`` from 0 in file order."""
    return with_file_row_number(spark, table_path(data_dir, name), schemas.TEXT_FEED)


def read_live(spark: SparkSession, data_dir: str, name: str = "ais_live") -> DataFrame:
    return read_parquet(spark, data_dir, name, schemas.LIVE)


def read_settings(spark: SparkSession, data_dir: str, name: str = "cleaning_settings") -> DataFrame:
    return read_parquet(spark, data_dir, name, schemas.SETTINGS)


def with_file_row_number(spark: SparkSession, path: str, schema, name: str = "row_no") -> DataFrame:
    """Number rows 0, 1, ... in file order: files by path, then position in file.

    Uses the parquet row index of each file plus the running total of the row
    counts of earlier files. The offset table has one row per input file, so
    broadcasting it is bounded by the file count, not by the data.
    """
    df = (spark.read.schema(schema).parquet(path)
          .select("*", F.col("_metadata.file_path").alias("_file"),
                  F.col("_metadata.row_index").alias("_row")))
    per_file = df.groupBy("_file").agg(F.count(F.lit(1)).alias("_n"))
    offsets = per_file.select(
        "_file",
        F.coalesce(F.sum("_n").over(Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_off"))
    return (df.join(F.broadcast(offsets), "_file")
              .select((F.col("_off") + F.col("_row")).cast("bigint").alias(name),
                      *[F.col(f.name) for f in schema.fields]))


def bind_roles(df: DataFrame, id_column: str, lon_column: str, lat_column: str, time_column: str) -> DataFrame:
    """Rename the configured columns to the roles ``id, lon, lat, t``.

    Raises ``ValueError`` when the table lacks one of them; other columns pass
    through unchanged.
    """
    mapping = {id_column: "id", lon_column: "lon", lat_column: "lat", time_column: "t"}
    missing = [c for c in mapping if c not in df.columns]
    if missing:
        raise ValueError(f"input lacks configured column(s): {', '.join(missing)}")
    clashes = [r for src, r in mapping.items() if r in df.columns and r not in mapping]
    if clashes:
        df = df.drop(*clashes)
    return df.withColumnsRenamed({k: v for k, v in mapping.items() if k != v})


def has_columns(df: DataFrame, *cols: str) -> bool:
    return all(c in df.columns for c in cols)
