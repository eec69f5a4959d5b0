"""Where jobs write: a fresh folder under the session's checkpoint directory.

On a cluster ``spark.checkpoint.dir`` names shared storage; jobs read it from
the session. Only a local-mode session without one gets a temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs")
        root = tempfile.mkdtemp(prefix="wakeline-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def unique_name(name: str) -> str:
    return f"{name}-{uuid.uuid4().hex[:12]}"


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder for one run of one job."""
    return f"{checkpoint_root(spark)}/wakeline/{unique_name(name)}"


def read_if_written(spark: SparkSession, path: str) -> DataFrame | None:
    """The parquet table at ``path``, or None where no write has finished yet; other errors are raised."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as e:
        if e.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def materialize(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as parquet to ``path`` and read it back, cutting lineage.

    A re-read table survives executor loss without recomputing upstream
    shuffles, and lets one result feed several branches of a plan.
    """
    w = df.write.mode("errorifexists")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return df.sparkSession.read.parquet(path)
