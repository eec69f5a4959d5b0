"""A clean that commits its output per unit of whole vessels and resumes after a stop.

Layout under the job folder:

* ``prepared/<attempt>``: the complete rows (deduplicated, positions known),
  partitioned by vessel unit, written by one Spark job; ``prepared.done``
  records the attempt that finished, with its settings and unit count.
* ``units/u=<unit>/<attempt>``: the cleaned rows of one unit.
* ``committed``: an append-only table of ``(unit, path)``, one row per unit
  whose output finished writing.

A restarted run reuses the prepared rows, skips committed units and cleans
the rest into fresh attempt folders, so output from a stopped attempt is never
read and nothing is overwritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.operators import dedup
from wakeline.operators.normalise import normalise
from wakeline.plans.clean import CleanRun
from wakeline.settings import CleaningSettings
from wakeline.sources.workspace import read_if_written, unique_name

RESUME_COLUMNS = ["report_id", "id", "t", "x", "y", "dt", "dist_m", "speed", "leg_seq"]


def unit_of(col: str, units: int) -> F.Column:
    return F.pmod(F.xxhash64(F.col(col)), F.lit(units)).cast("int")


class StopRequested(RuntimeError):
    """Raised to stop a run on purpose after some units."""


def _prepare(spark: SparkSession, reports: DataFrame, job_dir: str, settings: CleaningSettings, units: int) -> str:
    """The folder of the prepared rows, written unless an earlier run has done so."""
    done = read_if_written(spark, f"{job_dir}/prepared.done")
    if done is None:
        attempt = f"{job_dir}/prepared/{unique_name('rows')}"
        complete = dedup.complete_rows(normalise(reports, settings))
        complete.withColumn("_unit", unit_of("id", units)).write.partitionBy("_unit").parquet(attempt)
        line = spark.createDataFrame([(attempt, units, repr(settings))], "path string, units int, settings string")
        line.coalesce(1).write.mode("append").parquet(f"{job_dir}/prepared.done")
        return attempt
    first = done.orderBy("path").first()
    if (first.units, first.settings) != (units, repr(settings)):
        raise ValueError(f"{job_dir} was started with {first.units} units and {first.settings}; resume with the same")
    return first.path


def resumable_clean(spark: SparkSession, reports: DataFrame, job_dir: str,
                    settings: CleaningSettings = CleaningSettings(), units: int = 8,
                    stop_after: int | None = None) -> DataFrame:
    """Run (or resume) the clean of ``reports`` in ``job_dir``; return the committed output.

    A run resumed with other ``settings`` or ``units`` than it began with is
    refused. ``stop_after`` stops the run after that many newly committed
    units, to exercise a restart.
    """
    job_dir = job_dir.rstrip("/")
    prepared = _prepare(spark, reports, job_dir, settings, units)
    committed = read_if_written(spark, f"{job_dir}/committed")
    finished = set() if committed is None else {r.unit for r in committed.select("unit").distinct().collect()}
    new = 0
    rows = spark.read.parquet(prepared)
    for u in range(units):
        if u in finished:
            continue
        part = rows.where(F.col("_unit") == F.lit(u)).drop("_unit")
        run = CleanRun(part, settings, numbered=False)
        out = f"{job_dir}/units/u={u}/{unique_name('rows')}"
        run.kept.select(*RESUME_COLUMNS).write.parquet(out)
        spark.createDataFrame([(u, out)], "unit int, path string").write.mode("append").parquet(f"{job_dir}/committed")
        new += 1
        if stop_after is not None and new >= stop_after:
            raise StopRequested(f"stopped after {new} unit(s)")
    return committed_output(spark, job_dir)


def committed_output(spark: SparkSession, job_dir: str) -> DataFrame:
    """The output of all committed units (the first committed attempt of each)."""
    committed = spark.read.parquet(f"{job_dir.rstrip('/')}/committed")
    paths = [r.path for r in committed.groupBy("unit").agg(F.min("path").alias("path")).collect()]
    return spark.read.parquet(*paths)
