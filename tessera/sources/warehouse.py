"""Publish tables partitioned by a column and reconcile the rows written."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tessera.session import exists


class ReconciliationError(RuntimeError):
    """Raised when a published table's row count does not match the expected count."""


def publish_partitioned(
    df: DataFrame, path: str, partition_by: str | list[str], mode: str = "overwrite", fmt: str = "parquet"
) -> None:
    """Write a table partitioned by the given column(s), replacing earlier contents by default.

    No shuffle is added: each task sorts its own rows by the partition columns and
    writes one file per value it holds, so a value holding a large share of the rows
    is still written by many tasks in parallel.
    """
    cols = [partition_by] if isinstance(partition_by, str) else list(partition_by)
    df.write.mode(mode).format(fmt).partitionBy(*cols).save(path)


def read_published(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return spark.read.format(fmt).load(path)


def write_counted(df: DataFrame, write: Callable[[DataFrame], None], **measures: Column) -> dict[str, int]:
    """Write a table and return its number of ``rows``, and any other totals, counted on the way.

    Figures are exact if the table's last step is a shuffle or a plain scan: Spark takes each task of the writing stage
    into account once, however often it ran.
    """
    seen = Observation()
    write(df.observe(seen, F.count(F.lit(1)).alias("rows"), *[total.alias(name) for name, total in measures.items()]))
    return {name: int(total or 0) for name, total in seen.get.items()}


def reconcile(actual: int, expected: int, what: str) -> dict[str, int]:
    """Fail the job when counts differ; return the figures for logging otherwise."""
    if actual != expected:
        raise ReconciliationError(f"{what}: wrote {actual} rows, expected {expected}")
    return {"written": actual, "expected": expected}


def run_folder(path: str, run: int) -> str:
    return f"{path}/run={run}"


def latest_run(spark: SparkSession, path: str, marker: str) -> int | None:
    """Number of the last run below ``path`` that has the file that marks it as complete."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not files.exists(folder):
        return None
    names = [status.getPath().getName() for status in files.listStatus(folder)]
    runs = sorted((int(name.removeprefix("run=")) for name in names if name.startswith("run=")), reverse=True)
    return next((run for run in runs if exists(spark, f"{run_folder(path, run)}/{marker}")), None)
