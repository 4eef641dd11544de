"""Session-level helpers: where durable intermediate data goes."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be a shared file system visible to every executor, so jobs
    read it from the session instead of choosing a local folder.  A missing setting is
    an error: callers (tests, local runs) set it when they build the session.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
        # A single-machine session has no shared file system to find; use a private folder.
        # The setting itself is fixed once the session runs, so the context records it.
        root = tempfile.mkdtemp(prefix="tessera-checkpoints-")
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext.getCheckpointDir() or root
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint()`` use the configured shared folder."""
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def work_path(spark: SparkSession, *parts: str) -> str:
    """A fresh, unique folder under the checkpoint root for one job run's outputs."""
    root = checkpoint_root(spark)
    return "/".join([root, *parts, uuid.uuid4().hex])


def stable_path(spark: SparkSession, *parts: str) -> str:
    """A fixed folder under the checkpoint root (for tables that outlive a run)."""
    return "/".join([checkpoint_root(spark), *parts])


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` reliably (to the shared checkpoint folder) and cut its lineage.

    Used where a plan would otherwise be re-derived many times (iterative filters,
    model fits).  A reliable checkpoint survives executor loss, unlike a local one.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so Python file APIs can use a path."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


def is_local_fs(path: str) -> bool:
    return "://" not in path or path.startswith("file:")


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, through Hadoop's file system API (works for any scheme)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def makedirs(path: str) -> None:
    if is_local_fs(path):
        os.makedirs(local_path(path), exist_ok=True)
