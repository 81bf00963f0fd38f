"""Session helpers: the shared folder for checkpoints and job scratch data."""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Reliable checkpoints, streaming state and job scratch tables all live
    there, never on an executor's local disk.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        configured = sc.getConf().get("spark.checkpoint.dir", None)
        if configured:
            sc.setCheckpointDir(configured)
            root = sc.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder all executors share")
    return root.rstrip("/")


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the checkpoint root for one job run."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex}"


def pin(df: DataFrame, name: str = "pinned", compression: str | None = None) -> DataFrame:
    """Compute ``df`` once, store it under the checkpoint root and return the
    stored copy.

    Later actions read the stored rows instead of recomputing the lineage, so
    values that depend on how a run partitioned the data (partition ids, row
    ids) stay fixed, even when an executor is lost.  Unlike
    ``Dataset.checkpoint``, which runs its input twice unless it is cached,
    the rows are computed exactly once.  ``compression`` (default: the session's)
    is worth its time for long texts.
    """
    path = scratch_dir(df.sparkSession, name)
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def pinned_meanwhile(df: DataFrame, name: str = "pinned") -> Iterator[DataFrame]:
    """``pin`` for the length of a ``with`` block, for large results that a few
    steps need.  At its end the stored copy is removed, so whatever is made from
    it must have been pinned or collected by then."""
    spark = df.sparkSession
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(scratch_dir(spark, name))
    try:
        df.write.parquet(folder.toString())
        yield spark.read.schema(df.schema).parquet(folder.toString())
    finally:
        folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def ship_library(spark: SparkSession) -> None:
    """Let Python workers import this package when it is not installed there.

    Two steps run Python on executors (command decoding and HTTP delivery).
    When the package is not installed on the workers (a source checkout, or
    a working directory other than the checkout), the folder holding it is
    added to the workers' ``PYTHONPATH`` through the SparkContext
    environment.  Clusters whose executors do not share that folder ship the
    package with ``--py-files`` or an installed wheel instead.
    """
    import tillbook

    root = os.path.dirname(os.path.dirname(os.path.abspath(tillbook.__file__)))
    env = spark.sparkContext.environment
    paths = [p for p in env.get("PYTHONPATH", "").split(os.pathsep) if p]
    if root not in paths:
        env["PYTHONPATH"] = os.pathsep.join([root, *paths])
