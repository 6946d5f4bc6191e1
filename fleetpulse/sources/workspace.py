"""Where jobs keep the relations they store: the cluster's shared folder."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """Return the shared folder named by `spark.checkpoint.dir`.

    On a cluster this setting names storage every executor can reach; jobs
    keep stored tables and streaming progress below it. A local session
    without the setting gets a fresh private folder so that tests and
    single-machine runs work; a cluster session without it is an error.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(root)
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    root = tempfile.mkdtemp(prefix="fleetpulse-")
    spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure DataFrame.checkpoint() has its shared folder."""
    if spark.sparkContext.getCheckpointDir() is None:
        shared_root(spark)


def checkpointed(df: DataFrame) -> DataFrame:
    """Compute `df` once into the shared folder, for steps that read it repeatedly."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
