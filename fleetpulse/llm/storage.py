"""Intermediate tables, kept in the folder the cluster shares."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from fleetpulse.sources.workspace import shared_root


def new_folder(spark: SparkSession, name: str) -> str:
    """A path no earlier run has used, below `spark.checkpoint.dir`."""
    return f"{shared_root(spark)}/llm/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write `df` once as Parquet and return it read back.

    Cuts the lineage: a lost executor costs a re-read, not a recomputation.
    """
    spark = df.sparkSession
    path = new_folder(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def stored_alone(df: DataFrame, name: str) -> DataFrame:
    """As `stored`, and remove the shuffle files of the write once it is done.

    Without this they stay on the executors' disks until the driver collects
    garbage, which adds up over the steps of a long operation.
    """
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    conf = df.sparkSession.conf
    before = conf.get(setting, "false")
    conf.set(setting, "true")
    try:
        return stored(df, name)
    finally:
        conf.set(setting, before)
