"""Publishing relations: views for staging, versioned Parquet tables otherwise.

A stored table is a set of immutable versions below `root/layer/name/`.
Writing a table first writes a complete new version with Spark's file
committer, then appends one small commit record to the table's own log,
`root/_commits/layer/name`. Readers take the newest committed version, so a
job stopped part way leaves the previous contents in place and never a
partial table. A table written in parts can replace some of them: the new
commit record then names the new folders and the old ones of all other parts.
Old versions are kept; their retention is the operator's choice.
"""

from __future__ import annotations

import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_COMMIT_SCHEMA = "committed string, folders array<string>"

#: How stored tables are compressed. Trip and taxi keys are hex digits, which take half
#: their length with this codec and all of it with Spark's default one.
COMPRESSION = "zstd"


def _part(folder: str) -> str:
    return folder.rsplit("/part=", 1)[-1]


def part_values(df: DataFrame, part: Column) -> list[str]:
    """The parts that the rows of `df` belong to (as many as a table has parts)."""
    return [row.part for row in df.select(part.alias("part")).distinct().collect()]


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Expose a relation by name without storing a copy."""
    df.createOrReplaceTempView(name)
    return df


class TableStore:
    """Versioned Parquet tables below one shared root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        # Versions this store committed itself; reads of those skip the log.
        self._committed: dict[tuple[str, str], list[str]] = {}

    def _log(self, layer: str, name: str) -> str:
        return f"{self.root}/_commits/{layer}/{name}"

    def _new_version(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}/v={time.time_ns():020d}-{uuid.uuid4().hex[:8]}"

    def write(self, df: DataFrame, layer: str, name: str) -> None:
        """Store `df` as the new contents of `layer/name`."""
        self.commit(layer, name, [self.write_version(df, layer, name)])

    def write_version(self, df: DataFrame, layer: str, name: str) -> str:
        """Write a version that readers do not see until it is committed."""
        path = self._new_version(layer, name)
        df.write.mode("errorifexists").parquet(path, compression=COMPRESSION)
        return path

    def write_parts(
        self,
        df: DataFrame,
        layer: str,
        name: str,
        part: Column,
        replaced: list[str] | None = None,
        gather: bool = True,
    ) -> list[str]:
        """Write a table in parts, one folder for each text value of `part`.

        With `replaced`, `df` holds the new rows of those parts only, and the
        folders of all other parts stay in the table as they are. Returns the
        table's folders; readers see them once they are committed.

        `gather` shuffles the rows by part, which writes few files per part and splits
        large parts. Without it, each task writes a file for each part it has rows of.
        """
        path = self._new_version(layer, name)
        rows = df.withColumn("part", part)
        rows = rows.hint("rebalance", "part") if gather else rows
        rows.write.partitionBy("part").parquet(path, compression=COMPRESSION)
        written = self.spark.read.schema("part string").parquet(path).distinct().collect()
        kept = [] if replaced is None else [f for f in self.paths(layer, name) or [] if _part(f) not in replaced]
        folders = kept + [f"{path}/part={row.part}" for row in written]
        return folders or [self.write_version(df.limit(0), layer, name)]

    def commit(self, layer: str, name: str, folders: list[str]) -> None:
        """Make written folders the contents of `layer/name`."""
        record = self.spark.createDataFrame([(f"{time.time_ns():020d}", folders)], _COMMIT_SCHEMA)
        record.coalesce(1).write.mode("append").json(self._log(layer, name))
        self._committed[(layer, name)] = folders

    def paths(self, layer: str, name: str) -> list[str] | None:
        """Folders of the newest committed contents of `layer/name`, or None."""
        if (layer, name) in self._committed:
            return self._committed[(layer, name)]
        try:
            log = self.spark.read.schema(_COMMIT_SCHEMA).json(self._log(layer, name))
        except AnalysisException:  # nothing has been committed under this root
            return None
        latest = log.orderBy(F.col("committed").desc_nulls_last()).first()
        return latest.folders if latest else None

    def exists(self, layer: str, name: str) -> bool:
        return self.paths(layer, name) is not None

    def read(self, layer: str, name: str, parts: list[str] | None = None) -> DataFrame:
        """The newest committed contents of `layer/name`, or only some of its parts."""
        folders = self.paths(layer, name)
        if folders is None:
            raise FileNotFoundError(f"no committed table {layer}/{name} under {self.root}")
        return self.read_folders(folders, parts)

    def read_folders(self, folders: list[str], parts: list[str] | None = None) -> DataFrame:
        chosen = folders if parts is None else [f for f in folders if _part(f) in parts]
        if not chosen:
            return self.spark.read.parquet(folders[0]).limit(0)
        return self.spark.read.parquet(*chosen)

    def row_count(self, layer: str, name: str) -> int:
        return self.read(layer, name).count()


def publish_table(df: DataFrame, root: str, layer: str, name: str) -> DataFrame:
    """Replace the stored table `layer/name` below `root` and return its new contents."""
    store = TableStore(df.sparkSession, root)
    store.write(df, layer, name)
    return store.read(layer, name)
