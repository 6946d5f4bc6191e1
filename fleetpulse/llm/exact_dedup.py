"""Exact de-duplication against a persistent index of text digests.

The index is a table of SHA-256 digests, bucketed and sorted by digest. A new
delivery is reduced to one row per digest, anti-joined with the index by
sort-merge (the index side is read in its buckets, without a shuffle), and
what is new is appended.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.llm.storage import stored
from fleetpulse.llm.text import free_name, lower_ascii, text_or_empty
from fleetpulse.operators.skew import one_row_per_salt, salt, salts_seen

EXACT_DUPLICATES_SQL = """
WITH digests AS (
    SELECT doc_id,
           sha256(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                            'abcdefghijklmnopqrstuvwxyz')) AS text_sha256
    FROM documents
)
SELECT doc_id,
       max(doc_id) OVER same AS keep_id,
       count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept,
       text_sha256
FROM digests
WINDOW same AS (PARTITION BY text_sha256)
"""


def text_digest(column: str = "text") -> Column:
    """SHA-256 of the text with A-Z lower-cased; null counts as empty."""
    return F.unhex(F.sha2(lower_ascii(text_or_empty(column)), 256))


class DigestIndex:
    """The digests of every text kept so far, with the doc_id that holds it.

    `path` is a folder all executors reach; opening an existing one continues
    it. `buckets` must stay the same for the life of an index: take about one
    per 128 MB of expected digests (3 million texts).
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int = 64):
        self.spark, self.buckets = spark, buckets
        self.table = f"digest_index_{hashlib.sha1(path.encode()).hexdigest()[:16]}"
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.table} (digest BINARY, keep_id BIGINT, delivery STRING) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{path}'"
        )

    def read(self) -> DataFrame:
        self.spark.catalog.refreshTable(self.table)
        return self.spark.table(self.table)

    def add(self, documents: DataFrame, delivery: str) -> DataFrame:
        """Add a delivery and return what became of each of its rows.

        `delivery` names it. A job that stopped half-way runs again under the same
        name: texts that it had entered already are then still its own, and stay.

        Columns: doc_id, keep_id (the row that stays for this text: the one in
        the index, else the largest doc_id of the delivery), group_size (rows
        of the delivery with this text), kept, text_sha256. Of rows that also
        repeat the doc_id, one is kept. A null doc_id ranks below all others.
        An empty delivery gives an empty result; other columns are ignored.
        """
        rows = stored(
            documents.select(
                "doc_id", text_digest().alias("digest"), F.monotonically_increasing_id().alias("row")
            ).withColumn("salt", salt("row")),
            "digests",
        )
        groups = stored(
            rows.groupBy("digest").agg(
                F.max(F.struct("doc_id", "row")).alias("last"),
                F.count(F.lit(1)).alias("group_size"),
                salts_seen().alias("salts"),
            ),
            "digest-groups",
        )
        fresh = stored(
            groups.select("digest", F.col("last.doc_id").alias("keep_id"), F.lit(delivery).alias("delivery"))
            .repartition(self.buckets, "digest")
            .join(self.read().select("digest"), "digest", "left_anti"),
            "fresh-digests",
        )
        fresh.repartition(self.buckets, "digest").sortWithinPartitions("digest").write.insertInto(self.table)
        decided = groups.join(self.read(), "digest")
        return rows.join(one_row_per_salt(decided), ["digest", "salt"]).select(
            "doc_id",
            "keep_id",
            "group_size",
            ((F.col("delivery") == delivery) & (F.col("row") == F.col("last.row"))).alias("kept"),
            F.lower(F.hex("digest")).alias("text_sha256"),
        )


def drop_duplicates(documents: DataFrame, index: DigestIndex, delivery: str) -> DataFrame:
    """The rows of a delivery that stay, with all their columns."""
    digest, kept_id, kept_digest = (free_name(documents, n) for n in ("digest", "kept_id", "kept_digest"))
    kept = (
        index.add(documents, delivery)
        .filter("kept")
        .select(F.col("doc_id").alias(kept_id), F.unhex("text_sha256").alias(kept_digest))
    )
    rows = documents.withColumn(digest, text_digest())
    same = F.col("doc_id").eqNullSafe(F.col(kept_id)) & (F.col(digest) == F.col(kept_digest))
    return rows.join(kept, same, "left_semi").dropDuplicates(["doc_id", digest]).drop(digest)
