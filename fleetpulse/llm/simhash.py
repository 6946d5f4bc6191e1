"""SimHash near-duplicates: fingerprints within a few bits of each other.

Fingerprints are compared exactly, tile by tile, with exclusive-or and bit
counts. Two fingerprints that differ in at most r bits agree in at least one
of r + 1 blocks of bits, so only fingerprints that share a block meet; inside
a block they are sorted by bit count, and tiles whose bit counts differ by
more than r are skipped.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.llm.components import connected_components
from fleetpulse.llm.storage import stored
from fleetpulse.llm.text import free_name, text_or_empty
from fleetpulse.operators.skew import one_row_per_salt, salt, salts_seen

BITS = 64
SEED = 42
TILE = 1024
SHINGLES_AT_ONCE = 100_000


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The SimHash of a text's word shingles, as an unsigned 64-bit number.

    A-Z are lower-cased; words are separated by ASCII white space. A text of
    fewer words than a shingle is one shingle; a text without words is zero.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    starts = ends - lengths
    shingles = max(1, len(words) - shingle_words + 1)
    starts, ends = starts[:shingles].tolist(), ends[-shingles:].tolist()
    set_bits = np.zeros(BITS, np.int64)
    for at in range(0, shingles, SHINGLES_AT_ONCE):
        parts = map(joined.__getitem__, map(slice, starts[at : at + SHINGLES_AT_ONCE], ends[at : at + SHINGLES_AT_ONCE]))
        digests = b"".join(map(xxhash.xxh64_digest, parts, repeat(SEED)))
        bits = np.unpackbits(np.frombuffer(digests, np.uint8).reshape(-1, 8), axis=1)
        set_bits += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * set_bits > shingles).tobytes(), "big")


def fingerprints(documents: DataFrame, shingle_words: int) -> DataFrame:
    """(doc_id, text_key, fingerprint as a signed long) for every row."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t.as_py(), shingle_words) for t in batch.column("text")], np.uint64)
            known = [batch.column(c) for c in ("doc_id", "text_key")]
            yield pa.record_batch([*known, pa.array(found.view(np.int64))], ["doc_id", "text_key", "fingerprint"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    keyed = documents.select("doc_id", F.xxhash64(text_or_empty()).alias("text_key"), "text")
    return keyed.mapInArrow(compute, f"doc_id {kind}, text_key bigint, fingerprint bigint")


def _merge(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Give all members of linked groups the least label among them."""
    while True:
        a, b = labels[left], labels[right]
        apart = a != b
        if not apart.any():
            return
        np.minimum.at(labels, np.maximum(a, b)[apart], np.minimum(a, b)[apart])
        while not np.array_equal(jumped := labels[labels], labels):
            labels[:] = jumped


def linked_groups(prints: np.ndarray, radius: int, tile: int = TILE) -> tuple[np.ndarray, np.ndarray]:
    """Group distinct unsigned fingerprints that chains of close ones connect.

    Returns each fingerprint that isn't its group's first, and that first one.
    """
    counts = np.bitwise_count(prints)
    order = np.argsort(counts, kind="stable")
    prints, counts = prints[order], counts[order].astype(np.int64)
    labels = np.arange(len(prints))
    for i in range(0, len(prints), tile):
        most = counts[i : i + tile][-1]
        for j in range(i, len(prints), tile):
            if counts[j] - most > radius:
                break
            close = np.bitwise_count(prints[i : i + tile, None] ^ prints[None, j : j + tile]) <= radius
            left, right = np.nonzero(close)
            _merge(labels, left + i, right + j)
    others = labels != np.arange(len(prints))
    return prints[others], prints[labels[others]]


def _families(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Fingerprints of whole blocks, a tile's worth or more at a time.

    The rows come sorted by block; the rest after the last complete block
    waits for the next batch. Blocks that share a tile lose nothing by it.
    """
    keys, prints = np.empty(0, np.int64), np.empty(0, np.int64)
    for batch in batches:
        keys = np.concatenate([keys, batch.column("block").to_numpy()])
        prints = np.concatenate([prints, batch.column("fingerprint").to_numpy()])
        cuts = np.flatnonzero(np.diff(keys)) + 1
        start = 0
        while (k := np.searchsorted(cuts, start + TILE)) < len(cuts):
            yield prints[start : cuts[k]]
            start = cuts[k]
        keys, prints = keys[start:], prints[start:]
    if len(prints):
        yield prints


def close_links(prints: DataFrame, radius: int) -> DataFrame:
    """Links (node, other) that connect all fingerprints within `radius` bits.

    A spanning set: fingerprints close to each other are connected, though
    not by one link for each pair.
    """
    edges = [round(i * BITS / (radius + 1)) for i in range(radius + 2)]
    blocks = F.array(
        *[
            F.xxhash64(F.lit(i), F.shiftrightunsigned(F.shiftleft("fingerprint", BITS - high), BITS - high + low))
            for i, (low, high) in enumerate(zip(edges, edges[1:], strict=False))
        ]
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for family in _families(batches):
            found = linked_groups(np.unique(family).view(np.uint64), radius)
            yield pa.record_batch([pa.array(x.view(np.int64)) for x in found], ["node", "other"])

    tasks = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        prints.select("fingerprint", F.explode(blocks).alias("block"))
        .repartition(tasks, "block")
        .sortWithinPartitions("block")
        .mapInArrow(compare, "node bigint, other bigint")
    )


def near_duplicates(documents: DataFrame, shingle_words: int = 3, radius: int = 3) -> DataFrame:
    """Group documents whose fingerprints chains of close ones connect.

    Returns one row per row of `documents`: doc_id, fingerprint (16 hex
    digits), component_id (the least doc_id of the group), text_key (a hash that
    tells apart texts that share a doc_id). Null text counts as
    text without words, whose fingerprint zero links like any other. Copies
    share a fingerprint and are compared once. A null doc_id is never a
    component_id unless its whole group has none.
    """
    rows = stored(
        fingerprints(documents, shingle_words).withColumn(
            "salt", salt("doc_id", F.monotonically_increasing_id())
        ),
        "fingerprints",
    )
    prints = stored(
        rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"), salts_seen().alias("salts")),
        "distinct-fingerprints",
    )
    groups = connected_components(close_links(prints, radius)).withColumnRenamed("node", "fingerprint")
    grouped = stored(
        prints.join(groups, "fingerprint", "left").withColumn(
            "component", F.coalesce("component", "fingerprint")
        ),
        "grouped-fingerprints",
    ).withColumn("member", salt("fingerprint"))
    least = grouped.groupBy("component").agg(
        F.min("first_id").alias("component_id"), salts_seen("member").alias("members")
    )
    known = grouped.join(one_row_per_salt(least, "members", "member"), ["component", "member"])
    return rows.join(one_row_per_salt(known), ["fingerprint", "salt"]).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id", "text_key"
    )


def keep_one_per_group(documents: DataFrame, shingle_words: int = 3, radius: int = 3) -> DataFrame:
    """The document with the least doc_id of each group, all its columns kept.

    Of texts that share a doc_id, only those in a group with a lesser one go. A
    group without any doc_id stays whole.
    """
    key, dropped_id, dropped_key = (free_name(documents, n) for n in ("text_key", "dropped_id", "dropped_key"))
    found = near_duplicates(documents, shingle_words, radius).filter("doc_id <> component_id")
    dropped = found.select(F.col("doc_id").alias(dropped_id), F.col("text_key").alias(dropped_key)).distinct()
    rows = documents.withColumn(key, F.xxhash64(text_or_empty()))
    same = (F.col("doc_id") == F.col(dropped_id)) & (F.col(key) == F.col(dropped_key))
    return rows.join(dropped, same, "left_anti").drop(key)
