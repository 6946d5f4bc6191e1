"""Removal of long byte strings that occur more than once in a corpus.

The suffixes of all texts are sorted by radix, most significant digit first,
and only through as many bytes as a repeat must have. What is still tied after
the last digit are exactly the repeated windows. To keep this small, windows
that belong together are sorted together, and taken apart only where they part:

* A window's anchor is the place in its first half with the least hash. Equal
  windows agree on it, and neighbouring windows share it. Such a stretch of
  windows is one item of the first pass, so that only one place in about a
  hundred bytes is sorted.
* An item's first digit are the bytes that all its windows have, its second one
  all bytes of all its windows. Without a tie in the first, no window of it
  repeats; a tie in both settles all its windows.
* Items with a tie in the first digit only are split: stretches into groups of a
  few windows, and those into single windows. One item stands for all its copies.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.llm.storage import stored_alone
from fleetpulse.llm.text import text_or_empty
from fleetpulse.operators.skew import one_row_per_salt, salt, salts_seen

WINDOW_BYTES = 400
#: Windows in a group of the second pass.
GROUP = 8
GRAM = 8
FACTOR = np.uint64(0x9E3779B97F4A7C15)
HIGH, LOW = np.uint64(0xFFFFFFFF00000000), np.uint64(0xFFFFFFFF)
AT_ONCE = 1 << 20
#: Of a stretch: start of its first window, number of windows, distance from there
#: to the anchor, and the hashes of its two digits.
FIELDS = ("first", "number", "lead", "head", "whole")


def _texts(column: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and the borders between them."""
    _, offsets, data = column.buffers()
    borders = np.frombuffer(offsets, np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    return np.frombuffer(data or b"", np.uint8)[borders[0] : borders[-1]], borders - borders[0]


def _least(keys: np.ndarray, width: int) -> np.ndarray:
    """The least of each `width` consecutive keys."""
    have = 1
    while have < width:
        step = min(have, width - have)
        keys = np.minimum(keys[:-step], keys[step:])
        have += step
    return keys


def stretches(data: np.ndarray, borders: np.ndarray, window: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Runs of windows with one anchor: first start, number, anchor.

    Anchors are looked for in the first half of a window. No window reaches
    over a border. Long data is done in parts; a stretch cut by that is two.
    """
    half = window // 2
    ends = borders[1:]
    for begin in range(0, len(data) - window + 1, AT_ONCE):
        count = min(AT_ONCE, len(data) - window + 1 - begin)
        part = data[begin : begin + count + half + GRAM - 2]
        grams = np.ndarray((count + half - 1,), "<u8", np.ascontiguousarray(part), strides=(1,))
        anchors = _least((grams * FACTOR & HIGH) | np.arange(len(grams), dtype=np.uint64), half) & LOW
        starts = np.arange(begin, begin + count)
        inside = starts + window <= ends[np.searchsorted(ends, starts, side="right")]
        anchors = np.where(inside, anchors.astype(np.int64), -1)
        first = np.flatnonzero(np.diff(anchors, prepend=-2))
        number = np.diff(first, append=count)
        kept = anchors[first] >= 0
        yield first[kept] + begin, number[kept], anchors[first[kept]] + begin


def _hashes(data: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    view = memoryview(data)
    found = [xxhash.xxh3_64_intdigest(view[a:b]) for a, b in zip(begins.tolist(), ends.tolist(), strict=True)]
    return np.array(found, np.uint64).view(np.int64)


def _lists(values: np.ndarray, owners: np.ndarray, count: int) -> pa.ListArray:
    """Values of `count` rows as lists; `owners` is the row of each, ascending."""
    offsets = np.searchsorted(owners, np.arange(count + 1))
    return pa.ListArray.from_arrays(offsets.astype(np.int32), pa.array(values))


def _scan(documents: DataFrame, window: int) -> DataFrame:
    """Per text: its stretches, as lists of their fields."""
    shared = window - window // 2 + 1

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, borders = _texts(batch.column("bytes"))
            parts = [np.zeros((5, 0), np.int64)]
            for first, number, anchors in stretches(data, borders, window):
                heads = _hashes(data, anchors, anchors + shared)
                parts.append(np.stack([first, number, anchors - first, heads, _hashes(data, first, first + number - 1 + window)]))
            first, number, lead, heads, wholes = np.concatenate(parts, axis=1)
            owners = np.searchsorted(borders[1:], first, side="right")
            small = [x.astype(np.int32) for x in (first - borders[owners], number, lead)]
            lists = [_lists(x, owners, len(batch)) for x in (*small, heads, wholes)]
            known = [batch.column(c) for c in ("doc_id", "text_key", "text_no")]
            yield pa.record_batch([*known, *lists], ["doc_id", "text_key", "text_no", *FIELDS])

    kind = documents.schema["doc_id"].dataType.simpleString()
    lists = "first array<int>, number array<int>, lead array<int>, head array<long>, whole array<long>"
    return documents.withColumn("text_no", F.monotonically_increasing_id()).mapInArrow(
        scan, f"doc_id {kind}, text_key long, text_no long, {lists}"
    )


def _groups(texts: DataFrame, window: int) -> DataFrame:
    """Split the stretches in `open` into groups of windows, at fixed distances
    from the anchor. `windows` has the hash of each window of a group."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, borders = _texts(batch.column("bytes"))
            lists = batch.column("open")
            items = lists.flatten()
            owners = np.repeat(np.arange(len(batch)), lists.value_lengths().to_numpy())
            texts = batch.column("text_no").to_numpy()[owners]
            first, number, lead = (items.field(n).to_numpy().astype(np.int64) for n in ("first", "number", "lead"))
            settled = items.field("settled").to_numpy(zero_copy_only=False)
            upto = np.cumsum(number)
            cuts = np.unique(np.searchsorted(upto, np.arange(0, upto[-1], AT_ONCE // 4), side="right")).tolist()
            for a, b in zip(cuts, [*cuts[1:], len(number)], strict=True):
                each = np.repeat(np.arange(a, b), number[a:b])
                step = np.arange(len(each)) - np.repeat(upto[a:b] - number[a:b] - (upto[a] - number[a]), number[a:b])
                begins = (first + borders[owners])[each] + step
                to_anchor = lead[each] - step
                group = to_anchor // GROUP
                at = np.flatnonzero((np.diff(each, prepend=-1) != 0) | (np.diff(group, prepend=-1) != 0))
                last = begins[at] + to_anchor[at] - group[at] * GROUP
                windows = pa.ListArray.from_arrays(
                    np.append(at, len(each)).astype(np.int32), pa.array(_hashes(data, begins, begins + window))
                )
                fields = [
                    pa.array(texts[each[at]]),
                    pa.array((first[each[at]] + step[at]).astype(np.int32)),
                    pa.array(np.diff(at, append=len(each)).astype(np.int32)),
                    pa.array(_hashes(data, last, last + window - GROUP + 1)),
                    windows,
                    pa.array(settled[each[at]]),
                ]
                yield pa.record_batch(fields, ["text_no", "first", "number", "head", "windows", "settled"])

    schema = "text_no long, first int, number int, head long, windows array<long>, settled boolean"
    return texts.select("text_no", "bytes", "open").mapInArrow(split, schema)


def _sort(items: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One pass over items (text_no, first, number, head, whole, settled).

    Returns the items whose windows it settles as repeated, and those to split:
    one of each kind that shares its head with another kind. Items that come
    settled are there for others to match.
    """
    kept = items.columns
    rows = items.withColumn("salt", salt("text_no", "first"))
    heads = rows.groupBy("head").agg(
        F.count(F.lit(1)).alias("n"), F.min("whole").alias("low"), F.max("whole").alias("high"), salts_seen().alias("salts")
    )
    tied = rows.join(one_row_per_salt(heads.filter("n > 1").drop("n")), ["head", "salt"])
    tied = stored_alone(tied.select(*kept, "salt", (F.col("low") != F.col("high")).alias("mixed")), "tied")

    mixed = tied.filter("mixed").withColumn("at", F.xxhash64("text_no", "first"))
    kinds = mixed.groupBy("head", "whole").agg(
        F.count(F.lit(1)).alias("n"), F.min("at").alias("first_at"), salts_seen().alias("salts")
    )
    parted = stored_alone(mixed.join(one_row_per_salt(kinds), ["head", "whole", "salt"]), "parted")
    places = ["text_no", "first", "number"]
    settled = tied.filter("NOT mixed AND NOT settled").select(*places)
    settled = settled.unionByName(parted.filter("n > 1 AND NOT settled").select(*places))
    rest = parted.filter("at = first_at").withColumn("settled", F.expr("settled OR n > 1"))
    return settled, rest.select(*kept)


def _cut(texts: DataFrame, window: int) -> DataFrame:
    """Remove the windows of `repeated` (first start, number) from each text."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, borders = _texts(batch.column("bytes"))
            sizes, found, kept = np.diff(borders), np.zeros((2, len(batch)), np.int64), []
            for i, (begin, end, runs) in enumerate(zip(borders[:-1], borders[1:], batch.column("repeated"), strict=True)):
                text = data[begin:end]
                if runs.is_valid:
                    first, number = (runs.values.field(n).to_numpy().astype(np.int64) for n in ("first", "number"))
                    change = np.zeros(len(text) + 1, np.int32)
                    np.add.at(change, first, 1)
                    np.add.at(change, first + number - 1 + window, -1)
                    covered = np.cumsum(change[:-1]) > 0
                    found[:, i] = covered.sum(), np.count_nonzero(np.diff(covered, prepend=False) & covered)
                    text = text[~covered]
                kept.append(text.tobytes())
            yield pa.record_batch(
                [batch.column("doc_id"), pa.array(sizes), *map(pa.array, found), pa.array(kept, pa.binary())],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"],
            )

    kind = texts.schema["doc_id"].dataType.simpleString()
    return texts.select("doc_id", "bytes", "repeated").mapInArrow(
        cut, f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept binary"
    )


def remove_repeated_bytes(documents: DataFrame, window: int = WINDOW_BYTES) -> DataFrame:
    """Remove every byte inside a string of `window` bytes that starts elsewhere too.

    Texts are taken as UTF-8. Elsewhere includes the same text, and strings may
    overlap; none reaches from one text into another. All strings are judged on
    the texts as they came. Returns one row per row of `documents`: doc_id,
    n_bytes, n_removed, n_spans (runs of removed bytes) and `kept`, the bytes
    that are left, which may begin or end within a character. A null text counts
    as empty. Rows that repeat, with or without their doc_id, are copies of each
    other and lose all their text if it is as long as a window. `window` must be
    at least 24.
    """
    if window < 3 * GROUP:
        raise ValueError(f"a window must have {3 * GROUP} bytes or more")
    texts = documents.select("doc_id", F.xxhash64(text_or_empty()).alias("text_key"), text_or_empty().cast("binary").alias("bytes"))
    scanned = stored_alone(_scan(texts, window), "stretches")
    names = scanned.select("text_no", "doc_id", "text_key")

    stretches = scanned.select("text_no", F.inline(F.arrays_zip(*FIELDS)), F.lit(False).alias("settled"))
    repeated, rest = _sort(stretches)

    def with_text(lists: DataFrame, how: str) -> DataFrame:
        facts = lists.withColumnsRenamed({"doc_id": "id", "text_key": "key"})
        return texts.join(facts, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_key") == F.col("key")), how)

    open_items = rest.groupBy("text_no").agg(F.collect_list(F.struct("first", "number", "lead", "settled")).alias("open"))
    groups = stored_alone(_groups(with_text(open_items.join(names, "text_no"), "inner"), window), "window-groups")
    more, rest = _sort(groups.withColumn("whole", F.xxhash64("windows")))

    # A window's second digit is its group's head: both hashes must agree.
    single = rest.select("text_no", F.col("first").alias("start"), "head", "settled", F.posexplode("windows").alias("step", "window"))
    single = single.select(
        "text_no", (F.col("start") + F.col("step")).alias("first"), F.lit(1).alias("number"),
        F.col("window").alias("head"), F.col("head").alias("whole"), "settled",
    )
    last, _ = _sort(single)

    runs = repeated.unionByName(more).unionByName(last).join(names, "text_no")
    runs = runs.groupBy("doc_id", "text_key").agg(F.collect_list(F.struct("first", "number")).alias("repeated"))
    return _cut(with_text(stored_alone(runs, "repeated-runs"), "left"), window)
