"""Removal of long word sequences that occur more than once in a corpus.

Works on suffixes: the words from any position on. Suffixes are split by a
prefix, a run of a few words, and only prefixes that occur twice can lead to a
longer repeat. To keep this cheap, the prefix of a window is its least run of
words by hash, which all copies of the window agree on, so that only about
one run in fourteen is counted. Windows below repeated prefixes are then told
apart by a 64-bit fingerprint of all their words; a fingerprint with two
occurrences is a node of the suffix tree as deep as the window, and
neighbouring windows add up to the maximal repeats.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetpulse.llm.segments import by_size
from fleetpulse.llm.storage import stored
from fleetpulse.llm.text import text_key, text_or_empty
from fleetpulse.operators.skew import one_row_per_salt, salt, salts_seen

WINDOW_WORDS = 35
PREFIX_WORDS = 8
FACTOR = 0x9E3779B97F4A7C15
INVERSE = pow(FACTOR, -1, 1 << 64)
IS_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_VALUES = _mixed(np.arange(1, 257, dtype=np.uint64))


def _powers(base: int, count: int) -> np.ndarray:
    out = np.full(count, base, np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


def _range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of ranges of `values` that do not depend on where they lie."""
    sums = np.concatenate([[np.uint64(0)], np.cumsum(values * _powers(FACTOR, len(values)), dtype=np.uint64)])
    return _mixed((sums[ends] - sums[starts]) * _powers(INVERSE, len(values) + 1)[starts])


def _sliding(choose: Callable, values: np.ndarray, width: int) -> np.ndarray:
    """The least or greatest of each `width` consecutive values."""
    have = 1
    while have < width and len(values):
        step = min(have, width - have)
        values = choose(values[:-step], values[step:])
        have += step
    return values


class Windows:
    """Prefix and fingerprint of every window of a batch of texts."""

    def __init__(self, texts: list[str | None], window: int, prefix: int):
        encoded = [(t or "").encode("utf-8", "replace") for t in texts]
        data = np.frombuffer(b"\n" + b"\n".join(encoded) + b"\n", np.uint8)
        space = IS_SPACE[data]
        starts = np.flatnonzero(space[:-1] & ~space[1:]) + 1
        ends = np.flatnonzero(~space[:-1] & space[1:]) + 1
        words = _range_hashes(BYTE_VALUES[data], starts, ends)
        #: Words up to the end of each text.
        self.ends = np.searchsorted(starts, np.cumsum([len(e) + 1 for e in encoded]), side="right")
        at = np.arange(max(0, len(words) - window + 1))
        inside = at + window <= self.ends[np.minimum(np.searchsorted(self.ends, at, side="right"), len(texts) - 1)]
        runs = np.arange(max(0, len(words) - prefix + 1))
        self.runs = _range_hashes(words, runs, runs + prefix)
        self.width = window - prefix + 1
        self.prefixes = _sliding(np.minimum, self.runs, self.width)[: len(at)]
        self.inside = inside
        self.fingerprints = _range_hashes(words, at, at + window)

    def chosen_runs(self) -> tuple[np.ndarray, np.ndarray]:
        """Every run that is the prefix of a window around it, once for each
        place, and how many there are up to each text's end."""
        if not self.inside.any():
            return np.zeros(0, np.uint64), np.zeros(len(self.ends), np.int64)
        around = np.zeros(len(self.runs) + self.width - 1, np.uint64)
        around[self.width - 1 :][: len(self.prefixes)] = np.where(self.inside, self.prefixes, 0)
        chosen = np.flatnonzero(_sliding(np.maximum, around, self.width) == self.runs)
        return self.runs[chosen], np.searchsorted(chosen, self.ends, side="left")

    def below(self, prefixes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Places in their texts and fingerprints of the windows with one of
        these prefixes, and how many there are up to each text's end."""
        at = np.flatnonzero(self.inside & np.isin(self.prefixes, prefixes))
        ends = np.searchsorted(at, self.ends, side="left")
        text_starts = np.concatenate([[0], self.ends[:-1]])
        return at - np.repeat(text_starts, np.diff(ends, prepend=0)), self.fingerprints[at], ends


def _lists(values: np.ndarray, ends: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(np.concatenate([[0], ends]).astype(np.int32), pa.array(values))


def _scan(documents: DataFrame, window: int, prefix: int) -> DataFrame:
    """Per row: the key of its text and the prefixes of its windows."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for rows in by_size(texts):
                found = Windows(texts[rows], window, prefix)
                runs, ends = found.chosen_runs()
                yield pa.record_batch(
                    {
                        "doc_id": batch.column("doc_id")[rows],
                        "key": batch.column("key")[rows],
                        "prefixes": _lists(runs.view(np.int64), ends),
                    }
                )

    kind = documents.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, key binary, prefixes array<long>"
    return documents.select("doc_id", text_key(text_or_empty()).alias("key"), "text").mapInArrow(scan, schema)


def _windows_below(texts: DataFrame, window: int, prefix: int) -> DataFrame:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for rows in by_size(texts):
                # A repeated prefix is one for all texts, so they share a set.
                wanted = np.unique(batch.column("prefixes")[rows].flatten().to_numpy()).view(np.uint64)
                at, prints, ends = Windows(texts[rows], window, prefix).below(wanted)
                yield pa.record_batch(
                    [batch.column("text_no")[rows], _lists(at.astype(np.int32), ends), _lists(prints.view(np.int64), ends)],
                    ["text_no", "at", "print"],
                )

    return texts.select("text_no", "text", "prefixes").mapInArrow(
        find, "text_no long, at array<int>, print array<long>"
    )


def _covered_ranges(places: DataFrame, window: int) -> DataFrame:
    """Join the windows at `starts` to ranges of words: their first words and
    the words after their last ones."""

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first, after = [], []
            for starts in batch.column("starts"):
                at = np.sort(starts.values.to_numpy())
                gaps = np.flatnonzero(np.diff(at) > window)
                first.append(at[np.concatenate([[0], gaps + 1])])
                after.append(at[np.concatenate([gaps, [len(at) - 1]])] + window)
            lists = pa.list_(pa.int32())
            yield pa.record_batch([batch.column("text_no"), pa.array(first, lists), pa.array(after, lists)], ["text_no", "first", "after"])

    return places.select("text_no", "starts").mapInArrow(join, "text_no long, first array<int>, after array<int>")


def without_ranges(text: str, first: list[int], after: list[int]) -> tuple[str, int, int]:
    """The text without these ranges of words, its number of words, and how
    many are removed. White space after a word goes or stays with it."""
    data = text.encode("utf-8", "replace")
    space = IS_SPACE[np.frombuffer(b"\n" + data, np.uint8)]
    starts = np.flatnonzero(space[:-1] & ~space[1:])
    if not first:
        return text, len(starts), 0
    places = [*starts.tolist(), len(data)]
    kept = [data[places[a] : places[b]] for a, b in zip([0, *after], [*first, len(starts)], strict=True)]
    return b"".join(kept).decode("utf-8"), len(starts), sum(after) - sum(first)


def _cut(rows: DataFrame, window: int) -> DataFrame:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for part in by_size(texts):
                found = []
                columns = (batch.column(c)[part].to_pylist() for c in ("copied", "first", "after"))
                for text, copied, first, after in zip(texts[part], *columns, strict=True):
                    kept, n_words, n_removed = without_ranges(text or "", first or [], after or [])
                    if copied and n_words >= window:
                        kept, n_removed = "", n_words
                    found.append((n_words, n_removed, None if text is None else kept))
                n_words, n_removed, kept = zip(*found, strict=True)
                yield pa.record_batch(
                    [batch.column("doc_id")[part], pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(kept, pa.string())],
                    ["doc_id", "n_words", "n_removed", "text"],
                )

    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(cut, f"doc_id {kind}, n_words long, n_removed long, text string")


def remove_repeated_spans(documents: DataFrame, window: int = WINDOW_WORDS, prefix: int = PREFIX_WORDS) -> DataFrame:
    """Remove every word inside a window of words that occurs elsewhere too.

    A window is `window` consecutive words of one text, unchanged; words are
    separated by ASCII white space. Elsewhere includes the same text. Returns
    one row per row of `documents`: doc_id, n_words, n_removed and text, which
    is what is left of it. Null texts have no words and stay null. Copies of a
    text are examined once; if it is as long as a window, all of it goes.
    """
    rows = stored(_scan(documents, window, prefix), "word-rows")
    texts = stored(
        rows.withColumn("salt", salt("doc_id"))
        .groupBy("key")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min("doc_id").alias("doc_id"),
            F.first("prefixes").alias("prefixes"),
            salts_seen().alias("salts"),
        )
        .withColumn("text_no", F.monotonically_increasing_id()),
        "distinct-texts",
    )

    # Prefixes that occur twice, and the texts that have them.
    places = texts.select("text_no", F.explode("prefixes").alias("prefix")).withColumn("salt", salt("text_no"))
    twice = places.groupBy("prefix").agg(F.count(F.lit(1)).alias("n"), salts_seen().alias("salts")).filter("n > 1")
    suspects = (
        places.join(one_row_per_salt(twice.drop("n")), ["prefix", "salt"])
        .groupBy("text_no")
        .agg(F.collect_set("prefix").alias("prefixes"))
        .join(texts.select("text_no", "key", F.col("doc_id").alias("first_id")), "text_no")
    )
    # One document stands for all copies of a text.
    text = documents.select("doc_id", text_key(text_or_empty()).alias("text_key"), text_or_empty().alias("text"))
    same = F.col("doc_id").eqNullSafe(F.col("first_id")) & (F.col("text_key") == F.col("key"))
    suspects = stored(
        text.join(suspects, same).select("text_no", "key", "prefixes", "text").dropDuplicates(["text_no"]),
        "suspect-texts",
    )

    # Windows that occur twice, and their places.
    windows = stored(_windows_below(suspects, window, prefix), "windows")
    windows = windows.select("text_no", F.explode(F.arrays_zip("at", "print")).alias("w")).select(
        "text_no", "w.at", "w.print", salt("text_no").alias("salt")
    )
    twice = windows.groupBy("print").agg(F.count(F.lit(1)).alias("n"), salts_seen().alias("salts")).filter("n > 1")
    covered = (
        windows.join(one_row_per_salt(twice.drop("n")), ["print", "salt"])
        .groupBy("text_no")
        .agg(F.collect_list("at").alias("starts"))
    )
    ranges = _covered_ranges(covered, window).join(suspects.select("text_no", "key"), "text_no").drop("text_no")

    # Only texts that may lose words are looked up, each by all its copies.
    copied = F.col("copies") > 1
    found = texts.select("key", copied.alias("copied"), "salts").join(ranges, "key", "left")
    found = one_row_per_salt(found.filter("copied OR first IS NOT NULL"))
    whole = documents.select("doc_id", "text", text_key(text_or_empty()).alias("key"), salt("doc_id").alias("salt"))
    return _cut(whole.join(found, ["key", "salt"], "left").select("doc_id", "text", "copied", "first", "after"), window)


def kept_words_digest(text: str = "text") -> Column:
    """SHA-256 of the words of a text, joined by single spaces."""
    return F.sha2(F.trim(F.regexp_replace(text_or_empty(text), r"[ \t\n\x0B\f\r]+", " ")), 256)
