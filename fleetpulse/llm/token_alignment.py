"""Alignment of two tokenizers over the same texts.

Both cut a text's bytes into tokens. A token overlaps the other side's token that
covers its first byte, and those that begin inside it; so an as-of merge on start
positions, once in each direction, finds all overlaps. Where tokens of both end
together, everything up to there forms a group.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.llm.segments import Runs, parts, upto
from fleetpulse.llm.storage import stored_alone
from fleetpulse.operators.skew import look_up

#: Text aligned at a time; its tokens take some 200 times as much memory.
BYTES_AT_ONCE = 300_000
#: A pair of ids is a * SHIFT + b.
SHIFT = 1 << 32
#: Id pairs that may be sent to all tasks, at about 50 bytes each.
MOST_SENT = 4_000_000
#: How byte-level files split text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _runs(values: list[bytes]) -> Runs:
    found = Runs(np.uint8)
    found.add(np.frombuffer(b"".join(values), np.uint8), np.array([len(v) for v in values]))
    return found


class ByteLevelSide:
    """Ids of a byte-level BPE file of the `tokenizers` library.

    Its vocabulary is handed to `tiktoken`, which gives the same ids in a fifth
    of the time if the ids follow the order of the merges.
    """

    def __init__(self, tokenizer_file: str):
        from tiktoken import Encoding

        with open(tokenizer_file, encoding="utf-8") as file:
            model = json.load(file)["model"]
        # Bytes that aren't printable Latin-1 characters are written as U+0100 and on.
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in plain]
        byte_of = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}
        merged = ["".join(m.split(" ") if isinstance(m, str) else m) for m in model["merges"]]
        order = [model["vocab"][m] for m in merged]
        if order != sorted(order):
            raise ValueError("the ids of this file do not follow the order of its merges")
        tokens = [name for name in model["vocab"] if len(name) == 1] + merged
        ranks = {bytes(byte_of[c] for c in name): model["vocab"][name] for name in tokens}
        self.encoding = Encoding("byte-level", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        names = dict(zip(ranks.values(), ranks, strict=True))
        self.size = max(names) + 1
        self.bytes = _runs([names.get(i, b"") for i in range(self.size)])

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = [self.encoding.encode_to_numpy(t, disallowed_special=()) for t in texts]
        return np.concatenate(found).astype(np.int64), np.cumsum([len(ids) for ids in found])


class PieceSide:
    """Ids of a SentencePiece file, which puts a space before each text itself."""

    def __init__(self, model_file: str):
        from sentencepiece import SentencePieceProcessor

        self.pieces = SentencePieceProcessor(model_file=model_file)
        self.size = self.pieces.get_piece_size()
        names = [self.pieces.id_to_piece(i) for i in range(self.size)]
        self.bytes = _runs(
            [bytes([int(n[3:5], 16)]) if self.pieces.is_byte(i) else n.replace("▁", " ").encode() for i, n in enumerate(names)]
        )

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = self.pieces.encode([t[1:] for t in texts], num_threads=1)
        ends = np.cumsum([len(ids) for ids in found])
        return np.fromiter(chain.from_iterable(found), np.int64, int(ends[-1]) if len(ends) else 0), ends


class Tokens:
    """One side's tokens of a batch of texts: ids, documents and byte ranges."""

    def __init__(self, side: ByteLevelSide | PieceSide, texts: list[str]):
        self.ids, ends = side.encode(texts)
        self.docs = np.repeat(np.arange(len(texts)), np.diff(ends, prepend=0))
        raw, self.ends = side.bytes.take(self.ids)
        cuts, data = upto(self.ends, ends).tolist(), raw.tobytes()
        #: Whether a text's tokens spell it.
        self.exact = np.array([data[a:b] == t.encode() for a, b, t in zip([0, *cuts], cuts, texts, strict=False)], bool)

    def keep(self, texts: np.ndarray) -> None:
        """Drop the tokens of all other texts."""
        kept = texts[self.docs]
        lengths = np.diff(self.ends, prepend=0)[kept]
        self.ids, self.docs, self.ends = self.ids[kept], self.docs[kept], np.cumsum(lengths)
        self.starts = self.ends - lengths


def overlaps(a: Tokens, b: Tokens) -> tuple[np.ndarray, np.ndarray]:
    """Places of all pairs of tokens whose byte ranges overlap."""
    left = pd.DataFrame({"start": a.starts, "doc": a.docs, "a": np.arange(len(a.ids))})
    right = pd.DataFrame({"start": b.starts, "doc": b.docs, "b": np.arange(len(b.ids))})
    covering = pd.merge_asof(left, right, on="start", by="doc")
    # Tokens that start together are a pair already.
    right = right[~np.isin(b.starts, a.starts)]
    inside = pd.merge_asof(right, left, on="start", by="doc")
    return np.concatenate([covering["a"], inside["a"]]), np.concatenate([covering["b"], inside["b"]])


class GroupWriter:
    """Writes groups of ids as text: `a1,a2|b1;a3|b2,b3`."""

    def __init__(self, size: int):
        self.size = size
        self.written = _runs([f"{i}{mark}".encode() for mark in ",|;" for i in range(size)])

    def write(self, a: Tokens, b: Tokens, count: int) -> tuple[np.ndarray, list[bytes]]:
        """The number of groups of each text, and the groups."""
        ends = np.intersect1d(a.ends, b.ends, assume_unique=True)
        last = [np.isin(side.ends, ends, assume_unique=True) for side in (a, b)]
        # Tokens of both sides in the order in which they are written.
        groups = [np.searchsorted(ends, side.ends) for side in (a, b)]
        order = np.argsort(np.concatenate([2 * groups[0], 2 * groups[1] + 1]), kind="stable")
        marks = np.concatenate([np.where(last[0], 1, 0), np.where(last[1], 2, 0)])
        raw, sums = self.written.take((np.concatenate([a.ids, b.ids]) + marks * self.size)[order])
        tokens = np.cumsum(np.bincount(a.docs, minlength=count) + np.bincount(b.docs, minlength=count))
        cuts, data = upto(sums, tokens).tolist(), raw.tobytes()
        found = [data[x : max(x, y - 1)] for x, y in zip([0, *cuts], cuts, strict=False)]
        return np.bincount(a.docs[last[0]], minlength=count), found


def align_tokens(documents: DataFrame, byte_level_file: str, piece_file: str) -> DataFrame:
    """Encode every whole text with both files and align the tokens.

    Side A is a byte-level BPE file of the `tokenizers` library, applied to the
    text after a space; side B a SentencePiece file, which adds that space itself.
    Strings of special tokens in a text are text like any other.

    Returns per row: doc_id, n_a and n_b (tokens), n_groups, n_links (pairs of
    tokens that overlap), groups (`a1,a2|b1;a3|b2,b3`: the ids of A and B up to
    each place where both end a token), pairs (each linked pair of ids once, as
    a * 2^32 + b) and times (how often it is linked). Null and empty texts have no
    tokens, nor have texts that the tokens of either side don't spell exactly.
    Rows that repeat are aligned each; other columns are ignored.
    """

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sides = ByteLevelSide(byte_level_file), PieceSide(piece_file)
        writer = GroupWriter(max(s.size for s in sides))
        for batch in batches:
            for part, texts in parts(batch.column("text"), BYTES_AT_ONCE):
                texts, count = [" " + t if t else "" for t in texts], len(texts)
                a, b = (Tokens(side, texts) for side in sides)
                both = a.exact & b.exact
                a.keep(both)
                b.keep(both)
                left, right = overlaps(a, b)
                docs, pairs = a.docs[left], a.ids[left] * SHIFT + b.ids[right]
                order = np.lexsort((pairs, docs))
                docs, pairs = docs[order], pairs[order]
                new = np.flatnonzero((np.diff(docs, prepend=-1) != 0) | (np.diff(pairs, prepend=-1) != 0))
                offsets = np.searchsorted(docs[new], np.arange(count + 1)).astype(np.int32)
                n_groups, groups = writer.write(a, b, count)
                counts = [np.bincount(a.docs, minlength=count), np.bincount(b.docs, minlength=count), n_groups]
                lists = [pairs[new], np.diff(new, append=len(docs)).astype(np.int32)]
                yield pa.record_batch(
                    [
                        batch.column("doc_id")[part],
                        *map(pa.array, [*counts, np.bincount(docs, minlength=count)]),
                        pa.array(groups, pa.binary()).cast(pa.string()),
                        *[pa.ListArray.from_arrays(offsets, pa.array(x)) for x in lists],
                    ],
                    ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "pairs", "times"],
                )

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        align,
        f"doc_id {kind}, n_a long, n_b long, n_groups long, n_links long, groups string, pairs array<long>, times array<int>",
    )


def pair_counts(aligned: DataFrame) -> DataFrame:
    """(pair, count, is_best): in how many rows each id pair is linked, and
    whether no other pair of its A id has more."""
    counts = aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count(F.lit(1)).alias("count"))
    counts = stored_alone(counts.withColumn("a", F.shiftright("pair", 32)), "pair-counts")
    best = counts.groupBy("a").agg(F.max("count").alias("best"))
    return counts.join(best, "a").select("pair", "count", (F.col("count") == F.col("best")).alias("is_best"))


def rate_links(aligned: DataFrame, most_sent: int = MOST_SENT) -> DataFrame:
    """Add to aligned rows how common their links are in the whole corpus.

    n_best counts the links whose pair is the most common one of its A id, ties
    included; count_sum adds up the number of rows that hold each link's pair.
    `pairs` and `times` are dropped. The counts go to all tasks if there are at
    most `most_sent` pairs, and are joined by shuffling otherwise.
    """
    rows = stored_alone(aligned.withColumn("row", F.monotonically_increasing_id()), "aligned")
    counts = stored_alone(pair_counts(rows), "rated-pairs")
    links = rows.select("row", F.inline(F.arrays_zip("pairs", "times"))).withColumnRenamed("pairs", "pair")
    small = counts.count() <= most_sent
    rated = links.join(F.broadcast(counts), "pair") if small else look_up(links, counts, ["pair"])
    sums = rated.groupBy("row").agg(
        F.sum(F.when(F.col("is_best"), F.col("times")).otherwise(0)).alias("n_best"),
        F.sum(F.col("times") * F.col("count")).alias("count_sum"),
    )
    zero = F.lit(0).cast("long")
    return rows.drop("pairs", "times").join(sums, "row", "left").drop("row").withColumns(
        {"n_best": F.coalesce("n_best", zero), "count_sum": F.coalesce("count_sum", zero)}
    )
