"""SentencePiece encoding and decoding in batches of numpy arrays.

Words of equal length are split together: their substrings' hashes are looked
up among the sorted hashes of all pieces, one length at a time, and a Viterbi
pass moves through all words at once, one character after the other, storing
for each the length of the best last piece.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from fleetpulse.llm.pieces import SPACE, WHITE, Vocabulary, read_vocabulary
from fleetpulse.llm.segments import Runs, SegmentMemo, parts, upto

FACTOR = 0x9E3779B97F4A7C15
INVERSE = pow(FACTOR, -1, 1 << 64)
CELLS = 200_000
#: Distinct words an encoder remembers, and bytes of text it takes at a time; both
#: bound a task's memory.
REMEMBERED = 150_000
BYTES_AT_ONCE = 500_000
#: Tokens; their bytes take some 30 times their size while they are gathered.
DECODED_AT_ONCE = 400_000


def _powers(base: int, count: int) -> np.ndarray:
    out = np.full(count, base, np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


def _scattered(characters: np.ndarray) -> np.ndarray:
    x = (characters.astype(np.uint64) + np.uint64(1)) * np.uint64(0xBF58476D1CE4E5B9)
    return (x ^ (x >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)


class SubstringHashes:
    """Hashes of substrings of equally long words, from running sums."""

    def __init__(self, characters: np.ndarray):
        n = characters.shape[1]
        sums = np.cumsum(_scattered(characters) * _powers(FACTOR, n), axis=1, dtype=np.uint64)
        self.sums = np.concatenate([np.zeros((len(characters), 1), np.uint64), sums], axis=1)
        self.back = _powers(INVERSE, n)

    def of_length(self, length: int) -> np.ndarray:
        found = (self.sums[:, length:] - self.sums[:, :-length]) * self.back[: self.sums.shape[1] - length]
        return found ^ (found >> np.uint64(31))


def _characters(words: list[str]) -> np.ndarray:
    """Code points of equally long words, one row each."""
    return np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32).reshape(len(words), -1)


class PieceEncoder:
    def __init__(self, vocabulary: Vocabulary):
        by_length: dict[int, list[int]] = {}
        for i, piece in enumerate(vocabulary.pieces):
            by_length.setdefault(len(piece), []).append(i)
        #: For each length: sorted hashes of its pieces, their scores and ids.
        self.tables = {}
        for length, members in by_length.items():
            keys = SubstringHashes(_characters([vocabulary.pieces[i] for i in members])).of_length(length)[:, 0]
            order = np.argsort(keys)
            if (keys[order][1:] == keys[order][:-1]).any():
                raise ValueError("two pieces share a hash")
            members = np.array(members)[order]
            self.tables[length] = keys[order], vocabulary.scores[members], vocabulary.ids[members]
        self.unknown_score, self.byte_ids = vocabulary.unknown_score, vocabulary.byte_ids
        self.tokens = Runs(np.int32)
        self.memo = SegmentMemo(self._learn, self.tokens.clear, white=WHITE, prefix=" ", limit=REMEMBERED)

    def _split(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of equally long words in a row, and how many each has.

        A character without a piece gives minus its code point, less one.
        """
        characters = _characters(words)
        m, n = characters.shape
        hashes = SubstringHashes(characters)
        lengths = sorted((k for k in self.tables if k <= n), reverse=True)
        scores, ids = {}, {}
        for k in lengths:
            keys, values, names = self.tables[k]
            wanted = hashes.of_length(k)
            at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
            known = keys[at] == wanted
            scores[k] = np.where(known, values[at], -np.inf)
            ids[k] = np.where(known, names[at], 0)
        lone = np.isneginf(scores[1])
        scores[1] = np.where(lone, self.unknown_score, scores[1])
        ids[1] = np.where(lone, -characters.astype(np.int64) - 1, ids[1])
        best, back, rows = np.zeros((n + 1, m)), np.zeros((n + 1, m), np.int64), np.arange(m)
        for end in range(1, n + 1):
            # Longest first: the first of equal scores wins.
            fitting = [k for k in lengths if k <= end]
            ways = np.stack([best[end - k] + scores[k][:, end - k] for k in fitting])
            choice = ways.argmax(axis=0)
            best[end], back[end] = ways[choice, rows], np.array(fitting)[choice]
        taken = np.zeros((m, n), np.int64)
        is_end = np.zeros((m, n), bool)
        at = np.full(m, n)
        while len(rows):
            last = back[at, rows]
            for k in np.unique(last).tolist():
                here = last == k
                taken[rows[here], at[here] - 1] = ids[k][rows[here], at[here] - k]
            is_end[rows, at - 1] = True
            at = at - last
            rows, at = rows[at > 0], at[at > 0]
        return taken[is_end], is_end.sum(axis=1)

    def _with_bytes(self, ids: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Replace characters without a piece by the pieces of their bytes."""
        unknown = np.flatnonzero(ids < 0)
        if not len(unknown):
            return ids, counts
        spelled = {x: chr(-x - 1).encode("utf-8", "replace") for x in np.unique(ids[unknown]).tolist()}
        sizes = np.ones(len(ids), np.int64)
        sizes[unknown] = [len(spelled[x]) for x in ids[unknown].tolist()]
        out = np.repeat(ids, sizes)
        out[out < 0] = self.byte_ids[np.frombuffer(b"".join(spelled[x] for x in ids[unknown].tolist()), np.uint8)]
        return out, np.diff(upto(np.cumsum(sizes), np.cumsum(counts)), prepend=0)

    def _learn(self, segments: list[str]) -> None:
        lengths = np.fromiter(map(len, segments), np.int64, len(segments))
        order = np.argsort(lengths, kind="stable")
        sorted_lengths, found, at = lengths[order], Runs(np.int32), 0
        while at < len(order):
            n = int(sorted_lengths[at])
            end = min(int(np.searchsorted(sorted_lengths, n, side="right")), at + max(1, CELLS // max(n, 1)))
            words = [segments[i].replace(" ", SPACE) for i in order[at:end].tolist()]
            found.add(*self._with_bytes(*self._split(words)) if n else (np.zeros(0), np.zeros(end - at, np.int64)))
            at = end
        ids, ends = found.take(np.argsort(order))
        self.tokens.add(ids, np.diff(ends, prepend=0))

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """All texts' ids in a row, and where each text's end."""
        segments, ends = self.memo.segments(texts)
        ids, sums = self.tokens.take(segments)
        return ids, upto(sums, ends)


class PieceDecoder:
    def __init__(self, vocabulary: Vocabulary):
        self.surfaces = Runs(np.uint8)
        self.surfaces.add(
            np.frombuffer(b"".join(vocabulary.surfaces), np.uint8), np.array([len(s) for s in vocabulary.surfaces])
        )

    def _decode(self, ids: np.ndarray, ends: np.ndarray) -> list[str]:
        raw, sums = self.surfaces.take(ids)
        cuts = upto(sums, ends).tolist()
        data = raw.tobytes()
        # The first byte of a text is the space that encoding put before it.
        return [data[a + 1 : b].decode("utf-8", "replace") for a, b in zip([0, *cuts], cuts, strict=False)]

    def decode(self, ids: np.ndarray, ends: np.ndarray) -> list[str]:
        """The texts of all ids in a row, of which each text's end at `ends`."""
        texts: list[str] = []
        while len(texts) < len(ends):
            first = len(texts)
            begin = int(ends[first - 1]) if first else 0
            last = max(first + 1, int(np.searchsorted(ends, begin + DECODED_AT_ONCE, side="right")))
            texts += self._decode(ids[begin : ends[last - 1]], ends[first:last] - begin)
        return texts


def encode_texts(documents: DataFrame, model_file: str, to: str = "token_ids") -> DataFrame:
    """Add the ids of every row's whole text; null and empty texts have none.

    All other columns stay; one already named `to` is replaced.
    """
    kept = documents.drop(to)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PieceEncoder(read_vocabulary(model_file))
        for batch in batches:
            for rows, texts in parts(batch.column("text"), BYTES_AT_ONCE):
                ids, ends = encoder.encode(texts)
                part = batch.slice(rows.start, rows.stop - rows.start)
                lists = pa.ListArray.from_arrays(np.concatenate([[0], ends]).astype(np.int32), pa.array(ids))
                yield pa.record_batch([*part.columns, lists], [*part.schema.names, to])

    return kept.mapInArrow(encode, T.StructType([*kept.schema, T.StructField(to, T.ArrayType(T.IntegerType()))]))


def decode_tokens(encoded: DataFrame, model_file: str, ids: str = "token_ids", to: str = "decoded") -> DataFrame:
    """Add the text that each row's ids stand for; null ids give empty text."""
    kept = encoded.drop(to)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = PieceDecoder(read_vocabulary(model_file))
        for batch in batches:
            lists = batch.column(ids)
            ends = np.cumsum(lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
            texts = decoder.decode(lists.flatten().to_numpy(zero_copy_only=False), ends)
            yield pa.record_batch([*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, to])

    return kept.mapInArrow(decode, T.StructType([*kept.schema, T.StructField(to, T.StringType())]))


def encode_and_restore(documents: DataFrame, model_file: str) -> DataFrame:
    """Encode all texts, decode them again and say whether that restored them.

    Returns one row per row of `documents`: doc_id, token_ids, n_tokens,
    restored. A text that holds U+2581 itself comes back with spaces instead.
    """

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = read_vocabulary(model_file)
        encoder, decoder = PieceEncoder(vocabulary), PieceDecoder(vocabulary)
        for batch in batches:
            for rows, texts in parts(batch.column("text"), BYTES_AT_ONCE):
                ids, ends = encoder.encode(texts)
                restored = [a == (b or "") for a, b in zip(decoder.decode(ids, ends), texts, strict=True)]
                lists = pa.ListArray.from_arrays(np.concatenate([[0], ends]).astype(np.int32), pa.array(ids))
                sizes = pa.array(np.diff(ends, prepend=0).astype(np.int32))
                yield pa.record_batch(
                    [batch.column("doc_id")[rows], lists, sizes, pa.array(restored)],
                    ["doc_id", "token_ids", "n_tokens", "restored"],
                )

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        check, f"doc_id {kind}, token_ids array<int>, n_tokens int, restored boolean"
    )
