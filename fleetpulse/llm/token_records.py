"""Token-ID files: length-delimited binary records with an offset index.

A file is a row of records, each of them

    length    8 bytes, unsigned little-endian: the bytes of data
    checksum  4 bytes: masked CRC-32C of the length field
    data      the token ids, as unsigned little-endian 16- or 32-bit integers
    checksum  4 bytes: masked CRC-32C of the data

which is the framing that record readers of training frameworks understand.
The index, a Parquet table beside the files, says where each document's
record lies, so records can be read in any order.
"""

from __future__ import annotations

import os
import uuid
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fleetpulse.llm.segments import Runs, SegmentMemo, by_size, upto
from fleetpulse.llm.storage import new_folder

MASK = 0xA282EAD8
POLYNOMIAL = 0x82F63B78  # CRC-32C (Castagnoli), bits reversed
BLOCK = 256
HEADER, FOOTER = 12, 4


def _byte_table() -> np.ndarray:
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, (table >> 1) ^ np.uint32(POLYNOMIAL), table >> 1)
    return table


BYTE = _byte_table()


def _after_zeros(count: int) -> np.ndarray:
    """What `count` zero bytes make of each byte of a checksum, by its place."""
    state = np.arange(256, dtype=np.uint32)[None, :] << (8 * np.arange(4, dtype=np.uint32))[:, None]
    for _ in range(count):
        state = BYTE[state & 255] ^ (state >> 8)
    return state


SKIP_BLOCK = _after_zeros(BLOCK)


def crc32c(data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """CRC-32C of many byte strings, stored one after the other, at once.

    The strings are padded with zeros in front to whole blocks, which leaves a
    checksum that starts from zero as it is. Starting from ones, as the
    standard asks, equals inverting the first four bytes; shorter strings are
    summed byte by byte.
    """
    lengths = np.diff(ends, prepend=0)
    blocks = (lengths + BLOCK - 1) // BLOCK
    last_block = np.cumsum(blocks)
    padded = np.zeros(int(last_block[-1]) * BLOCK if len(ends) else 0, np.uint8)
    shift = last_block * BLOCK - ends
    padded[np.arange(len(data)) + np.repeat(shift, lengths)] = data
    begin = last_block * BLOCK - lengths
    for i in range(4):
        padded[begin[lengths > i] + i] ^= 255
    rows = padded.reshape(-1, BLOCK).T.copy()
    sums = np.zeros(rows.shape[1], np.uint32)
    for column in rows:
        sums = BYTE[(sums ^ column) & 255] ^ (sums >> 8)
    total = np.zeros(len(ends), np.uint32)
    order = np.argsort(-blocks, kind="stable")
    first = (last_block - blocks)[order]
    for i in range(int(blocks.max(initial=0))):
        live = np.searchsorted(-blocks[order], -i, side="left")
        s = total[order[:live]]
        s = SKIP_BLOCK[0][s & 255] ^ SKIP_BLOCK[1][(s >> 8) & 255] ^ SKIP_BLOCK[2][(s >> 16) & 255] ^ SKIP_BLOCK[3][s >> 24]
        total[order[:live]] = s ^ sums[first[:live] + i]
    for i in np.flatnonzero(lengths < 4).tolist():
        state = np.uint32(0xFFFFFFFF)
        for b in data[ends[i] - lengths[i] : ends[i]]:
            state = BYTE[(state ^ b) & 255] ^ (state >> 8)
        total[i] = state
    return total ^ np.uint32(0xFFFFFFFF)


def masked(sums: np.ndarray) -> np.ndarray:
    """Checksums of data that holds checksums are weak; the mask avoids them."""
    return ((sums >> 15) | (sums << 17)) + np.uint32(MASK)


def frame(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Frame byte strings as records; returns the bytes and each record's end."""
    lengths = np.diff(ends, prepend=0)
    stops = ends + (HEADER + FOOTER) * np.arange(1, len(ends) + 1)
    out = np.zeros(int(stops[-1]) if len(ends) else 0, np.uint8)
    heads = lengths.astype("<u8").view(np.uint8).reshape(-1, 8)
    head_sums = masked(crc32c(heads.reshape(-1), 8 * np.arange(1, len(ends) + 1)))
    begins = stops - lengths - HEADER - FOOTER
    out[begins[:, None] + np.arange(8)] = heads
    out[begins[:, None] + np.arange(8, 12)] = head_sums.astype("<u4").view(np.uint8).reshape(-1, 4)
    out[np.arange(len(data)) + np.repeat(begins + HEADER - (ends - lengths), lengths)] = data
    data_sums = masked(crc32c(data, ends))
    out[stops[:, None] + np.arange(-4, 0)] = data_sums.astype("<u4").view(np.uint8).reshape(-1, 4)
    return out, stops


def unframe(raw: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> list[np.ndarray]:
    """The data of records that lie at these places, with all checksums checked."""
    heads = raw[starts[:, None] + np.arange(HEADER)]
    lengths = heads[:, :8].copy().view("<u8").ravel().astype(np.int64)
    if not np.array_equal(lengths, stops - starts - HEADER - FOOTER):
        raise ValueError("a record's length does not agree with the index")
    data = [raw[a + HEADER : b - FOOTER] for a, b in zip(starts.tolist(), stops.tolist(), strict=True)]
    wanted = raw[stops[:, None] + np.arange(-4, 0)].copy().view("<u4").ravel()
    found = masked(crc32c(np.concatenate(data) if data else raw[:0], np.cumsum(lengths)))
    head_sums = masked(crc32c(heads[:, :8].reshape(-1), 8 * np.arange(1, len(starts) + 1)))
    if not np.array_equal(wanted, found) or not np.array_equal(head_sums, heads[:, 8:].copy().view("<u4").ravel()):
        raise ValueError("a record's checksum is wrong")
    return data


class TextEncoder:
    """Encodes texts with a byte-level `tokenizers` file, word by word."""

    def __init__(self, tokenizer_file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        # A character of a byte-level token stands for one byte of text.
        names = map(self.tokenizer.id_to_token, range(self.tokenizer.get_vocab_size()))
        self.width = np.fromiter((len(n or "") for n in names), np.int64)
        self.tokens = Runs(np.uint32)
        self.memo = SegmentMemo(self._learn, self.tokens.clear)

    def _tokens(self, texts: list[str]) -> np.ndarray:
        found = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        return np.fromiter(chain.from_iterable(found), np.uint32, sum(map(len, found)))

    def _learn(self, segments: list[str]) -> None:
        # Segments that start with white space and end without it are encoded
        # joined, as there are borders between them; this saves much time.
        apart = np.fromiter((not s[:1].isspace() or s[-1].isspace() for s in segments), bool, len(segments))
        order = np.argsort(apart, kind="stable")
        ordered = [segments[i] for i in order.tolist()]
        together = len(ordered) - int(apart.sum())
        joined = ["".join(ordered[i : min(i + 1000, together)]) for i in range(0, together, 1000)]
        ids = self._tokens(joined + ordered[together:])
        ends = np.cumsum([len(s.encode("utf-8", "replace")) for s in ordered])
        counts = np.diff(np.searchsorted(np.cumsum(self.width[ids]), ends, side="right"), prepend=0)
        found = Runs(np.uint32)
        found.add(ids, counts)
        back = np.argsort(order)
        ids, ends = found.take(back)
        self.tokens.add(ids, np.diff(ends, prepend=0))

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """All texts' ids in a row, and where each text's end."""
        segments, ends = self.memo.segments(texts)
        ids, sums = self.tokens.take(segments)
        return ids, upto(sums, ends)


def _filesystem(folder: str) -> tuple[pa.fs.FileSystem, str]:
    return pa.fs.FileSystem.from_uri("file://" + folder.removeprefix("file:") if folder.startswith("file:/") and not folder.startswith("file://") else folder)


def write_records(documents: DataFrame, folder: str, tokenizer_file: str, end_id: int = 0, bits: int = 16) -> DataFrame:
    """Encode texts and write them as record files in ascending doc_id order.

    `folder` must be reachable from all executors. Every document's ids end
    with `end_id`; null text counts as empty. `bits` is the width of an id.
    Returns the index (part, file, doc_id, first_token within the part,
    n_tokens, start, stop). Null doc_ids come first; rows that share a doc_id
    each get a record. A repeated task writes a file of its own, and the index
    names only those of the tasks that counted.
    """
    dtype = {16: "<u2", 32: "<u4"}[bits]

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder(tokenizer_file)
        files, root = _filesystem(folder)
        part = TaskContext.get().partitionId()
        name = f"ids-{part:06d}-{uuid.uuid4().hex}.rec"
        offset = tokens = 0
        with files.open_output_stream(f"{root}/{name}") as out:
            for batch in batches:
                texts = batch.column("text").to_pylist()
                for rows in by_size(texts):
                    ids, ends = encoder.encode(texts[rows])
                    if len(ids) and int(ids.max()) >> bits or end_id >> bits:
                        raise ValueError(f"an id needs more than {bits} bits")
                    ids = np.insert(ids, ends, end_id).astype(dtype)
                    ends = ends + np.arange(1, len(ends) + 1)
                    records, stops = frame(ids.view(np.uint8), ends * (bits // 8))
                    out.write(records.tobytes())
                    counts = np.diff(ends, prepend=0)
                    yield pa.record_batch(
                        {
                            "part": pa.array(np.full(len(ends), part, np.int32)),
                            "file": pa.array([name] * len(ends), pa.string()),
                            "doc_id": batch.column("doc_id")[rows],
                            "first_token": pa.array(tokens + ends - counts),
                            "n_tokens": pa.array(counts),
                            "start": pa.array(offset + np.concatenate([[0], stops[:-1]])),
                            "stop": pa.array(offset + stops),
                        }
                    )
                    offset, tokens = offset + len(records), tokens + int(ends[-1])

    spark = documents.sparkSession
    kind = documents.schema["doc_id"].dataType.simpleString()
    files, root = _filesystem(folder)
    files.create_dir(root, recursive=True)
    schema = f"part int, file string, doc_id {kind}, first_token long, n_tokens long, start long, stop long"
    ordered = documents.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(write, schema).write.parquet(f"{folder}/index")
    return spark.read.schema(schema).parquet(f"{folder}/index")


def read_records(index: DataFrame, folder: str, bits: int = 16, at_once: int = 16 << 20) -> DataFrame:
    """Read the records an index names and return it with ids_crc32 added.

    ids_crc32 is the unsigned CRC-32 of the ids as 32-bit little-endian
    integers. Any part of an index will do. Stretches of a file that are read
    in order are fetched `at_once` bytes at a time. Wrong checksums fail.
    """
    dtype = {16: "<u2", 32: "<u4"}[bits]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = _filesystem(folder)
        for batch in batches:
            names = batch.column("file").to_numpy(zero_copy_only=False)
            starts, stops = batch.column("start").to_numpy(), batch.column("stop").to_numpy()
            sums = np.zeros(len(names), np.int64)
            at = 0
            while at < len(names):
                end = at + 1
                while end < len(names) and names[end] == names[at] and starts[end] == stops[end - 1] and stops[end] - starts[at] <= at_once:
                    end += 1
                with files.open_input_file(f"{root}/{names[at]}") as file:
                    raw = np.frombuffer(file.read_at(int(stops[end - 1] - starts[at]), int(starts[at])), np.uint8)
                data = unframe(raw, starts[at:end] - starts[at], stops[at:end] - starts[at])
                sums[at:end] = [zlib.crc32(d.tobytes() if bits == 32 else np.frombuffer(d.tobytes(), dtype).astype("<u4").tobytes()) for d in data]
                at = end
            yield batch.append_column("ids_crc32", pa.array(sums))

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in index.schema)
    tasks = int(index.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        index.repartition(tasks, "file")
        .sortWithinPartitions("file", "start")
        .mapInArrow(read, f"{schema}, ids_crc32 long")
    )


def token_record_digests(documents: DataFrame, tokenizer_file: str) -> DataFrame:
    """Write all documents as record files, read them back and digest them.

    Returns one row per row of `documents`: doc_id, start (ids of all
    documents before it), n_tokens (with the end id), ids_crc32. No documents
    give no rows; other columns are ignored.
    """
    folder = new_folder(documents.sparkSession, "token-records")
    index = write_records(documents, folder, tokenizer_file)
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per file, not per document: the window stays small.
    parts = index.groupBy("part").agg(F.sum("n_tokens").alias("tokens"))
    parts = parts.select("part", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("before"))
    return (
        read_records(index, folder)
        .join(parts, "part")
        .select("doc_id", (F.col("before") + F.col("first_token")).alias("start"), "n_tokens", "ids_crc32")
    )
