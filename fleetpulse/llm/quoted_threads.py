"""Conversations from messages that quote each other.

Mail and forum posts repeat what they answer, each line behind a mark (">"),
and what that one answered behind two. Every passage of one quote level, each
of its paragraphs and each of its lines is hashed without marks, case and
spacing, and joined to the last message before that said it; so trimmed quotes and
answers between quoted lines also lead to the message they reply to. Following the replies
gives conversations in reply order, in which no text is repeated.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fleetpulse.llm.storage import stored
from fleetpulse.operators.skew import look_up

MARKS = re.compile(r"(?:>[ \t]?)*")
PARAGRAPH_END = re.compile(r"\n[^\S\n]*\n")


def passages(text: str | None) -> list[tuple[int, str]]:
    """The runs of lines of equal quote level, as (level, text without marks)."""
    lines = []
    for line in (text or "").split("\n"):
        marks = MARKS.match(line).group()
        lines.append((marks.count(">"), line[len(marks) :]))
    runs = [(level, "\n".join(line for _, line in run)) for level, run in groupby(lines, key=lambda x: x[0])]
    return [(level, words) for level, words in runs if words.strip()]


def passage_hash(words: str) -> int:
    """Equal for passages that differ in case and white space only."""
    plain = " ".join(words.casefold().split()).encode("utf-8", "replace")
    return int.from_bytes(hashlib.blake2b(plain, digest_size=8).digest(), "little", signed=True)


def quotable_parts(found: list[tuple[int, str]]) -> list[dict]:
    """What others may quote of these passages, or they of others: the whole,
    its paragraphs and its lines, each once per level with its length."""
    parts = {}
    for level, words in found:
        for part in (words, *PARAGRAPH_END.split(words), *words.split("\n")):
            if part.strip():
                parts[level, passage_hash(part)] = len(part.strip())
    return [{"level": level, "passage": passage, "size": size} for (level, passage), size in parts.items()]


def parse_quotes(messages: DataFrame) -> DataFrame:
    """Replace text by what the message itself says, and add `parts`: what it
    says (level 0) and quotes at every level."""
    kept = messages.drop("parts")

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own, parts = [], []
            for text in batch.column("text").to_pylist():
                found = passages(text)
                own.append(None if text is None else "\n".join(w for level, w in found if not level).strip())
                parts.append(quotable_parts(found))
            kind = pa.list_(pa.struct([("level", pa.int32()), ("passage", pa.int64()), ("size", pa.int32())]))
            columns = dict(zip(batch.schema.names, batch.columns, strict=True))
            columns |= {"text": pa.array(own, pa.string()), "parts": pa.array(parts, kind)}
            yield pa.record_batch(columns)

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema)
    return kept.mapInArrow(parse, f"{schema}, parts array<struct<level: int, passage: long, size: int>>")


def _last_said(parts: DataFrame) -> DataFrame:
    """Add to each quoted part said_at, the last turn before that said it.

    Parts are dealt by ranges of passage and turn, so one that is said very
    often is spread over many tasks. Only the few passages that lie across the
    ends of ranges need to know what the ranges before them hold.
    """
    own = F.col("level") == 0
    ranges = stored(
        parts.repartitionByRange("conv_id", "passage", "turn", own).withColumn("range", F.spark_partition_id()),
        "passages",
    ).withColumn("said", F.when(own, F.col("turn")))
    # In one turn quotes come first: no message quotes itself.
    up_to_here = Window.partitionBy("conv_id", "passage", "range").orderBy("turn", own).rowsBetween(Window.unboundedPreceding, 0)
    ranges_before = Window.partitionBy("conv_id", "passage").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    before = (
        ranges.groupBy("conv_id", "passage", "range")
        .agg(F.max("said").alias("said"))
        .select("conv_id", "passage", "range", F.max("said").over(ranges_before).alias("said_before"))
        .filter("said_before IS NOT NULL")
    )
    return (
        ranges.withColumn("said", F.max("said").over(up_to_here))
        .filter("level > 0")
        .join(F.broadcast(before), ["conv_id", "passage", "range"], "left")
        .withColumn("said_at", F.coalesce("said", "said_before"))
        .filter("said_at IS NOT NULL")
    )


def reply_threads(messages: DataFrame) -> DataFrame:
    """Link quotes to their originals and order each conversation by replies.

    Takes conv_id (the mailbox, forum topic or channel in which originals are
    looked for), turn (the order in which messages came), role and text.
    Returns one row per row: conv_id, thread (the turn that began it), depth
    (replies since then), turn, reply_to, role, text (without quotes). Sorted
    by thread, depth and turn, a conversation reads in reply order.

    A message replies to the earlier message of which it quotes most, the latest
    of equals, at the nearest quote level with a known message; a passage belongs to the last message before that said it. Without a known quote,
    or with a null conv_id or turn, a message begins a thread. Rows that share
    conv_id and turn count as one message, with the latest reply_to of any.
    """
    parsed = stored(parse_quotes(messages.select("conv_id", "turn", "role", "text")), "messages")
    parts = parsed.select("conv_id", "turn", F.inline("parts"))
    replies = stored(
        _last_said(parts.filter("conv_id IS NOT NULL AND turn IS NOT NULL"))
        .groupBy("conv_id", "turn", "level", "said_at")
        .agg(F.sum("size").alias("size"))
        .groupBy("conv_id", "turn")
        .agg(F.max(F.struct(-F.col("level"), "size", "said_at"))["said_at"].alias("reply_to")),
        "replies",
    )
    # Each round doubles how far every message sees up its thread.
    paths = replies.select("conv_id", "turn", F.col("reply_to").alias("thread"), F.lit(1).alias("depth"))
    while True:
        further = paths.select(
            "conv_id", F.col("turn").alias("thread"), F.col("thread").alias("above"), F.col("depth").alias("more")
        )
        seen = look_up(paths, further, ["conv_id", "thread"])
        paths = stored(
            seen.select(
                "conv_id",
                "turn",
                F.coalesce("above", "thread").alias("thread"),
                (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"),
                F.col("above").isNotNull().alias("moved"),
            ),
            "thread-paths",
        )
        if paths.filter("moved").isEmpty():
            break
        paths = paths.drop("moved")
    facts = replies.join(paths.drop("moved"), ["conv_id", "turn"])
    return parsed.join(facts, ["conv_id", "turn"], "left").select(
        "conv_id",
        F.coalesce("thread", "turn").alias("thread"),
        F.coalesce("depth", F.lit(0)).alias("depth"),
        "turn",
        "reply_to",
        "role",
        "text",
    )
