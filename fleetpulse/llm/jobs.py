"""Corpus jobs: functions of a session and the folder that holds the tables.

Each runs one operation over a whole table (`documents.parquet`, with
`benchmark.parquet` for decontamination). Tokenizer files are found in the
folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.llm import (
    boilerplate_lines,
    conversation_trie,
    decontaminate,
    language_id,
    repeated_bytes,
    repeated_spans,
    sentence_pieces,
    simhash,
    token_alignment,
    token_counts,
    token_records,
)
from fleetpulse.llm.exact_dedup import DigestIndex
from fleetpulse.llm.storage import new_folder


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def write_token_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all texts as token-id records, read them back and digest them."""
    documents = read_table(spark, tables_dir, "documents")
    return token_records.token_record_digests(documents, tokenizer_file("byte_bpe_50k.json"))


def find_exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enter all texts in a new digest index and say which rows stay."""
    index = DigestIndex(spark, new_folder(spark, "digest-index"))
    return index.add(read_table(spark, tables_dir, "documents"), "documents")


def identify_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return language_id.document_languages(read_table(spark, tables_dir, "documents"))


def count_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    documents = read_table(spark, tables_dir, "documents")
    return token_counts.count_tokens(documents, tokenizer_file("piece_bpe_32k.model"))


def encode_sentence_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    documents = read_table(spark, tables_dir, "documents")
    return sentence_pieces.encode_and_restore(documents, tokenizer_file("piece_bpe_32k.model"))


def remove_boilerplate_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return boilerplate_lines.remove_boilerplate(read_table(spark, tables_dir, "documents"))


def remove_repeated_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cut repeated spans from all texts and digest what is left of each."""
    kept = repeated_spans.remove_repeated_spans(read_table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", repeated_spans.kept_words_digest().alias("kept_sha256"))


def find_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return simhash.near_duplicates(read_table(spark, tables_dir, "documents"), shingle_words=3, radius=3)


def find_benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    documents, benchmark = (read_table(spark, tables_dir, n) for n in ("documents", "benchmark"))
    found = decontaminate.benchmark_overlap(documents, benchmark)
    digest = F.sha2(F.array_join("items", ","), 256).alias("items_sha256")
    return found.select("doc_id", "n_words", "n_hit", "n_items", digest, "contaminated")


def build_conversation_trie(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The trie of all conversations, where each hundred share one base.

    A conversation opens with up to five turns of the first one of its hundred.
    """
    conv_id = F.col("conv_id")
    trie = conversation_trie.conversation_trie(
        read_table(spark, tables_dir, "conversations"),
        base=conv_id - conv_id % 100,
        head=F.crc32(conv_id.cast("string")) % 6,
        longest_head=5,
    )
    ends = F.sha2(F.array_join(F.col("ends").cast("array<string>"), ","), 256)
    return trie.select("*", ends.alias("ends_sha256")).drop("ends")


def remove_repeated_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cut repeated byte strings from all texts and digest what is left of each."""
    found = repeated_bytes.remove_repeated_bytes(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def align_tokenizers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Align two tokenizers over all texts, digest the groups and rate the links."""
    aligned = token_alignment.align_tokens(
        read_table(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")
    )
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return token_alignment.rate_links(aligned.withColumn("groups_sha256", digest).drop("groups"))
