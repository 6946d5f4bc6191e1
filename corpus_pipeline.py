"""From raw documents to token ids, in five stages.

Each stage is a function of the session, the documents that the stage before
it kept, and the folder with the other tables. Its result is written as
Parquet and read again as the next stage's input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetpulse.llm import decontaminate, exact_dedup, language_id, sentence_pieces, simhash
from fleetpulse.llm.jobs import read_table, tokenizer_file
from fleetpulse.llm.storage import new_folder, stored


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is in no language that the labels teach."""
    return language_id.drop_unidentified(docs)


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of equal texts, keep the document with the largest doc_id."""
    return exact_dedup.drop_duplicates(docs, exact_dedup.DigestIndex(spark, new_folder(spark, "digest-index")), "documents")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group with nearly equal fingerprints."""
    return simhash.keep_one_per_group(docs, shingle_words=3, radius=3)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    return decontaminate.drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the texts that are left: doc_id, token_ids, n_tokens, restored."""
    return sentence_pieces.encode_and_restore(docs, tokenizer_file("piece_bpe_32k.model"))


STAGES = [
    ("language ID", keep_known_languages),
    ("exact dedup", drop_exact_duplicates),
    ("SimHash near-dedup", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("SentencePiece encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-").lower())
    return docs
