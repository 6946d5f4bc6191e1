"""Benchmark decontamination by winnowed word fingerprints.

Both sides hash every run of k words and keep, for each window of words, the
least of its hashes. A shared span as long as a window therefore always
leaves a shared fingerprint, although only about a quarter of the hashes are
kept. Texts that share one are then compared window by window, which extends
each hit to every word that a benchmark window covers.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetpulse.llm.text import free_name, lower_ascii, text_key, text_or_empty
from fleetpulse.operators.skew import one_row_per_salt, salt, salts_seen

SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
RAW_SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
WINDOW_WORDS = 10
GRAM_WORDS = 4
#: Fingerprints of the benchmark that are sent to every executor at once
#: (about 16 MB); a larger benchmark is searched for in blocks of this size.
BLOCK_FINGERPRINTS = 1_000_000


def _words(text: Column, separators: str) -> Column:
    return F.filter(F.split(text, separators), lambda w: w != "")


def _joined(table: DataFrame, left: str, right: str, by: int, how: str, to: str) -> DataFrame:
    """Combine element i of `left` with element i + by of `right`."""
    shifted = F.slice(right, by + 1, F.size(right))
    combine = F.least if how == "least" else F.xxhash64
    return table.withColumn(to, F.zip_with(left, shifted, lambda a, b: combine(a, b)))


def _spans(table: DataFrame, of: str, length: int, how: str, to: str) -> DataFrame:
    """Reduce every `length` consecutive elements of `of` to one, by doubling."""
    table = table.withColumn(to, F.col(of))
    have, power, size = 0, of, 1
    rest = length
    while rest:
        if rest & 1:
            table = table.withColumn(to, F.col(power)) if not have else _joined(table, to, power, have, how, to)
            have += size
        rest >>= 1
        if rest:
            table = _joined(table, power, power, size, how, f"{of}_{how}{2 * size}")
            power, size = f"{of}_{how}{2 * size}", 2 * size
    whole = F.slice(to, 1, F.greatest(F.size(of) - (length - 1), F.lit(0)))
    return table.withColumn(to, whole)


def _hashed_words(table: DataFrame) -> DataFrame:
    words = _words(lower_ascii(text_or_empty()), SEPARATORS)
    return table.withColumn("words", F.transform(words, lambda w: F.xxhash64(w)))


def _fingerprints(table: DataFrame) -> DataFrame:
    """Add `prints`: the distinct least k-gram hash of each window."""
    table = _spans(table, "words", GRAM_WORDS, "hash", "grams")
    table = _spans(table, "grams", WINDOW_WORDS - GRAM_WORDS + 1, "least", "minima")
    return table.withColumn("prints", F.array_distinct("minima"))


def benchmark_windows(benchmark: DataFrame) -> DataFrame:
    """(item_id, n_words, window, prints): every window of every item once.

    An item of fewer words than a window is one window of its length.
    """
    items = _hashed_words(benchmark.select("item_id", "text")).filter(F.size("words") > 0)
    long = _fingerprints(items.filter(F.size("words") >= WINDOW_WORDS))
    long = _spans(long, "words", WINDOW_WORDS, "hash", "windows").select(
        "item_id", F.lit(WINDOW_WORDS).alias("n_words"), "windows", "prints"
    )
    parts = [long]
    for n in range(1, WINDOW_WORDS):
        short = _spans(items.filter(F.size("words") == n), "words", n, "hash", "windows")
        parts.append(short.select("item_id", F.lit(n).alias("n_words"), "windows", F.col("windows").alias("prints")))
    return reduce(DataFrame.unionByName, parts)


# The _outer forms of explode matter: the plain ones make Spark filter on the
# size of the array first, which computes the whole chain of arrays again.
def _candidates(texts: DataFrame, items: DataFrame, lengths: list[int]) -> DataFrame:
    """One (key, words) per distinct text that shares a fingerprint."""
    prints = items.select("n_words", F.explode_outer("prints").alias("print")).distinct()
    blocks = -(-prints.count() // BLOCK_FINGERPRINTS)
    found = []
    for n in lengths:
        made = _fingerprints(texts) if n == WINDOW_WORDS else _spans(texts, "words", n, "hash", "prints")
        made = made.select("key", "words", F.explode_outer("prints").alias("print"))
        for block in range(blocks):
            part = prints.filter((F.col("n_words") == n) & (F.pmod("print", F.lit(blocks)) == block))
            found.append(made.join(F.broadcast(part.select("print")), "print", "left_semi").select("key", "words"))
    return reduce(DataFrame.unionByName, found).groupBy("key").agg(F.first("words").alias("words"))


def _text_hits(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(key, hit_words, n_hit, names of the items) per distinct text with a benchmark window."""
    items = benchmark_windows(benchmark.filter("item_id IS NOT NULL"))
    lengths = [r.n_words for r in items.select("n_words").distinct().collect()]
    if not lengths:
        return documents.sparkSession.createDataFrame([], "key binary, hit_words array<int>, n_hit long, names array<string>")
    texts = _hashed_words(documents.select("text", text_key(text_or_empty()).alias("key")))
    candidates = _candidates(texts.select("key", "words"), items, lengths)
    windows = items.select("n_words", "item_id", F.explode_outer("windows").alias("window"))
    windows = windows.groupBy("n_words", "window").agg(F.collect_set("item_id").alias("items"))
    placed = [
        _spans(candidates, "words", n, "hash", "windows")
        .select("key", F.posexplode_outer("windows").alias("at", "window"))
        .withColumn("n_words", F.lit(n))
        for n in lengths
    ]
    covered = F.flatten(F.collect_list(F.sequence("at", F.col("at") + F.col("n_words") - 1)))
    names = F.transform(F.array_distinct(F.flatten(F.collect_set("items"))), lambda i: i.cast("string"))
    return (
        reduce(DataFrame.unionByName, placed)
        .join(windows, ["n_words", "window"])
        .groupBy("key")
        .agg(F.array_sort(F.array_distinct(covered)).alias("hit_words"), F.array_sort(names).alias("names"))
        .select("key", "hit_words", F.size("hit_words").cast("long").alias("n_hit"), "names")
    )


def benchmark_overlap(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Count the words of each document that windows of the benchmark cover.

    Returns one row per row of `documents`: doc_id, n_words, n_hit, n_items
    (items with a window in the document), items (their ids, sorted as
    strings), hit_words (the places of the covered words, from 0), contaminated
    (n_hit > 0). Null and empty texts have no words; items without words or
    without an id match nothing; items that repeat an id count as one.
    """
    counted = documents.select(
        "doc_id",
        text_key(text_or_empty()).alias("key"),
        F.size(_words(text_or_empty(), RAW_SEPARATORS)).cast("long").alias("n_words"),
        salt("doc_id").alias("salt"),
    )
    no_names = F.array().cast("array<string>")
    # Many documents may share one contaminated text.
    copies = counted.groupBy("key").agg(salts_seen().alias("salts"))
    hits = one_row_per_salt(copies.join(_text_hits(documents, benchmark), "key"))
    return counted.join(hits, ["key", "salt"], "left").select(
        "doc_id",
        "n_words",
        F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
        F.coalesce(F.size("names"), F.lit(0)).cast("long").alias("n_items"),
        F.coalesce("names", no_names).alias("items"),
        F.coalesce("hit_words", F.array().cast("array<int>")).alias("hit_words"),
        F.col("n_hit").isNotNull().alias("contaminated"),
    )


def drop_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents, all columns kept, that share no window with the benchmark."""
    hit = free_name(documents, "hit_key")
    hits = _text_hits(documents, benchmark).select(F.col("key").alias(hit))
    return documents.join(hits, text_key(text_or_empty()) == F.col(hit), "left_anti")
