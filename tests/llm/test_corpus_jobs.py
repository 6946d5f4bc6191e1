"""Language, benchmark overlap, quoted messages and the whole pipeline.

All texts are made up for the tests.
"""

import random
import re

import pytest
from pyspark.sql import functions as F

from fleetpulse.llm import decontaminate, language_id
from fleetpulse.llm.quoted_threads import passages, reply_threads

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def ascii_lower(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


def overlap(documents, items, n=10):
    windows = {}
    for item, text in items:
        words = WORD.findall(ascii_lower(text))
        size = min(n, len(words))
        for i in range(len(words) - size + 1 if words and item is not None else 0):
            windows.setdefault(tuple(words[i : i + size]), set()).add(item)
    for doc_id, text in documents:
        words, hit, found = WORD.findall(ascii_lower(text)), set(), set()
        for size in {len(w) for w in windows}:
            for i in range(len(words) - size + 1):
                if items_here := windows.get(tuple(words[i : i + size])):
                    hit.update(range(i, i + size))
                    found |= items_here
        yield doc_id, len(words), len(hit), len(found), sorted(map(str, found)), sorted(hit), bool(hit)


def test_benchmark_overlap_matches_brute_force(spark):
    text = "The quick-brown fox, jumps over 13 lazy DOGS and élan Ärger runs away from here again and again"
    items = [(1, text), (2, "Short one"), (10, "short ONE!"), (3, None), (4, "..."), (None, "lazy dogs"), (5, "a " * 14)]
    documents = [(1, f"x {text} y"), (2, text[10:]), (3, text[:40]), (4, "a short one, a short one"), (5, None), (6, "")]
    documents += [(7, "a a " * 30), (8, text.upper()), (9, f"{text} short one"), (9, f"{text} short one"), (None, text)]
    frames = spark.createDataFrame(documents, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    found = decontaminate.benchmark_overlap(*frames)
    assert sorted(map(tuple, found.collect()), key=str) == sorted(overlap(documents, items), key=str)
    kept = decontaminate.drop_contaminated(*frames)
    assert sorted(r.doc_id for r in kept.collect()) == sorted(r[0] for r in overlap(documents, items) if not r[-1])
    assert decontaminate.drop_contaminated(frames[0], frames[1].limit(0)).count() == len(documents)


def test_languages_of_held_out_documents_are_found(spark, data_dir):
    documents = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    found = language_id.document_languages(documents).join(documents.select("doc_id", "lang"), "doc_id")
    unseen = found.filter("held_out and lang is not null").collect()
    assert len(unseen) > 100
    assert sum(r.lang == r.lang_pred for r in unseen) >= 0.97 * len(unseen)


def test_texts_without_letters_or_labels_are_undetermined(spark):
    documents = spark.createDataFrame(
        [(1, None, "en"), (2, "", "en"), (3, "12 %%", "en"), (4, "words", None)], "doc_id long, text string, lang string"
    )
    assert {r.lang_pred for r in language_id.document_languages(documents.filter("doc_id > 3")).collect()} == {"und"}
    unlabelled = documents.selectExpr("doc_id", "text", "CAST(NULL AS string) AS lang")
    assert [r.doc_id for r in language_id.drop_unidentified(unlabelled).collect()] == [4]


def test_text_in_no_learned_language_is_dropped(spark, data_dir):
    documents = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").select("doc_id", "text", "lang")
    letters = random.Random(6)
    # Made up for the test: languages without any label, and letters at random.
    strange = [
        "Wszyscy ludzie rodzą się wolni i równi pod względem swej godności i swych praw.",
        "Kaikki ihmiset syntyvät vapaina ja tasavertaisina arvoltaan ja oikeuksiltaan.",
        "Все люди рождаются свободными и равными в своем достоинстве и правах.",
        " ".join("".join(letters.choices("abcdefghijklmnopqrstuvwxyz", k=7)) for _ in range(200)),
    ]
    added = spark.createDataFrame([(-1 - i, t, None) for i, t in enumerate(strange)], documents.schema)
    kept = {r.doc_id for r in language_id.drop_unidentified(documents.unionByName(added)).collect()}
    assert not [t for i, t in enumerate(strange) if -1 - i in kept]
    clean = {r.doc_id for r in documents.filter(language_id.held_out() & F.col("lang").isNotNull()).collect()}
    assert len(clean) > 100
    assert len(clean - kept) <= 0.01 * len(clean)


def test_quote_levels_are_parsed():
    assert passages("> > old\n>> older\n> said\n\nmine\n") == [(2, "old\nolder"), (1, "said"), (0, "\nmine\n")]
    assert passages(None) == []


def test_quotes_lead_to_reply_ordered_conversations(spark):
    messages = [
        (1, 0, "a", "First   question"),
        (1, 1, "b", "> first question\nAn answer"),
        (1, 2, "c", ">> First question\n> An answer\n\nThanks"),
        (1, 3, "d", "> First question\nAnother answer"),
        (1, 4, "e", "> never said\nStray"),
        (2, 0, "a", None),
        (None, 5, "a", "> First question\nLost"),
    ]
    found = reply_threads(spark.createDataFrame(messages, "conv_id long, turn long, role string, text string"))
    got = {(r.conv_id, r.turn): (r.thread, r.depth, r.reply_to, r.text) for r in found.collect()}
    assert got == {
        (1, 0): (0, 0, None, "First   question"),
        (1, 1): (0, 1, 0, "An answer"),
        (1, 2): (0, 2, 1, "Thanks"),
        (1, 3): (0, 1, 0, "Another answer"),
        (1, 4): (4, 0, None, "Stray"),
        (2, 0): (0, 0, None, None),
        (None, 5): (5, 0, None, "Lost"),
    }


def replies(spark, texts):
    messages = [(1, turn, "a", text) for turn, text in enumerate(texts)]
    found = reply_threads(spark.createDataFrame(messages, "conv_id long, turn long, role string, text string"))
    return [r.reply_to for r in found.orderBy("turn").collect()]


def test_trimmed_and_interleaved_quotes_find_their_message(spark):
    texts = ["Hi,\nwhere is it?\n\nAnd when\ndoes it open?", "Hi,\nsomething else"]
    texts += ["> where is it?\nHere", "> Hi,\n> where is it?\nHere\n> And when\n> does it open?\nNow", "> And when does it open?\nNow"]
    assert replies(spark, texts) == [None, None, 0, 0, 0]


def test_a_deeper_quote_links_if_the_nearer_message_is_missing(spark):
    texts = ["A known question", "Another one", ">> A known question\n> never seen here\nMine"]
    assert replies(spark, [*texts, ">> A known question\n> Another one\nMine"]) == [None, None, 0, 1]


def test_a_repeated_passage_belongs_to_its_last_message_before(spark):
    texts = ["Thanks!", "> Thanks!\nWelcome", "Other topic", "Thanks!", "> Thanks!\nSure", "Thanks!"]
    assert replies(spark, texts) == [None, 0, None, None, 3, None]


def test_a_passage_said_very_often_is_found_across_ranges(spark):
    coalesce = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(coalesce)
    spark.conf.set(coalesce, "false")
    try:
        texts = ["Thanks!", *["> Thanks!"] * 300, "Thanks!", *["> Thanks!"] * 300]
        assert replies(spark, texts) == [None, *[0] * 300, None, *[301] * 300]
    finally:
        spark.conf.set(coalesce, before)


def test_pipeline_drops_copies_and_leaks_and_encodes_the_rest(spark, data_dir):
    corpus_pipeline = pytest.importorskip("corpus_pipeline")
    tables = f"{data_dir}/sf0.001"
    documents = spark.read.parquet(f"{tables}/documents.parquet")
    kept = documents
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, tables)
        assert kept.columns == documents.columns
    ids = {r.doc_id for r in kept.select("doc_id").collect()}
    assert ids == {r.doc_id for r in corpus_pipeline.run(spark, tables).collect()}
    assert 100 < len(ids) < documents.count()
    assert kept.select("text").distinct().count() == len(ids)
