"""Exact, near and substring de-duplication against brute force.

All texts are made up for the tests.
"""

import hashlib
import random
import re
from collections import Counter

import duckdb
import xxhash

from fleetpulse.llm import boilerplate_lines, components, repeated_spans, simhash
from fleetpulse.llm.exact_dedup import EXACT_DUPLICATES_SQL, DigestIndex, drop_duplicates
from fleetpulse.llm.storage import new_folder

SCHEMA = "doc_id long, text string"
#: A null text, an empty one, a blank one, a null id, a repeated row, and a long text.
ODD_ROWS = [(1, None), (2, ""), (3, " \t\n "), (None, "no id here"), (4, "Same ROW"), (4, "Same ROW"), (5, "x " * 60_000)]


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def random_documents(seed, count=150):
    """Texts that share passages, repeat themselves and copy each other."""
    r = random.Random(seed)
    passage = [r.choice("abcdefg") * r.randint(1, 2) for _ in range(300)]
    found = []
    for i in range(count):
        parts = []
        for _ in range(r.randint(0, 3)):
            at = r.randrange(250)
            parts.append(
                r.choice([passage[at : at + r.randrange(90)], ["x"] * r.randrange(90), r.choices("hijklm", k=r.randrange(50))])
            )
        found.append((10 + i, " ".join(w for part in parts for w in part)))
    return found + [(1000 + i, found[i % 7][1]) for i in range(30)]


def test_exact_duplicates_match_plain_sql(spark, data_dir):
    documents = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet")
    index = DigestIndex(spark, new_folder(spark, "index"), buckets=4)
    view = f"CREATE VIEW documents AS SELECT * FROM '{data_dir}/sf0.001/documents.parquet'"
    with duckdb.connect() as sql:
        sql.execute(view)
        assert rows(index.add(documents, "all")) == sorted(sql.execute(EXACT_DUPLICATES_SQL).fetchall(), key=str)


def test_exact_duplicates_of_an_earlier_delivery_are_dropped(spark):
    path = new_folder(spark, "index")
    first = DigestIndex(spark, path, buckets=4).add(spark.createDataFrame([(1, "One"), (2, "oNE"), (3, "Ä")], SCHEMA), "first")
    assert [(r.doc_id, r.keep_id, r.group_size, r.kept) for r in first.orderBy("doc_id").collect()] == [
        (1, 2, 2, False),
        (2, 2, 2, True),
        (3, 3, 1, True),
    ]
    second = DigestIndex(spark, path, buckets=4).add(spark.createDataFrame([(9, "one"), (10, "ä")], SCHEMA), "second")
    assert [(r.doc_id, r.keep_id, r.kept) for r in second.orderBy("doc_id").collect()] == [(9, 2, False), (10, 10, True)]


def test_a_delivery_that_runs_again_keeps_its_documents(spark):
    path = new_folder(spark, "index")
    DigestIndex(spark, path, buckets=4).add(spark.createDataFrame([(1, "old")], SCHEMA), "earlier")
    delivery = spark.createDataFrame([(5, "new"), (6, "NEW"), (7, "old"), (8, "other")], SCHEMA)
    # The first run enters its digests and is then lost.
    DigestIndex(spark, path, buckets=4).add(delivery, "today")
    again = drop_duplicates(delivery, DigestIndex(spark, path, buckets=4), "today")
    assert rows(again) == [(6, "NEW"), (8, "other")]
    assert drop_duplicates(delivery, DigestIndex(spark, path, buckets=4), "tomorrow").count() == 0


def test_exact_dedup_of_odd_rows_keeps_columns_and_one_row_per_text(spark):
    odd = spark.createDataFrame([(*r, "s") for r in ODD_ROWS], SCHEMA + ", digest string")
    kept = drop_duplicates(odd, DigestIndex(spark, new_folder(spark, "index"), buckets=4), "odd")
    assert kept.columns == odd.columns
    assert sorted((r.doc_id or 0) for r in kept.collect()) == [0, 2, 3, 4, 5]
    empty = drop_duplicates(odd.limit(0), DigestIndex(spark, new_folder(spark, "index"), buckets=4), "odd")
    assert empty.count() == 0


def plain_fingerprint(text):
    words = re.findall(rb"[^ \t-\r]+", (text or "").encode().lower())
    n = max(1, len(words) - 2)
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i : i + 3]), 42) for i in range(n)] if words else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_match_brute_force(spark):
    r = random.Random(5)
    long = [r.choice("abcdefghij") + r.choice("klmnop") for _ in range(1200)]
    near = []
    for i in range(40):
        words = list(long)
        for _ in range(r.randrange(12)):
            words[r.randrange(len(words))] = "changed"
        near.append((2000 + i, " ".join(words)))
    documents = random_documents(1) + near + [r for r in ODD_ROWS if r[0] is not None]
    prints = [(d, plain_fingerprint(t)) for d, t in documents]
    least = {d: d for d, _ in prints}

    def root(d):
        while least[d] != d:
            d = least[d]
        return d

    linked = 0
    for i, (a, x) in enumerate(prints):
        for b, y in prints[:i]:
            if (x ^ y).bit_count() <= 3:
                linked += x != y
                low, high = sorted((root(a), root(b)))
                least[high] = low
    assert linked > 10
    found = simhash.near_duplicates(spark.createDataFrame(documents, SCHEMA)).drop("text_key")
    assert rows(found) == sorted(((d, f"{x:016x}", root(d)) for d, x in prints), key=str)


def test_a_text_stays_if_only_another_one_with_its_id_is_a_copy(spark):
    documents = spark.createDataFrame(
        [(1, "a b c d e f", 0), (5, "a b c d e f", 0), (5, "found nowhere else at all", 1), (None, "no id", 2)],
        SCHEMA + ", text_key int",
    )
    kept = simhash.keep_one_per_group(documents)
    assert kept.columns == documents.columns
    assert rows(kept) == rows(documents.filter("doc_id IS NULL OR doc_id = 1 OR text_key = 1"))


def test_tiles_and_blocks_lose_no_link():
    r = random.Random(2)
    import numpy as np

    prints = {r.getrandbits(64) for _ in range(50)}
    prints |= {p ^ (1 << r.randrange(64)) ^ (1 << r.randrange(64)) for p in list(prints)}
    values = np.array(sorted(prints), np.uint64)
    whole, small = (dict(zip(*map(lambda x: x.tolist(), simhash.linked_groups(values, 3, t)), strict=True)) for t in (4096, 7))
    assert len(whole) == 50 and set(whole) == set(small)


def test_components_of_a_long_chain_and_a_star(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    star = [(500, i) for i in range(501, 700)]
    links = spark.createDataFrame(chain + star + [(7, 7), (501, 500)], "node long, other long")
    found = dict(rows(components.connected_components(links)))
    assert found == {i: 100 for i in range(100, 161)} | {i: 500 for i in range(500, 700)}
    assert components.connected_components(links.limit(0)).count() == 0


def without_repeats(documents, n):
    seen, split = Counter(), [(d, re.findall(r"[^ \t-\r]+", t or "")) for d, t in documents]
    for _, words in split:
        seen.update(tuple(words[i : i + n]) for i in range(len(words) - n + 1))
    for d, words in split:
        gone = set()
        for i in range(len(words) - n + 1):
            if seen[tuple(words[i : i + n])] > 1:
                gone.update(range(i, i + n))
        yield d, len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)


def test_repeated_spans_match_brute_force(spark):
    documents = random_documents(3) + ODD_ROWS[:6]
    for window, prefix in ((35, 8), (9, 3)):
        found = repeated_spans.remove_repeated_spans(spark.createDataFrame(documents, SCHEMA), window, prefix)
        got = [(r.doc_id, r.n_words, r.n_removed, " ".join((r.text or "").split())) for r in found.collect()]
        wanted = list(without_repeats(documents, window))
        assert sorted(got, key=str) == sorted(wanted, key=str)
        digests = found.select(repeated_spans.kept_words_digest().alias("sha")).collect()
        assert sorted(r.sha for r in digests) == sorted(hashlib.sha256(w[-1].encode()).hexdigest() for w in wanted)
    assert repeated_spans.remove_repeated_spans(spark.createDataFrame([], SCHEMA)).count() == 0


def test_what_repeated_spans_leave_keeps_its_lines():
    text = " one two\n\nthrée four\tfive\nsix "
    assert repeated_spans.without_ranges(text, [], []) == (text, 6, 0)
    assert repeated_spans.without_ranges(text, [1, 4], [3, 5]) == ("one four\tsix ", 6, 3)
    assert repeated_spans.without_ranges(text, [0], [6]) == ("", 6, 6)


def test_boilerplate_lines_go_where_enough_sites_share_them(spark):
    documents = [(i, f"own line {i}\n Shared \n\nrare", f"s{i % 12}") for i in range(24)]
    documents = [(d, t if int(s[1:]) < 9 else t.replace("rare", "other"), s) for d, t, s in documents]
    documents += [(90, None, "s1"), (91, "", None), (92, "Shared", None)]
    found = boilerplate_lines.remove_boilerplate(spark.createDataFrame(documents, SCHEMA + ", source string"))
    got = {r.doc_id: (r.n_lines, r.n_removed, r.text) for r in found.collect()}
    assert got[0] == (4, 1, "own line 0\n\nrare")
    assert got[90] == (1, 0, None) and got[91] == (1, 0, "") and got[92] == (1, 1, "")


def test_boilerplate_lines_match_plain_sql(spark, data_dir):
    path = f"{data_dir}/sf0.001/documents.parquet"
    found = boilerplate_lines.remove_boilerplate(spark.read.parquet(path)).drop("text")
    with duckdb.connect() as sql:
        sql.execute(f"CREATE VIEW documents AS SELECT * FROM '{path}'")
        assert rows(found) == sorted(sql.execute(boilerplate_lines.BOILERPLATE_LINES_SQL).fetchall(), key=str)
