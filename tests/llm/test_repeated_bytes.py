"""Removal of repeated byte strings against a count of all windows.

All texts are made up for the tests.
"""

import random
from collections import Counter

import numpy as np
import pytest

from fleetpulse.llm import repeated_bytes

SCHEMA = "doc_id long, text string"
#: A null text, an empty one, runs of one byte, a text of one word over and over, a
#: null id, and a row that repeats.
ODD_ROWS = [(1, None), (2, ""), (3, "a" * 700), (4, "xyz" * 200), (None, "no id"), (5, "same row " * 9), (5, "same row " * 9)]


def by_counting(documents, window):
    data = [(d, (t or "").encode()) for d, t in documents]
    seen = Counter(x[i : i + window] for _, x in data for i in range(len(x) - window + 1))
    found = []
    for d, x in data:
        gone = [False] * len(x)
        for i in range(len(x) - window + 1):
            if seen[x[i : i + window]] > 1:
                gone[i : i + window] = [True] * window
        spans = sum(now and not before for before, now in zip([False, *gone], gone, strict=False))
        found.append((d, len(x), sum(gone), spans, bytes(b for b, g in zip(x, gone, strict=True) if not g)))
    return sorted(found, key=str)


def shared_passages(seed, count=80):
    r = random.Random(seed)
    passage = "".join(r.choices("abcdeé ", k=1500))
    texts = []
    for _ in range(count):
        parts = []
        for _ in range(r.randint(0, 5)):
            at = r.randrange(1400)
            parts.append(r.choice([passage[at : at + r.randrange(120)], "".join(r.choices("fghij", k=r.randrange(60)))]))
        texts.append("".join(parts))
    return [(10 + i, t) for i, t in enumerate(texts + texts[:5])]


@pytest.mark.parametrize(("seed", "window"), [(0, 24), (1, 41), (2, 64)])
def test_exactly_the_repeated_windows_go(spark, seed, window):
    documents = ODD_ROWS + shared_passages(seed)
    found = repeated_bytes.remove_repeated_bytes(spark.createDataFrame(documents, SCHEMA).repartition(3), window)
    assert sorted(((*r[:4], bytes(r.kept)) for r in found.collect()), key=str) == by_counting(documents, window)


def test_long_texts_are_scanned_in_parts(monkeypatch):
    data = np.frombuffer(random.Random(1).randbytes(5000), np.uint8) % 5
    borders = np.array([0, 0, 1700, 1720, 5000])
    whole = np.concatenate([np.stack(x) for x in repeated_bytes.stretches(data, borders, 50)], axis=1)
    monkeypatch.setattr(repeated_bytes, "AT_ONCE", 333)
    parts = np.concatenate([np.stack(x) for x in repeated_bytes.stretches(data, borders, 50)], axis=1)

    def anchors(found):
        return {start + i: anchor for start, number, anchor in found.T.tolist() for i in range(number)}

    assert anchors(whole) == anchors(parts)
    assert set(anchors(whole)) == {*range(1651), *range(1720, 4951)}


def test_tables_without_rows_and_with_other_columns(spark):
    documents = spark.createDataFrame([(1, "x" * 50, "a", 1), (2, "y" * 9, "b", 2)], SCHEMA + ", kept string, text_no int")
    found = repeated_bytes.remove_repeated_bytes(documents, 24)
    assert [tuple(r) for r in found.orderBy("doc_id").collect()] == [(1, 50, 50, 1, b""), (2, 9, 0, 0, b"y" * 9)]
    assert repeated_bytes.remove_repeated_bytes(documents.limit(0), 24).count() == 0
    with pytest.raises(ValueError, match="24 bytes"):
        repeated_bytes.remove_repeated_bytes(documents, 10)
