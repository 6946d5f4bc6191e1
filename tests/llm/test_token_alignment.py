"""Token alignment against a comparison of all byte ranges with the libraries' tokens.

All texts are made up for the tests.
"""

import os
from collections import Counter

import pytest

from fleetpulse.llm import token_alignment

TEXTS = [
    None,
    "",
    " ",
    "  \n\t x",
    "don't  I'LL 1234567 ... !!",
    "<|endoftext|> <s> <unk> <0x0A>",
    "日本語 é​ 🎉🎉\x00 a\r\nb",
    "x" * 5000,
    " " * 3000,
    "﻿mark ﬁ 　cd",
    # The second tokenizer gives a space for this character.
    "a▁b",
    "the same words",
    "the same words",
]


@pytest.fixture(scope="module")
def files():
    return [os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def ranges(tokens):
    ends, at = [], 0
    for token in tokens:
        ends.append((at, at + len(token)))
        at += len(token)
    return ends


def plain_alignment(text, files):
    """Tokens, groups and links of one text, from the libraries themselves."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    first, second = Tokenizer.from_file(files[0]), SentencePieceProcessor(model_file=files[1])
    first.encode_special_tokens = True
    if not text:
        return 0, 0, "", []
    a = first.encode(" " + text, add_special_tokens=False)
    b = second.encode(text)
    # Offsets count characters; a character's tokens are told apart by byte.
    letters = {c: i for i, c in enumerate(_byte_letters())}
    a_bytes = [bytes(letters[c] for c in t) for t in a.tokens]
    b_bytes = [
        bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode()
        for i in b
    ]
    if not b"".join(a_bytes) == b"".join(b_bytes) == (" " + text).encode():
        return 0, 0, "", []
    a_at, b_at = ranges(a_bytes), ranges(b_bytes)
    links = [(i, j) for i, (s, e) in zip(a.ids, a_at, strict=True) for j, (t, f) in zip(b, b_at, strict=True) if s < f and t < e]
    groups, done = [], 0
    for end in sorted({e for _, e in a_at} & {e for _, e in b_at}):
        inside = [[str(i) for i, (s, e) in zip(ids, at, strict=True) if done <= s and e <= end] for ids, at in ((a.ids, a_at), (b, b_at))]
        groups.append("|".join(map(",".join, inside)))
        done = end
    return len(a.ids), len(b), ";".join(groups), links


def _byte_letters():
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(spare)) for b in range(256)]


@pytest.mark.parametrize("most_sent", [1_000_000, 0])
def test_groups_and_links_equal_the_plain_comparison(spark, files, most_sent):
    documents = [(i if i != 3 else None, t) for i, t in enumerate(TEXTS)]
    wanted = [plain_alignment(t, files) for t in TEXTS]
    held = Counter(pair for *_, links in wanted for pair in set(links))
    best = {a: max(n for (x, _), n in held.items() if x == a) for a, _ in held}
    aligned = token_alignment.align_tokens(spark.createDataFrame(documents, "doc_id long, text string"), *files)
    rated = token_alignment.rate_links(aligned, most_sent)
    found = {r.doc_id: (r.n_a, r.n_b, r.n_groups, r.groups, r.n_links, r.n_best, r.count_sum) for r in rated.collect()}
    for (doc_id, text), (n_a, n_b, groups, links) in zip(documents, wanted, strict=True):
        n_best = sum(held[p] == best[p[0]] for p in links)
        expected = (n_a, n_b, len(groups.split(";")) if groups else 0, groups, len(links), n_best, sum(held[p] for p in links))
        assert found[doc_id] == expected, text


def test_a_table_without_rows(spark, files):
    empty = spark.createDataFrame([], "doc_id long, text string, pairs int, row int")
    assert token_alignment.rate_links(token_alignment.align_tokens(empty, *files)).count() == 0
