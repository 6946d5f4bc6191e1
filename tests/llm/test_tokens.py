"""Token records, counts and pieces against the tokenizer libraries.

All texts are made up for the tests.
"""

import os
import random
import zlib

import numpy as np
import pytest

from fleetpulse.llm import pieces, sentence_pieces, token_counts, token_records
from fleetpulse.llm.storage import new_folder

PARTS = [" ", "\n", "\t", "a", "B", "é", ".", ",", "'s", "1", "23", "word", " the", "\xa0", "\x1c", "　", "\r"]
PARTS += ["<|endoftext|>", "漢", "!!", "\x85", "😀", "  ", "th", "er", "ing", "Ω", "ß", "́"]


def texts(count=3000):
    r = random.Random(4)
    return [None, "", "long " * 30_000, *("".join(r.choices(PARTS, k=r.randint(0, 14))) for _ in range(count))]


@pytest.fixture(scope="module")
def bpe_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def unigram_file(tmp_path_factory):
    """The public piece vocabulary as a unigram model that the library reads.

    Its runs of spaces score so low that the library, which adds scores in
    single precision, would lose all others beside them; they are raised.
    """
    from sentencepiece import sentencepiece_model_pb2

    model = sentencepiece_model_pb2.ModelProto()
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        model.ParseFromString(file.read())
    model.trainer_spec.model_type = 1
    for piece in model.pieces:
        piece.score = max(piece.score, -40_000.0)
    path = tmp_path_factory.mktemp("model") / "unigram.model"
    path.write_bytes(model.SerializeToString())
    return str(path)


def test_checksums_follow_the_standard():
    data = np.frombuffer(b"123456789", np.uint8)
    assert token_records.crc32c(data, np.array([0, 9])).tolist() == [0, 0xE3069283]


def test_word_by_word_encoding_equals_the_tokenizer(bpe_file):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(bpe_file)
    ids, ends = token_records.TextEncoder(bpe_file).encode(texts())
    for text, found in zip(texts(), np.split(ids, ends[:-1]), strict=True):
        assert found.tolist() == plain.encode(text or "", add_special_tokens=False).ids, text


def test_records_come_back_in_any_order(spark, bpe_file):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(bpe_file)
    documents = [(i * 7 % 101, t) for i, t in enumerate(["a b", None, "", "The end.\n", "x " * 5000, *"abcdef"])]
    folder = new_folder(spark, "records")
    index = token_records.write_records(spark.createDataFrame(documents, "doc_id long, text string"), folder, bpe_file)
    wanted = {d: [*plain.encode(t or "", add_special_tokens=False).ids, 0] for d, t in documents}
    crcs = {d: zlib.crc32(np.array(ids, "<u4").tobytes()) for d, ids in wanted.items()}
    some = index.filter("doc_id % 2 = 1")
    assert {r.doc_id: r.ids_crc32 for r in token_records.read_records(some, folder).collect()} == {
        d: c for d, c in crcs.items() if d % 2
    }
    digests = token_records.token_record_digests(spark.createDataFrame(documents, "doc_id long, text string"), bpe_file)
    start = 0
    for row in digests.orderBy("doc_id").collect():
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(wanted[row.doc_id]), crcs[row.doc_id])
        start += row.n_tokens
    assert token_records.token_record_digests(spark.createDataFrame([], "doc_id long, text string"), bpe_file).count() == 0


def test_a_damaged_record_is_noticed():
    data, ends = np.arange(40, dtype=np.uint8), np.array([3, 3, 40])
    raw, stops = token_records.frame(data, ends)
    starts = np.concatenate([[0], stops[:-1]])
    assert [d.tolist() for d in token_records.unframe(raw, starts, stops)] == [[0, 1, 2], [], list(range(3, 40))]
    raw[-10] ^= 1
    with pytest.raises(ValueError, match="checksum"):
        token_records.unframe(raw, starts, stops)


def test_pieces_and_counts_equal_the_library(unigram_file):
    import sentencepiece

    plain = sentencepiece.SentencePieceProcessor(model_file=unigram_file)
    vocabulary = pieces.read_vocabulary(unigram_file)
    encoder, decoder = sentence_pieces.PieceEncoder(vocabulary), sentence_pieces.PieceDecoder(vocabulary)
    counter = token_counts.PieceCounter(vocabulary)
    made = [t for t in texts() if len(t or "") < 1000]
    ids, ends = encoder.encode(made)
    assert decoder.decode(ids, ends) == [t or "" for t in made]
    for text, found, count in zip(made, np.split(ids, ends[:-1]), counter.count(made), strict=True):
        assert found.tolist() == plain.encode(text or ""), text
        assert count == len(found)


def test_encoding_restores_every_document(spark, data_dir):
    documents = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet")
    file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encoded = sentence_pieces.encode_and_restore(documents, file)
    assert encoded.filter("not restored").count() == 0
    counted = {r.doc_id: r.n_tokens for r in token_counts.count_tokens(documents, file).collect()}
    assert counted == {r.doc_id: r.n_tokens for r in encoded.collect()}
