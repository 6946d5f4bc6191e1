"""The vocabulary of a SentencePiece model file, read as a unigram model."""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np

#: Spaces (written U+2581 in pieces) and newlines only begin pieces.
WHITE = r" \n"
SPACE = "▁"
NORMAL, USER_DEFINED, BYTE = 1, 4, 6
#: How much worse than the worst piece a character without a piece scores.
UNKNOWN_PENALTY = 10.0


@dataclass(frozen=True)
class Vocabulary:
    ids: np.ndarray  # of the pieces that text can match
    pieces: list[str]
    scores: np.ndarray
    unknown_score: float
    byte_ids: np.ndarray  # id of the piece for each byte
    surfaces: list[bytes]  # what each id stands for in text


def read_vocabulary(model_file: str) -> Vocabulary:
    """Read pieces and scores; text is split so that the scores' sum is highest.

    The model must leave text as it is but for a space put in front and
    spaces written as U+2581, and must have a piece for each byte, so that any
    text without U+2581 can be restored. No piece may hold a space or newline after
    another character: then words can be split one by one.
    """
    from sentencepiece import sentencepiece_model_pb2

    model = sentencepiece_model_pb2.ModelProto()
    with open(model_file, "rb") as file:
        model.ParseFromString(file.read())
    rules = model.normalizer_spec
    plain = rules.name == "identity" and rules.add_dummy_prefix and rules.escape_whitespaces
    if not plain or rules.remove_extra_whitespaces or not model.trainer_spec.byte_fallback:
        raise ValueError("only models that keep text as it is and have byte pieces are supported")
    if any(p.type == USER_DEFINED for p in model.pieces):
        raise ValueError("models with user-defined pieces are not supported")
    usable = [(i, p.piece, p.score) for i, p in enumerate(model.pieces) if p.type == NORMAL]
    if any(re.search(f"[^{WHITE}{SPACE}][{WHITE}{SPACE}]", piece) for _, piece, _ in usable):
        raise ValueError("a piece reaches from one word into the next")
    byte_ids = {int(p.piece[3:5], 16): i for i, p in enumerate(model.pieces) if p.type == BYTE}
    surfaces = [p.piece.replace(SPACE, " ").encode() if p.type == NORMAL else b"" for p in model.pieces]
    for byte, i in byte_ids.items():
        surfaces[i] = bytes([byte])
    scores = np.array([s for _, _, s in usable])
    return Vocabulary(
        ids=np.array([i for i, _, _ in usable], np.int32),
        pieces=[p for _, p, _ in usable],
        scores=scores,
        unknown_score=float(scores.min()) - UNKNOWN_PENALTY,
        byte_ids=np.array([byte_ids[b] for b in range(256)], np.int32),
        surfaces=surfaces,
    )
