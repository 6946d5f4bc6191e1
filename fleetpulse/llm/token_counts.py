"""Token counts without tokens: a Viterbi pass that only counts pieces.

An Aho-Corasick automaton lists every piece of a unigram vocabulary that ends
at each character; the best score and the number of pieces up to there are
all that is kept. Of equally good ways the one with the earliest start of the
last piece wins, as in the tokenizer.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from fleetpulse.llm.pieces import SPACE, WHITE, Vocabulary, read_vocabulary
from fleetpulse.llm.segments import Runs, SegmentMemo, by_size, upto


class PieceCounter:
    def __init__(self, vocabulary: Vocabulary):
        self.automaton = ahocorasick.Automaton()
        for piece, score in zip(vocabulary.pieces, vocabulary.scores.tolist(), strict=True):
            self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        self.characters = {p for p in vocabulary.pieces if len(p) == 1}
        self.unknown_score = vocabulary.unknown_score
        self.counts = Runs(np.int64)
        self.memo = SegmentMemo(self._learn, self.counts.clear, white=WHITE, prefix=" ")

    def pieces_in(self, word: str) -> int:
        """The number of pieces of the best split of `word`."""
        best, count = [0.0] * (len(word) + 1), [0] * (len(word) + 1)
        reached = 0
        if self.characters.issuperset(word):
            for last, (length, score) in self.automaton.iter(word):
                end = last + 1
                score += best[end - length]
                if end != reached or score > best[end]:
                    best[end], count[end], reached = score, count[end - length] + 1, end
            return count[-1]
        ending: dict[int, list[tuple[int, float]]] = {}
        for last, match in self.automaton.iter(word):
            ending.setdefault(last + 1, []).append(match)
        for end, character in enumerate(word, 1):
            # The longest piece comes first, and only a better score replaces it.
            ways = [(best[end - k] + s, count[end - k] + 1) for k, s in ending.get(end, ())]
            if character not in self.characters:
                # One piece for each of its bytes.
                size = len(character.encode("utf-8", "replace"))
                ways.append((best[end - 1] + self.unknown_score, count[end - 1] + size))
            best[end], count[end] = max(ways, key=lambda way: way[0])
        return count[-1]

    def _learn(self, segments: list[str]) -> None:
        found = [self.pieces_in(s.replace(" ", SPACE)) for s in segments]
        self.counts.add(np.array(found, np.int64), np.ones(len(found), np.int64))

    def count(self, texts: list[str | None]) -> np.ndarray:
        segments, ends = self.memo.segments(texts)
        found, _ = self.counts.take(segments)
        return np.diff(upto(np.cumsum(found), ends), prepend=0)


def count_tokens(documents: DataFrame, model_file: str) -> DataFrame:
    """(doc_id, n_tokens) for every row, whole texts, without making tokens.

    Null and empty texts have none. Rows that share a doc_id are counted each.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = PieceCounter(read_vocabulary(model_file))
        for batch in batches:
            texts = batch.column("text").to_pylist()
            found = [counter.count(texts[rows]) for rows in by_size(texts)]
            yield pa.record_batch([batch.column("doc_id"), pa.array(np.concatenate(found))], ["doc_id", "n_tokens"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(count, f"doc_id {kind}, n_tokens bigint")
