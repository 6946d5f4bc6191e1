"""Language identification with a string kernel.

Two texts are as alike as the character n-grams (of one to three characters)
that occur in both, whatever their number, over the geometric mean of how many
each has. A few landmark texts stand for the whole kernel matrix (Nystroem),
kernel ridge regression learns one score per language from them, and a batch
of texts is scored by two matrix products.

The scores only compare the learned languages with each other: over all of
them they sum to 1 for any text. Whether a text is in its best language at all
is told by how common the n-grams of its plain words are there.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetpulse.llm.text import free_name

LONGEST_GRAM = 3
SLOTS = 1 << 14
UNDETERMINED = "und"
HELD_OUT_OF = 5
BATCH = 64
#: Found in numbers, addresses, keys and markup, which are in no language.
NOT_IN_WORDS = re.compile(r"[\d@=/\\_<>{}|]")


def has_letter(text: str | None) -> bool:
    return any(map(str.isalpha, text or ""))


def plain_words(text: str | None) -> str:
    """The text without numbers, addresses and the like, or all of it if nothing else is there."""
    return " ".join(w for w in (text or "").split() if not NOT_IN_WORDS.search(w)) or text or ""


def gram_presence(texts: list[str | None]) -> np.ndarray:
    """One row per text: which n-grams occur, each hashed to one of the slots."""
    present = np.zeros((len(texts), SLOTS), np.uint8)
    for row, text in zip(present, texts, strict=True):
        characters = np.frombuffer((text or "").lower().encode("utf-32-le", "replace"), np.uint32).astype(np.uint64)
        grams = characters[:0]
        for n in range(1, LONGEST_GRAM + 1):
            # Grams of n characters are those of n - 1 with the next one.
            grams = characters if n == 1 else grams[:-1] * np.uint64(0x1000193) + characters[n - 1 :]
            mixed = (grams + np.uint64(n)) * np.uint64(0x9E3779B97F4A7C15)
            row[(mixed >> np.uint64(64 - 14)).astype(np.int64)] = 1
            if len(grams) < 2:
                break
    return present


def _scaled(present: np.ndarray) -> np.ndarray:
    present = present.astype(np.float32)
    return present / np.sqrt(np.maximum(present.sum(axis=1, keepdims=True), 1))


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    landmarks: np.ndarray  # gram presence, as packed bits
    weights: np.ndarray  # landmarks by languages, last row: the constant
    commonness: np.ndarray  # n-grams by languages: log of the share of texts with it
    least_common: np.ndarray  # per language, the least mean commonness of its texts

    def scorer(self):
        landmarks = _scaled(np.unpackbits(self.landmarks, axis=1)).T.copy()

        def score(texts: list[str | None]) -> np.ndarray:
            return _scaled(gram_presence(texts)) @ landmarks @ self.weights[:-1] + self.weights[-1]

        return score

    def like_known(self, texts: list[str | None], language: np.ndarray) -> np.ndarray:
        """Whether each text is like known texts of the language with this number."""
        present = gram_presence([plain_words(t) for t in texts]).astype(np.float32)
        common = (present @ self.commonness)[np.arange(len(texts)), language]
        return common >= self.least_common[language] * present.sum(axis=1)


def _log_share(having: np.ndarray, of: int) -> np.ndarray:
    return np.log((having + 0.5) / (of + 1))


def gram_commonness(present: np.ndarray) -> tuple[np.ndarray, float]:
    """How common each n-gram is in texts of one language, and the least mean
    over a text's n-grams that still passes for that language.

    Each text is measured by the others only, as a new one would be. The limit
    lies below the lowest hundredth of them by half its distance from the
    median, so that unusual texts pass too. One text alone sets no real limit.
    """
    having, count = present.sum(axis=0, dtype=np.int64), len(present)
    without = _log_share(np.maximum(having - 1, 0), count - 1)
    means = (present @ without) / np.maximum(present.sum(axis=1), 1)
    low, middle = np.quantile(means, [0.01, 0.5])
    return _log_share(having, count), low - (middle - low) / 2


def fit(present: np.ndarray, in_words: np.ndarray, labels: list[str], landmarks: int, ridge: float) -> LanguageModel:
    """Kernel ridge regression, one language against the rest.

    Takes the gram presence of whole texts and that of their plain words.
    """
    languages = sorted(set(labels))
    rows = _scaled(present)
    # Every language in turn gives a landmark, until there are enough.
    members = [[i for i, label in enumerate(labels) if label == name] for name in languages]
    turns = [m[k] for k in range(max(map(len, members))) for m in members if k < len(m)]
    chosen = sorted(turns[:landmarks])
    kernel = (rows[chosen] @ rows[chosen].T).astype(np.float64)
    values, vectors = np.linalg.eigh(kernel)
    good = values > 1e-6 * values.max()
    whiten = vectors[:, good] / np.sqrt(values[good])
    features = (rows @ rows[chosen].T).astype(np.float64) @ whiten
    mean = features.mean(axis=0)
    targets = np.array([[label == name for name in languages] for label in labels], float)
    centred = features - mean
    inner = centred.T @ centred + ridge * np.eye(centred.shape[1])
    weights = np.linalg.solve(inner, centred.T @ (targets - targets.mean(axis=0)))
    constant = targets.mean(axis=0) - mean @ weights
    commonness, least_common = zip(*[gram_commonness(in_words[m]) for m in members], strict=True)
    return LanguageModel(
        languages,
        np.packbits(present[chosen], axis=1),
        np.vstack([whiten @ weights, constant]).astype(np.float32),
        np.array(commonness, np.float32).T.copy(),
        np.array(least_common, np.float32),
    )


def held_out() -> Column:
    """One document in five, by its id, takes no part in learning."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % HELD_OUT_OF == 0, F.lit(False))


def learn_languages(
    documents: DataFrame, per_language: int = 300, landmarks: int = 64, ridge: float = 0.1
) -> LanguageModel | None:
    """Learn from about `per_language` labelled documents of each language.

    They are drawn by a hash of their ids from all that are labelled, have an
    id and text, and aren't held out. Their whole texts are turned into gram
    presence where they lie; only those bits come to the driver. Returns None
    if nothing is labelled.
    """
    labelled = documents.select("doc_id", "text", "lang").filter(
        F.col("lang").isNotNull() & F.col("text").isNotNull() & F.col("doc_id").isNotNull() & ~held_out()
    )
    shares = {r.lang: per_language / r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not shares:
        return None
    share = F.create_map(*[F.lit(x) for pair in shares.items() for x in pair])[F.col("lang")]
    drawn = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000

    def bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, BATCH):
                part = batch.slice(at, BATCH)
                texts = part.column("text").to_pylist()
                packed = [
                    pa.array([p.tobytes() for p in np.packbits(gram_presence(t), axis=1)], pa.binary())
                    for t in (texts, [plain_words(t) for t in texts])
                ]
                yield pa.record_batch(
                    [part.column("doc_id").cast(pa.string()), part.column("lang"), *packed],
                    ["doc_id", "lang", "grams", "word_grams"],
                )

    schema = "doc_id string, lang string, grams binary, word_grams binary"
    rows = labelled.filter(drawn).mapInArrow(bits, schema).collect()
    if not rows:
        return None
    rows.sort(key=lambda r: r.doc_id)
    present, in_words = (
        np.unpackbits(np.array([np.frombuffer(r[c], np.uint8) for r in rows]), axis=1) for c in ("grams", "word_grams")
    )
    return fit(present, in_words, [r.lang for r in rows], landmarks, ridge)


def identify_languages(
    documents: DataFrame,
    model: LanguageModel | None,
    to: tuple[str, str] = ("lang_pred", "score"),
    learned_only: bool = False,
) -> DataFrame:
    """Add the language (lang_pred) and its score (0 to 1) to every row, from its whole text only.

    Text that is null or has no letter is `und` with score 0, as is all text
    if there is no model. Other text gets the likeliest learned language; with
    `learned_only`, it is `und` with score 0 if it isn't like known texts of
    that language. All other columns stay; ones of these names are replaced.
    """
    kept = documents.drop(*to)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        score = model.scorer() if model else None
        for batch in batches:
            texts = batch.column("text").to_pylist()
            found, sure = [], []
            for at in range(0, len(texts), BATCH):
                part = texts[at : at + BATCH]
                values = score(part) if score else np.zeros((len(part), 1))
                known = [score is not None and has_letter(t) for t in part]
                best = values.argmax(axis=1)
                if score and learned_only:
                    known = (known & model.like_known(part, best)).tolist()
                found += [model.languages[b] if k else UNDETERMINED for b, k in zip(best.tolist(), known, strict=True)]
                sure += np.where(known, values.max(axis=1).clip(0, 1), 0.0).tolist()
            yield pa.record_batch(
                [*batch.columns, pa.array(found, pa.string()), pa.array(sure, pa.float64())],
                [*batch.schema.names, *to],
            )

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema)
    return kept.mapInArrow(predict, f"{schema}, `{to[0]}` string, `{to[1]}` double")


def document_languages(documents: DataFrame) -> DataFrame:
    """Learn from the labelled documents and predict all of them.

    Returns one row per row of `documents`: doc_id, held_out, lang_pred, score.
    """
    found = identify_languages(documents.select("doc_id", "text"), learn_languages(documents))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def drop_unidentified(documents: DataFrame, min_score: float = 0.2) -> DataFrame:
    """The rows whose text is in a learned language, with all their columns.

    Rejected are texts without letters, those that are unlike the known texts
    of their likeliest language, and those that no language claims with at
    least `min_score`. If nothing is labelled, texts with letters stay.
    """
    model = learn_languages(documents)
    if model is None:
        return documents.filter(F.col("text").rlike(r"\p{L}"))
    language, score = free_name(documents, "lang_pred"), free_name(documents, "score")
    found = identify_languages(documents, model, (language, score), learned_only=True)
    return found.filter((F.col(language) != UNDETERMINED) & (F.col(score) >= min_score)).select(*documents.columns)
