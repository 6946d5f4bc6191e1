"""Tokenize texts segment by segment, each distinct segment once.

No token crosses the border from a character that isn't white space to one
that is, so a text's tokens are those of its segments (white space and the
word after it) in a row. Most words of a corpus occur many times; a task
remembers the recent ones and looks them up by number.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: White space as the tokenizers know it, for use in a character class.
WHITE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"

#: How keys name segments: a word after a space is its own key, as that is the
#: most frequent case. Words hold no space or newline, so the other keys, which
#: start with one, are unambiguous.
TEXT_START, LINE_START, ANY, ANY_AT_START = " ", "\n", "\n ", " \n"


class _Numbers(dict):
    """Numbers keys in the order they first appear."""

    def __init__(self) -> None:
        self.new: list[str] = []

    def __missing__(self, key: str) -> int:
        number = self[key] = len(self)
        self.new.append(key)
        return number


class SegmentMemo:
    """`learn` gets new segments, in the order of their numbers.

    `white` lists the characters before which a token must end, if it began
    with another kind; space and newline must be among them. `prefix` is what
    the tokenizer puts before a text. After `limit` distinct
    segments the memory starts afresh (`forget`), which bounds it.
    """

    def __init__(
        self,
        learn: Callable[[list[str]], None],
        forget: Callable[[], None],
        white: str = WHITE,
        prefix: str = "",
        limit: int = 500_000,
    ):
        self.learn, self.forget, self.prefix, self.limit = learn, forget, prefix, limit
        self.segment = re.compile(f"[{white}]*[^{white}]+|[{white}]+")
        self._reset()

    def _reset(self) -> None:
        self.numbers = _Numbers()
        self.ends_white = np.zeros(0, bool)

    def _surface(self, key: str) -> str:
        if key[:1] not in (" ", "\n"):
            return " " + key
        for mark, lead in ((ANY, ""), (ANY_AT_START, self.prefix), (TEXT_START, self.prefix)):
            if key.startswith(mark):
                return lead + key[len(mark) :]
        return key

    def _look_up(self, keys: list[str]) -> np.ndarray:
        found = np.fromiter(map(self.numbers.__getitem__, keys), np.int64, len(keys))
        if self.numbers.new:
            surfaces = [self._surface(k) for k in self.numbers.new]
            self.numbers.new.clear()
            ending = np.fromiter((s[-1:].isspace() or not s for s in surfaces), bool, len(surfaces))
            self.ends_white = np.concatenate([self.ends_white, ending])
            self.learn(surfaces)
        return found

    def segments(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """The texts' segment numbers in a row, and where each text ends."""
        if len(self.numbers) > self.limit:
            self._reset()
            self.forget()
        keys: list[str] = []
        ends = np.zeros(len(texts), np.int64)
        for i, text in enumerate(texts):
            if text:
                for n, line in enumerate(text.split("\n")):
                    words = line.split(" ")
                    words[0] = (LINE_START if n else TEXT_START) + words[0]
                    keys += words
            ends[i] = len(keys)
        found = self._look_up(keys)
        # A cut after white space is no border between tokens; such texts are
        # cut again, more slowly.
        doubtful = np.unique(np.searchsorted(ends, np.flatnonzero(self.ends_white[found]), side="right"))
        if not len(doubtful):
            return found, ends
        parts = np.split(found, ends[:-1])
        for i in doubtful.tolist():
            first, *rest = self.segment.findall(texts[i])
            parts[i] = self._look_up([ANY_AT_START + first, *(ANY + s for s in rest)])
        return np.concatenate(parts), np.cumsum([len(p) for p in parts])


class Runs:
    """Many short arrays, stored one after the other and found by number."""

    def __init__(self, dtype: type) -> None:
        self.dtype = dtype
        self.clear()

    def clear(self) -> None:
        self.values, self.starts, self.used, self.count = np.zeros(1024, self.dtype), np.zeros(1024, np.int64), 0, 0

    def add(self, values: np.ndarray, lengths: np.ndarray) -> None:
        while self.used + len(values) > len(self.values):
            self.values = np.concatenate([self.values, np.zeros_like(self.values)])
        while self.count + len(lengths) + 1 > len(self.starts):
            self.starts = np.concatenate([self.starts, np.zeros_like(self.starts)])
        self.values[self.used : self.used + len(values)] = values
        self.starts[self.count + 1 : self.count + len(lengths) + 1] = self.used + np.cumsum(lengths)
        self.used, self.count = self.used + len(values), self.count + len(lengths)

    def take(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The arrays of these numbers joined, and the length up to each one's end."""
        starts = self.starts[numbers]
        ends = np.cumsum(self.starts[numbers + 1] - starts)
        lengths = np.diff(ends, prepend=0)
        at = np.arange(ends[-1] if len(ends) else 0)
        at += np.repeat(starts - (ends - lengths), lengths)
        return self.values[at], ends


def upto(ends: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The sums `ends` after `at` items, where none give zero."""
    return np.concatenate([[0], ends])[at]


def by_size(texts: list[str | None], characters: int = 2_000_000) -> Iterator[slice]:
    """Slices of about this many characters, at least one text each."""
    start = size = 0
    for i, text in enumerate(texts):
        size += len(text or "")
        if size >= characters:
            yield slice(start, i + 1)
            start, size = i + 1, 0
    if start < len(texts):
        yield slice(start, len(texts))


def parts(texts: pa.StringArray, most_bytes: int) -> Iterator[tuple[slice, list[str | None]]]:
    """A column in slices of at most this many bytes, or of one longer text.

    Only one slice at a time is turned into Python strings.
    """
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    start = before = 0
    while start < len(texts):
        stop = max(start + 1, int(np.searchsorted(ends, before + most_bytes, side="right")))
        yield slice(start, stop), texts.slice(start, stop - start).to_pylist()
        start, before = stop, int(ends[stop - 1])
