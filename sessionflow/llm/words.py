"""Vectorized word splitting and hashing over Arrow text columns.

Every function works on the raw UTF-8 bytes of many texts at once, so a task
spends nanoseconds per byte and holds one chunk of about a megabyte at a time
(or one text, where that is longer)."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15 | 5
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(20250303).integers(1, 1 << 63, 256, dtype=np.uint64)

# Bytes of a word when words are split at ASCII white space.
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[0x20, *range(0x09, 0x0E)]] = False

# Bytes of a word when words are runs of ASCII letters, digits and non-ASCII text.
WORD_CHARS = np.zeros(256, bool)
WORD_CHARS[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

# Kinds of byte when words also end where letters and other characters meet.
LETTERS_OR_SYMBOLS = NOT_SPACE.astype(np.uint8) * 2
LETTERS_OR_SYMBOLS[WORD_CHARS] = 1

LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 0x20

_powers: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(n: int) -> list[np.ndarray]:
    """Powers of the hash base and of its inverse, up to at least ``n``."""
    if len(_powers[0]) <= n:
        size = max(n + 1, CHUNK_BYTES + 1)
        for k, base in enumerate((_BASE, _INVERSE)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[k] = np.multiply.accumulate(steps)
    return _powers


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits (one-to-one)."""
    h = h ^ (h >> np.uint64(30))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h = h ^ (h >> np.uint64(27))
    h = h * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


class Texts:
    """Consecutive texts: their bytes, and where each begins.

    ``is_word`` gives each byte its kind; a word is a run of bytes of one kind
    other than 0 (or False)."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, is_word: np.ndarray = NOT_SPACE, lower: bool = False):
        self.raw, self.offsets, self.is_word = data, offsets, is_word
        self.data = LOWER[data] if lower else data

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @cached_property
    def _spans(self) -> tuple[np.ndarray, np.ndarray]:
        kind = self.is_word[self.data]
        inside = kind > 0
        first = inside.copy()
        first[1:] &= kind[1:] != kind[:-1]
        last = inside.copy()
        last[:-1] &= kind[1:] != kind[:-1]
        edges = self.offsets[(self.offsets > 0) & (self.offsets < len(inside))]
        first[edges] = inside[edges]
        last[edges - 1] = inside[edges - 1]
        return np.flatnonzero(first), np.flatnonzero(last) + 1

    @property
    def starts(self) -> np.ndarray:
        """First byte of every word."""
        return self._spans[0]

    @property
    def ends(self) -> np.ndarray:
        """Byte after every word."""
        return self._spans[1]

    @cached_property
    def word_offsets(self) -> np.ndarray:
        """Number of each text's first word, and of all words at the end."""
        return np.searchsorted(self.starts, self.offsets)

    @cached_property
    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self)), np.diff(self.word_offsets))

    @cached_property
    def _sums(self) -> np.ndarray:
        out = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[self.data] * _power_tables(len(self.data))[0][: len(self.data)], out=out[1:])
        return out

    def hash_spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """64-bit hash of the bytes of each span; equal bytes hash alike anywhere."""
        self._sums
        h = (self._sums[ends] - self._sums[starts]) * _power_tables(len(self.data))[1][starts]
        return mix(h + (ends - starts).astype(np.uint64))

    @cached_property
    def hashes(self) -> np.ndarray:
        """Hash of every word."""
        return self.hash_spans(self.starts, self.ends)

    def windows(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of every run of ``n`` words within one text."""
        h = self.hashes
        size = len(h) - n + 1
        if size <= 0:
            return np.zeros(0, np.int64), np.zeros(0, np.uint64)
        total = h[:size].copy()
        for k in range(1, n):
            total *= np.uint64(_BASE)
            total += h[k : k + size]
        at = np.flatnonzero(np.arange(size) + n <= self.word_offsets[self.text_of_word[:size] + 1])
        return at, mix(total[at])

    def count(self, of: np.ndarray) -> np.ndarray:
        """Per text, how many of its bytes are marked in ``of`` (one flag per byte)."""
        total = np.zeros(len(of) + 1, np.int64)
        np.cumsum(of, out=total[1:])
        return np.diff(total[self.offsets])


def text_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of a string column and the offsets of its rows; nulls are empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    if data is None or not len(column):
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[at[0] : at[-1]], at - at[0]


def chunks(column: pa.Array, is_word: np.ndarray = NOT_SPACE, lower: bool = False) -> Iterator[tuple[int, int, Texts]]:
    """``(first row, end row, texts)`` for runs of rows of about ``CHUNK_BYTES``."""
    data, offsets = text_buffers(column)
    row = 0
    while row < len(column):
        end = int(np.searchsorted(offsets, offsets[row] + CHUNK_BYTES, "right")) - 1
        end = min(max(end, row + 1), len(column))
        at = offsets[row : end + 1]
        yield row, end, Texts(data[at[0] : at[-1]], at - at[0], is_word, lower)
        row = end
