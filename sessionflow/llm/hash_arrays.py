"""Counts by 64-bit hash, in files that tasks map into memory.

A table is cut into blocks.  Each is a sorted array of its entries' hashes: a
directory finds the few that share an entry's first bits, and 32 further bits
are stored, so that at any size about one lookup in 100 million meets a
stranger's entry.  Counts take one byte; the few of 255 or more are listed apart."""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from functools import lru_cache

import numpy as np

BUCKET = 16  # entries under one directory place, at least
OPEN_FILES = 20_000  # maps a process keeps, below the usual system limit of 65,530


def save(folder: str, name: str, values: np.ndarray) -> None:
    """Write an array so that a reader never sees a part, however often a task is run."""
    draft = f"{folder}/{name}.{uuid.uuid4().hex}"
    with open(draft, "wb") as f:
        np.save(f, values)
    os.replace(draft, f"{folder}/{name}.npy")


def narrow(values: np.ndarray) -> np.ndarray:
    """The values in as few bytes as the largest needs."""
    return values.astype(np.min_scalar_type(values.max(initial=0)))


def save_counts(folder: str, name: str, counts: np.ndarray) -> None:
    """Write a matrix of counts, a row for each entry."""
    flat = counts.ravel()
    large = np.flatnonzero(flat >= 255)
    save(folder, name, np.minimum(counts, 255).astype(np.uint8))
    save(folder, f"{name}-large", np.stack([large, flat[large]]))


def _split(keys: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Directory place and stored bits of each hash."""
    place = (keys >> np.uint64(1)) >> np.uint64(63 - bits)
    return place.astype(np.int64), ((keys << np.uint64(bits)) >> np.uint64(32)).astype(np.uint32)


def save_keys(folder: str, name: str, keys: np.ndarray) -> None:
    """Write the sorted hashes of a block."""
    bits = max(len(keys) // BUCKET, 1).bit_length() - 1
    place, stored = _split(keys, bits)
    save(folder, f"{name}-keys", stored)
    save(folder, f"{name}-places", narrow(np.searchsorted(place, np.arange((1 << bits) + 1))))


def by_block(block: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each block number with the places where it stands."""
    order = np.argsort(block, kind="stable")
    found, starts = np.unique(block[order], return_index=True)
    yield from zip(found.tolist(), np.split(order, starts[1:]), strict=True) if len(found) else ()


class HashArrays:
    """Reads the arrays of a folder."""

    def __init__(self, folder: str):
        self.folder = folder
        self.array = lru_cache(OPEN_FILES)(self._open)

    def _open(self, name: str) -> np.ndarray | None:
        path = f"{self.folder}/{name}.npy"
        return np.load(path, mmap_mode="r") if os.path.exists(path) else None

    def places(self, name: str, keys: np.ndarray) -> np.ndarray:
        """Row of each hash in a block, -1 where it has none."""
        stored, places = self.array(f"{name}-keys"), self.array(f"{name}-places")
        if stored is None or not len(stored):
            return np.full(len(keys), -1)
        place, wanted = _split(keys, (len(places) - 1).bit_length() - 1)
        low, end = places[place].astype(np.int64), places[place + 1].astype(np.int64)
        high = end.copy()
        for _ in range(int((high - low).max(initial=0)).bit_length()):
            middle = (low + high) >> 1
            less = (low < high) & (stored[np.minimum(middle, len(stored) - 1)] < wanted)
            high = np.where(less, high, np.minimum(middle, high))
            low = np.where(less, middle + 1, low)
        hit = (low < end) & (stored[np.minimum(low, len(stored) - 1)] == wanted)
        return np.where(hit, low, -1)

    def counts(self, name: str, rows: np.ndarray) -> np.ndarray:
        """The counts of some rows of a block, 0 for a row of -1."""
        small = self.array(name)
        found = small[np.maximum(rows, 0)].astype(np.int64)
        found[rows < 0] = 0
        at, column = np.nonzero(found == 255)
        if len(at):
            where, values = self.array(f"{name}-large")
            found[at, column] = values[np.searchsorted(where, rows[at] * small.shape[1] + column)]
        return found
