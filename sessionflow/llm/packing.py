"""Arrays in binary columns: many small values travel as one row per shuffle block."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def pack(values: np.ndarray) -> bytes:
    """Bytes of the values, each significance apart, so they compress well."""
    return np.ascontiguousarray(values.view(np.uint8).reshape(len(values), values.itemsize).T).tobytes()


def unpack(data: bytes, kind: type) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


def packed_rows(blocks: np.ndarray, starts: np.ndarray, columns: dict[str, np.ndarray | None]) -> pa.RecordBatch:
    """A row for each block with its stretch of every column, packed; a column
    given as None is null."""
    size = next(len(c) for c in columns.values() if c is not None)
    ends = [*starts[1:], size][: len(starts)]
    packed = [
        pa.array([None if c is None else pack(c[a:b]) for a, b in zip(starts, ends, strict=True)], pa.binary()) for c in columns.values()
    ]
    return pa.RecordBatch.from_arrays([pa.array(blocks, pa.int64()), *packed], ["block", *columns])


def hash_blocks(h: np.ndarray, blocks: int) -> np.ndarray:
    """Block of each 64-bit hash; blocks are equal ranges of hashes in order."""
    return (((h >> np.uint64(32)) * np.uint64(blocks)) >> np.uint64(32)).astype(np.int64)


def runs(sorted_values: np.ndarray) -> np.ndarray:
    """Where each run of equal values begins."""
    return np.flatnonzero(np.append(True, sorted_values[1:] != sorted_values[:-1])[: len(sorted_values)])
