"""Quality classifier on random-indexing word vectors.

Every word has a sparse random index vector, made from its hash.  A word's
vector is the sum of the index vectors of its neighbours over the whole corpus;
words share a table of ``BUCKETS`` rows, so its size does not grow with the
corpus.  A document pools the vectors of its words, and a two-layer network,
with probabilities calibrated by a temperature, scores the pooled vector."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionflow.llm.training import TRAINING_ROWS, labelled_texts, sigmoid
from sessionflow.llm.words import LETTERS_OR_SYMBOLS, Texts, chunks

BUCKETS, SIZE = 1 << 15, 32
REACH = 2  # neighbours on either side
BLOCKS = 32  # parts in which the table is summed
POOLED = 2 * SIZE + 4
HIDDEN = 16


class QualityModel(NamedTuple):
    vectors: np.ndarray
    mean: np.ndarray
    scale: np.ndarray
    w1: np.ndarray
    b1: np.ndarray
    w2: np.ndarray
    b2: float
    temperature: float

    def predict(self, pooled: np.ndarray) -> np.ndarray:
        hidden = np.tanh((pooled - self.mean) / self.scale @ self.w1 + self.b1)
        return sigmoid((hidden @ self.w2 + self.b2) / self.temperature)


def _bucket(h: np.ndarray) -> np.ndarray:
    return (h % np.uint64(BUCKETS)).astype(np.int64)


def word_vectors(docs: DataFrame, text: str = "text") -> np.ndarray:
    """Unit vectors of all word buckets, summed over every text."""

    def neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(BUCKETS * SIZE)
        for batch in batches:
            for _, _, t in chunks(batch.column(0), LETTERS_OR_SYMBOLS):
                rows = _bucket(t.hashes) * SIZE
                for shift in (20, 30):  # two entries of the index vector
                    entry = (t.hashes >> np.uint64(shift)) % np.uint64(SIZE)
                    sign = 1.0 - 2 * ((t.hashes >> np.uint64(shift + 9)) & np.uint64(1))
                    entry = entry.astype(np.int64)
                    for k in range(1, REACH + 1):
                        same = t.text_of_word[k:] == t.text_of_word[:-k]
                        np.add.at(table, (rows[:-k] + entry[k:])[same], sign[k:][same])
                        np.add.at(table, (rows[k:] + entry[:-k])[same], sign[:-k][same])
        parts = table.astype(np.float32).reshape(BLOCKS, -1)
        yield pa.RecordBatch.from_arrays([pa.array(range(BLOCKS), pa.int32()), pa.array([p.tobytes() for p in parts])], ["block", "part"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, part in zip(batch.column(0).to_pylist(), batch.column(1)):
                values = np.frombuffer(part.as_py(), np.float32)
                sums[block] = sums[block] + values if block in sums else values.astype(np.float64)
        yield pa.RecordBatch.from_arrays(
            [pa.array([*sums], pa.int32()), pa.array([v.astype(np.float32).tobytes() for v in sums.values()], pa.binary())], ["block", "part"]
        )

    schema = "block int, part binary"
    summed = docs.select(text).mapInArrow(neighbours, schema).repartition(BLOCKS, "block").mapInArrow(add, schema)
    table = np.zeros((BLOCKS, BUCKETS * SIZE // BLOCKS), np.float32)
    for row in summed.collect():
        table[row["block"]] = np.frombuffer(row["part"], np.float32)
    table = table.reshape(BUCKETS, SIZE)
    return table / np.maximum(np.linalg.norm(table, axis=1, keepdims=True), 1e-9)


def pool(t: Texts, vectors: np.ndarray) -> np.ndarray:
    """Per text: mean and mean square of its words' vectors, how alike neighbours
    are, the mean's length and the logarithm of its number of words."""
    counts = np.diff(t.word_offsets)
    out, filled = np.zeros((len(t), POOLED), np.float32), np.flatnonzero(counts)
    if len(filled):
        words, at = vectors[_bucket(t.hashes)], t.word_offsets[filled]
        out[filled, :SIZE] = np.add.reduceat(words, at) / counts[filled, None]
        out[filled, SIZE : 2 * SIZE] = np.add.reduceat(words * words, at) / counts[filled, None]
        alike = np.append(np.einsum("ij,ij->i", words[1:], words[:-1]), 0)
        alike[t.word_offsets[filled + 1] - 1] = 0
        out[filled, -4] = np.add.reduceat(alike, at) / counts[filled]
        out[filled, -3] = np.add.reduceat((alike > 0.999).astype(np.float32), at) / counts[filled]
    out[:, -2] = np.linalg.norm(out[:, :SIZE], axis=1)
    out[:, -1] = np.log1p(counts)
    return out


def _fit_network(x: np.ndarray, y: np.ndarray, rounds: int = 60, batch: int = 128) -> list[np.ndarray]:
    """Weights by Adam on the log loss."""
    rng = np.random.default_rng(7)
    p = [rng.normal(0, x.shape[1] ** -0.5, (x.shape[1], HIDDEN)), np.zeros(HIDDEN), rng.normal(0, HIDDEN**-0.5, HIDDEN), np.zeros(1)]
    m, v, step = [0 * a for a in p], [0 * a for a in p], 0
    for _ in range(rounds):
        order = rng.permutation(len(x))
        for at in range(0, len(x), batch):
            xs, ys = x[order[at : at + batch]], y[order[at : at + batch]]
            h = np.tanh(xs @ p[0] + p[1])
            error = (sigmoid(h @ p[2] + p[3]) - ys) / len(xs)
            back = error[:, None] * p[2] * (1 - h * h)
            step += 1
            for k, g in enumerate((xs.T @ back + 1e-4 * p[0], back.sum(0), h.T @ error + 1e-4 * p[2], error.sum(keepdims=True))):
                m[k] = 0.9 * m[k] + 0.1 * g
                v[k] = 0.999 * v[k] + 0.001 * g * g
                p[k] = p[k] - 0.005 * (m[k] / (1 - 0.9**step)) / (np.sqrt(v[k] / (1 - 0.999**step)) + 1e-8)
    return p


def train_quality(
    docs: DataFrame, labels: DataFrame, where: Column | None = None, key: str = "doc_id", text: str = "text", label: str = "quality", rows: int = TRAINING_ROWS
) -> QualityModel:
    """Word vectors from all texts, the network from at most ``rows`` labelled
    ones that meet ``where``; every fifth of them only sets the temperature.

    Without labels of both classes all texts score alike."""
    vectors = word_vectors(docs, text)

    def pooled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, t in chunks(batch.column(0), LETTERS_OR_SYMBOLS):
                yield pa.RecordBatch.from_arrays([pa.array([*pool(t, vectors)], pa.list_(pa.float32())), batch.column(1).slice(first, end - first)], ["x", "y"])

    sample = labelled_texts(docs, labels, label, where, key, text, rows)
    found = sample.select(text, label).mapInArrow(pooled, "x array<float>, y int").toArrow()
    x = np.array(found["x"].to_pylist(), np.float64).reshape(found.num_rows, POOLED)
    y = found["y"].to_numpy().astype(np.float64)
    mean, scale = (x.mean(0), x.std(0) + 1e-6) if len(x) else (np.zeros(x.shape[1]), np.ones(x.shape[1]))
    last = np.arange(len(x)) % 5 == 4
    if len({*y[~last]}) < 2:
        share = (y.sum() + 1) / (len(y) + 2)
        return QualityModel(vectors, mean, scale, np.zeros((x.shape[1], HIDDEN)), np.zeros(HIDDEN), np.zeros(HIDDEN), float(np.log(share / (1 - share))), 1.0)
    z = (x - mean) / scale
    w1, b1, w2, b2 = _fit_network(z[~last], y[~last])
    logits = np.tanh(z[last] @ w1 + b1) @ w2 + b2
    grid = np.geomspace(0.25, 8, 61)
    loss = [-np.mean(np.log(np.where(y[last] == 1, sigmoid(logits / t), 1 - sigmoid(logits / t)) + 1e-12)) for t in grid]
    return QualityModel(vectors, mean, scale, w1, b1, w2, float(b2[0]), float(grid[int(np.argmin(loss))]) if last.any() else 1.0)


def score_quality(docs: DataFrame, model: QualityModel, keys: tuple[str, ...] = ("doc_id",), text: str = "text") -> DataFrame:
    """One row per document: ``keys``, ``score`` (0 to 1) and ``predicted``
    (1 from a score of one half).  A null text is scored like an empty one."""
    n = len(keys)
    source = docs.select(*keys, text)
    shared = docs.sparkSession.sparkContext.broadcast(model)  # BUCKETS * SIZE floats, whatever the corpus

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, t in chunks(batch.column(n), LETTERS_OR_SYMBOLS):
                score = shared.value.predict(pool(t, shared.value.vectors))
                yield pa.RecordBatch.from_arrays(
                    [*(c.slice(first, end - first) for c in batch.columns[:n]), pa.array(score), pa.array((score >= 0.5).astype(np.int32))],
                    [*keys, "score", "predicted"],
                )

    head = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in source.schema.fields[:n])
    return source.mapInArrow(run, f"{head}, score double, predicted int")
