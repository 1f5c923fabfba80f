"""Toxicity scores from a classifier chain.

The chain predicts one category after the other.  Each link is a linear model
over the words and word beginnings that tell toxic from other texts, plus the
probabilities of all earlier categories.  Links are trained on out-of-fold
probabilities, so they meet the same kind of input in training and in use."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionflow.llm.training import TRAINING_ROWS, fit_logistic, labelled_texts, sigmoid
from sessionflow.llm.words import WORD_CHARS, Texts, chunks

# English words that place a text marked toxic in a narrower category.
CATEGORY_WORDS = {
    "insult": ["idiot", "moron", "clown", "loser", "scum", "trash"],
    "contempt": ["worthless", "pathetic", "disgusting", "stupid"],
}
PREFIX_BYTES = (5, 6, 7, 8)
FEATURES = 256
LEAST_TEXTS = 5  # labelled texts a feature must occur in
LEAST_SPREADS = 3.5  # standard deviations from what chance would give
FOLDS = 5


class Chain(NamedTuple):
    """``features``: sorted hashes; ``weights``: per category, those of the
    features, of the earlier categories' log-odds and the intercept."""

    categories: tuple[str, ...]
    features: np.ndarray
    weights: tuple[np.ndarray, ...]

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Probabilities, a column per category."""
        odds = np.zeros((len(x), 0), np.float32)
        for w in self.weights:
            odds = np.hstack([odds, (np.hstack([x, _squash(odds)]) @ w[:-1] + w[-1])[:, None]])
        return sigmoid(odds.astype(np.float64))


def _squash(odds: np.ndarray) -> np.ndarray:
    """Log-odds of earlier links as inputs of later ones, of the features' size."""
    return np.tanh(odds / 4)


def text_features(t: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Text number and hash of each word and of each longer word's beginnings."""
    texts, hashes = [t.text_of_word], [t.hashes]
    for n in PREFIX_BYTES:
        longer = np.flatnonzero(t.ends - t.starts > n)
        texts.append(t.text_of_word[longer])
        hashes.append(t.hash_spans(t.starts[longer], t.starts[longer] + n) ^ np.uint64(n))
    return np.concatenate(texts), np.concatenate(hashes)


def _presence(t: Texts, features: np.ndarray) -> np.ndarray:
    """One row per text, with 1 for each feature it has."""
    x = np.zeros((len(t), len(features)), np.float32)
    if len(features):
        text, h = text_features(t)
        at = np.minimum(np.searchsorted(features, h), len(features) - 1)
        hit = features[at] == h
        x[text[hit], at[hit]] = 1
    return x


def _telling_features(found: list[np.ndarray], y: np.ndarray) -> np.ndarray:
    """The features whose share differs most between texts with and without the label."""
    if not found:
        return np.zeros(0, np.uint64)
    names, place = np.unique(np.concatenate(found), return_inverse=True)
    toxic = np.repeat(y, [len(f) for f in found])
    total, with_label = np.bincount(place, minlength=len(names)), np.bincount(place, toxic, minlength=len(names))
    share = total / len(y)
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-9) * max(y.sum(), 1))
    z = np.where(total >= LEAST_TEXTS, np.abs(with_label - share * y.sum()) / spread, 0)
    best = np.argsort(-z, kind="stable")[:FEATURES]
    return np.sort(names[best[z[best] > LEAST_SPREADS]])


def train_toxicity(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic", rows: int = TRAINING_ROWS) -> Chain:
    """Fit the chain on at most ``rows`` labelled texts; its last category is
    ``label`` itself, the earlier ones are its narrower categories.

    Without labelled texts the chain gives every text the same probability."""
    sample = labelled_texts(docs, labels, label, key=key, text=text, rows=rows)
    for name, words in CATEGORY_WORDS.items():
        sample = sample.withColumn(f"_{name}", (F.col(label) == 1) & F.lower(text).rlike(rf"\b({'|'.join(words)})\b"))
    marks = [*(f"_{name}" for name in CATEGORY_WORDS), label]

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, t in chunks(batch.column(0), WORD_CHARS, lower=True):
                of, h = text_features(t)
                order = np.argsort(of, kind="stable")
                parts = np.split(h[order], np.searchsorted(of[order], np.arange(1, len(t))))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([np.unique(p).tobytes() for p in parts], pa.binary()), *(c.slice(first, end - first) for c in batch.columns[1:])],
                    ["features", *marks],
                )

    found = sample.select(text, *(F.col(m).cast("int").alias(m) for m in marks)).mapInArrow(
        features, "features binary, " + ", ".join(f"`{m}` int" for m in marks)
    ).toArrow()
    rows_found = [np.frombuffer(v.as_py(), np.uint64) for v in found["features"]]
    y = np.array([found[m].to_numpy() for m in marks], np.float32)
    chosen = _telling_features(rows_found, y[-1])
    x = np.array([np.isin(chosen, f, assume_unique=True) for f in rows_found], np.float32).reshape(len(rows_found), len(chosen))
    fold = np.arange(len(x)) % FOLDS
    odds, weights = np.zeros((len(x), 0), np.float32), []
    for target in y:
        inputs, held_out = np.hstack([x, _squash(odds)]), np.zeros((len(x), 1), np.float32)
        for k in range(FOLDS if len(x) else 0):
            w = fit_logistic(inputs[fold != k], target[fold != k])
            held_out[fold == k, 0] = inputs[fold == k] @ w[:-1] + w[-1]
        weights.append(fit_logistic(inputs, target) if len(x) else np.append(np.zeros(inputs.shape[1]), -30.0))
        odds = np.hstack([odds, held_out])
    return Chain((*CATEGORY_WORDS, label), chosen, tuple(weights))


def score_toxicity(docs: DataFrame, chain: Chain, keys: tuple[str, ...] = ("doc_id",), text: str = "text") -> DataFrame:
    """One row per document: ``keys``, a probability ``p_<category>`` for each
    category, and ``is_toxic`` where the last one is at least one half.

    A null text is scored like an empty one.  Other columns are left out."""
    n = len(keys)
    source = docs.select(*keys, text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, t in chunks(batch.column(n), WORD_CHARS, lower=True):
                p = chain.predict(_presence(t, chain.features))
                yield pa.RecordBatch.from_arrays(
                    [*(c.slice(first, end - first) for c in batch.columns[:n]), *map(pa.array, p.T.copy()), pa.array(p[:, -1] >= 0.5)],
                    [*keys, *(f"p_{c}" for c in chain.categories), "is_toxic"],
                )

    head = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in source.schema.fields[:n])
    return source.mapInArrow(run, f"{head}, {', '.join(f'p_{c} double' for c in chain.categories)}, is_toxic boolean")
