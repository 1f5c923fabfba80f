"""Rule-based quality filter, run as a short-circuit cascade.

Two base rules are fixed: a text needs 50 words, and at most half of its words
may stand in repeated three-word windows.  The other rules are ordered by what
they reject per second on a sample, and each sees only the texts that every
earlier rule let pass.  The order changes the cost, never the verdict."""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from sessionflow.llm.words import Texts, chunks

MIN_WORDS = 50
MAX_REPEATED_SHARE = 50  # per cent of a text's words
MAX_SYMBOLS_PER_WORD = 0.25
MAX_CAPITAL_WORDS = 0.5
MAX_DUPLICATE_LINES = 0.5
MAX_MEAN_WORD_CHARS = 40
SAMPLE_ROWS = 2000

SYMBOLS = np.zeros(256, bool)
SYMBOLS[list(b"#*$%&|<>")] = True


class Rule(NamedTuple):
    """``rejects`` takes texts and gives one flag per text."""

    name: str
    rejects: Callable[[Texts], np.ndarray]


def n_words(t: Texts) -> np.ndarray:
    return np.diff(t.word_offsets)


def word_chars(t: Texts) -> np.ndarray:
    """Code points inside words."""
    return t.count(t.is_word[t.data] & ((t.data & 0xC0) != 0x80))


def n_symbols(t: Texts) -> np.ndarray:
    return t.count(SYMBOLS[t.data])


def _lines(t: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Text number and hash of every line that has a word."""
    breaks = np.flatnonzero(t.data == 0x0A)
    starts = np.union1d(breaks + 1, t.offsets[:-1])
    starts = starts[starts < len(t.data)]
    ends = np.append(starts[1:], len(t.data))
    ends = ends - ((ends > starts) & (t.data[ends - 1] == 0x0A)) if len(starts) else ends
    filled = np.searchsorted(t.starts, ends) > np.searchsorted(t.starts, starts)
    starts, ends = starts[filled], ends[filled]
    return np.searchsorted(t.offsets, starts, "right") - 1, t.hash_spans(starts, ends)


def _per_text(texts: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """The hashes, made different for different texts."""
    return hashes ^ (texts.astype(np.uint64) * np.uint64(0xD1B54A32D192ED03))


def n_duplicate_lines(t: Texts) -> np.ndarray:
    """Lines with a word that equal an earlier line of the text."""
    text, hashes = _lines(t)
    _, first = np.unique(_per_text(text, hashes), return_index=True)
    return np.bincount(text, minlength=len(t)) - np.bincount(text[first], minlength=len(t))


def n_repeated_words(t: Texts) -> np.ndarray:
    """Words in three-word windows that the text has twice or more."""
    at, hashes = t.windows(3)
    key = _per_text(t.text_of_word[at], hashes)
    order = np.argsort(key)
    same = key[order][1:] == key[order][:-1]
    again = np.zeros(len(at), bool)
    again[order[1:][same]] = True
    again[order[:-1][same]] = True
    covered = np.zeros(len(t.starts), bool)
    for k in range(3):
        covered[at[again] + k] = True
    return np.bincount(t.text_of_word[covered], minlength=len(t))


def _mostly_symbols(t: Texts) -> np.ndarray:
    return n_symbols(t) > MAX_SYMBOLS_PER_WORD * n_words(t)


def _mostly_capitals(t: Texts) -> np.ndarray:
    """Words of two letters and more without any small ASCII letter."""
    small = np.zeros(len(t.data) + 1, np.int64)
    np.cumsum((t.data >= 0x61) & (t.data <= 0x7A), out=small[1:])
    large = np.zeros(len(t.data) + 1, np.int64)
    np.cumsum((t.data >= 0x41) & (t.data <= 0x5A), out=large[1:])
    shouted = (small[t.ends] == small[t.starts]) & (large[t.ends] - large[t.starts] >= 2)
    return np.bincount(t.text_of_word[shouted], minlength=len(t)) > MAX_CAPITAL_WORDS * n_words(t)


def _mostly_duplicate_lines(t: Texts) -> np.ndarray:
    text, _ = _lines(t)
    return n_duplicate_lines(t) > MAX_DUPLICATE_LINES * np.bincount(text, minlength=len(t))


def _endless_words(t: Texts) -> np.ndarray:
    return word_chars(t) > MAX_MEAN_WORD_CHARS * n_words(t)


RULES = (
    Rule("symbols", _mostly_symbols),
    Rule("capitals", _mostly_capitals),
    Rule("duplicate_lines", _mostly_duplicate_lines),
    Rule("endless_words", _endless_words),
)


def rule_order(docs: DataFrame, text: str = "text", rules: tuple[Rule, ...] = RULES, sample_rows: int = SAMPLE_ROWS) -> list[Rule]:
    """The rules by rejected texts per second, best first, as measured on the
    first ``sample_rows`` texts; rules that reject none there come last, cheapest first."""

    sample = pa.array([row[0] for row in docs.select(text).take(sample_rows)], pa.string())
    seen = []
    for rule in rules:
        rejected, seconds = 0, 0.0
        for _, _, t in chunks(sample):
            began = time.perf_counter()
            rejected += int(rule.rejects(t).sum())
            seconds += time.perf_counter() - began
        seen.append((-rejected / max(seconds, 1e-9), seconds))
    return [rules[k] for k in sorted(range(len(rules)), key=seen.__getitem__)]


SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, rejected_by string"
)


def _assess(column: pa.Array, order: list[Rule]) -> dict[str, np.ndarray]:
    """The columns of ``SCHEMA`` for a column of texts."""
    parts = []
    for _, _, t in chunks(column):
        words, repeated = n_words(t), n_repeated_words(t)
        parts.append((words, word_chars(t), n_symbols(t), n_duplicate_lines(t), repeated, (words < MIN_WORDS) | (100 * repeated > MAX_REPEATED_SHARE * words)))
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")
    out = {n: np.concatenate([p[k] for p in parts]) if parts else np.zeros(0, bool if n == "base_failed" else np.int64) for k, n in enumerate(names)}
    rejected_by = np.where(out["base_failed"], "base", None).astype(object)
    for rule in order:
        rows = np.flatnonzero(np.equal(rejected_by, None))
        for first, end, t in chunks(column.take(pa.array(rows))):
            rejected_by[rows[first:end][rule.rejects(t)]] = rule.name
    return out | {"kept": np.equal(rejected_by, None), "rejected_by": rejected_by}


def assess_quality(docs: DataFrame, keys: tuple[str, ...] = ("doc_id",), text: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """One row per document: ``keys``, its counts, and whether the rules keep it.

    ``rejected_by`` names the first rule of the cascade that rejects the text
    (``base`` for the two fixed rules), or is null.  A null text has no words,
    so the base rules reject it.  Other columns of ``docs`` are left out, so
    their names never clash with the result's."""
    order = rule_order(docs, text, rules)
    n = len(keys)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = _assess(batch.column(n), order)
            kinds = [pa.int64()] * 5 + [pa.bool_()] * 2 + [pa.string()]
            yield pa.RecordBatch.from_arrays(
                batch.columns[:n] + [pa.array(v, k) for v, k in zip(found.values(), kinds, strict=True)], [*keys, *found]
            )

    source = docs.select(*keys, text)
    head = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in source.schema.fields[:n])
    return source.mapInArrow(run, f"{head}, {SCHEMA}")


def keep_quality(docs: DataFrame, text: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The rows of ``docs``, unchanged, whose text the rules keep."""
    order, at = rule_order(docs, text, rules), docs.columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(_assess(batch.column(at), order)["kept"]))

    return docs.mapInArrow(run, docs.schema)
