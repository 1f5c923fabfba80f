"""Three-word language model with interpolated modified Kneser-Ney smoothing.

Spark first counts the words of the training texts and numbers them, frequent
words low, so that triples of numbers take little room in a shuffle.  The triples
then meet in the block of their first two words, the different triples in
the block of their last two, and the different pairs at each word.  Every block is
written as sorted hash arrays to a folder that all executors share.  Scoring tasks
map those files into memory, so a model may be larger than a worker's memory.

A word's probability after two others is interpolated with that after one, which
counts the different words before the pair, with that of the word alone, which
counts the different words before it, and with a uniform one for unknown words."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from typing import NamedTuple
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionflow.config import fresh_dir
from sessionflow.llm.hash_arrays import HashArrays, by_block, narrow, save, save_counts, save_keys
from sessionflow.llm.packing import hash_blocks, packed_rows, unpack
from sessionflow.llm.words import Texts, chunks, mix

END = np.uint64(2)  # stands for a text's end among word hashes
UNKNOWN, BEGIN, AFTER_END = 0, 1, 2  # numbers of no word: words are numbered from the number of blocks on
MIN_BLOCKS = 4
BATCH_TOKENS = 1_000_000  # tokens or entries a task holds before it passes them on
SIZES = ("entries", "total", "n1", "n2", "n3", "n4")

Columns = dict[str, np.ndarray]


def tokens(t: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word and text end, and each text's first one."""
    return np.insert(t.hashes, t.word_offsets[1:], END), t.word_offsets[:-1] + np.arange(len(t))


def _before(values: np.ndarray, starts: np.ndarray, first: int) -> np.ndarray:
    """What stands before each token, ``first`` at the start of a text."""
    out = np.append(first, values[:-1])
    out[starts] = first
    return out


def _pair(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return mix(a.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + b.astype(np.uint64))


def _summed(columns: Columns, keys: int) -> Columns:
    """Rows with equal first ``keys`` columns made one, the others added up."""
    by = list(columns)[:keys]
    order = np.lexsort([columns[c] for c in reversed(by)])
    values = {c: v[order] for c, v in columns.items()}
    new = np.ones(len(order), bool)
    new[1:] = np.any([values[c][1:] != values[c][:-1] for c in by], axis=0)
    first = np.flatnonzero(new)
    return {c: v[first] if c in by else np.add.reduceat(v, first) if len(first) else v for c, v in values.items()}


def _size_classes(counts: np.ndarray) -> np.ndarray:
    """Whether each count is one, two, or more."""
    return np.stack([counts == 1, counts == 2, counts > 2], axis=1).astype(np.int64)


def _sizes(counts: np.ndarray) -> np.ndarray:
    return np.array([len(counts), counts.sum(), *((counts == k).sum() for k in range(1, 5))], np.int64)


class Discounts(NamedTuple):
    """What is taken off counts of one, two, and three or more."""

    one: float
    two: float
    more: float

    @classmethod
    def estimate(cls, n1: int, n2: int, n3: int, n4: int) -> Discounts:
        y = n1 / max(n1 + 2 * n2, 1)
        raw = (k - (k + 1) * y * b / a if a else k / 2 for k, a, b in ((1, n1, n2), (2, n2, n3), (3, n3, n4)))
        return cls(*(min(max(d, 0.1 * k), 0.95 * k) for k, d in enumerate(raw, 1)))

    def taken(self, counts: np.ndarray) -> np.ndarray:
        """The counts after the discount."""
        return counts - np.array([0.0, *self])[np.minimum(counts, 3)]

    def left(self, total: np.ndarray, classes: np.ndarray) -> np.ndarray:
        """Share of a context that its discounts leave for the next shorter one."""
        return np.where(total > 0, classes @ np.array(self) / np.maximum(total, 1), 1.0)


class Model(NamedTuple):
    """Totals of a trained model and the folder with its arrays."""

    folder: str
    blocks: int
    words: int
    tokens: int
    pairs: int
    left: float  # what the discounts of single words leave for unknown ones
    triple_discounts: Discounts
    pair_discounts: Discounts
    word_discounts: Discounts


def _mapped_folder(docs: DataFrame, folder: str | None) -> str:
    where = urlparse(folder or fresh_dir(docs.sparkSession, "language-model"))
    if where.scheme not in ("", "file"):
        raise ValueError("the model folder must be a mounted path that all executors share, to be mapped into memory")
    os.makedirs(where.path, exist_ok=True)
    return where.path


class _Outbox:
    """Gathers counted rows and packs them by block, a batch at a time."""

    def __init__(self, keys: int, blocks_of: Callable[[Columns], np.ndarray]):
        self.keys, self.blocks_of = keys, blocks_of
        self.held: list[Columns] = []

    def add(self, columns: Columns) -> Iterator[pa.RecordBatch]:
        self.held.append(columns)
        if sum(len(next(iter(c.values()))) for c in self.held) >= BATCH_TOKENS:
            yield from self.rest()

    def rest(self) -> Iterator[pa.RecordBatch]:
        if self.held:
            joined = {c: np.concatenate([h.pop(c) for h in self.held]) for c in list(self.held[0])}
            self.held = []
            found = _summed(joined, self.keys)
            block = self.blocks_of(found)
            order = np.argsort(block, kind="stable")
            numbers, starts = np.unique(block[order], return_index=True)
            yield packed_rows(numbers, starts, {c: v[order] for c, v in found.items()})


def _blocks(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[tuple[int, Columns]]:
    """The summed rows of each block, from packed rows sorted by block."""

    def joined() -> Columns:
        return _summed({c: np.concatenate([unpack(r[c], np.int64) for r in rows]) for c in rows[0] if c != "block"}, keys)

    rows: list[dict] = []
    for batch in batches:
        for row in batch.to_pylist():
            if rows and row["block"] != rows[0]["block"]:
                yield rows[0]["block"], joined()
                rows = []
            rows.append(row)
    if rows:
        yield rows[0]["block"], joined()


def _exchanged(rows: DataFrame) -> DataFrame:
    return rows.repartition("block").sortWithinPartitions("block")


def _schema(*columns: str) -> str:
    return ", ".join(["block long", *(f"{c} binary" for c in columns)])


def _number_words(texts: DataFrame, path: str, blocks: int) -> tuple[int, int]:
    """Write each word's number and count; return how many words and tokens there are."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = _Outbox(1, lambda c: hash_blocks(c["word"].view(np.uint64), blocks))
        for batch in batches:
            for _, _, t in chunks(batch.column(0), lower=True):
                word, n = np.unique(tokens(t)[0], return_counts=True)
                yield from out.add({"word": word.view(np.int64), "count": n})
        yield from out.rest()

    def store(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, found in _blocks(batches, 1):
            word, n = found["word"].view(np.uint64), found["count"]
            order = np.lexsort((word, -n))
            rank = np.empty(len(word), np.int64)
            rank[order] = np.arange(1, len(word) + 1)
            by_hash = np.argsort(word)
            save(path, f"words-{block}", word[by_hash])
            save(path, f"ranks-{block}", narrow(rank[by_hash]))
            save_counts(path, f"counts-{block}", np.append(0, n[order])[:, None])
            yield pa.RecordBatch.from_pydict({"words": [len(word)], "tokens": [int(n.sum())]})

    counted = _exchanged(texts.mapInArrow(count, _schema("word", "count")))
    sums = counted.mapInArrow(store, "words long, tokens long").agg(F.sum("words"), F.sum("tokens")).first()
    return sums[0] or 0, sums[1] or 0


def _store_contexts(texts: DataFrame, path: str, blocks: int) -> None:
    """Write what follows every pair of words, how many different words stand
    before it, and the same for single words."""

    def pair_blocks(c: Columns) -> np.ndarray:
        first, second, *_ = c.values()
        return hash_blocks(_pair(first, second), blocks)

    def count_triples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = Reader(path, blocks)
        out = _Outbox(3, pair_blocks)
        for batch in batches:
            for _, _, t in chunks(batch.column(0), lower=True):
                hashes, starts = tokens(t)
                names, at = np.unique(hashes, return_inverse=True)
                word = reader.numbers(names)[at]
                before = _before(word, starts, BEGIN)
                ends = np.append(starts[1:], len(word)) - 1
                # A text's end is followed too, so that every pair is also a context.
                first = np.concatenate([_before(before, starts, BEGIN), before[ends]])
                last = np.concatenate([word, np.full(len(ends), AFTER_END)])
                yield from out.add({"first": first, "second": np.concatenate([before, word[ends]]), "third": last, "count": np.ones(len(last), np.int64)})
        yield from out.rest()

    def store_triples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = _Outbox(2, pair_blocks)
        for block, found in _blocks(batches, 3):
            real = found["third"] != AFTER_END
            n = found["count"] * real
            pair = _pair(found["first"], found["second"])
            context = np.flatnonzero(np.append(True, pair[1:] != pair[:-1]))
            key = mix(pair[context])
            order = np.argsort(key)
            save_keys(path, f"pairs-{block}", key[order])
            save_counts(path, f"pairs-{block}", np.add.reduceat(np.column_stack([n, _size_classes(n)]), context)[order])
            key = _pair(pair, found["third"])[real]
            order = np.argsort(key)
            save_keys(path, f"triples-{block}", key[order])
            save_counts(path, f"triples-{block}", n[real][order][:, None])
            save(path, f"triples-{block}-sizes", _sizes(n[real]))
            yield from out.add({"first": found["second"][real], "second": found["third"][real], "preceding": np.ones(real.sum(), np.int64)})
        yield from out.rest()

    def store_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = HashArrays(path)
        out = _Outbox(1, lambda c: c["word"] % blocks)
        for block, found in _blocks(batches, 2):
            n = found["preceding"]
            counts = np.zeros((len(reader.array(f"pairs-{block}-keys")), 1), np.int64)
            counts[reader.places(f"pairs-{block}", mix(_pair(found["first"], found["second"]))), 0] = n
            save_counts(path, f"preceding-{block}", counts)
            save(path, f"pairs-{block}-sizes", _sizes(n))
            none = np.zeros_like(n)
            followed = dict(zip(("once", "twice", "more"), _size_classes(n).T, strict=True))
            yield from out.add({"word": found["first"], "preceding": none, "total": n, **followed})
            yield from out.add({"word": found["second"], "preceding": none + 1, "total": none, **dict.fromkeys(followed, none)})
        yield from out.rest()

    def store_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, found in _blocks(batches, 1):
            word, *columns = found.values()
            row = word // blocks
            counts = np.zeros((row.max() + 1, len(columns)), np.int64)
            counts[row] = np.column_stack(columns)
            save_counts(path, f"contexts-{block}", counts)
            save(path, f"words-{block}-sizes", _sizes(found["preceding"][word != BEGIN]))
            yield pa.RecordBatch.from_pydict({"words": [len(word)]})

    triples = _exchanged(texts.mapInArrow(count_triples, _schema("first", "second", "third", "count")))
    pairs = _exchanged(triples.mapInArrow(store_triples, _schema("first", "second", "preceding")))
    words = _exchanged(pairs.mapInArrow(store_pairs, _schema("word", "preceding", "total", "once", "twice", "more")))
    words.mapInArrow(store_words, "words long").agg(F.sum("words")).collect()


def train(docs: DataFrame, text: str = "text", folder: str | None = None) -> Model:
    """Count all of ``docs`` and write the model below ``folder``, by default a
    new one in the session's shared folder.  A null text counts as empty, and a
    repeated row as often as it stands there."""
    spark = docs.sparkSession
    path = _mapped_folder(docs, folder)
    blocks = max(4 * int(spark.conf.get("spark.sql.shuffle.partitions")), MIN_BLOCKS)
    n_words, n_tokens = _number_words(docs.select(text), path, blocks)
    _store_contexts(docs.select(text), path, blocks)

    def sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = HashArrays(path)
        for batch in batches:
            for kind in ("triples", "pairs", "words"):
                found = [reader.array(f"{kind}-{block}-sizes") for block in batch.column(0).to_pylist()]
                total = np.sum([f for f in found if f is not None] or [np.zeros(len(SIZES), np.int64)], axis=0)
                yield pa.RecordBatch.from_pylist([{"kind": kind} | dict(zip(SIZES, total.tolist(), strict=True))])

    rows = spark.range(blocks).mapInArrow(sizes, "kind string, " + ", ".join(f"{c} long" for c in SIZES))
    totals = {r["kind"]: r for r in rows.groupBy("kind").agg(*(F.sum(c).alias(c) for c in SIZES)).collect()}
    of_triples, of_pairs, of_words = (Discounts.estimate(*(totals[kind][f"n{k}"] for k in range(1, 5))) for kind in ("triples", "pairs", "words"))
    words = totals["words"]
    taken = of_words.one * words["n1"] + of_words.two * words["n2"] + of_words.more * (words["entries"] - words["n1"] - words["n2"])
    left = taken / words["total"] if words["total"] else 1.0
    return Model(path, blocks, n_words, n_tokens, words["total"], left, of_triples, of_pairs, of_words)


class Reader(HashArrays):
    """Looks words and their contexts up in a model's memory-mapped arrays."""

    def __init__(self, folder: str, blocks: int):
        super().__init__(folder)
        self.blocks = blocks

    def numbers(self, hashes: np.ndarray) -> np.ndarray:
        """Number of each word, ``UNKNOWN`` where it was not trained on."""
        out = np.full(len(hashes), UNKNOWN)
        for block, at in by_block(hash_blocks(hashes, self.blocks)):
            words = self.array(f"words-{block}")
            if words is not None:
                row = np.minimum(np.searchsorted(words, hashes[at]), len(words) - 1)
                hit = words[row] == hashes[at]
                out[at[hit]] = self.array(f"ranks-{block}")[row[hit]].astype(np.int64) * self.blocks + block
        return out

    def of_words(self, numbers: np.ndarray) -> np.ndarray:
        """Per word: its count, the different words before it, and as a context its
        total and its followers of size one, two and more."""
        out = np.zeros((len(numbers), 6), np.int64)
        for block, at in by_block(numbers % self.blocks):
            row = np.where(numbers[at] == UNKNOWN, -1, numbers[at] // self.blocks)
            if self.array(f"counts-{block}") is not None:
                out[at, :1] = self.counts(f"counts-{block}", row)
            if self.array(f"contexts-{block}") is not None:
                out[at, 1:] = self.counts(f"contexts-{block}", row)
        return out

    def of_pairs(self, pair: np.ndarray) -> np.ndarray:
        """Per pair: its total and followers by size, and the different words before it."""
        out = np.zeros((len(pair), 5), np.int64)
        for block, at in by_block(hash_blocks(pair, self.blocks)):
            row = self.places(f"pairs-{block}", mix(pair[at]))
            at, row = at[row >= 0], row[row >= 0]
            if len(at):
                out[at, :4] = self.counts(f"pairs-{block}", row)
                if self.array(f"preceding-{block}") is not None:
                    out[at, 4:] = self.counts(f"preceding-{block}", row)
        return out

    def of_triples(self, pair: np.ndarray, word: np.ndarray) -> np.ndarray:
        """How often each word follows a pair."""
        out = np.zeros(len(pair), np.int64)
        for block, at in by_block(hash_blocks(pair, self.blocks)):
            row = self.places(f"triples-{block}", _pair(pair[at], word[at]))
            at, row = at[row >= 0], row[row >= 0]
            if len(at):
                out[at] = self.counts(f"triples-{block}", row)[:, 0]
        return out


def _score(reader: Reader, m: Model, t: Texts) -> Columns:
    """Per text: tokens, known tokens, and the logarithms (base 10) of its
    probability by single words with one added to each count, and by the model."""
    hashes, starts = tokens(t)
    names, at = np.unique(hashes, return_inverse=True)
    numbers = np.append(reader.numbers(names), BEGIN)
    count, preceding, total, *classes = reader.of_words(numbers).T
    alone = m.word_discounts.taken(preceding) / max(m.pairs, 1) + m.left / (m.words + 1)
    share = m.pair_discounts.left(total, np.stack(classes, axis=1))

    before = _before(at, starts, len(names))
    pair = np.append(_pair(numbers[before], numbers[at]), _pair(np.array([BEGIN]), np.array([BEGIN])))
    found = reader.of_pairs(pair)
    after_one = m.pair_discounts.taken(found[:-1, 4]) / np.maximum(total[before], 1) + share[before] * alone[at]

    context = _before(np.arange(len(at)), starts, len(at))  # the pair that ends before each token
    followed = found[context]
    seen = np.zeros(len(at), np.int64)
    able = np.flatnonzero((followed[:, 0] > 0) & (count[at] > 0))
    seen[able] = reader.of_triples(pair[context[able]], numbers[at[able]])
    after_two = m.triple_discounts.taken(seen) / np.maximum(followed[:, 0], 1) + m.triple_discounts.left(followed[:, 0], followed[:, 1:4]) * after_one

    n = len(t)
    text = np.repeat(np.arange(n), np.diff(t.word_offsets) + 1)
    return {
        "n_tokens": np.bincount(text, minlength=n),
        "n_known": np.bincount(text[count[at] > 0], minlength=n),
        "base_score": np.bincount(text, np.log10((count[at] + 1) / (m.tokens + m.words + 1)), minlength=n),
        "score": np.bincount(text, np.log10(after_two), minlength=n),
    }


def score_texts(docs: DataFrame, model: Model, keys: tuple[str, ...] = ("doc_id",), text: str = "text") -> DataFrame:
    """One row per document: ``keys``, ``n_tokens`` (words and the text's end),
    ``n_known``, ``base_score``, ``score`` and ``perplexity``, the model's per token."""
    n = len(keys)
    source = docs.select(*keys, text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = Reader(model.folder, model.blocks)
        for batch in batches:
            for first, end, t in chunks(batch.column(n), lower=True):
                found = _score(reader, model, t)
                found["perplexity"] = 10 ** (-found["score"] / found["n_tokens"])
                yield pa.RecordBatch.from_arrays([*(c.slice(first, end - first) for c in batch.columns[:n]), *map(pa.array, found.values())], [*keys, *found])

    head = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in source.schema.fields[:n])
    return source.mapInArrow(run, f"{head}, n_tokens long, n_known long, base_score double, score double, perplexity double")
