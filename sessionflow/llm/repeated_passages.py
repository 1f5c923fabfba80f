"""Removal of passages that an earlier document already has.

Documents are parsed against the corpus in the manner of relative Lempel-Ziv
compression.  The reference is an index of every ``WINDOW``-word window with the
earliest document that has it, cut into blocks by the window's hash; each
window of a document is looked up in the one block that can hold it, so every
block counts for every document.  The greedy parse then walks through a
document: a factor runs on while the next window stands in the same earlier
document, and at its boundary the windows that straddle it are checked against
other documents.  All words of all factors are removed.

Windows that several documents of one batch share are settled there, so a
passage that a third of all documents has asks the index once per batch."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionflow.llm.packing import hash_blocks, packed_rows, runs, unpack
from sessionflow.llm.words import chunks

WINDOW = 13
BATCH_WINDOWS = 2_000_000  # windows a task holds before it passes them on

# Rows with hashes ask the index (one per batch and block); rows with lengths
# are runs of windows known to repeat (one per batch and part of the documents).
SCHEMA = "block long, hashes binary, docs binary, places binary, lengths binary, sources binary"
KINDS = {"hashes": np.uint64, "docs": np.int64, "places": np.int32, "lengths": np.int32, "sources": np.int64}


def _unpack(row: dict, names: list[str]) -> list[np.ndarray]:
    return [unpack(row[n], KINDS[n]) for n in names]


def _rows(blocks: np.ndarray, starts: np.ndarray, columns: dict[str, np.ndarray]) -> pa.RecordBatch:
    return packed_rows(blocks, starts, dict.fromkeys(KINDS) | columns)


def _hit_rows(doc: np.ndarray, place: np.ndarray, source: np.ndarray, parts: int) -> pa.RecordBatch:
    """Repeated windows as runs, by part of the documents (as negative blocks)."""
    order = np.lexsort((place, doc, doc % parts))
    doc, place, source = doc[order], place[order], source[order]
    new = np.append(True, (doc[1:] != doc[:-1]) | (place[1:] != place[:-1] + 1) | (source[1:] != source[:-1]))[: len(doc)]
    first = np.flatnonzero(new)
    lengths = np.diff(np.append(first, len(doc))).astype(np.int32)
    part, starts = np.unique(doc[first] % parts, return_index=True)
    return _rows(-1 - part, starts, {"docs": doc[first], "places": place[first], "lengths": lengths, "sources": source[first]})


def _earliest(h: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order that brings equal hashes together, and each one's smallest document, in that order."""
    order = np.argsort(h, kind="stable")
    first = runs(h[order])
    return order, np.repeat(np.minimum.reduceat(doc[order], first), np.diff(np.append(first, len(h))))


def _index(docs: DataFrame, blocks: int, parts: int) -> DataFrame:
    """Windows by block of the index, for documents given as ``doc`` and ``text``."""

    def send(held: list[tuple[np.ndarray, ...]]) -> Iterator[pa.RecordBatch]:
        h, doc, place = (np.concatenate(p) for p in zip(*held, strict=True))
        order, earliest = _earliest(h, doc)
        h, doc, place = h[order], doc[order], place[order]
        repeated = doc > earliest
        if repeated.any():
            yield _hit_rows(doc[repeated], place[repeated], earliest[repeated], parts)
        h, doc, place = h[~repeated], doc[~repeated], place[~repeated]
        block, starts = np.unique(hash_blocks(h, blocks), return_index=True)
        yield _rows(block, starts, {"hashes": h, "docs": doc, "places": place})

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for first, end, t in chunks(batch.column(1)):
                at, h = t.windows(WINDOW)
                of = t.text_of_word[at]
                held.append((h, ids[first:end][of], (at - t.word_offsets[of]).astype(np.int32)))
                n += len(at)
                if n >= BATCH_WINDOWS:
                    yield from send(held)
                    held, n = [], 0
        if n:
            yield from send(held)

    return docs.mapInArrow(windows, SCHEMA)


def _look_up(index: DataFrame, parts: int) -> DataFrame:
    """Runs of repeated windows by part of the documents, from rows sorted by block."""

    def settle(rows: list[dict]) -> tuple[np.ndarray, ...]:
        h, doc, place = (np.concatenate(c) for c in zip(*(_unpack(r, ["hashes", "docs", "places"]) for r in rows), strict=True))
        order, earliest = _earliest(h, doc)
        hit = doc[order] > earliest
        return doc[order][hit], place[order][hit], earliest[hit]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, found = [], []
        for batch in batches:
            known = batch.filter(pc.less(batch.column(0), 0))
            if known.num_rows:
                yield known
            for row in batch.filter(pc.greater_equal(batch.column(0), 0)).to_pylist():
                if rows and row["block"] != rows[0]["block"]:
                    found.append(settle(rows))
                    rows = []
                    if sum(len(f[0]) for f in found) >= BATCH_WINDOWS:
                        yield _hit_rows(*(np.concatenate(c) for c in zip(*found, strict=True)), parts)
                        found = []
                rows.append(row)
        if rows:
            found.append(settle(rows))
        if found:
            yield _hit_rows(*(np.concatenate(c) for c in zip(*found, strict=True)), parts)

    return index.repartition("block").sortWithinPartitions("block").mapInArrow(run, SCHEMA)


def _factors(hits: pa.Table) -> dict[int, tuple[np.ndarray, np.ndarray, int]]:
    """Per document: first word and end of each run of repeated words, and the
    number of factors, which also end where the earlier document changes."""
    rows = [_unpack(r, ["docs", "places", "lengths", "sources"]) for r in hits.to_pylist()]
    if not rows:
        return {}
    doc, place, length, source = (np.concatenate(c) for c in zip(*rows, strict=True))
    order = np.lexsort((place, doc))
    doc, place, length, source = doc[order], place[order], length[order], source[order]
    joined = (doc[1:] == doc[:-1]) & (place[1:] == place[:-1] + length[:-1]) & (source[1:] == source[:-1])
    factors = np.append(0, np.cumsum(np.append(True, ~joined)))
    docs, first = np.unique(doc, return_index=True)
    ends = np.append(first[1:], len(doc))
    return {
        d: (place[a:b], place[a:b] + length[a:b] + WINDOW - 1, int(factors[b] - factors[a]) or 1)
        for d, a, b in zip(docs.tolist(), first, ends, strict=True)
    }


def remove_repeated(docs: DataFrame, key: str = "doc_id", text: str = "text", digests: bool = False) -> DataFrame:
    """One row per document: ``key``, ``n_words``, ``n_removed``, ``n_factors``
    and ``kept_text``, the words left, joined by spaces (with ``digests``
    ``kept_sha256``, their SHA-256).

    Words are runs of characters other than ASCII white space.  A null text has
    no words; a text shorter than the window loses none.  A document without a
    key is kept whole and is no source.  Keys are whole numbers and unique; rows
    that repeat a key get the removals found for any of them."""
    shuffles = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    parts = 2 * shuffles + 1
    source = docs.select(F.col(key).cast("long").alias("doc"), F.col(text).alias("text"))
    hits = _look_up(_index(source.dropna(), 16 * shuffles, parts), parts).select((-1 - F.col("block")).alias("part"), *KINDS)

    def parse(texts: pa.Table, hits: pa.Table) -> pa.Table:
        factors = _factors(hits)
        out: dict[str, list] = {n: [] for n in names}
        for doc, piece in zip(texts["doc"].to_pylist(), texts["text"], strict=True):
            words = (piece.as_py() or "").encode().split()
            kept, count = words, 0
            if doc in factors:
                begin, end, count = factors[doc]
                depth = np.zeros(max(len(words), int(end.max())) + 1, np.int64)
                np.add.at(depth, begin, 1)
                np.add.at(depth, end, -1)
                kept = [*compress(words, (np.cumsum(depth)[: len(words)] == 0).tolist())]
            left = b" ".join(kept)
            row = (doc, len(words), len(words) - len(kept), count, hashlib.sha256(left).hexdigest() if digests else left.decode())
            for n, v in zip(names, row, strict=True):
                out[n].append(v)
        return pa.table([pa.array(out[n], k) for n, k in zip(names, [pa.int64()] * 4 + [pa.string()], strict=True)], names)

    names = [key, "n_words", "n_removed", "n_factors", "kept_sha256" if digests else "kept_text"]
    by_part = source.withColumn("part", F.pmod("doc", F.lit(parts).cast("long"))).groupBy("part")
    schema = f"`{key}` long, n_words long, n_removed long, n_factors long, {names[-1]} string"
    return by_part.cogroup(hits.groupBy("part")).applyInArrow(parse, schema)
