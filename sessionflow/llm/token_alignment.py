"""Alignment of two tokenizers' tokens by the bytes they cover.

Positions where a token of both ends cut a text into groups.  A byte range of a
text gives a ``Fragment``: an open prefix up to its first such position, closed
groups, and an open suffix after its last.  Fragments of neighbouring ranges
compose, and composing is associative, so the ranges of a very long text are
tokenized by many tasks and composed as a tree; other texts are one range.

Both tokenizers split a text at a single space between word characters.  A range
may begin and end anywhere: its task tokenizes from the last such space before it
to the first one after it."""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionflow.llm.packing import pack, unpack
from sessionflow.llm.storage import stored

RANGE_BYTES = 1 << 16
FAN_IN = 16  # fragments that one task composes
PAIRS_AT_ONCE = 4_000_000  # id pairs whose counts a worker holds

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# A space after a letter or digit and before another; none of these characters is white space.
_SAFE_SPACE = re.compile(rb"(?:(?<=[0-9A-Za-z])|(?<=[\xc3-\xdf][\x80-\xbf])) (?=[0-9A-Za-z\xc3-\xdf])")


class Tokens(NamedTuple):
    """Ids of both tokenizers' tokens and the bytes of the text at which they end."""

    a: np.ndarray
    a_ends: np.ndarray
    b: np.ndarray
    b_ends: np.ndarray

    def part(self, after: int, until: int) -> Tokens:
        """Tokens that end after one byte and not after another."""
        a = slice(*np.searchsorted(self.a_ends, [after, until], "right"))
        b = slice(*np.searchsorted(self.b_ends, [after, until], "right"))
        return Tokens(self.a[a], self.a_ends[a], self.b[b], self.b_ends[b])

    def __add__(self, other: Tokens) -> Tokens:
        return Tokens(*(np.concatenate(p) for p in zip(self, other, strict=True)))


NO_TOKENS = Tokens(*[np.zeros(0, np.int64)] * 4)


class Fragment(NamedTuple):
    """``prefix`` is None where no group ends in the range: all tokens are then in
    ``suffix``.  ``links`` holds a number for every pair of overlapping tokens."""

    prefix: Tokens | None
    groups: str
    counts: np.ndarray  # tokens of each tokenizer and groups, in the closed groups
    links: np.ndarray
    suffix: Tokens


class Aligner:
    """Two tokenizers: the text of a byte-level BPE rank file (one base64 token and its
    id a line) and the bytes of a SentencePiece model that adds a leading space."""

    def __init__(self, ranks: str, pieces: bytes):
        of_a = {base64.b64decode(t): int(i) for t, i in (line.split() for line in ranks.splitlines() if line)}
        self.a = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=of_a, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        self.a_bytes = [b""] * (max(of_a.values()) + 1)
        for token, i in of_a.items():
            self.a_bytes[i] = token
        self.b_bytes = [self._piece(i) for i in range(self.b.get_piece_size())]
        if any(b" " in p.lstrip(b" ") for p in self.b_bytes):
            raise ValueError("texts cannot be split at spaces: a piece has a space after another character")
        self.a_sizes, self.b_sizes = (np.array([*map(len, t)]) for t in (self.a_bytes, self.b_bytes))
        # Each id as text, with the mark that follows it inside a group and at its side's end.
        self.a_names, self.b_names = (
            np.array([f"{i}{mark}" for mark in "," + end for i in range(len(t))], object) for t, end in ((self.a_bytes, "|"), (self.b_bytes, ";"))
        )

    def _piece(self, i: int) -> bytes:
        piece = self.b.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode()

    def tokens(self, text: bytes, start: int = 0) -> Tokens | None:
        """Tokens of a text that begins with a space and stands at byte ``start`` of
        its document; None if a tokenizer changes the text."""
        plain = text.decode()
        a, b = self.a.encode_ordinary(plain), self.b.encode(plain[1:])
        if b"".join(map(self.a_bytes.__getitem__, a)) != text or b"".join(map(self.b_bytes.__getitem__, b)) != text:
            return None
        a, b = np.array(a, np.int64), np.array(b, np.int64)
        return Tokens(a, start + np.cumsum(self.a_sizes[a]), b, start + np.cumsum(self.b_sizes[b]))

    def close(self, t: Tokens) -> tuple[str, np.ndarray, np.ndarray]:
        """Groups, counts and links of tokens that begin and end together."""
        if not len(t.a):
            return "", np.zeros(3, np.int64), t.a
        last_a = np.isin(t.a_ends, t.b_ends, assume_unique=True)
        last_b = np.isin(t.b_ends, t.a_ends, assume_unique=True)
        a_until, b_until = np.flatnonzero(last_a) + 1, np.flatnonzero(last_b) + 1
        a_group, b_group = np.cumsum(last_a) - last_a, np.cumsum(last_b) - last_b
        names = np.empty(len(t.a) + len(t.b), object)
        names[np.arange(len(t.a)) + np.append(0, b_until)[a_group]] = self.a_names[t.a + last_a * len(self.a_bytes)]
        names[np.arange(len(t.b)) + a_until[b_group]] = self.b_names[t.b + last_b * len(self.b_bytes)]
        # Every stretch between two ends of any tokens belongs to one overlapping pair.
        ends = np.union1d(t.a_ends, t.b_ends)
        links = t.a[np.searchsorted(t.a_ends, ends)] * len(self.b_bytes) + t.b[np.searchsorted(t.b_ends, ends)]
        return "".join(names.tolist()), np.array([len(t.a), len(t.b), len(a_until)]), links

    def fragment(self, t: Tokens, first: bool) -> Fragment:
        """The fragment of a byte range; a text begins with the ``first`` one."""
        shared = t.a_ends[np.isin(t.a_ends, t.b_ends, assume_unique=True)]
        if not first and not len(shared):
            return Fragment(None, *self.close(NO_TOKENS), t)
        begin, end = -1 if first else shared[0], shared[-1] if len(shared) else -1
        return Fragment(t.part(-1, begin), *self.close(t.part(begin, end)), t.part(end, np.iinfo(np.int64).max))

    def compose(self, x: Fragment, y: Fragment) -> Fragment:
        """The fragment of two neighbouring byte ranges."""
        if y.prefix is None:
            return x._replace(suffix=x.suffix + y.suffix)
        between = x.suffix + y.prefix
        if x.prefix is None:
            return y._replace(prefix=between)
        groups, counts, links = self.close(between)
        return Fragment(x.prefix, x.groups + groups + y.groups, x.counts + counts + y.counts, np.concatenate([x.links, links, y.links]), y.suffix)


@lru_cache(1)
def _aligner(ranks: str, pieces: bytes) -> Aligner:
    """One for all tasks of a worker process."""
    return Aligner(ranks, pieces)


def byte_ranges(text: bytes, width: int) -> Iterator[tuple[int, int, int, bytes]]:
    """Cut a text into ranges of ``width`` bytes: begin, end, and the text to tokenize
    with its place.  Where no safe space is near a cut, the range goes on."""
    begin = start = 0
    for cut in range(width, len(text), width):
        before = [m.start() for m in _SAFE_SPACE.finditer(text, max(cut - width, start), cut)]
        after = _SAFE_SPACE.search(text, cut, min(cut + width, len(text)))
        if before and after:
            yield begin, cut, start, text[start : after.start()]
            begin, start = cut, before[-1]
    yield begin, len(text), start, text[start:]


PIECES = "doc long, row long, range long, begin long, end long, start long, text binary"
FRAGMENTS = "doc long, row long, range long, prefix binary, groups string, counts binary, links binary, suffix binary"
DOCUMENTS = "doc long, n_a long, n_b long, n_groups long, n_links long, groups string, pairs binary, times binary"


def _batch(rows: list[dict], schema: str) -> pa.RecordBatch:
    kinds = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    return pa.RecordBatch.from_pylist(rows, pa.schema([(name, kinds[kind]) for name, kind in map(str.split, schema.split(", "))]))


def _packed(t: Tokens | None) -> bytes | None:
    return None if t is None else pack(np.concatenate([[len(t.a)], *t]))


def _unpacked(data: bytes | None) -> Tokens | None:
    if data is None:
        return None
    values = unpack(data, np.int64)
    a, both = int(values[0]), len(values) // 2
    return Tokens(*np.split(values[1:], [a, 2 * a, a + both]))


def _fragment_row(f: Fragment | None) -> dict:
    """Columns of a fragment; all null where a tokenizer changes the text."""
    if f is None:
        return {}
    return {"prefix": _packed(f.prefix), "groups": f.groups, "counts": pack(f.counts), "links": pack(f.links), "suffix": _packed(f.suffix)}


def _read_fragment(row: dict) -> Fragment | None:
    if row["groups"] is None:
        return None
    return Fragment(_unpacked(row["prefix"]), row["groups"], unpack(row["counts"], np.int64), unpack(row["links"], np.int64), _unpacked(row["suffix"]))


def _document_row(doc: int | None, f: Fragment | None, digests: bool) -> dict:
    """A whole document: its distinct links and how often it has each."""
    if f is None or not f.counts[2]:
        return {"doc": doc, "n_a": 0, "n_b": 0, "n_groups": 0, "n_links": 0, "groups": "", "pairs": b"", "times": b""}
    groups = f.groups[:-1]
    pairs, times = np.unique(f.links, return_counts=True)
    return {
        "doc": doc, **dict(zip(["n_a", "n_b", "n_groups"], f.counts.tolist(), strict=True)), "n_links": len(f.links),
        "groups": hashlib.sha256(groups.encode()).hexdigest() if digests else groups,
        "pairs": pack(pairs), "times": pack(times.astype(np.int32)),
    }


def _align_texts(docs: DataFrame, ranks: str, pieces: bytes, digests: bool, width: int) -> DataFrame:
    """``DOCUMENTS`` rows for documents given as (doc, text)."""

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(ranks, pieces)
        for batch in batches:
            rows = []
            for doc, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                tokens = aligner.tokens(b" " + text.encode()) if text else None
                rows.append(_document_row(doc, tokens and aligner.fragment(tokens, True), digests))
            yield _batch(rows, DOCUMENTS)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, row, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                names = ["begin", "end", "start", "text"]
                found = byte_ranges(b" " + text.encode(), width)
                yield _batch([{"doc": doc, "row": row, "range": i} | dict(zip(names, r, strict=True)) for i, r in enumerate(found)], PIECES)

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(ranks, pieces)
        for batch in batches:
            for r in batch.to_pylist():
                tokens = aligner.tokens(r["text"], r["start"])
                fragment = tokens and aligner.fragment(tokens.part(r["begin"], r["end"]), r["range"] == 0)
                yield _batch([{n: r[n] for n in ("doc", "row", "range")} | _fragment_row(fragment)], FRAGMENTS)

    def compose(neighbours: pa.Table) -> pa.Table:
        rows = neighbours.sort_by("range").to_pylist()
        fragments = [_read_fragment(r) for r in rows]
        joined = None if None in [f and True for f in fragments] else reduce(_aligner(ranks, pieces).compose, fragments)
        place = {"doc": rows[0]["doc"], "row": rows[0]["row"], "range": rows[0]["range"] // FAN_IN}
        return pa.Table.from_batches([_batch([place | _fragment_row(joined)], FRAGMENTS)])

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _batch([_document_row(r["doc"], _read_fragment(r), digests) for r in batch.to_pylist()], DOCUMENTS)

    size = F.coalesce(F.octet_length("text"), F.lit(0))
    longest = docs.agg(F.max(size)).first()[0] or 0
    aligned = docs.where(size <= width).mapInArrow(whole, DOCUMENTS)
    if longest <= width:
        return aligned
    cuts = docs.where(size > width).select("doc", F.monotonically_increasing_id().alias("row"), "text").mapInArrow(cut, PIECES)
    fragments = cuts.repartition("row", "range").mapInArrow(tokenize, FRAGMENTS)
    ranges = longest // width + 1
    while ranges > 1:
        fragments = fragments.groupBy("row", F.floor(F.col("range") / FAN_IN)).applyInArrow(compose, FRAGMENTS)
        ranges = -(-ranges // FAN_IN)
    return aligned.unionByName(fragments.mapInArrow(finish, DOCUMENTS))


def _count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many documents of a batch have each pair linked."""
    for batch in batches:
        held = [unpack(p, np.int64) for p in batch.column(0).to_pylist()]
        pairs, docs = np.unique(np.concatenate([NO_TOKENS.a, *held]), return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(docs)], ["pair", "docs"])


def _score_links(pairs: np.ndarray, docs: np.ndarray, n_b_ids: int):
    """Add the counts of some pairs to the documents that have them linked; the pairs
    are sorted and hold all or none of each first token's."""
    first = np.flatnonzero(np.diff(pairs // n_b_ids, prepend=-1))
    best = docs == np.repeat(np.maximum.reduceat(docs, first), np.diff(np.append(first, len(docs))))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = {n: batch.column(n).to_numpy().copy() for n in ("n_best", "count_sum")}
            for i, (linked, times) in enumerate(zip(batch.column("pairs").to_pylist(), batch.column("times").to_pylist(), strict=True)):
                linked, times = unpack(linked, np.int64), unpack(times, np.int32)
                at = np.minimum(np.searchsorted(pairs, linked), len(pairs) - 1)
                times = times * (pairs[at] == linked)
                sums["n_best"][i] += times[best[at]].sum()
                sums["count_sum"][i] += (times * docs[at]).sum()
            for n, values in sums.items():
                batch = batch.set_column(batch.schema.get_field_index(n), n, pa.array(values))
            yield batch

    return score


def align_tokens(
    docs: DataFrame, ranks: str, pieces: bytes, key: str = "doc_id", text: str = "text", digests: bool = False,
    range_bytes: int = RANGE_BYTES, pairs_at_once: int = PAIRS_AT_ONCE,
) -> DataFrame:
    """One row per document: ``key``, the tokens of each tokenizer (``n_a``, ``n_b``),
    ``n_groups``, ``n_links`` (pairs of tokens that overlap), ``n_best`` (links whose pair
    of ids is linked in more documents than any other pair of the first id, or as many),
    ``count_sum`` (over links, the documents that have the pair linked) and ``groups``:
    ids as ``a1,a2|b1;a3|b2,b3`` (with ``digests`` their SHA-256).

    ``ranks`` and ``pieces`` are as for ``Aligner``; both see the text after a space.
    A null or empty text, or one that a tokenizer changes, has no tokens, zeros and an
    empty ``groups``.  Repeated rows count as documents of their own.  Keys are whole
    numbers or null."""
    source = docs.select(F.col(key).cast("long").alias("doc"), F.col(text).alias("text"))
    aligned = stored(_align_texts(source, ranks, pieces, digests, range_bytes), "alignment")
    counts = aligned.select("pairs").mapInArrow(_count_pairs, "pair long, docs long").groupBy("pair").agg(F.sum("docs").alias("docs"))
    counts = stored(counts, "token-pairs")

    n_b_ids = sentencepiece.SentencePieceProcessor(model_proto=pieces).get_piece_size()
    scored = aligned.withColumns({"n_best": F.lit(0).cast("long"), "count_sum": F.lit(0).cast("long")})
    parts = counts.count() // pairs_at_once + 1
    for part in range(parts):
        some = counts.where(F.floor(F.col("pair") / n_b_ids) % parts == part).toArrow().sort_by("pair")
        if some.num_rows:
            known = [some.column(n).to_numpy() for n in ("pair", "docs")]
            scored = scored.mapInArrow(_score_links(*known, n_b_ids), scored.schema)
            if part < parts - 1:
                scored = stored(scored, "alignment")
    return scored.select(F.col("doc").alias(key), "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups")
