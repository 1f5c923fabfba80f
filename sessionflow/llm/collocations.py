"""Phrases whose words stand together more often than chance, by SON partitioning.

The corpus is dealt into ``SHARDS`` shards.  Each is mined completely at its share of
the support, which a phrase frequent in the whole corpus reaches in at least one
shard.  The union of the locally frequent phrases is kept as a bitmap of their
hashes, whose size does not depend on the corpus.  A second pass counts every
phrase in the bitmap exactly, by its own words, over all shards; a phrase that only
shares a candidate's bit is counted too and drops out by its count.

Words and pairs come first.  Longer phrases then only count where each two of their
neighbouring words are a frequent pair.  A shard may be mined by any number of tasks:
each sends the counts of its texts to the tasks that add up a range of hashes."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sessionflow.llm.packing import hash_blocks, packed_rows, runs, unpack
from sessionflow.llm.storage import stored
from sessionflow.llm.words import chunks, mix

SHARDS = 16
PART_BYTES = 8 << 20  # text that a task counts at once
FILTER_BITS = 27  # 16 MB in every worker
BITS_A_ROW = 8 * 4096  # bits in one row of a bitmap aggregate

# Words end at a space or tab; a phrase ends at punctuation and line ends too.
_STOPS = np.zeros(256, bool)
_STOPS[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
_WORD = np.ones(256, bool)
_WORD[[0x20, 0x09]] = False
_WORD &= ~_STOPS


class Words(NamedTuple):
    """Words of many texts: all bytes, and for each word its first byte and end, its
    hash, its language and the number of the piece it stands in."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    lang: np.ndarray
    piece: np.ndarray

    def phrases(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of every run of ``n`` words within one piece."""
        size = max(len(self.hashes) - n + 1, 0)
        at = np.flatnonzero(self.piece[:size] == self.piece[n - 1 :][:size]).astype(np.int32)
        h = mix(self.hashes[at] + self.lang[at].astype(np.uint64))
        for k in range(1, n):
            h = mix(h + self.hashes[at + k])
        return at, h


def _parts(batches: Iterator[pa.RecordBatch], langs: list[str], part_bytes: int) -> Iterator[Words]:
    """The words of ``part_bytes`` of text or a little more, from batches of (lang, text)."""
    code = {name: i for i, name in enumerate(langs)}
    held: list[tuple[np.ndarray, ...]] = []
    n_bytes = n_pieces = 0
    for batch in batches:
        row_lang = np.array([code[name] for name in batch.column(0).to_pylist()], np.int32)
        for first, end, texts in chunks(batch.column(1), _WORD, lower=True):
            piece = np.cumsum(_STOPS[texts.data])[texts.starts] + texts.text_of_word + n_pieces
            spans = ((p + n_bytes).astype(np.int32) for p in (texts.starts, texts.ends))
            held.append((texts.data, *spans, texts.hashes, row_lang[first:end][texts.text_of_word], piece.astype(np.int32)))
            n_bytes += len(texts.data)
            n_pieces += len(texts.data) + len(texts)
            if n_bytes >= part_bytes:
                yield _joined(held)
                n_bytes = n_pieces = 0
    if held:
        yield _joined(held)


def _joined(held: list[tuple[np.ndarray, ...]]) -> Words:
    """All held words, which are then let go."""
    columns = [*zip(*held, strict=True)]
    held.clear()
    return Words(*(np.concatenate(columns.pop(0)) for _ in range(len(columns))))


def _bit(h: np.ndarray) -> np.ndarray:
    return (h >> np.uint64(64 - FILTER_BITS)).astype(np.int64)


def _marked(bitmap: Broadcast, h: np.ndarray) -> np.ndarray:
    """Whether the bitmap has each hash's bit."""
    bit = _bit(h)
    return np.frombuffer(bitmap.value, np.uint8)[bit >> 3] >> (bit & 7).astype(np.uint8) & 1 > 0


def _phrases(words: Words, lengths: range, pairs: Broadcast | None) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Length, first words and hashes of the phrases made of marked ``pairs``."""
    linked = np.ones(len(words.hashes), bool)
    if pairs:
        at, h = words.phrases(2)
        linked[:] = False
        linked[at] = _marked(pairs, h)
    for n in lengths:
        at, h = words.phrases(n)
        whole = np.ones(len(at), bool)
        for k in range(n - 1):
            whole &= linked[at + k]
        yield n, at[whole], h[whole]


def _local_candidates(rows: DataFrame, langs: list[str], support: int, lengths: range, pairs: Broadcast | None, blocks: int, part_bytes: int) -> DataFrame:
    """Bits of every phrase that reaches its share of the support in a shard."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId() % SHARDS
        for words in _parts(batches, langs, part_bytes):
            for _, _, h in _phrases(words, lengths, pairs):
                h, n = np.unique(h, return_counts=True)
                block, starts = np.unique(hash_blocks(h, blocks), return_index=True)
                if len(h):
                    yield packed_rows(block * SHARDS + shard, starts, {"hashes": h, "counts": n.astype(np.int32)})

    def add(counts: pa.Table) -> pa.Table:
        h, n = (np.concatenate([unpack(v, kind) for v in counts[c].to_pylist()]) for c, kind in (("hashes", np.uint64), ("counts", np.int32)))
        order = np.argsort(h)
        h, n = h[order], n[order]
        first = runs(h)
        return pa.table({"bit": _bit(h[first[np.add.reduceat(n, first, dtype=np.int64) * SHARDS >= support]])})

    return rows.mapInArrow(count, "block long, hashes binary, counts binary").groupBy("block").applyInArrow(add, "bit long")


def _phrase_texts(words: Words, at: np.ndarray, n: int) -> pa.Array:
    """The ``n`` words from each word in ``at``, joined by single spaces."""
    word = (at[:, None] + np.arange(n)).ravel()
    size = words.ends[word] - words.starts[word] + 1
    offsets = np.append(0, np.cumsum(size))
    source = np.arange(offsets[-1]) + np.repeat(words.starts[word] - offsets[:-1], size)
    data = words.data[np.minimum(source, len(words.data) - 1)]
    data[offsets[1:] - 1] = 0x20
    keep = np.ones(len(data), bool)
    keep[offsets[n::n] - 1] = False  # no space after the last word
    ends = offsets[::n] - np.arange(len(at) + 1)
    return pa.LargeStringArray.from_buffers(len(at), pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(data[keep]))


def _exact_counts(langs: list[str], candidates: Broadcast, lengths: range, pairs: Broadcast | None, part_bytes: int) -> Callable:
    """Counts of the candidates in each part of the text, and with single words the number of all
    words (with a null phrase)."""
    names = pa.array(langs, pa.string())

    def batch(lang: pa.Array, size: int, phrase: pa.Array, bit: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
        columns = [lang, pa.array(np.full(len(n), size)), phrase, pa.array(bit), pa.array(n.astype(np.int64))]
        return pa.RecordBatch.from_arrays(columns, ["lang", "size", "phrase", "bit", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words in _parts(batches, langs, part_bytes):
            if 1 in lengths:
                none = np.zeros(len(langs), np.int64)
                yield batch(names, 0, pa.nulls(len(langs), pa.string()), none, np.bincount(words.lang, minlength=len(langs)))
            for size, at, h in _phrases(words, lengths, pairs):
                hit = _marked(candidates, h)
                at = at[hit]
                h, first, n = np.unique(h[hit], return_index=True, return_counts=True)
                for a in range(0, len(first), 100_000):
                    part = slice(a, a + 100_000)
                    begin = at[first[part]]
                    yield batch(names.take(pa.array(words.lang[begin])), size, _phrase_texts(words, begin, size).cast(pa.string()), _bit(h[part]), n[part])

    return count


def _bitmap(bits: DataFrame) -> Broadcast:
    """All values of ``bit`` as a bitmap of ``FILTER_BITS`` in every worker."""
    bitmap = np.zeros((1 << FILTER_BITS) // 8, np.uint8)
    place = F.col("bit") + 1  # bitmap rows number their bits from 1
    parts = bits.groupBy(F.bitmap_bucket_number(place).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    for r in parts.collect():
        at = (r["part"] - 1) * BITS_A_ROW // 8
        bitmap[at : at + BITS_A_ROW // 8] = np.frombuffer(r["bits"], np.uint8)
    return bits.sparkSession.sparkContext.broadcast(bitmap.tobytes())


def frequent_phrases(
    docs: DataFrame, support: int, longest: int, text: str = "text", lang: str = "lang", part_bytes: int = PART_BYTES
) -> tuple[DataFrame, DataFrame]:
    """Exact counts (lang, size, phrase, n) of all phrases of up to ``longest`` words with
    at least ``support`` occurrences in their language, and each language's words."""
    rows = docs.select(F.coalesce(F.col(lang), F.lit("und")).alias("lang"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    found = rows.groupBy("lang").agg(F.sum(F.octet_length("text")).alias("bytes")).collect()  # a row for each language
    langs = [r["lang"] for r in found]
    blocks = sum(r["bytes"] for r in found) // SHARDS // part_bytes + 1

    counts, pairs = [], None
    for lengths in (range(1, 3), range(3, longest + 1)):
        candidates = _bitmap(_local_candidates(rows, langs, support, lengths, pairs, blocks, part_bytes))
        exact = rows.mapInArrow(_exact_counts(langs, candidates, lengths, pairs, part_bytes), "lang string, size long, phrase string, bit long, n long")
        exact = exact.groupBy("lang", "size", "phrase").agg(F.sum("n").alias("n"), F.first("bit").alias("bit"))
        counts.append(stored(exact.where(F.col("phrase").isNull() | (F.col("n") >= support)), "phrases"))
        pairs = pairs or _bitmap(counts[0].where("size = 2"))
    phrases = counts[0].unionByName(counts[1]).drop("bit")
    return phrases.dropna(), counts[0].where("phrase IS NULL").select("lang", "n")


def _join(words: Column) -> Column:
    return F.array_join(words, " ")


def collocations(
    docs: DataFrame, support: int = 100, longest: int = 5, top: int = 2000, text: str = "text", lang: str = "lang",
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """The ``top`` collocations of each language, by rank.

    Phrases have 2 to ``longest`` words and occur ``a`` times, at least ``support``.
    Cut in two parts that occur ``l`` and ``r`` times among ``n`` words, a phrase
    scores 1000 * a * n / (l * r), rounded down; its weakest cut counts (the first of
    equal ones).  A phrase that never occurs outside one longer phrase is dropped.

    A-Z count as lower case.  A null text is empty, a null language is ``und``, and
    repeated rows count each time.  An empty table gives no rows."""
    counts, totals = frequent_phrases(docs, support, longest, text, lang, part_bytes)
    phrases = counts.where("size > 1").select("lang", "phrase", F.col("n").alias("a"), F.split("phrase", " ").alias("words"), F.col("size").cast("int"))

    shorter = F.explode(F.array(_join(F.slice("words", 1, F.col("size") - 1)), _join(F.slice("words", 2, F.col("size") - 1))))
    within = phrases.where("size > 2").select("lang", shorter.alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    kept = phrases.join(within, ["lang", "phrase"], "left").where(F.col("longer").isNull() | (F.col("longer") < F.col("a")))

    cuts = kept.select("*", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
    cuts = cuts.select(
        "lang", "phrase", "a", "k", _join(F.slice("words", F.lit(1), F.col("k"))).alias("left"),
        _join(F.slice("words", F.col("k") + 1, F.col("size") - F.col("k"))).alias("right"),
    )
    for side, n in (("left", "l"), ("right", "r")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(side), F.col("n").alias(n)), ["lang", side])
    scored = cuts.join(F.broadcast(totals), "lang").withColumn(
        "score", F.expr("(1000 * CAST(a AS DECIMAL(18, 0)) * CAST(n AS DECIMAL(16, 0))) div (CAST(l AS DECIMAL(18, 0)) * CAST(r AS DECIMAL(18, 0)))")
    )
    weakest = scored.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    weakest = weakest.select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
    best = [F.desc("score"), F.desc("a"), "phrase"]
    # The best of each part first, so that no task sorts all phrases of a language.
    weakest = weakest.withColumn("part", F.pmod(F.xxhash64("phrase"), F.lit(64)))
    weakest = weakest.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "part").orderBy(*best))).where(F.col("rank") <= top)
    order = Window.partitionBy("lang").orderBy(*best)
    ranked = weakest.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")
