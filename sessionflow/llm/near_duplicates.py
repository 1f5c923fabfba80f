"""Near-duplicate documents by Order MinHash and banded alignment.

Every run of ``SHINGLE`` words is labelled with how often it has occurred in its
text before.  A sketch takes the ``TAKEN`` labelled runs with the smallest hash
values and keeps them in text order, so two texts agree on it only if they share
those runs in the same order.  Texts that agree on one of ``SKETCHES`` sketches
are candidates; an alignment of their words, limited to the band of diagonals
that the allowed edits can reach, decides.

Exact copies are settled first and take no further part.  In each group of equal
sketches every text is compared with one leader, drawn anew for each sketch, so
a group costs as many comparisons as it has texts.  If a leader rejects a text,
all texts it was compared with are grouped again by what they do not share with
it, until no group is left: a passage common to many texts does not hide their
near copies, and a text unlike the leader still meets those between the two.
Links join into classes.

Short runs and many sketches find pairs down to the threshold: with a fifth of
the words replaced, scattered over the text, half of the runs of three words are
left, but only a third of those of five."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionflow.llm.packing import runs
from sessionflow.llm.storage import stored
from sessionflow.llm.words import Texts, chunks, mix
from sessionflow.operators.graphs import connected_components

SHINGLE = 3
SIMILARITY = 0.8  # of the words of the longer text, those the alignment leaves unedited
TAKEN = 2
SKETCHES = 48
DRAWS = 4  # different leaders that texts alike in all sketches are compared with


def sketch(t: Texts) -> np.ndarray:
    """``SKETCHES`` hashes per text; a text with fewer runs than ``TAKEN`` uses
    all it has, one shorter than a run the whole text."""
    at, h = t.windows(SHINGLE)
    of = t.text_of_word[at]
    short = np.flatnonzero((np.diff(t.word_offsets) < SHINGLE) & (np.diff(t.word_offsets) > 0))
    if len(short):
        whole = t.hash_spans(t.starts[t.word_offsets[short]], t.ends[t.word_offsets[short + 1] - 1])
        order = np.argsort(np.append(of, short), kind="stable")
        of, h = np.append(of, short)[order], np.append(h, whole)[order]
    out = np.zeros((len(t), SKETCHES), np.uint64)
    if not len(h):
        return out
    # Label each run with its number among equal runs of the text.
    order = np.lexsort((h, of))
    new = np.append(True, (h[order][1:] != h[order][:-1]) | (of[order][1:] != of[order][:-1]))
    first = np.flatnonzero(new)
    number = np.empty(len(h), np.uint64)
    number[order] = np.arange(len(h)) - np.repeat(first, np.diff(np.append(first, len(h))))
    labelled = mix(h + number * np.uint64(0x9E3779B97F4A7C15))
    texts, starts, sizes = np.unique(of, return_index=True, return_counts=True)
    # The labels are mixed already, so an odd factor is enough to order them anew.
    for s, factor in enumerate(mix(np.arange(1, SKETCHES + 1, dtype=np.uint64)) | np.uint64(1)):
        value = labelled * factor
        taken = np.zeros(len(h), bool)
        for _ in range(TAKEN):
            hit = value == np.repeat(np.minimum.reduceat(value, starts), sizes)
            taken |= hit
            value[hit] = np.uint64((1 << 64) - 1)
        chosen = np.flatnonzero(taken)
        begin = np.searchsorted(chosen, starts)
        place = (np.arange(len(chosen)) - np.repeat(begin, np.diff(np.append(begin, len(chosen))))).astype(np.uint64)
        out[texts, s] = np.add.reduceat(mix(labelled[chosen] + place), begin)
    return out


def _slide(a: np.ndarray, b: np.ndarray, i: int, j: int) -> int:
    """How many words from ``a[i]`` and ``b[j]`` on are equal."""
    done, step = 0, 16
    while True:
        x, y = a[i + done : i + done + step], b[j + done : j + done + step]
        n = min(len(x), len(y))
        differ = np.flatnonzero(x[:n] != y[:n])
        if len(differ):
            return done + int(differ[0])
        done += n
        if n < step:
            return done
        step *= 4


def edit_distance(a: np.ndarray, b: np.ndarray, most: int) -> int | None:
    """Inserted, deleted and replaced words between two texts, or None if more
    than ``most``.  Follows the furthest reach on each diagonal of the band."""
    n, m = len(a), len(b)
    if abs(n - m) > most:
        return None
    names, counts = np.unique(np.concatenate([a, b]), return_inverse=True)
    common = np.minimum(np.bincount(counts[:n], minlength=len(names)), np.bincount(counts[n:], minlength=len(names))).sum()
    if max(n, m) - common > most:
        return None
    reach = np.array([_slide(a, b, 0, 0)])  # words of a passed on diagonals -d..d
    if n == m and reach[0] == n:
        return 0
    for d in range(1, most + 1):
        low = np.full(2 * d + 3, -2)
        low[2:-2] = reach
        ahead = np.maximum.reduce([low[1:-1] + 1, low[:-2], low[2:] + 1])
        k = np.arange(-d, d + 1)
        ahead = np.minimum(ahead, np.minimum(n, m - k))
        inside = np.flatnonzero((ahead >= 0) & (ahead + k >= 0) & (ahead < n) & (ahead + k < m))
        for x in inside[a[ahead[inside]] == b[ahead[inside] + k[inside]]]:
            ahead[x] += _slide(a, b, int(ahead[x]), int(ahead[x] + k[x]))
        if abs(m - n) <= d and ahead[m - n + d] >= n:
            return d
        reach = ahead
    return None


def anchored_edits(a: np.ndarray, b: np.ndarray) -> int:
    """Edits of one alignment, for near copies seldom many more than needed.  Words
    found once in each text and in the same order are anchors; the words after an
    anchor are compared one by one up to the next."""
    (x, at_x, n_x), (y, at_y, n_y) = (np.unique(t, return_index=True, return_counts=True) for t in (a, b))
    _, i, j = np.intersect1d(x[n_x == 1], y[n_y == 1], assume_unique=True, return_indices=True)
    i, j = at_x[n_x == 1][i], at_y[n_y == 1][j]
    order = np.argsort(i)
    i, j = i[order], j[order]
    kept = (j == np.maximum.accumulate(j)) & (j == np.minimum.accumulate(j[::-1])[::-1])
    i, j = np.concatenate([[-1], i[kept], [len(a)]]), np.concatenate([[-1], j[kept], [len(b)]])
    part = np.repeat(np.arange(len(i) - 1), np.diff(i))[1:]
    facing = np.arange(len(a)) + (j - i)[part]
    inside = facing < j[part + 1]
    equal = np.count_nonzero(a[inside] == b[facing[inside]])
    return int(np.maximum(np.diff(i), np.diff(j)).sum()) - 1 - equal


def _texts(docs: DataFrame) -> DataFrame:
    """Per document: two hashes of its text, its sketches and its word hashes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, t in chunks(batch.column(2), lower=True):
                edges = t.word_offsets
                words = t.hashes.astype(np.uint32)
                sketches = sketch(t).astype(np.int64)
                content = t.hash_spans(t.offsets[:-1], t.offsets[1:]).astype(np.int64)
                filled = pa.array(np.diff(edges) > 0)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(first, end - first),
                        batch.column(1).slice(first, end - first),
                        pa.array(content),
                        pa.ListArray.from_arrays(np.arange(0, sketches.size + 1, SKETCHES, dtype=np.int32), sketches.ravel()),
                        pa.array([words[a:b].tobytes() for a, b in zip(edges, edges[1:])], pa.binary()),
                    ],
                    ["doc", "hash", "content", "sketches", "words"],
                ).filter(filled)

    return docs.mapInArrow(run, "doc long, hash long, content long, sketches array<long>, words binary")


def _similar(pairs: DataFrame) -> DataFrame:
    """Pairs with both texts' word hashes, and whether they are similar enough."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            similar = []
            for x, y in zip(batch.column(2), batch.column(3), strict=True):
                a, b = np.frombuffer(x.as_py(), np.uint32), np.frombuffer(y.as_py(), np.uint32)
                most = int((1 - SIMILARITY) * max(len(a), len(b)) + 1e-9)
                similar.append(anchored_edits(a, b) <= most or edit_distance(a, b, most) is not None)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(similar, pa.bool_())], ["src", "dst", "similar"])

    return pairs.mapInArrow(run, "src long, dst long, similar boolean")


def word_runs(words: np.ndarray) -> np.ndarray:
    """Different runs of ``SHINGLE`` words of one text, as hashes; of a shorter text the whole."""
    n = min(SHINGLE, len(words))
    size = len(words) - n + 1
    h = np.zeros(size, np.uint64)
    for k in range(n):
        h = mix(h + words[k : k + size] + np.uint64(1))
    h.sort()
    return h[runs(h)]


def _apart(compared: DataFrame) -> DataFrame:
    """Per text, the runs that it shares with none of its leaders so far
    (``rest``) and sketches of them, of one run each as there may be few."""
    seeds = mix(np.arange(1, SKETCHES + 1, dtype=np.uint64))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                rest = word_runs(np.frombuffer(row["words"], np.uint32)) if row["rest"] is None else np.frombuffer(row["rest"], np.uint64)
                for leader in row["leaders"]:
                    rest = np.setdiff1d(rest, word_runs(np.frombuffer(leader, np.uint32)), assume_unique=True)
                if len(rest):
                    sketches = [int(mix(rest ^ seed).min().view(np.int64)) for seed in seeds]
                    rows.append({"doc": row["doc"], "sketches": sketches, "rest": rest.tobytes()})
            yield pa.RecordBatch.from_pylist(rows, pa.schema([("doc", pa.int64()), ("sketches", pa.list_(pa.int64())), ("rest", pa.binary())]))

    return compared.select("doc", "words", "rest", "leaders").mapInArrow(run, "doc long, sketches array<long>, rest binary")


def _links(alone: DataFrame) -> DataFrame:
    """Pairs of similar texts that join each class.  A text takes part once in
    each round, however many leaders it was compared with."""
    words = alone.select("doc", "words")
    groups = alone.select("doc", "sketches", F.lit(None).cast("binary").alias("rest"))
    links = None
    while links is None or not groups.isEmpty():
        sketched = groups.select("doc", F.posexplode("sketches").alias("number", "sketch"))
        group = ["number", "sketch"]
        leader = sketched.groupBy(group).agg(
            F.min(F.struct(F.xxhash64("doc", F.col("number") % DRAWS).alias("draw"), "doc")).alias("leader"), F.count(F.lit(1)).alias("n")
        )
        led = sketched.join(leader.where("n > 1").select(*group, F.col("leader.doc").alias("other"), "n"), group).where("doc != other")
        # In a group of two nobody is left to compare with.
        led = stored(led.groupBy("doc", "other").agg(F.max(F.col("n") > 2).alias("others")), "led")
        if links is None:
            # Later rounds compare these texts only, so the words of all others stay where they are.
            grouped = led.select(F.explode(F.array("doc", "other")).alias("doc")).distinct()
            words = stored(words.join(stored(grouped, "grouped"), "doc", "left_semi"), "grouped-words")
        ends = [F.least("doc", "other").alias("src"), F.greatest("doc", "other").alias("dst")]
        both = led.select(*ends).distinct().join(words.toDF("src", "a"), "src").join(words.toDF("dst", "b"), "dst").select("src", "dst", "a", "b")
        judged = stored(_similar(both), "compared")
        found = judged.where("similar").select("src", "dst")
        links = found if links is None else links.unionByName(found)
        compared = led.where("others").select("doc", "other", *ends)
        # Texts that the leader accepts go on too: they may be near copies of those it rejects.
        split = compared.join(judged.where("not similar"), ["src", "dst"]).select("other").distinct()
        leaders = compared.join(split, "other").join(words.toDF("other", "leader"), "other")
        leaders = leaders.groupBy("doc").agg(F.collect_list("leader").alias("leaders"))
        groups = stored(_apart(leaders.join(groups.select("doc", "rest"), "doc").join(words, "doc")), "apart")
    return links


def near_duplicate_classes(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``key`` and ``class_id``, the smallest key among
    the documents it is a copy or near copy of, directly or through others.

    Letter case of A-Z and white space do not count.  Documents without words or
    key are alone in their class.  Keys are whole numbers; rows that repeat a key
    share its class."""
    spark = docs.sparkSession
    source = docs.select(F.col(key).cast("long").alias("doc"), F.col(text).alias("text"))
    texts = _texts(source.dropna().select("doc", F.xxhash64("text").alias("hash"), "text")).checkpoint()
    copies = texts.select("doc", "hash", "content")
    first = copies.groupBy("hash", "content").agg(F.min("doc").alias("first"), F.count(F.lit(1)).alias("n"))
    repeated = first.where("n > 1").drop("n")
    copied = copies.join(repeated, ["hash", "content"]).where("doc != first").select("doc", "first")
    alone = texts.join(copied.select("doc"), "doc", "left_anti")

    links = _links(alone).unionByName(copied.select(F.col("first").alias("src"), F.col("doc").alias("dst")))
    classes = connected_components(spark, links)
    return source.select("doc").join(classes, F.col("doc") == F.col("node"), "left").select(
        F.col("doc").alias(key), F.coalesce("component", "doc").alias("class_id")
    )


def drop_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` but for near duplicates of a document with a smaller
    key.  Of rows with the same key (or none) and the same text one is kept."""
    dropped = near_duplicate_classes(docs, key, text).where(f"`{key}` != class_id").select(key).distinct()
    kept = docs.join(stored(dropped, "near-duplicates"), key, "left_anti").select(docs.columns).withColumn("_row", F.xxhash64(key, text))
    repeated = stored(kept.groupBy("_row").count().where("count > 1").select("_row"), "repeated-rows")
    # Only repeated rows are dealt out with their texts.
    one_each = kept.join(repeated, "_row", "left_semi").dropDuplicates([key, text])
    return kept.join(repeated, "_row", "left_anti").unionByName(one_each).select(docs.columns)
