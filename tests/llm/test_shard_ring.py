"""Consistent hashing with bounded loads, on rows made up here."""

import zlib
from collections import Counter

from sessionflow.llm.shard_ring import assign_shards

SCHEMA = "doc_id long, text string, size string, shard string, point string"


def placed(spark, texts, shards=5, parts=3, **options):
    rows = [(i, t, "a", "b", "c") for i, t in texts]
    return assign_shards(spark.createDataFrame(rows, SCHEMA).repartition(parts), shards, **options).collect()


def test_shards_differ_by_one_and_slots_have_no_gaps(spark):
    texts = [(i, f"text {i % 50} é") for i in range(400)]
    texts += [(None, None), (None, None), (7, ""), (7, "other"), *[(9, "the same row")] * 333]
    got = placed(spark, texts)
    assert Counter((r["doc_id"], r["size"], r["text_crc32"]) for r in got) == Counter(
        (i, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t in texts
    )
    slots = {}
    for r in got:
        slots.setdefault(r["shard"], []).append(r["slot"])
    assert sorted(slots) == [0, 1, 2, 3, 4]
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert Counter(got) == Counter(placed(spark, texts[::-1], parts=1))


def test_few_documents_move_when_a_shard_is_added(spark):
    texts = [(i, f"text {i}") for i in range(3000)]
    moved = {}
    for slack in (0.0, 0.25):
        before = {r["doc_id"]: r["shard"] for r in placed(spark, texts, 10, slack=slack)}
        after = {r["doc_id"]: r["shard"] for r in placed(spark, texts, 11, slack=slack)}
        assert max(Counter(before.values()).values()) <= (1 + slack) * 300
        moved[slack] = sum(before[i] != after[i] for i in before) / len(before)
    assert moved[0.25] < moved[0.0] < 0.25  # a plain hash of the key would move nine of ten


def test_no_documents_and_fewer_documents_than_shards(spark):
    assert placed(spark, []) == []
    assert sorted(r["slot"] for r in placed(spark, [(1, "a"), (2, "b")])) == [0, 0]
