"""Balanced shards by consistent hashing with bounded loads.

Shards own many virtual nodes on a hash ring, and a document belongs to the next
node clockwise from its own place.  A shard takes no more documents than its
bound; those that overflow go on clockwise to the next shard with room.  Balance
is therefore guaranteed, and most documents keep their shard when shards are
added.

The ring is cut into ``RING_POINTS`` equal arcs.  Only the number of documents on
each arc reaches the driver, so what it handles does not grow with the corpus:
it walks the ring over these counts and returns which stretch of each arc's
documents goes to which shard."""

from __future__ import annotations

from bisect import bisect_left
from itertools import count

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

RING_POINTS = 1 << 14
VIRTUAL_NODES = 64
COPIES_PER_STEP = 100_000


def _next_shards(spark: SparkSession, shards: int, nodes: int) -> list[list[int]]:
    """For every virtual node in ring order: its point, and all shards in the
    order in which one meets them clockwise."""
    ring = spark.range(shards * nodes).select(
        F.pmod(F.xxhash64(F.lit("node"), F.col("id") % shards, F.floor(F.col("id") / shards)), F.lit(RING_POINTS)).alias("point"),
        (F.col("id") % shards).alias("shard"),
    )
    found = sorted((r["point"], r["shard"]) for r in ring.collect())
    owners = [shard for _, shard in found]
    return [[point, *dict.fromkeys(owners[i:] + owners[:i])] for i, (point, _) in enumerate(found)]


def fill_shards(arcs: list[tuple[int, int]], order: list[list[int]], bounds: list[int]) -> list[tuple[int, int, int, int, int]]:
    """Walk the ring: ``arcs`` are (point, documents), ``order`` gives each virtual
    node's point and the shards met from there, ``bounds`` what each shard takes.
    Returns (point, first, end, shard, first slot) for stretches of documents."""
    points = [o[0] for o in order]
    waiting = [(point, 0, n, order[bisect_left(points, point) % len(order)]) for point, n in sorted(arcs)]
    used = [0] * len(bounds)
    plan = []
    for step in count(1):
        if not waiting:
            return plan
        overflow = []
        for point, first, end, met in waiting:
            shard = met[step]
            taken = min(end - first, bounds[shard] - used[shard])
            if taken:
                plan.append((point, first, first + taken, shard, used[shard]))
                used[shard] += taken
            if first + taken < end:
                overflow.append((point, first + taken, end, met))
        waiting = overflow


def assign_shards(
    docs: DataFrame, shards: int, key: str = "doc_id", text: str = "text", slack: float = 0.0, nodes: int = VIRTUAL_NODES
) -> DataFrame:
    """One row per document: ``key``, ``size`` (UTF-8 bytes of the text plus 1),
    ``text_crc32``, ``shard`` and ``slot``, its place in the shard from 0.

    A shard takes at most ``1 + slack`` times the mean number of documents; without
    slack, shards differ by one document at most, and with it fewer documents
    move when shards are added.  The result depends on the rows alone, not on
    their order.

    A null text has size 1 and the checksum of an empty text.  A document's place
    comes from its key and checksum, so rows that share a key, or lack one, are
    spread; rows equal in both are counted first and get slots of their own.  An
    empty table gives no rows."""
    content = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(
        F.col(key).alias("_key"), (F.octet_length(content) + 1).cast("long").alias("size"), F.crc32(content).alias("text_crc32")
    )
    place = F.xxhash64("_key", "text_crc32")
    distinct = rows.groupBy("_key", "size", "text_crc32").agg(F.count(F.lit(1)).alias("copies"))
    distinct = distinct.withColumns({"place": place, "point": F.pmod(place, F.lit(RING_POINTS))})

    arcs = [tuple(r) for r in rows.groupBy(F.pmod(place, F.lit(RING_POINTS)).alias("point")).count().collect()]
    total = sum(n for _, n in arcs)
    bounds = [(s + 1) * total // shards - s * total // shards for s in range(shards)]
    if slack:
        bounds = [max(b, int((1 + slack) * total / shards)) for b in bounds]
    plan = fill_shards(arcs, _next_shards(docs.sparkSession, shards, nodes), bounds)
    stretches = docs.sparkSession.createDataFrame(plan, "point long, first long, end long, shard int, slot long")

    arc = Window.partitionBy("point").orderBy("place", "_key", "text_crc32", "size")
    placed = distinct.withColumn("until", F.sum("copies").over(arc)).withColumn("since", F.col("until") - F.col("copies"))
    inside = (placed["point"] == stretches["point"]) & (placed["since"] < stretches["end"]) & (placed["until"] > stretches["first"])
    met = placed.join(F.broadcast(stretches), inside)
    begin = F.col("slot") + F.greatest("since", "first") - F.col("first")
    last = F.col("slot") + F.least("until", "end") - F.col("first") - 1
    # Copies get their slots in steps, so that a row repeated very often is spread over tasks.
    steps = met.select("_key", "size", "text_crc32", "shard", last.alias("last"), F.explode(F.sequence(begin, last, F.lit(COPIES_PER_STEP))).alias("step"))
    steps = steps.repartition("shard", "step")
    slots = F.sequence("step", F.least(F.col("last"), F.col("step") + COPIES_PER_STEP - 1))
    return steps.select(F.col("_key").alias(key), "size", "text_crc32", "shard", F.explode(slots).alias("slot"))
