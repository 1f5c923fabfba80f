"""Iterative graph computations on Spark: PageRank over page transitions,
connected components of users sharing client session ids, and absorbing
Markov-chain probabilities of purchase.

Each iteration is a join and a grouped sum; the driver only reads one
convergence number per round.  Lineage is cut with ``checkpoint()`` into the
session's shared checkpoint folder, so a lost executor recomputes at most
one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionflow.config import work_root
from sessionflow.functions.urls import path_or_none



def _checkpointed(df: DataFrame) -> DataFrame:
    return df.checkpoint(eager=True)


def page_rank(
    spark: SparkSession,
    transitions: DataFrame,
    damping: float = 0.85,
    tol: float = 1e-10,
    rounds_per_check: int = 1,
) -> DataFrame:
    """PageRank of page paths in the weighted transition graph.

    Edges are (from_path, to_path, transitions) with self-loops dropped;
    every from or to path is a node; a node without out-edges spreads its
    rank evenly over all nodes.  Iterates from 1/N until a round changes the
    ranks by less than ``tol`` in total."""
    work_root(spark)
    # Nodes, weights and edges all come from the transitions: count these once.
    transitions = _checkpointed(transitions.select("from_path", "to_path", "transitions"))
    edges = transitions.where(F.col("from_path") != F.col("to_path")).select(
        F.col("from_path").alias("src"), F.col("to_path").alias("dst"), F.col("transitions").cast("double").alias("w")
    )
    nodes = _checkpointed(
        transitions.select(F.col("from_path").alias("node"))
        .unionByName(transitions.select(F.col("to_path").alias("node")))
        .distinct()
    )
    n = nodes.count()
    if n == 0:
        return spark.createDataFrame([], "path string, score double")
    out_w = edges.groupBy("src").agg(F.sum("w").alias("out_weight"))
    probs = _checkpointed(
        edges.join(out_w, "src").select("src", "dst", (F.col("w") / F.col("out_weight")).alias("p"))
    )
    sources = _checkpointed(out_w.select(F.col("src").alias("node")))
    ranks = _checkpointed(nodes.withColumn("pr", F.lit(1.0 / n)))
    base = (1.0 - damping) / n

    def step(r: DataFrame) -> DataFrame:
        dangling = r.join(sources, "node", "left_anti").select(F.coalesce(F.sum("pr"), F.lit(0.0))).scalar()
        contrib = r.join(probs, r["node"] == probs["src"]).groupBy("dst").agg(F.sum(F.col("pr") * F.col("p")).alias("c"))
        return nodes.join(contrib, nodes["node"] == contrib["dst"], "left").select(
            "node", (F.lit(base) + F.lit(damping) * (F.coalesce("c", F.lit(0.0)) + dangling / n)).alias("pr")
        )

    # A round reads the previous ranks twice (dangling mass and
    # contributions), so rounds are checkpointed one by one: chaining them
    # lazily would double the plan every round.
    rounds = 0
    while True:
        new, rounds = _checkpointed(step(ranks)), rounds + 1
        if rounds % rounds_per_check == 0:
            delta = (
                new.join(ranks.withColumnRenamed("pr", "old"), "node")
                .select(F.sum(F.abs(F.col("pr") - F.col("old"))))
                .first()[0]
            )
            if delta < tol:
                ranks = new
                break
        ranks = new
    return ranks.select(F.col("node").alias("path"), F.col("pr").alias("score"))


def connected_components(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of the undirected edges (``src``,
    ``dst``); a component is named by its smallest node.

    Alternates large-star and small-star steps until no edge changes: each node
    hands its larger neighbours, then its smaller ones, on to the smallest node
    it knows.  Long chains halve with every step, so rounds grow with the
    logarithm of the longest chain.  Loops and NULL ends are left out."""
    work_root(spark)
    pairs = edges.where("src != dst").select(F.greatest("src", "dst").alias("a"), F.least("src", "dst").alias("b"))
    pairs, before = _checkpointed(pairs.distinct()), None
    while True:
        state = pairs.select(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return pairs.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                pairs.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        before = state
        both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(smallest, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        root = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(root, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        pairs = _checkpointed(small.unionByName(root.withColumnRenamed("m", "b")).distinct())


def connected_user_identities(spark: SparkSession, clean: DataFrame) -> DataFrame:
    """Group user ids linked through shared client session ids, however long
    the chain between them.

    Each session id links its smallest user to all its other users; a
    component's id is its smallest user id."""
    users = clean.select("user_id").distinct()
    in_session = clean.where(F.col("session_id").isNotNull()).select("user_id", "session_id").distinct()
    first = in_session.groupBy("session_id").agg(F.min("user_id").alias("src"))
    links = in_session.join(first, "session_id").select("src", F.col("user_id").alias("dst"))
    found = connected_components(spark, links)
    labels = users.join(found, users["user_id"] == found["node"], "left").select(
        "user_id", F.coalesce("component", "user_id").alias("identity_id")
    )
    sizes = labels.groupBy("identity_id").agg(F.count(F.lit(1)).alias("identity_users"))
    return labels.join(sizes, "identity_id").select("user_id", "identity_id", "identity_users")


PURCHASE, EXIT = "(purchase)", "(exit)"


def purchase_absorption(
    spark: SparkSession,
    sessionized_with_prev: DataFrame,
    ended_sessions: DataFrame,
    tol: float = 1e-10,
    rounds_per_check: int = 10,
) -> DataFrame:
    """Probability that a visitor on a page eventually purchases.

    A Markov chain over page paths with two absorbing states: a purchase
    event absorbs into '(purchase)', the end of a session without a purchase
    on its last event into '(exit)'.  Transition probabilities are the
    observed in-session moves from non-purchase events.  The absorption
    probability b solves b = P b + P(purchase), iterated from 0."""
    work_root(spark)
    moves = sessionized_with_prev.where(
        (F.col("is_new_session") == 0) & (F.col("prev_event_type") != "purchase")
    ).select(
        path_or_none("prev_page_url").alias("src"),
        F.when(F.col("event_type") == "purchase", F.lit(PURCHASE)).otherwise(path_or_none("page_url")).alias("dst"),
    )
    exits = ended_sessions.where(F.col("exit_type") != "purchase").select(
        F.col("exit_path").alias("src"), F.lit(EXIT).alias("dst")
    )
    counts = moves.unionByName(exits).groupBy("src", "dst").agg(F.count(F.lit(1)).alias("n"))
    totals = counts.groupBy("src").agg(F.sum("n").alias("visits"))
    probs = _checkpointed(counts.join(totals, "src").select("src", "dst", (F.col("n") / F.col("visits")).alias("p"), "visits"))
    to_buy = probs.where(F.col("dst") == PURCHASE).select("src", F.col("p").alias("direct"))
    inner = _checkpointed(probs.where(~F.col("dst").isin(PURCHASE, EXIT)).select("src", "dst", "p"))
    states = _checkpointed(
        totals.join(to_buy, "src", "left").select("src", "visits", F.coalesce("direct", F.lit(0.0)).alias("direct"))
    )
    b = states.select(F.col("src").alias("state"), F.lit(0.0).alias("b"))

    def step(cur: DataFrame) -> DataFrame:
        flow = inner.join(cur, inner["dst"] == cur["state"]).groupBy("src").agg(
            F.sum(F.col("p") * F.col("b")).alias("f")
        )
        return states.join(flow, "src", "left").select(
            F.col("src").alias("state"), (F.col("direct") + F.coalesce("f", F.lit(0.0))).alias("b")
        )

    while True:
        prev = b
        for _ in range(rounds_per_check - 1):
            prev = step(prev)
        prev = _checkpointed(prev)
        b = _checkpointed(step(prev))
        delta = b.join(prev.withColumnRenamed("b", "old"), "state").select(F.sum(F.abs(F.col("b") - F.col("old")))).first()[0]
        if delta is None or delta < tol:
            break
    return states.join(b, states["src"] == b["state"]).select(
        F.col("src").alias("path"),
        F.col("b").alias("purchase_probability"),
        F.col("visits").cast("bigint").alias("visits"),
    )
