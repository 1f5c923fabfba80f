"""Approximate reports within their error bounds, and graph results against
brute-force computations on the collected small inputs."""

import numpy as np
from pyspark.sql import functions as F

from sessionflow.operators import cleaning, graphs
from sessionflow.sources import tables


def _clean(spark, data_dir):
    return cleaning.clean_events(tables.read_raw_events(spark, f"{data_dir}/odd"))


def test_identity_stitching_matches_union_find(spark, data_dir):
    clean = _clean(spark, data_dir)
    rows = clean.select("user_id", "session_id").distinct().collect()
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    users = {r["user_id"] for r in rows}
    for r in rows:
        find(("u", r["user_id"]))
        if r["session_id"] is not None:
            a, b = find(("u", r["user_id"])), find(("s", r["session_id"]))
            parent[a] = b
    comp = {}
    for u in users:
        comp.setdefault(find(("u", u)), []).append(u)
    want = {u: (min(m), len(m)) for m in comp.values() for u in m}
    got = {r["user_id"]: (r["identity_id"], r["identity_users"]) for r in graphs.connected_user_identities(spark, clean).collect()}
    assert got == want


def test_page_rank_counts_transitions_once(spark):
    read = spark.sparkContext.accumulator(0)

    def passed(path):
        read.add(1)
        return path

    rows = spark.createDataFrame([("/a", "/b", 3), ("/b", "/a", 1), ("/b", "/c", 1)], "src string, to_path string, transitions long")
    counted = rows.select(F.udf(passed)("src").alias("from_path"), "to_path", "transitions").repartition("from_path")
    assert abs(sum(r["score"] for r in graphs.page_rank(spark, counted, tol=1e-3).collect()) - 1) < 1e-6
    assert read.value == 3


def test_components_of_long_chains(spark):
    from sessionflow.operators.graphs import connected_components

    chain = spark.range(300).selectExpr("id AS src", "id + 1 AS dst")
    other = spark.createDataFrame([(1000, 1001), (1001, 1001), (1002, 1000), (1000, 1001), (None, 5)], "src long, dst long")
    got = {r["node"]: r["component"] for r in connected_components(spark, chain.unionByName(other)).collect()}
    assert got == dict.fromkeys(range(301), 0) | dict.fromkeys((1000, 1001, 1002), 1000)
