"""Bucketed window helpers against plain windows over whole keys."""


def test_expand_counts_spreads_large_counts(spark):
    from sessionflow.operators.cleaning import expand_counts

    # Made-up rows with repeat counts around the chunk size.
    df = spark.createDataFrame([("a", 25), ("b", 1), ("c", 10)], "k string, n long")
    out = expand_counts(df, "n", chunk=10)
    assert sorted((r["k"], r["count"]) for r in out.groupBy("k").count().collect()) == [("a", 25), ("b", 1), ("c", 10)]
    assert out.columns == ["k"]
