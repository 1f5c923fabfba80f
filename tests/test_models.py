"""Held-out quality of the session conversion model on the odd tables:
ranking (area under the ROC curve) and calibration of the mean."""

import pandas as pd

from pyspark.sql import functions as F

from sessionflow.operators import cleaning, models, sessions
from sessionflow.sources import tables


def test_conversion_model_quality(spark, data_dir):
    clean = cleaning.clean_events(tables.read_raw_events(spark, f"{data_dir}/odd"))
    sz = sessions.sessionize(clean)
    s = sessions.session_rollup(sz)
    scored = models.session_conversion_model(sz, s)
    pdf = scored.join(s.select("derived_session_key", "converted", "dt"), "derived_session_key").toPandas()
    assert len(pdf) == s.where("dt >= DATE '2025-03-24'").count()
    assert pdf.p_convert.between(0, 1).all()
    ranks = pd.Series(pdf.p_convert.values).rank().values
    pos = pdf.converted.values == 1
    n1, n0 = pos.sum(), (~pos).sum()
    auc = (ranks[pos].sum() - n1 * (n1 + 1) / 2) / (n1 * n0)
    assert auc >= 0.55
    assert abs(pdf.p_convert.mean() - pdf.converted.mean()) <= 0.03


def test_propensity_scores_every_active_user(spark, data_dir):
    clean = cleaning.clean_events(tables.read_raw_events(spark, f"{data_dir}/odd"))
    out = models.user_purchase_propensity(clean)
    cutoff = out.first()["cutoff_date"]
    active = clean.where(clean.dt <= cutoff).select("user_id").distinct().count()
    assert out.count() == active
    assert out.where("p_purchase_7d < 0 OR p_purchase_7d > 1").count() == 0


def test_sessions_starting_with_a_purchase_look_average(spark):
    """What the model sees of a first event never tells that it was a purchase."""
    # Made-up visits: one starts with a purchase, one purchases second.
    rows = [("a_1", "a", "1", "purchase", 0), ("b_1", "b", "2", "add_to_cart", 0), ("b_1", "b", "3", "purchase", 9), ("c_1", "c", "4", "click", 0)]
    events = spark.createDataFrame(rows, "derived_session_key string, user_id string, event_id string, event_type string, s long").selectExpr(
        "*", "timestamp_seconds(1741000000 + s) AS event_ts", "'/home' AS page_url"
    )
    s = events.groupBy("derived_session_key", "user_id").agg(F.min("event_ts").alias("session_start"), F.max((F.col("event_type") == "purchase").cast("int")).alias("converted"))
    found = {r["derived_session_key"]: r for r in models.session_prefix_features(events, s.withColumn("dt", F.to_date("session_start"))).collect()}
    assert all(found["a_1"][c] is None for c in models.ENTRY_FEATURES)
    assert found["b_1"]["first_cart"] == 1 and found["c_1"]["first_cart"] == 0
