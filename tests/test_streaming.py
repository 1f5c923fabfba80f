"""The streaming cleaner's batch step and the stream sessionizer's merge."""

import datetime as dt
import random

from pyspark.sql import functions as F

from sessionflow import schemas
from sessionflow.streaming import sessions as ssess


def _batch(spark, rows):
    # Made-up deliveries: (event_id, user_id, timestamp text, landing file).
    data = [(e, u, None, "click", "/p", t, "2025-03-10", "00", f) for e, u, t, f in rows]
    return spark.createDataFrame(data, schemas.RAW_EVENT_LANDED)


def test_merge_intervals_bridges_sessions(spark):
    t = dt.datetime(2025, 3, 10, 10, 0, 0)
    rows = [
        ("u", t, t, 1, 0),
        ("u", t + dt.timedelta(seconds=3600), t + dt.timedelta(seconds=3600), 1, 1),
        # A late event 1800 s after the first and before the second bridges both.
        ("u", t + dt.timedelta(seconds=1800), t + dt.timedelta(seconds=1800), 1, 0),
        ("v", t, t, 1, 0),
    ]
    df = spark.createDataFrame(rows, ssess.STATE_SCHEMA)
    merged = ssess.merge_intervals(df, 1800).orderBy("user_id").collect()
    assert [(r["user_id"], r["num_events"], r["converted"]) for r in merged] == [("u", 3, 1), ("v", 1, 0)]
    assert merged[0]["session_end"] - merged[0]["session_start"] == dt.timedelta(seconds=3600)


def test_sessionize_batches_emit_once(spark, tmp_path):
    out, state = str(tmp_path / "out"), str(tmp_path / "_state")
    base = dt.datetime(2025, 3, 1)

    def events(offsets):
        rows = [(f"e{o}", "u", "click", "/p", base + dt.timedelta(seconds=o)) for o in offsets]
        return spark.createDataFrame(rows, "event_id string, user_id string, event_type string, page_url string, event_ts timestamp")

    ssess.sessionize_batch(spark, events([0, 600]), 0, out, state, 1800, 3600)
    # Far later events move the watermark past the first session: it is emitted.
    ssess.sessionize_batch(spark, events([100000]), 1, out, state, 1800, 3600)
    ssess.sessionize_batch(spark, events([100000]), 1, out, state, 1800, 3600)
    emitted = ssess.read_emitted_sessions(spark, out).collect()
    assert [(r["num_events"], r["session_start"]) for r in emitted] == [(2, base)]
    # At the end of input the still-open session is emitted too, once.
    ssess.close_open_sessions(spark, out, str(tmp_path))
    ssess.close_open_sessions(spark, out, str(tmp_path))
    last = ssess.read_emitted_sessions(spark, out).where(F.col("num_events") == 1).collect()
    assert [r["session_start"] for r in last] == [base + dt.timedelta(seconds=100000)]
