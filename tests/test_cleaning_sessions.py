"""Hand-worked cleaning and sessionization cases, and the bucketed
sessionizer against a single window per user."""

import datetime as dt

from pyspark.sql import functions as F

from sessionflow import schemas
from sessionflow.operators import cleaning, sessions
from sessionflow.sources import tables

# Small made-up events covering the gap boundary, midnight, NULLs and ties.
HAND_ROWS = [
    ("e01", "u1", "s", "page_view", "/home", "2024-01-01T10:00:00Z"),
    ("e02", "u1", "s", "click", "/home", "2024-01-01T10:30:00Z"),
    ("e02", "u1", "s", "click", "/dup", "2024-01-01T10:30:05Z"),
    ("e03", "u1", "s", "purchase", "/checkout", "2024-01-01T11:00:01Z"),
    ("e04", "u2", "s", "page_view", "/home", "2024-01-01T23:50:00Z"),
    ("e05", "u2", "s", "add_to_cart", "/cart", "2024-01-02T00:10:00Z"),
    ("e06", "u2", "s", "purchase", None, "2024-01-02T00:10:00Z"),
    ("e07", "u3", "s", "click", "/search", "2024-01-03T09:00:00Z"),
    (None, "u3", "s", "click", "/home", "2024-01-03T09:01:00Z"),
    ("e08", None, "s", "click", "/home", "2024-01-03T09:02:00Z"),
    ("e09", "u3", "s", "click", "/home", None),
    ("e10", "u3", "s", "PAGE_VIEW", "/home", "2024-01-03T09:03:00Z"),
    ("e11", "u3", "s", None, "/home", "2024-01-03T09:04:00Z"),
    ("e12", "u3", "s", "page_view", "/home", "not-a-time"),
]


def hand_raw(spark):
    rows = [r + ("2024-01-01", "10", "raw/f.json") for r in HAND_ROWS]
    return spark.createDataFrame(rows, schemas.RAW_EVENT_LANDED)


def test_quarantine_counts_add_up(spark):
    raw = hand_raw(spark)
    q = cleaning.quarantine(raw)
    reasons = {r["reason"]: r["count"] for r in q.groupBy("reason").count().collect()}
    assert reasons == {"missing_field": 3, "bad_event_type": 2, "bad_timestamp": 1, "duplicate": 1}
    assert q.count() + cleaning.clean_events(raw).count() == raw.count()


def test_identical_copies_quarantine_one(spark):
    # Made-up rows: three identical deliveries of one event.
    rows = [("a", "u", None, "click", "/x", "2024-01-01T00:00:00Z", "2024-01-01", "00", "raw/f.json")] * 3
    raw = spark.createDataFrame(rows, schemas.RAW_EVENT_LANDED)
    assert cleaning.quarantine(raw).count() == 2
    assert cleaning.clean_events(raw).count() == 1


def test_tied_copies_keep_smallest_page(spark):
    # Made-up rows: two copies with equal time and different pages.
    rows = [
        ("a", "u", None, "click", "/b", "2024-01-01T00:00:00Z", "d", "00", "f1"),
        ("a", "u", None, "click", "/a", "2024-01-01T00:00:00Z", "d", "00", "f2"),
    ]
    raw = spark.createDataFrame(rows, schemas.RAW_EVENT_LANDED)
    assert cleaning.clean_events(raw).first()["page_url"] == "/a"


def test_cleaning_is_idempotent(spark, data_dir):
    clean = cleaning.clean_events(tables.read_raw_events(spark, f"{data_dir}/odd"))
    again = cleaning.clean_events(clean.select(*schemas.RAW_FIELDS))
    cols = schemas.CLEAN_COLUMNS
    assert clean.select(*cols).exceptAll(again.select(*cols)).count() == 0
    assert again.count() == clean.count()


def test_bucketed_sessionize_matches_user_window(spark, data_dir):
    clean = cleaning.clean_events(tables.read_raw_events(spark, f"{data_dir}/odd"))
    cols = ["event_id", "prev_event_ts", "minutes_since_prev", "is_new_session", "session_num", "derived_session_key"]
    b = sessions.sessionize_by_user_window(clean).select(*cols)
    for bucket, hot in ((600, None), (3600, None), (86400, 0.01), (3600, 0.001)):
        a = sessions.sessionize(clean, bucket_seconds=bucket, hot_share=hot).select(*cols)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_gap_boundary_and_many_buckets(spark):
    # One made-up user with gaps of exactly 1800 s and 1801 s across buckets.
    base = 1_704_067_200
    offsets = [0, 1800, 3601, 5401, 9000, 9000, 20000]
    rows = [(f"e{i}", "u", "click", "/p", base + o) for i, o in enumerate(offsets)]
    ev = spark.createDataFrame(rows, "event_id string, user_id string, event_type string, page_url string, s long")
    ev = ev.withColumn("event_ts", F.timestamp_seconds("s")).drop("s")
    got = [r["session_num"] for r in sessions.sessionize(ev, bucket_seconds=1000).orderBy("event_ts", "event_id").collect()]
    assert got == [1, 1, 2, 2, 3, 3, 4]
