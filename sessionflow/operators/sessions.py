"""Sessions derived from inactivity gaps in each user's clean events.

Per user_id, events are ordered by ``event_ts`` then ``event_id``.  An event
starts a session when it is the user's first or comes more than ``gap``
whole seconds after the previous one (1800 continues, 1801 starts); there is
no cut at midnight and no maximum length.  Sessions are numbered from 1 over
the user's whole history, so events are never date-filtered first.

Skew: one user (a load-test client, say) may own a third of all events.  A
window partitioned by user alone would sort all of them in one task, so the
gap logic runs per (user, time bucket) and the buckets are stitched through a
small per-bucket summary: whether a bucket's first event continues the
previous bucket's last session, and how many sessions started before it.
The result is exactly that of one window over the whole user.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sessionflow.config import DEFAULT_BUCKET_SECONDS, DEFAULT_GAP_SECONDS
from sessionflow.functions import event_date, session_duration, session_key
from sessionflow.functions.urls import path_or_none

FUNNEL_TYPES = ("page_view", "click", "add_to_cart", "purchase")

# Users with at least this share of all events are sessionized in finer
# buckets (at most 1 / share of them, so their list is broadcast).
HOT_USER_SHARE = 0.01
HOT_BUCKET_SECONDS = 60
STAGE_COLUMNS = {
    "page_view": "has_page_view",
    "click": "has_click",
    "add_to_cart": "has_add_to_cart",
    "purchase": "has_purchase",
}


def sessionize(
    events: DataFrame,
    gap_seconds: int = DEFAULT_GAP_SECONDS,
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
    carry: tuple[str, ...] = (),
    hot_share: float | None = HOT_USER_SHARE,
    hot_bucket_seconds: int = HOT_BUCKET_SECONDS,
) -> DataFrame:
    """Attach session columns to every clean event.

    Adds ``prev_event_ts``, ``minutes_since_prev`` (NULL on a user's first
    event), ``is_new_session``, ``session_num`` and ``derived_session_key``.
    For each name in ``carry`` it also adds ``prev_<name>``: that column's
    value on the user's previous event.

    Users with at least ``hot_share`` of all events get buckets of
    ``hot_bucket_seconds`` instead of ``bucket_seconds``, so even a burst
    inside one hour is spread over tasks.  There are at most
    ``1 / hot_share`` such users, so their list is broadcast.
    """
    secs = F.unix_seconds("event_ts")
    width = F.lit(bucket_seconds)
    if hot_share:
        total = events.select(F.count(F.lit(1))).scalar()
        hot = (
            events.groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("_n"))
            .where(F.col("_n") >= total * F.lit(hot_share))
            .select("user_id", F.lit(True).alias("_hot"))
        )
        events_in = events.join(F.broadcast(hot), "user_id", "left")
        width = F.when(F.col("_hot"), F.lit(hot_bucket_seconds)).otherwise(width)
    else:
        events_in = events
    e = events_in.withColumn("_bucket", F.floor(secs / width).cast("bigint"))
    w = Window.partitionBy("user_id", "_bucket").orderBy("event_ts", "event_id")
    e = e.withColumn("_lprev", F.lag("event_ts").over(w))
    for c in carry:
        e = e.withColumn("_lprev_" + c, F.lag(c).over(w))
    e = e.withColumn(
        "_lnew",
        F.when(
            F.col("_lprev").isNull() | ((secs - F.unix_seconds("_lprev")) > gap_seconds), 1
        ).otherwise(0),
    ).withColumn("_lnum", F.sum("_lnew").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))

    last_cols = [F.max_by(F.col(c), F.struct("event_ts", "event_id")).alias("_last_" + c) for c in carry]
    summary = e.groupBy("user_id", "_bucket").agg(
        F.min("event_ts").alias("_first_ts"),
        F.max("event_ts").alias("_last_ts"),
        F.max("_lnum").alias("_starts"),
        *last_cols,
    )
    ws = Window.partitionBy("user_id").orderBy("_bucket")
    summary = summary.withColumn("_bprev_ts", F.lag("_last_ts").over(ws))
    for c in carry:
        summary = summary.withColumn("_bprev_" + c, F.lag("_last_" + c).over(ws))
    summary = summary.withColumn(
        "_cont",
        F.when(
            F.col("_bprev_ts").isNotNull()
            & ((F.unix_seconds("_first_ts") - F.unix_seconds("_bprev_ts")) <= gap_seconds),
            1,
        ).otherwise(0),
    )
    summary = summary.withColumn(
        "_offset",
        F.coalesce(
            F.sum(F.col("_starts") - F.col("_cont")).over(
                ws.rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ),
    ).select("user_id", "_bucket", "_bprev_ts", "_cont", "_offset", *["_bprev_" + c for c in carry])

    j = e.join(summary, ["user_id", "_bucket"])
    first_in_bucket = F.col("_lprev").isNull()
    prev_ts = F.when(first_in_bucket, F.col("_bprev_ts")).otherwise(F.col("_lprev"))
    out = j.withColumns(
        {
            "prev_event_ts": prev_ts,
            "minutes_since_prev": (secs - F.unix_seconds(prev_ts)) / F.lit(60.0),
            "is_new_session": F.when(first_in_bucket, 1 - F.col("_cont")).otherwise(F.col("_lnew")).cast("int"),
            "session_num": (F.col("_offset") + F.col("_lnum") - F.col("_cont")).cast("bigint"),
        }
    )
    for c in carry:
        out = out.withColumn(
            "prev_" + c, F.when(first_in_bucket, F.col("_bprev_" + c)).otherwise(F.col("_lprev_" + c))
        )
    out = out.withColumn("derived_session_key", session_key("user_id", "session_num"))
    return out.select(
        *events.columns,
        "prev_event_ts",
        "minutes_since_prev",
        "is_new_session",
        "session_num",
        "derived_session_key",
        *["prev_" + c for c in carry],
    )


def sessionize_by_user_window(events: DataFrame, gap_seconds: int = DEFAULT_GAP_SECONDS) -> DataFrame:
    """The same columns from one window per user.

    Simple and exact, but one user's events all sort in one task; kept as
    the reference the bucketed form is tested against."""
    secs = F.unix_seconds("event_ts")
    w = Window.partitionBy("user_id").orderBy("event_ts", "event_id")
    prev = F.lag("event_ts").over(w)
    e = events.withColumn("prev_event_ts", prev).withColumn(
        "minutes_since_prev", (secs - F.unix_seconds("prev_event_ts")) / F.lit(60.0)
    )
    e = e.withColumn(
        "is_new_session",
        F.when(
            F.col("prev_event_ts").isNull() | ((secs - F.unix_seconds("prev_event_ts")) > gap_seconds), 1
        ).otherwise(0).cast("int"),
    )
    e = e.withColumn(
        "session_num",
        F.sum("is_new_session").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).cast("bigint"),
    )
    return e.withColumn("derived_session_key", session_key("user_id", "session_num"))


def session_rollup(sessionized: DataFrame, with_stages: bool = False, with_ends: bool = False) -> DataFrame:
    """One row per derived session (the published sessions table).

    ``pages_viewed`` counts distinct non-NULL page_url values over all event
    types; ``converted`` is 1 when any event is a purchase; ``dt`` is the UTC
    date of the session start.  ``with_stages`` adds one 0/1 flag per funnel
    type, so daily funnel counts need no distinct pairs or extra join;
    ``with_ends`` adds the entry and exit page paths.  Everything here is a
    mergeable aggregate, so a huge session is pre-aggregated map-side."""
    aggs = [
        F.min("event_ts").alias("session_start"),
        F.max("event_ts").alias("session_end"),
        F.count(F.lit(1)).alias("num_events"),
        F.count_distinct("page_url").alias("pages_viewed"),
        F.max(F.when(F.col("event_type") == "purchase", 1).otherwise(0)).cast("int").alias("converted"),
    ]
    if with_stages:
        aggs += [
            F.max(F.when(F.col("event_type") == t, 1).otherwise(0)).cast("int").alias(name)
            for t, name in STAGE_COLUMNS.items()
        ]
    if with_ends:
        order = F.struct("event_ts", "event_id")
        aggs += [
            F.min_by(path_or_none("page_url"), order).alias("entry_path"),
            F.max_by(path_or_none("page_url"), order).alias("exit_path"),
            F.max_by(F.col("event_type"), order).alias("exit_type"),
        ]
    s = sessionized.groupBy("user_id", "derived_session_key").agg(*aggs)
    s = s.withColumns(
        {
            "duration_seconds": session_duration("session_start", "session_end"),
            "dt": event_date("session_start"),
        }
    )
    base = [
        "derived_session_key",
        "user_id",
        "session_start",
        "session_end",
        "num_events",
        "pages_viewed",
        "converted",
        "duration_seconds",
        "dt",
    ]
    extra = [c for c in s.columns if c not in base]
    return s.select(*base, *extra)


def session_stages(sessionized: DataFrame) -> DataFrame:
    """Distinct pairs of derived session and event type it contains."""
    return sessionized.select("derived_session_key", "event_type").distinct()


def join_session_stages(sessions: DataFrame, stages: DataFrame) -> DataFrame:
    """Sessions left-joined to their stages: one row per session and event
    type, dated by the session start."""
    return sessions.select("derived_session_key", "user_id", "dt").join(
        stages, "derived_session_key", "left"
    )
