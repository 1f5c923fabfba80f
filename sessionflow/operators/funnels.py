"""Session-level funnel and timing reports.

Ordered questions ("the first purchase", "a click after a view") are
answered with per-session minimum aggregates and joins back to the events
of the same session, never with one window over a whole session: Spark
pre-aggregates a huge session map-side and splits a skewed join key, but it
cannot split a window partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionflow.operators.reference_sql import SESSIONS_CTE, with_ctes

STAGE_ORDER = ("page_view", "click", "add_to_cart", "purchase")


def _pos(prefix: str = "") -> Column:
    return F.struct(F.col(prefix + "event_ts").alias("ts"), F.col(prefix + "event_id").alias("id"))


def ordered_funnel(sessionized: DataFrame, sessions: DataFrame) -> DataFrame:
    """Per start date: sessions, and sessions whose events contain view,
    click, cart, purchase as an ordered subsequence up to each stage.

    The earliest match of each stage after the previous stage's match is
    found greedily, which is optimal for subsequence matching."""
    ev = sessionized.select("derived_session_key", "event_type", _pos().alias("p"))
    reached = None
    for i, stage in enumerate(STAGE_ORDER):
        cand = ev.where(F.col("event_type") == stage)
        if reached is not None:
            cand = cand.join(reached, "derived_session_key").where(F.col("p") > F.col("thr"))
        reached = cand.groupBy("derived_session_key").agg(F.min("p").alias("thr"))
        reached = reached.select("derived_session_key", "thr", F.lit(i + 1).alias("stage"))
        if i == 0:
            levels = [reached.select("derived_session_key", "stage")]
        else:
            levels.append(reached.select("derived_session_key", "stage"))
    best = levels[0]
    for lv in levels[1:]:
        best = best.unionByName(lv)
    best = best.groupBy("derived_session_key").agg(F.max("stage").alias("stage"))
    s = sessions.select("derived_session_key", "dt").join(best, "derived_session_key", "left")
    st = F.coalesce(F.col("stage"), F.lit(0))
    return s.groupBy("dt").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_if(st >= 1).alias("reached_view"),
        F.count_if(st >= 2).alias("reached_click"),
        F.count_if(st >= 3).alias("reached_cart"),
        F.count_if(st >= 4).alias("reached_purchase"),
    )


def cart_abandonment_daily(staged_sessions: DataFrame) -> DataFrame:
    """Per start date: sessions with a cart add, those without a purchase,
    and their ratio.  Needs the stage flags of ``session_rollup``."""
    carts = staged_sessions.where(F.col("has_add_to_cart") == 1)
    out = carts.groupBy("dt").agg(
        F.count(F.lit(1)).alias("cart_sessions"),
        F.count_if(F.col("has_purchase") == 0).alias("abandoned_sessions"),
    )
    return out.withColumn("abandonment_rate", F.col("abandoned_sessions") / F.col("cart_sessions"))


CART_ABANDONMENT_DAILY_SQL = with_ctes(
    SESSIONS_CTE,
    """SELECT dt, count(*) AS cart_sessions, count_if(has_purchase = 0) AS abandoned_sessions,
  count_if(has_purchase = 0) / count(*) AS abandonment_rate
FROM sessions WHERE has_add_to_cart = 1 GROUP BY dt""",
)


def time_to_purchase(sessionized: DataFrame, sessions: DataFrame) -> DataFrame:
    """Per converting session: seconds and events from the session start to
    the first purchase, and whether a page view came before it."""
    ev = sessionized.select("derived_session_key", "event_type", _pos().alias("p"))
    first = (
        ev.where(F.col("event_type") == "purchase")
        .groupBy("derived_session_key")
        .agg(F.min("p").alias("fp"))
    )
    before = ev.join(first, "derived_session_key").where(F.col("p") < F.col("fp"))
    counts = before.groupBy("derived_session_key").agg(
        F.count(F.lit(1)).alias("events_before_purchase"),
        F.max(F.col("event_type") == "page_view").alias("viewed_before_purchase"),
    )
    s = sessions.select("derived_session_key", "user_id", "dt", "session_start")
    out = first.join(s, "derived_session_key").join(counts, "derived_session_key", "left")
    return out.select(
        "derived_session_key",
        "user_id",
        "dt",
        (F.unix_seconds(F.col("fp.ts")) - F.unix_seconds("session_start")).cast("bigint").alias("seconds_to_purchase"),
        F.coalesce("events_before_purchase", F.lit(0)).cast("bigint").alias("events_before_purchase"),
        F.coalesce("viewed_before_purchase", F.lit(False)).alias("viewed_before_purchase"),
    )


TIME_TO_PURCHASE_SQL = with_ctes(
    SESSIONS_CTE,
    """, o AS (SELECT *, row_number() OVER (PARTITION BY derived_session_key ORDER BY event_ts, event_id) AS pos FROM sz),
fp AS (SELECT derived_session_key, min(pos) AS fpos FROM o WHERE event_type = 'purchase' GROUP BY 1)
SELECT s.derived_session_key, s.user_id, s.dt,
  date_diff('second', s.session_start, any_value(CASE WHEN o.pos = fp.fpos THEN o.event_ts END)) AS seconds_to_purchase,
  CAST(fp.fpos - 1 AS BIGINT) AS events_before_purchase,
  coalesce(bool_or(o.event_type = 'page_view' AND o.pos < fp.fpos), false) AS viewed_before_purchase
FROM fp JOIN sessions s USING (derived_session_key) JOIN o USING (derived_session_key)
GROUP BY s.derived_session_key, s.user_id, s.dt, s.session_start, fp.fpos""",
)

DURATION_BANDS = (
    ("0", 0, 0),
    ("1-59", 1, 59),
    ("60-299", 60, 299),
    ("300-899", 300, 899),
    ("900-1799", 900, 1799),
    ("1800-3599", 1800, 3599),
    ("3600+", 3600, None),
)


def duration_band(seconds: Column) -> Column:
    expr = None
    for name, lo, hi in DURATION_BANDS:
        cond = seconds >= lo if hi is None else seconds.between(lo, hi)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def session_duration_histogram(sessions: DataFrame) -> DataFrame:
    """Per start date and duration band: sessions and their share of the
    date's sessions."""
    per = sessions.groupBy("dt", duration_band(F.col("duration_seconds")).alias("band")).agg(
        F.count(F.lit(1)).alias("sessions")
    )
    day = sessions.groupBy("dt").agg(F.count(F.lit(1)).alias("day_sessions"))
    return per.join(day, "dt").select("dt", "band", "sessions", (F.col("sessions") / F.col("day_sessions")).alias("share"))


SESSION_DURATION_HISTOGRAM_SQL = with_ctes(
    SESSIONS_CTE,
    """, b AS (SELECT dt, CASE WHEN duration_seconds = 0 THEN '0'
    WHEN duration_seconds BETWEEN 1 AND 59 THEN '1-59' WHEN duration_seconds BETWEEN 60 AND 299 THEN '60-299'
    WHEN duration_seconds BETWEEN 300 AND 899 THEN '300-899' WHEN duration_seconds BETWEEN 900 AND 1799 THEN '900-1799'
    WHEN duration_seconds BETWEEN 1800 AND 3599 THEN '1800-3599' ELSE '3600+' END AS band FROM sessions)
SELECT dt, band, count(*) AS sessions, count(*) / sum(count(*)) OVER (PARTITION BY dt) AS share
FROM b GROUP BY dt, band""",
)


def client_session_mismatch(sessionized: DataFrame, sessions: DataFrame) -> DataFrame:
    """Per start date: sessions by how many distinct client session ids they
    carry, and client ids of this date's sessions also seen in another
    derived session."""
    pairs = (
        sessionized.where(F.col("session_id").isNotNull())
        .select("derived_session_key", "session_id")
        .distinct()
    )
    s = sessions.select("derived_session_key", "dt")
    per_session = pairs.groupBy("derived_session_key").agg(F.count(F.lit(1)).alias("n"))
    counts = (
        s.join(per_session, "derived_session_key", "left")
        .withColumn("n", F.coalesce("n", F.lit(0)))
        .groupBy("dt")
        .agg(
            F.count(F.lit(1)).alias("sessions"),
            F.count_if(F.col("n") == 0).alias("sessions_no_client_id"),
            F.count_if(F.col("n") == 1).alias("sessions_one_client_id"),
            F.count_if(F.col("n") > 1).alias("sessions_many_client_ids"),
        )
    )
    shared = pairs.groupBy("session_id").agg(F.count(F.lit(1)).alias("m")).where(F.col("m") > 1)
    split = (
        pairs.join(shared.select("session_id"), "session_id", "left_semi")
        .join(s, "derived_session_key")
        .groupBy("dt")
        .agg(F.count_distinct("session_id").alias("split_client_ids"))
    )
    return counts.join(split, "dt", "left").select(
        "dt",
        "sessions",
        "sessions_no_client_id",
        "sessions_one_client_id",
        "sessions_many_client_ids",
        F.coalesce("split_client_ids", F.lit(0)).alias("split_client_ids"),
    )


CLIENT_SESSION_MISMATCH_SQL = with_ctes(
    SESSIONS_CTE,
    """, pairs AS (SELECT DISTINCT derived_session_key, session_id FROM sz WHERE session_id IS NOT NULL),
n AS (SELECT derived_session_key, count(*) AS n FROM pairs GROUP BY 1),
shared AS (SELECT session_id FROM pairs GROUP BY 1 HAVING count(*) > 1),
c AS (SELECT s.dt, count(*) AS sessions, count_if(coalesce(n.n, 0) = 0) AS sessions_no_client_id,
    count_if(n.n = 1) AS sessions_one_client_id, count_if(n.n > 1) AS sessions_many_client_ids
  FROM sessions s LEFT JOIN n USING (derived_session_key) GROUP BY s.dt),
sp AS (SELECT s.dt, count(DISTINCT p.session_id) AS split_client_ids FROM pairs p
  JOIN shared USING (session_id) JOIN sessions s USING (derived_session_key) GROUP BY s.dt)
SELECT c.dt, sessions, sessions_no_client_id, sessions_one_client_id, sessions_many_client_ids,
  coalesce(split_client_ids, 0) AS split_client_ids FROM c LEFT JOIN sp USING (dt)""",
)


ORDERED_FUNNEL_SQL = with_ctes(
    SESSIONS_CTE,
    """, e AS (SELECT derived_session_key, event_type,
    row_number() OVER (PARTITION BY derived_session_key ORDER BY event_ts, event_id) AS pos FROM sz),
t1 AS (SELECT derived_session_key, min(pos) AS p FROM e WHERE event_type = 'page_view' GROUP BY 1),
t2 AS (SELECT e.derived_session_key, min(e.pos) AS p FROM e JOIN t1 USING (derived_session_key)
  WHERE e.event_type = 'click' AND e.pos > t1.p GROUP BY 1),
t3 AS (SELECT e.derived_session_key, min(e.pos) AS p FROM e JOIN t2 USING (derived_session_key)
  WHERE e.event_type = 'add_to_cart' AND e.pos > t2.p GROUP BY 1),
t4 AS (SELECT e.derived_session_key, min(e.pos) AS p FROM e JOIN t3 USING (derived_session_key)
  WHERE e.event_type = 'purchase' AND e.pos > t3.p GROUP BY 1)
SELECT s.dt, count(*) AS sessions, count(t1.p) AS reached_view, count(t2.p) AS reached_click,
  count(t3.p) AS reached_cart, count(t4.p) AS reached_purchase
FROM sessions s LEFT JOIN t1 USING (derived_session_key) LEFT JOIN t2 USING (derived_session_key)
  LEFT JOIN t3 USING (derived_session_key) LEFT JOIN t4 USING (derived_session_key) GROUP BY s.dt""",
)
