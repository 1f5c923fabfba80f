"""Data-quality checks on the sessions and daily metrics tables.

Each check is a lazy DataFrame of violations and works on any source:
Parquet folders, catalog tables or JDBC reads.  ``check_report`` turns them
into one row per check; ``raise_on_failures`` is the only action.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionflow import schemas
from sessionflow.operators.util import bucketed_lag
from sessionflow.operators.reference_sql import bigint_counts


class QualityGateError(ValueError):
    """One or more fatal data-quality checks failed."""


def check_unique_key(sessions: DataFrame, key: str = "derived_session_key") -> DataFrame:
    """Session keys found on two or more rows, with their row count and
    number of distinct dates."""
    return (
        sessions.groupBy(key)
        .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("dt").alias("dts"))
        .where(F.col("rows") > 1)
    )


CHECK_UNIQUE_KEY_SQL = """
SELECT derived_session_key, count(*) AS rows, count(DISTINCT dt) AS dts
FROM wh_sessions GROUP BY derived_session_key HAVING count(*) > 1
"""

FUNNEL_COUNTS = [
    "sessions_with_page_view",
    "sessions_with_click",
    "sessions_with_add_to_cart",
    "sessions_with_purchase",
]


def funnel_broken() -> F.Column:
    """True when an adjacent funnel comparison is false (NULL is not false)."""
    cond = F.lit(False)
    for a, b in zip(FUNNEL_COUNTS, FUNNEL_COUNTS[1:]):
        cond = cond | F.coalesce(F.col(a) < F.col(b), F.lit(False))
    return cond


def check_funnel_monotonic(daily: DataFrame) -> DataFrame:
    """Rows whose funnel counts break view >= click >= cart >= purchase."""
    return daily.where(funnel_broken()).select("dt", *FUNNEL_COUNTS)


CHECK_FUNNEL_MONOTONIC_SQL = """
SELECT dt, sessions_with_page_view, sessions_with_click, sessions_with_add_to_cart, sessions_with_purchase
FROM wh_daily_metrics
WHERE coalesce(sessions_with_page_view < sessions_with_click, false)
   OR coalesce(sessions_with_click < sessions_with_add_to_cart, false)
   OR coalesce(sessions_with_add_to_cart < sessions_with_purchase, false)
"""


def check_positive_dau(daily: DataFrame) -> DataFrame:
    """Rows whose daily active users figure is NULL, zero or negative."""
    c = F.col("daily_active_users")
    return daily.where(c.isNull() | (c <= 0)).select("dt", "daily_active_users")


CHECK_POSITIVE_DAU_SQL = """
SELECT dt, daily_active_users FROM wh_daily_metrics
WHERE daily_active_users IS NULL OR daily_active_users <= 0
"""

CHECK_NAMES = ("unique_session_key", "funnel_monotonic", "positive_dau")


def check_report(sessions: DataFrame, daily: DataFrame) -> DataFrame:
    """One row per check: check_name, violations (keys for the key check,
    rows for the others) and passed.  Empty tables pass."""
    parts = [
        check_unique_key(sessions).agg(F.count(F.lit(1)).alias("violations")).select(
            F.lit("unique_session_key").alias("check_name"), "violations"
        ),
        daily.agg(F.count_if(funnel_broken()).alias("violations")).select(
            F.lit("funnel_monotonic").alias("check_name"), "violations"
        ),
        check_positive_dau(daily).agg(F.count(F.lit(1)).alias("violations")).select(
            F.lit("positive_dau").alias("check_name"), "violations"
        ),
    ]
    report = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return report.select(
        "check_name", F.col("violations").cast("bigint"), (F.col("violations") == 0).alias("passed")
    )


QUALITY_GATE_SQL = """
SELECT 'unique_session_key' AS check_name,
  (SELECT count(*) FROM (SELECT derived_session_key FROM wh_sessions GROUP BY 1 HAVING count(*) > 1)) AS violations
UNION ALL
SELECT 'funnel_monotonic', count_if(coalesce(sessions_with_page_view < sessions_with_click, false)
   OR coalesce(sessions_with_click < sessions_with_add_to_cart, false)
   OR coalesce(sessions_with_add_to_cart < sessions_with_purchase, false)) FROM wh_daily_metrics
UNION ALL
SELECT 'positive_dau', count_if(daily_active_users IS NULL OR daily_active_users <= 0) FROM wh_daily_metrics
"""
QUALITY_GATE_SQL = bigint_counts(
    "SELECT check_name, CAST(violations AS BIGINT) AS violations, violations = 0 AS passed FROM ("
    + QUALITY_GATE_SQL
    + ")"
)


def failure_message(sessions: DataFrame, daily: DataFrame, fatal: Iterable[str] = CHECK_NAMES) -> str | None:
    """The gate's error text, or None when every fatal check passes.

    Collects only bounded summaries: counts, and failing dates (one row
    per day at most)."""
    fatal = set(fatal)
    report = {r["check_name"]: r["violations"] for r in check_report(sessions, daily).collect()}
    msgs = []
    if "unique_session_key" in fatal and report["unique_session_key"]:
        msgs.append(f"unique_session_key: {report['unique_session_key']} session keys on more than one row")
    if "funnel_monotonic" in fatal and report["funnel_monotonic"]:
        days = [
            r["d"]
            for r in check_funnel_monotonic(daily)
            .select(F.date_format("dt", "yyyy-MM-dd").alias("d"))
            .orderBy("d")
            .collect()
        ]
        msgs.append("funnel_monotonic: funnel order broken on " + ", ".join(str(d) for d in days))
    if "positive_dau" in fatal and report["positive_dau"]:
        msgs.append(f"positive_dau: {report['positive_dau']} rows with missing, zero or negative daily active users")
    return "; ".join(msgs) if msgs else None


def raise_on_failures(sessions: DataFrame, daily: DataFrame, fatal: Iterable[str] = CHECK_NAMES) -> None:
    """Raise one ``QualityGateError`` naming every failed fatal check."""
    msg = failure_message(sessions, daily, fatal)
    if msg:
        raise QualityGateError("data quality checks failed: " + msg)


BAD_KEY_PATTERN = r"(?s)^(.*)_([1-9][0-9]*)\z"


def check_session_consistency(sessions: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Session rows breaking the rules sessions are built by, with the
    failed rules in a fixed order: bad_counts, bad_duration, bad_date,
    bad_key, gap (the user's previous row ends too close or after it).

    The gap rule looks at the previous row of the same user; it is found per
    (user, start date) and stitched across dates, so a user with millions of
    sessions is spread over many tasks."""
    start_s, end_s = F.unix_seconds("session_start"), F.unix_seconds("session_end")
    s = bucketed_lag(
        sessions.withColumn("_day", F.to_date("session_start")),
        "user_id",
        "_day",
        ["session_start", "derived_session_key"],
        "session_end",
        "_prev_end",
    )
    key = F.col("derived_session_key")
    rules = [
        (
            "bad_counts",
            (F.col("num_events") < 1)
            | (F.col("pages_viewed") < 0)
            | (F.col("pages_viewed") > F.col("num_events"))
            | ~F.col("converted").isin(0, 1),
        ),
        (
            "bad_duration",
            (end_s < start_s) | (F.col("duration_seconds") != (end_s - start_s)),
        ),
        ("bad_date", F.col("dt") != F.to_date("session_start")),
        (
            "bad_key",
            ~(
                key.rlike(BAD_KEY_PATTERN)
                & (F.regexp_extract(key, BAD_KEY_PATTERN, 1) == F.col("user_id"))
            ),
        ),
        (
            "gap",
            F.col("_prev_end").isNotNull()
            & ((start_s - F.unix_seconds("_prev_end") <= gap_seconds)),
        ),
    ]
    failed = F.array_compact(
        F.array(*[F.when(F.coalesce(cond, F.lit(True)), F.lit(name)) for name, cond in rules])
    )
    out = s.select("derived_session_key", "dt", failed.alias("failed_rules"))
    return out.where(F.size("failed_rules") > 0)


def reconcile_warehouse(sessions: DataFrame, daily: DataFrame) -> DataFrame:
    """Dates where stored daily session counts disagree with counts
    recomputed from the stored sessions (NULL differs from any number)."""
    derived = sessions.groupBy("dt").agg(
        F.count(F.lit(1)).alias("derived_sessions"),
        F.count_if(F.col("converted") == 1).alias("derived_converting"),
    )
    stored = daily.select(
        "dt",
        F.col("total_sessions").alias("stored_sessions"),
        F.col("converting_sessions").alias("stored_converting"),
    )
    j = stored.join(derived, "dt", "full").select(
        "dt",
        "stored_sessions",
        F.coalesce("derived_sessions", F.lit(0)).alias("derived_sessions"),
        "stored_converting",
        F.coalesce("derived_converting", F.lit(0)).alias("derived_converting"),
    )
    differs = ~F.col("stored_sessions").eqNullSafe(F.col("derived_sessions")) | ~F.col(
        "stored_converting"
    ).eqNullSafe(F.col("derived_converting"))
    return j.where(differs)


RECONCILE_WAREHOUSE_SQL = bigint_counts("""
WITH d AS (SELECT dt, count(*) AS derived_sessions, count_if(converted = 1) AS derived_converting
  FROM wh_sessions GROUP BY dt),
j AS (SELECT coalesce(m.dt, d.dt) AS dt, m.total_sessions AS stored_sessions,
  coalesce(d.derived_sessions, 0) AS derived_sessions, m.converting_sessions AS stored_converting,
  coalesce(d.derived_converting, 0) AS derived_converting
  FROM wh_daily_metrics m FULL OUTER JOIN d ON m.dt = d.dt)
SELECT * FROM j WHERE stored_sessions IS DISTINCT FROM derived_sessions
  OR stored_converting IS DISTINCT FROM derived_converting
""")


CHECK_SESSION_CONSISTENCY_SQL = """
WITH s AS (
  SELECT *, lag(session_end) OVER (PARTITION BY user_id ORDER BY session_start, derived_session_key) AS prev_end
  FROM wh_sessions),
r AS (SELECT derived_session_key, dt, list_filter([
    CASE WHEN num_events < 1 OR pages_viewed < 0 OR pages_viewed > num_events OR converted NOT IN (0, 1) THEN 'bad_counts' END,
    CASE WHEN session_end < session_start OR duration_seconds <> date_diff('second', session_start, session_end) THEN 'bad_duration' END,
    CASE WHEN dt <> CAST(session_start AS DATE) THEN 'bad_date' END,
    CASE WHEN NOT regexp_full_match(derived_session_key, '(.*)_([1-9][0-9]*)')
      OR regexp_extract(derived_session_key, '^(.*)_([1-9][0-9]*)$', 1) <> user_id THEN 'bad_key' END,
    CASE WHEN prev_end IS NOT NULL AND date_diff('second', prev_end, session_start) <= 1800 THEN 'gap' END
  ], lambda x: x IS NOT NULL) AS failed_rules FROM s)
SELECT derived_session_key, dt, failed_rules FROM r WHERE len(failed_rules) > 0
"""
