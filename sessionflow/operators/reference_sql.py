"""Reference SQL (DuckDB dialect) stating what the core operators return.

Tests run these over the same tables, registered as views under their own
names, and compare with the Spark operators.  Each constant is a list of
common-table expressions that later queries build on.
"""

from sessionflow.sources.landing import INGEST_LANDING_JSON_SQL

# Raw rows with the parsed time and the first failed row rule.
PARSED_CTE = r"""
parsed AS (
  SELECT *,
    CASE WHEN regexp_full_match("timestamp", '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z')
         THEN try_strptime("timestamp", '%Y-%m-%dT%H:%M:%SZ') END AS event_ts
  FROM raw_events
),
tagged AS (
  SELECT *,
    CASE WHEN event_id IS NULL OR user_id IS NULL OR "timestamp" IS NULL THEN 'missing_field'
         WHEN event_type IS NULL OR event_type NOT IN ('page_view', 'click', 'add_to_cart', 'purchase') THEN 'bad_event_type'
         WHEN event_ts IS NULL THEN 'bad_timestamp' END AS reason
  FROM parsed
),
valid AS (SELECT * FROM tagged WHERE reason IS NULL)
"""

# One row per event_id: the kept valid copy.
CLEAN_CTE = PARSED_CTE + r""",
clean AS (
  SELECT event_id, user_id, session_id, event_type, page_url, "timestamp", event_ts,
         CAST(event_ts AS DATE) AS dt, strftime(event_ts, '%H') AS hour
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY event_id
      ORDER BY event_ts, user_id NULLS LAST, event_type NULLS LAST, page_url NULLS LAST,
               session_id NULLS LAST, "timestamp") AS rn
    FROM valid)
  WHERE rn = 1
)
"""

# Clean events with their session columns, 30-minute gap.
_SESSIONIZED_BODY = r"""
gaps AS (
  SELECT *, lag(event_ts) OVER (PARTITION BY user_id ORDER BY event_ts, event_id) AS prev_event_ts
  FROM {src}
),
flagged AS (
  SELECT *,
    CAST(date_diff('second', prev_event_ts, event_ts) / 60.0 AS DOUBLE) AS minutes_since_prev,
    CAST(CASE WHEN prev_event_ts IS NULL OR date_diff('second', prev_event_ts, event_ts) > 1800
              THEN 1 ELSE 0 END AS INTEGER) AS is_new_session
  FROM gaps
),
sz AS (
  SELECT *, user_id || '_' || CAST(session_num AS VARCHAR) AS derived_session_key
  FROM (
    SELECT *, CAST(sum(is_new_session) OVER (
      PARTITION BY user_id ORDER BY event_ts, event_id
      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS session_num
    FROM flagged)
)
"""
SESSIONIZED_CTE = CLEAN_CTE + "," + _SESSIONIZED_BODY.replace("{src}", "clean")

# One row per derived session, with funnel-stage flags.
_SESSIONS_BODY = r"""
sessions AS (
  SELECT derived_session_key, user_id,
    min(event_ts) AS session_start, max(event_ts) AS session_end,
    count(*) AS num_events, count(DISTINCT page_url) AS pages_viewed,
    CAST(max(CASE WHEN event_type = 'purchase' THEN 1 ELSE 0 END) AS INTEGER) AS converted,
    date_diff('second', min(event_ts), max(event_ts)) AS duration_seconds,
    CAST(min(event_ts) AS DATE) AS dt,
    max(CASE WHEN event_type = 'page_view' THEN 1 ELSE 0 END) AS has_page_view,
    max(CASE WHEN event_type = 'click' THEN 1 ELSE 0 END) AS has_click,
    max(CASE WHEN event_type = 'add_to_cart' THEN 1 ELSE 0 END) AS has_add_to_cart,
    max(CASE WHEN event_type = 'purchase' THEN 1 ELSE 0 END) AS has_purchase
  FROM sz GROUP BY derived_session_key, user_id
)
"""
SESSIONS_CTE = SESSIONIZED_CTE + "," + _SESSIONS_BODY

_DAILY_BODY = r"""
dau AS (SELECT dt, count(DISTINCT user_id) AS daily_active_users FROM {src} GROUP BY dt),
sday AS (
  SELECT dt, count(*) AS total_sessions,
    avg(duration_seconds) AS avg_session_duration_seconds,
    avg(pages_viewed) AS avg_pages_per_session,
    CAST(sum(converted) AS BIGINT) AS converting_sessions,
    CAST(sum(has_page_view) AS BIGINT) AS sessions_with_page_view,
    CAST(sum(has_click) AS BIGINT) AS sessions_with_click,
    CAST(sum(has_add_to_cart) AS BIGINT) AS sessions_with_add_to_cart,
    CAST(sum(has_purchase) AS BIGINT) AS sessions_with_purchase
  FROM sessions GROUP BY dt
),
daily AS (
  SELECT coalesce(dau.dt, sday.dt) AS dt, dau.daily_active_users, total_sessions,
    avg_session_duration_seconds, avg_pages_per_session, converting_sessions,
    sessions_with_page_view, sessions_with_click, sessions_with_add_to_cart, sessions_with_purchase,
    coalesce(CAST(sessions_with_purchase AS DOUBLE) / nullif(sessions_with_page_view, 0), 0.0)
      AS purchase_conversion_rate
  FROM dau FULL OUTER JOIN sday ON dau.dt = sday.dt
)
"""
DAILY_CTE = SESSIONS_CTE + "," + _DAILY_BODY.replace("{src}", "clean")


def daily_ctes_over(src: str) -> str:
    """The sessionize, sessions and daily chain over the relation ``src``
    (clean-event columns), to append after CTEs defining it."""
    return ",".join(
        [_SESSIONIZED_BODY.replace("{src}", src), _SESSIONS_BODY, _DAILY_BODY.replace("{src}", src)]
    )

SESSION_SELECT = (
    "derived_session_key, user_id, session_start, session_end, num_events, pages_viewed, "
    "converted, duration_seconds, dt"
)
DAILY_SELECT = (
    "dt, daily_active_users, total_sessions, avg_session_duration_seconds, avg_pages_per_session, "
    "converting_sessions, sessions_with_page_view, sessions_with_click, sessions_with_add_to_cart, "
    "sessions_with_purchase, purchase_conversion_rate"
)


def bigint_counts(sql: str) -> str:
    """Wrap every ``count_if(...)`` in a BIGINT cast: DuckDB returns HUGEINT."""
    out, i, key = [], 0, "count_if("
    while True:
        j = sql.find(key, i)
        if j < 0:
            out.append(sql[i:])
            return "".join(out)
        depth, k = 0, j + len(key) - 1
        while True:
            depth += {"(": 1, ")": -1}.get(sql[k], 0)
            if depth == 0:
                break
            k += 1
        out.append(sql[i:j] + "CAST(" + sql[j : k + 1] + " AS BIGINT)")
        i = k + 1


def with_ctes(ctes: str, select: str) -> str:
    """A full query: ``WITH <ctes> <select>``."""
    return bigint_counts("WITH " + ctes.strip() + "\n" + select.strip() + "\n")


RAW_SELECT = 'event_id, user_id, session_id, event_type, page_url, "timestamp", landing_dt, landing_hour, landing_file'
CLEAN_SELECT = 'event_id, user_id, session_id, event_type, page_url, "timestamp", event_ts, dt, hour'

FILTER_REQUIRED_SQL = (
    f"SELECT {RAW_SELECT} FROM raw_events "
    'WHERE event_id IS NOT NULL AND user_id IS NOT NULL AND "timestamp" IS NOT NULL'
)
FILTER_EVENT_TYPES_SQL = (
    f"SELECT {RAW_SELECT} FROM raw_events WHERE event_type IN ('page_view', 'click', 'add_to_cart', 'purchase')"
)
PARSE_EVENT_TIME_SQL = with_ctes(PARSED_CTE, f"SELECT {RAW_SELECT}, event_ts FROM parsed")
CLEAN_EVENTS_SQL = with_ctes(CLEAN_CTE, f"SELECT {CLEAN_SELECT} FROM clean")
SESSIONIZED_EVENTS_SQL = with_ctes(
    SESSIONIZED_CTE,
    f"SELECT {CLEAN_SELECT}, prev_event_ts, minutes_since_prev, is_new_session, session_num, "
    "derived_session_key FROM sz",
)
SESSIONS_SQL = with_ctes(SESSIONS_CTE, f"SELECT {SESSION_SELECT} FROM sessions")
SESSION_STAGES_SQL = with_ctes(SESSIONIZED_CTE, "SELECT DISTINCT derived_session_key, event_type FROM sz")
JOIN_SESSION_STAGES_SQL = with_ctes(
    SESSIONS_CTE,
    ", st AS (SELECT DISTINCT derived_session_key, event_type FROM sz) "
    "SELECT s.derived_session_key, s.user_id, s.dt, st.event_type FROM sessions s LEFT JOIN st USING (derived_session_key)",
)
DAILY_FUNNEL_SQL = with_ctes(
    DAILY_CTE,
    "SELECT dt, sessions_with_page_view, sessions_with_click, sessions_with_add_to_cart, sessions_with_purchase FROM sday",
)
DAILY_SESSION_STATS_SQL = with_ctes(
    DAILY_CTE,
    "SELECT dt, total_sessions, avg_session_duration_seconds, avg_pages_per_session, converting_sessions FROM sday",
)
DAILY_METRICS_SQL = with_ctes(DAILY_CTE, f"SELECT {DAILY_SELECT} FROM daily")
DAILY_ACTIVE_USERS_SQL = with_ctes(DAILY_CTE, "SELECT dt, daily_active_users FROM dau")
DAILY_PREVIEW_SQL = with_ctes(DAILY_CTE, f"SELECT {DAILY_SELECT} FROM daily ORDER BY dt LIMIT 20")
ROW_AUDIT_SQL = with_ctes(
    SESSIONIZED_CTE,
    """SELECT count(*) AS rows_read,
  count_if(reason = 'missing_field') AS rows_missing_field,
  count_if(reason = 'bad_event_type') AS rows_bad_type,
  count_if(reason = 'bad_timestamp') AS rows_bad_time,
  count_if(reason IS NULL) - (SELECT count(*) FROM clean) AS rows_duplicate,
  (SELECT count(*) FROM clean) AS rows_kept,
  (SELECT count(DISTINCT user_id) FROM clean) AS users,
  (SELECT CAST(coalesce(sum(is_new_session), 0) AS BIGINT) FROM sz) AS sessions
FROM tagged""",
)

LAND_EVENTS_JSON_SQL = (
    'SELECT event_id, user_id, session_id, event_type, page_url, "timestamp", landing_dt, landing_hour '
    "FROM raw_events"
)
WAREHOUSE_LOAD_SQL = with_ctes(
    DAILY_CTE,
    "SELECT 'fact_sessions' AS table_name, (SELECT count(*) FROM sessions) AS rows_loaded "
    "UNION ALL SELECT 'fact_daily_metrics', (SELECT count(*) FROM daily)",
)
RECOMPUTE_END_TO_END_SQL = with_ctes(
    DAILY_CTE,
    """, r AS (
SELECT 'unique_session_key' AS check_name,
  (SELECT count(*) FROM (SELECT derived_session_key FROM sessions GROUP BY 1 HAVING count(*) > 1)) AS violations
UNION ALL
SELECT 'funnel_monotonic', count_if(coalesce(sessions_with_page_view < sessions_with_click, false)
   OR coalesce(sessions_with_click < sessions_with_add_to_cart, false)
   OR coalesce(sessions_with_add_to_cart < sessions_with_purchase, false)) FROM daily
UNION ALL
SELECT 'positive_dau', count_if(daily_active_users IS NULL OR daily_active_users <= 0) FROM daily)
SELECT check_name, CAST(violations AS BIGINT) AS violations, violations = 0 AS passed FROM r""",
)

RECOMPUTE_FROM_LANDING_JSON_SQL = with_ctes(
    f"landed AS ({INGEST_LANDING_JSON_SQL})," + DAILY_CTE.replace("FROM raw_events", "FROM landed"), f"SELECT {DAILY_SELECT} FROM daily"
)

RAW_JSON_SQL = 'SELECT event_id, user_id, session_id, event_type, page_url, "timestamp" FROM raw_events'
EVENT_TIME_PARTITIONS_SQL = with_ctes(
    PARSED_CTE, f"SELECT {RAW_SELECT}, event_ts, CAST(event_ts AS DATE) AS dt, strftime(event_ts, '%H') AS hour FROM valid"
)
DEDUPE_FIRST_SEEN_SQL = with_ctes(
    CLEAN_CTE, 'SELECT event_id, user_id, session_id, event_type, page_url, "timestamp", event_ts FROM clean'
)
EVENT_GAPS_SQL = with_ctes(SESSIONIZED_CTE, "SELECT event_id, user_id, event_ts, prev_event_ts, minutes_since_prev FROM sz")
SESSION_STARTS_SQL = with_ctes(SESSIONIZED_CTE, "SELECT event_id, user_id, event_ts, is_new_session FROM sz")
SESSION_NUMBERS_SQL = with_ctes(
    SESSIONIZED_CTE, "SELECT event_id, user_id, event_ts, session_num, derived_session_key FROM sz"
)

QUARANTINE_INVALID_EVENTS_SQL = with_ctes(
    PARSED_CTE,
    f""", ranked AS (SELECT *, row_number() OVER (
    PARTITION BY event_id ORDER BY event_ts, user_id NULLS LAST, event_type NULLS LAST, page_url NULLS LAST,
      session_id NULLS LAST, "timestamp", landing_file, landing_dt, landing_hour) AS rn FROM valid)
SELECT {RAW_SELECT}, reason FROM tagged WHERE reason IS NOT NULL
UNION ALL
SELECT {RAW_SELECT}, 'duplicate' AS reason FROM ranked WHERE rn > 1""",
)
