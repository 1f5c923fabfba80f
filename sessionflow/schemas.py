"""Declared schemas of every dataset; no job infers a schema."""

from pyspark.sql import types as T

RAW_FIELDS = ["event_id", "user_id", "session_id", "event_type", "page_url", "timestamp"]
LANDING_FIELDS = ["landing_dt", "landing_hour", "landing_file"]

# The six fields of one landed JSON record, all text.
RAW_EVENT = T.StructType([T.StructField(c, T.StringType()) for c in RAW_FIELDS])

# Raw rows with the folder they landed in.
RAW_EVENT_LANDED = T.StructType(
    RAW_EVENT.fields + [T.StructField(c, T.StringType()) for c in LANDING_FIELDS]
)

# Raw rows that cleaning drops, with the first rule they fail.
QUARANTINED = T.StructType(RAW_EVENT_LANDED.fields + [T.StructField("reason", T.StringType())])

LANDING_LINE = T.StructType(
    [
        T.StructField("landing_path", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]
)

# Silver: one row per event_id.
CLEAN_EVENT = T.StructType(
    RAW_EVENT.fields
    + [
        T.StructField("event_ts", T.TimestampType()),
        T.StructField("dt", T.DateType()),
        T.StructField("hour", T.StringType()),
    ]
)
CLEAN_COLUMNS = [f.name for f in CLEAN_EVENT.fields]

SESSION = T.StructType(
    [
        T.StructField("derived_session_key", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("session_start", T.TimestampType()),
        T.StructField("session_end", T.TimestampType()),
        T.StructField("num_events", T.LongType()),
        T.StructField("pages_viewed", T.LongType()),
        T.StructField("converted", T.IntegerType()),
        T.StructField("duration_seconds", T.LongType()),
        T.StructField("dt", T.DateType()),
    ]
)
SESSION_COLUMNS = [f.name for f in SESSION.fields]

DAILY_METRICS = T.StructType(
    [T.StructField("dt", T.DateType())]
    + [
        T.StructField(name, T.DoubleType() if name.startswith(("avg_", "purchase_")) else T.LongType())
        for name in [
            "daily_active_users",
            "total_sessions",
            "avg_session_duration_seconds",
            "avg_pages_per_session",
            "converting_sessions",
            "sessions_with_page_view",
            "sessions_with_click",
            "sessions_with_add_to_cart",
            "sessions_with_purchase",
            "purchase_conversion_rate",
        ]
    ]
)
DAILY_COLUMNS = [f.name for f in DAILY_METRICS.fields]

# Published versions of the daily rows, with the first run each was current for and
# the first it no longer was (NULL: still current).
DAILY_HISTORY = T.StructType(
    [DAILY_METRICS.fields[0], T.StructField("valid_from", T.StringType()), T.StructField("valid_to", T.StringType()), *DAILY_METRICS.fields[1:]]
)

SITE_PAGE = T.StructType(
    [
        T.StructField("page_url", T.StringType()),
        T.StructField("page_type", T.StringType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("category", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("listed_at", T.TimestampType()),
    ]
)
