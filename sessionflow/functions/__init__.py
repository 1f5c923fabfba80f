"""Column expressions built from Spark's own functions (no Python UDFs)."""

from sessionflow.functions.events import (
    conversion_rate,
    event_date,
    event_hour,
    folder_start,
    parse_event_time,
    session_duration,
    session_key,
)
from sessionflow.functions.urls import query_param, search_term, search_text, url_path, utm_source

__all__ = [
    "conversion_rate",
    "event_date",
    "event_hour",
    "folder_start",
    "parse_event_time",
    "query_param",
    "search_term",
    "search_text",
    "session_duration",
    "session_key",
    "url_path",
    "utm_source",
]
