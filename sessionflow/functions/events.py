"""Scalar expressions on event times, keys and rates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sessionflow.config import DEFAULT_TIMESTAMP_FORMAT


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_event_time(text: str | Column, fmt: str = DEFAULT_TIMESTAMP_FORMAT) -> Column:
    """Event instant of a raw timestamp text, NULL when the whole text does
    not match ``fmt`` or names no real date and time; never an error.

    The default format ends in a literal ``Z``: the wall time is read as UTC
    whatever the session time zone.
    """
    parsed = F.try_to_timestamp(_col(text), F.lit(fmt))
    return F.to_utc_timestamp(parsed, F.current_timezone())


def event_date(ts: str | Column) -> Column:
    """UTC calendar date of an instant (sessions pin the time zone to UTC)."""
    return F.to_date(_col(ts))


def event_hour(ts: str | Column) -> Column:
    """UTC hour of an instant as two-digit text, '00' to '23'."""
    return F.date_format(_col(ts), "HH")


def folder_start(landing_dt: str | Column, landing_hour: str | Column) -> Column:
    """Start of the landing folder's hour, as a UTC instant."""
    return F.try_to_timestamp(
        F.concat(_col(landing_dt), F.lit(" "), _col(landing_hour)), F.lit("yyyy-MM-dd HH")
    )


def session_key(user_id: str | Column, session_num: str | Column) -> Column:
    """``<user_id>_<n>``: the user's n-th session over the whole history."""
    return F.concat_ws("_", _col(user_id), _col(session_num).cast("string"))


def session_duration(start: str | Column, end: str | Column) -> Column:
    """Whole seconds from the first to the last event; 0 for one event."""
    return (F.unix_seconds(_col(end)) - F.unix_seconds(_col(start))).cast("bigint")


def conversion_rate(purchases: str | Column, page_views: str | Column) -> Column:
    """Purchasing sessions over page-viewing sessions; 0.0 when the divisor
    is 0 or NULL.  Not clamped: it may exceed 1."""
    return F.coalesce(
        F.try_divide(_col(purchases).cast("double"), _col(page_views).cast("double")), F.lit(0.0)
    )
