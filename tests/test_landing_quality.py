"""Landed-JSON parsing, landing round trips and the quality gate."""

import datetime as dt

import pytest

from sessionflow import schemas
from sessionflow.operators import quality

# Made-up landing lines, including broken ones.
LINES = [
    ('{"event_id": "a", "user_id": "u", "event_type": "click", "timestamp": "2025-03-03T00:00:00Z"}', True),
    ('  {"event_id": "b", "user_id": "caf\\u00e9", "timestamp": 1741000000, "extra": {"x": 1}}\r', True),
    ('{"event_id": "c", "user_id": null, "page_url": "/p?q=1"}', True),
    ("{broken", False),
    ("", False),
    ('{"event_id": "d", "user_', False),
    ("[1, 2]", False),
]


def _tables(spark, keys, daily):
    """Made-up sessions (one per key) and daily rows for the checks."""
    s = spark.createDataFrame(
        [(k, "u", dt.datetime(2025, 1, 1), dt.datetime(2025, 1, 1), 1, 1, 0, 0, dt.date(2025, 1, 1)) for k in keys],
        schemas.SESSION,
    )
    d = spark.createDataFrame(daily, schemas.DAILY_METRICS)
    return s, d


def _day(day, dau, v, c, a, p):
    return (dt.date(2025, 1, day), dau, None, None, None, None, v, c, a, p, 0.0)


def test_gate_passes_on_empty_and_good_tables(spark):
    s, d = _tables(spark, [], [])
    quality.raise_on_failures(s, d)
    s, d = _tables(spark, ["u_1", "u_2"], [_day(1, 5, 4, 3, 3, 1), _day(2, 2, None, None, None, None)])
    assert {r["check_name"]: r["passed"] for r in quality.check_report(s, d).collect()} == {
        "unique_session_key": True,
        "funnel_monotonic": True,
        "positive_dau": True,
    }


def test_gate_names_every_failure(spark):
    s, d = _tables(spark, ["u_1", "u_1", "u_2"], [_day(1, 0, 1, 2, 0, 0), _day(2, None, 5, 4, 3, 2), _day(3, -1, 1, 1, 1, 1)])
    report = {r["check_name"]: r["violations"] for r in quality.check_report(s, d).collect()}
    assert report == {"unique_session_key": 1, "funnel_monotonic": 1, "positive_dau": 3}
    with pytest.raises(quality.QualityGateError) as err:
        quality.raise_on_failures(s, d)
    msg = str(err.value)
    assert "unique_session_key" in msg and "2025-01-01" in msg and "positive_dau" in msg
