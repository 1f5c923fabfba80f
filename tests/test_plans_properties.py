"""Plan shape checks and randomized properties of cleaning and sessions."""

import contextlib
import datetime as dt
import io
import itertools

from hypothesis import HealthCheck, settings
from hypothesis import strategies as st

from sessionflow import schemas
from sessionflow.operators import cleaning, sessions
from sessionflow.plans import reports


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_daily_metrics_plan(spark, data_dir):
    plan = _plan(reports.daily_metrics(spark, f"{data_dir}/sf0.001"))
    assert "Expand" not in plan
    assert "EvalPython" not in plan
    assert "In(event_type, [add_to_cart,click,page_view,purchase])" in plan
    assert "ReadSchema: struct<event_id:string,user_id:string,session_id:string,event_type:string,page_url:string,timestamp:string>" in plan


def test_dedupe_limits_copies_before_the_shuffle(spark, data_dir):
    plan = _plan(reports._clean(spark, f"{data_dir}/sf0.001"))
    tree = plan.split("\n\n")[0]
    assert tree.count("WindowGroupLimit") == 2
    assert tree.index("WindowGroupLimit") < tree.rindex("Exchange") < tree.rindex("WindowGroupLimit")


def test_sessionize_event_windows_are_bucketed(spark, data_dir):
    """Event-level windows partition by (user, bucket); only the per-bucket
    summary is windowed by user alone, ordered by bucket."""
    plan = _plan(reports.sessionized_events(spark, f"{data_dir}/sf0.001"))
    specs = [line for line in plan.splitlines() if "Arguments" in line and "windowspecdefinition(user_id" in line]
    assert specs
    for line in specs:
        spec = line.split("windowspecdefinition(", 1)[1]
        assert spec.split(",")[1].strip().startswith("_bucket")


# Small made-up event sets: three users, ids that repeat, times within a day.
EVENT = st.tuples(
    st.sampled_from(["e1", "e2", "e3", "e4", "e5", "e6", None]),
    st.sampled_from(["u1", "u2", "", None]),
    st.sampled_from(["page_view", "click", "add_to_cart", "purchase", "PAGE_VIEW", None]),
    st.sampled_from(["/a", "/b?q=1", None]),
    st.integers(min_value=0, max_value=3 * 3600),
)


def _raw(spark, rows):
    base = dt.datetime(2025, 3, 3, 22, 0, 0)
    data = [
        (e, u, "s", t, p, (base + dt.timedelta(seconds=o)).strftime("%Y-%m-%dT%H:%M:%SZ"), "2025-03-03", "22", f"f{i % 3}")
        for i, (e, u, t, p, o) in enumerate(rows)
    ]
    return spark.createDataFrame(data, schemas.RAW_EVENT_LANDED)


SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
