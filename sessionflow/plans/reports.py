"""Runnable reports: each takes a SparkSession and the folder holding the
stored tables (one ``<name>.parquet`` each) and returns a lazy DataFrame.

Every report reads whole tables; nothing is sampled, capped or filtered to
a subset unless the report itself is a top-k or a sample.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionflow import schemas
from sessionflow.config import fresh_dir, pin_utc
from sessionflow.operators import (
    activity,
    cleaning,
    delivery,
    funnels,
    graphs,
    history,
    metrics,
    models,
    pages,
    products,
    quality,
    sessions,
    sketches,
)
from sessionflow.operators.cleaning import clean_events
from sessionflow.operators.maintenance import upsert_sessions
from sessionflow.plans import jobs
from sessionflow.plans.jobs import (
    EVENT_STORE,
    WAREHOUSE,
    apply_landing_batch,
    build_event_store,
    clean_stage,
    gold_paths,
    ingest_stage,
    load_stage,
    recompute,
    sessionize_stage,
)
from sessionflow.sources import landing, tables, zones
from sessionflow.sources.landing import read_landing_json, read_raw_json, write_landing_json
from sessionflow.sources.versions import Change, Layout, VersionedStore
from sessionflow.sources.warehouse import CatalogTarget, loaded_counts


def _raw(spark: SparkSession, root: str) -> DataFrame:
    pin_utc(spark)
    return tables.read_raw_events(spark, root)


def _clean(spark: SparkSession, root: str) -> DataFrame:
    return clean_events(_raw(spark, root))


def _sessionized(clean: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    return sessions.sessionize(clean, carry=carry)


def _stored(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """``df`` written once and reread, for reports that use it several times."""
    path = fresh_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def _stored_sessionized(spark: SparkSession, root: str, carry: tuple[str, ...] = ()) -> DataFrame:
    return _stored(spark, _sessionized(_clean(spark, root), carry), "sessionized")


def _sessions(sz: DataFrame, **kw) -> DataFrame:
    return sessions.session_rollup(sz, **kw)


# Row rules and cleaning -------------------------------------------------


def filter_required(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.filter_required(_raw(spark, root))


def filter_event_types(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.filter_event_types(_raw(spark, root))


def parse_event_time(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.with_event_time(_raw(spark, root))


def quarantine_invalid_events(spark: SparkSession, root: str) -> DataFrame:
    """Write the rows that cleaning drops to a zone of their own, by reason."""
    path = fresh_dir(spark, "quarantine")
    zones.write_partitioned(cleaning.quarantine(_raw(spark, root)), path, ["reason"])
    return zones.read_quarantine(spark, path)


def row_audit(spark: SparkSession, root: str) -> DataFrame:
    """One row: rows read, dropped by each rule, kept, users and sessions."""
    raw = _raw(spark, root)
    tagged = cleaning.with_reason(raw.select(*schemas.RAW_FIELDS))
    counts = tagged.agg(
        F.count(F.lit(1)).alias("rows_read"),
        F.count_if(F.col("reason") == cleaning.REASON_MISSING).alias("rows_missing_field"),
        F.count_if(F.col("reason") == cleaning.REASON_TYPE).alias("rows_bad_type"),
        F.count_if(F.col("reason") == cleaning.REASON_TIME).alias("rows_bad_time"),
        F.count_if(F.col("reason").isNull()).alias("rows_valid"),
    )
    derived = _sessionized(clean_events(raw)).agg(
        F.count(F.lit(1)).alias("rows_kept"),
        F.count_distinct("user_id").alias("users"),
        F.coalesce(F.sum("is_new_session"), F.lit(0)).cast("bigint").alias("sessions"),
    )
    totals = derived.select(F.struct("rows_kept", "users", "sessions")).scalar()
    return counts.withColumn("derived", totals).select("*", "derived.*").select(
        "rows_read",
        "rows_missing_field",
        "rows_bad_type",
        "rows_bad_time",
        (F.col("rows_valid") - F.col("rows_kept")).alias("rows_duplicate"),
        "rows_kept",
        "users",
        "sessions",
    )


def ingest_landing_json(spark: SparkSession, root: str) -> DataFrame:
    """Parse the landed lines into a folder, counting them, and read it back."""
    raw = fresh_dir(spark, "raw")
    ingest_stage(spark, tables.read_landing_lines(spark, root), raw)
    return spark.read.schema(landing.INGESTED_SCHEMA).parquet(raw)


def schema_drift_report(spark: SparkSession, root: str) -> DataFrame:
    return delivery.schema_drift_report(spark, tables.read_landing_lines(spark, root))


# Sessions and daily metrics -----------------------------------------------


def sessionized_events(spark: SparkSession, root: str) -> DataFrame:
    return _sessionized(_clean(spark, root))


def session_stages(spark: SparkSession, root: str) -> DataFrame:
    return sessions.session_stages(_sessionized(_clean(spark, root)))


def join_session_stages(spark: SparkSession, root: str) -> DataFrame:
    sz = _stored_sessionized(spark, root)
    return sessions.join_session_stages(_sessions(sz), sessions.session_stages(sz))


def daily_funnel(spark: SparkSession, root: str) -> DataFrame:
    return metrics.daily_funnel(_sessions(_sessionized(_clean(spark, root)), with_stages=True))


def daily_session_stats(spark: SparkSession, root: str) -> DataFrame:
    return metrics.daily_session_stats(_sessions(_sessionized(_clean(spark, root))))


def daily_active_users(spark: SparkSession, root: str) -> DataFrame:
    return metrics.daily_active_users(_clean(spark, root))


def daily_metrics(spark: SparkSession, root: str) -> DataFrame:
    clean = _clean(spark, root)
    staged = _sessions(_sessionized(clean), with_stages=True)
    return metrics.daily_metrics(clean, staged)


def daily_preview(spark: SparkSession, root: str) -> DataFrame:
    return metrics.daily_preview(daily_metrics(spark, root))


def daily_metrics_without_heavy_users(spark: SparkSession, root: str, share: float = 0.01) -> DataFrame:
    clean = _clean(spark, root)
    heavy = activity.heavy_users(clean, share).select("user_id")
    light = clean.join(heavy, "user_id", "left_anti")
    staged = _sessions(_sessionized(light), with_stages=True)
    return metrics.daily_metrics(light, staged)


# Activity -------------------------------------------------------------------


def hourly_active_users(spark: SparkSession, root: str) -> DataFrame:
    return activity.hourly_active_users(_clean(spark, root))


def weekly_active_users(spark: SparkSession, root: str) -> DataFrame:
    return activity.weekly_active_users(_clean(spark, root))


def rolling_7day_active_users(spark: SparkSession, root: str) -> DataFrame:
    return activity.rolling_7day_active_users(_clean(spark, root))


def new_vs_returning_users(spark: SparkSession, root: str) -> DataFrame:
    return activity.new_vs_returning_users(_clean(spark, root))


def retention_cohorts(spark: SparkSession, root: str) -> DataFrame:
    return activity.retention_cohorts(_clean(spark, root))


def peak_hour_traffic(spark: SparkSession, root: str) -> DataFrame:
    return activity.peak_hour_traffic(_clean(spark, root))


def heavy_users(spark: SparkSession, root: str) -> DataFrame:
    return activity.heavy_users(_clean(spark, root))


def user_engagement_summary(spark: SparkSession, root: str) -> DataFrame:
    clean = _clean(spark, root)
    return activity.user_engagement_summary(clean, _sessions(_sessionized(clean)))


# Pages and funnels ------------------------------------------------------------


def top_pages_daily(spark: SparkSession, root: str) -> DataFrame:
    return pages.top_pages_daily(_clean(spark, root))


def page_transitions(spark: SparkSession, root: str) -> DataFrame:
    return pages.page_transitions(_sessionized(_clean(spark, root), carry=("page_url",)))


def entry_exit_pages(spark: SparkSession, root: str) -> DataFrame:
    sz = _stored_sessionized(spark, root)
    return pages.entry_exit_pages(sz, _sessions(sz, with_ends=True))


def search_terms_top(spark: SparkSession, root: str) -> DataFrame:
    return pages.search_terms_top(_clean(spark, root))


def conversion_by_utm_source(spark: SparkSession, root: str) -> DataFrame:
    return pages.conversion_by_utm_source(_sessionized(_clean(spark, root)))


def category_funnel(spark: SparkSession, root: str) -> DataFrame:
    sz = _stored_sessionized(spark, root)
    return pages.category_funnel(sz, _sessions(sz), tables.read_site_pages(spark, root))


def product_conversion(spark: SparkSession, root: str) -> DataFrame:
    sz = _stored_sessionized(spark, root)
    return pages.product_conversion(sz, _sessions(sz), tables.read_site_pages(spark, root))


def unknown_pages(spark: SparkSession, root: str) -> DataFrame:
    return pages.unknown_pages(_clean(spark, root), tables.read_site_pages(spark, root))


def unviewed_products(spark: SparkSession, root: str) -> DataFrame:
    return pages.unviewed_products(_clean(spark, root), tables.read_site_pages(spark, root))


def top_entry_paths(spark: SparkSession, root: str) -> DataFrame:
    sz = _stored_sessionized(spark, root)
    return pages.top_entry_paths(sz, _sessions(sz))


def ordered_funnel(spark: SparkSession, root: str) -> DataFrame:
    sz = _stored_sessionized(spark, root)
    return funnels.ordered_funnel(sz, _sessions(sz))


def cart_abandonment_daily(spark: SparkSession, root: str) -> DataFrame:
    return funnels.cart_abandonment_daily(_sessions(_sessionized(_clean(spark, root)), with_stages=True))


def time_to_purchase(spark: SparkSession, root: str) -> DataFrame:
    sz = _stored_sessionized(spark, root)
    return funnels.time_to_purchase(sz, _sessions(sz))


def session_duration_histogram(spark: SparkSession, root: str) -> DataFrame:
    return funnels.session_duration_histogram(_sessions(_sessionized(_clean(spark, root))))


def client_session_mismatch(spark: SparkSession, root: str) -> DataFrame:
    sz = _stored_sessionized(spark, root)
    return funnels.client_session_mismatch(sz, _sessions(sz))


def time_on_page(spark: SparkSession, root: str) -> DataFrame:
    return pages.time_on_page(_stored_sessionized(spark, root))


def first_touch_attribution(spark: SparkSession, root: str) -> DataFrame:
    return pages.first_touch_attribution(_sessionized(_clean(spark, root)))


def related_products(spark: SparkSession, root: str) -> DataFrame:
    viewed = products.viewed_products(_sessionized(_clean(spark, root)), tables.read_site_pages(spark, root))
    return products.related_products(_stored(spark, viewed, "views"))


def open_carts(spark: SparkSession, root: str) -> DataFrame:
    return products.open_carts(_stored(spark, _clean(spark, root), "clean"), tables.read_site_pages(spark, root))


def purchase_baskets(spark: SparkSession, root: str) -> DataFrame:
    return products.purchase_baskets(_clean(spark, root), tables.read_site_pages(spark, root))


def search_outcomes(spark: SparkSession, root: str) -> DataFrame:
    return products.search_outcomes(_stored_sessionized(spark, root), tables.read_site_pages(spark, root))


def dashboard_cube(spark: SparkSession, root: str) -> DataFrame:
    return activity.dashboard_cube(_sessionized(_clean(spark, root)), tables.read_site_pages(spark, root))


def scripted_traffic_flags(spark: SparkSession, root: str) -> DataFrame:
    """Signs of scripted traffic in the events of both collectors."""
    raw = _raw(spark, root).unionByName(tables.read_api_events(spark, root))
    return activity.scripted_traffic_flags(_stored(spark, _sessionized(clean_events(raw)), "sessionized"))


# Delivery -------------------------------------------------------------------


def landing_folder_mismatch(spark: SparkSession, root: str) -> DataFrame:
    return delivery.landing_folder_mismatch(_raw(spark, root))


def late_arrival_report(spark: SparkSession, root: str) -> DataFrame:
    return delivery.late_arrival_report(_raw(spark, root))


def duplicate_delivery_report(spark: SparkSession, root: str) -> DataFrame:
    return delivery.duplicate_delivery_report(_raw(spark, root))


def invalid_event_types(spark: SparkSession, root: str) -> DataFrame:
    return delivery.invalid_event_types(_raw(spark, root))


def timestamp_format_profile(spark: SparkSession, root: str) -> DataFrame:
    return delivery.timestamp_format_profile(_raw(spark, root))


def stream_late_event_drop(spark: SparkSession, root: str) -> DataFrame:
    return delivery.late_event_drop(_raw(spark, root), 7200)


# Warehouse checks -----------------------------------------------------------


def check_unique_key(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_unique_key(tables.read_wh_sessions(spark, root))


def check_funnel_monotonic(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_funnel_monotonic(tables.read_wh_daily_metrics(spark, root))


def check_positive_dau(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_positive_dau(tables.read_wh_daily_metrics(spark, root))


def quality_gate(spark: SparkSession, root: str) -> DataFrame:
    """The check report on the stored warehouse tables.  Raising is left to
    ``quality.raise_on_failures`` so the report itself can be read."""
    pin_utc(spark)
    return quality.check_report(tables.read_wh_sessions(spark, root), tables.read_wh_daily_metrics(spark, root))


def check_session_consistency(spark: SparkSession, root: str) -> DataFrame:
    pin_utc(spark)
    return quality.check_session_consistency(tables.read_wh_sessions(spark, root))


def reconcile_warehouse(spark: SparkSession, root: str) -> DataFrame:
    return quality.reconcile_warehouse(tables.read_wh_sessions(spark, root), tables.read_wh_daily_metrics(spark, root))


# Jobs with folders ------------------------------------------------------------


def clean_events_job(spark: SparkSession, root: str) -> DataFrame:
    """Write silver to a fresh folder and read it back."""
    silver = fresh_dir(spark, "silver")
    clean_stage(spark, _raw(spark, root), silver)
    return zones.read_silver(spark, silver)


def scan_parquet_partitioned(spark: SparkSession, root: str) -> DataFrame:
    """Write clean events by dt and hour twice (a rerun) and read back."""
    silver = fresh_dir(spark, "silver")
    clean = _stored(spark, _clean(spark, root), "clean")
    zones.write_partitioned(clean, silver, ["dt", "hour"])
    zones.write_partitioned(clean, silver, ["dt", "hour"])
    return zones.read_silver(spark, silver)


def sessionize_job(spark: SparkSession, root: str) -> DataFrame:
    """Clean, then write sessions and daily metrics; return the sessions."""
    silver, gold = fresh_dir(spark, "silver"), fresh_dir(spark, "gold")
    clean_stage(spark, _raw(spark, root), silver)
    sessionize_stage(spark, silver, gold)
    return zones.read_sessions(spark, gold_paths(gold)[0])


def land_events_json(spark: SparkSession, root: str) -> DataFrame:
    """Land every raw row as NDJSON by its landing folder and read back."""
    out = fresh_dir(spark, "landing")
    write_landing_json(_raw(spark, root), out)
    return read_landing_json(spark, out)


def warehouse_load(spark: SparkSession, root: str) -> DataFrame:
    """Publish both gold tables as catalog tables, twice, and report."""
    silver, gold, wh = fresh_dir(spark, "silver"), fresh_dir(spark, "gold"), fresh_dir(spark, "warehouse")
    clean_stage(spark, _raw(spark, root), silver)
    sessionize_stage(spark, silver, gold)
    target = CatalogTarget(location=wh)
    load_stage(spark, gold, target)
    counts = load_stage(spark, gold, target)
    return loaded_counts(spark, counts)


def recompute_end_to_end(spark: SparkSession, root: str) -> DataFrame:
    """Full recompute into fresh folders and catalog tables; checks are
    reported, none fatal."""
    silver, gold, wh = fresh_dir(spark, "silver"), fresh_dir(spark, "gold"), fresh_dir(spark, "warehouse")
    res = recompute(spark, _raw(spark, root), silver, gold, CatalogTarget(location=wh), fatal=())
    return res.report


def recompute_from_landing_json(spark: SparkSession, root: str) -> DataFrame:
    """Full recompute from landed lines; both warehouse tables are published in one
    step.  Returns the new daily table."""
    raw, silver, gold = (fresh_dir(spark, name) for name in ("raw", "silver", "gold"))
    warehouse = VersionedStore.create(spark, fresh_dir(spark, "warehouse"), WAREHOUSE)
    ingest_stage(spark, tables.read_landing_lines(spark, root), raw)
    recompute(spark, jobs.read_raw_parquet(spark, raw), silver, gold, warehouse, fatal=())
    return warehouse.read(jobs.DAILY_TABLE)


# Approximate and sampled ---------------------------------------------------------


def approx_daily_active_users(spark: SparkSession, root: str) -> DataFrame:
    return sketches.approx_daily_active_users(_clean(spark, root))


def approx_weekly_active_users(spark: SparkSession, root: str) -> DataFrame:
    return sketches.approx_weekly_active_users(_clean(spark, root))


def approx_session_duration_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return sketches.approx_session_duration_quantiles(_sessions(_sessionized(_clean(spark, root))))


def approx_top_pages(spark: SparkSession, root: str) -> DataFrame:
    return sketches.approx_top_pages(_clean(spark, root))


def sampled_daily_metrics(spark: SparkSession, root: str) -> DataFrame:
    return sketches.sampled_daily_metrics(_clean(spark, root), lambda ev: _sessions(_sessionized(ev)))


def dau_anomaly_days(spark: SparkSession, root: str) -> DataFrame:
    return sketches.dau_anomaly_days(metrics.daily_active_users(_clean(spark, root)))


# Partition maintenance -----------------------------------------------------------


DEFAULT_REWRITE_DATES = tuple(f"2025-03-{d:02d}" for d in range(24, 31))


def overwrite_partitions(spark: SparkSession, root: str, dates: tuple[str, ...] = DEFAULT_REWRITE_DATES) -> DataFrame:
    """Store the warehouse sessions by dt, then rewrite only the dates of
    ``dates`` that the new sessions hold (twice, as a rerun would)."""
    pin_utc(spark)
    path = fresh_dir(spark, "sessions")
    zones.write_partitioned(tables.read_wh_sessions(spark, root), path, ["dt"])
    new = _sessions(_sessionized(_clean(spark, root))).select(*schemas.SESSION_COLUMNS)
    new = _stored(spark, new.where(F.col("dt").isin([F.to_date(F.lit(d)) for d in dates])), "new")
    zones.write_partitioned(new, path, ["dt"], dynamic=True)
    zones.write_partitioned(new, path, ["dt"], dynamic=True)
    return zones.read_sessions(spark, path)


def incremental_session_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Store the warehouse sessions by date, merge freshly derived sessions
    into the dates that change, and read the table back."""
    pin_utc(spark)
    store = VersionedStore.create(spark, fresh_dir(spark, "sessions"), {"sessions": EVENT_STORE["sessions"]})
    store.replace({"sessions": tables.read_wh_sessions(spark, root)})
    batch = _stored(spark, session_rollup(spark, root), "batch")
    store.commit({"sessions": Change(*upsert_sessions(store.read("sessions"), batch))})
    return store.read("sessions")


def incremental_daily_recompute(spark: SparkSession, root: str, landing_day: str | None = None) -> DataFrame:
    """Store clean events, sessions and daily metrics for raw rows landed
    before ``landing_day`` (default: the latest landing day), then apply
    that day's rows incrementally; returns the new and changed daily rows."""
    raw = _raw(spark, root)
    day = F.lit(landing_day) if landing_day else raw.select(F.max("landing_dt")).scalar()
    store = build_event_store(spark, raw.where(F.col("landing_dt") < day), fresh_dir(spark, "events"))
    return apply_landing_batch(spark, raw.where(F.col("landing_dt") == day), store)


def erase_users(
    spark: SparkSession, root: str, users: tuple[str, ...] = ("user_11", "user_23", "user_42")
) -> DataFrame:
    """Store raw events and all that is derived from them, then erase users from
    every zone and from the warehouse."""
    store = build_event_store(spark, _raw(spark, root), fresh_dir(spark, "events"), keep_raw=True)
    wanted = spark.createDataFrame([(u,) for u in users], "user_id string")
    return jobs.erase_users(spark, store, wanted, VersionedStore.create(spark, fresh_dir(spark, "warehouse"), WAREHOUSE))


def daily_metrics_history(spark: SparkSession, root: str) -> DataFrame:
    """Store the history of all runs but the last, then record the last one as the
    daily job would."""
    raw = _raw(spark, root)
    last = raw.select(F.max("landing_dt")).first()[0]
    store = VersionedStore.create(spark, fresh_dir(spark, "history"), {"history": Layout(schemas.DAILY_HISTORY, ("dt",))})
    if last is not None:
        past = raw.where(F.col("landing_dt") < last)
        store.replace({"history": history.metrics_history(past, materialize=lambda df, name: _stored(spark, df, name))})
        # Read several times; without storing them each time would clean and deduplicate all rows again.
        clean = _stored(spark, clean_events(raw), "clean")
        published = _stored(spark, metrics.daily_metrics(clean, _sessions(_sessionized(clean), with_stages=True)), "daily")
        store.commit({"history": Change(*history.record_run(store.read("history"), published, last))})
    return store.read("history")


# Graphs and models ---------------------------------------------------------------


def page_rank(spark: SparkSession, root: str) -> DataFrame:
    return graphs.page_rank(spark, page_transitions(spark, root))


def user_identity_stitching(spark: SparkSession, root: str) -> DataFrame:
    return graphs.connected_user_identities(spark, _clean(spark, root))


def purchase_absorption_probability(spark: SparkSession, root: str) -> DataFrame:
    sz = _stored_sessionized(spark, root, carry=("page_url", "event_type"))
    return graphs.purchase_absorption(spark, sz, _sessions(sz, with_ends=True))


def session_conversion_model(spark: SparkSession, root: str) -> DataFrame:
    sz = _stored_sessionized(spark, root)
    return models.session_conversion_model(sz, _sessions(sz))


def user_purchase_propensity(spark: SparkSession, root: str) -> DataFrame:
    return models.user_purchase_propensity(_clean(spark, root))


# Single operators ------------------------------------------------------------------


def scan_json_events(spark: SparkSession, root: str) -> DataFrame:
    """Land every raw row as NDJSON (one-line objects, batch-time folders)
    and scan the files back with the declared raw schema."""
    out = fresh_dir(spark, "landing")
    write_landing_json(_raw(spark, root), out)
    return read_raw_json(spark, out)


def sink_parquet_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Write the daily table as an unpartitioned snapshot twice (a rerun
    replaces it) and read it back."""
    path = fresh_dir(spark, "daily")
    daily = _stored(spark, daily_metrics(spark, root), "metrics")
    zones.write_snapshot(daily, path)
    zones.write_snapshot(daily, path)
    return zones.read_daily(spark, path)


def event_time_partitions(spark: SparkSession, root: str) -> DataFrame:
    """Valid raw rows with dt and two-digit hour taken from event time,
    whatever folder they landed in."""
    return cleaning.with_partitions(cleaning.valid_rows(_raw(spark, root)))


def clean_event_table(spark: SparkSession, root: str) -> DataFrame:
    """The silver table, lazily (nothing written)."""
    return _clean(spark, root)


def dedupe_first_seen(spark: SparkSession, root: str) -> DataFrame:
    """The kept copy of each event id among valid raw rows."""
    return cleaning.dedupe_first_seen(cleaning.valid_rows(_raw(spark, root).select(*schemas.RAW_FIELDS)))


def session_rollup(spark: SparkSession, root: str) -> DataFrame:
    """The sessions table, lazily (nothing written)."""
    return _sessions(_sessionized(_clean(spark, root))).select(*schemas.SESSION_COLUMNS)


def event_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Each clean event's previous event time for its user and the minutes since."""
    return _sessionized(_clean(spark, root)).select("event_id", "user_id", "event_ts", "prev_event_ts", "minutes_since_prev")


def session_starts(spark: SparkSession, root: str) -> DataFrame:
    """Each clean event's session-start flag."""
    return _sessionized(_clean(spark, root)).select("event_id", "user_id", "event_ts", "is_new_session")


def session_numbers(spark: SparkSession, root: str) -> DataFrame:
    """Each clean event's session number and derived session key."""
    return _sessionized(_clean(spark, root)).select("event_id", "user_id", "event_ts", "session_num", "derived_session_key")
