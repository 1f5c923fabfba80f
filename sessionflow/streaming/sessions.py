"""Continuous sessionization of the clean event stream, and a keyed upsert
of the emitted sessions.

Each micro-batch merges the sessions still open after the previous batch
with the batch's new events: both are intervals per user, and intervals at
most ``gap`` seconds apart join one session, so a late event that bridges
two open sessions merges them.  A session is emitted, once, when its end
plus the gap lies before the watermark (the greatest event time seen minus
the allowed lateness): no later event can reach it.  The open sessions are
written as the batch's state snapshot; the next batch reads only that
snapshot, so a replayed batch reads the same state and rewrites the same
folders.  ``close_open_sessions`` emits what is still open when the input
ends.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sessionflow.config import DEFAULT_GAP_SECONDS, pin_utc
from sessionflow.streaming.views import SILVER_FILE_SCHEMA

SESSION_STREAM_COLUMNS = ["user_id", "session_start", "session_end", "num_events", "converted"]
STATE_SCHEMA = "user_id string, session_start timestamp, session_end timestamp, num_events long, converted int"
EMITTED_SCHEMA = STATE_SCHEMA + ", batch_id long"
WATERMARK_SCHEMA = "max_event_ts timestamp"


def _dir(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/batch_id={batch_id}"


def _read_or_none(spark: SparkSession, path: str, schema: str) -> DataFrame | None:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def merge_intervals(intervals: DataFrame, gap_seconds: int) -> DataFrame:
    """Union per user of [start, end] intervals at most ``gap_seconds``
    apart, with summed counts and any conversion."""
    w = Window.partitionBy("user_id").orderBy("session_start", "session_end")
    prev_end = F.max("session_end").over(w.rowsBetween(Window.unboundedPreceding, -1))
    starts = intervals.withColumn(
        "_new",
        F.when(
            prev_end.isNull() | (F.unix_seconds("session_start") - F.unix_seconds(prev_end) > gap_seconds), 1
        ).otherwise(0),
    ).withColumn("_grp", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return starts.groupBy("user_id", "_grp").agg(
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        F.sum("num_events").cast("bigint").alias("num_events"),
        F.max("converted").cast("int").alias("converted"),
    ).drop("_grp")


def sessionize_batch(
    spark: SparkSession,
    events: DataFrame,
    batch_id: int,
    out: str,
    state: str,
    gap_seconds: int,
    lateness_seconds: int,
) -> None:
    pin_utc(spark)
    new = events.select(
        "user_id",
        F.col("event_ts").alias("session_start"),
        F.col("event_ts").alias("session_end"),
        F.lit(1).cast("bigint").alias("num_events"),
        F.when(F.col("event_type") == "purchase", 1).otherwise(0).cast("int").alias("converted"),
    )
    prior_open = _read_or_none(spark, _dir(state, batch_id - 1) + "/open", STATE_SCHEMA)
    prior_mark = _read_or_none(spark, _dir(state, batch_id - 1) + "/watermark", WATERMARK_SCHEMA)
    intervals = new if prior_open is None else new.unionByName(prior_open)
    merged = merge_intervals(intervals, gap_seconds)
    seen = events.select(F.max("event_ts").alias("m"))
    if prior_mark is not None:
        seen = seen.unionByName(prior_mark.select(F.col("max_event_ts").alias("m")))
    max_seen = seen.agg(F.max("m").alias("max_event_ts"))
    horizon = max_seen.select(F.col("max_event_ts")).scalar()
    closed = F.unix_seconds("session_end") + gap_seconds < F.unix_seconds(horizon) - lateness_seconds
    staged = merged.withColumn("_closed", F.coalesce(closed, F.lit(False)))
    staged.write.mode("overwrite").parquet(_dir(state, batch_id) + "/_staged")
    staged = spark.read.parquet(_dir(state, batch_id) + "/_staged")
    staged.where("_closed").select(*SESSION_STREAM_COLUMNS).write.mode("overwrite").parquet(_dir(out, batch_id))
    staged.where("NOT _closed").select(*SESSION_STREAM_COLUMNS).write.mode("overwrite").parquet(
        _dir(state, batch_id) + "/open"
    )
    max_seen.write.mode("overwrite").parquet(_dir(state, batch_id) + "/watermark")


def start_sessionize_stream(
    spark: SparkSession,
    silver: str,
    out: str,
    checkpoint: str,
    gap_seconds: int = DEFAULT_GAP_SECONDS,
    lateness_seconds: int = 4 * 86400,
) -> StreamingQuery:
    """Sessionize silver files as the clean stream writes them.  Emitted
    sessions go to ``out/batch_id=<n>``; open sessions and the greatest
    event time are kept under the checkpoint."""
    files = (
        spark.readStream.schema(SILVER_FILE_SCHEMA)
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.parquet")
        .parquet(silver)
    )
    state = f"{checkpoint.rstrip('/')}/_state"
    return (
        files.writeStream.foreachBatch(
            lambda df, bid: sessionize_batch(spark, df, bid, out, state, gap_seconds, lateness_seconds)
        )
        .option("checkpointLocation", checkpoint)
        .start()
    )


def _last_batch(spark: SparkSession, root: str) -> int | None:
    df = _read_or_none(spark, root, "batch_id long")
    if df is None:
        return None
    return df.select(F.max("batch_id")).first()[0]


def close_open_sessions(spark: SparkSession, out: str, checkpoint: str) -> None:
    """At the end of input, emit every session still open (as one more
    batch folder after the last batch)."""
    state = f"{checkpoint.rstrip('/')}/_state"
    last = _last_batch(spark, state)
    if last is None:
        return
    opened = _read_or_none(spark, _dir(state, last) + "/open", STATE_SCHEMA)
    if opened is not None:
        opened.select(*SESSION_STREAM_COLUMNS).write.mode("overwrite").parquet(_dir(out, last + 1))


def read_emitted_sessions(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.schema(EMITTED_SCHEMA).parquet(out).select(*SESSION_STREAM_COLUMNS)


# Keyed upsert -------------------------------------------------------------------

UPSERT_KEY = ["user_id", "session_start"]
TARGET_SCHEMA = STATE_SCHEMA + ", dt date"


def upsert_batch(spark: SparkSession, batch: DataFrame, batch_id: int, target: str, staging: str) -> None:
    """Merge ``batch`` into the target table (partitioned by the start
    date) by (user_id, session_start): a matching row is replaced, others
    are inserted.  Only the dates the batch touches are rewritten; applying
    the same batch twice gives the same table."""
    pin_utc(spark)
    rows = batch.select(*SESSION_STREAM_COLUMNS).dropDuplicates(UPSERT_KEY).withColumn("dt", F.to_date("session_start"))
    stage = _dir(staging, batch_id)
    rows.write.mode("overwrite").parquet(stage + "/batch")
    rows = spark.read.parquet(stage + "/batch")
    dates = rows.select("dt").distinct()
    current = _read_or_none(spark, target, TARGET_SCHEMA)
    merged = rows
    if current is not None:
        kept = current.join(dates, "dt", "left_semi").join(rows.select(*UPSERT_KEY), UPSERT_KEY, "left_anti")
        merged = kept.select(*rows.columns).unionByName(rows)
    merged.write.mode("overwrite").parquet(stage + "/merged")
    (
        spark.read.parquet(stage + "/merged")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("dt")
        .parquet(target)
    )


def start_upsert_stream(spark: SparkSession, emitted: str, target: str, checkpoint: str) -> StreamingQuery:
    """Upsert sessions as the sessionize stream emits them."""
    files = (
        spark.readStream.schema(STATE_SCHEMA)
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.parquet")
        .parquet(emitted)
    )
    staging = f"{checkpoint.rstrip('/')}/_staging"
    return (
        files.writeStream.foreachBatch(lambda df, bid: upsert_batch(spark, df, bid, target, staging))
        .option("checkpointLocation", checkpoint)
        .start()
    )


def read_target(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.schema(TARGET_SCHEMA).parquet(target).select(*SESSION_STREAM_COLUMNS)


def _stream_sessions_sql() -> str:
    from sessionflow.operators.reference_sql import with_ctes
    from sessionflow.streaming.clean import STREAM_CLEAN_CTE

    return with_ctes(
        STREAM_CLEAN_CTE,
        """, g AS (SELECT *, lag(event_ts) OVER (PARTITION BY user_id ORDER BY event_ts, event_id) AS prev FROM stream_clean),
n AS (SELECT *, sum(CASE WHEN prev IS NULL OR date_diff('second', prev, event_ts) > 1800 THEN 1 ELSE 0 END)
  OVER (PARTITION BY user_id ORDER BY event_ts, event_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS s FROM g)
SELECT user_id, min(event_ts) AS session_start, max(event_ts) AS session_end, count(*) AS num_events,
  CAST(max(CASE WHEN event_type = 'purchase' THEN 1 ELSE 0 END) AS INTEGER) AS converted
FROM n GROUP BY user_id, s""",
    )


# Reference SQL (DuckDB): sessions of the clean stream's final rows.
STREAM_SESSIONIZE_SQL = _stream_sessions_sql()
