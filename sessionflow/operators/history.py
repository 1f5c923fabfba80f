"""Published versions of the daily metrics, by the runs they were current for.

A run publishes the daily table of all raw rows landed so far.  ``record_run`` adds
one run to a stored history.  ``metrics_history`` states all runs at once, without
repeating any: a run changes only visits (events of one user without a gap, over all
copies ever landed) in which it adds or replaces an event.  Events that all runs hold
or lack together are first joined into parts, few however many events a visit has.
Each visit is then put together from its parts once per run that changes it, its
sessions add to their dates from that run on and are taken back by the next, and
running sums over the runs give the published figures."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sessionflow import schemas
from sessionflow.config import DEFAULT_GAP_SECONDS
from sessionflow.functions import event_date, session_duration
from sessionflow.operators.cleaning import keep_order, valid_rows
from sessionflow.operators.maintenance import changed_partitions, differing_metrics
from sessionflow.operators.metrics import SESSION_SUMS, daily_from_sums
from sessionflow.operators.sessions import STAGE_COLUMNS, sessionize

HISTORY_COLUMNS = schemas.DAILY_HISTORY.names


def kept_copies(raw: DataFrame, run: str = "landing_dt") -> DataFrame:
    """Every copy of an event that was the kept one in some run: ``since`` is the run
    that brought it, ``until`` the one that replaced it (NULL: never)."""
    copies = valid_rows(raw).select("event_id", "user_id", "event_type", "page_url", "event_ts", keep_order().alias("order"), F.col(run).alias("since"))
    # At most one copy for each run first, so an event landed very often is no long list.
    first = Window.partitionBy("event_id", "since").orderBy("order")
    copies = copies.withColumn("rank", F.row_number().over(first)).where("rank = 1").drop("rank")
    by_run = Window.partitionBy("event_id").orderBy("since")
    best = F.min("order").over(by_run.rowsBetween(Window.unboundedPreceding, -1))
    kept = copies.withColumn("best", best).where(F.col("best").isNull() | (F.col("order") < F.col("best")))
    return kept.withColumn("until", F.lead("since").over(by_run)).drop("order", "best")


def _signed(since: str, until: str) -> Column:
    """A row for the run that adds something and one for the run that takes it back."""
    ends = F.array(F.struct(F.col(since).alias("run"), F.lit(1).alias("sign")), F.struct(F.col(until).alias("run"), F.lit(-1).alias("sign")))
    return F.inline(F.filter(ends, lambda e: e["run"].isNotNull()))


def _life(events: str) -> Column:
    """The user, first run and end of events that are told apart by these three."""
    return F.inline(F.array(F.from_json(events, "user_id string, since string, until string")))


def _numbered(parts: DataFrame, keys: list[str], gap_seconds: int, name: str) -> DataFrame:
    """Number, as ``name``, the series of parts (``start`` to ``end``) without a gap between them."""
    by_time = Window.partitionBy(*keys).orderBy("start", "end")
    last = F.max("end").over(by_time.rowsBetween(Window.unboundedPreceding, -1))
    apart = last.isNull() | (F.unix_seconds("start") - F.unix_seconds(last) > gap_seconds)
    numbered = parts.withColumn("_new", apart.cast("int"))
    return numbered.withColumn(name, F.sum("_new").over(by_time.rowsBetween(Window.unboundedPreceding, 0))).drop("_new")


def metrics_history(raw: DataFrame, run: str = "landing_dt", gap_seconds: int = DEFAULT_GAP_SECONDS, materialize=None) -> DataFrame:
    """All versions of all dates over the runs named by the column ``run``, in text order.

    ``materialize(df, name)`` may store and reread tables that are used several times."""
    keep = materialize or (lambda df, name: df)
    # Events that appear and vanish in the same runs are cut into sessions once, as parts.
    together = F.to_json(F.struct("user_id", "since", "until"))
    events = keep(kept_copies(raw, run).select("event_id", together.alias("user_id"), "event_type", "page_url", "event_ts"), "copies")
    stages = {name: F.max((F.col("event_type") == kind).cast("int")).alias(name) for kind, name in STAGE_COLUMNS.items()}
    pages = sessionize(events, gap_seconds).groupBy("user_id", "session_num", "page_url", event_date("event_ts").alias("dt"))
    pages = keep(pages.agg(F.min("event_ts").alias("start"), F.max("event_ts").alias("end"), *stages.values()), "pages")
    flags = [F.max(name).alias(name) for name in stages]
    parts = pages.groupBy(F.col("user_id").alias("events"), "session_num").agg(F.min("start").alias("start"), F.max("end").alias("end"), *flags)
    parts = parts.select("*", _life("events"))
    parts = keep(_numbered(parts, ["user_id"], gap_seconds, "visit"), "parts")

    changes = parts.select("user_id", "visit", F.explode(F.array("since", "until")).alias("run")).dropna().distinct()
    changes = changes.withColumn("next", F.lead("run").over(Window.partitionBy("user_id", "visit").orderBy("run")))
    current = (F.col("since") <= F.col("run")) & (F.col("until").isNull() | (F.col("until") > F.col("run")))
    states = parts.join(changes, ["user_id", "visit"]).where(current)
    states = keep(_numbered(states, ["user_id", "visit", "run"], gap_seconds, "session"), "states")
    session = ["user_id", "visit", "run", "session"]
    seen = pages.where("page_url IS NOT NULL").select(F.col("user_id").alias("events"), "session_num", "page_url").distinct()
    viewed = states.select(*session, "events", "session_num").join(seen, ["events", "session_num"]).select(*session, "page_url").distinct()
    viewed = viewed.groupBy(session).agg(F.count(F.lit(1)).alias("pages_viewed"))
    sessions = states.groupBy(*session, "next").agg(F.min("start").alias("start"), F.max("end").alias("end"), *flags).join(viewed, session, "left")
    sessions = sessions.withColumns(
        {
            "dt": event_date("start"), "duration_seconds": session_duration("start", "end"),
            "pages_viewed": F.coalesce("pages_viewed", F.lit(0)), "converted": F.col(STAGE_COLUMNS["purchase"]),
        }
    )
    signed = sessions.withColumnsRenamed({"run": "_run", "next": "_next"}).select("*", _signed("_run", "_next"))
    session_sums = signed.groupBy("dt", "run").agg(*[F.sum(F.expr(expr) * F.col("sign")).alias(name) for name, expr in SESSION_SUMS.items()])

    days = pages.select("user_id", "dt").distinct().select("dt", _life("user_id")).select("user_id", "dt", _signed("since", "until"))
    days = days.groupBy("user_id", "dt", "run").agg(F.sum("sign").alias("events"))
    by_run = Window.partitionBy("user_id", "dt").orderBy("run")
    active = (F.sum("events").over(by_run) > 0).cast("int")
    days = days.withColumn("active", active).withColumn("dau", F.col("active") - F.coalesce(F.lag("active").over(by_run), F.lit(0)))
    user_sums = days.groupBy("dt", "run").agg(F.sum("dau").alias("dau"))

    by_run = Window.partitionBy("dt").orderBy("run")  # as many rows as runs
    sums = user_sums.join(session_sums, ["dt", "run"], "full")
    totals = sums.select("dt", "run", *[F.coalesce(F.sum(c).over(by_run), F.lit(0)).alias(c) for c in ("dau", *SESSION_SUMS)])
    published = daily_from_sums(totals.withColumn("found", (F.col("dau") > 0) | (F.col("n") > 0)))
    before = {"b_" + c: F.lag(c).over(by_run) for c in ("found", *schemas.DAILY_COLUMNS[1:])}
    changed = (F.coalesce("b_found", F.lit(False)) != F.col("found")) | (F.col("found") & differing_metrics("b_"))
    versions = published.withColumns(before).where(changed)
    versions = versions.withColumns({"valid_from": F.col("run"), "valid_to": F.lead("run").over(by_run)})
    return versions.where("found").select(*HISTORY_COLUMNS)


def record_run(history: DataFrame, daily: DataFrame, run: str) -> tuple[DataFrame, DataFrame]:
    """Add the daily table that ``run`` published to the stored ``history``.

    Returns all versions of the dates that change, and those dates.  Changed versions
    are closed and new ones added; whatever was recorded for this run or later ones
    gives way, so repeating a run changes nothing."""
    past = history.where(F.col("valid_from") < run)
    past = past.withColumn("valid_to", F.when(F.col("valid_to") < run, F.col("valid_to")))
    closed = past.where(F.col("valid_to").isNotNull())
    current = past.where(F.col("valid_to").isNull())

    new = daily.select(F.col("dt").alias("n_dt"), *[F.col(c).alias("n_" + c) for c in schemas.DAILY_COLUMNS[1:]])
    pairs = current.join(new, F.col("dt") == F.col("n_dt"), "full")
    ends = F.col("n_dt").isNull() | differing_metrics("n_")
    begins = pairs.where(F.col("n_dt").isNotNull() & (F.col("dt").isNull() | differing_metrics("n_")))
    begins = begins.select(
        F.col("n_dt").alias("dt"), F.lit(run).alias("valid_from"), F.lit(None).cast("string").alias("valid_to"),
        *[F.col("n_" + c).alias(c) for c in schemas.DAILY_COLUMNS[1:]],
    )
    kept = pairs.where(F.col("dt").isNotNull()).withColumn("valid_to", F.when(ends, F.lit(run))).select(*HISTORY_COLUMNS)
    after = closed.select(*HISTORY_COLUMNS).unionByName(kept).unionByName(begins)
    dates = changed_partitions(history.select(*HISTORY_COLUMNS), after, ["dt"])
    return after.join(dates, "dt", "left_semi").select(*HISTORY_COLUMNS), dates
