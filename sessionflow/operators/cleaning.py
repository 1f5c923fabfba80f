"""Raw rows to the clean, typed, deduplicated silver event table.

Rules, applied in order (the first failed rule names a dropped row):

1. ``missing_field``: event_id, user_id or timestamp is NULL (empty text passes);
2. ``bad_event_type``: event_type is not exactly one of the allowed types;
3. ``bad_timestamp``: the timestamp text does not parse under the format;
4. ``duplicate``: valid, but another valid copy of its event_id is kept.

Among valid copies of an event_id the kept one has the earliest event_ts,
then the smallest user_id, event_type, page_url, session_id (NULLs last).
Invalid copies never displace a valid one.

Deduplication is ``row_number() = 1`` per event_id: Spark plans it with a
group limit on both sides of the shuffle, so copies are cut to one row per
event_id in every map task first, and an event_id delivered a million times
costs one row per map task, not one sorted group in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sessionflow import schemas
from sessionflow.config import DEFAULT_TIMESTAMP_FORMAT
from sessionflow.functions import event_date, event_hour, parse_event_time

ALLOWED_EVENT_TYPES = ("page_view", "click", "add_to_cart", "purchase")
REQUIRED_FIELDS = ("event_id", "user_id", "timestamp")

REASON_MISSING = "missing_field"
REASON_TYPE = "bad_event_type"
REASON_TIME = "bad_timestamp"
REASON_DUPLICATE = "duplicate"


def missing_required(required: Sequence[str] = REQUIRED_FIELDS) -> Column:
    """True when any required field is NULL (empty text is present)."""
    cond = F.lit(False)
    for c in required:
        cond = cond | F.col(c).isNull()
    return cond


def allowed_type(types: Sequence[str] = ALLOWED_EVENT_TYPES) -> Column:
    """Exact, case-sensitive membership; NULL is not allowed."""
    return F.coalesce(F.col("event_type").isin(list(types)), F.lit(False))


def filter_required(df: DataFrame, required: Sequence[str] = REQUIRED_FIELDS) -> DataFrame:
    """Drop rows with a NULL required field; empty text passes."""
    return df.where(~missing_required(required))


def filter_event_types(df: DataFrame, types: Sequence[str] = ALLOWED_EVENT_TYPES) -> DataFrame:
    """Keep rows whose event_type equals an allowed type exactly.  A plain
    ``IN`` (NULL drops the row) reaches the Parquet scan as a pushed filter."""
    return df.where(F.col("event_type").isin(list(types)))


def with_event_time(df: DataFrame, fmt: str = DEFAULT_TIMESTAMP_FORMAT) -> DataFrame:
    """Add ``event_ts``, the parsed timestamp text (NULL when unparseable)."""
    return df.withColumn("event_ts", parse_event_time("timestamp", fmt))


def with_partitions(df: DataFrame) -> DataFrame:
    """Add ``dt`` and two-digit ``hour`` from event time, never from the
    landing folder."""
    return df.withColumns({"dt": event_date("event_ts"), "hour": event_hour("event_ts")})


def with_reason(
    df: DataFrame,
    types: Sequence[str] = ALLOWED_EVENT_TYPES,
    fmt: str = DEFAULT_TIMESTAMP_FORMAT,
) -> DataFrame:
    """Add ``event_ts`` and ``reason``: the first failed row rule, NULL for a
    valid row (duplicates are decided later)."""
    df = with_event_time(df, fmt)
    return df.withColumn(
        "reason",
        F.when(missing_required(), F.lit(REASON_MISSING))
        .when(~allowed_type(types), F.lit(REASON_TYPE))
        .when(F.col("event_ts").isNull(), F.lit(REASON_TIME)),
    )


def valid_rows(
    df: DataFrame,
    types: Sequence[str] = ALLOWED_EVENT_TYPES,
    fmt: str = DEFAULT_TIMESTAMP_FORMAT,
) -> DataFrame:
    """Raw rows passing every row rule, with ``event_ts``; copies remain."""
    df = filter_event_types(filter_required(df), types)
    return with_event_time(df, fmt).where(F.col("event_ts").isNotNull())


def _nulls_last(c: str) -> list[Column]:
    return [F.col(c).isNull(), F.col(c)]


def keep_order(extra: Sequence[str] = ()) -> Column:
    """Struct whose minimum is the kept copy: earliest time, then smallest
    user_id, event_type, page_url, session_id, NULLs last."""
    parts = [F.col("event_ts")]
    for c in ("user_id", "event_type", "page_url", "session_id"):
        parts += _nulls_last(c)
    parts.append(F.col("timestamp"))
    parts += [F.col(c) for c in extra]
    names = ["o%d" % i for i in range(len(parts))]
    return F.struct(*[p.alias(n) for p, n in zip(parts, names)])


def dedupe_first_seen(valid: DataFrame, extra: Sequence[str] = (), first: Sequence[str] = ()) -> DataFrame:
    """One row per event_id among valid rows: the kept copy.

    Output: the six raw fields, ``event_ts`` and any ``extra`` columns
    (``extra`` also breaks the last ties, in order).  The columns ``first``
    decide before the event time does."""
    keep_cols = list(schemas.RAW_FIELDS[1:]) + ["event_ts"] + list(extra)
    order = [F.col(c) for c in first] + [F.col("event_ts")]
    order += [F.col(c).asc_nulls_last() for c in ("user_id", "event_type", "page_url", "session_id")]
    order += [F.col("timestamp")] + [F.col(c) for c in extra]
    w = Window.partitionBy("event_id").orderBy(*order)
    ranked = valid.withColumn("_rank", F.row_number().over(w))
    return ranked.where(F.col("_rank") == 1).select("event_id", *keep_cols)


def clean_events(
    raw: DataFrame,
    types: Sequence[str] = ALLOWED_EVENT_TYPES,
    fmt: str = DEFAULT_TIMESTAMP_FORMAT,
) -> DataFrame:
    """The silver table: one row per valid event_id, the six raw fields
    unchanged plus ``event_ts``, ``dt`` and ``hour``; landing columns dropped.

    Cleaning the output again returns the same rows."""
    raw = raw.select(*schemas.RAW_FIELDS)
    kept = dedupe_first_seen(valid_rows(raw, types, fmt))
    return with_partitions(kept).select(*schemas.CLEAN_COLUMNS)


def quarantine(
    raw: DataFrame,
    types: Sequence[str] = ALLOWED_EVENT_TYPES,
    fmt: str = DEFAULT_TIMESTAMP_FORMAT,
) -> DataFrame:
    """Every raw row that cleaning does not keep, with its ``reason``.

    Of the valid rows only those whose event_id is repeated are compared.
    Identical copies are merged into counts before the shuffle, the kept copy
    is subtracted once, and the remaining counts are expanded back to rows,
    so kept plus quarantined rows equal the raw row count."""
    cols = schemas.RAW_FIELDS + schemas.LANDING_FIELDS
    tagged = with_reason(raw.select(*cols), types, fmt)
    invalid = tagged.where(F.col("reason").isNotNull()).select(*cols, "reason")

    valid = tagged.where(F.col("reason").isNull())
    repeated = valid.groupBy("event_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("event_id")
    copies = valid.join(repeated, "event_id", "left_semi").groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"), F.first("event_ts").alias("event_ts"))
    kept = dedupe_first_seen(copies, extra=schemas.LANDING_FIELDS).select(
        *[F.col(c).alias("k_" + c) for c in cols]
    )
    matched = copies.join(
        kept,
        [copies[c].eqNullSafe(kept["k_" + c]) for c in cols],
        "left",
    )
    surplus = matched.select(
        *cols,
        (F.col("copies") - F.when(F.col("k_event_id").isNotNull(), 1).otherwise(0)).alias("n"),
    ).where(F.col("n") > 0)
    dups = expand_counts(surplus, "n").select(*cols, F.lit(REASON_DUPLICATE).alias("reason"))
    return invalid.unionByName(dups)


def expand_counts(df: DataFrame, count_col: str, chunk: int = 10000) -> DataFrame:
    """Repeat each row ``count_col`` times.

    Large counts are first cut into chunks that are spread over tasks, so a
    row repeated a billion times does not land in one task."""
    chunks = df.withColumn(
        "_chunk", F.explode(F.sequence(F.lit(0), F.floor((F.col(count_col) - 1) / chunk).cast("bigint")))
    ).withColumn(
        "_size", F.least(F.lit(chunk).cast("bigint"), F.col(count_col) - F.col("_chunk") * chunk)
    )
    keys = [c for c in df.columns if c != count_col]
    spread = chunks.repartition(F.xxhash64("_chunk", *keys))
    out = spread.withColumn("_i", F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("_size"))))
    return out.drop("_chunk", "_size", "_i", count_col)
