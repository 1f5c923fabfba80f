"""Reports on how events were delivered: folders, lateness, repeats,
invalid values, timestamp layouts and landed-JSON schema drift."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sessionflow import schemas
from sessionflow.functions import event_date, event_hour, folder_start, parse_event_time
from sessionflow.operators.cleaning import ALLOWED_EVENT_TYPES, clean_events, valid_rows
from sessionflow.operators.reference_sql import bigint_counts, CLEAN_CTE, PARSED_CTE, with_ctes
from sessionflow.sources.landing import is_json_object


def _valid_with_folder(raw: DataFrame) -> DataFrame:
    return valid_rows(raw).withColumn("folder_start", folder_start("landing_dt", "landing_hour"))


def landing_folder_mismatch(raw: DataFrame) -> DataFrame:
    """Per landing day: valid deliveries, those in a folder other than their
    event date and hour, and those late or early by an hour or more."""
    v = _valid_with_folder(raw)
    lag = F.unix_seconds("event_ts") - F.unix_seconds("folder_start")
    other = (event_date("event_ts").cast("string") != F.col("landing_dt")) | (
        event_hour("event_ts") != F.col("landing_hour")
    )
    return v.groupBy("landing_dt").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(other).alias("rows_other_folder"),
        F.count_if(lag < -3600).alias("rows_late"),
        F.count_if(lag >= 3600).alias("rows_early"),
    )


LANDING_FOLDER_MISMATCH_SQL = with_ctes(
    PARSED_CTE,
    """, f AS (SELECT *, strptime(landing_dt || ' ' || landing_hour, '%Y-%m-%d %H') AS folder_start FROM valid)
SELECT landing_dt, count(*) AS rows,
  count_if(CAST(CAST(event_ts AS DATE) AS VARCHAR) <> landing_dt OR strftime(event_ts, '%H') <> landing_hour) AS rows_other_folder,
  count_if(date_diff('second', folder_start, event_ts) < -3600) AS rows_late,
  count_if(date_diff('second', folder_start, event_ts) >= 3600) AS rows_early
FROM f GROUP BY landing_dt""",
)


def late_arrival_report(raw: DataFrame) -> DataFrame:
    """Per event date: events, those first arriving over an hour after their
    event time, the largest lateness in whole hours and the latest landing
    day of a first arrival."""
    v = _valid_with_folder(raw)
    first = v.groupBy("event_id").agg(
        F.min(F.struct("folder_start", "landing_dt")).alias("fa")
    )
    clean = clean_events(raw).select("event_id", "event_ts", "dt")
    j = clean.join(first, "event_id")
    late = F.unix_seconds(F.col("fa.folder_start")) - F.unix_seconds("event_ts")
    return j.groupBy("dt").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(late > 3600).alias("late_events"),
        F.greatest(F.max(F.floor(late / 3600)), F.lit(0)).cast("bigint").alias("max_lateness_hours"),
        F.max(F.col("fa.landing_dt")).alias("latest_landing_dt"),
    )


LATE_ARRIVAL_REPORT_SQL = with_ctes(
    CLEAN_CTE,
    """, fa AS (SELECT event_id, min(strptime(landing_dt || ' ' || landing_hour, '%Y-%m-%d %H')) AS first_arrival
  FROM valid GROUP BY event_id),
j AS (SELECT c.dt, date_diff('second', c.event_ts, fa.first_arrival) AS late, fa.first_arrival
  FROM clean c JOIN fa USING (event_id))
SELECT dt, count(*) AS events, count_if(late > 3600) AS late_events,
  CAST(greatest(max(floor(late / 3600)), 0) AS BIGINT) AS max_lateness_hours,
  max(strftime(first_arrival, '%Y-%m-%d')) AS latest_landing_dt
FROM j GROUP BY dt""",
)


def duplicate_delivery_report(raw: DataFrame) -> DataFrame:
    """Event ids on two or more raw rows, with copies, distinct versions of
    the five other raw fields and the first and last landing file."""
    fields = schemas.RAW_FIELDS[1:]
    r = raw.where(F.col("event_id").isNotNull())
    versions = r.groupBy("event_id", *fields).agg(
        F.count(F.lit(1)).alias("n"),
        F.min("landing_file").alias("lo"),
        F.max("landing_file").alias("hi"),
    )
    out = versions.groupBy("event_id").agg(
        F.sum("n").cast("bigint").alias("copies"),
        F.count(F.lit(1)).alias("versions"),
        F.min("lo").alias("first_landing_file"),
        F.max("hi").alias("last_landing_file"),
    )
    return out.where(F.col("copies") > 1)


DUPLICATE_DELIVERY_REPORT_SQL = """
SELECT event_id, count(*) AS copies,
  count(DISTINCT (user_id, session_id, event_type, page_url, "timestamp")) AS versions,
  min(landing_file) AS first_landing_file, max(landing_file) AS last_landing_file
FROM raw_events WHERE event_id IS NOT NULL GROUP BY event_id HAVING count(*) > 1
"""


def invalid_event_types(raw: DataFrame, allowed: tuple[str, ...] = ALLOWED_EVENT_TYPES) -> DataFrame:
    """Event types outside the allowed list (NULL as one row), their rows
    and users, and the allowed type they equal after trimming and
    lower-casing, if any."""
    bad = raw.where(~F.coalesce(F.col("event_type").isin(list(allowed)), F.lit(False)))
    out = bad.groupBy("event_type").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("user_id").alias("users")
    )
    fixed = F.lower(F.regexp_replace(F.col("event_type"), r"^\s+|\s+$", ""))
    return out.withColumn("rescued_as", F.when(fixed.isin(list(allowed)), fixed))


INVALID_EVENT_TYPES_SQL = """
SELECT event_type, count(*) AS rows, count(DISTINCT user_id) AS users,
  CASE WHEN lower(regexp_replace(event_type, '^\\s+|\\s+$', '', 'g')) IN ('page_view', 'click', 'add_to_cart', 'purchase')
       THEN lower(regexp_replace(event_type, '^\\s+|\\s+$', '', 'g')) END AS rescued_as
FROM raw_events
WHERE event_type IS NULL OR event_type NOT IN ('page_view', 'click', 'add_to_cart', 'purchase')
GROUP BY event_type
"""

# Timestamp layouts, tried in this order; the first match names the class.
TIMESTAMP_CLASSES = (
    ("iso_z", r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z\z"),
    ("iso_fraction_z", r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]+Z\z"),
    ("iso_offset", r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}[+-][0-9]{2}:[0-9]{2}\z"),
    ("epoch_digits", r"^[0-9]{9,11}\z"),
)


def timestamp_format_profile(raw: DataFrame) -> DataFrame:
    """Raw timestamps counted by layout class, with parse failures under
    the default format."""
    ts = F.col("timestamp")
    cls = F.when(ts.isNull(), F.lit("null"))
    for name, pattern in TIMESTAMP_CLASSES:
        cls = cls.when(ts.rlike(pattern), F.lit(name))
    cls = cls.otherwise(F.lit("other"))
    parsed = raw.select("timestamp", parse_event_time("timestamp").alias("event_ts"))
    return parsed.groupBy(cls.alias("format_class")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("event_ts").isNull()).alias("parse_failures")
    )


TIMESTAMP_FORMAT_PROFILE_SQL = with_ctes(
    PARSED_CTE,
    """SELECT CASE WHEN "timestamp" IS NULL THEN 'null'
    WHEN regexp_full_match("timestamp", '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z') THEN 'iso_z'
    WHEN regexp_full_match("timestamp", '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\\.[0-9]+Z') THEN 'iso_fraction_z'
    WHEN regexp_full_match("timestamp", '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}[+-][0-9]{2}:[0-9]{2}') THEN 'iso_offset'
    WHEN regexp_full_match("timestamp", '[0-9]{9,11}') THEN 'epoch_digits'
    ELSE 'other' END AS format_class,
  count(*) AS rows, count_if(event_ts IS NULL) AS parse_failures
FROM parsed GROUP BY 1""",
)


def watermark_late_rows(raw: DataFrame, delay_seconds: int) -> DataFrame:
    """Valid raw rows with ``late``: the row's event time is more than
    ``delay_seconds`` before the greatest event time among valid rows of
    all earlier landing files (text order of landing_file).

    The running maximum over files is split in two levels: a window over
    the (small) per-hour-folder summary and a window over the files of one
    folder, so no step orders all files in one task."""
    v = valid_rows(raw).select("landing_dt", "landing_hour", "landing_file", "event_ts")
    files = v.groupBy("landing_dt", "landing_hour", "landing_file").agg(F.max("event_ts").alias("fmax"))
    folders = files.groupBy("landing_dt", "landing_hour").agg(F.max("fmax").alias("hmax"))
    wf = Window.orderBy("landing_dt", "landing_hour").rowsBetween(Window.unboundedPreceding, -1)
    folders = folders.withColumn("before_folder", F.max("hmax").over(wf))
    wi = Window.partitionBy("landing_dt", "landing_hour").orderBy("landing_file").rowsBetween(
        Window.unboundedPreceding, -1
    )
    files = files.withColumn("before_in_folder", F.max("fmax").over(wi))
    files = files.join(folders.select("landing_dt", "landing_hour", "before_folder"), ["landing_dt", "landing_hour"])
    files = files.select(
        "landing_file", F.greatest("before_folder", "before_in_folder").alias("mark")
    )
    j = v.join(files, "landing_file")
    return j.withColumn(
        "late",
        F.coalesce(F.unix_seconds("event_ts") < F.unix_seconds("mark") - delay_seconds, F.lit(False)),
    )


def late_event_drop(raw: DataFrame, delay_seconds: int = 7200) -> DataFrame:
    """Per landing day: valid rows, rows an event-time watermark of
    ``delay_seconds`` would discard, and the oldest such event time."""
    t = watermark_late_rows(raw, delay_seconds)
    return t.groupBy("landing_dt").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if("late").alias("late_rows"),
        F.min(F.when(F.col("late"), F.col("event_ts"))).alias("oldest_late_event_ts"),
    )


STREAM_LATE_EVENT_DROP_SQL = with_ctes(
    PARSED_CTE,
    """, files AS (SELECT landing_file, max(event_ts) AS fmax FROM valid GROUP BY 1),
marks AS (SELECT landing_file, max(fmax) OVER (ORDER BY landing_file ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark FROM files),
t AS (SELECT v.landing_dt, v.event_ts,
  coalesce(date_diff('second', v.event_ts, m.mark) > 7200, false) AS late
  FROM valid v JOIN marks m USING (landing_file))
SELECT landing_dt, count(*) AS rows, count_if(late) AS late_rows,
  min(CASE WHEN late THEN event_ts END) AS oldest_late_event_ts FROM t GROUP BY landing_dt""",
)


def schema_drift_report(spark: SparkSession, lines: DataFrame) -> DataFrame:
    """Top-level fields of landed JSON object lines: lines carrying each,
    lines where it is JSON null, and lines where it is not text."""
    whole = lines.where(is_json_object(F.regexp_replace("line", r"^\s+|\s+$", "")))
    objs = whole.select(F.try_parse_json(F.regexp_replace("line", r"^\s+|\s+$", "")).alias("v")).where(
        F.schema_of_variant("v").startswith("OBJECT")
    )
    fields = spark.sql(
        "SELECT e.key AS field_name, schema_of_variant(e.value) AS kind "
        "FROM {objs}, LATERAL variant_explode(v) AS e",
        objs=objs,
    )
    found = fields.groupBy("field_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("kind") == "VOID").alias("null_lines"),
        F.count_if(~F.col("kind").isin("VOID", "STRING")).alias("non_text_lines"),
    )
    declared = spark.createDataFrame([(c,) for c in schemas.RAW_FIELDS], "field_name string")
    out = found.join(declared.withColumn("declared", F.lit(True)), "field_name", "full")
    return out.select(
        "field_name",
        F.coalesce("lines", F.lit(0)).alias("lines"),
        F.coalesce("null_lines", F.lit(0)).alias("null_lines"),
        F.coalesce("non_text_lines", F.lit(0)).alias("non_text_lines"),
        F.coalesce("declared", F.lit(False)).alias("declared"),
    )


SCHEMA_DRIFT_REPORT_SQL = bigint_counts(
    r"""WITH t AS (SELECT regexp_replace(line, '^\s+|\s+$', '', 'g') AS j FROM landing_lines),
ok AS (SELECT j FROM t WHERE json_valid(j) AND json_type(j) = 'OBJECT'),
f AS (SELECT j, unnest(json_keys(j)) AS field_name FROM ok),
typed AS (SELECT field_name, json_type(j, '$."' || field_name || '"') AS ty FROM f),
found AS (SELECT field_name, count(*) AS lines, count_if(ty = 'NULL') AS null_lines,
    count_if(ty NOT IN ('NULL', 'VARCHAR')) AS non_text_lines FROM typed GROUP BY field_name),
declared AS (SELECT unnest(['event_id', 'user_id', 'session_id', 'event_type', 'page_url', 'timestamp']) AS field_name)
SELECT coalesce(f.field_name, d.field_name) AS field_name, coalesce(lines, 0) AS lines,
  coalesce(null_lines, 0) AS null_lines, coalesce(non_text_lines, 0) AS non_text_lines,
  d.field_name IS NOT NULL AS declared
FROM found f FULL OUTER JOIN declared d ON f.field_name = d.field_name
"""
)
