"""Partitioned Parquet zones: silver events by (dt, hour), sessions by dt,
the daily table as one unpartitioned snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sessionflow import schemas


def write_partitioned(
    df: DataFrame,
    path: str,
    partition_by: list[str],
    dynamic: bool = False,
    max_records_per_file: int = 1_000_000,
    spread: bool = True,
    compression: str | None = None,
) -> None:
    """Write ``df`` partitioned by ``partition_by``.

    Static overwrite (the default) replaces the whole folder, so a date no
    longer produced disappears; ``dynamic`` replaces only the partitions
    present in ``df`` and leaves the others untouched.  A rebalance on the
    partition columns lets adaptive execution split a heavy partition over
    several tasks and merge light ones, instead of one task per value.  Rows
    whose tasks hold few partitions each, such as those read from a partitioned
    table, need no such shuffle: ``spread=False`` writes them where they are."""
    writer = (
        (df.hint("rebalance", *partition_by) if spread else df)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic" if dynamic else "static")
        .option("maxRecordsPerFile", max_records_per_file)
    )
    if compression:
        writer = writer.option("compression", compression)
    writer.partitionBy(*partition_by).parquet(path)


def write_snapshot(df: DataFrame, path: str) -> None:
    """Replace an unpartitioned table as a whole."""
    df.write.mode("overwrite").parquet(path)


def read_silver(spark: SparkSession, path: str) -> DataFrame:
    """Silver events with dt and hour restored from folder names; hour keeps
    its leading zero because the declared schema says it is text."""
    return spark.read.schema(schemas.CLEAN_EVENT).parquet(path).select(*schemas.CLEAN_COLUMNS)


def read_sessions(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.SESSION).parquet(path).select(*schemas.SESSION_COLUMNS)


def read_daily(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.DAILY_METRICS).parquet(path).select(*schemas.DAILY_COLUMNS)


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """Raw rows that cleaning dropped, with the reason from their folder."""
    return spark.read.schema(schemas.QUARANTINED).parquet(path).select(*schemas.QUARANTINED.names)
