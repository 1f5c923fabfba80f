"""Readers for the stored tables, each with its declared schema.

``root`` is a folder holding one ``<name>.parquet`` per table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sessionflow import schemas


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_raw_events(spark: SparkSession, root: str) -> DataFrame:
    """Landed raw events: nine text columns, in landing order."""
    return spark.read.schema(schemas.RAW_EVENT_LANDED).parquet(table_path(root, "raw_events"))


def read_api_events(spark: SparkSession, root: str) -> DataFrame:
    """Raw events of the second collector, in the same nine text columns."""
    return spark.read.schema(schemas.RAW_EVENT_LANDED).parquet(table_path(root, "api_events"))


def read_landing_lines(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(schemas.LANDING_LINE).parquet(table_path(root, "landing_lines"))


def read_site_pages(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(schemas.SITE_PAGE).parquet(table_path(root, "site_pages"))


def read_wh_sessions(spark: SparkSession, root: str) -> DataFrame:
    """The warehouse copy of the sessions table, as stored."""
    return spark.read.schema(schemas.SESSION).parquet(table_path(root, "wh_sessions"))


def read_wh_daily_metrics(spark: SparkSession, root: str) -> DataFrame:
    """The warehouse copy of the daily metrics table, as stored."""
    return spark.read.schema(schemas.DAILY_METRICS).parquet(table_path(root, "wh_daily_metrics"))
