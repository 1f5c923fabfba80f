"""Intermediate tables in the session's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from sessionflow.config import fresh_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new folder and read back: its lineage is cut, and
    Spark knows its true size when it chooses a join."""
    folder = fresh_dir(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
