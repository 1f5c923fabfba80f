"""Warehouse sinks and sources: JDBC databases and Spark catalog tables.

``replace_table`` gives both targets the same replace semantics: afterwards
the table holds exactly the source rows, whatever it held before, so a
second load leaves one copy.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class JdbcTarget:
    """A JDBC database.  The password is read from the environment variable
    named by ``password_env`` (never from a command line)."""

    url: str
    driver: str | None = None
    user: str | None = None
    password_env: str | None = None
    batch_size: int = 10000
    write_partitions: int = 8
    truncate: bool = False
    column_types: dict[str, str] = field(default_factory=dict)

    def options(self) -> dict[str, str]:
        opts = {"url": self.url}
        if self.driver:
            opts["driver"] = self.driver
        if self.user:
            opts["user"] = self.user
        if self.password_env:
            opts["password"] = os.environ.get(self.password_env, "")
        return opts


@dataclass(frozen=True)
class CatalogTarget:
    """Spark catalog tables stored as Parquet, optionally at ``location``."""

    database: str | None = None
    location: str | None = None

    def name(self, table: str) -> str:
        return f"{self.database}.{table}" if self.database else table


def replace_table(df: DataFrame, target: JdbcTarget | CatalogTarget, table: str) -> None:
    """Replace ``table`` at ``target`` with the rows of ``df``."""
    if isinstance(target, JdbcTarget):
        w = (
            df.repartition(target.write_partitions)
            .write.format("jdbc")
            .mode("overwrite")
            .options(**target.options())
            .option("dbtable", table)
            .option("batchsize", target.batch_size)
            .option("numPartitions", target.write_partitions)
            .option("truncate", str(target.truncate).lower())
        )
        if target.column_types:
            w = w.option(
                "createTableColumnTypes", ", ".join(f"{c} {t}" for c, t in target.column_types.items())
            )
        w.save()
        return
    w = df.write.mode("overwrite").format("parquet")
    if target.location:
        w = w.option("path", f"{target.location.rstrip('/')}/{table}")
    w.saveAsTable(target.name(table))


def read_table(
    spark: SparkSession,
    target: JdbcTarget | CatalogTarget,
    table: str,
    split_column: str | None = None,
    lower: str | int | None = None,
    upper: str | int | None = None,
    num_partitions: int = 8,
) -> DataFrame:
    """Read a warehouse table, in parallel for JDBC.

    A JDBC read is split into ``num_partitions`` ranges of ``split_column``
    (a date or number column).  Bounds default to the column's min and max,
    fetched with one pushed-down query.  Spark's range split puts rows below
    the lower bound and NULLs in the first range and rows above the upper
    bound in the last, so every row is read exactly once whatever the
    bounds."""
    if isinstance(target, CatalogTarget):
        return spark.table(target.name(table))

    def reader() -> DataFrameReader:
        # A reader keeps its options, and "query" excludes "dbtable": each read takes a new one.
        return spark.read.format("jdbc").options(**target.options())

    if split_column is None:
        return reader().option("dbtable", table).load()
    if lower is None or upper is None:
        b = (
            reader()
            .option(
                "query", f"SELECT MIN({split_column}) AS lo, MAX({split_column}) AS hi FROM {table}"
            )
            .load()
            .first()
        )
        lower = b["lo"] if lower is None else lower
        upper = b["hi"] if upper is None else upper
    if lower is None or upper is None or lower == upper:
        return reader().option("dbtable", table).load()
    return (
        reader()
        .option("dbtable", table)
        .option("partitionColumn", split_column)
        .option("lowerBound", str(lower))
        .option("upperBound", str(upper))
        .option("numPartitions", num_partitions)
        .load()
    )


def row_count(spark: SparkSession, target: JdbcTarget | CatalogTarget, table: str) -> int:
    if isinstance(target, JdbcTarget):
        r = (
            spark.read.format("jdbc")
            .options(**target.options())
            .option("query", f"SELECT COUNT(*) AS n FROM {table}")
            .load()
            .first()
        )
        return int(r["n"])
    return spark.table(target.name(table)).count()


def loaded_counts(spark: SparkSession, counts: dict[str, int]) -> DataFrame:
    """The load report: one row per table with its row count after load."""
    return spark.createDataFrame(list(counts.items()), "table_name string, rows_loaded bigint").select(
        "table_name", F.col("rows_loaded").cast("bigint")
    )
