"""Relational databases over JDBC: partitioned reads and table discovery.

Credentials come from environment variables whose names the caller passes, and
travel as connection properties, never inside the URL.  A numeric partition
column splits a table into ``num_partitions`` range reads that run on the
executors in parallel; Catalyst pushes filters and column pruning into each
read.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def connection_properties(user_env: str, password_env: str, driver: str | None = None
                          ) -> dict[str, str]:
    """JDBC properties with the user and password read from the environment."""
    props = {"user": os.environ[user_env], "password": os.environ[password_env]}
    if driver:
        props["driver"] = driver
    return props


def read_table(spark: SparkSession, url: str, table: str, properties: dict[str, str],
               partition_column: str | None = None, lower: int | None = None,
               upper: int | None = None, num_partitions: int = 8,
               fetch_size: int = 10000) -> DataFrame:
    """Read ``table`` (or ``(SELECT …) alias``), split on ``partition_column`` when given.

    Without explicit bounds the column's minimum and maximum are fetched
    first (one small query), so the ranges cover the data.
    """
    props = dict(properties, fetchsize=str(fetch_size))
    if partition_column is None:
        return spark.read.jdbc(url, table, properties=props)
    if lower is None or upper is None:
        bounds = spark.read.jdbc(
            url, f"(SELECT MIN({partition_column}) AS lo, MAX({partition_column}) AS hi "
                 f"FROM {table}) b", properties=props).first()
        lower, upper = int(bounds["lo"] or 0), int(bounds["hi"] or 0)
    return spark.read.jdbc(url, table, column=partition_column, lowerBound=lower,
                           upperBound=upper + 1, numPartitions=num_partitions,
                           properties=props)


def list_tables(spark: SparkSession, url: str, schema: str, properties: dict[str, str]
                ) -> list[str]:
    """Names of the base tables of ``schema``, from the standard information schema."""
    query = (f"(SELECT table_name FROM information_schema.tables "
             f"WHERE table_schema = '{schema}' AND table_type = 'BASE TABLE') t")
    return sorted(r[0] for r in spark.read.jdbc(url, query, properties=properties).collect())


def table_inventory(spark: SparkSession, url: str, schema: str, properties: dict[str, str]
                    ) -> DataFrame:
    """``table_name, row_count`` for every table found in ``schema``.

    Each count runs in the database (a pushed-down aggregate query); only the
    counts travel.
    """
    parts = [spark.read.jdbc(url, f"(SELECT COUNT(*) AS row_count FROM {schema}.{t}) c",
                             properties=properties)
             .select(F.lit(t).alias("table_name"), F.col("row_count").cast("long"))
             for t in list_tables(spark, url, schema, properties)]
    if not parts:
        return spark.createDataFrame([], "table_name string, row_count bigint")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
