"""Catalog databases and tables: create, replace, append, list and count.

Tables are written as Parquet, each version in a folder of its own under the
session's warehouse directory.  Re-running a job thus never deletes files that an
earlier result still reads.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from paylens.functions.columns import ntz_literal


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def qualified(database: str, table: str) -> str:
    return f"{_quote(database)}.{_quote(table)}"


def warehouse_root(spark: SparkSession) -> str:
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def ensure_database(spark: SparkSession, database: str, root: str | None = None) -> str:
    """Create ``database`` if absent and return the folder its tables live in."""
    location = f"{(root or warehouse_root(spark)).rstrip('/')}/{database}.db"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote(database)} LOCATION '{location}'")
    return location


def _new_location(spark: SparkSession, database: str, table: str, root: str | None) -> str:
    return f"{ensure_database(spark, database, root)}/{table}-{uuid.uuid4().hex}"


def save_table(df: DataFrame, database: str, table: str, root: str | None = None,
               counts: dict[str, int] | None = None) -> DataFrame:
    """Write ``df`` as a new version of ``database.table`` and return what was written.

    Each version has a folder of its own, and the table points to it only after
    the write has succeeded.  Frames that read an earlier version keep working,
    and loads that run at once do not disturb each other.  Old versions stay
    until an operator removes them.  With ``counts`` the rows are counted as they
    are written, and their number is entered there under the qualified table name.
    """
    spark = df.sparkSession
    location = _new_location(spark, database, table, root)
    name = qualified(database, table)
    if counts is None:
        df.write.parquet(location)
    else:
        seen = Observation()
        df.observe(seen, F.count(F.lit(1)).alias("rows")).write.parquet(location)
        counts[name] = seen.get["rows"]
    written = spark.read.schema(df.schema).parquet(location)
    columns = ", ".join(f"{_quote(f.name)} {f.dataType.simpleString()}" for f in df.schema)
    create = f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet LOCATION '{location}'"
    spark.sql(create)
    if [(f.name, f.dataType) for f in spark.table(name).schema] != [
            (f.name, f.dataType) for f in df.schema]:
        spark.sql(f"DROP TABLE IF EXISTS {name}")  # forgets the table, keeps its files
        spark.sql(create)
    spark.sql(f"ALTER TABLE {name} SET LOCATION '{location}'")
    return written


def append_table(df: DataFrame, database: str, table: str, root: str | None = None) -> str:
    """Append ``df`` to ``database.table``, creating the table on first use."""
    name = qualified(database, table)
    if table_exists(df.sparkSession, database, table):
        df.write.insertInto(name)
    else:
        save_table(df, database, table, root)
    return name


def table_exists(spark: SparkSession, database: str, table: str) -> bool:
    return spark.catalog.tableExists(qualified(database, table))


def table_inventory(spark: SparkSession, database: str) -> DataFrame:
    """One row per table found by listing ``database``: ``table_name, row_count``.

    Only the table names reach the driver; the counts are one Spark job.
    """
    names = sorted(t.name for t in spark.catalog.listTables(database) if not t.isTemporary)
    parts = [
        spark.table(qualified(database, n)).agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(n).alias("table_name"), "row_count")
        for n in names
    ]
    if not parts:
        return spark.createDataFrame([], "table_name string, row_count bigint")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def checkpoint_folder(spark: SparkSession) -> str:
    """The shared folder for cutting lineage, from ``spark.checkpoint.dir``.

    Without the setting it is a folder in the warehouse, which every executor
    reaches as well.
    """
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(
            spark.conf.get("spark.checkpoint.dir", None)
            or sc.getConf().get("spark.checkpoint.dir", None)
            or f"{warehouse_root(spark)}/_checkpoints")
    return sc.getCheckpointDir()


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and read it from there.

    For an expensive intermediate that a job reads several times: later
    reads skip its lineage, and losing an executor does not recompute it.
    """
    checkpoint_folder(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` once as compressed Parquet beside the checkpoints and read it from there.

    For wide rows of which later steps read few columns, and for results that may
    be small: Spark then knows their real size and broadcasts them in joins,
    instead of shuffling the other side as well.
    """
    path = f"{checkpoint_folder(df.sparkSession).rstrip('/')}/stored-{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


# Declared schemas of the star tables, in DDL form.
STAR_TABLE_DDL = {
    "company": "company_id STRING, company_name STRING, phone STRING, email STRING, "
               "country STRING, website STRING",
    "user": "id BIGINT, name STRING, surname STRING, phone STRING, email STRING, "
            "birth_date STRING, country STRING, city STRING, postal_code STRING, address STRING",
    "credit_card": "id STRING, user_id BIGINT, iban STRING, pan STRING, pin INT, cvv INT, "
                   "track1 STRING, track2 STRING, expiring_date STRING",
    "transaction": "id STRING, credit_card_id STRING, company_id STRING, user_id BIGINT, "
                   "lat DECIMAL(12,10), longitude DECIMAL(13,10), timestamp TIMESTAMP_NTZ, "
                   "amount DECIMAL(10,2), declined BOOLEAN, product_ids STRING",
    "product": "id BIGINT, product_name STRING, price DECIMAL(10,2), colour STRING, "
               "weight DECIMAL(6,2), warehouse_id STRING, currency STRING",
    "transaction_product": "transaction_id STRING, product_id BIGINT",
    "credit_card_status": "credit_card_id STRING, card_status STRING",
    "credit_card_status_history": "id BIGINT, credit_card_id STRING, card_status STRING, "
                                  "created_at TIMESTAMP_NTZ",
}


def create_tables(spark: SparkSession, database: str = "sales",
                  ddl: dict[str, str] | None = None, root: str | None = None) -> DataFrame:
    """Create the database and any missing table; ``table_name, column_name, data_type``.

    Existing tables are left as they are.  Only the catalog's column list is
    read back, one row per column.
    """
    specs = ddl or STAR_TABLE_DDL
    for table, cols in specs.items():
        spark.sql(f"CREATE TABLE IF NOT EXISTS {qualified(database, table)} ({cols}) "
                  f"USING parquet LOCATION '{_new_location(spark, database, table, root)}'")
    rows = [(t, c.name, c.dataType) for t in specs
            for c in spark.catalog.listColumns(qualified(database, t))]
    return spark.createDataFrame(rows, "table_name string, column_name string, data_type string")


def insert_select(df: DataFrame, database: str, table: str,
                  defaults: dict[str, object] | None = None) -> DataFrame:
    """Append ``df`` to an existing table; columns it lacks take ``defaults`` or NULL.

    Columns are matched by name and cast to the table's types.
    """
    spark = df.sparkSession
    name = qualified(database, table)
    target = spark.table(name).schema
    given = set(df.columns)
    fill = defaults or {}

    def default(name: str):
        value = fill.get(name)
        return ntz_literal(value) if isinstance(value, _dt.datetime) else F.lit(value)

    cols = [(F.col(f.name) if f.name in given else default(f.name))
            .cast(f.dataType).alias(f.name) for f in target.fields]
    df.select(*cols).write.insertInto(name)
    return spark.table(name)
