"""Load the star schema from delimited text files, the form in which raw data is delivered."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from paylens.operators.loading import union_all
from paylens.plans import star
from paylens.sources import exports
from paylens.sources.catalog import checkpoint_folder, save_table
from paylens.sources.raw import SCHEMAS, read_raw, table_path

#: The raw table behind each star table; the other two are derived from several.
SOURCES = {"company": "companies", "user": "users", "credit_card": "credit_cards",
           "product": "products", "transaction": "payments"}
UNFIT_SCHEMA = "table_name string, file string, reason string, record string"


def _new_folder(spark: SparkSession, name: str) -> str:
    return f"{checkpoint_folder(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def export_raw_tables(spark: SparkSession, folder: str, target: str | None = None) -> str:
    """Write the five raw tables as text files below ``target`` and return it.

    ``target`` is a new folder beside the session's checkpoints if not given.
    """
    target = target or _new_folder(spark, "export")
    for name in SOURCES.values():
        exports.write_export(read_raw(spark, folder, name), name, f"{target}/{name}")
    return target


def load_delivery(spark: SparkSession, files: str, database: str = star.DATABASE) -> DataFrame:
    """Load the star schema from exported files; ``table_name, rows_read, rows_written``.

    Records that don't fit the declared columns go to table
    ``<database>_quarantine.delivered_records`` with their file and the reason.
    All others follow the rules of ``load_star_schema``.  A rerun replaces the
    tables.  ``rows_read`` counts all records of a table's files.
    """
    staged, unfit = _new_folder(spark, "delivered"), [spark.createDataFrame([], UNFIT_SCHEMA)]
    read = {}
    for table, name in SOURCES.items():
        records, seen = exports.read_records(spark, name, f"{files}/{name}"), Observation()
        (records.observe(seen, F.count(F.lit(1)).alias("read"), F.count("_reason").alias("unfit"))
         .where("_reason IS NULL").select(*SCHEMAS[name].names)
         .write.option("compression", "zstd").parquet(table_path(staged, name)))
        read[table] = seen.get["read"]
        if seen.get["unfit"]:  # the files are read again only where there is something to keep aside
            unfit.append(records.where("_reason IS NOT NULL").select(
                F.lit(table).alias("table_name"), F.col("_file").alias("file"),
                F.col("_reason").alias("reason"), F.col("_record").alias("record")))
    save_table(union_all(unfit), f"{database}_quarantine", "delivered_records")
    rows_read = F.create_map(*[F.lit(x) for pair in read.items() for x in pair])[F.col("table_name")]
    return star.load_star_schema(spark, staged, database).select(
        "table_name", rows_read.cast("long").alias("rows_read"), "rows_written")


def load_star_schema_from_csv(spark: SparkSession, folder: str, database: str = star.DATABASE
                              ) -> DataFrame:
    """Export the raw tables as text files, then load the star schema from these alone."""
    return load_delivery(spark, export_raw_tables(spark, folder), database)


LOAD_STAR_SCHEMA_FROM_CSV_SQL = star.STAR_COUNTS_SQL + """
SELECT table_name,
       CASE table_name WHEN 'company' THEN (SELECT count(*) FROM companies)
                       WHEN 'user' THEN (SELECT count(*) FROM users)
                       WHEN 'credit_card' THEN (SELECT count(*) FROM credit_cards)
                       WHEN 'product' THEN (SELECT count(*) FROM products)
                       WHEN 'transaction' THEN (SELECT count(*) FROM payments) END AS rows_read,
       rows_written::BIGINT AS rows_written
FROM counts
"""
