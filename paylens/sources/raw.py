"""Declared schemas of the raw input tables and a typed reader for them.

Every raw table is one Parquet dataset named ``<table>.parquet`` inside a source
folder.  Reading with the declared schema (instead of whatever the files say)
keeps types stable for every job and lets Catalyst prune columns and push
filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

PAYMENTS = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("credit_card_id", T.StringType()),
    T.StructField("company_id", T.StringType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("lat", T.DecimalType(12, 10)),
    T.StructField("longitude", T.DecimalType(13, 10)),
    T.StructField("timestamp", T.TimestampNTZType()),
    T.StructField("amount", T.DecimalType(10, 2)),
    T.StructField("declined", T.BooleanType()),
    T.StructField("product_ids", T.StringType()),
    T.StructField("received_at", T.TimestampNTZType()),
])

COMPANIES = T.StructType([
    T.StructField(c, T.StringType())
    for c in ("company_id", "company_name", "phone", "email", "country", "website")
])

USERS = T.StructType(
    [T.StructField("id", T.LongType())]
    + [T.StructField(c, T.StringType()) for c in (
        "name", "surname", "phone", "email", "birth_date", "country", "city",
        "postal_code", "address", "source_file")]
)

CREDIT_CARDS = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("iban", T.StringType()),
    T.StructField("pan", T.StringType()),
    T.StructField("pin", T.IntegerType()),
    T.StructField("cvv", T.IntegerType()),
    T.StructField("track1", T.StringType()),
    T.StructField("track2", T.StringType()),
    T.StructField("expiring_date", T.StringType()),
])

PRODUCTS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("price", T.StringType()),
    T.StructField("colour", T.StringType()),
    T.StructField("weight", T.DoubleType()),
    T.StructField("warehouse_id", T.StringType()),
])

CARD_STATUS_LOG = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("credit_card_id", T.StringType()),
    T.StructField("card_status", T.StringType()),
    T.StructField("created_at", T.TimestampNTZType()),
])

TEXT_FILES = T.StructType([
    T.StructField("doc_id", T.LongType()),
    T.StructField("path", T.StringType()),
    T.StructField("body", T.StringType()),
])

MAPPINGS = T.StructType([
    T.StructField("map_id", T.LongType()),
    T.StructField("entry_no", T.IntegerType()),
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()),
])

NESTED_RECORDS = T.StructType([
    T.StructField("rec_id", T.LongType()),
    T.StructField("payload", T.StringType()),
])

BODY_READINGS = T.StructType([
    T.StructField("reading_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("weight_kg", T.DoubleType()),
    T.StructField("height_m", T.DoubleType()),
    T.StructField("measured_at", T.TimestampNTZType()),
])

TEMPERATURE_READINGS = T.StructType([
    T.StructField("reading_id", T.LongType()),
    T.StructField("sensor_id", T.StringType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("unit", T.StringType()),
    T.StructField("read_at", T.TimestampNTZType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "payments": PAYMENTS,
    "companies": COMPANIES,
    "users": USERS,
    "credit_cards": CREDIT_CARDS,
    "products": PRODUCTS,
    "card_status_log": CARD_STATUS_LOG,
    "text_files": TEXT_FILES,
    "mappings": MAPPINGS,
    "nested_records": NESTED_RECORDS,
    "body_readings": BODY_READINGS,
    "temperature_readings": TEMPERATURE_READINGS,
}


def table_path(folder: str, name: str) -> str:
    """Location of raw table ``name`` inside ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read raw table ``name`` from ``folder`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))
