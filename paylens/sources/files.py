"""Delimited and text files: typed positional loads, reordered files, text bodies.

CSV columns are matched by position, never by header name: every field is read
as text and then converted with ``try_cast``, so a value that does not convert
becomes NULL instead of failing the load (and ``0``/``1`` flags become booleans,
which Spark's CSV reader would silently turn into NULL).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paylens.operators.loading import price_text_to_decimal
from paylens.sources import raw

# Text spellings of a boolean flag.
TRUE_TEXT = ("1", "true", "t", "yes")
FALSE_TEXT = ("0", "false", "f", "no")


def convert_text(text: Column, dtype: T.DataType) -> Column:
    """``text`` as a value of ``dtype``; null where it is none."""
    if isinstance(dtype, T.StringType):
        return text
    if isinstance(dtype, T.BooleanType):
        low = F.lower(F.trim(text))
        return F.when(low.isin(*TRUE_TEXT), F.lit(True)).when(low.isin(*FALSE_TEXT), F.lit(False))
    return F.trim(text).try_cast(dtype)


def read_delimited(spark: SparkSession, paths: str | list[str], schema: T.StructType,
                   sep: str = ",", quote: str | None = '"', header: bool = True,
                   file_columns: list[str] | None = None,
                   transforms: dict[str, Callable[[Column], Column]] | None = None
                   ) -> DataFrame:
    """Load delimited files into ``schema``'s columns and types.

    ``file_columns`` names the file's columns in file order when it differs
    from the table's (they are matched by position, then selected in table
    order).  ``transforms`` maps a column to a cleaning function applied to
    its text before conversion (for example removing a currency sign).  LF
    and CRLF line ends both work; an empty field is NULL.
    """
    order = file_columns or [f.name for f in schema.fields]
    text_schema = T.StructType([T.StructField(c, T.StringType()) for c in order])
    reader = spark.read.schema(text_schema).option("header", header).option("sep", sep)
    reader = reader.option("quote", quote if quote else "\u0000").option("mode", "PERMISSIVE")
    df = reader.csv(paths)
    fixes = transforms or {}
    cols = []
    for f in schema.fields:
        text = F.col(f.name) if f.name in order else F.lit(None).cast("string")
        text = F.regexp_replace(text, "\r$", "")
        if f.name in fixes:
            cols.append(fixes[f.name](text).cast(f.dataType).alias(f.name))
        else:
            cols.append(convert_text(text, f.dataType).alias(f.name))
    return df.select(*cols)


# Column order of the payment export file, which differs from the table's.
PAYMENT_FILE_COLUMNS = ["id", "credit_card_id", "company_id", "timestamp", "amount",
                        "declined", "product_ids", "user_id", "lat", "longitude"]

# How each raw table's export file is written: separator and quoting.
FILE_FORMATS = {
    "companies": {"sep": ",", "quote": None},
    "users": {"sep": ",", "quote": '"'},
    "credit_cards": {"sep": ",", "quote": None},
    "payments": {"sep": ";", "quote": None, "file_columns": PAYMENT_FILE_COLUMNS},
    "products": {"sep": ",", "quote": None},
}


def read_export(spark: SparkSession, name: str, paths: str | list[str],
                clean_prices: bool = False) -> DataFrame:
    """Read a raw table from its delimited export file(s) with the declared schema.

    Several paths are appended in the order given (three regional customer
    files become one table, with no deduplication).  With ``clean_prices`` the
    product price text becomes a decimal while loading.
    """
    schema = raw.SCHEMAS[name]
    fmt = dict(FILE_FORMATS.get(name, {}))
    if name == "payments":
        schema = T.StructType([f for f in schema.fields if f.name != "received_at"])
    transforms = None
    if name == "products" and clean_prices:
        schema = T.StructType([T.StructField(f.name, T.DecimalType(10, 2))
                               if f.name == "price" else f for f in schema.fields])
        transforms = {"price": price_text_to_decimal}
    if name == "users":
        schema = T.StructType([f for f in schema.fields if f.name != "source_file"])
        paths = [paths] if isinstance(paths, str) else paths
        parts = [read_delimited(spark, p, schema, **fmt).withColumn(
            "source_file", F.regexp_extract(F.lit(p), r"([^/]+?)(\.csv)?$", 1)) for p in paths]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out
    return read_delimited(spark, paths, schema, transforms=transforms, **fmt)


def read_text_files(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """``doc_id, path, body``: one row per whole UTF-8 file (never split by line)."""
    df = spark.read.text(paths, wholetext=True).select(
        F.input_file_name().alias("path"), F.col("value").alias("body"))
    return df.select(F.xxhash64("path").alias("doc_id"), "path", "body")
