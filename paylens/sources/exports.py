r"""Delimited text exports that lose nothing, and reads that keep what doesn't fit.

Inside a field ``\N`` is null; ``\\``, ``\n``, ``\r`` and ``\0`` stand for a backslash,
the two line ends and a zero character, as in database dumps.  A record thus is
one line, so Spark can split large files, and null differs from empty text.
Separators and quotes are handled by quoting.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paylens.sources.files import PAYMENT_FILE_COLUMNS, convert_text
from paylens.sources.raw import SCHEMAS

QUOTED = {"header": True, "quote": '"', "escape": '"'}
#: How each raw table is delivered: options of the text files, besides QUOTED.
FORMATS = {
    "companies": {"sep": ","},
    "users": {"sep": ",", "quoteAll": True, "lineSep": "\r\n"},
    "credit_cards": {"sep": ","},
    "products": {"sep": ","},
    "payments": {"sep": ";"},
}
#: Customers are delivered in one folder of files for each regional source.
SPLIT_BY = {"users": "source_file"}
_STAND_INS = (("\n", "\\n"), ("\r", "\\r"), ("\0", "\\0"))


def file_columns(name: str) -> list[str]:
    """Columns of a table's files, in file order."""
    own = PAYMENT_FILE_COLUMNS + ["received_at"] if name == "payments" else SCHEMAS[name].names
    return [c for c in own if c != SPLIT_BY.get(name)]


def escaped(value: Column, kind: T.DataType) -> Column:
    """A value as the text of a field; flags are 0 and 1."""
    if isinstance(kind, T.BooleanType):
        value = value.cast("int")
    text = F.replace(value.cast("string"), F.lit("\\"), F.lit("\\\\"))
    for char, stand_in in _STAND_INS:
        text = F.replace(text, F.lit(char), F.lit(stand_in))
    return F.coalesce(text, F.lit("\\N"))


def unescaped(text: Column) -> Column:
    """The text that ``escaped`` wrote; ``\\N`` becomes null."""
    def plain(part: Column) -> Column:
        return reduce(lambda t, s: F.replace(t, F.lit(s[1]), F.lit(s[0])), _STAND_INS, part)
    parts = F.transform(F.split(text, r"\\\\", -1), plain)  # pairs of backslashes, from the left
    return F.when(text != "\\N", F.when(F.contains(text, F.lit("\\")), F.array_join(parts, "\\"))
                  .otherwise(text))


def write_export(df: DataFrame, name: str, path: str) -> None:
    """Write raw table ``name`` as text files with a header line each."""
    kinds = {f.name: f.dataType for f in SCHEMAS[name].fields}
    split = [SPLIT_BY[name]] if name in SPLIT_BY else []
    writer = df.select(*[escaped(F.col(c), kinds[c]).alias(c) for c in file_columns(name) + split]).write
    if split:
        writer = writer.partitionBy(*split)
    writer.options(**QUOTED, **FORMATS[name], ignoreLeadingWhiteSpace=False,
                   ignoreTrailingWhiteSpace=False).csv(path)


def read_records(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Every record of a table's files: its declared columns, ``_file``, ``_reason`` and ``_record``.

    ``_reason`` is null for records that fit.  Others have too few or too many
    fields, or text that is no value of the column's type; ``_record`` then
    holds them as they were read.  Spark needs all columns to judge a record, so
    select those of the table or ``_record`` whenever you filter the result.
    """
    schema, order = SCHEMAS[name], file_columns(name)
    split = [SPLIT_BY[name]] if name in SPLIT_BY else []
    fields = T.StructType([T.StructField(c, T.StringType()) for c in [*order, "_broken", *split]])
    lines = (spark.read.schema(fields)
             .options(**QUOTED, sep=FORMATS[name]["sep"], columnNameOfCorruptRecord="_broken").csv(path)
             .select("*", F.col("_metadata.file_path").alias("_file")))
    texts = {c: unescaped(F.coalesce(F.col(c), F.lit(""))) for c in [*order, *split]}
    typed = {f.name: convert_text(texts[f.name], f.dataType) for f in schema.fields}
    wrong = F.concat_ws("; ", *[
        F.when(texts[f.name].isNotNull() & typed[f.name].isNull(),
               F.lit(f"{f.name} is not {f.dataType.simpleString()}"))
        for f in schema.fields if not isinstance(f.dataType, T.StringType)])
    reason = F.when(F.col("_broken").isNotNull(), F.lit("another number of fields")).when(
        wrong != "", wrong)
    record = F.coalesce("_broken", F.to_json(F.struct(*order)))
    return lines.select(*[typed[c].alias(c) for c in schema.names], "_file", reason.alias("_reason"),
                        F.when(reason.isNotNull(), record).alias("_record"))
