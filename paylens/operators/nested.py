"""Flatten nested JSON values to their leaves and read numbers as Python would.

Flattening expands one level of containers at a time with ``variant_explode``,
to any depth; every object member also yields a ``key`` leaf.  Numeric reading follows Python's
``float()``: optional white space and sign, digits of any script with single
underscores between them, a point, an exponent, or nan/inf/infinity.
"""

from __future__ import annotations

import sys
import unicodedata

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paylens.operators.loading import union_all
from paylens.sources.catalog import materialize


def _decimal_digits() -> tuple[str, str]:
    """Every Unicode decimal digit and its ASCII value, built from the Unicode tables."""
    src, dst = [], []
    for cp in range(sys.maxunicode + 1):
        ch = chr(cp)
        if unicodedata.category(ch) == "Nd" and not ("0" <= ch <= "9"):
            src.append(ch)
            dst.append(str(unicodedata.digit(ch)))
    return "".join(src), "".join(dst)


_DIGITS_FROM, _DIGITS_TO = _decimal_digits()

_DIGITPART = r"[0-9](?:_?[0-9])*"
# Python float() syntax once digits are ASCII and surrounding white space is gone.
FLOAT_PATTERN = (r"^[+-]?(?:" + _DIGITPART + r"(?:\.(?:" + _DIGITPART + r")?)?|\."
                 + _DIGITPART + r")(?:[eE][+-]?" + _DIGITPART + r")?$")
SPECIAL_PATTERN = r"(?i)^[+-]?(?:inf|infinity|nan)$"


def python_float(text: Column) -> Column:
    """The double Python's ``float(text)`` returns, or NULL where it would raise."""
    t = F.regexp_replace(F.translate(text, _DIGITS_FROM, _DIGITS_TO), r"(?U)^\s+|\s+$", "")
    plain = F.regexp_replace(t, "_", "").try_cast("double")
    low = F.lower(t)
    special = (F.when(low.rlike("nan$"), F.lit(float("nan")))
               .when(low.startswith("-"), F.lit(float("-inf")))
               .otherwise(F.lit(float("inf"))))
    return (F.when(t.rlike(FLOAT_PATTERN), plain)
            .when(t.rlike(SPECIAL_PATTERN), special))


_CHILDREN = """
SELECT w.rec_id, w.depth + 1 AS depth, e.key AS name, e.value AS v,
       CASE WHEN e.key IS NULL THEN w.path || '[' || e.pos || ']'
            ELSE w.path || '.' || e.key END AS path
FROM {parents} w, LATERAL variant_explode(w.v) e
"""

_VALUES = """
SELECT rec_id, path, 'value' AS kind, depth, schema_of_variant(v) AS type,
       CASE WHEN schema_of_variant(v) = 'STRING' THEN variant_get(v, '$', 'string')
            WHEN schema_of_variant(v) = 'BOOLEAN' THEN to_json(v) END AS raw
FROM {level} WHERE NOT (schema_of_variant(v) LIKE 'ARRAY%' OR schema_of_variant(v) LIKE 'OBJECT%')
UNION ALL
SELECT rec_id, path, 'key', depth, 'STRING', name
FROM {level} WHERE name IS NOT NULL
"""


NUMBER_MARK = "\ue000"  # a private character


def numbers_as_text(payload: Column) -> Column:
    """JSON text with every number in quotes behind ``NUMBER_MARK``, so that parsing keeps its spelling.

    Escapes give way to control characters, which JSON text can't hold; every
    second part between quotes then stands outside strings.
    """
    plain = F.replace(F.replace(payload, F.lit("\\\\"), F.lit("\1")), F.lit('\\"'), F.lit("\2"))
    parts = F.transform(F.split(plain, '"', -1), lambda part, i: F.when(i % 2 == 1, part).otherwise(
        F.regexp_replace(part, r"-?[0-9][0-9.eE+-]*", f'"{NUMBER_MARK}$0"')))
    joined = F.array_join(parts, '"')
    return F.replace(F.replace(joined, F.lit("\2"), F.lit('\\"')), F.lit("\1"), F.lit("\\\\"))


def leaves(df: DataFrame, rec_id: str = "rec_id", payload: str = "payload") -> DataFrame:
    """``rec_id, path, kind, depth, raw, number, is_numeric`` for every leaf and key.

    NULL or invalid JSON gives no rows.  ``raw`` is a string or a number as the
    payload spells it.  Numbers are themselves, booleans 1 and
    0, strings (and keys) are read with ``python_float``; JSON null and other
    text are not numeric.  Each level is written before the next is expanded, so
    neither the depth nor the number of values is limited.
    """
    spark = df.sparkSession
    parents = df.select(F.col(rec_id).alias("rec_id"), F.lit("$").alias("path"),
                        F.lit(0).alias("depth"), F.when(
        F.try_parse_json(payload).isNotNull(),
        F.try_parse_json(numbers_as_text(F.col(payload)))).alias("v")).where("v IS NOT NULL")
    levels = []
    while not levels or not parents.isEmpty():
        parents = materialize(spark.sql(_CHILDREN, parents=parents))
        levels.append(spark.sql(_VALUES, level=parents))
    flat = union_all(levels)
    typ = F.col("type")
    marked = (F.col("kind") == "value") & F.col("raw").startswith(NUMBER_MARK)
    text = F.when(marked, F.substr("raw", F.lit(2))).otherwise(F.col("raw"))
    number = (F.when(typ == "BOOLEAN", F.when(F.col("raw") == "true", 1.0).otherwise(0.0))
              .when(marked, text.try_cast("double"))
              .when(typ == "STRING", python_float(F.col("raw"))))
    return flat.select(F.col("rec_id"), "path", "kind", F.col("depth").cast("int"), text.alias("raw"),
                       number.cast("double").alias("number"),
                       number.isNotNull().alias("is_numeric"))
