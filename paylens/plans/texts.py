"""Jobs over text files, small dictionaries, nested records and readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paylens.operators import measures, nested, text
from paylens.sources.raw import read_raw


def word_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Case-insensitive word counts over every text file."""
    return text.word_counts(read_raw(spark, folder, "text_files"), "body")


_WORDS_STEP_SQL = r"""
WITH words AS (
  SELECT unnest(regexp_extract_all(lower(body), '[\pL\pN_]+')) AS word
  FROM text_files WHERE body IS NOT NULL),
counts AS (SELECT word, count(*)::BIGINT AS count FROM words GROUP BY word)
"""

WORD_COUNTS_SQL = _WORDS_STEP_SQL + "SELECT * FROM counts"


def word_index(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts grouped by first character, words ordered within each group."""
    return text.word_index(word_counts(spark, folder))


WORD_INDEX_SQL = _WORDS_STEP_SQL + """
SELECT substr(word, 1, 1) AS letter,
       row_number() OVER (PARTITION BY substr(word, 1, 1) ORDER BY word)::INTEGER AS position,
       word, count
FROM counts
"""


def invert_unique(spark: SparkSession, folder: str) -> DataFrame:
    """Each dictionary with keys and values swapped, or one flagged row if values repeat."""
    return text.invert_unique(read_raw(spark, folder, "mappings"))


INVERT_UNIQUE_SQL = """
WITH flags AS (
  SELECT map_id, max(n) > 1 AS has_duplicates
  FROM (SELECT map_id, value, count(*) AS n FROM mappings GROUP BY map_id, value)
  GROUP BY map_id)
SELECT m.map_id, m.value, m.key, f.has_duplicates
FROM mappings m JOIN flags f ON m.map_id = f.map_id WHERE NOT f.has_duplicates
UNION ALL
SELECT map_id, NULL, NULL, true FROM flags WHERE has_duplicates
"""


def invert_multi(spark: SparkSession, folder: str) -> DataFrame:
    """Each dictionary with keys and values swapped, a value's keys in entry order."""
    return text.invert_multi(read_raw(spark, folder, "mappings"))


INVERT_MULTI_SQL = """
SELECT map_id, value, list(key ORDER BY entry_no) AS keys, count(*)::INTEGER AS n_keys
FROM mappings GROUP BY map_id, value
"""


def value_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts over each dictionary's values read as text."""
    return text.value_token_counts(read_raw(spark, folder, "mappings"))


VALUE_TOKEN_COUNTS_SQL = r"""
SELECT map_id, word, count(*)::BIGINT AS count
FROM (SELECT map_id, unnest(regexp_extract_all(lower(coalesce(value, 'None')), '[\pL\pN_]+'))
        AS word FROM mappings)
GROUP BY map_id, word
"""


def nested_numeric_split(spark: SparkSession, folder: str) -> DataFrame:
    """Every leaf and object key of each nested record, with its numeric reading."""
    return nested.leaves(read_raw(spark, folder, "nested_records"))


def bmi_classify(spark: SparkSession, folder: str) -> DataFrame:
    """Validated body-mass index and category per distinct reading."""
    readings = read_raw(spark, folder, "body_readings").dropDuplicates(["reading_id"])
    return measures.bmi_classify(readings).select(
        "reading_id", "user_id", "weight_kg", "height_m", "valid", "bmi", "category")


BMI_CLASSIFY_SQL = """
WITH r AS (SELECT DISTINCT reading_id, user_id, weight_kg, height_m FROM body_readings),
v AS (
  SELECT *, coalesce(weight_kg > 0 AND weight_kg < 220 AND height_m > 0.5 AND height_m < 2.5
                     AND NOT isnan(weight_kg) AND NOT isnan(height_m), false) AS valid
  FROM r),
b AS (SELECT *, CASE WHEN valid THEN printf('%.1f', weight_kg / (height_m * height_m))::DOUBLE
                END AS bmi FROM v)
SELECT reading_id, user_id, weight_kg, height_m, valid, bmi,
       CASE WHEN bmi IS NULL THEN NULL WHEN bmi < 18.5 THEN 'Underweight'
            WHEN bmi < 24.9 THEN 'Normal weight' WHEN bmi < 29.9 THEN 'Overweight'
            ELSE 'Obese' END AS category
FROM b
"""


def temperature_convert(spark: SparkSession, folder: str) -> DataFrame:
    """Validated Celsius, Fahrenheit and Kelvin per distinct temperature reading."""
    readings = read_raw(spark, folder, "temperature_readings").dropDuplicates(["reading_id"])
    return measures.temperature_convert(readings).select(
        "reading_id", "value", "unit", "valid", "celsius", "fahrenheit", "kelvin")


TEMPERATURE_CONVERT_SQL = """
WITH r AS (SELECT DISTINCT reading_id, value, unit FROM temperature_readings),
v AS (SELECT *, upper(unit) AS u,
             coalesce(value IS NOT NULL AND NOT isnan(value) AND upper(unit) IN ('C', 'F'),
                      false) AS valid FROM r),
c AS (SELECT *, printf('%.1f', (value - 32) * 5 / 9)::DOUBLE AS c_from_f FROM v)
SELECT reading_id, value, unit, valid,
       CASE WHEN valid THEN CASE WHEN u = 'C' THEN value ELSE c_from_f END END AS celsius,
       CASE WHEN valid THEN CASE WHEN u = 'C' THEN printf('%.1f', value * 9 / 5 + 32)::DOUBLE
                                 ELSE value END END AS fahrenheit,
       CASE WHEN valid THEN CASE WHEN u = 'C' THEN printf('%.1f', value + 273.15)::DOUBLE
                                 ELSE printf('%.1f', c_from_f + 273.15)::DOUBLE END END AS kelvin
FROM c
"""
