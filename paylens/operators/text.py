"""Word counts, dictionary-style word indexes and key/value inversion.

Tokens are maximal runs of letters and numeric characters of any script plus
``_``, after full Unicode lower-casing, so counts ignore letter case.  Words are
counted with a hash aggregation (map-side combine absorbs frequent words), and
a word's position within its initial letter comes from bucketed running counts
rather than one sorted group per letter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paylens.operators.ordering import number_rows

# A word: letters (any script), numeric characters (any script) or underscore.
WORD_PATTERN = r"[\p{L}\p{N}_]+"


def words_of(text: Column) -> Column:
    """Array of the lower-cased words of ``text`` in order of appearance."""
    return F.regexp_extract_all(F.lower(text), F.lit(WORD_PATTERN), 0)


def word_counts(df: DataFrame, text: str, by: list[str] | None = None) -> DataFrame:
    """``by…, word, count`` over every non-null text."""
    keys = by or []
    return (df.filter(F.col(text).isNotNull())
            .select(*keys, F.explode(words_of(F.col(text))).alias("word"))
            .groupBy(*keys, "word").agg(F.count(F.lit(1)).alias("count")))


def word_index(counts: DataFrame) -> DataFrame:
    """``letter, position, word, count``: words grouped by first character.

    ``position`` is the word's 1-based rank among words with the same first
    character in code-point order (binary string order).  All words are numbered
    in one order, cut into ranges of similar size whatever letters they share;
    a letter's positions start at its first word.
    """
    numbered = number_rows(counts.select(F.substring("word", 1, 1).alias("letter"), "word",
                                         F.col("count").cast("long").alias("count")), ["word"])
    # One row per first character: never more than there are code points.
    starts = numbered.groupBy("letter").agg(F.min("row_no").alias("_start"))
    return numbered.join(F.broadcast(starts), "letter").select(
        "letter", (F.col("row_no") - F.col("_start") + 1).cast("int").alias("position"),
        "word", "count")


def invert_unique(df: DataFrame, map_id: str = "map_id", key: str = "key",
                  value: str = "value") -> DataFrame:
    """Swap keys and values per dictionary, rejecting a dictionary with repeated values.

    Values compare exactly, NULL included.  A rejected dictionary gives one row
    with NULL value and key and ``has_duplicates`` true.
    """
    repeats = (df.groupBy(map_id, value).agg(F.count(F.lit(1)).alias("_n"))
               .groupBy(map_id).agg((F.max("_n") > 1).alias("has_duplicates")))
    flagged = df.select(map_id, key, value).join(repeats, map_id)
    clean = flagged.filter(~F.col("has_duplicates")).select(map_id, value, key,
                                                             "has_duplicates")
    rejected = repeats.filter("has_duplicates").select(
        map_id, F.lit(None).cast("string").alias(value), F.lit(None).cast("string").alias(key),
        "has_duplicates")
    return clean.unionByName(rejected)


def invert_multi(df: DataFrame, map_id: str = "map_id", key: str = "key",
                 value: str = "value", order: str = "entry_no") -> DataFrame:
    """Swap keys and values, collecting each value's keys in entry order.

    The collected list is the output itself, bounded by one dictionary's size.
    """
    return (df.groupBy(map_id, value)
            .agg(F.sort_array(F.collect_list(F.struct(order, key))).alias("_k"))
            .select(map_id, value, F.transform("_k", lambda s: s[key]).alias("keys"),
                    F.size("_k").cast("int").alias("n_keys")))


def value_token_counts(df: DataFrame, map_id: str = "map_id", value: str = "value"
                       ) -> DataFrame:
    """Word counts over each dictionary's values read as text (NULL reads 'None').

    Values are joined by spaces before splitting, and a space always separates
    words, so counting each value's words and summing per dictionary is the
    same result without assembling any dictionary in one place.
    """
    text = F.coalesce(F.col(value), F.lit("None"))
    return (df.select(map_id, F.explode(words_of(text)).alias("word"))
            .groupBy(map_id, "word").agg(F.count(F.lit(1)).alias("count")))
