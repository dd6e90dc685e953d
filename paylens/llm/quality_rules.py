"""Quality rules per document, with a likelihood ratio of hashed n-grams.

Everything is built-in expressions.  Array work stays within a row, so a text
is never exploded for its own statistics; ``_with`` binds an array once for all
uses inside a lambda, which a plain column reference would compute again for
every element.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paylens.llm.labels import held_out
from paylens.llm.storage import attach, stored

SPACES = " \t\n\x0b\x0c\r"
SPACE_RUN = r"[\x20\x09-\x0D]+"
SYMBOL = "[#*$%&|<>]"
TOKEN = r"[\p{L}\p{N}]+|[^\p{L}\p{N}\s]+"
BUCKETS = 10_000
WINDOW = 8


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    return F.get(F.transform(F.array(value), use), F.lit(0))


def repeated_words(words: Column) -> Column:
    """How many words lie in a window of eight words that the array holds twice or more."""
    size = WINDOW

    def doubled(hashes: Column, reach: int) -> Column:
        """Hashes of stretches of ``2 * reach`` words from those of ``reach`` words."""
        return _with(hashes, lambda h: F.transform(
            F.slice(h, 1, F.greatest(F.size(h) - reach, F.lit(0))),
            lambda x, k: F.xxhash64(x, F.get(h, k + reach))))

    def covered(starts: Column) -> Column:
        return _with(starts, lambda p: F.aggregate(
            F.transform(p, lambda x, k: F.least(F.lit(size), F.coalesce(
                F.get(p, k + 1) - x, F.lit(size)))),
            F.lit(0).cast("long"), lambda total, x: total + x))

    def of_windows(hashes: Column) -> Column:
        ordered = F.sort_array(F.transform(hashes, lambda h, k: F.struct(
            h.alias("h"), k.alias("k"))))
        twice = _with(ordered, lambda s: F.sort_array(F.transform(
            F.filter(s, lambda x, k: (x["h"].eqNullSafe(F.get(s, k + 1)["h"]))
                     | x["h"].eqNullSafe(F.when(k > 0, F.get(s, k - 1)["h"]))),
            lambda x: x["k"])))
        # Most texts repeat no window, which a hash set shows without sorting.
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0).cast("long")
                      ).otherwise(covered(twice))

    def of_hashes(own: Column) -> Column:
        return F.when(F.size(own) <= size, F.lit(0).cast("long")).otherwise(_with(
            doubled(doubled(doubled(own, 1), 2), 4), of_windows))

    return _with(F.transform(words, lambda w: F.xxhash64(w)), of_hashes)


def repeated_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    lines = F.filter(F.split(text, "\n"), lambda x: F.btrim(x, F.lit(SPACES)) != "")
    return _with(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long")


def ngram_buckets(text: Column) -> Column:
    """Bucket numbers of all words, runs of symbols, and pairs of neighbours among these."""
    def both(hashes: Column) -> Column:
        pairs = F.transform(F.slice(hashes, 1, F.greatest(F.size(hashes) - 1, F.lit(0))),
                            lambda h, k: F.pmod(F.xxhash64(h, F.get(hashes, k + 1)), F.lit(BUCKETS)))
        return F.concat(F.transform(hashes, lambda h: F.pmod(h, F.lit(BUCKETS))), pairs)
    return _with(F.transform(F.regexp_extract_all(text, F.lit(TOKEN), F.lit(0)),
                             lambda t: F.xxhash64(t)), both)


def bucket_weights(docs: DataFrame, labels: DataFrame, key: str = "doc_id",
                   text: str = "text", label: str = "quality") -> list[float]:
    """Log-ratio per bucket between the multinomials of trusted documents and of the raw corpus.

    Trusted are all documents with label 1 outside the held-out fold; the raw
    corpus is every document.  One row per bucket reaches the driver.
    """
    trusted = stored(
        labels.where((F.col(label) == 1) & F.col(key).isNotNull() & ~held_out(key))
        .groupBy(key).agg(F.lit(1).alias("trusted")), "trusted")
    rows = attach(docs.select(F.col(key), F.col(text).alias("text")), trusted, [key])
    counts = (rows.select("trusted", F.explode(ngram_buckets(F.col("text"))).alias("bucket"))
              .groupBy("bucket").agg(F.count(F.lit(1)).alias("n"), F.count("trusted").alias("t"))
              .collect())
    raw, target = [1.0] * BUCKETS, [1.0] * BUCKETS
    for bucket, n, t in counts:
        raw[bucket] += n
        target[bucket] += t
    shift = math.log(sum(raw) / sum(target))
    return [round(math.log(t / r) + shift, 5) for t, r in zip(target, raw)]


def likelihood_ratio(text: Column, weights: list[float]) -> Column:
    """Mean log-ratio of a text's n-grams; 0 without any."""
    table = F.split(F.lit(",".join(map(str, weights))), ",").cast("array<double>")
    return _with(ngram_buckets(text), lambda b: F.when(F.size(b) > 0, F.aggregate(
        b, F.lit(0.0), lambda total, x: total + F.get(table, x)) / F.size(b)).otherwise(0.0))


def judge_documents(docs: DataFrame, labels: DataFrame, least: float = -0.25,
                    key: str = "doc_id", text: str = "text") -> DataFrame:
    """Statistics, base rules and the verdict ``kept`` for every row.

    ``kept`` is true for texts that pass the base rules (20 words or more, at
    most 30% of them in repeated windows) and whose n-grams are on average no
    less than ``exp(least)`` times as likely among trusted documents as in the
    whole corpus.  A null text has no words and fails.
    """
    weights = bucket_weights(docs, labels, key=key, text=text)
    value = F.coalesce(F.col("text"), F.lit(""))
    words = F.filter(F.split(value, SPACE_RUN), lambda w: w != "")
    return (
        docs.select(F.col(key), F.col(text).alias("text"))
        .select(
            key,
            _with(words, lambda w: F.struct(F.size(w).cast("long").alias("n_words"),
                                            F.aggregate(w, F.lit(0).cast("long"), lambda n, x:
                                                        n + F.length(x)).alias("word_chars"),
                                            repeated_words(w).alias("n_repeat_words"))).alias("w"),
            F.regexp_count(value, F.lit(SYMBOL)).cast("long").alias("n_symbols"),
            repeated_lines(value).alias("n_dup_lines"),
            likelihood_ratio(value, weights).alias("log_ratio"))
        .select(key, "w.n_words", "w.word_chars", "n_symbols", "n_dup_lines", "w.n_repeat_words",
                "log_ratio")
        .withColumn("base_failed", (F.col("n_words") < 20)
                    | (100 * F.col("n_repeat_words") > 30 * F.col("n_words")))
        .withColumn("kept", ~F.col("base_failed") & (F.col("log_ratio") >= least))
        .select(key, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                "base_failed", "kept", "log_ratio"))
