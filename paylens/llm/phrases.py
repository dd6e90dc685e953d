"""Benchmark passages in training documents, through a positional inverted index.

Each test word sequence is found from its rarest term: the index stores the
places of these terms, each with the terms around it.  The lists of a passage's
other terms, shifted by their offsets, are thus intersected within one row,
and no list of a common word is ever read.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paylens.llm.storage import attach, stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, also for uses inside lambdas."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def terms(text: str) -> Column:
    """Hashes of the words of a text in order, A-Z taken as a-z; none for null."""
    lowered = F.translate(F.coalesce(F.col(text).cast("string"), F.lit("")), UPPER, LOWER)
    return F.transform(F.regexp_extract_all(lowered, F.lit(WORD), F.lit(0)),
                       lambda w: F.xxhash64(w))


def _around(own: Column, place: Column, reach: int) -> Column:
    """The terms up to ``reach`` places from the 1-based ``place``, null beyond the ends."""
    return F.transform(F.sequence(place - 1 - reach, place - 1 + reach),
                       lambda k: F.when(k >= 0, F.get(own, k)))


def passage_anchors(benchmark: DataFrame, docs: DataFrame, window: int, key: str, text: str,
                    doc_text: str) -> DataFrame:
    """The rarest term of each window of each item: ``term, item, length, around, words``.

    Frequencies are counted over all ``docs``, and terms that no document has
    are passed over: the other words of such a window can still stand together.
    Only an item of a single window cannot be met without all its terms and is
    left out.  ``words`` counts the different terms in ``around``.
    """
    items = stored(benchmark.select(F.col(key).cast("string").alias("item"), terms(text).alias("own"))
                   .where("size(own) > 0 AND item IS NOT NULL").distinct(), "items")
    wanted = stored(items.select(F.explode("own").alias("term")).distinct(), "terms")
    counted = stored(attach(docs.select(F.explode(terms(doc_text)).alias("term")), wanted, ["term"],
                            "inner").groupBy("term").agg(F.count(F.lit(1)).alias("n")), "counts")
    places = attach(items.select("item", F.size("own").alias("length"), F.hash("own").alias("same"),
                                 F.posexplode("own").alias("place", "term")), counted, ["term"])
    # The window that begins at each place: its rarest term that occurs, and whether all do.
    ahead = Window.partitionBy("item", "same").orderBy("place").rowsBetween(0, window - 1)
    rarest = (places.withColumn("best", F.min(F.when(
                  F.col("n").isNotNull(), F.struct("n", "place", "term"))).over(ahead))
              .withColumn("whole", F.min(F.col("n").isNotNull()).over(ahead))
              .where((F.col("place") == 0) | (F.col("place") + window <= F.col("length")))
              .where(F.col("best").isNotNull() & (F.col("whole") | (F.col("length") > window)))
              .select("item", "same", "length", "best.place", "best.term").distinct())
    return stored(
        rarest.join(items.withColumn("same", F.hash("own")), ["item", "same"])
        .select("term", "item", "length",
                _around(F.col("own"), F.col("place") + 1, window - 1).alias("around"))
        .withColumn("words", F.size(F.array_distinct(F.array_compact("around")))), "anchors")


def _run(own: Column, other: Column, window: int) -> tuple[Column, Column]:
    """How far two neighbourhoods agree without a gap, before and after their middle."""
    same = F.zip_with(own, other, lambda a, b: F.coalesce(a == b, F.lit(False)))
    def length(part: Column) -> Column:
        at = F.array_position(part, F.lit(False))
        return F.when(at == 0, F.lit(window - 1)).otherwise(at.cast("int") - 1)
    return (length(F.reverse(F.slice(same, 1, window - 1))),
            length(F.slice(same, window + 1, window - 1)))


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = 13, share: int = 20,
                  key: str = "doc_id", text: str = "text", item_key: str = "item_id",
                  item_text: str = "text") -> DataFrame:
    """How much of each document repeats benchmark items, one result for every row.

    A passage is ``window`` consecutive words of an item, or a shorter item as a
    whole.  ``n_hit`` counts document words inside any passage, ``items`` are
    the items with one, and ``contaminated`` means that at least one word in
    ``share`` is hit.  ``near_items`` are the items of which ``window`` different
    words, or all if there are fewer, stand in any order around the same rare word.
    Null and empty texts have no words.
    """
    anchors = passage_anchors(benchmark, docs, window, item_key, item_text, text)
    rare = [r.term for r in anchors.select("term").distinct().collect()]

    def postings(own: Column) -> Column:
        places = F.filter(F.transform(own, lambda t, k: F.when(t.isin(rare), k + 1)),
                          lambda k: k.isNotNull())
        return F.struct(F.size(own).cast("long").alias("n_words"), F.transform(
            places, lambda k: F.struct(F.get(own, k - 1).alias("term"), k.alias("place"),
                                       _around(own, k, window - 1).alias("near"))).alias("postings"))

    index = stored(
        docs.select(F.col(key).alias("doc"), _with(terms(text), postings).alias("own"))
        .select(F.monotonically_increasing_id().alias("row"), "doc", "own.n_words",
                "own.postings"), "index")
    before, after = _run(F.col("near"), F.col("around"), window)
    least = F.least(F.col("length"), F.lit(window))
    found = (attach(index.select("row", F.inline("postings")), anchors, ["term"], "inner")
             .select("row", "item", (F.col("place") - before).alias("first"),
                     (F.col("place") + after).alias("last"),
                     (before + after + 1 >= least).alias("exact"),
                     (F.size(F.array_intersect(F.array_compact("near"), F.array_compact("around")))
                      >= F.least(F.col("words"), F.lit(window))).alias("close"))
             .where("exact OR close"))
    hits = found.groupBy("row").agg(
        F.sort_array(F.collect_set(F.when(F.col("exact"), F.struct("first", "last")))).alias("runs"),
        F.sort_array(F.collect_set(F.when(F.col("exact"), F.col("item")))).alias("items"),
        F.sort_array(F.collect_set("item")).alias("near_items"))
    covered = F.aggregate(
        "runs", F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).alias("end")),
        lambda a, r: F.struct(
            (a["n"] + F.greatest(r["last"] - F.greatest(r["first"] - 1, a["end"]), F.lit(0)))
            .cast("long").alias("n"), F.greatest(a["end"], r["last"]).alias("end")))["n"]
    none = F.array().cast("array<string>")
    return (index.select("row", "doc", "n_words").join(
                hits.select("row", covered.alias("n_hit"), "items", "near_items"), "row", "left")
            .select(F.col("doc").alias(key), "n_words",
                    F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
                    F.coalesce("items", none).alias("items"),
                    F.coalesce("near_items", none).alias("near_items"))
            .withColumn("contaminated", (F.col("n_hit") > 0)
                        & (share * F.col("n_hit") >= F.col("n_words"))))
