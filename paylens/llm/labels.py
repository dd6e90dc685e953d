"""Labelled documents for training: which rows may be learned from, and a bounded sample."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paylens.llm.storage import attach, stored

FOLDS = 5


def held_out(key: str = "doc_id") -> Column:
    """True for the fold that is never trained on: ``crc32`` of the key's text modulo 5 is 0."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % FOLDS == 0, F.lit(False))


def training_texts(docs: DataFrame, labels: DataFrame, label: str, most: int,
                   key: str = "doc_id", text: str = "text") -> DataFrame:
    """``text, label`` of at most ``most`` labelled documents outside the held-out fold.

    The sample is the rows whose key hashes lowest, so it is the same at every
    run.  Rows without key, label or text are not used.
    """
    chosen = stored(
        labels.where(F.col(key).isNotNull() & F.col(label).isNotNull() & ~held_out(key))
        .select(F.col(key), F.col(label).cast("int").alias("label"))
        .orderBy(F.xxhash64(key), "label").limit(most), "labels")
    return attach(docs.select(F.col(key), F.col(text).cast("string").alias("text"))
                  .where("text IS NOT NULL"), chosen, [key], "inner").select("text", "label")
