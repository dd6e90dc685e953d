"""From raw documents to token ids: drop toxic, repeated and contaminated ones, mask secrets.

Every stage takes ``(spark, docs, folder)`` and returns the rows that go on, with
the columns of ``docs``; the last returns token ids.  ``folder`` holds the tables
``documents``, ``labels`` and ``benchmark``.

Rows that share a ``doc_id`` count as one document where copies and benchmark
passages are dropped: they stay or go together.  Rows without an id always pass
these two stages.  Toxicity is judged row by row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.llm import byte_pairs, near, phrases, secrets, toxicity
from paylens.llm.jobs import table
from paylens.llm.storage import attach, stored


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose toxicity score is below one half."""
    model = toxicity.train(docs, table(spark, folder, "labels"))
    return docs.where(toxicity.toxicity_score(model) < 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of each near-duplicate class."""
    rest = stored(near.near_duplicates(docs).where("doc_id <> class_id").select("doc_id").distinct(),
                  "duplicates")
    return attach(docs, rest, ["doc_id"], "left_anti")


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents of which less than a twentieth repeats benchmark passages."""
    found = stored(phrases.contamination(docs, table(spark, folder, "benchmark"))
                   .where("contaminated").select("doc_id").distinct(), "contaminated")
    return attach(docs, found, ["doc_id"], "left_anti")


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with a mask in place of every secret."""
    masked = docs.withColumn("text", secrets.redact(secrets.learn_scanner(docs)))
    if "n_chars" in docs.columns:
        masked = masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return masked.select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """``doc_id, n_tokens, ids``: token ids as little-endian 32-bit integers."""
    return byte_pairs.encode_texts(docs, keep_learned=False).select("doc_id", "n_tokens", "ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("secrets", mask_secrets),
    ("byte-pair encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents``; each one's result is written and read again."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
