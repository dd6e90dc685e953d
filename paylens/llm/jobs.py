"""Corpus jobs over a folder of Parquet tables, each returning one row per document or page.

Tables: ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality, toxic),
``pages`` (page_id, url, html) and ``benchmark`` (item_id, text).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.llm import (byte_pairs, filter_audit, language, merkle, near, phrases, quality_net,
                         quality_rules, secrets, token_counts, toxicity, urls, warc)
from paylens.llm.labels import held_out
from paylens.llm.storage import attach, stored


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def secret_report(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts and digest of those found by pattern, and all spans."""
    found = secrets.scan_documents(table(spark, folder, "documents"))

    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", s["kind"], s["start"], s["end"])), ",")

    def of_kind(kind):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("spans", lambda s: s["kind"] != "learned")
    return found.select("doc_id", of_kind("assign"), of_kind("access"), of_kind("hex"),
                        F.sha2(joined(base), 256).alias("base_sha256"),
                        joined(F.col("spans")).alias("spans"))


def near_duplicate_links(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate class of every document, and how many documents it resembles."""
    return near.near_duplicates(table(spark, folder, "documents"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by rule, else by its host's reputation.

    A page was made from the document whose number begins the last part of its
    path, with or without a closing slash; it counts as bad when that document
    is labelled as of low quality.
    """
    path = urls.host_and_path()[1]
    pages = table(spark, folder, "pages").select(
        "page_id", "url", F.regexp_extract(path, r"/(\d+)[^/]*/*$", 1).try_cast("long")
        .alias("doc_id"))
    outcome = stored(table(spark, folder, "labels").where("doc_id IS NOT NULL").groupBy("doc_id")
                     .agg((1 - F.min("quality")).alias("bad")), "outcomes")
    return urls.judge_urls(attach(pages, outcome, ["doc_id"]))


def toxicity_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, and whether it is in the fold never trained on."""
    docs = table(spark, folder, "documents")
    model = toxicity.train(docs, table(spark, folder, "labels"))
    return docs.select("doc_id", held_out().alias("held_out"),
                       toxicity.toxicity_score(model).alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page as a WARC record and report what reading the archives gives."""
    return warc.archive_round_trip(table(spark, folder, "pages"))


def quality_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, and whether it is in the fold never trained on."""
    docs = table(spark, folder, "documents")
    model = quality_net.train(docs, table(spark, folder, "labels"))
    return docs.select("doc_id", held_out().alias("held_out"),
                       quality_net.quality_score(model).alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.3).cast("int"))


def quality_rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of every document, and whether the quality rules keep it."""
    return quality_rules.judge_documents(table(spark, folder, "documents"),
                                         table(spark, folder, "labels"))


def byte_pair_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode every document; digests of its token ids and of the decoded bytes."""
    return byte_pairs.encode_texts(table(spark, folder, "documents")).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every document, and whether it exceeds a context of 2,048 tokens."""
    return token_counts.token_counts(
        table(spark, folder, "documents"),
        os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats benchmark items, and whether that contaminates it."""
    return phrases.contamination(
        table(spark, folder, "documents"), table(spark, folder, "benchmark")).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated",
        F.size("near_items").cast("long").alias("n_near_items"))


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What each of five text filters removes per source, in every order of the filters."""
    return filter_audit.audit_filters(table(spark, folder, "documents"),
                                      table(spark, folder, "labels"))


def tamper_check(spark: SparkSession, folder: str) -> DataFrame:
    """Manifest of all documents, and whether it detects lower-cased copies of a third of them."""
    lowered = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    altered = F.when(F.crc32(F.col("doc_id").cast("string")) % 3 == 0, lowered).otherwise(F.col("text"))
    found = merkle.manifest(table(spark, folder, "documents"),
                            ["doc_id", "source", "lang", "n_chars", "text"], found={"text": altered})
    beside = F.array_join(F.zip_with("left", "right", lambda a, b: F.concat(a, b)), "")
    return found.select("doc_id", "leaf", "subroot", "root", F.sha2(beside, 256).alias("proof_sha256"),
                        "folded_root", "verified")


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, and whether it is in the fold never trained on."""
    docs = table(spark, folder, "documents")
    found = docs.select("doc_id", language.in_test_fold().alias("held_out"),
                        language.language(language.train(docs)).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score",
                        "found.ambiguous")
