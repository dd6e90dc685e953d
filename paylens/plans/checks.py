"""Pre-load quality reports over the raw files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.functions.columns import micros_since_epoch
from paylens.operators import loading, quality
from paylens.operators.loading import union_all
from paylens.plans import inputs
from paylens.sources.catalog import materialize
from paylens.sources.raw import read_raw

# Declared keys of the raw files.
DECLARED_KEYS = {"payments": "id", "companies": "company_id", "users": "id",
                 "credit_cards": "id", "products": "id"}

# Declared column length limits, in characters, per raw table.
LENGTH_LIMITS = {
    "companies": {"company_id": 15, "company_name": 255, "phone": 15, "email": 100,
                  "country": 100, "website": 255},
    "users": {"name": 100, "surname": 100, "phone": 150, "email": 150, "birth_date": 100,
              "country": 150, "city": 150, "postal_code": 100, "address": 255},
    "credit_cards": {"id": 15, "iban": 35, "pan": 20, "track1": 255, "track2": 255,
                     "expiring_date": 8},
    "payments": {"id": 255, "credit_card_id": 15, "company_id": 15, "product_ids": 100},
    "products": {"product_name": 300, "colour": 10, "warehouse_id": 10},
}

# Allowed values of enumerated columns.
ENUMS = {"card_status_log": {"card_status": ("Active", "Inactive")}}


def duplicate_key_report(spark: SparkSession, folder: str) -> DataFrame:
    """Declared keys that are NULL or repeated in the raw files."""
    return union_all([quality.key_repeats(read_raw(spark, folder, t), t, k)
                      for t, k in DECLARED_KEYS.items()])


def orphan_reference_report(spark: SparkSession, folder: str) -> DataFrame:
    """Raw payment rows whose card, company or user id is absent from its file."""
    payments = read_raw(spark, folder, "payments")
    return union_all([
        quality.orphan_references(payments, "id", "credit_card_id",
                                  read_raw(spark, folder, "credit_cards"), "id"),
        quality.orphan_references(payments, "id", "company_id",
                                  read_raw(spark, folder, "companies"), "company_id"),
        quality.orphan_references(payments, "id", "user_id",
                                  read_raw(spark, folder, "users"), "id"),
    ])


def domain_rule_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows breaking a declared length limit or allowed-value list."""
    tables = sorted(set(LENGTH_LIMITS) | set(ENUMS))
    return union_all([
        quality.rule_violations(read_raw(spark, folder, t), t, LENGTH_LIMITS.get(t, {}),
                                ENUMS.get(t))
        for t in tables])


DUPLICATE_KEY_REPORT_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, v.{k}::VARCHAR AS key_value, sum(v.c)::BIGINT AS n_rows,
       count(*)::BIGINT AS n_versions
FROM (SELECT *, count(*) AS c FROM {t} GROUP BY ALL) v
WHERE v.{k} IS NULL OR v.{k} IN (SELECT {k} FROM {t} GROUP BY 1 HAVING count(*) > 1)
GROUP BY v.{k}""" for t, k in DECLARED_KEYS.items())

ORPHAN_REFERENCE_REPORT_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS child_column, id AS transaction_id, {c}::VARCHAR AS ref_value,
       count(*)::BIGINT AS n_rows
FROM payments WHERE {c} IS NOT NULL AND {c} NOT IN (SELECT {pk} FROM {parent}
                                                   WHERE {pk} IS NOT NULL)
GROUP BY id, {c}""" for c, parent, pk in (("credit_card_id", "credit_cards", "id"),
                                           ("company_id", "companies", "company_id"),
                                           ("user_id", "users", "id")))

DOMAIN_RULE_VIOLATIONS_SQL = " UNION ALL ".join(
    [f"""SELECT '{t}' AS table_name, {first}::VARCHAR AS row_key, '{c}' AS column_name,
       'length' AS rule, count(*)::BIGINT AS n_rows
FROM {t} WHERE length({c}) > {n} GROUP BY 2"""
     for t, limits in LENGTH_LIMITS.items()
     for first in [{"companies": "company_id"}.get(t, "id")]
     for c, n in limits.items()]
    + ["""SELECT 'card_status_log', id::VARCHAR, 'card_status', 'enum', count(*)::BIGINT
FROM card_status_log WHERE card_status IS NULL OR card_status NOT IN ('Active', 'Inactive')
GROUP BY 2"""])


def quarantine_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rows each load step would quarantine, per table and reason, without writing.

    A quick health view of a raw delivery before running the loads: repeated
    or conflicting versions of payments, users and products, unknown
    references, unreadable prices.
    """
    _, payments = inputs.payments_with_quarantine(spark, folder, resolve_once=True)
    _, users = loading.resolve_users(read_raw(spark, folder, "users"))
    _, products = loading.resolve_products(read_raw(spark, folder, "products"))
    return (union_all([payments, users, products])
            .withColumn("reason", F.explode(F.split("reason", "; ")))
            .groupBy("table_name", "reason").agg(F.count(F.lit(1)).alias("n_rows")))


def quarantine_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected payment rows per day of arrival and reason, to spot a bad delivery.

    Counts what ``load_payments`` puts aside; equal rows count once.  A row with
    several unknown references counts under each of them.
    """
    raw = read_raw(spark, folder, "payments")
    latest = materialize(loading.resolve_payment_versions(
        raw, ["credit_card_id", "company_id", "user_id"]))
    conflicts = (raw.join(latest.where("NOT _settled").select("id", "_latest"), "id")
                 .where(micros_since_epoch("received_at") == F.col("_latest")).distinct()
                 .select(F.to_date("received_at").alias("day"),
                         F.lit("conflicting versions").alias("reason")))
    unknown, _ = loading.check_payment_references(
        latest.where("_settled"), inputs.loaded_cards(spark, folder).select("id"),
        inputs.loaded_companies(spark, folder).select("company_id"),
        inputs.loaded_users(spark, folder).select("id"), keep_bad=True)
    day = F.date_from_unix_date(F.floor(F.col("_latest") / 86_400_000_000).cast("int"))
    return (conflicts.unionByName(unknown.select(
        day.alias("day"), F.explode(F.split("_reason", "; ")).alias("reason")))
        .groupBy("day", "reason").agg(F.count(F.lit(1)).alias("n_rows")))


QUARANTINE_BY_DAY_SQL = inputs.LOADED_TABLES_SQL + """,
latest AS (
  SELECT DISTINCT p.* FROM payments p
  JOIN (SELECT id, max(received_at) AS received_at FROM payments GROUP BY id) l
    ON p.id = l.id AND p.received_at = l.received_at),
judged AS (SELECT *, count(*) OVER (PARTITION BY id) > 1 AS conflicting FROM latest),
rejected AS (
  SELECT received_at, 'conflicting versions' AS reason FROM judged WHERE conflicting
  UNION ALL SELECT received_at, 'unknown credit_card_id' FROM judged
  WHERE NOT conflicting AND credit_card_id NOT IN (SELECT id FROM loaded_cards)
  UNION ALL SELECT received_at, 'unknown company_id' FROM judged
  WHERE NOT conflicting AND company_id NOT IN (SELECT company_id FROM loaded_companies)
  UNION ALL SELECT received_at, 'unknown user_id' FROM judged
  WHERE NOT conflicting AND user_id NOT IN (SELECT id FROM loaded_users))
SELECT received_at::DATE AS day, reason, count(*)::BIGINT AS n_rows FROM rejected GROUP BY 1, 2
"""
