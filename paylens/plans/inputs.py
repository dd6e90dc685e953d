"""Loaded tables and current payments, built lazily from a raw source folder.

Every job starts here.  ``current_payments`` is the payment feed after version
resolution and reference checks; "approved" means ``declined`` is false (a NULL
flag is not approved).  Nothing is cached: each job is one lazy plan that
Catalyst optimises end to end, and reports that need one column only read that
column from the scans.

``LOADED_TABLES_SQL`` states the same inputs for DuckDB over views named after
the raw tables; the query SQL constants elsewhere continue it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.operators import loading
from paylens.sources.catalog import qualified, stored
from paylens.sources.raw import read_raw


@dataclass(frozen=True)
class StarTables:
    """Loaded star tables of a catalog database, usable wherever a raw folder is.

    ``load_star_schema`` resolves versions and checks references once; passing
    ``StarTables("sales")`` instead of the raw folder lets every report and
    analysis job read the stored results instead of repeating that work.
    """

    database: str = "sales"

    def table(self, spark: SparkSession, name: str) -> DataFrame:
        return spark.table(qualified(self.database, name))


Source = str | StarTables


def loaded_companies(spark: SparkSession, folder: Source) -> DataFrame:
    if isinstance(folder, StarTables):
        return folder.table(spark, "company")
    return loading.load_companies_rows(read_raw(spark, folder, "companies"))


def loaded_users(spark: SparkSession, folder: Source) -> DataFrame:
    if isinstance(folder, StarTables):
        return folder.table(spark, "user")
    return loading.resolve_users(read_raw(spark, folder, "users"))[0]


def loaded_cards(spark: SparkSession, folder: Source) -> DataFrame:
    if isinstance(folder, StarTables):
        return folder.table(spark, "credit_card")
    return loading.load_cards_rows(read_raw(spark, folder, "credit_cards"))


def loaded_products(spark: SparkSession, folder: Source) -> DataFrame:
    if isinstance(folder, StarTables):
        return folder.table(spark, "product")
    return loading.resolve_products(read_raw(spark, folder, "products"))[0]


def payments_with_quarantine(spark: SparkSession, folder: Source,
                             resolve_once: bool = False) -> tuple[DataFrame, DataFrame]:
    """Current payments and every payment row rejected on the way.

    With ``resolve_once`` the per-id version resolution is written once to the
    checkpoint folder, for callers that consume both results.
    """
    if isinstance(folder, StarTables):
        return (folder.table(spark, "transaction"),
                spark.table(qualified(f"{folder.database}_quarantine", "transaction")))
    raw = read_raw(spark, folder, "payments")
    known = (loaded_cards(spark, folder).select("id"),
             loaded_companies(spark, folder).select("company_id"),
             loaded_users(spark, folder).select("id"))
    if resolve_once:
        return loading.judge_resolved_payments(
            raw, stored(loading.resolve_payment_versions(raw)), *known)
    return loading.current_payments_of(raw, *known)


def current_payments(spark: SparkSession, folder: Source, columns: list[str] | None = None
                     ) -> DataFrame:
    """Current payments, with ``id`` and the named ``columns`` only where these are given.

    Naming the columns keeps the others out of the shuffle that resolves versions.
    """
    if columns is None:
        return payments_with_quarantine(spark, folder)[0]
    if isinstance(folder, StarTables):
        return folder.table(spark, "transaction").select("id", *columns)
    raw = read_raw(spark, folder, "payments")
    return loading.current_payments_of(
        raw,
        loaded_cards(spark, folder).select("id"),
        loaded_companies(spark, folder).select("company_id"),
        loaded_users(spark, folder).select("id"),
        loading.resolve_payment_versions(raw, columns),
    )[0]


def approved(payments: DataFrame) -> DataFrame:
    """Approved payments: ``declined`` is false; NULL is not approved."""
    return payments.filter(F.col("declined") == F.lit(False))


def approved_payments(spark: SparkSession, folder: Source, *columns: str) -> DataFrame:
    """``id``, ``columns`` and ``declined`` of the approved current payments."""
    return approved(current_payments(spark, folder, [*columns, "declined"]))


# DuckDB statement of the loaded tables and current payments.  Ends inside a
# WITH clause so a query can append ", name AS (...)" or a final SELECT.
LOADED_TABLES_SQL = r"""
WITH
loaded_companies AS (
  SELECT company_id, company_name, phone, email,
         nullif(array_to_string(list_transform(
             string_split(lower(regexp_replace(country, '^\s+|\s+$', '', 'g')), ' '),
             lambda w: upper(left(w, 1)) || substr(w, 2)), ' '), '') AS country,
         website
  FROM companies),
user_ranked AS (
  SELECT *, CASE source_file WHEN 'users_usa' THEN 1 WHEN 'users_uk' THEN 2
                             WHEN 'users_ca' THEN 3 ELSE 4 END AS file_rank
  FROM users),
user_first_rows AS (
  SELECT DISTINCT r.id, name, surname, phone, email, birth_date, country, city,
         postal_code, address
  FROM user_ranked r
  JOIN (SELECT id, min(file_rank) AS file_rank FROM user_ranked GROUP BY id) f
    ON r.id = f.id AND r.file_rank = f.file_rank),
loaded_users AS (
  SELECT * FROM user_first_rows
  WHERE id IN (SELECT id FROM user_first_rows GROUP BY id HAVING count(*) = 1)),
loaded_cards AS (SELECT DISTINCT * FROM credit_cards),
payment_latest_rows AS (
  SELECT DISTINCT p.id, credit_card_id, company_id, user_id, lat, longitude,
         "timestamp", amount, declined, product_ids
  FROM payments p
  JOIN (SELECT id, max(received_at) AS received_at FROM payments GROUP BY id) l
    ON p.id = l.id AND p.received_at = l.received_at),
current_payments AS (
  SELECT * FROM payment_latest_rows
  WHERE id IN (SELECT id FROM payment_latest_rows GROUP BY id HAVING count(*) = 1)
    AND (credit_card_id IS NULL OR credit_card_id IN (SELECT id FROM loaded_cards))
    AND (company_id IS NULL OR company_id IN (SELECT company_id FROM loaded_companies))
    AND (user_id IS NULL OR user_id IN (SELECT id FROM loaded_users))),
approved_payments AS (SELECT * FROM current_payments WHERE declined = false)
"""

# Continues LOADED_TABLES_SQL with the loaded products and the bridge.
PRODUCTS_AND_BRIDGE_SQL = r""",
product_versions AS (SELECT DISTINCT * FROM products),
product_prices AS (
  SELECT *, regexp_replace(replace(price, '$', ''), '^\s+|\s+$', '', 'g') AS price_text
  FROM product_versions
  WHERE id IN (SELECT id FROM product_versions GROUP BY id HAVING count(*) = 1)),
loaded_products AS (
  SELECT id, product_name,
         CASE WHEN regexp_full_match(price_text, '[+-]?[0-9]+(\.[0-9]+)?')
              THEN TRY_CAST(price_text AS DECIMAL(10,2)) END AS price,
         colour, TRY_CAST(weight AS DECIMAL(6,2)) AS weight, warehouse_id,
         'USD' AS currency
  FROM product_prices),
bridge AS (
  SELECT DISTINCT i.id AS transaction_id, lp.id AS product_id
  FROM (SELECT id, unnest(string_split(replace(product_ids, ' ', ''), ',')) AS item
        FROM current_payments WHERE product_ids IS NOT NULL) i
  JOIN loaded_products lp ON i.item = lp.id::VARCHAR)
"""
