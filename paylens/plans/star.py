"""Load jobs: raw files into the tables of database ``sales``.

Each ``load_*`` job writes its table (replacing an earlier run), writes its
rejected rows to database ``<database>_quarantine`` under the same name, and
returns the written table.  ``load_star_schema`` runs them in dependency order
and reads later steps from the tables already written, so the fact table is
checked against stored dimensions and nothing upstream is recomputed.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.operators import cards as card_ops
from paylens.operators import loading
from paylens.operators.bridge import payment_products
from paylens.plans import inputs
from paylens.sources import catalog
from paylens.sources.raw import read_raw

DATABASE = "sales"
STAR_TABLES = ("company", "user", "credit_card", "product", "transaction",
               "transaction_product", "credit_card_status")
HISTORY = "credit_card_status_history"
DEFAULT_AS_OF = _dt.datetime(2025, 1, 1)
#: Takes up the rows written by qualified table name, where a caller asks for them.
Counts = dict[str, int] | None


def _write(df: DataFrame, table: str, database: str, counts: Counts = None) -> DataFrame:
    return catalog.save_table(df, database, table, counts=counts)


def _quarantine(df: DataFrame, table: str, database: str, counts: Counts = None) -> DataFrame:
    return catalog.save_table(df, f"{database}_quarantine", table, counts=counts)


def load_companies(spark: SparkSession, folder: str, database: str = DATABASE,
                   counts: Counts = None) -> DataFrame:
    """Write table ``company`` with tidied country text."""
    return _write(inputs.loaded_companies(spark, folder), "company", database, counts)


def load_users(spark: SparkSession, folder: str, database: str = DATABASE,
               counts: Counts = None) -> DataFrame:
    """Write table ``user``: one row per id from the three regional files."""
    kept, rejected = loading.resolve_users(read_raw(spark, folder, "users"))
    _quarantine(rejected, "user", database, counts)
    return _write(kept, "user", database, counts)


def load_credit_cards(spark: SparkSession, folder: str, database: str = DATABASE,
                      counts: Counts = None) -> DataFrame:
    """Write table ``credit_card``: one row per card id."""
    return _write(inputs.loaded_cards(spark, folder), "credit_card", database, counts)


def load_products(spark: SparkSession, folder: str, database: str = DATABASE,
                  counts: Counts = None) -> DataFrame:
    """Write table ``product`` with decimal prices and the currency."""
    kept, rejected = loading.resolve_products(read_raw(spark, folder, "products"))
    _quarantine(rejected, "product", database, counts)
    return _write(kept, "product", database, counts)


def _load_transactions(spark: SparkSession, folder: str, database: str,
                       card_ids: DataFrame, company_ids: DataFrame, user_ids: DataFrame,
                       counts: Counts = None) -> DataFrame:
    raw = read_raw(spark, folder, "payments")
    # Both the table and its quarantine come from one per-id resolution.
    resolved = catalog.stored(loading.resolve_payment_versions(raw))
    kept, rejected = loading.judge_resolved_payments(raw, resolved, card_ids, company_ids,
                                                     user_ids)
    _quarantine(rejected, "transaction", database, counts)
    return _write(kept, "transaction", database, counts)


def load_payments(spark: SparkSession, folder: str, database: str = DATABASE) -> DataFrame:
    """Write table ``transaction``: latest version per id, references checked."""
    return _load_transactions(
        spark, folder, database,
        inputs.loaded_cards(spark, folder).select("id"),
        inputs.loaded_companies(spark, folder).select("company_id"),
        inputs.loaded_users(spark, folder).select("id"))


def build_payment_products(spark: SparkSession, folder: str, database: str = DATABASE
                           ) -> DataFrame:
    """Write the bridge ``transaction_product`` from each payment's product list."""
    bridge = payment_products(inputs.current_payments(spark, folder),
                              inputs.loaded_products(spark, folder))
    return _write(bridge, "transaction_product", database)


def build_card_status(spark: SparkSession, folder: str, database: str = DATABASE
                      ) -> DataFrame:
    """Write ``credit_card_status``: Inactive at exactly three recent declines."""
    status = card_ops.card_status_exactly(inputs.loaded_cards(spark, folder),
                                          inputs.current_payments(spark, folder))
    return _write(status, "credit_card_status", database)


def _histories(spark: SparkSession, database: str) -> dict[str, str]:
    """Where the status history of each source lies; ``""`` is the source the table shows now."""
    if not catalog.table_exists(spark, database, HISTORY):
        return {}
    rows = spark.sql(f"SHOW TBLPROPERTIES {catalog.qualified(database, HISTORY)}").collect()
    return {r.key.removeprefix("history of "): r.value for r in rows if r.key.startswith("history of ")}


def _stored_history(spark: SparkSession, folder: str, database: str) -> DataFrame:
    """The status history kept for ``folder``; before any was, its ``card_status_log``."""
    known = _histories(spark, database)
    if known.get("") == folder:
        return spark.table(catalog.qualified(database, HISTORY))
    if folder in known:
        return spark.read.schema(catalog.STAR_TABLE_DDL[HISTORY]).parquet(known[folder])
    return read_raw(spark, folder, "card_status_log")


def _show_history(spark: SparkSession, folder: str, database: str, rows: DataFrame | None = None
                  ) -> None:
    """Let table ``credit_card_status_history`` hold ``rows``, or else what is stored for ``folder``."""
    known = _histories(spark, database)
    name = catalog.qualified(database, HISTORY)
    if rows is None and folder in known:
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{known[folder]}'")
    else:
        _write(rows if rows is not None else read_raw(spark, folder, "card_status_log"), HISTORY, database)
        known[folder] = next(r.data_type for r in spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()
                             if r.col_name == "Location")
    known[""] = folder
    pairs = ", ".join(f"'history of {k}' = '{v}'" for k, v in known.items())
    spark.sql(f"ALTER TABLE {name} SET TBLPROPERTIES ({pairs})")


def append_card_status_snapshot(spark: SparkSession, folder: str,
                                as_of: _dt.datetime = DEFAULT_AS_OF,
                                database: str = DATABASE) -> DataFrame:
    """Append a dated snapshot to the stored history and return the whole history.

    Every source folder has a history of its own, first filled from its
    ``card_status_log``; table ``credit_card_status_history`` shows that of the
    last run's folder.  Stored rows never change, and new ids continue after the
    stored maximum, so every run adds one more snapshot.
    """
    _show_history(spark, folder, database)
    history = _stored_history(spark, folder, database)
    snapshot = card_ops.status_snapshot(inputs.current_payments(spark, folder), history, as_of)
    return spark.table(catalog.append_table(snapshot, database, HISTORY))


def load_star_schema(spark: SparkSession, folder: str, database: str = DATABASE
                     ) -> DataFrame:
    """Build all seven star tables; one row per table with rows written and rejected.

    The database and the tables are first created with their declared types
    if absent; each step then replaces its table, so a rerun gives the same
    tables.  Rows are counted as they are written.
    """
    catalog.create_tables(spark, database, {t: catalog.STAR_TABLE_DDL[t] for t in STAR_TABLES})
    counts: dict[str, int] = {}
    company = load_companies(spark, folder, database, counts)
    user = load_users(spark, folder, database, counts)
    card = load_credit_cards(spark, folder, database, counts)
    product = load_products(spark, folder, database, counts)
    tx = _load_transactions(
        spark, folder, database, card.select("id"), company.select("company_id"),
        user.select("id"), counts)
    _write(payment_products(tx, product), "transaction_product", database, counts)
    _write(card_ops.card_status_exactly(card, tx), "credit_card_status", database, counts)
    rows = ", ".join(f"('{t}', {counts[catalog.qualified(database, t)]}L, "
                     f"{counts.get(catalog.qualified(f'{database}_quarantine', t), 0)}L)"
                     for t in STAR_TABLES)
    return spark.sql(f"SELECT * FROM VALUES {rows} AS t(table_name, rows_written, rows_rejected)")


def table_inventory(spark: SparkSession, folder: str, database: str = DATABASE
                    ) -> DataFrame:
    """Load the star schema, then list every table of the database with its row count."""
    load_star_schema(spark, folder, database)
    return catalog.table_inventory(spark, database)


def remove_idle_companies(spark: SparkSession, folder: str, database: str = DATABASE
                          ) -> DataFrame:
    """Take companies without approved payments out of table ``company`` and list them.

    A company that any current payment names stays, as the payment would lose it:
    it is listed with its ``blocking_payments`` and ``removed`` false.
    """
    companies = inputs.loaded_companies(spark, folder)
    named = (inputs.current_payments(spark, folder, ["company_id", "declined"])
             .groupBy("company_id").agg(F.count(F.lit(1)).alias("blocking_payments"),
                                        F.count_if(~F.col("declined")).alias("_approved")))
    report = (companies.select("company_id", "company_name").join(named, "company_id", "left")
              .fillna(0, ["blocking_payments", "_approved"]).where("_approved = 0")
              .select("company_id", "company_name", "blocking_payments",
                      (F.col("blocking_payments") == 0).alias("removed")))
    report = _write(report, "company_removals", f"{database}_audit")
    _write(companies.join(report.where("removed"), "company_id", "left_anti")
           .select(companies.columns), "company", database)
    return report


REMOVE_IDLE_COMPANIES_SQL = inputs.LOADED_TABLES_SQL + """
SELECT c.company_id, c.company_name, count(p.id)::BIGINT AS blocking_payments,
       count(p.id) = 0 AS removed
FROM loaded_companies c LEFT JOIN current_payments p ON p.company_id = c.company_id
WHERE c.company_id NOT IN (SELECT company_id FROM approved_payments WHERE company_id IS NOT NULL)
GROUP BY c.company_id, c.company_name
"""


def cascade_delete_cards(spark: SparkSession, folder: str,
                         card_ids: list[str] | None = None,
                         database: str = DATABASE) -> DataFrame:
    """Delete cards and their status rows unless current payments still use them.

    Requested ids default to every loaded card whose holder is unknown.  Writes
    the surviving ``credit_card``, ``credit_card_status_history`` (that of this
    folder) and ``credit_card_status`` tables, and returns one row per requested
    id.  The history of other cards stays.
    """
    cards = inputs.loaded_cards(spark, folder)
    # Read twice below (blocking counts, recomputed statuses): written once.
    payments = catalog.materialize(inputs.current_payments(spark, folder).select(
        "id", "credit_card_id", "timestamp", "declined"))
    history = _stored_history(spark, folder, database)
    if card_ids is None:
        requested = cards.filter(F.col("user_id").isNull()).select(
            F.col("id").alias("credit_card_id"))
    else:
        requested = spark.createDataFrame([(c,) for c in card_ids], "credit_card_id string")
    requested = requested.distinct()
    blocking = (payments.join(requested, "credit_card_id", "left_semi")
                .groupBy("credit_card_id").agg(F.count(F.lit(1)).alias("blocking_payments")))
    known = cards.select(F.col("id").alias("credit_card_id"), F.lit(True).alias("_known"))
    status_rows = (history.join(requested, "credit_card_id", "left_semi")
                   .groupBy("credit_card_id").agg(F.count(F.lit(1)).alias("_history_rows")))
    report = (requested.join(blocking, "credit_card_id", "left")
              .join(known, "credit_card_id", "left")
              .join(status_rows, "credit_card_id", "left"))
    blocked = F.coalesce(F.col("blocking_payments"), F.lit(0)) > 0
    deleted = F.coalesce(F.col("_known"), F.lit(False)) & ~blocked
    report = report.select(
        "credit_card_id",
        deleted.alias("deleted"),
        F.coalesce(F.col("blocking_payments"), F.lit(0)).cast("long").alias(
            "blocking_payments"),
        F.when(deleted, F.coalesce(F.col("_history_rows"), F.lit(0))).otherwise(F.lit(0))
        .cast("long").alias("status_rows_removed"))
    report = _write(report, "card_deletions", f"{database}_audit")
    gone = report.filter("deleted").select("credit_card_id")
    kept_cards = cards.join(gone.withColumnRenamed("credit_card_id", "id"), "id", "left_anti")
    _write(kept_cards, "credit_card", database)
    _show_history(spark, folder, database,
                  history.join(gone, "credit_card_id", "left_anti").select(history.columns))
    _write(card_ops.card_status_exactly(kept_cards, payments), "credit_card_status", database)
    return report


LOAD_COMPANIES_SQL = inputs.LOADED_TABLES_SQL + "SELECT * FROM loaded_companies"
LOAD_USERS_SQL = inputs.LOADED_TABLES_SQL + "SELECT * FROM loaded_users"
LOAD_CREDIT_CARDS_SQL = inputs.LOADED_TABLES_SQL + "SELECT * FROM loaded_cards"
LOAD_PRODUCTS_SQL = (inputs.LOADED_TABLES_SQL + inputs.PRODUCTS_AND_BRIDGE_SQL
                     + "SELECT * FROM loaded_products")
LOAD_PAYMENTS_SQL = inputs.LOADED_TABLES_SQL + "SELECT * FROM current_payments"
BUILD_PAYMENT_PRODUCTS_SQL = (inputs.LOADED_TABLES_SQL + inputs.PRODUCTS_AND_BRIDGE_SQL
                              + "SELECT * FROM bridge")

_RECENT_DECLINES_SQL = """,
ranked AS (
  SELECT credit_card_id, declined,
         rank() OVER (PARTITION BY credit_card_id ORDER BY "timestamp" DESC NULLS LAST) AS r
  FROM current_payments WHERE credit_card_id IS NOT NULL),
declines AS (
  SELECT credit_card_id, count(*) FILTER (WHERE declined) AS d
  FROM ranked WHERE r <= 3 GROUP BY credit_card_id)
"""

BUILD_CARD_STATUS_SQL = inputs.LOADED_TABLES_SQL + _RECENT_DECLINES_SQL + """
SELECT c.id AS credit_card_id,
       CASE WHEN d.d = 3 THEN 'Inactive' ELSE 'Active' END AS card_status
FROM loaded_cards c LEFT JOIN declines d ON c.id = d.credit_card_id
"""

APPEND_CARD_STATUS_SNAPSHOT_SQL = inputs.LOADED_TABLES_SQL + _RECENT_DECLINES_SQL + """
SELECT id, credit_card_id, card_status, created_at FROM card_status_log
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM card_status_log)
         + row_number() OVER (ORDER BY credit_card_id),
       credit_card_id, CASE WHEN d >= 3 THEN 'Inactive' ELSE 'Active' END,
       TIMESTAMP '2025-01-01 00:00:00'
FROM declines
"""

CASCADE_DELETE_CARDS_SQL = inputs.LOADED_TABLES_SQL + """,
requested AS (SELECT DISTINCT id AS credit_card_id FROM loaded_cards WHERE user_id IS NULL),
blocking AS (SELECT credit_card_id, count(*) AS n FROM current_payments
             WHERE credit_card_id IN (SELECT credit_card_id FROM requested) GROUP BY 1),
hist AS (SELECT credit_card_id, count(*) AS n FROM card_status_log GROUP BY 1)
SELECT r.credit_card_id, coalesce(b.n, 0) = 0 AS deleted,
       coalesce(b.n, 0)::BIGINT AS blocking_payments,
       (CASE WHEN coalesce(b.n, 0) = 0 THEN coalesce(h.n, 0) ELSE 0 END)::BIGINT
         AS status_rows_removed
FROM requested r LEFT JOIN blocking b USING (credit_card_id)
LEFT JOIN hist h USING (credit_card_id)
"""

STAR_COUNTS_SQL = inputs.LOADED_TABLES_SQL + inputs.PRODUCTS_AND_BRIDGE_SQL + """,
conflict_ids AS (SELECT id FROM payment_latest_rows GROUP BY id HAVING count(*) > 1),
latest_time AS (SELECT id, max(received_at) AS t FROM payments GROUP BY id),
counts(table_name, rows_written, rows_rejected) AS (
  SELECT 'company', (SELECT count(*) FROM loaded_companies), 0
  UNION ALL SELECT 'user', (SELECT count(*) FROM loaded_users),
    (SELECT count(*) FROM users u WHERE NOT EXISTS (
       SELECT 1 FROM loaded_users l WHERE l.id = u.id
         AND row(l.name, l.surname, l.phone, l.email, l.birth_date, l.country, l.city,
                 l.postal_code, l.address)
             IS NOT DISTINCT FROM
             row(u.name, u.surname, u.phone, u.email, u.birth_date, u.country, u.city,
                 u.postal_code, u.address)))
  UNION ALL SELECT 'credit_card', (SELECT count(*) FROM loaded_cards), 0
  UNION ALL SELECT 'product', (SELECT count(*) FROM loaded_products),
    (SELECT count(*) FROM products WHERE id NOT IN (SELECT id FROM loaded_products))
    + (SELECT count(*) FROM product_prices WHERE price IS NOT NULL
       AND NOT regexp_full_match(price_text, '[+-]?[0-9]+(\\.[0-9]+)?'))
  UNION ALL SELECT 'transaction', (SELECT count(*) FROM current_payments),
    (SELECT count(*) FROM payments p JOIN latest_time l ON p.id = l.id
       AND p.received_at = l.t WHERE p.id IN (SELECT id FROM conflict_ids))
    + (SELECT count(*) FROM payment_latest_rows
       WHERE id NOT IN (SELECT id FROM conflict_ids)
         AND id NOT IN (SELECT id FROM current_payments))
  UNION ALL SELECT 'transaction_product', (SELECT count(*) FROM bridge), 0
  UNION ALL SELECT 'credit_card_status', (SELECT count(*) FROM loaded_cards), 0)
"""

LOAD_STAR_SCHEMA_SQL = STAR_COUNTS_SQL + """
SELECT table_name, rows_written::BIGINT AS rows_written,
       rows_rejected::BIGINT AS rows_rejected FROM counts
"""

SEVEN_TABLE_COUNTS_SQL = STAR_COUNTS_SQL + """
SELECT table_name, rows_written::BIGINT AS row_count FROM counts
"""
