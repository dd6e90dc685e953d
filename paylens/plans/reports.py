"""Business reports over the star schema: companies, countries, users, cards, days.

Each job takes a Spark session and the raw source folder, builds the loaded
tables lazily (``paylens.plans.inputs``) and returns one DataFrame.  Filters on
approved payments sit right after version resolution; aggregations combine
map-side before their shuffle; dimension joins are left to adaptive execution,
which broadcasts a side only after measuring it.  Every job has a DuckDB twin
(``*_SQL``) that states the same result independently, for the tests.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paylens.functions.columns import round_mean_2, same_text_ci_ai
from paylens.operators import cards as card_ops
from paylens.operators.bridge import payment_products
from paylens.plans.inputs import (LOADED_TABLES_SQL, PRODUCTS_AND_BRIDGE_SQL, approved,
                                  approved_payments, current_payments, loaded_cards,
                                  loaded_companies, loaded_products, loaded_users)
from paylens.sources.catalog import materialize
from paylens.sources.raw import read_raw

DEFAULT_COMPANY_NAME = "Örnvik Dalsel Lárin GmbH"
PAYMENT_OUTPUT = ["id", "credit_card_id", "company_id", "user_id", "lat", "longitude",
                  "timestamp", "amount", "declined", "product_ids"]


def avg_sales_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Mean approved amount per company country, half up to 2 places."""
    pays = approved_payments(spark, folder, "company_id", "amount").select("company_id", "amount")
    return (pays.join(loaded_companies(spark, folder).select("company_id", "country"),
                      "company_id")
            .groupBy("country")
            .agg(round_mean_2(F.avg("amount")).alias("avg_sales")))


AVG_SALES_BY_COUNTRY_SQL = LOADED_TABLES_SQL + """
SELECT c.country, round(avg(p.amount)::DECIMAL(18,6), 2)::DECIMAL(11,2) AS avg_sales
FROM approved_payments p JOIN loaded_companies c ON p.company_id = c.company_id
GROUP BY c.country
"""


def _companies_with_approved(spark: SparkSession, folder: str) -> DataFrame:
    # Distinct first: a busy company would otherwise fill one task of the join.
    pays = approved_payments(spark, folder, "company_id").select("company_id").distinct()
    return loaded_companies(spark, folder).join(pays, "company_id", "left_semi")


def purchasing_countries(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct company countries with at least one approved payment."""
    return _companies_with_approved(spark, folder).select("country").distinct()


PURCHASING_COUNTRIES_SQL = LOADED_TABLES_SQL + """
SELECT DISTINCT country FROM loaded_companies
WHERE company_id IN (SELECT company_id FROM approved_payments)
"""


def purchasing_country_count(spark: SparkSession, folder: str) -> DataFrame:
    """Exact number of distinct non-null countries with an approved payment."""
    return _companies_with_approved(spark, folder).agg(
        F.count_distinct("country").alias("purchase_country_count"))


PURCHASING_COUNTRY_COUNT_SQL = LOADED_TABLES_SQL + """
SELECT count(DISTINCT country)::BIGINT AS purchase_country_count FROM loaded_companies
WHERE company_id IN (SELECT company_id FROM approved_payments)
"""


def country_pattern_search(spark: SparkSession, folder: str, fragment: str = "GER"
                           ) -> DataFrame:
    """Distinct country spellings containing ``fragment``, case ignored, accents kept."""
    countries = loaded_companies(spark, folder).select("country")
    return (countries.filter(F.lower("country").contains(fragment.lower()))
            .distinct())


COUNTRY_PATTERN_SEARCH_SQL = LOADED_TABLES_SQL + """
SELECT DISTINCT country FROM loaded_companies
WHERE contains(lower(country), lower('GER'))
"""


def top_companies(spark: SparkSession, folder: str, k: int = 1) -> DataFrame:
    """The ``k`` companies with the highest mean approved amount (ties: smaller id)."""
    pays = (approved_payments(spark, folder, "company_id", "amount")
            .filter(F.col("company_id").isNotNull() & F.col("amount").isNotNull()))
    means = pays.groupBy("company_id").agg(F.avg("amount").alias("average_sales"))
    return (means.join(loaded_companies(spark, folder).select("company_id", "company_name"),
                       "company_id", "left")
            .orderBy(F.col("average_sales").desc(), F.col("company_id").asc())
            .limit(k)
            .select("company_id", "company_name", "average_sales"))


TOP_COMPANIES_SQL = LOADED_TABLES_SQL + """
SELECT p.company_id, c.company_name,
       avg(p.amount)::DECIMAL(14,6) AS average_sales
FROM approved_payments p LEFT JOIN loaded_companies c ON p.company_id = c.company_id
WHERE p.company_id IS NOT NULL AND p.amount IS NOT NULL
GROUP BY p.company_id, c.company_name
ORDER BY average_sales DESC, p.company_id ASC
LIMIT 1
"""


def payments_in_country(spark: SparkSession, folder: str, country: str = "Germany"
                        ) -> DataFrame:
    """Approved payments at companies of ``country`` (case and accents ignored)."""
    companies = loaded_companies(spark, folder).filter(same_text_ci_ai("country", country))
    return (approved(current_payments(spark, folder))
            .join(companies.select("company_id"), "company_id", "left_semi")
            .select(*PAYMENT_OUTPUT))


PAYMENTS_IN_COUNTRY_SQL = LOADED_TABLES_SQL + """
SELECT id, credit_card_id, company_id, user_id, lat, longitude, "timestamp", amount,
       declined, product_ids
FROM approved_payments
WHERE company_id IN (SELECT company_id FROM loaded_companies
                     WHERE lower(strip_accents(country)) = lower(strip_accents('Germany')))
"""


def companies_above_average(spark: SparkSession, folder: str) -> DataFrame:
    """Companies whose approved total exceeds the mean approved payment.

    One sum and count per company is written once; the overall mean follows from these.
    """
    totals = materialize(
        approved_payments(spark, folder, "company_id", "amount").filter(F.col("amount").isNotNull())
        .groupBy("company_id").agg(F.sum("amount").alias("company_transactions_total"),
                                   F.count("amount").alias("_payments")))
    overall = totals.agg(round_mean_2(
        (F.sum("company_transactions_total") / F.sum("_payments")).cast("decimal(14,6)"))).scalar()
    return (totals.withColumn("avg_all_transactions", overall)
            .filter(F.col("company_transactions_total") > F.col("avg_all_transactions"))
            .join(loaded_companies(spark, folder).select("company_id", "company_name"),
                  "company_id", "left")
            .select("company_id", "company_name", "company_transactions_total",
                    "avg_all_transactions"))


COMPANIES_ABOVE_AVERAGE_SQL = LOADED_TABLES_SQL + """,
pays AS (SELECT company_id, amount FROM approved_payments WHERE amount IS NOT NULL),
overall AS (SELECT round(avg(amount)::DECIMAL(18,6), 2)::DECIMAL(11,2) AS a FROM pays),
totals AS (SELECT company_id, sum(amount)::DECIMAL(20,2) AS t FROM pays GROUP BY company_id)
SELECT t.company_id, c.company_name, t.t AS company_transactions_total,
       o.a AS avg_all_transactions
FROM totals t CROSS JOIN overall o LEFT JOIN loaded_companies c ON t.company_id = c.company_id
WHERE t.t > o.a
"""


def idle_companies_not_in(spark: SparkSession, folder: str) -> DataFrame:
    """Company names with no approved payment, with ``NOT IN``'s NULL behaviour.

    ``company_id NOT IN S`` is never true once S holds a NULL, so a single
    NULL company among approved payments empties the result.  Written as an
    anti join plus a scalar NULL flag instead of a null-aware broadcast of S.
    """
    pays = materialize(approved_payments(spark, folder, "company_id")
                       .select("company_id").distinct())
    has_null = pays.agg(F.max(F.col("company_id").isNull().cast("int"))).scalar()
    return (loaded_companies(spark, folder)
            .join(pays, "company_id", "left_anti")
            .filter(F.coalesce(has_null, F.lit(0)) == 0)
            .select("company_name").distinct())


IDLE_COMPANIES_NOT_IN_SQL = LOADED_TABLES_SQL + """
SELECT DISTINCT company_name FROM loaded_companies
WHERE company_id NOT IN (SELECT company_id FROM approved_payments)
"""


def idle_companies(spark: SparkSession, folder: str) -> DataFrame:
    """Company names with no approved payment (``NOT EXISTS``; NULL ids change nothing)."""
    pays = approved_payments(spark, folder, "company_id").select("company_id").distinct()
    return (loaded_companies(spark, folder).join(pays, "company_id", "left_anti")
            .select("company_name").distinct())


IDLE_COMPANIES_SQL = LOADED_TABLES_SQL + """
SELECT DISTINCT company_name FROM loaded_companies c
WHERE NOT EXISTS (SELECT 1 FROM approved_payments p WHERE p.company_id = c.company_id)
"""


def top_sales_days(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """The ``k`` calendar days with the highest approved revenue (ties: earlier day)."""
    pays = (approved_payments(spark, folder, "timestamp", "amount")
            .filter(F.col("timestamp").isNotNull()))
    return (pays.groupBy(F.to_date("timestamp").alias("day"))
            .agg(F.sum("amount").alias("total_sales"))
            .orderBy(F.col("total_sales").desc_nulls_last(), F.col("day").asc())
            .limit(k))


TOP_SALES_DAYS_SQL = LOADED_TABLES_SQL + """
SELECT "timestamp"::DATE AS day, sum(amount)::DECIMAL(20,2) AS total_sales
FROM approved_payments WHERE "timestamp" IS NOT NULL
GROUP BY 1 ORDER BY total_sales DESC NULLS LAST, day ASC LIMIT 5
"""


def match_company_name(spark: SparkSession, folder: str,
                       name: str = "ornvik dalsel larin gmbh", negate: bool = False
                       ) -> DataFrame:
    """Companies whose name equals ``name`` ignoring case and accents (or differs)."""
    companies = loaded_companies(spark, folder)
    same = same_text_ci_ai("company_name", name)
    return companies.filter(~same if negate else same)


MATCH_COMPANY_NAME_SQL = LOADED_TABLES_SQL + """
SELECT * FROM loaded_companies
WHERE lower(strip_accents(company_name)) = lower(strip_accents('ornvik dalsel larin gmbh'))
"""


def _peer_companies(spark: SparkSession, folder: str, name: str) -> DataFrame:
    companies = loaded_companies(spark, folder)
    same = same_text_ci_ai("company_name", name)
    home = companies.filter(same & F.col("country").isNotNull()).select("country").distinct()
    return (companies.filter(F.col("company_name").isNotNull() & ~same)
            .join(home, "country", "left_semi")
            .select("company_id", "country"))


def peer_transactions(spark: SparkSession, folder: str, name: str = DEFAULT_COMPANY_NAME
                      ) -> DataFrame:
    """Payments (declined too) of other companies in the named company's country.

    Current payment ids are unique and a company id has one country, so the
    join yields each ``(country, transaction_id)`` once without a distinct.
    """
    pays = current_payments(spark, folder, ["company_id"])
    return (pays.join(_peer_companies(spark, folder, name), "company_id")
            .select("country", F.col("id").alias("transaction_id")))


_PEERS_SQL = """,
named AS (SELECT DISTINCT country FROM loaded_companies
          WHERE lower(strip_accents(company_name)) = lower(strip_accents('{name}'))
            AND country IS NOT NULL),
peers AS (SELECT company_id, country FROM loaded_companies
          WHERE company_name IS NOT NULL
            AND lower(strip_accents(company_name)) <> lower(strip_accents('{name}'))
            AND country IN (SELECT country FROM named))
"""

PEER_TRANSACTIONS_SQL = LOADED_TABLES_SQL + _PEERS_SQL.format(name=DEFAULT_COMPANY_NAME) + """
SELECT DISTINCT peers.country, p.id AS transaction_id
FROM current_payments p JOIN peers ON p.company_id = peers.company_id
"""


def peer_transaction_ids(spark: SparkSession, folder: str,
                         name: str = DEFAULT_COMPANY_NAME) -> DataFrame:
    """Ids of the peer payments, found with two semi joins instead of a join."""
    peers = _peer_companies(spark, folder, name).select("company_id")
    return (current_payments(spark, folder, ["company_id"])
            .join(peers, "company_id", "left_semi")
            .select(F.col("id").alias("transaction_id")))


PEER_TRANSACTION_IDS_SQL = LOADED_TABLES_SQL + _PEERS_SQL.format(
    name=DEFAULT_COMPANY_NAME) + """
SELECT DISTINCT id AS transaction_id FROM current_payments
WHERE company_id IN (SELECT company_id FROM peers)
"""

DEFAULT_DATES = (_dt.date(2021, 4, 29), _dt.date(2021, 7, 20), _dt.date(2022, 3, 13))


def amounts_on_dates(spark: SparkSession, folder: str, lo: float = 100, hi: float = 200,
                     dates: tuple[_dt.date, ...] = DEFAULT_DATES) -> DataFrame:
    """Approved payments with ``lo <= amount <= hi`` on the given dates, with company."""
    pays = (approved_payments(spark, folder, "company_id", "timestamp", "amount")
            .filter(F.col("amount").between(F.lit(lo), F.lit(hi)))
            .filter(F.to_date("timestamp").isin(list(dates))))
    companies = loaded_companies(spark, folder).select("company_id", "company_name",
                                                       "phone", "country")
    return (pays.join(companies, "company_id")
            .select(F.col("id").alias("transaction_id"), "company_name", "phone", "country",
                    "timestamp", "amount"))


AMOUNTS_ON_DATES_SQL = LOADED_TABLES_SQL + """
SELECT p.id AS transaction_id, c.company_name, c.phone, c.country, p."timestamp", p.amount
FROM approved_payments p JOIN loaded_companies c ON p.company_id = c.company_id
WHERE p.amount BETWEEN 100 AND 200
  AND p."timestamp"::DATE IN (DATE '2021-04-29', DATE '2021-07-20', DATE '2022-03-13')
"""


def company_activity_tier(spark: SparkSession, folder: str, threshold: int = 4,
                          include_idle: bool = False) -> DataFrame:
    """Approved payment count per company, labelled above or not above ``threshold``.

    Companies without approved payments appear, with a count of 0, only on request.
    """
    counts = (approved_payments(spark, folder, "company_id").groupBy("company_id")
              .agg(F.count(F.lit(1)).alias("transactions_number")))
    tier = F.when(F.col("transactions_number") > threshold, F.lit(f"> {threshold}")
                  ).otherwise(F.lit(f"≤ {threshold}"))
    return (loaded_companies(spark, folder).select("company_id", "company_name")
            .join(counts, "company_id", "left" if include_idle else "inner")
            .fillna(0, ["transactions_number"])
            .select("company_id", "company_name", "transactions_number", tier.alias("tier")))


COMPANY_ACTIVITY_TIER_SQL = LOADED_TABLES_SQL + """
SELECT c.company_id, c.company_name, count(*)::BIGINT AS transactions_number,
       CASE WHEN count(*) > 4 THEN '> 4' ELSE '≤ 4' END AS tier
FROM loaded_companies c JOIN approved_payments p ON p.company_id = c.company_id
GROUP BY c.company_id, c.company_name
"""


def company_workload(spark: SparkSession, folder: str, threshold: int = 4) -> DataFrame:
    """Every company with its approved payments, tier and busiest day, to plan capacity.

    Idle companies have a count of 0 and no ``peak_day``.  Of equally busy days the
    earliest counts; payments without a time count in the total only.
    """
    days = (approved_payments(spark, folder, "company_id", "timestamp")
            .groupBy("company_id", F.to_date("timestamp").alias("day"))
            .agg(F.count(F.lit(1)).alias("n")))
    busiest = F.min(F.when(F.col("day").isNotNull(), F.struct((-F.col("n")).alias("n"), "day")))
    work = days.groupBy("company_id").agg(F.sum("n").alias("transactions_number"),
                                          busiest.alias("peak"))
    return (loaded_companies(spark, folder).select("company_id", "company_name")
            .join(work, "company_id", "left").fillna(0, ["transactions_number"])
            .select("company_id", "company_name", "transactions_number",
                    F.when(F.col("transactions_number") > threshold, f"> {threshold}")
                    .otherwise(f"≤ {threshold}").alias("tier"),
                    F.col("peak.day").alias("peak_day"),
                    F.coalesce(-F.col("peak.n"), F.lit(0)).alias("peak_day_transactions")))


COMPANY_WORKLOAD_SQL = LOADED_TABLES_SQL + """,
totals AS (SELECT company_id, count(*) AS n FROM approved_payments GROUP BY company_id),
peaks AS (
  SELECT company_id, "timestamp"::DATE AS day, count(*) AS n FROM approved_payments
  WHERE "timestamp" IS NOT NULL GROUP BY 1, 2
  QUALIFY row_number() OVER (PARTITION BY company_id ORDER BY n DESC, day) = 1)
SELECT c.company_id, c.company_name, coalesce(t.n, 0)::BIGINT AS transactions_number,
       CASE WHEN t.n > 4 THEN '> 4' ELSE '≤ 4' END AS tier, p.day AS peak_day,
       coalesce(p.n, 0)::BIGINT AS peak_day_transactions
FROM loaded_companies c LEFT JOIN totals t ON c.company_id = t.company_id
LEFT JOIN peaks p ON c.company_id = p.company_id
"""


def heavy_user_counts(spark: SparkSession, folder: str, more_than: int = 30) -> DataFrame:
    """Users with more than ``more_than`` payments, declined included."""
    return (current_payments(spark, folder, ["user_id"]).filter(F.col("user_id").isNotNull())
            .groupBy("user_id").agg(F.count(F.lit(1)).alias("transactions_count"))
            .filter(F.col("transactions_count") > more_than))


HEAVY_USER_COUNTS_SQL = LOADED_TABLES_SQL + """
SELECT user_id, count(*)::BIGINT AS transactions_count FROM current_payments
WHERE user_id IS NOT NULL GROUP BY user_id HAVING count(*) > 30
"""


def heavy_user_profiles(spark: SparkSession, folder: str, more_than: int = 30) -> DataFrame:
    """Name and surname of users with more than ``more_than`` payments (an EXISTS)."""
    heavy = heavy_user_counts(spark, folder, more_than).select(F.col("user_id").alias("id"))
    return (loaded_users(spark, folder).join(heavy, "id", "left_semi")
            .select("id", "name", "surname"))


HEAVY_USER_PROFILES_SQL = LOADED_TABLES_SQL + """
SELECT id, name, surname FROM loaded_users u
WHERE EXISTS (SELECT 1 FROM current_payments p WHERE p.user_id = u.id
              GROUP BY p.user_id HAVING count(*) > 30)
"""


def avg_amount_by_card(spark: SparkSession, folder: str, name: str = DEFAULT_COMPANY_NAME
                       ) -> DataFrame:
    """Mean amount per card at the named companies, with the card's IBAN."""
    companies = (loaded_companies(spark, folder)
                 .filter(same_text_ci_ai("company_name", name))
                 .select("company_id", "company_name"))
    cards = loaded_cards(spark, folder).select(F.col("id").alias("credit_card_id"), "iban")
    pays = current_payments(spark, folder, ["company_id", "credit_card_id", "amount"]).drop("id")
    return (pays.join(companies, "company_id").join(cards, "credit_card_id")
            .groupBy("company_id", "credit_card_id", "company_name", "iban")
            .agg(round_mean_2(F.avg("amount")).alias("avg_amount"))
            .select("company_id", "credit_card_id", "company_name", "iban", "avg_amount"))


AVG_AMOUNT_BY_CARD_SQL = LOADED_TABLES_SQL + """
SELECT p.company_id, p.credit_card_id, c.company_name, k.iban,
       round(avg(p.amount)::DECIMAL(18,6), 2)::DECIMAL(11,2) AS avg_amount
FROM current_payments p
JOIN loaded_companies c ON p.company_id = c.company_id
JOIN loaded_cards k ON p.credit_card_id = k.id
WHERE lower(strip_accents(c.company_name)) = lower(strip_accents('Örnvik Dalsel Lárin GmbH'))
GROUP BY 1, 2, 3, 4
"""


def distinct_payment_companies(spark: SparkSession, folder: str) -> DataFrame:
    """Each company id seen in current payments once, with its name."""
    ids = (current_payments(spark, folder, ["company_id"]).select("company_id")
           .filter(F.col("company_id").isNotNull()).distinct())
    return ids.join(loaded_companies(spark, folder).select("company_id", "company_name"),
                    "company_id", "left")


DISTINCT_PAYMENT_COMPANIES_SQL = LOADED_TABLES_SQL + """
SELECT d.company_id, c.company_name
FROM (SELECT DISTINCT company_id FROM current_payments WHERE company_id IS NOT NULL) d
LEFT JOIN loaded_companies c ON d.company_id = c.company_id
"""


def payments_preview(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """The ``n`` current payments with the smallest id: a top-k, not a full sort."""
    return current_payments(spark, folder).orderBy("id").limit(n).select(*PAYMENT_OUTPUT)


PAYMENTS_PREVIEW_SQL = LOADED_TABLES_SQL + """
SELECT id, credit_card_id, company_id, user_id, lat, longitude, "timestamp", amount,
       declined, product_ids
FROM current_payments ORDER BY id LIMIT 10
"""


def companies_per_country(spark: SparkSession, folder: str) -> DataFrame:
    """Number of companies with an approved payment, per non-null company country."""
    return (_companies_with_approved(spark, folder).filter(F.col("country").isNotNull())
            .groupBy("country").agg(F.count(F.lit(1)).alias("num_companies")))


COMPANIES_PER_COUNTRY_SQL = LOADED_TABLES_SQL + """
SELECT country, count(*)::BIGINT AS num_companies FROM loaded_companies
WHERE country IS NOT NULL AND company_id IN (SELECT company_id FROM approved_payments)
GROUP BY country
"""


def latest_payments_per_card(spark: SparkSession, folder: str, n: int = 3) -> DataFrame:
    """Each card's ``n`` most recent payments; ties share a rank, so more can remain."""
    pays = current_payments(spark, folder, ["credit_card_id", "timestamp", "declined"])
    return card_ops.latest_per_card(pays, n).select(
        "id", "credit_card_id", "timestamp", "declined",
        F.col("transaction_rank").cast("int").alias("transaction_rank"))


LATEST_PAYMENTS_PER_CARD_SQL = LOADED_TABLES_SQL + """,
ranked AS (
  SELECT id, credit_card_id, "timestamp", declined,
         (rank() OVER (PARTITION BY credit_card_id ORDER BY "timestamp" DESC NULLS LAST)
           )::INTEGER AS transaction_rank
  FROM current_payments WHERE credit_card_id IS NOT NULL)
SELECT * FROM ranked WHERE transaction_rank <= 3
"""


def _bridge(spark: SparkSession, folder: str) -> DataFrame:
    return payment_products(current_payments(spark, folder, ["product_ids"]),
                            loaded_products(spark, folder))


def product_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Number of distinct payments listing each sold product (declined included)."""
    return _bridge(spark, folder).groupBy("product_id").agg(
        F.count(F.lit(1)).alias("total_sales"))


PRODUCT_SALES_SQL = LOADED_TABLES_SQL + PRODUCTS_AND_BRIDGE_SQL + """
SELECT product_id, count(*)::BIGINT AS total_sales FROM bridge GROUP BY product_id
"""


def product_sales_named(spark: SparkSession, folder: str) -> DataFrame:
    """``product_sales`` with each product's name: aggregate first, then look up."""
    names = loaded_products(spark, folder).select(F.col("id").alias("product_id"),
                                                  "product_name")
    return (product_sales(spark, folder).join(names, "product_id", "left")
            .select("product_id", "product_name", "total_sales"))


PRODUCT_SALES_NAMED_SQL = LOADED_TABLES_SQL + PRODUCTS_AND_BRIDGE_SQL + """
SELECT b.product_id, lp.product_name, count(*)::BIGINT AS total_sales
FROM bridge b LEFT JOIN loaded_products lp ON b.product_id = lp.id
GROUP BY b.product_id, lp.product_name
"""


def active_card_count(spark: SparkSession, folder: str, latest_only: bool = False
                      ) -> DataFrame:
    """``Active`` rows of the stored status history (every snapshot counts)."""
    return card_ops.active_count(read_raw(spark, folder, "card_status_log"), latest_only)


ACTIVE_CARD_COUNT_SQL = """
SELECT count(*) FILTER (WHERE card_status = 'Active')::BIGINT AS active_cards_count
FROM card_status_log
"""


def monthly_company_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Approved revenue and payment count per company and calendar month (years apart)."""
    pays = (approved_payments(spark, folder, "company_id", "timestamp", "amount")
            .filter(F.col("company_id").isNotNull() & F.col("timestamp").isNotNull()))
    return (pays.groupBy("company_id", F.trunc("timestamp", "month").alias("month"))
            .agg(F.count(F.lit(1)).alias("n_payments"), F.sum("amount").alias("total_sales")))


MONTHLY_COMPANY_SALES_SQL = LOADED_TABLES_SQL + """
SELECT company_id, date_trunc('month', "timestamp")::DATE AS month,
       count(*)::BIGINT AS n_payments, sum(amount)::DECIMAL(20,2) AS total_sales
FROM approved_payments WHERE company_id IS NOT NULL AND "timestamp" IS NOT NULL
GROUP BY 1, 2
"""


def card_status_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Cards whose status differs between their two latest history rows.

    Each card keeps only its two newest rows (ties: larger id), which Spark
    cuts per card before the shuffle.
    """
    history = read_raw(spark, folder, "card_status_log")
    newest = Window.partitionBy("credit_card_id").orderBy(F.col("created_at").desc(),
                                                          F.col("id").desc())
    two = history.withColumn("_n", F.row_number().over(newest)).filter(F.col("_n") <= 2)
    pair = two.groupBy("credit_card_id").agg(
        F.max(F.when(F.col("_n") == 2, F.col("card_status"))).alias("previous_status"),
        F.max(F.when(F.col("_n") == 2, F.col("created_at"))).alias("previous_at"),
        F.max(F.when(F.col("_n") == 1, F.col("card_status"))).alias("current_status"),
        F.max(F.when(F.col("_n") == 1, F.col("created_at"))).alias("current_at"))
    return pair.filter(F.col("previous_status").isNotNull()
                       & (F.col("previous_status") != F.col("current_status")))


CARD_STATUS_CHANGES_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY credit_card_id
                               ORDER BY created_at DESC, id DESC) AS n
  FROM card_status_log),
pair AS (
  SELECT credit_card_id,
         max(card_status) FILTER (WHERE n = 2) AS previous_status,
         max(created_at) FILTER (WHERE n = 2) AS previous_at,
         max(card_status) FILTER (WHERE n = 1) AS current_status,
         max(created_at) FILTER (WHERE n = 1) AS current_at
  FROM ranked WHERE n <= 2 GROUP BY credit_card_id)
SELECT * FROM pair WHERE previous_status IS NOT NULL AND previous_status <> current_status
"""
