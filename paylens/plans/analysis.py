"""Customer-side analysis: ages, payments with their user, baskets and trends.

These jobs feed the charts of the exploratory analysis with the numbers behind
them.  The user's country here is the customer's own (as loaded), unlike the
company country of the SQL reports.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.functions.columns import birth_date_of, completed_years
from paylens.operators import regression
from paylens.operators.bridge import listed_products
from paylens.sources.catalog import materialize
from paylens.plans.inputs import (LOADED_TABLES_SQL, PRODUCTS_AND_BRIDGE_SQL, approved,
                                  current_payments, loaded_products, loaded_users)

DEFAULT_AS_OF = _dt.date(2025, 1, 1)


def users_with_age(users: DataFrame, as_of: _dt.date = DEFAULT_AS_OF,
                   strict: bool = False) -> DataFrame:
    """Add ``age``: completed years at ``as_of``.

    Unreadable, empty or missing birth dates give NULL, or with ``strict``
    fail the job with the offending text.
    """
    born = birth_date_of("birth_date")
    age = completed_years(born, as_of)
    if strict:
        age = F.when(born.isNull(), F.raise_error(F.concat(
            F.lit("unreadable birth date: "), F.coalesce("birth_date", F.lit("NULL"))))
        ).otherwise(age).cast("int")
    return users.withColumn("age", age)


def user_age(spark: SparkSession, folder: str, as_of: _dt.date = DEFAULT_AS_OF,
             strict: bool = False) -> DataFrame:
    """Each loaded user's age in completed years from the text birth date."""
    return users_with_age(loaded_users(spark, folder), as_of, strict).select(
        "id", "birth_date", "age")


USER_AGE_STEP_SQL = r""",
user_age AS (
  SELECT id, birth_date,
         CASE WHEN regexp_full_match(birth_date,
                   '(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) [0-9]{1,2}, [0-9]{4}')
              THEN try_strptime(birth_date, '%b %d, %Y')::DATE END AS b
  FROM loaded_users),
user_age_years AS (
  SELECT id, birth_date,
         (2025 - year(b) - CASE WHEN month(b) > 1 OR (month(b) = 1 AND day(b) > 1)
                                THEN 1 ELSE 0 END)::INTEGER AS age
  FROM user_age),
payments_with_user AS (
  SELECT p.id AS transaction_id, p.user_id, p.amount, p.declined,
         month(p."timestamp")::INTEGER AS month, a.age, u.country
  FROM current_payments p JOIN loaded_users u ON p.user_id = u.id
  JOIN user_age_years a ON a.id = u.id)
"""

USER_AGE_SQL = LOADED_TABLES_SQL + USER_AGE_STEP_SQL + "SELECT * FROM user_age_years"


# What ``with_user`` reads of a payment besides its id.
USER_PAYMENT_COLUMNS = ["user_id", "amount", "declined", "timestamp"]


def with_user(payments: DataFrame, users: DataFrame, as_of: _dt.date = DEFAULT_AS_OF,
              keep: list[str] | None = None) -> DataFrame:
    """Payments joined to their user: age, user country and the payment month."""
    people = users_with_age(users, as_of).select(F.col("id").alias("user_id"), "age",
                                                 "country")
    return payments.join(people, "user_id").select(
        F.col("id").alias("transaction_id"), "user_id", "amount", "declined",
        F.month("timestamp").alias("month"), "age", "country", *(keep or []))


def payments_with_user(spark: SparkSession, folder: str) -> DataFrame:
    """Every current payment of a loaded user, with age, country and month."""
    return with_user(current_payments(spark, folder, USER_PAYMENT_COLUMNS),
                     loaded_users(spark, folder))


PAYMENTS_WITH_USER_SQL = LOADED_TABLES_SQL + USER_AGE_STEP_SQL + "SELECT * FROM payments_with_user"


def line_items(spark: SparkSession, folder: str) -> DataFrame:
    """Approved payments with user data, one row per distinct product bought."""
    products = loaded_products(spark, folder)
    payments = current_payments(spark, folder, [*USER_PAYMENT_COLUMNS, "product_ids"])
    pwu = approved(with_user(payments, loaded_users(spark, folder), keep=["product_ids"]))
    items = listed_products(pwu, products, id_col="transaction_id",
                            keep=["user_id", "amount", "age", "country"])
    prices = products.select(F.col("id").alias("product_id"), "price")
    return (items.join(prices, "product_id", "left")
            .select("transaction_id", "user_id", "amount", "age", "country", "product_id",
                    "price"))


def payment_line_items(spark: SparkSession, folder: str) -> DataFrame:
    return line_items(spark, folder)


LINE_ITEMS_STEP_SQL = """,
line_items AS (
  SELECT w.transaction_id, w.user_id, w.amount, w.age, w.country, b.product_id, lp.price
  FROM payments_with_user w JOIN bridge b ON w.transaction_id = b.transaction_id
  LEFT JOIN loaded_products lp ON lp.id = b.product_id
  WHERE w.declined = false)
"""

PAYMENT_LINE_ITEMS_SQL = (LOADED_TABLES_SQL + PRODUCTS_AND_BRIDGE_SQL + USER_AGE_STEP_SQL
                          + LINE_ITEMS_STEP_SQL + "SELECT * FROM line_items")


def basket_price(spark: SparkSession, folder: str) -> DataFrame:
    """Each approved payment's amount with the mean price of its priced products."""
    return (line_items(spark, folder).filter(F.col("price").isNotNull())
            .groupBy("transaction_id", "amount")
            .agg(F.avg(F.col("price").cast("double")).alias("price")))


BASKET_PRICE_SQL = (LOADED_TABLES_SQL + PRODUCTS_AND_BRIDGE_SQL + USER_AGE_STEP_SQL
                    + LINE_ITEMS_STEP_SQL + """
SELECT transaction_id, amount, avg(price::DOUBLE) AS price FROM line_items
WHERE price IS NOT NULL GROUP BY transaction_id, amount
""")


def approved_with_user(spark: SparkSession, folder: str) -> DataFrame:
    return approved(payments_with_user(spark, folder))


def mean_amount_by_age(pwu: DataFrame) -> DataFrame:
    """``age, amount``: mean approved amount (double) per non-null age."""
    return (pwu.filter(F.col("age").isNotNull() & F.col("amount").isNotNull())
            .groupBy("age").agg(F.avg(F.col("amount").cast("double")).alias("amount")))


def avg_amount_by_age(spark: SparkSession, folder: str) -> DataFrame:
    """Mean approved payment amount per user age."""
    return mean_amount_by_age(approved_with_user(spark, folder))


AGE_MEANS_STEP_SQL = """,
age_means AS (
  SELECT age, avg(amount::DOUBLE) AS amount FROM payments_with_user
  WHERE declined = false AND age IS NOT NULL AND amount IS NOT NULL GROUP BY age)
"""

AVG_AMOUNT_BY_AGE_SQL = (LOADED_TABLES_SQL + USER_AGE_STEP_SQL + AGE_MEANS_STEP_SQL
                         + "SELECT * FROM age_means")


def approval_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per user country: payments with a known outcome, declined and approved."""
    pwu = payments_with_user(spark, folder).filter(F.col("country").isNotNull())
    return (pwu.groupBy("country")
            .agg(F.count("declined").alias("total"),
                 F.count_if(F.col("declined")).cast("long").alias("declined"))
            .withColumn("approved", F.col("total") - F.col("declined")))


APPROVAL_SUMMARY_SQL = LOADED_TABLES_SQL + USER_AGE_STEP_SQL + """
SELECT country, count(declined)::BIGINT AS total,
       count(*) FILTER (WHERE declined)::BIGINT AS declined,
       (count(declined) - count(*) FILTER (WHERE declined))::BIGINT AS approved
FROM payments_with_user WHERE country IS NOT NULL GROUP BY country
"""


def monthly_sales_pivot(spark: SparkSession, folder: str) -> DataFrame:
    """Approved sales per user country and month of year (years pooled), m1 … m12."""
    pwu = (approved_with_user(spark, folder)
           .filter(F.col("country").isNotNull() & F.col("month").isNotNull()))
    wide = pwu.groupBy("country").pivot("month", list(range(1, 13))).agg(F.sum("amount"))
    return wide.select("country", *[F.col(str(m)).alias(f"m{m}") for m in range(1, 13)])


MONTHLY_SALES_PIVOT_SQL = LOADED_TABLES_SQL + USER_AGE_STEP_SQL + """
SELECT country, """ + ", ".join(
    f"sum(amount) FILTER (WHERE month = {m})::DECIMAL(20,2) AS m{m}" for m in range(1, 13)) + """
FROM payments_with_user
WHERE declined = false AND country IS NOT NULL AND month IS NOT NULL GROUP BY country
"""


def monthly_average_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Mean approved amount per payment and per paying user, by user country and month.

    Months of all years are pooled, as in ``monthly_sales_pivot``; a user who paid in
    the same month of two years counts once.  Unlike totals, the means compare
    countries with different numbers of users.
    """
    per_user = (approved_with_user(spark, folder)
                .where("country IS NOT NULL AND month IS NOT NULL AND amount IS NOT NULL")
                .groupBy("country", "month", "user_id")
                .agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("total")))
    total = F.sum("total").cast("double")
    return per_user.groupBy("country", "month").agg(
        F.sum("n").alias("n_payments"), F.count(F.lit(1)).alias("n_users"),
        (total / F.sum("n")).alias("avg_per_payment"),
        (total / F.count(F.lit(1))).alias("avg_per_user"))


MONTHLY_AVERAGE_BY_COUNTRY_SQL = LOADED_TABLES_SQL + USER_AGE_STEP_SQL + """
SELECT country, month, count(*)::BIGINT AS n_payments, count(DISTINCT user_id)::BIGINT AS n_users,
       sum(amount)::DOUBLE / count(*) AS avg_per_payment,
       sum(amount)::DOUBLE / count(DISTINCT user_id) AS avg_per_user
FROM payments_with_user
WHERE declined = false AND country IS NOT NULL AND month IS NOT NULL AND amount IS NOT NULL
GROUP BY country, month
"""


def age_amount_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Least-squares line of the per-age mean amount against age (points unweighted)."""
    return regression.line_fit(avg_amount_by_age(spark, folder), "age", "amount")


def age_points(spark: SparkSession, folder: str) -> DataFrame:
    """The per-age means, written once for jobs that pass over them several times."""
    return materialize(avg_amount_by_age(spark, folder))


AGE_AMOUNT_TREND_SQL = LOADED_TABLES_SQL + USER_AGE_STEP_SQL + AGE_MEANS_STEP_SQL + """
SELECT count(*)::BIGINT AS n, regr_slope(amount, age) AS slope,
       regr_intercept(amount, age) AS intercept
FROM age_means
"""


def age_amount_band(spark: SparkSession, folder: str) -> DataFrame:
    """Fitted age trend with a 95% robust band on 100 evenly spaced ages."""
    return regression.line_band(age_points(spark, folder), "age", "amount")


AGE_AMOUNT_BAND_SQL = LOADED_TABLES_SQL + USER_AGE_STEP_SQL + AGE_MEANS_STEP_SQL + """,
fit AS (
  SELECT count(*) AS n, regr_slope(amount, age) AS b, regr_intercept(amount, age) AS a,
         avg(age) AS xbar, regr_sxx(amount, age) AS sxx,
         min(age) AS lo, max(age) AS hi
  FROM age_means),
grid AS (
  SELECT i::INTEGER AS i, lo + i * (hi - lo) / 99.0 AS x, a, b, xbar, sxx, n
  FROM fit, range(100) t(i) WHERE b IS NOT NULL),
terms AS (
  SELECT g.i, g.x, g.a + g.b * g.x AS fit,
         sqrt(sum(power(m.amount - (g.a + g.b * m.age), 2)
                  * power(1.0 / g.n + (g.x - g.xbar) * (m.age - g.xbar) / g.sxx, 2))) AS se
  FROM grid g, age_means m GROUP BY g.i, g.x, g.a, g.b)
SELECT i, x, fit, fit - 1.959964 * se AS lo, fit + 1.959964 * se AS hi FROM terms
"""
