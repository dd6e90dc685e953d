"""How cards, products and customers behave: misuse, baskets, retention and declines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paylens.functions.columns import micros_since_epoch
from paylens.operators.bridge import payment_products
from paylens.operators.logistic import logistic_fit
from paylens.operators.ordering import with_previous
from paylens.plans.analysis import payments_with_user
from paylens.plans.inputs import (LOADED_TABLES_SQL, PRODUCTS_AND_BRIDGE_SQL, Source, approved_payments,
                                  current_payments, loaded_cards, loaded_products)
from paylens.sources.catalog import materialize

EARTH_RADIUS_KM = 6371.0


def great_circle_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Distance of two places given in degrees, on a sphere (haversine formula)."""
    a, b, c, d = (F.radians(x.cast("double")) for x in (lat1, lon1, lat2, lon2))
    half = (F.pow(F.sin((c - a) / 2), 2) + F.cos(a) * F.cos(c) * F.pow(F.sin((d - b) / 2), 2))
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(half, F.lit(1.0))))


def expiry_date(text: Column) -> Column:
    """``MM/DD/YY`` as a date of this century; null for anything else."""
    iso = F.concat(F.lit("20"), F.substring(text, 7, 2), F.lit("-"), F.substring(text, 1, 2), F.lit("-"),
                   F.substring(text, 4, 2))
    return F.when(text.rlike(r"^[0-9]{2}/[0-9]{2}/[0-9]{2}\z"), iso.try_cast("date"))


def suspicious_payments(spark: SparkSession, folder: Source, kmh: float = 900.0) -> DataFrame:
    """Payments that hint at misuse of a card, one row per payment and reason.

    ``expired card``: paid after the card's last day.  ``other holder``: the payer
    is not the card's holder.  ``impossible travel``: the card was used so far
    from its previous payment that its holder travelled faster than ``kmh``; at
    the same instant, any other place will do.  Declined payments count too.
    """
    payments = materialize(current_payments(
        spark, folder, ["credit_card_id", "user_id", "timestamp", "lat", "longitude"])
        .where("credit_card_id IS NOT NULL"))
    cards = loaded_cards(spark, folder).select(
        F.col("id").alias("credit_card_id"), F.col("user_id").alias("holder"),
        expiry_date(F.col("expiring_date")).alias("expires"))
    of_card = payments.join(cards, "credit_card_id").select(
        F.col("id").alias("transaction_id"), "credit_card_id", F.explode(F.array_compact(F.array(
            F.when(F.to_date("timestamp") > F.col("expires"), F.lit("expired card")),
            F.when(F.col("user_id") != F.col("holder"), F.lit("other holder"))))).alias("reason"))
    placed = with_previous(payments.dropna(subset=["timestamp", "lat", "longitude"]), "credit_card_id",
                           ["timestamp", "id"], ["timestamp", "lat", "longitude"])
    was = F.col("previous")
    hours = (micros_since_epoch("timestamp") - micros_since_epoch("previous.timestamp")) / 3.6e9
    moved = (F.col("lat") != was["lat"]) | (F.col("longitude") != was["longitude"])
    km = great_circle_km(was["lat"], was["longitude"], F.col("lat"), F.col("longitude"))
    too_fast = F.when(hours > 0, km > kmh * hours).otherwise(moved)
    travel = placed.where(was.isNotNull() & too_fast).select(
        F.col("id").alias("transaction_id"), "credit_card_id", F.lit("impossible travel").alias("reason"))
    return of_card.unionByName(travel)


SUSPICIOUS_PAYMENTS_SQL = LOADED_TABLES_SQL + r""",
of_cards AS (
  SELECT p.*, c.user_id AS holder,
         CASE WHEN regexp_full_match(expiring_date, '[0-9]{2}/[0-9]{2}/[0-9]{2}')
              THEN TRY_CAST('20' || substr(expiring_date, 7, 2) || '-' || substr(expiring_date, 1, 2)
                            || '-' || substr(expiring_date, 4, 2) AS DATE) END AS expires
  FROM current_payments p JOIN loaded_cards c ON p.credit_card_id = c.id),
moves AS (
  SELECT id, credit_card_id, lat, longitude, epoch_us("timestamp") / 3.6e9 AS hour,
         lag(lat) OVER w AS lat0, lag(longitude) OVER w AS lon0,
         lag(epoch_us("timestamp")) OVER w / 3.6e9 AS hour0
  FROM of_cards WHERE "timestamp" IS NOT NULL AND lat IS NOT NULL AND longitude IS NOT NULL
  WINDOW w AS (PARTITION BY credit_card_id ORDER BY "timestamp", id)),
speeds AS (
  SELECT *, 2 * 6371 * asin(sqrt(least(1, pow(sin(radians(lat::DOUBLE - lat0::DOUBLE) / 2), 2)
              + cos(radians(lat0::DOUBLE)) * cos(radians(lat::DOUBLE))
              * pow(sin(radians(longitude::DOUBLE - lon0::DOUBLE) / 2), 2)))) AS km
  FROM moves WHERE lat0 IS NOT NULL)
SELECT id AS transaction_id, credit_card_id, 'expired card' AS reason FROM of_cards
WHERE "timestamp"::DATE > expires
UNION ALL
SELECT id, credit_card_id, 'other holder' FROM of_cards WHERE user_id <> holder
UNION ALL
SELECT id, credit_card_id, 'impossible travel' FROM speeds
WHERE CASE WHEN hour > hour0 THEN km > 900 * (hour - hour0)
           ELSE lat <> lat0 OR longitude <> lon0 END
"""


def pairs_in_baskets(bridge: DataFrame) -> DataFrame:
    """``product_a, product_b, together, lift`` of a bridge of payments and products.

    Equal baskets are counted before their pairs are listed, and pairs are added
    up within each task before they are shuffled.  A basket lists a product
    once, so it is never longer than the catalog.
    """
    baskets = materialize(
        bridge.groupBy("transaction_id").agg(F.sort_array(F.collect_set("product_id")).alias("products"))
        .groupBy("products").agg(F.count(F.lit(1)).alias("payments")))
    sold = baskets.select("payments", F.explode("products").alias("product")).groupBy("product").agg(
        F.sum("payments").cast("double").alias("sold"))
    pairs = (baskets.select("payments", "products", F.posexplode("products").alias("at", "product_a"))
             .select("payments", "product_a", F.explode(F.slice(
                 "products", F.col("at") + 2, F.size("products"))).alias("product_b"))
             .groupBy("product_a", "product_b").agg(F.sum("payments").alias("together")))
    total = baskets.agg(F.sum("payments").cast("double")).scalar()
    a, b = (sold.select(F.col("product").alias(f"product_{x}"), F.col("sold").alias(f"sold_{x}"))
            for x in "ab")
    return pairs.join(a, "product_a").join(b, "product_b").select(
        "product_a", "product_b", "together",
        (F.col("together") * total / (F.col("sold_a") * F.col("sold_b"))).alias("lift"))


def products_bought_together(spark: SparkSession, folder: Source) -> DataFrame:
    """Every pair of products listed in one payment, how often, and how much above chance.

    A ``lift`` of 1 is as often as chance would give.
    """
    return pairs_in_baskets(payment_products(current_payments(spark, folder, ["product_ids"]),
                                             loaded_products(spark, folder)))


PRODUCTS_BOUGHT_TOGETHER_SQL = LOADED_TABLES_SQL + PRODUCTS_AND_BRIDGE_SQL + """,
sold AS (SELECT product_id, count(*) AS n FROM bridge GROUP BY product_id)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*)::BIGINT AS together,
       count(*)::DOUBLE * (SELECT count(DISTINCT transaction_id) FROM bridge)
         / (any_value(x.n)::DOUBLE * any_value(y.n)) AS lift
FROM bridge a JOIN bridge b ON a.transaction_id = b.transaction_id AND a.product_id < b.product_id
JOIN sold x ON x.product_id = a.product_id JOIN sold y ON y.product_id = b.product_id
GROUP BY a.product_id, b.product_id
"""


def retention(events: DataFrame, user: str, time: str) -> DataFrame:
    """``cohort, months_since, cohort_size, active_users, retention`` of users' events.

    A user's cohort is the month of the first event.  Users are reduced to their
    months before anything is compared.
    """
    months = events.dropna(subset=[user, time]).select(
        F.col(user).alias("user"), F.trunc(F.col(time), "month").alias("month")).distinct()
    months = months.withColumn("cohort", F.min("month").over(Window.partitionBy("user")))
    since = F.months_between("month", "cohort").cast("int")
    active = months.groupBy("cohort", since.alias("months_since")).agg(
        F.count(F.lit(1)).alias("active_users"))
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_users"))).over(
        Window.partitionBy("cohort"))
    return active.withColumn("cohort_size", size).select(
        "cohort", "months_since", "cohort_size", "active_users",
        (F.col("active_users") / F.col("cohort_size")).alias("retention"))


def user_retention(spark: SparkSession, folder: Source) -> DataFrame:
    """Of the users who first bought in a month, how many buy in each month after it."""
    return retention(approved_payments(spark, folder, "user_id", "timestamp"), "user_id", "timestamp")


USER_RETENTION_SQL = LOADED_TABLES_SQL + """,
active AS (
  SELECT DISTINCT user_id, date_trunc('month', "timestamp")::DATE AS month FROM approved_payments
  WHERE user_id IS NOT NULL AND "timestamp" IS NOT NULL),
cohorts AS (SELECT user_id, min(month) AS cohort FROM active GROUP BY user_id),
sizes AS (SELECT cohort, count(*) AS cohort_size FROM cohorts GROUP BY cohort)
SELECT cohort, date_diff('month', cohort, month)::INTEGER AS months_since,
       any_value(cohort_size)::BIGINT AS cohort_size, count(*)::BIGINT AS active_users,
       count(*)::DOUBLE / any_value(cohort_size) AS retention
FROM active JOIN cohorts USING (user_id) JOIN sizes USING (cohort)
GROUP BY cohort, month
"""


def decline_regression(spark: SparkSession, folder: Source) -> DataFrame:
    """Whether a user's age or the amount changes the chance of a decline.

    One row per term of a logistic regression over all payments of known users.
    All values are null where the data allow no finite answer.
    """
    fit = logistic_fit(payments_with_user(spark, folder), "declined", ["age", "amount"])
    return spark.createDataFrame(
        [(term, *values) for term, values in zip(("intercept", "age", "amount"), fit or [(None,) * 3] * 3)],
        "term string, coefficient double, std_error double, p_value double")
