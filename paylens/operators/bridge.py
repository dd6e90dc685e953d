"""The payment-to-product bridge built from comma-separated product lists."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def listed_products(rows: DataFrame, products: DataFrame, id_col: str = "id",
                    keep: list[str] | None = None) -> DataFrame:
    """``rows`` expanded to one row per distinct listed product that exists.

    Output: ``id_col`` as ``transaction_id``, the ``keep`` columns and
    ``product_id``.  Used directly on already-joined rows so a job that needs
    both payment details and products reads the payments once.
    """
    extra = keep or []
    items = (rows.filter(F.col("product_ids").isNotNull())
             .select(F.col(id_col).alias("transaction_id"), *extra,
                     F.explode(F.array_distinct(F.split(
                         F.replace(F.col("product_ids"), F.lit(" "), F.lit("")), ",")))
                     .alias("_item")))
    ids = products.select(F.col("id").alias("product_id"),
                          F.col("id").cast("string").alias("_item")).distinct()
    return items.join(ids, "_item").drop("_item")


def payment_products(payments: DataFrame, products: DataFrame) -> DataFrame:
    """``transaction_id, product_id`` for each distinct listed product that exists.

    Spaces are removed and the list split on commas; items compare with the
    product id's decimal text, so ``07`` does not match product 7.  The list
    membership test becomes an equi-join on the item text after ``explode``,
    instead of testing every payment against every product.
    """
    return listed_products(payments, products).select("transaction_id", "product_id")
