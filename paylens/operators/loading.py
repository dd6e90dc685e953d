"""Row-level rules that turn raw files into the star schema.

Each function takes raw DataFrames and returns ``(kept, quarantine)`` or just
the kept rows.  Version resolution is a single hash aggregation per key with a
map-side combine: the latest row of a key is ``max(struct(time, row))`` and a
conflict shows as ``max`` and ``min`` of the latest rows disagreeing, so a key
with many rows never gathers them in one place.  Quarantine rows carry the
table name, the row key as text, a reason and the whole row as JSON.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paylens.functions.columns import micros_since_epoch, strip_whitespace, tidy_country
from paylens.sources.catalog import stored

PAYMENT_COLUMNS = ["id", "credit_card_id", "company_id", "user_id", "lat", "longitude",
                   "timestamp", "amount", "declined", "product_ids"]
USER_COLUMNS = ["id", "name", "surname", "phone", "email", "birth_date", "country", "city",
                "postal_code", "address"]
CARD_COLUMNS = ["id", "user_id", "iban", "pan", "pin", "cvv", "track1", "track2",
                "expiring_date"]
COMPANY_COLUMNS = ["company_id", "company_name", "phone", "email", "country", "website"]
PRODUCT_COLUMNS = ["id", "product_name", "price", "colour", "weight", "warehouse_id",
                   "currency"]

# Regional customer files in load order; an id's row from an earlier file wins.
USER_FILE_ORDER = ("users_usa", "users_uk", "users_ca")

QUARANTINE_SCHEMA = "table_name string, row_key string, reason string, row_json string"


def quarantine_rows(df: DataFrame, table: str, key: str, reason: Column | str) -> DataFrame:
    """Shape rejected rows of ``table`` as quarantine records."""
    reason_col = F.lit(reason) if isinstance(reason, str) else reason
    return df.select(
        F.lit(table).alias("table_name"),
        F.col(key).cast("string").alias("row_key"),
        reason_col.alias("reason"),
        F.to_json(F.struct(*[F.col(c) for c in df.columns if not c.startswith("_")])
                  ).alias("row_json"),
    )


def _row(columns: list[str]) -> Column:
    return F.struct(*[F.col(c) for c in columns])


def _payment_digest() -> Column:
    """Two 64-bit hashes that tell different payment rows apart.

    Hashing skips NULLs, so which columns are NULL is hashed as well.
    """
    body = [c for c in PAYMENT_COLUMNS if c != "id"]
    nulls = F.concat(*[F.isnull(c).cast("int").cast("string") for c in body])
    return F.struct(*[F.xxhash64(F.lit(seed), nulls, *body).alias(f"h{seed}") for seed in (1, 2)])


def resolve_payment_versions(payments: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per payment id: its latest row, ``_latest`` time and ``_settled``.

    ``_settled`` is false when different rows share the latest ``received_at``.
    With ``columns`` only those are returned, and only they and a digest of the
    whole row are shuffled: the digest tells whether rows differ elsewhere.
    """
    t = micros_since_epoch("received_at")
    if columns is not None:
        asked = [c for c in columns if c != "id"]
        per_id = (payments.select("id", t.alias("_t"), _payment_digest().alias("_digest"), *asked)
                  .groupBy("id").agg(
                      F.max(F.struct("_t", "_digest", *asked)).alias("hi"),
                      F.min(F.struct((-F.col("_t")).alias("_t"), "_digest")).alias("lo")))
        return per_id.select("id", *[F.col("hi")[c].alias(c) for c in asked],
                             F.col("hi._t").alias("_latest"),
                             (F.col("hi._digest") == F.col("lo._digest")).alias("_settled"))
    body = [c for c in PAYMENT_COLUMNS if c != "id"]
    per_id = payments.groupBy("id").agg(
        F.max(F.struct(t.alias("t"), _row(body).alias("row"))).alias("hi"),
        F.min(F.struct((-t).alias("t"), _row(body).alias("row"))).alias("lo"),
    )
    return per_id.select("id", "hi.row.*", F.col("hi.t").alias("_latest"),
                         F.col("hi.row").eqNullSafe(F.col("lo.row")).alias("_settled"))


def latest_payment_versions(payments: DataFrame, with_time: bool = False,
                            resolved: DataFrame | None = None
                            ) -> tuple[DataFrame, DataFrame]:
    """Keep each payment id's row with the latest ``received_at``.

    Exact repeats collapse.  When different rows share the latest
    ``received_at`` the id is ambiguous: all of those rows go to quarantine.
    Returns ``(kept rows without received_at, quarantine)``; with
    ``with_time`` the kept rows also carry ``_latest``, their received time
    in microseconds.  ``resolved`` passes in an already computed (for example
    materialised) ``resolve_payment_versions`` result.
    """
    per_id = resolved if resolved is not None else resolve_payment_versions(payments)
    kept = per_id.filter("_settled").drop("_settled")
    if not with_time:
        kept = kept.drop("_latest")
    return kept, _tied_rows(payments, per_id.filter(~F.col("_settled")).select("id", "_latest"))


def _tied_rows(payments: DataFrame, conflicts: DataFrame) -> DataFrame:
    """Quarantine records of all rows at the ``_latest`` time of the ids in ``conflicts``."""
    rejected = (
        payments.join(conflicts, "id")
        .filter(micros_since_epoch("received_at") == F.col("_latest"))
        .drop("_latest")
    )
    return quarantine_rows(rejected, "transaction", "id",
                           "different versions share the latest received_at")


def check_payment_references(payments: DataFrame, card_ids: DataFrame,
                             company_ids: DataFrame, user_ids: DataFrame,
                             keep_bad: bool = False) -> tuple[DataFrame, DataFrame]:
    """Reject payments whose non-null card, company or user id is unknown.

    ``*_ids`` are one-column frames of distinct known ids; each check is a
    left join against them (no row multiplication), and a NULL reference is
    allowed.  Returns ``(kept, quarantine)``, or with ``keep_bad`` the failing
    rows with a ``_reason`` column in place of the quarantine records.
    """
    flagged = payments
    reasons = []
    for column, known in (("credit_card_id", card_ids), ("company_id", company_ids),
                          ("user_id", user_ids)):
        flag = f"_{column}_known"
        flagged = flagged.join(known.select(F.col(known.columns[0]).alias(column),
                                            F.lit(True).alias(flag)), column, "left")
        reasons.append(F.when(F.col(column).isNotNull() & F.col(flag).isNull(),
                              F.lit(f"unknown {column}")))
    reason = F.concat_ws("; ", *reasons)
    flagged = flagged.withColumn("_reason", reason)
    kept = flagged.filter(F.col("_reason") == "").select(*payments.columns)
    bad = flagged.filter(F.col("_reason") != "").select(*payments.columns, "_reason")
    if keep_bad:
        return bad, kept
    rejected = quarantine_rows(bad, "transaction", "id", F.col("_reason"))
    return kept, rejected.select("table_name", "row_key", "reason", "row_json")


def current_payments_of(raw: DataFrame, card_ids: DataFrame, company_ids: DataFrame,
                        user_ids: DataFrame, resolved: DataFrame | None = None
                        ) -> tuple[DataFrame, DataFrame]:
    """Version resolution plus reference checks, reading whole rows once.

    References are checked on narrow ``(id, received_at, reference)``
    projections of the raw rows, keyed by version.  For a settled id every raw
    row at its latest ``received_at`` is the same row, so the kept version
    fails exactly when a raw row at ``(id, latest time)`` fails.  The wide rows
    are resolved once (one shuffle by id); the few failing versions, gathered
    per id, are looked up with a join on id that keeps that partitioning (or
    is broadcast when small).  A large dimension only ever meets narrow
    projections.  Jobs that need both results store the resolution and use
    ``judge_resolved_payments``.
    """
    latest, conflicts = latest_payment_versions(raw, with_time=True, resolved=resolved)
    refs = raw.select("id", micros_since_epoch("received_at").alias("_latest"),
                      "credit_card_id", "company_id", "user_id")
    bad, _ = check_payment_references(refs, card_ids, company_ids, user_ids, keep_bad=True)
    # Failing versions per id, joined on id alone: the resolved rows are
    # already partitioned by id, so only this small side moves.
    bad = (bad.groupBy("id", "_latest").agg(F.first("_reason").alias("_reason"))
           .groupBy("id").agg(F.map_from_entries(F.collect_list(
               F.struct("_latest", "_reason"))).alias("_bad")))
    checked = latest.join(bad, "id", "left").withColumn(
        "_reason", F.element_at(F.col("_bad"), F.col("_latest")))
    kept = checked.filter(F.col("_reason").isNull()).drop("_latest", "_bad", "_reason")
    orphans = quarantine_rows(checked.filter(F.col("_reason").isNotNull())
                              .drop("_latest", "_bad"), "transaction", "id", F.col("_reason"))
    return kept, conflicts.unionByName(
        orphans.select("table_name", "row_key", "reason", "row_json"))


def judge_resolved_payments(payments: DataFrame, resolved: DataFrame, card_ids: DataFrame,
                            company_ids: DataFrame, user_ids: DataFrame
                            ) -> tuple[DataFrame, DataFrame]:
    """Current payments and their quarantine from a stored ``resolve_payment_versions`` result.

    For loads, which write both.  The references that point nowhere and the ids
    with conflicting versions are gathered and stored first.  While these are
    few, they are broadcast and no payment is shuffled again.
    """
    known = {"credit_card_id": card_ids, "company_id": company_ids, "user_id": user_ids}
    named = resolved.select(F.inline(F.array(*[
        F.struct(F.lit(column).alias("_column"), F.col(column).cast("string").alias("_value"))
        for column in known]))).filter("_value IS NOT NULL").distinct()
    unknown = stored(named.join(union_all([
        ids.select(F.lit(column).alias("_column"), F.col(ids.columns[0]).cast("string").alias("_value"))
        for column, ids in known.items()]), ["_column", "_value"], "left_anti"))
    conflicts = stored(resolved.filter(~F.col("_settled")).select("id", "_latest"))
    judged = resolved.filter("_settled").select(*PAYMENT_COLUMNS)
    for column in known:
        missing = unknown.filter(F.col("_column") == column).select(
            F.col("_value").alias(f"_no_{column}"))
        judged = judged.join(missing, F.col(column).cast("string") == F.col(f"_no_{column}"), "left")
    judged = judged.select(*PAYMENT_COLUMNS, F.concat_ws("; ", *[
        F.when(F.col(f"_no_{column}").isNotNull(), F.lit(f"unknown {column}"))
        for column in known]).alias("_reason"))
    orphans = quarantine_rows(judged.filter("_reason != ''"), "transaction", "id", F.col("_reason"))
    return (judged.filter("_reason = ''").drop("_reason"),
            _tied_rows(payments, conflicts).unionByName(orphans))


def load_companies_rows(companies: DataFrame) -> DataFrame:
    """Companies as given, with the country text tidied so a country groups once."""
    return companies.select(*[tidy_country(c).alias(c) if c == "country" else F.col(c)
                              for c in COMPANY_COLUMNS])


def resolve_users(users: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One row per user id from the three regional files.

    Exact repeats collapse.  For an id with different rows, the row of the
    earliest file wins and the others are quarantined; if the earliest file
    itself holds different rows for the id, every row of the id is quarantined.
    """
    order = F.lit(len(USER_FILE_ORDER) + 1)
    for i, name in reversed(list(enumerate(USER_FILE_ORDER, start=1))):
        order = F.when(F.col("source_file") == name, F.lit(i)).otherwise(order)
    body = [c for c in USER_COLUMNS if c != "id"]
    ranked = users.withColumn("_file", order)
    per_id = ranked.groupBy("id").agg(
        F.max(F.struct((-F.col("_file")).alias("f"), _row(body).alias("row"))).alias("hi"),
        F.min(F.struct(F.col("_file").alias("f"), _row(body).alias("row"))).alias("lo"),
    )
    settled = F.col("hi.row").eqNullSafe(F.col("lo.row"))
    kept = per_id.filter(settled).select("id", "hi.row.*")
    checked = ranked.join(per_id.select("id", settled.alias("_settled"),
                                        F.col("hi.row").alias("_chosen")), "id")
    conflicting = checked.filter(~F.col("_settled") |
                                 ~_row(body).eqNullSafe(F.col("_chosen")))
    reason = F.when(~F.col("_settled"), F.lit("different rows for the id in its first file")
                    ).otherwise(F.lit("differs from the row of an earlier file"))
    rejected = quarantine_rows(
        conflicting.withColumn("_reason", reason).select(*users.columns, "_reason"),
        "user", "id", F.col("_reason"))
    return kept, rejected.select("table_name", "row_key", "reason", "row_json")


def load_cards_rows(cards: DataFrame) -> DataFrame:
    """One row per card id; rows sharing an id are exact copies."""
    return cards.dropDuplicates(["id"]).select(*CARD_COLUMNS)


# A price that reads as a number once '$' and surrounding white space are gone.
PRICE_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?$"


def price_text_to_decimal(price: Column | str) -> Column:
    """``'$161.11'`` to ``161.11`` as decimal(10,2), rounded half up; junk to NULL."""
    p = F.col(price) if isinstance(price, str) else price
    text = strip_whitespace(F.replace(p, F.lit("$"), F.lit("")))
    return F.when(text.rlike(PRICE_PATTERN), text.try_cast("decimal(10,2)"))


def resolve_products(products: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One row per product id with a decimal price and the currency.

    An id with different rows is quarantined whole.  Unreadable non-null prices
    are listed in quarantine too, but the product is kept with a NULL price.
    """
    body = [c for c in products.columns if c != "id"]
    per_id = products.groupBy("id").agg(F.max(_row(body)).alias("hi"),
                                        F.min(_row(body)).alias("lo"))
    settled = F.col("hi").eqNullSafe(F.col("lo"))
    chosen = per_id.filter(settled).select("id", "hi.*")
    price = price_text_to_decimal("price")
    kept = chosen.select(
        "id", "product_name", price.alias("price"), "colour",
        F.col("weight").try_cast("decimal(6,2)").alias("weight"),
        "warehouse_id", F.lit("USD").alias("currency"))
    repeated = products.join(per_id.filter(~settled).select("id"), "id")
    unreadable = chosen.filter(F.col("price").isNotNull() & price.isNull())
    rejected = quarantine_rows(repeated, "product", "id",
                               "different rows for the id").unionByName(
        quarantine_rows(unreadable.select(*products.columns), "product", "id",
                        "unreadable price"))
    return kept, rejected


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)
