"""Scalar helpers and the row rules of the loads, on small hand-made rows.

Every payment, user, card and product row built here is made up for the tests.
"""

import datetime as dt
import decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from paylens.functions import columns as C
from paylens.operators import bridge, loading
from paylens.operators.ordering import continue_ids
from paylens.plans import reports
from paylens.sources.raw import PAYMENTS


@settings(max_examples=40, deadline=None)
@given(st.lists(st.floats(min_value=-1e6, max_value=1e6, allow_nan=False), min_size=1,
                max_size=30))
def test_round_one_place_like_python(spark, values):
    rows = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in rows.select(C.python_round1("x")).collect()]
    assert got == [round(v, 1) for v in values]


def test_round_exact_binary_halves(spark):
    values = [273.15, 0.25, 0.35, -0.04, 2.675, 98.6 + 273.15, 1e15 + 0.25]
    rows = spark.createDataFrame([(v,) for v in values], "x double")
    assert [r[0] for r in rows.select(C.python_round1("x")).collect()] == [
        round(v, 1) for v in values]


def test_age_from_birth_text(spark):
    rows = spark.createDataFrame(
        [("Feb 29, 2000",), ("Nov 7, 1985",), ("Feb 30, 1990",), ("nov 7, 1985",),
         ("Sept 4 1977",), ("1987-13-02",), ("",), (None,), ("Jan 05, 2001",)], "b string")
    born = C.birth_date_of("b")
    out = rows.select(C.completed_years(born, "2025-02-28").alias("a"),
                      C.completed_years(born, "2025-03-01").alias("b")).collect()
    assert [(r.a, r.b) for r in out] == [
        (24, 25), (39, 39), (None, None), (None, None), (None, None), (None, None),
        (None, None), (None, None), (24, 24)]


def test_tidy_country(spark):
    rows = spark.createDataFrame([("germany",), ("GERMANY",), ("Germany ",), (" united states\t",),
                                  ("   ",), (None,)], "c string")
    assert [r[0] for r in rows.select(C.tidy_country("c")).collect()] == [
        "Germany", "Germany", "Germany", "United States", None, None]


def test_case_and_accent_insensitive_match(spark):
    rows = spark.createDataFrame([("Örnvik Dalsel",), ("ORNVIK DALSEL",), ("Ornvik  Dalsel",),
                                  (None,)], "n string")
    got = [r[0] for r in rows.select(C.same_text_ci_ai("n", "ornvik dalsel")).collect()]
    assert got == [True, True, False, None]


def _payment(pid, received, card="CcU-1", amount="10.00", declined=False, ts="2021-05-01 10:00:00"):
    return (pid, card, "b-1", 1, None, None, dt.datetime.fromisoformat(ts),
            decimal.Decimal(amount), declined, "1, 2", dt.datetime.fromisoformat(received))


def test_latest_version_wins_and_conflicts_are_quarantined(spark):
    rows = [
        _payment("A", "2021-05-01 10:00:01"),
        _payment("A", "2021-05-01 10:00:01"),                   # exact re-send
        _payment("B", "2021-05-01 10:00:01", declined=False),
        _payment("B", "2021-06-01 00:00:00", amount="12.00", declined=True),  # correction
        _payment("C", "2021-05-01 10:00:01", amount="1.00"),
        _payment("C", "2021-05-01 10:00:01", amount="2.00"),     # tie, different rows
        _payment("D", "2021-05-01 10:00:01", amount="3.00", card=None),
    ]
    df = spark.createDataFrame(rows, PAYMENTS)
    kept, rejected = loading.latest_payment_versions(df)
    got = {r.id: r for r in kept.collect()}
    assert set(got) == {"A", "B", "D"}
    assert got["B"].declined is True and got["B"].amount == decimal.Decimal("12.00")
    assert got["D"].credit_card_id is None
    assert sorted(r.row_key for r in rejected.collect()) == ["C", "C"]


def test_reference_checks_allow_nulls(spark):
    rows = [_payment("A", "2021-05-01 10:00:01", card="CcU-1"),
            _payment("B", "2021-05-01 10:00:01", card="CcU-404"),
            _payment("C", "2021-05-01 10:00:01", card=None)]
    df = spark.createDataFrame(rows, PAYMENTS).drop("received_at")
    ids = lambda *v: spark.createDataFrame([(x,) for x in v], "id string")
    kept, rejected = loading.check_payment_references(
        df, ids("CcU-1"), spark.createDataFrame([("b-1",)], "company_id string"),
        spark.createDataFrame([(1,)], "id bigint"))
    assert sorted(r.id for r in kept.collect()) == ["A", "C"]
    [bad] = rejected.collect()
    assert bad.row_key == "B" and bad.reason == "unknown credit_card_id"


def test_unknown_references_are_found_in_one_pass(spark, tmp_path, monkeypatch):
    # Made-up payments: card, company and user; "7" is a known card and user, but no company.
    refs = {"P1": ("7", "b-1", 7), "P2": (None, None, None), "P3": ("7", "7", 7), "P4": ("c-9", "b-1", 8),
            "P5": ("", "b-1", None)}
    at = dt.datetime(2021, 5, 1)
    raw = spark.createDataFrame([(i, *r, None, None, at, None, False, None, at) for i, r in refs.items()] * 2,
                                PAYMENTS)
    loading.resolve_payment_versions(raw).write.parquet(f"{tmp_path}/resolved")
    saved = []
    monkeypatch.setattr(loading, "stored", lambda df: saved.append(df) or df)
    kept, rejected = loading.judge_resolved_payments(
        raw, spark.read.parquet(f"{tmp_path}/resolved"), spark.createDataFrame([("7",)], "id string"),
        spark.createDataFrame([("b-1",)], "company_id string"), spark.createDataFrame([(7,)], "id bigint"))
    assert saved[0]._jdf.queryExecution().optimizedPlan().toString().count("Relation ") == 1
    assert {r.id for r in kept.collect()} == {"P1", "P2"}
    assert {(r.row_key, r.reason) for r in rejected.collect()} == {
        ("P3", "unknown company_id"), ("P4", "unknown credit_card_id; unknown user_id"),
        ("P5", "unknown credit_card_id")}


def test_users_first_file_wins(spark):
    cols = "id bigint, name string, surname string, phone string, email string, " \
           "birth_date string, country string, city string, postal_code string, " \
           "address string, source_file string"
    base = ["n", "s", "p", "e", "Jan 1, 1990", "X", "c", "1", "a"]
    rows = [
        (1, *base, "users_uk"), (1, *base[:-1], "other street", "users_ca"),  # later file loses
        (2, *base, "users_usa"), (2, *base, "users_usa"),                       # exact copy
        (3, *base, "users_ca"), (3, *base[:-1], "elsewhere", "users_ca"),       # conflict in first file
        (4, *base, "users_ca"), (4, *base[:-1], "x", "users_usa"),              # usa is earliest
    ]
    kept, rejected = loading.resolve_users(spark.createDataFrame(rows, cols))
    got = {r.id: r.address for r in kept.collect()}
    assert got == {1: "a", 2: "a", 4: "x"}
    assert sorted(r.row_key for r in rejected.collect()) == ["1", "3", "3", "4"]


def test_price_text_to_decimal(spark):
    texts = ["$161.11", " $ 39.29 ", "14.19", "161.115", "N/A", "12,50", "free", "", "$",
             None, "-3", "+4.5"]
    rows = spark.createDataFrame([(t,) for t in texts], "p string")
    got = [r[0] for r in rows.select(loading.price_text_to_decimal("p")).collect()]
    D = decimal.Decimal
    assert got == [D("161.11"), D("39.29"), D("14.19"), D("161.12"), None, None, None, None,
                   None, None, D("-3.00"), D("4.50")]


def test_product_list_bridge_compares_text(spark):
    pays = spark.createDataFrame([("T1", "1, 2, 2, 07, 999"), ("T2", None), ("T3", ""),
                                  ("T4", "2,,1")], "id string, product_ids string")
    products = spark.createDataFrame([(1,), (2,), (7,)], "id bigint")
    got = sorted(tuple(r) for r in bridge.payment_products(pays, products).collect())
    assert got == [("T1", 1), ("T1", 2), ("T4", 1), ("T4", 2)]


def _card_payments(spark, rows):
    return spark.createDataFrame(
        [(f"P{i}", card, dt.datetime.fromisoformat(ts) if ts else None, dec)
         for i, (card, ts, dec) in enumerate(rows)],
        "id string, credit_card_id string, timestamp timestamp_ntz, declined boolean")


def test_continue_ids_across_partitions(spark):
    keys = [f"K{i:05d}" for i in range(2000)]
    df = spark.createDataFrame([(k,) for k in reversed(keys)], "k string").repartition(7)
    out = continue_ids(df, ["k"], F.lit(41).cast("long")).collect()
    assert sorted((r.id, r.k) for r in out) == [(42 + i, k) for i, k in enumerate(keys)]


def test_strict_age_fails_on_unreadable_dates(spark):
    import pytest
    from pyspark.errors import PySparkException

    from paylens.plans.analysis import users_with_age

    good = spark.createDataFrame([(1, "Feb 29, 2000")], "id long, birth_date string")
    assert users_with_age(good, dt.date(2025, 3, 1), strict=True).first().age == 25
    bad = spark.createDataFrame([(1, "Feb 29, 2000"), (2, "junk")], "id long, birth_date string")
    assert [r.age for r in users_with_age(bad, dt.date(2025, 3, 1)).collect()] == [25, None]
    with pytest.raises(PySparkException, match="unreadable birth date: junk"):
        users_with_age(bad, dt.date(2025, 3, 1), strict=True).collect()


def test_number_rows_with_tied_keys(spark):
    from paylens.operators.ordering import number_rows

    rows = [(k % 37, i) for i, k in enumerate(range(3000))]
    df = spark.createDataFrame(rows, "k int, v int").repartition(5)
    got = number_rows(df, ["k"], partitions=6).collect()
    numbers = sorted(r.row_no for r in got)
    assert numbers == list(range(1, 3001))
    by_number = sorted(got, key=lambda r: r.row_no)
    assert [r.k for r in by_number] == sorted(r[0] for r in rows)


def test_asked_columns_settle_like_whole_rows(spark):
    """Rows that differ only in a column not asked for, or by a microsecond, still conflict."""
    day = "TIMESTAMP_NTZ '2024-05-01 10:00:00'"
    later = "TIMESTAMP_NTZ '2024-05-02 10:00:00'"
    row = "'{id}', {card}, {company}, 1L, 1.5BD, 2.5BD, {at}, 9.99BD, false, '1,2', {seen}"
    rows = [dict(id="copy"), dict(id="copy"),
            dict(id="newer", company="'b-9'"), dict(id="newer", seen=later),
            dict(id="other", card="'c-2'"), dict(id="other"),
            dict(id="null moves", card="NULL", company="'x'"),
            dict(id="null moves", card="'x'", company="NULL"),
            dict(id="null text", card="'null'"), dict(id="null text", card="NULL"),
            dict(id="microsecond", at="TIMESTAMP_NTZ '2024-05-01 10:00:00.000001'"),
            dict(id="microsecond")]
    base = dict(card="'c-1'", company="'b-1'", at=day, seen=day)
    values = ", ".join("(" + row.format(**(base | r)) + ")" for r in rows)
    names = ", ".join([*loading.PAYMENT_COLUMNS, "received_at"])
    feed = spark.sql(f"SELECT * FROM VALUES {values} AS t({names})")
    whole = loading.resolve_payment_versions(feed)
    slim = loading.resolve_payment_versions(feed, ["company_id"])
    assert slim.columns == ["id", "company_id", "_latest", "_settled"]
    settled = {r.id: r._settled for r in slim.collect()}
    assert settled == {r.id: r._settled for r in whole.collect()}
    assert {k for k, v in settled.items() if v} == {"copy", "newer"}
    assert slim.filter("id = 'newer'").first().company_id == "b-1"


def test_reports_leave_unused_payment_columns_out_of_the_shuffle(spark, data_dir):
    plan = reports.avg_sales_by_country(spark, f"{data_dir}/sf0.001")
    text = plan._jdf.queryExecution().optimizedPlan().toString()
    resolving = [line for line in text.splitlines() if "Aggregate [id#" in line and "max(" in line]
    assert resolving and not any("longitude" in line or "product_ids" in line for line in resolving)
