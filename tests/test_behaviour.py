"""Reports on cards, baskets, customers, companies and rejects, on rows made up for each rule."""

import datetime as dt
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from paylens.operators.logistic import logistic_fit
from paylens.operators.ordering import with_previous
from paylens.plans import analysis, behaviour, checks, reports, star
from paylens.sources.raw import SCHEMAS


@pytest.fixture
def folder(spark, tmp_path):
    """A function that writes raw tables with the given rows; other columns are null."""
    def write(**tables):
        for name in ("payments", "companies", "users", "credit_cards", "products"):
            rows = [tuple(r.get(c) for c in SCHEMAS[name].names) for r in tables.get(name, [])]
            spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(f"{tmp_path}/{name}.parquet")
        return str(tmp_path)
    return write


def day(d, hour=0, minute=0):
    return dt.datetime(2022, 1, d, hour, minute)


def paid(i, card, time, lat=0, lon=0, user=1, **more):
    from decimal import Decimal
    return {"id": i, "credit_card_id": card, "timestamp": time, "user_id": user,
            "lat": None if lat is None else Decimal(lat), "longitude": Decimal(lon),
            "received_at": day(30), **more}


def test_suspicious_payments_by_reason(spark, folder):
    path = folder(
        users=[{"id": 1, "source_file": "users_uk"}, {"id": 2, "source_file": "users_uk"}],
        credit_cards=[{"id": "a", "user_id": 1, "expiring_date": "01/03/22"},
                      {"id": "b", "user_id": None, "expiring_date": "02/30/21"},
                      {"id": "c", "user_id": 2, "expiring_date": "1/1/21"}],
        payments=[
            paid("a1", "a", day(3, 23)), paid("a2", "a", day(4)),  # the last day is still valid
            paid("b1", "b", day(1), 0, 0), paid("b2", "b", day(1, 1), 0, 8),  # 890 km in an hour
            paid("b3", "b", day(1, 2), 0, 17), paid("b4", "b", day(1, 2), 0, 17),  # 1,001 km; same place
            paid("b5", "b", day(1, 2), 0, 18), paid("b6", "b", day(1, 2, 1), None, 90),
            paid("c1", "c", day(1), user=1), paid("c2", "c", day(2), user=None),
            paid("d1", None, day(9), 80, 80)])
    found = {(r.transaction_id, r.reason) for r in behaviour.suspicious_payments(spark, path).collect()}
    assert found == {("a2", "expired card"), ("b3", "impossible travel"), ("b5", "impossible travel"),
                     ("c1", "other holder")}


@pytest.mark.parametrize("block", [2, 7, 100_000])
def test_previous_row_across_blocks(spark, block):
    rows = [(g, t, t * 10) for g, n in (("a", 23), ("b", 1), ("c", 9)) for t in range(n)]
    random.Random(1).shuffle(rows)
    df = with_previous(spark.createDataFrame(rows, "g string, t int, v int"), "g", ["t"], ["v"], block=block)
    found = {(r.g, r.t): r.previous and r.previous.v for r in df.collect()}
    assert found == {(g, t): (t - 1) * 10 if t else None for g, t, _ in rows}
    assert df.columns == ["g", "t", "v", "previous"]


def test_pairs_count_each_payment_once(spark):
    rows = [("p", 1), ("p", 2), ("p", 2), ("q", 2), ("q", 1), ("q", 3), ("r", 3), ("s", 1)]
    found = {(r.product_a, r.product_b): (r.together, r.lift) for r in behaviour.pairs_in_baskets(
        spark.createDataFrame(rows, "transaction_id string, product_id long")).collect()}
    assert found == {(1, 2): (2, 2 * 4 / (3 * 2)), (1, 3): (1, 4 / (3 * 2)), (2, 3): (1, 4 / (2 * 2))}


def test_retention_by_cohort(spark):
    rows = [(1, dt.datetime(2021, 12, 31)), (1, dt.datetime(2022, 2, 1)), (1, dt.datetime(2022, 2, 9)),
            (2, dt.datetime(2021, 12, 1)), (3, dt.datetime(2022, 2, 28)), (None, day(1)), (4, None)]
    found = behaviour.retention(spark.createDataFrame(rows, "u long, t timestamp_ntz"), "u", "t")
    december, february = dt.date(2021, 12, 1), dt.date(2022, 2, 1)
    assert sorted(map(tuple, found.collect())) == [
        (december, 0, 2, 2, 1.0), (december, 2, 2, 1, 0.5), (february, 0, 1, 1, 1.0)]


def plain_fit(x, y):
    """Newton's method on all points at once."""
    beta = np.zeros(x.shape[1])
    for _ in range(60):
        p = 1 / (1 + np.exp(-x @ beta))
        information = (x.T * (p * (1 - p))) @ x
        beta += np.linalg.solve(information, x.T @ (y - p))
    return beta, np.sqrt(np.diag(np.linalg.inv(information)))


def test_logistic_regression_matches_a_plain_fit(spark):
    pick = np.random.default_rng(4)
    age, amount = pick.integers(18, 90, 4000).astype(float), pick.gamma(2, 90, 4000).round(2)
    y = pick.random(4000) < 1 / (1 + np.exp(3 - 0.04 * age - 0.002 * amount))
    df = spark.createDataFrame([*zip(y.tolist(), age.tolist(), amount.tolist()), (None, 1.0, 2.0),
                                (True, None, 5.0)], "y boolean, age double, amount double")
    beta, errors = plain_fit(np.column_stack([np.ones(4000), age, amount]), y)
    found = logistic_fit(df, "y", ["age", "amount"])
    assert np.allclose([f[0] for f in found], beta, rtol=1e-7)
    assert np.allclose([f[1] for f in found], errors, rtol=1e-7)
    assert all(math.isclose(p, math.erfc(abs(b / e) / math.sqrt(2)), rel_tol=1e-6, abs_tol=1e-300)
               for (_, _, p), b, e in zip(found, beta, errors))


@pytest.mark.parametrize("rows", [
    [], [(True, 1, 5), (True, 2, 3), (True, 3, 9)],  # one outcome only
    [(True, 1, 5), (False, 1, 3), (True, 1, 9)], [(True, 1, 5), (False, 2, 10), (True, 3, 15)],
    [(i > 5, i, i * i % 7) for i in range(12)],  # separable by the first input
    [(i > 5, i, i * i % 7) for i in range(12)] + [(False, 6, 1)],  # but for ties on the border
])
def test_no_finite_fit(spark, rows):
    df = spark.createDataFrame(rows, "y boolean, a long, b long")
    assert logistic_fit(df, "y", ["a", "b"]) is None


def test_decline_regression_has_three_terms(spark, data_dir):
    found = behaviour.decline_regression(spark, f"{data_dir}/sf0.01").collect()
    assert [r.term for r in found] == ["intercept", "age", "amount"]
    rows = behaviour.payments_with_user(spark, f"{data_dir}/sf0.01").select(
        "declined", "age", F.col("amount").cast("double")).dropna().toPandas()
    x = np.column_stack([np.ones(len(rows)), rows["age"], rows["amount"]])
    beta, errors = plain_fit(x, rows["declined"].to_numpy(float))
    assert np.allclose([r.coefficient for r in found], beta, rtol=1e-6)
    assert np.allclose([r.std_error for r in found], errors, rtol=1e-6)


def test_company_reports_count_idle_and_blocked_companies(spark, folder):
    rows = [("a", day(2), False), ("a", day(2, 5), False), ("a", day(1), False), ("a", day(1, 9), False),
            ("a", None, False), ("a", day(3), True), ("b", day(1), True), ("b", day(1), None),
            (None, day(1), False), ("d", None, False)]
    path = folder(
        companies=[{"company_id": c, "company_name": "Twin" if c in "bc" else c} for c in "abcd"],
        payments=[{"id": f"p{i}", "company_id": c, "timestamp": t, "declined": no, "received_at": day(30)}
                  for i, (c, t, no) in enumerate(rows)])
    work = {r.company_id: tuple(r)[2:] for r in reports.company_workload(spark, path).collect()}
    assert work == {"a": (5, "> 4", day(1).date(), 2), "b": (0, "≤ 4", None, 0),
                    "c": (0, "≤ 4", None, 0), "d": (1, "≤ 4", None, 0)}
    for _ in range(2):  # a second run finds and leaves the same
        gone = {tuple(r) for r in star.remove_idle_companies(spark, path, "t_idle").collect()}
        assert gone == {("b", "Twin", 2, False), ("c", "Twin", 0, True)}
        assert {r.company_id for r in spark.table("t_idle.company").collect()} == {"a", "b", "d"}


def test_monthly_average_counts_a_user_once_over_years(spark, folder):
    from decimal import Decimal
    rows = [(1, 2021, 10, False), (1, 2022, 20, False), (2, 2022, 0, False), (2, 2022, None, False),
            (2, 2022, 99, True), (3, 2022, 7, False)]
    path = folder(
        users=[{"id": i, "source_file": "users_uk", "country": c} for i, c in ((1, "X"), (2, "X"), (3, None))],
        payments=[{"id": f"p{i}", "user_id": u, "timestamp": dt.datetime(y, 5, 1), "declined": no,
                   "amount": None if a is None else Decimal(a), "received_at": day(30)}
                  for i, (u, y, a, no) in enumerate(rows)])
    assert [tuple(r) for r in analysis.monthly_average_by_country(spark, path).collect()] == [
        ("X", 5, 3, 2, 10.0, 15.0)]


def test_quarantine_by_day_counts_each_reason(spark, folder):
    late = dt.datetime(2022, 1, 3, 23, 59, 59, 999999)
    path = folder(
        companies=[{"company_id": "b"}], users=[{"id": 1, "source_file": "users_uk"}],
        payments=[
            {"id": "p1", "company_id": "x", "user_id": 9, "received_at": late},  # two unknown references
            {"id": "p2", "company_id": "x", "received_at": day(1)},  # replaced by a later version
            {"id": "p2", "company_id": "b", "received_at": day(2)},
            {"id": "p3", "company_id": "x", "received_at": day(5)},  # two versions, one of them twice
            {"id": "p3", "company_id": "b", "received_at": day(5)},
            {"id": "p3", "company_id": "b", "received_at": day(5)},
            {"id": "p4", "credit_card_id": "c", "received_at": dt.datetime(1969, 12, 31, 12)}])
    assert {tuple(r) for r in checks.quarantine_by_day(spark, path).collect()} == {
        (late.date(), "unknown company_id", 1), (late.date(), "unknown user_id", 1),
        (day(5).date(), "conflicting versions", 2),
        (dt.date(1969, 12, 31), "unknown credit_card_id", 1)}
