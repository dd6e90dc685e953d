"""Whole jobs on the sample tables: loads, approximations, streaming, chart data."""

import datetime as dt
import math
import os
import tempfile
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from compare import assert_same, duck_rows, normalise
from paylens.plans import analysis, inputs, star, statistics
from paylens.sources import catalog


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_quantiles_within_rank_window(spark, data_dir, folder):
    path = f"{data_dir}/{folder}"
    sql = (inputs.LOADED_TABLES_SQL + analysis.USER_AGE_STEP_SQL + """
        SELECT country, list(amount::DOUBLE ORDER BY amount) FROM payments_with_user
        WHERE declined = false AND amount IS NOT NULL AND country IS NOT NULL GROUP BY 1""")
    exact = dict(duck_rows(path, sql))
    got = statistics.approx_amount_quantiles_by_country(spark, path).collect()
    assert {r.country for r in got} == set(exact)
    for r in got:
        vals = exact[r.country]
        n = len(vals)
        assert r.n == n
        for p, q in ((0.25, r.q1), (0.5, r.median), (0.75, r.q3)):
            ranks = [i + 1 for i, v in enumerate(vals) if v == q]
            assert ranks, "a value from the group"
            target = p * n
            if n <= 100:
                assert vals[math.ceil(target) - 1] == q
            else:
                assert min(abs(k - target) for k in ranks) <= 0.01 * n


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_distinct_cards_within_error(spark, data_dir, folder):
    path = f"{data_dir}/{folder}"
    exact = dict(duck_rows(path, inputs.LOADED_TABLES_SQL + """
        SELECT company_id, count(DISTINCT credit_card_id) FROM approved_payments
        WHERE company_id IS NOT NULL AND credit_card_id IS NOT NULL GROUP BY 1"""))
    got = {r.company_id: r.n_cards
           for r in statistics.approx_distinct_cards_by_company(spark, path).collect()}
    assert set(got) == set(exact)
    for k, n in exact.items():
        if n <= 100:
            assert got[k] == n
        else:
            assert abs(got[k] - n) <= 0.05 * n


def test_star_schema_rerun_replaces_and_inventory_lists(spark, data_dir):
    path = f"{data_dir}/odd"
    first = sorted(tuple(r) for r in star.load_star_schema(spark, path, "t_star").collect())
    second = sorted(tuple(r) for r in star.load_star_schema(spark, path, "t_star").collect())
    assert first == second
    assert_same(star.load_star_schema(spark, path, "t_star"), path, star.LOAD_STAR_SCHEMA_SQL)
    inventory = star.table_inventory(spark, path, "t_inventory")
    assert_same(inventory, path, star.SEVEN_TABLE_COUNTS_SQL)
    assert spark.table("t_star_quarantine.transaction").count() == dict(
        (r[0], r[2]) for r in first)["transaction"]


def test_cascade_delete_removes_cards_and_status_rows(spark, data_dir):
    path = f"{data_dir}/sf0.01"
    report = star.cascade_delete_cards(spark, path, database="t_cascade").collect()
    gone = {r.credit_card_id for r in report if r.deleted}
    blocked = {r.credit_card_id for r in report if not r.deleted}
    cards = {r.id for r in spark.table("t_cascade.credit_card").collect()}
    assert not (gone & cards) and blocked <= cards
    hist = {r.credit_card_id for r in spark.table("t_cascade.credit_card_status_history").collect()}
    assert not (gone & hist)
    status = {r.credit_card_id for r in spark.table("t_cascade.credit_card_status").collect()}
    assert status == cards
    explicit = star.cascade_delete_cards(spark, path, ["CcU-1", "nope"], "t_cascade2").collect()
    assert {r.credit_card_id: r.deleted for r in explicit}["nope"] is False


def test_snapshots_append_with_continuing_ids(spark, data_dir):
    path = f"{data_dir}/sf0.01"
    first = star.append_card_status_snapshot(spark, path, database="t_snap")
    n_log = spark.read.parquet(f"{path}/card_status_log.parquet").count()
    rows = first.count()
    top = first.agg(F.max("id")).first()[0]
    second = star.append_card_status_snapshot(spark, path, dt.datetime(2025, 2, 1), "t_snap")
    ids = [r.id for r in second.collect()]
    assert len(ids) == len(set(ids)) == rows + (rows - n_log)
    assert max(ids) == top + (rows - n_log)


def _split_feed(src: str, parts: int, dest: str) -> list[str]:
    table = pq.read_table(src).sort_by("received_at")
    step = math.ceil(table.num_rows / parts)
    files = []
    for i in range(parts):
        f = os.path.join(dest, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), f)
        files.append(f)
    return files


def test_chart_data_jobs(spark, data_dir):
    path = f"{data_dir}/sf0.01"
    grid = statistics.pair_grid(spark, path)
    kinds = {(r.var_x, r.var_y, r.kind): r["count"]
             for r in grid.groupBy("var_x", "var_y", "kind").count().collect()}
    pts = analysis.payments_with_user(spark, path).filter(
        F.col("declined").isNotNull() & F.col("age").isNotNull() & F.col("amount").isNotNull()
    ).count()
    assert kinds[("age", "amount", "scatter")] == kinds[("amount", "age", "scatter")] == pts
    assert kinds[("age", "age", "kde")] == 400
    joint = {r.panel for r in statistics.joint_summary(spark, path).select("panel").distinct().collect()}
    assert joint == {"fit", "hist_x", "hist_y", "kde_x", "kde_y"}
    hist_total = statistics.joint_summary(spark, path).filter("panel = 'hist_y'").agg(
        F.sum("value")).first()[0]
    assert hist_total == analysis.basket_price(spark, path).filter("amount IS NOT NULL").count()
    band = statistics.bootstrap_trend_band(spark, path, replicates=200, seed=3).collect()
    again = statistics.bootstrap_trend_band(spark, path, replicates=200, seed=3).collect()
    assert sorted(tuple(r) for r in band) == sorted(tuple(r) for r in again)
    assert len(band) == 100 and all(r.lo <= r.hi for r in band)
    assert sum(r.lo <= r.fit <= r.hi for r in band) >= 95


def test_checkpoint_folder_comes_from_the_session(spark):
    assert catalog.checkpoint_folder(spark)


def test_quarantine_summary_matches_load_rejections(spark, data_dir):
    from paylens.plans import checks

    path = f"{data_dir}/odd"
    summary = checks.quarantine_summary(spark, path).collect()
    assert all(r.n_rows > 0 for r in summary)
    loaded = {r.table_name: r.rows_rejected
              for r in star.load_star_schema(spark, path, "t_qsum").collect()}
    per_table = {}
    for r in summary:
        per_table[r.table_name] = per_table.get(r.table_name, 0) + r.n_rows
    assert per_table["user"] == loaded["user"] and per_table["product"] == loaded["product"]
    assert per_table["transaction"] >= loaded["transaction"]


def test_auto_correlation_picks_spearman_when_not_normal(spark, data_dir):
    path = f"{data_dir}/odd"
    flags = [r.is_normal for r in statistics.normality_tests(spark, path).collect()]
    got = statistics.auto_correlation(spark, path).collect()
    assert len(got) == 9
    if not all(f is True for f in flags):
        assert {r.method for r in got} == {"spearman"}
        want = {(r.var_x, r.var_y): r.r for r in statistics.spearman_matrix(spark, path).collect()}
        assert {(r.var_x, r.var_y): r.r for r in got} == pytest.approx(want, abs=1e-9)


def test_reports_read_loaded_tables(spark, data_dir):
    from paylens.plans import reports
    from paylens.plans.inputs import StarTables

    path = f"{data_dir}/odd"
    star.load_star_schema(spark, path, "t_loaded")
    loaded = StarTables("t_loaded")
    for job in (reports.avg_sales_by_country, reports.heavy_user_profiles,
                reports.product_sales_named, analysis.monthly_sales_pivot,
                statistics.amount_box_stats_by_country):
        a = normalise(job(spark, path).collect())
        b = normalise(job(spark, loaded).collect())
        assert a == b, job.__name__


def test_load_quarantine_reasons(spark, data_dir):
    path = f"{data_dir}/odd"
    star.load_star_schema(spark, path, "t_reasons")
    reasons = {t: {r.reason for r in spark.table(f"t_reasons_quarantine.{t}").collect()}
               for t in ("user", "product", "transaction")}
    assert reasons["user"] <= {"different rows for the id in its first file",
                               "differs from the row of an earlier file"}
    assert reasons["product"] <= {"different rows for the id", "unreadable price"}
    allowed = {"different versions share the latest received_at", "unknown company_id",
               "unknown credit_card_id", "unknown user_id"}
    parts = {p for reason in reasons["transaction"] for p in reason.split("; ")}
    assert parts and parts <= allowed
    rows = spark.table("t_reasons_quarantine.transaction").collect()
    assert all(r.row_key and r.row_json.startswith("{") for r in rows)


def test_activity_tier_lists_idle_companies_on_request(spark, data_dir):
    from paylens.plans import reports

    path = f"{data_dir}/odd"
    busy = reports.company_activity_tier(spark, path)
    every = reports.company_activity_tier(spark, path, include_idle=True)
    assert every.where("transactions_number > 0").exceptAll(busy).isEmpty()
    idle = {r.company_id for r in every.where("transactions_number = 0 AND tier = '≤ 4'").collect()}
    assert idle and idle == {r.company_id for r in reports.loaded_companies(spark, path).join(
        busy, "company_id", "left_anti").collect()}
