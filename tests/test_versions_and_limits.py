"""Table versions, nesting without limits, and values at the edge of their rules."""

import json
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import functions as F

from paylens.functions.columns import python_round1, strip_whitespace
from paylens.operators.nested import leaves
from paylens.plans import star
from paylens.sources import catalog


def test_an_earlier_result_survives_a_rerun(spark, data_dir):
    path = f"{data_dir}/sf0.01"
    first = star.load_products(spark, path, "t_versions")
    count = first.count()
    star.load_products(spark, path, "t_versions")
    assert first.count() == count == spark.table("t_versions.product").count()


def test_loads_at_once_do_not_disturb_each_other(spark, data_dir):
    path = f"{data_dir}/sf0.001"
    catalog.create_tables(spark, "t_at_once", {"company": catalog.STAR_TABLE_DDL["company"]})
    with ThreadPoolExecutor(3) as pool:
        found = list(pool.map(lambda _: star.load_companies(spark, path, "t_at_once"), range(3)))
    assert len({f.count() for f in found}) == 1


def test_a_table_may_change_its_columns(spark):
    catalog.save_table(spark.range(3), "t_columns", "t")
    catalog.save_table(spark.range(2).withColumn("x", F.lit("a")), "t_columns", "t")
    assert spark.table("t_columns.t").columns == ["id", "x"]
    catalog.append_table(spark.range(1).withColumn("x", F.lit("b")), "t_columns", "t")
    assert spark.table("t_columns.t").count() == 3


def test_many_and_deeply_nested_values(spark):
    many = spark.range(300_000).select(F.col("id").alias("rec_id"), F.lit("[1,2,3,4]").alias("payload"))
    assert leaves(many).count() == 1_200_000
    deep = spark.createDataFrame([(1, "[" * 110 + "7" + "]" * 110)], "rec_id long, payload string")
    assert [(r.depth, r.number) for r in leaves(deep).collect()] == [(110, 7.0)]


def test_infinite_readings_and_wide_spaces(spark):
    df = spark.createDataFrame([(float("inf"),), (float("-inf"),), (273.15,), (None,)], "x double")
    assert [r[0] for r in df.select(python_round1("x")).collect()] == [
        float("inf"), float("-inf"), 273.1, None]
    df = spark.createDataFrame([(" Germany  ",)], "x string")
    assert df.select(strip_whitespace("x")).first()[0] == "Germany"


def test_numbers_keep_their_spelling(spark):
    numbers = ["12345678.9", "0.0001", "1.50", "9.0", "1e3", "-1E-7", "-0.0", "7", "1" * 50 + ".5"]
    strings = ['a ", 5, "6\\', "k 1", "2, 3", "4", '\\"7']
    text = "[%s, {%s: %s, %s: [%s]}, true, null, %s]" % (*map(json.dumps, strings[:4]), ", ".join(numbers),
                                                         json.dumps(strings[4]))
    rows = spark.createDataFrame([(1, text), (2, "[01]"), (3, "[1.]"), (4, "[1, }"), (5, None)],
                                 "rec_id long, payload string")
    found = leaves(rows).collect()
    assert {r.rec_id for r in found} == {1}
    assert [r.raw for r in sorted(found, key=lambda r: r.path) if r.path.startswith("$[")
            and r.depth == 3] == numbers
    assert all(r.number == float(r.raw) for r in found if r.depth == 3)
    assert {r.raw for r in found if r.depth < 3} == {*strings, "true", None}


def test_each_source_keeps_its_status_history(spark, data_dir):
    a, b = f"{data_dir}/sf0.001", f"{data_dir}/odd"

    def append(path):
        return star.append_card_status_snapshot(spark, path, database="t_histories").count()
    first, other = append(a), append(b)
    logs = [spark.read.parquet(f"{p}/card_status_log.parquet").count() for p in (a, b)]
    assert append(a) - first == first - logs[0] and append(b) - other == other - logs[1]
    deleted = star.cascade_delete_cards(spark, a, database="t_histories").agg(
        F.coalesce(F.sum("status_rows_removed"), F.lit(0))).first()[0]
    assert append(a) == 3 * (first - logs[0]) + logs[0] - deleted
