"""Delimited-file loads, catalog DDL and constraint checks."""

import datetime as dt
import tempfile

import pandas as pd
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from compare import normalise
from paylens.operators import constraints
from paylens.sources import catalog, files


def _export(df: pd.DataFrame, path: str, sep: str, quote: bool, crlf: bool = False):
    text = df.to_csv(index=False, sep=sep, lineterminator="\r\n" if crlf else "\n",
                     quoting=1 if quote else 3, escapechar=None if quote else "\\",
                     date_format="%Y-%m-%d %H:%M:%S")
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write(text)


def test_export_round_trips(spark, data_dir):
    src = f"{data_dir}/sf0.01"
    out = tempfile.mkdtemp()
    comp = pq.read_table(f"{src}/companies.parquet").to_pandas()
    _export(comp, f"{out}/companies.csv", ",", quote=False)
    got = files.read_export(spark, "companies", f"{out}/companies.csv")
    assert normalise(got.collect()) == normalise(comp.itertuples(index=False))

    users = pq.read_table(f"{src}/users.parquet").to_pandas()
    users["id"] = users["id"].astype("Int64")
    paths = []
    for name in ("users_usa", "users_uk", "users_ca"):
        part = users[users.source_file == name].drop(columns="source_file")
        _export(part, f"{out}/{name}.csv", ",", quote=True, crlf=True)
        paths.append(f"{out}/{name}.csv")
    got = files.read_export(spark, "users", paths)
    want = users.astype(object).where(users.notna(), None)
    assert normalise(got.collect()) == normalise(want.itertuples(index=False))

    pays = pq.read_table(f"{src}/payments.parquet").to_pandas().drop(columns="received_at")
    pays["declined"] = pays["declined"].map({True: "1", False: "0"})
    pays["user_id"] = pays["user_id"].astype("Int64")
    _export(pays[files.PAYMENT_FILE_COLUMNS], f"{out}/transactions.csv", ";", quote=False)
    got = files.read_export(spark, "payments", f"{out}/transactions.csv").collect()
    raw = spark.read.parquet(f"{src}/payments.parquet").drop("received_at")
    # An empty text field reads back as NULL from a delimited file.
    raw = raw.withColumn("product_ids", F.when(F.col("product_ids") != "", F.col("product_ids")))
    assert normalise(got) == normalise(raw.collect())


def test_product_prices_clean_on_load(spark):
    out = tempfile.mkdtemp()
    # Made-up catalog lines with the price spellings seen in product exports.
    lines = "id,product_name,price,colour,weight,warehouse_id\n" \
            "1,Tea,$161.11,#aabbcc,1.5,WH-1\n2,Cup, $ 39.29 ,#000000,,WH-2\n3,Pot,N/A,,2,\n"
    with open(f"{out}/products.csv", "w") as fh:
        fh.write(lines)
    got = {r.id: r.price for r in files.read_export(spark, "products", f"{out}/products.csv",
                                                    clean_prices=True).collect()}
    assert {k: (None if v is None else str(v)) for k, v in got.items()} == {
        1: "161.11", 2: "39.29", 3: None}


def test_whole_text_files(spark):
    out = tempfile.mkdtemp()
    with open(f"{out}/a.txt", "w", encoding="utf-8", newline="") as fh:
        fh.write("Línea uno\r\nline two\n")
    [row] = files.read_text_files(spark, f"{out}/*.txt").collect()
    assert row.body == "Línea uno\r\nline two\n" and row.path.endswith("a.txt")


def test_create_tables_and_insert_select(spark):
    cols = catalog.create_tables(spark, "t_ddl").collect()
    assert ("product", "currency", "string") in {tuple(r) for r in cols}
    again = catalog.create_tables(spark, "t_ddl").count()
    assert again == len(cols)
    hist = spark.createDataFrame([(1, "CcU-1", "Active")],
                                 "id bigint, credit_card_id string, card_status string")
    out = catalog.insert_select(hist, "t_ddl", "credit_card_status_history",
                                {"created_at": dt.datetime(2025, 1, 1)})
    assert out.first().created_at == dt.datetime(2025, 1, 1)


def test_constraint_checks(spark):
    rows = spark.createDataFrame(
        [("A", 1, "Active", "x" * 3), ("A", 2, "Frozen", "y"), (None, 3, None, "z"),
         ("B", 4, "Inactive", "w")], "k string, n int, s string, t string")
    pk = {(r.k, r.n) for r in constraints.primary_key_violations(rows, ["k"]).collect()}
    assert pk == {("A", 2), (None, 1)}
    parent = spark.createDataFrame([("A",)], "k string")
    fk = {r.k for r in constraints.foreign_key_violations(rows, parent, {"k": "k"}).collect()}
    assert fk == {"B"}
    dom = {tuple(r) for r in constraints.domain_violations(
        rows, "n", not_null=["s"], enums={"s": ("Active", "Inactive")}, lengths={"t": 2},
        ranges={"n": (1, 3)}).collect()}
    assert dom == {(1, "t", "length"), (2, "s", "enum"), (3, "s", "not_null"), (4, "n", "range")}


def test_assign_ids_keeps_supplied(spark):
    df = spark.createDataFrame([(5, "b"), (None, "d"), (None, "a"), (2, "c")],
                               "id bigint, name string")
    existing = spark.createDataFrame([(9, "z")], "id bigint, name string")
    got = sorted(tuple(r) for r in constraints.assign_ids(df, "id", ["name"], existing).collect())
    assert got == [(2, "c"), (5, "b"), (10, "a"), (11, "d")]
    typed = constraints.retype_columns(spark.createDataFrame([("1.5",), ("x",)], "p string"),
                                       {"p": "decimal(10,2)"})
    assert [str(r.p) if r.p is not None else None for r in typed.collect()] == ["1.50", None]


def test_jdbc_credentials_come_from_the_environment(monkeypatch):
    from paylens.sources import jdbc

    # Made-up credentials for the test.
    monkeypatch.setenv("PAYLENS_TEST_DB_USER", "reader")
    monkeypatch.setenv("PAYLENS_TEST_DB_PASSWORD", "not-a-real-secret")
    props = jdbc.connection_properties("PAYLENS_TEST_DB_USER", "PAYLENS_TEST_DB_PASSWORD",
                                       driver="org.example.Driver")
    assert props == {"user": "reader", "password": "not-a-real-secret",
                     "driver": "org.example.Driver"}
    monkeypatch.delenv("PAYLENS_TEST_DB_PASSWORD")
    try:
        jdbc.connection_properties("PAYLENS_TEST_DB_USER", "PAYLENS_TEST_DB_PASSWORD")
    except KeyError:
        pass
    else:
        raise AssertionError("a missing credential must fail")
