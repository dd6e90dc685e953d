"""Raw tables as delimited text: nothing is lost, and records that don't fit are kept aside."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from paylens.plans import delivery, star
from paylens.sources import exports
from paylens.sources.raw import SCHEMAS

# Made-up field values that delimited files tend to damage.
HARD = [None, "", " ", " a ", ",", ";", '"', '""', 'a"b', "'", "\\", "\\N", "\\\\N", "\\n", "a\\\nb",
        "\n", "\r", "\r\n", "x\r\ny", "\\\\", "\t", " ", "é 漢字 😀", "#", "null", "a,b;\"c\"\n", "\0"]


def test_every_text_survives_the_files(spark, tmp_path):
    for name in ("companies", "users", "credit_cards", "products", "payments"):
        rows = []
        for i, text in enumerate(HARD):
            values = {T: v for T, v in (("string", text), ("bigint", i), ("int", None), ("double", 0.1 + i),
                                        ("boolean", (None, True, False)[i % 3]),
                                        ("timestamp_ntz", dt.datetime(2022, 1, 1, 0, 0, 0, i)),
                                        ("decimal(10,2)", Decimal("-1.50")))}
            rows.append(tuple("users_usa" if f.name == "source_file"
                              else values.get(f.dataType.simpleString()) for f in SCHEMAS[name].fields))
        df = spark.createDataFrame(rows, SCHEMAS[name])
        exports.write_export(df, name, f"{tmp_path}/{name}")
        found = exports.read_records(spark, name, f"{tmp_path}/{name}").collect()
        assert {r["_reason"] for r in found} == {None}
        assert sorted(str(tuple(r)[:len(df.columns)]) for r in found) == sorted(
            str(tuple(r)) for r in df.collect())


def test_files_have_the_declared_form(spark, data_dir, tmp_path):
    delivery.export_raw_tables(spark, f"{data_dir}/sf0.001", str(tmp_path / "out"))
    users = next((tmp_path / "out/users/source_file=users_uk").glob("*.csv")).read_bytes()
    assert users.startswith(b'"id","name","surname"') and users.count(b"\r\n") == users.count(b"\n")
    payments = next((tmp_path / "out/payments").glob("*.csv")).read_text().splitlines()
    assert payments[0] == ("id;credit_card_id;company_id;timestamp;amount;declined;product_ids;"
                           "user_id;lat;longitude;received_at")
    assert {line.split(";")[5] for line in payments[1:]} <= {"0", "1", "\\N"}


def test_the_same_tables_as_without_files(spark, data_dir):
    path = f"{data_dir}/odd"
    report = {r.table_name: r for r in delivery.load_star_schema_from_csv(spark, path, "t_csv").collect()}
    star.load_star_schema(spark, path, "t_plain")
    for table in star.STAR_TABLES:
        a, b = spark.table(f"t_csv.{table}"), spark.table(f"t_plain.{table}")
        assert a.schema == b.schema
        assert a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty(), table
        assert report[table].rows_written == a.count()
    assert spark.table("t_csv_quarantine.delivered_records").isEmpty()


def test_delivered_records_are_stored_once(spark, data_dir, tmp_path, monkeypatch):
    files = delivery.export_raw_tables(spark, f"{data_dir}/sf0.001", str(tmp_path / "out"))
    monkeypatch.setattr(delivery, "_new_folder", lambda _, name: str(tmp_path / "new" / name))
    delivery.load_delivery(spark, files, "t_once")
    assert [p.name for p in (tmp_path / "new").iterdir()] == ["delivered"]
    payments = spark.read.parquet(str(tmp_path / "new/delivered/payments.parquet"))
    assert payments.columns == SCHEMAS["payments"].names


def _raw_folder(spark, path, rows):
    """A raw folder holding ``rows`` by table, each a dict of the columns that aren't null."""
    for name in ("companies", "users", "credit_cards", "products", "payments"):
        spark.createDataFrame([tuple(r.get(c) for c in SCHEMAS[name].names) for r in rows.get(name, [])],
                              SCHEMAS[name]).write.parquet(f"{path}/{name}.parquet")
    return str(path)


def test_rows_are_counted_while_they_are_written(spark, tmp_path):
    day = dt.datetime(2022, 1, 1)
    folder = _raw_folder(spark, tmp_path / "raw", {
        "companies": [{"company_id": "b-1"}, {"company_id": "b-2", "country": ""}],
        "users": [{"id": 1, "source_file": "users_uk"}] * 2 + [
            {"id": 1, "name": "x", "source_file": "users_ca"}, {"id": 2, "source_file": "users_usa"}],
        "credit_cards": [{"id": "c-1"}] * 2,
        "payments": [{"id": "p-1", "received_at": day}] * 3 + [
            {"id": "p-2", "company_id": "b-9", "received_at": day},
            {"id": "p-3", "user_id": 1, "received_at": day}, {"id": "p-3", "user_id": 2, "received_at": day}]})
    report = delivery.load_star_schema_from_csv(spark, folder, "t_counted")
    assert report.inputFiles() == []  # nothing is read again for the counts
    assert {tuple(r) for r in report.collect()} == {
        ("company", 2, 2), ("user", 4, 2), ("credit_card", 2, 1), ("product", 0, 0), ("transaction", 6, 1),
        ("transaction_product", None, 0), ("credit_card_status", None, 1)}
    loaded = star.load_star_schema(spark, folder, "t_counted")
    assert loaded.inputFiles() == []
    assert {r.table_name: r.rows_rejected for r in loaded.collect() if r.rows_rejected} == {
        "user": 1, "transaction": 3}
    assert spark.table("t_counted_quarantine.transaction").count() == 3


def test_records_that_do_not_fit_are_kept_aside(spark, data_dir, tmp_path):
    files = delivery.export_raw_tables(spark, f"{data_dir}/sf0.001", str(tmp_path / "out"))
    before = {r.table_name: r.rows_read for r in delivery.load_delivery(spark, files, "t_unfit").collect()}
    # Made-up damage: a record cut short, one with a field too many, and a word for a number.
    (tmp_path / "out/companies/extra.csv").write_text(
        "company_id,company_name,phone,email,country,website\nb-x,cut\nb-y,a,b,c,d,e,f\nb-z,a,b,c,d,e\n")
    (tmp_path / "out/users/source_file=users_uk/extra.csv").write_bytes(
        b'"id","name","surname","phone","email","birth_date","country","city","postal_code","address"\r\n'
        b'"one","a","b","c","d","e","f","g","h","i"\r\n')
    after = {r.table_name: r.rows_read for r in delivery.load_delivery(spark, files, "t_unfit").collect()}
    assert (after["company"] - before["company"], after["user"] - before["user"]) == (3, 1)
    found = spark.table("t_unfit_quarantine.delivered_records").orderBy("record").collect()
    assert [(r.table_name, r.reason) for r in found] == [
        ("company", "another number of fields"), ("company", "another number of fields"),
        ("user", "id is not bigint")]
    assert found[0].record == "b-x,cut" and found[0].file.endswith("extra.csv")
    assert spark.table("t_unfit.company").where(F.col("company_id") == "b-z").count() == 1
