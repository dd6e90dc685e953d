"""Compare a Spark result with a DuckDB statement over the same raw folder."""

from __future__ import annotations

import datetime as _dt
import decimal
import math
import os

import duckdb

RAW_TABLES = ("payments", "companies", "users", "credit_cards", "products",
              "card_status_log", "text_files", "mappings", "nested_records",
              "body_readings", "temperature_readings")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def duck_rows(folder: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    for t in RAW_TABLES:
        path = f"{folder}/{t}.parquet"
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, int):
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (_dt.datetime, _dt.date)):
        return v.isoformat()
    return v


def normalise(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same(spark_df, folder: str, sql: str) -> int:
    got = normalise(spark_df.collect())
    want = normalise(duck_rows(folder, sql))
    assert len(got) == len(want), f"{len(got)} rows from Spark, {len(want)} expected"
    for g, w in zip(got, want):
        assert g == w, f"{g} != {w}"
    return len(got)
