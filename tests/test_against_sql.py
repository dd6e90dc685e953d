"""Every job with a DuckDB twin returns the same rows as that twin.

The twins state each result independently (plain SQL over the raw files,
brute force where Spark uses a scalable plan), on the sf0.01 tables and on the
small tables full of NULLs, repeated rows and repeated keys.
"""

import importlib

import pytest

from compare import assert_same

MODULES = ["paylens.plans.reports", "paylens.plans.star", "paylens.plans.checks",
           "paylens.plans.analysis", "paylens.plans.statistics", "paylens.plans.texts",
           "paylens.plans.delivery", "paylens.plans.behaviour"]


def _pairs():
    out = []
    for m in MODULES:
        try:
            mod = importlib.import_module(m)
        except ModuleNotFoundError:
            continue
        for name in sorted(dir(mod)):
            if not name.endswith("_SQL") or name.startswith("_") or "TABLES" in name:
                continue
            job = getattr(mod, name[:-4].lower(), None)
            if callable(job):
                out.append(pytest.param(job, getattr(mod, name), id=name[:-4].lower()))
    return out


@pytest.fixture(scope="module", autouse=True)
def _database(spark):
    spark.sql("CREATE DATABASE IF NOT EXISTS sales")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", _pairs())
def test_job_matches_sql(spark, data_dir, folder, job, sql):
    path = f"{data_dir}/{folder}"
    spark.sql("DROP TABLE IF EXISTS sales.credit_card_status_history")  # kept between runs
    assert_same(job(spark, path), path, sql)
