"""Compare each job that is fully expressible in SQL with its reference query, on sample and edge-case data."""

from importlib import import_module

import pytest

from tests.support import assert_matches_sql

WORKFLOWS = [
    "accounts",
    "demographics",
    "dictionary",
    "extracts",
    "identity",
    "outreach",
    "schools",
    "training",
]
PACKAGES = [*(f"caseloom.plans.{name}" for name in WORKFLOWS), "caseloom.streaming"]


def _discover_query_sql_pairs():
    for package in PACKAGES:
        sql_by_name = vars(import_module(f"{package}.sql"))
        for name, query in vars(import_module(f"{package}.queries")).items():
            if (
                getattr(query, "__module__", None) == f"{package}.queries"
                and name.upper() in sql_by_name
            ):
                yield pytest.param(query, sql_by_name[name.upper()], id=name)


@pytest.mark.parametrize(("query", "sql"), list(_discover_query_sql_pairs()))
def test_result_matches_sql(spark, data_dir, query, sql):
    assert_matches_sql(query(spark, data_dir), data_dir, sql)
