import datetime as dt
from pathlib import Path

import pytest
from caseloom.plans.demographics import queries, sql
from caseloom.sources.store import Store
from tests.support import assert_matches_sql, make_lookup_lists, records


def test_rule_checks_write_every_failure(spark, data_dir, output_dir):
    summary = queries.contact_rule_checks(spark, data_dir, output_dir=output_dir)
    rows = assert_matches_sql(
        summary, data_dir, sql.CONTACT_RULE_COUNTS, free=["message"]
    )
    assert all((row["message"] is None) == row["passed"] for row in rows)
    assert Store(spark, output_dir).read("rule_failures").count() == sum(
        row["failed"] for row in rows
    )
