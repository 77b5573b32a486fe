"""Entry points for the demographics workflow."""

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from caseloom.functions.text import fill_missing
from caseloom.operators.crosstab import Measure, crosstab, to_report_layout
from caseloom.operators.rules import ValidationRule
from caseloom.plans.demographics import audits, report
from caseloom.sources.lookups import override_list_from_file
from caseloom.sources.store import Store
from caseloom.sources.tables import load

AS_OF = dt.date(2021, 1, 10)
OUTCOME_MEASURES: Mapping[str, Measure] = {}


def zip_borough_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the ZIP lookups with contact-reported boroughs to find unmatched and conflicting ZIPs."""
    return audits.find_zip_conflicts(
        load(spark, data_dir, "contacts"), load(spark, data_dir, "lookup_lists")
    )


def contact_rule_checks(
    spark: SparkSession,
    data_dir: str,
    *,
    rules: Sequence[ValidationRule] | None = None,
    output_dir: str | None = None
) -> DataFrame:
    """Validate all contacts against ``rules``, write the failures and return a monthly summary."""
    return audits.validate_contacts(
        load(spark, data_dir, "contacts"),
        load(spark, data_dir, "lookup_lists"),
        audits.get_standard_rules() if rules is None else rules,
        Store.at(spark, output_dir),
    )
