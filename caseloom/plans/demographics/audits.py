"""Data quality checks on the contact data used by the report."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, min_by, struct, when

from caseloom.functions.columns import null_to_zero
from caseloom.functions.dates import iso_date, month_start
from caseloom.functions.text import blank_to_null
from caseloom.operators.joins import get_lookup_keys, skew_join, with_lookup
from caseloom.operators.rules import ValidationRule, rule_failures, summarize_validation
from caseloom.plans.demographics.contacts import ZIP_LISTS
from caseloom.sources.store import Replace, Store


def find_zip_conflicts(contacts: DataFrame, lookup_lists: DataFrame) -> DataFrame:
    """For each permanent ZIP, compare contact-reported boroughs with the two ZIP lookups and count conflicts."""
    borough_counts = (
        contacts.filter(col("permanent_zip") != "")
        .groupBy(
            col("permanent_zip").alias("zip"),
            blank_to_null("permanent_borough").alias("stated"),
        )
        .count()
    )
    enriched_counts = with_lookup(
        borough_counts, lookup_lists, "zip_main", "zip", "main_borough"
    )
    enriched_counts = with_lookup(
        enriched_counts, lookup_lists, "zip_backfill", "zip", "backfill_borough"
    )
    stated_borough = col("stated")
    count = col("count")
    is_conflict = stated_borough != coalesce("main_borough", "backfill_borough")
    return enriched_counts.groupBy("zip", "main_borough", "backfill_borough").agg(
        F.sum(count).alias("contact_count"),
        null_to_zero(F.sum(when(stated_borough.isNotNull(), count))).alias(
            "stated_count"
        ),
        min_by(
            stated_borough,
            when(stated_borough.isNotNull(), struct(-count, stated_borough)),
        ).alias("top_stated_borough"),
        null_to_zero(F.sum(when(is_conflict, count))).alias("conflict_count"),
    )


def get_standard_rules() -> list[ValidationRule]:
    """Return the default validation rules for contacts."""
    is_valid_birth_date = iso_date("birth_date") <= col("modified_at").cast("date")
    is_five_digit_zip = col("permanent_zip").rlike(r"\A[0-9]{5}\z")
    return [
        ValidationRule(
            "last_name_present",
            "last_name",
            col("last_name") != "",
            "{failed} of {checked} lack a last name",
        ),
        ValidationRule(
            "birth_date_valid",
            "birth_date",
            is_valid_birth_date,
            "{failed} of {checked} lack a possible birth date",
        ),
        ValidationRule(
            "zip_format",
            "permanent_zip",
            is_five_digit_zip,
            "{failed} of {checked} lack a five-digit ZIP",
        ),
        ValidationRule(
            "zip_listed",
            "permanent_zip",
            col("zip_is_listed"),
            "{distinct_bad_values} ZIPs are on no list",
        ),
    ]


def validate_contacts(
    contacts: DataFrame,
    lookup_lists: DataFrame,
    rules: Sequence[ValidationRule],
    store: Store,
) -> DataFrame:
    """Write all failures to ``rule_failures`` and return a summary by last-modified month and rule.

    Rules can reference ``zip_is_listed`` in addition to the contact columns.
    """
    known_zips = get_lookup_keys(
        lookup_lists, *ZIP_LISTS, name="permanent_zip"
    ).withColumn("zip_is_listed", lit(True))
    enriched_contacts = skew_join(
        contacts, known_zips, ["permanent_zip"], "left"
    ).withColumns(
        {
            "zip_is_listed": col("zip_is_listed").isNotNull(),
            "month": month_start("modified_at"),
        }
    )
    store.commit(
        {
            "rule_failures": Replace(
                rule_failures(enriched_contacts, rules, ["contact_id"])
            )
        }
    )
    return summarize_validation(enriched_contacts, rules, ["month"])
