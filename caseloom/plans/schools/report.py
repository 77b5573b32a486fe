"""Populate the state school roster with case counts for each report date."""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, explode, lit

from caseloom.functions.dates import in_cutoff_window, next_cutoff_day
from caseloom.operators.joins import count_by, overlay_counts, with_lookup
from caseloom.operators.shape import filter_rows, label_subsets
from caseloom.session import materialize
from caseloom.sources.store import Replace, Store

# Time of day at which the reporting window closes.
CUTOFF = dt.time(15, 45)
# Maps each reportable person type to its roster column.
CASE_COLUMNS = {"Student": "student_cases", "Employee": "employee_cases"}


def with_state_code(cases: DataFrame, lookup_lists: DataFrame) -> DataFrame:
    """Add the ``state_code`` for the city's ``school_code``, or null if the crosswalk has no match."""
    return with_lookup(cases, lookup_lists, "school_codes", "school_code", "state_code")


def with_report_date(cases: DataFrame, cutoff: dt.time = CUTOFF) -> DataFrame:
    """Drop cases without ``reported_at`` and add ``report_date``, the business day whose report includes the case."""
    return filter_rows(cases, required=["reported_at"]).withColumn(
        "report_date", next_cutoff_day("reported_at", cutoff)
    )


def filter_reportable_cases(coded_cases: DataFrame) -> DataFrame:
    """Return the student and employee cases that have a state code."""
    return filter_rows(coded_cases, required=["state_code"]).filter(
        col("person_type").isin(*CASE_COLUMNS)
    )


def count_cases(coded_cases: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count student and employee cases per key. Rows are not deduplicated, so a case listed twice counts twice."""
    conditions = {
        column: col("person_type") == person_type
        for person_type, column in CASE_COLUMNS.items()
    }
    return count_by(coded_cases, keys, conditions)


def get_daily_cases(
    cases: DataFrame, lookup_lists: DataFrame, as_of: dt.date, cutoff: dt.time = CUTOFF
) -> DataFrame:
    """Return the cases reported between the previous cutoff and the ``as_of`` cutoff, with their state codes."""
    return with_state_code(
        cases.filter(in_cutoff_window("reported_at", as_of, cutoff)), lookup_lists
    )


def populate_roster(
    roster: DataFrame, daily_cases: DataFrame, as_of: dt.date
) -> DataFrame:
    """Set the roster's report date and daily case counts, overwriting any existing values."""
    dated_roster = roster.withColumn("report_date", lit(as_of))
    return overlay_counts(
        dated_roster, count_cases(daily_cases, ["state_code"]), ["state_code"]
    )


def build_audit_subsets(daily_cases: DataFrame) -> DataFrame:
    """Return one row per case for each of the four overlapping audit subsets it belongs to."""
    has_state_code = col("state_code").isNotNull()
    person_type = col("person_type")
    # Subset names match the ones the auditors use.
    subsets = {
        "with_NA": lit(True),
        "no_NA": has_state_code,
        "Students_no_NA": has_state_code & (person_type == "Student"),
        "Employees_no_NA": has_state_code & (person_type == "Employee"),
    }
    return label_subsets(daily_cases, subsets)


def get_audit_table_name(as_of: dt.date) -> str:
    """Return the audit table name for a report date."""
    return f"audit/{as_of.isoformat()}"


def build_audit_change(daily_cases: DataFrame, as_of: dt.date) -> dict[str, Replace]:
    """Build the store change that overwrites the audit subsets for a report date."""
    return {
        get_audit_table_name(as_of): Replace(
            build_audit_subsets(daily_cases), ["subset"]
        )
    }


def get_report_table_name(as_of: dt.date) -> str:
    """Return the report table name for a report date."""
    return f"reports/{as_of.isoformat()}"


def publish_audit(daily_cases: DataFrame, as_of: dt.date, store: Store) -> DataFrame:
    """Write the audit subsets with all case columns, partitioned by subset, and return them."""
    store.commit(build_audit_change(daily_cases, as_of))
    return store.read(get_audit_table_name(as_of))


def publish_daily_report(
    roster: DataFrame, daily_cases: DataFrame, as_of: dt.date, store: Store
) -> DataFrame:
    """Write a daily report and its audit subsets. A rerun overwrites only that date."""
    daily_cases = materialize(daily_cases)
    store.commit(
        {
            get_report_table_name(as_of): Replace(
                populate_roster(roster, daily_cases, as_of)
            )
        }
        | build_audit_change(daily_cases, as_of)
    )
    return store.read(get_report_table_name(as_of))


def backfill_reports(
    roster: DataFrame,
    cases: DataFrame,
    lookup_lists: DataFrame,
    store: Store,
    cutoff: dt.time = CUTOFF,
) -> DataFrame:
    """Write ``past_reports`` in a single pass over the cases, with one partition per report date that has cases."""
    coded_cases = with_state_code(with_report_date(cases, cutoff), lookup_lists)
    counts = materialize(count_cases(coded_cases, ["report_date", "state_code"]))
    # Safe to collect into one array: there is at most one element per calendar day.
    report_dates = counts.agg(collect_set("report_date")).scalar()
    daily_rosters = (
        roster.withColumn("days", report_dates)
        .withColumn("report_date", explode("days"))
        .drop("days")
    )
    reports = overlay_counts(daily_rosters, counts, ["report_date", "state_code"])
    store.commit({"past_reports": Replace(reports, ["report_date"])})
    return store.read("past_reports")
