"""Monitor cases missing from the daily reports and track case clusters by school."""

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    col,
    collect_set,
    count,
    count_if,
    date_from_unix_date,
    explode,
    flatten,
    sequence,
    to_date,
    transform,
    unix_date,
    when,
)

from caseloom.functions.dates import combine_date_time
from caseloom.functions.display import percent, rate
from caseloom.functions.recode import case_when
from caseloom.functions.text import is_blank
from caseloom.operators.keyed import first_per_key
from caseloom.operators.shape import filter_rows
from caseloom.plans.schools.report import (
    CUTOFF,
    filter_reportable_cases,
    with_report_date,
    with_state_code,
)


def count_late_cases(cases: DataFrame, cutoff: dt.time = CUTOFF) -> DataFrame:
    """For each report date, count the late-arriving cases entered after that report's cutoff."""
    entered_at = col("entered_at")
    is_late = entered_at > combine_date_time("report_date", cutoff)
    by_report_date = with_report_date(cases, cutoff).groupBy("report_date")
    return by_report_date.agg(
        count("*").alias("case_count"),
        count_if(is_late).alias("late_count"),
        count_if(entered_at.isNull()).alias("unknown_count"),
        F.max(when(is_late, entered_at)).alias("last_entered"),
    ).withColumn("late_pct", percent("late_count", "case_count"))


def find_unmatched_codes(
    cases: DataFrame, roster: DataFrame, lookup_lists: DataFrame
) -> DataFrame:
    """Return school codes with no matching roster row, with the reason and the number of affected cases."""
    counts_by_code = cases.groupBy("school_code").agg(
        count("*").alias("case_count"),
        F.min("reported_at").alias("first_reported"),
        F.max("reported_at").alias("last_reported"),
    )
    unmatched = with_state_code(counts_by_code, lookup_lists).join(
        roster, "state_code", "left_anti"
    )
    reason_rules = [
        (col("state_code").isNotNull(), "not_on_roster"),
        (is_blank("school_code"), "no_code"),
    ]
    reason = case_when(reason_rules, "unmapped").alias("reason")
    return unmatched.select(
        "school_code",
        "state_code",
        reason,
        "case_count",
        "first_reported",
        "last_reported",
    )


def compute_rolling_cases(
    cases: DataFrame, roster: DataFrame, lookup_lists: DataFrame, window_days: int = 7
) -> DataFrame:
    """For each school and day with cases, return the daily and trailing-window distinct case counts and the window rate."""
    reportable_cases = filter_reportable_cases(
        with_state_code(filter_rows(cases, required=["reported_at"]), lookup_lists)
    )
    # Explode each case to one row per day whose window contains it, so a plain count replaces a distinct count.
    dates_by_case = reportable_cases.groupBy("state_code", "case_id").agg(
        collect_set(to_date("reported_at")).alias("dates")
    )
    window_end_days = transform(
        "dates", lambda day: sequence(unix_date(day), unix_date(day) + window_days - 1)
    )
    case_date = date_from_unix_date("day")
    daily_counts = (
        dates_by_case.select(
            "state_code",
            "dates",
            explode(array_distinct(flatten(window_end_days))).alias("day"),
        )
        .groupBy("state_code", case_date.alias("case_date"))
        .agg(
            count_if(array_contains("dates", case_date)).alias("day_cases"),
            count("*").alias("week_cases"),
        )
        .filter(col("day_cases") > 0)
    )
    population = (col("students_enrolled").cast("long") + col("staff_total")).alias(
        "population"
    )
    schools = first_per_key(
        roster.select("state_code", "row_no", population), ["state_code"], ["row_no"]
    ).drop("row_no")
    return daily_counts.join(schools, "state_code").withColumn(
        "week_rate", rate("week_cases", "population", 1000)
    )
