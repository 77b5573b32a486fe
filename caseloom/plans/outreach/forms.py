"""Parse outreach forms into named columns. An edit resubmits the whole form under the same ``response_id``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, left, lit, sha2, substr, substring

from caseloom.functions.dates import (
    UTC_TIMESTAMP_FORMAT,
    add_minutes,
    duration_minutes,
    minute_of_day,
    format_local_time,
    infer_upcoming_date,
    utc_interval,
)
from caseloom.functions.forms import answer, answer_values
from caseloom.operators.keyed import latest_per_key
from caseloom.operators.shape import with_columns_evaluated_once
from caseloom.sources.forms import filter_by_form

# Time zone of the times entered on the form, and the status that cancels an event.
TIME_ZONE = "America/New_York"
CANCELED = "Canceled"
# Column names mapped to question titles: multi-value questions first, then single-value questions.
LIST_QUESTIONS = {
    "staff": "Staff",
    "partners": "Community Partners",
    "resource_needs": "Do you need support from the following resources?",
}
TEXT_QUESTIONS = {
    "month_day": "Event Date",
    "start_time": "Event Start Time",
    "duration": "Event Duration (HH:MM)",
    "title": "Event Title",
    "address": "Address",
    "zip_label": "ZIP Code",
    "description": "Event Description",
    "status": "Event Status",
    "expected_attendees": "Expected Number of Attendees",
    "staffing_notes": "Additional Staffing Needs (Canvassers or Additional Campaign Team)",
    "resource_notes": (
        "Please list any additional resources needed to execute this event (number of mask, palm cards, languages)"
    ),
    "event_type": "Event Type",
    "initiative": "Initiative",
    "target_market": "Target Market",
}


def event_id() -> Column:
    """Derive a deterministic calendar event ID from ``response_id``, so a replay produces the same ID."""
    return concat(lit("ev"), left(sha2("response_id", 256), lit(32)))


def parse_event_forms(submissions: DataFrame) -> DataFrame:
    """Return one row per outreach form with its answers, ``is_live``, and the ``zip`` and ``borough`` from its ZIP label."""
    answer_columns = [
        answer_values(title).alias(name) for name, title in LIST_QUESTIONS.items()
    ]
    answer_columns += [
        answer(title).alias(name) for name, title in TEXT_QUESTIONS.items()
    ]
    metadata_columns = [
        "seq",
        "response_id",
        "submitted_at",
        "respondent_email",
        "edit_url",
    ]
    return (
        filter_by_form(submissions, "outreach")
        .select(*metadata_columns, *answer_columns)
        .withColumns(
            {
                "zip": substring("zip_label", 1, 5),
                "borough": substr("zip_label", lit(9)),
                "is_live": ~col("status").eqNullSafe(CANCELED),
            }
        )
    )


def get_latest_forms(submissions: DataFrame) -> DataFrame:
    """Return the latest form for each response, including canceled ones. Deduplicates before parsing."""
    forms = (
        filter_by_form(submissions, "outreach")
        .filter(col("response_id").isNotNull())
        .drop("upload_cells")
    )
    return parse_event_forms(
        latest_per_key(forms, ["response_id", "form_name"], ["seq"])
    )


def get_current_forms(submissions: DataFrame) -> DataFrame:
    """Return the latest form for each event that is not canceled."""
    return get_latest_forms(submissions).filter("is_live")


def with_schedule(forms: DataFrame, zone: str = TIME_ZONE) -> DataFrame:
    """Add ``event_date`` and ``duration_minutes``, plus ``start_utc`` and ``end_utc`` as strings that sort chronologically."""
    parsed = with_columns_evaluated_once(
        forms,
        event_date=infer_upcoming_date("month_day", "submitted_at"),
        duration_minutes=duration_minutes("duration"),
        start_minute=minute_of_day("start_time"),
    )
    local_start = add_minutes(
        col("event_date").cast("timestamp_ntz"), col("start_minute")
    )
    start, end = utc_interval(local_start, col("duration_minutes"), zone)
    scheduled = with_columns_evaluated_once(
        parsed,
        start_utc=format_local_time(start, UTC_TIMESTAMP_FORMAT),
        end_utc=format_local_time(end, UTC_TIMESTAMP_FORMAT),
    )
    return scheduled.drop("start_minute")
