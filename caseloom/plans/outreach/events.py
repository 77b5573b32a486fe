"""Build calendar events, guest lists, partner rows and payloads from the current forms."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    concat,
    count,
    explode,
    posexplode,
    struct,
    to_json,
    transform,
)

from caseloom.functions.columns import collect_list_sorted, null_to_empty_array
from caseloom.functions.recode import map_codes
from caseloom.functions.text import render_template, squeeze_white_space
from caseloom.operators.joins import get_lookup_entries, with_lookup
from caseloom.operators.shape import filter_rows
from caseloom.plans.outreach.forms import TIME_ZONE, event_id, with_schedule

# Calendar color IDs, and the default for unmapped colors.
COLOR_IDS = {"Blue": 7, "Green": 2, "Yellow": 5, "Orange": 6, "Red": 11}
DEFAULT_COLOR_ID = 1
# Templates for a calendar entry's text fields.
LOCATION_TEMPLATE = "{address}\n{borough}, NY {zip}"
DESCRIPTION_TEMPLATE = (
    "{description}\n\nEvent Status: {status}\n\nUpdate Event: \n{edit_url}"
)

EVENTS_SCHEMA = """
    response_id STRING, seq BIGINT, event_id STRING, title STRING, status STRING, zip STRING, borough STRING,
    calendar STRING, color_id INT, start_utc STRING, end_utc STRING, guests ARRAY<STRING>, partners ARRAY<STRING>,
    edit_url STRING, address STRING, description STRING"""
PARTNER_ATTRIBUTES = (
    "month_day",
    "start_time",
    "title",
    "address",
    "borough",
    "zip",
    "description",
    "event_type",
    "initiative",
    "target_market",
)


def with_calendar(forms: DataFrame, lookup_lists: DataFrame) -> DataFrame:
    """Add the ``calendar`` for each form's borough, or null if there is no match."""
    return with_lookup(forms, lookup_lists, "calendars", "borough", "calendar")


def _get_staff_directory(lookup_lists: DataFrame) -> DataFrame:
    return get_lookup_entries(lookup_lists, "staff_directory").select(
        col("seq").alias("listed_at"),
        squeeze_white_space("entry_key").alias("staff_name"),
        squeeze_white_space("entry_value").alias("staff_email"),
    )


def with_guests(forms: DataFrame, lookup_lists: DataFrame) -> DataFrame:
    """Add ``guests``, a deduplicated email list: the respondent first, then the selected staff in directory order."""
    # A form matches each directory row at most once, so the directory size bounds each group.
    staff_emails = (
        forms.select("seq", explode(array_distinct("staff")).alias("staff_name"))
        .join(_get_staff_directory(lookup_lists), "staff_name")
        .groupBy("seq")
        .agg(collect_list_sorted("staff_email", "listed_at").alias("staff_emails"))
    )
    all_emails = concat(array("respondent_email"), null_to_empty_array("staff_emails"))
    guests = array_distinct(F.filter(all_emails, lambda email: email != ""))
    return (
        forms.join(staff_emails, "seq", "left")
        .withColumn("guests", guests)
        .drop("staff_emails")
    )


def explode_guests(current_forms: DataFrame, lookup_lists: DataFrame) -> DataFrame:
    """Return one numbered row per event and guest."""
    guests = with_guests(current_forms, lookup_lists).select(
        "response_id", posexplode("guests").alias("pos", "email")
    )
    return guests.select("response_id", (col("pos") + 1).alias("guest_no"), "email")


def find_uninvited_staff(
    current_forms: DataFrame, lookup_lists: DataFrame
) -> DataFrame:
    """Return assigned staff who have no email address in the directory, with their event counts."""
    assignments = current_forms.select(
        explode(array_distinct("staff")).alias("staff_name")
    )
    staff_with_email = _get_staff_directory(lookup_lists).filter(
        col("staff_email") != ""
    )
    return (
        assignments.groupBy("staff_name")
        .agg(count("*").alias("event_count"))
        .join(staff_with_email, "staff_name", "left_anti")
    )


def explode_partners(current_forms: DataFrame) -> DataFrame:
    """Return one numbered row per event and community partner, with the event's main attributes."""
    partners = current_forms.select(
        "response_id",
        *PARTNER_ATTRIBUTES,
        posexplode("partners").alias("pos", "partner"),
    )
    return partners.select(
        "response_id",
        (col("pos") + 1).alias("partner_no"),
        "partner",
        *PARTNER_ATTRIBUTES,
    )


def build_calendar_events(
    current_forms: DataFrame, lookup_lists: DataFrame, zone: str = TIME_ZONE
) -> DataFrame:
    """Return one event per current form, conforming to ``EVENTS_SCHEMA``."""
    enriched = with_calendar(
        with_schedule(with_guests(current_forms, lookup_lists), zone), lookup_lists
    )
    return with_lookup(
        enriched, lookup_lists, "zip_colors", "zip_label", "color"
    ).select(
        "response_id",
        "seq",
        event_id().alias("event_id"),
        "title",
        "status",
        "zip",
        "borough",
        "calendar",
        map_codes("color", COLOR_IDS, DEFAULT_COLOR_ID).alias("color_id"),
        "start_utc",
        "end_utc",
        "guests",
        "partners",
        "edit_url",
        "address",
        "description",
    )


def build_calendar_payloads(events: DataFrame) -> DataFrame:
    """Build the calendar service's JSON payload for each event that has a start and end time."""

    def to_datetime_struct(column: str) -> Column:
        return struct(col(column).alias("dateTime"))

    text_columns = {
        "summary": render_template("{title}"),
        "location": render_template(LOCATION_TEMPLATE),
        "description": render_template(DESCRIPTION_TEMPLATE),
    }
    payload = struct(
        *text_columns,
        to_datetime_struct("start_utc").alias("start"),
        to_datetime_struct("end_utc").alias("end"),
        transform("guests", lambda email: struct(email.alias("email"))).alias(
            "attendees"
        ),
        col("color_id").alias("colorId"),
    )
    scheduled = filter_rows(events, required=["start_utc", "end_utc"])
    return scheduled.withColumns(text_columns).select(
        "response_id", *text_columns, to_json(payload).alias("payload")
    )
