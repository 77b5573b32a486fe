"""Event planning reports for coordinators: resource needs, staff double bookings and underserved areas."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_size,
    arrays_overlap,
    col,
    explode,
    lit,
    when,
)

from caseloom.functions.columns import collect_list_sorted, string_array_literal
from caseloom.functions.dates import month_start, infer_upcoming_date
from caseloom.functions.display import rate
from caseloom.functions.text import null_to_empty_string, squeeze_white_space
from caseloom.operators.intervals import count_overlaps
from caseloom.operators.joins import (
    count_by,
    get_lookup_entries,
    get_lookup_keys,
    skew_join,
)
from caseloom.operators.outbox import MessageTemplate, with_message
from caseloom.plans.demographics.cohort import exposures, with_contact
from caseloom.plans.demographics.contacts import ZIP_LISTS, preferred_zip
from caseloom.plans.outreach.forms import TIME_ZONE, with_schedule
from caseloom.session import materialize

# Resource needs that are routed to the specialist team.
SPECIALIST_NEEDS = ("Communications", "Intergovernmental Affairs", "Testing Site")
RESOURCE_ALERT = MessageTemplate(
    "{title} - Resources Needed",
    "The organizer of {title} asks for:\n- {need_list}\n\n"
    "When: {month_day} from {start_time}, for {duration}\nWhere: {address}, {borough} {zip}\n"
    "People expected: {expected_attendees}\nAbout: {description}\n"
    "Notes on staff: {staffing_notes}\nNotes on supplies: {resource_notes}",
)


def build_resource_alerts(
    forms: DataFrame,
    lookup_lists: DataFrame,
    template: MessageTemplate = RESOURCE_ALERT,
) -> DataFrame:
    """Build a pending alert to the general or specialist team for each non-canceled form that requests resources."""
    recipients_by_audience = (
        get_lookup_entries(lookup_lists, "alert_recipients")
        .withColumn("email", squeeze_white_space("entry_value"))
        .filter(col("email") != "")
        .groupBy(col("entry_key").alias("audience"))
        .agg(array_join(collect_list_sorted("email", "seq"), ",").alias("recipients"))
    )
    needs_specialist = arrays_overlap(
        "resource_needs", string_array_literal(SPECIALIST_NEEDS)
    )
    resource_requests = forms.filter(
        col("is_live") & (array_size("resource_needs") > 0)
    ).withColumn("audience", when(needs_specialist, "specialist").otherwise("general"))
    with_recipients = skew_join(
        resource_requests, recipients_by_audience, ["audience"], "left"
    )
    return with_message(
        with_recipients, template, need_list=array_join("resource_needs", "\n- ")
    ).select(
        "seq",
        "response_id",
        col("resource_needs").alias("needs"),
        "audience",
        null_to_empty_string("recipients").alias("recipients"),
        col("respondent_email").alias("reply_to"),
        "subject",
        "body",
        "status",
    )


def find_double_bookings(current_forms: DataFrame, zone: str = TIME_ZONE) -> DataFrame:
    """Return bookings that overlap another booking for the same staff member, with the overlap count."""
    scheduled = with_schedule(current_forms, zone).filter(
        col("end_utc") > col("start_utc")
    )
    staff_name = explode(array_distinct("staff")).alias("staff_name")
    bookings = materialize(
        scheduled.select(staff_name, "response_id", "start_utc", "end_utc")
    )
    overlap_counts = count_overlaps(
        bookings, ["staff_name"], "response_id", "start_utc", "end_utc"
    )
    return overlap_counts.filter(col("overlap_count") > 0)


def compute_coverage_by_zip(
    current_forms: DataFrame,
    contacts: DataFrame,
    results: DataFrame,
    lookup_lists: DataFrame,
) -> DataFrame:
    """Compare event and exposure counts for each listed ZIP code and month that has at least one of either."""
    event_month = month_start(infer_upcoming_date("month_day", "submitted_at"))
    events = current_forms.select(
        "zip", event_month.alias("month"), lit(True).alias("is_event")
    )
    exposures_with_zip = with_contact(
        exposures(results), contacts.select("contact_id", preferred_zip().alias("zip"))
    )
    combined = events.union(
        exposures_with_zip.select("zip", month_start("intake_completed"), lit(False))
    ).dropna()
    counts = count_by(
        combined,
        ["zip", "month"],
        {"event_count": col("is_event"), "exposure_count": ~col("is_event")},
    )
    listed_zip_counts = counts.join(
        get_lookup_keys(lookup_lists, *ZIP_LISTS, name="zip"), "zip", "left_semi"
    )
    return listed_zip_counts.withColumn(
        "events_per_1000", rate("event_count", "exposure_count", 1000)
    )
