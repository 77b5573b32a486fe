"""Outreach workflow entry points. Event times on the forms are local times in ``zone``."""

from pyspark.sql import DataFrame, SparkSession

from caseloom.operators.outbox import MessageTemplate
from caseloom.plans.outreach import events, forms, lifecycle, planning
from caseloom.plans.outreach.forms import LIST_QUESTIONS, TEXT_QUESTIONS, TIME_ZONE
from caseloom.session import removes_its_steps
from caseloom.sources.store import Store
from caseloom.sources.tables import load


def _load_tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return load(spark, data_dir, "form_submissions"), load(
        spark, data_dir, "lookup_lists"
    )


def _load_all_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    return forms.parse_event_forms(load(spark, data_dir, "form_submissions"))


def _load_current_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    return forms.get_current_forms(load(spark, data_dir, "form_submissions"))


def outreach_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each outreach form's answers as named columns."""
    return _load_all_forms(spark, data_dir).select(
        "seq", "response_id", *LIST_QUESTIONS, *TEXT_QUESTIONS
    )


def outreach_schedule(
    spark: SparkSession, data_dir: str, *, zone: str = TIME_ZONE
) -> DataFrame:
    """Return each form's event date, with the year inferred, and its start and end times in UTC."""
    scheduled = forms.with_schedule(_load_all_forms(spark, data_dir), zone)
    return scheduled.select(
        "seq", "response_id", "event_date", "duration_minutes", "start_utc", "end_utc"
    )


@removes_its_steps
def outreach_events(
    spark: SparkSession,
    data_dir: str,
    *,
    zone: str = TIME_ZONE,
    output_dir: str | None = None
) -> DataFrame:
    """Apply unprocessed forms to the events, partners and change feed in ``output_dir``, and return the events."""
    store = Store.at(spark, output_dir)
    lifecycle.apply_forms(*_load_tables(spark, data_dir), store, zone)
    return store.read("events", events.EVENTS_SCHEMA).drop("address", "description")


@removes_its_steps
def outreach_change_feed(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Idempotently record each form's insert, update, move or delete on the borough and citywide calendars."""
    store = Store.at(spark, output_dir)
    lifecycle.track_lifecycle(*_load_tables(spark, data_dir), store)
    return store.read("change_feed", lifecycle.CHANGE_FEED_SCHEMA)


def outreach_guest_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the guest list for each current event."""
    return events.explode_guests(
        _load_current_forms(spark, data_dir), load(spark, data_dir, "lookup_lists")
    )


def outreach_uninvited_staff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staff booked on current events who get no invitation because the directory has no email for them."""
    return events.find_uninvited_staff(
        _load_current_forms(spark, data_dir), load(spark, data_dir, "lookup_lists")
    )


@removes_its_steps
def outreach_event_partners(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Merge the forms into the stored table of current events by community partner."""
    return lifecycle.merge_partners(
        load(spark, data_dir, "form_submissions"), Store.at(spark, output_dir)
    )


def outreach_calendar_payloads(
    spark: SparkSession, data_dir: str, *, zone: str = TIME_ZONE
) -> DataFrame:
    """Return the calendar service's JSON payload for each current event."""
    current_events = events.build_calendar_events(
        _load_current_forms(spark, data_dir),
        load(spark, data_dir, "lookup_lists"),
        zone,
    )
    return events.build_calendar_payloads(current_events)


def outreach_resource_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    template: MessageTemplate = planning.RESOURCE_ALERT,
    output_dir: str | None = None
) -> DataFrame:
    """Idempotently queue an alert to the appropriate support team for each form that requests resources."""
    alerts = planning.build_resource_alerts(
        _load_all_forms(spark, data_dir),
        load(spark, data_dir, "lookup_lists"),
        template,
    )
    return (
        Store.at(spark, output_dir)
        .append_new("alert_outbox", alerts, ["seq"])
        .drop("status")
    )


def staff_double_bookings(
    spark: SparkSession, data_dir: str, *, zone: str = TIME_ZONE
) -> DataFrame:
    """Return staff who are booked on current events that overlap in time."""
    return planning.find_double_bookings(_load_current_forms(spark, data_dir), zone)


def outreach_coverage_by_zip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute events per 1,000 exposures by ZIP code and month to identify underserved areas."""
    tables = [
        load(spark, data_dir, name)
        for name in ("contacts", "contact_results", "lookup_lists")
    ]
    return planning.compute_coverage_by_zip(
        _load_current_forms(spark, data_dir), *tables
    )
