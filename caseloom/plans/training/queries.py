"""Entry points of the training workflow."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from caseloom.operators.ordered import with_row_number
from caseloom.operators.outbox import MessageTemplate
from caseloom.plans.accounts.requests import parse_account_forms, with_upload_validation
from caseloom.plans.training import messages, rosters
from caseloom.plans.training.sign_ups import (
    COORDINATOR_EMAIL,
    build_address_lists,
    with_slot_order,
    find_trainees_without_accounts,
    parse_sign_ups,
)
from caseloom.session import materialize, removes_its_steps
from caseloom.sources.store import Store
from caseloom.sources.tables import load


def _load_sign_ups(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_sign_ups(load(spark, data_dir, "form_submissions"))


@removes_its_steps
def training_rosters(
    spark: SparkSession,
    data_dir: str,
    *,
    template: MessageTemplate = messages.CONFIRMATION_TEMPLATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Add sign-ups not yet stored in ``output_dir`` to their slot rosters and return the full sign-up log."""
    submissions = load(spark, data_dir, "form_submissions")
    lookup_lists = load(spark, data_dir, "lookup_lists")
    store = Store.at(spark, output_dir)
    rosters.process_sign_ups(submissions, lookup_lists, store, template)
    return store.read("sign_up_log", rosters.LOG_SCHEMA)


def training_slot_links(
    spark: SparkSession, data_dir: str, *, coordinator: str = COORDINATOR_EMAIL
) -> DataFrame:
    """Return the slots numbered by start time, each with its attendee emails and a mailto link."""
    slots = with_slot_order(
        materialize(build_address_lists(_load_sign_ups(spark, data_dir), coordinator))
    )
    return slots.select(
        "slot_label",
        "slot_start",
        "slot_order",
        "signup_count",
        "emails",
        "compose_link",
    )


def training_confirmation_outbox(
    spark: SparkSession,
    data_dir: str,
    *,
    template: MessageTemplate = messages.CONFIRMATION_TEMPLATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Queue a confirmation with the meeting details for each sign-up, skipping those already queued."""
    confirmations = messages.build_confirmations(
        _load_sign_ups(spark, data_dir), load(spark, data_dir, "lookup_lists"), template
    )
    return Store.at(spark, output_dir).append_new(
        "confirmation_outbox", confirmations, ["seq"]
    )


@removes_its_steps
def training_followup_mailing(
    spark: SparkSession,
    data_dir: str,
    *,
    day: dt.date | None = None,
    through: dt.date | None = None,
    coordinator: str = COORDINATOR_EMAIL,
    template: MessageTemplate = messages.FOLLOW_UP_TEMPLATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Queue one follow-up to the attendees of each training day, or only of ``day``, and return the outbox.

    Each day is mailed only once, so pass ``through`` to exclude later days that may still receive sign-ups.
    """
    store = Store.at(spark, output_dir)
    recipients = messages.get_follow_up_recipients(
        _load_sign_ups(spark, data_dir), day, coordinator
    )
    if through:
        recipients = recipients.filter(recipients["training_day"] <= through)
    messages.queue_follow_ups(
        recipients, load(spark, data_dir, "lookup_lists"), store, template
    )
    return store.read("follow_up_outbox", messages.FOLLOW_UPS_SCHEMA)


def distinct_recipients(
    spark: SparkSession, data_dir: str, *, coordinator: str = COORDINATOR_EMAIL
) -> DataFrame:
    """Return each training day's follow-up recipients as numbered rows, for lists too long for a single message."""
    recipients = materialize(
        messages.get_follow_up_recipients(
            _load_sign_ups(spark, data_dir), coordinator=coordinator
        )
    )
    numbered = with_row_number(
        recipients, "recipient_no", ["slot_start", "seq"], ["training_day"]
    )
    return numbered.select("training_day", "recipient_no", "email")


def trained_without_account(
    spark: SparkSession, data_dir: str, *, as_of: dt.date = dt.date(2021, 10, 1)
) -> DataFrame:
    """Return people who were trained before ``as_of`` and still have no account."""
    forms = parse_account_forms(load(spark, data_dir, "form_submissions"))
    validated_forms = with_upload_validation(
        forms, load(spark, data_dir, "lookup_lists")
    )
    return find_trainees_without_accounts(
        _load_sign_ups(spark, data_dir), validated_forms, as_of
    )
