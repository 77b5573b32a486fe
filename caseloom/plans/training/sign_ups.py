"""Parsing and aggregation of training sign-ups and their time slots."""

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    concat,
    count,
    endswith,
    explode,
    lit,
    max_by,
)

from caseloom.functions.columns import ColumnOrName
from caseloom.functions.dates import (
    DATE_AT_TIME_FORMAT,
    add_minutes,
    date_from_parts,
    extract_int,
    format_local_time,
    timestamp_ntz_literal,
)
from caseloom.functions.forms import get_answer_text
from caseloom.functions.text import normalize_text, mailto_link
from caseloom.operators.ordered import concat_in_order, with_row_number
from caseloom.operators.shape import with_columns_evaluated_once
from caseloom.plans.accounts.registry import can_register
from caseloom.sources.forms import filter_by_form

COORDINATOR_EMAIL = "coordinator@training.example"
EMAIL_SEPARATOR = "; "
# Maps output column names to question titles on the sign-up form.
QUESTIONS = {
    "slot_label": "Scheduled Trainings",
    "first_name": "First Name",
    "last_name": "Last Name",
    "email": "Email",
    "org": "Organization",
}
_SLOT_LABEL_PATTERN = (
    r"(?s)\A.{4}(\d\d?)/(\d\d?)/(\d\d) (0?[1-9]|1[0-2]):([0-5]\d) [AP]M\z"
)


def slot_start(label: ColumnOrName) -> Column:
    """The time in a label like ``Mon 3/22/21 3:00 PM``; null if it has none. The weekday is not checked."""
    month, day, year, hour, minute = (
        extract_int(label, _SLOT_LABEL_PATTERN, group) for group in range(1, 6)
    )
    is_pm = endswith(label, lit("PM")).cast("int")
    midnight = date_from_parts(year + 2000, month, day).cast("timestamp_ntz")
    return add_minutes(midnight, (hour % 12 + is_pm * 12) * 60 + minute)


def slot_text() -> Column:
    """Format ``slot_start`` like ``Monday 3/22/21 at 3:00 PM``, deriving the weekday from the date."""
    return format_local_time("slot_start", f"EEEE {DATE_AT_TIME_FORMAT}")


def get_slot_time_key() -> Column:
    """Return the lookup key for a slot's meeting details, like ``3:00``."""
    return format_local_time("slot_start", "h:mm")


def parse_sign_ups(submissions: DataFrame) -> DataFrame:
    """Return one row per training submission, with its answers (``''`` if missing) and ``slot_start``."""
    answers = {name: get_answer_text(title) for name, title in QUESTIONS.items()}
    forms = with_columns_evaluated_once(
        filter_by_form(submissions, "training"), **answers
    ).select("seq", "submitted_at", *QUESTIONS)
    return with_columns_evaluated_once(forms, slot_start=slot_start("slot_label"))


def build_address_lists(
    sign_ups: DataFrame, coordinator: str = COORDINATOR_EMAIL
) -> DataFrame:
    """Return one row per slot, with its emails concatenated in sign-up order and a mailto link."""
    emails_by_slot = concat_in_order(
        sign_ups, ["slot_label"], "email", ["seq"], EMAIL_SEPARATOR
    )
    return with_compose_links(
        emails_by_slot.toDF("slot_label", "signup_count", "emails"), coordinator
    )


def with_compose_links(
    slots: DataFrame, coordinator: str = COORDINATOR_EMAIL
) -> DataFrame:
    """Add ``slot_start`` and ``compose_link`` to ``(slot_label, signup_count, emails)`` rows."""
    slots = slots.select(
        "slot_label",
        slot_start("slot_label").alias("slot_start"),
        "signup_count",
        "emails",
    )
    subject = concat(lit("Training on "), slot_text())
    return slots.withColumn("compose_link", mailto_link(coordinator, "emails", subject))


def with_slot_order(slots: DataFrame) -> DataFrame:
    """Add ``slot_order``, a row number ordered by start time with nulls last."""
    flagged = slots.withColumn("undated", col("slot_start").isNull())
    return with_row_number(
        flagged, "slot_order", ["undated", "slot_start", "slot_label"]
    ).drop("undated")


def find_trainees_without_accounts(
    sign_ups: DataFrame, validated_forms: DataFrame, as_of: dt.date
) -> DataFrame:
    """Return one row per email for people trained before ``as_of`` who have no account.

    ``was_requested`` is true if an account was requested but not registered.
    """
    trainees = (
        sign_ups.filter(col("slot_start") < timestamp_ntz_literal(as_of))
        .groupBy(normalize_text("email").alias("email"))
        .agg(
            max_by("org", "seq").alias("org"),
            count("*").alias("signup_count"),
            F.max("slot_start").alias("last_slot"),
        )
        .filter(col("email") != "")
    )
    account_requests = (
        validated_forms.select(
            can_register().alias("registers"), explode("users.email").alias("email")
        )
        .groupBy(normalize_text("email").alias("email"))
        .agg(bool_or("registers").alias("has_account"))
    )
    has_account = col("has_account")
    unregistered = trainees.join(account_requests, "email", "left").filter(
        ~has_account.eqNullSafe(True)
    )
    return unregistered.withColumn("was_requested", has_account.isNotNull()).drop(
        "has_account"
    )
