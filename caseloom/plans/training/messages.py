"""Build a confirmation message for each sign-up and a follow-up message for each training day."""

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, date_format, inline, lit, struct, to_date

from caseloom.functions.dates import SHORT_DATE_FORMAT
from caseloom.functions.text import line_breaks_to_text, null_to_empty_string
from caseloom.operators.joins import get_settings_struct, with_lookup
from caseloom.operators.keyed import first_per_key
from caseloom.operators.ordered import concat_in_order
from caseloom.operators.outbox import MessageTemplate, with_message
from caseloom.plans.training.sign_ups import (
    COORDINATOR_EMAIL,
    get_slot_time_key,
    slot_text,
)
from caseloom.session import materialize
from caseloom.sources.store import Append, Store

CONFIRMATION_TEMPLATE = MessageTemplate(
    "You are signed up: training on {slot_text}",
    "We have saved you a place at the training on {slot_text}.<br><br>"
    "Join online: {url}<br>Or dial in: {phone}<br>Meeting ID: {meeting_id}",
)
FOLLOW_UP_TEMPLATE = MessageTemplate(
    "Materials from the training on {day_label}",
    "Thank you for joining us on {day_label}. Everything we went through is here:\n\n"
    "Recording: {video}\nSlides: {slides}\nCall script: {script}\nCommon questions: {faq}\nRoles: {roles}",
)
# Lookup list name for each meeting detail, and the settings keys for the follow-up's resource links.
MEETING_DETAILS = {
    "url": "slot_url",
    "phone": "slot_phone",
    "meeting_id": "slot_meeting_id",
}
RESOURCES = ("video", "slides", "script", "faq", "roles")
FOLLOW_UPS_SCHEMA = """
    training_day DATE, day_label STRING, bcc STRING, recipient_count BIGINT, links ARRAY<STRING>, subject STRING,
    body STRING, status STRING"""


def build_confirmations(
    sign_ups: DataFrame,
    lookup_lists: DataFrame,
    template: MessageTemplate = CONFIRMATION_TEMPLATE,
) -> DataFrame:
    """Build a pending confirmation, in HTML and plain text, for each sign-up with a non-null ``slot_start``."""
    scheduled = sign_ups.dropna(subset=["slot_start"]).withColumns(
        {"slot_text": slot_text(), "clock": get_slot_time_key()}
    )
    for column, list_name in MEETING_DETAILS.items():
        scheduled = with_lookup(scheduled, lookup_lists, list_name, "clock", column)
    return with_message(scheduled, template).select(
        "seq",
        col("email").alias("to_address"),
        "slot_text",
        *MEETING_DETAILS,
        "subject",
        col("body").alias("body_html"),
        line_breaks_to_text("body").alias("body_text"),
        "status",
    )


def get_follow_up_recipients(
    sign_ups: DataFrame,
    day: dt.date | None = None,
    coordinator: str = COORDINATOR_EMAIL,
) -> DataFrame:
    """Return recipients deduplicated by training day and email, keeping the earliest slot and sign-up.

    If ``day`` is given, only that day is included. The coordinator is added to each day with a null ``slot_start``
    and ``seq``, and so sorts first.
    """
    scheduled = sign_ups.withColumn("training_day", to_date("slot_start"))
    scheduled = scheduled.filter(
        col("training_day") == day if day else col("training_day").isNotNull()
    )
    coordinator_entry = struct(
        lit(coordinator).alias("email"),
        lit(None).alias("slot_start"),
        lit(None).alias("seq"),
    )
    recipients = scheduled.select(
        "training_day",
        inline(array(struct("email", "slot_start", "seq"), coordinator_entry)),
    )
    return first_per_key(
        recipients.filter(col("email") != ""),
        ["training_day", "email"],
        ["slot_start", "seq"],
    )


def build_follow_ups(
    recipients: DataFrame,
    lookup_lists: DataFrame,
    template: MessageTemplate = FOLLOW_UP_TEMPLATE,
) -> DataFrame:
    """Build one pending follow-up message per training day, with links to the training resources."""
    emails_by_day = concat_in_order(
        recipients, ["training_day"], "email", ["slot_start", "seq"], ","
    )
    links = {name: null_to_empty_string(col("settings")[name]) for name in RESOURCES}
    message_inputs = emails_by_day.withColumn(
        "settings", get_settings_struct(lookup_lists, "settings", RESOURCES)
    ).select(
        "training_day",
        date_format("training_day", SHORT_DATE_FORMAT).alias("day_label"),
        col("joined").alias("bcc"),
        col("item_count").alias("recipient_count"),
        array(*links.values()).alias("links"),
        "settings",
    )
    return with_message(message_inputs, template, **links).drop("settings")


def queue_follow_ups(
    recipients: DataFrame,
    lookup_lists: DataFrame,
    store: Store,
    template: MessageTemplate = FOLLOW_UP_TEMPLATE,
) -> None:
    """Append a follow-up for each training day not already in the outbox, and log one row per recipient."""
    new_recipients = materialize(
        store.unseen(recipients, "follow_up_outbox", ["training_day"])
    )
    if not new_recipients.isEmpty():
        store.commit(
            {
                "follow_up_outbox": Append(
                    build_follow_ups(new_recipients, lookup_lists, template)
                ),
                "follow_up_log": Append(new_recipients.select("training_day", "email")),
            }
        )
