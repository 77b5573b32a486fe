"""Build the reply message and audit log row for each account request."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    array_size,
    col,
    concat,
    concat_ws,
    get,
    lit,
    struct,
    to_json,
    when,
)

from caseloom.functions.dates import (
    SHORT_DATETIME_FORMAT,
    DATE_AT_TIME_FORMAT,
    format_local_time,
)
from caseloom.functions.recode import case_when
from caseloom.functions.text import base_name, null_to_empty_string, percent_decode
from caseloom.operators.joins import hint_shuffle_join
from caseloom.operators.outbox import PENDING, MessageTemplate, with_selected_message
from caseloom.plans.accounts.requests import BULK, NONE, UPLOAD_RULES, full_name

REPLY_TO = "accounts@programme.example"
TEMPLATES = {
    "user_added": MessageTemplate(
        "Account request accepted",
        "We accepted your request of {submitted_text} for {user_name} ({email}) of {user_org}.\n"
        "Sign-in details will go straight to that address.",
    ),
    "upload_added": MessageTemplate(
        "Account request accepted",
        "We accepted {file_name}, sent on {submitted_text}, and will set up its {user_count} user(s).\n"
        "Sign-in details will go straight to each of them.",
    ),
    "duplicate": MessageTemplate(
        "This account was already requested",
        "{email} is already registered, for {original_first_name} {original_last_name} of {original_org}.\n"
        "{requested_by_name} ({requested_by_email}) asked for it on {requested_text}, so nothing was added.",
    ),
    "failure": MessageTemplate(
        "Account upload needs corrections",
        "We could not load {file_name}, sent on {submitted_text}, and added none of its users.\n"
        "{problems}\nPlease correct the sheet and send the form again.",
    ),
}
_ERROR_HEADINGS = {
    "missing_columns": "Columns that are absent or have blanks: ",
    "bad_email_names": "People whose address is not valid: ",
    "unknown_orgs": "Names that are not on the approved list: ",
}


def _format_upload_errors() -> Column:
    sections = [
        when(
            array_size(error_column) > 0,
            concat(lit(heading), array_join(error_column, "; ")),
        )
        for error_column, heading in _ERROR_HEADINGS.items()
    ]
    return concat_ws("\n", *sections)


def build_replies(
    decisions: DataFrame,
    original_accounts: DataFrame,
    templates: Mapping[str, MessageTemplate] = TEMPLATES,
    reply_to: str = REPLY_TO,
) -> DataFrame:
    """Build one pending message per form that requests accounts. ``templates`` must have the keys of ``TEMPLATES``."""
    is_bulk = col("request_kind") == BULK
    is_accepted = col("accepted")
    user = get("users", 0)
    requests = decisions.filter(col("request_kind") != NONE).join(
        hint_shuffle_join(original_accounts.drop("email")), "seq", "left"
    )
    enriched_requests = requests.withColumns(
        {
            "to_address": col("respondent.email"),
            "reply_to": lit(reply_to),
            "outcome": case_when(
                [(is_accepted, "success"), (is_bulk, "failure")], "duplicate"
            ),
            "submitted_text": format_local_time("submitted_at", DATE_AT_TIME_FORMAT),
            "file_name": when(is_bulk, percent_decode(base_name("upload_url"))),
        }
    )
    template_key = case_when(
        [(~is_accepted, col("outcome")), (is_bulk, "upload_added")], "user_added"
    )
    return with_selected_message(
        enriched_requests,
        template_key,
        templates,
        user_name=full_name(user),
        user_org=user["org"],
        requested_text=format_local_time("requested_at", DATE_AT_TIME_FORMAT),
        problems=_format_upload_errors(),
    ).select(
        "seq",
        "to_address",
        "reply_to",
        "outcome",
        "submitted_text",
        "file_name",
        "subject",
        "body",
        "status",
    )


def build_audit_log(processed_forms: DataFrame, replies: DataFrame) -> DataFrame:
    """Build one audit row per form that has a reply. Upload-specific columns are ``N/A`` for non-bulk requests."""
    upload_fields = {
        "upload_url": col("upload_url"),
        **{
            flag_column: col(flag_column).cast("string")
            for flag_column in [*UPLOAD_RULES, "all_ok"]
        },
        "detail": to_json(struct(*UPLOAD_RULES.values())),
    }
    is_bulk = col("request_kind") == BULK
    return processed_forms.join(
        hint_shuffle_join(replies.select("seq", "body")), "seq"
    ).select(
        "seq",
        format_local_time("submitted_at", SHORT_DATETIME_FORMAT).alias("submitted"),
        "business_date",
        null_to_empty_string("batch_id").alias("batch_id"),
        "respondent.*",
        *[
            when(is_bulk, value).otherwise("N/A").alias(name)
            for name, value in upload_fields.items()
        ],
        col("body").alias("message"),
        lit(PENDING).alias("message_status"),
    )
