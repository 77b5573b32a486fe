"""Entry points of the account workflow."""

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from caseloom.operators.outbox import MessageTemplate
from caseloom.plans.accounts import registry, requests
from caseloom.plans.accounts.intake import Intake
from caseloom.plans.accounts.replies import REPLY_TO, TEMPLATES, build_audit_log
from caseloom.session import removes_its_steps, new_work_folder
from caseloom.sources.event_log import append_events
from caseloom.sources.folders import scan_folder
from caseloom.sources.forms import explode_answers, parse_submissions
from caseloom.sources.store import Replace, Store
from caseloom.sources.tables import load


def _load_account_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    return requests.parse_account_forms(load(spark, data_dir, "form_submissions"))


def _build_intake(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, **reply_options
) -> Intake:
    submissions = load(spark, data_dir, "form_submissions")
    lookup_lists = load(spark, data_dir, "lookup_lists")
    return Intake(
        submissions, lookup_lists, Store.at(spark, output_dir), **reply_options
    )


def form_submission_scan(
    spark: SparkSession,
    data_dir: str,
    *,
    log_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Parse a JSON log of form events into one row per answer. Malformed events are quarantined in ``set_aside``.

    Without ``log_dir``, the stored submissions are first written out as a log.
    """
    events_dir = log_dir or new_work_folder(spark, "form-events")
    if not log_dir:
        append_events(load(spark, data_dir, "form_submissions"), events_dir)
    submissions, malformed_events = parse_submissions(spark.read.text(events_dir))
    Store.at(spark, output_dir).commit({"set_aside": Replace(malformed_events)})
    return explode_answers(submissions)


def account_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the users requested on account forms: the respondent, one other person, or the rows of an upload."""
    return requests.explode_requested_users(_load_account_forms(spark, data_dir))


def upload_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each uploaded sheet for required columns, email format and approved organizations."""
    return requests.validate_uploads(
        _load_account_forms(spark, data_dir), load(spark, data_dir, "lookup_lists")
    )


def upload_row_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the invalid rows of each rejected upload, so the submitter does not have to search a long sheet."""
    return requests.find_row_errors(
        _load_account_forms(spark, data_dir), load(spark, data_dir, "lookup_lists")
    )


def organization_name_suggestions(
    spark: SparkSession, data_dir: str, *, max_distance: int = 3
) -> DataFrame:
    """Suggest the closest approved organization for each misspelt organization name in a request."""
    lookup_lists = load(spark, data_dir, "lookup_lists")
    return requests.suggest_organizations(
        account_requests(spark, data_dir), lookup_lists, max_distance
    )


@removes_its_steps
def account_intake(
    spark: SparkSession,
    data_dir: str,
    *,
    templates: Mapping[str, MessageTemplate] = TEMPLATES,
    reply_to: str = REPLY_TO,
    upload_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Process the account forms not yet recorded in ``output_dir`` and return the full registry.

    Uploads that are not embedded in the forms are read from the workbooks under ``upload_dir``.
    """
    intake = _build_intake(
        spark, data_dir, output_dir, templates=templates, reply_to=reply_to
    )
    if upload_dir:
        with_uploads = requests.attach_uploads(
            intake.submissions, scan_folder(spark, upload_dir)
        )
        intake = replace(intake, submissions=with_uploads)
    intake.commit()
    return intake.store.read("registry", registry.REGISTRY_SCHEMA)


def account_duplicate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rejected individual requests, each with the account it duplicates."""
    intake = _build_intake(spark, data_dir)
    return registry.count_existing_accounts(intake.decided).join(
        intake.originals.drop("email"), "seq"
    )


def account_day_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the accepted forms and added users per business date."""
    return registry.day_index(_build_intake(spark, data_dir).decided)


@removes_its_steps
def account_processing_log(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Log each request once, with its submitter, batch and upload validation results. Stored rows include the reply."""
    intake = _build_intake(spark, data_dir, output_dir)
    return intake.store.append_new(
        "processing_log", build_audit_log(intake.issued, intake.outbox), ["seq"]
    ).drop("message")


@removes_its_steps
def account_reply_outbox(
    spark: SparkSession,
    data_dir: str,
    *,
    templates: Mapping[str, MessageTemplate] = TEMPLATES,
    reply_to: str = REPLY_TO,
    output_dir: str | None = None,
) -> DataFrame:
    """Idempotently queue a success, duplicate or failure reply for each request."""
    intake = _build_intake(
        spark, data_dir, output_dir, templates=templates, reply_to=reply_to
    )
    return intake.store.append_new("reply_outbox", intake.outbox, ["seq"]).drop(
        "reply_to"
    )
