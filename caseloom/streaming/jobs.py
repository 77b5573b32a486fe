"""Streaming jobs. Each writes to the store at ``output_dir``; ``every`` is the trigger interval (see ``start_job``).

No job uses a watermark, so late data is never dropped.
"""

import datetime as dt
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, window
from pyspark.sql.streaming import StreamingQuery

from caseloom.operators.shape import union_by_name
from caseloom.plans.accounts.intake import Intake
from caseloom.plans.accounts.registry import with_acceptance_status, extract_emails
from caseloom.plans.accounts.requests import (
    BUSINESS_DATE_OFFSET_MINUTES,
    parse_account_forms,
    with_upload_validation,
)
from caseloom.plans.extracts.files import DELIVERY_ORDER, Extracts, Feed, Selection
from caseloom.plans.extracts.snapshot import build_snapshot
from caseloom.plans.outreach.lifecycle import track_lifecycle
from caseloom.plans.schools.report import (
    CUTOFF,
    count_cases,
    filter_reportable_cases,
    with_report_date,
    with_state_code,
)
from caseloom.plans.sms.responses import ingest
from caseloom.plans.training.rosters import process_sign_ups
from caseloom.session import checkpoint, materialize, temporary_setting
from caseloom.sources.folders import list_folder, watch_folder
from caseloom.sources.store import Append, Merge, Store
from caseloom.streaming.batches import start_job

COUNTERS_SCHEMA = """
    business_date DATE, window_start TIMESTAMP_NTZ, window_end TIMESTAMP_NTZ, received_count BIGINT,
    submission_count BIGINT, user_count BIGINT"""
SCHOOL_COUNTS_SCHEMA = (
    "report_date DATE, state_code STRING, student_cases BIGINT, employee_cases BIGINT"
)
# The state has one row per school and day, so it stays small regardless of case volume.
SCHOOL_STATE_PARTITIONS = 8


def watch_sms_inbox(
    inbox_dir: str,
    person_matches: DataFrame,
    output_dir: str,
    every: str | None = None,
    naming: Callable[[DataFrame], DataFrame] = lambda listing: listing,
) -> StreamingQuery:
    """Ingest each new response file in the inbox exactly once. ``naming`` can rewrite the listed file names."""
    spark = person_matches.sparkSession

    def ingest_files(new_files: DataFrame, store: Store) -> None:
        # The file stream source skips empty files, so list them separately to quarantine them too.
        listing = new_files.unionByName(
            list_folder(spark, inbox_dir).filter("size_bytes = 0")
        )
        ingest(naming(listing), person_matches, store)

    return start_job(
        watch_folder(spark, inbox_dir).drop("file_bytes"),
        ingest_files,
        output_dir,
        every,
    )


def upsert_extracts(
    files: DataFrame,
    feed: Feed,
    fields: Sequence[str],
    output_dir: str,
    every: str | None = None,
    naming: Callable[[DataFrame], DataFrame] = lambda listing: listing,
) -> StreamingQuery:
    """Upsert streamed extract files into a feed's ``snapshot``. A late-arriving file never overwrites newer data."""

    def upsert(new_files: DataFrame, store: Store) -> None:
        extracts = Extracts.from_files(naming(new_files), Selection.to_fold(feed))
        snapshot_merge = Merge(
            build_snapshot(extracts, fields), ["record_id"], DELIVERY_ORDER
        )
        store.commit(
            {"snapshot": snapshot_merge, "quarantine": Append(extracts.rejected())}
        )

    return start_job(files.drop("file_bytes"), upsert, output_dir, every)


def register_accounts(
    submissions: DataFrame,
    lookup_lists: DataFrame,
    output_dir: str,
    every: str | None = None,
) -> StreamingQuery:
    """Run account intake on each micro-batch of forms. IDs are assigned in batch order and never change."""
    return start_job(
        submissions,
        lambda batch, store: Intake(batch, lookup_lists, store).commit(),
        output_dir,
        every,
    )


def count_account_days(
    submissions: DataFrame,
    lookup_lists: DataFrame,
    output_dir: str,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain ``daily_counters`` of forms received, forms accepted and users added per business date.

    Whether a form is accepted depends on all earlier forms, so the registered ``emails`` are stored as well.
    """
    day_window = window(
        "submitted_at", "1 day", startTime=f"{-BUSINESS_DATE_OFFSET_MINUTES} minutes"
    )
    keys = ["business_date", "window_start", "window_end"]
    metrics = {
        "received_count": lit(1),
        "submission_count": col("accepted"),
        "user_count": col("user_count"),
    }

    def update_counters(batch: DataFrame, store: Store) -> None:
        validated = materialize(
            with_upload_validation(parse_account_forms(batch), lookup_lists)
        )
        decisions = materialize(
            with_acceptance_status(
                validated,
                store.read("emails", "email STRING", only=extract_emails(validated)),
            )
        )
        increments = decisions.withColumn("day", day_window).select(
            "business_date",
            col("day.start").alias("window_start"),
            col("day.end").alias("window_end"),
            *[metric.cast("long").alias(name) for name, metric in metrics.items()],
        )
        stored_totals = store.read(
            "daily_counters", COUNTERS_SCHEMA, only=decisions.select("business_date")
        )
        totals = (
            union_by_name([increments, stored_totals])
            .groupBy(*keys)
            .agg(*[F.sum(name).alias(name) for name in metrics])
        )
        emails = extract_emails(decisions.filter("accepted"))
        store.commit(
            {
                "daily_counters": Merge(totals, ["business_date"]),
                "emails": Append(emails),
            }
        )

    return start_job(submissions, update_counters, output_dir, every)


def roster_sign_ups(
    submissions: DataFrame,
    lookup_lists: DataFrame,
    output_dir: str,
    every: str | None = None,
) -> StreamingQuery:
    """Add each new sign-up to its slot's roster and refresh that slot's address list."""
    return start_job(
        submissions,
        lambda batch, store: process_sign_ups(batch, lookup_lists, store),
        output_dir,
        every,
    )


def track_events(
    submissions: DataFrame,
    lookup_lists: DataFrame,
    output_dir: str,
    every: str | None = None,
) -> StreamingQuery:
    """Track each outreach event's state and emit its calendar actions. Superseded edits emit no actions."""
    return start_job(
        submissions,
        lambda batch, store: track_lifecycle(batch, lookup_lists, store),
        output_dir,
        every,
    )


def count_school_cases(
    cases: DataFrame,
    lookup_lists: DataFrame,
    output_dir: str,
    every: str | None = None,
    cutoff: dt.time = CUTOFF,
    state_partitions: int = SCHOOL_STATE_PARTITIONS,
) -> StreamingQuery:
    """Maintain ``school_counts`` per report date. The streaming state has one row per school and day."""
    keys = ["report_date", "state_code"]
    counts = count_cases(
        filter_reportable_cases(
            with_state_code(with_report_date(cases, cutoff), lookup_lists)
        ),
        keys,
    )

    def upsert(updated_counts: DataFrame, store: Store) -> None:
        store.commit({"school_counts": Merge(checkpoint(updated_counts), keys)})

    # The partition count is fixed when the query first starts, and each partition's state is saved after every batch.
    with temporary_setting(
        cases.sparkSession, "spark.sql.shuffle.partitions", state_partitions
    ):
        return start_job(counts, upsert, output_dir, every, output_mode="update")
