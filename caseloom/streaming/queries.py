"""Entry points that replay a stored table through a streaming job and return the job's final output table.

The input is split into ``batches`` batches. The job is started after each batch and stops once it has processed all
available data, so every run after the first resumes from the checkpoint.
"""

from collections.abc import Callable, Iterator
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, to_date, unix_date
from pyspark.sql.streaming import StreamingQuery

from caseloom.operators.shape import union_by_name
from caseloom.plans.accounts.registry import REGISTRY_SCHEMA
from caseloom.plans.extracts.files import RESULTS, Selection, restore_extracts
from caseloom.plans.outreach.lifecycle import STATE_SCHEMA
from caseloom.plans.sms.responses import RESPONSES_SCHEMA
from caseloom.plans.training.rosters import SLOTS_SCHEMA
from caseloom.session import bulk_listing, new_work_folder
from caseloom.sources.archive import original_names, restore_files
from caseloom.sources.folders import watch_folder
from caseloom.sources.store import Append, Store
from caseloom.sources.tables import load
from caseloom.streaming import jobs
from caseloom.streaming.batches import simulate_stream, deliveries

BATCHES = 3
RESULT_FIELDS = (
    "result_id",
    "contact_id",
    "record_type",
    "created_at",
    "intake_completed",
    "at_home_testing",
    "modified_at",
)


def _to_epoch_day(timestamp_col: str) -> Column:
    return unix_date(to_date(timestamp_col))


def _resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    if output_dir and not Store(spark, output_dir).is_new:
        raise FileExistsError(
            f"{output_dir} is in use, and a replay into it would count its rows again"
        )
    return output_dir or new_work_folder(spark, "output")


def _replay_stream(
    spark: SparkSession,
    streams: Iterator[DataFrame],
    start_query: Callable[..., StreamingQuery],
    data_dir: str,
    output_dir: str | None,
) -> Store:
    lookup_lists = load(spark, data_dir, "lookup_lists")
    output_dir = _resolve_output_dir(spark, output_dir)
    for stream in streams:
        start_query(stream, lookup_lists, output_dir).awaitTermination()
    return Store(spark, output_dir)


def stream_account_registry(
    spark: SparkSession,
    data_dir: str,
    *,
    batches: int = BATCHES,
    output_dir: str | None = None,
) -> DataFrame:
    """Build the user registry from form submissions streamed in sequence order."""
    streams = simulate_stream(
        load(spark, data_dir, "form_submissions"), col("seq"), batches
    )
    return _replay_stream(
        spark, streams, jobs.register_accounts, data_dir, output_dir
    ).read("registry", REGISTRY_SCHEMA)


def stream_daily_counters(
    spark: SparkSession,
    data_dir: str,
    *,
    batches: int = BATCHES,
    output_dir: str | None = None,
) -> DataFrame:
    """Compute running totals of account forms and added users over daily windows that start at 19:00."""
    streams = simulate_stream(
        load(spark, data_dir, "form_submissions"), col("seq"), batches
    )
    store = _replay_stream(
        spark, streams, jobs.count_account_days, data_dir, output_dir
    )
    return store.read("daily_counters", jobs.COUNTERS_SCHEMA)


def stream_event_lifecycle(
    spark: SparkSession,
    data_dir: str,
    *,
    batches: int = BATCHES,
    output_dir: str | None = None,
) -> DataFrame:
    """Track the state of each outreach event from form submissions that may arrive out of order."""
    streams = simulate_stream(
        load(spark, data_dir, "form_submissions"), F.hash("seq"), batches
    )
    return _replay_stream(spark, streams, jobs.track_events, data_dir, output_dir).read(
        "responses", STATE_SCHEMA
    )


def stream_slot_rosters(
    spark: SparkSession,
    data_dir: str,
    *,
    batches: int = BATCHES,
    output_dir: str | None = None,
) -> DataFrame:
    """Update each training slot's email list and links as sign-ups arrive."""
    streams = simulate_stream(
        load(spark, data_dir, "form_submissions"),
        _to_epoch_day("submitted_at"),
        batches,
    )
    return _replay_stream(
        spark, streams, jobs.roster_sign_ups, data_dir, output_dir
    ).read("slots", SLOTS_SCHEMA)


def stream_school_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    batches: int = BATCHES,
    output_dir: str | None = None,
) -> DataFrame:
    """Count cases per school and report date, updating earlier dates as late-arriving cases are entered."""
    streams = simulate_stream(
        load(spark, data_dir, "school_cases"), _to_epoch_day("entered_at"), batches
    )
    store = _replay_stream(
        spark, streams, jobs.count_school_cases, data_dir, output_dir
    )
    return store.read("school_counts", jobs.SCHOOL_COUNTS_SCHEMA)


def stream_sms_ingest(
    spark: SparkSession,
    data_dir: str,
    *,
    batches: int = BATCHES,
    output_dir: str | None = None,
) -> DataFrame:
    """Ingest SMS files into the responses table as they arrive in the inbox directory."""
    inbox = new_work_folder(spark, "inbox")
    output_dir = _resolve_output_dir(spark, output_dir)
    person_matches = load(spark, data_dir, "person_matches")
    resolve_names = partial(original_names, folder=inbox)
    for files in deliveries(
        load(spark, data_dir, "sms_files"), _to_epoch_day("arrived_at"), batches
    ):
        restore_files(files, inbox)
        with bulk_listing(spark):
            jobs.watch_sms_inbox(
                inbox, person_matches, output_dir, naming=resolve_names
            ).awaitTermination()
    return Store(spark, output_dir).read("responses", RESPONSES_SCHEMA)


def stream_extract_upsert(
    spark: SparkSession,
    data_dir: str,
    *,
    batches: int = BATCHES,
    output_dir: str | None = None,
) -> DataFrame:
    """Upsert daily extract files, which may arrive out of order, into the results snapshot."""
    inbox = new_work_folder(spark, "extracts")
    output_dir = _resolve_output_dir(spark, output_dir)
    quarantined_dfs = []
    resolve_names = partial(original_names, folder=inbox)
    for lines in deliveries(
        load(spark, data_dir, "extract_lines"), F.hash("file_path"), batches
    ):
        quarantined_dfs.append(
            restore_extracts(lines, inbox, Selection.to_fold(RESULTS))
        )
        files = watch_folder(spark, inbox)
        with bulk_listing(spark):
            jobs.upsert_extracts(
                files, RESULTS, RESULT_FIELDS, output_dir, naming=resolve_names
            ).awaitTermination()
    store = Store(spark, output_dir)
    store.commit({"quarantine": Append(union_by_name(quarantined_dfs))})
    fallback_schema = (
        ", ".join(f"{name} STRING" for name in RESULT_FIELDS) + ", file_date DATE"
    )
    return store.read("snapshot", fallback_schema).select(*RESULT_FIELDS, "file_date")
