"""Entry points for the SMS workflow. The ``sms_files`` table holds the archived inbox files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from caseloom.operators.shape import ensure_parallelism
from caseloom.plans.sms import inbox, reports, responses
from caseloom.session import materialize, removes_its_steps, new_work_folder
from caseloom.sources import workbooks
from caseloom.sources.archive import original_names, restore_files
from caseloom.sources.folders import list_folder
from caseloom.sources.store import Replace, Store
from caseloom.sources.tables import load


def _load_archived_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_parallelism(
        load(spark, data_dir, "sms_files").select("file_name", "file_bytes")
    )


def _load_archived_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    files = inbox.filter_response_files(_load_archived_files(spark, data_dir))
    return responses.classify_rows(files, load(spark, data_dir, "person_matches"))


def _load_archived_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return responses.get_loadable_responses(_load_archived_rows(spark, data_dir))


@removes_its_steps
def sms_response_ingest(
    spark: SparkSession,
    data_dir: str,
    *,
    inbox_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Ingest new response files from the inbox, keyed by registry person ID, and return the full responses table.

    If ``inbox_dir`` is not given, the archived files are first restored to a working folder.
    """
    folder = inbox_dir or new_work_folder(spark, "inbox")
    if not inbox_dir:
        restore_files(_load_archived_files(spark, data_dir), folder)
    listing = (
        list_folder(spark, folder)
        if inbox_dir
        else original_names(list_folder(spark, folder), folder)
    )
    store = Store.at(spark, output_dir)
    responses.ingest(listing, load(spark, data_dir, "person_matches"), store)
    return store.read("responses", responses.RESPONSES_SCHEMA)


def sms_inbox_status(spark: SparkSession, inbox_dir: str, output_dir: str) -> DataFrame:
    """Report which inbox files have been ingested into ``output_dir``, and the load order of the new ones."""
    files = list_folder(spark, inbox_dir).withColumnRenamed("file_path", "file_name")
    return inbox.build_manifest(
        files, Store(spark, output_dir).read("ledger", "file_name STRING")
    )


def sms_header_bindings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each file's detected format and the header alias matched for each column, to track schema drift."""
    return inbox.resolve_header_bindings(_load_archived_files(spark, data_dir))


def sms_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each response file's load status, with counts of loaded rows and of dropped rows by reason."""
    files = inbox.filter_response_files(load(spark, data_dir, "sms_files"))
    return responses.build_load_audit(files, _load_archived_rows(spark, data_dir)).drop(
        "reason"
    )


def sms_unmatched_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return source IDs whose replies are dropped for having no registry match, for crosswalk maintainers to review."""
    return reports.find_unmatched_senders(
        _load_archived_rows(spark, data_dir), load(spark, data_dir, "contacts")
    )


def sms_resent_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate responses that were loaded because they were resent under a different file name."""
    return reports.find_resent_responses(_load_archived_responses(spark, data_dir))


def sms_latest_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest yes/no answer for each person."""
    return reports.get_latest_answers(_load_archived_responses(spark, data_dir))


def sms_response_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reply rates by month and preferred language."""
    return reports.summarize_replies_by_language(
        _load_archived_responses(spark, data_dir), load(spark, data_dir, "contacts")
    )


def workbook_cell_scan(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Return all non-empty cells of every workbook. Unreadable workbooks are recorded in ``broken_workbooks``."""
    scan = materialize(workbooks.scan_workbooks(_load_archived_files(spark, data_dir)))
    Store.at(spark, output_dir).commit(
        {"broken_workbooks": Replace(workbooks.broken_workbooks(scan))}
    )
    return workbooks.explode_cells(scan)


def workbook_range_scan(
    spark: SparkSession,
    data_dir: str,
    *,
    sheet: str | int = "Responses",
    skip_rows: int = 1,
    columns: str = "B:D",
    names: Sequence[str] | None = None,
) -> DataFrame:
    """Read a column range from one sheet of every workbook. ``sheet`` is a name or tab position."""
    return workbooks.read_range(
        _load_archived_files(spark, data_dir), sheet, columns, names, skip_rows
    )
