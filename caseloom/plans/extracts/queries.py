"""Entry points of the extracts workflow.

Each reads the CSV files under ``extract_dir`` if provided, and otherwise the archive table ``extract_lines``.
"""

import datetime as dt
import inspect
from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from caseloom.operators.completeness import field_completeness
from caseloom.operators.ordered import head_and_tail
from caseloom.operators.shape import conform_columns, union_by_name
from caseloom.plans.extracts import deliveries, history, incremental, quality, snapshot
from caseloom.plans.extracts.files import (
    CONTACTS,
    FEEDS,
    MIN_FILE_DATE,
    DELIVERY_ORDER,
    INTERACTIONS,
    MODIFIED_AT_COLUMN,
    RESULTS,
    Extracts,
    Selection,
    resolve_feed,
    restore_extracts,
)
from caseloom.session import checkpoint, removes_its_steps, new_work_folder
from caseloom.sources.archive import original_names
from caseloom.sources.folders import scan_folder
from caseloom.sources.store import Replace, Store
from caseloom.sources.tables import register_view, read_with_inferred_schema, load

# The extracts for this date are the base load, so they also contain older records.
BASE_DATE = dt.date(2021, 8, 24)
INTERACTION_FIELDS = (
    "interaction_id",
    "contact_id",
    "record_type",
    "channel",
    "agent_id",
    "started_at",
    "outcome",
    "duration_seconds",
    "symptoms",
    "referral",
    "notes",
    "vaccine_status",
    "modified_at",
)
CHECKED_CONTACT_FIELDS = (
    "contact_id",
    "modified_at",
    "birth_date",
    "phone",
    "permanent_zip",
    "ethnicity_text",
)
TRACKED_RESULT_FIELDS = (
    "contact_id",
    "record_type",
    "intake_completed",
    "at_home_testing",
)
COMPARED_INTERACTION_FIELDS = (
    "agent_id",
    "channel",
    "contact_id",
    "outcome",
    "record_type",
    "symptoms",
)
CATALOG_CHECKS = (
    quality.CatalogCheck(CONTACTS, ("birth_date", "phone", "ethnicity_text")),
    quality.CatalogCheck(RESULTS),
    quality.CatalogCheck(INTERACTIONS, ("outcome", "referral", "vaccine_status")),
)


def open_extracts(
    spark: SparkSession, data_dir: str, extract_dir: str | None, selection: Selection
) -> Extracts:
    """Load the selected extracts from ``extract_dir`` if provided, otherwise from the archive table."""
    if extract_dir:
        return Extracts.from_files(scan_folder(spark, extract_dir), selection)
    return Extracts.from_lines(load(spark, data_dir, "extract_lines"), selection)


def csv_string_scan(
    spark: SparkSession,
    data_dir: str,
    *,
    table: str = INTERACTIONS.table,
    key: str | None = None,
    fields: Sequence[str] = INTERACTION_FIELDS,
    missing_tokens: Sequence[str] = ("NA",),
    start: dt.date | None = None,
    end: dt.date | None = None,
    extract_dir: str | None = None,
) -> DataFrame:
    """Read all accepted rows of a table's daily files as strings, resolving ``fields`` by name in each file."""
    extracts = open_extracts(
        spark, data_dir, extract_dir, Selection([resolve_feed(table, key)], start, end)
    )
    return snapshot.get_delivered_rows(extracts, fields, missing_tokens)


@removes_its_steps
def extract_snapshot(
    spark: SparkSession,
    data_dir: str,
    *,
    table: str = INTERACTIONS.table,
    key: str | None = None,
    fields: Sequence[str] | None = None,
    start: dt.date = BASE_DATE,
    extract_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Deduplicate a table's files from ``start`` onward to the latest row per record, and write the snapshot.

    If ``fields`` is omitted, every delivered column is written. If ``extract_dir`` is omitted, the archived files
    are first restored to a working directory.
    """
    feed = resolve_feed(table, key)
    selection = Selection.to_fold(feed, start=start)
    rejected_df = None
    if extract_dir:
        listing = scan_folder(spark, extract_dir)
    else:
        restore_dir = new_work_folder(spark, "extracts")
        rejected_df = restore_extracts(
            load(spark, data_dir, "extract_lines"), restore_dir, selection
        )
        listing = original_names(scan_folder(spark, restore_dir), restore_dir)
    extracts = Extracts.from_files(listing, selection)
    fields = feed.with_key(fields)
    output_fields = fields or (INTERACTION_FIELDS if feed == INTERACTIONS else ())
    snapshot_df = snapshot.publish_snapshot(
        extracts, Store.at(spark, output_dir), fields, output_fields, rejected_df
    )
    columns = (
        snapshot.map_snapshot_columns(output_fields).values()
        or snapshot_df.drop(*snapshot.METADATA_COLUMNS).columns
    )
    return conform_columns(snapshot_df, [*columns, "modified_date", "file_date"])


def snapshot_preview(
    spark: SparkSession,
    data_dir: str,
    *,
    start: dt.date = BASE_DATE,
    n: int = 5,
    extract_dir: str | None = None,
) -> DataFrame:
    """Return the first and last ``n`` rows of the interactions snapshot for manual inspection."""
    extracts = open_extracts(
        spark, data_dir, extract_dir, Selection.to_fold(INTERACTIONS, start=start)
    )
    preview_df = head_and_tail(
        snapshot.build_snapshot(extracts, [INTERACTIONS.key, MODIFIED_AT_COLUMN]),
        DELIVERY_ORDER,
        n,
    )
    return preview_df.select(
        "side", "row_no", INTERACTIONS.key, MODIFIED_AT_COLUMN, "file_path", "line_no"
    )


def field_check(
    spark: SparkSession,
    data_dir: str,
    *,
    table: str = INTERACTIONS.table,
    key: str | None = None,
    fields: Sequence[str] | None = None,
    file_start: dt.date = BASE_DATE,
    modified_start: dt.date = BASE_DATE,
    months: Sequence[str] = ("2021-08", "2021-09"),
    check_extracts: bool = True,
    check_database: bool = True,
    extract_dir: str | None = None,
    output_dir: str | None = None,
) -> quality.FieldCheck:
    """Check a table's fields, write the summary as CSV, and return the check with its ``snapshot`` and ``summary``."""
    feed = resolve_feed(table, key)
    selection = Selection.to_fold(feed, start=file_start)
    extracts = (
        open_extracts(spark, data_dir, extract_dir, selection)
        if check_extracts
        else None
    )
    table_df = (
        read_with_inferred_schema(spark, data_dir, table) if check_database else None
    )
    check = quality.FieldCheck(feed, extracts, table_df, modified_start, months, fields)
    Store.at(spark, output_dir).commit(
        {f"{table}_field_summary": Replace(check.summary, file_format="csv")}
    )
    return check


def field_qc_report(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Compare field completeness between a database table and its extracts, and write the report as CSV.

    Accepts the same options as ``field_check``, which also returns the underlying snapshot.
    """
    return field_check(spark, data_dir, **options).summary


field_qc_report.__signature__ = inspect.signature(field_check).replace(
    return_annotation=DataFrame
)


def catalog_table_checks(
    spark: SparkSession,
    data_dir: str,
    *,
    checks: Sequence[quality.CatalogCheck] = CATALOG_CHECKS,
    database: str | None = None,
    file_start: dt.date = MIN_FILE_DATE,
    modified_start: dt.date = MIN_FILE_DATE,
    extract_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Write a snapshot of each catalog table's extracts, and compare it with the table by field and month.

    Tables are read from the catalog's ``database`` if provided, otherwise from temporary views over ``data_dir``.
    Use ``quality.check_catalog_tables`` to get the snapshots as well.
    """

    def resolve_source(check: quality.CatalogCheck) -> quality.CatalogCheck:
        table_name = check.feed.table
        return replace(
            check,
            source=(
                f"{database}.{table_name}"
                if database
                else register_view(spark, data_dir, table_name)
            ),
        )

    checks = [check if check.source else resolve_source(check) for check in checks]
    load_extracts = partial(open_extracts, spark, data_dir, extract_dir)
    store = Store.at(spark, output_dir)
    return quality.check_catalog_tables(
        checks, load_extracts, file_start, modified_start, store
    ).summary


def extract_field_completeness(
    spark: SparkSession,
    data_dir: str,
    *,
    fields: Sequence[str] = CHECKED_CONTACT_FIELDS,
    file_start: dt.date = dt.date(2021, 1, 1),
    modified_start: dt.date = dt.date(2021, 2, 1),
    missing_tokens: Sequence[str] = ("NA", "N/A", "unknown"),
    extract_dir: str | None = None,
) -> DataFrame:
    """Count populated values per field and month in the contacts extracts, treating ``missing_tokens`` as null."""
    extracts = open_extracts(
        spark, data_dir, extract_dir, Selection.to_fold(CONTACTS, start=file_start)
    )
    snapshot_df = snapshot.build_snapshot(extracts, fields)
    completeness_df = field_completeness(
        snapshot_df, fields, "modified_date", modified_start, missing_tokens
    )
    return completeness_df.select("field", "period", "row_count", "populated")


def database_field_completeness(
    spark: SparkSession,
    data_dir: str,
    *,
    tables: Sequence[str] = ("contacts", "contact_results", "interactions"),
    modified_start: dt.date = dt.date(2020, 8, 24),
    output_dir: str | None = None,
) -> DataFrame:
    """Count populated values per month for every column in the tables' current schemas, and write them as CSV."""

    def profile_table(table_name: str) -> DataFrame:
        table_df = read_with_inferred_schema(spark, data_dir, table_name)
        completeness_df = field_completeness(
            table_df, table_df.columns, MODIFIED_AT_COLUMN, modified_start
        )
        return completeness_df.select(lit(table_name).alias("table_name"), "*")

    summary_df = checkpoint(union_by_name(map(profile_table, tables)))
    Store.at(spark, output_dir).commit(
        {"field_completeness": Replace(summary_df, file_format="csv")}
    )
    return summary_df


def extract_file_manifest(
    spark: SparkSession, data_dir: str, *, extract_dir: str | None = None
) -> DataFrame:
    """List every delivered file, including unrecognized ones, with its accepted and rejected line counts."""
    return deliveries.build_file_manifest(
        open_extracts(spark, data_dir, extract_dir, Selection(strays=True))
    )


def extract_column_drift(
    spark: SparkSession, data_dir: str, *, extract_dir: str | None = None
) -> DataFrame:
    """Detect schema drift by comparing each daily file's columns with its table's and flagging header changes."""
    expected_columns = {
        feed.root: read_with_inferred_schema(spark, data_dir, feed.table).columns
        for feed in FEEDS
    }
    return deliveries.detect_column_drift(
        open_extracts(spark, data_dir, extract_dir, Selection()), expected_columns
    )


def extract_missing_days(
    spark: SparkSession,
    data_dir: str,
    *,
    start: dt.date = BASE_DATE,
    end: dt.date = dt.date(2021, 9, 30),
    extract_dir: str | None = None,
) -> DataFrame:
    """Find the date ranges in which a site did not deliver an extract that it sends on other days."""
    return deliveries.find_delivery_gaps(
        open_extracts(spark, data_dir, extract_dir, Selection()), start, end
    )


def extract_completeness_drops(
    spark: SparkSession,
    data_dir: str,
    *,
    start: dt.date = dt.date(2021, 8, 17),
    extract_dir: str | None = None,
) -> DataFrame:
    """Flag the days on which a field's completeness falls below half of its rate over the previous seven days."""
    return deliveries.detect_completeness_drops(
        open_extracts(spark, data_dir, extract_dir, Selection(start=start))
    )


@removes_its_steps
def extract_incremental_merge(
    spark: SparkSession,
    data_dir: str,
    *,
    base_date: dt.date = BASE_DATE,
    extract_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Upsert new files into the stored snapshots of all feeds, and return daily insert and update counts.

    A new store first commits the files through ``base_date``, so the base load survives a failure in later deltas.
    """
    store = Store.at(spark, output_dir)
    for end in [base_date, None] if store.is_new else [None]:
        selection = Selection.to_fold(*FEEDS, end=end)
        incremental.merge_new_files(
            partial(open_extracts, spark, data_dir, extract_dir), selection, store
        )
    return incremental.get_merge_history(store)


def extract_version_history(
    spark: SparkSession,
    data_dir: str,
    *,
    tracked: Sequence[str] = TRACKED_RESULT_FIELDS,
    extract_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Write each result's version history (SCD Type 2), so that reports can be rerun as of any date."""
    extracts = open_extracts(spark, data_dir, extract_dir, Selection.to_fold(RESULTS))
    store = Store.at(spark, output_dir)
    versions_df = history.build_version_history(extracts, tracked).withColumnRenamed(
        "record_id", RESULTS.key
    )
    store.commit({"result_history": Replace(versions_df)})
    return store.read("result_history")


def results_as_of_day(
    spark: SparkSession,
    data_dir: str,
    *,
    day: dt.date = dt.date(2021, 9, 15),
    extract_dir: str | None = None,
) -> DataFrame:
    """Return each result's version as of ``day``, with its validity period, for auditing a past report."""
    extracts = open_extracts(spark, data_dir, extract_dir, Selection.to_fold(RESULTS))
    versions_df = history.build_version_history(extracts, TRACKED_RESULT_FIELDS)
    return history.get_versions_as_of(versions_df, day).withColumnRenamed(
        "record_id", RESULTS.key
    )


def extract_stale_overwrites(
    spark: SparkSession, data_dir: str, *, extract_dir: str | None = None
) -> DataFrame:
    """Find records whose snapshot row is stale because an older version was delivered after a newer one."""
    return history.find_stale_overwrites(
        open_extracts(spark, data_dir, extract_dir, Selection.to_fold(*FEEDS))
    )


def extract_record_reconciliation(
    spark: SparkSession,
    data_dir: str,
    *,
    start: dt.date = BASE_DATE,
    compared: Sequence[str] = COMPARED_INTERACTION_FIELDS,
    extract_dir: str | None = None,
) -> DataFrame:
    """Find the interactions that explain a count variance: extract-only, database-only, or with differing values."""
    extracts = open_extracts(
        spark, data_dir, extract_dir, Selection.to_fold(INTERACTIONS, start=start)
    )
    return quality.reconcile_records(
        INTERACTIONS,
        extracts,
        load(spark, data_dir, INTERACTIONS.table),
        compared,
        start,
    )
