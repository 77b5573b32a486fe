"""Entry points for the school cases workflow."""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from caseloom.operators.shape import ensure_parallelism
from caseloom.plans.schools import monitoring, report, workbook_folder
from caseloom.plans.schools.inputs import read_case_workbooks, read_roster_workbook
from caseloom.plans.schools.report import CASE_COLUMNS, CUTOFF
from caseloom.session import materialize, removes_its_steps, new_work_folder
from caseloom.sources.archive import original_names, restore_files
from caseloom.sources.folders import list_folder, scan_folder
from caseloom.sources.lookups import override_list_from_file
from caseloom.sources.store import Store
from caseloom.sources.tables import load

AS_OF = dt.date(2020, 12, 21)


def _load_tables(
    spark: SparkSession,
    data_dir: str,
    case_path: str | None = None,
    roster_path: str | None = None,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (
        (
            read_case_workbooks(spark, case_path)
            if case_path
            else load(spark, data_dir, "school_cases")
        ),
        (
            read_roster_workbook(spark, roster_path)
            if roster_path
            else load(spark, data_dir, "school_roster")
        ),
        load(spark, data_dir, "lookup_lists"),
    )


@removes_its_steps
def daily_school_report(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: dt.date = AS_OF,
    cutoff: dt.time = CUTOFF,
    case_workbooks: str | None = None,
    roster_workbook: str | None = None,
    code_list: str | None = None,
    code_headers: Sequence[str] = ("school_code", "state_code"),
    output_dir: str | None = None,
) -> DataFrame:
    """Populate the state roster with daily student and employee case counts, and write it with its audit subsets.

    ``case_workbooks`` (a file or folder) and ``roster_workbook`` override the case and roster tables. The
    ``code_headers`` columns of the ``code_list`` file override the stored school code lookup.
    """
    cases, roster, lookup_lists = _load_tables(
        spark, data_dir, case_workbooks, roster_workbook
    )
    lookup_lists = override_list_from_file(
        lookup_lists, "school_codes", code_list, code_headers
    )
    daily_cases = report.get_daily_cases(cases, lookup_lists, as_of, cutoff)
    return report.publish_daily_report(
        roster, daily_cases, as_of, Store.at(spark, output_dir)
    )


def _load_archived_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_parallelism(
        load(spark, data_dir, "school_files").select("file_path", "file_bytes")
    )


@removes_its_steps
def school_report_from_workbooks(
    spark: SparkSession,
    data_dir: str,
    *,
    folder: str | None = None,
    as_of: dt.date = AS_OF,
    cutoff: dt.time = CUTOFF,
    code_list: str = workbook_folder.CODE_LIST_FILE,
    output_dir: str | None = None,
) -> DataFrame:
    """Populate the full state template with daily case counts read from the office workbooks under ``folder``.

    ``code_list`` is the path of the school code CSV, relative to ``folder``. If ``folder`` is not given, the archived
    files are first restored to a working folder.
    """
    if folder:
        listing = list_folder(spark, folder)
    else:
        folder = new_work_folder(spark, "school-files")
        restore_files(
            _load_archived_files(spark, data_dir).toDF("file_name", "file_bytes"),
            folder,
        )
        listing = materialize(original_names(list_folder(spark, folder), folder))
    return workbook_folder.publish_from_folder(
        listing, as_of, Store.at(spark, output_dir), cutoff, code_list
    )


def school_case_revisions(
    spark: SparkSession,
    data_dir: str,
    *,
    folder: str | None = None,
    cutoff: dt.time = CUTOFF,
) -> DataFrame:
    """Return cases changed between an office's consecutive workbooks, flagging those that affect filed reports."""
    files = (
        scan_folder(spark, folder).select("file_path", "file_bytes")
        if folder
        else _load_archived_files(spark, data_dir)
    )
    return workbook_folder.find_case_revisions(files, cutoff)


def school_case_audit_subsets(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: dt.date = AS_OF,
    cutoff: dt.time = CUTOFF,
    output_dir: str | None = None,
) -> DataFrame:
    """Write a daily report's audit subsets: all cases, cases with a state code, and its student and employee cases."""
    cases, _, lookup_lists = _load_tables(spark, data_dir)
    daily_cases = report.get_daily_cases(cases, lookup_lists, as_of, cutoff)
    subsets = report.publish_audit(daily_cases, as_of, Store.at(spark, output_dir))
    return subsets.select(
        "subset", "case_id", "reported_at", "person_type", "school_code", "state_code"
    )


@removes_its_steps
def school_report_backfill(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: dt.time = CUTOFF,
    output_dir: str | None = None,
) -> DataFrame:
    """Backfill all historical daily reports in one run and return their case counts."""
    cases, roster, lookup_lists = _load_tables(spark, data_dir)
    reports = report.backfill_reports(
        roster, cases, lookup_lists, Store.at(spark, output_dir), cutoff
    )
    return reports.select("report_date", "row_no", "state_code", *CASE_COLUMNS.values())


def school_late_cases(
    spark: SparkSession, data_dir: str, *, cutoff: dt.time = CUTOFF
) -> DataFrame:
    """Count the late-arriving cases that each daily report missed because they were entered after its cutoff."""
    return monitoring.count_late_cases(load(spark, data_dir, "school_cases"), cutoff)


def school_unmatched_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the school codes whose cases are excluded from the state report, with the reason."""
    return monitoring.find_unmatched_codes(*_load_tables(spark, data_dir))


def school_rolling_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each school's rolling 7-day case count and rate per 1,000 people, for cluster detection."""
    return monitoring.compute_rolling_cases(*_load_tables(spark, data_dir))
