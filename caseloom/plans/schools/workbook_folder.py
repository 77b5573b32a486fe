"""Process the daily report's input folder: dated case workbooks per office, state templates and the code list."""

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    exists,
    get,
    inline,
    isnotnull,
    lag,
    lead,
    least,
    lit,
    sequence,
    startswith,
    struct,
    transform,
    try_element_at,
    when,
)

from caseloom.functions.dates import (
    combine_date_time,
    date_from_parts,
    leading_time,
    extract_int,
)
from caseloom.functions.recode import map_codes, case_when
from caseloom.functions.text import parent_folder
from caseloom.operators.joins import skew_join
from caseloom.operators.keyed import latest_per_key
from caseloom.operators.shape import union_by_name
from caseloom.plans.schools.report import (
    CUTOFF,
    build_audit_change,
    get_daily_cases,
    populate_roster,
    get_report_table_name,
)
from caseloom.session import run_concurrently, materialize
from caseloom.sources.folders import read_file_contents
from caseloom.sources.lookups import to_lookup_rows
from caseloom.sources.mixed_files import filter_header_rows, scan_tables
from caseloom.sources.store import Replace, Store
from caseloom.sources.tables import create_local_df
from caseloom.sources.workbooks import broken_workbooks, scan_workbooks
from caseloom.sources.xlsx import MAGIC_BYTES, parse_column_number

# Case workbook layout: file name pattern, column range and the location of each case field.
_CASE_WORKBOOK_PATTERN = r"(?:\A|/)Cases_(\d\d)_(\d\d)_(?!0000)(\d{4})\.xlsx\z"
CASE_RANGE = ("D", "O")
CASE_COLUMN_LETTERS = {"case_id": "D", "time": "F", "school_code": "K"}
PERSON_TYPE_HEADER = "Person Type"
# State template layout and the columns that the report populates.
TEMPLATE_PATH = "surveys/Survey Testing Report_{:%Y%m%d}.xlsx"
TEMPLATE_SHEET = "State template"
TEMPLATE_RANGE = ("A", "AZ")
TEMPLATE_HEADER_ROW = 2
STATE_CODE_HEADER = "State Code"
OUTPUT_COLUMN_LETTERS = {
    "report_date": "H",
    "student_cases": "P",
    "employee_cases": "R",
}
CODE_LIST_FILE = "School_Codes.csv"
_COMPARED_FIELDS = ("time", "school_code", "person_type")


def _get_cell_values(first_column: str, last_column: str) -> Column:
    positions = sequence(
        lit(parse_column_number(first_column)), lit(parse_column_number(last_column))
    )
    return transform(positions, lambda position: try_element_at("cells", position))


def _extract_sheet_rows(
    scan: DataFrame,
    column_range: tuple[str, str],
    header_row: int,
    header: str,
    output_col: str,
) -> DataFrame:
    """Return the non-empty rows below the header row, with ``cells`` sliced to ``column_range``.

    The value under ``header`` is added as ``output_col``.
    """
    rows = scan.withColumn("cells", _get_cell_values(*column_range)).filter(
        exists("cells", isnotnull)
    )
    index = (array_position("cells", header) - 1).cast("int").alias("index")
    header_indexes = rows.filter(col("row_no") == header_row).select("file_path", index)
    data_rows = skew_join(
        rows.filter(col("row_no") > header_row), header_indexes, ["file_path"], "left"
    )
    return data_rows.withColumn(output_col, get("cells", "index")).drop(
        "index", "error", "sheet_no", "sheet_name"
    )


def _parse_strict_timestamp(text: Column) -> Column:
    return when(text.like("____-__-__ __:__:__"), leading_time(text))


def case_workbooks(files: DataFrame) -> DataFrame:
    """Return the files matching the case workbook name pattern, with their office ``folder`` and ``list_date``."""
    month, day, year = (
        extract_int("file_path", _CASE_WORKBOOK_PATTERN, group) for group in (1, 2, 3)
    )
    parsed = files.withColumns(
        {
            "folder": parent_folder("file_path"),
            "list_date": date_from_parts(year, month, day),
        }
    )
    return parsed.filter(col("list_date").isNotNull())


def extract_case_rows(scan: DataFrame) -> DataFrame:
    """Extract case fields as strings from a workbook scan. Person type is located by header, the rest by position."""
    offset = parse_column_number(CASE_RANGE[0])
    fields = {
        name: get("cells", parse_column_number(letters) - offset)
        for name, letters in CASE_COLUMN_LETTERS.items()
    }
    return _extract_sheet_rows(
        scan, CASE_RANGE, 1, PERSON_TYPE_HEADER, "person_type"
    ).withColumns(fields)


def _find_unreadable_files(files: DataFrame, scan: DataFrame) -> DataFrame:
    non_workbooks = files.filter(~startswith("file_bytes", lit(MAGIC_BYTES))).select(
        "file_path", lit("not a workbook")
    )
    return (
        broken_workbooks(scan)
        .select("file_path", col("error").alias("problem"))
        .union(non_workbooks)
    )


def publish_from_folder(
    listing: DataFrame,
    as_of: dt.date,
    store: Store,
    cutoff: dt.time = CUTOFF,
    code_list: str = CODE_LIST_FILE,
) -> DataFrame:
    """Populate the previous day's template with cases from the workbooks dated ``as_of``, and return its data rows.

    Only those files and the code list are read. The populated sheet, including its header, is written to
    ``reports/<as_of>`` and committed with its audit subsets. Missing or unreadable files are recorded in
    ``problems/<as_of>``. The report is empty if the template or code list is missing or unusable. A rerun overwrites
    only that date.
    """
    spark = store.spark
    template_path = TEMPLATE_PATH.format(as_of - dt.timedelta(days=1))
    daily_workbooks = (
        case_workbooks(listing)
        .filter(col("list_date") == as_of)
        .select(*listing.columns)
    )
    files = materialize(
        read_file_contents(
            daily_workbooks.union(
                listing.filter(col("file_path").isin(template_path, code_list))
            )
        )
    )
    is_template = col("file_path") == template_path
    is_code_list = col("file_path") == code_list
    code_columns = {"entry_key": ["school_code"], "entry_value": ["state_code"]}
    case_scan, template_scan, code_scan = run_concurrently(
        spark,
        lambda: materialize(
            scan_workbooks(files.filter(~is_template & ~is_code_list), 1)
        ),
        lambda: materialize(scan_workbooks(files.filter(is_template), TEMPLATE_SHEET)),
        lambda: materialize(
            scan_tables(files.filter(is_code_list), code_columns, any_case=False)
        ),
    )
    required_inputs = {
        template_path: template_scan.filter("error IS NULL"),
        code_list: filter_header_rows(code_scan).filter("complete"),
    }
    missing_inputs = [
        (path, "missing or unusable")
        for path, rows in required_inputs.items()
        if rows.isEmpty()
    ]
    problems = _find_unreadable_files(
        files.filter(~is_code_list), case_scan.union(template_scan)
    )
    problems = problems.union(
        create_local_df(spark, missing_inputs, "file_path STRING, problem STRING")
    )

    cases = extract_case_rows(case_scan).withColumn(
        "reported_at", _parse_strict_timestamp(col("time"))
    )
    daily_cases = materialize(
        get_daily_cases(cases, to_lookup_rows(code_scan, "school_codes"), as_of, cutoff)
    )
    template_scan = template_scan.filter(lit(not missing_inputs))
    schools = _extract_sheet_rows(
        template_scan,
        TEMPLATE_RANGE,
        TEMPLATE_HEADER_ROW,
        STATE_CODE_HEADER,
        "state_code",
    )
    cell_overrides = {
        parse_column_number(letters) - 1: col(name).cast("string")
        for name, letters in OUTPUT_COLUMN_LETTERS.items()
    }
    cells = transform(
        "cells", lambda value, index: map_codes(index, cell_overrides, value)
    ).alias("cells")
    populated = populate_roster(schools, daily_cases, as_of).select(
        "row_no", "state_code", *OUTPUT_COLUMN_LETTERS, cells
    )
    header = template_scan.filter(col("row_no") == TEMPLATE_HEADER_ROW)
    sheet = union_by_name(
        [
            populated,
            header.select("row_no", _get_cell_values(*TEMPLATE_RANGE).alias("cells")),
        ]
    )
    changes = {
        get_report_table_name(as_of): Replace(sheet),
        f"problems/{as_of}": Replace(problems),
    }
    store.commit(changes | build_audit_change(daily_cases, as_of))
    return store.read(get_report_table_name(as_of)).filter(
        col("row_no") > TEMPLATE_HEADER_ROW
    )


def find_case_revisions(files: DataFrame, cutoff: dt.time = CUTOFF) -> DataFrame:
    """Diff each readable case workbook against the previous one in its folder to find added, changed and removed cases.

    Each workbook is deduplicated by case ID, keeping the last row. ``affects_filed`` is true if the case's old or new
    timestamp is at or before the cutoff on the previous workbook's date.
    """
    workbooks = case_workbooks(files)
    scan = materialize(scan_workbooks(workbooks, 1))
    folder_window = Window.partitionBy("folder").orderBy("list_date")
    adjacent_dates = workbooks.join(
        _find_unreadable_files(workbooks, scan), "file_path", "left_anti"
    ).select(
        "file_path",
        lag("list_date").over(folder_window).alias("before"),
        lead("list_date").over(folder_window).alias("next"),
    )
    cases_with_id = (
        extract_case_rows(scan).filter(col("case_id").isNotNull()).drop("cells")
    )
    cases = skew_join(
        latest_per_key(cases_with_id, ["file_path", "case_id"], ["row_no"]),
        adjacent_dates,
        ["file_path"],
    )

    # Emit each row twice: as the new side of the diff with the previous workbook, and as the old side with the next.
    def build_diff_side(
        previous_date_col: str, list_date_col: str, is_new: bool
    ) -> Column:
        dates = col(previous_date_col).alias("previous_date"), col(list_date_col).alias(
            "list_date"
        )
        return struct(*dates, lit(is_new).alias("is_new"))

    diff_sides = inline(
        array(
            build_diff_side("before", "list_date", True),
            build_diff_side("list_date", "next", False),
        )
    )
    fields = struct(*_COMPARED_FIELDS)
    old = col("old")
    new = col("new")
    compared = (
        cases.select("folder", "case_id", *_COMPARED_FIELDS, diff_sides)
        .dropna(subset=["previous_date", "list_date"])
        .groupBy("folder", "list_date", "case_id", "previous_date")
        .agg(
            F.max(when(~col("is_new"), fields)).alias("old"),
            F.max(when(col("is_new"), fields)).alias("new"),
        )
    )
    earliest_time = least(
        _parse_strict_timestamp(old["time"]), _parse_strict_timestamp(new["time"])
    )
    return compared.filter(~old.eqNullSafe(new)).select(
        *compared.drop("old", "new").columns,
        case_when(
            [(old.isNull(), "added"), (new.isNull(), "removed")], "changed"
        ).alias("change"),
        *[
            col(f"{side}.{field}").alias(f"{side}_{field}")
            for field in _COMPARED_FIELDS
            for side in ("old", "new")
        ],
        (earliest_time <= combine_date_time("previous_date", cutoff))
        .eqNullSafe(True)
        .alias("affects_filed"),
    )
