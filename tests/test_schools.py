import datetime as dt

import pytest

from caseloom.plans.schools import queries
from caseloom.plans.schools.report import get_audit_table_name, get_report_table_name
from caseloom.sources.lookups import read_lookup_list
from caseloom.sources.store import Store
from tests.support import (
    assert_rows,
    make_lookup_lists,
    make_sheet_xml,
    workbook,
    write_tables,
)

MONDAY = dt.date(2020, 12, 21)
TUESDAY = dt.date(2020, 12, 22)


def _write_school_tables(folder, *cases):
    return write_tables(
        folder,
        school_cases=[
            {
                "case_id": 1,
                "reported_at": dt.datetime(2020, 12, day, 12),
                "person_type": person_type,
                "school_code": code,
            }
            for day, person_type, code in cases
        ],
        school_roster=[{"row_no": 1, "state_code": "01", "student_cases": 99}],
        lookup_lists=make_lookup_lists(school_codes=[("A", "01")]),
    )


def test_rerun_overwrites_only_its_report_date(spark, tmp_path, output_dir):
    initial_dir = _write_school_tables(
        tmp_path / "first", (19, "Student", "A"), (22, "Employee", "A")
    )
    for day in (MONDAY, TUESDAY):
        queries.daily_school_report(
            spark, initial_dir, as_of=day, output_dir=output_dir
        )
    corrected_dir = _write_school_tables(
        tmp_path / "corrected", (19, "Visitor", "A"), (21, "Student", "unmapped")
    )
    queries.daily_school_report(
        spark, corrected_dir, as_of=MONDAY, output_dir=output_dir
    )

    store = Store(spark, output_dir)
    folders = [
        folder
        for day in (MONDAY, TUESDAY)
        for folder in store.folders(get_report_table_name(day))
    ]
    counts_df = spark.read.parquet(*folders).select(
        "report_date", "student_cases", "employee_cases"
    )
    assert_rows(counts_df, [(MONDAY, 0, 0), (TUESDAY, 0, 1)])
    audit_df = store.read(get_audit_table_name(MONDAY)).select(
        "subset", "person_type", "remarks"
    )
    assert_rows(
        audit_df,
        [
            ("with_NA", "Visitor", None),
            ("no_NA", "Visitor", None),
            ("with_NA", "Student", None),
        ],
    )


def test_cutoff_time_is_configurable(spark, tmp_path):
    report_df = queries.daily_school_report(
        spark,
        _write_school_tables(tmp_path, (21, "Student", "A")),
        as_of=TUESDAY,
        cutoff=dt.time(11),
    )
    assert report_df.first().student_cases == 1


def test_report_reads_workbooks_and_csv_code_lookup(spark, tmp_path):
    case = [None] * 3 + [
        "7",
        "Confirmed",
        "2020-12-21 09:00:00",
        "not a time",
        "Student",
        None,
        None,
        "A",
    ]
    (tmp_path / "cases.xlsx").write_bytes(
        workbook({"Any name": make_sheet_xml([["Headers"], case, case])})
    )
    template = make_sheet_xml(
        [["Title"], ["Code", "School"], ["007", "First"], ["7", "Second"]]
    )
    (tmp_path / "roster.xlsx").write_bytes(
        workbook({"Overview": "", "State template": template})
    )
    (tmp_path / "codes.csv").write_text("State,City\n007,A\n7,A\n")
    write_tables(tmp_path, lookup_lists=make_lookup_lists(school_codes=[("A", "7")]))

    inputs = {
        "case_workbooks": str(tmp_path / "cases.xlsx"),
        "roster_workbook": str(tmp_path / "roster.xlsx"),
    }
    inputs |= {
        "code_list": str(tmp_path / "codes.csv"),
        "code_headers": ["City", "State"],
    }
    report_df = queries.daily_school_report(
        spark, str(tmp_path), as_of=MONDAY, **inputs
    )
    assert_rows(
        report_df.select("row_no", "school_name", "student_cases"),
        [(3, "First", 2), (4, "Second", 0)],
    )
    with pytest.raises(ValueError, match="not one readable file"):
        read_lookup_list(
            spark, str(tmp_path / "codes.csv"), "school_codes", "City", "Absent"
        )


def _make_case_workbook(*cases, person_type_at=7):
    def make_row(case_id, reported_at, person_type, school_code):
        cells = {
            0: "Person Type",
            3: case_id,
            5: reported_at,
            person_type_at: person_type,
            10: school_code,
        }
        return [cells.get(index) for index in range(15)]

    return workbook(
        {
            "List": make_sheet_xml(
                [
                    make_row("Id", "When", "Person Type", "Code"),
                    *(make_row(*case) for case in cases),
                ]
            )
        }
    )


def _write_school_files(folder, files):
    return write_tables(
        folder,
        school_files=[{"file_path": path, "file_bytes": files[path]} for path in files],
    )


def test_report_populates_full_template_from_daily_workbooks(
    spark, tmp_path, output_dir
):
    friday = "2020-12-18 15:45:0"
    monday = "2020-12-21 15:45:0"
    timestamps = [
        friday + "0",
        friday + "1",
        monday + "0",
        monday + "1",
        "2020-12-21T09:00:00",
        None,
    ]
    template = make_sheet_xml(
        [
            ["Title"],
            ["Name", "State Code"],
            ["First", "01"],
            [],
            ["Again", "01"],
            ["Uncoded"],
        ]
    )
    template += '<row r="9"><c r="P9"><v>5</v></c><c r="AZ9"><v>52</v></c></row><row><c r="BA10"><v>1</v></c></row>'
    files = {
        "a/Cases_12_21_2020.xlsx": _make_case_workbook(
            *[("1", timestamp, "Student", "A") for timestamp in timestamps]
        ),
        "Cases_12_21_2020.xlsx": _make_case_workbook(
            ("1", monday + "0", "Employee", "A"), person_type_at=14
        ),
        "a/Cases_12_18_2020.xlsx": _make_case_workbook(
            ("1", monday + "0", "Student", "A")
        ),
        "b/Cases_12_21_2020.xlsx": b"",
        "surveys/Survey Testing Report_20201220.xlsx": workbook(
            {"Notes": "", "State template": template}
        ),
        "School_Codes.csv": b"State_Code,state_code,school_code\n02,01,A\n02,02,A\n",
    }
    report_df = queries.school_report_from_workbooks(
        spark, _write_school_files(tmp_path / "all", files), output_dir=output_dir
    )
    assert_rows(
        report_df.selectExpr(
            "* EXCEPT (cells)", "size(cells)", "array_join(cells, '|')"
        ),
        [
            (3, "01", MONDAY, 2, 1, 52, "First|01|2020-12-21|2|1"),
            (5, "01", MONDAY, 2, 1, 52, "Again|01|2020-12-21|2|1"),
            (6, None, MONDAY, 0, 0, 52, "Uncoded|2020-12-21|0|0"),
            (9, None, MONDAY, 0, 0, 52, "2020-12-21|0|0|52"),
        ],
    )
    store = Store(spark, output_dir)
    assert store.read(get_report_table_name(MONDAY)).filter("row_no = 2").first().cells[
        :2
    ] == ["Name", "State Code"]
    assert_rows(
        store.read(f"problems/{MONDAY}"),
        [("b/Cases_12_21_2020.xlsx", "not a workbook")],
    )
    assert store.read(get_audit_table_name(MONDAY)).count() == 9

    del files["School_Codes.csv"], files["b/Cases_12_21_2020.xlsx"]
    data_dir = _write_school_files(tmp_path / "fewer", files)
    assert queries.school_report_from_workbooks(
        spark, data_dir, output_dir=output_dir
    ).isEmpty()
    assert_rows(
        Store(spark, output_dir).read(f"problems/{MONDAY}"),
        [("School_Codes.csv", "missing or unusable")],
    )


def test_case_revisions_skip_unreadable_workbooks_but_include_empty_ones(
    spark, tmp_path
):
    at_cutoff = "2020-12-17 15:45:00"
    after_cutoff = "2020-12-17 15:45:01"
    thursday = dt.date(2020, 12, 17)
    old_cases = [
        ("same", at_cutoff, None, None),
        ("moved", at_cutoff, "Student", "A"),
        (None, at_cutoff, "Student", "A"),
    ]
    new_cases = [
        ("same", after_cutoff, "x", "x"),
        old_cases[0],
        ("moved", after_cutoff, "Student", "B"),
        ("new", "soon", None, None),
    ]
    files = {
        "a/Cases_12_17_2020.xlsx": _make_case_workbook(*old_cases),
        "a/Cases_12_18_2020.xlsx": _make_case_workbook()[:90],
        "a/Cases_12_21_2020.xlsx": _make_case_workbook(*new_cases, person_type_at=8),
        "a/Cases_12_22_2020 (1).xlsx": _make_case_workbook(),
        "Cases_12_17_2020.xlsx": _make_case_workbook(
            ("gone", after_cutoff, "Student", "A")
        ),
        "Cases_12_22_2020.xlsx": _make_case_workbook(),
    }
    assert_rows(
        queries.school_case_revisions(spark, _write_school_files(tmp_path, files)),
        [
            (
                "a",
                MONDAY,
                "moved",
                thursday,
                "changed",
                at_cutoff,
                after_cutoff,
                "A",
                "B",
                "Student",
                "Student",
                True,
            ),
            (
                "a",
                MONDAY,
                "new",
                thursday,
                "added",
                None,
                "soon",
                None,
                None,
                None,
                None,
                False,
            ),
            (
                "",
                TUESDAY,
                "gone",
                thursday,
                "removed",
                after_cutoff,
                None,
                "A",
                None,
                "Student",
                None,
                False,
            ),
        ],
    )
