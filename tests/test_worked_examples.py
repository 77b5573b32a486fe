"""Small test cases with hand-computed expected results. All people and files are synthetic."""

from datetime import date, datetime

import pytest

from caseloom.plans.accounts import queries as accounts
from caseloom.plans.demographics import queries as demographics
from caseloom.plans.dictionary import queries as dictionary
from caseloom.plans.extracts import queries as extracts
from caseloom.plans.identity import queries as identity
from caseloom.plans.outreach import queries as outreach
from caseloom.plans.schools import queries as schools
from caseloom.plans.training import queries as training
from tests.support import (
    NOON,
    assert_rows,
    extract,
    make_submission,
    make_lookup_lists,
    write_tables,
)

FIRST = date(2021, 8, 24)
SECOND = date(2021, 8, 25)
FIRST_FILE = "interactions_2021-08-24.csv"
SECOND_FILE = "interactions_2021-08-25.csv"


def rows(columns, *values):
    return [dict(zip(columns.split(), row, strict=True)) for row in values]


@pytest.fixture(scope="module")
def people_dir(tmp_path_factory):
    other_group = "Another group or groups. Please Specify"
    contacts = rows(
        "contact_id birth_date gender sex_at_birth ethnicity permanent_zip current_zip permanent_borough",
        ("a", "1980-12-31", "man/boy ", "Female", other_group, "1", "", "South"),
        (
            "b",
            "2030-01-01",
            "",
            "Female",
            "DECLINED TO ANSWER, sorry",
            "1",
            "2",
            "North",
        ),
        ("c", "1999-02-30", "", "", "", "1", "1", ""),
        ("d", None, None, "Male", "Islander", None, "1", None),
        ("e", None, " Man/Boy", "", None, "2", None, "west"),
    )
    results = rows(
        "result_id contact_id record_type intake_completed at_home_testing",
        ("1", "a", "Exposed", datetime(2020, 12, 31, 23), "Yes"),
        ("2", "c", "Exposed", datetime(2020, 12, 1), "yes"),
        ("3", "a", "Exposed", datetime(2021, 1, 1), "Yes"),
        ("4", "a", "Exposed", datetime(2021, 4, 9), "No"),
        ("5", "e", "Exposed", datetime(2021, 4, 9), "Yes"),
        ("6", "a", "Case", datetime(2021, 4, 9), "Yes"),
        ("7", "d", "Exposed", datetime(2021, 4, 9), "Yes"),
    )
    intakes = [
        {"interaction_id": key, "contact_id": key, "record_type": "Contact Intake"}
        for key in "aacd"
    ]
    directory = [
        ("Bo  Lee ", " bo@x"),
        ("Al", "al@x"),
        ("Al", "host@x"),
        ("Cy", ""),
        ("Al", "AL@x"),
    ]
    event = {
        "Event Date": "04-20",
        "Event Start Time": "10:00",
        "ZIP Code": "00001 - North",
    }
    staff = {"Staff": ["Al", "Bo Lee", "Cy", "Al", "Bo  Lee "]}
    return write_tables(
        tmp_path_factory.mktemp("people"),
        contacts=[
            row | {"first_name": "F", "last_name": "L", "ethnicity_text": "Stated"}
            for row in contacts
        ],
        contact_results=results,
        interactions=intakes,
        lookup_lists=make_lookup_lists(
            zip_main=[("1", "North"), ("00001", "North")],
            zip_backfill=[("2", "West")],
            staff_directory=directory,
        ),
        form_submissions=[
            make_submission(
                1,
                "outreach",
                event | {"Staff": ["Replaced"]},
                response_id="kept",
                respondent_email="old@x",
            ),
            make_submission(
                2,
                "outreach",
                event | staff,
                response_id="kept",
                respondent_email="host@x",
            ),
            make_submission(
                3,
                "outreach",
                event | staff | {"Event Status": "Canceled"},
                respondent_email="host@x",
            ),
        ],
    )


def test_zip_conflicts(spark, people_dir):
    expected = [
        ("1", "North", None, 3, 2, "North", 1),
        ("2", None, "West", 1, 1, "west", 1),
    ]
    assert_rows(demographics.zip_borough_conflicts(spark, people_dir), expected)


def test_guests_and_uninvited_staff_use_latest_event_version(spark, people_dir):
    guests = [
        ("kept", position, email)
        for position, email in enumerate(["host@x", "bo@x", "al@x", "AL@x"], start=1)
    ]
    assert_rows(outreach.outreach_guest_lists(spark, people_dir), guests)
    assert_rows(
        outreach.outreach_uninvited_staff(spark, people_dir),
        [("Cy", 1), ("Bo  Lee ", 1)],
    )


def test_outreach_coverage(spark, people_dir):
    april = date(2021, 4, 1)
    expected = [
        ("1", date(2020, 12, 1), 0, 2, 0.0),
        ("1", date(2021, 1, 1), 0, 1, 0.0),
        ("1", april, 0, 1, 0.0),
    ]
    expected += [("2", april, 0, 1, 0.0), ("00001", april, 1, 0, None)]
    assert_rows(outreach.outreach_coverage_by_zip(spark, people_dir), expected)


@pytest.fixture(scope="module")
def extracts_dir(tmp_path_factory):
    first_lines = [
        "interaction_id,modified_at,outcome",
        "a,2021-08-24 10:00:00,NA",
        'b,2021-08-24 10:00:00,"No, busy"',
    ]
    first_lines += [",2021-08-24,keyless", "c,2021-08-24,x,surplus", 'd,"cut off']
    second_lines = [
        "Site,modified_at,interaction_id",
        "1,2021-08-24T09:00:00.000,a",
        "1,2021-08-25 09:00:00,e",
        "1,soon,e",
    ]
    unrecognized_extract = extract("copy.csv", "x", "1", "1,2")
    dictionary_lines = [
        "Object: Interaction",
        "API Name: Outcome",
        "Field Type: List",
        None,
        "Object: Contact",
        "API Name: x",
    ]
    return write_tables(
        tmp_path_factory.mktemp("extracts"),
        extract_lines=extract(FIRST_FILE, *first_lines)
        + extract(SECOND_FILE, *second_lines)
        + unrecognized_extract,
        interactions=rows(
            "interaction_id outcome modified_at",
            ("a", " ", datetime(2021, 8, 24)),
            ("b", "No", datetime(2021, 8, 1)),
            ("f", None, datetime(2021, 8, 24)),
            ("f", None, datetime(2021, 8, 24)),
            ("g", None, datetime(2021, 8, 23, 23)),
        ),
        doc_elements=[
            {
                "doc_id": 1,
                "pos": pos,
                "kind": "paragraph" if text else "rule",
                "element_text": text,
            }
            for pos, text in enumerate([None, *dictionary_lines])
        ],
    )


def test_csv_string_scan(spark, extracts_dir):
    scan_df = extracts.csv_string_scan(
        spark, extracts_dir, fields=["interaction_id", "outcome"], end=FIRST
    )
    assert_rows(
        scan_df,
        [(FIRST, FIRST_FILE, 2, "a", None), (FIRST, FIRST_FILE, 3, "b", "No, busy")],
    )


def test_file_manifest(spark, extracts_dir):
    assert_rows(
        extracts.extract_file_manifest(spark, extracts_dir),
        [
            (FIRST_FILE, "interactions", FIRST, 3, 5, 2, 1, 2, 2),
            (SECOND_FILE, "interactions", SECOND, 3, 3, 0, 0, 3, 2),
            ("copy.csv", None, None, 1, 2, 1, None, None, None),
        ],
    )


def test_column_drift(spark, extracts_dir):
    drift_df = extracts.extract_column_drift(spark, extracts_dir)
    assert_rows(
        drift_df.selectExpr(
            "present_columns",
            "size(missing_columns)",
            "extra_columns",
            "header_changed",
        ),
        [
            (["interaction_id", "outcome", "modified_at"], 9, [], False),
            (["interaction_id", "modified_at"], 10, ["Site"], True),
        ],
    )


def test_completeness_drops(spark, extracts_dir):
    assert_rows(
        extracts.extract_completeness_drops(spark, extracts_dir)
        .filter("field IN ('outcome', 'Site')")
        .drop("root"),
        [
            ("outcome", FIRST, 2, 2, 0, 0, False),
            ("outcome", SECOND, 3, 0, 2, 2, True),
            ("Site", FIRST, 2, 0, 0, 0, False),
            ("Site", SECOND, 3, 3, 2, 0, False),
        ],
    )


def test_stale_overwrites(spark, extracts_dir):
    stale_row = (
        "interactions",
        "a",
        SECOND_FILE,
        datetime(2021, 8, 24, 9),
        datetime(2021, 8, 24, 10),
        2,
    )
    assert_rows(extracts.extract_stale_overwrites(spark, extracts_dir), [stale_row])


def test_record_reconciliation(spark, extracts_dir):
    expected = [
        ("b", "different", ["outcome"], FIRST),
        ("f", "database_only", [], None),
    ]
    assert_rows(extracts.extract_record_reconciliation(spark, extracts_dir), expected)


def test_dictionary_coverage(spark, extracts_dir):
    assert_rows(
        dictionary.dictionary_extract_coverage(spark, extracts_dir),
        [
            ("interactions", "outcome", "documented", 1, 1, ["List"]),
            ("interactions", "interaction_id", "undocumented", 0, 2, []),
            ("interactions", "modified_at", "undocumented", 0, 2, []),
            ("interactions", "site", "undocumented", 0, 1, []),
            ("contacts", "x", "undelivered", 1, 0, []),
        ],
    )


def test_crosswalk_conflicts(spark, tmp_path):
    pairs = [
        ("a", "q"),
        ("a", "p"),
        ("a", "q"),
        ("b", "p"),
        ("b", None),
        ("c", "p"),
        ("c", "p"),
    ]
    pairs += [(None, "x"), (None, "y")]
    matches = rows(
        "seq source_id person_id", *[(seq, *pair) for seq, pair in enumerate(pairs)]
    )
    conflicts_df = identity.crosswalk_conflicts(
        spark, write_tables(tmp_path, person_matches=matches)
    )
    assert_rows(
        conflicts_df, [("a", 3, "q", "q", ["p", "q"]), ("b", 2, "p", None, ["p"])]
    )


def test_school_monitoring(spark, tmp_path):
    at_cutoff = datetime(2020, 12, 18, 15, 45)
    after_cutoff = datetime(2020, 12, 18, 15, 45, 1)
    sixth_day = datetime(2020, 12, 24, 9)
    seventh_day = datetime(2020, 12, 25, 9)
    data_dir = write_tables(
        tmp_path,
        school_cases=rows(
            "case_id person_type school_code reported_at entered_at",
            (1, "Student", "A", at_cutoff, after_cutoff),
            (1, "Student", "A", at_cutoff, at_cutoff),
            (2, "Visitor", "A", after_cutoff, None),
            (3, "Employee", "A", sixth_day, sixth_day),
            (3, "Employee", "A", seventh_day, seventh_day),
            (4, "Student", "B", seventh_day, seventh_day),
            (5, "Student", "a", None, None),
            (6, "Student", "", None, None),
        ),
        school_roster=rows(
            "row_no state_code students_enrolled staff_total",
            (1, "01", 450, 50),
            (2, "01", 1, 1),
        ),
        lookup_lists=make_lookup_lists(school_codes=[("A", "01"), ("B", "1")]),
    )
    expected_late = [
        (at_cutoff.date(), 2, 1, 0, after_cutoff, 50.0),
        (date(2020, 12, 21), 1, 0, 1, None, 0.0),
    ]
    expected_late += [
        (sixth_day.date(), 1, 0, 0, None, 0.0),
        (seventh_day.date(), 2, 0, 0, None, 0.0),
    ]
    assert_rows(schools.school_late_cases(spark, data_dir), expected_late)
    expected_unmatched = [
        ("B", "1", "not_on_roster", 1, seventh_day, seventh_day),
        ("a", None, "unmapped", 1, None, None),
    ]
    assert_rows(
        schools.school_unmatched_codes(spark, data_dir),
        [*expected_unmatched, ("", None, "no_code", 1, None, None)],
    )
    windows = [(at_cutoff, 1, 2.0), (sixth_day, 2, 4.0), (seventh_day, 1, 2.0)]
    expected_rolling = [
        ("01", reported_at.date(), 1, week_cases, 500, rate)
        for reported_at, week_cases, rate in windows
    ]
    assert_rows(schools.school_rolling_cases(spark, data_dir), expected_rolling)


def test_account_checks(spark, tmp_path):
    bulk_answers = {
        "How many accounts do you need created?": "I need to create more than 1 new user account"
    }
    bulk_answers |= {"First Name": "Sam", "Email Address": "sam@x.y"}
    header = ["First Name", "Last Name", "Email", "Organization Name"]
    ann_row = ["Ann", "Ash", "ann@x.y", "Clinic"]
    bo_row = ["Bo", "Bay", "bo@x.y", "Clinic"]
    invalid_row = ["", "Cy", "cy@x", "clinic"]

    def make_sign_up(seq, email, slot="Mon 3/22/21 3:00 PM"):
        return make_submission(
            seq,
            "training",
            {"Scheduled Trainings": slot, "Email": email, "Organization": f"org {seq}"},
        )

    submissions = [
        make_submission(
            1, "account", bulk_answers, upload_cells=[header, ann_row, ann_row]
        ),
        make_submission(
            2, "account", bulk_answers, upload_cells=[header, bo_row, invalid_row]
        ),
        make_submission(3, "account", {"User Email Address": "ann@x.y"}),
        make_submission(4, "account", {"User Email Address": "Ann@x.y"}),
        *(
            make_sign_up(seq, email)
            for seq, email in enumerate(
                [" ANN@x.y", "bo@x.y", "BO@x.y", "di@x.y", " "], start=5
            )
        ),
        make_sign_up(10, "later@x.y", "Fri 10/1/21 9:00 AM"),
    ]
    approved_orgs = make_lookup_lists(approved_orgs=[("Clinic", None)])
    data_dir = write_tables(
        tmp_path, form_submissions=submissions, lookup_lists=approved_orgs
    )
    expected_errors = [
        (2, 2, "first_name_present", ""),
        (2, 2, "email_format", "cy@x"),
        (2, 2, "org_approved", "clinic"),
    ]
    assert_rows(accounts.upload_row_errors(spark, data_dir), expected_errors)
    expected_duplicate = (
        3,
        "ann@x.y",
        2,
        "N-00001",
        "B-0405-01",
        "Ann",
        "Ash",
        "Clinic",
        "Sam ",
        "sam@x.y",
        NOON,
    )
    assert_rows(
        accounts.account_duplicate_requests(spark, data_dir), [expected_duplicate]
    )
    slot = datetime(2021, 3, 22, 15)
    expected_without_account = [
        ("bo@x.y", "org 7", 2, slot, True),
        ("di@x.y", "org 8", 1, slot, False),
    ]
    assert_rows(
        training.trained_without_account(spark, data_dir), expected_without_account
    )
