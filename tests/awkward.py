"""Generators for small source tables made up mostly of edge cases: null, blank, duplicate, malformed and boundary values.

All people, addresses, messages and corrupt files are synthetic test data.
"""

import csv
import datetime as dt
import io
from random import Random

from caseloom.plans.accounts.requests import (
    REQUEST_KIND_QUESTION,
    REQUEST_KIND_BY_ANSWER,
    UPLOAD_HEADERS,
    UPLOAD_QUESTION,
)
from tests.support import extract, make_lookup_lists, make_sheet_xml, workbook

NAME_VALUES = [
    "Ana",
    "ana ",
    " ANA",
    "Anna",
    "Áña",
    "An",
    "Bo",
    "Bob",
    "𝒜na",
    "",
    " ",
    None,
]
ZIP_VALUES = [
    "00001",
    "00001",
    "00002",
    "00003",
    "00004",
    "00005",
    "1",
    "00001-1234",
    "00001\n",
    " ",
    "",
    None,
]
EMAIL_VALUES = [
    "a@x.example",
    "A@x.example",
    " a@x.example",
    "b@x.example\n",
    "c\xa0@x.example",
    "d@host",
    "",
    None,
]
ORG_VALUES = [
    "North Clinic",
    "North Clinic",
    "Food & Care",
    "north clinic ",
    "Nort Clinik",
    "Süd",
    "Elsewhere",
    "",
    " ",
    None,
]
CONTACT_IDS = [f"c{number:03d}" for number in range(150)]
SKEWED_CONTACT_IDS = [*CONTACT_IDS, *["c000"] * 70, "nobody", "", None]

LOOKUP_LISTS = make_lookup_lists(
    zip_main=[
        ("00001", "North"),
        ("00001", "South"),
        ("00002", "South"),
        ("00003", None),
        ("00004", ""),
        (None, "X"),
    ],
    zip_backfill=[
        ("00003", "East"),
        ("00004", "West"),
        ("00005", ""),
        (" ", "East"),
        ("", "West"),
    ],
    zip_colors=[
        ("00001 - North", "Red"),
        ("00002 - South", "blue"),
        ("00002 - South", "Blue"),
        ("00003", "Green"),
    ],
    calendars=[
        ("North", "cal-north"),
        ("South", "cal-south"),
        ("", "cal-none"),
        ("East", None),
    ],
    school_codes=[
        ("A", "01"),
        ("A", "02"),
        ("B", "01"),
        ("C", "03"),
        ("D", None),
        ("E", ""),
        ("F", "9"),
        (None, "01"),
    ],
    approved_orgs=[
        (name, None)
        for name in (
            "North Clinic",
            "NORTH CLINIC",
            "Food & Care",
            "Food & Care",
            "S",
            None,
        )
    ],
    org_ids=[("North Clinic", "7"), ("North Clinic", "8"), ("", "0")],
    slot_url=[
        ("3:00", "https://meet.example/3?a=1&b=2"),
        ("3:00", "https://meet.example/old"),
        ("12:00", None),
    ],
    slot_phone=[("3:00", "000-555-0100"), ("2:30", "")],
    slot_meeting_id=[("12:00", "000 1")],
    settings=[
        ("video", "https://t.example/v"),
        ("video", "https://t.example/old"),
        ("faq", None),
        ("faq", "late"),
    ],
    staff_directory=[
        ("Zoe  Z", " z@x.example "),
        ("\xa0Al A", "a@x.example"),
        ("Al A", "second@x.example"),
        ("Tab\tT", "t@x.example"),
        ("No Mail", " "),
        (None, "n@x.example"),
    ],
    alert_recipients=[
        ("general", " g@x.example"),
        ("general", "  "),
        ("general", None),
        ("general", "g@x.example"),
    ],
    property_corrections=[
        ("Feild Name", "Field Name"),
        ("Typ", "Type"),
        ("Type", "Field Type"),
        ("Keep", None),
    ],
)


def _random_timestamp(rng, *days):
    times = [
        "00:00:00",
        "02:30:00",
        "12:05:00.5",
        "15:45:00",
        "15:45:00.000001",
        "18:59:59",
        "19:00:00",
        "23:59:59.9",
    ]
    return dt.datetime.fromisoformat(f"{rng.choice(days)} {rng.choice(times)}")


def _random_record(rng, **value_pools):
    return {name: rng.choice(pool) for name, pool in value_pools.items()}


def _generate_case_tables(rng):
    days = (
        "2019-12-15",
        "2020-08-24",
        "2020-11-30",
        "2020-12-01",
        "2020-12-31",
        "2021-01-01",
        "2021-03-14",
    )
    days += ("2021-08-23", "2021-08-24", "2021-09-30", "2022-08-01")

    def sample_timestamps():
        return [
            _random_timestamp(rng, *days),
            _random_timestamp(rng, *days),
            _random_timestamp(rng, "2020-12-31"),
            None,
        ]

    contacts = [
        {"contact_id": contact_id, "modified_at": _random_timestamp(rng, *days)}
        | _random_record(
            rng,
            first_name=NAME_VALUES,
            last_name=NAME_VALUES,
            birth_date=[
                *["2006-12-31"] * 8,
                "2007-01-01",
                "1901-01-01",
                "1900-12-31",
                "2030-01-01",
                "2021-02-30",
            ]
            + ["2006-1-5", " 2006-12-31", "12/31/2006", "", None],
            gender=[
                "Man/Boy",
                "woman/girl  ",
                " Man/Boy",
                "Declined to answer",
                "",
                " ",
                None,
            ],
            sex_at_birth=["Female", "", " ", None],
            preferred_language=["English", "Español", "Total", "", None],
            ethnicity=[
                "x; ANOTHER GROUP OR GROUPS. Please Specify",
                "declined to answer ",
                "Polish",
                "",
                "  ",
                None,
            ],
            ethnicity_text=["Own words", "", " ", None],
            permanent_zip=ZIP_VALUES,
            current_zip=ZIP_VALUES,
            permanent_borough=["North", "South", "south", " ", "", "", None],
            phone=["000-200-0001", "(000) 201 0002", "none", "", None],
        )
        for contact_id in CONTACT_IDS
    ]
    results = [
        {"result_id": f"r{number}", "modified_at": _random_timestamp(rng, *days)}
        | _random_record(
            rng,
            contact_id=SKEWED_CONTACT_IDS,
            record_type=[*["Exposed"] * 6, "exposed", "Case", "", None],
            created_at=sample_timestamps(),
            intake_completed=sample_timestamps(),
            at_home_testing=["Yes", "Yes", "No", "yes", "(blank)", " ", "", None],
        )
        for number in range(500)
    ]
    text_values = ["Cough", "NA", "\t", " ", "", None]
    interactions = [
        {"interaction_id": f"k{number}", "modified_at": _random_timestamp(rng, *days)}
        | _random_record(
            rng,
            contact_id=SKEWED_CONTACT_IDS,
            record_type=[*["Contact Intake"] * 4, "contact intake", "", None],
            channel=text_values,
            started_at=sample_timestamps(),
            outcome=["Completed", "No Answer", " ", "", None],
            duration_seconds=[0, 5, None],
            symptoms=text_values,
        )
        for number in range(8, 400)
    ]
    return {
        "contacts": contacts,
        "contact_results": results,
        "interactions": interactions + interactions[:40],
        "contact_races": [
            _random_record(rng, contact_id=CONTACT_IDS, race=["Asian", "NA", "", None])
            for _ in range(220)
        ],
        "person_matches": [
            {"seq": seq}
            | _random_record(
                rng,
                source_id=SKEWED_CONTACT_IDS,
                person_id=[f"p{rng.randrange(160)}"] * 6 + ["", None],
            )
            for seq in rng.sample(range(-500, 500), 200)
        ],
    }


def _generate_extract_lines(rng):
    extra_columns = [
        "modified_at",
        "contact_id",
        "record_type",
        "notes",
        "Notes",
        "phone",
        "channel",
        "file_date",
        "a.b",
        "",
    ]
    values = [
        "",
        "",
        " ",
        "NA",
        " unknown ",
        "x",
        "x",
        "é",
        '"a,b"',
        '"say ""hi"""',
        '"two\nlines"',
        '""',
        "back\\",
    ]
    values += ['"ends\r\n"', '","']
    timestamps = [
        "2021-08-23 23:59:59",
        "2021-08-24T00:00:00.000",
        "2021-09-30 02:30:00",
        "2022-08-01",
        "2021-02-01x",
    ]
    timestamps += [
        "2021-03-14 02:30:00",
        "2021-09-31 10:00:00",
        "2021-09-01 24:00:00",
        "2021-09-01 10:00:60",
        "soon",
        "",
    ]
    malformed_lines = [
        'k1,"never closed',
        'k1,"closed"early',
        'k1,5" disk',
        "k1,bare\nbreak",
        "",
        "," * 30,
    ]
    days = [
        "2021-02-16",
        "2021-02-17",
        "2021-08-20",
        "2021-08-24",
        "2021-08-25",
        "2021-08-27",
        "2021-09-30",
    ]
    paths = [
        f"{folder}{file_prefix}_{day}.csv"
        for folder in ("", "site b/", "_deep/50%:é/")
        for file_prefix in ("interactions", "results", "contacts")
        for day in rng.sample([*days, "2021-09-31", "2022-01-01"], 6)
    ]
    lines = []
    for path in [
        *paths,
        "old_results_2021-08-24.csv",
        "site b/results_2021-08-24.csv.tmp",
        "notes.txt",
    ]:
        key_column = next(
            (f"{name}_id" for name in ("interaction", "result") if name in path),
            "contact_id",
        )
        header = [
            key_column,
            "modified_at",
            *rng.choices(extra_columns, k=rng.randrange(5)),
        ][rng.random() < 0.1 :]
        rng.shuffle(header)
        value_pools = {
            key_column: [f"k{number}" for number in range(25)]
            + ["k1"] * 12
            + ["", " "],
            "modified_at": timestamps,
        }
        data_lines = []
        for _ in range(rng.choice([0, 6, 14])):
            fields = [rng.choice(value_pools.get(name, values)) for name in header][
                : rng.choice([1, 9, 9, 9, 9])
            ]
            data_lines.append(
                rng.choice(malformed_lines) if rng.random() < 0.12 else ",".join(fields)
            )
        header_line = ",".join(header) if rng.random() < 0.92 else '"never closed'
        lines += extract(path, header_line, *data_lines)[rng.random() < 0.06 :]
    return lines


def _generate_sms_files(rng):
    headers = [
        [
            "Contact Result",
            "CONTACT DATE",
            "Sales Force ID",
            "Response",
            "Invalid Response",
        ],
        [
            "response",
            "invalid response",
            "call result",
            "called time",
            "patient id/appt. id",
            "Response",
        ],
        [
            "Call Result",
            "Contact Result",
            "Contact Date",
            "Sales Force ID",
            "Response",
            "Invalid Response",
        ],
        ["Contact Result ", "Contact Date", "Sales Force ID", "Response"],
    ]
    replies = [
        " Y es",
        "N",
        "no",
        "y\t",
        "Not, Sure",
        'say "no"',
        "two\nlines",
        "NA",
        " ",
        "",
        None,
    ]
    file_stems = [
        "Aftercare SMS 3-5-2021",
        "AFTERCARE SMS_ 03-05-2021 ",
        "aftercare sms 12-31-2020",
    ] * 3
    file_stems += [
        "Aftercare SMS 2-30-2021",
        "Aftercare SMS 2021-03-05",
        "Aftercare SMS",
        "Reminder SMS 3-5-2021",
    ]

    def random_cell(column):
        value_pools = {
            "result": ["Sent"] * 4 + ["Duplicate", "duplicate", ""],
            " id": SKEWED_CONTACT_IDS,
            "response": replies,
        }
        return rng.choice(
            next(
                (
                    pool
                    for suffix, pool in value_pools.items()
                    if column.lower().endswith(suffix)
                ),
                ["3/5", " ", ""],
            )
        )

    files = []
    for number in range(40):
        header = rng.choice(headers)
        rows = [
            header,
            *(
                [random_cell(name) for name in [*header, "more"]][
                    : rng.choice([0, 3, 9, 9, 9])
                ]
                for _ in range(12)
            ),
        ]
        buffer = io.StringIO()
        csv.writer(buffer, lineterminator=rng.choice(["\n", "\r\n"])).writerows(rows)
        csv_bytes = buffer.getvalue().encode(rng.choice(["utf-8", "utf-8-sig"]))
        xlsx_bytes = workbook(
            {
                rng.choice(["Responses", "Sheet1"]): make_sheet_xml(rows),
                "Summary": make_sheet_xml([["n"]]),
            }
        )
        corrupt_payloads = [
            b"",
            xlsx_bytes[:-30],
            csv_bytes + b"\xff",
            csv_bytes + b'"never closed',
        ]
        files.append(
            {
                "file_name": f"{rng.choice(file_stems)}.{number}{rng.choice(['.csv', '.xlsx', ' [50%41]:é@2*'])}",
                "arrived_at": _random_timestamp(
                    rng, "2021-03-06", "2021-05-31", "2021-06-01"
                ),
                "file_bytes": (
                    corrupt_payloads[number % 4]
                    if number < 10
                    else rng.choice([csv_bytes, xlsx_bytes])
                ),
            }
        )
    return files


def _generate_school_tables(rng):
    days = [f"2020-12-{day}" for day in (12, 17, 18, 19, 20, 21, 22, 25, 26)]
    cases = [
        _random_record(
            rng,
            case_id=range(60),
            reported_at=[_random_timestamp(rng, *days)] * 9 + [None],
            entered_at=[_random_timestamp(rng, *days)] * 4 + [None],
            person_type=["Student", "Student", "Employee", "student", "Visitor", None],
            school_code=["A", "A", "A", "B", "C", "D", "E", "F", "a", "", None],
        )
        for _ in range(300)
    ]
    roster = [
        {
            "row_no": row_no,
            "state_code": code,
            "report_date": dt.date(2020, 1, 1),
            "student_cases": 99,
        }
        | _random_record(
            rng, students_enrolled=[0, 2**31 - 1, None], staff_total=[0, 30]
        )
        for row_no, code in enumerate(["01", "03", "01", "02", "", "1", None])
    ]
    return {"school_cases": cases + cases[:30], "school_roster": roster}


def _generate_upload(rng):
    header = rng.sample(UPLOAD_HEADERS, 4) + rng.choice([[], [], ["Email"], [None]])
    if rng.random() < 0.5:
        value_pools = {
            "Email": [f"u{rng.randrange(30)}@x.example", "a@x.example"],
            "Organization Name": ["North Clinic"],
        }
        return [
            header,
            *(
                [rng.choice(value_pools.get(name, ["Ana", " "])) for name in header]
                for _ in range(3)
            ),
        ]
    header = header[rng.choice([0, 0, 1]) :]
    value_pools = {"Email": EMAIL_VALUES, "Organization Name": ORG_VALUES}
    rows = [
        [rng.choice(value_pools.get(name, NAME_VALUES)) for name in header][
            : rng.choice([2, 9, 9])
        ]
        for _ in range(4)
    ]
    return rng.choice(
        [None, [], [header], [None, *rows], [header, None], *[[header, *rows]] * 5]
    )


def _generate_form_submissions(rng):
    emails = EMAIL_VALUES + [f"u{number}@x.example" for number in range(40)]
    questions = {
        "account": {
            REQUEST_KIND_QUESTION: [
                *REQUEST_KIND_BY_ANSWER,
                *list(REQUEST_KIND_BY_ANSWER)[:2] * 2,
                "For a colleague",
            ],
            **dict.fromkeys(
                ["First Name", "Last Name", "User First Name", "User Last Name"],
                NAME_VALUES,
            ),
            **dict.fromkeys(
                ["Email Address", "User Email Address"], emails + ["a@x.example"] * 20
            ),
            **dict.fromkeys(["Name of Organization", "Organization Name"], ORG_VALUES),
            UPLOAD_QUESTION: [
                "https://u.example/a+b%20%C3%A9%2541.xlsx",
                "u/100%.xlsx",
                "u/%E9.xlsx",
                "%-0",
                "u/",
            ],
        },
        "training": {
            "Scheduled Trainings": ["Mon 3/22/21 3:00 PM"] * 5
            + [
                "Fri 03/22/21 03:00 PM",
                "Mon 3/22/21 12:00 AM",
                "Mon 10/4/21 12:00 PM",
                "Sun 3/14/21 2:30 AM",
            ]
            + [
                "Fri 10/1/21 12:00 AM",
                "Tue 2/30/21 3:00 PM",
                "Mon 3/22/21 13:00 PM",
                "Mon 3/22/99 3:00 PM",
                "No",
                "",
            ],
            "First Name": NAME_VALUES,
            "Email": [
                *emails,
                "T@x.example ",
                "t@x.example",
                "coordinator@training.example",
            ],
            "Organization": ORG_VALUES,
        },
        "outreach": {
            "Event Date": ["03-14"] * 4
            + ["11-07"] * 3
            + ["03-13", "01-15", "02-29", "3-14", "13-01", "TBD"],
            "Event Start Time": [
                "00:30",
                "01:30",
                "01:30",
                "02:30",
                "23:30",
                "24:00",
                "9:00",
            ],
            "Event Duration (HH:MM)": [
                "01:00",
                "01:00:59",
                "02:00",
                "00:00",
                "26:30:00",
                "01:60",
                "all day",
            ],
            "Event Title": ["Tabling", 'The "big" one', ""],
            "Address": ["1 Main St"],
            "Event Description": ["two\nlines"],
            "ZIP Code": [
                "00001 - North",
                "00002 - South",
                "00004 - East",
                "00003",
                "1",
            ],
            "Event Status": ["Confirmed", "Confirmed", "Canceled", "canceled"],
            "Staff": ["Zoe Z", "Al A", "Al A", "Tab\tT", "Zoe  Z", "No Mail", ""],
            "Community Partners": ["Library", "Pantry", ""],
            "Do you need support from the following resources?": [
                "Communications",
                "communications",
                "Masks",
                "",
            ],
        },
    }
    submissions = []
    for seq in rng.sample(range(-(2**40), 2**40), 520):
        form_name = rng.choice(list(questions))
        titles = [title for title in questions[form_name] if rng.random() < 0.95]
        titles += rng.sample(
            [*questions[form_name], "Unknown question", None], rng.choice([0, 0, 1])
        )
        answers = [
            {
                "title": title,
                "vals": rng.choices(
                    [*questions[form_name].get(title, "?"), None],
                    k=rng.choice([1, 2, 3]),
                ),
            }
            for title in titles
        ]
        answers += rng.choice(
            [[]] * 6
            + [
                [None],
                [{"title": titles[0], "vals": None}],
                [{"title": titles[1], "vals": []}],
            ]
        )
        submissions.append(
            {
                "seq": seq,
                "form_name": form_name,
                "submitted_at": _random_timestamp(
                    rng,
                    "2020-12-31",
                    "2021-03-13",
                    "2021-03-14",
                    "2021-03-14",
                    "2022-03-14",
                ),
                "response_id": rng.choice(
                    ["hot", f"r{rng.randrange(90)}", f"r{rng.randrange(90)}"]
                ),
                "respondent_email": rng.choice(EMAIL_VALUES),
                "edit_url": rng.choice(["https://forms.example/edit", None]),
                "answers": rng.choice([answers] * 20 + [[], None]),
                "upload_cells": (
                    _generate_upload(rng) if form_name == "account" else None
                ),
            }
        )
    return submissions


def _generate_doc_elements(rng):
    lines = [
        "API Name: Phone",
        "API Name:",
        "api name: x",
        "Feild Name: Age",
        "Typ: a",
        "Type: Text",
        "Keep: me",
    ]
    lines += [
        "Notes:\xa0at 10:30\t",
        "Object: Contact",
        "Object: Contact",
        "Heading: no",
        " *skip: me",
        ": bare",
    ]
    lines += ["extra: 1", "a.`b`: 2", "Intake", " ", "\xa0", "", None]
    cells = [
        None,
        [],
        [["head"]],
        [["head"], ["Result", "Id", "NOTES", "Text", "more"], None, ["Contact"], []],
    ]
    return [
        {"doc_id": doc_id, "pos": pos}
        | _random_record(
            rng,
            kind=["paragraph"] * 12
            + ["text"] * 3
            + ["rule"] * 4 * (doc_id != 9)
            + ["table", "image"],
            element_text=lines,
            heading_level=[None] * 7 + [1, 2],
            font_size=[11.0, 12.0, 12.5, None],
            cells=cells,
        )
        for doc_id, element_count in [(5, 500), (-1, 120), (2, 40), (9, 10), (7, 1)]
        for pos in rng.sample(range(-50, 10**12), element_count)
    ]


def generate_edge_case_tables(seed=0):
    rng = Random(seed)
    return {
        **_generate_case_tables(rng),
        **_generate_school_tables(rng),
        "extract_lines": _generate_extract_lines(rng),
        "sms_files": _generate_sms_files(rng),
        "form_submissions": _generate_form_submissions(rng),
        "doc_elements": _generate_doc_elements(rng),
        "lookup_lists": LOOKUP_LISTS,
    }
