"""Test the SMS jobs against a pure-Python, file-by-file reference implementation. All responses are synthetic."""

import csv
import datetime as dt
import html
import io
import re
import zipfile
from collections import Counter, defaultdict

import pytest

from caseloom.plans.sms import queries
from caseloom.plans.sms.inbox import HEADER_ALIASES, build_manifest
from caseloom.sources.store import Store
from caseloom.sources.tables import create_local_df
from caseloom.streaming.queries import stream_sms_ingest
from tests.support import assert_rows, records, write_tables


def _parse_sheets(content):
    """Return each sheet's cell text by row and column, or None if the content is not a valid workbook."""
    if not content.startswith(b"PK") or not zipfile.is_zipfile(io.BytesIO(content)):
        return None
    archive = zipfile.ZipFile(io.BytesIO(content))
    parts = {
        name.removeprefix("xl/"): archive.read(name).decode()
        for name in archive.namelist()
    }

    def strip_tags(xml):
        return html.unescape(re.sub("<f>.*?</f>|<[^>]*>", "", xml))

    shared_strings = [
        strip_tags(item)
        for item in re.findall("(?s)<si>.*?</si>", parts.get("sharedStrings.xml", ""))
    ]
    sheets = {}
    for name, rel_id in re.findall(
        r'<sheet name="(.*?)".*?r:id="(.*?)"', parts["workbook.xml"]
    ):
        xml = parts[
            re.search(
                f'Id="{rel_id}".*?Target="(.*?)"', parts["_rels/workbook.xml.rels"]
            )[1]
        ]
        sheets[name] = defaultdict(dict)
        for col_letter, row_no, attrs, cell_xml in re.findall(
            r'(?s)<c r="(\w)(\d+)"([^>/]*)>(.*?)</c>', xml
        ):
            text = (
                shared_strings[int(strip_tags(cell_xml))]
                if 't="s"' in attrs
                else strip_tags(cell_xml)
            )
            if 's="1"' in attrs:
                text = str(
                    dt.datetime(1899, 12, 30)
                    + dt.timedelta(days=float(text), seconds=0.5)
                )[:19]
            if text:
                sheets[name][int(row_no)][ord(col_letter) - 64] = text
    return sheets


def _parse_first_table(content):
    if content.startswith(b"PK"):
        return next(iter((_parse_sheets(content) or {"": None}).values()))
    try:
        rows = list(
            csv.reader(
                io.StringIO(content.decode("utf-8-sig"), newline=""), strict=True
            )
        )
    except (UnicodeDecodeError, csv.Error):
        return None
    return {
        row_no: {col_no: text for col_no, text in enumerate(row, 1) if text}
        for row_no, row in enumerate(rows, 1)
    } or None


def _parse_file_name_date(name):
    try:
        return dt.datetime.strptime(
            name.split(".")[0][14:].strip(" "), "%m-%d-%Y"
        ).date()
    except ValueError:
        return None


@pytest.fixture(scope="module")
def expected(data_dir):
    matches = sorted(
        records(data_dir, "person_matches"), key=lambda match: match["seq"]
    )
    crosswalk = {match["source_id"]: match["person_id"] for match in matches} | {
        None: None
    }
    outputs = {
        "bindings": [],
        "audit": [],
        "responses": [],
        "unmatched": defaultdict(list),
    }
    for file in sorted(
        records(data_dir, "sms_files"), key=lambda file: file["file_name"]
    ):
        name, rows = file["file_name"], _parse_first_table(file["file_bytes"])
        columns = {
            text.lower(): col_no
            for col_no, text in reversed((rows or {}).get(1, {}).items())
        }
        headers = [
            next((alias for alias in aliases if alias in columns), None)
            for aliases in HEADER_ALIASES.values()
        ]
        file_format = "workbook" if file["file_bytes"][:2] == b"PK" else "csv"
        outputs["bindings"].append(
            (
                name,
                file_format,
                rows is not None,
                *headers[:3],
                None if rows is None else all(headers),
            )
        )
        if not name.lower().startswith("aftercare sms"):
            continue
        errors = {
            "bad_name": not _parse_file_name_date(name),
            "unreadable": rows is None,
            "missing_column": not all(headers),
        }
        status = next((error for error, applies in errors.items() if applies), "loaded")
        outcome_counts = [0] * 4
        for cells in (
            [cells for row_no, cells in rows.items() if row_no > 1 and cells]
            if status == "loaded"
            else []
        ):
            call_result, called_time, source_id, response, invalid_response = (
                cells.get(columns[header]) for header in headers
            )
            person_id = crosswalk.get(source_id)
            outcome = [
                call_result in (None, "Duplicate"),
                called_time is None,
                person_id is None,
                True,
            ].index(True)
            outcome_counts[outcome] += 1
            if outcome == 2:
                outputs["unmatched"][source_id].append(_parse_file_name_date(name))
            code = "NA" if response is None else response.replace(" ", "").lower()
            code = {"yes": "1", "y": "1", "no": "2", "n": "2"}.get(code, code)
            outputs["responses"] += [
                (
                    name,
                    _parse_file_name_date(name),
                    called_time,
                    person_id,
                    code,
                    invalid_response or "NA",
                    source_id,
                )
            ] * (outcome == 3)
        outputs["audit"].append((name, status, sum(outcome_counts), *outcome_counts))
    assert outputs["responses"]
    return outputs


@pytest.mark.parametrize("query", [queries.sms_response_ingest, stream_sms_ingest])
def test_ingest(spark, data_dir, expected, query):
    assert_rows(query(spark, data_dir), [row[:6] for row in expected["responses"]])


def test_header_bindings(spark, data_dir, expected):
    assert_rows(queries.sms_header_bindings(spark, data_dir), expected["bindings"])


def test_load_audit(spark, data_dir, expected):
    assert_rows(queries.sms_load_audit(spark, data_dir), expected["audit"])


def test_unmatched_senders(spark, data_dir, expected):
    contact_ids = {contact["contact_id"] for contact in records(data_dir, "contacts")}
    senders = [
        (sender, len(dates), max(dates), sender in contact_ids)
        for sender, dates in expected["unmatched"].items()
    ]
    assert_rows(queries.sms_unmatched_senders(spark, data_dir), senders)


def test_latest_response(spark, data_dir, expected):
    code_counts, latest = defaultdict(Counter), {}
    for _, file_date, _, person_id, code, *_ in sorted(
        expected["responses"], key=lambda row: row[1]
    ):
        code_counts[person_id][code] += 1
        latest[person_id] = (
            (code, file_date)
            if code in ("1", "2")
            else latest.get(person_id, (None, None))
        )
    expected_rows = [
        (person_id, n.total(), n["1"], n["2"], *latest[person_id])
        for person_id, n in code_counts.items()
    ]
    assert_rows(queries.sms_latest_response(spark, data_dir), expected_rows)


def test_responses_by_language(spark, data_dir, expected):
    languages = {
        contact["contact_id"]: contact["preferred_language"]
        for contact in records(data_dir, "contacts")
    }
    code_counts = defaultdict(Counter)
    person_ids = defaultdict(set)
    for _, file_date, _, person_id, code, _, source_id in expected["responses"]:
        group_key = file_date.replace(day=1), languages.get(source_id) or "(blank)"
        code_counts[group_key][code if code in ("1", "2", "NA") else "other"] += 1
        person_ids[group_key].add(person_id)
    assert_rows(
        queries.sms_response_by_language(spark, data_dir),
        [
            (
                *group_key,
                n.total(),
                len(person_ids[group_key]),
                n["1"],
                n["2"],
                n["NA"],
                n["other"],
                100 * yes_no_count / n.total(),
            )
            for group_key, n in code_counts.items()
            for yes_no_count in [n["1"] + n["2"]]
        ],
    )


def test_workbook_scans(spark, data_dir, output_dir):
    files = {
        file["file_name"]: file["file_bytes"] for file in records(data_dir, "sms_files")
    }
    rows = [
        (name, sheet_no, sheet, row_no, cells)
        for name, content in files.items()
        for sheet_no, (sheet, cells_by_row) in enumerate(
            (_parse_sheets(content) or {}).items(), start=1
        )
        for row_no, cells in cells_by_row.items()
    ]
    cells_df = queries.workbook_cell_scan(spark, data_dir, output_dir=output_dir)
    assert_rows(
        cells_df, [(*row[:4], *cell) for row in rows for cell in row[4].items()]
    )
    corrupt_files = [
        (name,)
        for name, content in files.items()
        if content.startswith(b"PK") and _parse_sheets(content) is None
    ]
    assert_rows(
        Store(spark, output_dir).read("broken_workbooks").select("file_name"),
        corrupt_files,
    )
    range_rows = [
        (name, row_no, *map(cells.get, (2, 3, 4)))
        for name, _, sheet, row_no, cells in rows
        if sheet == "Responses"
    ]
    assert_rows(
        queries.workbook_range_scan(spark, data_dir),
        [row for row in range_rows if row[1] > 1 and any(row[2:])],
    )


def test_manifest_orders_new_files_by_date(spark):
    names = [
        "Aftercare SMS 10-1-2021.a",
        "aftercare sms 9-30-2021.b",
        "Aftercare SMS 1-1-2021.c",
        "Aftercare SMS 1-1-2021",
    ]
    files_df = create_local_df(
        spark,
        [(name, 1) for name in [*names, "notes.csv"]],
        "file_name STRING, size_bytes BIGINT",
    )
    manifest_df = build_manifest(
        files_df, create_local_df(spark, [(names[2],)] * 2, "file_name STRING")
    )
    expected = zip(names, ["new", "new", "loaded", "bad_name"], [2, 1, None, None])
    assert_rows(manifest_df.select("file_name", "status", "load_order"), expected)


def test_incremental_runs_load_only_new_and_repaired_files(spark, tmp_path, output_dir):
    data_dir = write_tables(
        tmp_path / "data",
        person_matches=[{"seq": 1, "source_id": "c", "person_id": "p"}],
    )
    inbox = tmp_path / "inbox"
    inbox.mkdir()

    def run_ingest(**contents):
        for suffix, rows in contents.items():
            header = (
                "Call Result,Called Time,Sales Force ID,Response,Invalid Response\n"
                if rows
                else ""
            )
            (inbox / f"Aftercare SMS 3-5-2021.{suffix}").write_text(header + rows)
        queries.sms_response_ingest(
            spark, data_dir, inbox_dir=str(inbox), output_dir=output_dir
        )
        return Store(spark, output_dir)

    store = run_ingest(
        long="Sent,3/5,c,y,\n" * 60_001, no_rows="Duplicate,3/5,c,y,", empty=""
    )
    assert_rows(
        store.read("set_aside"),
        [
            (
                "Aftercare SMS 3-5-2021.empty",
                "unreadable",
                "ValueError: the file is empty",
            )
        ],
    )
    status_df = queries.sms_inbox_status(spark, str(inbox), output_dir)
    assert_rows(
        status_df.select("status", "load_order"),
        [("loaded", None), ("loaded", None), ("new", 1)],
    )
    store = run_ingest(no_rows="Sent,3/5,c,changed,", empty="Sent,3/5,c,n,")
    assert_rows(store.read("last_run").select("q_1a"), [("2",)])
    assert store.read("set_aside").isEmpty()
    assert_rows(
        run_ingest().read("responses").groupBy("q_1a").count(),
        [("1", 60_001), ("2", 1)],
    )
    assert Store(spark, output_dir).read("last_run").isEmpty()


def _write_inbox(folder, responses_by_file):
    header = "Call Result,Called Time,Sales Force ID,Response,Invalid Response"
    contents = {
        name: "\n".join(
            [
                header,
                *(f"Sent,3/5,c,{response}," for response in responses_by_file[name]),
            ]
        )
        for name in responses_by_file
    }
    return write_tables(
        folder,
        sms_files=[
            {"file_name": name, "file_bytes": text.encode()}
            for name, text in contents.items()
        ],
        person_matches=[{"seq": 1, "source_id": "c", "person_id": "p"}],
    )


@pytest.mark.parametrize("query", [queries.sms_response_ingest, stream_sms_ingest])
def test_long_unicode_file_names_are_filtered_by_prefix(spark, tmp_path, query):
    name = f"Aftercare SMS 3-5-2021.{'語' * 70}.csv"
    assert_rows(
        query(spark, _write_inbox(tmp_path, {name: "y", "語" * 30: "n"})).select(
            "file_name", "q_1a"
        ),
        [(name, "1")],
    )


def test_resent_responses_reference_earliest_file(spark, tmp_path):
    first, second, third = (
        f"Aftercare SMS {file_date}.csv"
        for file_date in ("9-30-2021", "10-1-2021", "10-2-2021")
    )
    data_dir = _write_inbox(
        tmp_path, {first: ["y", "y"], second: ["Yes", "n"], third: ["y", "no", "N"]}
    )
    assert_rows(
        queries.sms_resent_responses(spark, data_dir).drop(
            "filename_date", "original_date"
        ),
        [
            (second, first, 1, 2, False),
            (third, first, 1, 3, True),
            (third, second, 2, 3, True),
        ],
    )
