"""Tests for account request processing. All names and addresses are synthetic."""

import datetime as dt
import json
from collections import Counter

from caseloom.operators.outbox import MessageTemplate
from caseloom.plans.accounts import queries, sql
from caseloom.plans.accounts.replies import TEMPLATES
from caseloom.plans.accounts.requests import (
    REQUEST_KIND_QUESTION,
    REQUEST_KIND_BY_ANSWER,
    UPLOAD_HEADERS,
    UPLOAD_QUESTION,
)
from caseloom.sources.store import Store
from tests.support import (
    assert_matches_sql,
    assert_rows,
    edit_distance,
    make_submission,
    make_lookup_lists,
    records,
    make_sheet_xml,
    run_duckdb_query,
    workbook,
    write_tables,
)

BULK, SELF, NONE = REQUEST_KIND_BY_ANSWER


def _make_account_request(hour, kind, *emails, minute=0, header=UPLOAD_HEADERS):
    answers = {
        REQUEST_KIND_QUESTION: kind,
        "First Name": f"Asker{hour}",
        "Email Address": list(emails),
        "User Email Address": list(emails),
    }
    upload = [list(header), *(["Ana", "Bo", email, "Clinic"] for email in emails)]
    return make_submission(
        hour,
        "account",
        answers,
        dt.datetime(2021, 4, 5, hour, minute),
        upload_cells=upload,
    )


def test_incremental_runs_continue_id_sequences_and_are_idempotent(
    spark, tmp_path, output_dir
):
    submissions = [
        _make_account_request(9, SELF, "a@x.example"),
        _make_account_request(10, BULK, "a@x.example", "b@x.example"),
        _make_account_request(11, "For a colleague", "a@x.example"),
        _make_account_request(12, BULK, "c@x.example", "bad@host"),
        _make_account_request(
            13,
            BULK,
            "d@x.example",
            header=["First Name", "Last Name", "Mail", "Organization Name"],
        ),
        _make_account_request(14, NONE),
        _make_account_request(18, SELF, "c@x.example", minute=59),
        _make_account_request(19, SELF, "A@x.example"),
    ]
    lookup_lists = make_lookup_lists(
        approved_orgs=[("Clinic", None)], org_ids=[("Clinic", "7")]
    )
    templates = TEMPLATES | {
        "duplicate": MessageTemplate("Again", "{original_uid} by {requested_by_name}")
    }
    for run, n_submissions in enumerate([2, 8, 8]):
        data_dir = write_tables(
            tmp_path / str(run),
            form_submissions=submissions[:n_submissions],
            lookup_lists=lookup_lists,
        )
        registry = queries.account_intake(
            spark,
            data_dir,
            templates=templates,
            reply_to="r@x.example",
            output_dir=output_dir,
        )

    assert_rows(
        registry.select("uid", "batch_id", "email", "org_id"),
        [
            ("N-00001", "B-0405-01", "a@x.example", None),
            ("N-00002", "B-0405-02", "a@x.example", "7"),
            ("N-00003", "B-0405-02", "b@x.example", "7"),
            ("N-00004", "B-0405-03", "c@x.example", None),
            ("N-00005", "B-0406-01", "A@x.example", None),
        ],
    )
    store = Store(spark, output_dir)
    today = dt.date(2021, 4, 5)
    tomorrow = dt.date(2021, 4, 6)
    assert_rows(
        store.read("day_index").drop("last_submitted"),
        [(today, 3, 4), (tomorrow, 1, 1)],
    )
    assert_rows(
        store.read("new_users").groupBy("business_date").count(),
        [(today, 4), (tomorrow, 1)],
    )
    expected_uploads = [
        (10, "true", "true"),
        (12, "true", "false"),
        (13, "false", "true"),
    ]
    log = store.read("processing_log").select("seq", "required_ok", "email_ok")
    assert_rows(
        log, expected_uploads + [(seq, "N/A", "N/A") for seq in (9, 11, 18, 19)]
    )
    outbox = store.read("reply_outbox")
    assert_rows(
        outbox.filter("seq = 11").select("reply_to", "body"),
        [("r@x.example", "N-00001 by Asker9 ")],
    )
    assert_rows(
        store.read("processing_log").select("seq", "message"),
        outbox.select("seq", "body").collect(),
    )


def test_reads_uploads_from_workbooks_referenced_by_url(spark, tmp_path):
    upload_dir = tmp_path / "uploads"
    upload_dir.mkdir()
    sheet = make_sheet_xml(
        [[None, *UPLOAD_HEADERS], [], [None, "Ana", "Bo", "a@x.example", "Clinic"]]
    )
    (upload_dir / "our team.xlsx").write_bytes(workbook({"Users": sheet}))
    submissions = [
        make_submission(
            seq,
            "account",
            {
                REQUEST_KIND_QUESTION: BULK,
                UPLOAD_QUESTION: f"https://uploads.example/{name}.xlsx",
            },
        )
        for seq, name in enumerate(["absent", "our%20team"])
    ]
    data_dir = write_tables(
        tmp_path,
        form_submissions=submissions,
        lookup_lists=make_lookup_lists(approved_orgs=[("Clinic", None)]),
    )
    registry = queries.account_intake(spark, data_dir, upload_dir=str(upload_dir))
    assert_rows(registry.select("uid", "seq", "email"), [("N-00001", 1, "a@x.example")])


def _query_rows_by_seq(data_dir, query):
    return {row["seq"]: row for row in run_duckdb_query(data_dir, query)}


def test_processing_log(spark, data_dir):
    validations = _query_rows_by_seq(data_dir, sql.UPLOAD_VALIDATION)
    for row in assert_matches_sql(
        queries.account_processing_log(spark, data_dir),
        data_dir,
        sql.LOGGED_REQUESTS,
        ["detail"],
    ):
        if validation := validations.get(row["seq"]):
            errors = {
                name: validation[name]
                for name in ("missing_columns", "bad_email_names", "unknown_orgs")
            }
            assert json.loads(row["detail"]) == errors
        else:
            assert row["detail"] == "N/A"


def test_replies_include_outcome_details(spark, data_dir):
    validations = _query_rows_by_seq(data_dir, sql.UPLOAD_VALIDATION)
    requests = _query_rows_by_seq(data_dir, sql.ACCOUNT_REQUESTS)
    duplicates = _query_rows_by_seq(data_dir, sql.ACCOUNT_DUPLICATE_REQUESTS)
    replies = assert_matches_sql(
        queries.account_reply_outbox(spark, data_dir),
        data_dir,
        sql.REPLY_OUTCOMES,
        ["subject", "body"],
    )
    assert len({reply["subject"] for reply in replies}) == len(
        {(reply["outcome"], reply["subject"]) for reply in replies}
    )
    for reply in replies:
        if validation := validations.get(reply["seq"]):
            expected_substrings = [reply["file_name"], reply["submitted_text"]]
            expected_substrings += (
                validation["missing_columns"]
                + validation["bad_email_names"]
                + validation["unknown_orgs"]
            )
        else:
            expected_substrings = [
                requests[reply["seq"]]["email"],
                duplicates.get(reply["seq"], {}).get("requested_by_name", ""),
            ]
        position = 0
        for substring in expected_substrings:
            position = reply["body"].index(substring, position) + len(substring)


def test_org_suggestions_match_brute_force(spark, data_dir):
    approved_orgs = {
        row["entry_key"]
        for row in records(data_dir, "lookup_lists")
        if row["list_name"] == "approved_orgs"
    } - {None}
    expected = []
    for org, count in Counter(
        row["org"] for row in run_duckdb_query(data_dir, sql.ACCOUNT_REQUESTS)
    ).items():
        if org and org not in approved_orgs:
            distance, name = min(
                (edit_distance(org.strip(" ").lower(), name.strip(" ").lower()), name)
                for name in approved_orgs
            )
            expected.append(
                (org, count, name, distance)
                if distance <= 3
                else (org, count, None, None)
            )
    assert_rows(queries.organization_name_suggestions(spark, data_dir), expected)
