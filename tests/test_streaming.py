"""Tests for streaming failure recovery and batch replay. Stream/batch parity is covered by the workflow tests."""

import datetime as dt
import re

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, lit, nullif

from caseloom.plans.accounts import intake
from caseloom.plans.extracts.files import RESULTS
from caseloom.session import materialize
from caseloom.sources.event_log import append_events
from caseloom.sources.folders import watch_folder
from caseloom.sources.forms import parse_submissions
from caseloom.sources.store import Store
from caseloom.sources.tables import SCHEMAS
from caseloom.streaming import jobs
from caseloom.streaming.batches import deliveries, start_job
from caseloom.streaming.queries import stream_school_counts
from tests.support import (
    NOON,
    assert_rows,
    make_submission,
    make_lookup_lists,
    get_physical_plan,
    table,
)


@pytest.fixture
def stop_after_commit(monkeypatch):
    """Return a runner that fails a job between the store commit and Spark's commit, forcing a batch replay."""
    original_commit = Store.commit

    def commit_then_fail(*args):
        original_commit(*args)
        raise RuntimeError("stopped after the commit")

    def run_until_failure(start_query):
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="stopped after the commit"
        ):
            patch.setattr(Store, "commit", commit_then_fail)
            start_query().awaitTermination()

    return run_until_failure


@pytest.mark.parametrize(
    ("job", "name", "columns", "expected"),
    [
        (
            jobs.register_accounts,
            "registry",
            ["uid", "batch_id"],
            [("N-00001", "B-0405-01"), ("N-00002", "B-0405-02")],
        ),
        (
            jobs.count_account_days,
            "daily_counters",
            ["received_count", "user_count"],
            [(3, 2)],
        ),
    ],
)
def test_account_form_replay_is_idempotent(
    spark, tmp_path, output_dir, stop_after_commit, job, name, columns, expected
):
    log_dir = str(tmp_path / "log")

    def append_requests(*requests):
        forms = [
            make_submission(seq, "account", {"User Email Address": email})
            for seq, email in requests
        ]
        append_events(table(spark, "form_submissions", forms), log_dir)

    def start_query():
        submissions_df, _ = parse_submissions(spark.readStream.text(log_dir))
        return job(submissions_df, table(spark, "lookup_lists", []), output_dir)

    append_requests((1, "a"))
    stop_after_commit(start_query)
    append_requests((2, "a"), (3, "b"))
    start_query().awaitTermination()
    assert_rows(Store(spark, output_dir).read(name).select(columns), expected)


@pytest.mark.parametrize(
    ("job", "form_name", "name", "columns", "expected"),
    [
        (
            jobs.roster_sign_ups,
            "training",
            "slots",
            ["signup_count", "emails"],
            [(2, "1; 2")],
        ),
        (
            jobs.track_events,
            "outreach",
            "change_feed",
            ["seq", "action"],
            [(1, "insert"), (2, "update")] * 2,
        ),
    ],
)
def test_sign_up_and_event_replay_is_idempotent(
    spark,
    tmp_path,
    output_dir,
    stop_after_commit,
    job,
    form_name,
    name,
    columns,
    expected,
):
    log_dir = str(tmp_path / "log")

    def append_and_start(seq):
        submission = make_submission(
            seq, form_name, {"Email": str(seq)}, response_id="r"
        )
        append_events(table(spark, "form_submissions", [submission]), log_dir)
        return job(
            parse_submissions(spark.readStream.text(log_dir))[0],
            table(spark, "lookup_lists", []),
            output_dir,
        )

    stop_after_commit(lambda: append_and_start(1))
    append_and_start(2).awaitTermination()
    assert_rows(Store(spark, output_dir).read(name).select(columns), expected)


def test_replayed_response_file_is_loaded_once(
    spark, tmp_path, output_dir, stop_after_commit
):
    matches_df = table(
        spark, "person_matches", [{"seq": 1, "source_id": "c", "person_id": "p"}]
    )
    (inbox := tmp_path / "inbox").mkdir()
    (inbox / "Aftercare SMS 3-5-2021.empty").touch()

    def write_and_start(response):
        text = f"Call Result,Called Time,Sales Force ID,Response,Invalid Response\nSent,3/5,c,{response},"
        (inbox / f"Aftercare SMS 3-5-2021.{response}").write_text(text)
        return jobs.watch_sms_inbox(str(inbox), matches_df, output_dir)

    stop_after_commit(lambda: write_and_start("y"))
    write_and_start("n").awaitTermination()
    assert_rows(
        Store(spark, output_dir).read("responses").select("q_1a"), [("1",), ("2",)]
    )
    assert_rows(
        Store(spark, output_dir).read("set_aside").select("status"), [("unreadable",)]
    )


def test_replayed_extract_rows_are_quarantined_once(
    spark, tmp_path, output_dir, stop_after_commit
):
    (inbox := tmp_path / "inbox").mkdir()

    def write_and_start(day):
        (inbox / f"results_2021-09-0{day}.csv").write_text(
            f"result_id,note\na,{day}\n,keyless {day}"
        )
        return jobs.upsert_extracts(
            watch_folder(spark, str(inbox)), RESULTS, ["note"], output_dir
        )

    stop_after_commit(lambda: write_and_start(1))
    write_and_start(2).awaitTermination()
    assert_rows(Store(spark, output_dir).read("snapshot").select("note"), [("2",)])
    assert_rows(
        Store(spark, output_dir).read("quarantine").select("line_text"),
        [(",keyless 1",), (",keyless 2",)],
    )


def test_school_counts_handle_replay_and_late_data(
    spark, tmp_path, output_dir, stop_after_commit
):
    inbox = str(tmp_path / "cases")
    lookup_df = table(
        spark, "lookup_lists", make_lookup_lists(school_codes=[("A", "01")])
    )

    def append_cases(*day_offsets):
        case = {"case_id": 1, "person_type": "Student", "school_code": "A"}
        cases = [
            case | {"reported_at": NOON + dt.timedelta(days)} for days in day_offsets
        ]
        table(spark, "school_cases", cases).write.parquet(inbox, mode="append")

    def start_query():
        return jobs.count_school_cases(
            spark.readStream.schema(SCHEMAS["school_cases"]).parquet(inbox),
            lookup_df,
            output_dir,
        )

    append_cases(0, 364)
    stop_after_commit(start_query)
    append_cases(0)
    start_query().awaitTermination()
    expected = [(NOON.date(), "01", 2, 0), (dt.date(2022, 4, 4), "01", 1, 0)]
    assert_rows(Store(spark, output_dir).read("school_counts"), expected)


def test_late_extract_does_not_overwrite_newer_records(spark, tmp_path, output_dir):
    inbox = tmp_path / "extracts"
    inbox.mkdir()
    for file_date, text in [
        ("2021-09-02", "result_id,note\na,new"),
        ("2021-09-01", "note,result_id\nold,a\nonly,b\nkeyless"),
    ]:
        (inbox / f"results_{file_date}.csv").write_text(text)
        query = jobs.upsert_extracts(
            watch_folder(spark, str(inbox)),
            RESULTS,
            ["note"],
            output_dir,
            every="1 second",
        )
        query.processAllAvailable()
        query.stop()
    store = Store(spark, output_dir)
    assert_rows(
        store.read("snapshot").select("record_id", "note"),
        [("a", "new"), ("b", "only")],
    )
    assert_rows(
        store.read("quarantine"), [("results_2021-09-01.csv", 4, "no key", "keyless")]
    )


def test_batches_contain_every_row_once_in_order(spark):
    df = spark.range(-50, 50).withColumn("arrival", nullif("id", lit(0)))
    batch_ids = [
        sorted(row.id for row in batch_df.collect())
        for batch_df in deliveries(df, col("arrival"), 4)
    ]
    assert sum(batch_ids, []) == list(range(-50, 50))
    assert all(20 <= len(ids) <= 30 for ids in batch_ids)


def test_replay_rejects_output_dir_in_use(spark, awkward_dir, output_dir):
    stream_school_counts(spark, awkward_dir, batches=1, output_dir=output_dir)
    with pytest.raises(FileExistsError, match="in use"):
        stream_school_counts(spark, awkward_dir, output_dir=output_dir)


def test_job_fails_to_resume_without_checkpoint(spark, tmp_path, output_dir):
    Store(spark, output_dir, stamp={"batch_no": 4}).commit({})
    with pytest.raises(FileNotFoundError, match="is gone"):
        start_job(
            spark.readStream.text(str(tmp_path)), lambda batch, store: None, output_dir
        )


def test_account_batch_does_not_broadcast_forms_or_emails(
    spark, tmp_path, output_dir, monkeypatch
):
    plans = []
    original_commit = Store.commit
    log_dir = str(tmp_path / "log")

    def capture_plans_and_commit(store, changes):
        plans.extend(get_physical_plan(change.rows) for change in changes.values())
        original_commit(store, changes)

    monkeypatch.setattr(Store, "commit", capture_plans_and_commit)
    monkeypatch.setattr(
        intake,
        "materialize",
        lambda df: plans.append(get_physical_plan(df)) or materialize(df),
    )
    forms = [
        make_submission(seq, "account", {"User Email Address": email})
        for seq, email in enumerate("aab")
    ]
    append_events(table(spark, "form_submissions", forms), log_dir)
    submissions_df, _ = parse_submissions(spark.readStream.text(log_dir))
    jobs.register_accounts(
        submissions_df, table(spark, "lookup_lists", []), output_dir
    ).awaitTermination()

    assert_rows(
        Store(spark, output_dir).read("registry").select("uid", "email"),
        [("N-00001", "a"), ("N-00002", "b")],
    )
    assert set(re.findall(r"(\w+Join) \[[^]]*\b(?:seq|email)#", "\n".join(plans))) == {
        "SortMergeJoin"
    }
