"""Tests for the training roster and mailing jobs. All sign-ups are synthetic."""

import datetime as dt
from pathlib import Path
from urllib.parse import urlparse

from caseloom.operators.outbox import MessageTemplate
from caseloom.plans.training import queries, sql
from caseloom.plans.training.rosters import SEQS_PER_CHUNK
from caseloom.session import get_shared_folder
from caseloom.sources.store import Store
from tests.support import assert_matches_sql, assert_rows, make_submission, write_tables

MORNING = "Mon 3/22/21 10:00 AM"
AFTERNOON = "Mon 3/22/21 3:00 PM"
SIGN_UPS = [
    make_submission(seq, "training", {"Scheduled Trainings": slot, "Email": email})
    for seq, (slot, email) in enumerate(
        [(AFTERNOON, "b"), (MORNING, "a"), (MORNING, "b"), (MORNING, "a")]
    )
]


def test_incremental_runs_continue_ids_and_rosters(spark, tmp_path, output_dir):
    for run_no, num_sign_ups in enumerate([2, 4, 4]):
        data_dir = write_tables(
            tmp_path / str(run_no), form_submissions=SIGN_UPS[:num_sign_ups]
        )
        log_df = queries.training_rosters(spark, data_dir, output_dir=output_dir)
    assert_rows(
        log_df.select("uid", "roster_position"),
        [("N-00001", 1), ("N-00002", 1), ("N-00003", 2), ("N-00004", 3)],
    )
    store = Store(spark, output_dir)
    assert_rows(
        store.read("slots").select("slot_label", "emails"),
        [(MORNING, "a; b; a"), (AFTERNOON, "b")],
    )
    assert_rows(
        store.read("rosters").groupBy("slot", "slot_label").count().drop("slot"),
        [(MORNING, 3), (AFTERNOON, 1)],
    )
    assert store.read("confirmation_outbox").count() == 4


def test_follow_up_is_queued_once_per_training_day(spark, tmp_path, output_dir):
    data_dir = write_tables(tmp_path / "data", form_submissions=SIGN_UPS)
    assert queries.training_followup_mailing(
        spark, data_dir, day=dt.date(2021, 3, 23), output_dir=output_dir
    ).isEmpty()
    assert not Path(output_dir).exists()
    for day in (dt.date(2021, 3, 22), None):
        outbox_df = queries.training_followup_mailing(
            spark, data_dir, day=day, coordinator="s", output_dir=output_dir
        )
    assert_rows(outbox_df.select("bcc"), [("s,a,b",)])
    assert_rows(
        Store(spark, output_dir).read("follow_up_log").select("email"),
        [("s",), ("a",), ("b",)],
    )


def test_sign_up_is_confirmed_once_with_custom_template(spark, tmp_path, output_dir):
    data_dir = write_tables(tmp_path / "data", form_submissions=SIGN_UPS[:1])
    for subject in ("Hi", "Hello"):
        template = MessageTemplate(subject, "{email}<br>{url}.")
        outbox_df = queries.training_confirmation_outbox(
            spark, data_dir, template=template, output_dir=output_dir
        )
    assert_rows(outbox_df.select("subject", "body_text"), [("Hi", "b\n.")])


def test_confirmations(spark, data_dir):
    outbox_df = queries.training_confirmation_outbox(spark, data_dir)
    for row in assert_matches_sql(
        outbox_df,
        data_dir,
        sql.CONFIRMATION_DETAILS,
        ["subject", "body_html", "body_text"],
    ):
        assert row["slot_text"] in row["subject"]
        assert all(
            (row[name] or "") in row["body_html"]
            for name in ("slot_text", "url", "phone", "meeting_id")
        )
        assert row["body_text"] == row["body_html"].replace("<br>", "\n")


def test_follow_ups(spark, data_dir):
    outbox_df = queries.training_followup_mailing(spark, data_dir)
    for row in assert_matches_sql(
        outbox_df, data_dir, sql.FOLLOW_UP_RECIPIENTS, ["subject", "body"]
    ):
        assert all(link in row["body"] for link in row["links"])


def test_batch_rewrites_only_affected_chunks(spark, tmp_path, output_dir):
    for run_no, seqs in enumerate([[3 * SEQS_PER_CHUNK, 9, -4], [5, SEQS_PER_CHUNK]]):
        forms = [
            make_submission(
                seq, "training", {"Scheduled Trainings": MORNING, "Email": str(seq)}
            )
            for seq in seqs
        ]
        data_dir = write_tables(tmp_path / str(run_no), form_submissions=forms)
        queries.training_rosters(spark, data_dir, output_dir=output_dir)
    store = Store(spark, output_dir)
    assert_rows(
        spark.read.parquet(store.folders("address_pieces")[-1]).select("piece"),
        [(0,), (1,)],
    )
    assert_rows(
        store.read("slots").select("emails"),
        [(f"-4; 5; 9; {SEQS_PER_CHUNK}; {3 * SEQS_PER_CHUNK}",)],
    )


def test_follow_up_deferred_by_cutoff_includes_later_sign_ups(
    spark, tmp_path, output_dir
):
    for num_sign_ups, day in [(1, 21), (4, 22)]:
        data_dir = write_tables(
            tmp_path / str(day), form_submissions=SIGN_UPS[:num_sign_ups]
        )
        cutoff_date = dt.date(2021, 3, day)
        outbox_df = queries.training_followup_mailing(
            spark, data_dir, through=cutoff_date, output_dir=output_dir
        )
    assert_rows(outbox_df.select("recipient_count"), [(3,)])


def test_run_cleans_up_intermediate_tables(spark, tmp_path):
    shared_dir = Path(urlparse(get_shared_folder(spark)).path)
    paths_before = set(shared_dir.glob("step-*"))
    assert (
        queries.training_rosters(
            spark, write_tables(tmp_path, form_submissions=SIGN_UPS)
        ).count()
        == 4
    )
    assert set(shared_dir.glob("step-*")) == paths_before
