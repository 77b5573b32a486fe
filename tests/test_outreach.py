import json

from caseloom.plans.outreach import lifecycle, queries, sql
from caseloom.sources.store import Store
from caseloom.streaming.queries import stream_event_lifecycle
from caseloom.streaming.sql import RESPONSE_STATES
from tests.support import (
    assert_matches_sql,
    assert_rows,
    make_submission,
    make_lookup_lists,
    run_duckdb_query,
    table,
    write_tables,
)


def _make_outreach_edit(seq, borough, partners, status="Confirmed"):
    answers = {
        "ZIP Code": f"00001 - {borough}",
        "Community Partners": partners,
        "Event Status": status,
    }
    return make_submission(seq, "outreach", answers, response_id="r")


EDITS = [
    _make_outreach_edit(1, "North", ["p", "q"]),
    _make_outreach_edit(2, "North", ["r"]),
    _make_outreach_edit(3, "South", ["q"]),
    _make_outreach_edit(4, "North", ["q"], "Canceled"),
]


def _assert_one_id_per_response(rows):
    id_pairs = {(row["response_id"], row["event_id"]) for row in rows}
    assert len(id_pairs) == len(dict(id_pairs)) == len(set(dict(id_pairs).values()))


def test_events_and_calendar_payloads_match_sql(spark, data_dir):
    events_df = queries.outreach_events(spark, data_dir)
    _assert_one_id_per_response(
        assert_matches_sql(events_df, data_dir, sql.CURRENT_EVENTS, ["event_id"])
    )
    expected_events = {
        event["response_id"]: event
        for event in run_duckdb_query(data_dir, sql.CURRENT_EVENTS)
    }
    payloads_df = queries.outreach_calendar_payloads(spark, data_dir)
    for row in assert_matches_sql(
        payloads_df, data_dir, sql.CALENDAR_TEXTS, ["payload"]
    ):
        event = expected_events[row.pop("response_id")]
        assert json.loads(row.pop("payload")) == row | {
            "start": {"dateTime": event["start_utc"]},
            "end": {"dateTime": event["end_utc"]},
            "attendees": [{"email": email} for email in event["guests"]],
            "colorId": event["color_id"],
        }


def test_change_feed_matches_sql(spark, data_dir):
    feed_df = queries.outreach_change_feed(spark, data_dir)
    _assert_one_id_per_response(
        assert_matches_sql(feed_df, data_dir, sql.CALENDAR_ACTIONS, ["event_id"])
    )


def test_streaming_states_match_sql(spark, data_dir):
    states_df = stream_event_lifecycle(spark, data_dir)
    _assert_one_id_per_response(
        assert_matches_sql(states_df, data_dir, RESPONSE_STATES, ["event_id"])
    )


def test_alerts_are_idempotent_and_list_all_resource_needs(spark, data_dir, output_dir):
    for _ in range(2):
        alerts_df = queries.outreach_resource_alerts(
            spark, data_dir, output_dir=output_dir
        )
    for row in assert_matches_sql(alerts_df, data_dir, sql.ALERT_ENVELOPES, ["body"]):
        assert all(need in row["body"] for need in row["needs"])


def test_incremental_runs_update_stored_state_and_ignore_stale_edits(spark, output_dir):
    lookup_df = table(
        spark,
        "lookup_lists",
        make_lookup_lists(calendars=[("North", "n"), ("South", "s")]),
    )
    store = Store(spark, output_dir)
    for batch, calendars, partners in [
        ([0], ["n"], "pq"),
        ([0, 2], ["s"], "q"),
        ([1], ["s"], "q"),
        ([2, 3], [], ""),
    ]:
        lifecycle.apply_forms(
            table(spark, "form_submissions", [EDITS[index] for index in batch]),
            lookup_df,
            store,
        )
        assert_rows(store.read("events").select("calendar"), zip(calendars))
        assert_rows(store.read("event_partners").select("partner"), zip(partners))

    borough_changes = [
        (1, "borough", "insert", "n", None),
        (3, "borough", "move", "s", "n"),
        (4, "borough", "delete", "s", None),
    ]
    citywide_changes = [
        (seq, "citywide", action, "cal-citywide", None)
        for seq, action in [(1, "insert"), (3, "update"), (4, "delete")]
    ]
    assert_rows(
        store.read("change_feed").drop("response_id", "event_id", "is_new"),
        borough_changes + citywide_changes,
    )
    assert_rows(
        store.read("responses").select("last_seq", "submission_count", "is_live"),
        [(4, 4, False)],
    )


def test_merge_partners_replaces_rows_and_ignores_stale_batches(spark, output_dir):
    for index, partners in [(0, "pq"), (1, "r"), (0, "r"), (3, ""), (2, "")]:
        merged_df = lifecycle.merge_partners(
            table(spark, "form_submissions", [EDITS[index]]), Store(spark, output_dir)
        )
        assert_rows(merged_df.select("partner"), zip(partners))


def test_cancellation_in_later_run_deletes_event(spark, tmp_path, output_dir):
    for edit in (EDITS[0], EDITS[3]):
        data_dir = write_tables(tmp_path / str(edit["seq"]), form_submissions=[edit])
        feed_df = queries.outreach_change_feed(
            spark, data_dir, output_dir=output_dir
        ).filter("target = 'citywide'")
    assert_rows(
        feed_df.select("seq", "is_new", "action"),
        [(1, True, "insert"), (4, False, "delete")],
    )
