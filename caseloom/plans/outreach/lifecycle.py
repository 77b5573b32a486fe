"""Incrementally apply new, edited and canceled forms to the calendar change feed and the stored tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    inline,
    lit,
    struct,
    when,
)

from caseloom.functions.columns import null_to_zero
from caseloom.functions.recode import map_codes, case_when
from caseloom.operators.joins import salted_join
from caseloom.operators.keyed import latest_per_key
from caseloom.operators.ordered import with_running_values
from caseloom.plans.outreach.events import (
    build_calendar_events,
    explode_partners,
    with_calendar,
)
from caseloom.plans.outreach.forms import (
    TIME_ZONE,
    parse_event_forms,
    event_id,
    get_latest_forms,
)
from caseloom.session import materialize
from caseloom.sources.forms import filter_by_form
from caseloom.sources.store import Append, Change, Merge, Store

CITYWIDE_CALENDAR = "cal-citywide"
STATE_SCHEMA = """
    response_id STRING, event_id STRING, last_seq BIGINT, submission_count BIGINT, is_live BOOLEAN, title STRING,
    calendar STRING, edit_url STRING"""
CHANGE_FEED_SCHEMA = """
    seq BIGINT, target STRING, response_id STRING, event_id STRING, is_new BOOLEAN, action STRING, calendar STRING,
    previous_calendar STRING"""
# State columns whose values come from the response's latest form.
_LATEST_FORM_COLUMNS = ("is_live", "title", "calendar", "edit_url")


def get_unprocessed_forms(
    submissions: DataFrame, lookup_lists: DataFrame, store: Store
) -> DataFrame:
    """Return the forms not yet applied to the store, each with its ``calendar`` and its response's ``stored`` state.

    ``is_stale`` is true if a later edit has already been applied.
    """
    new_submissions = store.unseen(
        filter_by_form(submissions, "outreach"), "applied_forms", ["seq"]
    )
    forms = with_calendar(parse_event_forms(new_submissions), lookup_lists)
    if "responses" in store:
        stored_responses = store.read(
            "responses", only=new_submissions.select("response_id")
        )
        stored_states = stored_responses.select(
            "response_id", struct("*").alias("stored")
        )
        forms = salted_join(forms, stored_states, ["response_id"], ["seq"], "left")
    else:
        forms = forms.withColumn("stored", lit(None).cast(f"STRUCT<{STATE_SCHEMA}>"))
    return forms.withColumn(
        "is_stale", (col("seq") < col("stored.last_seq")).eqNullSafe(True)
    )


def _derive_calendar_change(
    target: str, calendar: Column, previous_calendar: Column
) -> Column:
    """Build a form's change record for one calendar, given the event's previous state in ``before``."""
    is_live = col("is_live")
    was_live = col("before.is_live").eqNullSafe(True)
    action = case_when(
        [
            (was_live & ~is_live, "delete"),
            (was_live & calendar.eqNullSafe(previous_calendar), "update"),
            (was_live, "move"),
            (is_live, "insert"),
            (col("before").isNull(), "record"),
        ],
        "none",
    )
    return struct(
        lit(target).alias("target"),
        action.alias("action"),
        case_when([(is_live, calendar), (was_live, previous_calendar)]).alias(
            "calendar"
        ),
        map_codes(action, {"move": previous_calendar}).alias("previous_calendar"),
    )


def change_feed(
    incoming_forms: DataFrame, citywide_calendar: str = CITYWIDE_CALENDAR
) -> DataFrame:
    """Return the borough and citywide calendar actions for each non-stale form."""
    stored_state = when(
        col("stored").isNotNull(), struct("stored.is_live", "stored.calendar")
    ).alias("stored")
    fresh_forms = incoming_forms.filter(~col("is_stale")).select(
        "seq", "response_id", "is_live", "calendar", stored_state
    )
    with_previous_state = with_running_values(
        fresh_forms,
        ["response_id"],
        ["seq"],
        previous={"before": struct("is_live", "calendar")},
    )
    changes = array(
        _derive_calendar_change("borough", col("calendar"), col("before.calendar")),
        _derive_calendar_change(
            "citywide", lit(citywide_calendar), lit(citywide_calendar)
        ),
    )
    is_new = col("before").isNull().alias("is_new")
    return (
        with_previous_state.withColumn("before", coalesce("before", "stored"))
        .select(
            "seq", "response_id", event_id().alias("event_id"), is_new, inline(changes)
        )
        .select(
            "seq",
            "target",
            "response_id",
            "event_id",
            "is_new",
            "action",
            "calendar",
            "previous_calendar",
        )
    )


def compute_response_states(incoming_forms: DataFrame) -> DataFrame:
    """Compute the new state of each response with incoming forms. Stale forms only increment ``submission_count``."""
    incoming_state = struct(col("seq").alias("last_seq"), *_LATEST_FORM_COLUMNS)
    stored_state = struct(
        "stored.last_seq", *[f"stored.{name}" for name in _LATEST_FORM_COLUMNS]
    )
    states = (
        incoming_forms.withColumn("calendar", when(col("is_live"), col("calendar")))
        .groupBy("response_id")
        .agg(
            F.max(greatest(incoming_state, stored_state)).alias("state"),
            (count("*") + null_to_zero(F.max("stored.submission_count"))).alias(
                "submission_count"
            ),
        )
    )
    state_columns = [f"state.{name}" for name in _LATEST_FORM_COLUMNS]
    return states.select(
        "response_id",
        event_id().alias("event_id"),
        "state.last_seq",
        "submission_count",
        *state_columns,
    )


def _build_partner_merge(latest_forms: DataFrame) -> Merge:
    return Merge(
        explode_partners(latest_forms.filter("is_live")),
        ["response_id"],
        also_remove=latest_forms,
    )


def _build_lifecycle_changes(incoming_forms: DataFrame) -> dict[str, Change]:
    return {
        "applied_forms": Append(incoming_forms.select("seq")),
        "responses": Merge(compute_response_states(incoming_forms), ["response_id"]),
        "change_feed": Append(change_feed(incoming_forms)),
    }


def track_lifecycle(
    submissions: DataFrame, lookup_lists: DataFrame, store: Store
) -> None:
    """Upsert the state from unprocessed forms into ``responses`` and append their actions to ``change_feed``."""
    required_columns = [
        "seq",
        "response_id",
        *_LATEST_FORM_COLUMNS,
        "stored",
        "is_stale",
    ]
    incoming_forms = materialize(
        get_unprocessed_forms(submissions, lookup_lists, store).select(
            *required_columns
        )
    )
    if not incoming_forms.isEmpty():
        store.commit(_build_lifecycle_changes(incoming_forms))


def apply_forms(
    submissions: DataFrame, lookup_lists: DataFrame, store: Store, zone: str = TIME_ZONE
) -> None:
    """Apply the same changes as ``track_lifecycle``, and update ``events`` and ``event_partners`` in the same commit."""
    incoming_forms = materialize(
        get_unprocessed_forms(submissions, lookup_lists, store)
    )
    if incoming_forms.isEmpty():
        return
    fresh_forms = incoming_forms.filter(~col("is_stale")).drop("stored", "calendar")
    latest_forms = materialize(latest_per_key(fresh_forms, ["response_id"], ["seq"]))
    event_merge = Merge(
        build_calendar_events(latest_forms.filter("is_live"), lookup_lists, zone),
        ["response_id"],
        also_remove=latest_forms,
    )
    store.commit(
        _build_lifecycle_changes(incoming_forms)
        | {"events": event_merge, "event_partners": _build_partner_merge(latest_forms)}
    )


def merge_partners(submissions: DataFrame, store: Store) -> DataFrame:
    """Replace the partner rows of each response whose form is newer than the stored one, and return the table."""
    applied_versions = store.read(
        "partner_forms", "response_id STRING, applied_seq BIGINT"
    )
    latest_forms = get_latest_forms(submissions).join(
        applied_versions, "response_id", "left"
    )
    newer_forms = materialize(
        latest_forms.filter(
            col("applied_seq").isNull() | (col("seq") > col("applied_seq"))
        )
    )
    version_merge = Merge(
        newer_forms.select("response_id", col("seq").alias("applied_seq")),
        ["response_id"],
    )
    store.commit(
        {
            "event_partners": _build_partner_merge(newer_forms),
            "partner_forms": version_merge,
        }
    )
    return store.read("event_partners")
