"""Incremental processing of new sign-ups into per-slot rosters."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    col,
    collect_list,
    concat_ws,
    expr,
    inline,
    left,
    lit,
    regexp_replace,
    sort_array,
    struct,
    xxhash64,
)

from caseloom.functions.columns import collect_list_sorted, null_to_zero
from caseloom.functions.dates import SHORT_DATETIME_FORMAT, format_local_time
from caseloom.functions.text import concat_or_null, serial_id
from caseloom.operators.joins import skew_join, with_lookup
from caseloom.operators.ordered import with_row_number
from caseloom.operators.outbox import MessageTemplate
from caseloom.plans.training.messages import CONFIRMATION_TEMPLATE, build_confirmations
from caseloom.plans.training.sign_ups import (
    EMAIL_SEPARATOR,
    parse_sign_ups,
    get_slot_time_key,
    with_compose_links,
)
from caseloom.session import run_concurrently, materialize
from caseloom.sources.forms import filter_by_form
from caseloom.sources.store import Append, Merge, Store

LOG_SCHEMA = """
    seq BIGINT, uid STRING, slot_label STRING, slot_start TIMESTAMP_NTZ, roster_position BIGINT, signed_up STRING,
    first_name STRING, last_name STRING, full_name STRING, email STRING, org STRING"""
SLOTS_SCHEMA = """
    slot_label STRING, slot_start TIMESTAMP_NTZ, signup_count BIGINT, emails STRING, compose_link STRING, url STRING"""
# Each slot's address list is stored in sorted chunks, each covering a range of this many seq values.
SEQS_PER_CHUNK = 2**18
_CHUNK_KEY = ["slot_label", "piece"]


def build_log_entries(
    sign_ups: DataFrame, existing_slots: DataFrame | None = None
) -> DataFrame:
    """Assign each sign-up a gap-free ``uid`` and ``roster_position``, continuing from ``existing_slots``."""
    sign_up_keys = sign_ups.select("seq", "slot_label")
    positions, numbered = run_concurrently(
        sign_ups.sparkSession,
        lambda: with_row_number(
            sign_up_keys, "roster_position", ["seq"], ["slot_label"]
        ).drop("slot_label"),
        lambda: with_row_number(sign_ups, "number", ["seq"]),
    )
    numbered = numbered.join(positions, "seq")
    if existing_slots is not None:
        numbered = skew_join(
            numbered,
            existing_slots.select("slot_label", "signup_count"),
            ["slot_label"],
            "left",
        )
        numbered = numbered.withColumns(
            {
                "number": col("number")
                + null_to_zero(existing_slots.agg(F.sum("signup_count")).scalar()),
                "roster_position": col("roster_position")
                + null_to_zero("signup_count"),
            }
        )
    return numbered.select(
        "seq",
        serial_id("number").alias("uid"),
        "slot_label",
        "slot_start",
        "roster_position",
        format_local_time("submitted_at", SHORT_DATETIME_FORMAT).alias("signed_up"),
        "first_name",
        "last_name",
        concat_or_null("first_name", "last_name", separator=" ").alias("full_name"),
        "email",
        "org",
    )


def _build_slot_folder_name() -> Column:
    """Build a readable folder name that is safe on any file system and unique per slot label."""
    slug = left(regexp_replace("slot_label", "[^A-Za-z0-9]+", "-"), lit(40))
    return concat_ws("_", slug, F.hex(xxhash64("slot_label")))


def _get_affected_chunks(new_sign_ups: DataFrame, store: Store) -> DataFrame:
    """Return the address list chunks affected by ``new_sign_ups``, with existing and new ``entries`` sorted by seq."""
    entries = new_sign_ups.select(
        "slot_label", expr(f"seq DIV {SEQS_PER_CHUNK}").alias("piece"), "seq", "email"
    )
    if "address_pieces" in store:
        existing_chunks = store.read("address_pieces", only=entries.select(*_CHUNK_KEY))
        entries = entries.union(existing_chunks.select(*_CHUNK_KEY, inline("entries")))
    return entries.groupBy(*_CHUNK_KEY).agg(
        sort_array(collect_list(struct("seq", "email"))).alias("entries")
    )


def _assemble_address_lists(chunks: DataFrame) -> DataFrame:
    emails = array_join(
        collect_list_sorted(array_join("entries.email", EMAIL_SEPARATOR), "piece"),
        EMAIL_SEPARATOR,
    )
    signup_count = F.sum(array_size("entries"))
    return with_compose_links(
        chunks.groupBy("slot_label").agg(
            signup_count.alias("signup_count"), emails.alias("emails")
        )
    )


def process_sign_ups(
    submissions: DataFrame,
    lookup_lists: DataFrame,
    store: Store,
    template: MessageTemplate = CONFIRMATION_TEMPLATE,
) -> None:
    """Append unprocessed sign-ups to the log, rosters and confirmation outbox, and upsert the affected slots."""
    new_sign_ups = materialize(
        parse_sign_ups(
            store.unseen(
                filter_by_form(submissions, "training"), "sign_up_log", ["seq"]
            )
        )
    )
    if new_sign_ups.isEmpty():
        return
    entries = materialize(
        build_log_entries(
            new_sign_ups, store.read("slots") if "slots" in store else None
        )
    )
    chunk_merge = Merge(_get_affected_chunks(new_sign_ups, store), _CHUNK_KEY)
    address_lists = _assemble_address_lists(
        store.after(
            "address_pieces", chunk_merge, only=new_sign_ups.select("slot_label")
        )
    )
    slots = with_lookup(
        address_lists, lookup_lists, "slot_url", get_slot_time_key(), "url"
    )
    store.commit(
        {
            "sign_up_log": Append(entries),
            "rosters": Append(
                entries.drop("seq", "uid").withColumn(
                    "slot", _build_slot_folder_name()
                ),
                ["slot"],
                "csv",
            ),
            "address_pieces": chunk_merge,
            "slots": Merge(slots, ["slot_label"]),
            "confirmation_outbox": Append(
                build_confirmations(new_sign_ups, lookup_lists, template)
            ),
        }
    )
