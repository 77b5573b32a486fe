"""Batch processing of account requests, with the same result as processing them sequentially in ``seq`` order.

Whether an upload is accepted depends only on its content. An individual request is therefore accepted if and only if
its email is not yet registered and is on no earlier individual request or valid upload, which takes one aggregation.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count_if,
    date_format,
    explode,
    format_string,
    get,
    lit,
    max_by,
    min_by,
    when,
)

from caseloom.functions.columns import null_to_zero
from caseloom.functions.text import serial_id
from caseloom.operators.joins import (
    salted_join,
    hint_shuffle_join,
    skew_join,
    with_lookup,
)
from caseloom.operators.keyed import first_per_key
from caseloom.operators.ordered import with_row_number, with_running_values
from caseloom.plans.accounts.requests import (
    BULK,
    OTHER,
    SELF,
    USER_FIELDS,
    full_name,
    explode_requested_users,
)
from caseloom.session import run_concurrently

REGISTRY_SCHEMA = """
    uid STRING, seq BIGINT, row_no INT, business_date DATE, batch_id STRING, first_name STRING, last_name STRING,
    email STRING, org STRING, org_id STRING"""


def _is_individual() -> Column:
    return col("request_kind").isin(SELF, OTHER)


def can_register() -> Column:
    """Return true for individual requests and valid uploads. Every email on such a form ends up registered."""
    return _is_individual() | col("all_ok")


def extract_emails(forms: DataFrame, *keep_columns: str) -> DataFrame:
    """Return one row per user on the forms, with ``keep_columns`` and the user's ``email``."""
    return forms.select(*keep_columns, explode("users.email").alias("email"))


def with_acceptance_status(
    validated_forms: DataFrame, existing_accounts: DataFrame
) -> DataFrame:
    """Add ``accepted`` and ``user_count``, the number of users added. ``existing_accounts`` is from earlier runs."""
    first_requests = (
        extract_emails(validated_forms.filter(can_register()), "seq")
        .groupBy("email")
        .agg(F.min("seq").alias("seq"))
        .join(
            hint_shuffle_join(existing_accounts.select("email").distinct()),
            "email",
            "left_anti",
        )
    )
    individual_email = when(_is_individual(), get("users.email", 0))
    is_accepted = when(col("request_kind") == BULK, col("all_ok")).otherwise(
        col("is_first").isNotNull()
    )
    return (
        validated_forms.withColumn("email", individual_email)
        .join(
            hint_shuffle_join(first_requests.withColumn("is_first", lit(True))),
            ["seq", "email"],
            "left",
        )
        .withColumn("accepted", is_accepted)
        .withColumn(
            "user_count",
            when(col("accepted"), array_size("users")).otherwise(0).cast("long"),
        )
        .drop("is_first")
    )


def assign_ids(forms: DataFrame, prior_day_index: DataFrame | None = None) -> DataFrame:
    """Assign each accepted form a ``batch_id`` and ``last_user_no``, the sequence number of its last user.

    Both sequences continue from ``prior_day_index``, the day index of earlier runs.
    """
    accepted_forms = forms.filter("accepted").select(
        "seq", "business_date", "user_count"
    )
    batches, user_numbers = run_concurrently(
        forms.sparkSession,
        lambda: with_row_number(accepted_forms, "batch_no", ["seq"], ["business_date"]),
        lambda: with_running_values(
            accepted_forms, [], ["seq"], totals={"last_user_no": col("user_count")}
        ),
    )
    if prior_day_index is not None:
        batches = skew_join(
            batches,
            prior_day_index.select("business_date", "submission_count"),
            ["business_date"],
            "left",
        )
        batches = batches.withColumn(
            "batch_no", col("batch_no") + null_to_zero("submission_count")
        )
        prior_user_count = prior_day_index.agg(F.sum("user_count")).scalar()
        user_numbers = user_numbers.withColumn(
            "last_user_no", col("last_user_no") + null_to_zero(prior_user_count)
        )
    batch_id = format_string(
        "B-%s-%02d", date_format("business_date", "MMdd"), "batch_no"
    )
    with_batch = forms.join(
        hint_shuffle_join(batches.select("seq", batch_id.alias("batch_id"))),
        "seq",
        "left",
    )
    return with_batch.join(
        hint_shuffle_join(user_numbers.select("seq", "last_user_no")), "seq", "left"
    )


def new_users(forms_with_ids: DataFrame, lookup_lists: DataFrame) -> DataFrame:
    """Build a registry row for each user on an accepted form."""
    users = explode_requested_users(
        forms_with_ids.filter("accepted"),
        ["business_date", "batch_id", "last_user_no", "user_count"],
    )
    uid = serial_id(col("last_user_no") - col("user_count") + col("row_no"))
    return with_lookup(users, lookup_lists, "org_ids", "org", "org_id").select(
        uid.alias("uid"),
        "seq",
        "row_no",
        "business_date",
        "batch_id",
        *USER_FIELDS,
        "org_id",
    )


def day_index(forms: DataFrame) -> DataFrame:
    """Aggregate forms by business date: accepted forms, users added and the time of the last accepted submission."""
    last_accepted_at = max_by("submitted_at", when(col("accepted"), col("seq")))
    return forms.groupBy("business_date").agg(
        count_if("accepted").alias("submission_count"),
        F.sum("user_count").alias("user_count"),
        coalesce(last_accepted_at, min_by("submitted_at", "seq")).alias(
            "last_submitted"
        ),
    )


def _get_rejected_requests(forms: DataFrame) -> DataFrame:
    return forms.filter(_is_individual() & ~col("accepted")).select("seq", "email")


def originals(forms: DataFrame, registry: DataFrame, all_forms: DataFrame) -> DataFrame:
    """Join each rejected individual request to the account it duplicates, including who requested that and when."""
    account_columns = ["uid", "batch_id", "first_name", "last_name", "org"]
    requesters = all_forms.select(
        "seq",
        full_name(col("respondent")).alias("requested_by_name"),
        col("respondent.email").alias("requested_by_email"),
        col("submitted_at").alias("requested_at"),
    )
    accounts = first_per_key(
        registry.select("email", "seq", "row_no", *account_columns),
        ["email"],
        ["seq", "row_no"],
    )
    accounts = accounts.withColumnsRenamed(
        {name: f"original_{name}" for name in account_columns}
    )
    accounts = accounts.join(hint_shuffle_join(requesters), "seq").drop("seq", "row_no")
    return salted_join(
        _get_rejected_requests(forms), hint_shuffle_join(accounts), ["email"], ["seq"]
    )


def count_existing_accounts(forms: DataFrame) -> DataFrame:
    """For each rejected individual request, count the accounts that had its email at the time of the request."""
    accepted_emails = extract_emails(forms.filter("accepted"), "seq")
    timeline = (
        accepted_emails.groupBy("seq", "email")
        .count()
        .unionByName(_get_rejected_requests(forms), allowMissingColumns=True)
    )
    running_counts = with_running_values(
        timeline, ["email"], ["seq"], totals={"match_count": col("count")}
    )
    return running_counts.filter(col("count").isNull()).select(
        "seq", "email", "match_count"
    )
