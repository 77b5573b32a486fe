"""Reports on SMS responses."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    struct,
    when,
)

from caseloom.functions.dates import month_start
from caseloom.functions.display import BLANK, percent
from caseloom.functions.text import fill_missing
from caseloom.operators.joins import count_by, skew_join
from caseloom.plans.sms.responses import NO, NOT_GIVEN, YES
from caseloom.session import materialize

# Rows that match on these columns are duplicates of the same response.
_RESPONSE_KEY = ("person_id", "contact_date", "q_1a", "invalid_response")


def get_latest_answers(responses: DataFrame) -> DataFrame:
    """Return each person's reply counts and latest yes/no answer, ordered by file date, file name and row number."""
    answer_code = col("q_1a")
    latest = F.max(
        when(
            answer_code.isin(YES, NO),
            struct("filename_date", "file_name", "row_no", "q_1a"),
        )
    )
    return responses.groupBy("person_id").agg(
        count("*").alias("message_count"),
        count_if(answer_code == YES).alias("yes_count"),
        count_if(answer_code == NO).alias("no_count"),
        latest["q_1a"].alias("latest_answer"),
        latest["filename_date"].alias("latest_date"),
    )


def summarize_replies_by_language(
    responses: DataFrame, contacts: DataFrame
) -> DataFrame:
    """Return reply counts by type and the percentage of yes/no answers, per month and preferred language."""
    languages = contacts.select(
        col("contact_id").alias("source_id"), "preferred_language"
    )
    answer_code = col("q_1a")
    reply_conditions = {
        "yes_count": answer_code == YES,
        "no_count": answer_code == NO,
        "silent_count": answer_code == NOT_GIVEN,
        "other_count": ~answer_code.isin(YES, NO, NOT_GIVEN),
    }
    # Pre-aggregate by sender to avoid join skew: even a hot key contributes only one row per month.
    with_month = responses.withColumn("month", month_start("filename_date"))
    sender_counts = count_by(
        with_month,
        ["month", "source_id", "person_id"],
        {"message_count": lit(True), **reply_conditions},
    )
    return (
        sender_counts.join(languages, "source_id", "left")
        .groupBy(
            "month",
            fill_missing("preferred_language", BLANK).alias("preferred_language"),
        )
        .agg(
            F.sum("message_count").alias("message_count"),
            count_distinct("person_id").alias("person_count"),
            *[F.sum(column).alias(column) for column in reply_conditions],
        )
        .withColumn(
            "clear_pct", percent(col("yes_count") + col("no_count"), "message_count")
        )
    )


def find_unmatched_senders(
    classified_rows: DataFrame, contacts: DataFrame
) -> DataFrame:
    """Return source IDs with no registry match, with their dropped row count, latest file date and contact flag."""
    unmatched_by_sender = classified_rows.filter(
        col("fate") == "dropped_unmatched"
    ).groupBy("source_id")
    sender_counts = unmatched_by_sender.agg(
        count("*").alias("lost_rows"), F.max("filename_date").alias("last_date")
    )
    contact_ids = contacts.select(
        col("contact_id").alias("source_id"), lit(True).alias("is_contact")
    )
    return sender_counts.join(contact_ids, "source_id", "left").fillna(
        {"is_contact": False}
    )


def find_resent_responses(responses: DataFrame) -> DataFrame:
    """Count each file's resent rows by the ``original_file`` in which they first appeared.

    Files are ordered by ``filename_date``, then by name. Duplicates within the original file do not count as resent.
    """
    file = struct("filename_date", "file_name").alias("file")
    response_counts = materialize(responses.groupBy(*_RESPONSE_KEY, file).count())
    originals = response_counts.groupBy(*_RESPONSE_KEY).agg(
        F.min("file").alias("original")
    )
    file_pair_counts = (
        skew_join(response_counts, originals, _RESPONSE_KEY)
        .groupBy("file", "original")
        .agg(F.sum("count").alias("n"))
    )
    # Window partitions stay small: one row per (file, original) pair, regardless of how many rows they share.
    file_window = Window.partitionBy("file")
    is_resent = col("file") != col("original")
    file_totals = {
        "file_rows": F.sum("n").over(file_window),
        "wholly_resent": bool_and(is_resent).over(file_window),
    }
    return (
        file_pair_counts.withColumns(file_totals)
        .filter(is_resent)
        .select(
            "file.file_name",
            col("original.file_name").alias("original_file"),
            "file.filename_date",
            col("original.filename_date").alias("original_date"),
            col("n").alias("resent_rows"),
            *file_totals,
        )
    )
