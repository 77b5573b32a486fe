"""The crosswalk from contact IDs to persons in the disease registry. Later rows supersede earlier ones."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, max_by, min_by, sort_array

from caseloom.operators.shape import filter_rows


def get_current_matches(person_matches: DataFrame) -> DataFrame:
    """Return the latest ``person_id`` per ``source_id``, excluding source IDs whose latest match is null."""
    latest_df = person_matches.groupBy("source_id").agg(
        max_by("person_id", "seq").alias("person_id")
    )
    return filter_rows(latest_df, required=["source_id", "person_id"])


def find_match_conflicts(person_matches: DataFrame) -> DataFrame:
    """Find source IDs with more than one distinct ``person_id``, counting null (unmatched) as a distinct value."""
    mappings_df = (
        filter_rows(person_matches, required=["source_id"])
        .groupBy("source_id", "person_id")
        .agg(
            count("*").alias("rows"),
            F.min("seq").alias("first_seq"),
            F.max("seq").alias("last_seq"),
        )
    )
    source_summary_df = mappings_df.groupBy("source_id").agg(
        F.sum("rows").alias("match_count"),
        min_by("person_id", "first_seq").alias("first_person_id"),
        max_by("person_id", "last_seq").alias("current_person_id"),
        sort_array(collect_list("person_id")).alias("person_ids"),
        count("*").alias("ways"),
    )
    return source_summary_df.filter(col("ways") > 1).drop("ways")
