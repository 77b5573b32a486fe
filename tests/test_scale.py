"""Tests for query plan properties that determine how jobs perform on large and skewed data."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, spark_partition_id

from caseloom.operators.joins import broadcast_if_small, salted_join, skew_join
from caseloom.operators.keyed import latest_per_key
from caseloom.operators.ordered import with_row_number
from caseloom.operators.similarity import edit_distance_join
from caseloom.plans.extracts.queries import extract_stale_overwrites
from caseloom.plans.identity.queries import near_duplicate_contacts
from caseloom.plans.outreach.queries import (
    outreach_calendar_payloads,
    staff_double_bookings,
)
from caseloom.plans.schools.queries import school_report_backfill, school_rolling_cases
from tests.support import get_physical_plan

ROW_COUNT = 120_000


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which half of the rows share a single hot key."""
    return spark.range(ROW_COUNT, numPartitions=8).withColumn(
        "key", col("id") * (col("id") % 2)
    )


@pytest.mark.parametrize("keys", [[], ["key"]])
def test_row_numbering_splits_large_groups_across_partitions(skewed, setting, keys):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    numbered_df = with_row_number(skewed, "n", ["id"], keys).withColumn(
        "task", spark_partition_id()
    )
    task_stats = (
        numbered_df.groupBy("task")
        .agg(count("n").alias("rows"), F.max("n").alias("highest"))
        .collect()
    )
    assert max(task.highest for task in task_stats) == (
        ROW_COUNT // 2 if keys else ROW_COUNT
    )
    assert max(task.rows for task in task_stats) < ROW_COUNT * 0.3


def test_skew_join_splits_hot_key_when_joining_an_aggregate(skewed, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    setting("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k")
    setting("spark.sql.adaptive.skewJoin.skewedPartitionFactor", "2")
    setting("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    joined_df = skew_join(skewed, skewed.groupBy("key").count(), ["key"], "left")
    assert joined_df.toArrow().num_rows == ROW_COUNT
    assert "skew=true" in get_physical_plan(joined_df)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_distributes_hot_key_without_aqe(spark, skewed, setting, how):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    setting("spark.sql.adaptive.enabled", "false")
    right_df = spark.range(ROW_COUNT).select(
        (col("id") / 2).cast("long").alias("key"), col("id").alias("partner")
    )
    joined_df = salted_join(skewed, right_df, ["key"], ["id"], how)
    expected_df = skewed.join(right_df, "key", how).select(joined_df.columns)
    assert (
        joined_df.exceptAll(expected_df)
        .union(expected_df.exceptAll(joined_df))
        .isEmpty()
    )
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < sum(partition_sizes) * 0.25


def test_latest_per_key_uses_partial_aggregation(skewed):
    assert "partial_max_by" in get_physical_plan(
        latest_per_key(skewed, ["key"], ["id"])
    )


def test_broadcast_applies_only_below_size_threshold(spark, skewed, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    for right_df, is_broadcast in [(spark.range(10), True), (spark.range(1000), False)]:
        assert (
            "Broadcast"
            in get_physical_plan(skewed.join(broadcast_if_small(right_df, 1000), "id"))
        ) == is_broadcast


def test_edit_distance_join_does_not_explode_small_groups_before_shuffle(spark):
    df = spark.range(1000).select(
        (col("id") % 5).alias("group"), col("id").cast("string").alias("text")
    )
    assert "Generate" not in get_physical_plan(
        edit_distance_join(df, None, "text", 2, ["group"])
    )


def test_extract_stale_overwrites_shuffles_only_once(spark, sample_dir, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    assert (
        get_physical_plan(extract_stale_overwrites(spark, sample_dir)).count(
            "Exchange hashpartitioning"
        )
        == 1
    )


@pytest.mark.parametrize(
    "query",
    [
        near_duplicate_contacts,
        outreach_calendar_payloads,
        school_report_backfill,
        school_rolling_cases,
        staff_double_bookings,
    ],
)
def test_plan_has_no_cross_joins_or_python_udfs(spark, sample_dir, query):
    assert not re.search(
        "Cartesian|NestedLoop|Python|InArrow",
        get_physical_plan(query(spark, sample_dir)),
    )
