"""Data quality checks for delivered extracts: line counts, schema drift, missing files and completeness."""

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_except,
    array_intersect,
    array_size,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lag,
    lit,
    map_filter,
    map_keys,
    unix_date,
    when,
)

from caseloom.functions.columns import null_to_zero, string_array_literal
from caseloom.functions.recode import map_codes
from caseloom.functions.text import is_populated, parent_folder
from caseloom.operators.intervals import find_date_gaps
from caseloom.operators.joins import overlay_counts
from caseloom.plans.extracts.files import NO_KEY, NOT_CSV, TOO_MANY_FIELDS, Extracts
from caseloom.session import materialize


def build_file_manifest(extracts: Extracts) -> DataFrame:
    """Count accepted and rejected lines per file. Key-based counts are null for files that match no feed."""
    reason = col("reason")
    counts = (
        extracts.lines()
        .groupBy("file_path")
        .agg(
            count("*").alias("data_lines"),
            count_if(reason.isin(NOT_CSV, TOO_MANY_FIELDS)).alias("malformed_lines"),
            count_if(reason == NO_KEY).alias("keyless_lines"),
            count_if(reason.isNull()).alias("accepted_lines"),
            count_distinct(when(reason.isNull(), col("record_id"))).alias(
                "distinct_keys"
            ),
        )
    )
    has_feed = col("root").isNotNull()
    return overlay_counts(extracts.files, counts, ["file_path"]).select(
        "file_path",
        "root",
        "file_date",
        array_size("header").alias("column_count"),
        "data_lines",
        "malformed_lines",
        *[
            when(has_feed, col(name)).alias(name)
            for name in ("keyless_lines", "accepted_lines", "distinct_keys")
        ],
    )


def detect_column_drift(
    extracts: Extracts, expected_by_root: Mapping[str, Sequence[str]]
) -> DataFrame:
    """List each file's present, missing and extra columns, and flag header changes since the previous file."""
    expected = map_codes(
        "root",
        {
            root: string_array_literal(columns)
            for root, columns in expected_by_root.items()
        },
    )
    feed_window = Window.partitionBy(parent_folder("file_path"), "root").orderBy(
        "file_date"
    )
    return extracts.files.select(
        "file_path",
        "root",
        "file_date",
        array_intersect(expected, "header").alias("present_columns"),
        array_except(expected, "header").alias("missing_columns"),
        array_except("header", expected).alias("extra_columns"),
        (col("header") != lag("header").over(feed_window))
        .eqNullSafe(True)
        .alias("header_changed"),
    )


def find_delivery_gaps(
    extracts: Extracts, start_date: dt.date, end_date: dt.date
) -> DataFrame:
    """Find date ranges with no file, per folder and root, from ``start_date`` through ``end_date``."""
    deliveries = extracts.paths.withColumn("folder", parent_folder("file_path"))
    return find_date_gaps(
        deliveries, ["folder", "root"], "file_date", start_date, end_date
    )


def detect_completeness_drops(extracts: Extracts, baseline_days: int = 7) -> DataFrame:
    """Count populated lines per root, field and day, flagging fill rates below half the baseline as ``dropped``."""
    populated_fields = map_keys(
        map_filter("fields", lambda _, value: is_populated(value))
    )
    # Append a null field to every line so the same aggregation also yields the total line count.
    field = explode(array_append(populated_fields, lit(None).cast("string"))).alias(
        "field"
    )
    keys = ["root", "field", "file_date"]
    counts = materialize(
        extracts.by_name().select("root", "file_date", field).groupBy(*keys).count()
    )
    daily_totals = counts.filter("field IS NULL").select(
        "root", "file_date", col("count").alias("line_count")
    )
    joined = (
        extracts.delivered_names().join(daily_totals, "root").join(counts, keys, "left")
    )
    daily_counts = joined.select(
        *keys, "line_count", null_to_zero("count").alias("populated")
    )

    baseline_window = (
        Window.partitionBy("root", "field")
        .orderBy(unix_date("file_date"))
        .rangeBetween(-baseline_days, -1)
    )
    with_baseline = daily_counts.withColumns(
        {
            "baseline_lines": null_to_zero(F.sum("line_count").over(baseline_window)),
            "baseline_populated": null_to_zero(
                F.sum("populated").over(baseline_window)
            ),
        }
    )
    scaled_current = col("populated").cast("decimal(18,0)") * col("baseline_lines")
    scaled_baseline = col("baseline_populated").cast("decimal(18,0)") * col(
        "line_count"
    )
    return with_baseline.withColumn(
        "dropped", scaled_current + scaled_current < scaled_baseline
    )
