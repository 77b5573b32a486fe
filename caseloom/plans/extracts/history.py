"""Track record changes across extract deliveries."""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, get, lag, lead, row_number, struct

from caseloom.functions.dates import leading_time
from caseloom.operators.keyed import latest_per_key
from caseloom.plans.extracts.files import DELIVERY_ORDER, MODIFIED_AT_COLUMN, Extracts


def build_version_history(
    extracts: Extracts, tracked_fields: Sequence[str]
) -> DataFrame:
    """Build an SCD Type 2 history with one row per date range in which a record's ``tracked_fields`` are unchanged."""
    # Deduplicate to one row per record and day, which bounds each window partition by the number of days.
    daily_records = latest_per_key(
        extracts.accepted(tracked_fields).drop("root"),
        ["record_id", "file_date"],
        DELIVERY_ORDER,
    )
    window = Window.partitionBy("record_id").orderBy("file_date")
    changes = daily_records.withColumn(
        "same", col("values").eqNullSafe(lag("values").over(window))
    ).filter(~col("same"))
    return changes.select(
        "record_id",
        row_number().over(window).alias("version_no"),
        *[
            get("values", index).alias(name)
            for index, name in enumerate(tracked_fields)
        ],
        col("file_date").alias("valid_from"),
        lead("file_date").over(window).alias("valid_to"),
    )


def get_versions_as_of(history: DataFrame, as_of: dt.date) -> DataFrame:
    """Return the version of each record that was current after the deliveries on the ``as_of`` date."""
    return history.filter(
        (col("valid_from") <= as_of)
        & (col("valid_to").isNull() | (col("valid_to") > as_of))
    )


def find_stale_overwrites(extracts: Extracts) -> DataFrame:
    """Find records whose last delivered line has an older modification time than a previously delivered line."""
    lines = extracts.accepted([MODIFIED_AT_COLUMN]).withColumn(
        "modified", leading_time(get("values", 0))
    )
    record_stats = lines.groupBy("root", "record_id").agg(
        F.max(struct(*DELIVERY_ORDER, "modified")).alias("winner"),
        F.max("modified").alias("newest_modified"),
        count("*").alias("line_count"),
    )
    return record_stats.filter(col("winner.modified") < col("newest_modified")).select(
        "root",
        "record_id",
        col("winner.file_path").alias("winner_file"),
        col("winner.modified").alias("winner_modified"),
        "newest_modified",
        "line_count",
    )
