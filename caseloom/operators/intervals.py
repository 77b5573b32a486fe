"""Overlap and gap detection for time intervals, using a sweep line over endpoints instead of a self-join."""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    date_add,
    date_sub,
    datediff,
    explode,
    inline,
    lag,
    lit,
    struct,
    when,
)

from caseloom.operators.ordered import with_running_values


def count_overlaps(
    df: DataFrame, keys: Sequence[str], id_col: str, start_col: str, end_col: str
) -> DataFrame:
    """For each interval, count the others with the same keys that overlap it. Touching endpoints do not overlap.

    The count is the intervals that start before it ends, minus those that end at or before its start, minus itself.
    Every interval must end after it starts, and ``id_col`` must be unique within each key.
    """
    endpoints = array(
        struct(col(start_col).alias("_at"), lit(1).alias("_opens")),
        struct(col(end_col).alias("_at"), lit(0).alias("_opens")),
    )
    interval_cols = [*keys, id_col, start_col, end_col]
    is_start = col("_opens")
    running_df = with_running_values(
        df.select(*interval_cols, inline(endpoints)),
        keys,
        ["_at", "_opens", id_col],
        totals={"_started": is_start, "_ended": 1 - is_start},
    )
    contribution = when(is_start == 1, -col("_ended")).otherwise(col("_started"))
    return running_df.groupBy(*interval_cols).agg(
        (F.sum(contribution) - 1).alias("overlap_count")
    )


def find_date_gaps(
    df: DataFrame,
    keys: Sequence[str],
    date_col: str,
    start_date: dt.date,
    end_date: dt.date,
) -> DataFrame:
    """Return each key's maximal ranges of missing dates between ``start_date`` and ``end_date``, inclusive."""
    day_before = lit(start_date - dt.timedelta(days=1))
    day_after = lit(end_date + dt.timedelta(days=1))
    # A sentinel date after the range closes each key's last gap. Deduplication leaves at most one row per key and day.
    with_sentinel_df = df.select(
        *keys, explode(array(date_col, day_after)).alias("_day")
    )
    dates_df = with_sentinel_df.filter(
        col("_day").between(lit(start_date), day_after)
    ).distinct()
    previous_date = coalesce(
        lag("_day").over(Window.partitionBy(*keys).orderBy("_day")), day_before
    )
    return dates_df.select(
        *keys,
        date_add(previous_date, 1).alias("gap_start"),
        date_sub("_day", 1).alias("gap_end"),
        (datediff("_day", previous_date) - 1).alias("gap_days"),
    ).filter(col("gap_days") > 0)
