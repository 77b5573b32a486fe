"""Deduplication to one row per key. Map-side partial aggregation keeps heavily skewed keys from being a problem."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import max_by, min_by, struct

from caseloom.functions.columns import quoted


def _deduplicate_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_func: Callable[[Column, Column], Column],
) -> DataFrame:
    row = struct(*[quoted(name) for name in df.columns if name not in keys])
    deduped = df.groupBy(*keys).agg(agg_func(row, struct(*order_by)).alias("_winner"))
    return deduped.selectExpr(
        *[
            quoted(name) if name in keys else f"_winner.{quoted(name)}"
            for name in df.columns
        ]
    )


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the entire latest row for each key. Its nulls are not filled from earlier rows."""
    return _deduplicate_by_key(df, keys, order_by, max_by)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the entire first row for each key."""
    return _deduplicate_by_key(df, keys, order_by, min_by)
