"""Field completeness metrics, by month and overall, computed in a single pass over a table."""

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    count,
    count_if,
    explode,
    get,
    grouping,
    lit,
    map_filter,
    map_keys,
    posexplode,
    when,
)
from pyspark.sql.types import StringType

from caseloom.functions.columns import quoted_col, null_to_zero, string_array_literal
from caseloom.functions.dates import month_key, month_label, month_start
from caseloom.functions.text import is_populated
from caseloom.operators.shape import union_by_name

OVERALL = "Overall"


def has_value(df: DataFrame, field: str, missing_tokens: Sequence[str] = ()) -> Column:
    """Return true unless the field is absent, null or, for strings, only spaces or one of ``missing_tokens``."""
    if field not in df.columns:
        return lit(False)
    column = quoted_col(field)
    is_string = isinstance(df.schema[field].dataType, StringType)
    return is_populated(column, missing_tokens) if is_string else column.isNotNull()


def filter_modified_since(
    df: DataFrame, modified_col: str, start: dt.date
) -> DataFrame:
    """Keep the rows whose ``modified_col`` date or timestamp is on or after ``start``."""
    return df.filter(
        col(modified_col) >= lit(start).cast(df.schema[modified_col].dataType)
    )


def field_completeness(
    df: DataFrame,
    fields: Sequence[str],
    modified_col: str,
    start: dt.date,
    missing_tokens: Sequence[str] = (),
) -> DataFrame:
    """Return ``row_count`` and ``populated`` counts per field and period, for rows modified on or after ``start``.

    The periods are the months that have rows, plus ``Overall``, which is always present. A field that is missing
    from ``df`` has a populated count of 0.
    """
    recent_df = filter_modified_since(df, modified_col, start)
    conditions = {
        f"_populated_{index}": has_value(recent_df, field, missing_tokens)
        for index, field in enumerate(fields)
    }
    monthly_df = recent_df.groupBy(month_start(modified_col).alias("month")).agg(
        count("*").alias("row_count"),
        *[count_if(condition).alias(name) for name, condition in conditions.items()],
    )
    # A rollup of an empty DataFrame has no grand total, so add a placeholder row with a null month.
    placeholder_df = df.sparkSession.range(1, numPartitions=1).select(
        lit(0).cast("long").alias("row_count")
    )
    periods_df = (
        union_by_name([monthly_df, placeholder_df])
        .rollup("month")
        .agg(
            (grouping("month") == 1).alias("is_overall"),
            F.sum("row_count").alias("row_count"),
            array(*[null_to_zero(F.sum(name)) for name in conditions])
            .cast("array<long>")
            .alias("counts"),
        )
        .filter(col("is_overall") | col("month").isNotNull())
    )
    return periods_df.select("month", "row_count", posexplode("counts")).select(
        get(string_array_literal(fields), col("pos")).alias("field"),
        coalesce(month_key("month"), lit(OVERALL)).alias("period"),
        (col("pos") + 1).alias("field_position"),
        coalesce(month_label("month"), lit(OVERALL)).alias("period_label"),
        "row_count",
        col("col").alias("populated"),
    )


def count_populated_map_fields(
    df: DataFrame,
    map_col: str,
    modified_col: str,
    start: dt.date,
    missing_tokens: Sequence[str] = (),
) -> DataFrame:
    """Return ``(field, period, populated)`` counts for the string fields stored as entries of ``map_col``.

    Zero counts are omitted. The row with a null ``field`` holds the period's total row count.
    """
    populated_keys = map_keys(
        map_filter(map_col, lambda _, value: is_populated(value, missing_tokens))
    )
    field = explode(array_append(populated_keys, lit(None).cast("string"))).alias(
        "field"
    )
    recent_df = filter_modified_since(df, modified_col, start).withColumn(
        "month", month_start(modified_col)
    )
    monthly_df = recent_df.select("month", field).groupBy("field", "month").count()
    periods_df = monthly_df.withColumn(
        "period", explode(array(month_key("month"), lit(OVERALL)))
    )
    return periods_df.groupBy("field", "period").agg(F.sum("count").alias("populated"))


def pivot_completeness_counts(
    counts_df: DataFrame, sides: Sequence[str], periods: Mapping[str, str]
) -> DataFrame:
    """Pivot ``(side, field, period, populated)`` to one row per field, with ``<prefix>_<side>`` count columns.

    ``periods`` maps column prefixes to periods. With two sides, ``<prefix>_variance`` is the first minus the
    second.
    """
    agg_exprs = []
    for prefix, period in periods.items():
        totals = [
            null_to_zero(
                F.sum(
                    when(
                        (col("period") == period) & (col("side") == side),
                        col("populated"),
                    )
                )
            )
            for side in sides
        ]
        agg_exprs += [
            total.alias(f"{prefix}_{side}") for side, total in zip(sides, totals)
        ]
        if len(totals) == 2:
            agg_exprs.append((totals[0] - totals[1]).alias(f"{prefix}_variance"))
    return counts_df.groupBy("field").agg(*agg_exprs)
