"""Projection, filtering and reshaping helpers for inputs without a fixed schema."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, inline, lit, struct

from caseloom.functions.columns import all_of, quoted_col
from caseloom.functions.recode import matching_condition_names


def select_by_position(df: DataFrame, start: int, names: Sequence[str]) -> DataFrame:
    """Select consecutive columns from the 1-based position ``start`` and rename them to ``names``."""
    source_columns = df.columns[start - 1 : start - 1 + len(names)]
    if start < 1 or len(source_columns) < len(names):
        raise ValueError(
            f"cannot take {len(names)} columns from position {start} of {len(df.columns)}"
        )
    return df.select(
        *[quoted_col(old).alias(new) for old, new in zip(source_columns, names)]
    )


def conform_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select exactly ``columns``, adding any that are missing from ``df`` as null string columns."""
    existing_columns = set(df.columns)
    null_string = lit(None).cast("string")
    return df.select(
        *[
            quoted_col(name) if name in existing_columns else null_string.alias(name)
            for name in columns
        ]
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def filter_rows(
    df: DataFrame,
    equals: Mapping[str, Any] | None = None,
    excludes: Mapping[str, Any] | None = None,
    required: Sequence[str] = (),
) -> DataFrame:
    """Keep rows that match ``equals``, are non-null and differ from ``excludes``, and have no null in ``required``."""
    conditions = [col(name) == value for name, value in (equals or {}).items()]
    conditions += [col(name) != value for name, value in (excludes or {}).items()]
    conditions += [col(name).isNotNull() for name in required]
    return df.filter(all_of(conditions))


def label_subsets(
    df: DataFrame, subsets: Mapping[str, Column], name: str = "subset"
) -> DataFrame:
    """Explode each row into one labelled row per subset whose condition it meets, in a single pass."""
    return df.select(explode(matching_condition_names(subsets)).alias(name), "*")


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition ``df`` across all cores if it has fewer input files than cores. Use before expensive per-row work.

    A large table has enough files and is not shuffled.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(num_cores) if len(df.inputFiles()) < num_cores else df


def with_columns_evaluated_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that each is evaluated once per row.

    Predicate pushdown inlines a regular column's expression into every downstream filter on it, but not a generator's.
    """
    return df.select(
        "*",
        inline(array(struct(*[value.alias(name) for name, value in columns.items()]))),
    )
