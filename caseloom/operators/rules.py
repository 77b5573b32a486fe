"""Named validation rules whose results share a common schema."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from caseloom.functions.columns import ColumnOrName, as_column
from caseloom.functions.text import render_template


@dataclass(frozen=True)
class ValidationRule:
    """A check on one ``value``. A row passes only if the ``holds`` predicate is true, so null counts as a failure.

    ``message`` is a template that may use ``{failed}``, ``{checked}`` and ``{distinct_bad_values}``.
    """

    name: str
    value: ColumnOrName
    holds: Column
    message: str = "{failed} of {checked} rows fail"


def _evaluate_rules(
    df: DataFrame, rules: Sequence[ValidationRule], keep_columns: Sequence[str]
) -> DataFrame:
    """Return one row per input row and rule, with ``bad_value`` populated only for failures."""
    if not rules or len({rule.name for rule in rules}) < len(rules):
        raise ValueError("give at least one rule, each with a name of its own")
    results = []
    for rule in rules:
        fails = ~rule.holds.eqNullSafe(True)
        bad_value = when(fails, as_column(rule.value).cast("string"))
        results.append(
            struct(
                lit(rule.name).alias("rule_name"),
                fails.alias("fails"),
                bad_value.alias("bad_value"),
            )
        )
    return df.select(*keep_columns, inline(array(*results)))


def rule_failures(
    df: DataFrame, rules: Sequence[ValidationRule], keep_columns: Sequence[str]
) -> DataFrame:
    """Return one row per failure, with ``keep_columns``, ``rule_name`` and the offending ``bad_value``."""
    return _evaluate_rules(df, rules, keep_columns).filter("fails").drop("fails")


def summarize_validation(
    df: DataFrame, rules: Sequence[ValidationRule], group_by: Sequence[str]
) -> DataFrame:
    """Return the checked, failed and distinct bad value counts, a pass flag and a message per group and rule."""
    value_counts = (
        _evaluate_rules(df, rules, group_by)
        .groupBy(*group_by, "rule_name", "fails", "bad_value")
        .count()
    )
    summary = value_counts.groupBy(*group_by, "rule_name").agg(
        F.sum("count").alias("checked"),
        F.sum(when(col("fails"), col("count")).otherwise(0)).alias("failed"),
        count_if("fails").alias("distinct_bad_values"),
    )
    message = coalesce(
        *[
            when(col("rule_name") == rule.name, render_template(rule.message))
            for rule in rules
        ]
    )
    passed = col("failed") == 0
    return summary.withColumns({"passed": passed, "message": when(~passed, message)})
