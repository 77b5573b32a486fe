"""Raking (iterative proportional fitting): weights that make a sample match two margins of its population."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    get,
    lit,
    posexplode,
    try_divide,
    when,
    zip_with,
)

from caseloom.functions.columns import string_array_literal
from caseloom.session import checkpoint, temporary_setting


def rake(
    cells: DataFrame,
    row_dim: str,
    column_dim: str,
    levels: Sequence[str],
    iterations: int,
) -> DataFrame:
    """Compute the per-member ``weight`` for each ``(row_dim, column_dim)`` cell that has sampled members.

    ``cells`` holds the ``population`` and ``sampled`` counts. Each iteration scales the weights to the row margins
    and then to the column margins, skipping groups without a sample. ``row_dim`` may have any cardinality, while
    ``levels`` lists the few values of ``column_dim``: the only state between iterations is one factor per level.
    """
    if iterations < 1:
        raise ValueError("raking needs at least one sweep")

    def sum_by_level(count_column: str) -> Column:
        return array(
            *[
                F.sum(when(col(column_dim) == level, col(count_column)).otherwise(0))
                for level in levels
            ]
        )

    row_totals = checkpoint(
        cells.groupBy(row_dim).agg(
            F.sum("population").alias("row_population"),
            sum_by_level("population").alias("population"),
            sum_by_level("sampled").alias("sampled"),
        )
    )
    level_indices = range(len(levels))
    targets = row_totals.agg(
        *[F.sum(col("population")[index]) for index in level_indices]
    ).first()
    weighted_sum = aggregate(
        zip_with("sampled", "factors", lambda n, f: n * f),
        lit(0.0),
        lambda acc, x: acc + x,
    )
    row_factor = try_divide("row_population", weighted_sum)
    level_totals = array(
        *[F.sum(col("sampled")[index] * col("row_factor")) for index in level_indices]
    )

    factors = [1.0] * len(levels)
    # Each iteration is one small aggregation, which adaptive query execution would only split into two jobs.
    with temporary_setting(cells.sparkSession, "spark.sql.adaptive.enabled", "false"):
        for _ in range(iterations):
            scaled = row_totals.withColumn("factors", lit(factors)).withColumn(
                "row_factor", row_factor
            )
            totals = scaled.agg(level_totals).first()[0]
            factors = [
                target / total if total else 1.0
                for target, total in zip(targets, totals)
            ]

    level_index = col("pos")
    return (
        scaled.select(row_dim, "row_factor", posexplode("sampled"))
        .filter(col("col") > 0)
        .select(
            row_dim,
            get(string_array_literal(levels), level_index).alias(column_dim),
            (col("row_factor") * get(lit(factors), level_index)).alias("weight"),
        )
    )
