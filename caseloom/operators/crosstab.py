"""Crosstabs in long format: one row per non-empty cell, with subtotals, measures and a report layout.

A cell's ``level`` is the number of row keys it is grouped by, and ``all_columns`` flags the cells of the total
column. Both distinguish a total from a null category.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    count,
    first,
    get,
    grouping,
    inline,
    lit,
    row_number,
    sort_array,
    struct,
    transform,
    when,
)

from caseloom.functions.columns import null_to_empty_array, make_unique_column_names
from caseloom.functions.display import NO_DATA

TOTAL = "Total"


@dataclass(frozen=True)
class CellCounts:
    """Inputs to a measure: a cell's count and its row, column and grand totals."""

    n: Column
    row_total: Column
    column_total: Column
    grand_total: Column


Measure = Callable[[CellCounts], Column]


def crosstab(
    df: DataFrame,
    row_keys: Sequence[str],
    column_key: str,
    measures: Mapping[str, Measure] | None = None,
    *,
    tables: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Count ``df`` by nested ``row_keys`` and by ``column_key``, with a subtotal at each level and a total column.

    Each combination of values in the ``tables`` columns gets its own crosstab. ``weight`` names a column of
    pre-aggregated counts to sum instead of counting rows.
    """
    keys = [*tables, *row_keys, column_key]
    # Grouping sets replicate each input row once per set, so pre-aggregate to the finest grain first.
    counts_df = df.groupBy(*keys).agg(
        (F.sum(weight) if weight else count("*")).alias("n")
    )
    grouping_sets = [
        [*tables, *row_keys[:level], *suffix]
        for level in range(len(row_keys) + 1)
        for suffix in ([column_key], [])
    ]
    cells_df = counts_df.groupingSets(grouping_sets, *keys).agg(
        (len(row_keys) - sum(grouping(name).cast("int") for name in row_keys)).alias(
            "level"
        ),
        (grouping(column_key) == 1).alias("all_columns"),
        F.sum("n").alias("n"),
    )

    row_window = Window.partitionBy(*tables, "level", *row_keys)
    column_window = Window.partitionBy(*tables, "all_columns", column_key)
    is_total_row = col("level") == 0
    with_totals_df = cells_df.withColumn(
        "_row_total", F.max(when(col("all_columns"), col("n"))).over(row_window)
    ).withColumns(
        {
            "_column_total": F.max(when(is_total_row, col("n"))).over(column_window),
            "_grand_total": F.max(when(is_total_row, col("_row_total"))).over(
                column_window
            ),
        }
    )
    cell = CellCounts(
        col("n"), col("_row_total"), col("_column_total"), col("_grand_total")
    )
    return with_totals_df.select(
        *cells_df.columns,
        *[measure(cell).alias(name) for name, measure in (measures or {}).items()],
    )


def crosstab_by_dimensions(
    df: DataFrame,
    outer_key: str,
    dimensions: Mapping[str, str | None],
    column_key: str,
    measures: Mapping[str, Measure] | None = None,
) -> DataFrame:
    """Build one ``outer_key`` by ``column_key`` crosstab per dimension in a single pass.

    ``dimensions`` maps each table name to the column that supplies its inner ``category``, or to None for no
    breakdown.
    """
    source_cols = [source for source in dimensions.values() if source]
    counts_df = df.groupBy(outer_key, column_key, *source_cols).agg(
        count("*").alias("n")
    )
    categories = [
        struct(
            lit(name).alias("dimension"),
            (col(source) if source else lit(None)).cast("string").alias("category"),
        )
        for name, source in dimensions.items()
    ]
    unpivoted_df = counts_df.select(
        outer_key, column_key, "n", inline(array(*categories))
    )
    cells_df = crosstab(
        unpivoted_df,
        [outer_key, "category"],
        column_key,
        measures,
        tables=["dimension"],
        weight="n",
    )
    flat_dimensions = [name for name, source in dimensions.items() if not source]
    return cells_df.filter((col("level") < 2) | ~col("dimension").isin(flat_dimensions))


def to_report_layout(
    cells_df: DataFrame,
    row_keys: Sequence[str],
    column_key: str,
    value_col: str,
    *,
    tables: Sequence[str] = (),
) -> DataFrame:
    """Arrange cells for display: one numbered row per row key, with parallel ``headers`` and ``cells`` arrays.

    Subtotals precede their detail rows, null categories sort last, and each table ends with its total row.
    """
    cell_struct = when(
        ~col("all_columns"),
        struct(col(column_key).alias("header"), col(value_col).alias("text")),
    )
    rows_df = cells_df.groupBy(*tables, "level", *row_keys).agg(
        sort_array(collect_list(cell_struct)).alias("filled"),
        F.max(when(col("all_columns"), col(value_col))).alias("total"),
    )

    table_window = Window.partitionBy(*tables)
    sort_order = [col("level") == 0]
    for depth, name in enumerate(row_keys, start=1):
        sort_order += [asc_nulls_last(name), col("level") > depth]
    numbered_df = rows_df.withColumns(
        {
            "row_no": row_number().over(table_window.orderBy(*sort_order)),
            "headers": F.max(when(col("level") == 0, col("filled.header"))).over(
                table_window
            ),
        }
    )

    def get_cell_text(header: Column) -> Column:
        match = get(
            F.filter("filled", lambda cell: cell["header"].eqNullSafe(header)), 0
        )
        return coalesce(match["text"], lit(NO_DATA))

    return numbered_df.select(
        *tables,
        "row_no",
        "level",
        *row_keys,
        array_append("headers", TOTAL).alias("headers"),
        array_append(transform("headers", get_cell_text), col("total")).alias("cells"),
    )


def expand_header_columns(report_df: DataFrame) -> DataFrame:
    """Replace the ``headers`` and ``cells`` arrays with one column per header. All rows must share the same headers."""
    (headers,) = report_df.agg(null_to_empty_array(first("headers"))).first()
    label_cols = report_df.drop("headers", "cells").columns
    header_cols = []
    for header in headers:
        header_cols += make_unique_column_names(
            [header], taken=[*label_cols, *header_cols]
        ).values()
    return report_df.select(
        *label_cols,
        *[get("cells", index).alias(name) for index, name in enumerate(header_cols)],
    )
