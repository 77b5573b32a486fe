"""Monthly crosstabs of at-home testing answers as a percentage of each borough, overall and by four demographics."""

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from caseloom.functions.display import BLANK, percent, percent_label
from caseloom.functions.recode import map_codes
from caseloom.functions.text import fill_missing
from caseloom.operators.crosstab import (
    TOTAL,
    crosstab_by_dimensions,
    to_report_layout,
    expand_header_columns,
)
from caseloom.plans.demographics.cohort import borough_funnel
from caseloom.plans.demographics.contacts import age_group, placed_in_boroughs
from caseloom.session import checkpoint
from caseloom.sources.store import Replace, Store

# Maps each of the five report tables to its breakdown column.
REPORT_DIMENSIONS = {
    "Overall": None,
    "Gender": "gender",
    "Preferred Language": "preferred_language",
    "Race": "race",
    "Age Group": "age_group",
}
BOROUGH_SHARE_MEASURES = {
    "pct": lambda cell: percent(cell.n, cell.column_total),
    "pct_label": lambda cell: percent_label(cell.n, cell.column_total),
}


def build_report_cells(cohort: DataFrame, lookup_lists: DataFrame) -> DataFrame:
    """Compute all non-empty cells of the five crosstabs. A null borough marks the total across boroughs."""
    enriched_cohort = placed_in_boroughs(cohort, lookup_lists).withColumns(
        {"answer": fill_missing("at_home_testing", BLANK), "age_group": age_group()}
    )
    cells = crosstab_by_dimensions(
        enriched_cohort, "answer", REPORT_DIMENSIONS, "borough", BOROUGH_SHARE_MEASURES
    )
    return cells.select(
        "dimension",
        "level",
        "answer",
        "category",
        "borough",
        "n",
        *BOROUGH_SHARE_MEASURES,
    )


def build_report_outline(cells: DataFrame) -> DataFrame:
    """Format the crosstabs as display rows, with each answer labeled once above its categories."""
    flagged_cells = cells.withColumn("all_columns", col("borough").isNull())
    return to_report_layout(
        flagged_cells,
        ["answer", "category"],
        "borough",
        "pct_label",
        tables=["dimension"],
    ).select(
        "dimension",
        "row_no",
        "level",
        map_codes("level", {0: TOTAL, 1: col("answer")}, "").alias("answer_label"),
        map_codes("level", {2: coalesce("category", lit("NA"))}, "").alias(
            "category_label"
        ),
        "headers",
        "cells",
    )


def _get_reporting_month(as_of: dt.date) -> str:
    return f"{as_of.replace(day=1) - dt.timedelta(days=1):%Y-%m}"


def publish_outline(outline: DataFrame, as_of: dt.date, store: Store) -> DataFrame:
    """Write each table in the outline as a CSV ordered by ``row_no``, with one column per borough."""
    outline = checkpoint(outline)
    wide_outline = expand_header_columns(outline)
    tables = {}
    for dimension, source_column in REPORT_DIMENSIONS.items():
        rows = (
            wide_outline.filter(col("dimension") == dimension)
            .orderBy("row_no")
            .drop("dimension", "level")
        )
        tables[
            f"{_get_reporting_month(as_of)}/printed_{source_column or 'overall'}"
        ] = Replace(rows, file_format="csv")
    store.commit(tables)
    return outline


def publish_report(
    cohort: DataFrame, lookup_lists: DataFrame, as_of: dt.date, store: Store
) -> DataFrame:
    """Write the crosstabs and missing-borough counts as CSV under the reporting month's directory."""
    month = _get_reporting_month(as_of)
    cohort = checkpoint(cohort.drop("person_key", "ethnicity", "intake_completed"))
    cells = checkpoint(build_report_cells(cohort, lookup_lists))
    store.commit(
        {
            f"{month}/crosstabs": Replace(cells, ["dimension"], "csv"),
            f"{month}/missing_boroughs": Replace(
                borough_funnel(cohort, lookup_lists), file_format="csv"
            ),
        }
    )
    return cells
