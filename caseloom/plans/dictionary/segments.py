"""Split documents into segments at horizontal rules and parse their ``Property: value`` lines."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, bool_or, coalesce, col, count, when

from caseloom.functions.recode import case_when
from caseloom.functions.text import blank_to_null, split_key_value, trim_white_space
from caseloom.operators.joins import salted_join, with_lookup
from caseloom.operators.ordered import with_running_values

SEGMENT_KEY = ["doc_id", "segment"]
# Text outside a paragraph is treated as a heading if its font size exceeds this value.
BODY_FONT_SIZE = 12


def _is_kind(kind: str) -> Column:
    return col("kind") == kind


def is_heading() -> Column:
    """Return true for level 1 heading paragraphs and for text elements larger than ``BODY_FONT_SIZE``."""
    has_heading_style = _is_kind("paragraph") & (col("heading_level") == 1)
    has_large_font = _is_kind("text") & (col("font_size") > BODY_FONT_SIZE)
    return (has_heading_style | has_large_font).eqNullSafe(True)


def is_property_line() -> Column:
    """Return true for non-heading text that contains a colon and is not a ``*`` comment."""
    text = col("element_text")
    return (
        (_is_kind("paragraph") | _is_kind("text"))
        & ~is_heading()
        & text.contains(":")
        & ~text.rlike(r"(?U)\A\s*+\*")
    )


def get_table_body() -> Column:
    """Return a table's rows without the header row, or null for non-table elements."""
    return when(_is_kind("table"), F.slice("cells", 2, array_size("cells")))


def assign_segments(elements: DataFrame) -> DataFrame:
    """Add each element's ``segment`` number and preceding ``heading``.

    Elements before a document's first horizontal rule are dropped.
    ``table_rows`` is the running count of the document's table rows, including those of the current element.
    """
    segmented_elements = with_running_values(
        elements,
        ["doc_id"],
        ["pos"],
        totals={
            "segment": _is_kind("rule").cast("int"),
            "table_rows": array_size(get_table_body()),
        },
        previous={
            "heading": when(
                is_heading(), blank_to_null(trim_white_space("element_text"))
            )
        },
    )
    return segmented_elements.filter(col("segment") > 0).withColumn(
        "segment", col("segment").cast("int")
    )


def summarize_segments(segmented_elements: DataFrame) -> DataFrame:
    """Return one row per segment, with its ``kind`` and the last heading before its opening rule."""
    has_paragraph_text = bool_or(_is_kind("paragraph") & (col("element_text") != ""))
    return segmented_elements.groupBy(*SEGMENT_KEY).agg(
        F.min("pos").alias("start_pos"),
        (count("*") - 1).alias("element_count"),
        F.max(when(_is_kind("rule"), col("heading"))).alias("heading"),
        case_when(
            [(bool_or(_is_kind("table")), "table"), (has_paragraph_text, "text")],
            "empty",
        ).alias("kind"),
        F.min("table_rows").alias("earlier_table_rows"),
    )


def parse_property_lines(
    segmented_elements: DataFrame, segments: DataFrame, lookup_lists: DataFrame
) -> DataFrame:
    """Split the property lines of text segments into name and value, correcting misspelled names."""
    name, value = split_key_value("element_text")
    lines = segmented_elements.filter(is_property_line()).select(
        "doc_id",
        "pos",
        "segment",
        name.alias("raw_property"),
        value.alias("property_value"),
    )
    text_lines = salted_join(
        lines,
        segments.filter(_is_kind("text")).select(*SEGMENT_KEY),
        SEGMENT_KEY,
        ["pos"],
        "left_semi",
    )
    corrected_name = coalesce("correction", "raw_property").alias("property")
    return with_lookup(
        text_lines, lookup_lists, "property_corrections", "raw_property", "correction"
    ).select(
        "doc_id", "pos", "segment", "raw_property", corrected_name, "property_value"
    )
