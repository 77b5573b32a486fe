"""Build one record per documented field and a catalog of the properties used in the documents."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    get,
    lit,
    max_by,
    posexplode,
    sort_array,
    struct,
    when,
)

from caseloom.functions.columns import null_to_empty_array
from caseloom.functions.recode import map_codes
from caseloom.operators.joins import skew_join
from caseloom.operators.ordered import with_running_values
from caseloom.operators.shape import union_by_name
from caseloom.plans.dictionary.segments import (
    SEGMENT_KEY,
    assign_segments,
    parse_property_lines,
    summarize_segments,
    get_table_body,
)
from caseloom.session import materialize, short_lived_steps
from caseloom.sources.html_elements import extract_document_elements
from caseloom.sources.store import Merge, Replace, Store
from caseloom.sources.tables import create_local_df

# Properties present in every dictionary, in column order, mapped to their output column names.
BASE_PROPERTIES = {
    "Heading": "heading",
    "API Name": "api_name",
    "Field Name": "field_name",
    "Field Type": "field_type",
    "Object": "object_name",
    "Notes": "notes",
}
# Column names for the leading cells of a table row, and the placeholder for a text segment with no API name.
TABLE_COLUMNS = ("object_name", "field_name", "api_name", "field_type")
MISSING_API_NAME = "."


def _is_in_resume_range(resume: Mapping[int, int]) -> Column:
    return col("doc_id").isin(list(resume)) & (
        col("segment") >= map_codes("doc_id", resume)
    )


@dataclass(frozen=True)
class Extraction:
    """Parsed documents: segment-tagged elements (``located``), ``segments`` and ``properties``."""

    located: DataFrame
    segments: DataFrame
    properties: DataFrame
    resume: Mapping[int, int] | None

    @classmethod
    def of(
        cls,
        elements: DataFrame,
        lookup_lists: DataFrame,
        resume: Mapping[int, int] | None = None,
    ) -> "Extraction":
        """Extract all documents, or only those in ``resume``, each starting at its given segment.

        A resumed document is still scanned from the beginning so that segment numbers and headings are correct.
        """
        if resume is None:
            segmented_elements = assign_segments(elements)
        else:
            segmented_elements = assign_segments(
                elements.filter(col("doc_id").isin(list(resume)))
            )
            segmented_elements = segmented_elements.filter(_is_in_resume_range(resume))
        segmented_elements = materialize(segmented_elements)
        segments = materialize(summarize_segments(segmented_elements))
        return cls(
            segmented_elements,
            segments,
            materialize(
                parse_property_lines(segmented_elements, segments, lookup_lists)
            ),
            resume,
        )

    def records(self) -> DataFrame:
        """Return one record per text segment and per table row. Non-base properties are collected in ``extra``."""
        all_records = union_by_name([self._text_records(), self._table_records()])
        return all_records.select(
            *SEGMENT_KEY,
            "row_no",
            *BASE_PROPERTIES.values(),
            null_to_empty_array("extra").alias("extra"),
        )

    def _text_records(self) -> DataFrame:
        name = col("property")
        value = col("property_value")
        last_values = self.properties.groupBy(*SEGMENT_KEY, "property").agg(
            max_by(value, "pos").alias("property_value")
        )
        pivot_columns = {
            title: column
            for title, column in BASE_PROPERTIES.items()
            if column != "heading"
        }
        pivoted_properties = last_values.groupBy(*SEGMENT_KEY).agg(
            *[
                F.max(when(name == title, value)).alias(column)
                for title, column in pivot_columns.items()
            ],
            sort_array(
                collect_list(when(~name.isin(*BASE_PROPERTIES), struct(name, value)))
            ).alias("extra"),
        )
        text_segments = self.segments.filter(col("kind") == "text").join(
            pivoted_properties, SEGMENT_KEY, "left"
        )
        return text_segments.withColumns(
            {"row_no": lit(1), "api_name": coalesce("api_name", lit(MISSING_API_NAME))}
        )

    def _table_records(self) -> DataFrame:
        tables = self.located.filter(col("kind") == "table").select(
            *SEGMENT_KEY, "table_rows", get_table_body().alias("body")
        )
        row_offset = col("table_rows") - array_size("body") - col("earlier_table_rows")
        rows = skew_join(
            tables, self.segments.filter(col("kind") == "table"), SEGMENT_KEY
        ).select(
            *SEGMENT_KEY,
            "heading",
            row_offset.alias("rows_before"),
            posexplode("body").alias("pos", "row"),
        )
        return rows.select(
            *SEGMENT_KEY,
            (col("rows_before") + col("pos") + 1).cast("int").alias("row_no"),
            "heading",
            *[
                get("row", index).alias(column)
                for index, column in enumerate(TABLE_COLUMNS)
            ],
            lit("").alias("notes"),
        )


def property_catalog(properties: DataFrame) -> DataFrame:
    """List the dictionary's columns with usage counts: base properties first, then the rest by first occurrence."""
    base_rows = [
        (name, position) for position, name in enumerate(BASE_PROPERTIES, start=1)
    ]
    base_properties = create_local_df(
        properties.sparkSession, base_rows, "property STRING, base_no BIGINT"
    )
    usage_stats = materialize(
        union_by_name([properties.select("property", "doc_id", "pos"), base_properties])
        .groupBy("property")
        .agg(
            F.max("base_no").alias("base_no"),
            F.min(struct("doc_id", "pos")).alias("first_use"),
            count("pos").alias("line_count"),
            count_distinct("doc_id").alias("doc_count"),
        )
    )
    is_discovered = col("base_no").isNull().cast("int")
    ranked = with_running_values(
        usage_stats, [], ["first_use", "property"], totals={"discovered": is_discovered}
    )
    column_no = coalesce("base_no", col("discovered") + len(BASE_PROPERTIES))
    return ranked.select(
        "property", column_no.alias("column_no"), "line_count", "doc_count"
    )


def publish_dictionary(extraction: Extraction, store: Store) -> DataFrame:
    """Write the extracted records, rebuild the property catalog and return the dictionary.

    A full extraction overwrites everything. A resumed extraction replaces all stored rows from each document's start
    segment onward, deleting segments that no longer exist in the document.
    """
    records = extraction.records()
    property_uses = extraction.properties.select(*SEGMENT_KEY, "pos", "property")
    changes = {"dictionary": Replace(records), "property_uses": Replace(property_uses)}
    if extraction.resume is not None and "dictionary" in store:
        stale_records = store.read("dictionary").filter(
            _is_in_resume_range(extraction.resume)
        )
        changes = {
            name: Merge(change.rows, SEGMENT_KEY, also_remove=stale_records)
            for name, change in changes.items()
        }
        property_uses = store.after("property_uses", changes["property_uses"])
    store.commit(
        changes | {"property_catalog": Replace(property_catalog(property_uses))}
    )
    return store.read("dictionary")


def build_dictionary_from_html(
    documents: DataFrame, lookup_lists: DataFrame, store: Store
) -> DataFrame:
    """Write and return the dictionary for ``(doc_id, html)`` rows, treating large standalone text as a heading."""
    with short_lived_steps(store.spark):
        return publish_dictionary(
            Extraction.of(
                materialize(extract_document_elements(documents)), lookup_lists
            ),
            store,
        )
