"""Entry points for the data dictionary workflow."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from caseloom.operators.shape import ensure_parallelism
from caseloom.plans.dictionary import uses
from caseloom.plans.dictionary.records import (
    Extraction,
    property_catalog,
    publish_dictionary,
)
from caseloom.plans.dictionary.segments import assign_segments, summarize_segments
from caseloom.plans.extracts.files import Selection
from caseloom.plans.extracts.queries import open_extracts
from caseloom.session import materialize, removes_its_steps
from caseloom.sources.html_elements import (
    extract_document_elements,
    extract_html_elements,
    read_documents,
)
from caseloom.sources.store import Replace, Store
from caseloom.sources.tables import load


def _build_extraction(
    spark: SparkSession,
    data_dir: str,
    html_dir: str | None = None,
    resume: Mapping[int, int] | None = None,
) -> Extraction:
    if html_dir:
        elements = materialize(
            extract_document_elements(read_documents(spark, html_dir))
        )
    else:
        elements = load(spark, data_dir, "doc_elements")
    return Extraction.of(elements, load(spark, data_dir, "lookup_lists"), resume)


def document_element_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the HTML pages into horizontal rules, paragraphs and tables in document order."""
    return extract_html_elements(
        ensure_parallelism(load(spark, data_dir, "pages")), "page_id", "html"
    )


def dictionary_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the segments delimited by horizontal rules, each with its kind and parent heading."""
    return summarize_segments(
        assign_segments(load(spark, data_dir, "doc_elements"))
    ).drop("earlier_table_rows")


def dictionary_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the documents' property lines into corrected names and values."""
    return _build_extraction(spark, data_dir).properties


def dictionary_property_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dictionary's base and discovered properties with their usage counts."""
    return property_catalog(_build_extraction(spark, data_dir).properties)


@removes_its_steps
def data_dictionary(
    spark: SparkSession,
    data_dir: str,
    *,
    html_dir: str | None = None,
    resume: Mapping[int, int] | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the data dictionary, with one record per documented field, and the property catalog.

    Reads the HTML files under ``html_dir`` if given, otherwise the ``doc_elements`` table. ``resume`` maps document
    IDs to the segment at which to restart extraction; all other stored records are left unchanged.
    """
    return publish_dictionary(
        _build_extraction(spark, data_dir, html_dir, resume),
        Store.at(spark, output_dir),
    )


@removes_its_steps
def dictionary_wide_export(
    spark: SparkSession,
    data_dir: str,
    *,
    html_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the dictionary as a wide table, pivoting each discovered property into its own column."""
    extraction = _build_extraction(spark, data_dir, html_dir)
    store = Store.at(spark, output_dir)
    wide_dictionary = uses.pivot_extra_properties(
        extraction.records(), property_catalog(extraction.properties)
    )
    store.commit({"wide_dictionary": Replace(wide_dictionary)})
    return store.read("wide_dictionary")


def dictionary_extract_coverage(
    spark: SparkSession, data_dir: str, *, extract_dir: str | None = None
) -> DataFrame:
    """Compare the dictionary with the extracts to find undocumented fields, missing fields and type mismatches."""
    extracts = open_extracts(spark, data_dir, extract_dir, Selection())
    return uses.compute_extract_coverage(
        _build_extraction(spark, data_dir).records(), extracts
    )
