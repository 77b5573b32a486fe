"""Pivot the data dictionary to wide format and compare it with the columns delivered in extracts."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    col,
    collect_set,
    count,
    explode,
    lower,
    map_from_entries,
    sort_array,
    transform,
)

from caseloom.functions.columns import (
    null_to_empty_array,
    null_to_zero,
    make_unique_column_names,
)
from caseloom.functions.recode import map_codes, case_when
from caseloom.functions.text import blank_to_null
from caseloom.plans.dictionary.records import BASE_PROPERTIES, MISSING_API_NAME
from caseloom.plans.extracts.files import CONTACTS, INTERACTIONS, RESULTS, Extracts

# Maps each dictionary object to the root (file name prefix) of its extracts.
OBJECT_ROOTS = {
    "Interaction": INTERACTIONS.root,
    "Result": RESULTS.root,
    "Contact": CONTACTS.root,
}


def pivot_extra_properties(records: DataFrame, catalog: DataFrame) -> DataFrame:
    """Replace ``extra`` with one column per discovered property, in catalog order."""
    extra_properties = catalog.filter(col("column_no") > len(BASE_PROPERTIES)).select(
        "column_no", "property"
    )
    base_columns = records.drop("extra").columns
    extra_columns = make_unique_column_names(
        [name for _, name in sorted(extra_properties.collect())], taken=base_columns
    )
    with_map = records.withColumn("extra", map_from_entries("extra"))
    return with_map.select(
        *base_columns,
        *[col("extra")[name].alias(column) for name, column in extra_columns.items()],
    )


def compute_extract_coverage(records: DataFrame, extracts: Extracts) -> DataFrame:
    """Report whether each root and field is documented and delivered, along with its documented types."""
    keys = ["root", "field"]
    field_types = sort_array(collect_set(blank_to_null("field_type")))
    documented = (
        records.withColumns(
            {"root": map_codes("object_name", OBJECT_ROOTS), "field": lower("api_name")}
        )
        .filter(col("root").isNotNull() & ~col("field").isin("", MISSING_API_NAME))
        .groupBy(*keys)
        .agg(count("*").alias("record_count"), field_types.alias("types"))
    )
    header_names = array_remove(
        array_distinct(transform("header", lambda name: lower(name))), ""
    )
    delivered = (
        extracts.headers.select("root", explode(header_names).alias("field"))
        .groupBy(*keys)
        .count()
    )
    status_cases = [
        (col("record_count").isNull(), "undocumented"),
        (col("count").isNull(), "undelivered"),
    ]
    return documented.join(delivered, keys, "full").select(
        *keys,
        case_when(status_cases, "documented").alias("status"),
        null_to_zero("record_count").alias("record_count"),
        null_to_zero("count").alias("file_count"),
        null_to_empty_array("types").alias("field_types"),
    )
