"""Read manually maintained lookup lists from CSV files or workbooks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from caseloom.session import materialize
from caseloom.sources.folders import scan_folder
from caseloom.sources.mixed_files import HEADER_ROW, filter_header_rows, scan_tables


def read_lookup_list(
    spark: SparkSession, path: str, list_name: str, key_header: str, value_header: str
) -> DataFrame:
    """Read a file's key and value columns as ``lookup_lists`` rows, sequenced in file order. Codes remain strings."""
    column_headers = {
        "entry_key": [key_header.lower()],
        "entry_value": [value_header.lower()],
    }
    scan_df = scan_tables(scan_folder(spark, path).select("file_bytes"), column_headers)
    if [header.complete for header in filter_header_rows(scan_df).take(2)] != [True]:
        raise ValueError(
            f"{path} is not one readable file with the columns {key_header!r} and {value_header!r}"
        )
    return to_lookup_rows(scan_df, list_name)


def to_lookup_rows(scan_df: DataFrame, list_name: str) -> DataFrame:
    """Convert a single-file scan with ``entry_key`` and ``entry_value`` columns to the ``lookup_lists`` schema."""
    entries = scan_df.filter(col("row_no") > HEADER_ROW)
    return entries.select(
        col("row_no").alias("seq"),
        lit(list_name).alias("list_name"),
        "entry_key",
        "entry_value",
    )


def override_list_from_file(
    lookup_lists: DataFrame, list_name: str, path: str | None, headers: Sequence[str]
) -> DataFrame:
    """Replace the list ``list_name`` with the contents of the file at ``path``, if a path is given.

    ``headers`` names the file's key and value columns.
    """
    if not path:
        return lookup_lists
    other_lists = lookup_lists.filter(col("list_name") != list_name)
    return other_lists.unionByName(
        materialize(
            read_lookup_list(lookup_lists.sparkSession, path, list_name, *headers)
        )
    )
