"""Identify response files in the inbox, parse their dates and map their headers to columns."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    lit,
    lower,
    regexp_extract,
    substr,
    substring,
    trim,
    when,
)

from caseloom.functions.dates import month_day_year
from caseloom.functions.recode import case_when
from caseloom.operators.ordered import with_running_values
from caseloom.sources.mixed_files import filter_header_rows, scan_tables

# Response files are named "<prefix> <M-d-yyyy>.<anything>" (case-insensitive).
FILE_PREFIX = "aftercare sms"
# Header names the vendor has used for each column, in order of preference.
HEADER_ALIASES = {
    "result": ("contact result", "call result"),
    "contact_date": ("contact date", "called time"),
    "source_id": ("sales force id", "patient id/appt. id"),
    "response": ("response",),
    "invalid_response": ("invalid response",),
}


def filter_response_files(files: DataFrame, prefix: str = FILE_PREFIX) -> DataFrame:
    """Keep files whose ``file_name`` starts with ``prefix`` and add ``filename_date`` (null if missing or invalid)."""
    date_text = regexp_extract(
        substr("file_name", lit(len(prefix) + 1)), r"\A[^.]([^.]*)\.", 1
    )
    matching_files = files.filter(
        lower(substring("file_name", 1, len(prefix))) == prefix.lower()
    )
    return matching_files.withColumn("filename_date", month_day_year(trim(date_text)))


def build_manifest(files: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return each response file's ``status`` against the ledger of loaded files, with a ``load_order`` for new ones."""
    loaded_files = (
        ledger.select("file_name").distinct().withColumn("is_loaded", lit(True))
    )
    status = case_when(
        [(col("filename_date").isNull(), "bad_name"), (col("is_loaded"), "loaded")],
        "new",
    )
    manifest = filter_response_files(files).join(loaded_files, "file_name", "left")
    manifest = manifest.select(
        "file_name", "filename_date", "size_bytes", status.alias("status")
    )
    is_new = col("status") == "new"
    numbered = with_running_values(
        manifest,
        [],
        ["filename_date", "file_name"],
        totals={"load_order": is_new.cast("int")},
    )
    return numbered.withColumn("load_order", when(is_new, col("load_order")))


def resolve_header_bindings(files: DataFrame) -> DataFrame:
    """Return each file's detected format and the header matched for each column that has multiple aliases."""
    return filter_header_rows(scan_tables(files, HEADER_ALIASES)).select(
        "file_name",
        "file_format",
        col("error").isNull().alias("readable"),
        col("result").alias("result_header"),
        col("contact_date").alias("date_header"),
        col("source_id").alias("id_header"),
        "complete",
    )
