"""Clean SMS response rows and ingest each file exactly once."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    count,
    count_if,
    lit,
    lower,
    replace,
    when,
)

from caseloom.functions.columns import ColumnOrName
from caseloom.functions.recode import matching_condition_names, map_codes, case_when
from caseloom.functions.text import fill_missing
from caseloom.operators.joins import salted_join
from caseloom.plans.identity.crosswalk import get_current_matches
from caseloom.plans.sms.inbox import HEADER_ALIASES, filter_response_files
from caseloom.session import materialize
from caseloom.sources.folders import estimate_read_tasks
from caseloom.sources.mixed_files import HEADER_ROW, scan_tables
from caseloom.sources.store import Append, Merge, Replace, Store
from caseloom.sources.tables import create_empty_df

# Registry codes for yes, no and missing replies.
YES, NO, NOT_GIVEN = "1", "2", "NA"
REPLY_CODES = {"yes": YES, "y": YES, "no": NO, "n": NO}
RESPONSE_COLUMNS = (
    "file_name",
    "filename_date",
    "contact_date",
    "person_id",
    "q_1a",
    "invalid_response",
)
RESPONSES_SCHEMA = """
    file_name STRING, filename_date DATE, contact_date STRING, person_id STRING, q_1a STRING, invalid_response STRING"""
_ROW_OUTCOMES = ("dropped_result", "dropped_date", "dropped_unmatched", "loaded_rows")


def reply_code(reply: ColumnOrName) -> Column:
    """Map yes, no and null replies to registry codes. Other text is returned lowercased with spaces removed."""
    normalized = lower(replace(reply, lit(" ")))
    return map_codes(normalized, REPLY_CODES, coalesce(normalized, lit(NOT_GIVEN)))


def classify_rows(files: DataFrame, person_matches: DataFrame) -> DataFrame:
    """Parse the files that have a valid ``filename_date`` and label each row with its load outcome (``fate``).

    ``files`` is the output of ``filter_response_files``. The outcome is null for header rows and for all rows of a
    file that is missing a required column.
    """
    scan = materialize(
        scan_tables(files.filter(col("filename_date").isNotNull()), HEADER_ALIASES)
    )
    outcome_rules = [
        ((col("row_no") == HEADER_ROW) | ~col("complete"), None),
        (col("result").isNull() | (col("result") == "Duplicate"), "dropped_result"),
        (col("contact_date").isNull(), "dropped_date"),
        (col("person_id").isNull(), "dropped_unmatched"),
    ]
    joined = salted_join(
        scan,
        get_current_matches(person_matches),
        ["source_id"],
        ["file_name", "row_no"],
        "left",
    )
    return joined.withColumn("fate", case_when(outcome_rules, "loaded_rows"))


def get_loadable_responses(classified_rows: DataFrame) -> DataFrame:
    """Return the loadable rows with replies mapped to registry codes, retaining ``source_id`` and ``row_no``."""
    return (
        classified_rows.filter(col("fate") == "loaded_rows")
        .withColumns(
            {
                "q_1a": reply_code("response"),
                "invalid_response": fill_missing("invalid_response", NOT_GIVEN),
            }
        )
        .select(*RESPONSE_COLUMNS, "source_id", "row_no")
    )


def build_load_audit(files: DataFrame, classified_rows: DataFrame) -> DataFrame:
    """Return each response file's load ``status``, its ``reason`` if rejected, and its row counts by outcome."""
    missing_conditions = {
        aliases[0]: col(column).isNull() for column, aliases in HEADER_ALIASES.items()
    }
    missing_headers = array_join(matching_condition_names(missing_conditions), ", ")
    file_stats = classified_rows.groupBy("file_name").agg(
        F.max("error").alias("error"),
        F.max(
            when((col("row_no") == HEADER_ROW) & ~col("complete"), missing_headers)
        ).alias("unbound"),
        count("fate").alias("data_rows"),
        *[count_if(col("fate") == outcome).alias(outcome) for outcome in _ROW_OUTCOMES],
    )
    rejection_rules = [
        (col("filename_date").isNull(), "bad_name", lit("the name holds no real date")),
        (col("error").isNotNull(), "unreadable", col("error")),
        (
            col("unbound").isNotNull(),
            "missing_column",
            concat(lit("no column for: "), "unbound"),
        ),
    ]
    audit = (
        files.select("file_name", "filename_date")
        .join(file_stats, "file_name", "left")
        .fillna(0)
    )
    return audit.select(
        "file_name",
        case_when(
            [(condition, status) for condition, status, _ in rejection_rules], "loaded"
        ).alias("status"),
        case_when(
            [(condition, reason) for condition, _, reason in rejection_rules]
        ).alias("reason"),
        "data_rows",
        *_ROW_OUTCOMES,
    )


def ingest(listing: DataFrame, person_matches: DataFrame, store: Store) -> None:
    """Incrementally load response files from an inbox listing, reading only those not yet in the ``ledger``.

    The ``responses`` table, the ``last_run`` CSV copy of the batch and the ledger are committed atomically, so a file
    is never partially loaded. Rejected files are listed in the ``set_aside`` quarantine table until a corrected copy
    is loaded.
    """
    files = filter_response_files(
        listing.select(col("file_path").alias("file_name"), "location", "size_bytes")
    )
    new_files = materialize(store.unseen(files, "ledger", ["file_name"]))
    num_partitions = estimate_read_tasks(new_files)
    if not num_partitions:
        store.commit(
            {
                "last_run": Replace(
                    create_empty_df(store.spark, RESPONSES_SCHEMA), file_format="csv"
                )
            }
        )
        return
    classified_rows = materialize(
        classify_rows(
            new_files.drop("size_bytes").repartition(num_partitions), person_matches
        )
    )
    audit = materialize(build_load_audit(new_files, classified_rows))
    responses = get_loadable_responses(classified_rows).select(*RESPONSE_COLUMNS)
    is_loaded = col("status") == "loaded"
    rejected_files = audit.filter(~is_loaded).select("file_name", "status", "reason")
    store.commit(
        {
            "responses": Append(responses),
            "last_run": Replace(responses, file_format="csv"),
            "ledger": Append(audit.filter(is_loaded).drop("status", "reason")),
            "set_aside": Merge(rejected_files, ["file_name"], also_remove=new_files),
        }
    )
