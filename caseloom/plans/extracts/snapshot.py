"""Build snapshots by deduplicating extracts to the latest row per record."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, map_filter

from caseloom.functions.columns import make_unique_column_names
from caseloom.functions.dates import parse_date_prefix
from caseloom.operators.keyed import latest_per_key
from caseloom.plans.extracts.files import DELIVERY_ORDER, MODIFIED_AT_COLUMN, Extracts
from caseloom.sources.store import RESERVED_COLUMNS, Replace, Store

# Metadata stored on each snapshot row alongside the delivered fields.
METADATA_COLUMNS = ("record_id", *DELIVERY_ORDER, "modified_date")


def map_snapshot_columns(fields: Sequence[str]) -> dict[str, str]:
    """Map each field to its snapshot column name, renaming only empty or conflicting names."""
    return make_unique_column_names(
        fields, taken=[*METADATA_COLUMNS, *RESERVED_COLUMNS]
    )


def get_field_columns(fields: Sequence[str]) -> list[Column]:
    """Return one column expression per field, extracted from the ``fields`` map column."""
    return [
        col("fields")[name].alias(column)
        for name, column in map_snapshot_columns(fields).items()
    ]


def get_delivered_rows(
    extracts: Extracts, fields: Sequence[str], missing_tokens: Sequence[str] = ()
) -> DataFrame:
    """Return all accepted lines without deduplication, with a string column per field and ``missing_tokens`` as null."""
    populated_fields = map_filter(
        "fields", lambda _, value: ~value.isin(*missing_tokens)
    )
    return (
        extracts.by_name(fields)
        .withColumn("fields", populated_fields)
        .select(*DELIVERY_ORDER, *get_field_columns(fields))
    )


def get_latest_records(
    extracts: Extracts, fields: Sequence[str] | None = None
) -> DataFrame:
    """Return the latest row per record of one feed, with ``fields`` (default: all) in a map column.

    The last delivered line replaces the entire record, even if it has an older modification time or more nulls.
    """
    lines_df = extracts.by_name(
        None if fields is None else [MODIFIED_AT_COLUMN, *fields]
    ).drop("root")
    latest_df = latest_per_key(lines_df, ["record_id"], DELIVERY_ORDER)
    return latest_df.withColumn(
        "modified_date", parse_date_prefix(col("fields")[MODIFIED_AT_COLUMN])
    )


def expand_field_map(snapshot_df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Replace a snapshot's map column with a string column for each of ``fields``."""
    return snapshot_df.select(*METADATA_COLUMNS, *get_field_columns(fields))


def build_snapshot(extracts: Extracts, fields: Sequence[str]) -> DataFrame:
    """Build one feed's snapshot with a string column per field."""
    return expand_field_map(get_latest_records(extracts, fields), fields)


def list_delivered_fields(
    extracts: Extracts, leading_fields: Sequence[str] = ()
) -> list[str]:
    """List every column found in one feed's files, starting with those in ``leading_fields``."""
    (column_names,) = extracts.column_names().values()
    return list(
        dict.fromkeys(
            [*(name for name in leading_fields if name in column_names), *column_names]
        )
    )


def publish_snapshot(
    extracts: Extracts,
    store: Store,
    fields: Sequence[str] | None = None,
    leading_fields: Sequence[str] = (),
    extra_rejected_df: DataFrame | None = None,
) -> DataFrame:
    """Write one feed's ``snapshot`` table with ``fields`` (default: all delivered), and its ``quarantine`` table."""
    rejected_df = (
        extracts.rejected()
        if extra_rejected_df is None
        else extracts.rejected().unionByName(extra_rejected_df)
    )
    snapshot_df = expand_field_map(
        get_latest_records(extracts, fields),
        fields or list_delivered_fields(extracts, leading_fields),
    )
    store.commit({"snapshot": Replace(snapshot_df), "quarantine": Replace(rejected_df)})
    return store.read("snapshot")
