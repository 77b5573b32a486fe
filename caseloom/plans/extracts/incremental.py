"""Incrementally upsert daily deltas into stored snapshots. Cost scales with the deltas, not the full history."""

from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    lag,
    lit,
    map_entries,
    map_filter,
    map_from_arrays,
    sort_array,
)

from caseloom.functions.columns import quoted, string_array_literal
from caseloom.operators.joins import count_by, overlay_counts
from caseloom.operators.keyed import latest_per_key
from caseloom.operators.shape import union_by_name
from caseloom.plans.extracts.files import DELIVERY_ORDER, Extracts, Selection
from caseloom.plans.extracts.snapshot import get_field_columns, map_snapshot_columns
from caseloom.session import checkpoint, materialize
from caseloom.sources.store import Append, Merge, Store

_DAILY_KEY = ["root", "file_date"]
_CHANGE_TYPES = ("inserted", "updated", "unchanged")
_APPLIED_SCHEMA = (
    "root STRING, file_date DATE, inserted BIGINT, updated BIGINT, unchanged BIGINT"
)


def _read_stored_versions(store: Store, root: str, deltas: DataFrame) -> DataFrame:
    """Read the stored rows whose keys appear in ``deltas``, with their non-null ``fields`` as a map."""
    columns = map_snapshot_columns(store.note("fields")[root])
    field_map = map_from_arrays(
        string_array_literal(columns),
        array(*map(quoted, columns.values())).cast("array<string>"),
    )
    return store.read(
        root, only=deltas.filter(col("root") == root).select("record_id")
    ).select(
        lit(root).alias("root"),
        "record_id",
        *DELIVERY_ORDER,
        map_filter(field_map, lambda _, value: value.isNotNull()).alias("fields"),
        lit(True).alias("is_stored"),
    )


def _count_daily_changes(
    deltas: DataFrame, stored_versions: Sequence[DataFrame]
) -> DataFrame:
    """Count inserted, updated and unchanged records per root and date, comparing each delta with its prior version."""
    # A record has at most one delta per day, which bounds each window partition by the number of days.
    ordered_window = Window.partitionBy("root", "record_id").orderBy(*DELIVERY_ORDER)
    unbounded_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    versions = union_by_name(
        [deltas.withColumn("is_stored", lit(False)), *stored_versions]
    )
    versions = versions.withColumn(
        "values", sort_array(map_entries("fields"))
    ).withColumns(
        {
            "before": lag("values").over(ordered_window),
            "is_overtaken": bool_or("is_stored").over(unbounded_window)
            & ~bool_or("is_stored").over(ordered_window),
        }
    )
    is_insert = ~col("is_overtaken") & col("before").isNull()
    is_update = ~col("is_overtaken") & ~is_insert & (col("before") != col("values"))
    change_conditions = dict(
        zip(_CHANGE_TYPES, [is_insert, is_update, ~is_insert & ~is_update])
    )
    return count_by(versions.filter(~col("is_stored")), _DAILY_KEY, change_conditions)


def merge_new_files(
    load_extracts: Callable[[Selection], Extracts], selection: Selection, store: Store
) -> None:
    """Upsert the selected files that have not yet been applied into each root's snapshot table in ``store``.

    Table schemas evolve as new columns appear. A late-arriving file is applied even if other files for its date
    already were, but never overwrites a newer version. Snapshots, ``applied_files`` and ``applied_dates`` are
    written in a single commit.
    """
    extracts = load_extracts(
        replace(selection, skip=store.read("applied_files", "file_path STRING"))
    )
    new_files = checkpoint(extracts.paths)
    if new_files.isEmpty():
        return
    known_fields = store.note("fields", {})
    delivered_fields = extracts.column_names()
    fields = known_fields | {
        root: list(dict.fromkeys([*known_fields.get(root, []), *names]))
        for root, names in delivered_fields.items()
    }
    deltas = materialize(
        latest_per_key(extracts.by_name(), [*_DAILY_KEY, "record_id"], DELIVERY_ORDER)
    )

    def build_upsert(root: str) -> Merge:
        latest_records = latest_per_key(
            deltas.filter(col("root") == root), ["record_id"], DELIVERY_ORDER
        )
        rows = latest_records.select(
            "record_id", *DELIVERY_ORDER, *get_field_columns(fields[root])
        )
        return Merge(rows, ["record_id"], DELIVERY_ORDER)

    stored_versions = [
        _read_stored_versions(store, root, deltas)
        for root in delivered_fields
        if root in store
    ]
    daily_counts = overlay_counts(
        new_files.select(*_DAILY_KEY).distinct(),
        _count_daily_changes(deltas, stored_versions),
        _DAILY_KEY,
    )
    progress_updates = {
        "applied_files": Append(new_files),
        "applied_dates": Append(daily_counts),
    }
    store.commit(
        {root: build_upsert(root) for root in delivered_fields} | progress_updates,
        {"fields": fields},
    )


def get_merge_history(store: Store) -> DataFrame:
    """Return the change counts and resulting snapshot row count for each root and applied date."""
    totals = [F.sum(change_type).alias(change_type) for change_type in _CHANGE_TYPES]
    daily_counts = (
        store.read("applied_dates", _APPLIED_SCHEMA).groupBy(*_DAILY_KEY).agg(*totals)
    )
    return daily_counts.withColumn(
        "snapshot_rows",
        F.sum("inserted").over(Window.partitionBy("root").orderBy("file_date")),
    )
