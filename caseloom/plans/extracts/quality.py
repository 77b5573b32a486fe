"""Reconcile a feed's extracts with their source database table."""

import datetime as dt
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    col,
    collect_set,
    explode,
    greatest,
    lit,
    when,
)

from caseloom.functions.columns import quoted_col, null_to_zero
from caseloom.functions.recode import matching_condition_names, case_when
from caseloom.functions.text import is_populated
from caseloom.operators.completeness import (
    OVERALL,
    field_completeness,
    count_populated_map_fields,
    pivot_completeness_counts,
)
from caseloom.operators.shape import union_by_name
from caseloom.plans.extracts.files import MODIFIED_AT_COLUMN, Extracts, Feed, Selection
from caseloom.plans.extracts.snapshot import (
    expand_field_map,
    list_delivered_fields,
    build_snapshot,
    get_latest_records,
    map_snapshot_columns,
)
from caseloom.session import checkpoint, run_concurrently
from caseloom.sources.store import Replace, Store
from caseloom.sources.tables import create_local_df

_EXTRACT, _DATABASE = _SIDES = ("extract", "sql")
_MONTH_NAMES = (
    "jan",
    "feb",
    "mar",
    "apr",
    "may",
    "jun",
    "jul",
    "aug",
    "sep",
    "oct",
    "nov",
    "dec",
)


def _build_period_prefixes(months: Sequence[str]) -> dict[str, str]:
    """Map column prefixes to periods. ``yyyy-MM`` months use their names, plus the year if any names collide."""
    month_starts = [
        dt.date.fromisoformat(f"{month}-01") for month in dict.fromkeys(months)
    ]
    needs_year = len({day.month for day in month_starts}) < len(month_starts)
    prefixes = {
        _MONTH_NAMES[day.month - 1]
        + (f"_{day.year}" if needs_year else ""): f"{day:%Y-%m}"
        for day in month_starts
    }
    return {"overall": OVERALL} | prefixes


@dataclass(frozen=True)
class FieldCheck:
    """A field completeness check on a feed's deduplicated ``extracts``, its database ``table``, or both.

    Only rows modified on or after ``modified_start`` are counted. The key and modification time are always checked.
    If ``fields`` is None, all extract columns are checked, or all table columns if no extracts are given.
    """

    feed: Feed
    extracts: Extracts | None
    table: DataFrame | None
    modified_start: dt.date
    months: Sequence[str] = ()
    fields: Sequence[str] | None = None
    missing_tokens: Sequence[str] = ()

    def __post_init__(self):
        if self.extracts is None and self.table is None:
            raise ValueError(
                "nothing to check: give the extracts, the database table or both"
            )

    @cached_property
    def snapshot(self) -> DataFrame | None:
        """The latest extract row per record, with one column per checked field, or None if no extracts are given."""
        if self.extracts is None:
            return None
        return expand_field_map(
            self._folded, self._chosen or list_delivered_fields(self.extracts)
        )

    @cached_property
    def summary(self) -> DataFrame:
        """One row per field, with each source's counts overall and for each of ``months``."""
        pivoted = pivot_completeness_counts(
            self._counts, list(self._profiles), _build_period_prefixes(self.months)
        )
        field_counts = (
            self._checked.join(pivoted, "field", "left").fillna(0).orderBy("first_seen")
        )
        return field_counts.select(
            lit(self.feed.table).alias("table_name"), *pivoted.columns
        )

    @cached_property
    def by_period(self) -> DataFrame:
        """One row per named field and period, covering the overall total and each month with rows in either source."""
        # Collecting the periods into one array is safe because its size is bounded by the number of months.
        periods = self._counts.agg(
            array_union(collect_set("period"), array(lit(OVERALL)))
        ).scalar()
        named_fields = self._checked.filter("field != ''").withColumn(
            "periods", periods
        )
        field_periods = named_fields.select("field", explode("periods").alias("period"))
        extract_count, table_count = (
            null_to_zero(F.sum(when(col("side") == side, col("populated"))))
            for side in _SIDES
        )
        period_counts = field_periods.join(self._counts, ["field", "period"], "left")
        return period_counts.groupBy(
            lit(self.feed.table).alias("table_name"), "field", "period"
        ).agg(
            extract_count.alias("extract_populated"),
            table_count.alias("table_populated"),
            (extract_count - table_count).alias("variance"),
        )

    @property
    def _chosen(self) -> list[str] | None:
        return self.feed.with_key(self.fields)

    @property
    def _folded(self) -> DataFrame:
        return get_latest_records(self.extracts, self._chosen)

    @property
    def _checked(self) -> DataFrame:
        if self.fields is None and self.extracts is not None:
            return self.extracts.delivered_names()
        fields = list(enumerate(self._chosen or self.table.columns))
        return create_local_df(
            self._counts.sparkSession, fields, "first_seen INT, field STRING"
        )

    @cached_property
    def _profiles(self) -> dict[str, DataFrame]:
        profiles = {}
        common_args = (self.modified_start, self.missing_tokens)
        if self.extracts is not None:
            profiles[_EXTRACT] = count_populated_map_fields(
                self._folded, "fields", "modified_date", *common_args
            )
        if self.table is not None:
            profiles[_DATABASE] = field_completeness(
                self.table,
                self._chosen or self.table.columns,
                MODIFIED_AT_COLUMN,
                *common_args,
            )
        return profiles

    @cached_property
    def _counts(self) -> DataFrame:
        labeled_profiles = (
            profile.withColumn("side", lit(side))
            for side, profile in self._profiles.items()
        )
        return checkpoint(
            union_by_name(labeled_profiles).select(
                "side", "field", "period", "populated"
            )
        )


@dataclass(frozen=True)
class CatalogCheck:
    """Configuration for checking a ``feed`` against a catalog table.

    ``source`` defaults to the feed's own table, and ``fields`` defaults to all fields.
    """

    feed: Feed
    fields: Sequence[str] | None = None
    source: str | None = None


class CatalogReport(NamedTuple):
    """The stored ``snapshots`` keyed by table name, and the ``summary`` of populated counts."""

    snapshots: dict[str, DataFrame]
    summary: DataFrame


def check_catalog_tables(
    checks: Sequence[CatalogCheck],
    load_extracts: Callable[[Selection], Extracts],
    file_start: dt.date,
    modified_start: dt.date,
    store: Store,
) -> CatalogReport:
    """Write each table's extract snapshot to ``snapshots/<table>`` and the per-period ``field_summary`` as CSV."""

    def run_check(check: CatalogCheck) -> tuple[DataFrame, DataFrame]:
        extracts = load_extracts(Selection.to_fold(check.feed, start=file_start))
        table = store.spark.table(check.source or check.feed.table)
        field_check = FieldCheck(
            check.feed, extracts, table, modified_start, fields=check.fields
        )
        return field_check.snapshot, field_check.by_period

    snapshots, summaries = zip(
        *run_concurrently(store.spark, *[partial(run_check, check) for check in checks])
    )
    summary = checkpoint(union_by_name(summaries))
    snapshot_names = {
        check.feed.table: f"snapshots/{check.feed.table}" for check in checks
    }
    changes = dict(zip(snapshot_names.values(), map(Replace, snapshots), strict=True))
    store.commit(changes | {"field_summary": Replace(summary, file_format="csv")})
    return CatalogReport(
        {table: store.read(name) for table, name in snapshot_names.items()}, summary
    )


def reconcile_records(
    feed: Feed,
    extracts: Extracts,
    table: DataFrame,
    fields: Sequence[str],
    modified_start: dt.date,
) -> DataFrame:
    """Return records that are missing from the extracts or the table, or whose ``fields`` differ between the two.

    Only records modified on or after ``modified_start`` in either source are compared.
    Null, empty and space-only values are treated as equal.
    """

    def normalize_values(columns: Iterable[str]) -> Column:
        string_cols = [quoted_col(name).cast("string") for name in columns]
        return array(*[when(is_populated(value), value) for value in string_cols])

    extract_df = build_snapshot(extracts, fields).select(
        "record_id",
        "file_date",
        "modified_date",
        normalize_values(map_snapshot_columns(fields).values()).alias("delivered"),
    )
    database_df = table.select(
        col(feed.key).alias("record_id"),
        col(MODIFIED_AT_COLUMN).cast("date").alias("stored_date"),
        normalize_values(fields).alias("stored"),
    ).distinct()
    in_scope = greatest("modified_date", "stored_date") >= modified_start
    joined = extract_df.join(database_df, "record_id", "full").filter(in_scope)

    left, right = col("delivered"), col("stored")
    status = case_when(
        [
            (right.isNull(), "extract_only"),
            (left.isNull(), "database_only"),
            (left != right, "different"),
        ]
    )
    mismatch_conditions = {
        name: (left != right) & ~left[index].eqNullSafe(right[index])
        for index, name in enumerate(fields)
    }
    return joined.filter(status.isNotNull()).select(
        col("record_id").alias(feed.key),
        status.alias("status"),
        matching_condition_names(mismatch_conditions).alias("differing_fields"),
        "file_date",
    )
