"""A job's output store, with atomic commits across multiple tables.

A commit writes each table's new rows to a new folder, ``<table>/commit=<id>``, and then publishes a small
manifest listing the folders that make up every table. A run that fails before this point publishes nothing, so
readers still see the previous state and the job can safely be rerun. Nothing is overwritten or deleted;
folders that ``Store.folders`` no longer lists may be expired by the storage system's retention policy.

A store supports only one writer at a time.
"""

import json
import uuid
from collections.abc import Mapping, Sequence
from contextlib import nullcontext
from dataclasses import dataclass
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from caseloom.operators.joins import hint_shuffle_join, skew_join
from caseloom.operators.keyed import latest_per_key
from caseloom.operators.shape import union_by_name
from caseloom.session import run_concurrently, temporary_setting, new_work_folder
from caseloom.sources.folders import exists, write_text_atomically, read_text
from caseloom.sources.tables import create_empty_df

# Standard CSV that round-trips text exactly: doubled quotes, quoted line breaks and no trimming.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Compact a merged table once it has this many commit folders, to keep reads cheap.
MAX_MERGE_FOLDERS = 16
# Reads filtered by more keys than this use a shuffle join, since a broadcast first collects the keys on the driver.
MAX_BROADCAST_KEYS = 10_000
_MIN_PARTITION_SIZE_KEY = "spark.sql.adaptive.coalescePartitions.minPartitionSize"
_COMMIT, _REMOVED = RESERVED_COLUMNS = ("commit", "_removed")


@dataclass(frozen=True)
class Append:
    """Append ``rows`` to a table. Partition folders for ``partition_by`` are created as needed."""

    rows: DataFrame
    partition_by: Sequence[str] = ()
    file_format: str = "parquet"


@dataclass(frozen=True)
class Replace:
    """Replace the table's contents with ``rows``."""

    rows: DataFrame
    partition_by: Sequence[str] = ()
    file_format: str = "parquet"


@dataclass(frozen=True)
class Merge:
    """Upsert ``rows``, replacing all stored rows with the same ``keys``. Only the delta is written.

    Stored rows whose keys are in ``also_remove`` are deleted, even if ``rows`` has no replacement for them. If
    ``order_by`` is set, each key instead keeps the single row that sorts highest across all commits.
    """

    rows: DataFrame
    keys: Sequence[str]
    order_by: Sequence[str] = ()
    also_remove: DataFrame | None = None
    partition_by: Sequence[str] = ()
    file_format: str = "parquet"


Change = Append | Replace | Merge


class Store:
    """The tables under ``root`` as of the latest commit. ``stamp`` is metadata to record with every commit."""

    def __init__(
        self, spark: SparkSession, root: str, stamp: Mapping[str, Any] | None = None
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self._stamp = dict(stamp or {})
        self._state = {"version": 0, "tables": {}, "notes": {}}
        if version := self._last_version():
            self._state = json.loads(read_text(spark, self._commit_file(version)))

    @classmethod
    def at(cls, spark: SparkSession, output_dir: str | None) -> "Store":
        """Open the store in ``output_dir``, or create one in the shared work folder if no path is given."""
        return cls(spark, output_dir or new_work_folder(spark, "output"))

    def __contains__(self, table: str) -> bool:
        return table in self._state["tables"]

    @property
    def is_new(self) -> bool:
        """True until the first commit."""
        return self._state["version"] == 0

    def note(self, name: str, default: Any = None) -> Any:
        """Return a metadata value that was committed with the tables."""
        return self._state["notes"].get(name, default)

    def folders(self, table: str) -> list[str]:
        """Return the table's commit folders, oldest first. For a merged table, they also contain superseded rows."""
        return [
            f"{self.root}/{table}/{_COMMIT}={commit_id}"
            for commit_id in self._state["tables"][table]["commits"]
        ]

    def read(
        self,
        table: str,
        empty_schema: StructType | str | None = None,
        only: DataFrame | None = None,
    ) -> DataFrame:
        """Read a table's current rows, or return an empty DataFrame with ``empty_schema`` before its first commit.

        ``only`` contains the key values to read. This filter is applied first, so that a small batch does not
        shuffle the table's full history.
        """
        if table not in self:
            if empty_schema is None:
                raise KeyError(f"{self.root} has no table {table!r}")
            return create_empty_df(self.spark, empty_schema)
        metadata = self._state["tables"][table]
        df = self.spark.read.load(
            self.folders(table),
            metadata["format"],
            StructType.fromJson(metadata["schema"]).add(_COMMIT, "string"),
            basePath=f"{self.root}/{table}",
            **_get_format_options(metadata["format"]),
        )
        keys = metadata["keys"]
        if only is not None:
            if keys and not set(only.columns) <= set(keys):
                raise ValueError(
                    f"{table} is merged by {keys} and can be narrowed only by those columns"
                )
            filter_keys = only.distinct()
            use_shuffle = filter_keys.count() > MAX_BROADCAST_KEYS
            df = skew_join(
                df,
                hint_shuffle_join(filter_keys) if use_shuffle else filter_keys,
                only.columns,
                "left_semi",
            )
        if keys and len(metadata["commits"]) > 1:
            if metadata["order_by"]:
                df = latest_per_key(df, keys, metadata["order_by"])
            else:
                latest_commits = df.groupBy(*keys).agg(F.max(_COMMIT).alias(_COMMIT))
                df = skew_join(df, latest_commits, [*keys, _COMMIT], "left_semi")
        if _REMOVED in df.columns:
            df = df.filter(col(_REMOVED).isNull())
        return df.drop(_COMMIT, _REMOVED)

    def unseen(self, df: DataFrame, table: str, keys: Sequence[str]) -> DataFrame:
        """Return the rows of ``df`` whose ``keys`` are not yet in the table."""
        if table not in self:
            return df
        return skew_join(
            df, self.read(table, only=df.select(*keys)).select(*keys), keys, "left_anti"
        )

    def after(
        self, table: str, change: Append | Merge, only: DataFrame | None = None
    ) -> DataFrame:
        """Preview the table with ``change`` applied, without committing it. ``only`` filters the stored rows."""
        if table not in self:
            return change.rows
        stored_df = self.read(table, only=only)
        if isinstance(change, Append):
            return union_by_name([stored_df, change.rows])
        if change.order_by:
            return latest_per_key(
                union_by_name([stored_df, change.rows]), change.keys, change.order_by
            )
        changed_keys = change.rows.select(*change.keys)
        if change.also_remove is not None:
            changed_keys = changed_keys.union(change.also_remove.select(*change.keys))
        return union_by_name(
            [
                skew_join(stored_df, changed_keys.distinct(), change.keys, "left_anti"),
                change.rows,
            ]
        )

    def commit(
        self, changes: Mapping[str, Change], notes: Mapping[str, Any] | None = None
    ) -> None:
        """Atomically apply ``changes`` to their tables and record ``notes`` as commit metadata."""
        version = self._state["version"] + 1
        commit_id = f"{version:08d}-{uuid.uuid4().hex[:8]}"
        writes = [
            partial(self._write, table, change, commit_id)
            for table, change in changes.items()
        ]
        # File creation dominates the cost of writing a small partitioned table, so use many tasks even for little data.
        is_partitioned = any(change.partition_by for change in changes.values())
        with (
            temporary_setting(self.spark, _MIN_PARTITION_SIZE_KEY, "1k")
            if is_partitioned
            else nullcontext()
        ):
            table_metadata = run_concurrently(self.spark, *writes)
        state = {
            "version": version,
            "tables": self._state["tables"] | dict(zip(changes, table_metadata)),
            "notes": self._state["notes"] | self._stamp | dict(notes or {}),
        }
        write_text_atomically(self.spark, self._commit_file(version), json.dumps(state))
        self._state = state

    def append_new(self, table: str, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Append and commit the rows of ``df`` whose ``keys`` are not yet in the table, then return the full table."""
        self.commit({table: Append(self.unseen(df, table, keys))})
        return self.read(table)

    def _commit_file(self, version: int) -> str:
        return f"{self.root}/_commits/{version:08d}.json"

    def _last_version(self) -> int:
        """Find the latest version by exponential search, which relies on version numbers being contiguous."""
        version, step = 0, 1
        while step:
            if exists(self.spark, self._commit_file(version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        return version

    def _write(self, table: str, change: Change, commit_id: str) -> dict[str, Any]:
        """Write one table's commit folder and return its metadata for the manifest."""
        df, keys, order_by = change.rows, [], []
        previous = (
            None if isinstance(change, Replace) else self._state["tables"].get(table)
        )
        if isinstance(change, Merge):
            keys = list(change.keys)
            order_by = list(change.order_by)
            if previous and len(previous["commits"]) >= MAX_MERGE_FOLDERS:
                df, previous = self.after(table, change), None
            elif previous and change.also_remove is not None:
                tombstones = (
                    change.also_remove.select(*keys)
                    .distinct()
                    .withColumn(_REMOVED, lit(True))
                )
                df = union_by_name([df, tombstones])

        # Rebalance to limit the number of files per partition and to split large partitions across tasks.
        output_df = (
            df.hint("rebalance", *change.partition_by) if change.partition_by else df
        )
        output_df.write.partitionBy(*change.partition_by).save(
            f"{self.root}/{table}/{_COMMIT}={commit_id}",
            change.file_format,
            **_get_format_options(change.file_format),
        )

        existing_schema = (
            StructType.fromJson(previous["schema"]) if previous else StructType()
        )
        new_fields = [
            field
            for field in df.schema.toNullable()
            if field.name not in existing_schema.names
        ]
        return {
            "commits": [*(previous["commits"] if previous else []), commit_id],
            "schema": StructType([*existing_schema, *new_fields]).jsonValue(),
            "format": change.file_format,
            "keys": keys,
            "order_by": order_by,
        }


def _get_format_options(file_format: str) -> dict[str, str]:
    return CSV_OPTIONS if file_format == "csv" else {}
