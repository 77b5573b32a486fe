"""Select extract files named ``<root>_<yyyy-MM-dd>.csv`` and parse each one using its own header."""

import datetime as dt
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    array_size,
    col,
    get,
    lit,
    ltrim,
    map_filter,
    map_from_arrays,
    posexplode,
    regexp_extract,
    struct,
    substring,
    transform,
    when,
)

from caseloom.functions.columns import (
    any_of,
    null_to_empty_array,
    null_to_zero,
    string_array_literal,
)
from caseloom.functions.csv_records import parse_csv_fields, is_csv_record
from caseloom.functions.dates import iso_date
from caseloom.functions.recode import map_codes, case_when
from caseloom.functions.text import blank_to_null
from caseloom.operators.joins import broadcast_if_small, skew_join
from caseloom.operators.shape import with_columns_evaluated_once
from caseloom.session import checkpoint, materialize
from caseloom.sources.archive import restore_text_files
from caseloom.sources.csv_files import read_csv_records


@dataclass(frozen=True)
class Feed:
    """A daily export of a database ``table``, with its file name prefix ``root`` and its ``key`` column."""

    root: str
    table: str
    key: str

    def with_key(self, fields: Sequence[str] | None) -> list[str] | None:
        """Return ``fields`` with the key and modification time columns included. None means all fields."""
        return (
            None
            if fields is None
            else list(dict.fromkeys([self.key, MODIFIED_AT_COLUMN, *fields]))
        )


INTERACTIONS = Feed("interactions", "interactions", "interaction_id")
RESULTS = Feed("results", "contact_results", "result_id")
CONTACTS = Feed("contacts", "contacts", "contact_id")
FEEDS = (INTERACTIONS, RESULTS, CONTACTS)

# Date of the earliest extracts that can be merged into a snapshot.
MIN_FILE_DATE = dt.date(2021, 2, 17)
# Sort order for deduplication: the last line for each record is kept.
DELIVERY_ORDER = ("file_date", "file_path", "line_no")
MODIFIED_AT_COLUMN = "modified_at"
NOT_CSV = "not valid CSV"
TOO_MANY_FIELDS = "more fields than the header"
NO_KEY = "no key"
_BYTE_ORDER_MARK = "\ufeff"
_DATED_FILE_PATTERN = r"(?:\A|/)([^/]+)_(\d{4}-\d\d-\d\d)\.csv\z"


def resolve_feed(table: str, key: str | None = None) -> Feed:
    """Return the feed for a table. Tables not in ``FEEDS`` require a ``key`` and use their name as the root."""
    known_feed = next((feed for feed in FEEDS if feed.table == table), None)
    if known_feed is None and key is None:
        raise ValueError(f"name the key column of {table}")
    return Feed(known_feed.root if known_feed else table, table, key or known_feed.key)


@dataclass(frozen=True)
class Selection:
    """A file filter that selects the files of ``feeds`` dated ``start`` through ``end``.

    If ``strays`` is true, files that match no feed's naming pattern are also included.
    Files whose ``file_path`` is in the ``skip`` DataFrame are excluded.
    """

    feeds: Sequence[Feed] = FEEDS
    start: dt.date | None = None
    end: dt.date | None = None
    strays: bool = False
    skip: DataFrame | None = None

    @classmethod
    def to_fold(
        cls, *feeds: Feed, start: dt.date = MIN_FILE_DATE, end: dt.date | None = None
    ) -> "Selection":
        """Select the files to merge into a snapshot, clamping ``start`` to no earlier than ``MIN_FILE_DATE``."""
        return cls(feeds, max(start, MIN_FILE_DATE), end)

    def apply(self, df: DataFrame) -> DataFrame:
        """Filter rows by ``file_path`` and add ``root`` and ``file_date``, which are null for unmatched files."""
        if not self.strays:
            # Apply a coarse filter first, since it can be pushed down to the scan.
            df = df.filter(
                any_of(
                    col("file_path").contains(f"{feed.root}_") for feed in self.feeds
                )
            )
        if self.skip is not None:
            df = skew_join(
                df, self.skip.select("file_path"), ["file_path"], "left_anti"
            )
        root = regexp_extract("file_path", _DATED_FILE_PATTERN, 1)
        file_date = when(
            root.isin([feed.root for feed in self.feeds]),
            iso_date(substring("file_path", -14, 10)),
        )
        dated_df = with_columns_evaluated_once(df, file_date=file_date).withColumn(
            "root", when(col("file_date").isNotNull(), root)
        )
        in_range = col("file_date").isNotNull()
        if self.start:
            in_range &= col("file_date") >= self.start
        if self.end:
            in_range &= col("file_date") <= self.end
        return dated_df.filter(
            in_range | col("file_date").isNull() if self.strays else in_range
        )


@dataclass(frozen=True)
class Extracts:
    """The ``paths`` of the selected extract files and a ``read`` callable that loads their lines lazily."""

    feeds: Sequence[Feed]
    paths: DataFrame
    read: Callable[[], DataFrame]

    @classmethod
    def from_lines(cls, lines: DataFrame, selection: Selection) -> "Extracts":
        """Create extracts from an archive table of ``(file_path, line_no, line_text)``."""
        paths = selection.apply(lines.select("file_path").distinct())
        return cls(selection.feeds, paths, lambda: selection.apply(lines))

    @classmethod
    def from_files(cls, listing: DataFrame, selection: Selection) -> "Extracts":
        """Create extracts from a folder listing. Only selected files are opened, and each is read once."""
        first_line = col("first_line") if "first_line" in listing.columns else lit(1)
        files = materialize(
            selection.apply(
                listing.select("file_path", "location", first_line.alias("first_line"))
            )
        )

        def read_lines() -> DataFrame:
            lines = read_csv_records(files).withColumn(
                "line_no", col("line_no") + col("first_line") - 1
            )
            return materialize(lines.drop("first_line"))

        return cls(
            selection.feeds,
            files.select("file_path", "file_date", "root").distinct(),
            read_lines,
        )

    @cached_property
    def headers(self) -> DataFrame:
        """The parsed ``header`` of each file that has a first line, or an empty array if that line is invalid."""
        header = null_to_empty_array(
            parse_csv_fields(ltrim("line_text", lit(_BYTE_ORDER_MARK)))
        )
        first_lines = self._all_lines.filter(col("line_no") == 1)
        return checkpoint(
            first_lines.select("file_path", "root", "file_date", header.alias("header"))
        )

    @property
    def files(self) -> DataFrame:
        """One row per file with its ``header``, which is empty if the first line is missing or invalid."""
        joined = self.paths.join(
            self.headers.select("file_path", "header"), "file_path", "left"
        )
        return joined.withColumn("header", null_to_empty_array("header"))

    def lines(self, fields: Sequence[str] | None = ()) -> DataFrame:
        """Parse each data line into its ``record_id``, rejection ``reason`` (if any) and ``values`` for ``fields``.

        ``names`` lists the corresponding field names. If ``fields`` is None, all columns of the line's file are used.
        A value is null if it is empty, the line is too short or the file lacks the column.
        If a header has duplicate names, the first occurrence is used.
        """

        def index_of(name: Column) -> Column:
            return array_position("header", name).cast("int") - 1

        def value_at(index: Column) -> Column:
            return blank_to_null(get("texts", index))

        # Resolve column positions once per file so each line only needs index lookups.
        names = (
            array_distinct("header") if fields is None else string_array_literal(fields)
        )
        layouts = self._joinable_headers.select(
            "file_path",
            names.alias("names"),
            array_size("header").alias("width"),
            index_of(
                map_codes("root", {feed.root: feed.key for feed in self.feeds})
            ).alias("key_index"),
            transform(names, index_of).alias("indexes"),
        )
        data_lines = self._all_lines.filter(col("line_no") > 1)
        parsed = with_columns_evaluated_once(
            skew_join(data_lines, layouts, ["file_path"], "left"),
            texts=parse_csv_fields("line_text"),
        )
        record_id = value_at(col("key_index"))
        rejection_cases = [
            (col("texts").isNull(), NOT_CSV),
            (array_size("texts") > null_to_zero("width"), TOO_MANY_FIELDS),
            (record_id.isNull(), NO_KEY),
        ]
        return parsed.select(
            *data_lines.columns,
            record_id.alias("record_id"),
            case_when(rejection_cases).alias("reason"),
            "names",
            transform("indexes", value_at).alias("values"),
        )

    def accepted(self, fields: Sequence[str] = ()) -> DataFrame:
        """Return the well-formed lines that have a key, with their ``values`` for ``fields``."""
        return (
            self.lines(fields)
            .filter(col("reason").isNull())
            .select("root", "record_id", *DELIVERY_ORDER, "values")
        )

    def by_name(self, fields: Sequence[str] | None = None) -> DataFrame:
        """Return accepted lines with their non-null ``fields`` as a map, so no row is wider than its source file."""
        lines = self.lines(fields and list(dict.fromkeys(fields))).filter(
            col("reason").isNull()
        )
        field_map = map_filter(
            map_from_arrays("names", "values"), lambda _, value: value.isNotNull()
        )
        return lines.select(
            "root", "record_id", *DELIVERY_ORDER, field_map.alias("fields")
        )

    def rejected(self) -> DataFrame:
        """Return the rejected lines with their file path, line number and rejection reason."""
        return (
            self.lines()
            .filter(col("reason").isNotNull())
            .select("file_path", "line_no", "reason", "line_text")
        )

    def delivered_names(self) -> DataFrame:
        """Return each distinct header ``field`` per root, with its first occurrence as ``first_seen``."""
        names = self.headers.select(
            "root", "file_date", "file_path", posexplode("header").alias("pos", "field")
        )
        return names.groupBy("root", "field").agg(
            F.min(struct("file_date", "file_path", "pos")).alias("first_seen")
        )

    def column_names(self) -> dict[str, list[str]]:
        """Collect each root's ``delivered_names`` in first-seen order, for building a wide table schema."""
        rows = sorted(
            self.delivered_names().collect(), key=lambda row: row["first_seen"]
        )
        return {
            feed.root: [row["field"] for row in rows if row["root"] == feed.root]
            for feed in self.feeds
        }

    @cached_property
    def _all_lines(self) -> DataFrame:
        return self.read()

    @cached_property
    def _joinable_headers(self) -> DataFrame:
        return broadcast_if_small(self.headers)


def restore_extracts(lines: DataFrame, folder: str, selection: Selection) -> DataFrame:
    """Write the selected files from an archive table to ``folder`` and return the lines that cannot be restored.

    These are empty lines and lines with malformed quoting, which could merge with adjacent lines when parsed. Each
    is written as a blank line to preserve line numbers. The result has the same schema as ``Extracts.rejected``.
    """
    lines = selection.apply(lines).withColumn("is_record", is_csv_record("line_text"))
    restore_text_files(
        lines.withColumn(
            "line_text", when(col("is_record"), col("line_text")).otherwise("")
        ),
        folder,
    )
    reason = case_when([(~col("is_record"), NOT_CSV), (col("line_text") == "", NO_KEY)])
    rejected_lines = lines.filter((col("line_no") > 1) & reason.isNotNull())
    return rejected_lines.select(
        "file_path", "line_no", reason.alias("reason"), "line_text"
    )
