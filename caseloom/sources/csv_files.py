"""Read CSV files of any size as numbered raw records using Spark's text source.

Spark's CSV reader matches columns by position across files, does not number records, and reads a file with quoted
line breaks in a single task. This module instead classifies each line by its quoting, encodes the class as a letter,
and finds records by running a regex over the classes of each chunk of lines. The only state carried between chunks
is whether a record is still open.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_size,
    coalesce,
    col,
    concat,
    desc,
    element_at,
    exists,
    expr,
    isnull,
    last,
    left,
    length,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    rpad,
    split,
    struct,
    transform,
    upper,
    when,
    zip_with,
)

from caseloom.functions.columns import collect_list_sorted, null_to_zero
from caseloom.functions.csv_records import has_unclosed_quote, is_csv_record
from caseloom.functions.text import blank_to_null, percent_decode
from caseloom.operators.joins import skew_join
from caseloom.operators.shape import with_columns_evaluated_once
from caseloom.session import materialize
from caseloom.sources.folders import read_lines

CHUNK_LINES = 1024
# Line classes: when parsed from inside a quoted field, a line stays inside it (s), closes a valid record (c) or makes
# the record malformed (b). Uppercase means the line can also open a quoted field. A multiline record is an opening
# line, any number of "s" lines and a closing line. Every other line is its own record, so a quote that is never
# properly closed corrupts only its own line.
_RECORD_PATTERN = "[SCB][sS]*+[cC]|."
_CHUNK_KEYS = ["source", "split", "chunk"]


def _strip_carriage_return(line: Column) -> Column:
    return when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)


def _classify_line(line: Column) -> Column:
    continuation = concat(lit('"'), _strip_carriage_return(line))
    line_class = (
        when(has_unclosed_quote(continuation), "s")
        .when(is_csv_record(continuation), "c")
        .otherwise("b")
    )
    return (
        when(~line.contains('"'), "s")
        .when(has_unclosed_quote(line), upper(line_class))
        .otherwise(line_class)
    )


def _chunk_lines(files: DataFrame, lines_per_chunk: int) -> DataFrame:
    """Split each file into chunks of consecutive ``lines``, with their line classes in ``letters``."""
    lines = read_lines(files).select(
        col("_metadata.file_path").alias("source"),
        col("_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("place"),
        struct(
            col("value").alias("text"), _classify_line(col("value")).alias("letter")
        ).alias("line"),
    )
    chunks = lines.withColumn("chunk", expr(f"place DIV {lines_per_chunk}")).groupBy(
        *_CHUNK_KEYS
    )
    return chunks.agg(collect_list_sorted("line", "place").alias("run")).select(
        *_CHUNK_KEYS,
        col("run.text").alias("lines"),
        array_join("run.letter", "").alias("letters"),
    )


def _group_line_classes(is_open: Column) -> Column:
    """Group a chunk's line classes by record. A sentinel class at each end represents the rest of the file."""
    prefix = when(is_open, "B").otherwise("b")
    suffix = coalesce("next_stop", lit("b"))
    return regexp_extract_all(
        concat(prefix, "letters", suffix), lit(_RECORD_PATTERN), 0
    )


def _compute_chunk_boundaries(chunks: DataFrame) -> DataFrame:
    """Compute the parser state at the boundaries of each chunk.

    ``is_open`` is true if the chunk starts inside a record, ``records_before`` counts the records started in earlier
    chunks, and ``next_stop`` is the first line class after the chunk other than ``s`` or ``S``.
    """
    file_window = Window.partitionBy("source").orderBy("split", "chunk")
    preceding_window = file_window.rowsBetween(Window.unboundedPreceding, -1)
    reverse_window = Window.partitionBy("source").orderBy(desc("split"), desc("chunk"))
    first_stop = blank_to_null(regexp_extract("letters", "[^sS]", 0))
    next_stop = last(first_stop, ignorenulls=True).over(
        reverse_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    ends_open_if_closed, ends_open_if_open = (
        length(element_at(_group_line_classes(lit(starts_open)), -1)) > 1
        for starts_open in (False, True)
    )
    boundaries = chunks.drop("lines").withColumn("next_stop", next_stop)
    boundaries = with_columns_evaluated_once(
        boundaries,
        if_closed=ends_open_if_closed.cast("int"),
        if_open=ends_open_if_open.cast("int"),
    )

    # A chunk's end state (open or closed) is either independent of its start state, equal to it, or its inverse.
    inverts_state = (col("if_closed") > col("if_open")).cast("int")
    boundaries = boundaries.withColumn(
        "reversals", null_to_zero(F.sum(inverts_state).over(preceding_window))
    )
    known_state = when(
        col("if_closed") == col("if_open"), col("if_open") + col("reversals")
    )
    is_open = (
        null_to_zero(last(known_state, ignorenulls=True).over(preceding_window))
        + col("reversals")
    ) % 2 == 1
    ends_open = when(col("is_open"), col("if_open")).otherwise(col("if_closed"))
    records_started = array_size(_group_line_classes(col("is_open"))) - 2 + ends_open
    return boundaries.withColumn("is_open", is_open).select(
        *_CHUNK_KEYS,
        "next_stop",
        "is_open",
        null_to_zero(F.sum(records_started).over(preceding_window)).alias(
            "records_before"
        ),
    )


def _extract_record_fragments(chunks: DataFrame) -> DataFrame:
    """Return each record's ``text`` within each chunk. ``is_whole`` is false if the record spans a chunk boundary."""
    start_markers = array_join(
        transform("records", lambda record: rpad(lit("^"), length(record), " ")), ""
    )
    start_positions = array_compact(
        transform(
            split(start_markers, ""),
            lambda marker, index: when(marker == "^", index + 1),
        )
    )
    null_padding = array(lit(None))
    padded = with_columns_evaluated_once(
        chunks,
        records=_group_line_classes(col("is_open")),
        padded=concat(null_padding, "lines", null_padding),
    )
    fragments = zip_with(
        start_positions,
        "records",
        lambda start, record: F.slice("padded", start, length(record)),
    )
    exploded = padded.select(
        *chunks.drop("lines", "letters").columns,
        posexplode(fragments).alias("index", "part"),
    )
    return exploded.filter(array_size(array_compact("part")) > 0).withColumns(
        {
            "line_no": col("records_before") + col("index"),
            "text": array_join("part", "\n"),
            "is_whole": ~exists("part", isnull),
        }
    )


def read_csv_records(files: DataFrame, lines_per_chunk: int = CHUNK_LINES) -> DataFrame:
    """Return one row per record, replacing ``location`` and ``size_bytes`` with 1-based ``line_no`` and ``line_text``.

    Blank lines count toward the numbering but produce no row. Each file is read once.
    """
    passthrough_columns = files.drop("location", "size_bytes").columns
    chunks = materialize(_chunk_lines(files, lines_per_chunk))
    boundaries = (
        _compute_chunk_boundaries(chunks)
        .withColumn("location", percent_decode("source"))
        .join(files, "location")
    )
    chunks = skew_join(chunks, materialize(boundaries), _CHUNK_KEYS)
    partial_records = _extract_record_fragments(
        chunks.filter("is_open OR lower(next_stop) = 'c'")
    ).filter("NOT is_whole")
    merged_text = array_join(collect_list_sorted("text", "split", "chunk"), "\n").alias(
        "text"
    )
    complete_records = (
        _extract_record_fragments(chunks)
        .filter("is_whole")
        .select(*passthrough_columns, "line_no", "text")
    )
    records = complete_records.union(
        partial_records.groupBy(*passthrough_columns, "line_no").agg(merged_text)
    )
    line_text = make_valid_utf8(_strip_carriage_return(col("text")))
    return records.filter(~col("text").isin("", "\r")).select(
        *passthrough_columns, "line_no", line_text.alias("line_text")
    )
