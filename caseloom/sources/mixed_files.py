"""Read tabular data from a mix of CSV files and workbooks whose header names vary between files."""

import codecs
import csv
import io
from collections.abc import Iterator, Mapping, Sequence
from functools import partial
from itertools import chain, islice

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from caseloom.functions.columns import quoted
from caseloom.sources.decoding import decode_rows, read_all_or_raise
from caseloom.sources.folders import read_bytes
from caseloom.sources.xlsx import CORRUPT_WORKBOOK_ERRORS, MAGIC_BYTES, Workbook

HEADER_ROW = 1


def _read_csv_rows(content: bytes) -> Iterator[tuple[int, dict[int, str]]]:
    if content in (b"", codecs.BOM_UTF8):
        raise ValueError("the file is empty")
    csv.field_size_limit(2**31 - 1)
    text_stream = io.TextIOWrapper(io.BytesIO(content), "utf-8-sig", newline="")
    for row_no, fields in enumerate(csv.reader(text_stream, strict=True), start=1):
        if cells := {
            column_no: field for column_no, field in enumerate(fields, start=1) if field
        }:
            yield row_no, cells


def _read_mapped_rows(
    file: bytes | str, choices: list[Sequence[str]], any_case: bool
) -> Iterator[tuple]:
    """Yield the header row, then the data rows. If any part of the file is corrupt, yield only an error row."""
    content = read_bytes(file) if isinstance(file, str) else file
    file_format = "workbook" if content.startswith(MAGIC_BYTES) else "csv"
    try:
        reader = (
            partial(Workbook(content).rows, 1)
            if file_format == "workbook"
            else partial(_read_csv_rows, content)
        )
        rows = iter(read_all_or_raise(reader))
    except (*CORRUPT_WORKBOOK_ERRORS, csv.Error) as error:
        yield file_format, f"{type(error).__name__}: {error}", None, HEADER_ROW, *[
            None
        ] * len(choices)
        return

    first_row = dict(islice(rows, 1))
    header = first_row.pop(HEADER_ROW, {})
    header_index = {
        text.lower() if any_case else text: pos
        for pos, text in sorted(header.items(), reverse=True)
    }
    matched_headers = [
        next((name for name in names if name in header_index), None)
        for names in choices
    ]
    positions = [header_index.get(name) for name in matched_headers]
    is_complete = None not in matched_headers
    yield file_format, None, is_complete, HEADER_ROW, *matched_headers
    for row_no, cells in chain(first_row.items(), rows):
        yield file_format, None, is_complete, row_no, *map(cells.get, positions)


def scan_tables(
    files: DataFrame, columns: Mapping[str, Sequence[str]], any_case: bool = True
) -> DataFrame:
    """Parse each file into rows, reading from ``file_bytes`` if that column exists and from ``location`` otherwise.

    ``file_format`` is detected from the content. ``columns`` maps each output column to its candidate headers in
    lowercase. The first candidate present in a file is used, regardless of its values, and ``complete`` indicates
    that every column was matched. Each file produces a row with ``row_no`` 1 containing the matched headers, or
    the ``error`` if it is unreadable, followed by its non-empty data rows. If ``any_case`` is false, header
    matching is case-sensitive.
    """
    source = "file_bytes" if "file_bytes" in files.columns else "location"
    columns_ddl = "".join(f", {quoted(name)} STRING" for name in columns)
    schema = f"file_format STRING, error STRING, complete BOOLEAN, row_no BIGINT{columns_ddl}"
    return decode_rows(
        files,
        [source],
        partial(_read_mapped_rows, choices=list(columns.values()), any_case=any_case),
        schema,
    )


def filter_header_rows(scan_df: DataFrame) -> DataFrame:
    """Return the header row of each scanned file."""
    return scan_df.filter(col("row_no") == HEADER_ROW)
