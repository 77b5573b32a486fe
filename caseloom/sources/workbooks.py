"""Read multiple workbooks into one DataFrame.

``files`` holds each workbook's content in ``file_bytes``. Its other columns are passed through to every output row.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    explode,
    lit,
    map_keys,
    sequence,
    startswith,
    transform,
    try_element_at,
)

from caseloom.functions.columns import collect_list_sorted
from caseloom.sources.decoding import decode_rows, read_all_or_raise
from caseloom.sources.xlsx import (
    CORRUPT_WORKBOOK_ERRORS,
    MAGIC_BYTES,
    Workbook,
    parse_column_number,
)

_ROW_SCHEMA = (
    "error STRING, sheet_no INT, sheet_name STRING, row_no INT, cells MAP<INT, STRING>"
)


def _read_sheet_rows(content: bytes, sheet: str | int | None) -> Iterator[tuple]:
    workbook = Workbook(content)
    for sheet_no, sheet_name in enumerate(workbook.sheet_names, start=1):
        if sheet in (None, sheet_no, sheet_name):
            for row_no, cells in workbook.rows(sheet_no):
                yield None, sheet_no, sheet_name, row_no, list(cells.items())


def _read_rows_or_error(content: bytes, sheet: str | int | None) -> Iterable[tuple]:
    try:
        return read_all_or_raise(partial(_read_sheet_rows, content, sheet))
    except CORRUPT_WORKBOOK_ERRORS as error:
        return [(f"{type(error).__name__}: {error}", None, None, None, None)]


def scan_workbooks(files: DataFrame, sheet: str | int | None = None) -> DataFrame:
    """Read the non-empty rows of every sheet, or only of ``sheet``, given as a name or 1-based tab position.

    A corrupt workbook produces a single row with ``error`` set. Files in other formats are skipped.
    """
    workbooks = files.filter(startswith("file_bytes", lit(MAGIC_BYTES)))
    return decode_rows(
        workbooks,
        ["file_bytes"],
        partial(_read_rows_or_error, sheet=sheet),
        _ROW_SCHEMA,
    )


def broken_workbooks(scan_df: DataFrame) -> DataFrame:
    """Return the scanned files that could not be read, with their ``error``."""
    return scan_df.filter(col("error").isNotNull()).drop(
        "sheet_no", "sheet_name", "row_no", "cells"
    )


def explode_cells(scan_df: DataFrame) -> DataFrame:
    """Explode a workbook scan into one row per non-empty cell."""
    return scan_df.select("*", explode("cells").alias("column_no", "cell_text")).drop(
        "error", "cells"
    )


def read_first_sheets(files: DataFrame) -> DataFrame:
    """Return one row per readable workbook, with the non-empty rows of its first sheet as arrays in ``grid``."""
    column_numbers = sequence(lit(1), array_max(map_keys("cells")))
    row_values = transform(
        column_numbers, lambda column_no: try_element_at("cells", column_no)
    )
    valid_df = scan_workbooks(files, 1).filter(col("error").isNull())
    return valid_df.groupBy(*files.drop("file_bytes").columns).agg(
        collect_list_sorted(row_values, "row_no").alias("grid")
    )


def read_range(
    files: DataFrame,
    sheet: str | int,
    columns: str,
    names: Sequence[str] | None = None,
    skip_rows: int = 0,
) -> DataFrame:
    """Read a range of ``columns`` (such as ``"B:D"``) from one sheet of each workbook, naming them by position.

    Rows keep their original ``row_no``. Rows that are empty within the range are dropped.
    """
    first, last = (parse_column_number(letters) for letters in columns.split(":"))
    column_numbers = range(first, last + 1)
    names = names or [
        f"field_{position}" for position in range(1, len(column_numbers) + 1)
    ]
    if len(names) != len(column_numbers):
        raise ValueError(
            f"{columns} has {len(column_numbers)} columns, but {len(names)} names were given"
        )
    values = [try_element_at("cells", lit(column_no)) for column_no in column_numbers]
    return (
        scan_workbooks(files, sheet)
        .filter((col("row_no") > skip_rows) & coalesce(*values).isNotNull())
        .select(
            *files.drop("file_bytes").columns,
            "row_no",
            *[value.alias(name) for value, name in zip(values, names)],
        )
    )
