"""Parse one CSV record per row: comma-delimited, double-quoted, with inner quotes escaped by doubling.

Backslashes are literal, as are quotes inside an unquoted field (``5" disk``). Whole-file reads follow the same rules.
``from_csv`` is unsuitable for extracts with schema drift: it needs the schema up front and accepts malformed quoting.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substring,
    transform,
    when,
)

from caseloom.functions.columns import ColumnOrName, as_column

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_UNCLOSED_QUOTED_FIELD = r'"[^"]*+(?:""[^"]*+)*+'
_FIELD = rf'(?:{_UNCLOSED_QUOTED_FIELD}"|(?!")[^,\r\n]*+)'
_RECORD = rf"\A{_FIELD}(?:,{_FIELD})*+\z"


def _has_no_quotes_or_newlines(text: Column) -> Column:
    return ~(text.contains('"') | text.contains("\n") | text.contains("\r"))


def _unquote(field: Column) -> Column:
    inner = substring(field, 2, length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )


def is_csv_record(text: ColumnOrName) -> Column:
    """Return true if the text is exactly one well-formed CSV record."""
    text = as_column(text)
    return _has_no_quotes_or_newlines(text) | text.rlike(_RECORD)


def has_unclosed_quote(text: ColumnOrName) -> Column:
    """Return true if the text ends inside a quoted field but is otherwise well-formed."""
    return as_column(text).rlike(rf"\A(?:{_FIELD},)*+{_UNCLOSED_QUOTED_FIELD}\z")


def parse_csv_fields(text: ColumnOrName) -> Column:
    """Parse a CSV record into an array of strings; null unless the text is exactly one well-formed record."""
    text = as_column(text)
    raw_fields = regexp_extract_all(concat(lit(","), text), lit(f",({_FIELD})"), 1)
    return when(_has_no_quotes_or_newlines(text), split(text, ",")).when(
        text.rlike(_RECORD), transform(raw_fields, _unquote)
    )
