"""Clean, validate and format strings. "White space" means Unicode white space; "space" means U+0020 only."""

from collections.abc import Sequence
from string import Formatter

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    concat,
    concat_ws,
    format_string,
    get,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    replace,
    split,
    substring_index,
    trim,
    try_url_decode,
    when,
)

from caseloom.functions.columns import ColumnOrName, as_column

# The characters with Unicode's White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
# Matches email addresses of the form name@host.domain with no white space.
EMAIL_PATTERN = r"(?U)\A[^\s@]+@[^\s@]+\.[^\s@]+\z"


def null_to_empty_string(text: ColumnOrName) -> Column:
    """Replace null with ``''``."""
    return coalesce(text, lit(""))


def is_blank(text: ColumnOrName) -> Column:
    """Return true for null and ``''``. A string of spaces is not considered blank."""
    text = as_column(text)
    return text.isNull() | (text == "")


def blank_to_null(text: ColumnOrName) -> Column:
    """Replace ``''`` with null."""
    return nullif(as_column(text), lit(""))


def is_populated(text: ColumnOrName, missing_tokens: Sequence[str] = ()) -> Column:
    """Return false if the text is null, or is empty or one of ``missing_tokens`` after trimming spaces."""
    return ~trim(null_to_empty_string(text)).isin("", *missing_tokens)


def fill_missing(
    text: ColumnOrName, label: str, *, nulls: bool = True, empties: bool = True
) -> Column:
    """Replace nulls, empty strings or both with ``label``."""
    text = as_column(text)
    if empties:
        text = when(text == "", label).otherwise(text)
    return coalesce(text, lit(label)) if nulls else text


def normalize_text(text: ColumnOrName) -> Column:
    """Trim spaces and convert to lower case, for comparing user-entered names and addresses."""
    return lower(trim(text))


def extract_digits(text: ColumnOrName) -> Column:
    """Remove all characters except ASCII digits."""
    return regexp_replace(text, "[^0-9]", "")


def trim_white_space(text: ColumnOrName) -> Column:
    """Remove leading and trailing Unicode white space."""
    return btrim(text, lit(WHITE_SPACE))


def squeeze_white_space(text: ColumnOrName) -> Column:
    """Collapse runs of two or more white space characters to one space, then trim. A single inner tab is kept."""
    return trim_white_space(regexp_replace(text, r"(?U)\s{2,}", " "))


def concat_or_null(*parts: ColumnOrName, separator: str = "") -> Column:
    """Concatenate ``parts`` with ``separator``; null if any part is null."""
    interleaved = [column for part in parts for column in (lit(separator), part)]
    return concat(*interleaved[1:])


def split_key_value(line: ColumnOrName) -> tuple[Column, Column]:
    """Split a line on its first colon into a trimmed key and value. Later colons remain in the value."""
    parts = split(line, ":", 2)
    return trim_white_space(get(parts, 0)), trim_white_space(get(parts, 1))


def base_name(path: ColumnOrName) -> Column:
    """Return the part of a path after the last slash."""
    return substring_index(path, "/", -1)


def parent_folder(path: ColumnOrName) -> Column:
    """Return the part of a path before the last slash; ``''`` if there is no slash."""
    return regexp_extract(path, r"(?s)\A(.*)/", 1)


def percent_decode(text: ColumnOrName) -> Column:
    """Decode ``%XX`` escapes once as UTF-8, preserving ``+``. Undecodable text is returned unchanged."""
    text = as_column(text)
    escaped = replace(text, lit("+"), lit("%2B"))
    # Spark decodes invalid UTF-8 to U+FFFD. Mask any U+FFFD in the input, so one in the output signals a failure.
    trial_decoded = try_url_decode(regexp_replace(escaped, "(?i)%EF%BF%BD|\ufffd", "?"))
    is_decodable = ~text.rlike("%(?![0-9A-Fa-f]{2})") & ~trial_decoded.contains(
        "\ufffd"
    )
    return when(is_decodable, try_url_decode(escaped)).otherwise(text)


def render_template(template: str, **values: Column) -> Column:
    """Fill the ``{name}`` placeholders in ``template`` from ``values``, falling back to the column of that name.

    Nulls render as empty strings.
    """
    parts = []
    for literal, name, _, _ in Formatter().parse(template):
        parts.append(lit(literal))
        if name is not None:
            parts.append(as_column(values.get(name, name)).cast("string"))
    return concat_ws("", *parts)


def line_breaks_to_text(html: ColumnOrName) -> Column:
    """Replace ``<br>`` tags with newlines. Assumes the message contains no other markup."""
    return replace(html, lit("<br>"), lit("\n"))


def mailto_link(to_address: str, bcc: ColumnOrName, subject: ColumnOrName) -> Column:
    """Build a ``mailto:`` link; null if ``bcc`` or ``subject`` is null."""
    encoded_subject = replace(subject, lit(" "), lit("%20"))
    return concat(
        lit(f"mailto:{to_address}?bcc="), bcc, lit("&subject="), encoded_subject
    )


def serial_id(number: ColumnOrName, prefix: str = "N-", digits: int = 5) -> Column:
    """Format a zero-padded id such as ``N-00042``. Numbers longer than ``digits`` are not truncated."""
    return concat(lit(prefix), format_string(f"%0{digits}d", number))
