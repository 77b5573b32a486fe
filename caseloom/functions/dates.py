"""Parse, bucket and format dates and wall-clock timestamps (``TIMESTAMP_NTZ``).

Nothing here depends on the current time or the session time zone. Unparseable strings return null.
"""

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    convert_timezone,
    date_add,
    date_format,
    format_string,
    lit,
    monthname,
    next_day,
    nullif,
    regexp_extract,
    regexp_replace,
    struct,
    substring,
    timestamp_add,
    to_csv,
    trunc,
    weekday,
    when,
)

from caseloom.functions.columns import ColumnOrName, as_column

# Datetime formats used in logs and messages.
SHORT_DATETIME_FORMAT = "M/d/yy h:mm a"
DATE_AT_TIME_FORMAT = "M/d/yy 'at' h:mm a"
SHORT_DATE_FORMAT = "EEE M/d/yy"
UTC_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"

_ISO_DATE = r"(?!0000)\d{4}-\d\d-\d\d"
_HOUR_MINUTE = r"([01]\d|2[0-3]):[0-5]\d"
_MONDAY, _FRIDAY = 0, 4


def timestamp_ntz_literal(value: dt.date | dt.datetime) -> Column:
    """Build a ``TIMESTAMP_NTZ`` literal. A date is interpreted as midnight."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def extract_int(text: ColumnOrName, pattern: str, group: int) -> Column:
    """Extract a regex capture group as an integer; null if there is no match."""
    return nullif(regexp_extract(text, pattern, group), lit("")).cast("int")


def date_from_parts(year: Column, month: Column, day: Column) -> Column:
    """Build a date from year, month and day; null if the date is invalid."""
    return format_string("%04d-%d-%d", year, month, day).try_cast("date")


def iso_date(text: ColumnOrName) -> Column:
    """Parse a strict ``yyyy-MM-dd`` date."""
    text = as_column(text)
    return when(text.rlike(rf"\A{_ISO_DATE}\z"), text.try_cast("date"))


def parse_date_prefix(text: ColumnOrName) -> Column:
    """Parse the leading ``yyyy-MM-dd`` date of a timestamp string."""
    return iso_date(substring(text, 1, 10))


def leading_time(text: ColumnOrName) -> Column:
    """Parse a leading timestamp such as ``2021-08-24 09:30:00`` (space- or ``T``-separated) to second precision."""
    text = as_column(text)
    matches_format = text.rlike(rf"\A{_ISO_DATE}[ T]{_HOUR_MINUTE}:[0-5]\d")
    return when(matches_format, substring(text, 1, 19).try_cast("timestamp_ntz"))


def month_day_year(text: ColumnOrName) -> Column:
    """Parse a strict ``M-d-yyyy`` date, with or without leading zeros."""
    pattern = r"\A(\d\d?)-(\d\d?)-(?!0000)(\d{4})\z"
    text = as_column(text)
    return when(
        text.rlike(pattern), regexp_replace(text, pattern, "$3-$1-$2").try_cast("date")
    )


def month_start(timestamp: ColumnOrName) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return trunc(as_column(timestamp).cast("date"), "month")


def month_key(day: ColumnOrName) -> Column:
    """Format a date as ``yyyy-MM``."""
    return date_format(day, "yyyy-MM")


def month_label(day: ColumnOrName) -> Column:
    """Return a date's three-letter English month name."""
    return monthname(day)


def calendar_age(birth_date: ColumnOrName, as_of: dt.date) -> Column:
    """Return the age reached in the year of ``as_of``, given a ``yyyy-MM-dd`` birth date string."""
    return as_of.year - F.year(iso_date(birth_date))


def add_minutes(timestamp: ColumnOrName, minutes: Column | int) -> Column:
    """Add minutes to a wall-clock timestamp."""
    return timestamp_add("MINUTE", lit(minutes), timestamp)


def combine_date_time(day: ColumnOrName, time: dt.time) -> Column:
    """Combine a date column and a time of day into a wall-clock timestamp."""
    offset = dt.timedelta(hours=time.hour, minutes=time.minute, seconds=time.second)
    return as_column(day).cast("timestamp_ntz") + lit(offset)


def in_previous_month(timestamp: ColumnOrName, as_of: dt.date) -> Column:
    """Return true within the calendar month before ``as_of``. Uses a range filter to allow predicate pushdown."""
    end = as_of.replace(day=1)
    start = (end - dt.timedelta(days=1)).replace(day=1)
    timestamp = as_column(timestamp)
    return (timestamp >= timestamp_ntz_literal(start)) & (
        timestamp < timestamp_ntz_literal(end)
    )


def in_cutoff_window(
    timestamp: ColumnOrName, as_of: dt.date, cutoff: dt.time
) -> Column:
    """Return true within ``(previous day's cutoff, as_of cutoff]``. Monday's window starts at Friday's cutoff."""
    end = dt.datetime.combine(as_of, cutoff)
    start = end - dt.timedelta(days=3 if as_of.weekday() == _MONDAY else 1)
    timestamp = as_column(timestamp)
    return (timestamp > timestamp_ntz_literal(start)) & (
        timestamp <= timestamp_ntz_literal(end)
    )


def next_cutoff_day(timestamp: ColumnOrName, cutoff: dt.time) -> Column:
    """Return the first weekday (Monday to Friday) whose cutoff is at or after ``timestamp``."""
    timestamp = as_column(timestamp)
    same_day = timestamp.cast("date")
    day = date_add(
        same_day, (timestamp > combine_date_time(same_day, cutoff)).cast("int")
    )
    return when(weekday(day) > _FRIDAY, next_day(day, "Monday")).otherwise(day)


def business_date(timestamp: ColumnOrName, shift_minutes: int) -> Column:
    """Return the date after adding ``shift_minutes``, for a business day that rolls over before midnight."""
    return add_minutes(timestamp, shift_minutes).cast("date")


def infer_upcoming_date(month_day: ColumnOrName, seen_at: ColumnOrName) -> Column:
    """Parse ``MM-dd`` using the year of ``seen_at``, or the following year if that month has already passed."""
    pattern = r"\A(\d\d)-(\d\d)\z"
    month = extract_int(month_day, pattern, 1)
    day = extract_int(month_day, pattern, 2)
    return date_from_parts(
        F.year(seen_at) + (month < F.month(seen_at)).cast("int"), month, day
    )


def _parse_minutes(text: Column) -> Column:
    return substring(text, 1, 2).try_cast("int") * 60 + substring(text, 4, 2).try_cast(
        "int"
    )


def minute_of_day(text: ColumnOrName) -> Column:
    """Parse an ``HH:mm`` time of day into minutes since midnight."""
    text = as_column(text)
    return when(text.rlike(rf"\A{_HOUR_MINUTE}\z"), _parse_minutes(text))


def duration_minutes(text: ColumnOrName) -> Column:
    """Parse an ``HH:MM`` duration into minutes. Trailing seconds are allowed and ignored."""
    text = as_column(text)
    return when(text.rlike(r"\A\d\d:[0-5]\d(:\d\d)?\z"), _parse_minutes(text))


def utc_interval(
    local_start: Column, minutes: Column, zone: str
) -> tuple[Column, Column]:
    """Return the UTC start and end of an interval lasting ``minutes`` of wall-clock time in ``zone``.

    At DST transitions, ambiguous local times resolve to the earlier instant and nonexistent ones shift forward.
    """
    local_tz, utc_tz = lit(zone), lit("UTC")
    utc_start = convert_timezone(local_tz, utc_tz, local_start)
    local_end = add_minutes(convert_timezone(utc_tz, local_tz, utc_start), minutes)
    return utc_start, convert_timezone(local_tz, utc_tz, local_end)


def format_local_time(timestamp: ColumnOrName, pattern: str) -> Column:
    """Format a wall-clock timestamp with a Spark datetime pattern.

    Avoids ``date_format``, which converts through the session time zone and shifts times that fall in a DST gap.
    """
    timestamp = as_column(timestamp)
    options = {"timestampNTZFormat": pattern, "sep": "\t"}
    return when(timestamp.isNotNull(), to_csv(struct(timestamp), options))
