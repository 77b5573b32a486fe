"""Read a form's ``answers`` column, an array of ``(title, vals)`` structs. For duplicate titles, the last is used."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_position,
    array_size,
    get,
    lit,
    reverse,
    try_element_at,
    when,
)

from caseloom.functions.columns import ColumnOrName, null_to_empty_array
from caseloom.functions.text import null_to_empty_string


def array_last_position(values: ColumnOrName, target: Column | str) -> Column:
    """Return the 1-based position of the last occurrence of ``target`` in an array; null if it is absent."""
    reverse_position = array_position(reverse(values), target).cast("int")
    return when(reverse_position > 0, array_size(values) + 1 - reverse_position)


def _get_answer_values(title: str) -> Column:
    items = F.filter("answers", lambda item: item["title"] == title)
    return array_compact(try_element_at(items, lit(-1))["vals"])


def answer_values(title: str) -> Column:
    """Return a question's non-null answer values in order; empty if it was not answered."""
    return null_to_empty_array(_get_answer_values(title))


def answer(title: str) -> Column:
    """Return a question's first non-null answer value; null if there is none."""
    return get(_get_answer_values(title), 0)


def get_answer_text(title: str) -> Column:
    """Return a question's first non-null answer value; ``''`` if there is none."""
    return null_to_empty_string(answer(title))
