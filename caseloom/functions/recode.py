"""Map raw values to reporting categories."""

from collections.abc import Iterable, Mapping, Sequence
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import array, array_compact, lit, lower, rtrim, when

from caseloom.functions.columns import ColumnOrName, as_column


def case_when(cases: Iterable[tuple[Column, Any]], otherwise: Any = None) -> Column:
    """Build a CASE WHEN expression from ``(condition, result)`` pairs. Results may be literals or columns."""
    expr = None
    for condition, result in cases:
        expr = when(condition, result) if expr is None else expr.when(condition, result)
    return lit(otherwise) if expr is None else expr.otherwise(otherwise)


def matching_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the names of the conditions that are true, in order."""
    return array_compact(
        array(*[when(condition, name) for name, condition in conditions.items()])
    )


def map_codes(
    value: ColumnOrName, codes: Mapping[Any, Any], default: Any = None
) -> Column:
    """Look up values in ``codes`` by exact match. Unmatched values and nulls map to ``default``."""
    value = as_column(value)
    return case_when(((value == key, code) for key, code in codes.items()), default)


def recode_text(
    text: ColumnOrName,
    exact: Mapping[str, Any] | None = None,
    substrings: Mapping[str, Any] | None = None,
) -> Column:
    """Recode text by ``exact`` match, then by ``substrings``, ignoring case and trailing spaces.

    The first match is used. Unmatched values and nulls are unchanged.
    """
    text = as_column(text)
    normalized = lower(rtrim(text))
    cases = [
        (normalized == value.lower(), result) for value, result in (exact or {}).items()
    ]
    cases += [
        (normalized.contains(substring.lower()), result)
        for substring, result in (substrings or {}).items()
    ]
    return case_when(cases, text)


def bucketize(
    value: ColumnOrName, breaks: Sequence[float], labels: Sequence[str]
) -> Column:
    """Return the label of the ``(low, high]`` bucket of ``breaks`` containing the value; null if out of range."""
    if len(breaks) != len(labels) + 1:
        raise ValueError("there must be one more break than labels")
    value = as_column(value)
    cases = ((value <= high, label) for high, label in zip(breaks[1:], labels))
    return when(value > breaks[0], case_when(cases))
