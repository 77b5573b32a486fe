"""Helpers for building and naming columns."""

import json
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    from_json,
    lit,
    sort_array,
    struct,
)

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column; return a Column unchanged."""
    return col(value) if isinstance(value, str) else value


def quoted(name: str) -> str:
    """Backtick-quote a column name so Spark reads it literally, even if it contains dots or backticks."""
    return "`" + name.replace("`", "``") + "`"


def quoted_col(name: str) -> Column:
    """Reference a column by its literal name, escaping special characters."""
    return col(quoted(name))


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine ``conditions`` with AND; true if there are none."""
    return reduce(lambda left, right: left & right, conditions, lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine ``conditions`` with OR; false if there are none."""
    return reduce(lambda left, right: left | right, conditions, lit(False))


def null_to_zero(count: ColumnOrName) -> Column:
    """Replace null with 0."""
    return coalesce(count, lit(0))


def null_to_empty_array(values: ColumnOrName) -> Column:
    """Replace null with an empty array."""
    return coalesce(values, array())


def string_array_literal(values: Iterable[str]) -> Column:
    """Build an ``array<string>`` literal that keeps its element type even when empty."""
    return from_json(lit(json.dumps(list(values))), "array<string>")


def collect_list_sorted(value: ColumnOrName, *order_by: ColumnOrName) -> Column:
    """Aggregate a group's values into an array sorted by ``order_by``. Use only for groups of bounded size."""
    sort_keys = [
        as_column(column).alias(f"rank_{index}")
        for index, column in enumerate(order_by)
    ]
    return sort_array(
        collect_list(struct(*sort_keys, as_column(value).alias("value")))
    )["value"]


def make_unique_column_names(
    labels: Iterable[str], taken: Iterable[str] = ()
) -> dict[str, str]:
    """Map each label to a unique column name not in ``taken``, comparing case-insensitively as Spark does.

    Collisions get a numeric suffix. Appending labels never changes the names of earlier ones.
    """
    used_names = {name.lower() for name in taken}
    names = {}
    for label in dict.fromkeys(labels):
        base_name = label or "unnamed"
        name, suffix = base_name, 1
        while name.lower() in used_names:
            suffix += 1
            name = f"{base_name}_{suffix}"
        used_names.add(name.lower())
        names[label] = name
    return names
