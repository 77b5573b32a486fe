"""Newline-delimited JSON event logs, always read with an explicit schema."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, from_json, trim, when

from caseloom.operators.shape import with_columns_evaluated_once

_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]"}


def append_events(events: DataFrame, folder: str) -> None:
    """Append each row to the log in ``folder`` as one JSON event."""
    events.write.mode("append").options(**_TIMESTAMP_OPTIONS).json(folder)


def parse_events(
    lines: DataFrame, schema: str, required_fields: Sequence[str] = ()
) -> tuple[DataFrame, DataFrame]:
    """Parse log lines from Spark's text source and return the valid events and the rejected lines.

    A line is rejected, with its ``event_text`` and a ``reason``, if it does not match the schema or is missing any
    of the ``required_fields``.
    """
    options = {**_TIMESTAMP_OPTIONS, "columnNameOfCorruptRecord": "_unparsed"}
    event = from_json("value", f"{schema}, _unparsed STRING", options)
    parsed = with_columns_evaluated_once(lines.filter(trim("value") != ""), event=event)
    missing_field_reasons = [
        when(col("event")[name].isNull(), f"no {name}") for name in required_fields
    ]
    is_corrupt = col("event").isNull() | col("event._unparsed").isNotNull()
    classified = parsed.withColumn(
        "reason", coalesce(when(is_corrupt, "does not parse"), *missing_field_reasons)
    )
    events = (
        classified.filter(col("reason").isNull()).select("event.*").drop("_unparsed")
    )
    return events, classified.filter(col("reason").isNotNull()).select(
        col("value").alias("event_text"), "reason"
    )
