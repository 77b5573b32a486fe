"""The form submission log. ``seq`` uniquely identifies each submission and gives its arrival order."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_compact, col, get, posexplode

from caseloom.functions.columns import null_to_empty_array
from caseloom.functions.forms import array_last_position
from caseloom.sources.event_log import parse_events
from caseloom.sources.tables import SCHEMAS


def parse_submissions(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parse the lines of a JSON event log (batch or streaming) into valid submissions and rejected lines."""
    return parse_events(
        lines,
        SCHEMAS["form_submissions"],
        ["seq", "form_name", "submitted_at", "response_id"],
    )


def filter_by_form(submissions: DataFrame, form_name: str) -> DataFrame:
    """Return the submissions for the given form."""
    return submissions.filter(col("form_name") == form_name)


def explode_answers(submissions: DataFrame) -> DataFrame:
    """Return one row per submission and question. For duplicate titles, keep the last item even if it is empty."""
    metadata_columns = ["form_name", "submitted_at", "response_id"]
    items = submissions.select(
        "seq",
        *metadata_columns,
        col("answers.title").alias("titles"),
        posexplode("answers"),
    )
    item_no = col("pos") + 1
    values = null_to_empty_array(array_compact("col.vals"))
    return items.filter(
        item_no == array_last_position("titles", col("col.title"))
    ).select(
        "seq",
        "col.title",
        *metadata_columns,
        item_no.alias("item_no"),
        get(values, 0).alias("answer"),
        values.alias("answer_values"),
    )
