"""Outbox messages. Jobs append them to an outbox table as ``pending``, and a separate system delivers them."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from caseloom.functions.recode import map_codes
from caseloom.functions.text import render_template

PENDING = "pending"


class MessageTemplate(NamedTuple):
    """The ``subject`` and ``body`` of a message, with ``{column}`` placeholders."""

    subject: str
    body: str


def with_message(
    df: DataFrame, template: MessageTemplate, **values: Column
) -> DataFrame:
    """Add ``subject``, ``body`` and ``status``. ``values`` fill the placeholders that are not columns of ``df``."""
    subject, body = (render_template(text, **values) for text in template)
    return df.withColumns({"subject": subject, "body": body, "status": lit(PENDING)})


def with_selected_message(
    df: DataFrame,
    template_key: Column,
    templates: Mapping[str, MessageTemplate],
    **values: Column
) -> DataFrame:
    """Add the same columns as ``with_message``, selecting each row's template by ``template_key``."""
    subject = map_codes(
        template_key,
        {
            name: render_template(template.subject, **values)
            for name, template in templates.items()
        },
    )
    body = map_codes(
        template_key,
        {
            name: render_template(template.body, **values)
            for name, template in templates.items()
        },
    )
    return df.withColumns({"subject": subject, "body": body, "status": lit(PENDING)})
