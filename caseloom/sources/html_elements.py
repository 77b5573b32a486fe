"""Parse HTML documents into a DataFrame of horizontal rules, paragraphs and tables in document order."""

import re
from collections import Counter
from collections.abc import Iterator
from functools import partial
from html.parser import HTMLParser

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    make_valid_utf8,
    regexp_extract,
    regexp_replace,
    transform,
    trim,
    xxhash64,
)

from caseloom.functions.dates import extract_int
from caseloom.functions.recode import map_codes
from caseloom.sources.decoding import decode_rows
from caseloom.sources.folders import scan_folder

_PARAGRAPH_TAGS = {"p", "h1", "h2", "h3", "h4", "h5", "h6"}
_HIDDEN_TAGS = {"script", "style"}
_FONT_SIZE_PATTERN = r"(?i)(?:\A|;)\s*font-size\s*:\s*([-+.\de]+)pt"
# HTML elements that never have an end tag.
_VOID_TAGS = {
    "area",
    "base",
    "br",
    "col",
    "embed",
    "hr",
    "img",
    "input",
    "link",
    "meta",
    "source",
    "track",
    "wbr",
}


class _ElementParser(HTMLParser):
    """Collect ``(tag, text fragments, table rows, style)`` for each element, tolerating unclosed tags."""

    def __init__(self, loose_text: bool):
        super().__init__()
        self.elements, self._loose_text = [], loose_text
        self._open_tags, self._open_counts = [], Counter()
        self._paragraph_depth = None
        self._table_depth = 0
        self._row = self._text = None
        self._hidden = False

    def handle_starttag(self, tag, attrs):
        if tag in _HIDDEN_TAGS:
            self._hidden = True
        elif tag == "br":
            self.handle_data(" ")
        elif self._table_depth:
            self._start_in_table(tag)
        else:
            is_standalone_span = (
                tag == "span" and self._loose_text and self._paragraph_depth is None
            )
            if is_standalone_span or tag in _PARAGRAPH_TAGS or tag in ("hr", "table"):
                self._start_element(
                    tag, dict(attrs).get("style") if is_standalone_span else None
                )
            if tag not in _VOID_TAGS and tag != "table":
                self._open_tags.append(tag)
                self._open_counts[tag] += 1

    def handle_endtag(self, tag):
        if tag in _HIDDEN_TAGS:
            self._hidden = False
        elif self._table_depth:
            if self._table_depth == 1 and tag in ("td", "th", "tr", "table"):
                self._text = None
                self._row = self._row if tag in ("td", "th") else None
            self._table_depth -= tag == "table"
        elif self._open_counts[tag]:
            while self._close_innermost() != tag:
                continue

    def handle_data(self, data):
        if self._text is not None and not self._hidden:
            self._text.append(data)

    def parse_marked_section(self, i, report=1):
        return self.parse_bogus_comment(i, report)

    def _start_element(self, tag, style):
        while self._paragraph_depth is not None:
            self._close_innermost()
        if tag not in ("hr", "table"):
            self._paragraph_depth, self._text = len(self._open_tags), []
        self._table_depth = int(tag == "table")
        self.elements.append((tag, self._text, [] if tag == "table" else None, style))

    def _start_in_table(self, tag):
        self._table_depth += tag == "table"
        if self._table_depth == 1 and tag in ("tr", "td", "th"):
            if tag == "tr" or self._row is None:
                self._row, self._text = [], None
                self.elements[-1][2].append(self._row)
            if tag != "tr":
                self._text = []
                self._row.append(self._text)

    def _close_innermost(self):
        tag = self._open_tags.pop()
        self._open_counts[tag] -= 1
        if len(self._open_tags) == self._paragraph_depth:
            self._paragraph_depth = self._text = None
        return tag


def _parse_elements(html: str, loose_text: bool) -> Iterator[tuple]:
    parser = _ElementParser(loose_text)
    parser.feed(html)
    # Flush the remaining buffer as text, unless the document was truncated inside a tag or comment.
    if not re.match("<[A-Za-z/!?]", parser.rawdata):
        parser.close()
    for pos, (tag, text, rows, style) in enumerate(parser.elements):
        cells = (
            None if rows is None else [["".join(cell) for cell in row] for row in rows]
        )
        yield pos, tag, None if text is None else "".join(text), cells, style


def _normalize_whitespace(text: Column) -> Column:
    return trim(regexp_replace(text, r"(?U)\s{2,}|[\s&&[^ ]]", " "))


def extract_html_elements(
    documents: DataFrame, id_column: str, html_column: str, loose_text: bool = False
) -> DataFrame:
    """Return one row per element, with 0-based ``pos``, ``kind``, ``heading_level``, ``element_text`` and ``cells``.

    If ``loose_text`` is set, spans outside any paragraph are included as elements of kind ``text``, with
    ``font_size`` parsed from their inline style.
    """
    html_df = documents.select(id_column, html_column).dropna(subset=[html_column])
    schema = (
        "pos INT, tag STRING, text STRING, cells ARRAY<ARRAY<STRING>>, style STRING"
    )
    elements = decode_rows(
        html_df, [html_column], partial(_parse_elements, loose_text=loose_text), schema
    ).select(
        id_column,
        "pos",
        map_codes(
            "tag", {"hr": "rule", "table": "table", "span": "text"}, "paragraph"
        ).alias("kind"),
        extract_int("tag", r"h(\d)", 1).alias("heading_level"),
        _normalize_whitespace(col("text")).alias("element_text"),
        transform("cells", lambda row: transform(row, _normalize_whitespace)).alias(
            "cells"
        ),
        regexp_extract("style", _FONT_SIZE_PATTERN, 1)
        .try_cast("double")
        .alias("font_size"),
    )
    return elements if loose_text else elements.drop("font_size")


def extract_document_elements(documents: DataFrame) -> DataFrame:
    """Parse ``(doc_id, html)`` rows into the ``doc_elements`` schema."""
    return extract_html_elements(
        documents, "doc_id", "html", loose_text=True
    ).withColumn("pos", col("pos").cast("long"))


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder of HTML files as ``(doc_id, html)`` rows, where ``doc_id`` is a hash of the file path."""
    html = make_valid_utf8(col("file_bytes").cast("string"))
    return scan_folder(spark, folder).select(
        xxhash64("file_path").alias("doc_id"), html.alias("html")
    )
