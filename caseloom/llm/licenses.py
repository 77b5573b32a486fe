"""Finding known licences by the digests of their canonical wording. Only built-in functions are used.

A match is always of an entire text: the whole document, one of its paragraphs or one of its lines. The canonical form
follows the SPDX matching guidelines. It ignores case, white space, punctuation, comment and list markers, copyright
lines and the licence's title, and it spells equivalent words one way.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_prepend,
    bool_or,
    col,
    collect_set,
    concat,
    flatten,
    lit,
    lower,
    posexplode,
    regexp_replace,
    replace,
    sha2,
    sort_array,
    split,
    transform,
    when,
)

from caseloom.functions.columns import null_to_empty_array
from caseloom.llm.corpus import select_keyed_texts, text_or_empty
from caseloom.llm.license_texts import get_builtin_license_texts
from caseloom.operators.joins import broadcast_if_small, skew_join
from caseloom.operators.shape import with_columns_evaluated_once
from caseloom.session import materialize
from caseloom.sources.tables import create_local_df

# Words that mean the same in a licence, as they read without spaces: the variant, then the canonical spelling.
EQUIVALENT_SPELLINGS = {
    "acknowledgement": "acknowledgment",
    "authoris": "authoriz",
    "copyrightowner": "copyrightholder",
    "favour": "favor",
    "fulfilment": "fulfillment",
    "https": "http",
    "judgement": "judgment",
    "licenc": "licens",
    "noderivs": "noderivatives",
    "organis": "organiz",
    "programme": "program",
    "recognis": "recogniz",
    "whilst": "while",
}
_LINE_PREFIX = r"^[^\p{L}\p{N}\n(©]*+"
_COPYRIGHT_LINE = (
    r"(?:©|\(c\)\h*+\d{4}|copyright[\h:]*+(?:©|\(c\)|\d{4}|[<\[]))[^\n]*+"
    r"(?:\n[^\p{L}\p{N}\n]*+all rights reserved)?"
)
_LIST_MARKER = r"\(?(?:\d{1,2}|[a-z])[.)](?=\h)"
# A short first line that names a licence, where a full text follows. It is matched on letters, digits and line feeds.
_TITLE = r"\A\n*+[^\n]{0,24}licen[cs]e[^\n]{0,12}+\n(?=(?s:.){200})"


def _normalize_lines(text: Column) -> Column:
    """The text's letters, digits and line feeds in lower case, without its copyright lines and list markers."""
    unmarked = regexp_replace(
        lower(text), f"(?dm){_LINE_PREFIX}(?:{_COPYRIGHT_LINE}|{_LIST_MARKER})", ""
    )
    unspaced = replace(replace(unmarked, lit(" ")), lit("&"), lit("and"))
    return regexp_replace(unspaced, r"[^\p{L}\p{N}\n]+", "")


def _strip_title_and_newlines(lines: Column) -> Column:
    return replace(regexp_replace(lines, _TITLE, ""), lit("\n"))


def _digest(letters: Column) -> Column:
    for variant, canonical in EQUIVALENT_SPELLINGS.items():
        letters = replace(letters, lit(variant), lit(canonical))
    return sha2(letters, 256)


def build_license_digests(wordings: DataFrame) -> DataFrame:
    """``(digest, licenses)`` for a table of ``(license, text)``. Rows without a licence or a word are left out."""
    letters = _strip_title_and_newlines(_normalize_lines(text_or_empty()))
    usable = wordings.select("license", letters.alias("letters")).filter(
        "license IS NOT NULL AND letters != ''"
    )
    return usable.groupBy(_digest(col("letters")).alias("digest")).agg(
        collect_set("license").alias("licenses")
    )


def scan_licenses(docs: DataFrame, wordings: DataFrame | None = None) -> DataFrame:
    """``(doc_id, licenses, is_license_text)`` for each row.

    ``licenses`` lists in order every licence that the whole text, a paragraph or a line is a known wording of.
    ``is_license_text`` is true if the whole text is one. ``wordings`` is a table of ``(license, text)`` that replaces
    the built-in ones. A licence that is only mentioned within a longer line is not found.

    A null or empty text has no licence, and a long one is scanned whole. A wording that several licences share gives
    all of them. Null ids, shared ids and repeated rows each get the result of their own text. Other columns are
    ignored, and an empty table gives no rows.
    """
    if wordings is None:
        wordings = create_local_df(
            docs.sparkSession,
            get_builtin_license_texts(),
            "license STRING, text STRING",
        )
    known = broadcast_if_small(materialize(build_license_digests(wordings)))

    lines = col("lines")
    paragraphs = transform(
        split(lines, "\n\n"), lambda paragraph: replace(paragraph, lit("\n"))
    )
    parts = concat(
        when(lines.contains("\n\n"), paragraphs).otherwise(array()), split(lines, "\n")
    )
    texts = (
        select_keyed_texts(docs)
        .select("document", _normalize_lines(col("text")).alias("lines"))
        .select(
            "document",
            posexplode(array_prepend(parts, _strip_title_and_newlines(lines))).alias(
                "part", "letters"
            ),
        )
    )
    texts = with_columns_evaluated_once(
        texts, is_whole=col("part") == 0, digest=_digest(col("letters"))
    ).drop("letters")
    found = (
        skew_join(texts, known, ["digest"])
        .groupBy("document")
        .agg(
            sort_array(array_distinct(flatten(collect_set("licenses")))).alias(
                "licenses"
            ),
            bool_or("is_whole").alias("is_whole"),
        )
    )
    return skew_join(
        select_keyed_texts(docs).select("document"), found, ["document"], "left"
    ).select(
        "document.doc_id",
        null_to_empty_array("licenses").alias("licenses"),
        col("is_whole").eqNullSafe(True).alias("is_license_text"),
    )
