"""Removing lines that many documents share, such as menus, footers and notices. Only built-in functions are used.

Lines travel as 128-bit hashes. The verdict on a document is a keep bitmap, a map from ``line number // 64`` to a
word whose set bits are the lines that stay. Words of all ones are left out, so the bitmap of a long, clean document
is as small as that of a short one.
"""

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bit_or,
    bitwise_not,
    btrim,
    call_function,
    coalesce,
    col,
    collect_list,
    count,
    flatten,
    isnull,
    lag,
    length,
    lit,
    lower,
    map_from_entries,
    octet_length,
    posexplode,
    sequence,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    try_element_at,
    when,
    xxhash64,
)

from caseloom.llm.corpus import WHITE_SPACE, select_keyed_texts
from caseloom.operators.joins import skew_join
from caseloom.session import materialize_with_cleanup, materialize

_HASH_COLUMNS = ["high", "low"]


def _bitmap_word_index(line_no: Column) -> Column:
    return shiftright(line_no, 6)


def _bit_mask(line_no: Column) -> Column:
    return call_function("shiftleft", lit(1).cast("long"), line_no % 64)


def _hash_lines(docs: DataFrame, min_length: int) -> DataFrame:
    """``(high, low, document, line_no)`` for each line whose key has at least ``min_length`` characters."""
    lines = select_keyed_texts(docs).select(
        "document", posexplode(split("text", "\n")).alias("line_no", "line")
    )
    stripped = lines.withColumn("line", btrim("line", lit(WHITE_SPACE))).filter(
        length("line") >= min_length
    )
    # ``lower`` is much the faster, but would also change letters beyond ASCII.
    key = when(length("line") == octet_length("line"), lower("line")).otherwise(
        translate("line", string.ascii_uppercase, string.ascii_lowercase)
    )
    halves = [xxhash64(lit(name), "key").alias(name) for name in _HASH_COLUMNS]
    return stripped.withColumn("key", key).select(*halves, "document", "line_no")


def build_line_bitmaps(
    docs: DataFrame,
    *,
    min_documents: int = 10,
    min_length: int = 1,
    keep_first: bool = False
) -> DataFrame:
    """``(document, keep_bitmap)`` for each document that loses a line.

    A line's key is the line without ASCII white space at its ends and with A to Z in lower case. A key of at least
    ``min_length`` characters that ``min_documents`` or more documents hold loses all its lines. With ``keep_first``,
    its first line in the order of id and position stays.

    Repeated rows are one document. Rows with a null or shared id count once for each different text.
    """

    def build() -> DataFrame:
        lines = materialize(_hash_lines(docs, min_length))
        # The document is part of the range key, so a very common line spreads over as many partitions as it needs.
        ordered = lines.repartitionByRange(
            *_HASH_COLUMNS, "document"
        ).sortWithinPartitions(*_HASH_COLUMNS, "document", "line_no")
        in_document = Window.partitionBy(*_HASH_COLUMNS, "document").orderBy("line_no")
        firsts = ordered.withColumn("earlier", lag("line_no").over(in_document)).filter(
            "earlier IS NULL"
        )
        place = struct("document", "line_no")
        counted = firsts.groupBy(*_HASH_COLUMNS).agg(
            count("*").alias("n_documents"), F.min(place).alias("first_place")
        )
        dropped = skew_join(
            lines, counted.filter(col("n_documents") >= min_documents), _HASH_COLUMNS
        )
        if keep_first:
            dropped = dropped.filter(place != col("first_place"))
        words = dropped.groupBy(
            "document", _bitmap_word_index(col("line_no")).alias("word_no")
        ).agg(bitwise_not(bit_or(_bit_mask(col("line_no")))).alias("word"))
        bitmap = map_from_entries(sort_array(collect_list(struct("word_no", "word"))))
        return words.groupBy("document").agg(bitmap.alias("keep_bitmap"))

    return materialize_with_cleanup(docs.sparkSession, build)


def apply_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """``(doc_id, n_lines, n_dropped, kept_text)`` for each row, where ``n_lines`` counts the lines before dropping.

    Lines end at line feeds only, and a null or empty text is one empty line. A row without a bitmap, or whose text
    has changed since its bitmap was made, keeps every line. Repeated rows get the same result, other columns are
    ignored, and an empty table gives no rows.
    """

    def kept_of_word(word_no: Column) -> Column:
        word = coalesce(try_element_at("keep_bitmap", word_no), lit(-1))
        lines = F.slice("lines", word_no * 64 + 1, 64)
        return F.filter(
            lines, lambda _, line_no: word.bitwiseAND(_bit_mask(line_no)) != 0
        )

    rows = skew_join(
        select_keyed_texts(docs), bitmaps, ["document"], "left"
    ).withColumn("lines", split("text", "\n"))
    kept = flatten(
        transform(sequence(lit(0), _bitmap_word_index(size("lines") - 1)), kept_of_word)
    )
    return rows.withColumn(
        "kept", when(isnull("keep_bitmap"), col("lines")).otherwise(kept)
    ).select(
        "document.doc_id",
        size("lines").cast("long").alias("n_lines"),
        (size("lines") - size("kept")).cast("long").alias("n_dropped"),
        array_join("kept", "\n").alias("kept_text"),
    )
