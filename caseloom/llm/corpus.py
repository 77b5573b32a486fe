"""Corpus table schemas and helpers for joining per-document results back to the source rows."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    isnull,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)

from caseloom.functions.columns import quoted, make_unique_column_names

SCHEMAS = {
    "documents": "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
    "benchmark": "item_id BIGINT, text STRING",
}
# ASCII white space: space, tab, line feed, vertical tab, form feed and carriage return.
WHITE_SPACE = " \t\n\v\f\r"
DOCUMENT_FIELD = "document STRUCT<no_id: BOOLEAN, doc_id: BIGINT, text_hash: BIGINT>"


def load_corpus(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def _doc_id() -> Column:
    return col("doc_id").cast("long").alias("doc_id")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit("")).alias("text")


def document_key() -> Column:
    """Build a document's join key: never null, equal for duplicate rows, and ordered by id with nulls last."""
    return struct(
        isnull("doc_id").alias("no_id"),
        _doc_id(),
        xxhash64(text_or_empty()).alias("text_hash"),
    )


def select_utf8_texts(docs: DataFrame) -> DataFrame:
    """Select ``(doc_id, text)`` for character-level operators, replacing invalid UTF-8 bytes with U+FFFD."""
    return docs.select(_doc_id(), make_valid_utf8(text_or_empty()).alias("text"))


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select ``(document, text)`` for operators that join their results back to the source rows."""
    return docs.select(document_key().alias("document"), text_or_empty())


def hint_shuffle_hash(per_document_df: DataFrame) -> DataFrame:
    """Hint a shuffle hash join with this narrow table as the build side, to avoid sorting the document texts.

    The table grows with the corpus, so it is always shuffled and never broadcast.
    """
    return per_document_df.hint("shuffle_hash")


def _with_document_key(docs: DataFrame) -> tuple[DataFrame, str]:
    key_col = make_unique_column_names(["document"], docs.columns)["document"]
    return docs.withColumn(key_col, document_key()), key_col


def semi_join_documents(docs: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose ``document`` key is in ``keys_df``, deduplicated by that key."""
    keyed_df, key_col = _with_document_key(docs)
    matched_df = keyed_df.dropDuplicates([key_col]).join(
        hint_shuffle_hash(keys_df.select(col("document").alias(key_col))),
        key_col,
        "left_semi",
    )
    return matched_df.select(*map(quoted, docs.columns))


def anti_join_documents(docs: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose ``document`` key is not in ``keys_df``."""
    keyed_df, key_col = _with_document_key(docs)
    unmatched_df = keyed_df.join(
        keys_df.select(col("document").alias(key_col)), key_col, "left_anti"
    )
    return unmatched_df.select(*map(quoted, docs.columns))
