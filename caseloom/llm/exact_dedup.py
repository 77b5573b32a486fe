"""Deduplicate documents whose texts are identical after whitespace normalization.

To avoid skew, duplicates are aggregated in three stages so that no task receives every copy of a text: within each
task, per digest and salt, and finally across salts. Every stage groups by the full content as well as its digest, so a
hash collision never causes different texts to be treated as duplicates.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, regexp_replace, sha2, spark_partition_id

from caseloom.llm.corpus import select_keyed_texts, semi_join_documents
from caseloom.operators.joins import skew_join
from caseloom.session import materialize_with_cleanup

NUM_SALTS = 256
# Matches runs of ASCII whitespace, except a single space, which is already normalized.
_IRREGULAR_WHITE_SPACE = r"[\x20\x09-\x0D](?:[\x20\x09-\x0D]+|(?<!\x20))"


def sha256(content: Column) -> Column:
    """Return the SHA-256 digest of a string or binary column as lowercase hex."""
    return sha2(content, 256)


def _normalize_and_hash(
    docs: DataFrame, digest: Callable[[Column], Column]
) -> DataFrame:
    normalized = select_keyed_texts(docs).select(
        "document", regexp_replace("text", _IRREGULAR_WHITE_SPACE, " ").alias("content")
    )
    return normalized.withColumn("digest", digest(col("content")))


def _aggregate_by_content(hashed_docs: DataFrame, salts: int) -> DataFrame:
    """Return ``(digest, content, keeper, group_size)`` for each distinct content."""
    # Map-side aggregation is the first stage: each task has a single salt, so it shuffles each content only once.
    salted_groups = (
        hashed_docs.withColumn("salt", spark_partition_id() % salts)
        .groupBy("digest", "salt", "content")
        .agg(F.min("document").alias("keeper"), count("*").alias("group_size"))
    )
    return salted_groups.groupBy("digest", "content").agg(
        F.min("keeper").alias("keeper"), F.sum("group_size").alias("group_size")
    )


def _build_duplicate_groups(hashed_docs: DataFrame, salts: int) -> DataFrame:
    return materialize_with_cleanup(
        hashed_docs.sparkSession,
        lambda: _aggregate_by_content(hashed_docs, salts).drop("content"),
    )


def find_exact_duplicates(
    docs: DataFrame,
    *,
    salts: int = NUM_SALTS,
    digest: Callable[[Column], Column] = sha256
) -> DataFrame:
    """Return ``(doc_id, keep_id, group_size, kept, digest)`` for each row.

    Texts are duplicates if they are identical after collapsing each run of ASCII whitespace to one space. ``digest`` is
    computed on this normalized text. Each group keeps the document with the smallest id; a null id is kept only if the
    group has no non-null id.

    Null text is treated as empty, and long texts are not truncated. Duplicate rows each count toward ``group_size`` and
    get the same ``kept`` value. Other columns are ignored, and empty input returns no rows.
    """
    hashed_docs = _normalize_and_hash(docs, digest)
    groups = _build_duplicate_groups(hashed_docs, salts)
    # If there are no hash collisions, the digest alone can be the join key, which avoids shuffling the text.
    if groups.groupBy("digest").count().filter("count > 1").isEmpty():
        members = skew_join(hashed_docs.drop("content"), groups, ["digest"], "left")
    else:
        members = skew_join(
            hashed_docs,
            _aggregate_by_content(hashed_docs, salts),
            ["digest", "content"],
            "left",
        )
    return members.select(
        "document.doc_id",
        col("keeper.doc_id").alias("keep_id"),
        "group_size",
        (col("document") == col("keeper")).alias("kept"),
        "digest",
    )


def drop_exact_duplicates(docs: DataFrame, *, salts: int = NUM_SALTS) -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` keeps, preserving all columns. Duplicate rows collapse to one."""
    return semi_join_documents(
        docs,
        _build_duplicate_groups(_normalize_and_hash(docs, sha256), salts).select(
            col("keeper").alias("document")
        ),
    )
