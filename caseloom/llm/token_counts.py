"""Count tokens exactly, splitting large documents into overlapping chunks that are encoded in parallel.

Tokens near the ends of a chunk are unreliable because a word may be split there. Adjacent chunks are therefore spliced
inside their overlap (the ``seam``), at a stable boundary: a character offset where both start a pre-token. A word-local
tokenizer scans left to right, has no lookbehind and merges only within a pre-token. The left chunk therefore matches
the full text's tokenization until near its own end, and the right chunk matches it from any shared pre-token start.
If any overlap has no stable boundary, the document is re-encoded with larger overlaps.
"""

import json
from collections.abc import Iterator
from functools import reduce
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    inline,
    min_by,
    octet_length,
    when,
    zeroifnull,
)
from tokenizers import Encoding

from caseloom.llm.arrays import list_lengths
from caseloom.llm.corpus import DOCUMENT_FIELD, select_keyed_texts, select_utf8_texts
from caseloom.llm.tokenizer import HuggingFaceEncoder, BroadcastTokenizer, is_word_local
from caseloom.llm.words import split_batches
from caseloom.session import materialize_with_cleanup, materialize

CHUNK_SIZE = 2**15
OVERLAP = 256
_OVERLAP_GROWTH_FACTOR = 8
# Number of characters the pre-tokenizer may look ahead from the start of a pre-token, e.g. to match "'ll".
_LOOK_AHEAD = 3
_BOUNDARY_TYPE = pa.struct(
    {"seam": pa.int64(), "at": pa.int64(), "side": pa.int64(), "surplus": pa.int64()}
)


def _find_stable_boundaries(
    encoding: Encoding, n_chars: int, margin: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and character offsets of tokens that start a pre-token away from the chunk's ends.

    The ``margin`` at each end is wide enough to cover a truncated special token. The last pre-token before the trailing
    margin is excluded because it may be incomplete.
    """
    starts, ends = np.array(encoding.offsets, np.int64).reshape(-1, 2).T
    is_pretoken_start = np.diff(np.array(encoding.word_ids, np.int64)) != 0
    token_indices = 1 + np.flatnonzero(is_pretoken_start & (ends[:-1] <= starts[1:]))
    token_indices = token_indices[
        (starts[token_indices] >= margin) & (starts[token_indices] <= n_chars - margin)
    ][:-1]
    return token_indices, starts[token_indices]


def _split_into_chunks(texts_df: DataFrame, chunk_size: int, overlap: int) -> DataFrame:
    """Split each text into one row per ``chunk_size`` characters, each extended by the next ``overlap`` characters."""

    def split_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            chunks = [
                (
                    row,
                    start,
                    start + chunk_size + overlap >= len(text),
                    text[start : start + chunk_size + overlap],
                )
                for row, text in enumerate(batch["text"].to_pylist())
                for start in range(0, max(len(text) - overlap, 1), chunk_size)
            ]
            rows, *columns = map(pa.array, zip(*chunks))
            yield pa.record_batch(
                [batch["document"].take(rows), *columns],
                ["document", "start", "is_last", "text"],
            )

    schema = f"{DOCUMENT_FIELD}, start BIGINT, is_last BOOLEAN, text STRING"
    n_partitions = int(texts_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return texts_df.mapInArrow(split_texts, schema).repartition(
        n_partitions, "document", "start"
    )


def _encode_chunks(
    chunks_df: DataFrame,
    broadcast_tokenizer: BroadcastTokenizer,
    chunk_size: int,
    overlap: int,
    margin: int,
) -> DataFrame:
    """Return each chunk's token count and candidate splice points, with the ``surplus`` tokens each would discard."""

    def encode_chunk(start: int, is_last: bool, text: str) -> tuple[int, list[tuple]]:
        encoding = broadcast_tokenizer.get().tokenizer.encode(
            text, add_special_tokens=False
        )
        token_indices, offsets = _find_stable_boundaries(encoding, len(text), margin)
        in_leading_overlap = (offsets < overlap) & (start > 0)
        in_trailing_overlap = (offsets >= chunk_size) & (not is_last)
        return len(encoding), [
            *(
                (start, offset, 1, token_idx)
                for token_idx, offset in zip(
                    token_indices[in_leading_overlap], offsets[in_leading_overlap]
                )
            ),
            *(
                (start + chunk_size, offset - chunk_size, 0, len(encoding) - token_idx)
                for token_idx, offset in zip(
                    token_indices[in_trailing_overlap], offsets[in_trailing_overlap]
                )
            ),
        ]

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            counts, boundaries = zip(
                *map(
                    encode_chunk,
                    *batch.select(["start", "is_last", "text"]).to_pydict().values(),
                )
            )
            counts_batch = batch.select(["document"]).append_column(
                "n_tokens", pa.array(counts)
            )
            yield counts_batch.append_column(
                "boundaries", pa.array(boundaries, pa.list_(_BOUNDARY_TYPE))
            )

    boundary_schema = "STRUCT<seam: BIGINT, at: BIGINT, side: BIGINT, surplus: BIGINT>"
    return chunks_df.mapInArrow(
        encode_batches,
        f"{DOCUMENT_FIELD}, n_tokens BIGINT, boundaries ARRAY<{boundary_schema}>",
    )


def _merge_chunk_counts(encoded_df: DataFrame) -> DataFrame:
    """Return each document's ``n_tokens``, or null if any two adjacent chunks have no boundary in common."""
    common_boundaries_df = (
        encoded_df.select("document", inline("boundaries"))
        .groupBy("document", "seam", "at")
        .agg(
            F.sum("surplus").alias("surplus"),
            ((count("*") == 2) & (F.sum("side") == 1)).alias("is_common"),
        )
        .filter("is_common")
    )
    splice_points_df = common_boundaries_df.groupBy("document", "seam").agg(
        min_by("surplus", "at").alias("surplus")
    )
    surplus_df = splice_points_df.groupBy("document").agg(
        count("*").alias("n_seams"), F.sum("surplus").alias("surplus")
    )
    totals_df = encoded_df.groupBy("document").agg(
        count("*").alias("n_chunks"), F.sum("n_tokens").alias("n_tokens")
    )
    is_aligned = zeroifnull("n_seams") == col("n_chunks") - 1
    n_tokens = when(is_aligned, col("n_tokens") - zeroifnull("surplus")).alias(
        "n_tokens"
    )
    return totals_df.join(surplus_df, "document", "left").select("document", n_tokens)


def _count_in_chunks(
    texts_df: DataFrame,
    broadcast_tokenizer: BroadcastTokenizer,
    chunk_size: int,
    overlap: int,
    margin: int,
) -> DataFrame:
    pending_df = texts_df.dropDuplicates(["document"])
    completed_dfs = []
    while True:
        chunk_size = max(chunk_size, overlap)
        encoded_df = materialize(
            _encode_chunks(
                _split_into_chunks(pending_df, chunk_size, overlap),
                broadcast_tokenizer,
                chunk_size,
                overlap,
                margin,
            )
        )
        counts_df = materialize(_merge_chunk_counts(encoded_df))
        completed_dfs.append(counts_df.filter("n_tokens IS NOT NULL"))
        unaligned_df = counts_df.filter("n_tokens IS NULL")
        if unaligned_df.isEmpty():
            break
        pending_df = materialize(pending_df.join(unaligned_df, "document", "left_semi"))
        overlap = overlap * _OVERLAP_GROWTH_FACTOR
    return reduce(DataFrame.union, completed_dfs)


def _count_unchunked(
    texts_df: DataFrame, broadcast_tokenizer: BroadcastTokenizer
) -> DataFrame:
    def count_batch_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            n_bytes = pc.binary_length(batch["text"]).cast(pa.int64())
            token_ids = broadcast_tokenizer.get().encode(batch["text"])
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_bytes": n_bytes,
                    "n_tokens": list_lengths(token_ids),
                }
            )

    return texts_df.mapInArrow(
        count_batch_tokens, "doc_id BIGINT, n_bytes BIGINT, n_tokens BIGINT"
    )


def count_tokens(
    docs: DataFrame,
    tokenizer_file: str,
    *,
    chunk_size: int = CHUNK_SIZE,
    overlap: int = OVERLAP,
) -> DataFrame:
    """Return ``(doc_id, n_bytes, n_tokens)`` for each row, matching a full-text encoding with a ``tokenizers`` file.

    No special tokens are added, and any that appear literally in a text count as one token each. Texts of up to
    ``chunk_size`` bytes are counted without chunking or a shuffle. The same applies to all texts if the tokenizer is
    not known to be word-local.

    A null or empty text has zero bytes and zero tokens. Rows with null or duplicate IDs, and duplicate rows, each get
    the count for their own text. Other columns are ignored, and empty input returns no rows.
    """
    if min(chunk_size, overlap) < 1:
        raise ValueError("chunk_size and overlap must be positive")
    texts_df = select_utf8_texts(docs)
    broadcast_tokenizer = BroadcastTokenizer(
        docs.sparkSession, tokenizer_file, HuggingFaceEncoder
    )
    tokenizer_config = json.loads(Path(tokenizer_file).read_text("utf-8"))
    if not is_word_local(tokenizer_config):
        return _count_unchunked(texts_df, broadcast_tokenizer)
    margin = _LOOK_AHEAD + max(
        (len(token["content"]) for token in tokenizer_config["added_tokens"]), default=0
    )
    is_large = octet_length("text") > chunk_size
    large_df = select_keyed_texts(texts_df.filter(is_large))
    small_df = texts_df.filter(~is_large)
    chunked_counts_df = materialize_with_cleanup(
        docs.sparkSession,
        lambda: _count_in_chunks(
            large_df, broadcast_tokenizer, chunk_size, overlap, margin
        ),
    )
    large_counts_df = large_df.select(
        "document", octet_length("text").alias("n_bytes")
    ).join(chunked_counts_df, "document", "left")
    return _count_unchunked(small_df, broadcast_tokenizer).union(
        large_counts_df.select("document.doc_id", "n_bytes", "n_tokens")
    )
