"""Entry points that apply each corpus operator to the whole ``documents`` table and return one row per document.

Texts and token lists are reported as digests so that results are cheap to compare across runs or systems.
"""

import zlib
from collections.abc import Iterator
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from caseloom.llm import bpe
from caseloom.llm.arrays import list_lengths, lengths_to_offsets
from caseloom.llm.corpus import load_corpus
from caseloom.llm.decontamination import find_contamination
from caseloom.llm.exact_dedup import find_exact_duplicates, sha256
from caseloom.llm.jaccard_join import jaccard_components
from caseloom.llm.licenses import scan_licenses
from caseloom.llm.line_dedup import apply_bitmaps, build_line_bitmaps
from caseloom.llm.quality import fit_quality_model, score_quality
from caseloom.llm.substring_dedup import remove_duplicate_substrings
from caseloom.llm.token_counts import count_tokens
from caseloom.llm.token_files import read_tokens, write_tokens
from caseloom.llm.tokenizer import resolve_tokenizer_path
from caseloom.operators.shape import ensure_parallelism
from caseloom.session import new_work_folder

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"


def _load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_parallelism(load_corpus(spark, data_dir))


def bpe_round_trip(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode every text with byte-level BPE and decode it again."""
    tokenizer_file = resolve_tokenizer_path(BYTE_TOKENIZER, tokenizer_dir)
    tokens_df = bpe.encode(
        load_corpus(spark, data_dir), tokenizer_file, packed=True, round_trip=True
    )
    digest_cols = sha256(col("token_ids")).alias("ids_sha256"), sha256(
        col("decoded")
    ).alias("decoded_sha256")
    return tokens_df.select("doc_id", "n_tokens", *digest_cols)


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group texts that are identical after whitespace normalization, and identify the document to keep per group."""
    return find_exact_duplicates(_load_documents(spark, data_dir)).withColumnRenamed(
        "digest", "text_sha256"
    )


def line_dedup(
    spark: SparkSession, data_dir: str, *, min_documents: int = 10
) -> DataFrame:
    """Remove every line that occurs in at least ``min_documents`` documents."""
    docs = _load_documents(spark, data_dir)
    deduped_df = apply_bitmaps(
        docs, build_line_bitmaps(docs, min_documents=min_documents)
    )
    return deduped_df.select(
        "doc_id", "n_lines", "n_dropped", sha256(col("kept_text")).alias("kept_sha256")
    )


def token_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    limit: int = 2048,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Count each document's bytes and tokens, and flag those that exceed a context length of ``limit`` tokens."""
    counts_df = count_tokens(
        _load_documents(spark, data_dir),
        resolve_tokenizer_path(WORD_TOKENIZER, tokenizer_dir),
    )
    return counts_df.withColumn("over_limit", col("n_tokens") > limit)


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of documents whose five-word shingles have a Jaccard similarity of at least 0.75."""
    return jaccard_components(_load_documents(spark, data_dir))


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality classifier on weak labels from the corpus, and score every document."""
    docs = _load_documents(spark, data_dir)
    return score_quality(docs, fit_quality_model(docs))


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the licenses whose text or notice appears in each document."""
    return scan_licenses(_load_documents(spark, data_dir))


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every substring of 35 or more words that occurs more than once in the corpus."""
    deduped_df = remove_duplicate_substrings(_load_documents(spark, data_dir))
    return deduped_df.select(
        "doc_id", "n_words", "n_removed", sha256(col("kept_text")).alias("kept_sha256")
    )


def _with_checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        token_ids = memoryview(
            batch["token_ids"].flatten().to_numpy().astype("<i4", copy=False)
        )
        offsets = lengths_to_offsets(list_lengths(batch["token_ids"])).tolist()
        checksums = pa.array(
            [zlib.crc32(token_ids[start:stop]) for start, stop in pairwise(offsets)],
            pa.int64(),
        )
        yield batch.drop_columns("token_ids").append_column("ids_crc32", checksums)


def token_export(
    spark: SparkSession,
    data_dir: str,
    *,
    end_id: int = 1,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the corpus as token files, then read them back and return each document's offset, length and checksum."""
    folder = output_dir or new_work_folder(spark, "tokens")
    write_tokens(
        _load_documents(spark, data_dir),
        folder,
        resolve_tokenizer_path(WORD_TOKENIZER, tokenizer_dir),
        end_id=end_id,
    )
    schema = "doc_id BIGINT, start BIGINT, n_tokens BIGINT, ids_crc32 BIGINT"
    return read_tokens(spark, folder).mapInArrow(_with_checksums, schema)


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain text from an item in the ``benchmark`` table."""
    return find_contamination(
        _load_documents(spark, data_dir), load_corpus(spark, data_dir, "benchmark")
    )
