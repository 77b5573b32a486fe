"""Store a tokenized corpus as Parquet files for sequential reads or document lookups by training jobs.

``<folder>/tokens`` has one file per ``doc_id`` range, in ascending order, with each document's token IDs in a list
column. ``<folder>/shards`` stores each file's start offset in the global token stream. It is written last, so a corpus
without it is incomplete. Small row groups and pages, both with statistics, enable data skipping for ``doc_id`` lookups,
and column pruning lets readers of counts and offsets skip the token IDs.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, spark_partition_id, xxhash64

from caseloom.llm.arrays import to_list_array, list_lengths, lengths_to_offsets
from caseloom.llm.corpus import select_utf8_texts
from caseloom.llm.tokenizer import HuggingFaceEncoder, BroadcastTokenizer
from caseloom.llm.words import split_batches
from caseloom.operators.joins import broadcast_if_small

ROW_GROUP_BYTES = 8 * 2**20
PAGE_ROWS = 128
_TOKENS_SCHEMA = "doc_id BIGINT, shard INT, start_in_shard BIGINT, n_tokens BIGINT, token_ids ARRAY<INT>"
# Parquet writer options per encoding. Dictionary encoding suits vocabulary IDs; delta encoding suits IDs close in value.
_ENCODING_OPTIONS = {
    "dictionary": {"parquet.enable.dictionary": "true"},
    "delta": {"parquet.enable.dictionary": "false", "parquet.writer.version": "v2"},
}


def write_tokens(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    *,
    end_id: int | None = None,
    shards: int | None = None,
    encoding: str = "dictionary",
    row_group_bytes: int = ROW_GROUP_BYTES,
    page_rows: int = PAGE_ROWS,
) -> None:
    """Encode every row with a ``tokenizers`` file, append ``end_id`` if given, and write a new corpus.

    ``shards`` is the number of output files and defaults to ``spark.sql.shuffle.partitions``. An existing corpus is
    never overwritten.

    A null or empty text produces only ``end_id``, and long texts are not truncated. Every row is written, including
    duplicates. Null IDs sort last, and rows with the same ID are ordered by a hash of their text. Other columns are
    ignored, and empty input produces an empty corpus.
    """
    if encoding not in _ENCODING_OPTIONS:
        raise ValueError(f"encoding must be one of {', '.join(_ENCODING_OPTIONS)}")
    spark = docs.sparkSession
    broadcast_tokenizer = BroadcastTokenizer(spark, tokenizer_file, HuggingFaceEncoder)

    def encode_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token_offset = 0
        for batch in split_batches(batches):
            encoded = broadcast_tokenizer.get().encode(batch["text"])
            token_ids = encoded.flatten().to_numpy()
            counts = list_lengths(encoded)
            if end_id is not None:
                token_ids = np.insert(token_ids, np.cumsum(counts), end_id)
                counts = counts + 1
            columns = {"doc_id": batch["doc_id"], "shard": batch["shard"]}
            columns |= {
                "start_in_shard": token_offset + lengths_to_offsets(counts)[:-1],
                "n_tokens": counts,
            }
            yield pa.record_batch(
                columns | {"token_ids": to_list_array(token_ids, counts)}
            )
            token_offset += len(token_ids)

    sort_keys = [asc_nulls_last("doc_id"), xxhash64("text")]
    shards = shards or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sorted_df = (
        select_utf8_texts(docs)
        .repartitionByRange(shards, *sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    write_options = {
        "parquet.block.size": row_group_bytes,
        "parquet.page.row.count.limit": page_rows,
        "parquet.page.size.row.check.min": 1,
        **_ENCODING_OPTIONS[encoding],
    }
    tokens_df = sorted_df.withColumn("shard", spark_partition_id()).mapInArrow(
        encode_shard, _TOKENS_SCHEMA
    )
    tokens_df.write.options(**write_options).parquet(
        f"{folder}/tokens", compression="zstd"
    )

    shard_sizes_df = (
        _read_token_table(spark, folder)
        .groupBy("shard")
        .agg(F.sum("n_tokens").alias("size"))
    )
    shard_start = F.sum("size").over(Window.orderBy("shard")) - col("size")
    shard_sizes_df.select("shard", shard_start.alias("shard_start")).write.parquet(
        f"{folder}/shards"
    )


def _read_token_table(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(_TOKENS_SCHEMA).parquet(f"{folder}/tokens")


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``(doc_id, start, n_tokens, token_ids)``, where ``start`` is the document's global token offset.

    Filters on ``doc_id`` and column selections are pushed down to the Parquet scan.
    """
    shard_offsets_df = spark.read.schema("shard INT, shard_start BIGINT").parquet(
        f"{folder}/shards"
    )
    tokens_df = _read_token_table(spark, folder).join(
        broadcast_if_small(shard_offsets_df), "shard"
    )
    start = col("shard_start") + col("start_in_shard")
    return tokens_df.select("doc_id", start.alias("start"), "n_tokens", "token_ids")
