"""Training data pipeline: quality filtering, exact and near deduplication, benchmark decontamination and tokenization.

Each stage takes the full output of the previous stage. All but the last preserve the input columns, regardless of
their names. The first stage drops texts that are null or contain no words, and the second drops duplicate rows.
Deduplication keeps the smallest id in each group (nulls last). Texts are never truncated, and empty input produces
empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from caseloom.llm import bpe
from caseloom.llm.corpus import load_corpus
from caseloom.llm.decontamination import drop_contaminated
from caseloom.llm.exact_dedup import drop_exact_duplicates, sha256
from caseloom.llm.jaccard_join import drop_near_duplicates
from caseloom.llm.quality import fit_quality_model, filter_by_quality
from caseloom.llm.queries import BYTE_TOKENIZER
from caseloom.llm.tokenizer import resolve_tokenizer_path
from caseloom.operators.shape import ensure_parallelism
from caseloom.session import materialize_with_cleanup, materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a quality classifier on ``docs`` and keep the documents it accepts."""
    return filter_by_quality(docs, fit_quality_model(docs))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents whose texts are identical after whitespace normalization."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per connected component of near duplicates (Jaccard similarity >= 0.75 on 5-word shingles)."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table in ``sf_dir``."""
    return drop_contaminated(docs, load_corpus(spark, sf_dir, "benchmark"))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize into ``(doc_id, n_tokens, token_ids, decoded_sha256)``. The digest lets consumers verify the round trip."""
    tokens = bpe.encode(docs, resolve_tokenizer_path(BYTE_TOKENIZER), round_trip=True)
    return tokens.withColumn("decoded_sha256", sha256(tokens["decoded"])).drop(
        "decoded"
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("exact_dedup", remove_exact_copies),
    ("jaccard_join", remove_near_copies),
    ("decontamination", remove_contaminated),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on the ``documents`` table in ``sf_dir``, materializing each stage's output as Parquet."""

    def apply_stages() -> DataFrame:
        docs = ensure_parallelism(load_corpus(spark, sf_dir))
        *filter_stages, final_stage = (stage for _, stage in STAGES)
        for stage in filter_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return final_stage(spark, docs, sf_dir)

    return materialize_with_cleanup(spark, apply_stages)
