import numpy as np
import pytest

from caseloom.llm import bpe, queries
from caseloom.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from caseloom.llm.tokenizer import resolve_tokenizer_path
from tests.llm.corpora import (
    make_corpus,
    library,
    encode_with_reference_tokenizer,
    make_edge_case_rows,
    sha256,
    generate_tokenizer_edge_cases,
)
from tests.support import assert_rows, get_physical_plan, records


def test_merges_lowest_rank_first_and_resolves_overlaps_left_to_right():
    merge_table = bpe.MergeTable(
        np.array([(1, 2, 10), (0, 1, 11), (0, 0, 12), (0, 10, 13), (12, 12, 14)])
    )
    words = [[0, 1, 2], [0, 0, 0], [2], [0, 0, 0, 0, 0], [0], [1, 2, 1, 2]]
    merged = merge_table.merge(
        np.concatenate(words).astype(np.int32), np.array([len(word) for word in words])
    )
    assert merged.to_pylist() == [[13], [12, 0], [2], [14, 0], [0], [10, 10]]


def test_encode_matches_reference_tokenizer_and_round_trips(spark):
    rows = [
        *make_edge_case_rows(),
        *enumerate(generate_tokenizer_edge_cases(1500, 25), start=10),
    ]
    tokens = bpe.encode(
        make_corpus(spark, rows, clashing=True), resolve_tokenizer_path(BYTE_TOKENIZER)
    )
    expected = [
        (doc_id, encode_with_reference_tokenizer(BYTE_TOKENIZER, text))
        for doc_id, text in rows
    ]
    assert_rows(tokens, [(doc_id, len(ids), ids) for doc_id, ids in expected])
    assert_rows(
        bpe.decode(tokens, resolve_tokenizer_path(BYTE_TOKENIZER)),
        [(doc_id, text or "") for doc_id, text in rows],
    )


def test_decode_handles_invalid_sequences_and_unknown_ids(spark):
    id_sequences = [
        *np.random.default_rng(0).integers(0, 260, (300, 6)).tolist(),
        [50256, 99999, 64],
        [],
    ]
    tokens = spark.createDataFrame(
        [*enumerate(id_sequences), (None, None), (-1, [None, -5, 64])],
        ["doc_id", "token_ids"],
    )
    expected = [
        library(BYTE_TOKENIZER).decode(ids, skip_special_tokens=False)
        for ids in id_sequences
    ]
    assert_rows(
        bpe.decode(tokens, resolve_tokenizer_path(BYTE_TOKENIZER)),
        [*enumerate(expected), (None, ""), (-1, "a")],
    )


def test_encode_handles_empty_input_null_text_and_invalid_utf8(spark):
    def round_trip(docs):
        return bpe.encode(
            docs, resolve_tokenizer_path(BYTE_TOKENIZER), packed=True, round_trip=True
        )

    assert_rows(round_trip(make_corpus(spark, [])), [])
    assert_rows(round_trip(make_corpus(spark, [(1, None)])), [(1, 0, b"", "")])
    assert_rows(
        round_trip(spark.sql("SELECT 1 doc_id, string(X'61FF') text")).select(
            "decoded"
        ),
        [("a�",)],
    )


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.ByteLevelCodec(library(WORD_TOKENIZER).to_str(), ".")


def test_query_returns_expected_digests_without_shuffle(spark, sample_dir):
    expected = []
    for doc in records(sample_dir, "documents"):
        ids = np.array(
            encode_with_reference_tokenizer(BYTE_TOKENIZER, doc["text"]), "<u4"
        )
        expected.append(
            (doc["doc_id"], len(ids), sha256(ids.tobytes()), sha256(doc["text"]))
        )
    result = queries.bpe_round_trip(spark, sample_dir)
    assert_rows(result, expected)
    assert "Exchange" not in get_physical_plan(result)
