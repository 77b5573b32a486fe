import pytest
from tokenizers import Tokenizer, pre_tokenizers

from caseloom.llm import queries
from caseloom.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from caseloom.llm.token_counts import count_tokens
from caseloom.llm.tokenizer import resolve_tokenizer_path
from tests.llm.corpora import (
    make_corpus,
    encode_with_reference_tokenizer,
    make_edge_case_rows,
    generate_prose,
    generate_tokenizer_edge_cases,
)
from tests.support import assert_rows, records


def compute_expected_counts(tokenizer_name, rows):
    return [
        (
            doc_id,
            len((text or "").encode()),
            len(encode_with_reference_tokenizer(tokenizer_name, text)),
        )
        for doc_id, text in rows
    ]


@pytest.mark.parametrize("name", [WORD_TOKENIZER, BYTE_TOKENIZER])
def test_chunked_counts_match_full_text_counts(spark, name):
    # The first three texts contain long spans with no boundary, so merging their chunks requires a wider overlap.
    texts = [
        "ab" * 1500,
        generate_prose(1, 60) + " " * 700 + generate_prose(2, 60),
        "e" + "̣́" * 400,
        "<|endoftext|>" * 90,
    ]
    rows = [
        *make_edge_case_rows(),
        *enumerate([*texts, *generate_tokenizer_edge_cases(300, 400)], start=10),
    ]
    counts = count_tokens(
        make_corpus(spark, rows, clashing=True),
        resolve_tokenizer_path(name),
        chunk_size=97,
        overlap=60,
    )
    assert_rows(counts, compute_expected_counts(name, rows))


def test_context_dependent_tokenizer_skips_chunking_and_truncation(spark, tmp_path):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(BYTE_TOKENIZER))
    text = generate_prose(3, 200).replace(". ", ".\n")
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    expected = len(tokenizer.encode(text))
    tokenizer.enable_truncation(8)
    tokenizer.save(path := str(tmp_path / "tokenizer.json"))
    assert_rows(
        count_tokens(make_corpus(spark, [(1, text)]), path, chunk_size=50).select(
            "n_tokens"
        ),
        [(expected,)],
    )


def test_empty_table(spark):
    assert_rows(
        count_tokens(make_corpus(spark, []), resolve_tokenizer_path(WORD_TOKENIZER)), []
    )


def test_query_matches_reference_tokenizer(spark, sample_dir):
    rows = [(doc["doc_id"], doc["text"]) for doc in records(sample_dir, "documents")]
    expected = [
        (*row, row[2] > 2048) for row in compute_expected_counts(WORD_TOKENIZER, rows)
    ]
    assert_rows(queries.token_counts(spark, sample_dir), expected)
