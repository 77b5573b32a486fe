import zlib
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from caseloom.llm import queries
from caseloom.llm.queries import WORD_TOKENIZER
from caseloom.llm.token_files import read_tokens, write_tokens
from caseloom.llm.tokenizer import resolve_tokenizer_path
from tests.llm.corpora import (
    by_id,
    make_corpus,
    encode_with_reference_tokenizer,
    make_edge_case_rows,
    generate_prose,
    generate_tokenizer_edge_cases,
)
from tests.support import assert_rows, get_physical_plan, records


def open_token_files(folder):
    return [
        pq.ParquetFile(path)
        for path in sorted(Path(folder, "tokens").glob("*.parquet"))
    ]


def test_round_trip_preserves_rows_with_contiguous_offsets(spark, output_dir):
    rows = [
        *make_edge_case_rows(),
        *enumerate(generate_tokenizer_edge_cases(800, 25), start=10),
    ]
    write_tokens(
        make_corpus(spark, rows, clashing=True),
        output_dir,
        resolve_tokenizer_path(WORD_TOKENIZER),
        end_id=1,
        shards=4,
    )
    tokens_df = read_tokens(spark, output_dir)
    expected = [
        (doc_id, [*encode_with_reference_tokenizer(WORD_TOKENIZER, text), 1])
        for doc_id, text in sorted(rows, key=by_id)
    ]
    assert_rows(tokens_df.select("doc_id", "token_ids"), expected)

    doc_ids, starts, counts, _ = zip(*tokens_df.orderBy("start").collect())
    assert list(starts) == [0, *np.cumsum(counts)[:-1]]
    file_doc_ids = [
        doc_id
        for file in open_token_files(output_dir)
        for doc_id in file.read()["doc_id"].to_pylist()
    ]
    assert list(doc_ids) == file_doc_ids == [doc_id for doc_id, _ in expected]


@pytest.mark.parametrize(
    ("encoding", "name"),
    [("dictionary", "DICTIONARY"), ("delta", "DELTA_BINARY_PACKED")],
)
def test_layout_supports_predicate_pushdown_and_column_pruning(
    spark, output_dir, encoding, name
):
    docs = make_corpus(
        spark, [(doc_id, generate_prose(doc_id, 100)) for doc_id in range(400)]
    )
    options = {
        "shards": 1,
        "encoding": encoding,
        "row_group_bytes": 30_000,
        "page_rows": 8,
    }
    write_tokens(docs, output_dir, resolve_tokenizer_path(WORD_TOKENIZER), **options)
    (file,) = open_token_files(output_dir)
    id_column = file.metadata.row_group(0).column(0)
    token_column = file.metadata.row_group(0).column(4)
    assert file.metadata.num_row_groups > 2 and name in str(token_column.encodings)
    assert id_column.has_column_index and token_column.has_offset_index

    filtered_df = read_tokens(spark, output_dir).filter("doc_id = 321")
    assert_rows(
        filtered_df.select("token_ids"),
        [(encode_with_reference_tokenizer(WORD_TOKENIZER, generate_prose(321, 100)),)],
    )
    plan = get_physical_plan(filtered_df.select("start", "n_tokens"))
    assert "EqualTo(doc_id,321)" in plan and "token_ids" not in plan


def test_empty_table_writes_empty_corpus_that_is_not_overwritten(spark, output_dir):
    write_tokens(
        make_corpus(spark, []), output_dir, resolve_tokenizer_path(WORD_TOKENIZER)
    )
    with pytest.raises(AnalysisException, match="already exists"):
        write_tokens(
            make_corpus(spark, [(1, "a")]),
            output_dir,
            resolve_tokenizer_path(WORD_TOKENIZER),
        )
    assert_rows(read_tokens(spark, output_dir), [])


def test_query_matches_reference_tokenizer(spark, sample_dir):
    expected, start = [], 0
    for doc in sorted(records(sample_dir, "documents"), key=lambda doc: doc["doc_id"]):
        token_ids = np.array(
            [*encode_with_reference_tokenizer(WORD_TOKENIZER, doc["text"]), 1], "<u4"
        )
        expected.append((doc["doc_id"], start, len(token_ids), zlib.crc32(token_ids)))
        start += len(token_ids)
    assert_rows(queries.token_export(spark, sample_dir), expected)
