import pytest

import corpus_pipeline
from caseloom.llm.queries import BYTE_TOKENIZER
from caseloom.session import materialize
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    make_corpus,
    encode_with_reference_tokenizer,
    make_edge_case_rows,
    generate_prose,
    sha256,
)
from tests.support import assert_rows

QUESTION = generate_prose("question", 30)
CLEAN_ROWS = [(doc_id, generate_prose(doc_id, 150)) for doc_id in range(100, 160)]
# Synthetic rows that each filtering stage should remove, in stage order.
BAD_ROWS_BY_STAGE = [
    [
        (doc_id, generate_prose(doc_id, 90).upper().replace(" ", "!! "))
        for doc_id in range(200, 212)
    ],
    [(300, CLEAN_ROWS[0][1]), (301, CLEAN_ROWS[1][1].replace(". ", ".\n"))],
    [(400, CLEAN_ROWS[2][1] + " And one more sentence.")],
    [(500, f"{generate_prose(500, 70)} {QUESTION} {generate_prose(501, 70)}")],
]


@pytest.fixture
def folder(spark, tmp_path):
    make_corpus(spark, [(1, QUESTION)]).toDF("item_id", "text").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    return str(tmp_path)


def test_each_stage_removes_expected_rows_and_preserves_columns(spark, folder):
    rows = CLEAN_ROWS + [row for bad_rows in BAD_ROWS_BY_STAGE for row in bad_rows]
    docs = make_corpus(spark, rows, clashing=True)
    for (_, stage), bad_rows in zip(
        corpus_pipeline.STAGES[:-1], BAD_ROWS_BY_STAGE, strict=True
    ):
        docs, rows = materialize(stage(spark, docs, folder)), [
            row for row in rows if row not in bad_rows
        ]
        assert_rows(docs, [(*row, *CONFLICTING_COLUMNS) for row in rows])


@pytest.mark.parametrize(
    "rows", [CLEAN_ROWS + make_edge_case_rows(), []], ids=["odd", "empty"]
)
def test_run_tokenizes_retained_documents(spark, folder, rows):
    make_corpus(spark, rows).write.parquet(f"{folder}/documents.parquet")
    retained_rows = {row for row in rows if (row[1] or "").strip()} - {
        (None, generate_prose("twice", 80))
    }
    encoded = [
        (doc_id, encode_with_reference_tokenizer(BYTE_TOKENIZER, text), sha256(text))
        for doc_id, text in retained_rows
    ]
    assert_rows(
        corpus_pipeline.run(spark, folder),
        [(key, len(ids), ids, digest) for key, ids, digest in encoded],
    )
