from collections import Counter

from caseloom.llm import queries, sql
from caseloom.llm.line_dedup import apply_bitmaps, build_line_bitmaps
from tests.llm.corpora import (
    ascii_lower,
    assert_matches_corpus_sql,
    make_corpus,
    make_edge_case_rows,
)
from tests.support import assert_rows, get_physical_plan


def brute_force_line_dedup(rows, min_documents):
    def normalize(line):
        return ascii_lower(line).strip(" \t\n\v\f\r")

    doc_frequency = Counter(
        key
        for _, text in set(rows)
        for key in set(map(normalize, (text or "").split("\n")))
    )
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept_lines = [
            line
            for line in lines
            if not normalize(line) or doc_frequency[normalize(line)] < min_documents
        ]
        yield doc_id, len(lines), len(lines) - len(kept_lines), "\n".join(kept_lines)


def test_matches_brute_force_on_edge_cases(spark):
    rows = [
        *make_edge_case_rows(),
        (10, "Menu É\nown\n\n menu É\r"),
        (11, "MENU É"),
        (None, "menu É\nmenu é\n menu É\n"),
        (
            12,
            "\n".join(
                "menu É" if line_no % 63 in (0, 1) else f"line {line_no}"
                for line_no in range(5000)
            ),
        ),
        *[(13, "only here\nonly here\nonly here")] * 3,
        *((doc_id, "in two\n \n") for doc_id in (14, 15)),
    ]
    docs = make_corpus(spark, rows, clashing=True)
    for min_documents in (2, 4):
        cleaned = apply_bitmaps(
            docs, build_line_bitmaps(docs, min_documents=min_documents)
        )
        assert_rows(cleaned, brute_force_line_dedup(rows, min_documents))


def test_keep_first_and_min_length_preserve_first_occurrence_and_short_lines(spark):
    docs = make_corpus(
        spark, [(None, "footer"), (2, "x\nfooter\nFooter"), (3, "footer\nx")]
    )
    cleaned = apply_bitmaps(
        docs, build_line_bitmaps(docs, min_documents=2, min_length=2, keep_first=True)
    )
    assert_rows(cleaned, [(None, 1, 1, ""), (2, 3, 1, "x\nfooter"), (3, 2, 1, "x")])


def test_sparse_bitmaps_store_only_words_with_dropped_lines(spark):
    docs = make_corpus(spark, [(1, "\n" * 130 + "footer"), (2, "footer"), (3, "clean")])
    bitmaps = build_line_bitmaps(docs, min_documents=2).select(
        "document.doc_id", "keep_bitmap"
    )
    assert_rows(bitmaps, [(1, [(2, ~0b100)]), (2, [(0, ~0b1)])])


def test_empty_table(spark):
    docs = make_corpus(spark, [])
    assert_rows(apply_bitmaps(docs, build_line_bitmaps(docs)), [])


def test_query_matches_sql_without_python_udfs(spark, sample_dir):
    result = queries.line_dedup(spark, sample_dir)
    assert any(
        row["n_dropped"]
        for row in assert_matches_corpus_sql(result, sample_dir, sql.LINE_DEDUP)
    )
    assert "Python" not in get_physical_plan(
        result
    ) and "Arrow" not in get_physical_plan(result)
