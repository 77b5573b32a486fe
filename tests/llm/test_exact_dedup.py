import re
from collections import defaultdict

import pytest
from pyspark.sql.functions import length

from caseloom.llm import queries, sql
from caseloom.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    assert_matches_corpus_sql,
    by_id,
    make_corpus,
    make_edge_case_rows,
)
from tests.support import assert_rows

WHITESPACE_VARIANTS = [
    "a b",
    "a  b",
    "a\tb",
    "a \r\n b",
    " a b",
    "\na b",
    "a b ",
    "A b",
    "a b",
    "ab",
]
ROWS = [
    *make_edge_case_rows(),
    *enumerate(WHITESPACE_VARIANTS, start=10),
    *((doc_id, "many copies") for doc_id in range(900, 100, -1)),
]


def group_duplicates(rows):
    groups = defaultdict(list)
    for row in sorted(rows, key=by_id):
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", row[1] or "")].append(row)
    return groups.values()


@pytest.mark.parametrize(
    "options", [{}, {"salts": 3, "digest": lambda content: length(content) % 2}]
)
def test_groups_by_content_despite_hash_collisions(spark, options):
    result = find_exact_duplicates(
        make_corpus(spark, ROWS, clashing=True), **options
    ).drop("digest")
    assert_rows(
        result,
        [
            (row[0], group[0][0], len(group), row == group[0])
            for group in group_duplicates(ROWS)
            for row in group
        ],
    )


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    deduplicated_df = drop_exact_duplicates(make_corpus(spark, ROWS, clashing=True))
    assert deduplicated_df.columns == ["doc_id", "text", *CONFLICTING_COLUMNS]
    assert_rows(
        deduplicated_df,
        [(*group[0], *CONFLICTING_COLUMNS) for group in group_duplicates(ROWS)],
    )


def test_empty_table(spark):
    assert_rows(find_exact_duplicates(make_corpus(spark, [])), [])


def test_query_matches_sql(spark, sample_dir):
    rows = assert_matches_corpus_sql(
        queries.exact_dedup(spark, sample_dir), sample_dir, sql.EXACT_DEDUP
    )
    assert not all(row["kept"] for row in rows)
