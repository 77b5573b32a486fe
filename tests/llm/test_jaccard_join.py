import random
from fractions import Fraction

import pytest

from caseloom.llm import queries, sql
from caseloom.llm.jaccard_join import drop_near_duplicates, jaccard_components
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    ascii_lower,
    assert_matches_corpus_sql,
    by_id,
    make_corpus,
    generate_words,
    make_edge_case_rows,
    split_words,
)
from tests.support import assert_rows


def brute_force_jaccard_join(rows, shingle_size=5, threshold=Fraction(3, 4)):
    """Return ``(row, shingle count, first row of its connected component, neighbor count)`` per row, sorted by id."""
    rows = sorted(rows, key=by_id)
    word_lists = [split_words(ascii_lower(text)) for _, text in rows]
    shingle_sets = [
        {
            tuple(words[pos : pos + shingle_size])
            for pos in range(max(len(words) - shingle_size + 1, bool(words)))
        }
        for words in word_lists
    ]
    neighbors = [
        [
            j
            for j, right in enumerate(shingle_sets)
            if i != j and left and len(left & right) >= threshold * len(left | right)
        ]
        for i, left in enumerate(shingle_sets)
    ]
    roots = {}
    for root in range(len(rows)):
        stack = [root]
        while stack:
            if (index := stack.pop()) not in roots:
                roots[index] = root
                stack += neighbors[index]
    return [
        (row, len(shingle_sets[index]), rows[roots[index]], len(neighbors[index]))
        for index, row in enumerate(rows)
    ]


def generate_near_duplicates(seed):
    """Generate clusters of near duplicates using cumulative edits and truncation. Half share a boilerplate passage."""
    rng = random.Random(seed)
    boilerplate = generate_words("shared", 40)
    texts = []
    for cluster in range(12):
        words = generate_words(
            f"{seed} {cluster}", rng.choice([3, 8, 30, 120])
        ) + boilerplate * (cluster % 2)
        for _ in range(rng.choice([2, 5, 40])):
            variant = words[: len(words) - rng.choice([0, 0, 1, len(words) // 5])]
            for _ in range(rng.randrange(3)):
                variant[rng.randrange(len(variant))] = rng.choice(
                    ["x", "X", "y", "É", "é"]
                )
            texts.append(rng.choice([" ", "\n", "  "]).join(variant))
            words = variant if rng.random() < 0.3 and len(variant) > 2 else words
    rng.shuffle(texts)
    return list(enumerate(texts, start=10))


@pytest.mark.parametrize(
    "size, threshold, block_rows",
    [(5, "3/4", 768), (5, "3/4", 3), (2, "1/4", 7), (1, 1, 4)],
)
def test_components_and_link_counts_match_brute_force(
    spark, size, threshold, block_rows
):
    rows, threshold = [
        *make_edge_case_rows(),
        *generate_near_duplicates(block_rows),
    ], Fraction(threshold)
    docs = make_corpus(spark, rows, clashing=True)
    result = jaccard_components(
        docs, shingle_words=size, threshold=float(threshold), block_rows=block_rows
    )
    assert_rows(
        result,
        [
            (row[0], n_shingles, root[0], n_links)
            for row, n_shingles, root, n_links in brute_force_jaccard_join(
                rows, size, threshold
            )
        ],
    )


def test_threshold_is_inclusive_and_components_are_transitive(spark):
    words = generate_words("tie", 40)
    docs = make_corpus(
        spark,
        [
            (n_shingles, " ".join(words[: n_shingles + 4]))
            for n_shingles in (9, 12, 16, 22)
        ],
    )
    assert_rows(
        jaccard_components(docs),
        [(9, 9, 9, 1), (12, 12, 9, 2), (16, 16, 9, 1), (22, 22, 22, 0)],
    )


def test_keeps_one_row_per_component_and_preserves_columns(spark):
    rows = [*make_edge_case_rows(), *generate_near_duplicates(0)]
    roots = {root for _, _, root, _ in brute_force_jaccard_join(rows)}
    assert_rows(
        drop_near_duplicates(make_corpus(spark, rows, clashing=True)),
        [(*row, *CONFLICTING_COLUMNS) for row in roots],
    )


def test_empty_table(spark):
    assert_rows(jaccard_components(make_corpus(spark, [])), [])


def test_query_matches_sql(spark, sample_dir):
    rows = assert_matches_corpus_sql(
        queries.jaccard_join(spark, sample_dir), sample_dir, sql.JACCARD_JOIN
    )
    assert any(row["n_links"] for row in rows)
