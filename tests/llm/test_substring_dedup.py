import random
from collections import Counter
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest

from caseloom.llm import queries, sql
from caseloom.llm.substring_dedup import find_long_factors, remove_duplicate_substrings
from caseloom.llm.words import TokenizedTexts
from tests.llm.corpora import (
    assert_matches_corpus_sql,
    make_corpus,
    generate_words,
    make_edge_case_rows,
    split_words,
)
from tests.support import assert_rows


def brute_force_substring_dedup(rows, window):
    def get_ngrams(words):
        return [
            tuple(words[start : start + window])
            for start in range(len(words) - window + 1)
        ]

    counts = Counter(
        ngram for _, text in set(rows) for ngram in get_ngrams(split_words(text))
    )
    for doc_id, text in rows:
        words = split_words(text)
        starts = [
            start for start, ngram in enumerate(get_ngrams(words)) if counts[ngram] > 1
        ]
        removed = {start + offset for start in starts for offset in range(window)}
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(words)), removed.__contains__)
            if is_removed
        ]
        cleaned_text = " ".join(
            word for position, word in enumerate(words) if position not in removed
        )
        yield doc_id, len(words), len(removed), [
            {"start": run[0], "stop": run[-1] + 1} for run in runs
        ], cleaned_text


def test_parse_resumes_at_window_spanning_factor_boundary():
    target = TokenizedTexts(pa.array(["a b c d e f"]))
    reference = TokenizedTexts(pa.array(["a b c d x c d e f"]))
    assert find_long_factors(target, reference, np.array([False]), 3).T.tolist() == [
        [0, 0, 4],
        [2, 5, 4],
    ]


@pytest.mark.parametrize(("window", "block_words"), [(1, 2), (7, 5), (9, 64)])
def test_matches_brute_force_on_small_vocabulary(spark, window, block_words):
    rng = random.Random(window)
    rows = [
        (doc_id, " ".join(rng.choices("abA", k=rng.randrange(70))) + f" {doc_id}")
        for doc_id in range(120)
    ]
    assert_rows(
        remove_duplicate_substrings(
            make_corpus(spark, rows), window=window, block_words=block_words
        ),
        brute_force_substring_dedup(rows, window),
    )


def test_matches_brute_force_on_injected_duplicates_and_edge_cases(spark):
    rng = random.Random(0)
    texts = ["again " * 35, "more " * 36, "tick tock " * 700]
    passages = [
        generate_words(f"passage {length}", length) for length in (34, 35, 36, 60, 600)
    ]
    for i in range(90):
        parts = [
            generate_words(i, rng.randrange(600)),
            rng.choice(passages),
            [f"end{i}"],
        ]
        texts.append(
            rng.choice([" ", "\n", " \t"]).join(word for part in parts for word in part)
        )
    rows = [
        *make_edge_case_rows(),
        *enumerate(texts, start=10),
        *[(9, " ".join(generate_words("one document", 50)))] * 2,
    ]
    assert_rows(
        remove_duplicate_substrings(make_corpus(spark, rows, clashing=True)),
        brute_force_substring_dedup(rows, 35),
    )


@pytest.mark.parametrize("partitions", [1, 2])
def test_removes_both_occurrences_of_duplicate_passage(spark, partitions):
    passage = " ".join(generate_words("twice", 35))
    result = remove_duplicate_substrings(
        make_corpus(
            spark, [(1, f"before {passage}"), (2, f"{passage} after")], partitions
        )
    )
    assert_rows(result.drop("spans"), [(1, 36, 35, "before"), (2, 36, 35, "after")])


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_empty_table_and_null_text(spark, rows):
    assert_rows(
        remove_duplicate_substrings(make_corpus(spark, rows)),
        brute_force_substring_dedup(rows, 35),
    )


def test_query_matches_sql(spark, sample_dir):
    rows = assert_matches_corpus_sql(
        queries.substring_dedup(spark, sample_dir), sample_dir, sql.SUBSTRING_DEDUP
    )
    assert any(0 < row["n_removed"] < row["n_words"] for row in rows)
