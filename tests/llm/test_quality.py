import numpy as np
import pytest

from caseloom.llm import queries
from caseloom.llm.corpus import load_corpus
from caseloom.llm.quality import fit_quality_model, filter_by_quality, score_quality
from caseloom.llm.weak_labels import fit_label_model
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    make_corpus,
    make_edge_case_rows,
    generate_prose,
)
from tests.support import assert_rows, collect_dicts, records


@pytest.fixture(scope="module")
def model(spark, sample_dir):
    return fit_quality_model(
        load_corpus(spark, sample_dir).filter("doc_id % 2 = 0"), max_training_texts=300
    )


def compute_retention_rates(scored_df, sample_dir):
    """Return the retention rates of documents labelled bad and good. The labels are never used in training."""
    kept_by_id = {row["doc_id"]: row["kept"] for row in collect_dicts(scored_df)}
    labels = [
        row for row in records(sample_dir, "labels") if row["doc_id"] in kept_by_id
    ]
    return [
        np.mean(
            [kept_by_id[row["doc_id"]] for row in labels if row["quality"] == quality]
        )
        for quality in (0, 1)
    ]


def test_label_model_recovers_simulated_labeller_accuracies():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.85, 0.75, 0.65, 0.55])
    true_labels = np.where(rng.random((40_000, 1)) < 0.7, 1, -1)
    votes = (
        true_labels
        * np.where(rng.random((40_000, 5)) < accuracies, 1, -1)
        * (rng.random((40_000, 5)) < 0.7)
    )
    label_model = fit_label_model(*np.unique(votes, axis=0, return_counts=True))
    assert [label_model.good_share, *label_model.accuracies] == pytest.approx(
        [0.7, *accuracies], abs=0.02
    )


def test_accuracy_on_held_out_documents(spark, sample_dir, model):
    bad_rate, good_rate = compute_retention_rates(
        score_quality(load_corpus(spark, sample_dir).filter("doc_id % 2 = 1"), model),
        sample_dir,
    )
    assert bad_rate < 0.05 and good_rate > 0.99


def test_filter_drops_only_blank_documents_from_edge_cases(spark, model):
    rows = make_edge_case_rows()
    expected = [(*row, *CONFLICTING_COLUMNS) for row in rows if (row[1] or "").strip()]
    assert_rows(
        filter_by_quality(make_corpus(spark, rows, clashing=True), model), expected
    )
    assert_rows(
        score_quality(make_corpus(spark, [(None, None)]), model), [(None, 0.0, False)]
    )


def test_rejects_long_document_with_trailing_spam(spark, model):
    docs = make_corpus(
        spark,
        [
            (1, generate_prose(1, 3000)),
            (2, generate_prose(1, 3000) + " buy$$$ now###" * 6000),
        ],
    )
    assert_rows(
        score_quality(docs, model).select("doc_id", "kept"), [(1, True), (2, False)]
    )


def test_clean_corpus_is_fully_retained_regardless_of_partitioning(spark):
    rows = [(doc_id, generate_prose(doc_id, 1 + doc_id * 3)) for doc_id in range(150)]
    first_model, second_model = (
        fit_quality_model(make_corpus(spark, rows + make_edge_case_rows(), partitions))
        for partitions in (1, 5)
    )
    assert np.allclose(first_model.weights, second_model.weights)
    assert_rows(filter_by_quality(make_corpus(spark, rows), first_model), rows)


def test_empty_table(spark):
    untrained_model = fit_quality_model(make_corpus(spark, []))
    assert_rows(score_quality(make_corpus(spark, []), untrained_model), [])
    assert_rows(
        filter_by_quality(make_corpus(spark, [(1, "word")]), untrained_model),
        [(1, "word")],
    )


def test_query_agrees_with_ground_truth_labels(spark, sample_dir):
    bad_rate, good_rate = compute_retention_rates(
        queries.quality_classifier(spark, sample_dir), sample_dir
    )
    assert bad_rate < 0.05 and good_rate > 0.99
