"""Evaluate the models on the holdout rows after the train/test cutoff."""

import datetime as dt
from statistics import mean

import pandas as pd
import pytest
from caseloom.plans.models import queries
from caseloom.sources.store import Store
from tests.support import collect_dicts, make_lookup_lists, records, write_tables

TRAIN_TEST_CUTOFF = dt.datetime(2021, 8, 1)


def _area_under_roc(labels, scores):
    ranks = pd.Series(scores).rank()
    num_positives = sum(labels)
    u_statistic = (
        sum(rank for rank, label in zip(ranks, labels) if label)
        - num_positives * (num_positives + 1) / 2
    )
    return u_statistic / (num_positives * (len(labels) - num_positives))


def _get_holdout_result_labels(data_dir):
    return {
        row["result_id"]: {"Yes": 1, "No": 0}.get(row["at_home_testing"])
        for row in records(data_dir, "contact_results")
        if row["record_type"] == "Exposed"
        and row["intake_completed"]
        and row["intake_completed"] >= TRAIN_TEST_CUTOFF
    }


def _get_holdout_call_labels(data_dir):
    return {
        row["interaction_id"]: (
            int(row["outcome"] == "Completed") if row["outcome"] else None
        )
        for row in records(data_dir, "interactions")
        if row["started_at"] and row["started_at"] >= TRAIN_TEST_CUTOFF
    }


def _collect_and_check_scores(df, expected_labels):
    rows = [tuple(row.values()) for row in collect_dicts(df)]
    assert sorted(row[:2] for row in rows) == sorted(expected_labels.items())
    assert all(0 <= row[2] <= 1 for row in rows)
    return rows


def test_borough_imputation_meets_holdout_accuracy_threshold(
    spark, sample_dir, output_dir
):
    rows = collect_dicts(
        queries.borough_imputation_model(spark, sample_dir, output_dir=output_dir)
    )
    assert all(row["predicted_borough"] and 0 < row["confidence"] <= 1 for row in rows)
    accuracy = mean(
        row["known_borough"] == row["predicted_borough"]
        for row in rows
        if row["known_borough"] is not None
    )
    assert accuracy >= 0.62
    assert Store(spark, output_dir).read("accuracy").first().accuracy == pytest.approx(
        accuracy
    )


@pytest.mark.parametrize(
    ("listed", "guess"), [([], (None, None)), ([("1", "North")], ("North", 1.0))]
)
def test_borough_imputation_handles_empty_or_single_class_training_data(
    spark, tmp_path, listed, guess
):
    contacts = [
        {
            "contact_id": code,
            "permanent_zip": code,
            "modified_at": dt.datetime(2021, 1, 1),
        }
        for code in "12"
    ]
    predictions_df = queries.borough_imputation_model(
        spark,
        write_tables(
            tmp_path, contacts=contacts, lookup_lists=make_lookup_lists(zip_main=listed)
        ),
    )
    assert tuple(predictions_df.where("contact_id = '2'").first()) == (
        "2",
        None,
        *guess,
    )
