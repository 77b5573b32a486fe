"""Weakly supervised text quality classifier that needs no hand-labeled data.

Heuristic labeling functions vote on every document, and a label model combines their votes (see ``weak_labels``).
Its posteriors are the soft targets for a logistic regression on hashed word, word shape and repetition features,
which then scores every document.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    lit,
    pmod,
    shiftrightunsigned,
    xxhash64,
)

from caseloom.llm.arrays import (
    to_list_array,
    list_lengths,
    mix64,
    parent_indices,
    run_start_mask,
    segment_sums,
)
from caseloom.llm.corpus import text_or_empty
from caseloom.llm.weak_labels import (
    LABELING_FUNCTIONS,
    LabelingFunction,
    LabelModel,
    TextFeatures,
    apply_labeling_functions,
    fit_label_model,
    logit,
    sigmoid,
)
from caseloom.llm.words import split_batches, slice_texts_by_size

MAX_TRAINING_TEXTS = 12_000
N_FEATURES = 2**17
# Features are per-word rates. Adding this pseudocount to the word count shrinks very short texts' scores to the prior.
_SMOOTHING_WORDS = 2
_TEXTS_PER_SHARD, _STEPS, _RIDGE = 3000, 200, 1e-5


@dataclass(frozen=True)
class QualityModel:
    """Fitted label model and logistic regression weights. With no feature evidence, a text scores the class prior."""

    labels: LabelModel
    weights: np.ndarray

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is high quality, or 0 if it has no words."""
        text_features = TextFeatures(texts)
        weight_sums = segment_sums(
            sum(
                self.weights[feature_ids]
                for feature_ids in _extract_word_features(text_features)
            ),
            text_features.n_words,
        )
        log_odds = logit(self.labels.good_share) + weight_sums / (
            text_features.n_words + _SMOOTHING_WORDS
        )
        return sigmoid(log_odds) * (text_features.n_words > 0)


def _extract_word_features(text_features: TextFeatures) -> list[np.ndarray]:
    """Return three hashed feature IDs per word: the word itself, its shape and its repetition type."""
    word_shape = np.ones(len(text_features.words), np.uint64)
    for char_class in (
        text_features.first,
        text_features.second,
        text_features.before_last,
        text_features.last,
    ):
        word_shape = word_shape * np.uint64(8) + char_class
    feature_hashes = [
        text_features.words.hashes,
        mix64(word_shape),
        mix64(
            np.where(text_features.is_stutter, 2, text_features.is_echo).astype(
                np.uint64
            )
        ),
    ]
    return [
        (hashes & np.uint64(N_FEATURES - 1)).view(np.int64) for hashes in feature_hashes
    ]


def _count_votes(
    texts_df: DataFrame, labeling_functions: Mapping[str, LabelingFunction]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct vote patterns and their counts. There are at most ``3 ** len(labeling_functions)``."""

    def count_vote_patterns(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            votes, counts = np.unique(
                apply_labeling_functions(
                    TextFeatures(batch["text"]), labeling_functions
                ),
                axis=0,
                return_counts=True,
            )
            yield pa.record_batch(
                {
                    "votes": to_list_array(votes.ravel(), np.full(*votes.shape)),
                    "n": counts,
                }
            )

    rows = sorted(
        texts_df.mapInArrow(count_vote_patterns, "votes ARRAY<TINYINT>, n BIGINT")
        .groupBy("votes")
        .sum("n")
        .collect()
    )
    return np.array([row[0] for row in rows]).reshape(
        -1, len(labeling_functions)
    ), np.array([row[1] for row in rows])


def _build_training_examples(
    texts_df: DataFrame,
    labeling_functions: Mapping[str, LabelingFunction],
    label_model: LabelModel,
) -> DataFrame:
    """Convert each text to a sparse feature vector, with the label model's posterior as ``target``."""

    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            text_features = TextFeatures(batch["text"])
            flat_indices = np.sort(
                np.concatenate(
                    [
                        text_features.words.rows * N_FEATURES + ids
                        for ids in _extract_word_features(text_features)
                    ]
                )
            )
            run_starts = np.flatnonzero(run_start_mask(flat_indices))
            rows, feature_ids = np.divmod(flat_indices[run_starts], N_FEATURES)
            rates = np.diff(run_starts, append=len(flat_indices)) / (
                text_features.n_words[rows] + _SMOOTHING_WORDS
            )
            row_lengths = np.bincount(rows, minlength=len(batch))
            columns = {
                "draw": batch["draw"],
                "target": label_model.posterior(
                    apply_labeling_functions(text_features, labeling_functions)
                ),
            }
            columns["features"] = to_list_array(
                feature_ids.astype(np.int32), row_lengths
            )
            yield pa.record_batch(
                columns
                | {"rates": to_list_array(rates.astype(np.float32), row_lengths)}
            )

    return texts_df.mapInArrow(
        featurize, "draw BIGINT, target DOUBLE, features ARRAY<INT>, rates ARRAY<FLOAT>"
    )


def _train(examples_df: DataFrame, n_shards: int, intercept: float) -> np.ndarray:
    """Fit a logistic regression on each bounded-size shard with Nesterov gradient descent and average the weights."""

    def train_shard(shard: pa.Table) -> pa.Table:
        _, targets, feature_ids, rates = (
            column.combine_chunks() for column in shard.sort_by("draw").columns
        )
        row_lengths = list_lengths(feature_ids)
        feature_ids = feature_ids.flatten().to_numpy()
        rates = rates.flatten().to_numpy()
        rows = parent_indices(row_lengths)
        feature_ids = feature_ids.astype(np.int64)
        targets = targets.to_numpy()
        # The log loss gradient's Lipschitz constant is at most a quarter of the feature vectors' mean squared norm.
        learning_rate = 1 / (np.square(rates).sum() / len(row_lengths) / 4 + _RIDGE)
        weights = lookahead = np.zeros(N_FEATURES)
        for step in range(_STEPS):
            errors = (
                sigmoid(
                    intercept
                    + segment_sums(lookahead[feature_ids] * rates, row_lengths)
                )
                - targets
            )
            gradient = (
                np.bincount(feature_ids, errors[rows] * rates, N_FEATURES)
                / len(row_lengths)
                + _RIDGE * lookahead
            )
            weights, previous_weights = lookahead - learning_rate * gradient, weights
            lookahead = weights + step / (step + 3) * (weights - previous_weights)
        return pa.table({"weights": [weights.tobytes()], "n": [len(row_lengths)]})

    shard_models_df = examples_df.groupBy(pmod("draw", lit(n_shards))).applyInArrow(
        train_shard, "weights BINARY, n BIGINT"
    )
    shard_models = sorted(shard_models_df.collect())
    weighted_sum = sum(
        (np.frombuffer(weights) * n for weights, n in shard_models),
        np.zeros(N_FEATURES),
    )
    return weighted_sum / max(sum(n for _, n in shard_models), 1)


def fit_quality_model(
    docs: DataFrame,
    *,
    labeling_functions: Mapping[str, LabelingFunction] = LABELING_FUNCTIONS,
    max_training_texts: int = MAX_TRAINING_TEXTS,
) -> QualityModel:
    """Fit a quality model on the unlabeled texts in ``docs``.

    The label model is fitted on the votes for all rows. The classifier is trained on a deduplicated, hash-based uniform
    sample of about ``max_training_texts`` texts, or on all distinct texts if the input is no larger than that. The
    model does not depend on IDs, row order or partitioning. A model fitted on empty input accepts every text that has
    at least one word.
    """
    texts_df = docs.select(text_or_empty())
    votes, counts = _count_votes(texts_df, labeling_functions)
    label_model = fit_label_model(votes, counts)
    hashed_df = texts_df.withColumn("draw", shiftrightunsigned(xxhash64("text"), 2))
    n_texts = max(int(counts.sum()), 1)
    sample_size = min(max_training_texts, n_texts)
    examples_df = _build_training_examples(
        hashed_df.filter(col("draw") < 2**62 * sample_size // n_texts),
        labeling_functions,
        label_model,
    )
    weights = _train(
        examples_df.dropDuplicates(["draw"]),
        ceil(sample_size / _TEXTS_PER_SHARD),
        logit(label_model.good_share),
    )
    return QualityModel(label_model, weights)


def _quality_score(model: QualityModel) -> Column:
    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate(
                [
                    [],
                    *(
                        model.score(texts[text_slice])
                        for text_slice in slice_texts_by_size(texts)
                    ),
                ]
            )
        )

    return score(text_or_empty())


def score_quality(
    docs: DataFrame, model: QualityModel, *, threshold: float = 0.5
) -> DataFrame:
    """Return ``(doc_id, quality_score, kept)`` for each row, where ``kept`` means a score of at least ``threshold``.

    A text that is null or has no words scores 0. Long texts are not truncated, and short texts are not penalized for
    length alone. Rows are scored independently, so null and duplicate IDs pass through. Other columns are ignored, and
    empty input returns no rows.
    """
    scored_df = docs.select("doc_id", _quality_score(model).alias("quality_score"))
    return scored_df.withColumn("kept", col("quality_score") >= threshold)


def filter_by_quality(
    docs: DataFrame, model: QualityModel, *, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that ``score_quality`` marks as kept, with all their original columns."""
    return docs.filter(_quality_score(model) >= threshold)
