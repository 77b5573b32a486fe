"""Weak supervision for text quality: heuristic labeling functions and a label model that estimates their accuracy.

Each labeling function votes good or bad, or abstains. None is accurate enough alone, but they overlap, so expectation-
maximization can learn their accuracies from their agreement (Dawid and Skene, 1979). No labeled data is needed.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

from caseloom.llm.arrays import run_start_mask, segment_sums
from caseloom.llm.words import TokenizedTexts

LETTER, CAPITAL, DIGIT, STOP, PAUSE, SYMBOL, NOTHING = range(7)
# Character class of each byte value. All non-ASCII bytes count as letters.
_BYTE_CLASSES = np.array([SYMBOL] * 128 + [LETTER] * 128, np.uint8)
_BYTE_CLASSES[list(b"abcdefghijklmnopqrstuvwxyz")] = LETTER
_BYTE_CLASSES[list(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ")] = CAPITAL
_BYTE_CLASSES[list(b"0123456789")] = DIGIT
_BYTE_CLASSES[list(b".?!")] = STOP
_BYTE_CLASSES[list(b",;:'\"()-")] = PAUSE
# Minimum word counts for any negative vote, and for a negative vote based on the absence of a positive signal.
_WORDS_FOR_FAULT, _WORDS_FOR_LACK = 5, 30
_PRIOR_ACCURACY = 0.8
_PRIOR_GOOD = 0.8
_PRIOR_VOTES = 10
_ACCURACY_RANGE = (0.5, 0.995)


class TextFeatures:
    """Features of a batch of texts, used by the labeling functions.

    Word-level features are flat arrays; ``share`` aggregates one into a per-text fraction.
    """

    def __init__(self, texts: pa.Array):
        words = self.words = TokenizedTexts(texts)
        self.n_words = words.counts
        self.length = words.ends - words.starts
        self.first = _BYTE_CLASSES[words.data[words.starts]]
        self.last = _BYTE_CLASSES[words.data[words.ends - 1]]
        self.second = _BYTE_CLASSES[words.data[words.starts + 1]]
        self.before_last = _BYTE_CLASSES[words.data[words.ends - 2]]
        self.second[self.length == 1] = self.before_last[self.length == 1] = NOTHING

    def share(self, word_mask: np.ndarray) -> np.ndarray:
        """Return the fraction of each text's words for which ``word_mask`` is true."""
        return segment_sums(word_mask, self.n_words) / np.maximum(self.n_words, 1)

    @cached_property
    def is_stutter(self) -> np.ndarray:
        """Whether each word repeats the previous word."""
        return ~run_start_mask(self.words.hashes, self.words.rows)

    @cached_property
    def is_echo(self) -> np.ndarray:
        """Whether the trigram starting at each word occurs earlier in the same text."""
        trigrams = self.words.grams(3) + self.words.rows.view(np.uint64)
        order = np.argsort(trigrams, kind="stable")
        is_repeat = np.empty(len(trigrams), bool)
        is_repeat[order] = ~run_start_mask(trigrams[order])
        return is_repeat

    def vote(
        self, good: np.ndarray | bool = False, bad: np.ndarray | bool = False
    ) -> np.ndarray:
        """Return a vote per text: 1 for good, -1 for bad and 0 to abstain."""
        return np.where(
            bad & (self.n_words >= _WORDS_FOR_FAULT), -1, good & (self.n_words > 0)
        ).astype(np.int8)


LabelingFunction = Callable[[TextFeatures], np.ndarray]


def _lf_symbols(text: TextFeatures) -> np.ndarray:
    return text.vote(
        bad=text.share((text.first == SYMBOL) | (text.last == SYMBOL)) > 0.15
    )


def _lf_repeated_punctuation(text: TextFeatures) -> np.ndarray:
    return text.vote(
        bad=text.share((text.last >= STOP) & (text.before_last == text.last)) > 0.15
    )


def _lf_all_caps(text: TextFeatures) -> np.ndarray:
    return text.vote(
        bad=text.share((text.first == CAPITAL) & (text.second == CAPITAL)) > 0.25
    )


def _lf_non_words(text: TextFeatures) -> np.ndarray:
    return text.vote(
        bad=text.share((text.first >= DIGIT) & (text.second >= DIGIT)) > 0.2
    )


def _lf_repeated_words(text: TextFeatures) -> np.ndarray:
    return text.vote(bad=text.share(text.is_stutter) > 0.2)


def _lf_repeated_phrases(text: TextFeatures) -> np.ndarray:
    return text.vote(bad=text.share(text.is_echo) > 0.25)


def _lf_plain_words(text: TextFeatures) -> np.ndarray:
    is_word = (
        (text.first <= CAPITAL)
        & (text.second != CAPITAL)
        & (text.last != SYMBOL)
        & ~text.is_stutter
    )
    ratio = text.share(
        is_word & ((text.last <= CAPITAL) | (text.before_last <= CAPITAL))
    )
    return text.vote(good=ratio >= 0.85, bad=ratio < 0.7)


def _lf_function_words(text: TextFeatures) -> np.ndarray:
    """Vote on the ratio of short lowercase words, a proxy for per-language stop word lists."""
    ratio = text.share(
        (text.length <= 3)
        & (text.first == LETTER)
        & (text.last == LETTER)
        & ~text.is_stutter
    )
    return text.vote(
        good=ratio >= 0.2, bad=(ratio < 0.08) & (text.n_words >= _WORDS_FOR_LACK)
    )


def _lf_sentence_length(text: TextFeatures) -> np.ndarray:
    ratio = text.share(
        (text.last == STOP) & (text.before_last == LETTER) & ~text.is_stutter
    )
    is_run_on = (ratio < 1 / 100) & (text.n_words >= _WORDS_FOR_LACK)
    return text.vote(good=(ratio >= 1 / 40) & (ratio <= 1 / 3), bad=is_run_on)


LABELING_FUNCTIONS: Mapping[str, LabelingFunction] = {
    "symbols": _lf_symbols,
    "piled_punctuation": _lf_repeated_punctuation,
    "shouting": _lf_all_caps,
    "non_words": _lf_non_words,
    "stutter": _lf_repeated_words,
    "repeated_phrases": _lf_repeated_phrases,
    "plain_words": _lf_plain_words,
    "function_words": _lf_function_words,
    "sentences": _lf_sentence_length,
}


def apply_labeling_functions(
    text: TextFeatures, labeling_functions: Mapping[str, LabelingFunction]
) -> np.ndarray:
    """Return the vote matrix, with one row per text and one column per labeling function."""
    return np.stack([lf(text) for lf in labeling_functions.values()], axis=1).astype(
        np.int8
    )


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def logit(probability: np.ndarray | float) -> np.ndarray:
    """Convert probabilities to log-odds."""
    return np.log(probability / (1 - probability))


@dataclass(frozen=True)
class LabelModel:
    """The class prior for good texts, and each labeling function's accuracy when it does not abstain."""

    good_share: float
    accuracies: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability that each text is good, given its row of votes."""
        return sigmoid(logit(self.good_share) + votes @ logit(self.accuracies))


def fit_label_model(
    votes: np.ndarray, counts: np.ndarray, max_iter: int = 200
) -> LabelModel:
    """Fit a label model by expectation-maximization on distinct rows of ``votes``, weighted by their text ``counts``.

    A weak prior regularizes labeling functions that rarely vote. Accuracies are clipped so that none is worse than
    chance or perfect.
    """
    model = LabelModel(_PRIOR_GOOD, np.full(votes.shape[1], _PRIOR_ACCURACY))
    for _ in range(max_iter):
        expected_good = counts * model.posterior(votes)
        previous = model
        expected_correct = expected_good @ (votes > 0) + (counts - expected_good) @ (
            votes < 0
        )
        accuracies = (expected_correct + _PRIOR_VOTES * _PRIOR_ACCURACY) / (
            counts @ (votes != 0) + _PRIOR_VOTES
        )
        good_share = (expected_good.sum() + _PRIOR_VOTES * _PRIOR_GOOD) / (
            counts.sum() + _PRIOR_VOTES
        )
        model = LabelModel(float(good_share), np.clip(accuracies, *_ACCURACY_RANGE))
        if np.allclose(
            [model.good_share, *model.accuracies],
            [previous.good_share, *previous.accuracies],
        ):
            break
    return model
