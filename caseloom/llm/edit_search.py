"""Find word sequences within a small edit distance by embedding them into Hamming space.

The CGK embedding (Chakraborty, Goldenberg and Koucký, STOC 2016) is a random walk over a sequence. Each step emits
the current word, and a random bit determined by the step and the word decides whether to advance. The walks of two
similar sequences diverge at an edit and quickly realign, so their outputs differ in few positions. Sampling positions
of the output therefore gives a locality-sensitive hash (LSH). Words are unsigned 64-bit hashes, and 0 is padding.
"""

from dataclasses import dataclass
from functools import cache

import numpy as np

from caseloom.llm.arrays import slice_by_weight

_TABLES_PER_WALK = 8
_MAX_WALKS = 256
_TRIALS = 400
_CELLS = 2**21


def extract_windows(
    words: np.ndarray, starts: np.ndarray, valid_lengths: np.ndarray, size: int
) -> np.ndarray:
    """Return one row of ``size`` words per start position, zero-padded beyond its entry in ``valid_lengths``."""
    offsets = np.arange(size)
    return words.take(starts[:, None] + offsets, mode="clip") * (
        offsets < valid_lengths[:, None]
    )


def _random_words(rng: np.random.Generator, *shape: int) -> np.ndarray:
    return rng.integers(2**64, size=shape, dtype=np.uint64) | np.uint64(1)


@dataclass(frozen=True)
class CgkHash:
    """LSH functions for one window size. ``coins`` has shape (steps, walks) and ``places`` (samples, tables)."""

    coins: np.ndarray
    places: np.ndarray
    factors: np.ndarray

    @classmethod
    def draw(cls, size: int, n_walks: int, samples: int) -> "CgkHash":
        """Draw random hash parameters. Each table samples one position from each of ``samples`` output segments."""
        rng = np.random.default_rng([size, n_walks])
        n_steps = 2 * size
        n_tables = n_walks * _TABLES_PER_WALK
        positions = (
            (np.arange(samples)[:, None] + rng.random((samples, n_tables)))
            * n_steps
            / samples
        )
        return cls(
            _random_words(rng, n_steps, n_walks),
            positions.astype(np.int64),
            _random_words(rng, samples, n_tables),
        )

    def batches(self, n_windows: int) -> list[slice]:
        """Return slices that split the windows into batches small enough to embed in bounded memory."""
        return list(
            slice_by_weight(
                np.full(n_windows, max(self.coins.size, self.places.size)), _CELLS
            )
        )

    def embed(self, windows: np.ndarray) -> np.ndarray:
        """Return the emitted words, with shape (steps, walks, windows). A walk never advances past padding."""
        padded = np.pad(windows, [(0, 0), (0, 1)])
        positions = np.tile(
            np.arange(0, padded.size, padded.shape[1]), (self.coins.shape[1], 1)
        )
        embedding = np.empty((len(self.coins), *positions.shape), np.uint64)
        for step_words, step_coins in zip(embedding, self.coins):
            padded.take(positions, out=step_words, mode="clip")
            positions += (step_words * step_coins[:, None]).view(np.int64) < 0
        return embedding

    def keys(self, windows: np.ndarray) -> np.ndarray:
        """Return the hash key of each window in each table, with shape (tables, windows)."""
        embedding = self.embed(windows)
        walk_ids = np.arange(self.places.shape[1]) // _TABLES_PER_WALK
        return sum(
            (embedding[positions, walk_ids] + np.uint64(1)) * factor[:, None]
            for positions, factor in zip(self.places, self.factors)
        )


def _apply_random_edits(
    words: np.ndarray, edits: int, rng: np.random.Generator
) -> list[int]:
    """Return a copy of ``words`` with random substitutions, insertions and deletions."""
    edited = words.tolist()
    for edit_type, word in zip(
        rng.integers(3, size=edits), _random_words(rng, edits).tolist()
    ):
        position = rng.integers(len(edited))
        edited[position : position + (edit_type != 1)] = [word] * int(edit_type != 2)
    return edited


@cache
def hash_for_recall(size: int, edits: int, samples: int, recall: float) -> CgkHash:
    """Return the hash with the fewest walks that reaches ``recall`` on windows with ``edits`` random edits.

    The embedding's theoretical bounds are far too loose to use, so recall is estimated by simulation. As in a real
    search, an edited copy counts as found if any window that starts near it shares a key with the original.
    """
    rng = np.random.default_rng([size, edits])
    margin = min(edits, 2)
    originals = _random_words(rng, _TRIALS, size)
    texts = _random_words(rng, _TRIALS, size + edits + 2 * margin)
    for text, original in zip(texts, originals):
        edited = _apply_random_edits(original, edits, rng)
        text[margin : margin + len(edited)] = edited
    trials = np.stack(
        [
            originals,
            *(texts[:, shift : shift + size] for shift in range(2 * margin + 1)),
        ],
        axis=1,
    )
    windows, n_walks = trials.reshape(-1, size), 1
    while n_walks <= _MAX_WALKS:
        hasher = CgkHash.draw(size, n_walks, samples)
        keys = np.hstack(
            [hasher.keys(windows[batch]) for batch in hasher.batches(len(windows))]
        )
        keys = keys.reshape(-1, *trials.shape[:2])
        if (keys[..., :1] == keys[..., 1:]).any(axis=(0, 2)).mean() >= recall:
            return hasher
        n_walks += max(n_walks // 2, 1)
    raise ValueError(
        f"a recall of {recall} is out of reach with {edits} edits in {size} words"
    )


def min_edit_distances(
    patterns: np.ndarray, lengths: np.ndarray, texts: np.ndarray
) -> np.ndarray:
    """Return each row's exact minimum edit distance between its pattern and any span of its text (Sellers, 1980)."""
    columns = np.arange(texts.shape[1] + 1, dtype=np.int32)
    costs = np.zeros((len(texts), len(columns)), np.int32)
    distances = np.zeros(len(texts), np.int64)
    for prefix_length in range(1, patterns.shape[1] + 1):
        costs[:, 1:] = np.minimum(
            costs[:, 1:] + 1,
            costs[:, :-1] + (texts != patterns[:, prefix_length - 1, None]),
        )
        costs[:, 0] = prefix_length
        costs = np.minimum.accumulate(costs - columns, axis=1) + columns
        distances[lengths == prefix_length] = costs[lengths == prefix_length].min(
            axis=1
        )
    return distances
