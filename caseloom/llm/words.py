"""Vectorized word splitting and n-gram hashing for batches of texts, without creating a Python object per word."""

from collections.abc import Iterator
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from caseloom.llm.arrays import (
    to_binary_array,
    to_list_array,
    get_byte_buffers,
    mix64,
    lengths_to_offsets,
    parent_indices,
    slice_by_weight,
    concat_ranges,
    run_start_mask,
    segment_sums,
)

BATCH_BYTES = 2**21
_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


def slice_texts_by_size(texts: pa.Array) -> Iterator[slice]:
    """Yield slices of at most ``BATCH_BYTES`` of text, or of a single larger text, to bound a task's memory use."""
    return slice_by_weight(pc.binary_length(texts).to_numpy(), BATCH_BYTES)


def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split each record batch by applying ``slice_texts_by_size`` to its ``text`` column."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in slice_texts_by_size(batch["text"])
    )


def is_white_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are ASCII whitespace."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


class TokenizedTexts:
    """A batch of texts split on ASCII whitespace, with words indexed consecutively across the batch.

    ``starts`` and ``ends`` are each word's byte offsets in ``data``. Text ``i`` has ``counts[i]`` words, starting at
    word index ``firsts[i]``.
    """

    def __init__(self, texts: pa.Array):
        data, byte_offsets = get_byte_buffers(
            pc.binary_join_element_wise(texts.cast(pa.string()), "", " ")
        )
        self.data = np.concatenate([data, np.full(8, 0x20, np.uint8)])
        self._edges = np.flatnonzero(np.diff(is_white_space(self.data), prepend=True))
        self.starts, self.ends = self._edges[::2].copy(), self._edges[1::2].copy()
        word_offsets = np.searchsorted(self.starts, byte_offsets)
        self.firsts = word_offsets[:-1]
        self.counts = np.diff(word_offsets)

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def rows(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return parent_indices(self.counts)

    @cached_property
    def remaining(self) -> np.ndarray:
        """The number of words from each word to the end of its text, inclusive."""
        return np.repeat(self.firsts + self.counts, self.counts) - np.arange(len(self))

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, computed in 8-byte chunks."""
        chunks = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        lengths = self.ends - self.starts
        hashes = mix64(
            chunks[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        ) + lengths.view(np.uint64)
        long_idx = np.flatnonzero(lengths > 8)
        tail_counts = (lengths[long_idx] - 1) // 8
        word_idx = np.repeat(long_idx, tail_counts)
        offsets = 8 * concat_ranges(1, tail_counts)
        tails = (
            chunks[self.starts[word_idx] + offsets]
            & _LOW_BYTE_MASKS[np.minimum(lengths[word_idx] - offsets, 8)]
        )
        hashes[long_idx] += segment_sums(
            mix64(mix64(tails) + offsets.view(np.uint64)), tail_counts
        )
        return mix64(hashes)

    def grams(self, size: int) -> np.ndarray:
        """Return the hash of the ``size``-gram starting at each word, truncated at the end of its text."""
        hashes, width = self.hashes, 1
        while width < size:
            step = min(width, size - width)
            shifted = hashes[step:] * (self.remaining[:-step] > step)
            hashes = mix64(hashes)
            hashes[:-step] += shifted
            width += step
        return hashes

    def shingle_sets(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's sorted, distinct ``size``-gram hashes and their count. A shorter text is one shingle."""
        counts = np.maximum(self.counts - size + 1, self.counts > 0)
        shingles = self.grams(size)[concat_ranges(self.firsts, counts)]
        for start, stop in pairwise(lengths_to_offsets(counts).tolist()):
            shingles[start:stop].sort()
        is_distinct = run_start_mask(shingles, parent_indices(counts))
        return shingles[is_distinct], segment_sums(is_distinct, counts)

    def joined(self, word_indices: np.ndarray, counts: np.ndarray) -> pa.Array:
        """Join the words at ``word_indices`` with single spaces into new texts, ``counts[i]`` words in text ``i``."""
        words_and_gaps = to_binary_array(
            self.data, np.append(self._edges, len(self.data))
        ).view(pa.string())
        return pc.binary_join(
            to_list_array(words_and_gaps.take(2 * word_indices), counts), " "
        )
