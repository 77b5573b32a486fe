"""Detect documents that contain an exact or approximate match of a benchmark item.

Items are grouped by window size. For each size, every document's windows are embedded and hashed (``edit_search``).
A hash key shared with an item produces a candidate, which is then verified with the exact edit distance.

Embedding is expensive, so an n-gram prefilter skips windows that provably cannot match any item of their size. One edit
changes at most three word trigrams, so a matching window must share a minimum number of trigrams with those items.

The benchmark is sent to the executors in blocks of bounded size, and the search never shuffles the documents.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from math import ceil, log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    isnotnull,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    sort_array,
    xxhash64,
)

from caseloom.llm.arrays import (
    mix64,
    lengths_to_offsets,
    parent_indices,
    slice_by_weight,
    concat_ranges,
)
from caseloom.llm.corpus import (
    DOCUMENT_FIELD,
    select_keyed_texts,
    text_or_empty,
    anti_join_documents,
)
from caseloom.llm.edit_search import (
    CgkHash,
    hash_for_recall,
    min_edit_distances,
    extract_windows,
)
from caseloom.llm.words import TokenizedTexts, split_batches
from caseloom.operators.joins import skew_join
from caseloom.session import materialize_with_cleanup, materialize

MAX_EDIT_RATIO = 0.2
RECALL = 0.95
BLOCK_BYTES = 2**21
# Window sizes grow by about 25% per step. Each item is covered by windows of the largest size that fits it.
_WINDOW_SIZES = np.unique((1.25 ** np.arange(19)).astype(np.int64))
_MAX_SEGMENT_WORDS = 68
_MAX_VERIFY_CELLS = 2**20


def _tokenize_normalized(texts: pa.Array) -> TokenizedTexts:
    """Tokenize into lowercase alphanumeric words. In scripts written without spaces, each character is a token."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\p{L}\p{N}\p{M} ]+", " "
    )
    return TokenizedTexts(
        pc.replace_substring_regex(
            normalized, r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}]", r" \0 "
        )
    )


def _hash_ngrams_to_slots(
    tokens: TokenizedTexts, ngram_size: int, n_slots: int
) -> np.ndarray:
    return (mix64(tokens.grams(ngram_size)) & np.uint64(n_slots - 1)).view(np.int64)


@dataclass(frozen=True)
class _WindowHashTables:
    """LSH tables for all item windows of one size, stored as sorted ``keys`` with the window index of each key."""

    size: int
    gram: int
    min_known_grams: int
    hashing: CgkHash
    keys: np.ndarray
    windows: np.ndarray
    items: np.ndarray
    offsets: np.ndarray

    def candidates(
        self, tokens: TokenizedTexts, is_known_ngram: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield candidate matches as arrays of item indices, text indices and the item's start offset in the text."""
        known_cumsum = lengths_to_offsets(
            np.append(is_known_ngram, np.zeros(self.size - self.gram, bool))
        )
        starts = np.flatnonzero(
            known_cumsum[self.size - self.gram + 1 :] - known_cumsum[: len(tokens)]
            >= self.min_known_grams
        )
        for batch in self.hashing.batches(len(starts)):
            batch_starts = starts[batch]
            keys = self.hashing.keys(
                extract_windows(
                    tokens.hashes,
                    batch_starts,
                    tokens.remaining[batch_starts],
                    self.size,
                )
            ).ravel()
            lower_bounds = np.searchsorted(self.keys, keys)
            hits = np.flatnonzero(self.keys.take(lower_bounds, mode="clip") == keys)
            counts = (
                np.searchsorted(self.keys, keys[hits], "right") - lower_bounds[hits]
            )
            for chunk in slice_by_weight(counts, _MAX_VERIFY_CELLS):
                window_ids = self.windows[
                    concat_ranges(lower_bounds[hits[chunk]], counts[chunk])
                ]
                hit_starts = np.repeat(
                    batch_starts[hits[chunk] % len(batch_starts)], counts[chunk]
                )
                rows = tokens.rows[hit_starts]
                yield self.items[window_ids], rows, hit_starts - tokens.firsts[
                    rows
                ] - self.offsets[window_ids]


class BenchmarkIndex:
    """Approximate-match index over one block of benchmark items."""

    def __init__(self, texts: pa.Array, max_edit_share: float, recall: float):
        tokens = _tokenize_normalized(texts)
        self._words = tokens.hashes
        self._firsts = tokens.firsts
        self._lengths = tokens.counts
        self._max_edits = np.floor(tokens.counts * max_edit_share + 1e-9).astype(
            np.int64
        )
        # Split long items into segments. By the pigeonhole principle, one segment has at most its share of the edits.
        n_segments = np.maximum(-(-tokens.counts // _MAX_SEGMENT_WORDS), 1)
        sizes = np.append(0, _WINDOW_SIZES)[
            np.searchsorted(_WINDOW_SIZES, tokens.counts // n_segments, "right")
        ]
        self._classes = []
        for size in np.unique(sizes[sizes > 0]).tolist():
            items = np.flatnonzero(sizes == size)
            max_edits = min(int((self._max_edits // n_segments)[items].max()), size)
            self._classes.append(
                self._index(
                    items,
                    size,
                    max_edits,
                    min(ceil(size * max_edit_share), max_edits),
                    recall,
                )
            )

        # Bit i of a slot is set if an item in size class i has a word n-gram that hashes to that slot.
        self._known_grams = np.zeros(2 ** (16 * len(tokens)).bit_length(), np.uint16)
        for bit, size_class in enumerate(self._classes):
            in_class = (sizes[tokens.rows] == size_class.size) & (
                tokens.remaining >= size_class.gram
            )
            self._known_grams[
                _hash_ngrams_to_slots(tokens, size_class.gram, len(self._known_grams))[
                    in_class
                ]
            ] |= np.uint16(1 << bit)

    def _index(
        self,
        items: np.ndarray,
        size: int,
        max_edits: int,
        typical_edits: int,
        recall: float,
    ) -> _WindowHashTables:
        n_windows = -(-self._lengths[items] // size)
        items = np.repeat(items, n_windows)
        offsets = np.minimum(
            size * concat_ranges(0, n_windows), self._lengths[items] - size
        )
        windows = extract_windows(
            self._words, self._firsts[items] + offsets, self._lengths[items], size
        )
        # More items need longer keys to keep random collisions rare.
        hasher = hash_for_recall(
            size, typical_edits, max(3, ceil(log(len(windows), 16))), recall
        )
        keys = np.vstack(
            [hasher.keys(windows[batch]).T for batch in hasher.batches(len(windows))]
        )
        order = np.argsort(keys, axis=None)
        ngram_size = int(np.clip(size // (max_edits + 1), 1, 3))
        window_ids = parent_indices(np.full(*keys.shape))[order].astype(np.int32)
        min_known_ngrams = size - ngram_size + 1 - ngram_size * max_edits
        return _WindowHashTables(
            size,
            ngram_size,
            min_known_ngrams,
            hasher,
            keys.ravel()[order],
            window_ids,
            items,
            offsets,
        )

    def _verify(
        self,
        tokens: TokenizedTexts,
        items: np.ndarray,
        rows: np.ndarray,
        starts: np.ndarray,
    ) -> Iterator[np.ndarray]:
        """Yield verified ``(text, item, edits)`` rows. Nearby candidates are checked together in one text span."""
        lengths = self._lengths[items]
        starts = tokens.firsts[rows] + np.maximum(starts // lengths - 1, 0) * lengths
        items, starts = np.divmod(np.unique(items * len(tokens) + starts), len(tokens))
        max_length = int(lengths.max())
        for batch in slice_by_weight(
            np.full(len(items), 4 * max_length), _MAX_VERIFY_CELLS
        ):
            batch_items = items[batch]
            batch_starts = starts[batch]
            patterns = extract_windows(
                self._words,
                self._firsts[batch_items],
                self._lengths[batch_items],
                max_length,
            )
            span_lengths = np.minimum(
                tokens.remaining[batch_starts], 4 * self._lengths[batch_items]
            )
            edits = min_edit_distances(
                patterns,
                self._lengths[batch_items],
                extract_windows(
                    tokens.hashes, batch_starts, span_lengths, 4 * max_length
                ),
            )
            yield np.stack([tokens.rows[batch_starts], batch_items, edits], axis=1)[
                edits <= self._max_edits[batch_items]
            ]

    def search(self, texts: pa.Array) -> np.ndarray:
        """Return a ``(text, item, edits)`` row for each match. The same text and item may appear more than once."""
        tokens = _tokenize_normalized(texts)
        matches = [np.empty((0, 3), np.int64)]
        ngram_sizes = {size_class.gram for size_class in self._classes}
        class_bitmasks = {
            n: self._known_grams[
                _hash_ngrams_to_slots(tokens, n, len(self._known_grams))
            ]
            for n in ngram_sizes
        }
        for bit, size_class in enumerate(self._classes):
            for candidates in size_class.candidates(
                tokens, class_bitmasks[size_class.gram] & (1 << bit) != 0
            ):
                matches.extend(self._verify(tokens, *candidates))
        return np.concatenate(matches)


def _search_block(
    texts: DataFrame, items: pa.Table, max_edit_share: float, recall: float
) -> DataFrame:
    item_ids = items["item_id"].combine_chunks()
    index = BenchmarkIndex(items["text"].combine_chunks(), max_edit_share, recall)

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            rows, item_indices, edits = index.search(batch["text"]).T.copy()
            columns = {
                "document": batch["document"].take(rows),
                "item_id": item_ids.take(item_indices),
                "edits": edits,
            }
            yield pa.record_batch(columns)

    return texts.mapInArrow(
        search_batches, f"{DOCUMENT_FIELD}, item_id BIGINT, edits BIGINT"
    )


def _find_contaminated_documents(
    docs: DataFrame,
    benchmark: DataFrame,
    max_edit_share: float,
    recall: float,
    block_bytes: int,
) -> DataFrame:
    """Return ``(document, item_ids, min_edits)`` for each document that matches a benchmark item."""
    if not (0 <= max_edit_share < 0.5 and 0 < recall < 1):
        raise ValueError(
            "max_edit_share must be from 0 to below 0.5, and recall between 0 and 1"
        )
    texts = select_keyed_texts(docs).withColumn("text", make_valid_utf8("text"))

    def build() -> DataFrame:
        items = benchmark.select(
            col("item_id").cast("long"), make_valid_utf8(text_or_empty()).alias("text")
        )
        items = materialize(items.distinct())
        (total_bytes,) = items.agg(F.sum(octet_length("text") + 8)).first()
        n_blocks = max(ceil((total_bytes or 0) / block_bytes), 1)
        blocks = (
            items.filter(pmod(xxhash64("*"), lit(n_blocks)) == block_id).toArrow()
            for block_id in range(n_blocks)
        )
        block_matches = [
            materialize(_search_block(texts, block, max_edit_share, recall))
            for block in blocks
        ]
        item_ids = sort_array(collect_set("item_id")).alias("item_ids")
        return (
            reduce(DataFrame.union, block_matches)
            .groupBy("document")
            .agg(item_ids, F.min("edits").alias("min_edits"))
        )

    return materialize_with_cleanup(docs.sparkSession, build)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    max_edit_share: float = MAX_EDIT_RATIO,
    recall: float = RECALL,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return ``(doc_id, contaminated, item_ids, min_edits)`` per row, given a ``benchmark`` of ``(item_id, text)``.

    A text matches an item of ``n`` words if it contains a span within ``max_edit_share * n`` word edits of the item,
    ignoring case and punctuation. Every reported match is verified, so there are no false positives. Exact matches are
    always found, and matches with the maximum number of edits are found with probability of about ``recall`` or
    higher. The documents are scanned once per ``block_bytes`` of benchmark items.

    Texts and items that are null or have no words match nothing, and long ones are not truncated. An item with a null
    id still marks a document as contaminated but is omitted from ``item_ids``. Rows with null or duplicate ids, and
    duplicate rows, are each evaluated on their own text. Other columns are ignored. An empty benchmark leaves every row
    uncontaminated, and empty input returns no rows.
    """
    contaminated = _find_contaminated_documents(
        docs, benchmark, max_edit_share, recall, block_bytes
    )
    return skew_join(
        select_keyed_texts(docs).select("document"), contaminated, ["document"], "left"
    ).select(
        "document.doc_id",
        isnotnull("min_edits").alias("contaminated"),
        coalesce("item_ids", array()).alias("item_ids"),
        "min_edits",
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    max_edit_share: float = MAX_EDIT_RATIO,
    recall: float = RECALL,
) -> DataFrame:
    """Drop the rows that ``find_contamination`` flags as contaminated, preserving all columns."""
    return anti_join_documents(
        docs,
        _find_contaminated_documents(
            docs, benchmark, max_edit_share, recall, BLOCK_BYTES
        ),
    )
