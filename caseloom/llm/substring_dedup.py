"""Remove substrings that occur more than once in a corpus, using relative Lempel-Ziv (RLZ) parsing.

Documents are split into blocks that overlap by ``window - 1`` words, so each window is contained in one block.
Any block can serve as a reference. A block is greedily factorized against a reference, and a factor of at least
``window`` words marks a duplicate span in both. A two-level index finds the references that can yield such a factor:

1. Anchors (minimizers): the minimum n-gram hash of each window. Identical windows have identical anchors, and only
   about one word in twelve is an anchor, so a small shuffle identifies the blocks with no shared content. These would
   parse to literals only and are skipped.
2. Seeds: the window hashes of the remaining blocks. Blocks that share a seed form a chain in which each uses the
   previous one as its reference. A substring found in a million documents therefore costs a million parses, and no
   single reference becomes a hot key.

Words are compared as 64-bit hashes.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    collect_set,
    count,
    explode,
    lag,
    monotonically_increasing_id,
    sequence,
    struct,
)

from caseloom.llm.arrays import (
    to_list_array,
    list_lengths,
    mix64,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_start_mask,
    segment_sums,
)
from caseloom.llm.corpus import DOCUMENT_FIELD, hint_shuffle_hash, select_keyed_texts
from caseloom.llm.words import TokenizedTexts, split_batches
from caseloom.session import materialize_with_cleanup, materialize

WINDOW_WORDS = 35
BLOCK_WORDS = 256


def _sliding_reduce(
    reduce_op: np.ufunc, values: np.ndarray, window_size: int
) -> np.ndarray:
    """Return the sliding minimum or maximum of the ``window_size`` values starting at each position."""
    values, width = values.copy(), 1
    while width < window_size:
        step = min(width, window_size - width)
        values[:-step] = reduce_op(values[:-step], values[step:])
        width += step
    return values


def _sort_and_flag_duplicates(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort ``keys`` and a mask of the sorted keys that equal their predecessor."""
    order = np.argsort(keys)
    return order, ~run_start_mask(keys[order])


def _find_candidate_blocks(
    texts_df: DataFrame, window: int, block_words: int
) -> DataFrame:
    """Return ``(document, block_nos)`` for the blocks that contain a window whose anchor also occurs elsewhere."""
    ngram_size = window // 3 + 1
    max_offset = window - ngram_size

    def extract_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            words = TokenizedTexts(batch["text"])
            ngram_hashes = words.grams(ngram_size)
            min_hashes = _sliding_reduce(np.minimum, ngram_hashes, max_offset + 1) * (
                words.remaining >= window
            )
            positions = np.flatnonzero(
                _sliding_reduce(np.maximum, min_hashes[::-1], max_offset + 1)[::-1]
                == ngram_hashes
            )
            keys = ngram_hashes[positions]
            rows = words.rows[positions]
            word_offsets = positions - words.firsts[rows]
            first_block_no = np.maximum(word_offsets - max_offset, 0) // block_words
            last_block_no = word_offsets // block_words

            # Emit each anchor key once per batch. Salt the keys of its other occurrences to avoid shuffle skew.
            order, is_duplicate = _sort_and_flag_duplicates(keys)
            is_shared = np.empty(len(keys), bool)
            is_shared[order] = is_duplicate | np.roll(is_duplicate, -1)
            duplicate_idx = np.sort(order[is_duplicate])
            duplicate_idx = duplicate_idx[
                run_start_mask(
                    rows[duplicate_idx],
                    first_block_no[duplicate_idx],
                    last_block_no[duplicate_idx],
                )
            ]
            keys[duplicate_idx] += mix64(positions[duplicate_idx].view(np.uint64))
            output_idx = np.concatenate([np.sort(order[~is_duplicate]), duplicate_idx])
            columns = {
                "anchor": keys[output_idx].view(np.int64),
                "document": batch["document"].take(rows[output_idx]),
            }
            columns |= {
                "first_no": first_block_no[output_idx],
                "last_no": last_block_no[output_idx],
                "is_shared": is_shared[output_idx],
            }
            yield pa.record_batch(columns)

    schema = f"anchor BIGINT, {DOCUMENT_FIELD}, first_no BIGINT, last_no BIGINT, is_shared BOOLEAN"
    # Sort so that a retried task sees the same batches and writes the same rows to each shuffle partition.
    anchors_df = texts_df.sortWithinPartitions(
        "document.text_hash", "document"
    ).mapInArrow(extract_anchors, schema)
    anchor_counts_df = anchors_df.withColumn(
        "holders", count("*").over(Window.partitionBy("anchor"))
    )
    shared_anchors_df = anchor_counts_df.filter("is_shared OR holders > 1")
    blocks_df = shared_anchors_df.select(
        "document", explode(sequence("first_no", "last_no")).alias("block_no")
    )
    return blocks_df.groupBy("document").agg(collect_set("block_no").alias("block_nos"))


def _extract_blocks(texts_df: DataFrame, window: int, block_words: int) -> DataFrame:
    """Return ``(document, first_word, text, block)`` for each block listed in a text's ``block_nos``."""

    def slice_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            words, rows = TokenizedTexts(batch["text"]), parent_indices(
                list_lengths(batch["block_nos"])
            )
            starts = batch["block_nos"].flatten().to_numpy() * block_words
            lengths = np.minimum(words.counts[rows] - starts, block_words + window - 1)
            rows, starts, lengths = (
                column[lengths >= window] for column in (rows, starts, lengths)
            )
            block_texts = words.joined(
                concat_ranges(words.firsts[rows] + starts, lengths), lengths
            )
            yield pa.record_batch(
                {
                    "document": batch["document"].take(rows),
                    "first_word": starts,
                    "text": block_texts,
                }
            )

    blocks_df = texts_df.mapInArrow(
        slice_blocks, f"{DOCUMENT_FIELD}, first_word BIGINT, text STRING"
    )
    return blocks_df.withColumn("block", monotonically_increasing_id())


def _pair_reference_blocks(blocks_df: DataFrame, window: int) -> DataFrame:
    """Return ``(block, reference)`` for adjacent blocks in each seed's chain. A block may be its own reference."""

    def extract_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            words = TokenizedTexts(batch["text"])
            block_ids = batch["block"].to_numpy().view(np.uint64)
            positions = np.flatnonzero(words.remaining >= window)
            keys = words.grams(window)[positions]
            rows = words.rows[positions]
            order = np.argsort(keys, kind="stable")
            is_first = run_start_mask(keys[order])

            # Emit each seed once per batch. Link adjacent blocks within the batch through a synthetic key per pair.
            duplicate_idx = np.flatnonzero(~is_first)
            previous_rows, next_rows = np.divmod(
                np.unique(
                    rows[order[duplicate_idx - 1]] * len(block_ids)
                    + rows[order[duplicate_idx]]
                ),
                len(block_ids),
            )
            pair_keys = mix64(mix64(block_ids[previous_rows]) + block_ids[next_rows])
            first_idx = np.sort(order[is_first])
            keys = np.concatenate([keys[first_idx], pair_keys, pair_keys])
            rows = np.concatenate([rows[first_idx], previous_rows, next_rows])
            yield pa.record_batch(
                {"seed": keys.view(np.int64), "block": block_ids[rows].view(np.int64)}
            )

    previous_block = lag("block").over(Window.partitionBy("seed").orderBy("block"))
    seeds_df = blocks_df.select("block", "text").mapInArrow(
        extract_seeds, "seed BIGINT, block BIGINT"
    )
    return (
        seeds_df.select("block", previous_block.alias("reference")).dropna().distinct()
    )


def _find_seed_matches(
    targets: TokenizedTexts,
    references: TokenizedTexts,
    is_self_pair: np.ndarray,
    window: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions of target windows that also occur in their reference, and each one's first match there."""

    def build_seed_index(words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
        positions = np.flatnonzero(words.remaining >= window)
        keys = words.grams(window)[positions] + mix64(
            words.rows[positions].view(np.uint64)
        )
        order = np.argsort(keys)
        return keys[order], positions[order]

    (target_keys, target_positions), (reference_keys, reference_positions) = (
        build_seed_index(targets),
        build_seed_index(references),
    )
    run_starts = np.flatnonzero(run_start_mask(reference_keys))
    reference_keys = reference_keys[run_starts]
    reference_positions = np.minimum.reduceat(reference_positions, run_starts)
    match_idx = np.minimum(
        np.searchsorted(reference_keys, target_keys), len(reference_keys) - 1
    )
    sources = reference_positions[match_idx]
    rows = targets.rows[target_positions]
    is_self_match = is_self_pair[rows] & (
        sources - references.firsts[rows] == target_positions - targets.firsts[rows]
    )
    source_by_position = np.full(len(targets), -1)
    source_by_position[target_positions] = np.where(
        (reference_keys[match_idx] == target_keys)
        & (references.rows[sources] == rows)
        & ~is_self_match,
        sources,
        -1,
    )
    return (
        np.flatnonzero(source_by_position >= 0),
        source_by_position[source_by_position >= 0],
    )


def find_long_factors(
    targets: TokenizedTexts,
    references: TokenizedTexts,
    is_self_pair: np.ndarray,
    window: int,
) -> np.ndarray:
    """Factorize each target against the reference at the same index.

    Returns ``(start, source, length)`` for the factors of at least ``window`` words.

    The parse is vectorized across targets, with one factor per target per iteration. A factor starts at the next seed
    match and extends while the words match. A window that crosses the factor's end may match elsewhere, so parsing
    resumes at the first such window.
    """
    seed_positions, sources = _find_seed_matches(
        targets, references, is_self_pair, window
    )
    seed_positions = np.append(seed_positions, len(targets))
    cursors = targets.firsts
    stops = targets.firsts + targets.counts
    factors = [np.empty((3, 0), np.int64)]
    while len(cursors):
        next_seed_idx = np.searchsorted(seed_positions, cursors)
        is_active = seed_positions[next_seed_idx] < stops
        start = seed_positions[next_seed_idx[is_active]]
        source = sources[next_seed_idx[is_active]]
        stops = stops[is_active]
        max_length = np.minimum(targets.remaining[start], references.remaining[source])
        is_mismatch = (
            targets.hashes[concat_ranges(start, max_length)]
            != references.hashes[concat_ranges(source, max_length)]
        )
        mismatches = np.append(np.flatnonzero(is_mismatch), len(is_mismatch))
        offsets = lengths_to_offsets(max_length)[:-1]
        length = np.minimum(
            mismatches[np.searchsorted(mismatches, offsets)] - offsets, max_length
        )
        factors.append(np.stack([start, source, length])[:, length >= window])
        cursors = start + np.maximum(length - window + 1, 1)
    return np.concatenate(factors, axis=1)


def _factorize_pairs(pairs_df: DataFrame, window: int) -> DataFrame:
    """Return the ``(document, start, stop)`` span of each long factor in both the block and its reference."""

    def factorize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            words_by_prefix = {
                "": TokenizedTexts(batch["text"]),
                "reference_": TokenizedTexts(batch["reference_text"]),
            }
            is_self_pair = batch["block"].to_numpy() == batch["reference"].to_numpy()
            *factor_starts, length = find_long_factors(
                *words_by_prefix.values(), is_self_pair, window
            )
            for (prefix, words), positions in zip(
                words_by_prefix.items(), factor_starts
            ):
                rows = words.rows[positions]
                start = (
                    batch[f"{prefix}first_word"].to_numpy()[rows]
                    + positions
                    - words.firsts[rows]
                )
                documents = batch[f"{prefix}document"].take(rows)
                yield pa.record_batch(
                    {"document": documents, "start": start, "stop": start + length}
                )

    return pairs_df.mapInArrow(
        factorize, f"{DOCUMENT_FIELD}, start BIGINT, stop BIGINT"
    )


def _find_duplicate_spans(
    texts_df: DataFrame, window: int, block_words: int
) -> DataFrame:
    candidates_df = hint_shuffle_hash(
        materialize(_find_candidate_blocks(texts_df, window, block_words))
    )
    blocks_df = materialize(
        _extract_blocks(
            texts_df.dropDuplicates(["document"]).join(candidates_df, "document"),
            window,
            block_words,
        )
    )
    # Repartition once so that the block and reference joins reuse the same shuffle.
    partitioned_blocks_df = blocks_df.repartition("block")
    references_df = partitioned_blocks_df.toDF(
        "reference_document", "reference_first_word", "reference_text", "reference"
    )
    pairs_df = (
        materialize(_pair_reference_blocks(blocks_df, window))
        .join(references_df, "reference")
        .join(partitioned_blocks_df, "block")
    )
    return (
        _factorize_pairs(pairs_df, window)
        .groupBy("document")
        .agg(collect_set(struct("start", "stop")).alias("spans"))
    )


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        words, rows = TokenizedTexts(batch["text"]), parent_indices(
            list_lengths(batch["spans"])
        )
        starts, stops = (
            words.firsts[rows] + bound.to_numpy()
            for bound in batch["spans"].flatten().flatten()
        )
        coverage_deltas = np.bincount(starts, minlength=len(words) + 1) - np.bincount(
            stops, minlength=len(words) + 1
        )
        is_removed = np.cumsum(coverage_deltas[:-1]) > 0
        n_removed = segment_sums(is_removed, words.counts)
        removed_positions = np.flatnonzero(is_removed)

        run_starts = np.flatnonzero(
            run_start_mask(
                removed_positions - np.arange(len(removed_positions)),
                words.rows[removed_positions],
            )
        )
        rows = words.rows[removed_positions[run_starts]]
        starts = removed_positions[run_starts] - words.firsts[rows]
        spans = pa.StructArray.from_arrays(
            [starts, starts + np.diff(run_starts, append=len(removed_positions))],
            ["start", "stop"],
        )
        columns = {
            "doc_id": batch["doc_id"],
            "n_words": words.counts,
            "n_removed": n_removed,
        }
        columns["spans"] = to_list_array(spans, np.bincount(rows, minlength=len(batch)))
        columns["kept_text"] = words.joined(
            np.flatnonzero(~is_removed), words.counts - n_removed
        )
        yield pa.record_batch(columns)


def remove_duplicate_substrings(
    docs: DataFrame, *, window: int = WINDOW_WORDS, block_words: int = BLOCK_WORDS
) -> DataFrame:
    """Remove duplicate substrings and return ``(doc_id, n_words, n_removed, spans, kept_text)`` for each row.

    A word is removed if it is part of a sequence of ``window`` words that also occurs at another position, in the same
    document or a different one. All occurrences are removed, including the first. ``spans`` lists the removed word
    index ranges as ``[start, stop)``, and ``kept_text`` is the remaining words joined by single spaces.

    A null or empty text has no words, and long texts are not truncated. Duplicate rows count as one document and are
    not matched against each other; rows with a null or duplicate ID are distinguished by their text. Other columns are
    ignored, and empty input returns no rows.
    """
    if min(window, block_words) < 1:
        raise ValueError("window and block_words must be positive")
    texts_df = select_keyed_texts(docs)
    spans_df = materialize_with_cleanup(
        docs.sparkSession, lambda: _find_duplicate_spans(texts_df, window, block_words)
    )
    texts_with_spans_df = texts_df.join(
        hint_shuffle_hash(spans_df), "document", "left"
    ).select("document.doc_id", "text", "spans")
    counts_schema = "doc_id BIGINT, n_words BIGINT, n_removed BIGINT"
    return texts_with_spans_df.mapInArrow(
        _remove_spans,
        f"{counts_schema}, spans ARRAY<STRUCT<start: BIGINT, stop: BIGINT>>, kept_text STRING",
    )
