"""Exact Jaccard similarity self-join on word shingles, implemented as a blocked sparse matrix product.

If ``A`` is the document-by-shingle incidence matrix, ``A @ A.T`` holds the intersection size of every pair. At
threshold ``t``, sets of sizes ``m`` and ``n`` are linked if their intersection is at least ``t / (1 + t) * (m + n)``,
which requires at least a fraction ``t`` of each set. These bounds prune most of the product without missing a link:

1. Identical sets are deduplicated into one row, and rows with too many shingles unique to them are dropped.
2. The remaining rows are partitioned into blocks of bounded size, with similar rows grouped together.
3. Two blocks form a tile only if they pass the size filter and the prefix filter (their rows share a rare shingle).
4. Each tile is multiplied in one task, which returns each row's link count and one spanning edge instead of all pairs.

Shingles are compared as 64-bit hashes.
"""

from collections.abc import Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    element_at,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    log2,
    monotonically_increasing_id,
    pmod,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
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
from caseloom.llm.corpus import (
    hint_shuffle_hash,
    select_keyed_texts,
    semi_join_documents,
)
from caseloom.llm.words import TokenizedTexts, split_batches
from caseloom.operators.components import connected_components, label_components
from caseloom.operators.joins import skew_join
from caseloom.session import materialize_with_cleanup, materialize

SHINGLE_WORDS = 5
THRESHOLD = 0.75
BLOCK_ROWS = 768
_BLOCK_ENTRIES = 2**17
_PANEL_CELLS = 2**22
_SET_KEY_COLUMNS = ["set_hash", "set_check"]


def _ceil_fraction(fraction: Fraction, size_col: str) -> Column:
    """Return ``ceil(fraction * size_col)`` using exact integer arithmetic."""
    return expr(
        f"({size_col} * {fraction.numerator} + {fraction.denominator - 1}) DIV {fraction.denominator}"
    )


def _with_shingle_sets(
    texts: DataFrame, shingle_words: int, listed: Fraction = Fraction(1)
) -> DataFrame:
    """Replace ``text`` with the hashes, size and ``shingles`` of its shingle set.

    ``shingles`` is a sample that includes only those in the lowest ``listed`` fraction of the hash range.
    """
    max_hash = np.uint64(min(listed, 1) * (2**64 - 1) // 1)

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            shingles, sizes = TokenizedTexts(
                pc.ascii_lower(batch["text"])
            ).shingle_sets(shingle_words)
            mixed_hashes = mix64(shingles)
            is_sampled = shingles <= max_hash
            columns = {
                name: batch[name] for name in batch.column_names if name != "text"
            }
            columns["set_hash"] = segment_sums(mixed_hashes, sizes).view(np.int64)
            columns["set_check"] = segment_sums(mix64(mixed_hashes), sizes).view(
                np.int64
            )
            columns["size"] = sizes
            columns["shingles"] = to_list_array(
                shingles[is_sampled].view(np.int64), segment_sums(is_sampled, sizes)
            )
            yield pa.record_batch(columns)

    added_fields = (
        "set_hash BIGINT, set_check BIGINT, size BIGINT, shingles ARRAY<BIGINT>"
    )
    return texts.mapInArrow(
        shingle_batches,
        f"{texts.drop('text').schema.toNullable().toDDL()}, {added_fields}",
    )


def _map_documents_to_sets(
    texts: DataFrame, shingle_words: int, threshold: Fraction
) -> DataFrame:
    """Map each ``document`` to its shingle set's matrix ``row``, ``size``, number of ``copies`` and ``first`` document.

    ``is_linkable`` is false if the set is empty or has too many unshared shingles to reach the threshold. Sampling 1.5
    times as many shingles as a linked set can leave unshared is enough to rule out a text with original content.
    """
    shingled = _with_shingle_sets(texts, shingle_words, listed=(1 - threshold) * 3 / 2)
    doc_sets = materialize(shingled.withColumn("row", monotonically_increasing_id()))
    agg_exprs = F.min("row").alias("row"), count("*").alias("copies")
    distinct_sets = doc_sets.groupBy(*_SET_KEY_COLUMNS, "size").agg(
        *agg_exprs, F.min("document").alias("first")
    )
    # A shingle is unique to a set if and only if both have the same minimum row and the same document count.
    shingle_stats = (
        doc_sets.select(explode("shingles").alias("shingle"), "row")
        .groupBy("shingle")
        .agg(*agg_exprs)
    )
    unshared_counts = shingle_stats.groupBy("row", "copies").agg(
        count("*").alias("unshared")
    )
    is_linkable = (col("size") > 0) & (
        col("size") - zeroifnull("unshared") >= _ceil_fraction(threshold, "size")
    )
    set_stats = distinct_sets.join(
        unshared_counts, ["row", "copies"], "left"
    ).withColumn("is_linkable", is_linkable)
    return skew_join(
        doc_sets.select("document", *_SET_KEY_COLUMNS), set_stats, _SET_KEY_COLUMNS
    ).drop(*_SET_KEY_COLUMNS, "unshared")


def _select_prefix_shingles(matrix: DataFrame, threshold: Fraction) -> DataFrame:
    """Return each row's prefix: enough of its rarest shared shingles that any linked row must contain one of them.

    Under any global ordering of shingles, the first shingle that two linked rows share is in both prefixes.
    """
    entries = matrix.select(explode("shingles").alias("shingle"), "row")
    shingle_counts = entries.groupBy("shingle").count().filter("count > 1")
    frequency_levels = materialize(
        shingle_counts.select(
            "shingle", floor(log2("count")).cast("byte").alias("level")
        )
    )
    rarest_first = sort_array(collect_list(struct("level", "shingle")))
    shared_shingles = (
        entries.join(frequency_levels, "shingle")
        .groupBy("row")
        .agg(rarest_first.alias("shared"))
    )
    shared_shingles = shared_shingles.join(matrix.select("row", "size"), "row")
    prefix_length = (size("shared") - _ceil_fraction(threshold, "size") + 1).cast("int")
    return shared_shingles.filter(prefix_length > 0).select(
        "row", "size", F.slice("shared", 1, prefix_length).alias("prefix")
    )


def _assign_blocks(prefixes: DataFrame, block_rows: int) -> DataFrame:
    """Add a ``block`` column, grouping rows by size bucket and the first of their most frequent prefix shingles."""
    most_frequent = F.filter(
        "prefix", lambda entry: entry["level"] == element_at("prefix", -1)["level"]
    )
    bucketed = prefixes.withColumn(
        "family", xxhash64(most_frequent[0]["shingle"], floor(log2("size")))
    )
    n_blocks = ceil(greatest(count("*") / block_rows, F.sum("size") / _BLOCK_ENTRIES))
    with_block_counts = skew_join(
        bucketed, bucketed.groupBy("family").agg(n_blocks.alias("n_blocks")), ["family"]
    )
    block_id = xxhash64("family", pmod(xxhash64("row"), "n_blocks"))
    return with_block_counts.select("row", "size", "prefix", block_id.alias("block"))


def _find_candidate_tiles(blocked_rows: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the distinct ``(left, right)`` pairs of different blocks whose product may contain a link."""

    def build_inverted_index(prefix: Column) -> DataFrame:
        entries = blocked_rows.select(
            "block", "size", explode(prefix["shingle"]).alias("shingle")
        )
        return entries.groupBy("shingle", "block").agg(
            F.min("size").alias("least"), F.max("size").alias("most")
        )

    # The smaller set of a pair must share a larger fraction than the threshold, so a shorter prefix is enough.
    trim_length = _ceil_fraction(
        2 * threshold / (1 + threshold), "size"
    ) - _ceil_fraction(threshold, "size")
    short_prefix = F.slice(
        "prefix", 1, greatest(size("prefix") - trim_length, lit(0)).cast("int")
    )
    short_prefix_index = build_inverted_index(short_prefix).toDF(
        "shingle", "other", "other_least", "other_most"
    )
    size_filter = (col("other_least") <= col("most")) & (
        col("other_most") >= _ceil_fraction(threshold, "least")
    )
    candidates = (
        build_inverted_index(col("prefix"))
        .join(short_prefix_index, "shingle")
        .filter(size_filter & (col("block") != col("other")))
    )
    return candidates.select(
        least("block", "other").alias("left"), greatest("block", "other").alias("right")
    ).distinct()


class _SparseBlock(NamedTuple):
    rows: np.ndarray
    copies: np.ndarray
    sizes: np.ndarray
    shingles: np.ndarray


def _unpack_blocks(blocks: pa.ListArray) -> Iterator[_SparseBlock]:
    rows, copies, shingle_sets = blocks.flatten().flatten()
    rows = rows.to_numpy()
    copies = copies.to_numpy()
    sizes = list_lengths(shingle_sets)
    shingles = shingle_sets.flatten().to_numpy()
    block_offsets = lengths_to_offsets(list_lengths(blocks))
    shingle_offsets = lengths_to_offsets(sizes)
    for start, stop in zip(block_offsets, block_offsets[1:]):
        yield _SparseBlock(
            rows[start:stop],
            copies[start:stop],
            sizes[start:stop],
            shingles[shingle_offsets[start] : shingle_offsets[stop]],
        )


def _compute_intersection_sizes(left: _SparseBlock, right: _SparseBlock) -> np.ndarray:
    """Multiply two sparse blocks, accumulating over dense panels of the columns that are nonzero in both."""
    n_left = len(left.rows)
    n_rows = len(left.rows) + len(right.rows)
    shingles = np.concatenate([left.shingles, right.shingles])
    column_order = np.argsort(shingles, kind="stable")
    rows = parent_indices(np.concatenate([left.sizes, right.sizes]))[column_order]
    starts = np.flatnonzero(run_start_mask(shingles[column_order]))
    stops = np.append(starts[1:], len(rows))
    in_both = (rows[starts] < n_left) & (rows[stops - 1] >= n_left)
    starts, counts = starts[in_both], (stops - starts)[in_both]

    intersection_sizes = np.zeros((n_left, n_rows - n_left), np.int64)
    panel_width = _PANEL_CELLS // n_rows
    for panel_start in range(0, len(starts), panel_width):
        panel_columns = slice(panel_start, panel_start + panel_width)
        panel = np.zeros((n_rows, len(starts[panel_columns])), np.float32)
        panel[
            rows[concat_ranges(starts[panel_columns], counts[panel_columns])],
            parent_indices(counts[panel_columns]),
        ] = 1
        intersection_sizes += (panel[:n_left] @ panel[n_left:].T).astype(np.int64)
    return intersection_sizes


def _find_tile_links(
    left: _SparseBlock, right: _SparseBlock, threshold: Fraction
) -> np.ndarray:
    """Return ``(row, partner, n_links)`` for each row with links in this tile.

    ``partner`` is a row in the same connected component, and ``n_links`` counts the linked documents in this tile.
    """
    scaled_min_overlap = threshold.numerator * (left.sizes[:, None] + right.sizes)
    is_self = left.rows[:, None] == right.rows
    is_linked = (
        _compute_intersection_sizes(left, right)
        * (threshold.numerator + threshold.denominator)
        >= scaled_min_overlap
    ) & ~is_self
    rows, (left_indices, right_indices) = np.concatenate(
        [left.rows, right.rows]
    ), np.nonzero(is_linked)
    partners = rows[
        label_components(left_indices, right_indices + len(left.rows), len(rows))
    ]
    n_links = np.concatenate([is_linked @ right.copies, left.copies @ is_linked])
    has_links = n_links > 0
    if is_self.any():
        # A diagonal tile has every row on both sides, so count one side only to avoid double counting.
        n_links[len(left.rows) :] = 0
    return np.stack([rows, partners, n_links], axis=1)[has_links]


def _compute_links(
    matrix: DataFrame, threshold: Fraction, block_rows: int
) -> DataFrame:
    """Return ``(row, partner, n_links)`` for each tile in which a row has links."""

    def process_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            tile_links = [
                _find_tile_links(*tile, threshold)
                for tile in zip(*map(_unpack_blocks, batch.columns))
            ]
            yield pa.record_batch(
                list(np.concatenate(tile_links).T.copy()), ["row", "partner", "n_links"]
            )

    blocked_rows = materialize_with_cleanup(
        matrix.sparkSession,
        lambda: _assign_blocks(
            materialize(_select_prefix_shingles(matrix, threshold)), block_rows
        ),
    )
    members = collect_list(struct("row", "copies", "shingles")).alias("members")
    blocks = materialize(
        matrix.join(blocked_rows.select("row", "block"), "row")
        .groupBy("block")
        .agg(members)
    )
    tiles = _find_candidate_tiles(blocked_rows, threshold)
    for side in ("left", "right"):
        tiles = tiles.join(
            blocks.repartition("block").toDF(side, f"{side}_block"), side
        )
    diagonal_tiles = blocks.filter("size(members) > 1").select("members", "members")
    tiles = tiles.select("left_block", "right_block").union(diagonal_tiles)
    return tiles.mapInArrow(process_tiles, "row BIGINT, partner BIGINT, n_links BIGINT")


def _find_component_representatives(
    set_representatives: DataFrame, links: DataFrame
) -> DataFrame:
    """Return each linked row's link count and the smallest document key in its connected component."""
    components = connected_components(links, "row", "partner").toDF("row", "component")
    link_counts = links.groupBy("row").agg(F.sum("n_links").alias("n_links"))
    linked_rows = (
        set_representatives.select("row", "document")
        .join(link_counts, "row")
        .join(components, "row", "left")
    )
    linked_rows = materialize(
        linked_rows.withColumn("component", coalesce("component", "row"))
    )
    component_representatives = linked_rows.groupBy("component").agg(
        F.min("document").alias("leader")
    )
    return skew_join(linked_rows, component_representatives, ["component"]).select(
        "row", "n_links", "leader"
    )


def _classes(
    docs: DataFrame, shingle_words: int, threshold: float, block_rows: int
) -> DataFrame:
    """Cluster near-duplicates and return ``(document, n_shingles, leader, n_links)`` for each row."""
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError(
            "threshold must be above 0 and at most 1, and shingle_words must be positive"
        )
    spark = docs.sparkSession
    texts = select_keyed_texts(docs)
    threshold_fraction = Fraction(threshold).limit_denominator(10**6)

    def find_links(set_representatives: DataFrame) -> DataFrame:
        matrix = _with_shingle_sets(
            texts.dropDuplicates(["document"]).join(
                hint_shuffle_hash(set_representatives), "document"
            ),
            shingle_words,
        )
        return _compute_links(
            materialize(matrix.drop("document", *_SET_KEY_COLUMNS)),
            threshold_fraction,
            block_rows,
        )

    def build() -> DataFrame:
        doc_sets = materialize_with_cleanup(
            spark,
            lambda: _map_documents_to_sets(texts, shingle_words, threshold_fraction),
        )
        set_representatives = (
            doc_sets.filter("is_linkable AND document = first")
            .select("document", "row", "copies")
            .distinct()
        )
        linked_rows = _find_component_representatives(
            set_representatives,
            materialize_with_cleanup(spark, lambda: find_links(set_representatives)),
        )
        has_words = col("size") > 0
        return skew_join(doc_sets, linked_rows, ["row"], "left").select(
            "document",
            col("size").alias("n_shingles"),
            when(has_words, coalesce("leader", "first"))
            .otherwise(col("document"))
            .alias("leader"),
            when(has_words, col("copies") - 1 + zeroifnull("n_links"))
            .otherwise(0)
            .alias("n_links"),
        )

    return materialize_with_cleanup(spark, build)


def jaccard_components(
    docs: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return ``(doc_id, n_shingles, component_id, n_links)`` for each row.

    A row's shingle set is its distinct n-grams of ``shingle_words`` words after ASCII lowercasing; a text with fewer
    words is a single shingle. Two rows are linked if their Jaccard similarity is greater than or equal to
    ``threshold``. ``component_id`` is the smallest id in the row's connected component, and ``n_links`` counts the
    directly linked rows.

    Texts that are null or have no words have no shingles or links, and long texts are not truncated. Duplicate rows are
    linked to each other. ``component_id`` is null only if the component has no non-null id. Other columns are ignored,
    and empty input returns no rows.
    """
    components = _classes(docs, shingle_words, threshold, block_rows)
    return components.select(
        "document.doc_id",
        "n_shingles",
        col("leader.doc_id").alias("component_id"),
        "n_links",
    )


def drop_near_duplicates(
    docs: DataFrame, *, shingle_words: int = SHINGLE_WORDS, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the row with the smallest id in each component from ``jaccard_components``, preserving all columns."""
    return semi_join_documents(
        docs,
        _classes(docs, shingle_words, threshold, BLOCK_ROWS).filter(
            "document = leader"
        ),
    )
