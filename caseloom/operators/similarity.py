"""Exact edit-distance joins that bound the number of comparisons per string, regardless of group size.

If a string is split into ``k + 1`` segments, any string within ``k`` edits contains one of them unchanged, at nearly
the same position (Li, Deng, Wang and Feng, "Pass-Join", VLDB 2011), so an equi-join on segments finds every match.
When too many strings share a segment, such as a common first name, their comparison is deferred: the segment is
removed and the remainder is segmented again, until every bucket is small.

Segmenting shuffles a string once for every possible segment alignment. Groups of up to a few thousand strings are
therefore joined without segmenting: pruning a pair by its letter bitmasks is far cheaper than shuffling a row.
"""

from collections.abc import Sequence
from functools import partial
from string import ascii_lowercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    ceil,
    coalesce,
    col,
    concat,
    count,
    explode,
    expr,
    floor,
    greatest,
    inline,
    least,
    levenshtein,
    lit,
    pmod,
    sequence,
    substr,
    substring,
    when,
    xxhash64,
)

from caseloom.functions.columns import quoted
from caseloom.operators.joins import salted_join, skew_join
from caseloom.operators.shape import union_by_name
from caseloom.session import run_concurrently, materialize

MAX_BUCKET_SIZE = 64
_ROWS_PER_TILE = 512


def _enumerate_segment_alignments(max_distance: int) -> list[tuple[int, int, int]]:
    """List every ``(length_diff, segment, shift)`` at which a match may contain a segment of the other string."""
    return [
        (length_diff, segment, shift)
        for length_diff in range(-max_distance, max_distance + 1)
        for segment in range(max_distance + 1)
        for shift in range(-segment, segment + 1)
        if abs(length_diff - shift) <= max_distance - segment
    ]


def _bucket_by_segments(
    df: DataFrame, alignments: Sequence[tuple[int, int, int]], num_segments: int
) -> DataFrame:
    """Emit one row per valid alignment, with that segment removed from ``_rest`` and hashed into ``_bucket``.

    Removing the same segment from two strings preserves their length difference, so ``_extra`` is set only once.
    """
    alignment_array = expr(f"array({', '.join(map(str, alignments))})")
    length = col("_size") - col("_by")
    start, end = (
        floor((col("_segment") + step) * length / num_segments).cast("int")
        + col("_shift")
        for step in (0, 1)
    )
    in_bounds = (length >= 0) & (start >= 0) & (end <= col("_size"))
    return (
        df.withColumn("_size", F.length("_rest"))
        .select("*", inline(alignment_array).alias("_by", "_segment", "_shift"))
        .filter(in_bounds & (coalesce("_extra", "_by") == col("_by")))
        .withColumns(
            {
                "_bucket": xxhash64(
                    "_bucket",
                    length,
                    "_segment",
                    substring("_rest", start + 1, end - start),
                ),
                "_rest": concat(F.left("_rest", start), substr("_rest", end + 1)),
                "_extra": col("_by"),
            }
        )
        .drop("_size", "_by", "_segment", "_shift")
    )


def _letter_bitmask(text_column: str) -> Column:
    """Return a bitmask of the letters a to z that a string contains. One edit flips at most two bits."""
    bits = [
        f"if(contains({quoted(text_column)}, '{letter}'), {2**bit}, 0)"
        for bit, letter in enumerate(ascii_lowercase)
    ]
    return expr(" | ".join(bits))


def _init_buckets(
    df: DataFrame, text_column: str, on: Sequence[str], side: str
) -> DataFrame:
    return df.select(
        *on,
        col(text_column).alias(f"{side}_text"),
        _letter_bitmask(text_column).alias(f"{side}_letters"),
        xxhash64(lit(0), *on).alias("_bucket"),
        col(text_column).alias("_rest"),
        lit(None).cast("int").alias("_extra"),
    )


def _exclude_buckets(df: DataFrame, buckets: DataFrame) -> DataFrame:
    return skew_join(df, buckets, ["_bucket"], "left_anti")


def _generate_candidate_pairs(
    probes: DataFrame,
    index: DataFrame,
    on: Sequence[str],
    alignments: Sequence[tuple[int, int, int]],
    max_bucket: int,
) -> DataFrame:
    """Return candidate pairs, a superset of the matches.

    A probe is paired with at most ``max_bucket`` possible non-matches, or ``max_bucket**2`` in an unsegmented group.
    """
    num_segments = 1 + max(segment for _, segment, _ in alignments)
    index_alignments = [(0, segment, 0) for segment in range(num_segments)]
    candidates = []
    while True:
        if on and not candidates:
            splittable, size_limit = index, max_bucket**2
        else:
            probes, index = _bucket_by_segments(
                probes, alignments, num_segments
            ), _bucket_by_segments(index, index_alignments, num_segments)
            # With fewer characters left than segments, another split could not distinguish the strings.
            splittable = index.filter(F.length("_rest") >= num_segments)
            size_limit = max_bucket
        oversized = materialize(
            splittable.groupBy("_bucket")
            .count()
            .filter(col("count") > size_limit)
            .drop("count")
        )
        if oversized.isEmpty():
            candidates.append(probes.join(index, ["_bucket", *on]))
            return union_by_name(
                pairs.drop("_bucket", "_rest", "_extra") for pairs in candidates
            )
        candidates.append(
            _exclude_buckets(probes, oversized).join(
                _exclude_buckets(index, oversized), ["_bucket", *on]
            )
        )
        remaining = [
            skew_join(side, oversized, ["_bucket"], "left_semi").distinct()
            for side in (probes, index)
        ]
        probes, index = run_concurrently(
            index.sparkSession, *[partial(materialize, side) for side in remaining]
        )


def edit_distance_join(
    left: DataFrame,
    right: DataFrame | None,
    text_column: str,
    max_distance: int,
    on: Sequence[str] = (),
    max_bucket: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Return every distinct ``(*on, left_text, right_text, distance)`` within ``max_distance`` edits.

    Each side must be unique on ``(*on, text_column)``. If ``right`` is None, ``left`` is self-joined: each string
    also matches itself, and each pair appears in one order only. ``max_bucket`` affects only performance.
    """
    alignments = _enumerate_segment_alignments(max_distance)
    prefilter = (
        bit_count(col("left_letters").bitwiseXOR(col("right_letters")))
        <= 2 * max_distance
    )
    if right is None:
        right, alignments = left, [
            alignment for alignment in alignments if alignment[0] >= 0
        ]
        length_diff = F.length("left_text") - F.length("right_text")
        prefilter &= (length_diff > 0) | (
            (length_diff == 0) & (col("left_text") <= col("right_text"))
        )
    probes = _init_buckets(left, text_column, on, "left")
    index = _init_buckets(right, text_column, on, "right")
    distance = when(prefilter, levenshtein("left_text", "right_text", max_distance))
    scored_pairs = _generate_candidate_pairs(
        probes, index, on, alignments, max_bucket
    ).withColumn("distance", distance)
    return (
        scored_pairs.filter(col("distance") >= 0)
        .select(*on, "left_text", "right_text", "distance")
        .distinct()
    )


def _explode_tile_ids(tile_count_column: str) -> Column:
    return explode(sequence(lit(0), col(tile_count_column) - 1))


def find_near_duplicates(
    df: DataFrame,
    id_column: str,
    text_column: str,
    max_distance: int,
    on: Sequence[str],
) -> DataFrame:
    """Return row pairs ``(id_a < id_b, *on, distance)`` with equal blocking keys ``on`` and similar ``text_column``.

    Strings are deduplicated before comparison. Rows are paired only after their strings are known to match, and a
    frequent string is paired tile by tile, so the work scales with the output size and is evenly distributed.
    """
    rows = df.select(id_column, *on, text_column).dropna()
    multi_row_blocks = rows.groupBy(*on).count().filter(col("count") > 1).drop("count")
    rows = materialize(
        salted_join(rows, multi_row_blocks, on, [id_column], "left_semi")
    )
    distinct_texts = materialize(
        rows.groupBy(*on, text_column).agg(
            ceil(count("*") / _ROWS_PER_TILE).alias("tiles")
        )
    )
    tiled_rows = skew_join(rows, distinct_texts, [*on, text_column]).withColumn(
        "tile", pmod(xxhash64(id_column), col("tiles"))
    )

    pairs = edit_distance_join(distinct_texts, None, text_column, max_distance, on)
    for side in ("left", "right"):
        join_keys = [*on, f"{side}_text"]
        renames = {text_column: f"{side}_text", id_column: f"{side}_id"}
        tiled_pairs = pairs.join(
            distinct_texts.withColumnsRenamed(renames), join_keys
        ).withColumn("tile", _explode_tile_ids("tiles"))
        pairs = tiled_pairs.join(
            tiled_rows.withColumnsRenamed(renames), [*join_keys, "tiles", "tile"]
        ).drop("tiles", "tile")
    return pairs.filter(
        (col("distance") > 0) | (col("left_id") < col("right_id"))
    ).select(
        least("left_id", "right_id").alias("id_a"),
        greatest("left_id", "right_id").alias("id_b"),
        *on,
        "distance",
    )
