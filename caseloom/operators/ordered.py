"""Order-dependent calculations that stay parallel under heavy data skew.

A window function processes each group in a single task. Here a large group is first split into chunks of
consecutive rows. The window runs per chunk, and a small table of per-chunk offsets completes the result. The
split points come from a fixed-size sample; they affect load balancing but never the result.

``order_by`` must be unique within a group. The input is scanned up to three times, so materialize it first
if it is expensive to compute.
"""

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    asc,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    from_json,
    get,
    last,
    lit,
    max_by,
    min_by,
    pmod,
    posexplode,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)

from caseloom.functions.columns import all_of, collect_list_sorted, null_to_zero

MAX_SPLIT_POINTS = 8192
_CHUNKS_PER_PARTITION = 4
_SAMPLES_PER_CHUNK = 8
_GROUP, _CHUNK = "_group", "_chunk"


def _sample_split_points(sort_keys: DataFrame) -> list[dict]:
    """Return up to ``MAX_SPLIT_POINTS`` ascending split points for the groups that are larger than one chunk."""
    num_partitions = int(
        sort_keys.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    sample_size = (
        min(num_partitions * _CHUNKS_PER_PARTITION, MAX_SPLIT_POINTS)
        * _SAMPLES_PER_CHUNK
    )
    # Take the row with the lowest hash in each hash bucket, which gives a uniform sample without a row count.
    row_hash = xxhash64(*sort_keys.columns)
    sample = sort_keys.groupBy(pmod(row_hash, lit(sample_size))).agg(
        *[min_by(name, row_hash).alias(name) for name in sort_keys.columns]
    )
    sorted_sample = sample.agg(
        sort_array(collect_list(struct(*sort_keys.columns))).alias("ranked")
    )

    def is_split_point(sort_key: Column, index: Column) -> Column:
        chunk_start = get("ranked", index - _SAMPLES_PER_CHUNK)
        return (index % _SAMPLES_PER_CHUNK == 0) & (
            chunk_start[_GROUP] == sort_key[_GROUP]
        )

    return json.loads(
        sorted_sample.select(to_json(F.filter("ranked", is_split_point))).first()[0]
    )


def _split_large_groups(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> tuple[DataFrame, bool]:
    """Return ``df`` with a chunk number in sort order (null in small groups), and whether any group was split."""
    grouped = df.withColumn(_GROUP, xxhash64(lit(0), *keys))
    sort_keys = grouped.select(_GROUP, *order_by)
    split_points = _sample_split_points(sort_keys)
    if keys and not split_points:
        return grouped.withColumn(_CHUNK, lit(None).cast("int")), False

    bounds = from_json(
        lit(json.dumps(split_points)), f"array<{sort_keys.schema.simpleString()}>"
    )
    sort_key = struct(*sort_keys.columns)
    binary_search_steps = lit(
        [2**power for power in range(len(split_points).bit_length(), -1, -1)]
    )
    chunk_index = aggregate(
        binary_search_steps,
        lit(0),
        lambda acc, step: when(
            get(bounds, acc + step - 1) <= sort_key, acc + step
        ).otherwise(acc),
    )
    is_large = (
        col(_GROUP).isin(sorted({point[_GROUP] for point in split_points}))
        if keys
        else lit(True)
    )
    return grouped.withColumn(_CHUNK, when(is_large, chunk_index)), bool(split_points)


def with_running_values(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    *,
    totals: Mapping[str, Column] | None = None,
    previous: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add running values within each group of ``keys``, or over the whole table if ``keys`` is empty.

    ``totals`` are cumulative sums that include the current row and treat null as 0. ``previous`` are the last
    non-null values strictly before the current row.
    """
    totals = {name: null_to_zero(amount) for name, amount in (totals or {}).items()}
    previous = previous or {}
    chunked, was_split = _split_large_groups(df, keys, order_by)

    chunk_window = Window.partitionBy(*keys, _CHUNK).orderBy(*order_by)
    cumulative_window = chunk_window.rowsBetween(Window.unboundedPreceding, 0)
    preceding_window = chunk_window.rowsBetween(Window.unboundedPreceding, -1)
    partial_df = chunked.withColumns(
        {name: F.sum(amount).over(cumulative_window) for name, amount in totals.items()}
        | {
            name: last(value, ignorenulls=True).over(preceding_window)
            for name, value in previous.items()
        }
    )
    if not was_split:
        return partial_df.drop(_GROUP, _CHUNK)

    offset = col("_carried")
    same_chunk = all_of(col(name).eqNullSafe(offset[name]) for name in [*keys, _CHUNK])
    # Safe to broadcast: one row per chunk, so at most 2 * MAX_SPLIT_POINTS rows regardless of input size.
    offsets_df = broadcast(
        _compute_chunk_offsets(chunked, keys, order_by, totals, previous)
    )
    return (
        partial_df.join(offsets_df, same_chunk, "left")
        .withColumns(
            {name: col(name) + null_to_zero(offset[name]) for name in totals}
            | {name: coalesce(name, offset[name]) for name in previous}
        )
        .drop(_GROUP, _CHUNK, "_carried")
    )


def _compute_chunk_offsets(
    chunked: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    totals: Mapping[str, Column],
    previous: Mapping[str, Column],
) -> DataFrame:
    """Return, for each chunk of a large group, the running values accumulated over all preceding chunks."""
    sort_key = struct(*order_by)
    chunk_aggregates = (
        chunked.filter(col(_CHUNK).isNotNull())
        .groupBy(*keys, _CHUNK)
        .agg(
            F.max(_GROUP).alias(_GROUP),
            *[F.sum(amount).alias(name) for name, amount in totals.items()],
            *[
                max_by(value, when(value.isNotNull(), sort_key)).alias(name)
                for name, value in previous.items()
            ],
        )
    )
    preceding_window = (
        Window.partitionBy(_GROUP, *keys)
        .orderBy(_CHUNK)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return chunk_aggregates.withColumns(
        {name: F.sum(name).over(preceding_window) for name in totals}
        | {
            name: last(name, ignorenulls=True).over(preceding_window)
            for name in previous
        }
    ).select(struct("*").alias("_carried"))


def with_row_number(
    df: DataFrame, name: str, order_by: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Add consecutive 1-based row numbers within each group, or over the whole table."""
    return with_running_values(df, keys, order_by, totals={name: lit(1)})


def concat_in_order(
    df: DataFrame,
    keys: Sequence[str],
    text_column: str,
    order_by: Sequence[str],
    separator: str,
) -> DataFrame:
    """Concatenate each group's non-null ``text_column`` values in order (``joined``) and count them (``item_count``).

    A large group is sorted and concatenated per chunk, so its final task only combines the partial results.
    """
    chunked, _ = _split_large_groups(
        df.filter(col(text_column).isNotNull()), keys, order_by
    )
    partial_df = chunked.groupBy(*keys, _CHUNK).agg(
        count("*").alias("item_count"),
        array_join(collect_list_sorted(text_column, *order_by), separator).alias(
            "joined"
        ),
    )
    return partial_df.groupBy(*keys).agg(
        F.sum("item_count").alias("item_count"),
        array_join(collect_list_sorted("joined", _CHUNK), separator).alias("joined"),
    )


def head_and_tail(df: DataFrame, order_by: Sequence[str], n: int = 5) -> DataFrame:
    """Return the first and last ``n`` rows, labelled by ``side`` and numbered by ``row_no`` in ascending order."""
    sort_orders = {
        "head": [asc(name) for name in order_by],
        "tail": [desc(name) for name in order_by],
    }
    head, tail = (
        df.orderBy(*sort_order)
        .limit(n)
        .agg(collect_list_sorted(struct("*"), *order_by).alias("rows"))
        .select(lit(side).alias("side"), posexplode("rows"))
        for side, sort_order in sort_orders.items()
    )
    return head.union(tail).select("side", (col("pos") + 1).alias("row_no"), "col.*")
