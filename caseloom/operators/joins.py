"""Joins that enrich rows without changing their cardinality.

A side is broadcast only after its size has been checked, by Spark or by ``broadcast_if_small``, and is shuffled
otherwise.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_if,
    explode,
    expr,
    lit,
    min_by,
    octet_length,
    pmod,
    sequence,
    struct,
    to_json,
    when,
)

from caseloom.functions.columns import ColumnOrName, as_column, null_to_zero, quoted
from caseloom.functions.text import is_blank
from caseloom.operators.keyed import first_per_key

MAX_BROADCAST_BYTES = 32 * 2**20
# At most 1 / HOT_KEY_FRACTION keys get at most MAX_SALTS salts, which bounds the row replication from salting.
HOT_KEY_FRACTION = 0.02
MAX_SALTS = 1024
_SALTS_PER_PARTITION = 8


def hint_shuffle_join(df: DataFrame) -> DataFrame:
    """Hint that the next join of ``df`` should be a shuffle sort-merge join.

    Use this when both tables grow with the input. Spark estimates the size of a projection as a fraction of the
    stored table's compressed size, and could otherwise collect and broadcast several times its own threshold.
    """
    return df.hint("merge")


def broadcast_if_small(
    df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Measure ``df`` and add a broadcast hint if its size is at most ``max_bytes``.

    Use this for a few rows filtered from a large table, whose size Spark overestimates. Without the hint, Spark
    would shuffle the other side of the join before learning the actual size.
    """
    (size_bytes,) = df.agg(F.sum(octet_length(to_json(struct("*"))))).first()
    return broadcast(df) if (size_bytes or 0) <= max_bytes else df


def skew_join(
    fact_df: DataFrame, dim_df: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join so that adaptive query execution (AQE) can split a hot key of ``fact_df`` across tasks.

    Spark splits a skewed partition only if both sides come directly from a shuffle, and a side that was just
    aggregated by the join key does not. Adding the key's hash to the join keys forces a new shuffle of that side.
    Both sides must have the same key types. The column order of ``fact_df`` is preserved.
    """
    key_hash = F.hash(*on)
    left = fact_df.withColumn("_key_hash", key_hash)
    right = dim_df.withColumn("_key_hash", key_hash)
    joined = left.join(right, ["_key_hash", *on], how)
    output_columns = dict.fromkeys([*fact_df.columns, *joined.columns[1:]])
    return joined.selectExpr(*map(quoted, output_columns))


def salted_join(
    fact_df: DataFrame,
    dim_df: DataFrame,
    on: Sequence[str],
    salt_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join like ``skew_join``, but salt the hot keys so that they are split with or without AQE.

    One scan of ``fact_df`` finds the keys with more than ``HOT_KEY_FRACTION`` of the rows. Those rows are salted by
    the ``salt_by`` columns, and the matching rows of ``dim_df`` are replicated for every salt. The scan is cheap
    for a stored table; if ``fact_df`` is expensive to compute, use ``skew_join``.
    """
    key_hash = f"hash({', '.join(map(quoted, on))})"
    k = round(1 / HOT_KEY_FRACTION)
    row_count, top_keys = fact_df.selectExpr(
        "count(*)", f"approx_top_k({key_hash}, {k}, {k * 20})"
    ).first()
    hot_keys = [
        key for key, count in top_keys if count > max(HOT_KEY_FRACTION * row_count, 1)
    ]
    if not hot_keys:
        return skew_join(fact_df, dim_df, on, how)
    num_partitions = int(fact_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    is_hot = expr(f"{key_hash} IN ({', '.join(map(str, hot_keys))})")
    num_salts = when(
        is_hot, min(num_partitions * _SALTS_PER_PARTITION, MAX_SALTS)
    ).otherwise(1)
    left = fact_df.withColumn("_salt", pmod(F.hash(*salt_by), num_salts))
    right = dim_df.withColumn("_salt", explode(sequence(lit(0), num_salts - 1)))
    return skew_join(left, right, [*on, "_salt"], how).drop("_salt")


def get_lookup_entries(lookup_lists: DataFrame, *list_names: str) -> DataFrame:
    """Return the ``(seq, entry_key, entry_value)`` rows of the given manually maintained lookup lists."""
    return lookup_lists.filter(col("list_name").isin(*list_names)).select(
        "seq", "entry_key", "entry_value"
    )


def get_lookup_keys(lookup_lists: DataFrame, *list_names: str, name: str) -> DataFrame:
    """Return the distinct non-null keys of the given lookup lists as column ``name``."""
    return (
        get_lookup_entries(lookup_lists, *list_names)
        .select(col("entry_key").alias(name))
        .dropna()
        .distinct()
    )


def with_lookup(
    df: DataFrame, lookup_lists: DataFrame, list_name: str, key: ColumnOrName, name: str
) -> DataFrame:
    """Add column ``name`` with the lookup list's first value for ``key``, or null if there is no match."""
    entries = first_per_key(
        get_lookup_entries(lookup_lists, list_name), ["entry_key"], ["seq"]
    )
    lookup_df = entries.select(
        col("entry_key").alias("_lookup_key"), col("entry_value").alias(name)
    )
    keyed_df = df.withColumn("_lookup_key", as_column(key))
    return skew_join(keyed_df, lookup_df, ["_lookup_key"], "left").drop("_lookup_key")


def backfill(
    df: DataFrame, lookup_lists: DataFrame, list_name: str, key: str, target: str
) -> DataFrame:
    """Replace null or ``''`` values of ``target`` with the lookup list's value for the row's ``key``."""
    filled = when(is_blank(target), col("_backfill")).otherwise(col(target))
    return (
        with_lookup(df, lookup_lists, list_name, key, "_backfill")
        .withColumn(target, filled)
        .drop("_backfill")
    )


def get_settings_struct(
    lookup_lists: DataFrame, list_name: str, keys: Sequence[str]
) -> Column:
    """Return a struct of the list's first value for each of ``keys``, as a scalar subquery usable on any DataFrame."""
    values = [
        min_by("entry_value", when(col("entry_key") == key, col("seq"))).alias(key)
        for key in keys
    ]
    return get_lookup_entries(lookup_lists, list_name).agg(struct(*values)).scalar()


def count_by(
    df: DataFrame, keys: Sequence[str], conditions: Mapping[str, Column]
) -> DataFrame:
    """Count the rows that meet each named condition, grouped by ``keys``."""
    return df.groupBy(*keys).agg(
        *[count_if(condition).alias(name) for name, condition in conditions.items()]
    )


def overlay_counts(
    template: DataFrame, counts: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Left-join ``counts`` onto ``template``, filling missing counts with 0.

    Count columns that already exist in the template are overwritten and keep their position. Counts whose key is
    not in the template are dropped.
    """
    measures = [name for name in counts.columns if name not in on]
    output_columns = dict.fromkeys([*template.columns, *measures])
    joined = template.drop(*measures).join(counts, list(on), "left")
    return joined.select(
        *[
            null_to_zero(name).alias(name) if name in measures else name
            for name in output_columns
        ]
    )
