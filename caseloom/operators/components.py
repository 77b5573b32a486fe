"""Connected components via alternating star contractions (Kiveris et al., SoCC 2014).

Edges always point from a node to a smaller one. Each iteration shortens every path by a constant factor, so the
number of iterations is logarithmic in the longest path, and no component is ever collected under a single key.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, greatest, least, lit

from caseloom.operators.joins import salted_join
from caseloom.session import checkpoint

MAX_EDGES_PER_BATCH = 250_000


def label_components(left: np.ndarray, right: np.ndarray, n_nodes: int) -> np.ndarray:
    """Label nodes 0 to ``n_nodes - 1`` with the smallest node in their component, given ``left``-``right`` edges."""
    labels = np.arange(n_nodes)
    while not np.array_equal(left := labels[left], right := labels[right]):
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(labels, labels[labels]):
            labels = labels[labels]
    return labels


def _contract_edges(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    """Point each node at the smallest node reachable through the edges in ``batches``."""
    edges = pa.Table.from_batches(batches)
    nodes = (
        pa.chunked_array([*edges["node"].chunks, *edges["parent"].chunks])
        .unique()
        .sort()
    )
    labels = label_components(
        *(pc.index_in(column, nodes).to_numpy() for column in edges.columns), len(nodes)
    )
    non_roots = np.flatnonzero(labels != np.arange(len(nodes)))
    return pa.RecordBatch.from_arrays(
        [nodes.take(non_roots), nodes.take(labels[non_roots])], schema=edges.schema
    )


def _contract_in_batches(edges_df: DataFrame, batch_size: int) -> DataFrame:
    """Contract edges in independent batches of about ``batch_size``, so task memory does not grow with the input."""

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= batch_size:
                yield _contract_edges(buffer)
                buffer = []
        if buffer:
            yield _contract_edges(buffer)

    # Sorting keeps a node's edges together and makes the batches deterministic across task retries.
    return edges_df.sortWithinPartitions("node", "parent").mapInArrow(
        contract_partition, edges_df.schema.toNullable()
    )


def _has_converged(edges_df: DataFrame) -> bool:
    """Return whether every child node has exactly one parent and no parent is itself a child."""
    roles_df = edges_df.select("node", lit(True).alias("is_child")).union(
        edges_df.select("parent", lit(False))
    )
    conflicts_df = roles_df.groupBy("node").agg(
        (bool_or("is_child") & (count("*") > 1)).alias("disputed")
    )
    return conflicts_df.filter("disputed").isEmpty()


def connected_components(
    df: DataFrame,
    source_col: str,
    target_col: str,
    batch_size: int = MAX_EDGES_PER_BATCH,
) -> DataFrame:
    """Return ``(node, component)``, where ``component`` is the smallest connected node. That root node has no row."""
    edges_df = df.filter(col(source_col) != col(target_col)).select(
        greatest(source_col, target_col).alias("node"),
        least(source_col, target_col).alias("parent"),
    )
    while True:
        # Contracting before the shuffle reduces each node to one edge per batch, regardless of its degree.
        edges_df = checkpoint(
            _contract_in_batches(
                _contract_in_batches(edges_df, batch_size).repartition("node"),
                batch_size,
            )
        )
        if _has_converged(edges_df):
            return edges_df.withColumnRenamed("parent", "component")
        grandparents_df = (
            edges_df.toDF("parent", "grandparent")
            .groupBy("parent")
            .agg(F.min("grandparent").alias("grandparent"))
        )
        edges_df = salted_join(
            edges_df, grandparents_df, ["parent"], ["node"], "left"
        ).select("node", coalesce("grandparent", "parent").alias("parent"))
