"""Connected components by randomised contraction.

Follows Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020). Each
iteration gives every node a random priority and merges it into the node with the lowest value in
its neighbourhood. This removes a constant fraction of the nodes regardless of topology, so the
number of iterations is logarithmic in the graph's size and does not depend on its diameter.

Here a neighbourhood is every node reachable through a task's local edges. Edges are partitioned by
both endpoints, so a high-degree node does not cause skew.
"""

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.operators.joins import lookup_join
from orderloom.sources.workspace import materialize

# Approximate number of edges a task processes at a time, which bounds its memory use.
EDGES_PER_BATCH = 1_000_000


def connected_components(
    edges: DataFrame, edges_per_portion: int = EDGES_PER_BATCH
) -> DataFrame:
    """Find the connected components of an edge list with two bigint columns.

    Returns ``node`` and ``component`` for every node with an edge to another node. The component ID
    is the ID of one of its nodes.
    """
    mappings = []
    edges = edges.toDF("a", "b")
    for seed in count():
        edges = materialize(_deduplicate_edges(edges), "edges")
        # Larger partitions let a task contract more. The last iteration has all remaining edges.
        num_partitions = max(1, -(-edges.count() // edges_per_portion))
        representatives = _select_representatives(
            edges.coalesce(num_partitions), seed, edges_per_portion
        )
        mappings.append(materialize(representatives, "leaders"))
        if num_partitions == 1:
            break
        for endpoint in ("a", "b"):
            edges = _relabel_nodes(edges, endpoint, mappings[-1])

    labels = mappings.pop()
    for representatives in reversed(mappings):
        labels = materialize(
            _relabel_nodes(representatives, "leader", labels), "components"
        )
    return labels.withColumnRenamed("leader", "component")


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops and deduplicate undirected edges."""
    non_loop_edges = edges.where(F.col("a") != F.col("b"))
    return non_loop_edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    ).distinct()


def _relabel_nodes(df: DataFrame, column: str, representatives: DataFrame) -> DataFrame:
    """Replace each node ID in a column with its representative, if it has one."""
    joined_df = lookup_join(df, representatives.toDF(column, "_leader"), [column])
    return joined_df.withColumn(column, F.coalesce("_leader", column)).drop("_leader")


def _select_representatives(
    edges: DataFrame, seed: int, edges_per_portion: int
) -> DataFrame:
    """Map each ``node`` to a ``leader``: the lowest-priority node reachable within any one batch."""

    def find_local_representatives(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        a, b, priority_a, priority_b = (
            column.to_numpy() for column in pa.Table.from_batches(batches)
        )
        nodes, first_indices, endpoint_indices = np.unique(
            np.r_[a, b], return_index=True, return_inverse=True
        )
        priorities = np.r_[priority_a, priority_b][first_indices]
        priority_order = np.argsort(priorities, kind="stable")
        nodes = nodes[priority_order]
        priorities = priorities[priority_order]
        left, right = np.argsort(priority_order)[endpoint_indices].reshape(2, -1)

        root = np.arange(len(nodes))
        while (left != right).any():
            np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
            while (root != root[root]).any():
                root = root[root]
            left, right = root[left], root[right]
        return pa.record_batch(
            {"node": nodes, "leader": nodes[root], "lot": priorities[root]}
        )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, num_edges = [], 0
        for batch in batches:
            buffer.append(batch)
            num_edges += batch.num_rows
            if num_edges >= edges_per_portion:
                yield find_local_representatives(buffer)
                buffer, num_edges = [], 0
        if num_edges:
            yield find_local_representatives(buffer)

    priority_columns = {
        f"lot_{endpoint}": F.xxhash64(F.lit(seed), endpoint) for endpoint in ("a", "b")
    }
    candidates = edges.withColumns(priority_columns).mapInArrow(
        process_partition, "node long, leader long, lot long"
    )
    return candidates.groupBy("node").agg(F.min_by("leader", "lot").alias("leader"))
