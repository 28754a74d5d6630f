"""Connected components by randomised contraction.

In each iteration, every task contracts its local components to randomly chosen root vertices.
The next iteration runs on the much smaller graph between those roots. Because the random
priorities are reseeded each time, the iteration count is logarithmic in the longest path length.
Once a count shows that the remaining edges fit in one task, a single task resolves them.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from steelyard.operators.joins import lookup_join
from steelyard.workspace import materialize

# Number of edges a task holds in memory at a time.
EDGE_BATCH_SIZE = 1_000_000


def connected_components(
    edges: DataFrame, edges_at_once: int = EDGE_BATCH_SIZE
) -> DataFrame:
    """Label each `vertex` of the bigint edges `(a, b)` with a `component` id (a member vertex)."""
    levels: list[DataFrame] = []
    edges = materialize(edges.select("a", "b"), "edges")
    while edges.count() > edges_at_once:
        merge = partial(
            _merge_within_partition, seed=len(levels), edges_at_once=edges_at_once
        )
        sorted_edges = edges.hint("rebalance", "a").sortWithinPartitions("a")
        roots = materialize(
            sorted_edges.mapInPandas(merge, "vertex bigint, root bigint"), "roots"
        )
        min_roots = roots.groupBy("vertex").agg(F.min("root").alias("component"))
        levels.append(materialize(min_roots, "chosen-roots"))
        # A vertex assigned to multiple roots links those roots in the contracted graph.
        contracted_edges = (
            roots.join(levels[-1], "vertex")
            .where(col("root") != col("component"))
            .select(col("root").alias("a"), col("component").alias("b"))
        )
        edges = materialize(contracted_edges.distinct(), "edges")

    final_merge = partial(
        _merge_within_partition, seed=len(levels), edges_at_once=edges_at_once
    )
    final_roots = edges.coalesce(1).mapInPandas(
        final_merge, "vertex bigint, root bigint"
    )
    labels = materialize(final_roots.toDF("vertex", "component"), "labels")
    for level in reversed(levels):
        merged = lookup_join(
            level, labels.toDF("component", "merged_into"), ["component"], "left"
        )
        component = coalesce("merged_into", "component").alias("component")
        labels = materialize(merged.select("vertex", component), "labels")
    return labels


def _merge_within_partition(
    batches: Iterator[pd.DataFrame], seed: int, edges_at_once: int
) -> Iterator[pd.DataFrame]:
    buffer: list[np.ndarray] = []
    for batch in batches:
        buffer.append(batch[["a", "b"]].to_numpy())
        while sum(map(len, buffer)) >= edges_at_once:
            edges = np.concatenate(buffer)
            yield _find_roots(edges[:edges_at_once], seed)
            buffer = [edges[edges_at_once:]]
    if buffer:
        yield _find_roots(np.concatenate(buffer), seed)


def _find_roots(edges: np.ndarray, seed: int) -> pd.DataFrame:
    """Map each vertex in `edges` to the vertex with the lowest seeded hash in its component."""
    vertices, inverse = np.unique(edges.ravel(), return_inverse=True)
    hash_order = np.argsort(
        pd.util.hash_array(pd.util.hash_array(vertices) + np.uint64(seed))
    )
    a, b = np.argsort(hash_order)[inverse].reshape(-1, 2).T
    parent = np.arange(len(vertices))
    while (parent[a] != parent[b]).any():
        np.minimum.at(
            parent, np.maximum(parent[a], parent[b]), np.minimum(parent[a], parent[b])
        )
        while (parent != parent[parent]).any():
            parent = parent[parent]
    return pd.DataFrame(
        {"vertex": vertices[hash_order], "root": vertices[hash_order][parent]}
    )
