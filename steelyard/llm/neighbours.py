"""Approximate nearest neighbour search using query-aware LSH with collision counting.

Based on Huang et al., "Query-Aware Locality-Sensitive Hashing" (2015). Each hash function is a
random projection, stored as a sorted array. A vector collides with a query in an array if it falls
in a window around the query's projection. Vectors with enough collisions are verified by exact
cosine similarity. If too few lie within the search radius, the windows are widened instead of
rehashing.

Vectors are hash-partitioned by id into shards of bounded size, and queries into blocks. Each task
searches one shard for one block, so neither duplicate vectors nor a large table can overload it.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from statistics import NormalDist
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from steelyard.llm.sorted_arrays import SortedArrays
from steelyard.workspace import materialize

# Window half-width as a multiple of the radius. Collisions are most informative near this value.
WINDOW_RADII = 1.4

# Initial search radius, as a distance between unit vectors, and the bounds on its growth factor.
INITIAL_RADIUS = 0.5
LEAST_GROWTH, MOST_GROWTH = 1.05, 3.0

# The first queries in a block are a pilot sample. The rest skip the narrow windows by starting at
# the radius that was sufficient for this fraction of the sample.
PILOT_QUERIES, PILOT_QUANTILE = 32, 0.75


@dataclass(frozen=True)
class LSHConfig:
    """LSH settings. `miss_rate` is the allowed probability of missing a neighbour at the radius."""

    projections: int = 192
    miss_rate: float = 0.03
    shard_rows: int = 4096
    block_rows: int = 4096
    seed: int = 0

    @property
    def threshold(self) -> int:
        """The collision count a vector at the radius reaches with probability 1 - `miss_rate`."""
        collision_prob = 2 * NormalDist().cdf(WINDOW_RADII) - 1
        stddev = math.sqrt(self.projections * collision_prob * (1 - collision_prob))
        return math.floor(
            NormalDist(self.projections * collision_prob, stddev).inv_cdf(
                self.miss_rate
            )
        )


def find_nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int = 5, config: LSHConfig = LSHConfig()
) -> DataFrame:
    """Find the approximate `k` nearest neighbours of each query.

    Returns `query_id`, `rank`, `vec_id` and the cosine similarity `score`. Both inputs need
    `vec_id` and `embedding`; other columns are ignored. A query's candidates are the vectors with
    the same dimension and a different id, and all are returned if there are at most `k`. Ties go to
    the smaller id.

    Rows with a null id are dropped, as are vectors that are null, zero, or contain a null or
    non-finite component. Duplicate ids are resolved to the lexicographically smallest vector. If
    either input is empty, so is the result.
    """
    valid_vectors, valid_queries = (
        materialize(_clean_vectors(rows), "vectors") for rows in (vectors, queries)
    )
    shard_id, all_shard_ids = _assign_partitions(valid_vectors, config.shard_rows)
    block_id, all_block_ids = _assign_partitions(valid_queries, config.block_rows)

    def group_by_task(rows: DataFrame, block: Column, shard: Column):
        length = size("embedding").alias("length")
        keyed = rows.select("*", block.alias("block"), shard.alias("shard"), length)
        return keyed.groupBy("block", "shard", "length")

    neighbours = (
        group_by_task(valid_queries, block_id, all_shard_ids)
        .cogroup(group_by_task(valid_vectors, all_block_ids, shard_id))
        .applyInArrow(
            lambda block, shard: _search_shard(block, shard, k, config),
            "query_id bigint, vec_id bigint, score double",
        )
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return neighbours.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def _clean_vectors(rows: DataFrame) -> DataFrame:
    vector = col("embedding").cast("array<double>")
    is_finite = forall(vector, lambda value: F.abs(value) < math.inf)
    return (
        rows.filter(
            col("vec_id").isNotNull() & is_finite & exists(vector, lambda v: v != 0)
        )
        .groupBy(col("vec_id").cast("bigint").alias("vec_id"))
        .agg(F.min(vector).alias("embedding"))
    )


def _assign_partitions(
    rows: DataFrame, rows_per_partition: int
) -> tuple[Column, Column]:
    """Return a row's hash partition id and a column that explodes to all partition ids.

    Each partition holds about `rows_per_partition` rows.
    """
    num_partitions = max(1, math.ceil(rows.count() / rows_per_partition))
    partition_id = pmod(xxhash64("vec_id"), num_partitions).cast("int")
    return partition_id, explode(sequence(lit(0), lit(num_partitions - 1)))


class _ProjectedVectors:
    """Vectors with their ids, norms and the random projections of their unit vectors."""

    def __init__(self, rows: pa.Table, config: LSHConfig):
        values = (
            rows["embedding"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(len(rows), -1)
        )
        self.ids = rows["vec_id"].to_numpy()
        # Scaling by a power of two preserves cosines and avoids overflow or underflow in the norms.
        self.values = np.ldexp(
            values, -np.frexp(np.abs(values).max(axis=1, keepdims=True))[1]
        )
        self.norms = np.sqrt(np.square(self.values).sum(axis=1))
        self.projected = (
            _generate_projections(values.shape[1], config) @ self.values.T / self.norms
        )


def _generate_projections(dim: int, config: LSHConfig) -> np.ndarray:
    """Draw directions from random orthogonal bases, scaled to preserve mean squared distance."""
    per_basis = min(dim, config.projections)
    shape = (math.ceil(config.projections / per_basis), dim, per_basis)
    bases, _ = np.linalg.qr(np.random.default_rng(config.seed).normal(size=shape))
    return bases.transpose(0, 2, 1).reshape(-1, dim)[: config.projections] * math.sqrt(
        dim
    )


class _QueryResult(NamedTuple):
    """A query's row index, its neighbours' indices and cosines, and their maximum distance."""

    query: int
    rows: np.ndarray
    cosines: np.ndarray
    distance: float


def _search_shard(
    block: pa.Table, shard: pa.Table, k: int, config: LSHConfig
) -> pa.Table:
    """Find the approximate `k` nearest neighbours in `shard` for each query in `block`."""
    schema = pa.schema(
        {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
    )
    if not len(block) or not len(shard):
        return schema.empty_table()
    queries, vectors = (
        _ProjectedVectors(rows.sort_by("vec_id"), config) for rows in (block, shard)
    )
    index = SortedArrays(vectors.projected)
    search = partial(
        _search_expanding_radius, queries, vectors, index, k, config.threshold
    )

    rows = range(len(block))
    results = list(search(dict.fromkeys(rows[:PILOT_QUERIES], INITIAL_RADIUS)))
    pilot_radius = np.quantile([result.distance for result in results], PILOT_QUANTILE)
    results += search(
        dict.fromkeys(rows[PILOT_QUERIES:], max(pilot_radius, INITIAL_RADIUS))
    )

    query_indices, neighbour_indices, cosines, _ = zip(*results)
    query_ids = np.repeat(
        queries.ids[list(query_indices)],
        [len(indices) for indices in neighbour_indices],
    )
    columns = [
        query_ids,
        vectors.ids[np.concatenate(neighbour_indices)],
        np.concatenate(cosines),
    ]
    return pa.table(columns, schema=schema)


def _search_expanding_radius(
    queries: _ProjectedVectors,
    vectors: _ProjectedVectors,
    index: SortedArrays,
    k: int,
    threshold: int,
    radii: dict[int, float],
) -> Iterator[_QueryResult]:
    """Expand each query's radius from its entry in `radii` until `k` vectors lie within it."""
    while radii:
        half_widths = WINDOW_RADII * np.array(list(radii.values()))
        collision_counts = index.collisions(
            queries.projected[:, list(radii)], half_widths
        )
        next_radii = {}
        for (query, radius), collisions in zip(radii.items(), collision_counts):
            is_not_self = vectors.ids != queries.ids[query]
            candidates = np.flatnonzero((collisions >= threshold) & is_not_self)
            num_required = min(k, np.count_nonzero(is_not_self))
            if len(candidates) < num_required:
                kth_collisions = np.partition(
                    collisions[is_not_self].astype(np.int32), -num_required
                )[-num_required]
                next_radii[query] = radius * _radius_growth_factor(
                    kth_collisions / len(vectors.projected)
                )
                continue
            dot_products = (vectors.values[candidates] * queries.values[query]).sum(
                axis=1
            )
            cosines = dot_products / (vectors.norms[candidates] * queries.norms[query])
            top_k = np.argsort(-cosines, kind="stable")[:k]
            max_distance = math.sqrt(2 - 2 * cosines[top_k].min(initial=1))
            if max_distance > radius:
                next_radii[query] = max_distance
            else:
                yield _QueryResult(
                    query, candidates[top_k], cosines[top_k], max_distance
                )
        radii = next_radii


def _radius_growth_factor(collision_rate: float) -> float:
    """Return the clamped factor that expands the radius to a vector with this collision rate."""
    z_score = NormalDist().inv_cdf((1 + collision_rate) / 2)
    return max(LEAST_GROWTH, WINDOW_RADII / max(z_score, WINDOW_RADII / MOST_GROWTH))
